import hashlib
import math
import random
import re
from collections import Counter
from zlib import crc32

import pytest

from stratum.llm.importance import draw_similar


def features(text, max_words):
    lower = "".join(c.lower() if c.isascii() else c for c in text or "")
    words = re.findall(r"[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", lower)
    return len(words), [crc32(" ".join(words[i : i + n]).encode()) % 100 for n in range(1, max_words + 1) for i in range(len(words) - n + 1)]


def brute_force(docs, target, max_words, percent, min_words):
    counts = [Counter(f for text in texts for f in features(text, max_words)[1]) for texts in ([t for _, t in docs], target)]
    s, t = (sum(c.values()) for c in counts)
    gain = [math.floor(1000 * math.log((counts[1][b] + 1) * (s + 100) / ((counts[0][b] + 1) * (t + 100)))) for b in range(100)]
    rows = []
    for i, text in docs:
        n, own = features(text, max_words)
        weight = sum(gain[b] for b in own) // len(own) if own else 0
        h = int(hashlib.sha256(f"9:{'' if i is None else i}".encode()).hexdigest()[:8], 16)
        rows.append((n >= min_words, i, len(own), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))))
    drawn = sorted((r for r in rows if r[0]), key=lambda r: (-r[4], r[1] is None, r[1] or 0, r[2]))
    drawn = drawn[: len(drawn) * percent // 100]
    return Counter([(*r[1:], k) for k, r in enumerate(drawn, 1)] + [(*r[1:], None) for r in (Counter(rows) - Counter(drawn)).elements()])


def made_up(rng, words):
    return "".join(rng.choice(words) + rng.choice([" ", " ", ", ", "\n", "\n\n", "-"]) for _ in range(rng.randint(0, 40)))


@pytest.mark.parametrize("max_words", [1, 3])
def test_against_brute_force(spark, max_words):
    rng = random.Random(max_words)
    docs = [(i, made_up(rng, ["Red", "blue", "Über", "4", "x"])) for i in range(150)]
    docs += [(None, None), (200, ""), (201, "\n \n"), (3, docs[3][1]), *[(300 + i, docs[7][1]) for i in range(60)]]
    target = [made_up(rng, ["red", "green", "x"]) for _ in range(8)] + [None]
    found = draw_similar(spark.createDataFrame(docs, "doc_id int, text string").repartition(3), spark.createDataFrame([(t,) for t in target], "text string"),
                         columns=["doc_id"], percent=30, min_words=5, max_words=max_words, buckets=100, seed=9)
    assert Counter(map(tuple, found.collect())) == brute_force(docs, target, max_words, 30, 5)


def test_draws_what_resembles_the_target(spark):
    rng = random.Random(5)
    docs = spark.createDataFrame([(i, " ".join(rng.choices("abcd" if i % 5 else "wxyz", k=30)), i) for i in range(500)], "doc_id int, text string, falling int")
    target = spark.createDataFrame([("w x y z",)] * 50, "text string")
    found = draw_similar(docs, target)
    assert found.columns == ["doc_id", "text", "falling", "n_features", "weight", "score", "rank"]
    drawn = found.where("rank is not null").collect()
    assert len(drawn) == 50 and sum(r.doc_id % 5 == 0 for r in drawn) > 45 and all(r.falling == r.doc_id for r in drawn)


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id int, text string")
    assert draw_similar(docs.limit(0), docs).count() == 0
    assert draw_similar(docs, docs.limit(0), min_words=1, percent=100).first()["rank"] == 1
