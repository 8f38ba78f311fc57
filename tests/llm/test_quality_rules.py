import random
import re
from collections import Counter

from stratum.llm.quality_rules import COUNTS, judge_quality, text_counts


def brute_force(text):
    words = re.findall("[^\x20\x09-\x0d]+", text or "")
    triples = Counter(zip(words, words[1:], words[2:]))
    marked = {k + j for k, t in enumerate(zip(words, words[1:], words[2:])) if triples[t] > 1 for j in range(3)}
    lines = [line for line in (text or "").split("\n") if re.search("[^\x20\x09-\x0d]", line)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(marked)


def made_up(rng, junk):
    words = [rng.choice("the of and river stone cloud $5 tree bird über a".split()) + ("#" * junk) for _ in range(rng.randint(0, 120))]
    return "".join(w + rng.choice([" ", " ", " ", "\n", "\t", "\x0b", "\xa0", "\n\n"]) for w in words)


def test_counts(spark):
    rng = random.Random(7)
    rows = [(i, made_up(rng, 0)) for i in range(150)] + [(1, None), (2, ""), (3, " \n \n"), (None, "a b c a b c"), (4, "x\nx\n x\nx"), (5, "f\nf\nf f\nf f\n\f\n\f\n\x0b\n\x0b")]
    got = text_counts(spark.createDataFrame(rows, "doc_id int, text string")).collect()
    assert len(got) == len(rows)
    for r in got:
        assert tuple(r[c] for c in COUNTS) == brute_force(r.text)


def test_learned_rules_hold_on_new_rows(spark):
    rng = random.Random(8)
    rows = [(i, made_up(rng, int(i % 4 == 0))) for i in range(600)] + [(None, None), (700, "")]
    docs = spark.createDataFrame(rows, "doc_id int, text string")
    labels = spark.createDataFrame([(i, int(i % 4 > 0)) for i in range(300)] + [(5, 1), (None, 0), (7, None)], "doc_id int, quality int")
    got = judge_quality(docs, labels, max_repeated_percent=100).where("doc_id >= 300 and doc_id < 600").collect()
    judged = [r for r in got if not r.base_failed]
    assert judged and sum(r.kept == (r.doc_id % 4 > 0) for r in judged) >= 0.99 * len(judged)
    assert "PythonUDF" not in judge_quality(docs, labels)._jdf.queryExecution().toString()


def test_texts_that_fail_anyway_teach_nothing(spark):
    rng = random.Random(9)
    plain = lambda i: " ".join(f"w{rng.randrange(10**6)}{'#' * (i % 6 == 0)}" for _ in range(60))
    # Most bad texts are short; a rule about them would be spent on what the fixed rule rejects.
    rows = [(i, "too short" if i % 2 else plain(i // 2)) for i in range(800)]
    labels = [(i, int(i % 2 == 0 and i // 2 % 6 > 0)) for i in range(800)]
    judged = judge_quality(spark.createDataFrame(rows, "doc_id int, text string"), spark.createDataFrame(labels, "doc_id int, quality int")).collect()
    assert {r.doc_id for r in judged if r.kept} == {i for i, good in labels if good}


def test_without_labels(spark):
    docs = spark.createDataFrame([(1, "w " * 60)], "doc_id int, text string")
    none = spark.createDataFrame([], "doc_id int, quality int")
    assert judge_quality(docs, none).first().base_failed  # one repeated sequence
    assert judge_quality(docs.limit(0), none).count() == 0
