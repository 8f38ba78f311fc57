import random
import re

import pytest

from stratum.llm import near_duplicates as nd
from stratum.llm.near_duplicates import near_duplicates


def shingles(text, n):
    words = re.findall("[^\x20\x09-\x0d]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + n]) for i in range(max(1, len(words) - n + 1))} if words else set()


def brute_force(rows, n, percent):
    sets = [shingles(text, n) for _, text in rows]
    label = list(range(len(rows)))
    find = lambda i: i if label[i] == i else find(label[i])
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b):
                label[find(i)] = find(j)
    least = {}
    for i, (doc, _) in enumerate(rows):
        if doc is not None:
            least[find(i)] = min(doc, least.get(find(i), doc))
    return sorted(((doc, len(s), least.get(find(i)) if s else doc) for i, ((doc, _), s) in enumerate(zip(rows, sets))), key=str)


def made_up_rows():
    rng = random.Random(4)
    text = lambda n: [rng.choice("the of river Stone cloud tree bird über a b c d e f".split()) + rng.choice(["", "", "s", "ing"]) for _ in range(n)]
    rows = []
    for _ in range(25):
        base = text(rng.choice([1, 3, 4, 20, 80, 300]))
        for _ in range(rng.choice([1, 2, 12])):
            copy = list(base)
            for _ in range(rng.randint(0, max(1, len(base) // 40))):
                copy[rng.randrange(len(copy))] = "changed"
            rows.append((len(rows), rng.choice([" ", "\n", "  "]).join(copy)))
    return [*rows, (900, None), (901, ""), (902, " \n"), (None, rows[3][1]), (3, "same id other text"), (903, "x"), (904, "X"), (905, "x" * 3000)]


@pytest.mark.parametrize("group", [4000, 5])
def test_equals_brute_force(spark, monkeypatch, group):
    monkeypatch.setattr(nd, "GROUP", group)
    rows = made_up_rows()
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id bigint, text string, n_shingles int").repartition(3)
    for n, percent in ((4, 85),) if group == 5 else ((4, 85), (5, 80)):
        got = near_duplicates(docs, shingle_words=n, threshold=percent / 100).collect()
        assert sorted(((r.doc_id, r.n_shingles, r.component_id) for r in got), key=str) == brute_force(rows, n, percent)


def test_no_rows(spark):
    assert near_duplicates(spark.createDataFrame([], "doc_id bigint, text string")).count() == 0
