import random

import pytest

from stratum.llm.periodic_runs import find_runs


def brute_force(words, repeats=4, min_words=6):
    found = {}
    for period in range(1, len(words) // repeats + 1):
        i = 0
        while i < len(words) - period:
            start = i
            while i < len(words) - period and words[i] == words[i + period]:
                i += 1
            length = i - start + period
            if i > start and length >= max(min_words, repeats * period):
                found.setdefault((start, length), period)  # a stretch counts with its smallest period
            i += 1
    return sorted((start, period, length) for (start, length), period in found.items())


def made_up(rng):
    words = []
    for _ in range(rng.randint(0, 6)):
        piece = [rng.choice("abcdefgü"[: rng.choice([1, 2, 3, 8])]) for _ in range(rng.randint(1, 12))]
        words += (piece * rng.randint(1, 12))[: rng.randint(1, 90)]
    return words


@pytest.mark.parametrize("repeats", [3, 4])
def test_against_brute_force(spark, repeats):
    rng = random.Random(repeats)
    texts = [made_up(rng) for _ in range(400)]
    rows = [(i % 300, rng.choice([" ", "\n", " \t "]).join(t), i) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, runs_of int").repartition(3)
    got = {r.runs_of: r for r in find_runs(docs, repeats=repeats).collect()}
    assert len(got) == len(rows)
    for i, words in enumerate(texts):
        runs = brute_force(words, repeats)
        again = {k for start, period, length in runs for k in range(start + period, start + length)}
        assert [tuple(r) for r in got[i].runs] == runs
        assert got[i].collapsed == " ".join(w for k, w in enumerate(words) if k not in again)


def test_long_run_over_many_tiles(spark):
    period = [f"w{i % 37}" for i in range(1000)] + ["end"]
    text = " ".join(["start", *period * 50, "stop"])
    got = find_runs(spark.createDataFrame([(text,)], "text string")).first()
    assert (1, 1001, 50_050) in [tuple(r) for r in got.runs]
    assert len(got.collapsed.split()) < 60


def test_odd_rows(spark):
    rows = [(None, None, 1), (1, "", 2), (1, "a " * 8, 3), (1, "a " * 8, 3), (2, "a a a a a a", 4)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, repetitive int")
    got = {(r.repetitive, tuple(map(tuple, r.runs)), r.collapsed) for r in find_runs(docs).collect()}
    assert got == {(1, (), ""), (2, (), ""), (3, ((0, 1, 8),), "a"), (4, (), "a a a a a a")}
    assert find_runs(docs).count() == 5
    assert find_runs(docs.limit(0)).count() == 0
    replaced = find_runs(docs.withColumnsRenamed({"repetitive": "runs", "doc_id": "key"}))
    assert replaced.columns == ["key", "text", "runs", "collapsed"]
