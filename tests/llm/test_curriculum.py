import random

import pytest
from pyspark.sql import functions as F

from stratum.llm import curriculum
from stratum.llm.curriculum import in_training_order, mix_sources, source_targets, training_time


def test_targets_stop_at_the_limit():
    assert source_targets({"a": 10, "b": 10, "c": 1000}) == pytest.approx({"a": 30, "b": 30, "c": 960})
    assert source_targets({"b": 100, None: 100, "a": 100}) == pytest.approx({"a": 187.5, "b": 75, None: 37.5})
    assert source_targets({}) == {} and source_targets({"x": 0}) == {"x": 0}


@pytest.mark.parametrize("points", [(1.0,), (4.0, 6.0), (3.0, 1.0), (0.0, 2.0), (1.0, 3.0, 0.5)])
def test_time_inverts_the_integral(spark, points):
    knots = [*points, points[0]] if len(points) == 1 else points
    weight = lambda t: next(a + (b - a) * (t * (len(knots) - 1) - i) for i, (a, b) in reversed(list(enumerate(zip(knots, knots[1:])))) if t * (len(knots) - 1) >= i)
    n = 2000
    area = [0.0]
    for i in range(n):
        area.append(area[-1] + weight((i + 0.5) / n) / n)
    rows = spark.createDataFrame([(i / n, area[i] / area[-1]) for i in range(0, n, 50)], "time double, share double")
    assert rows.where(F.abs(training_time(F.col("share"), points) - F.col("time")) > 2e-3).count() == 0


def test_mix_meets_targets(spark, monkeypatch):
    monkeypatch.setattr(curriculum, "SLICE_ROWS", 100)
    rng = random.Random(1)
    rows = [(i, " ".join(["w"] * rng.randint(0, 30)), rng.choice(["a", "b", "b", "b", "b", "c", None]), 0) for i in range(2000)]
    rows += [(1, None, "a", 1), (None, "x y", "d", 1), (5, "same row", "b", 1), (5, "same row", "b", 1)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, source string, size int")
    got = mix_sources(docs.repartition(5)).collect()
    assert len(got) == len(rows) and all(len(r.times) <= 3 and r["size"] == len((r.text or "").split()) for r in got)
    for source in {r.source for r in got}:
        own = [r for r in got if r.source == source]
        assert abs(sum(r["size"] * len(r.times) for r in own) - own[0].target) <= 30
        assert own[0].source_size == sum(r["size"] for r in own)
    again = mix_sources(docs.repartition(2, "text")).collect()
    assert sorted(map(str, got)) == sorted(map(str, again))
    ordered = in_training_order(mix_sources(docs)).collect()
    assert [r.position for r in ordered] == sorted(r.position for r in ordered)
    # The first schedule's source is rarer early than late.
    half = [r.source == "a" for r in ordered]
    assert sum(half[: len(half) // 2]) < sum(half[len(half) // 2 :])
    assert mix_sources(docs.limit(0)).count() == 0
