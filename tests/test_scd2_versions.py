"""Versions of long and of random histories, compared with a plain loop over each company."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from stratum.operators.scd2 import scd2_versions

FIRST = dt.datetime(2025, 1, 1)
SCHEMA = "company_id string, city string, industry string, created_at timestamp_ntz, line_no long"


def versions(snapshots):
    return scd2_versions(snapshots, "company_id", ["city", "industry"], "created_at", "line_no", F.lit("2020-01-01").cast("date"))


def by_loop(rows):
    out = []
    for company in {r[0] for r in rows}:
        last = {}
        for r in sorted((r for r in rows if r[0] == company), key=lambda r: (r[3], r[4])):
            last[r[3].date(), r[1], r[2]] = r
        opened = []
        for r in sorted(last.values(), key=lambda r: (r[3], r[4])):
            if not opened or opened[-1][1:3] != r[1:3]:
                opened.append(r)
        for i, r in enumerate(opened):
            end = opened[i + 1][3].date() - dt.timedelta(1) if i + 1 < len(opened) else None
            out.append((*r[:3], r[3].date() if i else min(r[3].date(), dt.date(2020, 1, 1)), end, end is None))
    return sorted(out, key=repr)


@pytest.mark.parametrize("seed", range(3))
def test_random_histories(spark, seed):
    draw = random.Random(seed)
    # Made-up histories: few values and few days, so that values return on one day and over days.
    rows = [
        (draw.choice("ABC"), draw.choice(["Oslo", "Lund", None]), draw.choice(["Retail", "Energy"]),
         FIRST + dt.timedelta(hours=draw.randrange(24 * 8)), i)
        for i in range(150)
    ]
    found = versions(spark.createDataFrame(rows, SCHEMA)).drop("_ts", "_seq").collect()
    assert sorted(map(tuple, found), key=repr) == by_loop(rows)


def test_one_long_history_is_spread_over_tasks(spark):
    lines = spark.range(20_000).select(
        F.lit("A").alias("company_id"), F.concat(F.lit("city "), "id").alias("city"), F.lit("Retail").alias("industry"),
        F.expr("timestamp_ntz'2025-01-01' + make_interval(0, 0, 0, id % 5)").alias("created_at"), F.col("id").alias("line_no"),
    )
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        tasks = versions(lines).groupBy(F.spark_partition_id()).count().collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert sum(t["count"] for t in tasks) == 20_000
    assert max(t["count"] for t in tasks) < 5_000
