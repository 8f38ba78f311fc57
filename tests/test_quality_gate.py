import datetime as dt

import pytest
from pyspark.sql import functions as F

from feeds import GOLDEN_COMPANIES, GOLDEN_POLICIES, GOLDEN_REVIEWS, feeds
from stratum.operators.quality import (
    QualityGateError,
    current_versions,
    enforce,
    interval_gaps,
    missing_references,
    null_counts,
    repeated_values,
)
from stratum.plans import refresh
from stratum.session import scratch_path

D = dt.date


def test_missing_reference_counts_distinct_keys(spark):
    fact = spark.createDataFrame([(1,), (9,), (9,), (9,), (None,)], "k bigint")
    dim = spark.createDataFrame([(1,), (2,)], "k int")
    assert missing_references(fact, "k", dim, "k").first().violations == 1


def test_null_and_repeat_counts(spark):
    df = spark.createDataFrame([(1, None), (1, "a"), (2, "b"), (3, "b"), (3, "b")], "k int, v string")
    nulls = {r.column_name: r.violations for r in null_counts(df, "t", ["k", "v"]).collect()}
    assert nulls == {"k": 0, "v": 1}
    assert repeated_values(df, "k").first().violations == 2


def test_current_and_contiguity(spark):
    dim = spark.createDataFrame(
        [
            (1, "A", D(2025, 1, 1), D(2025, 1, 31), False),
            (2, "A", D(2025, 2, 1), None, True),
            (3, "B", D(2025, 1, 1), None, True),
            (4, "B", D(2025, 3, 1), None, True),  # open interval followed by another version
            (5, "C", D(2025, 1, 1), D(2024, 12, 31), False),  # empty same-day interval
            (6, "C", D(2025, 1, 1), D(2025, 1, 9), False),  # no current version
            (7, "C", D(2025, 1, 12), None, False),  # gap of two days
        ],
        "company_key int, company_id string, valid_from date, valid_to date, is_current boolean",
    )
    cur = {r.company_id: r.current_versions for r in current_versions(dim).collect()}
    assert cur == {"A": 1, "B": 2, "C": 0}
    gaps = {r.company_id: (r.versions, r.violations) for r in interval_gaps(dim).collect()}
    assert gaps == {"A": (2, 0), "B": (2, 1), "C": (3, 1)}


def test_enforce_names_failed_checks(spark):
    checks = spark.createDataFrame([("fk", 0), ("nulls", 3)], "check string, violations bigint")
    with pytest.raises(QualityGateError, match="nulls=3"):
        enforce(checks, ["check"])
    enforce(checks.where("violations = 0"), ["check"])


def test_failed_gate_publishes_nothing(spark):
    root = scratch_path(spark, "gate-test")
    refresh.silver_refresh(spark, feeds(spark, GOLDEN_COMPANIES, GOLDEN_REVIEWS, GOLDEN_POLICIES), f"{root}/silver")
    # Break the stored Silver: reviews without a channel get no channel key in the fact.
    reviews = spark.read.parquet(f"{root}/silver/reviews")
    broken = reviews.withColumn("channel", F.lit(None).cast("string"))
    broken.write.mode("overwrite").parquet(f"{root}/silver_broken/reviews")
    for t in ("companies", "policies"):
        spark.read.parquet(f"{root}/silver/{t}").write.mode("overwrite").parquet(f"{root}/silver_broken/{t}")
    with pytest.raises(QualityGateError):
        refresh.gold_refresh(spark, f"{root}/silver_broken", f"{root}/gold")
    with pytest.raises(FileNotFoundError):
        refresh.read_gold(spark, f"{root}/gold")
    counts = {r.table_name: r.row_count for r in refresh.gold_refresh(spark, f"{root}/silver", f"{root}/gold").collect()}
    assert counts["fact_review"] == 4 and counts["dim_company"] == 5


def test_resume_replaces_partial_output(spark):
    root = scratch_path(spark, "resume-test")
    refresh.silver_refresh(spark, feeds(spark, GOLDEN_COMPANIES, GOLDEN_REVIEWS, GOLDEN_POLICIES), f"{root}/silver")
    # A stopped build: one table of an unpublished run, with rows of its own.
    spark.range(3).write.parquet(f"{root}/gold/runs/stopped/dim_date")
    out = {(r.layer, r.table_name): r.row_count for r in refresh.resume_from_silver(spark, root).collect()}
    assert out[("gold", "dim_date")] == 359
    assert out[("mart", "avg_rating_by_industry")] == 3
    assert refresh.read_gold(spark, f"{root}/gold").dim_date.count() == 359
    again = {(r.layer, r.table_name): r.row_count for r in refresh.resume_from_silver(spark, root).collect()}
    assert again == out
