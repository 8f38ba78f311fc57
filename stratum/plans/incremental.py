"""Incremental loads of Silver tables.

Silver reviews are stored as the latest normalised row per event together
with its ``line_no`` and a validity flag, so later loads can be compared line
by line: per event the greatest ``line_no`` over all loads decides, and only
that row is validated.  A latest row that fails validation removes the event
from the Silver view, and an older line arriving later never replaces it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratum.operators.cleaning import conform_domain
from stratum.operators.upsert import LatestByKey
from stratum.plans.silver import (
    COMPANY_COLUMNS,
    POLICY_COLUMNS,
    POLICY_STATUSES,
    UNKNOWN_STATUS,
    valid_policy,
    valid_review,
    clean_companies,
    normalize_policies,
    normalize_reviews,
)


def _ntz(moment: dt.datetime) -> F.Column:
    """A wall-clock timestamp literal compared with ``landed_at`` without any time zone."""
    return F.lit(moment.isoformat(sep=" ")).cast("timestamp_ntz")


def _flag_known(rows: DataFrame, company_ids: DataFrame) -> DataFrame:
    # At most a million ids of seven characters: the id pattern allows no more.  Broadcast,
    # they leave the rows of a company with very many in place.
    ids = F.broadcast(company_ids.select(F.col("company_id").alias("_cid")).distinct())
    return rows.join(ids, rows["company_id"] == ids["_cid"], "left").withColumn("_known", F.col("_cid").isNotNull()).drop("_cid")


def review_changes(feed_rows: DataFrame, company_ids: DataFrame) -> DataFrame:
    """Normalised review rows with ``_valid``: the per-row part of Silver reviews."""
    rows = normalize_reviews(feed_rows).where(F.col("event_id").isNotNull())
    flagged = _flag_known(rows, company_ids)
    return flagged.withColumn("_valid", valid_review() & F.col("_known")).drop("_known")


def policy_changes(feed_rows: DataFrame, company_ids: DataFrame) -> DataFrame:
    """Normalised, status-conformed policy rows with ``_valid``."""
    rows = normalize_policies(feed_rows).where(F.col("policy_id").isNotNull())
    rows = rows.withColumn("status", conform_domain("status", POLICY_STATUSES, UNKNOWN_STATUS))
    flagged = _flag_known(rows, company_ids)
    return flagged.withColumn("_valid", valid_policy() & F.col("_known")).drop("_known")


def silver_review_view(stored: DataFrame) -> DataFrame:
    return stored.where("_valid").select(
        "event_id", "company_id", F.col("rating").cast("tinyint").alias("rating"), "review_date", "channel"
    )


def silver_policy_view(stored: DataFrame) -> DataFrame:
    return stored.where("_valid").select(*POLICY_COLUMNS)


def review_table(spark: SparkSession, path: str) -> LatestByKey:
    return LatestByKey(spark, path, ["event_id"], "line_no")


def policy_table(spark: SparkSession, path: str) -> LatestByKey:
    return LatestByKey(spark, path, ["policy_id"], "line_no")


def merge_silver_reviews(spark: SparkSession, review_feed: DataFrame, company_ids: DataFrame, path: str,
                         cutoff: dt.datetime) -> DataFrame:
    """Build Silver reviews from rows landed before ``cutoff``, then merge the later rows in."""
    table = review_table(spark, path)
    table.merge(review_changes(review_feed.where(F.col("landed_at") < _ntz(cutoff)), company_ids))
    table.merge(review_changes(review_feed.where(F.col("landed_at") >= _ntz(cutoff)), company_ids))
    return silver_review_view(table.read())


def append_company_snapshots(spark: SparkSession, bronze_companies: DataFrame, path: str,
                             cutoff: dt.datetime) -> DataFrame:
    """Silver companies from lines landed before ``cutoff``, then later snapshots appended.

    A snapshot equal in all five fields to a stored one is not added again; the
    stored row keeps the greatest ``line_no``.  Rerunning a batch adds nothing.
    """
    table = LatestByKey(spark, path, COMPANY_COLUMNS, "line_no")
    table.merge(clean_companies(bronze_companies.where(F.col("landed_at") < _ntz(cutoff))))
    table.merge(clean_companies(bronze_companies.where(F.col("landed_at") >= _ntz(cutoff))))
    return table.read().select(*COMPANY_COLUMNS, "line_no")
