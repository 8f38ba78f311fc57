"""The three raw feeds of the company / review / policy warehouse.

Every feed row carries ``line_no`` (its position in the feed; a greater
``line_no`` is a later line) and ``landed_at``.  Business fields are raw text.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampNTZType

COMPANY_FIELDS = ("company_id", "name", "industry", "city", "created_at")
REVIEW_FIELDS = ("event_id", "company_id", "rating", "review_date", "channel")
POLICY_FIELDS = ("policy_id", "company_id", "premium_amount", "start_date", "status")

# Keys read from each company JSON line; every value is taken as text.
COMPANY_LINE_SCHEMA = StructType([StructField(k, StringType(), True) for k in COMPANY_FIELDS])

_FEED_HEAD = [
    StructField("line_no", LongType(), False),
    StructField("landed_at", TimestampNTZType(), False),
]
REVIEW_FEED_SCHEMA = StructType(_FEED_HEAD + [StructField(k, StringType(), True) for k in REVIEW_FIELDS])
POLICY_FEED_SCHEMA = StructType(_FEED_HEAD + [StructField(k, StringType(), True) for k in POLICY_FIELDS])
COMPANY_FEED_SCHEMA = StructType(_FEED_HEAD + [StructField("line", StringType(), False)])


def spread(df: DataFrame) -> DataFrame:
    """Round-robin an input that scans as fewer partitions than the cluster's cores.

    A feed delivered as one large Parquet row group scans in a single task, and
    every per-row parse would then run on one core.  Inputs that already scan
    in parallel are returned unchanged, so large feeds pay no extra shuffle.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores) if df.rdd.getNumPartitions() < cores else df


def parse_company_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Bronze companies: one row per feed line with the five keys as raw text.

    The JSON is parsed with a declared all-text schema in FAILFAST mode, so a
    malformed line fails the job instead of silently becoming an all-null row.
    Padding, case and Unicode are kept, escapes are decoded, missing keys and
    JSON nulls give null, and other keys are ignored.
    """
    parsed = F.from_json(F.col(line_col), COMPANY_LINE_SCHEMA, {"mode": "FAILFAST"})
    return lines.select(
        "line_no", "landed_at", *(parsed.getField(k).alias(k) for k in COMPANY_FIELDS)
    )


def _landed(since: dt.datetime | None, until: dt.datetime | None) -> Column:
    # A wall-clock time, compared with ``landed_at`` without any time zone.
    moment = lambda t: F.lit(t.isoformat(sep=" ")).cast("timestamp_ntz")
    within = F.lit(True)
    if since:
        within = within & (F.col("landed_at") >= moment(since))
    if until:
        within = within & (F.col("landed_at") < moment(until))
    return within


@dataclass(frozen=True)
class Feeds:
    """The three raw feeds as DataFrames (``company_lines`` holds unparsed JSON lines)."""

    company_lines: DataFrame
    review_feed: DataFrame
    policy_feed: DataFrame

    @classmethod
    def from_parquet(cls, spark: SparkSession, folder: str) -> "Feeds":
        """Read ``company_lines``, ``review_feed`` and ``policy_feed`` Parquet tables from a folder."""
        root = folder.rstrip("/")
        return cls(
            company_lines=spread(spark.read.schema(COMPANY_FEED_SCHEMA).parquet(f"{root}/company_lines.parquet")),
            review_feed=spread(spark.read.schema(REVIEW_FEED_SCHEMA).parquet(f"{root}/review_feed.parquet")),
            policy_feed=spread(spark.read.schema(POLICY_FEED_SCHEMA).parquet(f"{root}/policy_feed.parquet")),
        )

    def landed(self, since: dt.datetime | None = None, until: dt.datetime | None = None) -> "Feeds":
        """The lines that landed from ``since`` on and before ``until`` (UTC)."""
        return self._where(_landed(since, until))

    def without(self, since: dt.datetime, until: dt.datetime) -> "Feeds":
        """The lines that landed before ``since`` or from ``until`` on (UTC)."""
        return self._where(~_landed(since, until))

    def _where(self, condition: Column) -> "Feeds":
        return Feeds(*(feed.where(condition) for feed in (self.company_lines, self.review_feed, self.policy_feed)))

    @property
    def bronze_companies(self) -> DataFrame:
        return parse_company_lines(self.company_lines)
