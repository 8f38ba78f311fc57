"""Landing and Bronze ingestion of the raw feeds as files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratum.sources.feeds import COMPANY_LINE_SCHEMA, POLICY_FEED_SCHEMA, REVIEW_FEED_SCHEMA, Feeds
from stratum.sources.files import (
    read_csv_feed,
    read_jsonl_feed,
    write_csv,
    write_jsonl,
    write_table,
    write_text_lines,
)


def land_raw_feeds(spark: SparkSession, feeds: Feeds, landing_root: str) -> DataFrame:
    """Write companies and reviews as JSON Lines and policies as headed CSV, in line_no order.

    Company lines are written exactly as received; review rows become one JSON
    object per line with every field (nulls explicit); policies keep padding and
    distinguish null from empty text.  Returns (feed, records) counted from the
    written files.
    """
    write_text_lines(feeds.company_lines.orderBy("line_no").select("line"), f"{landing_root}/companies")
    write_jsonl(feeds.review_feed.orderBy("line_no").select(*REVIEW_FEED_SCHEMA.fieldNames()), f"{landing_root}/reviews")
    write_csv(feeds.policy_feed.orderBy("line_no").select(*POLICY_FEED_SCHEMA.fieldNames()), f"{landing_root}/policies")
    landed = read_landed(spark, landing_root)
    frames = [
        df.agg(F.count("*").cast("bigint").alias("records")).select(F.lit(name).alias("feed"), "records")
        for name, df in landed.items()
    ]
    return frames[0].unionByName(frames[1]).unionByName(frames[2])


def read_landed(spark: SparkSession, landing_root: str) -> dict[str, DataFrame]:
    """The landed files read back with declared schemas; ``_seq`` orders each feed as written."""
    return {
        "company_lines": read_jsonl_feed(spark, f"{landing_root}/companies", COMPANY_LINE_SCHEMA),
        "review_feed": read_jsonl_feed(spark, f"{landing_root}/reviews", REVIEW_FEED_SCHEMA),
        "policy_feed": read_csv_feed(spark, f"{landing_root}/policies", POLICY_FEED_SCHEMA),
    }


def ingest_company_feed(feeds: Feeds, bronze_path: str | None = None) -> DataFrame:
    """Bronze companies parsed from the JSON lines; written to ``bronze_path`` when given."""
    bronze = feeds.bronze_companies
    if bronze_path is None:
        return bronze
    write_table(bronze, bronze_path)
    return bronze.sparkSession.read.parquet(bronze_path)
