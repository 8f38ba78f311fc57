"""Audits of the raw feeds: profiles, orphans, duplicates, lateness and channel spellings."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stratum.functions import parse_number, parse_utc_timestamp, strip_text, token
from stratum.operators.cleaning import conform_domain
from stratum.plans.silver import POLICY_STATUSES, UNKNOWN_STATUS, clean_company_id
from stratum.sources.feeds import COMPANY_FIELDS, POLICY_FIELDS, REVIEW_FIELDS, Feeds


def _profile(df: DataFrame, feed: str, fields) -> DataFrame:
    """Count each distinct value of a field once, field by field.

    The per-value counts aggregate partially before the shuffle, the strip
    checks then run once per distinct value rather than once per row, and a
    second small aggregation folds the values into one row.  A task reads one
    column and holds the distinct values of that column only.
    """
    return reduce(DataFrame.unionByName, [_profile_field(df, feed, c) for c in fields])


def _profile_field(df: DataFrame, feed: str, field: str) -> DataFrame:
    per_value = df.groupBy(F.col(field).cast("string").alias("value")).agg(F.count("*").alias("n"))
    stripped = strip_text("value")
    present = F.col("value").isNotNull()
    rows = lambda which: F.coalesce(F.sum(F.when(which, F.col("n"))), F.lit(0)).cast("bigint")
    # Without grouping there is a row even for a feed without any.
    return per_value.agg(
        rows(F.lit(True)).alias("row_count"),
        rows(~present).alias("null_count"),
        rows(present & (stripped == "")).alias("blank_count"),
        rows(present & (stripped != F.col("value"))).alias("padded_count"),
        F.count("value").cast("bigint").alias("distinct_count"),
    ).select(F.lit(feed).alias("feed"), F.lit(field).alias("column_name"), "*")


def bronze_profile(feeds: Feeds) -> DataFrame:
    """Per feed field: rows, nulls, blanks, padded values and exact distinct raw values."""
    return (
        _profile(feeds.bronze_companies, "company_lines", COMPANY_FIELDS)
        .unionByName(_profile(feeds.review_feed, "review_feed", REVIEW_FIELDS))
        .unionByName(_profile(feeds.policy_feed, "policy_feed", POLICY_FIELDS))
    )


def orphan_company_ids(feeds: Feeds, silver_companies: DataFrame) -> DataFrame:
    """Cleaned company ids referenced by reviews or policies but absent from Silver companies."""
    known = silver_companies.select("company_id").distinct()
    frames = []
    for name, df in (("review_feed", feeds.review_feed), ("policy_feed", feeds.policy_feed)):
        ids = df.select(clean_company_id("company_id").alias("company_id")).where(F.col("company_id").isNotNull())
        per_id = ids.groupBy("company_id").agg(F.count("*").cast("bigint").alias("rows"))
        frames.append(per_id.join(known, "company_id", "left_anti").select(F.lit(name).alias("feed"), "company_id", "rows"))
    return frames[0].unionByName(frames[1])


def duplicate_event_report(review_feed: DataFrame) -> DataFrame:
    """Events on two or more distinct lines, with whether their stripped raw ratings disagree.

    Nearly all events stand on one line.  They are told apart by their neighbours in
    the order of ids, which needs less memory than a table of all lines, so only
    lines of the others are counted.
    """
    lines = review_feed.select(
        "line_no", strip_text("event_id").alias("event_id"), strip_text("rating").alias("rating")
    ).where(F.col("event_id").isNotNull())
    of_event = Window.partitionBy("event_id").orderBy("line_no")
    lines = lines.withColumn("_before", F.lag("line_no").over(of_event)).withColumn("_after", F.lead("line_no").over(of_event))
    # Rows repeated under one line_no are identical copies: the first is kept.
    first = F.col("_before").isNull() | (F.col("_before") != F.col("line_no"))
    shared = lines.where(first & F.coalesce("_before", "_after").isNotNull())
    per_event = shared.groupBy("event_id").agg(
        F.count("*").cast("bigint").alias("copies"),
        F.min("line_no").alias("first_line_no"),
        F.max("line_no").alias("last_line_no"),
        F.count_distinct("rating").alias("_ratings"),
        F.count_if(F.col("rating").isNull()).alias("_nulls"),
    )
    # A null rating is its own value next to the distinct non-null texts.
    values = F.col("_ratings") + F.when(F.col("_nulls") > 0, 1).otherwise(0)
    return per_event.where(F.col("copies") >= 2).select(
        "event_id", "copies", "first_line_no", "last_line_no", (values > 1).alias("ratings_differ")
    )


def late_arrivals(review_feed: DataFrame, late_hours: int = 48) -> DataFrame:
    """Per landing date: rows with a parseable review date, rows landing over ``late_hours`` late, largest delay in days."""
    rows = review_feed.select("line_no", "landed_at", "review_date").distinct().select(
        "landed_at", parse_utc_timestamp("review_date").alias("_reviewed")
    ).where(F.col("_reviewed").isNotNull())
    delay_s = F.timestamp_diff("MICROSECOND", F.col("_reviewed"), F.col("landed_at")) / 1_000_000
    rows = rows.select(F.col("landed_at").cast("date").alias("landed_date"), delay_s.alias("_delay"))
    return rows.groupBy("landed_date").agg(
        F.count("*").cast("bigint").alias("rows"),
        F.count_if(F.col("_delay") > late_hours * 3600).cast("bigint").alias("late_rows"),
        F.floor(F.max("_delay") / 86400).cast("bigint").alias("max_delay_days"),
    )


def channel_normalization_map(review_feed: DataFrame) -> DataFrame:
    """Each raw channel spelling (null as one row), its cleaned channel and row count."""
    return review_feed.groupBy(F.col("channel").alias("raw_channel")).agg(F.count("*").cast("bigint").alias("rows")).select(
        "raw_channel", token("raw_channel").alias("cleaned_channel"), "rows"
    )


def late_policy_arrivals(policy_feed: DataFrame, late_days: int = 5) -> DataFrame:
    """Per landing date: policy rows with a parseable start, rows landing over ``late_days`` after
    their start, and the largest delay in whole days."""
    rows = policy_feed.select("line_no", "landed_at", "start_date").distinct().select(
        "landed_at", parse_utc_timestamp("start_date").alias("_start")
    ).where(F.col("_start").isNotNull())
    delay_s = F.timestamp_diff("MICROSECOND", F.col("_start"), F.col("landed_at")) / 1_000_000
    rows = rows.select(F.col("landed_at").cast("date").alias("landed_date"), delay_s.alias("_delay"))
    return rows.groupBy("landed_date").agg(
        F.count("*").cast("bigint").alias("rows"),
        F.count_if(F.col("_delay") > late_days * 86400).cast("bigint").alias("late_rows"),
        F.floor(F.max("_delay") / 86400).cast("bigint").alias("max_delay_days"),
    )


def policy_status_transitions(policy_feed: DataFrame) -> DataFrame:
    """For policies delivered on two or more lines: how the conformed status of the first
    line relates to that of the last line, counted per (first_status, last_status).

    ``min_by``/``max_by`` aggregate partially before the shuffle, so a policy
    re-sent very many times still costs one row per task.
    """
    lines = policy_feed.select(
        "line_no",
        strip_text("policy_id").alias("policy_id"),
        conform_domain(F.lower(strip_text("status")), POLICY_STATUSES, UNKNOWN_STATUS).alias("status"),
    ).where(F.col("policy_id").isNotNull()).distinct()
    per_policy = lines.groupBy("policy_id").agg(
        F.count("*").alias("copies"),
        F.min_by("status", "line_no").alias("first_status"),
        F.max_by("status", "line_no").alias("last_status"),
    ).where(F.col("copies") >= 2)
    return per_policy.groupBy("first_status", "last_status").agg(F.count("*").cast("bigint").alias("policies"))


def review_resend_rating_changes(review_feed: DataFrame) -> DataFrame:
    """For events on two or more lines: how often each first rating became each last rating.

    Ratings are cleaned as in Silver; a missing or invalid one is null, a value of its own.
    """
    stars = parse_number("rating")
    lines = review_feed.select(
        "line_no", strip_text("event_id").alias("event_id"), F.when(stars.between(1, 5), stars).cast("tinyint").alias("rating")
    ).where(F.col("event_id").isNotNull())
    per_event = lines.groupBy("event_id").agg(
        F.min_by("rating", "line_no").alias("first_rating"), F.max_by("rating", "line_no").alias("last_rating"),
        (F.min("line_no") < F.max("line_no")).alias("sent_again"),
    ).where("sent_again")
    return per_event.groupBy("first_rating", "last_rating").agg(F.count("*").cast("bigint").alias("event_count"))
