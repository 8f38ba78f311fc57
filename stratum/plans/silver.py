"""Silver layer: typed, cleaned company snapshots, reviews and policies.

Order of work matters: each feed is normalised per row, then deduplicated to
the last copy (greatest ``line_no``), and only then validated.  An event whose
last copy is invalid therefore disappears even when an earlier copy was valid.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stratum.functions import fullmatch, parse_number, parse_utc_timestamp, strip_text, token
from stratum.operators.cleaning import conform_domain, distinct_last, keep_last, require_parent

COMPANY_ID_PATTERN = r"C[0-9]{6}"
COMPANY_COLUMNS = ["company_id", "name", "industry", "city", "created_at"]
REVIEW_COLUMNS = ["event_id", "company_id", "rating", "review_date", "channel"]
POLICY_COLUMNS = ["policy_id", "company_id", "premium_amount", "start_date", "status"]

# Policy statuses kept as they are; any other value (null included) becomes 'unknown'.
POLICY_STATUSES = ("active", "lapsed", "cancelled", "pending")
UNKNOWN_STATUS = "unknown"

LINES_PER_BLOCK = 1_000_000


def clean_company_id(c) -> F.Column:
    return F.upper(strip_text(c))


# --------------------------------------------------------------------------- companies


def normalize_companies(bronze: DataFrame, *others: str) -> DataFrame:
    """Per-line cleaning of Bronze companies (no row dropped).

    Id stripped then upper-cased; a null name becomes 'Unknown Company' and a
    null industry or city 'Unknown', then all three are stripped (a blank value
    stays empty); created_at parsed to UTC.  ``others`` are kept as they are.
    """
    return bronze.select(
        "line_no",
        *others,
        clean_company_id("company_id").alias("company_id"),
        strip_text(F.coalesce(F.col("name"), F.lit("Unknown Company"))).alias("name"),
        strip_text(F.coalesce(F.col("industry"), F.lit("Unknown"))).alias("industry"),
        strip_text(F.coalesce(F.col("city"), F.lit("Unknown"))).alias("city"),
        parse_utc_timestamp("created_at").alias("created_at"),
    )


def clean_companies(bronze: DataFrame, *by: str) -> DataFrame:
    """Silver companies: distinct valid snapshots, history kept.

    Keeps ids that are exactly 'C' and six ASCII digits and a parseable
    created_at; snapshots equal in all five fields collapse to one row carrying
    their greatest ``line_no``, which later orders same-time snapshots.  With ``by``,
    they do so for each value of these columns, which are kept.
    """
    rows = normalize_companies(bronze, *by)
    valid = rows.where(fullmatch("company_id", COMPANY_ID_PATTERN) & F.col("created_at").isNotNull())
    return distinct_last(valid, [*COMPANY_COLUMNS, *by], "line_no").select(*COMPANY_COLUMNS, "line_no", *by)


def rejected_companies(bronze: DataFrame, silver: DataFrame) -> DataFrame:
    """Every company line that is not the carried line of a Silver snapshot, with the reason."""
    rows = normalize_companies(bronze)
    kept = silver.select(F.col("line_no").alias("_kept"))
    dropped = rows.join(kept, rows["line_no"] == kept["_kept"], "left_anti")
    reason = (
        F.when(~F.coalesce(fullmatch("company_id", COMPANY_ID_PATTERN), F.lit(False)), F.lit("bad_id"))
        .when(F.col("created_at").isNull(), F.lit("bad_created_at"))
        .otherwise(F.lit("duplicate"))
    )
    return dropped.select("line_no", "company_id", reason.alias("reason"))


# --------------------------------------------------------------------------- reviews


def _review_ids(feed: DataFrame) -> DataFrame:
    """Feed rows with the event id stripped (case kept); other fields still raw."""
    return feed.select(
        "line_no", strip_text("event_id").alias("event_id"), "company_id", "rating", "review_date", "channel"
    )


def _review_fields(rows: DataFrame) -> DataFrame:
    """Parse the raw review fields of rows whose id is already stripped."""
    return rows.select(
        "line_no",
        "event_id",
        clean_company_id("company_id").alias("company_id"),
        parse_number("rating").alias("rating"),
        parse_utc_timestamp("review_date").alias("review_date"),
        token("channel").alias("channel"),
    )


def normalize_reviews(feed: DataFrame) -> DataFrame:
    """Per-row cleaning of the review feed (no row dropped)."""
    return _review_fields(_review_ids(feed))


def valid_review() -> F.Column:
    present = F.col("company_id").isNotNull() & F.col("rating").isNotNull()
    present = present & F.col("review_date").isNotNull() & F.col("channel").isNotNull()
    return present & F.col("rating").between(1, 5)


def latest_reviews(feed: DataFrame) -> DataFrame:
    """Normalised reviews reduced to the last copy of each event (unvalidated).

    Fields are parsed before the dedupe shuffle: the window then separates the
    parse from the validation filters, so each parse runs once per row instead
    of once per reference in the filters and the output.
    """
    rows = normalize_reviews(feed).where(F.col("event_id").isNotNull())
    return keep_last(rows, ["event_id"], "line_no")


def validate_reviews(latest: DataFrame, company_ids: DataFrame) -> DataFrame:
    """Validate last copies: all fields present, rating 1..5, company known; rating truncated."""
    valid = require_parent(latest.where(valid_review()), company_ids, "company_id")
    return valid.select(
        "event_id", "company_id", F.col("rating").cast("tinyint").alias("rating"), "review_date", "channel"
    )


def clean_reviews(feed: DataFrame, companies: DataFrame) -> DataFrame:
    """Silver reviews: one row per event_id, checked against cleaned company ids."""
    return validate_reviews(latest_reviews(feed), companies.select("company_id"))


def _tag_lines(rows: DataFrame, key: str, companies: DataFrame) -> DataFrame:
    """Distinct normalised feed lines; ``_superseded`` where a later line has the same id, ``_cid`` null for unknown companies.

    The feed is read once.  The last line of an id is looked for among
    ``LINES_PER_BLOCK`` lines first, then among the last ones of all blocks, so an
    id repeated on very many lines is spread over as many tasks as it has blocks.
    Lines already known to be superseded and lines without an id are groups of
    their own in the second step.
    """
    alone = F.when(F.col(key).isNull(), F.col("line_no"))
    lines = rows.withColumn("_block", F.coalesce(alone, F.floor(F.col("line_no") / LINES_PER_BLOCK)))
    in_block = Window.partitionBy(key, "_block").orderBy(F.col("line_no").desc())
    lines = lines.withColumn("_later", F.lag("line_no").over(in_block))
    # Lines repeated under one line_no are identical copies and stand next to each other.
    lines = lines.where(F.col("_later").isNull() | (F.col("_later") != F.col("line_no")))
    lines = lines.withColumn("_alone", F.when(F.col("_later").isNotNull(), F.col("line_no")).otherwise(alone))
    over_blocks = Window.partitionBy(key, "_alone").orderBy(F.col("line_no").desc())
    lines = lines.withColumn("_superseded", F.coalesce("_later", F.lag("line_no").over(over_blocks)).isNotNull())
    # At most a million ids of seven characters: the id pattern allows no more.  Broadcast,
    # they leave the rows of a company with very many in place.
    ids = F.broadcast(companies.select(F.col("company_id").alias("_cid")).distinct())
    return lines.join(ids, F.col("company_id") == F.col("_cid"), "left")


def review_outcomes(feed: DataFrame, companies: DataFrame) -> DataFrame:
    """Every distinct review line, cleaned, with ``reason`` null for the kept copy of a Silver review.

    Reasons, first that applies: missing_id, superseded (a later line has the
    same id), missing_field, rating_out_of_range, unknown_company.  Silver
    reviews and the quarantine both come from this one pass over the feed.
    """
    tagged = _tag_lines(normalize_reviews(feed), "event_id", companies)
    present = (
        F.col("company_id").isNotNull() & F.col("rating").isNotNull()
        & F.col("review_date").isNotNull() & F.col("channel").isNotNull()
    )
    reason = (
        F.when(F.col("event_id").isNull(), F.lit("missing_id"))
        .when(F.col("_superseded"), F.lit("superseded"))
        .when(~present, F.lit("missing_field"))
        .when(~F.col("rating").between(1, 5), F.lit("rating_out_of_range"))
        .when(F.col("_cid").isNull(), F.lit("unknown_company"))
    )
    return tagged.select(
        "line_no", "event_id", "company_id", F.col("rating").try_cast("tinyint").alias("rating"), "review_date",
        "channel", reason.alias("reason"),
    )


def rejected_reviews(feed: DataFrame, companies: DataFrame) -> DataFrame:
    """Every distinct review line that is not the kept copy of a Silver review, with the reason."""
    return rejected_lines(review_outcomes(feed, companies), "event_id")


def kept_lines(outcomes: DataFrame, columns) -> DataFrame:
    return outcomes.where(F.col("reason").isNull()).select(*columns)


def rejected_lines(outcomes: DataFrame, key: str) -> DataFrame:
    return outcomes.where(F.col("reason").isNotNull()).select("line_no", key, "reason")


# --------------------------------------------------------------------------- policies


def _policy_ids(feed: DataFrame) -> DataFrame:
    return feed.select(
        "line_no", strip_text("policy_id").alias("policy_id"), "company_id", "premium_amount", "start_date", "status"
    )


def _policy_fields(rows: DataFrame) -> DataFrame:
    """Parse the raw policy fields; status is stripped and lower-cased with no '_' rewrite."""
    return rows.select(
        "line_no",
        "policy_id",
        clean_company_id("company_id").alias("company_id"),
        parse_number("premium_amount").alias("premium_amount"),
        parse_utc_timestamp("start_date").alias("start_date"),
        F.lower(strip_text("status")).alias("status"),
    )


def normalize_policies(feed: DataFrame) -> DataFrame:
    """Per-row cleaning of the policy feed (no row dropped)."""
    return _policy_fields(_policy_ids(feed))


def valid_policy() -> F.Column:
    present = F.col("company_id").isNotNull() & F.col("premium_amount").isNotNull() & F.col("start_date").isNotNull()
    return present & (F.col("premium_amount") > 0)


def latest_policies(feed: DataFrame) -> DataFrame:
    """Normalised policies reduced to the last copy per policy, status conformed (unvalidated)."""
    rows = normalize_policies(feed).where(F.col("policy_id").isNotNull())
    last = keep_last(rows, ["policy_id"], "line_no")
    return last.withColumn("status", conform_domain("status", POLICY_STATUSES, UNKNOWN_STATUS))


def validate_policies(latest: DataFrame, company_ids: DataFrame) -> DataFrame:
    valid = require_parent(latest.where(valid_policy()), company_ids, "company_id")
    return valid.select(*POLICY_COLUMNS)


def clean_policies(feed: DataFrame, companies: DataFrame) -> DataFrame:
    """Silver policies: one row per policy_id, checked against cleaned company ids."""
    return validate_policies(latest_policies(feed), companies.select("company_id"))


def policy_outcomes(feed: DataFrame, companies: DataFrame) -> DataFrame:
    """Every distinct policy line, cleaned and status-conformed, with ``reason`` null for the kept copy.

    Reasons, first that applies: missing_id, superseded, missing_field,
    non_positive_premium, unknown_company; a non-conforming status is never one.
    """
    tagged = _tag_lines(normalize_policies(feed), "policy_id", companies)
    present = F.col("company_id").isNotNull() & F.col("premium_amount").isNotNull() & F.col("start_date").isNotNull()
    reason = (
        F.when(F.col("policy_id").isNull(), F.lit("missing_id"))
        .when(F.col("_superseded"), F.lit("superseded"))
        .when(~present, F.lit("missing_field"))
        .when(F.col("premium_amount") <= 0, F.lit("non_positive_premium"))
        .when(F.col("_cid").isNull(), F.lit("unknown_company"))
    )
    return tagged.select(
        "line_no", "policy_id", "company_id", "premium_amount", "start_date",
        conform_domain("status", POLICY_STATUSES, UNKNOWN_STATUS).alias("status"), reason.alias("reason"),
    )


def rejected_policies(feed: DataFrame, companies: DataFrame) -> DataFrame:
    """Every distinct policy line that is not the kept copy of a Silver policy, with the reason."""
    return rejected_lines(policy_outcomes(feed, companies), "policy_id")
