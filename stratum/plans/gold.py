"""Gold layer: the star schema and its quality gate.

Four dimensions (calendar, Type 2 company, channel lookup, status lookup) and
two facts (reviews, policy premiums) joined by integer surrogate keys.  Keys
are dense and reassigned on every build, so the six tables are built and
published together.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stratum.functions import date_key
from stratum.operators.calendar import date_dimension
from stratum.operators.joins import lookup_join, point_in_time_join
from stratum.operators.keys import dense_keys, lookup_dimension
from stratum.operators.quality import missing_references, null_counts
from stratum.operators.scd2 import scd2_versions

GOLD_TABLES = ("dim_date", "dim_company", "dim_channel", "dim_policy_status", "fact_review", "fact_policy_premium")


@dataclass(frozen=True)
class Silver:
    companies: DataFrame
    reviews: DataFrame
    policies: DataFrame


@dataclass(frozen=True)
class Gold:
    dim_date: DataFrame
    dim_company: DataFrame
    dim_channel: DataFrame
    dim_policy_status: DataFrame
    fact_review: DataFrame
    fact_policy_premium: DataFrame

    def tables(self) -> dict[str, DataFrame]:
        return {name: getattr(self, name) for name in GOLD_TABLES}


def fact_dates(silver: Silver) -> DataFrame:
    """UTC calendar dates of every Silver review and policy (one column, ``date``)."""
    return silver.reviews.select(F.col("review_date").cast("date").alias("date")).unionByName(
        silver.policies.select(F.col("start_date").cast("date").alias("date"))
    )


def backdate_floor(silver: Silver) -> Column:
    """Earliest review or policy date, as a scalar subquery (null when there are none)."""
    return fact_dates(silver).agg(F.min("date")).scalar()


def build_dim_date(silver: Silver) -> DataFrame:
    return date_dimension(fact_dates(silver), "date")


def build_dim_company(silver: Silver) -> DataFrame:
    """Type 2 company dimension keyed by (company_id, valid_from, snapshot order)."""
    versions = scd2_versions(
        silver.companies,
        key="company_id",
        tracked=["name", "city", "industry"],
        effective="created_at",
        order_col="line_no",
        floor=backdate_floor(silver),
    )
    keyed = dense_keys(versions, ["company_id", "valid_from", "_ts", "_seq"], "company_key", key_type="int")
    return keyed.select(
        "company_key", "company_id", "name", "city", "industry", "valid_from", "valid_to", "is_current"
    )


def build_dim_channel(silver: Silver) -> DataFrame:
    return lookup_dimension(silver.reviews, "channel", "channel_key", "channel_name")


def build_dim_policy_status(silver: Silver) -> DataFrame:
    return lookup_dimension(silver.policies, "status", "status_key", "status")


def _company_versions(dim_company: DataFrame) -> DataFrame:
    return dim_company.select("company_key", "company_id", "valid_from", "valid_to")


# A company with more than this share of a fact's rows has its rows salted
# across shuffle partitions in the point-in-time join.
HOT_COMPANY_SHARE = 0.02


def build_fact_review(silver: Silver, dim_company: DataFrame, dim_channel: DataFrame) -> DataFrame:
    """Each Silver review with the company version valid on its day; review_key in event_id order.

    Intervals from ``scd2_versions`` are disjoint (a same-day earlier version has
    an empty interval), so at most one version matches and no pick is needed.
    """
    reviews = silver.reviews.withColumn("_day", F.col("review_date").cast("date"))
    matched = point_in_time_join(reviews, _company_versions(dim_company), "company_id", "_day", ["company_key"],
                                 hot_share=HOT_COMPANY_SHARE)
    with_channel = lookup_join(matched, dim_channel, "channel", "channel_name", ["channel_key"])
    fact = with_channel.select(
        "event_id",
        date_key("_day").cast("bigint").alias("date_key"),
        F.col("company_key").cast("bigint").alias("company_key"),
        F.col("channel_key").cast("bigint").alias("channel_key"),
        "rating",
    )
    return dense_keys(fact, ["event_id"], "review_key", key_type="bigint")


def build_fact_policy_premium(silver: Silver, dim_company: DataFrame, dim_status: DataFrame) -> DataFrame:
    """Each Silver policy with the company version valid at its start day; no surrogate key."""
    policies = silver.policies.withColumn("_day", F.col("start_date").cast("date"))
    matched = point_in_time_join(policies, _company_versions(dim_company), "company_id", "_day", ["company_key"],
                                 hot_share=HOT_COMPANY_SHARE)
    with_status = lookup_join(matched, dim_status, "status", "status", ["status_key"])
    return with_status.select(
        "policy_id",
        date_key("_day").cast("bigint").alias("date_key"),
        F.col("company_key").cast("bigint").alias("company_key"),
        F.col("status_key").cast("bigint").alias("status_key"),
        "premium_amount",
    )


def build_gold(silver: Silver) -> Gold:
    """Build the six Gold tables (dimension keys are staged on shared storage)."""
    dim_company = build_dim_company(silver)
    dim_channel = build_dim_channel(silver)
    dim_status = build_dim_policy_status(silver)
    return Gold(
        dim_date=build_dim_date(silver),
        dim_company=dim_company,
        dim_channel=dim_channel,
        dim_policy_status=dim_status,
        fact_review=build_fact_review(silver, dim_company, dim_channel),
        fact_policy_premium=build_fact_policy_premium(silver, dim_company, dim_status),
    )


def quality_gate(gold: Gold) -> DataFrame:
    """(check, table_name, column_name, violations): null fact keys and unresolved company/date keys.

    Reviews and policies without a valid company version are already dropped
    by the point-in-time join, so they cannot show up here as null keys;
    backdating each company's first version is what keeps them in the facts.
    """
    nulls = [
        null_counts(gold.fact_review, "fact_review", ["date_key", "company_key", "channel_key"]),
        null_counts(gold.fact_policy_premium, "fact_policy_premium", ["date_key", "company_key", "status_key"]),
    ]
    refs = []
    for table, fact in (("fact_review", gold.fact_review), ("fact_policy_premium", gold.fact_policy_premium)):
        for col, dim, dim_col in (("date_key", gold.dim_date, "date_key"), ("company_key", gold.dim_company, "company_key")):
            refs.append(
                missing_references(fact, col, dim, dim_col).select(
                    F.lit(table).alias("table_name"), F.lit(col).alias("column_name"), "violations"
                )
            )
    out = [n.select(F.lit("not_null").alias("check"), "*") for n in nulls]
    out += [r.select(F.lit("foreign_key").alias("check"), "*") for r in refs]
    result = out[0]
    for frame in out[1:]:
        result = result.unionByName(frame)
    return result
