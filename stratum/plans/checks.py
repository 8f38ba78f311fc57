"""Quality checks over the Gold star schema, as DataFrames of violation counts."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratum.operators.quality import (
    current_versions,
    interval_gaps,
    missing_references,
    null_counts,
    repeated_values,
    row_count_bounds,
)
from stratum.plans.gold import GOLD_TABLES, Gold


def _union(frames):
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def check_not_null(gold: Gold) -> DataFrame:
    """Nulls in the Gold columns that must always be filled."""
    return _union([
        null_counts(gold.fact_review, "fact_review", ["date_key", "company_key", "channel_key"]),
        null_counts(gold.fact_policy_premium, "fact_policy_premium", ["date_key", "company_key", "status_key"]),
        null_counts(gold.dim_company, "dim_company", ["valid_from"]),
    ])


FOREIGN_KEYS = (
    ("fact_review", "date_key", "dim_date", "date_key"),
    ("fact_review", "company_key", "dim_company", "company_key"),
    ("fact_review", "channel_key", "dim_channel", "channel_key"),
    ("fact_policy_premium", "date_key", "dim_date", "date_key"),
    ("fact_policy_premium", "company_key", "dim_company", "company_key"),
    ("fact_policy_premium", "status_key", "dim_policy_status", "status_key"),
)


def check_foreign_key(gold: Gold) -> DataFrame:
    """Distinct non-null fact keys missing from their dimension, for all six references."""
    tables = gold.tables()
    return _union([
        missing_references(tables[fact], col, tables[dim], dim_col).select(
            F.lit(fact).alias("table_name"), F.lit(col).alias("column_name"), F.lit(dim).alias("dimension"), "violations"
        )
        for fact, col, dim, dim_col in FOREIGN_KEYS
    ])


UNIQUE_COLUMNS = (
    ("dim_company", "company_key"),
    ("dim_channel", "channel_key"),
    ("dim_channel", "channel_name"),
    ("dim_policy_status", "status_key"),
    ("dim_policy_status", "status"),
    ("dim_date", "date_key"),
    ("fact_review", "review_key"),
    ("fact_review", "event_id"),
    ("fact_policy_premium", "policy_id"),
)


def check_unique(gold: Gold) -> DataFrame:
    """Distinct values occurring more than once, per checked column, plus repeated current company ids."""
    tables = gold.tables()
    frames = [
        repeated_values(tables[t], c).select(F.lit(t).alias("table_name"), F.lit(c).alias("column_name"), "violations")
        for t, c in UNIQUE_COLUMNS
    ]
    frames.append(
        repeated_values(gold.dim_company.where("is_current"), "company_id").select(
            F.lit("dim_company_current").alias("table_name"), F.lit("company_id").alias("column_name"), "violations"
        )
    )
    return _union(frames)


def check_one_current(gold: Gold) -> DataFrame:
    return current_versions(gold.dim_company)


def check_contiguous(gold: Gold) -> DataFrame:
    return interval_gaps(gold.dim_company)


def check_row_count(gold: Gold, bounds: Mapping[str, tuple[int, int | None]] | None = None) -> DataFrame:
    tables = gold.tables()
    return row_count_bounds({t: tables[t] for t in GOLD_TABLES}, bounds or {})
