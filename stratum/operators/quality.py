"""Data-quality checks.

Each check returns a small DataFrame of violation counts computed on the
cluster; ``enforce`` collects those counts (a handful of rows) and raises when
any is positive.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


class QualityGateError(RuntimeError):
    """Raised when a quality check finds violations."""


def _union(frames: Sequence[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def null_counts(df: DataFrame, table_name: str, columns: Sequence[str]) -> DataFrame:
    """(table_name, column_name, violations): rows with a null, one pass over the table."""
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    return counts.unpivot([], list(columns), "column_name", "violations").select(
        F.lit(table_name).alias("table_name"), "column_name", F.col("violations").cast("bigint")
    )


def missing_references(fact: DataFrame, fact_col: str, dim: DataFrame, dim_col: str) -> DataFrame:
    """One row, ``violations``: distinct non-null fact values absent from the dimension key."""
    values = fact.select(F.col(fact_col).alias("_v")).where(F.col("_v").isNotNull()).distinct()
    keys = dim.select(F.col(dim_col).alias("_v"))
    return values.join(keys, "_v", "left_anti").agg(F.count("*").cast("bigint").alias("violations"))


def repeated_values(df: DataFrame, col: str) -> DataFrame:
    """One row, ``violations``: distinct values that occur more than once."""
    return (
        df.groupBy(col).count().where(F.col("count") > 1).agg(F.count("*").cast("bigint").alias("violations"))
    )


def current_versions(dim: DataFrame, key: str = "company_id", flag: str = "is_current") -> DataFrame:
    """Per key: versions and current_versions (the law is current_versions = 1)."""
    return dim.groupBy(key).agg(
        F.count("*").cast("bigint").alias("versions"),
        F.count_if(F.col(flag)).cast("bigint").alias("current_versions"),
    )


def interval_gaps(dim: DataFrame, key: str = "company_id", valid_from: str = "valid_from",
                  valid_to: str = "valid_to", tie: str = "company_key") -> DataFrame:
    """Per key: versions and violations, where each consecutive pair ordered by
    (valid_from, tie) must satisfy next.valid_from = valid_to + 1 day; an open
    (null) valid_to followed by another version is a violation."""
    w = Window.partitionBy(key).orderBy(valid_from, tie)
    nxt = F.lead(valid_from).over(w)
    pairs = dim.select(key, nxt.alias("_next"), F.col(valid_to).alias("_to"))
    bad = F.col("_next").isNotNull() & (
        F.col("_to").isNull() | (F.datediff(F.col("_next"), F.col("_to")) != 1)
    )
    return pairs.groupBy(key).agg(
        F.count("*").cast("bigint").alias("versions"), F.count_if(bad).cast("bigint").alias("violations")
    )


def row_count_bounds(tables: Mapping[str, DataFrame], bounds: Mapping[str, tuple[int, int | None]]) -> DataFrame:
    """(table_name, row_count, lower, upper, within) for each table."""
    rows = []
    for name, df in tables.items():
        lower, upper = bounds.get(name, (1, None))
        counted = df.agg(F.count("*").cast("bigint").alias("row_count"))
        rows.append(
            counted.select(
                F.lit(name).alias("table_name"),
                "row_count",
                F.lit(lower).cast("bigint").alias("lower"),
                F.lit(upper).cast("bigint").alias("upper"),
            )
        )
    out = _union(rows)
    return out.withColumn(
        "within", (F.col("row_count") >= F.col("lower")) & (F.col("upper").isNull() | (F.col("row_count") <= F.col("upper")))
    )


def enforce(checks: DataFrame, label_cols: Sequence[str], count_col: str = "violations") -> None:
    """Raise ``QualityGateError`` naming every check whose count is positive."""
    failed = checks.where(F.col(count_col) > 0).collect()
    if failed:
        names = ", ".join(
            "/".join(str(r[c]) for c in label_cols) + f"={r[count_col]}" for r in failed
        )
        raise QualityGateError(f"quality gate failed: {names}")
