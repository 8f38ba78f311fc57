"""Deduplication, domain conformance and parent checks.

Spark's ``dropDuplicates`` keeps an arbitrary row; feeds need "the last copy",
where last means the greatest value of an explicit ordering column.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def keep_last(df: DataFrame, keys: Sequence[str], order_col: str) -> DataFrame:
    """Keep, per key, the row with the greatest ``order_col``.

    Rows are dealt out by key before they are ordered.  Ordering each piece of the
    input first would remove few rows, as most keys have one, and the pieces of a
    large input don't fit into a task's memory.  Rows equal in ``order_col`` must be
    identical copies (any of them may be kept).
    """
    w = Window.partitionBy(*keys).orderBy(F.col(order_col).desc())
    return df.repartition(*keys).withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).drop("_rank")


def distinct_last(df: DataFrame, cols: Sequence[str], order_col: str) -> DataFrame:
    """Collapse rows equal in ``cols`` to one that carries their greatest ``order_col``.

    A hash aggregate with map-side partial aggregation, so repeated snapshots
    are combined before the shuffle.
    """
    return df.groupBy(*cols).agg(F.max(order_col).alias(order_col))


def conform_domain(c: "Column | str", allowed: Sequence[str], default: str) -> Column:
    """Values outside ``allowed`` (null included) become ``default``."""
    col = F.col(c) if isinstance(c, str) else c
    return F.when(col.isin(*allowed), col).otherwise(F.lit(default))


def require_parent(df: DataFrame, parents: DataFrame, key: str, parent_key: str | None = None) -> DataFrame:
    """Keep rows whose ``key`` exists among the parents (a left semi join).

    A semi join never multiplies rows when a parent key repeats, and the parent
    ids are never collected to the driver.
    """
    parent_key = parent_key or key
    ids = parents.select(F.col(parent_key).alias("_parent_key"))
    return df.join(ids, df[key] == ids["_parent_key"], "left_semi")
