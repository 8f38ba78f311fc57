"""Type 2 slowly changing dimension from full snapshots."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def scd2_versions(
    snapshots: DataFrame,
    key: str,
    tracked: Sequence[str],
    effective: str,
    order_col: str,
    floor: Column | None = None,
) -> DataFrame:
    """One row per version of each ``key`` with closed day intervals.

    * ``day`` is the date of ``effective``; snapshots are ordered by
      (``effective``, ``order_col``).
    * Snapshots equal in day and every tracked column collapse to the latest of
      them, which keeps its place (A, B, A on one day becomes B, A).
    * A snapshot opens a version when it is the key's first or its tracked
      values differ from the previous remaining snapshot (A, A is one version;
      A, B, A three).  Comparison is null-safe.
    * ``valid_from`` is the day, except that each key's first version starts at
      ``least(day, floor)`` (no floor: unchanged).  ``valid_to`` is the next
      version's start minus one day, null for the current (last) version.  Two
      versions opening on one day are both kept; the earlier gets the empty
      interval valid_to = valid_from - 1.

    Output: key, tracked..., valid_from, valid_to, is_current, _ts, _seq
    (``_ts``/``_seq`` give the snapshot order for numbering the versions).
    The same-day collapse is a partially aggregated group-by, so a key
    re-sending the same snapshot very many times reaches the windows as at most
    one row per distinct (day, values).  Only the first and the last snapshot of a
    day can depend on other days; those between are versions of one day whatever
    surrounds them, so each is a group of its own.  What has to be ordered per key
    is therefore limited by the calendar, not by the number of its snapshots.
    """
    daily = snapshots.groupBy(F.col(key), F.col(effective).cast("date").alias("_day"), *tracked).agg(
        F.max(F.struct(F.col(effective).alias("ts"), F.col(order_col).alias("seq"))).alias("_pos")
    )
    daily = daily.select(key, "_day", *tracked, F.col("_pos.ts").alias("_ts"), F.col("_pos.seq").alias("_seq"))
    of_day = Window.partitionBy(key, "_day").orderBy("_ts", "_seq")
    # Snapshots of one day differ in their values, so each follows a different one.
    between = F.lag(F.lit(1)).over(of_day).isNotNull() & F.lead(F.lit(1)).over(of_day).isNotNull()
    daily = daily.withColumn("_between", between).withColumn("_alone", F.when(F.col("_between"), F.col("_seq")))
    w = Window.partitionBy(key, "_alone").orderBy("_ts", "_seq")
    values = F.struct(*[F.col(c) for c in tracked])
    opened = daily.withColumn("_prev", F.lag(values).over(w)).where(
        F.col("_between") | F.col("_prev").isNull() | ~values.eqNullSafe(F.col("_prev"))
    )
    next_day = F.when(F.col("_between"), F.col("_day")).otherwise(F.lead("_day").over(w))
    first = ~F.col("_between") & (F.row_number().over(w) == 1)
    start = F.least(F.col("_day"), floor) if floor is not None else F.col("_day")
    return opened.select(
        key,
        *tracked,
        F.when(first, start).otherwise(F.col("_day")).alias("valid_from"),
        F.date_sub(next_day, 1).alias("valid_to"),
        next_day.isNull().alias("is_current"),
        "_ts",
        "_seq",
    )
