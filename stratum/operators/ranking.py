"""Competition ranking (1 + rows with a strictly greater value) within groups, at any scale.

``rank()`` over ``Window.partitionBy(group)`` puts each group in one task; a
group holding a third of all rows would be one long task.  Here the distinct
(group, value) pairs are counted (partially aggregated), range partitioned
and sorted on (group, value descending) and staged once below the checkpoint
root.  Each staged file holds a contiguous slice of that order, so a pair's
rank is one plus the rows of its group before it: those in earlier files (a
carry that only the first group of a file can have) plus those earlier in
its own file (a window per file and group, bounded by the file's size).
Only one summary row per file reaches the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stratum.operators.keys import file_number
from stratum.session import scratch_path


def rank_within(df: DataFrame, group: str, value: str, rank_col: str = "rank",
                partitions: int | None = None) -> DataFrame:
    """Add ``rank_col``: 1 + number of rows of the same ``group`` with a strictly greater ``value``.

    Equal values share a rank and the next rank skips, as SQL ``rank()``
    ordered by ``value`` descending.  ``group`` and ``value`` must be non-null.
    """
    spark = df.sparkSession
    n = partitions or max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    order = [F.col(group).asc(), F.col(value).desc()]
    tallies = df.groupBy(group, value).agg(F.count("*").alias("_n"))
    path = scratch_path(spark, "rank")
    tallies.repartitionByRange(n, *order).sortWithinPartitions(*order).write.mode("errorifexists").parquet(path)
    staged = spark.read.parquet(path).select(
        group, value, "_n", F.col("_metadata.file_name").alias("_file"), F.col("_metadata.row_index").alias("_row")
    )
    # One row per file: its first and last group, and how many rows of each it holds.
    by_file = staged.groupBy("_file").agg(
        F.min_by(group, "_row").alias("first"),
        F.max_by(group, "_row").alias("last"),
    )
    edge = staged.join(by_file, "_file").groupBy("_file", "first", "last").agg(
        F.sum(F.when(F.col(group) == F.col("first"), F.col("_n"))).alias("first_n"),
        F.sum(F.when(F.col(group) == F.col("last"), F.col("_n"))).alias("last_n"),
    )
    carries, running_group, running = [], None, 0
    for r in sorted(edge.collect(), key=lambda r: file_number(r["_file"])):
        carry = running if r["first"] == running_group else 0
        carries.append((r["_file"], carry))
        if r["first"] == r["last"]:
            running = carry + r["first_n"]
        else:
            running = r["last_n"]
        running_group = r["last"]
    carry_df = spark.createDataFrame(carries, "_file string, _carry bigint")
    before_in_file = F.coalesce(
        F.sum("_n").over(Window.partitionBy("_file", group).orderBy("_row").rowsBetween(Window.unboundedPreceding, -1)),
        F.lit(0),
    )
    with_carry = staged.join(F.broadcast(carry_df), "_file").join(by_file.select("_file", "first"), "_file")
    ranked = with_carry.select(
        group, value,
        (F.lit(1) + before_in_file + F.when(F.col(group) == F.col("first"), F.col("_carry")).otherwise(F.lit(0)))
        .cast("int").alias(rank_col),
    )
    return df.join(ranked, [group, value])
