"""Dense, ordered surrogate keys at any scale.

A global ``row_number()`` runs in one task.  Instead the rows are range
partitioned and sorted on the ordering columns and written once to a staging
table below the checkpoint root.  Each written file then holds one contiguous
slice of the order, in task order, so a row's key is the number of rows in the
earlier files plus its position in its own file (``_metadata.row_index``).
Only the per-file counts (one row per file) reach the driver.  The staged table
is on shared storage, so recomputing the keys after an executor loss reads the
same files and yields the same numbers.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratum.session import scratch_path


def file_number(name: str) -> int:
    """The number of the task that wrote a staged file; as text, part-100000 would come before part-99999."""
    return int(re.match(r"part-(\d+)", name)[1])


def dense_keys(
    df: DataFrame,
    order_by: Sequence[str],
    key_col: str,
    key_type: str = "bigint",
    partitions: int | None = None,
    stage_path: str | None = None,
) -> DataFrame:
    """Number the rows 1..N without gaps in ascending ``order_by`` order.

    ``order_by`` must be a total order (no two rows equal in all of it);
    strings compare in code-point order.  The key becomes the first column.
    """
    spark = df.sparkSession
    n = partitions or max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    path = stage_path or scratch_path(spark, "keys")
    cols = [F.col(c).asc_nulls_first() for c in order_by]
    df.repartitionByRange(n, *cols).sortWithinPartitions(*cols).write.mode("errorifexists").parquet(path)
    staged = spark.read.parquet(path)
    located = staged.select(
        "*",
        F.col("_metadata.file_name").alias("_file"),
        F.col("_metadata.row_index").alias("_row"),
    )
    counts = sorted(((r["_file"], r["count"]) for r in located.groupBy("_file").count().collect()), key=lambda r: file_number(r[0]))
    starts = [0, *accumulate(c for _, c in counts)][:-1] if counts else []
    offsets = spark.createDataFrame(
        [(f, s) for (f, _), s in zip(counts, starts)], "_file string, _offset bigint"
    )
    keyed = located.join(F.broadcast(offsets), "_file")
    return keyed.select(
        (F.col("_offset") + F.col("_row") + 1).cast(key_type).alias(key_col),
        *[F.col(c) for c in df.columns],
    )


def lookup_dimension(values: DataFrame, value_col: str, key_col: str, name_col: str | None = None,
                     key_type: str = "smallint") -> DataFrame:
    """Distinct non-null values of a column keyed 1..N in code-point order."""
    name_col = name_col or value_col
    distinct = values.select(F.col(value_col).alias(name_col)).where(F.col(name_col).isNotNull()).distinct()
    return dense_keys(distinct, [name_col], key_col, key_type=key_type)
