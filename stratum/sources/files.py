"""File readers and writers: JSON Lines, headed CSV and zstd Parquet.

Readers take a declared schema (no inference) and fail on malformed input.
Writers fully overwrite their target.  Source order of landed text files is
captured as ``_seq = struct(file_path, file_block_start, monotonically_increasing_id())``:
within one file block the id grows with the line position, and blocks sort by
path and offset, so ordering by ``_seq`` reproduces the order of the lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType


def _with_source_order(df: DataFrame, order_col: str) -> DataFrame:
    return df.withColumn(
        order_col,
        F.struct(
            F.col("_metadata.file_path").alias("file"),
            F.col("_metadata.file_block_start").alias("block"),
            F.monotonically_increasing_id().alias("pos"),
        ),
    )


def read_jsonl_feed(spark: SparkSession, path: str, schema: StructType, order_col: str | None = "_seq") -> DataFrame:
    """Read JSON Lines with a declared schema; a malformed line fails the job."""
    df = spark.read.schema(schema).option("mode", "FAILFAST").json(path)
    return _with_source_order(df, order_col) if order_col else df


# Spark's CSV reader turns both an empty unquoted field and a quoted "" into the
# null token; reading quoted empties as NUL first keeps the two apart.
_QUOTED_EMPTY = "\u0000"


def read_csv_feed(spark: SparkSession, path: str, schema: StructType, order_col: str | None = "_seq") -> DataFrame:
    """Read a headed CSV export keeping padding; empty unquoted fields are null, ``""`` is empty text."""
    df = (
        spark.read.schema(schema)
        .option("header", True)
        .option("mode", "FAILFAST")
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("multiLine", True)
        .option("emptyValue", _QUOTED_EMPTY)
        .csv(path)
    )
    text = {f.name for f in schema.fields if isinstance(f.dataType, StringType)}
    df = df.select(*[
        F.when(F.col(c) == _QUOTED_EMPTY, F.lit("")).otherwise(F.col(c)).alias(c) if c in text else F.col(c)
        for c in df.columns
    ])
    return _with_source_order(df, order_col) if order_col else df


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a stored Silver, Gold or mart table."""
    return spark.read.parquet(path)


def write_table(df: DataFrame, path: str) -> None:
    """Overwrite a zstd Parquet table."""
    df.write.mode("overwrite").option("compression", "zstd").parquet(path)


def write_jsonl(df: DataFrame, path: str) -> None:
    """Overwrite JSON Lines, writing null fields explicitly and timestamps in ISO form."""
    df.write.mode("overwrite").option("ignoreNullFields", False).json(path)


def write_text_lines(df: DataFrame, path: str) -> None:
    """Overwrite a text dataset from a single string column (lines written as they are)."""
    df.write.mode("overwrite").text(path)


def write_csv(df: DataFrame, path: str) -> None:
    """Overwrite a headed CSV, keeping leading/trailing spaces and quoting where needed."""
    (
        df.write.mode("overwrite")
        .option("header", True)
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
