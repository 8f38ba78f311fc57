"""From raw documents to token ids for training, in stages that each write a table.

``run(spark, folder)`` applies the stages to the documents of a folder.  Each one
reads what its predecessor wrote, so a run that stops can go on from there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from stratum.llm.blocks import stage
from stratum.llm.byte_bpe import decode_documents, encode_documents
from stratum.llm.curriculum import in_training_order, mix_sources
from stratum.llm.near_duplicates import near_duplicates
from stratum.llm.quality_rules import judge_quality
from stratum.llm.suffix_dedup import remove_repeated_passages

# Shorter strings also repeat by chance.
PASSAGE_BYTES = 100
# So many rows go to a Python worker at once: texts are long, and several workers share an executor's memory.
ROWS_AT_ONCE = 1000


def in_small_batches(spark: SparkSession) -> None:
    """From now on, the session sends rows to Python workers in small batches; results stay the same."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", ROWS_AT_ONCE)


def drop_bad_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without words, repetitive ones, and those that rules learned from the labels reject, go; short ones may stay."""
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    return judge_quality(docs, labels, min_words=1).where("kept").select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of documents that share 80% of their five-word sequences, the one with the smallest id stays."""
    in_small_batches(spark)
    found = near_duplicates(docs).where("doc_id <=> component_id")
    first = F.row_number().over(Window.partitionBy("group_key").orderBy("doc_id", "text"))
    alone = found.where("group_key is null").select(docs.columns)
    return found.where("group_key is not null").withColumn("_row", first).where("_row = 1").select(docs.columns).union(alone)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Passages that an earlier document holds are cut; characters cut in part go as well."""
    in_small_batches(spark)
    found = remove_repeated_passages(docs, threshold=PASSAGE_BYTES, whole_characters=True)
    cut = found.withColumn("text", F.when(F.col("n_removed") > 0, F.col("kept").cast("string")).otherwise(F.col("text")))
    return cut.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def mix_by_weight(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Copies of documents so that each source meets its target, with the ``position`` in training from 0 to 1 of each."""
    return in_training_order(mix_sources(docs))


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every copy, and whether they decode to its text.

    A table's files are read in any order: a trainer sorts by ``position``.
    """
    in_small_batches(spark)
    decoded = decode_documents(encode_documents(docs.select("position", "doc_id", "source", "text")))
    same = F.col("decoded") == F.coalesce("text", F.lit("")).cast("binary")
    return decoded.select("position", "doc_id", "source", (F.octet_length("ids") / 4).cast("bigint").alias("n_tokens"), "ids", same.alias("decodes"))


STAGES = [
    ("quality rules", drop_bad_quality),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("source mix", mix_by_weight),
    ("byte tokens", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents and return the last one's table."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, function in STAGES:
        docs = stage(function(spark, docs, folder), f"corpus-{name.replace(' ', '-')}")
    return docs
