"""Each corpus operator over the whole tables of a folder, one row per document, page or vector."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratum.llm.byte_bpe import decode_documents, encode_documents
from stratum.llm.curriculum import mix_sources
from stratum.llm.importance import draw_similar
from stratum.llm.language_id import predict_language, train_languages
from stratum.llm.license_scan import scan_licenses
from stratum.llm.near_duplicates import near_duplicates
from stratum.llm.page_text import extract_text
from stratum.llm.quality_rules import COUNTS, judge_quality
from stratum.llm.suffix_dedup import remove_repeated_passages
from stratum.llm.token_files import read_token_files, write_token_files
from stratum.llm.vector_links import link_vectors
from stratum.llm.warc import read_archives, write_archives


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document repeats 50-byte strings of earlier ones, and a digest of the rest."""
    found = remove_repeated_passages(_table(spark, folder, "documents").select("doc_id", "text"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of each web page."""
    found = extract_text(_table(spark, folder, "pages").select("page_id", "url", "html"))
    return found.select("page_id", "url", F.col("main_text").alias("text"), F.length("main_text").cast("bigint").alias("n_chars"))


def byte_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of each document's byte-level BPE ids and of the text they decode to."""
    encoded = encode_documents(_table(spark, folder, "documents").select("doc_id", "text")).drop("text")
    return decode_documents(encoded).select(
        "doc_id", (F.octet_length("ids") / 4).cast("bigint").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """The records of web archives written from all pages and read back."""
    records = read_archives(write_archives(_table(spark, folder, "pages")))
    return records.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Text counts of each document, and whether fixed and learned quality rules keep it."""
    judged = judge_quality(_table(spark, folder, "documents").select("doc_id", "text"), _table(spark, folder, "labels"))
    return judged.select("doc_id", *COUNTS, "base_failed", "kept", "reason")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words a mix of all sources takes from each document, and where in training (0 to 1) its copies are read.

    Rows come in the order in which training first reads them, documents not taken last.
    """
    mixed = mix_sources(_table(spark, folder, "documents").select("doc_id", "text", "source"))
    placed = mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.size("times")).alias("taken"), F.col("times").alias("positions"))
    return placed.orderBy(F.get("positions", F.lit(0)).asc_nulls_last(), "doc_id")


def similar_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Embeddings with a cosine of 0.9 or more: links and components."""
    return link_vectors(_table(spark, folder, "embeddings").select("vec_id", "embedding")).drop("embedding")


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that share 85% of their four-word sequences, by component."""
    found = near_duplicates(_table(spark, folder, "documents").select("doc_id", "text"), shingle_words=4, threshold=0.85)
    return found.select("doc_id", "n_shingles", "component_id")


def token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document's token ids stand in the token files of the corpus, with a checksum read back from them."""
    read = read_token_files(write_token_files(_table(spark, folder, "documents")))
    return read.select("doc_id", "start", (F.octet_length("ids") / 4).cast("bigint").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Licences that documents name, by phrase and by template."""
    return scan_licenses(_table(spark, folder, "documents").select("doc_id", "text")).drop("text")


def similar_to_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """How much each document's words resemble the benchmark's, and which tenth of the documents is drawn for it."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    drawn = draw_similar(docs, _table(spark, folder, "benchmark"), columns=["doc_id"])
    return drawn.select("doc_id", "n_features", "weight", "score", "rank")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of each document as predicted from its text; a quarter of the documents is held out from learning."""
    docs = _table(spark, folder, "documents").select("doc_id", "text", "lang")
    docs = docs.withColumn("held_out", F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False)))
    found = predict_language(docs.drop("lang"), *train_languages(docs.where("not held_out")))
    return found.select("doc_id", "held_out", "lang_pred", "score")
