"""Drawing documents whose words resemble those of target texts.

Words and word sequences (features) are hashed to buckets.  A bucket's gain is the
logarithm of how much more often the target uses it than the corpus, and the mean
gain of a document's features is its weight.  Random noise of the Gumbel
distribution on top makes the highest scores a draw without replacement in which
the weights act as log probabilities.

The corpus is counted by segments: newlines cut texts into lines, and each distinct
line's features are counted once and multiplied by how often the line occurs.
Sequences that run over the end of a line are counted apart.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from math import floor, log
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from stratum.llm.blocks import stage
from stratum.llm.license_scan import words_of
from stratum.operators.keys import dense_keys

RESULTS = ("n_features", "weight", "score", "rank")


def features(words: list[bytes], max_words: int) -> list[bytes]:
    """All runs of 1 to ``max_words`` consecutive words, joined by spaces."""
    return words + [b" ".join(words[i : i + n]) for n in range(2, max_words + 1) for i in range(len(words) - n + 1)]


def crossing_features(lines: list[list[bytes]], max_words: int) -> list[bytes]:
    """The runs of words that begin in one line and end in a later one."""
    words = [w for line in lines for w in line]
    ends = np.cumsum([len(line) for line in lines]).tolist()
    found, done = [], 0
    for end in sorted(set(ends)):
        # Runs that start before this end and reach past it; earlier ends had those that started before them.
        for i in range(max(done, end - max_words + 1), end):
            found += [b" ".join(words[i:j]) for j in range(end + 1, min(i + max_words, len(words)) + 1)]
        done = end
    return found


def _buckets(found: list[bytes], buckets: int) -> np.ndarray:
    return np.fromiter(map(crc32, found), np.int64, len(found)) % buckets


def _tally(count, buckets: int):
    """Sum up what ``count`` adds to the buckets for each batch, and give one row per bucket in use."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            count(batch, total)
        used = np.flatnonzero(total)
        yield pa.record_batch([pa.array(used), pa.array(total[used])], names=["bucket", "n"])

    return run


def feature_counts(texts: DataFrame, text_col: str = "text", buckets: int = 10_000, max_words: int = 1) -> np.ndarray:
    """How often each bucket's features stand in all texts; null texts have none."""

    def count_lines(batch: pa.RecordBatch, total: np.ndarray) -> None:
        for line, times in zip(batch.column(0), batch.column(1).to_pylist()):
            np.add.at(total, _buckets(features(words_of(line.as_py()), max_words), buckets), times)

    def count_crossings(batch: pa.RecordBatch, total: np.ndarray) -> None:
        for text in batch.column(0):
            lines = [words_of(line) for line in (text.as_py() or "").split("\n")]
            np.add.at(total, _buckets(crossing_features(lines, max_words), buckets), 1)

    lines = texts.select(F.explode(F.split(text_col, "\n")).alias("line")).groupBy("line").count()
    counted = lines.mapInArrow(_tally(count_lines, buckets), "bucket bigint, n bigint")
    if max_words > 1:
        counted = counted.union(texts.select(text_col).mapInArrow(_tally(count_crossings, buckets), "bucket bigint, n bigint"))
    total = np.zeros(buckets, np.int64)
    for r in counted.groupBy("bucket").agg(F.sum("n").alias("n")).collect():  # one row per bucket
        total[r.bucket] = r.n
    return total


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Per bucket, 1000 times the log of the target's smoothed share over the corpus's, rounded down."""
    s, t, n = int(corpus.sum()), int(target.sum()), len(corpus)
    return np.array([floor(1000 * log((b + 1) * (s + n) / ((a + 1) * (t + n)))) for a, b in zip(corpus.tolist(), target.tolist())], np.int64)


def _weigh(text_col: str, carried: Sequence[str], gains: np.ndarray, max_words: int, schema: pa.Schema):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for text in batch.column(0).field(text_col):
                words = words_of(text.as_py())
                own = gains[_buckets(features(words, max_words), len(gains))]
                found.append((len(words), len(own), int(own.sum()) // max(1, len(own))))
            n_words, n_features, weight = zip(*found) if found else ((), (), ())
            row = pa.StructArray.from_arrays([batch.column(0).field(c) for c in carried], fields=list(schema.field(0).type))
            yield pa.RecordBatch.from_arrays([row, *[pa.array(c, pa.int64()) for c in (n_words, n_features, weight)]], schema=schema)

    return run


def draw_similar(docs: DataFrame, target: DataFrame, id_col: str = "doc_id", text_col: str = "text", columns: Sequence[str] | None = None,
                 percent: int = 10, min_words: int = 20, max_words: int = 1, buckets: int = 10_000, seed: int = 2024) -> DataFrame:
    """Score each document by its likeness to the ``target`` texts, and draw ``percent`` of those with ``min_words`` words.

    Returns ``columns`` of ``docs`` (default: all; leave the text out where it isn't
    needed) with ``n_features``, ``weight``, ``score`` and ``rank``: 1, 2, 3 ... for
    drawn documents by falling score, then id; null for others.  Noise depends on
    ``seed`` and id alone, so reruns agree.

    Words are letters and digits in lower case; all ASCII characters else part them.
    Null and empty texts have no features and weight 0.  Rows with equal ids are
    drawn on their own; rows without an id share one noise and come last among
    equals.  An empty target favours what is rare in the corpus.  Columns with the
    names of results are replaced.
    """
    docs = docs.drop(*[c for c in RESULTS if c not in (id_col, text_col)])
    carried = [c for c in docs.columns if columns is None or c in columns or c == id_col]
    gains = bucket_gains(feature_counts(docs, text_col, buckets, max_words), feature_counts(target, text_col, buckets, max_words))
    row = T.StructField("row", T.StructType([docs.schema[c] for c in carried]), False)
    schema = T.StructType([row, *[T.StructField(c, T.LongType()) for c in ("n_words", "n_features", "weight")]])
    weighed = docs.select(F.struct(*docs.columns).alias("row")).mapInArrow(_weigh(text_col, carried, gains, max_words, to_arrow_schema(schema)), schema)
    id_ = F.col("row").getField(id_col)
    number = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(id_.cast("string"), F.lit(""))), 256), 1, 8), 16, 10).cast("double")
    noise = F.floor(-1000 * F.log(-F.log((number + 0.5) / 4294967296)))
    scored = stage(weighed.withColumn("score", F.col("weight") + noise), "importance-scores")
    # Scores are whole numbers within some ten thousands of 0, so their counts are a small table.
    long_enough = scored.where(F.col("n_words") >= min_words)
    counts = sorted(((r.score, r["count"]) for r in long_enough.groupBy("score").count().collect()), reverse=True)
    wanted = sum(n for _, n in counts) * percent // 100
    held, least = 0, None
    for score, n in counts if wanted else ():
        held, least = held + n, score
        if held >= wanted:
            break
    near = F.lit(False) if least is None else (F.col("n_words") >= min_words) & (F.col("score") >= least)
    ordered = scored.where(near).select("*", (-F.col("score")).alias("falling"), id_.isNull().alias("no_id"), id_.alias("id"), F.xxhash64("row").alias("tie"))
    ranked = dense_keys(ordered, ["falling", "no_id", "id", "n_features", "tie"], "place")
    results = ("row.*", "n_features", "weight", "score")
    drawn = ranked.select(*results, F.when(F.col("place") <= wanted, F.col("place")).alias("rank"))
    return drawn.union(scored.where(~near).select(*results, F.lit(None).cast("bigint")))
