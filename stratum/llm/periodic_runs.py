"""Stretches of a text that repeat the same words over and over, and texts without the repeats.

A run is a stretch in which words ``period`` apart are equal, as long as it goes.
Periods are searched by octave: from 1, 2 to 3, 4 to 7 and so on.  An octave cuts
a text into overlapping tiles, each a few of its periods long and centred on an
anchor that every run of the octave must contain.  Two Z-functions at the anchor
tell how far each period holds to the right and to the left.  Tiles are rows of
their own, solved anywhere on the cluster; a shuffle by text and period brings
together what they found, and pieces that touch become one run.

Most tiles are never made: in a run each word but the last period's returns within
the period, so anchors outside long stretches of such words lie in no run of the octave.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.window import Window

from stratum.llm.blocks import stage

TILES = "text binary, first bigint, start bigint, anchor bigint, words binary"
PIECES = "text binary, period bigint, low bigint, high bigint"
RUNS = "array<struct<start: bigint, period: bigint, length: bigint>>"
TILE_ROWS = 2000


def numbered_words(text: str | None) -> np.ndarray:
    """The words of a text, cut at ASCII white space, as numbers by first appearance."""
    seen: dict[bytes, int] = {}
    return np.array([seen.setdefault(w, len(seen)) for w in (text or "").encode().split()], np.int32)


def anchors(words: np.ndarray, repeats: int, min_words: int) -> Iterator[tuple[int, np.ndarray]]:
    """The first period of each octave that the text has room for, with the anchors that may lie in a run of that octave."""
    n = len(words)
    order = np.argsort(words, kind="stable")
    gap = np.full(n, n)
    same = words[order[1:]] == words[order[:-1]]
    gap[order[:-1][same]] = (order[1:] - order[:-1])[same]
    first = 1
    while repeats * first <= n:
        at = np.arange(0, n - first + 1, (repeats - 2) * first)
        late = np.concatenate([[-1], np.flatnonzero(gap >= 2 * first), [n]])  # words that don't return in time
        after = np.searchsorted(late, at)
        stretch = late[after] - late[after - 1] - 1
        at = at[(late[after] - at >= first) & (stretch >= max((repeats - 1) * first, min_words - 2 * first + 1))]
        if len(at):
            yield first, at
        first *= 2


def z_function(words: list[int]) -> list[int]:
    """How many words from each position on equal those from the start on (at the start itself: 0)."""
    z = [0] * len(words)
    left = right = 0
    for i in range(1, len(words)):
        k = min(right - i, z[i - left]) if i < right else 0
        while i + k < len(words) and words[k] == words[i + k]:
            k += 1
        z[i] = k
        if i + k > right:
            left, right = i, i + k
    return z


def solve_tile(words: list[int], anchor: int, first: int) -> list[tuple[int, int, int]]:
    """Periods from ``first`` to ``2 * first - 1`` that hold for ``first`` words from the anchor on, and from where to where.

    A period holds at a word that equals the one a period later.  Multiples of a
    shorter period of the same words are left out.
    """
    ahead = z_function(words[anchor:])
    top = min(2 * first, len(ahead))
    held = [q for q in range(first, top) if ahead[q] >= first]
    if not held:
        return []
    powers: set[int] = set()
    for p in range(1, held[-1] // 2 + 1):
        if ahead[p] >= p and p not in powers:  # a square, so longer stretches of this period may follow
            powers.update(range(2 * p, min(ahead[p] + p, held[-1]) + 1, p))
    reach = anchor + top - 1
    behind = z_function(words[:anchor][::-1] + [-1] + words[:reach][::-1])
    return [(q, anchor - behind[anchor + 1 + top - 1 - q], anchor + ahead[q]) for q in held if q not in powers]


def _mark(text_col: str, repeats: int, min_words: int, schema: pa.Schema):
    """Documents with a flag: whether any tile has to be solved."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(0).field(text_col)
            flags = [next(anchors(numbered_words(text.as_py()), repeats, min_words), None) is not None for text in texts]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(flags, pa.bool_())], schema=schema)

    return run


def _tiles(repeats: int, min_words: int):
    """Texts with their key to tiles."""

    def rows(key: bytes, text: str) -> Iterator[tuple]:
        words = numbered_words(text)
        for first, found in anchors(words, repeats, min_words):
            around = (repeats - 2) * first
            for at in found.tolist():
                start = max(0, at - around)
                yield key, first, start, at, words[start : at + around + 3 * first].tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        types = (pa.binary(), pa.int64(), pa.int64(), pa.int64(), pa.binary())
        pack = lambda held: pa.record_batch([pa.array(c, t) for c, t in zip(zip(*held), types)], names=["text", "first", "start", "anchor", "words"])
        for batch in batches:
            held, size = [], 0
            for key, text in zip(batch.column(0), batch.column(1)):
                for row in rows(key.as_py(), text.as_py()):
                    held.append(row)
                    size += len(row[-1])
                    if len(held) >= TILE_ROWS or size > 8 << 20:
                        yield pack(held)
                        held, size = [], 0
            if held:
                yield pack(held)

    return run


def _solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = []
        for text, first, start, anchor, words in zip(*map(pa.Array.to_pylist, batch.columns)):
            pieces = solve_tile(np.frombuffer(words, np.int32).tolist(), anchor - start, first)
            found += [(text, period, start + low, start + high) for period, low, high in pieces]
        if found:
            yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*found), (pa.binary(), *[pa.int64()] * 3))], names=["text", "period", "low", "high"])


def _collapse(text_col: str, schema: pa.Schema):
    """Add each text without the repeats of its runs."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for text, runs in zip(batch.column(0).field(text_col), batch.column(1)):
                words, runs = (text.as_py() or "").encode().split(), runs.as_py()
                if runs:
                    depth = np.zeros(len(words) + 1, np.int64)
                    for r in runs:
                        depth[r["start"] + r["period"]] += 1
                        depth[r["start"] + r["length"]] -= 1
                    words = [words[i] for i in np.flatnonzero(np.cumsum(depth[:-1]) == 0).tolist()]
                out.append(b" ".join(words).decode())
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(out, pa.string())], schema=schema)

    return run


def find_runs(docs: DataFrame, text_col: str = "text", repeats: int = 4, min_words: int = 6) -> DataFrame:
    """Add ``runs`` and ``collapsed`` to each document.

    ``runs`` lists each longest stretch of at least ``min_words`` words and
    ``repeats`` times its smallest period, by start and then period: the number of
    its first word (from 0), the period and the length in words.  ``collapsed`` is
    the text with the first period of each run only, its words joined by one space.

    A null or empty text has no runs and collapses to an empty text.  Runs depend on
    the text alone, so rows with equal ids don't matter and equal texts are solved
    once.  No rows give no rows; columns with the names of results are replaced.
    """
    if repeats < 3:
        raise ValueError("repeats must be 3 or more")
    docs = docs.drop(*[c for c in ("runs", "collapsed") if c != text_col])
    row = T.StructField("row", docs.schema, False)
    marked = T.StructType([row, T.StructField("repetitive", T.BooleanType())])
    staged = stage(docs.select(F.struct(*docs.columns).alias("row")).mapInArrow(_mark(text_col, repeats, min_words, to_arrow_schema(marked)), marked), "marked-texts")
    text = F.col("row").getField(text_col)
    open_ = staged.where("repetitive").withColumn("key", F.unhex(F.md5(text)))
    tiles = open_.select("key", text.alias("text")).mapInArrow(_tiles(repeats, min_words), TILES).distinct()  # equal texts have equal tiles
    pieces = tiles.mapInArrow(_solve, PIECES)
    own = Window.partitionBy("text", "period").orderBy("low", "high")
    apart = F.coalesce(F.col("low") > F.max("high").over(own.rowsBetween(Window.unboundedPreceding, -1)), F.lit(True))
    joined = pieces.withColumn("apart", apart).withColumn("run", F.count_if("apart").over(own.rowsBetween(Window.unboundedPreceding, 0)))
    runs = joined.groupBy("text", "period", "run").agg(F.min("low").alias("start"), (F.max("high") - F.min("low") + F.col("period")).alias("length"))
    runs = runs.where((F.col("length") >= min_words) & (F.col("length") >= repeats * F.col("period")))
    # A text has fewer runs than words, so a list of them is smaller than the text.
    listed = runs.groupBy(F.col("text").alias("key")).agg(F.sort_array(F.collect_list(F.struct("start", "period", "length"))).alias("runs"))
    none = F.array().cast(RUNS)
    found = open_.join(listed, "key", "left").select("row", F.coalesce("runs", none).alias("runs"))
    found = found.union(staged.where("not repetitive").select("row", none))
    schema = T.StructType([row, T.StructField("runs", T._parse_datatype_string(RUNS)), T.StructField("collapsed", T.StringType())])
    return found.mapInArrow(_collapse(text_col, to_arrow_schema(schema)), schema).select("row.*", "runs", "collapsed")
