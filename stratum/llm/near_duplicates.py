"""Documents that share most of their word sequences, by signature trees.

A document is the set of its ``shingle_words``-word sequences.  Documents with
equal sets are handled once.  Min-hash keys bring documents that may be similar
into one group; a pair at the threshold is missed with a chance below one in a
billion.  Each group becomes a tree: a node holds the size range of the sets
below it and the union of their token bitmaps.  Two trees are walked together,
and a pair of nodes is left as soon as its sizes or the largest overlap that its
bitmaps allow rule out the threshold.  Pairs that remain are compared exactly.
Nodes whose documents are all connected already need no more comparisons, so a
group of thousands of near copies costs little more than its number of members.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from stratum.llm.blocks import any_names, flat_text, frugal, stage
from stratum.llm.components import connected_components

HASHES = 240
MISSED = 1e-9
GROUP = 4000
_random = np.random.default_rng(20)
BYTE_VALUES = _random.integers(1, 1 << 64, 256, np.uint64)
PLACE_VALUES = _random.integers(1, 1 << 64, 1024, np.uint64) | np.uint64(1)
WORD_VALUES = _random.integers(1, 1 << 64, 64, np.uint64) | np.uint64(1)
FACTORS, SHIFTS = (_random.integers(1, 1 << 32, (HASHES, 1), np.uint64).astype(np.uint32) | np.uint32(1) for _ in range(2))
KEY_VALUES = _random.integers(1, 1 << 64, HASHES, np.uint64) | np.uint64(1)
FOLD = np.array([c + 32 if 65 <= c <= 90 else c for c in range(256)], np.uint8)
BLANK = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])


def rows_per_key(threshold: float) -> int:
    """How many min-hashes one key may join so that a pair at the threshold is practically never missed."""
    fits = [r for r in range(1, 13) if (1 - threshold**r) ** (HASHES // r) <= MISSED]
    if not fits:
        raise ValueError(f"a threshold of {threshold} is too low for {HASHES} hashes")
    return max(fits)


def _mix(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    return h ^ (h >> np.uint64(29))


def shingle_sets(text: np.ndarray, offsets: np.ndarray, shingle_words: int) -> list[np.ndarray]:
    """The sorted 64-bit hashes of each document's distinct word sequences.

    A-Z count as lower case and ASCII white space separates words.  A document
    with fewer words has one sequence of them all; without words its set is empty.
    """
    blank = BLANK[text]
    starts = ~blank
    starts[1:] &= blank[:-1]
    if len(text):
        edges = offsets[:-1][np.diff(offsets) > 0]
        starts[edges] = ~blank[edges]
    begin = np.flatnonzero(starts)
    if not len(begin):
        return [np.zeros(0, np.uint64)] * (len(offsets) - 1)
    place = np.arange(len(text)) - begin[np.maximum(np.cumsum(starts) - 1, 0)]
    values = BYTE_VALUES[FOLD[text]] * PLACE_VALUES[place % len(PLACE_VALUES)] + (place // len(PLACE_VALUES)).astype(np.uint64)
    values[blank] = 0
    words = _mix(np.add.reduceat(values, begin))
    joined = words * WORD_VALUES[0]
    for k in range(1, shingle_words):
        joined[: len(words) - k] += words[k:] * WORD_VALUES[k]
    joined, bounds = _mix(joined), np.searchsorted(begin, offsets)
    out = []
    for a, b in zip(bounds[:-1], bounds[1:]):
        if b - a >= shingle_words:
            out.append(np.unique(joined[a : b - shingle_words + 1]))
        elif b > a:
            out.append(_mix((words[a:b] * WORD_VALUES[: b - a]).sum(keepdims=True) + np.uint64(b - a)))
        else:
            out.append(np.zeros(0, np.uint64))
    return out


def keys_of(shingles: np.ndarray, rows: int) -> np.ndarray:
    """Keys of which similar sets almost surely share one."""
    x = (shingles >> np.uint64(32)).astype(np.uint32)
    least = np.full(HASHES, 0xFFFFFFFF, np.uint32)
    for a in range(0, len(x), 4096):
        part = x[None, a : a + 4096] * FACTORS
        part ^= part >> np.uint32(15)
        least = np.minimum(least, (part * SHIFTS).min(axis=1))
    keys = HASHES // rows
    return _mix((least[: keys * rows].astype(np.uint64) * KEY_VALUES[: keys * rows]).reshape(keys, rows).sum(axis=1) + np.arange(keys, dtype=np.uint64))


def _sets(text_col: str, shingle_words: int, columns: list[str], schema: pa.Schema, value):
    """Each document's digest and ``value`` of its set, beside other columns."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b.slice(at, 1000) for b in batches for at in range(0, len(b), 1000)):
            found = shingle_sets(*flat_text(batch.column(text_col)), shingle_words)
            digests = pa.array([xxhash.xxh3_64_intdigest(s.tobytes()) - (1 << 63) if len(s) else None for s in found], pa.int64())
            yield pa.RecordBatch.from_arrays([*[batch.column(c) for c in columns], digests, pa.array([len(s) for s in found], pa.int64()), pa.array([value(s) if len(s) else None for s in found], schema.types[-1])], schema=schema)

    return run


class Node:
    """Sets below ``first:last``: the union of their bitmaps, their size range, and the most tokens that share bits."""

    __slots__ = ("bits", "children", "excess", "first", "last", "largest", "smallest", "together")

    def __init__(self, first, last, bits, smallest, largest, excess, children=()):
        self.first, self.last, self.bits, self.smallest, self.largest, self.excess, self.children = first, last, bits, smallest, largest, excess, children
        self.together = not children


class SignatureTree:
    """Links sets whose Jaccard similarity reaches ``threshold``, as far as it takes to connect them."""

    def __init__(self, sets: list[np.ndarray], threshold: float, fan: int = 4):
        self.sets, exact = sets, Fraction(str(threshold))
        self.over, self.under = exact.numerator, exact.denominator
        self.root, self.links = list(range(len(sets))), []
        width = max(64, 1 << int(4 * np.median([len(s) for s in sets])).bit_length())
        level = []
        for i, s in enumerate(sets):
            bitmap = np.zeros(width // 8, np.uint8)
            np.bitwise_or.at(bitmap, (s % np.uint64(width) >> np.uint64(3)).astype(int), np.uint8(1) << (s & np.uint64(7)).astype(np.uint8))
            bits = int.from_bytes(bitmap.tobytes(), "little")
            level.append(Node(i, i + 1, bits, len(s), len(s), len(s) - bits.bit_count()))
        while len(level) > 1:
            level = [self._over(own) if len(own) > 1 else own[0] for own in (level[i : i + fan] for i in range(0, len(level), fan))]
        self.top = level[0]

    @staticmethod
    def _over(nodes: list[Node]) -> Node:
        bits = 0
        for node in nodes:
            bits |= node.bits
        return Node(nodes[0].first, nodes[-1].last, bits, min(n.smallest for n in nodes), max(n.largest for n in nodes), max(n.excess for n in nodes), nodes)

    def find(self, i: int) -> int:
        while self.root[i] != i:
            self.root[i] = i = self.root[self.root[i]]
        return i

    def connected(self, node: Node) -> bool:
        """Whether all sets below a node are in one component."""
        if not node.together:
            node.together = all(map(self.connected, node.children)) and len({self.find(n.first) for n in node.children}) == 1
        return node.together

    def possible(self, a: Node, b: Node) -> bool:
        """Whether sizes and bitmaps leave room for a similar pair: overlap * (1 + t) >= t * (size + size)."""
        if self.over * max(a.smallest, b.smallest) > self.under * min(a.largest, b.largest):
            return False
        overlap = (a.bits & b.bits).bit_count() + min(a.excess, b.excess)
        return (self.over + self.under) * overlap >= self.over * (a.smallest + b.smallest)

    def join(self) -> list[tuple[int, int]]:
        self._within(self.top)
        return self.links

    def _within(self, node: Node) -> None:
        for child in node.children:
            self._within(child)
        for i, a in enumerate(node.children):
            for b in node.children[i + 1 :]:
                self._between(a, b)

    def _between(self, a: Node, b: Node) -> None:
        if not self.possible(a, b) or self.connected(a) and self.connected(b) and self.find(a.first) == self.find(b.first):
            return
        if a.children or b.children:
            large, small = (a, b) if a.last - a.first >= b.last - b.first else (b, a)
            for child in large.children:
                self._between(child, small)
            return
        x, y = self.sets[a.first], self.sets[b.first]
        both = np.concatenate([x, y])
        both.sort()
        overlap = int((both[1:] == both[:-1]).sum())
        if self.under * overlap >= self.over * (len(x) + len(y) - overlap):
            self.links.append((a.first, b.first))
            self.root[self.find(a.first)] = self.find(b.first)


def _join_group(threshold: float):
    def run(table: pa.Table) -> pa.Table:
        distinct = {d: np.frombuffer(s.as_py(), np.uint64) for d, s in zip(table["digest"].to_pylist(), table["shingles"])}
        # By smallest hashes: similar sets stand near each other and share nodes.
        digests = sorted(distinct, key=lambda d: (distinct[d][:4].tolist(), d))
        links = SignatureTree([distinct[d] for d in digests], threshold).join()
        return pa.table([pa.array([digests[i] for i, _ in links], pa.int64()), pa.array([digests[j] for _, j in links], pa.int64())], names=["a", "b"])

    return run


@any_names
def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 5, threshold: float = 0.8) -> DataFrame:
    """Add ``n_shingles``, ``component_id`` and ``group_key`` to each document.

    Documents link when their sets of word sequences have a Jaccard similarity of
    at least ``threshold``; ``component_id`` is the smallest id that links reach.
    Null texts and texts without words have no sequences and link with nothing.
    Rows that share an id are separate documents; those without an id take part
    in links but never name a component.  ``group_key`` is equal for exactly the
    rows of one component, and null without sequences.  Columns with the names of
    results are replaced.
    """
    rows = rows_per_key(threshold)
    docs = docs.drop(*[c for c in ("n_shingles", "component_id", "group_key") if c not in (id_col, text_col)])
    # Any row with the same id and text has the same set.
    known = docs.select(F.xxhash64(id_col, F.xxhash64(text_col)).alias("_row"), F.col(text_col).alias("_text"))
    schema = T.StructType([T.StructField("_row", T.LongType()), T.StructField("digest", T.LongType()), T.StructField("n_shingles", T.LongType()), T.StructField("keys", T.ArrayType(T.LongType()))])
    as_keys = lambda s: keys_of(s, rows).view(np.int64)
    sketches = stage(known.mapInArrow(frugal(_sets("_text", shingle_words, ["_row"], to_arrow_schema(schema), as_keys)), schema), "sketches")
    keys = sketches.where("digest is not null").groupBy("digest").agg(F.first("keys").alias("keys")).select("digest", F.explode("keys").alias("key"))
    meeting = keys.groupBy("key").agg(F.min("digest").alias("least"), F.count("*").alias("n")).where("n > 1")
    groups = connected_components(keys.join(meeting, "key").select(F.col("digest").alias("a"), F.col("least").alias("b")))
    groups = stage(groups.select(F.col("id").alias("digest"), F.col("component").alias("group")), "similar-groups")
    # Groups beyond GROUP sets are cut into parts, and each two parts are joined in a task of their own.
    parts = groups.groupBy("group").agg(F.ceil(F.count("*") / GROUP).cast("int").alias("parts"))
    one = sketches.where("digest is not null").groupBy("digest").agg(F.min("_row").alias("_row"))
    wanted = one.join(groups, "digest").select("_row", "group")
    set_schema = T.StructType([T.StructField("group", T.LongType()), T.StructField("digest", T.LongType()), T.StructField("n_shingles", T.LongType()), T.StructField("shingles", T.BinaryType())])
    sets = known.join(wanted, "_row").mapInArrow(frugal(_sets("_text", shingle_words, ["group"], to_arrow_schema(set_schema), np.ndarray.tobytes)), set_schema)
    own = F.pmod(F.xxhash64("digest"), F.col("parts"))
    other = F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    spread = sets.join(parts, "group").withColumn("_own", own).withColumn("_other", other)
    tasks = spread.groupBy("group", F.least("_own", "_other").alias("_low"), F.greatest("_own", "_other").alias("_high"))
    links = tasks.applyInArrow(_join_group(threshold), "a bigint, b bigint")
    component = connected_components(links)
    placed = sketches.select("_row", "digest", "n_shingles").distinct().join(component, F.col("digest") == F.col("id"), "left").select("_row", "n_shingles", F.coalesce("component", "digest").alias("_component"))
    found = docs.withColumn("_row", F.xxhash64(id_col, F.xxhash64(text_col))).join(placed, "_row", "left")
    names = found.where("_component is not null").groupBy(F.col("_component").alias("_named")).agg(F.min(id_col).alias("_least"))
    found = found.join(names, F.col("_component") == F.col("_named"), "left")
    component_id = F.when(F.col("_component").isNull(), F.col(id_col)).otherwise(F.col("_least"))
    return found.select(*docs.columns, "n_shingles", component_id.alias("component_id"), F.col("_component").alias("group_key"))
