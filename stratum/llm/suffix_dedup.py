"""Removal of passages that already stand in an earlier document.

Every string of ``threshold`` bytes is the prefix of one text suffix.  A
depth-limited radix sort orders those suffixes by most-significant digits and
stops at ``threshold`` bytes, so its groups are exactly the repeated strings; a
group that holds a single document is dropped before the next digit is read.

The first digit also spreads the work.  It is the window's *anchor*: the 16-byte
string in the window with the smallest hash, which equal windows share.  About
18 neighbouring windows have one anchor in common, so they travel as one *run*
of at most 84 bytes.  Documents are packed into blocks of a few megabytes, and
a block sends each distinct run once however often it holds it.  A passage that
a third of all documents share therefore reaches its bucket once per block.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from stratum.llm.blocks import flat_text, frugal, ranges, squeeze, stage, unsqueeze

ANCHOR = 16
BLOCK_BYTES = 4 << 20
BUCKET_BYTES = 16 << 20
BYTES_AT_ONCE = 1 << 18
WINDOWS_AT_ONCE = 400_000
MIX = np.uint64(0x9E3779B97F4A7C15)


def _hashes(text: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the 16 bytes from each position on."""
    h = (text.astype(np.uint64) + np.uint64(1)) * MIX
    h ^= h >> np.uint64(29)
    for step, odd in ((1, 0xBF58476D1CE4E5B9), (2, 0x94D049BB133111EB), (4, 0xD6E8FEB86659FD93), (8, 0xFF51AFD7ED558CCD)):
        h = h[:-step] * np.uint64(odd) + h[step:]
        h ^= h >> np.uint64(31)
    return h


def _sliding_min(x: np.ndarray, width: int) -> np.ndarray:
    """The least of ``width`` neighbours from each position on."""
    have = 1
    while have < width:
        step = min(have, width - have)
        x = np.minimum(x[:-step], x[step:])
        have += step
    return x


class Runs:
    """The distinct runs of one block of documents, in a fixed order.

    ``doc`` and ``start`` locate every occurrence and ``which`` names its run.
    """

    def __init__(self, text: np.ndarray, offsets: np.ndarray, comparable: np.ndarray, threshold: int):
        n = len(text) - threshold + 1
        self.doc = self.start = self.which = self.first = np.zeros(0, np.int64)
        self.length = self.anchor = self.first_doc = self.last_doc = np.zeros(0, np.int64)
        self.key = np.zeros(0, np.uint64)
        if n <= 0:
            return
        hashes, least = np.empty(len(text) - ANCHOR + 1, np.uint64), np.empty(n, np.uint64)
        for a in range(0, n, BYTES_AT_ONCE):  # what is worked out on the way is many times as large as the text
            b = min(a + BYTES_AT_ONCE, n)
            part = hashes[a : b + threshold - ANCHOR] = _hashes(text[a : b + threshold - 1])
            place = np.arange(a, a + len(part), dtype=np.uint64)
            least[a:b] = _sliding_min((part & np.uint64(0xFFFFFFFF00000000)) | place, threshold - ANCHOR + 1)
        long = np.flatnonzero((np.diff(offsets) >= threshold) & comparable)
        bounds = np.zeros(n + 1, np.int8)  # a document starts at most one window after another one's last
        bounds[offsets[long]] += 1
        bounds[offsets[long + 1] - threshold + 1] -= 1
        inside = np.cumsum(bounds, dtype=np.int8) > 0
        begins = inside[:-1].copy()
        begins[1:] &= (least[1:] != least[:-1]) | ~inside[:-2]
        start = np.flatnonzero(begins)
        if not len(start):
            return
        ends = inside[:-1] & ~inside[1:]
        ends[:-1] |= inside[:-2] & (least[1:] != least[:-1])
        length = np.flatnonzero(ends) - start + threshold
        at = (least[start] & np.uint64(0xFFFFFFFF)).astype(np.int64)
        digest = length.astype(np.uint64) * MIX + (at - start).astype(np.uint64)
        for step in range(0, 2 * threshold - ANCHOR, ANCHOR):
            digest = (digest ^ (digest >> np.uint64(32))) * MIX + hashes[start + np.minimum(step, length - ANCHOR)]
        _, first, which = np.unique(digest, return_index=True, return_inverse=True)
        self.doc, self.start, self.which = np.searchsorted(offsets, start, "right") - 1, start, which
        self.length, self.anchor, self.key = length[first], (at - start)[first], hashes[at[first]]
        self.first, self.first_doc, self.last_doc = start[first], self.doc[first], np.zeros(len(first), np.int64)
        np.maximum.at(self.last_doc, which, self.doc)

    def by_bucket(self, buckets: int) -> Iterator[tuple[int, np.ndarray]]:
        """The runs of each bucket, in the order in which the documents hold them."""
        bucket = ((self.key >> np.uint64(20)) % np.uint64(buckets)).astype(np.int64)
        order = np.lexsort((self.first, bucket))
        cuts = np.flatnonzero(np.diff(bucket[order])) + 1
        for own in np.split(order, cuts) if len(order) else []:
            yield int(bucket[own[0]]), own


def _pack(id_col: str, text_col: str, block_bytes: int):
    """Batches of documents to blocks: sorted by id, compressed, with a number that is unique in the table."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            sizes = np.cumsum(np.maximum(pc.fill_null(pc.binary_length(batch.column(text_col)), 0).to_numpy(zero_copy_only=False), 16))
            cuts = np.unique(np.concatenate([[0], np.flatnonzero(np.diff(sizes // block_bytes)) + 1, [len(batch)]]))
            for a, b in zip(cuts[:-1], cuts[1:]):
                part = pa.Table.from_batches([batch.slice(a, b - a)]).sort_by(id_col).combine_chunks()
                sink = pa.BufferOutputStream()
                with pa.ipc.new_stream(sink, part.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as out:
                    out.write_table(part)
                size = int(pc.sum(pc.binary_length(part[text_col])).as_py() or 0)
                yield pa.record_batch([[number], [size], [sink.getvalue().to_pybytes()]], names=["block", "size", "docs"])
                number += 1

    return run


def _open(docs: bytes, id_col: str, text_col: str, threshold: int) -> tuple[pa.Table, np.ndarray, np.ndarray, np.ndarray, Runs]:
    table = pa.ipc.open_stream(docs).read_all()
    text, offsets = flat_text(table[text_col])
    known = pc.is_valid(table[id_col]).to_numpy(zero_copy_only=False)
    ids = table[id_col].cast(pa.int64()).fill_null(0).to_numpy()
    return table, text, offsets, ids, Runs(text, offsets, known, threshold)


def _send(id_col: str, text_col: str, threshold: int, buckets: int):
    """The runs of each block, a row for each bucket that gets any."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, docs in zip(batch.column("block").to_pylist(), batch.column("docs")):
                _, text, _, ids, runs = _open(docs.as_py(), id_col, text_col, threshold)
                rows = [
                    (bucket, block, squeeze(
                        text[ranges(runs.first[own], runs.length[own])], runs.length[own].astype(np.uint16), runs.anchor[own].astype(np.uint16),
                        np.diff(ids[runs.first_doc[own]], prepend=0), ids[runs.last_doc[own]] - ids[runs.first_doc[own]]))
                    for bucket, own in runs.by_bucket(buckets)
                ]
                if rows:
                    yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), (pa.int32(), pa.int64(), pa.binary()))], names=["bucket", "block", "runs"])

    return run


def repeated_windows(text, start, length, anchor, low, high, threshold: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Windows of runs that stand in two documents or more: run, offset in it, and the smallest document.

    ``low`` and ``high`` are the smallest and largest document that hold a run.
    """
    first_digit = np.lib.stride_tricks.sliding_window_view(text, ANCHOR)[start + anchor].view(np.uint64)
    key = (first_digit[:, 0] ^ (first_digit[:, 0] >> np.uint64(32))) * MIX + first_digit[:, 1]
    order = np.argsort(key, kind="stable")
    heads = np.flatnonzero(np.concatenate([[True], np.diff(key[order]) != 0]))
    shared = np.minimum.reduceat(low[order], heads) < np.maximum.reduceat(high[order], heads)
    sizes = np.diff(np.append(heads, len(order)))
    order, group = order[np.repeat(shared, sizes)], np.repeat(np.arange(len(heads)), sizes)[np.repeat(shared, sizes)]
    windows = np.lib.stride_tricks.sliding_window_view(text, threshold)
    found = []
    count = length[order] - threshold + 1
    total = np.cumsum(count)
    a = 0
    while a < len(order):  # whole groups, about WINDOWS_AT_ONCE windows at a time
        b = np.searchsorted(total, (total[a - 1] if a else 0) + WINDOWS_AT_ONCE, "right")
        b = max(np.searchsorted(group, group[min(b, len(order) - 1)], "left") if b < len(order) else b, np.searchsorted(group, group[a], "right"))
        run = np.repeat(order[a:b], count[a:b])
        offset = ranges(np.zeros(b - a, np.int64), count[a:b])
        g = np.repeat(group[a:b], count[a:b]) * (2 * threshold) + offset - anchor[run] + threshold
        by_place = np.argsort(g, kind="stable")
        found.append(_radix(windows, start, run[by_place], offset[by_place], g[by_place], low, high, threshold))
        a = b
    return tuple(np.concatenate(x) for x in zip(*found)) if found else (np.zeros(0, np.int64),) * 3


def _radix(windows, start, run, offset, group, low, high, threshold):
    """Sort the windows of each group by digits of eight bytes; after each digit, groups of one document go."""
    digits = np.zeros((len(run), -(-threshold // 8) * 8), np.uint8)
    digits[:, :threshold] = windows[start[run] + offset]
    digits = digits.view(">u8")
    head = np.concatenate([[True], np.diff(group) != 0])
    for k in range(digits.shape[1]):
        digit = digits[:, k].astype(np.uint64)
        change = np.concatenate([[False], digit[1:] != digit[:-1]]) & ~head
        if change.any():  # only groups whose digits differ are out of order
            label = np.cumsum(head) - 1
            mixed = np.flatnonzero(np.isin(label, np.unique(label[change])))
            order = mixed[np.lexsort((digit[mixed], label[mixed]))]
            run[mixed], offset[mixed], digits[mixed] = run[order], offset[order], digits[order]
            digit = digits[:, k].astype(np.uint64)
            head = head | np.concatenate([[True], digit[1:] != digit[:-1]])
        heads = np.flatnonzero(head)
        least = np.minimum.reduceat(low[run], heads)
        sizes = np.diff(np.append(heads, len(run)))
        keep = np.repeat(least < np.maximum.reduceat(high[run], heads), sizes)
        run, offset, digits, head, least = run[keep], offset[keep], digits[keep], head[keep], np.repeat(least, sizes)[keep]
        if not len(run):
            break
    later = least < high[run]
    return run[later], offset[later], least[later]


def _match(threshold: int):
    """All runs of a bucket to the answers for each block: which windows an earlier document holds."""

    def run(table: pa.Table) -> pa.Table:
        parts = [unsqueeze(x.as_py()) for x in table["runs"]]
        text, length, anchor = (np.concatenate([p[i] for p in parts]) for i in range(3))
        length, anchor = length.astype(np.int64), anchor.astype(np.int64)
        low = np.concatenate([np.cumsum(p[3]) for p in parts])
        high = low + np.concatenate([p[4] for p in parts])
        ends = np.cumsum([len(p[1]) for p in parts])
        del parts
        which, offset, least = repeated_windows(text, np.cumsum(length) - length, length, anchor, low, high, threshold)
        order = np.lexsort((offset, which))
        which, offset, least = which[order], offset[order], least[order]
        head = np.concatenate([[True], (np.diff(which) != 0) | (np.diff(offset) != 1) | (np.diff(least) != 0)])[: len(which)]
        heads = np.flatnonzero(head)
        which, first, last, least = which[heads], offset[heads], offset[np.append(heads[1:], len(offset))[: len(heads)] - 1], least[heads]
        blocks, out = table["block"].to_pylist(), []
        for i, (a, b) in enumerate(zip(np.searchsorted(which, np.append(0, ends[:-1])), np.searchsorted(which, ends))):
            if b > a:
                begin = ends[i - 1] if i else 0
                out.append((blocks[i], table["bucket"][0].as_py(), squeeze((which[a:b] - begin).astype(np.uint32), first[a:b].astype(np.uint16), last[a:b].astype(np.uint16), least[a:b])))
        columns = list(zip(*out)) or [[], [], []]
        return pa.table([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int32(), pa.binary()))], names=["block", "bucket", "found"])

    return run


def _whole_characters(gone: np.ndarray, text: np.ndarray, starts: np.ndarray) -> None:
    """Widen the marked bytes of UTF-8 texts that begin at ``starts`` to whole characters."""
    inside = (text & 0xC0) == 0x80
    inside[starts] = False
    for _ in range(3):  # a character has four bytes at most
        gone[1:] |= gone[:-1] & inside[1:]
    for _ in range(3):
        gone[:-1] |= gone[1:] & inside[1:]


def _cut(id_col: str, text_col: str, threshold: int, buckets: int, whole_characters: bool, schema: pa.Schema):
    """Blocks and their answers to documents without the repeated passages."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for docs, answers in zip(batch.column("docs"), batch.column("answers")):
                table, text, offsets, ids, runs = _open(docs.as_py(), id_col, text_col, threshold)
                found = {x["bucket"]: x["found"] for x in answers.as_py() or []}
                covered = np.zeros(len(text) + 1, np.int32)
                by_run = np.argsort(runs.which, kind="stable")
                begin = np.searchsorted(runs.which[by_run], np.arange(len(runs.first) + 1))
                for bucket, own in runs.by_bucket(buckets) if found else []:
                    if bucket in found:
                        which, first, last, least = unsqueeze(found[bucket])
                        which = own[which]
                        times = begin[which + 1] - begin[which]
                        at = by_run[ranges(begin[which], times)]
                        later = np.repeat(least, times) < ids[runs.doc[at]]
                        np.add.at(covered, (runs.start[at] + np.repeat(first, times))[later], 1)
                        np.add.at(covered, (runs.start[at] + np.repeat(last, times))[later] + threshold, -1)
                gone = np.cumsum(covered)[:-1] > 0
                inner = offsets[:-1][np.diff(offsets) > 0]
                if whole_characters:
                    _whole_characters(gone, text, inner)
                removed = np.diff(np.concatenate([[0], np.cumsum(gone)])[offsets])
                opens = gone.copy()
                opens[1:] &= ~gone[:-1]
                opens[inner] = gone[inner]  # a passage ends where its document does
                spans = np.diff(np.concatenate([[0], np.cumsum(opens)])[offsets])
                left = text[~gone].tobytes()
                bounds = offsets - np.concatenate([[0], np.cumsum(removed)])
                kept = [left[a:b] for a, b in zip(bounds[:-1], bounds[1:])]
                columns = {"n_bytes": np.diff(offsets), "n_removed": removed, "n_spans": spans, "kept": pa.array(kept, pa.binary())}
                out = pa.Table.from_arrays([pa.array(columns[f.name]) if f.name in columns else table[f.name] for f in schema], schema.names)
                yield from out.cast(schema).to_batches(max_chunksize=2000)

    return run


def remove_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", threshold: int = 50,
                             block_bytes: int = BLOCK_BYTES, bucket_bytes: int = BUCKET_BYTES, whole_characters: bool = False) -> DataFrame:
    """Mark each byte covered by a ``threshold``-byte string that also starts in a document with a smaller id.

    Returns the rows and columns of ``docs`` with ``n_bytes``, ``n_removed``,
    ``n_spans`` (maximal removed stretches) and ``kept`` (the remaining bytes);
    columns of these names in ``docs`` are replaced.  Strings are judged on the
    texts as given and never cross documents.  A null text counts as empty.  Rows
    with equal ids don't affect each other, and rows without an id neither lose
    text nor make others lose any.  With ``whole_characters``, a character goes if
    any of its bytes does, so ``kept`` is valid UTF-8.  No rows give no rows.
    """
    if threshold < 2 * ANCHOR:
        raise ValueError(f"threshold must be at least {2 * ANCHOR} bytes")
    added = T.StructType([T.StructField("n_bytes", T.LongType()), T.StructField("n_removed", T.LongType()), T.StructField("n_spans", T.LongType()), T.StructField("kept", T.BinaryType())])
    docs = docs.drop(*[c for c in added.names if c not in (id_col, text_col)])
    schema = T.StructType([*docs.schema.fields, *added.fields])
    blocks = stage(docs.mapInArrow(frugal(_pack(id_col, text_col, block_bytes)), "block bigint, size bigint, docs binary"), "passage-blocks")
    buckets = max(1, int((blocks.agg(F.sum("size")).first()[0] or 0) // bucket_bytes))
    runs = blocks.select("block", "docs").mapInArrow(frugal(_send(id_col, text_col, threshold, buckets)), "bucket int, block bigint, runs binary")
    found = stage(runs.groupBy("bucket").applyInArrow(_match(threshold), "block bigint, bucket int, found binary"), "passages-found")
    answers = found.groupBy("block").agg(F.collect_list(F.struct("bucket", "found")).alias("answers"))
    arrow = to_arrow_schema(schema)
    return blocks.join(answers, "block", "left").select("docs", "answers").mapInArrow(frugal(_cut(id_col, text_col, threshold, buckets, whole_characters, arrow)), schema)
