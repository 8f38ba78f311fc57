"""Byte-level BPE encoding and decoding with a queue of merge ranks.

A pre-token starts as a linked list of bytes.  Each neighbouring pair that the
vocabulary can merge waits in the bucket of its rank.  A tree of 256-bit words
marks the buckets in use, so finding the next rank takes two find-first-set
steps however long the pre-token is; entries whose pair has changed since are
skipped when they come up.  Encoding is therefore near linear in the length,
also for pre-tokens of megabytes.

Most pre-tokens are words that return often: each task keeps a bounded table of
the ids of those it met.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator
from functools import lru_cache
from heapq import heappop, heappush
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from stratum.llm.blocks import Remembered, WhenIdle, frugal

# The split pattern that the 50,256-token byte vocabularies were built with.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
VOCABULARY = "byte_bpe_50k.tiktoken"
BITS = [1 << i for i in range(256)]
# A word of letters and the ASCII punctuation behind it: the pattern cuts between the two.
SIMPLE = re.compile(r"( [A-Za-zÀ-ÖØ-öø-ÿ]+)([!-/:-@\[-`{-~]*)")


def default_vocabulary() -> str:
    """The rank file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


def read_ranks(data: bytes) -> dict[bytes, int]:
    """Token bytes and their ids from the content of a rank file: one base64 token and its rank a line."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, data.splitlines())}


class ByteBpe:
    """Encodes text to ids, each little-endian unsigned 32-bit."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = PATTERN):
        self.ranks, self.pattern = ranks, regex.compile(pattern)
        self.rank_words = [0] * ((max(ranks.values()) >> 8) + 1)
        self.pieces = Remembered(lambda piece: np.array(self.merge(piece.encode()), "<u4").tobytes(), room=400_000)
        self.words = Remembered(self._word, room=100_000)
        self.in_use = WhenIdle(self.forget)
        # Between words with one space, the pattern always cuts before the space.
        self.plain = pattern == PATTERN
        self.odd_spaces = regex.compile(r"\s (?:\s|\Z)")

    def forget(self) -> None:
        self.pieces.forget()
        self.words.forget()

    def merge(self, piece: bytes) -> list[int]:
        """The ids of one pre-token: merges by ascending rank, leftmost first."""
        ranks = self.ranks
        if piece in ranks:
            return [ranks[piece]]
        n = len(piece)
        after, before, waits = list(range(1, n + 2)), list(range(-1, n)), [-1] * n
        # The queue: positions by rank, the ranks in use as bits of words, and the words in use as bits.
        buckets: dict[int, list[int]] = {}
        words, used, changed = self.rank_words, 0, range(n - 1)
        while True:
            for i in changed:  # the pair that starts here is new
                rank = waits[i] = ranks.get(piece[i : after[after[i]]], -1)
                if rank in buckets:
                    heappush(buckets[rank], i)
                elif rank >= 0:
                    buckets[rank] = [i]
                    words[rank >> 8] |= BITS[rank & 255]
                    used |= 1 << (rank >> 8)
            if not used:
                break
            word = (used & -used).bit_length() - 1
            bits = words[word]
            first = bits & -bits
            rank = word << 8 | first.bit_length() - 1
            bucket = buckets[rank]
            i = heappop(bucket)
            if not bucket:
                del buckets[rank]
                words[word] = bits ^ first
                if bits == first:
                    used &= used - 1
            if waits[i] != rank:  # the pair has changed since
                changed = ()
                continue
            j, h = after[i], before[i]
            k = after[i] = after[j]
            waits[i] = waits[j] = -1
            changed = (h,) if h >= 0 else ()
            if k < n:
                before[k] = i
                changed += (i,)
        out, i = [], 0
        while i < n:
            out.append(ranks[piece[i : after[i]]])
            i = after[i]
        return out

    def _word(self, word: str) -> bytes:
        found = SIMPLE.fullmatch(f" {word}")
        if not found:
            return self._split(f" {word}")
        letters, rest = found.groups()
        return self.pieces[letters] + self.pieces[rest] if rest else self.pieces[letters]

    def _split(self, text: str) -> bytes:
        return b"".join(map(self.pieces.__getitem__, self.pattern.findall(text)))

    def encode(self, text: str) -> bytes:
        if not self.plain or self.odd_spaces.search(text):
            return self._split(text)
        first, *words = text.split(" ")
        return self._split(first) + b"".join(map(self.words.__getitem__, words))


@lru_cache(maxsize=1)
def _open(data: bytes, pattern: str) -> ByteBpe:
    """One encoder for all tasks of a Python worker, which so keeps what it remembers."""
    return ByteBpe(read_ranks(data), pattern)


def _added(df: DataFrame, name: str, kind: T.DataType) -> tuple[DataFrame, T.StructType, pa.Schema]:
    df = df.drop(name)
    schema = T.StructType([*df.schema.fields, T.StructField(name, kind)])
    return df, schema, to_arrow_schema(schema)


def encode_documents(docs: DataFrame, text_col: str = "text", ids_col: str = "ids", vocabulary: str | None = None, pattern: str = PATTERN) -> DataFrame:
    """Add the token ids of each whole text as binary: little-endian unsigned 32-bit integers.

    Special tokens are ordinary text.  A null or empty text has no ids (empty
    binary, not null).  Rows are handled one by one, so repeated rows and ids
    don't matter; a column named ``ids_col`` is replaced.
    """
    data = Path(vocabulary or default_vocabulary()).read_bytes()  # under 1 MB; goes to the executors with the task
    docs, schema, arrow = _added(docs, ids_col, T.BinaryType())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = _open(data, pattern)
        with bpe.in_use:
            for batch in batches:
                for part in (batch.slice(at, 500) for at in range(0, len(batch), 500)):
                    ids = [bpe.encode(text.as_py() or "") for text in part.column(text_col)]
                    yield pa.RecordBatch.from_arrays([*part.columns, pa.array(ids, pa.binary())], schema=arrow)

    return docs.mapInArrow(run, schema)


def decode_documents(docs: DataFrame, ids_col: str = "ids", bytes_col: str = "decoded", vocabulary: str | None = None) -> DataFrame:
    """Add the bytes that the ids of each row stand for; null ids give no bytes (empty binary).

    An id outside the vocabulary is an error.  A column named ``bytes_col`` is replaced.
    """
    ranks = read_ranks(Path(vocabulary or default_vocabulary()).read_bytes())
    docs, schema, arrow = _added(docs, bytes_col, T.BinaryType())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        size = max(ranks.values()) + 1
        tokens = [b""] * size
        for token, i in ranks.items():
            tokens[i] = token
        for batch in batches:
            for part in (batch.slice(at, 500) for at in range(0, len(batch), 500)):
                texts = [b"".join(map(tokens.__getitem__, np.frombuffer(ids.as_py() or b"", "<u4").tolist())) for ids in part.column(ids_col)]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.binary())], schema=arrow)

    return docs.mapInArrow(frugal(run), schema)
