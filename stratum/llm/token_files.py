"""Token ids in files that readers can enter at any document.

A file follows the seekable Zstandard format: independent frames, then a seek
table in a skippable frame with each frame's compressed size, size and checksum.
Each frame holds the token ids of one document, but for the last, which lists
the documents' ids.  A reader fetches the seek table and then only the frames of
the documents it wants.  Plain ``zstd -d`` reads the files too.
"""

from __future__ import annotations

import os
import re
import struct
import uuid
from collections.abc import Iterable, Iterator, Sequence
from functools import lru_cache
from itertools import accumulate, chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from stratum.llm.blocks import WhenIdle, shared_file, stage
from stratum.session import scratch_path

VOCABULARY = "word_bpe_49k.json"
SKIPPABLE, SEEKABLE, WITH_CHECKSUMS = 0x184D2A5E, 0x8F92EAB1, 0x80
NO_ID = np.iinfo(np.int64).min
# str.split() also cuts at these four control characters, which aren't white space to the tokenizer.
SEPARATORS = re.compile("[\x1c-\x1f]")
# A word of letters that have one form only, and the ASCII punctuation behind it: the tokenizer cuts between the two.
SIMPLE = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]+)([!-/:-@\[-`{-~]*)")
# Words that a worker remembers before it starts afresh; longer ones aren't kept.
WORDS_KEPT, LONGEST_KEPT = 1_000_000, 64
TEXTS_AT_ONCE = 100
FILES = "part int, path string, documents bigint, tokens bigint"


def default_vocabulary() -> str:
    """The tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


class WordTokenizer:
    """Encodes texts with a tokenizer that ignores case, drops white space and marks the ends of words.

    Words return often, so their ids are kept, and so are those of their letters
    alone.  The letters that some texts bring anew are encoded in one call.
    """

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.kind = "<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4"
        ending = self.tokenizer.model.end_of_word_suffix
        if not ending or self._ids("A b") != self._ids("a") + self._ids("B"):
            raise ValueError("the tokenizer must mark the ends of words and ignore case")
        self.ends = np.zeros(self.tokenizer.get_vocab_size(), bool)
        self.ends[[i for token, i in self.tokenizer.get_vocab().items() if token.endswith(ending)]] = True
        self.words: dict[str, bytes] = {}
        self.parts: dict[str, bytes] = {}
        self.in_use = WhenIdle(self.forget)

    def _ids(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, self.kind).tobytes()

    def _learn(self, new: Iterable[str]) -> None:
        """Encode new words: their letters together, cut where words end, and whatever stands behind the letters."""
        simple = []
        for word in new:
            if found := SIMPLE.fullmatch(word):
                simple.append((word, found[1].lower(), found[2]))
            else:
                self.words[word] = self._ids(word)
        letters = list({x for _, x, _ in simple}.difference(self.parts))
        if letters:
            ids = np.array(self.tokenizer.encode(" ".join(letters), add_special_tokens=False).ids, self.kind)
            data, cuts = ids.tobytes(), (np.flatnonzero(self.ends[ids]) + 1) * ids.itemsize
            self.parts.update(zip(letters, map(data.__getitem__, map(slice, [0, *cuts.tolist()], cuts.tolist()))))
        for rest in {x for *_, x in simple}.difference(self.parts):
            self.parts[rest] = self._ids(rest)
        parts = self.parts
        self.words.update((word, parts[own] + parts[rest]) for word, own, rest in simple)

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of each text; new words of all of them are learned first."""
        if len(self.words) > WORDS_KEPT:
            self.forget()
        split = [None if SEPARATORS.search(text) else text.split() for text in texts]
        new = set(chain.from_iterable(filter(None, split))).difference(self.words)
        self._learn(new)
        ids = (self._ids(text) if words is None else b"".join(map(self.words.__getitem__, words)) for text, words in zip(texts, split))
        out = [np.frombuffer(x, self.kind) for x in ids]
        for word in filter(lambda w: len(w) > LONGEST_KEPT, new):
            del self.words[word]
            self.parts.pop(word.lower(), None)
        return out

    def forget(self) -> None:
        self.words, self.parts = {}, {}


@lru_cache(maxsize=1)
def _tokenizer(definition: str) -> WordTokenizer:
    """One tokenizer for all tasks of a Python worker, which so keeps what it remembers."""
    return WordTokenizer(definition)


class TokenFileWriter:
    """Writes frames one after another and the seek table at the end."""

    def __init__(self, out):
        self.out, self.frames = out, []
        self.compressor = zstandard.ZstdCompressor(level=3, write_checksum=True)

    def frame(self, data: bytes) -> None:
        packed = self.compressor.compress(data)
        self.out.write(packed)
        self.frames.append((len(packed), len(data), xxhash.xxh64_intdigest(data) & 0xFFFFFFFF))

    def close(self) -> None:
        table = np.array(self.frames, "<u4").tobytes()
        self.out.write(struct.pack("<II", SKIPPABLE, len(table) + 9) + table + struct.pack("<IBI", len(self.frames), WITH_CHECKSUMS, SEEKABLE))
        self.out.close()


class TokenFile:
    """Reads single documents of a file; a frame that doesn't match its checksum is an error."""

    def __init__(self, path: str):
        self.file, self.unpacker = shared_file(path), zstandard.ZstdDecompressor()
        size = self.file.size()
        count, _, magic = struct.unpack("<IBI", self.file.read_at(9, size - 9))
        if magic != SEEKABLE:
            raise ValueError(f"{path} has no seek table")
        self.table = np.frombuffer(self.file.read_at(count * 12, size - 9 - count * 12), "<u4").reshape(-1, 3).astype(np.int64)
        self.at = np.concatenate([[0], np.cumsum(self.table[:, 0])])
        head = self._frame(count - 1)
        self.kind, self.ids = f"<u{head[0]}", np.frombuffer(head, "<i8", offset=1)

    def _frame(self, k: int) -> bytes:
        packed, size, checksum = self.table[k]
        data = self.unpacker.decompress(self.file.read_at(int(packed), int(self.at[k])), max_output_size=int(size))
        if xxhash.xxh64_intdigest(data) & 0xFFFFFFFF != checksum:
            raise ValueError(f"frame {k} is damaged")
        return data

    def tokens(self, k: int) -> np.ndarray:
        """The token ids of the file's k-th document."""
        return np.frombuffer(self._frame(k), self.kind)


def write_token_files(docs: DataFrame, folder: str | None = None, id_col: str = "doc_id", text_col: str = "text", end_id: int | None = 1, vocabulary: str | None = None) -> DataFrame:
    """Tokenize whole texts and write them in ascending id order; one row per file, in the order of ``part``.

    ``vocabulary`` is a tokenizer file; it must ignore case, drop white space and
    mark the ends of words, or an error is raised.
    ``end_id`` is appended to each document.  A null text has no ids of its own.
    Rows without an id come first; rows with equal ids are ordered by text.
    Files of attempts that failed may stay in ``folder`` but aren't listed.  No
    rows give no files.
    """
    spark = docs.sparkSession
    definition = Path(vocabulary or default_vocabulary()).read_text()  # under 2 MB; goes to the executors with the task
    folder = folder or scratch_path(spark, "tokens")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        tokenizer, ids, out, documents = _tokenizer(definition), [], None, 0
        end = b"" if end_id is None else np.array([end_id], tokenizer.kind).tobytes()
        part = TaskContext.get().partitionId()
        path = f"{folder}/{part:08d}-{uuid.uuid4().hex}.ids.zst"
        with tokenizer.in_use:
            for batch in filter(len, batches):
                out = out or TokenFileWriter(shared_file(path, write=True))
                ids.append(batch.column(0).cast(pa.int64()).fill_null(NO_ID).to_numpy())
                documents += len(batch)
                for at in range(0, len(batch), TEXTS_AT_ONCE):
                    for own in tokenizer.encode([text.as_py() or "" for text in batch.column(1)[at : at + TEXTS_AT_ONCE]]):
                        out.frame(own.tobytes() + end)
        if out:
            width = int(tokenizer.kind[-1])
            tokens = sum(size for _, size, _ in out.frames) // width
            out.frame(bytes([width]) + np.concatenate(ids).astype("<i8").tobytes())
            out.close()
            yield pa.record_batch([pa.array([part], pa.int32()), [path], [documents], [tokens]], names=["part", "path", "documents", "tokens"])

    ordered = docs.select(id_col, text_col).repartitionByRange(F.col(id_col)).sortWithinPartitions(id_col, text_col)
    return stage(ordered.mapInArrow(run, FILES), "token-files")


def read_token_files(files: DataFrame, columns: Sequence[str] = ("doc_id", "start", "ids")) -> DataFrame:
    """One row per document: its id, the number of token ids before it in all files, and its ids (little-endian 32-bit)."""
    spark: SparkSession = files.sparkSession
    listed = sorted((r.part, r.path, r.tokens) for r in files.collect())  # a row for each file
    starts = accumulate((tokens for *_, tokens in listed), initial=0)
    places = spark.createDataFrame([(path, start) for (_, path, _), start in zip(listed, starts)], "path string, start bigint")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path, start in ((p, s) for batch in batches for p, s in zip(*map(pa.Array.to_pylist, batch.columns))):
            file = TokenFile(path)
            for a in range(0, len(file.ids), 500):
                own = [file.tokens(k) for k in range(a, min(a + 500, len(file.ids)))]
                begins = start + np.cumsum([0, *map(len, own)])
                ids = [None if i == NO_ID else i for i in file.ids[a : a + 500].tolist()]
                yield pa.record_batch([pa.array(ids, pa.int64()), begins[:-1], pa.array([x.astype("<u4").tobytes() for x in own], pa.binary())], names=list(columns))
                start = int(begins[-1])

    spread = places.repartition(max(1, len(listed)))
    return spread.mapInArrow(run, "{} bigint, {} bigint, {} binary".format(*columns))
