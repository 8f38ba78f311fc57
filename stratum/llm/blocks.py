"""Helpers shared by the corpus operators: flat text buffers, packed arrays, staged tables."""

from __future__ import annotations

import ctypes
import gc
import itertools
import pickle
import threading
from collections.abc import Callable, Iterator
from functools import lru_cache, wraps

import numpy as np
import pyarrow as pa
import pyarrow.fs
import zstandard
from pyspark.sql import DataFrame

from stratum.session import scratch_path

FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stage(df: DataFrame, purpose: str, codec: str = "zstd") -> DataFrame:
    """Write ``df`` once below the shared checkpoint folder and read it back.

    This cuts the lineage: later stages reread the files when an executor is
    lost.  The shuffle files behind the table are released as soon as it is written.
    """
    spark = df.sparkSession
    path = scratch_path(spark, purpose)
    before = spark.conf.get(FREE_SHUFFLES, "false")
    spark.conf.set(FREE_SHUFFLES, "true")
    try:
        df.write.option("compression", codec).parquet(path)
    finally:
        spark.conf.set(FREE_SHUFFLES, before)
    return spark.read.schema(df.schema).parquet(path)


def any_names(operator: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Let the table given to an operator have columns named like the operator's working columns.

    Working columns begin with an underscore.  Columns of the table that do so have
    other names while the operator runs, also where an argument names them.
    """

    @wraps(operator)
    def run(table: DataFrame, *args, **kwargs) -> DataFrame:
        free = (name for i in itertools.count() if (name := f"given_{i}") not in table.columns)
        new = {c: next(free) for c in table.columns if c.startswith("_")}
        renamed = lambda x: new.get(x, x) if isinstance(x, str) else x
        out = operator(table.withColumnsRenamed(new), *map(renamed, args), **{k: renamed(v) for k, v in kwargs.items()})
        return out.withColumnsRenamed({v: k for k, v in new.items()})

    return run


def squeeze(*arrays: np.ndarray) -> bytes:
    """Numpy arrays as one compressed value."""
    return zstandard.compress(pickle.dumps(arrays, 5), 1)


def unsqueeze(data: bytes) -> tuple[np.ndarray, ...]:
    return pickle.loads(zstandard.decompress(data))


def flat_text(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column end to end, and the n + 1 offsets of its rows (null: empty)."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]
    return data, offsets - offsets[0]


def ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """start, start + 1, ... for ``count`` numbers of each start, end to end."""
    ends = np.cumsum(counts)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - (ends - counts), counts)


class Remembered(dict):
    """Values worked out on first use, for keys that return often.

    Of at most ``2 * room`` values, those not asked for lately go first; very long keys aren't kept.
    """

    def __init__(self, work: Callable[[str], bytes], room: int = 250_000, longest: int = 64):
        super().__init__()
        self.work, self.room, self.longest, self.older = work, room, longest, {}

    def __missing__(self, key: str) -> bytes:
        value = self.older.get(key)
        if value is None:
            value = self.work(key)
        self.keep(key, value)
        return value

    def forget(self) -> None:
        self.older = {}
        self.clear()

    def keep(self, key: str, value: bytes) -> None:
        if len(key) <= self.longest:
            if len(self) >= self.room:
                self.older = dict(self)
                self.clear()
            self[key] = value


class WhenIdle:
    """Calls ``free`` once no task has been inside for a while: an idle Python worker gives back what it remembers."""

    def __init__(self, free: Callable[[], None], seconds: float = 2.0):
        self.free, self.seconds, self.timer = free, seconds, None

    def __enter__(self) -> None:
        if self.timer:
            self.timer.cancel()

    def _give_back(self) -> None:
        self.free()
        gc.collect()
        pa.default_memory_pool().release_unused()
        # The GNU C library keeps freed memory for later unless it is asked to return it.
        if trim := getattr(ctypes.CDLL(None), "malloc_trim", None):
            trim(0)

    def __exit__(self, *_) -> None:
        self.timer = threading.Timer(self.seconds, self._give_back)
        self.timer.daemon = True
        self.timer.start()


@lru_cache(maxsize=1)
def _worker() -> WhenIdle:
    return WhenIdle(lambda: None)


def frugal(run: Callable[..., Iterator]) -> Callable[..., Iterator]:
    """Let the Python worker of a task function that yields batches return its memory to the system once it is idle.

    Spark keeps idle workers beside those of later stages.
    """

    @wraps(run)
    def frugally(*args):
        with _worker():
            yield from run(*args)

    return frugally


def shared_file(path: str, write: bool = False):
    """A file in storage that all executors see, opened from a task.

    ``path`` is a URI such as ``file:/shared/x``, ``hdfs://...`` or ``s3://...``, or a plain path.
    """
    if path.startswith("file:"):
        path = "/" + path[5:].lstrip("/")
    files, inner = pa.fs.FileSystem.from_uri(path)
    if not write:
        return files.open_input_file(inner)
    files.create_dir(inner.rpartition("/")[0], recursive=True)
    return files.open_output_stream(inner, compression=None)
