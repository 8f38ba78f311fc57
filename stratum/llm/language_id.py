"""Language identification by a small convolutional network over bytes.

Bytes become short vectors; filters of several widths slide over them, each keeps
its strongest match in the window, and a softmax over these matches gives the
languages.  The network is trained in numpy on labelled texts and then reads whole
texts as batches of fixed-length windows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from stratum.llm.blocks import flat_text

WINDOW = 128
WIDTHS = (2, 3, 4)
FILTERS = 16
BYTE_SIZE = 8
WINDOWS_AT_ONCE = 64
UNKNOWN = "und"


class ByteNetwork:
    """Windows of bytes (0: nothing there) to log probabilities of classes."""

    def __init__(self, classes: int, seed: int = 0):
        rng = np.random.default_rng(seed)
        draw = lambda *shape: rng.normal(0, shape[0] ** -0.5, shape).astype(np.float32)
        self.weights = {"bytes": rng.normal(0, 1, (256, BYTE_SIZE)).astype(np.float32), "out": draw(len(WIDTHS) * FILTERS, classes), "bias": np.zeros(classes, np.float32)}
        for width in WIDTHS:
            self.weights |= {f"filter{width}": draw(width * BYTE_SIZE, FILTERS), f"bias{width}": np.zeros(FILTERS, np.float32)}
        self.weights["bytes"][0] = 0

    def _matches(self, windows: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
        """The bytes' vectors side by side for each place of a filter, and how well the filters match there."""
        places = windows.shape[1] - width + 1
        seen = self.weights["bytes"][np.lib.stride_tricks.sliding_window_view(windows, width, axis=1)].reshape(len(windows) * places, -1)
        return seen.reshape(len(windows), places, -1), (seen @ self.weights[f"filter{width}"]).reshape(len(windows), places, FILTERS)

    def _classes(self, pooled: np.ndarray) -> np.ndarray:
        scores = pooled @ self.weights["out"] + self.weights["bias"]
        scores -= scores.max(1, keepdims=True)
        return scores - np.log(np.exp(scores).sum(1, keepdims=True))

    def __call__(self, windows: np.ndarray) -> np.ndarray:
        pooled = []
        for width in WIDTHS:
            places = windows.shape[1] - width + 1
            # What each byte adds to each filter's match, by its place under the filter.
            adds = self.weights["bytes"] @ self.weights[f"filter{width}"].reshape(width, BYTE_SIZE, FILTERS)
            match = adds[0][windows[:, :places]]
            for j in range(1, width):
                match += adds[j][windows[:, j : j + places]]
            pooled.append(np.maximum(match.max(1) + self.weights[f"bias{width}"], 0))
        return self._classes(np.concatenate(pooled, 1))

    def gradients(self, windows: np.ndarray, wanted: np.ndarray) -> dict[str, np.ndarray]:
        """How the mean loss over labelled windows changes with each weight."""
        rows, parts = np.arange(len(windows)), []
        for width in WIDTHS:
            seen, match = self._matches(windows, width)
            best = match.argmax(1)
            value = np.take_along_axis(match, best[:, None], 1)[:, 0] + self.weights[f"bias{width}"]
            parts.append((width, best, seen[rows[:, None], best], value))
        pooled = np.maximum(np.concatenate([value for *_, value in parts], 1), 0)
        error = np.exp(self._classes(pooled))
        error[rows, wanted] -= 1
        error /= len(windows)
        found = {"out": pooled.T @ error, "bias": error.sum(0), "bytes": np.zeros_like(self.weights["bytes"])}
        back = (error @ self.weights["out"].T) * (pooled > 0)
        for k, (width, best, seen, _) in enumerate(parts):
            own = back[:, k * FILTERS : (k + 1) * FILTERS]
            found[f"bias{width}"] = own.sum(0)
            found[f"filter{width}"] = np.einsum("bfk,bf->kf", seen, own)
            to_bytes = (own[:, :, None] * self.weights[f"filter{width}"].T).reshape(len(windows), FILTERS, width, BYTE_SIZE)
            np.add.at(found["bytes"], windows[rows[:, None, None], best[:, :, None] + np.arange(width)], to_bytes)
        found["bytes"][0] = 0
        return found

    def train(self, windows: np.ndarray, wanted: np.ndarray, steps: int = 800, batch: int = 64, rate: float = 0.01, seed: int = 0) -> None:
        """Adam with a falling rate over random batches; some windows are shortened, so that short texts are known too."""
        rng = np.random.default_rng(seed)
        mean = {k: np.zeros_like(w) for k, w in self.weights.items()}
        square = {k: np.zeros_like(w) for k, w in self.weights.items()}
        for step in range(1, steps + 1):
            chosen = rng.integers(0, len(windows), batch)
            length = np.where(rng.random(batch) < 0.3, rng.integers(4, WINDOW, batch), WINDOW)
            inputs = np.where(np.arange(WINDOW) < length[:, None], windows[chosen], 0).astype(np.uint8)
            for k, g in self.gradients(inputs, wanted[chosen]).items():
                mean[k] += 0.1 * (g - mean[k])
                square[k] += 0.01 * (g * g - square[k])
                self.weights[k] -= rate * (1 - step / (steps + 1)) * (mean[k] / (1 - 0.9**step)) / (np.sqrt(square[k] / (1 - 0.99**step)) + 1e-8)


def cut_windows(text: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and length of the windows that cover each text end to end; an empty text has none."""
    sizes = np.diff(offsets)
    counts = -(-sizes // WINDOW)
    number = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    starts = np.repeat(offsets[:-1], counts) + number * WINDOW
    return starts, np.minimum(np.repeat(offsets[1:], counts) - starts, WINDOW)


def window_bytes(text: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The bytes of each window, filled up with 0."""
    at = np.arange(WINDOW)
    return np.where(at < lengths[:, None], text[np.minimum(starts[:, None] + at, len(text) - 1)], 0).astype(np.uint8)


def train_languages(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang", max_windows: int = 8000, seed: int = 0) -> tuple[list[str], ByteNetwork]:
    """Learn the languages of labelled texts: their names in order, and a network that tells them apart.

    The network is fitted on about ``max_windows`` windows at most, the same number
    from each language as far as it has them: one from each of so many random texts.
    Rows without text or language are left out.  Without any others no language is
    learned.
    """
    known = labelled.select(F.col(text_col).alias("text"), F.col(lang_col).cast("string").alias("lang")).where("text != '' and lang is not null")
    counts = {r.lang: r["count"] for r in known.groupBy("lang").count().collect()}  # a row per language
    names = sorted(counts)
    network = ByteNetwork(len(names), seed)
    if not names:
        return names, network
    # A share of each language's texts by hash; equal texts are taken once.
    shares = labelled.sparkSession.createDataFrame([(k, int(min(1, max_windows / len(names) / n) * (1 << 30))) for k, n in counts.items()], "lang string, share bigint")
    number = F.pmod(F.xxhash64(F.lit(seed), "text"), F.lit(1 << 30))
    chosen = known.join(F.broadcast(shares), "lang").where(number < F.col("share"))

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                text, offsets = flat_text(batch.column(1))
                places = np.maximum(np.diff(offsets) - WINDOW, 0) + 1
                starts = offsets[:-1] + batch.column(2).to_numpy() % places
                found = window_bytes(text, starts, np.minimum(offsets[1:] - starts, WINDOW))
                yield pa.record_batch([batch.column(0), pa.array([x.tobytes() for x in found], pa.binary())], names=["lang", "bytes"])

    picked = chosen.select("lang", "text", F.pmod(F.xxhash64("text"), F.lit(1 << 40)).alias("at")).mapInArrow(pick, "lang string, bytes binary")
    rows = sorted((r.lang, bytes(r.bytes)) for r in picked.distinct().collect())  # max_windows rows of 128 bytes
    network.train(np.frombuffer(b"".join(x for _, x in rows), np.uint8).reshape(-1, WINDOW), np.array([names.index(k) for k, _ in rows]), seed=seed)
    return names, network


def predict_language(docs: DataFrame, names: list[str], network: ByteNetwork, text_col: str = "text") -> DataFrame:
    """Add ``lang_pred`` and its probability ``score`` to each document, from its whole text alone.

    Windows count by their length.  A null text, one without any letter, and every
    text if no language was learned are ``und`` with score 0.  Rows are judged one by
    one; columns with the names of results are replaced.
    """
    docs = docs.drop(*[c for c in ("lang_pred", "score") if c != text_col])
    schema = T.StructType([*docs.schema.fields, T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())])
    arrow = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column(text_col)
            has_letter = np.array([any(map(str.isalpha, text.as_py() or "")) for text in column], bool) & bool(names)
            text, offsets = flat_text(column)
            total = np.zeros((len(batch), max(1, len(names))))
            if has_letter.any():
                starts, lengths = cut_windows(text, offsets)
                owner = np.searchsorted(offsets, starts, "right") - 1
                for a in range(0, len(starts), WINDOWS_AT_ONCE):
                    own = slice(a, a + WINDOWS_AT_ONCE)
                    np.add.at(total, owner[own], network(window_bytes(text, starts[own], lengths[own])) * lengths[own, None])
            chance = np.exp(total / np.maximum(np.diff(offsets), 1)[:, None])
            best = chance.argmax(1)
            score = np.where(has_letter, chance.max(1) / chance.sum(1), 0.0)
            found = [names[k] if ok else UNKNOWN for k, ok in zip(best, has_letter)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found, pa.string()), pa.array(score)], schema=arrow)

    return docs.mapInArrow(run, schema)
