"""Links between embeddings of high cosine similarity, by an epsilon grid order join.

On unit vectors, a cosine of ``least_cosine`` is a Euclidean distance epsilon.
Vectors are sorted by their cells in a grid of that width along the leading
principal directions, and the sequence is cut into blocks.  Two blocks are joined
by halving them again and again: a pair of intervals whose bounding boxes lie
further apart than epsilon is skipped, small pairs are compared in full.  Equal
vectors are compared once, with their number as weight.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratum.llm.blocks import any_names, stage
from stratum.llm.components import connected_components, local_components
from stratum.operators.keys import dense_keys

BLOCK, LEAF = 4096, 512
GRID_DIRECTIONS = 8


def principal_directions(vectors: DataFrame, count: int, sample_rows: int) -> np.ndarray:
    """The principal directions of about ``sample_rows`` of ``count`` vectors at most, strongest first."""
    share = min(1.0, sample_rows / max(1, count))
    rows = vectors.where(F.pmod(F.xxhash64("vector"), F.lit(1 << 20)) < int(np.ceil(share * (1 << 20)))).select("vector").toArrow()["vector"]
    if not len(rows):
        return np.eye(1)
    x = _unit(_matrix(rows.combine_chunks()))
    return np.linalg.eigh(x.T @ x / len(x) - np.outer(x.mean(0), x.mean(0)))[1][:, ::-1]


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(column), -1)


def _unit(x: np.ndarray) -> np.ndarray:
    x = x / np.abs(x).max(axis=1, keepdims=True)  # neither squares of large nor of tiny numbers overflow
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def _cells(directions: np.ndarray, epsilon: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                cells = np.floor(_unit(_matrix(batch.column("vector"))) @ directions[:, :GRID_DIRECTIONS] / epsilon).astype(np.int32)
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(list(cells), pa.list_(pa.int32()))], names=[*batch.schema.names, "cell"])

    return run


def join_intervals(x: np.ndarray, y: np.ndarray, least_cosine: float, epsilon: float, directions: np.ndarray, same: bool) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Index pairs with a cosine of at least ``least_cosine``; if ``same``, each pair of one block once."""
    p, q = x @ directions, y @ directions
    waiting = [(0, len(x), 0, len(y))]
    while waiting:
        a, b, c, d = waiting.pop()
        if same and c < a:
            continue
        gap = np.maximum(0, np.maximum(p[a:b].min(0) - q[c:d].max(0), q[c:d].min(0) - p[a:b].max(0)))
        if gap @ gap > epsilon * epsilon + 1e-9:
            continue
        if b - a <= LEAF and d - c <= LEAF:
            i, j = np.nonzero(x[a:b] @ y[c:d].T >= least_cosine)
            i, j = i + a, j + c
            yield (i[i < j], j[i < j]) if same else (i, j)
        elif same:  # both sides are cut alike, so that each pair of intervals comes once
            half = 1 << (max(b - a, d - c) - 1).bit_length() - 1
            waiting += [(s, min(s + half, e), t, min(t + half, f)) for s, e in ((a, min(a + half, b)), (a + half, b)) if s < e for t, f in ((c, min(c + half, d)), (c + half, d)) if t < f]
        elif b - a >= d - c:
            waiting += [(a, (a + b) // 2, c, d), ((a + b) // 2, b, c, d)]
        else:
            waiting += [(a, b, c, (c + d) // 2), (a, b, (c + d) // 2, d)]


def _links(least_cosine: float, epsilon: float, directions: np.ndarray):
    """Pairs of blocks to what their vectors add to the number of links, and links that join the same components."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                first, second = ({f: batch.column(side)[row][f] for f in ("at", "copies", "vectors")} for side in ("a", "b"))
                (ats, ns, x), (bts, ms, y) = ((np.array(s["at"].as_py()), np.array(s["copies"].as_py()), _unit(_matrix(s["vectors"].values))) for s in (first, second))
                same = ats[0] == bts[0]
                counts_a, counts_b, trees = np.zeros(len(x), np.int64), np.zeros(len(y), np.int64), []
                for i, j in join_intervals(x, y, least_cosine, epsilon, directions, same):
                    np.add.at(counts_a, i, ms[j])
                    np.add.at(counts_b, j, ns[i])
                    if len(i):
                        nodes, place = np.unique(np.concatenate([i, j + (0 if same else len(x))]), return_inverse=True)
                        label = local_components(place[: len(i)], place[len(i) :], len(nodes))
                        trees.append(np.stack([nodes, nodes[label]])[:, label != np.arange(len(nodes))])
                ids = np.concatenate([ats, bts])
                a, b = np.concatenate(trees, axis=1) if trees else np.zeros((2, 0), int)
                own = np.concatenate([counts_a, counts_b])
                hit = np.flatnonzero(own)
                yield pa.record_batch([np.concatenate([ids[hit], ids[a]]), np.concatenate([own[hit], np.zeros(len(a), int)]), pa.array(np.concatenate([ids[hit], ids[b]]), pa.int64())], names=["at", "n", "to"])

    return run


@any_names
def link_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", least_cosine: float = 0.9, sample_rows: int = 20_000) -> DataFrame:
    """Add ``n_links``, ``component_id`` and ``kept`` to each vector.

    ``n_links`` counts the other rows with a cosine of at least ``least_cosine``
    in double precision; ``component_id`` is the smallest id that links reach,
    and the row with that id is ``kept``.  Vectors that are null, empty or zero,
    or hold null or non-finite numbers, link with nothing, and so do those of
    another length than most different vectors have (ties: the shorter).  Rows that
    share an id are separate vectors; those without one count as links but never
    name a component.  The principal directions come from at
    most about ``sample_rows`` vectors; they affect speed, not results.
    """
    epsilon = float(np.sqrt(2 - 2 * least_cosine))
    vectors = vectors.drop(*[c for c in ("n_links", "component_id", "kept") if c not in (id_col, vector_col)])
    number = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    usable = F.forall(vector_col, number) & F.exists(vector_col, lambda x: x != 0)
    distinct = stage(vectors.where(usable).groupBy(F.col(vector_col).alias("vector")).agg(F.count("*").alias("copies")), "distinct-vectors")
    usual = distinct.groupBy(F.size("vector").alias("length")).agg(F.count("*").alias("n")).orderBy(F.desc("n"), "length").first()
    length, count = usual or (0, 0)
    distinct = distinct.where(F.size("vector") == length)
    directions = principal_directions(distinct, count, sample_rows)
    cells = distinct.mapInArrow(_cells(directions, epsilon), f"vector {distinct.schema['vector'].dataType.simpleString()}, copies bigint, cell array<int>")
    ordered = stage(dense_keys(cells, ["cell", "vector"], "at"), "grid-order")
    members = F.sort_array(F.collect_list(F.struct("at", "copies", "vector")))
    blocks = ordered.groupBy(F.floor((F.col("at") - 1) / BLOCK).alias("block")).agg(members.alias("m"), F.min(F.col("cell")[0]).alias("low"), F.max(F.col("cell")[0]).alias("high"))
    blocks = stage(blocks.select("block", "low", "high", F.struct(F.col("m.at").alias("at"), F.col("m.copies").alias("copies"), F.col("m.vector").alias("vectors")).alias("rows")), "grid-blocks")
    # Blocks can only hold links if they reach the same or neighbouring cells in the first direction.
    reach = blocks.select("block", "low", "high")
    left = reach.select(F.col("block").alias("i"), F.explode(F.sequence(F.col("low") - 1, F.col("high") + 1)).alias("cell"))
    right = reach.select(F.col("block").alias("j"), F.explode(F.sequence("low", "high")).alias("cell"))
    pairs = left.join(right, "cell").where("i <= j").select("i", "j").distinct()
    sides = pairs.join(blocks.select(F.col("block").alias("i"), F.col("rows").alias("a")), "i").join(blocks.select(F.col("block").alias("j"), F.col("rows").alias("b")), "j")
    found = stage(sides.select("a", "b").mapInArrow(_links(least_cosine, epsilon, directions), "at bigint, n bigint, to bigint"), "vector-links")
    counts = found.groupBy("at").agg(F.sum("n").alias("n"))
    component = connected_components(found.where("at != to").select(F.col("at").alias("a"), F.col("to").alias("b")))
    known = ordered.join(counts, "at", "left").join(component, F.col("at") == F.col("id"), "left")
    known = known.select(F.col("vector").alias("_vector"), (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "at").alias("_component"))
    rows = vectors.join(known, F.when(usable, F.col(vector_col)) == F.col("_vector"), "left")
    names = rows.where("_component is not null").groupBy(F.col("_component").alias("_named")).agg(F.min(id_col).alias("_least"))
    rows = rows.join(names, F.col("_component") == F.col("_named"), "left")
    component_id = F.when(F.col("_component").isNull(), F.col(id_col)).otherwise(F.col("_least"))
    return rows.select(*vectors.columns, F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links"), component_id.alias("component_id")).withColumn("kept", F.col(id_col).eqNullSafe(F.col("component_id")))
