"""Connected components, of a few links inside a task and of many over the cluster."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratum.llm.blocks import stage


def local_components(a: np.ndarray, b: np.ndarray, n: int) -> np.ndarray:
    """The smallest number that each of 0 .. n - 1 reaches over the links (a, b)."""
    label = np.arange(n)
    while True:
        x, y = label[a], label[b]
        apart = x != y
        if not apart.any():
            return label
        np.minimum.at(label, np.maximum(x, y)[apart], np.minimum(x, y)[apart])
        while (label != label[label]).any():
            label = label[label]


def connected_components(links: DataFrame) -> DataFrame:
    """``id`` and ``component``, its smallest reachable id, for all ids in the links ``a``, ``b`` (both bigint).

    Two steps alternate until nothing changes: every node's larger neighbours,
    then its smaller ones, are linked to the smallest of them.  The number of
    rounds grows with the logarithm of the size.  Minima are taken before the
    shuffle and joins split, so a node with very many links is no bottleneck.
    Links with a null or to oneself are ignored.
    """
    links = stage(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    before = None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return links.select(F.col("a").alias("id"), F.col("b").alias("component")).union(links.select("b", "b")).distinct()
        before = state
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        links = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        links = links.union(least.where("least < a").select("a", "least")).distinct()
        least = links.groupBy("a").agg(F.min("b").alias("least"))
        links = links.join(least, "a").where("b != least").select(F.col("b").alias("a"), F.col("least").alias("b")).union(least.select("a", "least"))
        links = stage(links.distinct(), "links")
