"""Exact, repeatable sampling without replacement."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratum.operators.keys import dense_keys

_UNIT = float(2**53)


def sample_exact(df: DataFrame, n: int, seed: int, key_cols: Sequence[str]) -> DataFrame:
    """Exactly min(n, rows) distinct rows, chosen by a seeded hash of ``key_cols``.

    The choice depends only on the rows' keys and the seed, never on
    partitioning.  Rows under a hash threshold sized from the row count are kept
    and numbered in hash order, so no task ever holds the whole sample.
    """
    keys = [F.col(c) for c in key_cols]
    # A uniform 53-bit rank per row; the smallest ranks are kept.
    h = F.pmod(F.xxhash64(F.lit(seed), *keys), F.lit(2**53))
    hashed = df.withColumn("_h", h)
    total = df.count()
    if n >= total:
        return df
    unit = F.col("_h") / F.lit(_UNIT)
    p = min(1.0, (n + 10 * math.sqrt(n) + 100) / total)
    while True:
        candidates = hashed.where(unit < p)
        if p >= 1.0 or candidates.count() >= n:
            break
        p = min(1.0, p * 1.5)
    numbered = dense_keys(candidates, ["_h", *key_cols], "_draw")
    return numbered.where(F.col("_draw") <= n).drop("_draw", "_h")
