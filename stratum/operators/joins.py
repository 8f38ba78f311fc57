"""Lookup and point-in-time (as-of interval) joins."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def point_in_time_join(
    events: DataFrame,
    versions: DataFrame,
    key: str,
    event_day: str,
    take: Sequence[str],
    valid_from: str = "valid_from",
    valid_to: str = "valid_to",
    event_keys: Sequence[str] | None = None,
    tie_break: Sequence[str] = (),
    hot_share: float | None = None,
) -> DataFrame:
    """Attach the version of ``key`` valid on each event's day.

    valid_from <= day and (valid_to is null or day <= valid_to), both ends
    inclusive; events without a valid version are dropped.  It is an equi-join
    on ``key`` with a range residual, so Spark hashes or broadcasts on the key
    and never expands all versions against all events.  Adaptive execution
    splits a skewed key (one company with a large share of events) across tasks.

    When ``event_keys`` is given and several versions qualify, the one with the
    greatest ``valid_from`` (then greatest ``tie_break`` columns) wins.  Leave it
    out when the versions' intervals are disjoint, as those built by
    ``scd2_versions`` are, and the extra shuffle is skipped.

    With ``hot_share``, keys holding more than that share of all events are
    salted: their events spread over as many join keys as they exceed the share,
    and their versions are copied to each, so a key with a third of all events
    is split across many tasks.  Finding the hot keys is one partially
    aggregated count; at most 1 / hot_share keys can qualify, so the list
    brought to the driver is bounded.
    """
    v = versions.select(
        F.col(key).alias("_v_key"),
        F.col(valid_from).alias("_v_from"),
        F.col(valid_to).alias("_v_to"),
        *[F.col(c) for c in dict.fromkeys([*take, *tie_break])],
    )
    day = events[event_day]
    cond = (events[key] == v["_v_key"]) & (day >= v["_v_from"]) & (v["_v_to"].isNull() | (day <= v["_v_to"]))
    if hot_share is not None:
        counts = events.groupBy(key).count()
        total = counts.agg(F.sum("count")).scalar()
        shares = counts.select(key, (F.col("count") / total).alias("share")).where(F.col("share") > hot_share).collect()
        if shares:
            # A key is cut into pieces of about hot_share of the events each, so its versions are copied as often as needed only.
            pieces = {r[key]: -int(-r["share"] // hot_share) for r in shares}
            salts = lambda c: F.coalesce(F.create_map(*[F.lit(x) for item in pieces.items() for x in item])[c], F.lit(1))
            events = events.withColumn("_salt", F.pmod(F.xxhash64(*events.columns), salts(F.col(key))))
            v = v.withColumn("_v_salt", F.explode(F.sequence(F.lit(0), salts(F.col("_v_key")) - 1)))
            day = events[event_day]
            cond = (
                (events[key] == v["_v_key"]) & (events["_salt"] == v["_v_salt"]) & (day >= v["_v_from"])
                & (v["_v_to"].isNull() | (day <= v["_v_to"]))
            )
    joined = events.join(v, cond, "inner")
    if event_keys:
        order = [F.col("_v_from").desc(), *[F.col(c).desc() for c in tie_break]]
        w = Window.partitionBy(*event_keys).orderBy(*order)
        joined = joined.withColumn("_pick", F.row_number().over(w)).where("_pick = 1").drop("_pick")
    keep = [c for c in events.columns if c != "_salt"] + [c for c in take if c not in events.columns]
    return joined.select(*keep)


def lookup_join(df: DataFrame, dim: DataFrame, on: str, dim_on: str, take: Sequence[str],
                broadcast_rows: int = 1_000_000) -> DataFrame:
    """Left equi-join attaching lookup columns; the key names may differ.

    The lookup is counted first (it is a small staged table): up to
    ``broadcast_rows`` rows it is broadcast, so the fact side is never shuffled
    on a skewed lookup value such as one channel carrying most reviews.  A
    larger lookup falls back to a shuffled join, where adaptive execution
    splits skewed partitions.
    """
    d = dim.select(F.col(dim_on).alias("_dim_on"), *take)
    if d.count() <= broadcast_rows:
        d = F.broadcast(d)
    return df.join(d, df[on] == d["_dim_on"], "left").drop("_dim_on")
