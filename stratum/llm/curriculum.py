"""Mixing sources to target weights along a training schedule that changes over time.

Each source has a weight schedule: straight lines between points in training
time from 0 to 1.  Its integral up to a time is the share of the source's tokens
that training has used by then.  Every copy of a document takes up an interval
of its source's tokens, in a random but repeatable order; inverting the integral
at that place gives the training time at which the copy is read.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from stratum.llm.blocks import any_names

# Weights at the start and at the end of training; their means are 5, 2 and 1.
# Heavily weighted sources gain ground over time.
SCHEDULES = ((4.0, 6.0), (2.5, 1.5), (1.5, 0.5))
SLICE_ROWS = 50_000


def source_targets(sizes: dict[str | None, int], schedules: Sequence[Sequence[float]] = SCHEDULES, most_copies: int = 3) -> dict[str | None, float]:
    """Tokens to take from each source, given the tokens it has.

    Sources in code-point order (null last) take the schedules in turn.  All
    tokens are shared out by mean weight; a source stops at ``most_copies``
    times its size and the others share the rest.
    """
    names = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weights = {name: _mean(schedules[i % len(schedules)]) for i, name in enumerate(names)}
    targets: dict[str | None, float] = {}
    rest, open_ = float(sum(sizes.values())), [n for n in names if sizes[n]]
    while open_:
        total = sum(weights[n] for n in open_)
        full = [n for n in open_ if rest * weights[n] / total > most_copies * sizes[n]]
        targets |= {n: float(most_copies * sizes[n]) if full else rest * weights[n] / total for n in full or open_}
        rest -= sum(targets[n] for n in full)
        open_ = [n for n in open_ if n not in full] if full else []
    return {n: targets.get(n, 0.0) for n in names}


def _mean(points: Sequence[float]) -> float:
    return sum(a + b for a, b in zip(points, points[1:])) / 2 / (len(points) - 1) if len(points) > 1 else float(points[0])


def training_time(share: Column, points: Sequence[float]) -> Column:
    """The time by which ``share`` of a schedule's integral has passed."""
    points = [*points, points[0]] if len(points) == 1 else list(points)
    width, total = 1 / (len(points) - 1), _mean(points)
    out, before = F.lit(1.0), total
    for i in reversed(range(len(points) - 1)):
        a, b = points[i], points[i + 1]
        before -= width * (a + b) / 2
        area = F.greatest(share * total - before, F.lit(0.0))
        # Area under the line after time x: a x + (b - a) x^2 / (2 width), solved for x.
        x = F.try_divide(2 * area, a + F.sqrt(F.greatest(a * a + 2 * (b - a) / width * area, F.lit(0.0))))
        here = F.least(i * width + F.coalesce(x, F.lit(0.0)), F.lit((i + 1) * width))
        out = here if i == len(points) - 2 else F.when(share * total < before + width * (a + b) / 2, here).otherwise(out)
    return out


@any_names
def mix_sources(docs: DataFrame, text_col: str = "text", source_col: str = "source", schedules: Sequence[Sequence[float]] = SCHEDULES,
                most_copies: int = 3, seed: int = 0) -> DataFrame:
    """Add ``size``, ``source_size``, ``target`` and ``times`` to each document.

    ``size`` is its number of words; ``times`` holds the training time of each
    copy the mix takes, at most ``most_copies`` and none where the source has
    had its share.  Whole documents are taken, so a source comes within one
    document of its target.  The choice depends on rows, not on partitions or
    order.  Sources may be null (a source of its own); null and empty texts have
    size 0 and aren't taken; equal rows are taken equally often or once more.
    Columns with the names of results are replaced.
    """
    results = ("size", "source_size", "target", "times")
    docs = docs.drop(*[c for c in results if c not in (text_col, source_col)])
    # One pass that finds the runs of anything but ASCII white space.
    sized = docs.withColumn("size", F.coalesce(F.regexp_count(text_col, F.lit(r"[^ \t-\r]+")), F.lit(0)).cast("bigint"))
    sized = sized.withColumn("_place", F.xxhash64(F.lit(seed), *[F.col(c) for c in docs.columns if c != text_col], F.xxhash64(text_col)))
    return _mix(sized, docs.columns, source_col, schedules, most_copies)


def _mix(sized: DataFrame, columns: list[str], source_col: str, schedules, most_copies: int) -> DataFrame:
    spark = sized.sparkSession
    source = F.col(source_col)
    # The hash order of each source is cut into slices, so that no task orders a whole source.
    totals = {r[0]: (r.size, r.n) for r in sized.groupBy(source).agg(F.sum("size").alias("size"), F.count("*").alias("n")).collect()}  # a row per source
    targets = source_targets({s: size for s, (size, _) in totals.items()}, schedules, most_copies)
    slices = 1 + max((n for _, n in totals.values()), default=0) // SLICE_ROWS
    plan = spark.createDataFrame([(s, totals[s][0], t, i % len(schedules)) for i, (s, t) in enumerate(targets.items())], "_source string, source_size bigint, target double, _schedule int")
    slice_ = F.floor((F.shiftrightunsigned("_place", 11) / float(1 << 53)) * slices)
    sliced = sized.withColumn("_slice", slice_)
    sums = sliced.groupBy(source.alias("_source"), "_slice").agg(F.sum("size").alias("_sum"))
    order = Window.partitionBy("_source").orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = sums.select("_source", F.col("_slice").alias("_at"), F.coalesce(F.sum("_sum").over(order), F.lit(0)).alias("_before"))
    within = Window.partitionBy(source_col, "_slice").orderBy("_place").rowsBetween(Window.unboundedPreceding, -1)
    placed = sliced.withColumn("_within", F.coalesce(F.sum("size").over(within), F.lit(0)))
    placed = placed.join(F.broadcast(plan), source.eqNullSafe(F.col("_source"))).drop("_source")
    placed = placed.join(starts, source.eqNullSafe(F.col("_source")) & (F.col("_slice") == F.col("_at")))
    # Copy k begins where k passes over the source and the documents before this one end.
    begins = F.transform(F.sequence(F.lit(0), F.lit(most_copies - 1)), lambda k: k * F.col("source_size") + F.col("_before") + F.col("_within"))
    begins = F.filter(begins, lambda at: (F.col("size") > 0) & (at + F.col("size") / 2 <= F.col("target")))
    times = F.transform(begins, lambda at: _by_schedule(F.try_divide(at, F.col("target")), schedules))
    return placed.withColumn("times", times).select(*columns, "size", "source_size", "target", "times")


def _by_schedule(share: Column, schedules) -> Column:
    out = training_time(share, schedules[0])
    for i, points in enumerate(schedules[1:], 1):
        out = F.when(F.col("_schedule") == i, training_time(share, points)).otherwise(out)
    return out


def in_training_order(mixed: DataFrame, position_col: str = "position") -> DataFrame:
    """A row per copy taken, sorted by training time: the order in which a trainer reads them."""
    copies = mixed.withColumn(position_col, F.explode("times")).drop("size", "source_size", "target", "times")
    return copies.repartitionByRange(position_col).sortWithinPartitions(position_col)
