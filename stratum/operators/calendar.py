"""Calendar dimension."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratum.functions.timeparse import date_key


def date_dimension(dates: DataFrame, date_col: str = "date") -> DataFrame:
    """One row per day from the earliest to the latest non-null date, no gaps.

    The bounds are a one-row partial/final aggregate; the days are generated by
    ``explode(sequence(lo, hi))``, so the work is proportional to the span, not
    to the data.  No dates (null bounds) gives no rows.  ``year`` is the
    calendar year and ``week`` the ISO week, so 2025-12-29 is year 2025, week 1.
    """
    bounds = dates.agg(F.min(date_col).alias("lo"), F.max(date_col).alias("hi"))
    days = bounds.select(F.explode(F.sequence("lo", "hi")).alias("date"))
    return days.select(
        date_key("date").cast("int").alias("date_key"),
        F.col("date"),
        F.year("date").cast("smallint").alias("year"),
        F.month("date").cast("tinyint").alias("month"),
        F.dayofmonth("date").cast("tinyint").alias("day"),
        F.weekofyear("date").cast("smallint").alias("week"),
        F.date_format("date", "EEEE").alias("weekday_name"),
    )
