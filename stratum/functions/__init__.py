"""Column expressions built only from pyspark.sql.functions (JVM-side, codegen friendly)."""

from stratum.functions.numbers import half_up_mean_2, parse_number, rounded_total, totals
from stratum.functions.text import collapse_whitespace, fullmatch, strip_text, token
from stratum.functions.timeparse import (
    calendar_week_year,
    date_key,
    month_start,
    parse_utc_timestamp,
    week_start,
)

__all__ = [
    "calendar_week_year",
    "collapse_whitespace",
    "date_key",
    "fullmatch",
    "half_up_mean_2",
    "month_start",
    "parse_number",
    "rounded_total",
    "totals",
    "parse_utc_timestamp",
    "strip_text",
    "token",
    "week_start",
]
