"""Number parsing and exact rounding."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from stratum.functions._col import as_col
from stratum.functions.text import fullmatch, strip_text

# Decimal text: optional sign, digits with an optional fraction, optional exponent.
NUMBER_PATTERN = r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"


def parse_number(c: "Column | str") -> Column:
    """Text to double, null when the text is not a plain decimal number.

    Surrounding whitespace is allowed.  'NaN', 'five', '1,234.50', '1d' and ''
    all give null, so no NaN ever reaches a comparison (NaN > 0 is true in Spark).
    """
    s = strip_text(as_col(c))
    return F.when(fullmatch(s, NUMBER_PATTERN), s.try_cast("double"))


def half_up_mean_2(total: "Column | str", count: "Column | str") -> Column:
    """Mean of integers rounded half up to two decimals, computed exactly.

    ``round(avg, 2)`` rounds the binary double, so 41/40 can come out as 1.02;
    integer arithmetic gives floor((200 * total + count) / (2 * count)) / 100,
    which is exact for non-negative totals.  Null when count is 0 or null.
    """
    t = as_col(total).cast("long")
    n = as_col(count).cast("long")
    a = t * 200 + n
    b = n * 2
    return F.when(n > 0, ((a - a % b) / b) / F.lit(100.0))


EXACT = "decimal(38,12)"
EXACT_BELOW = 1e25


def totals(c: "Column | str") -> tuple[Column, Column]:
    """Aggregates: the exact decimal sum of a column of amounts, and its sum as a double.

    Both can be summed again, after a first aggregation, by another call for each.
    """
    return F.try_sum(as_col(c).try_cast(EXACT)), F.sum(as_col(c).cast("double"))


def rounded_total(exact: "Column | str", rough: "Column | str") -> Column:
    """A total rounded half up to two decimals once; beyond what exact sums can hold, the double sum."""
    return F.when(as_col(rough) < EXACT_BELOW, F.round(as_col(exact), 2).cast("double")).otherwise(as_col(rough))
