"""ISO-8601 parsing to UTC wall-clock time, and calendar helpers.

All results are ``timestamp_ntz`` or ``date`` values, so nothing depends on
the session time zone.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from stratum.functions._col import as_col

# A date, optionally followed by 'T' or one space, hh:mm:ss, an optional
# fraction and an optional zone ('Z' or +hh:mm / -hh:mm).
ISO_TIMESTAMP_PATTERN = (
    r"\A([0-9]{4}-[0-9]{2}-[0-9]{2})"
    r"(?:[T ]([0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]+)?)(Z|[+-][0-9]{2}:[0-9]{2})?)?\z"
)


def parse_utc_timestamp(c: "Column | str") -> Column:
    """Parse ISO-8601 text to a UTC ``timestamp_ntz``; null for anything else.

    An offset is converted to UTC before the zone is dropped; text without a zone
    is taken as UTC.  Impossible dates such as 2025-02-30 give null.  One regular
    expression validates the layout; the parts are then cut out by position.
    """
    s = as_col(c)
    n = F.length(s)
    has_offset = (n > 19) & F.substring(s, -6, 1).isin("+", "-")
    zone_len = F.when(has_offset, F.lit(6)).when(s.endswith("Z"), F.lit(1)).otherwise(F.lit(0))
    clock = F.when(n > 10, s.substr(F.lit(12), n - 11 - zone_len)).otherwise(F.lit("00:00:00"))
    local = F.concat(F.substring(s, 1, 10), F.lit(" "), clock).try_cast("timestamp_ntz")
    zone = F.substring(s, -6, 6)
    sign = F.when(F.substring(zone, 1, 1) == "-", F.lit(-1)).otherwise(F.lit(1))
    offset_minutes = F.when(
        has_offset, sign * (F.substring(zone, 2, 2).cast("int") * 60 + F.substring(zone, 5, 2).cast("int"))
    ).otherwise(F.lit(0))
    return F.when(s.rlike(ISO_TIMESTAMP_PATTERN), local - F.make_dt_interval(mins=offset_minutes))


def date_key(d: "Column | str") -> Column:
    """yyyymmdd as an integer; null stays null."""
    d = as_col(d)
    return F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)


def week_start(d: "Column | str") -> Column:
    """Monday of the ISO week containing ``d`` (dayofweek: Sunday 1 .. Saturday 7)."""
    d = as_col(d)
    return F.date_sub(d, (F.dayofweek(d) + 5) % 7)


def calendar_week_year(d: "Column | str") -> Column:
    """ISO week-year: the calendar year of the Thursday of ``d``'s ISO week."""
    return F.year(F.date_add(week_start(d), 3))


def month_start(year: "Column | str", month: "Column | str") -> Column:
    """First day of (year, month); null when the pair is not a valid month."""
    return F.try_make_timestamp_ntz(
        as_col(year), as_col(month), F.lit(1), F.lit(0), F.lit(0), F.lit(0)
    ).cast("date")
