"""Text normalisation.

Spark's ``trim`` removes only the ASCII space, while feeds arrive padded with
tabs, newlines and Unicode spaces.  These helpers use Java regular expressions
in Unicode mode so that every kind of whitespace is handled inside the JVM.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from stratum.functions._col import as_col

# Whitespace as Python's str.strip() understands it: the Unicode White_Space
# set plus the ASCII information separators U+001C..U+001F.
WHITESPACE_CLASS = r"[\s\x1c-\x1f]"

_EDGES = rf"(?U)\A{WHITESPACE_CLASS}+|{WHITESPACE_CLASS}+\z"
_RUNS = rf"(?U){WHITESPACE_CLASS}+"


def _visible_ascii(ch: Column) -> Column:
    code = F.ascii(ch)
    return (code >= 33) & (code <= 126)


def strip_text(c: "Column | str") -> Column:
    """Remove leading and trailing whitespace of every Unicode kind; null stays null.

    Values that start and end with a visible ASCII character (almost all of
    them) skip the regular expression.
    """
    col = as_col(c)
    clean_edges = _visible_ascii(F.substring(col, 1, 1)) & _visible_ascii(F.substring(col, -1, 1))
    return F.when(clean_edges, col).otherwise(F.regexp_replace(col, _EDGES, ""))


def collapse_whitespace(c: "Column | str", replacement: str = "_") -> Column:
    """Replace each run of whitespace with ``replacement``."""
    return F.regexp_replace(as_col(c), _RUNS, replacement)


def token(c: "Column | str") -> Column:
    """Strip, lower-case and join inner words with ``_`` ('  Mobile  App ' -> 'mobile_app')."""
    return collapse_whitespace(F.lower(strip_text(c)), "_")


def fullmatch(c: "Column | str", pattern: str) -> Column:
    """True when the whole value matches ``pattern``.

    ``\\A`` and ``\\z`` anchor the match; ``$`` would also accept a trailing newline.
    A null value gives null, which filters treat as false.
    """
    return as_col(c).rlike(rf"\A(?:{pattern})\z")
