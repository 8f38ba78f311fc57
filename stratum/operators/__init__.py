"""Generic DataFrame -> DataFrame operators; column names are arguments."""

from stratum.operators.calendar import date_dimension
from stratum.operators.cleaning import conform_domain, distinct_last, keep_last, require_parent
from stratum.operators.joins import lookup_join, point_in_time_join
from stratum.operators.keys import dense_keys, lookup_dimension
from stratum.operators.ranking import rank_within
from stratum.operators.sampling import sample_exact
from stratum.operators.scd2 import scd2_versions

__all__ = [
    "conform_domain",
    "date_dimension",
    "dense_keys",
    "distinct_last",
    "keep_last",
    "lookup_dimension",
    "lookup_join",
    "point_in_time_join",
    "rank_within",
    "require_parent",
    "sample_exact",
    "scd2_versions",
]
