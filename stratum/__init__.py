"""stratum: a Spark-native warehouse toolkit.

Reusable DataFrame operators for cleaning raw feeds, building Type 2 slowly
changing dimensions, lookup and calendar dimensions with dense surrogate keys,
point-in-time joins, data-quality checks and KPI marts, plus the company /
review / policy warehouse composed from them.
"""

__version__ = "0.1.0"
