"""Dashboard views: parameterised selections over the KPI marts.

Default selections are computed on the cluster (the first five cities are a
sorted ``limit`` used in a semi join), so no mart is collected to the driver.
Only ``premium_timeseries_wide`` collects its chosen city names, which become
pivot columns.
"""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stratum.functions import month_start, rounded_total, totals
from stratum.plans.marts import MART_ORDER


def _in_list(df: DataFrame, col: str, values: Sequence[str]) -> DataFrame:
    return df.where(F.col(col).isin(*values)) if values else df.where(F.lit(False))


def _mart_order(name: str) -> list[F.Column]:
    return [F.col(c).asc() if asc else F.col(c).desc() for c, asc in MART_ORDER[name]]


def rating_view(avg_rating_by_industry: DataFrame, industries: Sequence[str] | None = None) -> DataFrame:
    """Industry ratings for the chosen industries (default all), best first."""
    rows = avg_rating_by_industry if industries is None else _in_list(avg_rating_by_industry, "industry", industries)
    return rows.orderBy(*_mart_order("avg_rating_by_industry"))


def default_cities(premium_sum_by_city_month: DataFrame, n: int = 5) -> DataFrame:
    """The first ``n`` distinct cities in code-point order (one column, ``city``)."""
    return premium_sum_by_city_month.select("city").distinct().orderBy("city").limit(n)


def premium_timeseries(premium_sum_by_city_month: DataFrame, cities: Sequence[str] | None = None) -> DataFrame:
    """Monthly premium rows of the chosen cities with ``month_start``, by month then city."""
    if cities is None:
        rows = premium_sum_by_city_month.join(default_cities(premium_sum_by_city_month), "city", "left_semi")
    else:
        rows = _in_list(premium_sum_by_city_month, "city", cities)
    return rows.select(
        "city", "year", "month", month_start("year", "month").alias("month_start"), "premium_sum", "policy_count"
    ).orderBy("month_start", "city")


def premium_timeseries_wide(premium_sum_by_city_month: DataFrame, cities: Sequence[str] | None = None) -> DataFrame:
    """One row per month_start, one premium column per chosen city (null where a city has no row)."""
    series = premium_timeseries(premium_sum_by_city_month, cities)
    names = list(cities) if cities is not None else [r["city"] for r in default_cities(premium_sum_by_city_month).collect()]
    return series.groupBy("month_start").pivot("city", sorted(names)).agg(F.sum("premium_sum")).orderBy("month_start")


def top_companies_view(top_companies: DataFrame, min_reviews: int = 10) -> DataFrame:
    """Top-company rows with at least ``min_reviews`` recent reviews, after the top-20 cut, in mart order."""
    return top_companies.where(F.col("review_count_90d") >= min_reviews).orderBy(
        *_mart_order("top_companies_by_rating_last_90_days")
    )


def kpi_tiles(spark: SparkSession, avg_rating_by_industry: DataFrame, premium_sum_by_city_month: DataFrame,
              top_companies: DataFrame) -> DataFrame:
    """One row: industries shown, total premium shown (0 when none) and top companies shown."""
    industries = rating_view(avg_rating_by_industry).agg(F.count_distinct("industry").cast("bigint")).scalar()
    premium = premium_timeseries(premium_sum_by_city_month).agg(
        rounded_total(*totals("premium_sum"))
    ).scalar()
    companies = top_companies_view(top_companies, 10).agg(F.count("*").cast("bigint")).scalar()
    return spark.range(1).select(
        industries.alias("industry_count"),
        F.coalesce(premium, F.lit(0.0)).alias("total_premium"),
        companies.alias("top_company_count"),
    )


def filter_domains(avg_rating_by_industry: DataFrame, premium_sum_by_city_month: DataFrame,
                   top_companies: DataFrame) -> DataFrame:
    """(domain, value): selectable industries and cities, and the largest recent review count."""
    industries = avg_rating_by_industry.select(F.lit("industry").alias("domain"), F.col("industry").alias("value")).distinct()
    cities = premium_sum_by_city_month.select(F.lit("city").alias("domain"), F.col("city").alias("value")).distinct()
    largest = top_companies.agg(F.max("review_count_90d").alias("m")).where(F.col("m").isNotNull()).select(
        F.lit("max_review_count_90d").alias("domain"), F.col("m").cast("string").alias("value")
    )
    return industries.unionByName(cities).unionByName(largest)


def _plain_number(c: F.Column) -> F.Column:
    """A double as the shortest text that reads back to it, written without an exponent.

    Spark's own text is the shortest round-trip form but switches to exponent
    notation from 1e7 up; between 1e-4 and 1e16 it is rewritten positionally
    (12345678.9, not 1.23456789E7), keeping one decimal for whole numbers.
    """
    text = c.cast("string")
    plain = F.regexp_replace(F.regexp_replace(text.cast("decimal(38,18)").cast("string"), "0+$", ""), r"\.$", ".0")
    positional = (F.abs(c) >= 1e-4) & (F.abs(c) < 1e16)
    # Outside that range keep the exponent, spelled 1e+20 / 1.5e-07.
    exp = F.regexp_replace(text, r"\.0E", "E")
    exp = F.regexp_replace(exp, r"E(-?)([0-9])$", "E$10$2")
    exp = F.regexp_replace(F.regexp_replace(exp, r"E([0-9])", "e+$1"), "E-", "e-")
    return (
        F.when(c.isNull(), F.lit("null"))
        .when(positional & text.contains("E"), plain)
        .when(text.contains("E"), exp)
        .otherwise(text)
    )


def row_json(df: DataFrame) -> F.Column:
    """The row as a compact JSON object: column names as keys in order, null as null."""
    parts = []
    for field in df.schema.fields:
        col = F.col(field.name)
        if field.dataType.typeName() in ("double", "float"):
            parts.append(F.concat(F.lit(json.dumps(field.name) + ":"), _plain_number(col.cast("double"))))
        else:
            one = F.to_json(F.struct(col.alias(field.name)), {"ignoreNullFields": "false"})
            parts.append(F.regexp_extract(one, r"(?s)^\{(.*)\}$", 1))
    return F.concat(F.lit("{"), F.concat_ws(",", *parts), F.lit("}"))


def mart_summary(spark: SparkSession, marts: dict[str, DataFrame], head: int = 10) -> DataFrame:
    """Per mart: row_count and its first ``head`` rows (position, compact JSON) in mart order.

    A mart with no rows gives one row with null position and row_json.
    """
    parts = []
    for name, df in marts.items():
        order = _mart_order(name) if name in MART_ORDER else [F.col(c) for c in df.columns]
        count = df.agg(F.count("*").cast("bigint")).scalar()
        top = df.orderBy(*order).limit(head)
        w = F.row_number().over(Window.orderBy(*order))
        rows = top.select(
            F.lit(name).alias("mart"),
            count.alias("row_count"),
            w.cast("int").alias("position"),
            row_json(df).alias("row_json"),
        )
        empty = spark.range(1).select(
            F.lit(name).alias("mart"), count.alias("row_count"),
            F.lit(None).cast("int").alias("position"), F.lit(None).cast("string").alias("row_json"),
        ).where(count == 0)
        parts.append(rows.unionByName(empty))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
