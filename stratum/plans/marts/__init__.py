"""KPI marts: one Spark SQL definition per ``.sql`` file, run over registered Gold views.

Adding a mart means adding a file here (or passing another folder to
``run_sql_marts``); the file stem names the result.
"""

from __future__ import annotations

from importlib import resources
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from stratum.plans.gold import Gold

MART_NAMES = ("avg_rating_by_industry", "premium_sum_by_city_month", "top_companies_by_rating_last_90_days")

# Row order of each bundled mart, used when reporting its first rows.
MART_ORDER = {
    "avg_rating_by_industry": [("avg_rating", False), ("review_count", False), ("industry", True)],
    "premium_sum_by_city_month": [("year", True), ("month", True), ("premium_sum", False), ("city", True)],
    "top_companies_by_rating_last_90_days": [
        ("avg_rating_90d", False),
        ("review_count_90d", False),
        ("company_id", True),
        ("company_name", True),
    ],
}


def mart_sql(name: str) -> str:
    """The SQL text of a bundled mart."""
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()


def register_views(gold: Gold) -> None:
    """Expose the six Gold tables to SQL under their table names."""
    for name, df in gold.tables().items():
        df.createOrReplaceTempView(name)


def mart_definitions(sql_dir: str | None = None) -> dict[str, str]:
    """Mart name -> SQL text, in file-name order (the bundled marts by default)."""
    if sql_dir is None:
        files = sorted(
            (p for p in resources.files(__package__).iterdir() if p.name.endswith(".sql")), key=lambda p: p.name
        )
        return {p.name[: -len(".sql")]: p.read_text() for p in files}
    return {p.stem: p.read_text() for p in sorted(Path(sql_dir).glob("*.sql"))}


def run_sql_marts(spark: SparkSession, gold: Gold, sql_dir: str | None = None) -> dict[str, DataFrame]:
    """Register the Gold views and plan every mart definition (lazily, in file-name order)."""
    register_views(gold)
    return {name: spark.sql(text) for name, text in mart_definitions(sql_dir).items()}


def mart(spark: SparkSession, gold: Gold, name: str) -> DataFrame:
    register_views(gold)
    return spark.sql(mart_sql(name))


def avg_rating_by_industry(spark: SparkSession, gold: Gold) -> DataFrame:
    return mart(spark, gold, "avg_rating_by_industry")


def premium_sum_by_city_month(spark: SparkSession, gold: Gold) -> DataFrame:
    return mart(spark, gold, "premium_sum_by_city_month")


def top_companies_by_rating_last_90_days(spark: SparkSession, gold: Gold) -> DataFrame:
    return mart(spark, gold, "top_companies_by_rating_last_90_days")
