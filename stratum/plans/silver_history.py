"""Silver tables that can be read as they were after each of the last loads.

A load stores the last copy of each new or changed row and keeps the state of all
three tables as a version.  Whether a row's company is known is decided on reading,
by the companies of the same version, so a company that becomes known later makes
no earlier row be written again.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratum.operators.upsert import later_rows
from stratum.plans.silver import COMPANY_COLUMNS, clean_companies, latest_policies, latest_reviews, validate_policies, validate_reviews
from stratum.sources.feeds import Feeds
from stratum.sources.published import StoredTables

KEYS = {"companies": COMPANY_COLUMNS, "reviews": ["event_id"], "policies": ["policy_id"]}


class SilverHistory:
    """Silver companies, reviews and policies below ``root``, in versions named by whoever loads them."""

    def __init__(self, spark: SparkSession, root: str):
        self.tables = StoredTables(spark, root)

    def load(self, feeds: Feeds, version: str) -> None:
        """Merge newly landed lines, in any order, and keep the result as ``version``."""
        batches = {"companies": clean_companies(feeds.bronze_companies), "reviews": latest_reviews(feeds.review_feed), "policies": latest_policies(feeds.policy_feed)}
        for name, rows in batches.items():
            self.tables.add(name, KEYS[name], later_rows(rows, self.tables.read(name), KEYS[name], "line_no", "_replaces"), "_replaces")
        self.tables.publish(version)

    def read(self, name: str, version: str | None = None) -> DataFrame:
        """The table ``companies``, ``reviews`` or ``policies``, now or in a version kept."""
        rows = self.tables.read(name, version)
        if name == "companies":
            return rows
        validate = validate_reviews if name == "reviews" else validate_policies
        # At most a million ids of seven characters: the id pattern allows no more.
        return validate(rows, F.broadcast(self.tables.read("companies", version).select("company_id").distinct()))


def landing_months(feeds: Feeds) -> list[dt.date]:
    """First days of the months in which any feed has lines, oldest first (one row each reaches the driver)."""
    month = F.date_trunc("month", "landed_at").cast("date").alias("month")
    companies, reviews, policies = (feed.select(month).distinct() for feed in (feeds.company_lines, feeds.review_feed, feeds.policy_feed))
    return [r.month for r in companies.union(reviews).union(policies).distinct().orderBy("month").collect()]


def load_by_month(spark: SparkSession, feeds: Feeds, root: str) -> SilverHistory:
    """Load the feeds month by month of landing; each version is named by its month's first day."""
    history = SilverHistory(spark, root)
    for month in landing_months(feeds):
        start = dt.datetime.combine(month, dt.time())
        history.load(feeds.landed(start, (start + dt.timedelta(days=31)).replace(day=1)), month.isoformat())
    return history


def version_counts(history: SilverHistory) -> DataFrame:
    """(table_name, batch_month, row_count) for each table of each monthly version kept."""
    counts = [(name, dt.date.fromisoformat(v), history.read(name, v).count()) for v in history.tables.versions for name in KEYS]
    return history.tables.spark.createDataFrame(counts, "table_name string, batch_month date, row_count bigint")
