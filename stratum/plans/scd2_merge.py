"""Maintain the Type 2 company dimension by merging landed snapshots.

Instead of rebuilding every company's history, each landing batch touches
only the companies it has news of:

1. snapshots that the stored history lacks are added to it, so a re-sent
   snapshot adds nothing;
2. the versions of their companies are recomputed from the full history of
   these companies, so a snapshot that lands late is placed correctly;
3. a recomputed version equal to a stored one (same company and attributes,
   opened by the same snapshot) keeps its surrogate key; new versions get keys
   above the current maximum, so keys already used by facts stay valid;
4. only the versions of those companies are written, as a part of the table
   that stands in for their earlier versions.

Keys are stable across merges but, unlike a full rebuild, they follow arrival
order rather than (company_id, valid_from) order.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stratum.operators.cleaning import distinct_last
from stratum.operators.keys import dense_keys
from stratum.operators.scd2 import scd2_versions
from stratum.operators.upsert import later_rows
from stratum.plans.silver import COMPANY_COLUMNS, clean_companies
from stratum.sources.published import StoredTables, same_keys

DIM_COLUMNS = ["company_key", "company_id", "name", "city", "industry", "valid_from", "valid_to", "is_current"]
TRACKED = ["name", "city", "industry"]
# The snapshot that opened a version stays the same when an older one moves its first day.
SAME_VERSION = ["company_id", "_ts", *TRACKED]


class CompanyDimension:
    """The company dimension and the snapshot history it is derived from, stored as ``companies`` and ``dim_company``.

    ``floor`` is the earliest day that facts refer to: each company's first version
    is read as starting then at the latest.
    """

    def __init__(self, spark: SparkSession, path: str, floor: Column | None = None, tables: StoredTables | None = None):
        self.tables = tables or StoredTables(spark, path)
        self.floor = floor

    def read(self) -> DataFrame | None:
        stored = self.tables.read("dim_company")
        if stored is None or self.floor is None:
            return stored
        return stored.withColumn("valid_from", F.when(F.col("_first"), F.least("valid_from", self.floor)).otherwise(F.col("valid_from")))

    def merge(self, bronze_batch: DataFrame) -> None:
        """Merge one landing batch of Bronze company lines and publish the result."""
        if self.take(bronze_batch) is not None:
            self.tables.publish()

    def take(self, bronze_batch: DataFrame) -> DataFrame | None:
        """Merge a batch without publishing it; the ids of companies with news, None if there are none."""
        tables, before = self.tables, self.tables.read("dim_company")
        _, batch = tables.write("batches", clean_companies(bronze_batch))
        part, news = tables.write("batches", later_rows(batch, tables.read("companies"), COMPANY_COLUMNS, "line_no"))
        if before is not None and not part["rows"]:
            return None
        tables.add("companies", COMPANY_COLUMNS, news)
        ids = news.select("company_id").distinct()
        tables.add("dim_company", ["company_id"], self._versions(ids, before))
        return ids

    def merge_days(self, bronze: DataFrame) -> None:
        """Merge the lines of several landing days as if each day's were merged after the other, and publish once.

        For each of these days on which a company has lines, its versions are worked out
        from what had landed by then.  A version that wasn't there on the company's day
        before gets a new key, in the order of days; otherwise it keeps the one it had.
        """
        tables, before, stored = self.tables, self.tables.read("dim_company"), self.tables.read("companies")
        _, daily = tables.write("batches", clean_companies(bronze.withColumn("_landed", F.col("landed_at").cast("date")), "_landed"))
        _, news = tables.write("batches", later_rows(distinct_last(daily, COMPANY_COLUMNS, "line_no"), stored, COMPANY_COLUMNS, "line_no"))
        ids = daily.select("company_id").distinct()
        day_number = F.row_number().over(Window.partitionBy("company_id").orderBy("_day"))
        days = daily.select("company_id", F.col("_landed").alias("_day")).distinct().withColumn("_number", day_number)
        history, top = daily, 0
        if before is not None:
            history = history.unionByName(self._of(stored, ids).withColumn("_landed", F.lit(None).cast("date")))
            top = before.agg(F.coalesce(F.max("company_key"), F.lit(0))).first()[0]
        known = history.join(days, "company_id").where("_landed is null or _landed <= _day")
        known = known.withColumn("_state", F.struct("company_id", "_day", "_number"))
        versions = scd2_versions(known, "_state", TRACKED, "created_at", "line_no").select("_state.*", *TRACKED, "valid_from", "valid_to", "is_current", "_ts", "_seq")
        versions = versions.withColumn("company_key", F.lit(None).cast("int"))
        if before is not None:
            old = self._of(before, ids).select(*SAME_VERSION, "company_key", F.lit(0).alias("_number"))
            versions = versions.unionByName(old, allowMissingColumns=True)
        by_day = Window.partitionBy(*SAME_VERSION).orderBy("_number")
        there = F.coalesce(F.lag("_number").over(by_day) == F.col("_number") - 1, F.lit(False))
        _, versions = tables.write("batches", versions.withColumn("_new", ~there & (F.col("_number") > 0)))
        fresh = dense_keys(versions.where("_new").drop("company_key"), ["_day", "company_id", "valid_from", "_ts", "_seq"], "company_key", "int")
        keyed = versions.where("not _new").unionByName(fresh.withColumn("company_key", F.col("company_key") + top))
        keyed = keyed.withColumn("company_key", F.last("company_key", ignorenulls=True).over(by_day))
        last = days.groupBy("company_id").agg(F.max("_number").alias("_number"))
        order = Window.partitionBy("company_id").orderBy("_ts", "_seq")
        latest = keyed.join(last, ["company_id", "_number"]).withColumn("_first", F.row_number().over(order) == 1)
        tables.add("companies", COMPANY_COLUMNS, news)
        tables.add("dim_company", ["company_id"], latest.select(*DIM_COLUMNS, "_ts", "_first"))
        tables.publish()

    def withdraw(self, withdrawn: DataFrame, left: DataFrame) -> DataFrame | None:
        """Work out companies anew whose Bronze lines were ``withdrawn``, from the lines ``left``.

        Nothing is published.  Returns the ids of companies with another history than
        before, None if there are none.
        """
        tables, before, stored = self.tables, self.tables.read("dim_company"), self.tables.read("companies")
        named = clean_companies(withdrawn).select("company_id").distinct()
        _, history = tables.write("batches", self._of(clean_companies(left), named))
        known = self._of(stored, named)
        part, ids = tables.write("batches", known.exceptAll(history).union(history.exceptAll(known)).select("company_id").distinct())
        if not part["rows"]:
            return None
        others = lambda df: df.join(ids, "company_id", "left_anti").select(*df.columns)
        tables.replace("companies", others(stored).unionByName(self._of(history, ids)))
        tables.replace("dim_company", others(before).unionByName(self._versions(ids, before)))
        return ids

    @staticmethod
    def _of(rows: DataFrame, ids: DataFrame) -> DataFrame:
        return rows.join(ids, same_keys(rows, ids, ["company_id"]), "left_semi")

    def _versions(self, ids: DataFrame, before: DataFrame | None) -> DataFrame:
        """The versions of some companies by their stored history; those in ``before`` keep their keys."""
        tables = self.tables
        versions = scd2_versions(self._of(tables.read("companies"), ids), "company_id", TRACKED, "created_at", "line_no")
        order = Window.partitionBy("company_id").orderBy("_ts", "_seq")
        versions = versions.withColumn("_first", F.row_number().over(order) == 1)
        if before is None:
            keyed = dense_keys(versions, ["company_id", "valid_from", "_ts", "_seq"], "company_key", "int")
        else:
            top = before.agg(F.coalesce(F.max("company_key"), F.lit(0))).first()[0]
            _, known = tables.write("batches", versions.join(self._of(before, ids).select(*SAME_VERSION, "company_key"), SAME_VERSION, "left"))
            fresh = known.where("company_key is null").drop("company_key")
            fresh = dense_keys(fresh, ["company_id", "valid_from", "_ts", "_seq"], "company_key", "int")
            keyed = fresh.withColumn("company_key", F.col("company_key") + top).unionByName(known.where("company_key is not null"))
        return keyed.select(*DIM_COLUMNS, "_ts", "_first")


def landing_batches(bronze: DataFrame, period: str = "quarter") -> list[dt.date]:
    """The distinct landing periods of a feed, oldest first (one row per period reaches the driver)."""
    start = F.date_trunc(period, F.col("landed_at")).cast("date")
    return [r[0] for r in bronze.select(start.alias("p")).distinct().orderBy("p").collect()]


def incremental_scd2_merge(spark: SparkSession, bronze: DataFrame, path: str, floor: Column | None = None,
                           period: str = "quarter") -> DataFrame:
    """Replay the company feed into a maintained dimension, landing day by landing day.

    The days of a ``period`` are merged together, with the result of merging them one by one.
    """
    dim = CompanyDimension(spark, path, floor)
    start = F.date_trunc(period, F.col("landed_at")).cast("date")
    for p in landing_batches(bronze, period):
        dim.merge_days(bronze.where(start == F.lit(p)))
    stored = dim.read()
    if stored is None:
        return spark.createDataFrame([], "company_key int, company_id string, name string, city string, "
                                         "industry string, valid_from date, valid_to date, is_current boolean")
    return stored.select(*DIM_COLUMNS)
