"""Bring stored Silver, Gold and KPI marts up to date with newly landed feed lines.

A refresh touches what the new lines can change and leaves the rest in place:

1. new company snapshots update the dimension (``scd2_merge``); companies whose
   versions changed are the *moved* ones;
2. *affected* reviews and policies are those with a later copy among the new lines
   and those that name a moved company: an unknown company may have become known,
   or a late snapshot may have put another version in force on their day;
3. Silver rows and facts of the affected ones are worked out anew; a fact keeps its
   surrogate key, and one that is no longer valid is stored as removed;
4. lookups, calendar and marts are derived from the new facts, the quality gate is
   run, and all tables are published together.

Taking the same lines again finds nothing new, so nothing is rewritten.

A faulty delivery can be withdrawn: its ids and companies are then the affected
ones, and what remains of the feeds decides about them.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratum.operators.calendar import date_dimension
from stratum.operators.cleaning import conform_domain, keep_last
from stratum.operators.keys import dense_keys
from stratum.operators.quality import enforce
from stratum.operators.upsert import later_rows
from stratum.plans.gold import Gold, Silver, build_fact_policy_premium, build_fact_review, quality_gate
from stratum.plans.marts import MART_NAMES, run_sql_marts
from stratum.plans.scd2_merge import DIM_COLUMNS, CompanyDimension
from stratum.plans.silver import (
    POLICY_COLUMNS,
    POLICY_STATUSES,
    REVIEW_COLUMNS,
    UNKNOWN_STATUS,
    normalize_policies,
    normalize_reviews,
    valid_policy,
    valid_review,
)
from stratum.sources.feeds import Feeds
from stratum.sources.files import write_csv
from stratum.sources.published import StoredTables, same_keys

MART_KEYS = {
    "avg_rating_by_industry": ["industry"],
    "premium_sum_by_city_month": ["city", "year", "month"],
    "top_companies_by_rating_last_90_days": ["company_id", "company_name"],
}


@dataclass(frozen=True)
class FactTable:
    """How a feed becomes a Silver table and a fact; ``label`` is the column its lookup dimension holds."""

    silver: str
    fact: str
    key: str
    columns: tuple[str, ...]
    day: str
    label: str
    lookup: str
    lookup_key: str
    lookup_name: str
    measure: str


REVIEWS = FactTable("reviews", "fact_review", "event_id", tuple(REVIEW_COLUMNS), "review_date", "channel", "dim_channel", "channel_key", "channel_name", "rating")
POLICIES = FactTable("policies", "fact_policy_premium", "policy_id", tuple(POLICY_COLUMNS), "start_date", "status", "dim_policy_status", "status_key", "status", "premium_amount")


def differences(before: DataFrame | None, after: DataFrame, keys: list[str]) -> DataFrame:
    """The rows, matched on ``keys``, that two states don't share; ``effect`` is inserted, updated or deleted."""
    values = [c for c in after.columns if c not in keys]
    before = after.limit(0) if before is None else before
    old = before.select(*keys, F.struct(*values).alias("_old"))
    new = after.select(*[F.col(k).alias(f"_new_{k}") for k in keys], F.struct(*values).alias("_new"))
    matched = reduce(lambda x, y: x & y, [old[k].eqNullSafe(new[f"_new_{k}"]) for k in keys])
    effect = F.when(F.col("_old").isNull(), "inserted").when(F.col("_new").isNull(), "deleted").when(~F.col("_old").eqNullSafe(F.col("_new")), "updated")
    met = old.join(new, matched, "full").withColumn("effect", effect).where("effect is not null")
    return met.select(*[F.when(F.col("_old").isNull(), F.col(f"_new_{k}")).otherwise(F.col(k)).alias(k) for k in keys], "effect")


def compare(name: str, before: DataFrame | None, after: DataFrame, keys: list[str]) -> DataFrame:
    """(table_name, inserted, updated, deleted) between two states, rows matched on ``keys``."""
    counts = [F.count_if(F.col("effect") == e).cast("bigint").alias(e) for e in ("inserted", "updated", "deleted")]
    return differences(before, after, keys).agg(*counts).select(F.lit(name).alias("table_name"), "inserted", "updated", "deleted")


def _of(rows: DataFrame, ids: DataFrame, column: str) -> DataFrame:
    """The rows whose ``column`` is among ``ids`` (one column of that name)."""
    return rows.join(ids, same_keys(rows, ids, [column]), "left_semi")


class StoredWarehouse:
    """Silver, Gold and marts below ``root``, kept current by :meth:`refresh`."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root
        self.tables = StoredTables(spark, root)

    # ------------------------------------------------------------------ reading

    def silver(self, table: FactTable) -> DataFrame | None:
        """The Silver rows: stored last copies that are valid."""
        stored = self.tables.read(table.silver)
        return stored and self._valid(table, stored)

    def _valid(self, table: FactTable, stored: DataFrame) -> DataFrame:
        return stored.where("_valid").select(*[F.col(c).cast("tinyint") if c == "rating" else F.col(c) for c in table.columns])

    def fact(self, table: FactTable) -> DataFrame | None:
        stored = self.tables.read(table.fact)
        return stored and stored.where("not _removed").drop("_removed")

    def gold(self) -> Gold | None:
        """The star schema; None before the first refresh."""
        days = self.tables.read("dim_date")
        if days is None:
            return None
        companies = CompanyDimension(self.spark, self.root, days.agg(F.min("date")).scalar(), self.tables).read()
        return Gold(days, companies.select(*DIM_COLUMNS), self.tables.read("dim_channel"), self.tables.read("dim_policy_status"),
                    self.fact(REVIEWS), self.fact(POLICIES))

    def marts(self) -> dict[str, DataFrame | None]:
        return {name: self.tables.read(name) for name in MART_NAMES}

    # ------------------------------------------------------------------ refreshing

    def refresh(self, feeds: Feeds) -> DataFrame:
        """Take in newly landed lines and publish; what changed, one row per table.

        Columns: table_name, rows_before, inserted, updated, deleted, rows_after.
        Facts count as changed when what their keys stand for does.  If the quality
        gate fails, nothing is published.
        """
        before, old_gold = self._state(), self.gold()
        companies = CompanyDimension(self.spark, self.root, tables=self.tables)
        old_versions = companies.read()
        news = companies.take(feeds.bronze_companies)
        moved = self._moved(old_versions, companies.read(), news)
        affected = {table: self._update_silver(table, self._newer(table, lines), moved) for table, lines in self._lines(feeds).items()}
        changes = []
        if old_gold is None or news is not None or any(part["rows"] for part, *_ in affected.values()):
            changes += [compare(table.silver, old, new, [table.key]) for table, (_, _, old, new) in affected.items()]
            facts = self._update_gold(affected, old_gold)
            changes += [compare(table.fact, old, new, [table.key]) for table, (old, new) in facts.items()]
            changes += [compare(name, before[name], rows, MART_KEYS[name]) for name, rows in self.marts().items()]
        return self._report(before, changes)

    def withdraw(self, feeds: Feeds, since: dt.datetime, until: dt.datetime) -> DataFrame:
        """Take lines that landed from ``since`` on and before ``until`` back out, and publish; the facts this changed.

        ``feeds`` are all lines delivered.  Afterwards the tables hold what the remaining
        lines give: an earlier copy that a withdrawn line had replaced counts again.
        Columns: table_name, id (of the review or policy) and effect, which is removed,
        restored (there only afterwards) or changed.  Withdrawing the same lines again
        changes nothing.
        """
        old_gold, gone, left = self.gold(), feeds.landed(since, until), feeds.without(since, until)
        none = self.spark.createDataFrame([], "table_name string, id string, effect string")
        if old_gold is None:
            return none
        companies = CompanyDimension(self.spark, self.root, tables=self.tables)
        old_versions = companies.read()
        news = companies.withdraw(gone.bronze_companies, left.bronze_companies)
        moved = self._moved(old_versions, companies.read(), news)
        withdrawn, remaining = self._lines(gone), self._lines(left)
        affected = {table: self._update_silver(table, self._without(table, withdrawn[table], remaining[table]), moved) for table in withdrawn}
        if news is None and not any(part["rows"] for part, *_ in affected.values()):
            return none
        effects = F.when(F.col("effect") == "deleted", "removed").when(F.col("effect") == "inserted", "restored").otherwise("changed")
        changes = [differences(old, new, [table.key]).select(F.lit(table.fact), table.key, effects)
                   for table, (old, new) in self._update_gold(affected, old_gold).items()]
        return reduce(DataFrame.union, changes, none)

    def _lines(self, feeds: Feeds) -> dict[FactTable, DataFrame]:
        """Cleaned review and policy lines that have an id."""
        policies = normalize_policies(feeds.policy_feed).withColumn("status", conform_domain("status", POLICY_STATUSES, UNKNOWN_STATUS))
        return {table: rows.where(F.col(table.key).isNotNull()) for table, rows in ((REVIEWS, normalize_reviews(feeds.review_feed)), (POLICIES, policies))}

    def _update_gold(self, affected: dict[FactTable, tuple], old_gold: Gold | None) -> dict[FactTable, tuple[DataFrame | None, DataFrame]]:
        """Bring lookups, facts and marts in line with Silver, run the gate and publish.

        Returns what the affected facts stood for before and stand for now.
        """
        self._update_lookups()
        facts = {table: self._update_fact(table, rows, old_gold) for table, (_, rows, *_) in affected.items()}
        gold = self.gold()
        enforce(quality_gate(gold), ["check", "table_name", "column_name"])
        for name, rows in run_sql_marts(self.spark, gold).items():
            write_csv(self.tables.replace(name, rows), self.tables.parts(name)[0]["path"] + ".csv")
        self.tables.publish()
        return facts

    def _state(self) -> dict[str, DataFrame | None]:
        return {t.silver: self.silver(t) for t in (REVIEWS, POLICIES)} | {t.fact: self.fact(t) for t in (REVIEWS, POLICIES)} | self.marts()

    def _moved(self, before: DataFrame | None, after: DataFrame, news: DataFrame | None) -> DataFrame:
        """Ids of companies that got, lost or changed a version."""
        if news is None:
            return after.select("company_id").limit(0)
        spans = lambda df: _of(df, news, "company_id").select("company_id", "company_key", "valid_to")
        new = spans(after)
        if before is not None:
            old = spans(before)
            new = new.exceptAll(old).union(old.exceptAll(new))
        return self.tables.write("batches", new.select("company_id").distinct())[1]

    def _newer(self, table: FactTable, lines: DataFrame) -> DataFrame:
        """The last copies among ``lines`` that are later than the stored ones."""
        _, latest = self.tables.write("batches", keep_last(lines, [table.key], "line_no"))
        return self.tables.write("batches", later_rows(latest, self.tables.read(table.silver), [table.key], "line_no"))[1]

    def _without(self, table: FactTable, withdrawn: DataFrame, remaining: DataFrame) -> DataFrame:
        """The last remaining copies of ids for which a withdrawn line counted.

        An id without any keeps a row that holds nothing else and gives way to every later line.
        """
        stored = self.tables.read(table.silver)
        counted = stored.join(withdrawn.select("line_no").distinct(), "line_no", "left_semi")
        _, ids = self.tables.write("batches", counted.select(table.key))
        latest = keep_last(_of(remaining, ids, table.key), [table.key], "line_no")
        rows = ids.join(latest, table.key, "left").withColumn("line_no", F.coalesce("line_no", F.lit(-1).cast("bigint")))
        return self.tables.write("batches", rows.select(*remaining.columns))[1]

    def _update_silver(self, table: FactTable, rows: DataFrame, moved: DataFrame) -> tuple[dict, DataFrame, DataFrame | None, DataFrame]:
        """Store ``rows`` in place of earlier copies, and check those of moved companies again.

        Returns the part written, its rows, and the valid ones before and after.
        """
        tables, key, stored, old = self.tables, [table.key], self.tables.read(table.silver), None
        if stored is not None:
            # Copies that the new lines replace, and those of moved companies.
            replaced = _of(stored, rows.select(*key), table.key)
            _, old = tables.write("batches", replaced.union(_of(stored, moved, "company_id")).distinct())
            rows = rows.unionByName(old.drop("_valid").join(rows.select(*key), key, "left_anti"))
        # At most a million ids of seven characters: the id pattern allows no more.
        known = F.broadcast(tables.read("dim_company").select(F.col("company_id").alias("_known")).distinct())
        valid = (valid_review() if table is REVIEWS else valid_policy()) & F.col("_known").isNotNull()
        checked = rows.join(known, F.col("company_id") == F.col("_known"), "left").withColumn("_valid", F.coalesce(valid, F.lit(False))).drop("_known")
        part, checked = tables.write("batches", checked)
        tables.add(table.silver, key, checked)
        return part, checked, old and self._valid(table, old), self._valid(table, checked)

    def _update_lookups(self) -> None:
        """Lookup dimensions and calendar from one pass over each Silver table; values keep their keys."""
        days = []
        for table in (REVIEWS, POLICIES):
            day = F.col(table.day).cast("date")
            _, spans = self.tables.write("batches", self.silver(table).groupBy(table.label).agg(F.min(day).alias("low"), F.max(day).alias("high")))
            days.append(spans.select(F.explode(F.array("low", "high")).alias("date")))
            names, old = spans.select(F.col(table.label).alias(table.lookup_name)), self.tables.read(table.lookup)
            top, fresh = 0, names
            if old is not None:
                top = old.agg(F.coalesce(F.max(table.lookup_key), F.lit(0))).first()[0]
                fresh = names.join(old, table.lookup_name, "left_anti")
            fresh = dense_keys(fresh, [table.lookup_name], table.lookup_key, "int").withColumn(table.lookup_key, (F.col(table.lookup_key) + top).cast("smallint"))
            self.tables.replace(table.lookup, fresh if old is None else _of(old, names, table.lookup_name).union(fresh))
        self.tables.replace("dim_date", date_dimension(days[0].union(days[1])))

    def _update_fact(self, table: FactTable, rows: DataFrame, old_gold: Gold | None) -> tuple[DataFrame | None, DataFrame]:
        """Work out the facts of affected Silver rows and store them; what they stood for before and stand for now."""
        tables, gold, valid = self.tables, self.gold(), self._valid(table, rows)
        if table is REVIEWS:
            fact = build_fact_review(Silver(None, valid, None), gold.dim_company, gold.dim_channel)
        else:
            fact = build_fact_policy_premium(Silver(None, None, valid), gold.dim_company, gold.dim_policy_status)
        old = None
        if old_gold is not None:
            stored = getattr(old_gold, table.fact)
            _, old = tables.write("batches", _of(stored, rows.select(table.key), table.key))
            if table is REVIEWS:  # facts keep their keys, new ones follow
                top = stored.agg(F.coalesce(F.max("review_key"), F.lit(0))).first()[0]
                fact = fact.join(old.select("event_id", F.col("review_key").alias("_old")), "event_id", "left")
                fact = fact.withColumn("review_key", F.coalesce("_old", F.col("review_key") + top)).select(*stored.columns)
        _, fact = tables.write("batches", fact)
        change = fact.withColumn("_removed", F.lit(False))
        if old is not None:
            change = change.union(old.join(fact.select(table.key), table.key, "left_anti").select(*fact.columns, F.lit(True)))
        tables.add(table.fact, [table.key], change)
        return old and self._described(table, old, old_gold), self._described(table, fact, gold)

    def _described(self, table: FactTable, fact: DataFrame, gold: Gold) -> DataFrame:
        """Facts with what their keys stand for in place of the keys."""
        versions = gold.dim_company.select("company_key", "company_id", "name", "city", "industry")
        named = fact.join(versions, "company_key").join(getattr(gold, table.lookup), table.lookup_key)
        return named.select(table.key, "date_key", "company_id", "name", "city", "industry", table.lookup_name, table.measure)

    def _report(self, before: dict[str, DataFrame | None], changes: list[DataFrame]) -> DataFrame:
        after = self._state()
        count = lambda name, df, column: df.agg(F.count("*").cast("bigint").alias(column)).select(F.lit(name).alias("table_name"), column)
        union = lambda frames: reduce(DataFrame.union, frames)
        old = union([count(name, after[name].limit(0) if df is None else df, "rows_before") for name, df in before.items()])
        new = union([count(name, df, "rows_after") for name, df in after.items()])
        none = self.spark.createDataFrame([], "table_name string, inserted bigint, updated bigint, deleted bigint")
        report = old.join(new, "table_name").join(union([none, *changes]), "table_name", "left")
        return report.select("table_name", "rows_before", *[F.coalesce(c, F.lit(0).cast("bigint")).alias(c) for c in ("inserted", "updated", "deleted")], "rows_after")
