"""Ready-to-run jobs.

Each job takes a SparkSession and the folder holding the raw feed tables
(``company_lines``, ``review_feed`` and ``policy_feed`` as Parquet) and returns
a DataFrame.  Within one Spark application the Silver and Gold tables built
for a folder are shared between jobs (see ``stratum.plans.warehouse``).  Jobs
that store tables write below a fresh folder under the checkpoint root.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratum.operators.quality import enforce
from stratum.operators.sampling import sample_exact as draw_exact
from stratum.plans import analysis, audits, checks, incremental, landing, marts, refresh, restatement, silver, silver_history, views
from stratum.plans import scd2_merge
from stratum.plans.gold import backdate_floor, quality_gate
from stratum.plans.incremental_refresh import StoredWarehouse
from stratum.plans.warehouse import stage, warehouse
from stratum.session import scratch_path
from stratum.sources.feeds import Feeds
from stratum.sources.files import write_csv


def _gold(spark: SparkSession, folder: str):
    return warehouse(spark, folder).gold


def _mart(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return marts.mart(spark, _gold(spark, folder), name)


# --------------------------------------------------------------------------- Bronze and landing


def ingest_company_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Bronze companies: every JSON line parsed with the declared all-text schema, stored."""
    return landing.ingest_company_feed(Feeds.from_parquet(spark, folder), scratch_path(spark, "bronze-companies"))


def land_raw_feeds(spark: SparkSession, folder: str) -> DataFrame:
    """Land the feeds as JSON Lines and headed CSV; records written per feed."""
    return landing.land_raw_feeds(spark, Feeds.from_parquet(spark, folder), scratch_path(spark, "landing"))


def bronze_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per feed field: rows, nulls, blanks, padded and distinct raw values."""
    return audits.bronze_profile(Feeds.from_parquet(spark, folder))


# --------------------------------------------------------------------------- Silver


def silver_companies(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned company snapshots with history and the carried line_no."""
    return warehouse(spark, folder).silver.companies


def silver_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned reviews, one per event_id."""
    return warehouse(spark, folder).silver.reviews


def silver_policies(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned policies, one per policy_id."""
    return warehouse(spark, folder).silver.policies


def silver_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Silver stage: clean the feeds and store the three Silver tables; row counts."""
    return refresh.silver_refresh(spark, Feeds.from_parquet(spark, folder), scratch_path(spark, "silver"))


def rejected_companies(spark: SparkSession, folder: str) -> DataFrame:
    """Company lines that do not survive into Silver, with the reason."""
    w = warehouse(spark, folder)
    return stage(silver.rejected_companies(w.bronze_companies, w.companies), "quarantine-companies")


def rejected_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """Review lines that do not become Silver reviews, with the reason."""
    w = warehouse(spark, folder)
    return stage(silver.rejected_reviews(w.feeds.review_feed, w.companies), "quarantine-reviews")


def rejected_policies(spark: SparkSession, folder: str) -> DataFrame:
    """Policy lines that do not become Silver policies, with the reason."""
    w = warehouse(spark, folder)
    return stage(silver.rejected_policies(w.feeds.policy_feed, w.companies), "quarantine-policies")


def sample_exact(spark: SparkSession, folder: str, n: int = 1000, seed: int = 7) -> DataFrame:
    """Exactly min(n, rows) Silver reviews, the same for the same seed whatever the partitioning."""
    return draw_exact(warehouse(spark, folder).silver.reviews, n, seed, ["event_id"])


def merge_silver_reviews(spark: SparkSession, folder: str,
                         cutoff: dt.datetime = dt.datetime(2025, 7, 1)) -> DataFrame:
    """Silver reviews built from rows landed before ``cutoff`` with later rows merged in."""
    w = warehouse(spark, folder)
    return incremental.merge_silver_reviews(
        spark, w.feeds.review_feed, w.companies.select("company_id"),
        scratch_path(spark, "merged-silver-reviews"), cutoff,
    )


def append_company_snapshots(spark: SparkSession, folder: str,
                             cutoff: dt.datetime = dt.datetime(2025, 7, 1)) -> DataFrame:
    """Silver companies built from lines landed before ``cutoff`` with later snapshots appended."""
    w = warehouse(spark, folder)
    return incremental.append_company_snapshots(
        spark, w.bronze_companies, scratch_path(spark, "appended-silver-companies"), cutoff
    )


def incremental_scd2_merge(spark: SparkSession, folder: str) -> DataFrame:
    """The company dimension, merged landing day by landing day."""
    w = warehouse(spark, folder)
    # The backdating floor is one date; fixing it once spares every merge a scan of the facts.
    floor = spark.range(1).select(backdate_floor(w.silver).alias("f")).first()["f"]
    return scd2_merge.incremental_scd2_merge(
        spark, w.bronze_companies, scratch_path(spark, "company-dimension"),
        F.lit(floor) if floor is not None else None,
    )


# --------------------------------------------------------------------------- Gold


def dim_date(spark: SparkSession, folder: str) -> DataFrame:
    """Calendar dimension over the span of review and policy dates."""
    return _gold(spark, folder).dim_date


def dim_company_scd2(spark: SparkSession, folder: str) -> DataFrame:
    """Type 2 company dimension."""
    return _gold(spark, folder).dim_company


def dim_channel(spark: SparkSession, folder: str) -> DataFrame:
    """Channel lookup keyed in code-point order."""
    return _gold(spark, folder).dim_channel


def dim_policy_status(spark: SparkSession, folder: str) -> DataFrame:
    """Policy status lookup keyed in code-point order."""
    return _gold(spark, folder).dim_policy_status


def fact_review(spark: SparkSession, folder: str) -> DataFrame:
    """Review fact with point-in-time company keys and dense review keys."""
    return _gold(spark, folder).fact_review


def fact_policy_premium(spark: SparkSession, folder: str) -> DataFrame:
    """Policy premium fact with point-in-time company keys."""
    return _gold(spark, folder).fact_policy_premium


def gold_quality_gate(spark: SparkSession, folder: str) -> DataFrame:
    """Null and unresolved fact keys; raises when any violation is positive."""
    gate = quality_gate(_gold(spark, folder))
    enforce(gate, ["check", "table_name", "column_name"])
    return gate


def gold_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Gold stage from stored Silver: build, gate, publish; row counts of the six tables."""
    root = scratch_path(spark, "warehouse")
    refresh.silver_refresh(spark, Feeds.from_parquet(spark, folder), f"{root}/silver")
    return refresh.gold_refresh(spark, f"{root}/silver", f"{root}/gold")


def full_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Feeds to Silver, Gold and marts with the gate and report; (layer, table_name, row_count)."""
    return refresh.full_refresh(spark, Feeds.from_parquet(spark, folder), scratch_path(spark, "warehouse"))


def incremental_refresh(spark: SparkSession, folder: str, cutoff: dt.datetime = dt.datetime(2025, 7, 1)) -> DataFrame:
    """A warehouse built from what landed before ``cutoff``, then brought up to date; changes per table."""
    feeds = Feeds.from_parquet(spark, folder)
    stored = StoredWarehouse(spark, scratch_path(spark, "stored-warehouse"))
    stored.refresh(feeds.landed(until=cutoff))
    return stored.refresh(feeds.landed(since=cutoff))


def withdraw_delivery(spark: SparkSession, folder: str, landed_from: dt.datetime = dt.datetime(2025, 9, 1),
                      landed_until: dt.datetime = dt.datetime(2025, 10, 1)) -> DataFrame:
    """A stored warehouse without the lines of a faulty delivery; every review and policy fact this changed."""
    feeds = Feeds.from_parquet(spark, folder)
    stored = StoredWarehouse(spark, scratch_path(spark, "stored-warehouse"))
    stored.refresh(feeds)
    return stored.withdraw(feeds, landed_from, landed_until)


def silver_housekeeping(spark: SparkSession, folder: str, keep: int = 12) -> DataFrame:
    """Silver loaded month by month, then tidied; row counts of the ``keep`` latest versions, which stay readable."""
    history = silver_history.load_by_month(spark, Feeds.from_parquet(spark, folder), scratch_path(spark, "silver-history"))
    history.tables.tidy(keep)
    return silver_history.version_counts(history)


def resume_from_silver(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild Gold and marts from stored Silver only; (layer, table_name, row_count)."""
    root = scratch_path(spark, "warehouse")
    refresh.silver_refresh(spark, Feeds.from_parquet(spark, folder), f"{root}/silver")
    return refresh.resume_from_silver(spark, root)


# --------------------------------------------------------------------------- marts


def avg_rating_by_industry(spark: SparkSession, folder: str) -> DataFrame:
    """KPI mart: rounded mean rating and review count by industry at review time."""
    return _mart(spark, folder, "avg_rating_by_industry")


def premium_sum_by_city_month(spark: SparkSession, folder: str) -> DataFrame:
    """KPI mart: premium total and policy count by city at policy start, year and month."""
    return _mart(spark, folder, "premium_sum_by_city_month")


def top_companies_by_rating_last_90_days(spark: SparkSession, folder: str) -> DataFrame:
    """KPI mart: the 20 best-rated companies over the trailing 91 days."""
    return _mart(spark, folder, "top_companies_by_rating_last_90_days")


def run_sql_marts(spark: SparkSession, folder: str) -> DataFrame:
    """Mart stage over stored Gold: every mart definition stored as Parquet and CSV; row counts."""
    root = scratch_path(spark, "warehouse")
    refresh.silver_refresh(spark, Feeds.from_parquet(spark, folder), f"{root}/silver")
    refresh.gold_refresh(spark, f"{root}/silver", f"{root}/gold")
    return refresh.mart_refresh(spark, f"{root}/gold", f"{root}/marts")


def _bundled_marts(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    return {name: _mart(spark, folder, name) for name in marts.MART_NAMES}


def mart_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Report data: each mart's row count and first ten rows as JSON."""
    return views.mart_summary(spark, _bundled_marts(spark, folder))


# --------------------------------------------------------------------------- dashboard views


def rating_view(spark: SparkSession, folder: str) -> DataFrame:
    """Industry rating mart for all industries, best first."""
    return views.rating_view(avg_rating_by_industry(spark, folder))


def premium_timeseries(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly premium series for the first five cities, with month_start."""
    return views.premium_timeseries(premium_sum_by_city_month(spark, folder))


def premium_timeseries_wide(spark: SparkSession, folder: str) -> DataFrame:
    """Premium series pivoted to one column per default city."""
    return views.premium_timeseries_wide(premium_sum_by_city_month(spark, folder))


def top_companies_view(spark: SparkSession, folder: str) -> DataFrame:
    """Top companies with at least ten recent reviews, also stored as a headed CSV for download."""
    view = views.top_companies_view(top_companies_by_rating_last_90_days(spark, folder))
    write_csv(view, scratch_path(spark, "top-companies-csv"))
    return view


def kpi_tiles(spark: SparkSession, folder: str) -> DataFrame:
    """Dashboard headline numbers under the default selections."""
    m = _bundled_marts(spark, folder)
    return views.kpi_tiles(spark, m["avg_rating_by_industry"], m["premium_sum_by_city_month"],
                           m["top_companies_by_rating_last_90_days"])


def filter_domains(spark: SparkSession, folder: str) -> DataFrame:
    """Dashboard filter choices."""
    m = _bundled_marts(spark, folder)
    return views.filter_domains(m["avg_rating_by_industry"], m["premium_sum_by_city_month"],
                                m["top_companies_by_rating_last_90_days"])


# --------------------------------------------------------------------------- analyses


def daily_review_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Daily review count and exact mean rating per channel."""
    return analysis.daily_review_counts(_gold(spark, folder))


def rating_distribution_by_channel(spark: SparkSession, folder: str) -> DataFrame:
    """Reviews per star rating and channel."""
    return analysis.rating_distribution_by_channel(_gold(spark, folder))


def monthly_avg_rating_by_city(spark: SparkSession, folder: str) -> DataFrame:
    """Rounded mean rating and count by city at review time, per month."""
    return analysis.monthly_avg_rating_by_city(_gold(spark, folder))


def premium_by_status_month(spark: SparkSession, folder: str) -> DataFrame:
    """Premium total and count per policy status and start month."""
    return analysis.premium_by_status_month(_gold(spark, folder))


def policy_status_mix_by_industry(spark: SparkSession, folder: str) -> DataFrame:
    """Share of each policy status within each industry at policy start."""
    return analysis.policy_status_mix_by_industry(_gold(spark, folder))


def company_rating_rank_in_industry(spark: SparkSession, folder: str) -> DataFrame:
    """Companies ranked by all-time mean rating within their current industry."""
    return analysis.company_rating_rank_in_industry(_gold(spark, folder))


def premium_share_by_city(spark: SparkSession, folder: str) -> DataFrame:
    """Each city's premium total and share of all premiums."""
    return analysis.premium_share_by_city(_gold(spark, folder))


def premium_restatement_by_city_month(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly premiums by city as published at month end, beside their final figures."""
    w = warehouse(spark, folder)
    return restatement.premium_restatement(w.feeds.policy_feed, w.bronze_companies, premium_sum_by_city_month(spark, folder))


def review_premium_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Reviews and premiums by industry, city and month with every subtotal."""
    return analysis.review_premium_cube(_gold(spark, folder))


def fact_company_month(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly snapshot of every company's reviews and premiums, stored beside the other facts."""
    return stage(analysis.fact_company_month(_gold(spark, folder)), "fact-company-month")


def policy_lapse_by_prior_rating(spark: SparkSession, folder: str) -> DataFrame:
    """Lapse rate of policies by the company's mean rating in the 90 days before policy start."""
    return analysis.policy_lapse_by_prior_rating(_gold(spark, folder))


def policy_lapse_rate_by_industry_month(spark: SparkSession, folder: str) -> DataFrame:
    """Share of lapsed policies by industry at policy start and start month."""
    return analysis.policy_lapse_rate_by_industry_month(_gold(spark, folder))


def channel_mix_by_industry_month(spark: SparkSession, folder: str) -> DataFrame:
    """Review counts per channel by industry at review time and month."""
    return analysis.channel_mix_by_industry_month(_gold(spark, folder))


def review_volume_by_iso_week(spark: SparkSession, folder: str) -> DataFrame:
    """Review volume per ISO week."""
    return analysis.review_volume_by_iso_week(_gold(spark, folder))


def weekday_rating_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Review volume and rounded mean rating per weekday."""
    return analysis.weekday_rating_profile(_gold(spark, folder))


def review_company_as_of(spark: SparkSession, folder: str) -> DataFrame:
    """Every review with the company attributes valid on its day."""
    return analysis.review_company_as_of(_gold(spark, folder))


def company_change_log(spark: SparkSession, folder: str) -> DataFrame:
    """Tracked attribute changes between consecutive company versions."""
    return analysis.company_change_log(_gold(spark, folder))


def current_companies(spark: SparkSession, folder: str) -> DataFrame:
    """The current version of every company."""
    return analysis.current_companies(_gold(spark, folder))


def companies_as_of(spark: SparkSession, folder: str, as_of: dt.date = dt.date(2025, 6, 30)) -> DataFrame:
    """Each company's version valid on ``as_of``."""
    return analysis.companies_as_of(_gold(spark, folder), as_of)


def company_version_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per company: versions and the start of its first and current versions."""
    return analysis.company_version_counts(_gold(spark, folder))


def review_counts_by_version(spark: SparkSession, folder: str) -> DataFrame:
    """Per company version: attributed reviews and their exact mean rating."""
    return analysis.review_counts_by_version(_gold(spark, folder))


def first_last_review_per_company(spark: SparkSession, folder: str) -> DataFrame:
    """Per reviewed company: first and last review day, count and active days."""
    return analysis.first_last_review_per_company(_gold(spark, folder))


def company_review_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per company: current attributes with all-time review and premium totals."""
    return analysis.company_review_summary(_gold(spark, folder))


def top_companies_as_of(spark: SparkSession, folder: str, as_of: dt.date = dt.date(2025, 9, 30)) -> DataFrame:
    """The top-company ranking for the 91 days ending on ``as_of``."""
    return analysis.top_companies_as_of(_gold(spark, folder), as_of)


def rolling_90d_company_rating(spark: SparkSession, folder: str) -> DataFrame:
    """Per company and review day: trailing 91-day review count and exact mean."""
    return analysis.rolling_90d_company_rating(_gold(spark, folder))


def approx_distinct_companies_by_channel_month(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct reviewed companies per channel and month."""
    return analysis.approx_distinct_companies_by_channel_month(_gold(spark, folder))


def approx_premium_quantiles_by_city(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median and 90th percentile premium per city."""
    return analysis.approx_premium_quantiles_by_city(_gold(spark, folder))


def approx_top_reviewed_companies(spark: SparkSession, folder: str) -> DataFrame:
    """Companies receiving at least one percent of all reviews."""
    return analysis.approx_top_reviewed_companies(_gold(spark, folder))


# --------------------------------------------------------------------------- checks


def check_not_null(spark: SparkSession, folder: str) -> DataFrame:
    return checks.check_not_null(_gold(spark, folder))


def check_foreign_key(spark: SparkSession, folder: str) -> DataFrame:
    return checks.check_foreign_key(_gold(spark, folder))


def check_unique(spark: SparkSession, folder: str) -> DataFrame:
    return checks.check_unique(_gold(spark, folder))


def check_one_current(spark: SparkSession, folder: str) -> DataFrame:
    return checks.check_one_current(_gold(spark, folder))


def check_contiguous(spark: SparkSession, folder: str) -> DataFrame:
    return checks.check_contiguous(_gold(spark, folder))


def check_row_count(spark: SparkSession, folder: str) -> DataFrame:
    return checks.check_row_count(_gold(spark, folder))


# --------------------------------------------------------------------------- feed audits


def orphan_company_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Company ids referenced by reviews or policies but not in Silver companies."""
    w = warehouse(spark, folder)
    return audits.orphan_company_ids(w.feeds, w.companies)


def duplicate_event_report(spark: SparkSession, folder: str) -> DataFrame:
    """Review events delivered on several lines and whether their ratings disagree."""
    return audits.duplicate_event_report(Feeds.from_parquet(spark, folder).review_feed)


def late_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    """Per landing day: rows, rows over two days late and the largest delay."""
    return audits.late_arrivals(Feeds.from_parquet(spark, folder).review_feed)


def channel_normalization_map(spark: SparkSession, folder: str) -> DataFrame:
    """Raw channel spellings mapped to cleaned channels, with row counts."""
    return audits.channel_normalization_map(Feeds.from_parquet(spark, folder).review_feed)


def late_policy_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    """Per landing day: policy rows, rows landing over five days after their start, largest delay."""
    return audits.late_policy_arrivals(Feeds.from_parquet(spark, folder).policy_feed)


def policy_status_transitions(spark: SparkSession, folder: str) -> DataFrame:
    """First-to-last status changes of re-sent policies, counted per status pair."""
    return audits.policy_status_transitions(Feeds.from_parquet(spark, folder).policy_feed)


def review_resend_rating_changes(spark: SparkSession, folder: str) -> DataFrame:
    """First-to-last rating changes of re-sent reviews, counted per pair."""
    return audits.review_resend_rating_changes(Feeds.from_parquet(spark, folder).review_feed)
