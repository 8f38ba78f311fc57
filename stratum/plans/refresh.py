"""Stage entry points: Silver, Gold and mart refreshes over stored tables.

Layout below a warehouse root::

    silver/{companies,reviews,policies}           zstd Parquet, full overwrite
    silver/rejected_{companies,reviews,policies}  quarantine tables
    gold/runs/<run>/<table>                        one folder per Gold build
    gold/_published/<stamp>                        publication markers
    marts/runs/<run>/<mart>.parquet, <mart>.csv, report
    marts/_published/<stamp>

Gold keys are reassigned on every build, so a build writes all six tables to
a fresh run folder and becomes visible only when its marker is written, after
the quality gate has passed.  A stopped build leaves an unpublished folder
that readers never see; rerunning the stage replaces it whole.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratum.operators.quality import enforce
from stratum.plans.gold import GOLD_TABLES, Gold, Silver, build_gold, quality_gate
from stratum.plans.marts import run_sql_marts
from stratum.plans.silver import (
    POLICY_COLUMNS,
    REVIEW_COLUMNS,
    clean_companies,
    kept_lines,
    policy_outcomes,
    rejected_companies,
    rejected_lines,
    review_outcomes,
)
from stratum.plans.warehouse import stage
from stratum.plans.views import mart_summary
from stratum.sources.feeds import Feeds
from stratum.sources.files import write_csv, write_jsonl, write_table
from stratum.sources.published import current, publish

SILVER_TABLES = ("companies", "reviews", "policies")


def _counts(tables: dict[str, DataFrame], name_col: str) -> DataFrame:
    """(name_col, row_count) for each table, counted on the cluster."""
    frames = [
        df.agg(F.count("*").cast("bigint").alias("row_count")).select(F.lit(name).alias(name_col), "row_count")
        for name, df in tables.items()
    ]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


# --------------------------------------------------------------------------- publication


def current_run(spark: SparkSession, root: str) -> str:
    """The most recently published run below ``root``; an error when there is none."""
    run = current(spark, root)
    if run is None:
        raise FileNotFoundError(f"nothing published below {root}")
    return run


def new_run_id() -> str:
    return uuid.uuid4().hex


# --------------------------------------------------------------------------- Silver


def read_silver(spark: SparkSession, silver_root: str) -> Silver:
    return Silver(*(spark.read.parquet(f"{silver_root}/{t}") for t in SILVER_TABLES))


def silver_refresh(spark: SparkSession, feeds: Feeds, silver_root: str) -> DataFrame:
    """Clean the three feeds and overwrite the Silver and quarantine tables.

    Reviews and policies are checked against the stored (cleaned) companies.
    Returns (table_name, row_count) over the stored tables.
    """
    bronze = feeds.bronze_companies
    write_table(clean_companies(bronze), f"{silver_root}/companies")
    companies = spark.read.parquet(f"{silver_root}/companies")
    write_table(rejected_companies(bronze, companies), f"{silver_root}/rejected_companies")
    # One cleaning pass per feed yields both the Silver table and its quarantine.
    reviews = stage(review_outcomes(feeds.review_feed, companies), "review-outcomes")
    write_table(kept_lines(reviews, REVIEW_COLUMNS), f"{silver_root}/reviews")
    write_table(rejected_lines(reviews, "event_id"), f"{silver_root}/rejected_reviews")
    policies = stage(policy_outcomes(feeds.policy_feed, companies), "policy-outcomes")
    write_table(kept_lines(policies, POLICY_COLUMNS), f"{silver_root}/policies")
    write_table(rejected_lines(policies, "policy_id"), f"{silver_root}/rejected_policies")
    silver = read_silver(spark, silver_root)
    return _counts(dict(zip(SILVER_TABLES, (silver.companies, silver.reviews, silver.policies))), "table_name")


# --------------------------------------------------------------------------- Gold


def read_gold(spark: SparkSession, gold_root: str) -> Gold:
    """The published Gold tables; a missing table is an error."""
    run = current_run(spark, gold_root)
    return Gold(*(spark.read.parquet(f"{gold_root}/runs/{run}/{t}") for t in GOLD_TABLES))


def gold_refresh(spark: SparkSession, silver_root: str, gold_root: str) -> DataFrame:
    """Build the star schema from stored Silver, gate it, then write and publish all six tables.

    Raises ``QualityGateError`` (writing no Gold table) when any check fails.
    Returns (table_name, row_count) over the published tables.
    """
    built = build_gold(read_silver(spark, silver_root))
    # Stage the one fact that dense keys do not already stage, so the gate and
    # the writes read it instead of repeating its joins.
    gold = Gold(**{**built.tables(), "fact_policy_premium": stage(built.fact_policy_premium, "fact-policy-premium")})
    enforce(quality_gate(gold), ["check", "table_name", "column_name"])
    run = new_run_id()
    for name, df in gold.tables().items():
        write_table(df, f"{gold_root}/runs/{run}/{name}")
    publish(spark, gold_root, run)
    return _counts(read_gold(spark, gold_root).tables(), "table_name")


# --------------------------------------------------------------------------- marts


def mart_refresh(spark: SparkSession, gold_root: str, mart_root: str, sql_dir: str | None = None) -> DataFrame:
    """Run every mart definition over the published Gold views; store Parquet, CSV and the report.

    Returns (mart, row_count) over the stored results.
    """
    gold = read_gold(spark, gold_root)
    results = run_sql_marts(spark, gold, sql_dir)
    run = new_run_id()
    base = f"{mart_root}/runs/{run}"
    for name, df in results.items():
        write_table(df, f"{base}/{name}.parquet")
        write_csv(spark.read.parquet(f"{base}/{name}.parquet"), f"{base}/{name}.csv")
    stored = {name: spark.read.parquet(f"{base}/{name}.parquet") for name in results}
    write_jsonl(mart_summary(spark, stored), f"{base}/report")
    publish(spark, mart_root, run)
    return _counts(read_marts(spark, mart_root, list(results)), "mart")


def read_marts(spark: SparkSession, mart_root: str, names) -> dict[str, DataFrame]:
    run = current_run(spark, mart_root)
    return {n: spark.read.parquet(f"{mart_root}/runs/{run}/{n}.parquet") for n in names}


# --------------------------------------------------------------------------- whole job


def _layered(layer: str, counts: DataFrame, name_col: str) -> DataFrame:
    return counts.select(F.lit(layer).alias("layer"), F.col(name_col).alias("table_name"), "row_count")


def full_refresh(spark: SparkSession, feeds: Feeds, root: str, sql_dir: str | None = None) -> DataFrame:
    """Feeds -> Silver -> gated Gold -> marts and report; (layer, table_name, row_count)."""
    silver = silver_refresh(spark, feeds, f"{root}/silver")
    gold = gold_refresh(spark, f"{root}/silver", f"{root}/gold")
    marts = mart_refresh(spark, f"{root}/gold", f"{root}/marts", sql_dir)
    return (
        _layered("silver", silver, "table_name")
        .unionByName(_layered("gold", gold, "table_name"))
        .unionByName(_layered("mart", marts, "mart"))
    )


def resume_from_silver(spark: SparkSession, root: str, sql_dir: str | None = None) -> DataFrame:
    """Rebuild Gold and marts from the stored Silver below ``root`` (the feeds are not reread).

    Any unpublished output of a stopped run is left behind unseen; the new
    run replaces the published tables whole.
    """
    gold = gold_refresh(spark, f"{root}/silver", f"{root}/gold")
    marts = mart_refresh(spark, f"{root}/gold", f"{root}/marts", sql_dir)
    return _layered("gold", gold, "table_name").unionByName(_layered("mart", marts, "mart"))
