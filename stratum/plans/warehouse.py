"""A lazily built warehouse over one set of feeds.

Silver tables are staged once to shared storage (cutting their lineage) and
Gold is built from the staged Silver, so every later query reads materialised
tables instead of re-cleaning the feeds.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from stratum.plans.gold import Gold, Silver, build_gold
from stratum.plans.silver import clean_companies, clean_policies, clean_reviews
from stratum.session import scratch_path
from stratum.sources.feeds import Feeds


def stage(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to a fresh Parquet table below the checkpoint root and read it back."""
    spark = df.sparkSession
    path = scratch_path(spark, purpose)
    df.write.mode("errorifexists").option("compression", "zstd").parquet(path)
    return spark.read.parquet(path)


class Warehouse:
    """Silver and Gold tables derived from ``feeds``, built on first use."""

    def __init__(self, feeds: Feeds):
        self.feeds = feeds

    @cached_property
    def bronze_companies(self) -> DataFrame:
        return self.feeds.bronze_companies

    @cached_property
    def companies(self) -> DataFrame:
        """Silver companies, for jobs that need no other Silver table."""
        return stage(clean_companies(self.bronze_companies), "silver-companies")

    @cached_property
    def silver(self) -> Silver:
        reviews = stage(clean_reviews(self.feeds.review_feed, self.companies), "silver-reviews")
        policies = stage(clean_policies(self.feeds.policy_feed, self.companies), "silver-policies")
        return Silver(self.companies, reviews, policies)

    @cached_property
    def gold(self) -> Gold:
        gold = build_gold(self.silver)
        # Facts are staged too: later marts join them several times.
        return Gold(
            dim_date=gold.dim_date,
            dim_company=gold.dim_company,
            dim_channel=gold.dim_channel,
            dim_policy_status=gold.dim_policy_status,
            fact_review=gold.fact_review,
            fact_policy_premium=stage(gold.fact_policy_premium, "fact-policy-premium"),
        )


_OPEN: dict[tuple, Warehouse] = {}


def _versions(spark: SparkSession, folder: str) -> tuple:
    """Size, number of files and time of change of each feed, as the file system reports them; no Spark job."""
    hadoop, conf = spark._jvm.org.apache.hadoop.fs, spark.sparkContext._jsc.hadoopConfiguration()
    found = []
    for name in ("company_lines", "review_feed", "policy_feed"):
        path = hadoop.Path(f"{folder}/{name}.parquet")
        files = path.getFileSystem(conf)
        summary = files.getContentSummary(path)
        found.append((summary.getLength(), summary.getFileCount(), files.getFileStatus(path).getModificationTime()))
    return tuple(found)


def warehouse(spark: SparkSession, folder: str) -> Warehouse:
    """The warehouse over the feeds stored in ``folder``, shared within one Spark application.

    When a feed's files change, a new one is built.
    """
    folder = folder.rstrip("/")
    key = (spark.sparkContext.applicationId, folder, _versions(spark, folder))
    if key not in _OPEN:
        _OPEN[key] = Warehouse(Feeds.from_parquet(spark, folder))
    return _OPEN[key]
