"""Stored stage outputs equal the tables the jobs compute directly."""

from compare import same_rows
from stratum.plans import refresh, silver
from stratum.plans.warehouse import Warehouse
from stratum.session import scratch_path
from stratum.sources.feeds import Feeds


def test_stored_silver_and_quarantine_match_direct_cleaning(spark, data_dir):
    feeds = Feeds.from_parquet(spark, str(data_dir / "odd"))
    root = scratch_path(spark, "refresh-test")
    refresh.silver_refresh(spark, feeds, root)
    wh = Warehouse(feeds)
    for table, expected in (("companies", wh.silver.companies), ("reviews", wh.silver.reviews),
                            ("policies", wh.silver.policies)):
        ok, msg = same_rows(expected.collect(), spark.read.parquet(f"{root}/{table}").collect())
        assert ok, (table, msg)
    ok, msg = same_rows(silver.rejected_reviews(feeds.review_feed, wh.silver.companies).collect(),
                        spark.read.parquet(f"{root}/rejected_reviews").collect())
    assert ok, msg
    lines = feeds.review_feed.select("line_no").distinct().count()
    kept = spark.read.parquet(f"{root}/reviews").count()
    assert kept + spark.read.parquet(f"{root}/rejected_reviews").count() == lines
    companies = feeds.company_lines.count()
    assert wh.silver.companies.count() + spark.read.parquet(f"{root}/rejected_companies").count() == companies
