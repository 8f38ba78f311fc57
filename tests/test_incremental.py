import datetime as dt

from pyspark.sql import functions as F

from compare import same_rows
from stratum.plans import incremental
from stratum.plans.warehouse import Warehouse
from stratum.session import scratch_path
from stratum.sources.feeds import Feeds


def _wh(spark, data_dir):
    return Warehouse(Feeds.from_parquet(spark, str(data_dir / "odd")))


def test_merge_equals_full_build_for_any_cutoff(spark, data_dir):
    wh = _wh(spark, data_dir)
    ids = wh.silver.companies.select("company_id")
    expected = wh.silver.reviews.collect()
    for cutoff in (dt.datetime(2024, 1, 1), dt.datetime(2025, 3, 15), dt.datetime(2025, 11, 1), dt.datetime(2030, 1, 1)):
        got = incremental.merge_silver_reviews(spark, wh.feeds.review_feed, ids, scratch_path(spark, "merge"), cutoff)
        ok, msg = same_rows(expected, got.collect())
        assert ok, (cutoff, msg)


def test_merge_is_idempotent_and_order_insensitive(spark, data_dir):
    wh = _wh(spark, data_dir)
    ids = wh.silver.companies.select("company_id")
    feed = wh.feeds.review_feed
    table = incremental.review_table(spark, scratch_path(spark, "merge-order"))
    late = feed.where(F.col("line_no") % 2 == 1)
    early = feed.where(F.col("line_no") % 2 == 0)
    table.merge(incremental.review_changes(late, ids))
    table.merge(incremental.review_changes(early, ids))
    table.merge(incremental.review_changes(late, ids))
    ok, msg = same_rows(wh.silver.reviews.collect(), incremental.silver_review_view(table.read()).collect())
    assert ok, msg


def test_append_company_snapshots(spark, data_dir):
    wh = _wh(spark, data_dir)
    path = scratch_path(spark, "append")
    for cutoff in (dt.datetime(2025, 7, 1), dt.datetime(2025, 7, 1)):
        got = incremental.append_company_snapshots(spark, wh.bronze_companies, path, cutoff)
    ok, msg = same_rows(wh.silver.companies.collect(), got.collect())
    assert ok, msg
