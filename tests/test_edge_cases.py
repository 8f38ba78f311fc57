"""Hand-worked cases for exact totals, row text, empty feeds, replaced feeds and late snapshots."""

import datetime as dt

from pyspark.sql import functions as F

from stratum import jobs
from stratum.functions import rounded_total, totals
from stratum.plans.audits import bronze_profile
from stratum.plans.scd2_merge import CompanyDimension
from stratum.plans.views import row_json
from stratum.session import scratch_path
from stratum.sources.feeds import COMPANY_FEED_SCHEMA, POLICY_FEED_SCHEMA, REVIEW_FEED_SCHEMA, Feeds


def test_totals_round_once(spark):
    total = lambda *amounts: spark.createDataFrame([(a,) for a in amounts], "x double").agg(rounded_total(*totals("x"))).first()[0]
    assert total(1.0049996) == 1.0
    assert total(0.005, 1.0) == 1.01
    assert total(1e20, 0.25) == 1e20
    assert total(1e30, 1.0) == 1e30


def test_row_text_keeps_line_separators(spark):
    df = spark.createDataFrame([("a b\u0085", 1)], "name string, k int")
    assert df.select(row_json(df)).first()[0] == '{"name":"a b\u0085","k":1}'


def made_up_feeds(spark, folder, reviews):
    at = dt.datetime(2025, 3, 1)
    line = '{"company_id": "C000001", "name": "N", "industry": "I", "city": "Y", "created_at": "2025-01-01"}'
    spark.createDataFrame([(1, at, line)], COMPANY_FEED_SCHEMA).write.mode("overwrite").parquet(f"{folder}/company_lines.parquet")
    rows = [(i, at, f"E{i:010}", "C000001", "5", "2025-02-01", "web") for i in range(reviews)]
    spark.createDataFrame(rows, REVIEW_FEED_SCHEMA).write.mode("overwrite").parquet(f"{folder}/review_feed.parquet")
    spark.createDataFrame([], POLICY_FEED_SCHEMA).write.mode("overwrite").parquet(f"{folder}/policy_feed.parquet")


def test_replaced_feeds_change_the_answer(spark, tmp_path):
    for n in (4, 5):
        made_up_feeds(spark, tmp_path, n)
        assert jobs.silver_reviews(spark, str(tmp_path)).count() == n
    profile = bronze_profile(Feeds.from_parquet(spark, str(tmp_path))).where("feed = 'policy_feed'")
    assert {tuple(r)[2:] for r in profile.collect()} == {(0, 0, 0, 0, 0)} and profile.count() == 5


def test_keys_survive_a_late_snapshot(spark):
    dimension = CompanyDimension(spark, scratch_path(spark, "late"), F.lit(dt.date(2024, 1, 1)))
    lines = lambda *rows: spark.createDataFrame([(i, dt.datetime(2025, 1, i), "C000001", name, "I", "Y", day) for i, name, day in rows],
                                                "line_no long, landed_at timestamp_ntz, company_id string, name string, industry string, city string, created_at string")
    dimension.merge(lines((1, "B", "2025-02-01"), (2, "C", "2025-03-01")))
    before = {r.name: r.company_key for r in dimension.read().collect()}
    dimension.merge(lines((3, "A", "2025-01-01")))
    after = {r.name: r.company_key for r in dimension.read().collect()}
    assert after == before | {"A": 3}
