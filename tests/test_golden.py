import datetime as dt

import pytest

from feeds import GOLDEN_COMPANIES, GOLDEN_POLICIES, GOLDEN_REVIEWS, feeds
from stratum.plans import marts
from stratum.plans.warehouse import Warehouse

D = dt.date


@pytest.fixture(scope="module")
def wh(spark):
    return Warehouse(feeds(spark, GOLDEN_COMPANIES, GOLDEN_REVIEWS, GOLDEN_POLICIES))


def test_silver(wh):
    assert wh.silver.companies.count() == 6
    assert sorted(r.event_id for r in wh.silver.reviews.collect()) == ["E1", "E2", "E3", "E5"]
    assert sorted(r.policy_id for r in wh.silver.policies.collect()) == ["P1", "P2", "P3"]
    e2 = wh.silver.reviews.where("event_id = 'E2'").first()
    assert e2.rating == 4 and e2.channel == "call_center"
    assert e2.review_date == dt.datetime(2025, 5, 31, 22, 30)
    p = {r.policy_id: (r.premium_amount, r.status) for r in wh.silver.policies.collect()}
    assert p == {"P1": (100.10, "active"), "P2": (50.25, "unknown"), "P3": (70.0, "cancelled")}


def test_dim_date(wh):
    rows = wh.gold.dim_date.orderBy("date").collect()
    assert len(rows) == 359
    assert rows[0].date == D(2025, 1, 5)
    last = rows[-1]
    assert (last.date, last.year, last.week, last.weekday_name, last.date_key) == (
        D(2025, 12, 29), 2025, 1, "Monday", 20251229)


def test_lookups(wh):
    assert [tuple(r) for r in wh.gold.dim_channel.orderBy("channel_key").collect()] == [(1, "call_center"), (2, "web")]
    assert [tuple(r) for r in wh.gold.dim_policy_status.orderBy("status_key").collect()] == [
        (1, "active"), (2, "cancelled"), (3, "unknown")]


def test_dim_company(wh):
    got = [tuple(r) for r in wh.gold.dim_company.orderBy("company_key").collect()]
    assert got == [
        (1, "C000001", "Acme", "Oslo", "Retail", D(2025, 1, 5), D(2025, 5, 31), False),
        (2, "C000001", "Acme", "Oslo", "Finance", D(2025, 6, 1), D(2025, 8, 31), False),
        (3, "C000001", "Acme", "Oslo", "Retail", D(2025, 9, 1), None, True),
        (4, "C000002", "Bolt", "Unknown", "Energy", D(2024, 1, 1), D(2023, 12, 31), False),
        (5, "C000002", "Bolt", "Lund", "Energy", D(2024, 1, 1), None, True),
    ]


def test_facts(wh):
    reviews = [tuple(r) for r in wh.gold.fact_review.orderBy("review_key").collect()]
    assert reviews == [
        (1, "E1", 20250110, 1, 2, 5),
        (2, "E2", 20250531, 1, 1, 4),
        (3, "E3", 20250601, 2, 2, 2),
        (4, "E5", 20251229, 5, 2, 3),
    ]
    policies = sorted(tuple(r) for r in wh.gold.fact_policy_premium.collect())
    assert policies == [
        ("P1", 20250105, 1, 1, 100.10),
        ("P2", 20250120, 1, 3, 50.25),
        ("P3", 20250201, 5, 2, 70.0),
    ]


def test_marts(spark, wh):
    m1 = [tuple(r) for r in marts.avg_rating_by_industry(spark, wh.gold).collect()]
    assert m1 == [("Retail", 4.5, 2), ("Energy", 3.0, 1), ("Finance", 2.0, 1)]
    m2 = [tuple(r) for r in marts.premium_sum_by_city_month(spark, wh.gold).collect()]
    assert m2 == [("Oslo", 2025, 1, 150.35, 2), ("Lund", 2025, 2, 70.0, 1)]
    assert marts.top_companies_by_rating_last_90_days(spark, wh.gold).count() == 0


def test_results_do_not_depend_on_the_session_time_zone(spark, wh):
    import datetime as dt

    from stratum.plans import incremental

    expected = {name: sorted(df.collect()) for name, df in wh.gold.tables().items()}
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        other = Warehouse(feeds(spark, GOLDEN_COMPANIES, GOLDEN_REVIEWS, GOLDEN_POLICIES))
        for name, df in other.gold.tables().items():
            assert sorted(df.collect()) == expected[name], name
        from stratum.session import scratch_path

        merged = incremental.merge_silver_reviews(
            spark, other.feeds.review_feed, other.silver.companies.select("company_id"),
            scratch_path(spark, "tz-merge"), dt.datetime(2026, 1, 20, 12, 0, 0),
        )
        assert sorted(merged.collect()) == sorted(other.silver.reviews.collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
