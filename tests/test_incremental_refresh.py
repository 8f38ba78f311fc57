import datetime as dt
import json

import pytest

from compare import same_rows
from stratum.operators.quality import QualityGateError
from stratum.plans import incremental_refresh, marts
from stratum.plans.incremental_refresh import MART_KEYS, POLICIES, REVIEWS, StoredWarehouse
from stratum.plans.restatement import premium_restatement
from stratum.plans.warehouse import Warehouse
from stratum.session import scratch_path
from stratum.sources.feeds import COMPANY_FEED_SCHEMA, POLICY_FEED_SCHEMA, REVIEW_FEED_SCHEMA, Feeds

FEB, APRIL = dt.datetime(2025, 2, 10), dt.datetime(2025, 4, 10)
CUTOFF = dt.datetime(2025, 3, 1)

# Made up for the tests: (landed, fields) in feed order.
COMPANIES = [
    (FEB, ("C000001", "Acme", "Retail", "Oslo", "2024-01-01")),
    (FEB, ("C000002", "Bolt", "Energy", "Lund", "2024-01-01")),
    (APRIL, ("C000001", "Acme", "Retail", "Bergen", "2025-02-01")),  # lands late: moves facts from 1 February on
    (APRIL, ("C000003", "Crux", "Energy", "Lund", "2024-05-01")),  # makes earlier orphans valid
    (APRIL, ("C000002", "Bolt", "Energy", "Lund", "2024-01-01")),  # sent again, changes nothing
]
REVIEW_LINES = [
    (FEB, ("E1", "C000001", "5", "2025-01-10", "web")),
    (FEB, ("E2", "C000001", "4", "2025-02-02", "web")),  # moves to Bergen
    (FEB, ("E3", "C000002", "3", "2025-02-03", "email")),
    (FEB, ("E4", "C000003", "2", "2025-02-04", "web")),  # orphan until April
    (FEB, ("E5", "C000002", "1", "2025-02-05", "phone")),
    (APRIL, ("E3", "C000002", "5", "2025-02-03", "email")),  # new rating
    (APRIL, ("E5", "C000002", "9", "2025-02-05", "phone")),  # no longer valid, and with it the channel
    (APRIL, ("E6", "C000002", "4", "2024-12-30", "kiosk")),  # earliest day of all
]
POLICY_LINES = [
    (FEB, ("P1", "C000001", "100.10", "2025-02-05", "active")),  # moves to Bergen
    (FEB, ("P2", "C000002", "50", "2025-02-06", "active")),
    (APRIL, ("P2", "C000002", "50", "2025-02-06", "lapsed")),
    (APRIL, ("P3", "C000003", "70", "2025-02-07", "active")),
]


def landed(spark):
    companies = [(i, t, json.dumps(dict(zip(("company_id", "name", "industry", "city", "created_at"), x)))) for i, (t, x) in enumerate(COMPANIES)]
    return Feeds(spark.createDataFrame(companies, COMPANY_FEED_SCHEMA),
                 spark.createDataFrame([(i, t, *x) for i, (t, x) in enumerate(REVIEW_LINES)], REVIEW_FEED_SCHEMA),
                 spark.createDataFrame([(i, t, *x) for i, (t, x) in enumerate(POLICY_LINES)], POLICY_FEED_SCHEMA))


def check_equals_full_build(spark, stored, feeds):
    full = Warehouse(feeds)
    gold, own = full.gold, stored.gold()
    assert same_rows(full.silver.reviews.collect(), stored.silver(REVIEWS).collect())[0]
    assert same_rows(full.silver.policies.collect(), stored.silver(POLICIES).collect())[0]
    assert same_rows(gold.dim_date.collect(), own.dim_date.collect())[0]
    for name in ("dim_company", "dim_channel", "dim_policy_status"):
        assert same_rows(getattr(gold, name).drop(*[c for c in getattr(gold, name).columns if c.endswith("_key")]).collect(),
                         getattr(own, name).drop(*[c for c in getattr(own, name).columns if c.endswith("_key")]).collect())[0], name
    for name in MART_KEYS:
        assert same_rows(marts.mart(spark, gold, name).collect(), stored.marts()[name].collect())[0], name


def test_later_lines_restate_earlier_facts(spark, monkeypatch):
    feeds = landed(spark)
    stored = StoredWarehouse(spark, scratch_path(spark, "stored"))
    first = {r.table_name: tuple(r)[1:] for r in stored.refresh(feeds.landed(until=CUTOFF)).collect()}
    assert first["reviews"] == (0, 4, 0, 0, 4) and first["fact_policy_premium"] == (0, 2, 0, 0, 2)

    # A failed gate publishes nothing: a new reader sees the first state.
    def fail(*_):
        raise QualityGateError("made up for the test")

    with monkeypatch.context() as patched:
        patched.setattr(incremental_refresh, "enforce", fail)
        with pytest.raises(QualityGateError):
            StoredWarehouse(spark, stored.root).refresh(feeds.landed(since=CUTOFF))
    stored = StoredWarehouse(spark, stored.root)
    assert stored.silver(REVIEWS).count() == 4

    report = {r.table_name: tuple(r)[1:] for r in stored.refresh(feeds.landed(since=CUTOFF)).collect()}
    assert report["reviews"] == (4, 2, 1, 1, 5)  # E4 and E6 come, E3 changes, E5 goes
    assert report["fact_review"] == (4, 2, 2, 1, 5)  # and E2 moves
    assert report["policies"] == (2, 1, 1, 0, 3)
    assert report["fact_policy_premium"] == (2, 1, 2, 0, 3)  # P1 moves
    assert report["premium_sum_by_city_month"] == (2, 1, 1, 1, 2)  # Oslo becomes Bergen, Lund grows

    check_equals_full_build(spark, stored, feeds)
    path = stored.tables.parts("avg_rating_by_industry")[0]["path"]
    assert spark.read.option("header", True).csv(path + ".csv").count() == 2

    again = StoredWarehouse(spark, stored.root)
    parts = again.tables.parts("fact_review")
    assert all(r.rows_before == r.rows_after and not r.inserted + r.updated + r.deleted for r in again.refresh(feeds.landed(since=CUTOFF)).collect())
    assert again.tables.parts("fact_review") == parts


def test_withdrawn_lines_leave_no_trace(spark):
    feeds = landed(spark)
    stored = StoredWarehouse(spark, scratch_path(spark, "stored"))
    assert stored.withdraw(feeds, CUTOFF, dt.datetime(2025, 5, 1)).count() == 0  # nothing stored yet
    stored.refresh(feeds)
    changed = stored.withdraw(feeds, CUTOFF, dt.datetime(2025, 5, 1)).collect()
    assert sorted(map(tuple, changed)) == [
        ("fact_policy_premium", "P1", "changed"),  # back to Oslo
        ("fact_policy_premium", "P2", "changed"),
        ("fact_policy_premium", "P3", "removed"),
        ("fact_review", "E2", "changed"),
        ("fact_review", "E3", "changed"),
        ("fact_review", "E4", "removed"),  # its company is unknown again
        ("fact_review", "E5", "restored"),  # the copy that made it invalid is gone
        ("fact_review", "E6", "removed"),
    ]
    check_equals_full_build(spark, StoredWarehouse(spark, stored.root), feeds.landed(until=CUTOFF))
    parts = stored.tables.parts("fact_review")
    assert stored.withdraw(feeds, CUTOFF, dt.datetime(2025, 5, 1)).count() == 0
    assert StoredWarehouse(spark, stored.root).tables.parts("fact_review") == parts
    stored.refresh(feeds.landed(since=CUTOFF))  # delivered again
    check_equals_full_build(spark, stored, feeds)


def test_premiums_as_published_at_month_end(spark):
    feeds = landed(spark)
    final = marts.mart(spark, Warehouse(feeds).gold, "premium_sum_by_city_month")
    got = {r.city: tuple(r)[1:] for r in premium_restatement(feeds.policy_feed, feeds.bronze_companies, final).collect()}
    assert got == {
        "Oslo": (2025, 2, 100.1, 0.0, -100.1, 1, 0),
        "Bergen": (2025, 2, 0.0, 100.1, 100.1, 0, 1),
        "Lund": (2025, 2, 50.0, 120.0, 70.0, 1, 2),
    }
