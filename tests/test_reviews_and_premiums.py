import datetime as dt

from feeds import feeds
from stratum.plans import analysis, audits
from stratum.plans.warehouse import Warehouse

# Made up for the tests.
COMPANIES = [
    ("C000001", "Acme", "Retail", "Oslo", "2024-01-01"),
    ("C000001", "Acme", "Retail", "Bergen", "2025-02-15"),
    ("C000002", "Bolt", "Retail", "Oslo", "2024-01-01"),
]
REVIEWS = [
    ("E1", "C000001", "3", "2025-01-01", "web"),  # 90 days before 1 April
    ("E2", "C000001", "4", "2025-03-31", "web"),
    ("E2", "C000001", "3.5", "2025-03-31", "web"),
    ("E3", "C000001", "1", "2025-04-01", "web"),
    ("E4", "C000002", "x", "2025-04-01", "web"),
    ("E4", "C000002", "5", "2025-04-01", "web"),
]
POLICIES = [
    ("P1", "C000001", "10.005", "2025-04-01", "lapsed"),  # E1 and E2, not that day's E3
    ("P2", "C000001", "1", "2025-04-01", "active"),
    ("P3", "C000001", "2", "2025-04-02", "lapsed"),  # E1 is 91 days old by now: E2 and E3
    ("P4", "C000002", "3", "2025-04-01", "active"),
]


def test_by_hand(spark):
    source = feeds(spark, COMPANIES, REVIEWS, POLICIES)
    gold = Warehouse(source).gold
    got = {tuple(r) for r in analysis.policy_lapse_by_prior_rating(gold).collect()}
    assert got == {(3.0, 2, 1, 0.5), (2.0, 1, 1, 1.0), (None, 1, 0, 0.0)}
    assert {tuple(r) for r in analysis.policy_lapse_rate_by_industry_month(gold).collect()} == {("Retail", 2025, 4, 4, 2, 0.5)}
    assert {tuple(r) for r in audits.review_resend_rating_changes(source.review_feed).collect()} == {(4, 3, 1), (None, 5, 1)}

    cube = {tuple(r)[:3]: tuple(r)[3:] for r in analysis.review_premium_cube(gold).collect()}
    april = dt.date(2025, 4, 1)
    assert cube[(None, None, None)] == (4, 3.0, 4, 16.01, 2)
    assert cube[("Retail", "Oslo", None)] == (2, 4.0, 1, 3.0, 2)  # E1 dates from before the move
    assert cube[(None, "Bergen", april)] == (1, 1.0, 3, 13.01, 1)
    assert cube[(None, None, dt.date(2025, 1, 1))] == (1, 3.0, 0, None, 1)

    monthly = {(r.company_id, r.month_start.month): tuple(r)[3:] for r in analysis.fact_company_month(gold).collect()}
    assert len(monthly) == 8
    assert monthly[("C000001", 2)] == (0, 0, 0, 0.0, 1, 3, 0, 0.0)
    assert monthly[("C000001", 4)] == (1, 1, 3, 13.01, 3, 7, 3, 13.01)
    keys = {(r.company_id, r.month_start.month): r.company_key for r in analysis.fact_company_month(gold).collect()}
    assert keys[("C000001", 1)] != keys[("C000001", 2)] == keys[("C000001", 4)]
