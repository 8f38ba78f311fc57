"""Results worked out by hand, on companies, reviews and policies made up for the tests."""

import datetime as dt

import pytest

from feeds import company_lines, feeds, policy_feed, review_feed
from stratum.plans import analysis, marts, silver
from stratum.plans.warehouse import Warehouse
from stratum.sources.feeds import parse_company_lines

D = dt.date
COMPANIES = [
    ("C000001", "Acme", "Retail", "Oslo", "2024-01-01"),
    ("C000001", "Acme Group", "Retail", "Bergen", "2025-06-01"),
    *[(f"C00000{i}", name, "Energy", "Lund", "2024-01-01") for i, name in ((2, "Bolt"), (3, "Crux"), (4, "Dana"), (5, "Edda"), (6, "Fjord"))],
    *[(f"C0001{i:02}", f"Small {i}", "Food", "Turku", "2024-01-01") for i in range(18)],
]
# (company, day, ratings): the latest review is of 30 June, so 1 April is the first day of the last 91.
RATINGS = [
    ("C000001", "2025-05-02", (5, 5, 5, 5, 4)),
    ("C000001", "2025-06-02", (5, 5, 5, 5)),  # under its new name too few
    ("C000002", "2025-03-31", (1,)),
    ("C000002", "2025-04-01", (5,)),
    ("C000002", "2025-05-01", (4, 4, 4)),
    ("C000002", "2025-06-30", (5,)),
    ("C000003", "2025-03-31", (2,)),  # one day too early to be the fifth
    ("C000003", "2025-06-01", (5, 5, 5, 5)),
    ("C000004", "2025-06-01", (4, 4, 4, 5, 5)),
    ("C000005", "2025-06-01", (4, 4, 4, 5, 5) * 2),
    *[(f"C0001{i:02}", "2025-06-01", (3,) * 5) for i in range(18)],
]


@pytest.fixture(scope="module")
def gold(spark):
    reviews = [(company, str(rating), day, "web") for company, day, ratings in RATINGS for rating in ratings]
    policies = [("P1", "C000002", "10.10", "2025-04-01", "active"), ("P2", "C000002", "20.20", "2025-05-01", "lapsed")]
    return Warehouse(feeds(spark, COMPANIES, [(f"E{i}", *r) for i, r in enumerate(reviews)], policies)).gold


def test_top_companies_of_the_last_90_days(spark, gold):
    got = [tuple(r) for r in marts.top_companies_by_rating_last_90_days(spark, gold).collect()]
    assert got[:4] == [("C000001", "Acme", 4.8, 5), ("C000005", "Edda", 4.4, 10), ("C000002", "Bolt", 4.4, 5), ("C000004", "Dana", 4.4, 5)]
    assert got[4:] == [(f"C0001{i:02}", f"Small {i}", 3.0, 5) for i in range(16)]  # twenty in all


def test_rolling_rating(gold):
    got = analysis.rolling_90d_company_rating(gold).where("company_id = 'C000002'").orderBy("review_day").collect()
    assert [tuple(r)[1:] for r in got] == [(D(2025, 3, 31), 1, 1.0), (D(2025, 4, 1), 2, 3.0), (D(2025, 5, 1), 5, 3.6), (D(2025, 6, 30), 5, 4.4)]


def test_change_log(gold):
    got = sorted(tuple(r) for r in analysis.company_change_log(gold).collect())
    assert got == [(2, "city", "C000001", D(2025, 6, 1), "Oslo", "Bergen"), (2, "name", "C000001", D(2025, 6, 1), "Acme", "Acme Group")]


def test_company_summary(gold):
    got = {r.company_id: tuple(r)[1:] for r in analysis.company_review_summary(gold).collect()}
    assert got["C000001"] == ("Acme Group", "Bergen", "Retail", 9, 4.89, 0, None)
    assert got["C000002"] == ("Bolt", "Lund", "Energy", 6, 3.83, 2, 30.3)
    assert got["C000006"] == ("Fjord", "Lund", "Energy", 0, None, 0, None)


def test_reasons_for_rejection(spark):
    bronze = parse_company_lines(company_lines(spark, [
        ("C000001", "Acme", "Retail", "Oslo", "2024-01-01"),
        ("C000001", "Acme", "Retail", "Oslo", "2024-01-01"),
        ("C1", "Short", "Retail", "Oslo", "2024-01-01"),
        ("C000002", "Late", "Retail", "Oslo", "2025-02-30"),
        (None, "Nobody", "Retail", "Oslo", None),
    ]))
    companies = silver.clean_companies(bronze)
    reasons = lambda rows: {r.line_no: r.reason for r in rows.collect()}
    assert reasons(silver.rejected_companies(bronze, companies)) == {0: "duplicate", 2: "bad_id", 3: "bad_created_at", 4: "bad_id"}

    reviews = review_feed(spark, [
        (None, "C000001", "5", "2025-01-01", "web"),
        ("E1", "C000001", "9", "2025-01-01", "web"),
        ("E1", "C000001", "5", "2025-01-01", "web"),
        ("E2", "C000001", "five", "2025-01-01", "web"),
        ("E3", "C000001", "6", "2025-01-01", "web"),
        ("E4", "C000002", "5", "2025-01-01", "web"),
        ("E5", "C000002", "0", "2025-01-01", "web"),
    ])
    assert reasons(silver.rejected_reviews(reviews, companies)) == {
        0: "missing_id", 1: "superseded", 3: "missing_field", 4: "rating_out_of_range", 5: "unknown_company", 6: "rating_out_of_range"}

    policies = policy_feed(spark, [
        (None, "C000001", "5", "2025-01-01", "active"),
        ("P1", "C000001", "5", "2025-01-01", "active"),
        ("P1", "C000001", "5", "2025-01-01", None),
        ("P2", "C000001", "NaN", "2025-01-01", "active"),
        ("P3", "C000001", "-1", "2025-01-01", "active"),
        ("P4", "C000009", "5", "2025-01-01", "active"),
    ])
    assert reasons(silver.rejected_policies(policies, companies)) == {
        0: "missing_id", 1: "superseded", 3: "missing_field", 4: "non_positive_premium", 5: "unknown_company"}
