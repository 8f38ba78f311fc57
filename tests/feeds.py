"""Builders for small feed tables written inside tests."""

from __future__ import annotations

import datetime as dt
import json

from stratum.sources.feeds import COMPANY_FEED_SCHEMA, POLICY_FEED_SCHEMA, REVIEW_FEED_SCHEMA, Feeds

LANDED = dt.datetime(2026, 1, 20, 12, 0, 0)


def company_lines(spark, snapshots):
    """snapshots: (company_id, name, industry, city, created_at) tuples; None omits nothing, it writes null."""
    rows = []
    for i, (cid, name, industry, city, created) in enumerate(snapshots):
        obj = {"company_id": cid, "name": name, "industry": industry, "city": city, "created_at": created}
        rows.append((i, LANDED, json.dumps(obj)))
    return spark.createDataFrame(rows, COMPANY_FEED_SCHEMA)


def review_feed(spark, rows):
    """rows: (event_id, company_id, rating, review_date, channel); line_no follows list order."""
    return spark.createDataFrame([(i, LANDED, *r) for i, r in enumerate(rows)], REVIEW_FEED_SCHEMA)


def policy_feed(spark, rows):
    return spark.createDataFrame([(i, LANDED, *r) for i, r in enumerate(rows)], POLICY_FEED_SCHEMA)


def feeds(spark, companies, reviews, policies) -> Feeds:
    return Feeds(company_lines(spark, companies), review_feed(spark, reviews), policy_feed(spark, policies))


# A small worked example, made up for the tests, exercising feed order, SCD2 edge cases,
# time zones and rounding.
GOLDEN_COMPANIES = [
    (" c000001 ", "Acme", "Retail", "Oslo", "2025-03-01"),
    ("C000001", "Acme", "Retail", "Oslo", "2025-04-01"),
    ("C000001", "Acme", "Finance", "Oslo", "2025-06-01"),
    ("C000001", "Acme", "Retail", "Oslo", "2025-09-01"),
    ("C000002", "Bolt", "Energy", "Lund", "2024-01-01"),
    ("C000002", "Bolt", "Energy", None, "2024-01-01"),
    ("C000002", "Bolt", "Energy", "Lund", "2024-01-01"),
    ("C12", "Short", "Energy", "Lund", "2024-01-01"),
    ("C000003", "Late", "Energy", "Lund", "bad"),
]
GOLDEN_REVIEWS = [
    ("E1", "C000001", "5", "2025-01-10T00:00:00Z", "web"),
    ("E2", "C000001", "4.9", "2025-06-01T00:30:00+02:00", " Call  Center"),
    ("E3", "C000001", "2", "2025-06-01T00:00:00Z", "web"),
    ("E4", "C000002", "5", "2025-02-01T00:00:00Z", "web"),
    ("E4", "C000002", "6", "2025-02-01T00:00:00Z", "web"),
    ("E5", "C000002", None, "2025-02-01T00:00:00Z", "web"),
    ("E5", "C000002", "3", "2025-12-29T00:00:00Z", "web"),
    ("E6", "C000003", "4", "2025-02-01T00:00:00Z", "web"),
]
GOLDEN_POLICIES = [
    ("P1", "C000001", "10", "2025-01-02", "active"),
    ("P1", "C000001", "100.10", "2025-01-05", " ACTIVE"),
    ("P2", "C000001", "50.25", "2025-01-20", "in_review"),
    ("P3", "C000002", "70", "2025-02-01", "cancelled"),
    ("P4", "C000002", "0", "2025-02-01", "active"),
    ("P5", "C000002", "NaN", "2025-02-01", "active"),
    ("P6", "C000002", "20", None, "active"),
    ("P7", "C999999", "20", "2025-02-01", "active"),
]
