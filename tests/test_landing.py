from pyspark.sql import functions as F

from stratum.plans.landing import land_raw_feeds, read_landed
from stratum.session import scratch_path
from stratum.sources.feeds import COMPANY_FEED_SCHEMA, POLICY_FEED_SCHEMA, REVIEW_FEED_SCHEMA, Feeds, parse_company_lines

import datetime as dt

T = dt.datetime(2025, 1, 1, 8, 30, 15)


def test_round_trip_keeps_values_nulls_blanks_and_order(spark):
    companies = spark.createDataFrame(
        [(i, T, line) for i, line in enumerate([
            '{"company_id": " c000001\\t", "name": "S\\u00e3o \\"Q\\"", "city": null}',
            '{"name": "x", "company_id": "C000002", "industry": "  ", "extra": 1}',
        ])],
        COMPANY_FEED_SCHEMA,
    )
    reviews = spark.createDataFrame(
        [(0, T, "E1", " c000001 ", None, "2025-01-01", "web"), (1, T, "E2", "C000002", "", "x", "a,b"),
         (1, T, "E2", "C000002", "", "x", "a,b"), (2, T, None, None, "4.0", None, None)],
        REVIEW_FEED_SCHEMA,
    )
    policies = spark.createDataFrame(
        [(0, T, "P1", "  C000001  ", "1,234.50", None, "cancelled　"), (1, T, "P2", "", None, "", ' "q" '),
         (2, T, "P3", None, "  ", "2025-01-01T00:00:00+02:00", "a\nb")],
        POLICY_FEED_SCHEMA,
    )
    root = scratch_path(spark, "landing-test")
    counts = {r.feed: r.records for r in land_raw_feeds(spark, Feeds(companies, reviews, policies), root).collect()}
    assert counts == {"company_lines": 2, "review_feed": 4, "policy_feed": 3}
    back = read_landed(spark, root)
    got_c = [tuple(r) for r in back["company_lines"].orderBy("_seq").drop("_seq").collect()]
    want_c = [tuple(r)[2:] for r in parse_company_lines(companies).orderBy("line_no").collect()]
    assert got_c == want_c
    got_r = [tuple(r) for r in back["review_feed"].orderBy("_seq").drop("_seq").collect()]
    assert got_r == [tuple(r) for r in reviews.orderBy("line_no").collect()]
    got_p = [tuple(r) for r in back["policy_feed"].orderBy("line_no").drop("_seq").collect()]
    assert got_p == [tuple(r) for r in policies.orderBy("line_no").collect()]


def test_malformed_json_line_fails(spark):
    import pytest

    bad = spark.createDataFrame([(0, T, '{"company_id": "C000001"')], COMPANY_FEED_SCHEMA)
    with pytest.raises(Exception, match="MALFORMED|Malformed"):
        parse_company_lines(bad).collect()
