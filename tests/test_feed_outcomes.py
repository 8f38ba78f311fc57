"""Which feed lines are kept: one scan, whatever the number of lines per id."""

import random

import pytest

from feeds import policy_feed, review_feed
from stratum.plans import silver
from stratum.sources.feeds import Feeds


@pytest.mark.parametrize("lines_per_block", [1, 7, 1_000_000])
def test_last_line_of_each_id(spark, monkeypatch, lines_per_block):
    monkeypatch.setattr(silver, "LINES_PER_BLOCK", lines_per_block)
    draw = random.Random(3)
    # Made-up lines: one id has a third of them, others few, some none.
    ids = [draw.choice(["E0", f"E{draw.randrange(1, 40)}", draw.choice([None, "-5", " E1 "])]) for _ in range(200)]
    feed = review_feed(spark, [(e, "C000001", "5", "2025-01-10", "web") for e in ids])
    companies = spark.createDataFrame([("C000001",)], "company_id string")
    found = silver.review_outcomes(feed.union(feed.where("line_no % 3 = 0")), companies).collect()

    last = {e.strip(): i for i, e in enumerate(ids) if e is not None}
    reason = lambda i, e: "missing_id" if e is None else "superseded" if last[e.strip()] != i else None
    assert sorted((r.line_no, r.reason) for r in found) == [(i, reason(i, e)) for i, e in enumerate(ids)]


def test_policies_without_lines(spark):
    companies = spark.createDataFrame([], "company_id string")
    assert silver.policy_outcomes(policy_feed(spark, []), companies).count() == 0


@pytest.mark.parametrize("outcomes, feed", [(silver.review_outcomes, "review_feed"), (silver.policy_outcomes, "policy_feed")])
def test_each_feed_is_scanned_once(spark, data_dir, outcomes, feed):
    companies = spark.createDataFrame([("C000001",)], "company_id string")
    df = outcomes(getattr(Feeds.from_parquet(spark, str(data_dir / "sf0.001")), feed), companies)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan parquet") == 1
