import datetime as dt
from pathlib import Path

import pytest

from compare import same_rows
from stratum.plans.silver import clean_companies, clean_policies, clean_reviews
from stratum.plans.silver_history import KEYS, load_by_month, version_counts
from stratum.session import scratch_path
from test_incremental_refresh import landed


def folders(tables):
    return {p.parent for p in Path(tables.root.removeprefix("file:")).glob("*/*/_SUCCESS") if p.parent.parent.name != "_published"}


def test_kept_months_stay_as_they_were(spark):
    feeds = landed(spark)
    history = load_by_month(spark, feeds, scratch_path(spark, "history"))
    assert history.tables.versions == ["2025-02-01", "2025-04-01"]
    for version, end in (("2025-02-01", dt.datetime(2025, 3, 1)), ("2025-04-01", dt.datetime(2025, 5, 1))):
        known = feeds.landed(until=end)
        companies = clean_companies(known.bronze_companies)
        expected = {"companies": companies, "reviews": clean_reviews(known.review_feed, companies), "policies": clean_policies(known.policy_feed, companies)}
        for name, rows in expected.items():
            assert same_rows(rows.collect(), history.read(name, version).select(*rows.columns).collect())[0], (name, version)
    before = version_counts(history).collect()
    history.tables.tidy(keep=12)
    assert version_counts(history).collect() == before
    history.tables.tidy(keep=1)
    assert version_counts(history).collect() == before[len(KEYS) :]
    assert len(folders(history.tables)) == sum(len(history.tables.parts(name)) for name in KEYS)
