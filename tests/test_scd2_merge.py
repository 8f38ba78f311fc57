import datetime as dt
import json

from pyspark.sql import functions as F

from compare import same_rows
from feeds import GOLDEN_COMPANIES, GOLDEN_POLICIES, GOLDEN_REVIEWS, feeds
from stratum.plans.gold import backdate_floor
from stratum.plans.scd2_merge import CompanyDimension, incremental_scd2_merge
from stratum.plans.warehouse import Warehouse
from stratum.session import scratch_path
from stratum.sources.feeds import COMPANY_FEED_SCHEMA, parse_company_lines


def _landed(spark, snapshots_by_day):
    rows, n = [], 0
    for day, snaps in snapshots_by_day:
        for cid, name, industry, city, created in snaps:
            obj = {"company_id": cid, "name": name, "industry": industry, "city": city, "created_at": created}
            rows.append((n, dt.datetime.combine(day, dt.time(9)), json.dumps(obj)))
            n += 1
    return parse_company_lines(spark.createDataFrame(rows, COMPANY_FEED_SCHEMA))


def test_daily_merges_match_a_full_rebuild(spark):
    wh = Warehouse(feeds(spark, GOLDEN_COMPANIES, GOLDEN_REVIEWS, GOLDEN_POLICIES))
    c = GOLDEN_COMPANIES
    # The same snapshots landing over three days; the 2025-03-01 snapshot lands last (late).
    bronze = _landed(spark, [
        (dt.date(2025, 4, 2), [c[1], c[4], c[5]]),
        (dt.date(2025, 9, 2), [c[2], c[3], c[6], c[7], c[8]]),
        (dt.date(2025, 12, 1), [c[0], c[3]]),
    ])
    merged = incremental_scd2_merge(spark, bronze, scratch_path(spark, "dim-merge"), backdate_floor(wh.silver))
    def drop_key(rows):
        return [tuple(r)[1:] for r in rows]

    ok, msg = same_rows(drop_key(wh.gold.dim_company.collect()), drop_key(merged.collect()))
    assert ok, msg
    keys = [r.company_key for r in merged.collect()]
    assert len(set(keys)) == len(keys)


def test_unchanged_versions_keep_their_keys(spark):
    path = scratch_path(spark, "dim-keys")
    dim = CompanyDimension(spark, path)
    first = _landed(spark, [(dt.date(2025, 1, 2), [("C000009", "Nine", "Retail", "Oslo", "2024-05-01")])])
    dim.merge(first)
    before = {(r.company_id, r.valid_from): r.company_key for r in dim.read().collect()}
    later = _landed(spark, [(dt.date(2025, 2, 2), [("C000009", "Nine", "Retail", "Bergen", "2025-02-01"),
                                                   ("C000010", "Ten", "Mining", "Lund", "2025-01-15")])])
    dim.merge(later.withColumn("line_no", F.col("line_no") + 100))
    after = {(r.company_id, r.valid_from): (r.company_key, r.is_current) for r in dim.read().collect()}
    key_one = before[("C000009", dt.date(2024, 5, 1))]
    assert after[("C000009", dt.date(2024, 5, 1))] == (key_one, False)
    assert len({k for k, _ in after.values()}) == 3
    dim.merge(later.withColumn("line_no", F.col("line_no") + 100))
    assert {(r.company_id, r.valid_from): (r.company_key, r.is_current) for r in dim.read().collect()} == after


def test_days_merged_together_give_what_single_days_give(spark):
    # Made up for the test: late, re-sent and same-day snapshots over two months, with versions that come, go and return.
    days = [
        (dt.date(2025, 1, 3), [("C000002", "Two", "Retail", "Oslo", "2024-05-01"), ("C000001", "One", "Retail", "Oslo", "2024-06-01")]),
        (dt.date(2025, 1, 9), [("C000001", "One", "Retail", "Lund", "2024-08-01"), ("C000003", "Three", "Mining", "Lund", "2024-01-01")]),
        (dt.date(2025, 1, 20), [("C000001", "One", "Retail", "Lund", "2024-07-01"), ("C000002", "Two", "Retail", "Oslo", "2024-05-01")]),
        (dt.date(2025, 1, 21), [("C000001", "One", "Energy", "Lund", "2024-07-15"), ("C000002", "Two", "Retail", "Bergen", "2024-05-01")]),
        (dt.date(2025, 2, 1), [("C000004", "Four", "Mining", "Lund", "2024-01-01"), ("C000001", "One", "Retail", "Oslo", "2024-05-01")]),
        (dt.date(2025, 2, 7), [("C000003", "Three", "Mining", "Oslo", "2023-01-01"), ("C000002", "Two", "Retail", "Oslo", "2024-05-01")]),
    ]
    bronze = _landed(spark, days)
    single = CompanyDimension(spark, scratch_path(spark, "dim-single-days"))
    for day, _ in days:
        single.merge(bronze.where(F.col("landed_at").cast("date") == F.lit(day)))
    path = scratch_path(spark, "dim-months")
    together = incremental_scd2_merge(spark, bronze, path, period="month")
    assert sorted(map(tuple, together.collect())) == sorted(tuple(r)[:8] for r in single.read().collect())
    assert spark.read.text(f"{path}/_published/*").count() == 2
