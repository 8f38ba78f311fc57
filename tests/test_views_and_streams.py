import json

from pyspark.sql import functions as F
from stratum.plans import marts, views
from stratum.plans.warehouse import Warehouse
from stratum.sources.feeds import Feeds


def _wh(spark, data_dir):
    return Warehouse(Feeds.from_parquet(spark, str(data_dir / "odd")))


def test_wide_series_matches_long_series(spark, data_dir):
    m2 = marts.premium_sum_by_city_month(spark, _wh(spark, data_dir).gold)
    long = {(r.month_start, r.city): r.premium_sum for r in views.premium_timeseries(m2).collect()}
    wide = views.premium_timeseries_wide(m2)
    cities = [c for c in wide.columns if c != "month_start"]
    assert cities == sorted({c for _, c in long})
    for r in wide.collect():
        for c in cities:
            assert r[c] == long.get((r.month_start, c))
    assert views.premium_timeseries(m2, []).count() == 0
    assert views.rating_view(marts.avg_rating_by_industry(spark, _wh(spark, data_dir).gold), []).count() == 0


def test_mart_summary_rows(spark, data_dir):
    gold = _wh(spark, data_dir).gold
    m1 = marts.avg_rating_by_industry(spark, gold)
    empty = m1.where(F.lit(False))
    out = views.mart_summary(spark, {"avg_rating_by_industry": m1, "empty_mart": empty}).collect()
    first = sorted((r for r in out if r.mart == "avg_rating_by_industry"), key=lambda r: r.position)
    expected = m1.collect()[:10]
    assert [r.position for r in first] == list(range(1, len(expected) + 1))
    assert all(r.row_count == m1.count() for r in first)
    for r, e in zip(first, expected):
        assert r.row_json.replace(" ", "") == r.row_json
        assert json.loads(r.row_json) == e.asDict()
    [e] = [r for r in out if r.mart == "empty_mart"]
    assert (e.row_count, e.position, e.row_json) == (0, None, None)


def test_row_json_matches_compact_python_json(spark):
    from stratum.plans.views import row_json

    # Made-up rows covering quoting, nulls, large and tiny magnitudes.
    rows = [("a\"b", 12345678.9, 3, None), ("x", 70.0, None, 4.5), (None, 1e20, 1, 0.0001),
            ("é", 0.5, 2, 123456789012.25), ("q", 1e-7, 5, -2.5e7)]
    df = spark.createDataFrame(rows, "s string, d double, n bigint, e double")
    got = [r.j for r in df.select(row_json(df).alias("j")).collect()]
    want = [json.dumps({"s": s, "d": d, "n": n, "e": e}, separators=(",", ":"), ensure_ascii=False)
            for s, d, n, e in rows]
    assert got == want
