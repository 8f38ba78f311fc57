import math

from pyspark.sql import functions as F

from stratum.operators.sampling import sample_exact
from stratum.plans import analysis
from stratum.plans.warehouse import Warehouse
from stratum.sources.feeds import Feeds


def test_sample_exact_is_exact_and_partition_independent(spark):
    # Made-up keys, including a repeated-looking one with padding.
    df = spark.createDataFrame([(f"E{i:05d}", i % 7) for i in range(5000)] + [(" E00001", 1)], "event_id string, v int")
    a = sample_exact(df, 100, seed=3, key_cols=["event_id"]).collect()
    b = sample_exact(df.repartition(13), 100, seed=3, key_cols=["event_id"]).collect()
    assert len(a) == 100 and sorted(a) == sorted(b)
    assert len({r.event_id for r in a}) == 100
    assert sample_exact(df, 10**6, seed=3, key_cols=["event_id"]).count() == 5001
    c = sample_exact(df, 100, seed=4, key_cols=["event_id"]).collect()
    assert sorted(a) != sorted(c)


def test_sample_exact_large_draw_path(spark):
    df = spark.createDataFrame([(f"E{i:05d}",) for i in range(3000)], "event_id string")
    big = sample_exact(df, 1200, seed=5, key_cols=["event_id"])
    small = sample_exact(df, 1200, seed=5, key_cols=["event_id"])
    assert big.count() == 1200
    assert sorted(big.collect()) == sorted(small.collect())


def _gold(spark, data_dir):
    return Warehouse(Feeds.from_parquet(spark, str(data_dir / "odd"))).gold


def test_approx_distinct_within_five_percent(spark, data_dir):
    gold = _gold(spark, data_dir)
    est = {(r.channel_name, r.year, r.month): r.companies_estimate
           for r in analysis.approx_distinct_companies_by_channel_month(gold).collect()}
    exact_df = (
        gold.fact_review.join(gold.dim_company.select("company_key", "company_id"), "company_key")
        .join(gold.dim_channel, "channel_key")
        .groupBy("channel_name", (F.col("date_key") / 10000).cast("int").alias("y"),
                 ((F.col("date_key") / 100).cast("int") % 100).alias("m"))
        .agg(F.count_distinct("company_id").alias("n"))
    )
    exact = {(r.channel_name, r.y, r.m): r.n for r in exact_df.collect()}
    assert set(est) == set(exact)
    for k, n in exact.items():
        assert abs(est[k] - n) <= 0.05 * n, (k, est[k], n)


def test_approx_quantiles_rank_within_one_percent(spark, data_dir):
    gold = _gold(spark, data_dir)
    out = analysis.approx_premium_quantiles_by_city(gold).collect()
    prem = gold.fact_policy_premium.join(gold.dim_company.select("company_key", "city"), "company_key")
    by_city = {}
    for r in prem.select("city", "premium_amount").collect():
        by_city.setdefault(r.city, []).append(r.premium_amount)
    for r in out:
        values = sorted(by_city[r.city])
        assert r.policy_count == len(values)
        for q, got in ((0.5, r.p50), (0.9, r.p90)):
            target = math.ceil(q * len(values))
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks, (r.city, got)
            assert min(abs(k - target) for k in ranks) <= max(1, 0.01 * len(values)), (r.city, q)


def test_heavy_hitters_bounds(spark, data_dir):
    gold = _gold(spark, data_dir)
    listed = {r.company_id: r for r in analysis.approx_top_reviewed_companies(gold).collect()}
    total = gold.fact_review.count()
    counts = (
        gold.fact_review.join(gold.dim_company.select("company_key", "company_id"), "company_key")
        .groupBy("company_id").count().collect()
    )
    for r in counts:
        share = r["count"] / total
        if share >= 0.011:
            assert r.company_id in listed
        if share < 0.009:
            assert r.company_id not in listed
        if r.company_id in listed:
            assert listed[r.company_id].review_count == r["count"]
