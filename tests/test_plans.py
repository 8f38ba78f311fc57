"""Physical plans stay on the JVM and never form cartesian products."""

import pytest

from stratum import jobs

BANNED = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")


@pytest.mark.parametrize("name", [
    "avg_rating_by_industry", "premium_sum_by_city_month", "top_companies_by_rating_last_90_days",
    "fact_review", "silver_reviews", "rolling_90d_company_rating", "company_review_summary",
    "review_company_as_of", "bronze_profile", "rejected_reviews",
])
def test_no_python_or_cartesian(spark, data_dir, name):
    df = getattr(jobs, name)(spark, str(data_dir / "sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    for op in BANNED:
        assert op not in plan, (name, op)


def test_feed_scan_prunes_columns(spark, data_dir):
    from stratum.plans.audits import channel_normalization_map
    from stratum.sources.feeds import Feeds

    df = channel_normalization_map(Feeds.from_parquet(spark, str(data_dir / "sf0.001")).review_feed)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<channel:string>" in plan


def test_hot_companies_are_salted_in_the_fact_join(spark, data_dir):
    from stratum.plans import gold
    from stratum.plans.warehouse import Warehouse
    from stratum.sources.feeds import Feeds

    wh = Warehouse(Feeds.from_parquet(spark, str(data_dir / "sf0.01")))
    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        df = gold.build_fact_policy_premium(wh.silver, wh.gold.dim_company, wh.gold.dim_policy_status)
        plan = df._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)
    assert "_salt" in plan and "_v_salt" in plan
    assert "CartesianProduct" not in plan


def test_last_copies_are_ordered_after_the_shuffle_only(spark):
    from stratum.operators.cleaning import keep_last

    rows = spark.range(10).selectExpr("id AS line_no", "id % 3 AS event")
    plan = keep_last(rows, ["event"], "line_no")._jdf.queryExecution().executedPlan().toString()
    after, before = plan.split("Exchange")
    assert "Sort" in after and "Sort" not in before


def test_approximate_company_counts_leave_the_facts_in_place(spark, data_dir):
    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as if the versions were many
    try:
        df = jobs.approx_distinct_companies_by_channel_month(spark, str(data_dir / "sf0.001"))
        plan = df._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)
    below = plan[plan.index("partial_approx_count_distinct"):]
    assert "hashpartitioning(company_key" not in below and "hashpartitioning(channel_key" not in below


def test_repeated_events_are_found_with_one_shuffle(spark):
    from stratum.plans.audits import duplicate_event_report

    # Made up for the test: line 1 is there twice, E3 has no rating once.
    rows = [(1, "E1", "5"), (1, "E1", "5"), (2, " E2", "4"), (3, "E2", "4 "), (4, "E3", None), (5, "E3", "1"), (6, "E3", "1"), (7, None, "1"), (8, None, "1")]
    report = duplicate_event_report(spark.createDataFrame(rows, "line_no long, event_id string, rating string"))
    assert sorted(map(tuple, report.collect())) == [("E2", 2, 2, 3, False), ("E3", 3, 4, 6, True)]
    assert report._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[-1].count("Exchange") == 1


def test_profile_reads_one_column_at_a_time(spark, data_dir):
    plan = jobs.bronze_profile(spark, str(data_dir / "sf0.001"))._jdf.queryExecution().executedPlan().toString()
    for field in ("event_id", "review_date", "policy_id"):
        assert f"ReadSchema: struct<{field}:string>" in plan, field
