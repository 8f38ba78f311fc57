"""Results do not depend on how the input is split or how many shuffle partitions run."""

from compare import same_rows
from stratum.plans.warehouse import Warehouse
from stratum.sources.feeds import Feeds


def test_gold_is_partition_independent(spark, data_dir):
    folder = str(data_dir / "odd")
    base = Warehouse(Feeds.from_parquet(spark, folder)).gold
    expected = {name: df.collect() for name, df in base.tables().items()}
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        f = Feeds.from_parquet(spark, folder)
        split = Feeds(f.company_lines.repartition(5), f.review_feed.repartition(7), f.policy_feed.repartition(2))
        other = Warehouse(split).gold
        for name, df in other.tables().items():
            ok, msg = same_rows(expected[name], df.collect())
            assert ok, (name, msg)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)


def test_salted_point_in_time_join_matches_plain_join(spark):
    import datetime as dt

    from stratum.operators.joins import point_in_time_join

    d = dt.date
    # Made-up events: company A is hot (most rows), B is ordinary, Z has no version.
    events = spark.createDataFrame(
        [(f"e{i}", "A", d(2025, 1, 1 + i % 28)) for i in range(300)]
        + [("b1", "B", d(2025, 3, 1)), ("b2", "B", d(2024, 1, 1)), ("z1", "Z", d(2025, 1, 5))],
        "event_id string, company_id string, day date",
    )
    versions = spark.createDataFrame(
        [(1, "A", d(2025, 1, 1), d(2025, 1, 10)), (2, "A", d(2025, 1, 11), None), (3, "B", d(2025, 1, 1), None)],
        "company_key int, company_id string, valid_from date, valid_to date",
    )
    plain = point_in_time_join(events, versions, "company_id", "day", ["company_key"]).collect()
    salted = point_in_time_join(events, versions, "company_id", "day", ["company_key"], hot_share=0.1)
    assert "_salt" not in salted.columns
    assert sorted(plain) == sorted(salted.collect())
    assert len(plain) == 301
