import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from stratum.operators.ranking import rank_within


def test_rank_within_matches_window_rank(spark):
    rnd = random.Random(11)
    # Made-up scores: one dominant group, many ties, groups spanning several files.
    rows = [("big", f"k{i}", float(rnd.randint(1, 20))) for i in range(400)]
    rows += [(f"g{j}", f"m{j}_{i}", float(rnd.randint(1, 4))) for j in range(30) for i in range(rnd.randint(1, 9))]
    df = spark.createDataFrame(rows, "grp string, id string, score double")
    expected = df.withColumn("rank", F.rank().over(Window.partitionBy("grp").orderBy(F.col("score").desc())))
    for parts in (1, 3, 7, 40):
        got = rank_within(df, "grp", "score", partitions=parts).select("grp", "id", "score", "rank")
        assert sorted(got.collect()) == sorted(expected.collect()), parts
