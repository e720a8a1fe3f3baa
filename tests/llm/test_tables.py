"""Tests for helpers shared by the corpus operators."""

from pyspark.sql import functions as F

from wordweir.llm.tables import collect_top_values


def test_collect_top_values_orders_by_weight_then_value_across_partitions(spark):
    df = spark.range(0, 1000, numPartitions=7)
    weight = F.col("id") % 400
    assert collect_top_values(df, "id", weight, 5) == [399, 799, 398, 798, 397]
    assert collect_top_values(df.filter("id < 2"), "id", weight, 5) == [1, 0]
    assert collect_top_values(df.filter("id < 0"), "id", weight, 5) == []
