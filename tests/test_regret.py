"""Tests that routing regret shuffles narrow rows and returns the same results regardless of partitioning."""

from pyspark.sql import functions as F

from matchdesk.operators import skew
from matchdesk.plans.diagnostics import routing_regret
from matchdesk.plans.sql import load_statement
from tests.support import assert_same_rows, run_sql


def test_fact_shuffles_exclude_strings_and_timestamps_and_hot_keys_preserve_results(
    spark, shuffled, messy_dir, monkeypatch
):
    monkeypatch.setattr(skew, "HOT_KEY_ROWS", 50)
    assert_same_rows(
        routing_regret(spark, messy_dir),
        run_sql(messy_dir, load_statement("routing_regret")),
    )
    fact_schemas = [
        schema for schema in shuffled if {"assignment_id", "is_booked"} & schema.keys()
    ]
    assert not any(
        {"string", "timestamp_ntz"} & set(schema.values()) for schema in fact_schemas
    )
    assert sum("is_booked" in schema for schema in fact_schemas) == 1


def test_gather_spreads_hot_and_null_keys_and_colocates_other_keys(spark):
    key_expr = "CASE id % 3 WHEN 0 THEN -7 WHEN 1 THEN id % 1000 END AS key"
    df = spark.range(90_000, numPartitions=32).selectExpr(key_expr)
    repartitioned_df = (
        skew.Skew.of(df, "key")
        .gather(df, "key")
        .withColumn("task", F.spark_partition_id())
    )
    partition_sizes = [
        row["count"] for row in repartitioned_df.groupBy("task").count().collect()
    ]
    assert sum(partition_sizes) == 90_000 and max(partition_sizes) < 22_500
    assert (
        repartitioned_df.filter("key >= 0").select("key", "task").distinct().count()
        == 1000
    )
