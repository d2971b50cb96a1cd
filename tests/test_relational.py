import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from matchdesk.operators.relational import (
    join_null_safe,
    get_latest_per_key,
    number_rows,
    running_totals,
    with_summary,
)
from tests.support import assert_same_rows

pytestmark = pytest.mark.usefixtures("many_partitions")


@pytest.mark.parametrize("count", [0, 3, 5000])
def test_rows_are_numbered_in_order_across_partitions(spark, count):
    numbered_df = number_rows(
        spark.range(count, numPartitions=5), [F.desc("id")], "place"
    )
    assert [tuple(row) for row in numbered_df.collect()] == [
        (count - rank, rank) for rank in range(1, count + 1)
    ]


def test_running_totals_handle_hot_key_spanning_partitions(spark):
    df = spark.range(6000).selectExpr(
        "id",
        "if(id % 2 = 0, 0, id % 41) AS key",
        "hash(id) % 500 AS at",
        "id % 7 - 3 AS step",
    )
    expected = df.withColumn(
        "running_step", F.sum("step").over(Window.partitionBy("key").orderBy("at"))
    )
    assert_same_rows(running_totals(df, ["key"], ["at"], ["step"]), expected)


def test_null_keys_match_each_other_but_not_empty_strings(spark):
    left = spark.sql("VALUES (NULL, 1), ('', 2), ('a', 3) AS t(key, number)")
    right = spark.sql("VALUES (NULL, 'null'), ('', 'empty') AS t(key, label)")
    joined_df = join_null_safe(left, right, ["key"], "left").orderBy("number")
    assert [tuple(row) for row in joined_df.collect()] == [
        (None, 1, "null"),
        ("", 2, "empty"),
        ("a", 3, None),
    ]


def test_get_latest_per_key_preserves_nulls_in_latest_row(spark):
    df = spark.sql(
        "VALUES (1, 1, 'old'), (1, 2, NULL), (1, 2, NULL) AS t(key, version, text)"
    )
    assert [
        tuple(row) for row in get_latest_per_key(df, ["key"], "version").collect()
    ] == [(1, 2, None)]


def test_with_summary_adds_aggregates_to_every_row(spark):
    df = spark.range(3)
    result_df = with_summary(df, df.selectExpr("max(id) AS top", "count(*) AS n"))
    assert [tuple(row) for row in result_df.collect()] == [
        (0, 2, 3),
        (1, 2, 3),
        (2, 2, 3),
    ]
