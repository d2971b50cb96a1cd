"""Tests for skewed joins where a hot key and the null key each account for a third of the rows."""

import pytest
from pyspark.sql import functions as F

from matchdesk.operators import skew
from matchdesk.operators.relational import join_null_safe
from matchdesk.operators.skew import Skew, join_lookup
from matchdesk.plans import diagnostics, learning, maintenance, reports, statistics
from matchdesk.plans.sql import load_statement
from tests.support import assert_same_rows, run_sql

pytestmark = pytest.mark.usefixtures("many_partitions")


@pytest.fixture
def rows(spark, monkeypatch):
    """Return a DataFrame split evenly between duplicate hot-key rows, duplicate null-key rows and distinct rows."""
    monkeypatch.setattr(skew, "HOT_KEY_ROWS", 500)
    return spark.range(0, 9000, 1, 8).selectExpr(
        "CASE id % 3 WHEN 0 THEN -7 WHEN 1 THEN id % 1000 END AS key",
        "if(id % 3 = 1, id, 0) AS detail",
    )


@pytest.fixture
def lookup(spark):
    """Return a lookup table with two rows each for the hot key, the null key and half of the other keys."""
    return spark.range(-7, 500).selectExpr(
        "nullif(id, -1) AS key", "explode(array('a', 'b')) AS partner"
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(rows, lookup, how):
    key_skew = Skew.of(rows, "key")
    assert len(key_skew.hashes) == 2
    assert_same_rows(
        key_skew.join(rows, lookup, ["key"], how), rows.join(lookup, "key", how)
    )
    assert_same_rows(
        key_skew.join(rows, lookup, ["key"], how, null_safe=True),
        join_null_safe(rows, lookup, ["key"], how),
    )


def test_salted_join_handles_narrower_key_type(rows, lookup):
    int_lookup_df = lookup.withColumn("key", F.col("key").cast("int"))
    assert_same_rows(
        Skew.of(rows, "key").join(rows, int_lookup_df, ["key"]),
        rows.join(lookup, "key"),
    )


@pytest.mark.parametrize("value", ["-7", "NULL"])
def test_duplicates_are_spread_across_partitions_when_lookup_cannot_be_broadcast(
    rows, lookup, value
):
    joined_df = join_lookup(rows, lookup, ["key"]).withColumn(
        "task", F.spark_partition_id()
    )
    partition_sizes = [
        count
        for _, count in joined_df.filter(f"key <=> {value}")
        .groupBy("task")
        .count()
        .collect()
    ]
    assert (
        sum(partition_sizes) == 6000
        and len(partition_sizes) >= 4
        and max(partition_sizes) <= 3000
    )


def test_empty_dataframe_has_no_skew(rows, lookup):
    assert not Skew.of(rows.limit(0), "key").hashes
    assert join_lookup(rows.limit(0), lookup, ["key"]).count() == 0


@pytest.mark.parametrize(
    "job",
    [
        statistics.agent_history,
        diagnostics.backtest_scores,
        reports.package_upsell_stats,
    ],
)
def test_salted_jobs_match_reference_sql(spark, messy_dir, monkeypatch, job):
    monkeypatch.setattr(skew, "HOT_KEY_ROWS", 10)
    assert_same_rows(
        job(spark, messy_dir), run_sql(messy_dir, load_statement(job.__name__))
    )


@pytest.mark.parametrize(
    "job",
    [
        learning.conversion_model,
        learning.revenue_model,
        maintenance.merge_booking_changes,
    ],
)
def test_salting_preserves_results(spark, messy_dir, monkeypatch, job):
    expected = job(spark, messy_dir).toArrow()
    salted_flags = []
    original_join = Skew.join

    def join_spy(self, *args, **kwargs):
        salted_flags.append(bool(self.hashes))
        return original_join(self, *args, **kwargs)

    monkeypatch.setattr(skew, "HOT_KEY_ROWS", 10)
    monkeypatch.setattr(Skew, "join", join_spy)
    assert_same_rows(job(spark, messy_dir), expected)
    assert any(salted_flags)
