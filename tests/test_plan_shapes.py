"""Tests for the physical plan properties that determine whether jobs scale on a large cluster."""

import re

import pytest
from pyspark.sql import functions as F

from matchdesk import read_history
from matchdesk.operators import defaults, facts, grid, single_request, skew, stats
from matchdesk.operators.requests import distinct_profiles
from matchdesk.operators.scorebook import read_scorebook_and_requests
from matchdesk.operators.scoring import explode_variants
from matchdesk.operators.search import AgentSearch
from matchdesk.operators.shortlist import build_agent_search
from matchdesk.plans import diagnostics, maintenance, rankings, statistics
from matchdesk.plans.sql import load_statement
from tests.support import assert_same_rows, run_sql


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def all_plans(spark, monkeypatch):
    """Provide a function that runs a job and returns its checkpoint plans and final plan as one string."""
    dataframe_cls, plans = type(spark.range(0)), []
    original_checkpoint = dataframe_cls.checkpoint

    def checkpoint_spy(df):
        plans.append(get_executed_plan(df))
        return original_checkpoint(df)

    def collect_plans(job, data_dir: str) -> str:
        final_plan = get_executed_plan(job(spark, data_dir))
        return "\n".join([*plans, final_plan])

    monkeypatch.setattr(dataframe_cls, "checkpoint", checkpoint_spy)
    return collect_plans


@pytest.mark.parametrize(
    "job",
    [rankings.rank_agents, rankings.approx_best_agent, diagnostics.rank_stability],
)
def test_ranking_scans_history_once_without_cross_joins_or_python_udfs(
    all_plans, sample_dir, job
):
    plans = all_plans(job, sample_dir)
    assert not re.search("CartesianProduct|NestedLoopJoin|Python|InArrow", plans)
    assignment_scan, booking_scan = re.findall(
        r"FileScan parquet \[(assignment_id[^]]*)\]", plans
    )
    assert "customer_name" not in assignment_scan and "package_name" not in booking_scan


def test_single_request_pushes_filters_down_to_snapshot_scan(all_plans, sample_dir):
    plans = all_plans(rankings.rank_from_snapshot, sample_dir)
    assert re.search(r"PartitionFilters: \[[^]]*dimension", plans) and "= Mars" in plans


def test_ranking_from_snapshot_runs_fewer_jobs_than_from_history(
    spark, sample_dir, tmp_path
):
    def count_spark_jobs(job, *args) -> int:
        scheduler = spark._jsc.sc().dagScheduler()
        jobs_before = scheduler.numTotalJobs()
        job(spark, sample_dir, *args).collect()
        return scheduler.numTotalJobs() - jobs_before

    statistics.stats_snapshot(spark, sample_dir, tmp_path)
    assert count_spark_jobs(rankings.rank_from_snapshot, tmp_path) < count_spark_jobs(
        rankings.rank_agents
    )


def test_refresh_runs_three_fact_table_scans(spark, all_plans, sample_dir, tmp_path):
    statistics.stats_snapshot(spark, sample_dir, tmp_path)
    plans = all_plans(
        lambda *args: maintenance.refresh_stats(*args, tmp_path), sample_dir
    )
    assert len(re.findall(r"FileScan parquet \[(?:assignment|booking)_id", plans)) == 3


def test_text_normalization_udf_runs_only_on_distinct_values(all_plans, sample_dir):
    udf_inputs = re.findall(
        r"ArrowEvalPython.*\n\W*(\w+)",
        all_plans(rankings.best_agent_folded, sample_dir),
    )
    assert udf_inputs == ["HashAggregate"] * 3


def test_cold_start_ranking_prunes_pairs_before_scoring_and_sorting(
    spark, data_root, monkeypatch
):
    pair_counts = []
    with_every_agent = grid.with_every_agent

    def with_every_agent_spy(df, agents, agent_count, **kwargs):
        pair_counts.append(df.count() * agent_count)
        return with_every_agent(df, agents, agent_count, **kwargs)

    for module in (grid, defaults):
        monkeypatch.setattr(module, "with_every_agent", with_every_agent_spy)
    diagnostics.cold_start_scores(spark, str(data_root / "sf0.1"))
    scorebook, _ = read_scorebook_and_requests(spark, str(data_root / "sf0.1"))
    scored_ratio, sorted_ratio = (
        count / (scorebook.size * scorebook.profiles.count()) for count in pair_counts
    )
    assert scored_ratio < 0.8 and sorted_ratio < 0.05


def test_search_scores_small_fraction_of_all_pairs(spark, data_root):
    scorebook, requests = read_scorebook_and_requests(spark, str(data_root / "sf0.1"))
    search = build_agent_search(scorebook)
    profiles = distinct_profiles(requests)
    pair_counts = []

    def count_and_score(pairs):
        pair_counts.append(pairs.count())
        return search.score(pairs)

    AgentSearch(search.entries, count_and_score, scorebook.size).top(
        explode_variants(profiles, 1), 3
    )
    assert sum(pair_counts) < 0.1 * scorebook.size * profiles.count()


def test_hot_keys_are_detected_and_spread_across_partitions(spark, many_partitions):
    df = spark.range(90_000).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN -7 WHEN 1 THEN id % 1000 END AS key"
    )
    hot_keys = skew.hot_keys(df, "key")
    assert hot_keys == [-7]
    repartitioned_df = skew.repartition_by_skewed_key(
        df, "key", hot_keys, spread_by="id"
    ).withColumn("task", F.spark_partition_id())
    assert (
        max(row["count"] for row in repartitioned_df.groupBy("task").count().collect())
        < 15_000
    )
    assert (
        repartitioned_df.filter("key >= 0").select("key", "task").distinct().count()
        == 1000
    )


@pytest.mark.parametrize(
    "job",
    [
        statistics.stats_snapshot,
        statistics.destination_stats,
        statistics.agent_history,
        statistics.point_in_time_stats,
    ],
)
def test_hot_key_plans_match_reference_sql(spark, messy_dir, monkeypatch, job):
    monkeypatch.setattr(skew, "HOT_KEY_ROWS", 50)
    assert skew.hot_keys(read_history(spark, messy_dir).bookings, "assignment_id")
    assert_same_rows(
        job(spark, messy_dir), run_sql(messy_dir, load_statement(job.__name__))
    )


def test_partition_count_scales_with_history_and_hot_keys_preserve_results(
    spark, all_plans, messy, messy_dir, monkeypatch
):
    monkeypatch.setattr(
        single_request,
        "FACTS_PER_TASK",
        (len(messy["assignments"]) + len(messy["bookings"])) / 18.5,
    )
    num_partitions = max(19, spark.sparkContext.defaultParallelism)
    plans = all_plans(diagnostics.rank_stability, messy_dir)
    assert (
        re.findall(r"hashpartitioning\(assignment_id#\w+, (\d+)\)", plans)
        == [str(num_partitions)] * 2
    )
    assert "HashAggregate(keys=[assignment_id" not in plans

    monkeypatch.undo()
    monkeypatch.setattr(skew, "HOT_KEY_ROWS", 50)
    assert_same_rows(
        rankings.rank_agents(spark, messy_dir),
        run_sql(messy_dir, load_statement("rank_agents")),
    )


def test_overall_statistics_shuffle_each_fact_table_once(spark, sample_dir):
    assert (
        get_executed_plan(stats.overall_stats(read_history(spark, sample_dir))).count(
            "hashpartitioning(assignment_id"
        )
        == 2
    )


@pytest.mark.parametrize(
    ("hot_rows", "assignment_join"),
    [(5000, "BroadcastHashJoin"), (10**9, "SortMergeJoin(skew=true)")],
)
def test_join_skew_is_handled_whether_or_not_hot_key_is_detected(
    spark, with_settings, monkeypatch, hot_rows, assignment_join
):
    monkeypatch.setattr(skew, "HOT_KEY_ROWS", hot_rows)
    with_settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        }
    )
    agents = spark.range(100).selectExpr(
        "id AS agent_id", "'A' AS first_name", "'B' AS last_name"
    )
    assignments = spark.range(3000).selectExpr(
        "id AS assignment_id", "id % 100 AS agent_id", "NULL AS assigned_at"
    )
    bookings = spark.range(60_000).selectExpr(
        "id AS booking_id",
        "if(id % 2 = 0, 0, id % 3000) AS assignment_id",
        "'x' AS booking_status",
        "1 AS total_revenue",
    )
    history_df = facts.agent_history(agents, assignments, bookings)
    history_df.toArrow()
    assert f"{assignment_join} [assignment_id" in get_executed_plan(history_df)
    assert "SortMergeJoin(skew=true) [agent_id" in get_executed_plan(history_df)


@pytest.mark.parametrize(
    "job", [statistics.point_in_time_stats, diagnostics.cold_start_scores]
)
def test_results_survive_loss_of_all_shuffle_files_and_cached_blocks(
    spark, messy_dir, many_partitions, job
):
    result_df = job(spark, messy_dir)
    expected = result_df.toArrow()
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for cached_rdd in spark._jsc.getPersistentRDDs().values():
        cached_rdd.unpersist(True)
    assert_same_rows(result_df, expected)
