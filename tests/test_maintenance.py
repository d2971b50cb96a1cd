"""Tests for the persisted output and idempotency of jobs that modify stored tables."""

import pytest

from matchdesk import Request, StoredTable, read_history, read_last_refresh
from matchdesk.operators import changes
from matchdesk.operators.recording import find_free_id_range_start
from matchdesk.operators.serving import snapshot_table
from matchdesk.operators.upkeep import base_store
from matchdesk.plans import loading, maintenance, statistics, streams
from matchdesk.plans.rankings import assign_requests, rank_agents, rank_from_snapshot
from matchdesk.plans.sql import expand_placeholders, load_statement
from matchdesk.schemas import AGENTS, ASSIGNMENTS, BASE_TABLES
from matchdesk.sources.tables import read_change_logs, read_table
from tests.by_hand import deduplicate_by_request_id
from tests.made_up import golden_tables
from tests.support import (
    add_file,
    assert_same_rows,
    records,
    run_sql,
    stopping_at,
    write_tables,
)


def test_change_log_merge_is_idempotent(spark, tmp_path, messy_dir):
    maintenance.merge_booking_changes(spark, messy_dir, tmp_path)
    rerun_df = maintenance.merge_booking_changes(spark, messy_dir, tmp_path)
    assert_same_rows(rerun_df, run_sql(messy_dir, load_statement("merged_bookings")))


@pytest.mark.parametrize(
    ("log", "change", "affected"),
    [
        (
            "assignment_changes",
            dict(change_type="update", assignment_id=1, agent_id=None),
            {1, None},
        ),
        ("assignment_changes", dict(change_type="delete", assignment_id=8), {3}),
        (
            "booking_changes",
            dict(change_type="update", booking_id=5, assignment_id=9),
            {2, 3},
        ),
        ("agent_changes", dict(change_type="insert", agent_id=6), {6}),
    ],
)
def test_change_affects_only_previous_and_new_agents(
    spark, tmp_path, log, change, affected
):
    data_dir = write_tables(
        tmp_path, **golden_tables(), **{log: [{"change_id": 1, **change}]}
    )
    change_sets = changes.get_latest_change_sets(read_change_logs(spark, data_dir))
    history = read_history(spark, data_dir)
    assignments_df = history.assignments.union(
        change_sets[1].rows.filter(changes.IS_NOT_DELETE).select(*ASSIGNMENTS.columns)
    )
    affected_df = assignments_df.join(
        changes.get_affected_assignment_ids(history, change_sets),
        "assignment_id",
        "left_semi",
    )
    assert {
        row.agent_id for row in affected_df.collect() + change_sets[0].rows.collect()
    } == affected


def test_stats_refresh_is_idempotent_and_retains_previous_snapshot(
    spark, tmp_path, messy_dir
):
    maintenance.refresh_stats(spark, messy_dir, tmp_path)
    assert_same_rows(
        maintenance.refresh_stats(spark, messy_dir, tmp_path),
        run_sql(messy_dir, load_statement("refreshed_stats")),
    )
    first_version = snapshot_table(spark, tmp_path).versions()[0]
    overall_df = spark.read.parquet(f"{first_version.path}/dimension=overall").drop(
        "sales", "revenue"
    )
    expected_sql = f"SELECT * EXCLUDE dimension FROM ({load_statement('stats_snapshot')}) WHERE dimension = 'overall'"
    assert_same_rows(overall_df, run_sql(messy_dir, expected_sql))


def test_ranks_from_last_complete_snapshot_without_history(spark, tmp_path, messy_dir):
    statistics.stats_snapshot(spark, messy_dir, tmp_path)
    with stopping_at(tmp_path / "stats_snapshot"):
        maintenance.refresh_stats(spark, messy_dir, tmp_path)
    assert_same_rows(
        rank_from_snapshot(spark, "/no/such/folder", tmp_path),
        run_sql(messy_dir, load_statement("rank_agents")),
    )


def test_downstream_jobs_read_upstream_output(spark, tmp_path, messy_dir):
    loading.replace_base_tables(spark, messy_dir, tmp_path)
    statistics.stats_snapshot(spark, tmp_path, tmp_path)
    maintenance.refresh_stats(spark, messy_dir, tmp_path)
    maintenance.merge_agent_changes(spark, messy_dir, tmp_path)
    maintenance.merge_assignment_changes(spark, messy_dir, tmp_path)
    maintenance.merge_booking_changes(spark, messy_dir, tmp_path)
    assert_same_rows(
        rank_from_snapshot(spark, tmp_path, tmp_path), rank_agents(spark, tmp_path)
    )


def test_registered_views_are_queryable_with_sql(spark, messy_dir):
    statistics.register_stats_views(spark, messy_dir)
    assert_same_rows(
        spark.sql("SELECT * FROM v_agent_lead_stats"),
        run_sql(messy_dir, load_statement("lead_source_stats")),
    )


def test_rating_refresh_preserves_other_columns(spark, tmp_path, messy, messy_dir):
    maintenance.refresh_agent_ratings(spark, messy_dir, tmp_path)
    rerun_df = maintenance.refresh_agent_ratings(spark, messy_dir, tmp_path)
    assert_same_rows(rerun_df, run_sql(messy_dir, load_statement("refreshed_ratings")))
    ratings = {
        row["agent_id"]: row["rating"]
        for row in records(run_sql(messy_dir, load_statement("refreshed_ratings")))
    }
    expected_agents = [
        {**agent, "rating": ratings[agent["agent_id"]]}
        for agent in records(run_sql(messy_dir, "FROM agents"))
    ]
    assert_same_rows(StoredTable(spark, tmp_path / "agents").read(), expected_agents)
    assignment_ids = {row["assignment_id"] for row in messy["assignments"]}
    invalid_rating_ids = {
        row["rating_id"]
        for row in messy["service_ratings"]
        if row["stars"] not in range(1, 6) or row["assignment_id"] not in assignment_ids
    }
    quarantined_df = StoredTable(spark, tmp_path / "quarantine/service_ratings").read()
    assert sorted(row.rating_id for row in quarantined_df.collect()) == sorted(
        invalid_rating_ids
    )


def test_requests_are_recorded_exactly_once(spark, tmp_path, messy):
    data_dir = write_tables(tmp_path / "in", **messy)
    output_dir = tmp_path / "out"
    with stopping_at(output_dir / "assignments", after_publishing=True):
        assign_requests(spark, data_dir, output_dir)
    first_result = records(assign_requests(spark, data_dir, output_dir))
    assert_same_rows(first_result, run_sql(data_dir, load_statement("new_assignments")))
    quarantined_count = (
        StoredTable(spark, output_dir / "quarantine/overlong_requests").read().count()
    )
    assert quarantined_count and len(first_result) + quarantined_count == len(
        deduplicate_by_request_id(messy["requests"])
    )

    add_file(data_dir, "requests", [dict(request_id=-100), messy["requests"][0]])
    second_result = records(assign_requests(spark, data_dir, output_dir))
    assert_same_rows(
        [row for row in second_result if row["request_id"] != -100], first_result
    )
    stored_df = base_store(spark, output_dir, ASSIGNMENTS).read()
    assert_same_rows(
        stored_df.filter("request_id IS NULL").drop("request_id"), messy["assignments"]
    )
    assert (
        stored_df.count()
        == stored_df.select("assignment_id").distinct().count()
        == len(messy["assignments"]) + len(first_result) + 1
    )


def test_recorded_requests_are_not_reprocessed_after_merge(spark, tmp_path, messy_dir):
    first_result = records(assign_requests(spark, messy_dir, tmp_path))
    merged_df = maintenance.merge_assignment_changes(spark, messy_dir, tmp_path)
    assert_same_rows(assign_requests(spark, messy_dir, tmp_path), first_result)
    assert_same_rows(
        base_store(spark, tmp_path, ASSIGNMENTS).read().drop("request_id"), merged_df
    )


def test_id_allocation_uses_gap_when_max_bigint_is_taken(spark):
    used_ids = [-(2**63), 0, 2**63 - 200, 2**63 - 1]
    start_id = find_free_id_range_start(
        spark.createDataFrame([(key,) for key in used_ids], "assignment_id bigint"), 100
    )
    assert -(2**63) <= start_id <= 2**63 - 100
    assert not set(used_ids) & set(range(start_id, start_id + 100))


def test_requests_are_reprocessed_after_history_reload(
    spark, tmp_path, messy, messy_dir
):
    assign_requests(spark, messy_dir, tmp_path)
    loading.replace_base_tables(spark, messy_dir, tmp_path)
    new_assignments = records(
        assign_requests(spark, messy_dir, tmp_path).drop("request_id")
    )
    assert new_assignments
    assert_same_rows(
        read_table(spark, tmp_path, ASSIGNMENTS), messy["assignments"] + new_assignments
    )


def write_half_change_logs(base_dir, tables: dict, newer: bool) -> str:
    partial_logs = {}
    for name in (table.change_log.name for table in BASE_TABLES):
        median_change_id = sorted(row["change_id"] for row in tables[name])[
            len(tables[name]) // 2
        ]
        partial_logs[name] = [
            row
            for row in tables[name]
            if (row["change_id"] >= median_change_id) == newer
        ]
    return write_tables(base_dir / f"newer-{newer}", **{**tables, **partial_logs})


def test_older_change_log_does_not_overwrite_newer_changes(
    spark, tmp_path, messy, messy_dir
):
    for newer in (True, False):
        data_dir = write_half_change_logs(tmp_path, messy, newer)
        merged_df = maintenance.merge_booking_changes(spark, data_dir, tmp_path / "out")
    assert_same_rows(merged_df, run_sql(messy_dir, load_statement("merged_bookings")))


def test_stats_refresh_after_previous_changes_are_merged(
    spark, tmp_path, messy, messy_dir
):
    older_dir = write_half_change_logs(tmp_path, messy, newer=False)
    maintenance.refresh_stats(spark, older_dir, tmp_path / "out")
    merged_tables = {
        table.name: records(run_sql(older_dir, load_statement(f"merged_{table.name}")))
        for table in BASE_TABLES
    }
    newer_dir = write_half_change_logs(tmp_path, {**messy, **merged_tables}, newer=True)
    refreshed_df = maintenance.refresh_stats(spark, newer_dir, tmp_path / "out")
    assert_same_rows(
        refreshed_df, run_sql(messy_dir, load_statement("refreshed_stats"))
    )


def test_nightly_refresh_is_atomic_and_handles_out_of_order_logs(
    spark, tmp_path, messy, messy_dir
):
    output_dir, (newer_dir, older_dir) = tmp_path / "out", (
        write_half_change_logs(tmp_path, messy, newer) for newer in (True, False)
    )
    maintenance.nightly_refresh(spark, newer_dir, output_dir)
    initial_tables = [df.toArrow() for df in read_history(spark, output_dir)]
    with stopping_at(output_dir / "profile_shortlists", after_publishing=True):
        maintenance.nightly_refresh(spark, older_dir, output_dir)
    for df, initial_table in zip(read_history(spark, output_dir), initial_tables):
        assert_same_rows(df, initial_table)
    assert snapshot_table(spark, output_dir).latest() == 1

    expected = run_sql(messy_dir, load_statement("refreshed_shortlists"))
    assert_same_rows(
        maintenance.nightly_refresh(spark, older_dir, output_dir), expected
    )
    stored_tables = read_last_refresh(spark, output_dir)
    assert_same_rows(stored_tables["profile_shortlists"], expected)
    assert_same_rows(
        stored_tables["bookings"], run_sql(messy_dir, load_statement("merged_bookings"))
    )
    assert_same_rows(
        stored_tables["stats_snapshot"],
        run_sql(messy_dir, load_statement("refreshed_stats")),
    )


def test_rating_reverts_to_source_value_when_rated_assignment_is_deleted(
    spark, tmp_path
):
    def refresh_and_get_rating() -> float:
        maintenance.nightly_refresh(spark, data_dir, tmp_path / "out")
        return read_table(spark, tmp_path / "out", AGENTS).first().rating

    data_dir = write_tables(
        tmp_path / "in",
        agents=[dict(agent_id=1, rating=4.5)],
        assignments=[dict(assignment_id=1, agent_id=1)],
        service_ratings=[dict(rating_id=1, assignment_id=1, stars=2)],
    )
    assert refresh_and_get_rating() == 2
    add_file(
        data_dir,
        "assignment_changes",
        [dict(change_id=1, change_type="delete", assignment_id=1)],
    )
    assert refresh_and_get_rating() == 4.5


def test_normalized_snapshot_matches_requests_ignoring_case_and_accents(
    spark, tmp_path, messy_dir
):
    statistics.folded_stats_snapshot(spark, messy_dir, tmp_path)
    request = Request("Ada", "TEXT", "órganic", "MÁRS", None)
    ranking_df = rank_from_snapshot(spark, messy_dir, tmp_path, request)
    assert ranking_df.filter("destination_score != 30").count()
    assert_same_rows(
        ranking_df, rank_agents(spark, messy_dir, request, ignore_case_and_accents=True)
    )
    expected = run_sql(messy_dir, load_statement("best_agent_folded"))
    best_agents_df = streams.stream_best_agents(spark, messy_dir, tmp_path, k=1)
    assert_same_rows(best_agents_df.select(*expected.column_names), expected)


@pytest.mark.parametrize("tables", ["empty_dir", "messy_dir"])
def test_published_catalog_is_queryable_from_another_session(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    stages_df = statistics.publish_catalog(spark, data_dir, database="agency")
    assert_same_rows(stages_df, run_sql(data_dir, load_statement("catalog_stages")))
    reader_session = spark.newSession()
    assert_same_rows(
        reader_session.sql("SELECT * FROM agency.assignments"),
        run_sql(data_dir, "FROM assignments"),
    )
    for view, name in [
        ("v_agent_overall_stats", "overall_stats"),
        ("v_agent_destination_stats", "destination_stats"),
    ]:
        expected_sql = expand_placeholders(
            "WITH new AS {{merged_bookings}} FROM (WITH bookings AS (FROM new) FROM {{%s}})"
            % name
        )
        assert_same_rows(
            reader_session.sql(f"SELECT * FROM agency.{view}"),
            run_sql(data_dir, expected_sql),
        )
