"""Tests that streaming results match batch results regardless of how rows arrive or where a query is interrupted."""

import os
import time
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime, timedelta

import pytest

from matchdesk import read_history
from matchdesk.operators.serving import publish_history_release
from matchdesk.plans import loading, streams
from matchdesk.plans.sql import load_statement
from matchdesk.schemas import BASE_TABLES, BOOKINGS, REQUESTS
from matchdesk.sources.tables import read_table
from matchdesk.streaming.answers import answer_requests
from matchdesk.streaming.keyed_table import KeyedTable, KeyFilter
from matchdesk.streaming.live import LiveHistory
from matchdesk.streaming.runner import TriggerConfig, read_stream
from matchdesk.streaming.switch import answer_across_switch
from tests.support import (
    add_file,
    assert_same_rows,
    records,
    run_sql,
    stopping_at,
    write_tables,
)

ONE_FILE_PER_BATCH = TriggerConfig(files_per_batch=1)
CHANGE_LOGS = ["agent_changes", "assignment_changes", "booking_changes"]


@pytest.mark.parametrize(
    ("job", "streamed", "stop_table", "after_publishing", "sql"),
    [
        (streams.stream_best_agents, ["requests"], "answers", True, "best_agents"),
        (
            streams.stream_dimension_stats,
            ["bookings"],
            "dimension_stats",
            True,
            "dimension_stats",
        ),
        (
            streams.stream_booking_changes,
            ["booking_changes"],
            "tracked/stats",
            False,
            "overall_stats_after_booking_changes",
        ),
        (streams.stream_request_demand, ["requests"], "demand", False, "hourly_demand"),
        (
            streams.stream_customer_sessions,
            ["requests"],
            "sessions",
            True,
            "customer_sessions",
        ),
        (
            streams.stream_assignment_outcomes,
            ["assignments", "bookings"],
            "outcomes",
            False,
            "assignment_outcomes",
        ),
    ],
    ids=[
        "answers",
        "dimension_stats",
        "booking_changes",
        "demand",
        "sessions",
        "outcomes",
    ],
)
def test_stream_recovers_from_failure_in_second_of_three_batches(
    spark, tmp_path, messy, job, streamed, stop_table, after_publishing, sql
):
    data_dir = write_tables(
        tmp_path / "in", **{**messy, **{name: messy[name][::3] for name in streamed}}
    )
    target = tmp_path / "out"
    assert_same_rows(
        job(spark, data_dir, target), run_sql(data_dir, load_statement(sql))
    )

    for name in streamed:
        add_file(data_dir, name, messy[name][1::3])
        add_file(data_dir, name, messy[name][2::3])
    with stopping_at(target / stop_table, after_publishing):
        job(spark, data_dir, target, pace=ONE_FILE_PER_BATCH)
    assert_same_rows(
        job(spark, data_dir, target, pace=ONE_FILE_PER_BATCH),
        run_sql(data_dir, load_statement(sql)),
    )


def test_late_request_merges_two_sessions(spark, tmp_path):
    def make_request(request_id: int, minutes: float) -> dict:
        return dict(
            request_id=request_id,
            customer_name="Ana",
            requested_at=datetime(2081, 1, 1, 23, 40) + timedelta(minutes=minutes),
        )

    def collect_sessions() -> list[tuple]:
        sessions_df = streams.stream_customer_sessions(
            spark, data_dir, tmp_path / "out"
        ).orderBy("first_at")
        return [
            (row.first_request_id, row.request_count) for row in sessions_df.collect()
        ]

    data_dir = write_tables(
        tmp_path / "in",
        requests=[make_request(5, 0), make_request(2, 60), make_request(3, 90.001)],
    )
    assert collect_sessions() == [(5, 1), (2, 1), (3, 1)]
    late_file = add_file(
        data_dir,
        "requests",
        [make_request(1, 30), make_request(4, 0), make_request(5, 0)],
    )
    os.utime(late_file, (0, 0))
    assert collect_sessions() == [(4, 4), (3, 1)]
    assert collect_sessions() == [(4, 4), (3, 1)]


def test_running_stream_ingests_new_files_until_stopped(spark, tmp_path, messy):
    data_dir = write_tables(tmp_path / "in", requests=messy["requests"][::2])
    target = tmp_path / "out"

    def wait_for_batch(batch_id: int) -> None:
        deadline = time.monotonic() + 120
        while not (target / f"progress/demand/commits/{batch_id}").exists():
            assert time.monotonic() < deadline and not future.done()
            time.sleep(0.1)

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            streams.stream_request_demand,
            spark,
            data_dir,
            target,
            TriggerConfig(interval="200 milliseconds"),
        )
        try:
            wait_for_batch(0)
            add_file(data_dir, "requests", messy["requests"][1::2])
            wait_for_batch(1)
        finally:
            for query in spark.streams.active:
                query.stop()
    assert_same_rows(
        future.result(), run_sql(data_dir, load_statement("hourly_demand"))
    )


@pytest.fixture(scope="module")
def changed_dir(tmp_path_factory, messy, messy_dir):
    """Return a directory containing the ``messy`` tables with all three change logs applied."""
    merged = {
        table.name: records(run_sql(messy_dir, load_statement(f"merged_{table.name}")))
        for table in BASE_TABLES
    }
    return write_tables(
        tmp_path_factory.mktemp("changed"), **merged, requests=messy["requests"]
    )


def expected_answers_across_switch(
    early_requests: list[dict], before_dir: str, after_dir: str
) -> list[dict]:
    early_ids = {row["request_id"] for row in early_requests}
    before, after = (
        records(run_sql(data_dir, load_statement("best_agents")))
        for data_dir in (before_dir, after_dir)
    )
    return [row for row in before if row["request_id"] in early_ids] + [
        row for row in after if row["request_id"] not in early_ids
    ]


def test_resuming_with_newer_snapshot_preserves_existing_answers(
    spark, tmp_path, messy, messy_dir, changed_dir
):
    early_requests = messy["requests"][:100]
    target = str(tmp_path / "out")
    data_dir = write_tables(tmp_path / "in", requests=early_requests)
    with pytest.raises(FileNotFoundError):
        answer_requests(read_stream(spark, data_dir, REQUESTS), target, k=3)
    publish_history_release(read_history(spark, messy_dir), target)
    initial_answers = records(
        answer_requests(read_stream(spark, data_dir, REQUESTS), target, k=3)
    )

    publish_history_release(read_history(spark, changed_dir), target)
    add_file(data_dir, "requests", messy["requests"])
    answers = answer_requests(read_stream(spark, data_dir, REQUESTS), target, k=3)
    expected = expected_answers_across_switch(early_requests, messy_dir, changed_dir)
    assert_same_rows(answers.select(*expected[0]), expected)
    assert_same_rows(answers.filter("snapshot_version != 2"), initial_answers)


def test_live_ranking_reflects_changes_received_before_each_request(
    spark, tmp_path, messy, messy_dir, changed_dir
):
    early_requests = messy["requests"][:100]
    target = tmp_path / "out"
    data_dir = write_tables(
        tmp_path / "in",
        **{**messy, "requests": early_requests, **dict.fromkeys(CHANGE_LOGS, [])},
    )
    streams.stream_live_ranking(spark, data_dir, target)

    for change_log in CHANGE_LOGS:
        add_file(data_dir, change_log, messy[change_log][::2])
    with stopping_at(target / "live/bookings"):
        streams.stream_live_ranking(spark, data_dir, target)
    for change_log in CHANGE_LOGS:
        add_file(data_dir, change_log, messy[change_log][1::2])
    add_file(data_dir, "requests", messy["requests"])
    answers = streams.stream_live_ranking(spark, data_dir, target)

    assert_same_rows(
        answers.drop("snapshot_version"),
        expected_answers_across_switch(early_requests, messy_dir, changed_dir),
    )
    live_history = LiveHistory(spark, target / "live")
    assert_same_rows(
        live_history.snapshot(), run_sql(changed_dir, load_statement("stats_snapshot"))
    )
    for table in BASE_TABLES:
        assert_same_rows(
            live_history.rows(table), run_sql(changed_dir, f"FROM {table.name}")
        )


def test_snapshot_switch_recovers_from_failure_between_runs(
    spark, tmp_path, messy, messy_dir
):
    early_requests = messy["requests"][:100]
    target = tmp_path / "out"
    data_dir = write_tables(tmp_path / "in", **{**messy, "requests": early_requests})
    with stopping_at(target / "switch/answers", after_publishing=True):
        streams.stream_snapshot_switch(spark, data_dir, target, datetime.max)
    history = read_history(spark, data_dir)
    changes = read_table(spark, data_dir, BOOKINGS.change_log)
    with pytest.raises(ZeroDivisionError):
        requests = read_stream(spark, data_dir, REQUESTS)
        answer_across_switch(
            history,
            changes,
            requests,
            target / "switch",
            datetime.max,
            while_stopped=lambda: 1 / 0,
        )
    add_file(data_dir, "requests", messy["requests"])
    answers = streams.stream_snapshot_switch(spark, data_dir, target, datetime.max)

    updated_tables = {
        **messy,
        "bookings": records(run_sql(messy_dir, load_statement("merged_bookings"))),
    }
    early_ids = {row["request_id"] for row in early_requests}
    expected = [
        {**row, "snapshot_version": 1 if row["request_id"] in early_ids else 2}
        for row in expected_answers_across_switch(
            early_requests,
            messy_dir,
            write_tables(tmp_path / "fresher", **updated_tables),
        )
        if row["agent_rank"] == 1
    ]
    assert_same_rows(
        answers,
        [{column: row[column] for column in answers.columns} for row in expected],
    )


def test_read_stream_rejects_missing_source_and_stored_table(
    spark, tmp_path, messy_dir
):
    with pytest.raises(FileNotFoundError):
        read_stream(spark, tmp_path, BOOKINGS)
    loading.replace_base_tables(spark, messy_dir, tmp_path)
    with pytest.raises(ValueError, match="stored table"):
        read_stream(spark, tmp_path, BOOKINGS)


def test_rows_scanned_for_small_batch_stay_bounded_as_history_grows(spark, tmp_path):
    def count_scanned_rows(num_rows: int) -> int:
        history_df = spark.range(num_rows).selectExpr("xxhash64(id) AS key", "id")
        table = KeyedTable(spark, tmp_path / str(num_rows), history_df.schema, ["key"])
        table.start_with(history_df)
        key_filter = KeyFilter.of(history_df.filter("id < 10"), "key")
        assert sorted(
            row.id for row in table.read(matching=key_filter).collect()
        ) == list(range(10))
        scan = table.store.read().filter(key_filter.ranges)
        scan.collect()
        return (
            scan._jdf.queryExecution()
            .executedPlan()
            .collectLeaves()
            .head()
            .metrics()
            .apply("numOutputRows")
            .value()
        )

    assert count_scanned_rows(500_000) <= 1.5 * count_scanned_rows(50_000) < 20_000


def test_key_filter_merges_nearby_keys_into_ranges_and_skips_wide_gaps(spark):
    df = spark.range(100_000).selectExpr("nullif(id, 1) AS key")
    batch_df = df.filter("key IS NULL OR key % 7 = 0 AND key < 50000")
    key_filter = KeyFilter.of(batch_df, "key")
    assert str(key_filter.ranges).count(">=") == 1
    assert df.filter(key_filter.ranges).count() < 50_000
    assert_same_rows(key_filter.among(df), batch_df)
    assert (
        df.filter(
            KeyFilter.of(df.filter("key IN (5, 40000, 90000)"), "key").ranges
        ).count()
        == 3
    )
