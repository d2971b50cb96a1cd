"""Test assignment under absences and capacity limits against reference simulations and an exact solver."""

import math
import tracemalloc
from collections import Counter
from datetime import datetime

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import array_shapes, arrays

from matchdesk import StoredTable, Weights, best_agents
from matchdesk.operators import availability, backlog, capacity, tiles
from matchdesk.plans.rankings import (
    capacity_assignment,
    dispatch_requests,
    optimal_capacity_assignment,
)
from matchdesk.plans.sql import load_statement
from matchdesk.schemas import AGENT_ABSENCES, ASSIGNMENTS
from matchdesk.sources.tables import read_table
from tests.by_hand import ReferenceScorer, deduplicate_by_request_id, profile_of
from tests.support import (
    add_file,
    assert_same_rows,
    records,
    run_sql,
    stopping_at,
    write_tables,
)

UNSERVED = dict(agent_id=None, agent_rank=None, final_score=None)


def reference_capacity_assignment(data_dir: str, daily_capacity: int) -> list[dict]:
    rankings = {}
    daily_load = Counter()
    assignments = []
    for row in records(
        run_sql(
            data_dir,
            f"FROM ({load_statement('rank_request_profiles')}) ORDER BY agent_rank",
        )
    ):
        rankings.setdefault(profile_of(row), []).append(
            {column: row[column] for column in UNSERVED}
        )
    for request in records(
        run_sql(
            data_dir,
            "SELECT DISTINCT * FROM requests ORDER BY requested_at, request_id",
        )
    ):
        day = request["requested_at"] and request["requested_at"].date()
        candidates = (
            row
            for row in rankings.get(profile_of(request), [])
            if day and daily_load[day, row["agent_id"]] < daily_capacity
        )
        selected = next(candidates, UNSERVED)
        daily_load[day, selected["agent_id"]] += 1
        assignments.append(
            dict(request_id=request["request_id"], request_date=day, **selected)
        )
    return assignments


def reference_optimal_total(scores: np.ndarray, agent_capacity: int) -> float:
    """Return the maximum total of ``scores[request, agent]``, adding each request via its best augmenting path."""
    assigned_agents, agent_count = [], scores.shape[1]
    for request in range(len(scores)):
        gain = scores[request].astype(float)
        predecessor = np.full(agent_count, request)
        improved = True
        while improved:
            improved = False
            for assigned_request, agent in enumerate(assigned_agents):
                candidate_gain = (
                    gain[agent]
                    + scores[assigned_request]
                    - scores[assigned_request, agent]
                )
                is_better = candidate_gain > gain + 1e-9
                gain[is_better], predecessor[is_better], improved = (
                    candidate_gain[is_better],
                    assigned_request,
                    improved or is_better.any(),
                )
        agent = np.where(
            np.bincount(assigned_agents, minlength=agent_count) < agent_capacity,
            gain,
            -np.inf,
        ).argmax()
        while predecessor[agent] != request:
            assigned_request = predecessor[agent]
            assigned_agents[assigned_request], agent = (
                agent,
                assigned_agents[assigned_request],
            )
        assigned_agents.append(agent)
    return scores[np.arange(len(scores)), assigned_agents].sum()


def test_first_come_first_served(spark, sample_dir):
    assert_same_rows(
        capacity_assignment(spark, sample_dir),
        reference_capacity_assignment(sample_dir, 2),
    )


@pytest.mark.parametrize("daily_capacity", [0, 1, 3])
def test_assignment_with_paginated_rankings(
    messy_dir, messy_book, messy_requests, daily_capacity, monkeypatch
):
    monkeypatch.setattr(capacity, "PAGE_SEATS", 7)
    assignments_df = capacity.assign_in_arrival_order(
        messy_book, messy_requests, daily_capacity
    )
    assert_same_rows(
        assignments_df, reference_capacity_assignment(messy_dir, daily_capacity)
    )


def test_merged_block_rankings_are_stored_without_page_index(
    tmp_path, messy, messy_dir, messy_book, messy_requests, monkeypatch
):
    monkeypatch.setattr(tiles, "BLOCK_SEATS", 9)
    monkeypatch.setattr(capacity, "output_dir", lambda *_: str(tmp_path / "seat lists"))
    assert_same_rows(
        capacity.assign_in_arrival_order(messy_book, messy_requests, 1),
        reference_capacity_assignment(messy_dir, 1),
    )
    profiles = {profile_of(row) for row in messy["requests"] if row["requested_at"]}
    file_sizes = [file.stat().st_size for file in (tmp_path / "seat lists").iterdir()]
    assert file_sizes == [4 * messy_book.size] * len(profiles)


def test_assignment_with_custom_weights_matches_best_agents(messy_book, messy_requests):
    weights = Weights(destination=1, baseline=0.05, default_score=55)
    columns = ["request_id", *UNSERVED]
    dated_requests_df = messy_requests.filter("requested_at IS NOT NULL")
    assignments_df = capacity.assign_in_arrival_order(
        messy_book, dated_requests_df, 10_000, weights
    )
    assert_same_rows(
        assignments_df.select(*columns),
        best_agents(messy_book, dated_requests_df, 1, weights).select(*columns),
    )


def reference_dispatch(data_dir: str) -> list[dict]:
    rankings, absences, dispatched = {}, {}, []
    for row in records(
        run_sql(
            data_dir,
            f"FROM ({load_statement('rank_request_profiles')}) ORDER BY agent_rank",
        )
    ):
        rankings.setdefault(profile_of(row), []).append(
            (row["agent_id"], row["final_score"])
        )
    for row in records(
        run_sql(data_dir, "FROM agent_absences WHERE starts_at IS NOT NULL")
    ):
        absences.setdefault(row["agent_id"], []).append(
            (row["starts_at"], row["ends_at"] or datetime.max)
        )
    existing_assignments = records(
        run_sql(data_dir, "SELECT assigned_at::DATE AS day, agent_id FROM assignments")
    )
    daily_load = Counter((row["day"], row["agent_id"]) for row in existing_assignments)
    for request in records(
        run_sql(
            data_dir,
            "SELECT DISTINCT * FROM requests ORDER BY requested_at, request_id",
        )
    ):
        is_valid = all(
            len(request[column] or "") <= limit
            for column, limit in ASSIGNMENTS.text_limits.items()
        )
        requested_at, result = request["requested_at"], [
            "waiting" if is_valid else "quarantined",
            None,
            None,
            None,
        ]
        for agent, score in (
            rankings.get(profile_of(request), []) if is_valid and requested_at else []
        ):
            if daily_load[requested_at.date(), agent] < 2 and not any(
                start <= requested_at < end for start, end in absences.get(agent, [])
            ):
                daily_load[requested_at.date(), agent] += 1
                result = ["assigned", agent, score, requested_at]
                break
        columns = ("request_id", "outcome", "agent_id", "final_score", "assigned_at")
        dispatched.append(dict(zip(columns, [request["request_id"], *result])))
    return dispatched


def test_dispatch_respects_absences_and_capacity(spark, sample_dir, empty_dir):
    assert_same_rows(
        dispatch_requests(spark, sample_dir).drop("assignment_id"),
        reference_dispatch(sample_dir),
    )
    assert dispatch_requests(spark, empty_dir).count() == 0


def test_dispatch_is_idempotent_and_later_requests_use_remaining_capacity(
    spark, tmp_path, messy, monkeypatch
):
    monkeypatch.setattr(capacity, "PAGE_SEATS", 7)
    timestamps = sorted(
        row["requested_at"] for row in messy["requests"] if row["requested_at"]
    )
    existing_assignments = [
        dict(
            assignment_id=-9 - i, agent_id=agent["agent_id"], assigned_at=timestamps[0]
        )
        for i, agent in enumerate(messy["agents"])
    ]
    early_requests = [
        row
        for row in messy["requests"]
        if (row["requested_at"] or timestamps[0]) < timestamps[20]
    ]
    tables = {
        **messy,
        "assignments": messy["assignments"] + existing_assignments,
        "requests": early_requests,
    }
    data_dir = write_tables(tmp_path / "in", **tables)
    target_dir = tmp_path / "out"
    with stopping_at(target_dir / "waiting_requests"):
        dispatch_requests(spark, data_dir, target_dir)
    add_file(data_dir, "requests", messy["requests"])
    actual = dispatch_requests(spark, data_dir, target_dir).toArrow()
    assert_same_rows(actual.drop_columns("assignment_id"), reference_dispatch(data_dir))
    assert_same_rows(dispatch_requests(spark, data_dir, target_dir), actual)

    outcome_counts = Counter(actual["outcome"].to_pylist())
    stored_rows = records(read_table(spark, target_dir, ASSIGNMENTS))
    assert (
        len(outcome_counts) == 3
        and StoredTable(spark, target_dir / "waiting_requests").read().count()
        == outcome_counts["waiting"]
    )
    assert len(stored_rows) == len({row["assignment_id"] for row in stored_rows})
    assert len(stored_rows) == len(tables["assignments"]) + outcome_counts["assigned"]


def test_dispatch_avoids_extra_full_row_shuffles_for_id_generation_and_deduplication(
    spark, shuffled, messy_dir
):
    actual = dispatch_requests(spark, messy_dir).toArrow()
    assert_same_rows(
        actual.drop_columns("assignment_id"), reference_dispatch(messy_dir)
    )
    ids = actual.sort_by("request_id")["assignment_id"].drop_null().to_pylist()
    assert ids == list(range(ids[0], ids[0] + len(ids)))
    assert (
        sum({"request_id", "destination"} <= columns.keys() for columns in shuffled)
        == 3
    )


def test_requests_with_duplicate_ids_are_assigned_once_with_distinct_assignment_ids(
    spark, tmp_path
):
    # The customer names are fictional.
    request_rows = [(1, "Ann"), (1, None), (2, "Bo"), (2, "Bo"), (3, "")]
    data_dir = write_tables(
        tmp_path,
        agents=[dict(agent_id=7, rating=4.0, years_of_service=5)],
        requests=[
            dict(request_id=key, customer_name=name, requested_at=datetime(2081, 1, 1))
            for key, name in request_rows
        ],
    )
    actual = (
        dispatch_requests(spark, data_dir)
        .select("request_id", "outcome", "assignment_id")
        .collect()
    )
    expected = {
        (1, "assigned", 1): 2,
        (1, "assigned", 2): 2,
        (2, "assigned", 3): 1,
        (3, "waiting", None): 1,
    }
    assert Counter(map(tuple, actual)) == expected


def test_absent_agents_are_not_cached_per_profile_and_are_assignable_on_return(
    tmp_path, monkeypatch
):
    monkeypatch.setattr(capacity, "HELD_SEATS", 20_000)
    agent_count = 6000
    absent_count = 5000
    profile_count = 300
    for profile in range(profile_count):
        np.arange(agent_count, dtype="<i4").tofile(tmp_path / str(profile))
    base_event = dict(
        request_date=1, request_id=None, file=None, seat=None, used=0, away=0
    )
    absence_starts, absence_ends = (
        [{**base_event, "seat": index, "away": delta} for index in range(absent_count)]
        for delta in (1, -1)
    )
    request_events = [
        {**base_event, "request_id": key, "file": str(key % profile_count)}
        for key in range(2 * profile_count)
    ]
    events = pa.Table.from_pylist(
        absence_starts
        + request_events[:profile_count]
        + absence_ends
        + request_events[profile_count:]
    ).to_batches(100)
    tracemalloc.start()
    try:
        assignments = pa.Table.from_batches(
            capacity.serve_events(tmp_path.as_uri(), agent_count, 1, events)
        )
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    expected_indices = [
        *range(absent_count, absent_count + profile_count),
        *range(profile_count),
    ]
    assert assignments["seat"].to_pylist() == expected_indices and assignments[
        "agent_rank"
    ].to_pylist() == [index + 1 for index in expected_indices]
    assert peak_bytes < absent_count * profile_count


def test_requests_remain_unassigned_without_agents(spark, tmp_path, messy):
    data_dir = write_tables(tmp_path, **{**messy, "agents": []})
    assert_same_rows(
        capacity_assignment(spark, data_dir), reference_capacity_assignment(data_dir, 2)
    )
    expected = [
        dict(request_id=row["request_id"], agent_id=None, final_score=None)
        for row in deduplicate_by_request_id(messy["requests"])
    ]
    assert_same_rows(optimal_capacity_assignment(spark, data_dir), expected)


@settings(max_examples=150, deadline=None, derandomize=True, database=None)
@given(
    arrays(
        np.int64,
        array_shapes(min_dims=2, max_dims=2, max_side=6),
        elements=st.integers(0, 100),
    ),
    st.data(),
)
def test_auction_is_feasible_and_near_optimal(scores, data):
    demand = data.draw(arrays(np.int64, len(scores), elements=st.integers(1, 6)))
    agent_capacity = math.ceil(demand.sum() / scores.shape[1]) + data.draw(
        st.integers(0, 1)
    )
    quotas, _ = backlog.run_auction(
        scores.astype(float), demand, agent_capacity, slack=0.005
    )
    assert (
        (quotas >= 0).all()
        and (quotas.sum(axis=1) == demand).all()
        and (quotas.sum(axis=0) <= agent_capacity).all()
    )
    assert (quotas * scores).sum() >= 0.99 * reference_optimal_total(
        np.repeat(scores, demand, axis=0), agent_capacity
    )


@pytest.mark.parametrize("options", [{}, {"team_size": 2}])
def test_backlog_assignment_is_within_optimality_tolerance(
    messy, messy_book, messy_requests, options
):
    scorer = ReferenceScorer(messy)
    profiles = {row["request_id"]: profile_of(row) for row in messy["requests"]}
    agent_capacity = math.ceil(6 * len(profiles) / (5 * len(scorer.baselines)))
    assignments = records(backlog.assign_backlog(messy_book, messy_requests, **options))
    assert sorted(row["request_id"] for row in assignments) == sorted(profiles)
    assert (
        max(Counter(row["agent_id"] for row in assignments).values()) <= agent_capacity
    )
    assert all(
        row["final_score"] == scorer.score(profiles[row["request_id"]], row["agent_id"])
        for row in assignments
    )
    scores = np.array(
        [
            [scorer.score(profile, agent) for agent in scorer.baselines]
            for profile in profiles.values()
        ]
    )
    assert sum(
        row["final_score"] for row in assignments
    ) >= 0.95 * reference_optimal_total(scores, agent_capacity)


def test_requests_are_matched_to_specialists_in_large_agent_pool(spark, tmp_path):
    keys = range(4200)
    data_dir = write_tables(
        tmp_path,
        agents=[dict(agent_id=key, rating=4.0, years_of_service=5) for key in keys],
        assignments=[dict(assignment_id=key, agent_id=key) for key in keys],
        bookings=[
            dict(
                assignment_id=key,
                booking_status="Confirmed",
                destination=f"place {key}",
                total_revenue=100,
            )
            for key in keys
        ],
        requests=[
            dict(request_id=key, destination=f"place {key}") for key in keys[::14]
        ],
    )
    assignments = records(optimal_capacity_assignment(spark, data_dir))
    assert len({row["agent_id"] for row in assignments}) == 300
    assert sum(row["final_score"] for row in assignments) >= 0.95 * 300 * 65


def test_backlog_assignment_raises_when_not_converged(messy_book, messy_requests):
    with pytest.raises(backlog.AssignmentConvergenceError):
        backlog.assign_backlog(messy_book, messy_requests, team_size=1, max_passes=1)


def test_available_agent_search_covers_full_ranking(
    spark, tmp_path, messy, messy_book, messy_requests, monkeypatch
):
    monkeypatch.setattr(availability, "_MASK_BITS", 5)
    # All agents are absent for two hours; for the next two, only one unrated agent is available.
    unrated_agent_id = next(
        agent for agent in messy["agents"] if agent["rating"] is None
    )["agent_id"]
    closure_absences = [
        dict(
            absence_id=-1 - i,
            agent_id=agent["agent_id"],
            starts_at=datetime(2081, 1, 15),
            ends_at=datetime(
                2081, 1, 15, 2 if agent["agent_id"] == unrated_agent_id else 4
            ),
        )
        for i, agent in enumerate(messy["agents"])
    ]
    other_absences = [
        row for row in messy["agent_absences"] if row["agent_id"] != unrated_agent_id
    ]
    data_dir = write_tables(
        tmp_path, **{**messy, "agent_absences": closure_absences + other_absences}
    )
    absences_df = read_table(spark, data_dir, AGENT_ABSENCES)
    actual = records(
        availability.find_best_available_agents(
            messy_book, messy_requests, absences_df, first_depth=1
        )
    )
    assert {None, unrated_agent_id} <= {row["agent_id"] for row in actual}
    assert_same_rows(actual, run_sql(data_dir, load_statement("best_available_agent")))
