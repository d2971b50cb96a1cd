"""Tests for the scoring model against hand-calculated values on a dataset of nine assignments."""

from decimal import Decimal

import pytest

from matchdesk import Request, Weights
from matchdesk.plans.rankings import rank_agents, rank_from_snapshot
from matchdesk.plans.statistics import destination_stats, overall_stats
from tests.made_up import golden_tables
from tests.support import records, write_tables

MARS_REQUEST = Request("Ada", "Phone Call", "Organic", "Mars", "A")
EUROPA_REQUEST = Request("Bo O'Neil", "Text", "Bought", "Europa", "Z")
ALL_NULL_REQUEST = Request(None, None, None, None, None)

# Each tuple holds the agent ID, five sub-scores and final score. Rows are in rank order.
EXPECTED = {
    MARS_REQUEST: [
        (1, 71.67, 100, 75, 100, 77.86, 83.63),
        (2, 85, 50, 100, 50, 82.75, 74.44),
        (4, 30, 30, 30, 30, 22.5, 28.13),
        (5, 30, 30, 30, 30, 22.5, 28.13),
        (3, 0, 0, 0, 0, 42, 10.5),
    ],
    EUROPA_REQUEST: [
        (2, 30, 100, 100, 30, 82.75, 67.69),
        (1, 30, 0, 0, 30, 77.86, 31.46),
        (4, 30, 30, 30, 30, 22.5, 28.13),
        (5, 30, 30, 30, 30, 22.5, 28.13),
        (3, 30, 0, 0, 30, 42, 22.5),
    ],
    ALL_NULL_REQUEST: [
        (2, 30, 30, 30, 30, 82.75, 43.19),
        (1, 30, 30, 30, 30, 77.86, 41.96),
        (3, 30, 30, 30, 30, 42, 33),
        (4, 30, 30, 30, 30, 22.5, 28.13),
        (5, 30, 30, 30, 30, 22.5, 28.13),
    ],
}


@pytest.fixture
def tables():
    return golden_tables()


@pytest.fixture
def run(spark, tmp_path, tables):
    """Provide a function that runs a job on the current ``tables`` and returns rows by agent ID, in output order."""
    return lambda job, **kwargs: {
        row["agent_id"]: row
        for row in records(
            job(spark, write_tables(tmp_path / job.__name__, **tables), **kwargs)
        )
    }


def booking(tables, booking_id):
    return next(row for row in tables["bookings"] if row["booking_id"] == booking_id)


@pytest.mark.parametrize("job", [rank_agents, rank_from_snapshot])
@pytest.mark.parametrize("customer", EXPECTED)
def test_ranking_matches_expected_scores(run, job, customer):
    rows = list(run(job, request=customer).values())
    assert [(row["agent_id"], *list(row.values())[-6:]) for row in rows] == EXPECTED[
        customer
    ]
    assert [row["agent_rank"] for row in rows] == [1, 2, 3, 4, 5]
    assert {row["customer_name"] for row in rows} == {customer.customer_name}


def test_case_and_accents_can_be_ignored(run, tables):
    booking(tables, 1).update(destination="MÁRS", booking_status="confirmed")
    ranking = run(
        rank_agents,
        request=Request("Ada", "phone call", "ORGANIC", "Märs", "a"),
        ignore_case_and_accents=True,
    )
    assert [
        (agent_id, *list(row.values())[-6:]) for agent_id, row in ranking.items()
    ] == EXPECTED[MARS_REQUEST]


def test_custom_weights_and_default_score(run):
    ranking = run(
        rank_agents,
        request=MARS_REQUEST,
        weights=Weights(1, 0, 0, 0, 0, default_score=80),
    )
    assert [(agent_id, row["final_score"]) for agent_id, row in ranking.items()] == [
        (2, 85),
        (4, 80),
        (5, 80),
        (1, 71.67),
        (3, 0),
    ]


def test_overall_rate_counts_unbooked_and_pending_assignments(run):
    metrics = {
        agent_id: tuple(row.values())[-5:]
        for agent_id, row in run(overall_stats).items()
    }
    assert metrics == {
        1: (4, 2, 1, 50, 150),
        2: (3, 2, 0, 66.67, 210),
        3: (2, 0, 2, 0, 0),
        4: (0,) * 5,
        5: (0,) * 5,
    }


def test_rates_are_rounded_before_scaling(run, tables):
    agent_ids = [1] * 9 + [2] * 6
    tables["assignments"] = [
        dict(assignment_id=i, agent_id=agent_id, communication_method="Text")
        for i, agent_id in enumerate(agent_ids)
    ]
    tables["bookings"] = [
        dict(assignment_id=i, booking_status="Confirmed" if i in (0, 9) else None)
        for i in range(15)
    ]
    assert run(rank_agents, request=EUROPA_REQUEST)[1]["communication_score"] == 79.99


def test_zero_maximum_gives_all_agents_default_score(run, tables):
    booking(tables, 7)["total_revenue"] = Decimal(0)
    ranking = run(rank_agents, request=Request("Cy", "Text", "Bought", "Venus", "A"))
    assert {row["destination_score"] for row in ranking.values()} == {30}


def test_agent_without_rating_has_null_score_and_ranks_last(run, tables):
    tables["agents"][0]["rating"] = None
    row = run(rank_agents, request=MARS_REQUEST)[1]
    assert (row["agent_rank"], row["baseline_quality_score"], row["final_score"]) == (
        5,
        None,
        None,
    )


def test_tie_breakers_determine_rank_when_all_tenures_are_zero(run, tables):
    for agent in tables["agents"]:
        agent["years_of_service"] = 0
    ranking = run(rank_agents, request=MARS_REQUEST)
    assert list(ranking) == [1, 3, 2, 4, 5]
    assert {row["final_score"] for row in ranking.values()} == {None}


def test_null_revenue_booking_counts_as_conversion_but_is_excluded_from_average(
    run, tables
):
    booking(tables, 2)["total_revenue"] = None
    row = run(overall_stats)[1]
    assert (row["confirmed"], row["avg_revenue"]) == (2, 100)


def test_duplicate_booking_counts_twice(run, tables):
    tables["bookings"].append(booking(tables, 1))
    assert tuple(run(overall_stats)[1].values())[-5:-1] == (5, 3, 1, 60)
    assert run(destination_stats)[1]["attempts"] == 4


@pytest.mark.parametrize("stranger", [99, None])
def test_unknown_agent_affects_maxima_but_is_not_ranked(run, tables, stranger):
    tables["assignments"].append(dict(assignment_id=10, agent_id=stranger))
    tables["bookings"].append(
        {**booking(tables, 1), "assignment_id": 10, "total_revenue": Decimal(600)}
    )
    ranking = run(rank_agents, request=MARS_REQUEST)
    assert sorted(ranking) == [1, 2, 3, 4, 5]
    assert (ranking[2]["destination_score"], ranking[2]["baseline_quality_score"]) == (
        70,
        82.75,
    )


def test_score_depends_only_on_rating_and_tenure_without_bookings(run, tables):
    tables["bookings"] = []
    assert tuple(run(rank_agents, request=MARS_REQUEST)[1].values())[-6:-1] == (
        30,
        30,
        30,
        30,
        37.5,
    )
