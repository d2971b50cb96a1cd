"""Test that approximate jobs match exact results within their documented error bounds."""

from bisect import bisect_left, bisect_right

import numpy as np
import pytest

from matchdesk.operators import reports, similarity
from matchdesk.plans.diagnostics import approx_score_quantiles
from matchdesk.plans.reports import (
    approx_customer_reach,
    approx_revenue_quantiles,
    similar_agents,
)
from matchdesk.plans.sql import load_statement
from tests.by_hand import profile_of
from tests.support import records, run_sql


@pytest.fixture(params=["sample_dir", "messy_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def assert_quantiles(
    row: dict, values: list, quantiles: dict[str, float], rank_error: float
) -> None:
    values = sorted(values)
    for column, quantile in quantiles.items():
        if not values:
            assert row[column] is None
            continue
        assert values[0] <= row[column] <= values[-1]
        assert bisect_left(values, row[column]) / len(values) <= quantile + rank_error
        assert bisect_right(values, row[column]) / len(values) >= quantile - rank_error


def test_score_quantiles(spark, data_dir):
    scores_by_profile = {}
    for row in records(run_sql(data_dir, load_statement("rank_request_profiles"))):
        scores_by_profile.setdefault(profile_of(row), []).extend(
            {row["final_score"]} - {None}
        )
    estimates = records(approx_score_quantiles(spark, data_dir))
    assert len(estimates) == len(scores_by_profile)
    for row in estimates:
        assert row["scored_agents"] == len(scores_by_profile[profile_of(row)])
        assert_quantiles(
            row,
            scores_by_profile[profile_of(row)],
            {"p10": 0.1, "p50": 0.5, "p90": 0.9},
            0.01,
        )


def test_revenue_quantiles(spark, data_dir):
    sales_sql = f"""SELECT destination, lead_source, list(total_revenue) AS amounts FROM ({load_statement("pairs")})
                WHERE booking_status = 'Confirmed' AND total_revenue IS NOT NULL GROUP BY ALL"""
    amounts_by_group = {
        (row["destination"], row["lead_source"]): row["amounts"]
        for row in records(run_sql(data_dir, sales_sql))
    }
    estimates = records(approx_revenue_quantiles(spark, data_dir))
    assert len(estimates) == len(amounts_by_group)
    for row in estimates:
        amounts = amounts_by_group[row["destination"], row["lead_source"]]
        assert row["amount_count"] == len(amounts)
        assert_quantiles(row, amounts, {"p50": 0.5, "p90": 0.9, "p99": 0.99}, 0.005)


def test_customer_reach(spark, data_dir):
    counts_sql = """SELECT ['agent', 'department', '', 'company'][grouping(department_name, agent_id) + 1],
                       department_name, agent_id, count(*), count(DISTINCT customer_name)
                FROM agents JOIN assignments USING (agent_id) WHERE customer_name != ''
                GROUP BY ROLLUP (department_name, agent_id) HAVING count(*) > 0"""
    exact, estimated = (
        {tuple(row.values())[:3]: tuple(row.values())[3:] for row in records(rows)}
        for rows in (
            run_sql(data_dir, counts_sql),
            approx_customer_reach(spark, data_dir),
        )
    )
    assert estimated == {
        key: (row_count, pytest.approx(customer_count, rel=0.05, abs=2))
        for key, (row_count, customer_count) in exact.items()
    }


def test_customer_reach_with_dense_sketches(spark):
    agents_df = spark.range(3).selectExpr("id AS agent_id", "'All' AS department_name")
    assignments_df = spark.range(900_000).selectExpr(
        "id div 300000 AS agent_id", "string(id % 400000) AS customer_name"
    )
    for row in reports.customer_reach(agents_df, assignments_df).collect():
        assert row.customers == pytest.approx(
            300_000 if row.level == "agent" else 400_000, rel=0.03
        )


def assert_neighbours(
    actual: list[dict], experience: list[dict], k: int, tolerance: float
) -> None:
    agents, destinations = (
        sorted({row[column] for row in experience})
        for column in ("agent_id", "destination")
    )
    vectors = np.zeros((len(agents), len(destinations)))
    for row in experience:
        vectors[
            agents.index(row["agent_id"]), destinations.index(row["destination"])
        ] = row["confirmed"]
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    cosine_similarities = vectors @ vectors.T - 3 * np.eye(len(agents))

    expected_ranks = [
        (agent, rank) for agent in agents for rank in range(1, min(k + 1, len(agents)))
    ]
    assert (
        sorted((row["agent_id"], row["neighbour_rank"]) for row in actual)
        == expected_ranks
    )
    assert len({(row["agent_id"], row["neighbour_id"]) for row in actual}) == len(
        actual
    )
    for row in actual:
        agent_similarities = cosine_similarities[agents.index(row["agent_id"])]
        assert row["similarity"] == pytest.approx(
            agent_similarities[agents.index(row["neighbour_id"])], abs=1e-12
        )
        assert (
            row["similarity"]
            >= np.sort(agent_similarities)[-row["neighbour_rank"]] - tolerance - 1e-7
        )


def test_similar_agents(spark, data_dir):
    experience_sql = f"""FROM ({load_statement("destination_stats")}) SEMI JOIN agents USING (agent_id)
                     WHERE destination IS NOT NULL AND confirmed > 0"""
    assert_neighbours(
        records(similar_agents(spark, data_dir)),
        records(run_sql(data_dir, experience_sql)),
        3,
        0.01,
    )


@pytest.mark.parametrize(
    ("agent_count", "tolerance"), [(1, 0.01), (3, 0.01), (600, 0.01), (600, 0.0)]
)
def test_neighbours_across_cells_and_skewed_shards(
    spark, agent_count, tolerance, monkeypatch
):
    monkeypatch.setattr(similarity, "_VISITORS_PER_TASK", 100)
    monkeypatch.setattr(similarity, "_BATCH_COLUMNS", 5)
    # Every third agent shares a single destination; the others have up to four of the twelve destinations.
    experience_df = (
        spark.range(4 * agent_count)
        .selectExpr(
            "id div 4 AS agent_id",
            "string(if(agent_id % 3 = 0, 0, pmod(hash(id), 12))) AS destination",
        )
        .distinct()
        .selectExpr("*", "1L + pmod(hash(agent_id, destination), 9) AS confirmed")
    )
    neighbours_df = similarity.find_nearest_agents(
        experience_df, 3, tolerance, cell_size=20
    )
    assert_neighbours(records(neighbours_df), records(experience_df), 3, tolerance)
