"""Tests that pruned search and tiled ranking match the brute-force reference scorer."""

import pytest
from pyspark.sql import functions as F

from matchdesk import Request, Scorebook, Weights, read_history
from matchdesk.config import EXAMPLE_REQUEST, PROFILE_COLUMNS
from matchdesk.operators import defaults, grid, search, shortlist, tiles, what_if
from matchdesk.operators.grid import rank_all
from matchdesk.operators.requests import distinct_profiles, count_requests_by_profile
from matchdesk.operators.scoring import with_rounded_scores
from matchdesk.operators.serving import (
    build_profile_rankings,
    rank_requests,
    read_stored_ranking,
)
from matchdesk.operators.shortlist import get_top_agents
from matchdesk.operators.stats import snapshot
from matchdesk.plans.diagnostics import rank_stability
from matchdesk.plans.rankings import (
    approx_best_agent,
    best_agents,
    rank_request_profiles,
)
from matchdesk.plans.sql import load_statement
from matchdesk.schemas import WEIGHT_SETS
from matchdesk.sources.tables import read_table
from tests.by_hand import ReferenceScorer, deduplicate_by_request_id, profile_of
from tests.support import assert_same_rows, records, run_sql, write_tables

COLUMNS = (*PROFILE_COLUMNS, "agent_id", "agent_rank", "final_score")


@pytest.fixture(scope="module")
def by_hand(messy):
    scorer = ReferenceScorer(messy)
    profiles = set(map(profile_of, messy["requests"]))
    return [
        {**dict(zip(PROFILE_COLUMNS, profile)), **row}
        for profile in profiles
        for row in scorer.ranking(profile)
    ]


@pytest.fixture(scope="module")
def book(spark, messy_dir, messy_requests):
    return Scorebook.from_history(read_history(spark, messy_dir), messy_requests)


@pytest.mark.parametrize("k", [1, 5, 100])
def test_search_is_exact_regardless_of_seed_quality(
    book, messy_requests, by_hand, k, monkeypatch, many_partitions
):
    monkeypatch.setattr(search, "_MAX_SPARE_SEEDS", 0)
    monkeypatch.setattr(search, "_AGENTS_PER_LANE", 15)
    top_agents_df = get_top_agents(book, distinct_profiles(messy_requests), k)
    assert_same_rows(
        top_agents_df.select(*COLUMNS),
        [row for row in by_hand if row["agent_rank"] <= k],
    )


def test_search_requires_positive_k(messy_book, messy_requests):
    with pytest.raises(ValueError, match="at least 1"):
        get_top_agents(messy_book, distinct_profiles(messy_requests), 0)


@pytest.mark.parametrize("scored", [0, 2])
def test_top_k_is_padded_with_unscored_agents(spark, tmp_path, messy, scored):
    agents = [
        {**agent, "years_of_service": 3 if i < scored else None}
        for i, agent in enumerate(messy["agents"])
    ]
    data_dir = write_tables(tmp_path, **{**messy, "agents": agents})
    assert_same_rows(
        best_agents(spark, data_dir), run_sql(data_dir, load_statement("best_agents"))
    )


@pytest.mark.parametrize("tile_agents", [1000, 9])
def test_full_ranking_with_single_or_multiple_agent_tiles(
    book, messy_requests, by_hand, tile_agents, monkeypatch
):
    monkeypatch.setattr(grid, "TILE_AGENTS", tile_agents)
    assert_same_rows(rank_all(book, book.profiles, COLUMNS), by_hand)
    scored_df = book.score(
        grid.with_every_agent(book.profiles, book.cards, book.size, tile_agents)
    )
    expected_scores = [
        {column: row[column] for column in COLUMNS if column != "agent_rank"}
        for row in by_hand
    ]
    assert_same_rows(scored_df.select(*expected_scores[0]), expected_scores)


@pytest.mark.parametrize(
    "weights",
    [Weights(), Weights(destination=900, lead_source=-1, baseline=0, default_score=55)],
)
def test_full_rankings_are_built_from_blocks_without_final_sort(
    book, messy_requests, weights, monkeypatch
):
    monkeypatch.setattr(tiles, "BLOCK_SEATS", 9)
    rankings_df = build_profile_rankings(book, messy_requests, weights)
    assert rankings_df._jdf.queryExecution().optimizedPlan().nodeName() == "MapInArrow"
    assert_same_rows(
        rankings_df,
        with_rounded_scores(
            rank_all(
                book,
                count_requests_by_profile(messy_requests),
                rankings_df.columns,
                weights,
            )
        ),
    )


def test_ranking_handles_high_cardinality_dimension(spark, tmp_path, messy):
    def with_many_destinations(rows: list[dict], id_column: str) -> list[dict]:
        return [
            {**row, "destination": f"place {(row[id_column] or 0) % 400}"}
            for row in rows
        ]

    tables = {
        f"{name}s": with_many_destinations(messy[f"{name}s"], f"{name}_id")
        for name in ("booking", "request")
    }
    data_dir = write_tables(tmp_path, **{**messy, **tables})
    assert_same_rows(
        best_agents(spark, data_dir), run_sql(data_dir, load_statement("best_agents"))
    )


def test_profile_missing_from_scorebook_raises(book, messy_requests):
    unknown_request_df = messy_requests.limit(1).withColumn(
        "destination", F.lit("Nowhere Yet")
    )
    with pytest.raises(Exception, match="not built for the profile"):
        shortlist.best_agents(book, unknown_request_df, 1).count()


def test_cold_start_best_and_worst_ranks_match_reference_sql(
    spark, book, messy_dir, messy_requests
):
    ranks = defaults.rank_cold_start_agents(
        book,
        snapshot(read_history(spark, messy_dir)),
        distinct_profiles(messy_requests),
    )
    assert_same_rows(ranks, run_sql(messy_dir, load_statement("cold_start_scores")))


def test_compute_agent_ranks_matches_reference(spark, book, by_hand):
    # Vary the rank position sampled from each profile, including agents with null scores.
    sampled_rows = [
        by_hand[start + i % book.size]
        for i, start in enumerate(range(0, len(by_hand), book.size))
    ]
    assert any(row["final_score"] is None for row in sampled_rows)
    ranks = what_if.compute_agent_ranks(book, spark.createDataFrame(sampled_rows))
    assert_same_rows(
        ranks,
        [{column: row[column] for column in ranks.columns} for row in sampled_rows],
    )


@pytest.mark.parametrize("margin", [1.0, 15.0])
def test_approx_best_agent_scores_within_margin(
    spark, messy, messy_dir, margin, monkeypatch
):
    monkeypatch.setattr(search, "_MAX_SPARE_SEEDS", 0)
    scorer = ReferenceScorer(messy)
    profiles = {row["request_id"]: profile_of(row) for row in messy["requests"]}
    selected_agents = records(approx_best_agent(spark, messy_dir, margin))
    assert sorted(row["request_id"] for row in selected_agents) == sorted(profiles)
    for row in selected_agents:
        profile = profiles[row["request_id"]]
        assert row["final_score"] == scorer.score(profile, row["agent_id"])
        assert row["final_score"] >= scorer.ranking(profile)[0]["final_score"] - margin


def test_weight_sets_can_be_evaluated_in_multiple_passes(
    spark, messy_dir, messy_book, messy_requests
):
    weight_sets = read_table(spark, messy_dir, WEIGHT_SETS)
    winners = what_if.find_winners_by_weight_set(
        messy_book, distinct_profiles(messy_requests), weight_sets, sets_per_pass=3
    )
    assert_same_rows(winners, run_sql(messy_dir, load_statement("weight_set_winners")))


def test_stored_ranking_lookup_matches_reference(
    spark, tmp_path, messy, messy_dir, messy_requests
):
    rankings_df = rank_requests(
        rank_request_profiles(spark, messy_dir, tmp_path), messy_requests
    )
    assert rankings_df.count() == len(
        deduplicate_by_request_id(messy["requests"])
    ) * len(messy["agents"])
    assert_same_rows(
        rankings_df.filter("agent_rank <= 3"),
        run_sql(messy_dir, load_statement("best_agents")).select(rankings_df.columns),
    )

    profile = next(
        profile_of(row)
        for row in deduplicate_by_request_id(messy["requests"])
        if row["lead_source"] is None
    )
    stored_df = read_stored_ranking(spark, tmp_path, Request("Ada", *profile))
    assert records(
        stored_df.select("agent_id", "agent_rank", "final_score")
    ) == ReferenceScorer(messy).ranking(profile)


@pytest.mark.parametrize("is_dated", [True, False])
def test_rank_stability_matches_leave_one_quarter_out_reference(
    spark, tmp_path, messy, is_dated, many_partitions
):
    def get_quarter(assignment):
        assigned_at = assignment["assigned_at"]
        return assigned_at and (assigned_at.year, (assigned_at.month - 1) // 3)

    def compute_ranks(assignment_rows):
        ranking = ReferenceScorer({**messy, "assignments": assignment_rows}).ranking(
            profile_of(vars(EXAMPLE_REQUEST))
        )
        return {row["agent_id"]: row["agent_rank"] for row in ranking}

    assignments = [
        row if is_dated else {**row, "assigned_at": None}
        for row in messy["assignments"]
    ]
    quarters = set(map(get_quarter, assignments)) - {None}
    trials = [
        compute_ranks([row for row in assignments if get_quarter(row) != held_out])
        for held_out in quarters
    ]
    expected = [
        dict(
            agent_id=agent_id,
            agent_rank=rank,
            best_rank=min((trial[agent_id] for trial in trials), default=None),
            worst_rank=max((trial[agent_id] for trial in trials), default=None),
            top_three_trials=sum(trial[agent_id] <= 3 for trial in trials),
            trials=len(trials),
        )
        for agent_id, rank in compute_ranks(assignments).items()
    ]
    assert_same_rows(
        rank_stability(
            spark, write_tables(tmp_path, **{**messy, "assignments": assignments})
        ),
        expected,
    )
