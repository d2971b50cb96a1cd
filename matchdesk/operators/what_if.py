"""What-if analysis of the top-ranked agents under alternative weights or after changes to history."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import batched

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from matchdesk.config import COMPONENT_SCORES, PROFILE_COLUMNS, DEFAULT_WEIGHTS, Weights
from matchdesk.operators.relational import join_null_safe, number_rows, union_all
from matchdesk.operators.scorebook import Scorebook
from matchdesk.operators.scoring import ranking_order, ranks_before, explode_variants
from matchdesk.operators.shortlist import build_agent_search, get_top_agents
from matchdesk.sources.scratch import (
    run_in_parallel,
    materialize,
    materialize_with_aggregates,
)


def find_winners_by_weight_set(
    book: Scorebook,
    profiles: DataFrame,
    weight_sets: DataFrame,
    sets_per_pass: int = 32,
) -> DataFrame:
    """Return the top agent per profile and weight set, flagging whether the default weights select the same agent.

    Weight sets are configuration, so they are inlined in the query plan as literals, ``sets_per_pass`` at a time.
    """

    def find_winners(batch: Sequence[Row]) -> DataFrame:
        weight_variants = [DEFAULT_WEIGHTS, *map(_weights_from_row, batch)]
        set_ids = ", ".join(
            ["bigint(NULL)", *(f"{row.weight_set_id}L" for row in batch)]
        )
        top_agents = build_agent_search(book, weight_variants).top(
            explode_variants(profiles, len(weight_variants)), 1
        )
        default_winner_expr = f"min_by(agent_id, variant) OVER (PARTITION BY {', '.join(PROFILE_COLUMNS)})"
        return top_agents.selectExpr(
            f"array({set_ids})[variant] AS weight_set_id",
            *PROFILE_COLUMNS,
            "agent_id",
            "final_score",
            f"agent_id = {default_winner_expr} AS same_as_standard",
        ).filter("weight_set_id IS NOT NULL")

    batch_results = [
        find_winners(batch)
        for batch in batched(weight_sets.toLocalIterator(), sets_per_pass)
    ]
    return union_all(batch_results or [find_winners([])])


def _weights_from_row(row: Row) -> Weights:
    return Weights(
        **{name: float(row[f"{name}_weight"]) for name in COMPONENT_SCORES},
        default_score=row.default_score,
    )


def winner_changes(
    before: Scorebook, after: Scorebook, request_counts: DataFrame
) -> DataFrame:
    """Compare each profile's top agent across two scorebooks, including the previous winner's new rank."""

    def find_winners(book: Scorebook) -> DataFrame:
        return get_top_agents(book, request_counts.select(*PROFILE_COLUMNS), 1).select(
            *PROFILE_COLUMNS, "agent_id", "final_score"
        )

    old_winners, new_winners = run_in_parallel(
        request_counts.sparkSession,
        lambda: materialize(find_winners(before)),
        lambda: find_winners(after),
    )
    join_inputs = [
        old_winners.withColumnsRenamed(
            {"agent_id": "old_agent_id", "final_score": "old_final_score"}
        ),
        new_winners.withColumnsRenamed(
            {"agent_id": "new_agent_id", "final_score": "new_final_score"}
        ),
        compute_agent_ranks(after, old_winners).withColumnRenamed(
            "agent_rank", "old_agent_new_rank"
        ),
    ]
    for df in join_inputs:
        request_counts = join_null_safe(request_counts, df, PROFILE_COLUMNS, "left")
    return request_counts.selectExpr(
        "*", "NOT old_agent_id <=> new_agent_id AS winner_changed"
    )


def compute_agent_ranks(book: Scorebook, pairs: DataFrame) -> DataFrame:
    """Compute ``agent_rank`` for one given agent per profile by counting only the higher-ranked agents."""
    scored_pairs, score_stats = materialize_with_aggregates(
        book.score_agents(pairs.select(*PROFILE_COLUMNS, "agent_id")).selectExpr(
            *PROFILE_COLUMNS,
            "final_score AS bar",
            "struct(final_score, rating, years_of_service, agent_id) AS own",
        ),
        unscored="count(*) - count(bar)",
        lowest="coalesce(min(bar), 0)",
        highest="coalesce(max(bar), 0)",
    )
    candidates = build_agent_search(book).reaching(
        explode_variants(scored_pairs, 1), score_stats["lowest"], score_stats["highest"]
    )
    ranks = candidates.groupBy(*PROFILE_COLUMNS).agg(
        (F.count_if(ranks_before("own")) + 1).alias("agent_rank")
    )
    if not score_stats["unscored"]:
        return ranks
    # Agents with a null score rank last, in the same order for every profile.
    agents = book.cards.select(
        "agent_id", "baseline_quality_score", "rating", "years_of_service"
    )
    baseline_ranks = number_rows(
        agents, ranking_order("baseline_quality_score"), "agent_rank"
    )
    unscored = (
        scored_pairs.filter("bar IS NULL")
        .select(*PROFILE_COLUMNS, "own.agent_id")
        .join(baseline_ranks, "agent_id")
    )
    return ranks.unionByName(unscored.select(*ranks.columns))
