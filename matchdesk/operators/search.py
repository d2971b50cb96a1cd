"""Exact top-k agent search that prunes candidates instead of scoring every agent for every profile.

Agents are indexed in lists: one per destination, for agents with a destination-specific score, and
a general list of all agents, used as the fallback for other destinations. Each entry has

* ``promise``, the agent's estimated score for such a request, and
* ``ceiling``, an upper bound on that score, regardless of the request's other values.

Each profile first scores its seeds, the entries with the highest estimates in its two lists. The
k-th best score sets a threshold (``bar``), and only entries whose upper bound meets it are scored
after that. The estimate affects how much is pruned, never the result. This is the two-phase form of
the threshold algorithm (Cao and Wang, "Efficient top-k query calculation in distributed networks", 2004).

Lists are built per ``variant``, so that several scoring rules can be searched in one pass.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from matchdesk.config import PROFILE_COLUMNS
from matchdesk.operators.relational import join_null_safe
from matchdesk.operators.scoring import ranking_order
from matchdesk.sources.scratch import (
    materialize_with_aggregates,
    materialize_with_size_check,
)

# Extra seeds raise the threshold; the useful number grows with the square root of the agent count, up to this cap.
_MAX_SPARE_SEEDS = 400
_MAX_SEED_PARTITIONS = 32
_AGENTS_PER_LANE = 50_000
_NUM_BANDS = 8


@dataclass(frozen=True)
class AgentSearch:
    """Top-k search over ``entries``: variant, list_name (null for the general list), agent_id, promise and ceiling.

    Entries also include the tie-breakers and any other columns ``score`` reads. ``promise`` and ``ceiling``
    are null for an agent whose score is always null. ``score`` takes profiles joined to entries, and adds
    ``final_score`` and ``is_listed``, which indicates whether the agent is in the destination-specific list.
    """

    entries: DataFrame
    score: Callable[[DataFrame], DataFrame]
    agent_count: int

    def top(self, profiles: DataFrame, k: int, margin: float = 0.0) -> DataFrame:
        """Return the top ``k`` agents, with ``agent_rank``, for each distinct variant and profile in ``profiles``.

        A positive ``margin`` prunes agents who cannot exceed the threshold by that amount, so each
        score may be below the exact score at its rank by less than the margin.
        """
        if k < 1:
            raise ValueError(f"k must be at least 1, not {k}")
        # Allow for floating-point error, so an agent who is ahead by exactly the margin is not pruned.
        margin = max(0.0, margin - 1e-9)
        top_seeds, threshold_range = materialize_with_aggregates(
            _top_k_per_profile(self._score_once(self._with_seeds(profiles, k)), k),
            lowest=f"min(if(agent_rank = {k}, final_score + {margin}D, NULL))",
            highest=f"max(if(agent_rank = {k}, final_score + {margin}D, NULL))",
        )
        # If no profile has a non-null k-th score, the seeds already include every agent with a score.
        if threshold_range["lowest"] is None:
            return top_seeds
        thresholds = top_seeds.filter(f"agent_rank = {k}").selectExpr(
            *profiles.columns, f"final_score + {margin}D AS bar"
        )
        candidates = self._narrowed_to(thresholds).reaching(
            thresholds, **threshold_range
        )
        if margin:
            # The second phase only returns seeds that meet the threshold; add back those the margin excluded.
            seeds_with_threshold = top_seeds.withColumn(
                "bar", F.min("final_score").over(_profile_window()) + margin
            )
            candidates = candidates.unionByName(
                seeds_with_threshold.filter("final_score < bar").drop("agent_rank")
            )
        return _top_k_per_profile(candidates.drop("bar"), k)

    def reaching(
        self, thresholds: DataFrame, lowest: float, highest: float
    ) -> DataFrame:
        """Return every agent who scores at least ``bar``, for each row of ``thresholds``.

        Thresholds must lie between ``lowest`` and ``highest``. That range is split into bands, which turns
        ``ceiling >= bar`` into an equi-join. Salting spreads each band's agents over several tasks.
        """
        band_width = (highest - lowest) / _NUM_BANDS or 1.0
        num_salts = max(1, math.ceil(self.agent_count / _AGENTS_PER_LANE))

        def band_sql(score_column: str) -> str:
            return f"int(least(({score_column} - {lowest!r}D) / {band_width!r}D, {_NUM_BANDS}))"

        entries = self.entries.filter(f"ceiling >= {lowest!r}D").selectExpr(
            "*",
            f"{band_sql('ceiling')} * {num_salts} + pmod(hash(agent_id), {num_salts}) AS slot",
        )
        probes = _explode_list_names(thresholds.filter("bar IS NOT NULL")).selectExpr(
            "*",
            f"explode(sequence({band_sql('bar')} * {num_salts}, {(_NUM_BANDS + 1) * num_salts - 1})) AS slot",
        )
        candidates = join_null_safe(
            probes, entries, ["variant", "list_name", "slot"]
        ).filter("ceiling >= bar")
        return self._score_once(candidates.drop("slot")).filter("final_score >= bar")

    def _narrowed_to(self, thresholds: DataFrame) -> AgentSearch:
        """Prune entries whose upper bound is below their list's minimum threshold, to avoid shuffling them.

        This needs one threshold per requested destination and variant, and is skipped if they are too large to broadcast.
        """
        keys = ["variant", "list_name"]
        min_thresholds, is_small = materialize_with_size_check(
            _explode_list_names(thresholds)
            .groupBy(*keys)
            .agg(F.min("bar").alias("list_bar"))
        )
        if not is_small:
            return self
        entries = join_null_safe(
            self.entries, F.broadcast(min_thresholds), keys
        ).filter("ceiling >= list_bar")
        return replace(self, entries=entries.drop("list_bar"))

    def _with_seeds(self, profiles: DataFrame, k: int) -> DataFrame:
        """Join profiles to their lists' top entries by estimated score, salting to spread each list's profiles."""
        estimate_window = Window.partitionBy("list_name", "variant").orderBy(
            *ranking_order("promise")
        )
        seed_count = k + min(_MAX_SPARE_SEEDS, math.isqrt(self.agent_count) // 2)
        seeds = self.entries.withColumn(
            "place", F.row_number().over(estimate_window)
        ).filter(f"place <= {seed_count}")
        num_salts = min(
            _MAX_SEED_PARTITIONS, profiles.sparkSession.sparkContext.defaultParallelism
        )
        probes = _explode_list_names(profiles).selectExpr(
            "*", f"pmod(hash({', '.join(PROFILE_COLUMNS)}), {num_salts}) AS lane"
        )
        replicated_seeds = seeds.selectExpr(
            "*", f"explode(sequence(0, {num_salts - 1})) AS lane"
        )
        return join_null_safe(
            probes, replicated_seeds.hint("merge"), ["variant", "list_name", "lane"]
        ).drop("place", "lane")

    def _score_once(self, candidates: DataFrame) -> DataFrame:
        """Score candidates, dropping the duplicate general entry of agents in the destination-specific list."""
        scored = self.score(candidates).filter("is_listed = (list_name IS NOT NULL)")
        return scored.drop("is_listed", "list_name", "promise", "ceiling")


def _explode_list_names(profiles: DataFrame) -> DataFrame:
    return profiles.selectExpr(
        "*", "explode(array_distinct(array(destination, NULL))) AS list_name"
    )


def _profile_window() -> WindowSpec:
    return Window.partitionBy(*PROFILE_COLUMNS, "variant")


def _top_k_per_profile(scored: DataFrame, k: int) -> DataFrame:
    """Return the top ``k`` agents per profile. Spark applies the limit in each task before the shuffle."""
    ranked = scored.withColumn(
        "agent_rank", F.row_number().over(_profile_window().orderBy(*ranking_order()))
    )
    return ranked.filter(f"agent_rank <= {k}").withColumn(
        "agent_rank", F.expr("bigint(agent_rank)")
    )
