"""Every sub-score that a request can need, computed before any request is ranked.

A dimension's maxima depend only on the requested value, and the baseline depends on no request at
all. With the sub-scores at hand, scoring an agent for a request is four lookups and a weighted sum.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matchdesk.config import (
    DESTINATION,
    DIMENSIONS,
    OVERALL,
    PROFILE_COLUMNS,
    DEFAULT_WEIGHTS,
    Dimension,
    Weights,
)
from matchdesk.functions.text import agent_name
from matchdesk.operators.codes import NO_ENCODING, DictionaryEncoding
from matchdesk.operators.requests import distinct_profiles
from matchdesk.operators.scoring import (
    baseline_maxima,
    get_requested_values,
    compute_dimension_maxima,
    compute_dimension_scores,
    with_baseline_from_maxima,
    with_final_score,
)
from matchdesk.operators.skew import NO_SKEW, Skew
from matchdesk.operators.stats import snapshot
from matchdesk.operators.tallies import VALUE_KEY, stack_dimensions
from matchdesk.sources.scratch import (
    run_in_parallel,
    materialize,
    materialize_with_count,
    materialize_lookup,
)
from matchdesk.sources.tables import History, read_history, read_requests


@dataclass(frozen=True)
class Scorebook:
    """Unrounded sub-scores for a roster of ``size`` agents.

    ``scores`` has one row per dimension, value and agent id with history; every other combination
    takes the default. ``cards`` has one row per agent: name, tie-breakers, baseline and, for each
    dimension, the agent's own scores by value hash as ``<component>_scores``, and their low, mean and
    high as ``<component>_spread``. Its ``listings`` name the agent's destinations. A card grows with
    what its agent has tried, not with all values.

    A book that was built for given ``profiles`` covers only their values. Its cards are smaller and
    its spreads narrower, so a search prunes more.
    """

    cards: DataFrame
    scores: DataFrame
    size: int
    profiles: DataFrame | None

    @staticmethod
    def from_history(history: History, requests: DataFrame | None = None) -> Scorebook:
        """Score the base tables, for any request or only for the profiles in ``requests``."""
        stats, profiles = run_in_parallel(
            history.agents.sparkSession,
            lambda: materialize(snapshot(history)),
            lambda: (
                None if requests is None else materialize(distinct_profiles(requests))
            ),
        )
        return Scorebook.from_snapshot(stats, history.agents, profiles)

    @staticmethod
    def from_snapshot(
        stats: DataFrame, agents: DataFrame, profiles: DataFrame | None = None
    ) -> Scorebook:
        """Score a stored or materialised snapshot of this roster, for any request or only for distinct ``profiles``."""
        overall = agents.join(stats.filter(f"dimension = '{OVERALL}'"), "agent_id")
        needed = compute_dimension_maxima(stats)
        if profiles is not None:
            needed = needed.join(
                get_requested_values(profiles), list(VALUE_KEY), "left_semi"
            )
        maxima, best = run_in_parallel(
            stats.sparkSession,
            lambda: materialize_lookup(needed),
            baseline_maxima(overall).first,
        )
        constants = {
            name: F.lit(value).cast("double") for name, value in best.asDict().items()
        }
        roster = with_baseline_from_maxima(overall.withColumns(constants)).select(
            "agent_id",
            agent_name().alias("agent_name"),
            "rating",
            "years_of_service",
            "baseline_quality_score",
        )
        scores = compute_dimension_scores(stats, maxima)
        listings = f"collect_list(struct(dimension_value, score)) FILTER (WHERE dimension = '{DESTINATION.name}')"
        summaries = [
            *map(_score_summary, DIMENSIONS),
            *map(_score_map, DIMENSIONS),
            F.expr(f"{listings} AS listings"),
        ]
        earned = scores.filter("score IS NOT NULL").groupBy("agent_id").agg(*summaries)
        cards, size = materialize_with_count(roster.join(earned, "agent_id", "left"))
        return Scorebook(cards, scores, size, profiles)

    def cards_by_destination(self) -> DataFrame:
        """Each card once for every destination on which the agent earned a score, with that score."""
        return self.cards.selectExpr(
            "*", "inline(listings) AS (destination, destination_score)"
        )

    def with_known_values(self, profiles: DataFrame) -> DataFrame:
        """Add ``known`` to distinct profiles: the profile with nulls for values that nobody has a score on.

        Profiles with the same ``known`` give every agent the same score.
        """
        earned = (
            self.scores.filter("score IS NOT NULL")
            .selectExpr(*VALUE_KEY, "dimension_value AS value")
            .distinct()
        )
        values = profiles.select(*PROFILE_COLUMNS, stack_dimensions()).join(
            earned, list(VALUE_KEY), "left"
        )
        fields = (
            f"max(value) FILTER (WHERE dimension = '{name}') AS {name}"
            for name in PROFILE_COLUMNS
        )
        return values.groupBy(*PROFILE_COLUMNS).agg(
            F.expr(f"struct({', '.join(fields)}) AS known")
        )

    def look_up(self, pairs: DataFrame) -> DataFrame:
        """Add the four earned dimension scores, or nulls, to rows that hold a profile and a card."""
        earned = (
            f"{d.component}_scores[xxhash64({d.name})] AS {d.score_column}"
            for d in DIMENSIONS
        )
        used = (
            f"{d.component}_{suffix}"
            for d in DIMENSIONS
            for suffix in ("scores", "spread")
        )
        return pairs.selectExpr("*", *earned).drop(*used, "listings")

    def score(self, pairs: DataFrame, weights: Weights = DEFAULT_WEIGHTS) -> DataFrame:
        """Add all unrounded sub-scores and the rounded ``final_score`` to rows that hold a profile and a card."""
        return with_final_score(self.look_up(pairs), weights)

    def score_agents(
        self,
        pairs: DataFrame,
        weights: Weights = DEFAULT_WEIGHTS,
        busy: Skew = NO_SKEW,
        codes: DictionaryEncoding = NO_ENCODING,
    ) -> DataFrame:
        """Score rows that hold a profile and an ``agent_id``, spreading those of ``busy`` agents over the tasks.

        Rows of agents outside the roster are dropped. A profile held in ``codes`` is decoded after the join.
        """
        return self.score(
            codes.decode(busy.join(pairs, self.cards, ["agent_id"])), weights
        )

    def score_by_default(self, cards: DataFrame) -> DataFrame:
        """Score cards for a request on which their agents have no history."""
        return self.score(
            cards.selectExpr(
                "*", *(f"string(NULL) AS {column}" for column in PROFILE_COLUMNS)
            )
        ).drop(*PROFILE_COLUMNS)


def read_scorebook_and_requests(
    spark: SparkSession, data_dir: str
) -> tuple[Scorebook, DataFrame]:
    """The scorebook that the base tables in ``data_dir`` give for the requests there, and those requests."""
    requests = read_requests(spark, data_dir)
    return Scorebook.from_history(read_history(spark, data_dir), requests), requests


def _score_summary(dimension: Dimension) -> Column:
    own = f"FILTER (WHERE dimension = '{dimension.name}')"
    mean = f"sum(score * attempts) {own} / sum(attempts) {own}"
    return F.expr(
        f"struct(min(score) {own} AS low, {mean} AS mean, max(score) {own} AS high) AS {dimension.component}_spread"
    )


def _score_map(dimension: Dimension) -> Column:
    entries = f"collect_list(struct(xxhash64(dimension_value), score)) FILTER (WHERE dimension = '{dimension.name}')"
    return F.expr(f"map_from_entries({entries}) AS {dimension.component}_scores")
