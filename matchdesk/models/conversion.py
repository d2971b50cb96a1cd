"""Predict an agent's conversion probability for a given customer profile.

The log-odds are the sum of the company base rate, a trend in rating and tenure, a main effect for each
request dimension, the agent's skill effect, and interactions between the agent and request dimensions.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchdesk.config import PROFILE_COLUMNS
from matchdesk.models.effects import (
    Term,
    add_effects,
    fit_stages,
    build_effects_lookup,
    sum_effects,
)
from matchdesk.operators.grid import with_every_agent
from matchdesk.operators.relational import union_all
from matchdesk.operators.skew import NO_SKEW, Skew
from matchdesk.operators.tallies import sum_measures
from matchdesk.sources.scratch import materialize, materialize_with_aggregates
from matchdesk.sources.store import StoredTable

REQUEST_TERMS = [
    Term(dimension, per_agent=False, prior=4) for dimension in PROFILE_COLUMNS
]
SKILL_TERM = Term(None, per_agent=True, prior=4)
INTERACTION_TERMS = [
    Term(name, per_agent=True, prior=5)
    for name in ("destination", "communication_method", "lead_source")
]

_INTERCEPT = "intercept"
# Bounded, centered agent features. Missing values are imputed as average (0).
_AGENT_FEATURE_EXPRS = [
    "coalesce(tanh((rating - 4) / 2), 0)",
    "coalesce(tanh(years_of_service / 10) - 0.5, 0)",
]


def probability(log_odds: str) -> str:
    """Return a SQL sigmoid expression, clamping ``log_odds`` so the result is strictly between 0 and 1."""
    return f"(1 / (1 + exp(-least(greatest({log_odds}, -30), 30))))"


@dataclass(frozen=True)
class ConversionModel:
    """A logistic conversion model with an intercept in log-odds and a table of all other coefficients."""

    intercept: float
    effects: DataFrame

    @classmethod
    def fit(
        cls,
        profile_stats: DataFrame,
        agents: DataFrame,
        dimensions: Sequence[str] = PROFILE_COLUMNS,
    ) -> ConversionModel:
        """Fit on per-profile aggregates using only ``dimensions``. With empty input, every probability is 0.5."""
        counts, totals = materialize_with_aggregates(
            profile_stats.groupBy("agent_id", *dimensions).agg(
                *sum_measures(["attempts", "confirmed"])
            ),
            intercept="coalesce(ln((sum(confirmed) + 0.5D) / (sum(attempts - confirmed) + 0.5D)), 0)",
        )
        request_terms, interaction_terms = (
            [term for term in terms if term.dimension in dimensions]
            for terms in (REQUEST_TERMS, INTERACTION_TERMS)
        )
        probability_expr = probability("log_odds")
        effects = fit_stages(
            counts.withColumn("log_odds", F.lit(totals["intercept"])),
            [request_terms, [SKILL_TERM], request_terms, interaction_terms],
            "log_odds",
            gradient=f"confirmed - attempts * {probability_expr}",
            curvature=f"attempts * {probability_expr} * (1 - {probability_expr})",
        )
        return cls(
            totals["intercept"],
            materialize(
                _with_feature_priors(effects, counts, agents, totals["intercept"])
            ),
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> ConversionModel:
        effects = StoredTable(spark, path).read()
        return cls(
            effects.filter(f"term = '{_INTERCEPT}'").first().effect,
            effects.filter(f"term != '{_INTERCEPT}'"),
        )

    def save(self, path: str) -> None:
        spark = self.effects.sparkSession
        intercept_df = spark.range(1).select(
            F.lit(_INTERCEPT).alias("term"), F.lit(self.intercept).alias("effect")
        )
        StoredTable(spark, path).replace(union_all([self.effects, intercept_df]))

    def with_request_odds(self, df: DataFrame) -> DataFrame:
        """Add ``log_odds`` for an average agent, using the dimensions present in ``df``."""
        terms = [term for term in REQUEST_TERMS if term.dimension in df.columns]
        baseline_df = df.withColumn("log_odds", F.lit(self.intercept))
        return add_effects(
            baseline_df, build_effects_lookup(self.effects, terms), terms, "log_odds"
        )

    def with_agent_chance(self, df: DataFrame, agent_skew: Skew = NO_SKEW) -> DataFrame:
        """Add ``probability`` to the output of :meth:`with_request_odds`, which must include ``agent_id``."""
        terms = [
            SKILL_TERM,
            *(term for term in INTERACTION_TERMS if term.dimension in df.columns),
        ]
        baseline_df = df.withColumn("probability", F.col("log_odds"))
        adjusted_df = add_effects(
            baseline_df, self.effects, terms, "probability", agent_skew
        )
        return adjusted_df.withColumn("probability", F.expr(probability("probability")))

    def predict(self, df: DataFrame, agent_skew: Skew = NO_SKEW) -> DataFrame:
        """Add ``probability`` from ``agent_id`` and the dimension columns. Unseen agents and values are allowed."""
        return self.with_agent_chance(self.with_request_odds(df), agent_skew).drop(
            "log_odds"
        )


def _with_feature_priors(
    effects: DataFrame, counts: DataFrame, agents: DataFrame, intercept: float
) -> DataFrame:
    """Shrink each agent's skill effect towards that of agents with similar rating and tenure, rather than 0."""
    variance = float(np.exp(-intercept) / (1 + np.exp(-intercept)) ** 2)
    credibility_weights = counts.groupBy("agent_id").agg(
        F.expr(
            f"sum(attempts) / (sum(attempts) + {SKILL_TERM.prior / variance}D) AS trust"
        )
    )
    skill_effects = effects.filter(f"term = '{SKILL_TERM.name}'").select(
        "agent_id", "effect"
    )
    agent_features = materialize(
        agents.selectExpr(
            "agent_id", f"array(1D, {', '.join(_AGENT_FEATURE_EXPRS)}) AS traits"
        )
        .join(credibility_weights.join(skill_effects, "agent_id"), "agent_id", "left")
        .fillna(0, ["trust", "effect"])
    )
    # Ridge regression of the unshrunk skill effects on the agent features, weighted by credibility (``trust``).
    num_features = len(_AGENT_FEATURE_EXPRS) + 1
    xtx_exprs = [
        f"trust * traits[{i}] * traits[{j}]"
        for i in range(num_features)
        for j in range(num_features)
    ]
    xty_exprs = [f"effect * traits[{i}]" for i in range(num_features)]
    moments = np.array(
        agent_features.selectExpr(
            *(f"coalesce(sum({expr}), 0)" for expr in xtx_exprs + xty_exprs)
        ).first()
    )
    slopes = np.linalg.solve(
        moments[:-num_features].reshape(num_features, num_features)
        + np.eye(num_features),
        moments[-num_features:],
    )
    prior_mean_expr = " + ".join(
        f"{float(slope)!r}D * traits[{i}]" for i, slope in enumerate(slopes)
    )
    adjustments = agent_features.selectExpr(
        f"'{SKILL_TERM.name}' AS term",
        "agent_id",
        f"(1 - trust) * ({prior_mean_expr}) AS effect",
    )
    return sum_effects([effects, adjustments])


def predict_destination_affinities(
    profile_stats: DataFrame, agents: DataFrame
) -> DataFrame:
    """Predict each agent's conversion rate for every destination in ``profile_stats``, including unobserved pairs."""
    counts = materialize(
        profile_stats.groupBy("agent_id", "destination").agg(
            *sum_measures(["attempts", "confirmed"])
        )
    )
    destinations = (
        counts.filter("destination IS NOT NULL").select("destination").distinct()
    )
    pairs = with_every_agent(destinations, agents.select("agent_id"), agents.count())
    predictions = ConversionModel.fit(counts, agents, ["destination"]).predict(pairs)
    return predictions.join(counts, ["agent_id", "destination"], "left").selectExpr(
        "agent_id",
        "destination",
        "coalesce(attempts, 0) AS training_attempts",
        "probability AS predicted_rate",
    )
