"""Revenue model: predicts an agent's revenue from a converted customer.

The prediction is the destination's median sale amount, multiplied by a factor for each other request
dimension and by the agent's upselling factor. Medians and clipped ratios make it robust to placeholder
amounts and refunds.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchdesk.config import CONFIRMED, PROFILE_COLUMNS
from matchdesk.models.effects import (
    Term,
    add_effects,
    get_coefficients,
    fit_stages,
    build_effects_lookup,
)
from matchdesk.operators.relational import union_all
from matchdesk.operators.skew import NO_SKEW, Skew
from matchdesk.sources.scratch import materialize
from matchdesk.sources.store import StoredTable

REQUEST_TERMS = [
    Term(name, per_agent=False, prior=20)
    for name in PROFILE_COLUMNS
    if name != "destination"
]
UPSELL_TERM = Term(None, per_agent=True, prior=8)

# Unlike the other terms, this one stores amounts rather than log-factors.
_PRICE_TERM = Term("destination", per_agent=False, prior=0)
_MAX_RATIO = 3


def filter_confirmed_sales(assignment_bookings: DataFrame) -> DataFrame:
    """Return confirmed bookings with non-null revenue."""
    return assignment_bookings.filter(
        f"booking_status = '{CONFIRMED}' AND total_revenue IS NOT NULL"
    )


@dataclass(frozen=True)
class RevenueModel:
    """Fitted log-factors and median sale amount per destination. The null destination stores the global median."""

    effects: DataFrame

    @classmethod
    def fit(cls, assignment_bookings: DataFrame) -> RevenueModel:
        """Fit the model on confirmed sales in assignment-booking pairs. With no sales, every prediction is 0."""
        amounts = materialize(
            filter_confirmed_sales(assignment_bookings).selectExpr(
                "agent_id", *PROFILE_COLUMNS, "double(total_revenue) AS amount"
            )
        )
        prices = materialize(_approx_median_prices(amounts))
        ratios = (
            _with_price(amounts, prices)
            .filter("price > 0 AND amount > 0")
            .selectExpr(
                "*",
                f"ln(least(greatest(amount / price, 1 / {_MAX_RATIO}), {_MAX_RATIO})) AS log_ratio",
            )
        )
        factors = fit_stages(
            ratios.withColumn("log_factor", F.lit(0.0)),
            [[UPSELL_TERM], REQUEST_TERMS],
            "log_factor",
            gradient="log_ratio - log_factor",
            curvature="1",
        )
        return cls(materialize(union_all([factors, prices])))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> RevenueModel:
        return cls(StoredTable(spark, path).read())

    def save(self, path: str) -> None:
        StoredTable(self.effects.sparkSession, path).replace(self.effects)

    def with_request_value(self, df: DataFrame) -> DataFrame:
        """Add ``request_value``: the predicted revenue of a sale by an average agent."""
        priced = _with_price(df, self.effects).withColumn("log_factor", F.lit(0.0))
        adjusted = add_effects(
            priced,
            build_effects_lookup(self.effects, REQUEST_TERMS),
            REQUEST_TERMS,
            "log_factor",
        )
        return adjusted.selectExpr(
            *df.columns, "price * exp(log_factor) AS request_value"
        )

    def with_upselling(self, df: DataFrame, skew: Skew = NO_SKEW) -> DataFrame:
        """Add ``upselling``: the revenue multiplier for the row's agent."""
        adjusted = add_effects(
            df.withColumn("upselling", F.lit(0.0)),
            self.effects,
            [UPSELL_TERM],
            "upselling",
            skew,
        )
        return adjusted.withColumn("upselling", F.exp("upselling"))

    def predict(self, df: DataFrame, skew: Skew = NO_SKEW) -> DataFrame:
        """Add ``predicted_revenue`` to rows with an agent id and a profile, including ones unseen in training."""
        components = self.with_upselling(self.with_request_value(df), skew)
        return components.selectExpr(
            *df.columns, "request_value * upselling AS predicted_revenue"
        )


def _approx_median_prices(amounts: DataFrame) -> DataFrame:
    """Approximate medians with a histogram of 0.5%-wide bins, which stays small and is independent of row order."""
    bins = amounts.selectExpr(
        "explode(array_distinct(array(destination, NULL))) AS dimension_value",
        "sign(amount) * expm1(rint(log1p(abs(amount)) * 200) / 200) AS amount",
    )
    cumulative_shares = (
        bins.groupBy("dimension_value", "amount")
        .count()
        .selectExpr(
            "*",
            "sum(count) OVER (PARTITION BY dimension_value ORDER BY amount)"
            " / sum(count) OVER (PARTITION BY dimension_value) AS share_below",
        )
    )
    upper_half = cumulative_shares.filter("share_below >= 0.5").groupBy(
        "dimension_value"
    )
    return upper_half.agg(
        F.lit(_PRICE_TERM.name).alias("term"), F.min("amount").alias("effect")
    )


def _with_price(df: DataFrame, effects: DataFrame) -> DataFrame:
    global_median = (
        get_coefficients(effects, _PRICE_TERM)
        .filter("destination IS NULL")
        .select(F.max(_PRICE_TERM.name))
        .scalar()
    )
    priced = df.join(
        get_coefficients(build_effects_lookup(effects, [_PRICE_TERM]), _PRICE_TERM),
        "destination",
        "left",
    )
    return priced.select(
        *df.columns,
        F.coalesce(_PRICE_TERM.name, global_median, F.lit(0.0)).alias("price"),
    )
