"""Management reports built from the same history that is used for scoring."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchdesk.config import CONFIRMED, PROFILE_COLUMNS
from matchdesk.functions.arithmetic import percentage
from matchdesk.functions.times import month_start
from matchdesk.operators.facts import join_assignments_to_bookings
from matchdesk.operators.skew import join_lookup
from matchdesk.operators.stats import aggregate_roster_metrics
from matchdesk.operators.tallies import (
    compute_assignment_metrics,
    compute_profile_metrics,
    sum_measures,
    total,
    with_rates,
)
from matchdesk.sources.scratch import materialize
from matchdesk.sources.tables import History

_REVENUE = "cast(revenue AS decimal(22, 2)) AS revenue"
_IS_SALE = f"booking_status = '{CONFIRMED}' AND total_revenue IS NOT NULL"


def monthly_trend(history: History) -> DataFrame:
    """Aggregate metrics by agent and assignment month, with a rolling three-month conversion rate."""
    dated_assignments = history.assignments.filter("assigned_at IS NOT NULL")
    metrics = compute_assignment_metrics(
        dated_assignments, history.bookings, keep_unbooked=True
    )
    monthly_totals = total(
        metrics, "agent_id", month_start("assigned_at").alias("month_start")
    )
    rolling_window = "(PARTITION BY agent_id ORDER BY year(month_start) * 12 + month(month_start) RANGE 2 PRECEDING)"
    rolling_totals = monthly_totals.join(
        history.agents.select("agent_id"), "agent_id"
    ).selectExpr(
        "*",
        f"sum(confirmed) OVER {rolling_window} AS recent_confirmed",
        f"sum(attempts) OVER {rolling_window} AS recent",
    )
    return (
        with_rates(rolling_totals)
        .withColumn("trailing_rate", percentage("recent_confirmed", "recent"))
        .selectExpr(
            "agent_id",
            "month_start",
            "attempts AS total_assignments",
            "confirmed",
            _REVENUE,
            "conversion_rate",
            "trailing_rate",
        )
    )


def team_totals(history: History) -> DataFrame:
    """Roll up agent metrics to the team (manager within department), department and company levels."""
    totals = (
        aggregate_roster_metrics(history)
        .rollup("department_name", "manager_name")
        .agg(
            F.expr(
                "CASE grouping_id() WHEN 0 THEN 'team' WHEN 1 THEN 'department' ELSE 'company' END AS level"
            ),
            F.count("*").alias("agent_count"),
            F.avg("rating").alias("avg_rating"),
            *sum_measures(),
        )
    )
    return with_rates(totals).selectExpr(
        "level",
        "department_name",
        "manager_name",
        "agent_count",
        "attempts AS total_assignments",
        "confirmed",
        "cancelled",
        "conversion_rate",
        _REVENUE,
        "avg_rating",
    )


def profile_cube(assignments: DataFrame, bookings: DataFrame) -> DataFrame:
    """Aggregate metrics for every subset of the dimensions. Facts are pre-aggregated by profile before the cube."""
    profile_totals = total(
        compute_profile_metrics(assignments, bookings), *PROFILE_COLUMNS
    )
    cube = profile_totals.cube(*PROFILE_COLUMNS).agg(
        F.grouping_id().cast("int").alias("rolled_up"), *sum_measures()
    )
    return with_rates(cube).selectExpr(
        "rolled_up",
        *PROFILE_COLUMNS,
        "attempts",
        "confirmed",
        "conversion_rate",
        _REVENUE,
    )


def package_sales(history: History) -> DataFrame:
    """Aggregate sales by agent and package, with expected revenue based on each destination's average sale."""
    keys = ["destination", "package_name"]
    sales = compute_assignment_metrics(
        history.assignments, history.bookings.filter(_IS_SALE), keys
    )
    sales_totals = materialize(total(sales, "agent_id", *keys))
    destination_averages = sales_totals.groupBy("destination").agg(
        F.expr("double(sum(revenue)) / sum(sales) AS norm")
    )
    package_totals = (
        join_lookup(sales_totals, destination_averages, ["destination"])
        .join(history.agents.select("agent_id"), "agent_id")
        .groupBy("agent_id", "package_name")
        .agg(
            *sum_measures(["sales", "revenue"]),
            F.expr("sum(sales * norm) AS norm_revenue"),
        )
    )
    return package_totals.selectExpr(
        "agent_id",
        "package_name",
        "sales AS sale_count",
        "sales / sum(sales) OVER (PARTITION BY agent_id) AS package_share",
        _REVENUE,
        "norm_revenue",
    )


def revenue_quantiles(
    assignments: DataFrame, bookings: DataFrame, accuracy: int = 2000
) -> DataFrame:
    """Estimate p50, p90 and p99 sale revenue by destination and lead source, with rank error up to ``1 / accuracy``."""
    aggregated = (
        join_assignments_to_bookings(assignments, bookings.filter(_IS_SALE))
        .groupBy("destination", "lead_source")
        .agg(
            F.count("*").alias("amount_count"),
            F.expr(
                f"percentile_approx(total_revenue, array(0.5, 0.9, 0.99), {accuracy}) AS quantiles"
            ),
        )
    )
    quantile_exprs = (
        f"quantiles[{i}] AS {name}" for i, name in enumerate(["p50", "p90", "p99"])
    )
    return aggregated.selectExpr(
        "destination", "lead_source", "amount_count", *quantile_exprs
    )


def customer_reach(
    agents: DataFrame, assignments: DataFrame, precision: int = 14
) -> DataFrame:
    """Estimate distinct customers per agent, department and company, with a standard error of about 0.8%.

    Scans assignments once to build a HyperLogLog sketch per agent, then merges the sketches in a rollup.
    """
    sketches = (
        assignments.filter("customer_name != ''")
        .groupBy("agent_id")
        .agg(
            F.count("*").alias("assignment_count"),
            F.hll_sketch_agg("customer_name", precision).alias("sketch"),
        )
    )
    return (
        sketches.join(agents.select("agent_id", "department_name"), "agent_id")
        .rollup("department_name", "agent_id")
        .agg(
            F.expr(
                "CASE grouping_id() WHEN 0 THEN 'agent' WHEN 1 THEN 'department' ELSE 'company' END AS level"
            ),
            F.sum("assignment_count").alias("assignment_count"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("customers"),
        )
        .select("level", "department_name", "agent_id", "assignment_count", "customers")
    )
