"""The five sets of agent statistics: overall, and by each of the four dimensions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StructType

from matchdesk.config import (
    COMMUNICATION,
    DESTINATION,
    LAUNCH_LOCATION,
    LEAD_SOURCE,
    OVERALL,
    Dimension,
)
from matchdesk.operators.relational import union_all
from matchdesk.operators.tallies import (
    MEASURES,
    REVENUE_TOTAL_TYPE,
    STATS_KEY,
    compute_assignment_metrics,
    booking_columns,
    compute_dimension_metrics,
    sum_measures,
    total,
    with_rates,
)
from matchdesk.schemas import ID, TEXT, struct
from matchdesk.sources.tables import History

OVERALL_STATS_COLUMNS = (
    "total_assignments",
    "confirmed",
    "cancelled",
    "conversion_rate",
    "avg_revenue",
)

SNAPSHOT_SCHEMA = struct(
    dimension=TEXT,
    dimension_value=TEXT,
    agent_id=ID,
    attempts=LongType(),
    confirmed=LongType(),
    cancelled=LongType(),
    conversion_rate=DoubleType(),
    avg_revenue=DoubleType(),
)

# A stored snapshot also keeps the exact sums behind its averages, so that deltas can be applied incrementally.
SNAPSHOT_ROWS_SCHEMA = StructType(
    [*SNAPSHOT_SCHEMA, *struct(sales=LongType(), revenue=REVENUE_TOTAL_TYPE)]
)
UNLISTED = "unlisted"

# Names of the views that expose the statistics to SQL users.
OVERALL_VIEW = "v_agent_overall_stats"
DIMENSION_VIEWS = {
    "v_agent_destination_stats": DESTINATION,
    "v_agent_comm_stats": COMMUNICATION,
    "v_agent_lead_stats": LEAD_SOURCE,
    "v_agent_location_stats": LAUNCH_LOCATION,
}


def aggregate_roster_metrics(history: History) -> DataFrame:
    """Return each agent's row with metrics summed over their assignments, or zeros if they have none."""
    metrics = total(
        compute_assignment_metrics(
            history.assignments, history.bookings, keep_unbooked=True
        ),
        "agent_id",
    )
    return history.agents.join(metrics, "agent_id", "left").fillna(0, list(MEASURES))


def overall_stats(history: History) -> DataFrame:
    """Compute one row per agent. Unlike the dimension rates, this rate counts unbooked assignments as failures."""
    stats = with_rates(aggregate_roster_metrics(history)).withColumnRenamed(
        "attempts", "total_assignments"
    )
    return stats.select(
        "agent_id",
        "first_name",
        "last_name",
        "rating",
        "years_of_service",
        *OVERALL_STATS_COLUMNS,
    )


def dimension_stats(
    assignments: DataFrame, bookings: DataFrame, dimension: Dimension
) -> DataFrame:
    """Compute one row per agent id and value of ``dimension``, with average revenue if the score uses it.

    Agent ids are not checked against the roster: null and unknown ids form groups, as do null dimension values.
    """
    metrics = compute_assignment_metrics(
        assignments, bookings, booking_columns([dimension])
    )
    revenue_columns = ["avg_revenue"] if "avg_revenue" in dimension.points else []
    return with_rates(total(metrics, "agent_id", dimension.name)).select(
        "agent_id",
        dimension.name,
        "attempts",
        "confirmed",
        "conversion_rate",
        *revenue_columns,
    )


def compute_all_dimension_stats(
    assignments: DataFrame, bookings: DataFrame
) -> DataFrame:
    """Compute the metrics and rates of all four dimensions in one long-format table."""
    return with_rates(
        total(
            compute_dimension_metrics(assignments, bookings, with_overall=False),
            *STATS_KEY,
        )
    )


def build_snapshot_rows(metrics: DataFrame, agents: DataFrame) -> DataFrame:
    """Aggregate dimension metrics, or existing snapshot rows plus deltas, into rows of ``SNAPSHOT_ROWS_SCHEMA``.

    Every agent on the roster gets an overall row. Totals for other ids are kept as ``UNLISTED``
    instead, in case they are added to the roster later.
    """
    roster = agents.selectExpr(
        f"'{OVERALL}' AS dimension", "agent_id", "true AS on_roster"
    )
    relabelled = metrics.withColumn(
        "dimension", F.expr(f"if(dimension = '{UNLISTED}', '{OVERALL}', dimension)")
    )
    totals = (
        union_all([relabelled, roster])
        .groupBy(*STATS_KEY)
        .agg(*sum_measures(), F.max("on_roster").alias("on_roster"))
    )
    dimension_expr = F.expr(
        f"if(dimension = '{OVERALL}' AND on_roster IS NULL, '{UNLISTED}', dimension)"
    )
    rows = totals.filter("attempts > 0 OR on_roster").withColumn(
        "dimension", dimension_expr
    )
    return with_rates(rows).select(*SNAPSHOT_ROWS_SCHEMA.names)


def select_public_stats(rows: DataFrame) -> DataFrame:
    """Select a snapshot's statistics, dropping the rows and columns kept only for incremental updates."""
    return rows.filter(f"dimension != '{UNLISTED}'").select(*SNAPSHOT_SCHEMA.names)


def build_snapshot_from_metrics(metrics: DataFrame, agents: DataFrame) -> DataFrame:
    """Build the public statistics from dimension metrics for the given roster."""
    return select_public_stats(build_snapshot_rows(metrics, agents))


def build_snapshot_rows_from_history(history: History) -> DataFrame:
    """Build snapshot rows in a single pass over the base tables."""
    return build_snapshot_rows(
        compute_dimension_metrics(history.assignments, history.bookings), history.agents
    )


def snapshot(history: History) -> DataFrame:
    """Return all five sets of statistics in one long-format table."""
    return select_public_stats(build_snapshot_rows_from_history(history))


def register_views(history: History) -> list[str]:
    """Create or replace the five statistics views in the session, and return their names."""
    overall_stats(history).createOrReplaceTempView(OVERALL_VIEW)
    for name, dimension in DIMENSION_VIEWS.items():
        dimension_stats(
            history.assignments, history.bookings, dimension
        ).createOrReplaceTempView(name)
    return [OVERALL_VIEW, *DIMENSION_VIEWS]


def describe_view(view: DataFrame, name: str) -> DataFrame:
    """Return a one-row summary of a statistics view."""
    attempts_column = "total_assignments" if name == OVERALL_VIEW else "attempts"
    return view.selectExpr(
        f"'{name}' AS view_name",
        "count(*) AS row_count",
        f"coalesce(sum({attempts_column}), 0) AS attempts",
        "coalesce(sum(confirmed), 0) AS confirmed",
        "max(conversion_rate) AS max_conversion_rate",
    )
