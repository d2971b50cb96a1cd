"""Row-level views of history.

The inputs to these joins cannot be pre-aggregated. Outer joins are therefore written as an inner join
plus an anti join against distinct keys: rows for a skewed agent or assignment key can be split across
tasks in an inner join, but not on the right side of a left outer join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from matchdesk.functions.outcomes import confirmed_revenue, is_cancelled, is_confirmed
from matchdesk.functions.text import agent_name
from matchdesk.operators.relational import union_all
from matchdesk.operators.skew import Skew, hot_keys, join_to_parents

FACT_COLUMNS = (
    "assignment_id",
    "booking_id",
    "agent_id",
    "assigned_at",
    "communication_method",
    "lead_source",
    "destination",
    "launch_location",
    "booking_status",
    "total_revenue",
)


def join_assignments_to_bookings(
    assignments: DataFrame, bookings: DataFrame
) -> DataFrame:
    """Inner-join assignments to their bookings, one row per booking. Duplicate bookings are preserved."""
    return join_to_parents(
        bookings, assignments, "assignment_id", hot_keys(bookings, "assignment_id")
    )


def agent_history(
    agents: DataFrame, assignments: DataFrame, bookings: DataFrame
) -> DataFrame:
    """Return every agent's assignments with outcome flags, including unassigned agents and unbooked assignments."""
    unbooked = assignments.join(
        bookings.select("assignment_id").distinct(), "assignment_id", "left_anti"
    )
    unassigned = agents.join(
        assignments.select("agent_id").distinct(), "agent_id", "left_anti"
    ).select("agent_id")
    facts = union_all(
        [join_assignments_to_bookings(assignments, bookings), unbooked, unassigned]
    )
    joined = Skew.of(assignments, "agent_id").join(facts, agents, ["agent_id"])
    return joined.select(
        "agent_id",
        agent_name().alias("agent_name"),
        "assignment_id",
        "assigned_at",
        "booking_id",
        "booking_status",
        is_confirmed().alias("is_confirmed"),
        is_cancelled().alias("is_cancelled"),
        confirmed_revenue().alias("confirmed_revenue"),
    )
