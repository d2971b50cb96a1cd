"""Scoring model configuration and the customer request type."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import datetime


@dataclass(frozen=True)
class Dimension:
    """A customer attribute used to compare agents' historical performance.

    ``points`` maps each metric to its share of the sub-score's 100 points. An agent's metrics are
    normalised by the maximum across all agents for the same dimension value.
    """

    name: str
    component: str
    table: str
    points: Mapping[str, int]

    @property
    def score_column(self) -> str:
        return f"{self.component}_score"


# Metric weights for the four dimension scores and the baseline quality score.
DESTINATION = Dimension(
    "destination",
    "destination",
    "bookings",
    {"conversion_rate": 40, "avg_revenue": 30, "confirmed": 30},
)
COMMUNICATION = Dimension(
    "communication_method",
    "communication",
    "assignments",
    {"conversion_rate": 60, "confirmed": 40},
)
LEAD_SOURCE = Dimension(
    "lead_source",
    "lead_source",
    "assignments",
    {"conversion_rate": 50, "avg_revenue": 50},
)
LAUNCH_LOCATION = Dimension(
    "launch_location",
    "launch_location",
    "bookings",
    {"conversion_rate": 60, "confirmed": 40},
)
BASELINE_POINTS = {
    "rating": 30,
    "conversion_rate": 30,
    "avg_revenue": 25,
    "years_of_service": 15,
}

DIMENSIONS = (DESTINATION, COMMUNICATION, LEAD_SOURCE, LAUNCH_LOCATION)

# Pseudo-dimension under which an agent's totals are stored alongside the four dimensions.
OVERALL = "overall"

# Requests with equal values in these columns share a profile, and therefore a ranking.
PROFILE_COLUMNS = (
    "communication_method",
    "lead_source",
    "destination",
    "launch_location",
)

# Maps each of the five components of the final score to its column.
COMPONENT_SCORES = {
    **{d.component: d.score_column for d in DIMENSIONS},
    "baseline": "baseline_quality_score",
}
SCORE_COLUMNS = (*COMPONENT_SCORES.values(), "final_score")

# Booking statuses counted in the statistics, and allowed values for request fields.
CONFIRMED, CANCELLED = "Confirmed", "Cancelled"
PHONE_CALL, TEXT = "Phone Call", "Text"
ORGANIC, BOUGHT = "Organic", "Bought"


@dataclass(frozen=True)
class Weights:
    """Component weights for the final score, and the default dimension score for agents with no history."""

    destination: float = 0.25
    communication: float = 0.20
    lead_source: float = 0.15
    launch_location: float = 0.15
    baseline: float = 0.25
    default_score: float = 30.0


DEFAULT_WEIGHTS = Weights()


@dataclass(frozen=True)
class Request:
    """The five customer attributes available when an agent is assigned."""

    customer_name: str | None
    communication_method: str | None
    lead_source: str | None
    destination: str | None
    launch_location: str | None


# Fictional customer used as the default input for single-request jobs.
EXAMPLE_REQUEST = Request(
    "Ilvra Tessomek", PHONE_CALL, ORGANIC, "Mars", "Orvane Flats Spaceport"
)

# Default train/test cutoff: backtests and ML models train on earlier history and test on the rest.
HOLDOUT_START = datetime(2080, 7, 1)
