"""Pure-Python reference implementation of the scoring model, using exact fractions to verify the Spark jobs."""

from __future__ import annotations

import math
from collections import defaultdict
from fractions import Fraction

PROFILE = ("communication_method", "lead_source", "destination", "launch_location")

# Per dimension: its weight in percent, and the weights of conversion rate, average revenue and confirmed count.
FORMULAS = {
    "destination": (25, (40, 30, 30)),
    "communication_method": (20, (60, 0, 40)),
    "lead_source": (15, (50, 50, 0)),
    "launch_location": (15, (60, 0, 40)),
}


def round_half_up(value: Fraction) -> Fraction:
    return Fraction(math.floor(value * 100 + Fraction(1, 2)), 100)


def profile_of(row: dict) -> tuple:
    return tuple(row.get(column) for column in PROFILE)


def deduplicate_by_request_id(requests: list[dict]) -> list[dict]:
    return list({request["request_id"]: request for request in requests}.values())


def join_bookings_to_assignments(tables: dict) -> list[dict]:
    assignments = {row["assignment_id"]: row for row in tables["assignments"]}
    return [
        {**assignments[row["assignment_id"]], **row}
        for row in tables["bookings"]
        if row["assignment_id"] in assignments
    ]


def compute_measures(attempts: list[dict]) -> tuple[Fraction, Fraction, Fraction]:
    """Return the conversion rate, average revenue and confirmed count."""
    confirmed = [row for row in attempts if row.get("booking_status") == "Confirmed"]
    revenues = [
        Fraction(row["total_revenue"])
        for row in confirmed
        if row.get("total_revenue") is not None
    ]
    rate = round_half_up(Fraction(100 * len(confirmed), len(attempts) or 1))
    return (
        rate,
        sum(revenues, Fraction()) / (len(revenues) or 1),
        Fraction(len(confirmed)),
    )


class ReferenceScorer:
    def __init__(self, tables: dict):
        self.agents = tables["agents"]
        joined_rows = join_bookings_to_assignments(tables)
        self.earned = {
            dimension: self._dimension_scores(joined_rows, dimension)
            for dimension in FORMULAS
        }

        booked_ids = {row["assignment_id"] for row in joined_rows}
        attempts = joined_rows + [
            row
            for row in tables["assignments"]
            if row["assignment_id"] not in booked_ids
        ]
        overall = {
            a["agent_id"]: compute_measures(
                [r for r in attempts if r["agent_id"] == a["agent_id"]]
            )
            for a in self.agents
        }
        max_rate, max_revenue = (
            max([1, *(measures[i] for measures in overall.values())]) for i in (0, 1)
        )
        max_rating, max_years = (
            max(
                (agent[column] for agent in self.agents if agent[column] is not None),
                default=0,
            )
            for column in ("rating", "years_of_service")
        )
        self.baselines = {
            agent["agent_id"]: 30
            * Fraction(str(agent["rating"]))
            / Fraction(str(max_rating))
            + 30 * overall[agent["agent_id"]][0] / max_rate
            + 25 * overall[agent["agent_id"]][1] / max_revenue
            + 15 * Fraction(agent["years_of_service"], max_years)
            for agent in self.agents
            if max_rating
            and max_years
            and None not in (agent["rating"], agent["years_of_service"])
        }

    @staticmethod
    def _dimension_scores(joined_rows: list[dict], dimension: str) -> dict:
        groups = defaultdict(lambda: defaultdict(list))
        scores = {}
        for row in joined_rows:
            if row.get(dimension) is not None:
                groups[row[dimension]][row["agent_id"]].append(row)
        for value, rows_by_agent in groups.items():
            measures = {
                agent_id: compute_measures(rows)
                for agent_id, rows in rows_by_agent.items()
            }
            maxima = [max(column) for column in zip(*measures.values())]
            weights = [
                (i, weight) for i, weight in enumerate(FORMULAS[dimension][1]) if weight
            ]
            if all(maxima[i] for i, _ in weights):
                for agent_id in measures:
                    scores[value, agent_id] = sum(
                        weight * measures[agent_id][i] / maxima[i]
                        for i, weight in weights
                    )
        return scores

    def score(self, profile: tuple, agent_id: int) -> float | None:
        if agent_id not in self.baselines:
            return None
        weighted_sum = sum(
            FORMULAS[d][0] * self.earned[d].get((value, agent_id), 30)
            for d, value in zip(PROFILE, profile)
        )
        return float(
            round_half_up((weighted_sum + 25 * self.baselines[agent_id]) / 100)
        )

    def ranking(self, profile: tuple) -> list[dict]:
        def sort_key(agent: dict) -> list:
            keys = (
                self.score(profile, agent["agent_id"]),
                agent["rating"],
                agent["years_of_service"],
            )
            return [
                *(math.inf if key is None else -key for key in keys),
                agent["agent_id"],
            ]

        return [
            dict(
                agent_id=agent["agent_id"],
                agent_rank=rank,
                final_score=self.score(profile, agent["agent_id"]),
            )
            for rank, agent in enumerate(sorted(self.agents, key=sort_key), start=1)
        ]
