"""Synthetic input tables for the tests. All people, places and malformed script lines are fictional."""

from __future__ import annotations

import random
from datetime import datetime, timedelta
from decimal import Decimal

from matchdesk.config import COMPONENT_SCORES
from matchdesk.schemas import BASE_TABLES

METHODS = ["Phone Call"] * 5 + ["Text"] * 5 + ["phone call", "", None]
SOURCES = ["Organic"] * 5 + ["Bought"] * 5 + [" Bought", None]
DESTINATIONS = (
    ["Mars"] * 8
    + ["Moon"] * 4
    + ["Márs", "Márs", "mars ", "Nowhere", "Gratis", "Refund", None]
)
LOCATIONS = (
    ["Orvane Flats Spaceport"] * 5
    + ["Pad 'B', East"] * 3
    + ["PAD  'B', EAST", "", None]
)
STATUSES = (
    ["Confirmed"] * 6
    + ["Cancelled"] * 3
    + ["Pending", "CONFIRMED", "Confírmed", "Confirmed ", None]
)
CUSTOMERS = ["Unknown Caller"] * 5 + [
    "Ana",
    "ana",
    "Bo O'Neil",
    "李",
    "n" * 100,
    "",
    " ",
    None,
]


def golden_tables() -> dict[str, list[dict]]:
    """Return a golden dataset of five agents and nine assignments, small enough to score by hand."""
    agents = [(1, 10, 5.0), (2, 5, 4.0), (3, 20, 4.5), (4, 2, 3.5), (5, 2, 3.5)]
    history = [
        (1, 1, "Phone Call", "Organic", "Confirmed", "Mars", "A", 100),
        (2, 1, "Phone Call", "Organic", "Confirmed", "Mars", "A", 200),
        (3, 1, "Text", "Bought", "Cancelled", "Mars", "B", 500),
        (4, 1, "Text", "Organic", None, None, None, None),
        (5, 2, "Phone Call", "Organic", "Confirmed", "Mars", "B", 300),
        (6, 2, "Phone Call", "Bought", "Pending", "Europa", "A", None),
        (7, 2, "Text", "Bought", "Confirmed", "Venus", "A", 120),
        (8, 3, "Phone Call", "Organic", "Cancelled", "Mars", "A", 400),
        (9, 3, "Text", "Bought", "Cancelled", "Europa", "B", 250),
    ]
    return {
        "agents": [
            dict(
                agent_id=agent_id,
                first_name="Agent",
                last_name=str(agent_id),
                years_of_service=years,
                rating=rating,
            )
            for agent_id, years, rating in agents
        ],
        "assignments": [
            dict(
                assignment_id=key,
                agent_id=agent_id,
                communication_method=method,
                lead_source=source,
            )
            for key, agent_id, method, source, *_ in history
        ],
        "bookings": [
            dict(
                booking_id=key,
                assignment_id=key,
                booking_status=status,
                destination=destination,
                launch_location=location,
                total_revenue=revenue and Decimal(revenue),
            )
            for key, _, _, _, status, destination, location, revenue in history
            if status
        ],
    }


class _RowGenerator(random.Random):
    """Generate random rows with frequent nulls, ties, duplicates and skewed keys."""

    def __init__(self, seed: int, agent_count: int):
        super().__init__(seed)
        self.agent_ids = list(range(-2, agent_count - 2))
        self.assignment_ids = list(range(-5, 12 * agent_count))

    def maybe(self, value, null_probability: float = 0.08):
        return None if self.random() < null_probability else value

    def hot(self, values: list):
        """Sample with skew, returning the same hot value about a third of the time."""
        return values[3] if self.random() < 1 / 3 else self.choice(values)

    def with_copies(self, rows: list[dict]) -> list[dict]:
        rows_with_duplicates = rows + [
            dict(self.hot(rows)) for _ in range(len(rows) // 4)
        ]
        self.shuffle(rows_with_duplicates)
        return rows_with_duplicates

    def past(self) -> datetime:
        return datetime(2080, 7, 1) + timedelta(
            days=7 * self.randint(-40, 28), microseconds=self.choice([0, 0, 0, -1, 1])
        )

    def present(self) -> datetime:
        # The last date covers New York's DST gap (02:00 to 03:00).
        day = self.choice(
            [datetime(2081, 1, 14, 22), datetime(2081, 1, 15), datetime(2081, 3, 9)]
        )
        return day + timedelta(
            minutes=30 * self.randint(0, 12), microseconds=self.choice([0, 0, 0, 1])
        )

    def agent(self, agent_id: int) -> dict:
        return dict(
            agent_id=agent_id,
            first_name=self.maybe(self.choice(["Io", "D'Ara", "f" * 50])),
            last_name=self.maybe(self.choice(["Vell, Jr.", "NULL", "back\\slash"])),
            department_name=self.maybe(self.choice(["Inner", "Outer"]), 0.2),
            manager_name=self.maybe(self.choice(["Kel", "Mo"]), 0.2),
            years_of_service=self.maybe(self.choice([0, 2, 2, 5, 20])),
            rating=self.maybe(self.choice([3.5, 3.5, 3.9, 4.4, 5.0])),
        )

    def assignment(self, assignment_id: int) -> dict:
        # The last quarter of the agents get no assignments, and agent ID 999 is an orphaned foreign key.
        assignable_agent_ids = self.agent_ids[: len(self.agent_ids) * 3 // 4] + [999]
        return dict(
            assignment_id=assignment_id,
            agent_id=self.maybe(self.hot(assignable_agent_ids), 0.03),
            customer_name=self.choice(CUSTOMERS),
            communication_method=self.choice(METHODS),
            lead_source=self.choice(SOURCES),
            assigned_at=self.maybe(self.past()),
        )

    def booking(self, booking_id: int | None) -> dict:
        destination = self.choice(DESTINATIONS)
        status = self.choice(STATUSES)
        revenue = self.maybe(
            self.choice(
                [Decimal(self.randint(1, 90000)) / 100] * 8
                + [Decimal(0), Decimal(-300)]
            )
        )
        if destination == "Refund":
            status = "Confirmed"
            revenue = Decimal(-self.randint(1, 900))
        return dict(
            booking_id=booking_id,
            assignment_id=self.maybe(self.hot(self.assignment_ids + [77777]), 0.03),
            booking_status="Cancelled" if destination == "Nowhere" else status,
            destination=destination,
            launch_location=self.choice(LOCATIONS),
            package_name=self.maybe(self.choice(["Berth", "Suite"])),
            total_revenue=Decimal(0) if destination == "Gratis" else revenue,
            booked_at=self.maybe(self.past()),
        )

    def request(self, request_id: int) -> dict:
        return dict(
            request_id=request_id,
            customer_name=self.choice(CUSTOMERS + ["n" * 101]),
            communication_method=self.choice(METHODS + ["m" * 21]),
            lead_source=self.choice(SOURCES),
            destination=self.choice(DESTINATIONS + ["Unheard Of", ""]),
            launch_location=self.choice(LOCATIONS),
            requested_at=self.maybe(self.present()),
        )

    def changes(self, make_row, keys: list[int], count: int) -> list[dict]:
        change_log = []
        for change_id in range(-3, count):
            change_type = self.choice(
                ["insert", "update", "update", "delete", "DELETE"]
            )
            row = make_row(self.hot(keys))
            values = dict([next(iter(row.items()))]) if change_type == "delete" else row
            change_log.append(
                dict(
                    change_id=change_id,
                    change_type=change_type,
                    changed_at=self.present(),
                    **values,
                )
            )
        return self.with_copies(change_log)

    def script_line(self, row: dict, columns: list[str]) -> str:
        def to_sql_literal(value) -> str:
            if isinstance(value, datetime):
                value = f"{value:%Y-%m-%d %H:%M:%S}"
            if value is None:
                return self.choice(["NULL", "null"])
            return (
                "'" + value.replace("'", "''") + "'"
                if isinstance(value, str)
                else str(value)
            )

        values = [to_sql_literal(row.get(column)) for column in columns]
        if self.random() < 0.25:
            edge_case_literals = [
                "NULL",
                "'7'",
                "007",
                "1.5",
                "oops",
                "'2080-02-30 00:00:00'",
                f"'{'x' * 101}'",
                "1, 2",
                "'",
                "9" * 20,
            ]
            values[self.randrange(len(values))] = self.choice(edge_case_literals)
        return self.choice(["({}),", "({});", "\t( {} ) \r"]).format(", ".join(values))


def messy_tables(seed: int, agent_count: int = 40) -> dict[str, list[dict]]:
    """Generate small versions of all input tables with every data quality issue their schemas allow."""
    generator = _RowGenerator(seed, agent_count)
    booking_ids = list(range(15 * agent_count))
    tables = {
        "agents": [generator.agent(key) for key in generator.agent_ids],
        "assignments": [generator.assignment(key) for key in generator.assignment_ids],
        "bookings": generator.with_copies(
            [
                generator.booking(generator.maybe(generator.choice(booking_ids)))
                for _ in booking_ids
            ]
        ),
        "requests": generator.with_copies(
            [generator.request(key) for key in range(-3, 6 * agent_count)]
        ),
        "agent_changes": generator.changes(
            generator.agent, generator.agent_ids + [999, 1000], 20
        ),
        "assignment_changes": generator.changes(
            generator.assignment, generator.assignment_ids[:40] + [77777, 77778], 20
        ),
        "booking_changes": generator.changes(
            generator.booking, booking_ids[:60] + [88888, 88889], 40
        ),
        "service_ratings": generator.with_copies(
            [
                dict(
                    rating_id=key,
                    assignment_id=generator.maybe(
                        generator.hot(generator.assignment_ids + [77777])
                    ),
                    stars=generator.maybe(generator.randint(0, 6)),
                    rated_at=generator.maybe(generator.present(), 0.3),
                )
                for key in range(400)
            ]
        ),
        "agent_absences": [
            dict(
                absence_id=key,
                agent_id=generator.maybe(generator.hot(generator.agent_ids + [999])),
                starts_at=generator.maybe(generator.present()),
                ends_at=generator.maybe(generator.present()),
            )
            for key in range(12 * agent_count)
        ],
    }
    weight_sets = [
        ("0.25 0.20 0.15 0.15 0.25", 30),
        ("0 0 0 0 0", 30),
        ("1 0 0 0.5 0", 0),
        ("-0.5 2 -1 0.1 9.99", 80),
    ]
    tables["weight_sets"] = [
        dict(
            zip(
                (f"{component}_weight" for component in COMPONENT_SCORES),
                map(Decimal, weights.split()),
            ),
            weight_set_id=key - 1,
            set_name=weights,
            default_score=default_score,
        )
        for key, (weights, default_score) in enumerate(weight_sets)
    ]
    lines = [
        ("Agents", "(1, 2)"),
        ("notes", "(broken"),
        ("agents", "-- (a comment)"),
        ("agents", ") VALUES"),
        ("agents", ""),
    ]
    for table in BASE_TABLES:
        lines += [
            (table.name, generator.script_line(row, table.columns))
            for row in generator.with_copies(tables[table.name])
        ]
    tables["script_lines"] = [
        dict(
            line_id=key,
            script_name=f"{target}.sql",
            target_table=target,
            line_text=text,
        )
        for key, (target, text) in enumerate(lines)
    ]
    return tables
