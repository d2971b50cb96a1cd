"""Schemas, keys and string length limits of the input tables."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql.types import (
    DataType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

ID = LongType()
INT = IntegerType()
TEXT = StringType()
TIME = TimestampNTZType()
MONEY = DecimalType(12, 2)
WEIGHT = DecimalType(3, 2)


@dataclass(frozen=True)
class Table:
    """A table definition. The first column is the id; string length limits are in code points."""

    name: str
    schema: StructType
    has_primary_key: bool = False
    text_limits: Mapping[str, int] = field(default_factory=dict)

    @property
    def columns(self) -> list[str]:
        return self.schema.fieldNames()

    @property
    def id_column(self) -> str:
        return self.columns[0]

    @property
    def change_log(self) -> Table:
        """This table's CDC log definition: change metadata columns, then the full row after the change."""
        metadata_schema = struct(change_id=ID, change_type=TEXT, changed_at=TIME)
        return Table(
            f"{self.name.removesuffix('s')}_changes",
            StructType(metadata_schema.fields + self.schema.fields),
        )


def struct(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


AGENTS = Table(
    "agents",
    struct(
        agent_id=ID,
        first_name=TEXT,
        last_name=TEXT,
        email=TEXT,
        job_title=TEXT,
        department_name=TEXT,
        manager_name=TEXT,
        license_number=TEXT,
        years_of_service=INT,
        rating=DoubleType(),
    ),
    has_primary_key=True,
    text_limits={
        "first_name": 50,
        "last_name": 50,
        "email": 100,
        "job_title": 50,
        "department_name": 50,
        "manager_name": 100,
        "license_number": 20,
    },
)

ASSIGNMENTS = Table(
    "assignments",
    struct(
        assignment_id=ID,
        agent_id=ID,
        customer_name=TEXT,
        communication_method=TEXT,
        lead_source=TEXT,
        assigned_at=TIME,
    ),
    has_primary_key=True,
    text_limits={"customer_name": 100, "communication_method": 20, "lead_source": 20},
)

BOOKINGS = Table(
    "bookings",
    struct(
        booking_id=ID,
        assignment_id=ID,
        booking_status=TEXT,
        destination=TEXT,
        launch_location=TEXT,
        package_name=TEXT,
        total_revenue=MONEY,
        booked_at=TIME,
    ),
)

BASE_TABLES = (AGENTS, ASSIGNMENTS, BOOKINGS)

REQUESTS = Table(
    "requests",
    struct(
        request_id=ID,
        customer_name=TEXT,
        communication_method=TEXT,
        lead_source=TEXT,
        destination=TEXT,
        launch_location=TEXT,
        requested_at=TIME,
    ),
)

SCRIPT_LINES = Table(
    "script_lines",
    struct(line_id=ID, script_name=TEXT, target_table=TEXT, line_text=TEXT),
    has_primary_key=True,
)

SERVICE_RATINGS = Table(
    "service_ratings", struct(rating_id=ID, assignment_id=ID, stars=INT, rated_at=TIME)
)

AGENT_ABSENCES = Table(
    "agent_absences",
    struct(absence_id=ID, agent_id=ID, starts_at=TIME, ends_at=TIME),
    has_primary_key=True,
)

WEIGHT_SETS = Table(
    "weight_sets",
    struct(
        weight_set_id=ID,
        set_name=TEXT,
        destination_weight=WEIGHT,
        communication_weight=WEIGHT,
        lead_source_weight=WEIGHT,
        launch_location_weight=WEIGHT,
        baseline_weight=WEIGHT,
        default_score=INT,
    ),
    has_primary_key=True,
)
