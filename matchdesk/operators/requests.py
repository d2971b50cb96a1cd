"""Deduplication, profile extraction and validation for incoming requests."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchdesk.config import BOUGHT, ORGANIC, PHONE_CALL, PROFILE_COLUMNS, TEXT
from matchdesk.schemas import ASSIGNMENTS

# Maps each validation flag to a SQL predicate. The flag is set when the predicate is false or null.
REQUEST_CHECKS = {
    "bad_name": f"length(customer_name) BETWEEN 1 AND {ASSIGNMENTS.text_limits['customer_name']}",
    "bad_method": f"communication_method IN ('{PHONE_CALL}', '{TEXT}')",
    "bad_lead_source": f"lead_source IN ('{ORGANIC}', '{BOUGHT}')",
    "bad_destination": "destination != ''",
    "bad_launch_location": "launch_location != ''",
}


def deduplicate_requests(requests: DataFrame, *columns: str) -> DataFrame:
    """Return distinct requests with their id, profile and ``columns``. Redelivered requests are exact duplicates."""
    return requests.select("request_id", *PROFILE_COLUMNS, *columns).distinct()


def distinct_profiles(df: DataFrame) -> DataFrame:
    """Return the distinct combinations of dimension values in ``df``, including nulls."""
    return df.select(*PROFILE_COLUMNS).distinct()


def count_requests_by_profile(requests: DataFrame) -> DataFrame:
    """Count the distinct requests per profile as ``request_count``."""
    return (
        deduplicate_requests(requests)
        .groupBy(*PROFILE_COLUMNS)
        .agg(F.count("*").alias("request_count"))
    )


def check_requests(requests: DataFrame) -> DataFrame:
    """Deduplicate requests and add a ``copies`` count, the validation flags and ``is_valid``."""
    deduplicated = requests.groupBy(*requests.columns).agg(F.count("*").alias("copies"))
    flagged = deduplicated.selectExpr(
        "*",
        *(f"({rule}) IS NOT TRUE AS {flag}" for flag, rule in REQUEST_CHECKS.items()),
    )
    return flagged.selectExpr("*", f"NOT ({' OR '.join(REQUEST_CHECKS)}) AS is_valid")
