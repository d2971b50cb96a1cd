"""Streaming aggregation of hourly request counts per destination."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchdesk.config import ORGANIC, PHONE_CALL
from matchdesk.functions.times import hour_start
from matchdesk.streaming.keyed_table import KeyedTable
from matchdesk.streaming.runner import (
    AVAILABLE_NOW,
    TriggerConfig,
    deduplicate_request_stream,
    run_stream,
)


def track_demand(
    requests: DataFrame, target: str, trigger: TriggerConfig = AVAILABLE_NOW
) -> DataFrame:
    """Maintain and return a table of distinct request counts per hour and destination.

    There is no watermark, so a request updates its hour no matter how late it arrives.
    """
    counts = (
        deduplicate_request_stream(
            requests.filter("requested_at IS NOT NULL").drop(
                "customer_name", "launch_location"
            )
        )
        .groupBy(hour_start("requested_at").alias("hour_start"), "destination")
        .agg(
            F.expr("count(*) AS request_count"),
            F.expr(f"count_if(communication_method = '{PHONE_CALL}') AS phone_count"),
            F.expr(f"count_if(lead_source = '{ORGANIC}') AS organic_count"),
        )
    )
    demand = KeyedTable(
        requests.sparkSession,
        f"{target}/demand",
        counts.schema,
        ["hour_start", "destination"],
    )
    run_stream(
        counts,
        lambda batch, version: demand.update(version, batch),
        f"{target}/progress/demand",
        trigger,
    )
    return demand.read()
