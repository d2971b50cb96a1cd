"""Calendar arithmetic on timezone-naive timestamps.

``date_trunc`` and Python ``datetime`` literals are converted through the session time zone, which
shifts timestamps that fall in a daylight-saving gap. These expressions avoid that conversion.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F


def timestamp_ntz_literal(value: datetime) -> Column:
    """Convert a ``datetime`` to a ``timestamp_ntz`` literal."""
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def hour_start(timestamp: str) -> Column:
    """Truncate a timestamp to the hour."""
    return F.expr(
        f"cast(date({timestamp}) AS timestamp_ntz) + make_dt_interval(0, hour({timestamp}))"
    )


def month_start(timestamp: str) -> Column:
    """Return the first day of the timestamp's month."""
    return F.expr(f"trunc(date({timestamp}), 'month')")


def quarter_start(timestamp: str) -> Column:
    """Return the first day of the timestamp's calendar quarter."""
    return F.expr(f"trunc(date({timestamp}), 'quarter')")
