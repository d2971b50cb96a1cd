"""Column expressions for booking outcomes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from matchdesk.config import CANCELLED, CONFIRMED


def is_confirmed() -> Column:
    """Return 1 for a confirmed booking and 0 for any other status, including null."""
    return F.expr(f"int(booking_status <=> '{CONFIRMED}')")


def is_cancelled() -> Column:
    """Return 1 for a cancelled booking and 0 for any other status, including null."""
    return F.expr(f"int(booking_status <=> '{CANCELLED}')")


def confirmed_revenue() -> Column:
    """Return the booking's revenue if it is confirmed, otherwise null."""
    return F.expr(f"if(booking_status = '{CONFIRMED}', total_revenue, NULL)")
