"""Domain constants and business rules for classifying labels, reports and loads."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from wattwarden.functions.numbers import parse_number
from wattwarden.functions.times import utc_hour

# Statuses of readings, logs and alerts.
NORMAL, THEFT, FAULT = STATUSES = ("Normal", "Theft", "Fault")

# Alert types and theft risk levels for billing statements.
WARNING, CRITICAL = "Warning", "Critical"
LOW_RISK, HIGH_RISK = RISKS = ("Low", "High")

# Statuses and types of fault reports.
PENDING, RESOLVED = "Pending", "Resolved"
POWER_FAULT = "POWER_FAULT"
NO_LOAD = "NO_LOAD"
HIGH_LOAD = "HIGH_LOAD"

# Action types recorded by the app.
REPORT = "report"
RESOLVE = "resolve"
ACKNOWLEDGE = "acknowledge"
ARCHIVE, READ_ALERT = "archive", "read_alert"

HIGH_LOAD_KW = 5.0


def theft_label(flag: Column) -> Column:
    """Return 1 if the inspection flag is ``Theft`` or a number that rounds half-even to 1, otherwise 0."""
    return F.when((flag == THEFT) | (F.rint(parse_number(flag)) == 1), 1).otherwise(0)


def reported_fault_type(text: Column) -> Column:
    """Extract the fault type from a consumer's report. High load takes precedence over no load."""
    return (
        F.when(text.contains("HIGH LOAD"), HIGH_LOAD)
        .when(text.contains("NO LOAD"), NO_LOAD)
        .otherwise(POWER_FAULT)
    )


def awaits_acknowledgement() -> Column:
    """Return whether a fault is resolved but the consumer has not acknowledged the repair."""
    return (F.col("status") == RESOLVED) & ~F.col("consumer_ack").eqNullSafe(True)


def measured_fault_type(load_kw: Column) -> Column:
    """Infer the fault type from the measured load; return null if the load is null."""
    return (
        F.when(load_kw == 0, NO_LOAD)
        .when(load_kw > HIGH_LOAD_KW, HIGH_LOAD)
        .when(load_kw.isNotNull(), POWER_FAULT)
    )


def load_band(instant: Column | str) -> Column:
    """Return the UTC time-of-day band: peak (07:00-10:59, 18:00-23:59), night (00:00-05:59), otherwise day."""
    hour = utc_hour(instant)
    return (
        F.when(hour.between(7, 10) | (hour >= 18), "peak")
        .when(hour <= 5, "night")
        .otherwise("day")
    )
