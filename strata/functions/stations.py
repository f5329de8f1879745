"""Station reading rules: validity, derived docks, availability and status."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Station status labels, in the order the rules test them.
EMPTY, FULL, LOW, NORMAL = "EMPTY", "FULL", "LOW", "NORMAL"

# Default low-availability threshold, in percent.
LOW_THRESHOLD = 20

# Quarantine reasons, in the order they are listed.
MISSING_ID, MISSING_LATITUDE, BAD_BIKES, BAD_EMPTY_DOCKS = (
    "missing_id", "missing_latitude", "bad_bikes", "bad_empty_docks")


def is_valid_reading() -> Column:
    """Silver validity: id and latitude present, both counts present and >= 0.

    Written as plain comparisons so the scan receives them as pushed filters.
    """
    return (F.col("BikepointID").isNotNull() & F.col("Latitude").isNotNull()
            & (F.col("No_Bikes") >= 0) & (F.col("No_Empty_Docks") >= 0))


def total_docks() -> Column:
    return F.col("No_Bikes") + F.col("No_Empty_Docks")


def availability_pct(bikes: Column | None = None, total: Column | None = None) -> Column:
    """Bikes as a percentage of all docks, rounded half up to 2 places; 0.0 when
    there are no docks at all."""
    bikes = F.col("No_Bikes") if bikes is None else bikes
    total = total_docks() if total is None else total
    return F.round(F.when(total > 0, 100 * bikes / total).otherwise(F.lit(0.0)), 2)


def station_status(low: float = LOW_THRESHOLD, pct: Column | None = None) -> Column:
    """First match wins: no bikes is EMPTY, no free docks is FULL, a rounded
    percentage strictly below ``low`` is LOW, anything else NORMAL."""
    pct = F.col("Availability_Pct") if pct is None else pct
    return (F.when(F.col("No_Bikes") == 0, F.lit(EMPTY))
            .when(F.col("No_Empty_Docks") == 0, F.lit(FULL))
            .when(pct < low, F.lit(LOW))
            .otherwise(F.lit(NORMAL)))


def invalid_reasons() -> Column:
    """Every failed silver check, in a fixed order; empty for a valid row."""
    return F.array_compact(F.array(
        F.when(F.col("BikepointID").isNull(), F.lit(MISSING_ID)),
        F.when(F.col("Latitude").isNull(), F.lit(MISSING_LATITUDE)),
        F.when(F.col("No_Bikes").isNull() | (F.col("No_Bikes") < 0), F.lit(BAD_BIKES)),
        F.when(F.col("No_Empty_Docks").isNull() | (F.col("No_Empty_Docks") < 0),
               F.lit(BAD_EMPTY_DOCKS)),
    ))


def reading_order() -> list[Column]:
    """Total order of one station's readings: measurement time, then arrival,
    then message id."""
    return [F.col("reading_time"), F.col("ingestion_time"), F.col("reading_id")]
