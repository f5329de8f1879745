"""Weather reading rules: the silver range check and city labels derived from the source counter."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Valid ranges, inclusive at both ends.
TEMPERATURE_RANGE = (0, 50)
HUMIDITY_RANGE = (0, 100)

# City labels derived from the source counter (value % 3), for sources that carry no city.
COUNTER_CITIES = ("Bengaluru", "Mumbai", "Delhi")

BAD_TEMPERATURE, BAD_HUMIDITY = "bad_temperature", "bad_humidity"


def in_range(column: str, bounds: tuple[float, float]) -> Column:
    """Inclusive range test; null never passes."""
    return F.col(column).between(bounds[0], bounds[1])


def is_valid_weather(temperature=TEMPERATURE_RANGE, humidity=HUMIDITY_RANGE) -> Column:
    return in_range("temperature", temperature) & in_range("humidity", humidity)


def range_reasons(temperature=TEMPERATURE_RANGE, humidity=HUMIDITY_RANGE) -> Column:
    """Failed range checks in a fixed order; empty for a valid row."""
    return F.array_compact(F.array(
        F.when(~F.coalesce(in_range("temperature", temperature), F.lit(False)),
               F.lit(BAD_TEMPERATURE)),
        F.when(~F.coalesce(in_range("humidity", humidity), F.lit(False)),
               F.lit(BAD_HUMIDITY)),
    ))


def city_from_counter(key: str = "value", labels=COUNTER_CITIES) -> Column:
    """``key % 3``: 0 and 1 pick the first two labels, anything else (a null
    counter too) the third.  ``%`` keeps the sign of the counter."""
    remainder = F.col(key) % 3
    return (F.when(remainder == 0, F.lit(labels[0]))
            .when(remainder == 1, F.lit(labels[1]))
            .otherwise(F.lit(labels[2])))
