"""Column-level helpers: time arithmetic in UTC and delimited-text fields."""
from playlens.functions.time import (
    epoch_micros,
    epoch_seconds,
    floor_div,
    rounded_units,
    timestamp_of_micros,
    utc_date,
    utc_hour,
)

__all__ = [
    "epoch_micros",
    "epoch_seconds",
    "floor_div",
    "rounded_units",
    "timestamp_of_micros",
    "utc_date",
    "utc_hour",
]
