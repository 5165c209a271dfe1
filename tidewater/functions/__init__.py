"""Column expressions built from Spark's built-in functions only."""

from tidewater.functions.money import usd_amount
from tidewater.functions.text import (
    currency_code,
    folder_name,
    strip_to_null,
    to_decimal,
    to_integer,
    to_iso_date,
    to_iso_timestamp_ntz,
)
from tidewater.functions.time import decade, epoch_bounds, epoch_to_ts, on_day, previous_utc_day

__all__ = [
    "currency_code",
    "decade",
    "epoch_bounds",
    "epoch_to_ts",
    "folder_name",
    "on_day",
    "previous_utc_day",
    "strip_to_null",
    "to_decimal",
    "to_integer",
    "to_iso_date",
    "to_iso_timestamp_ntz",
    "usd_amount",
]
