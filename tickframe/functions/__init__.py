"""Column expressions shared by the operators."""

from tickframe.functions.times import (
    floor_to_seconds,
    format_utc,
    parse_tx_time,
    seconds_between,
    utc_day,
)

__all__ = ["floor_to_seconds", "format_utc", "parse_tx_time", "seconds_between", "utc_day"]
