"""Column-level rules: field splitting, timestamps, flags, rounding, text."""

from blotter.functions.csv_fields import field, quote_count, split_fields
from blotter.functions.timestamps import (
    day_start,
    hour_of_day,
    in_dst_gap,
    iso_utc_millis,
    parse_12h,
    parse_24h,
    utc_day,
    utc_wall_time,
)
from blotter.functions.values import contains_text, double_text, percentage, text_is_true

__all__ = [
    "contains_text",
    "day_start",
    "double_text",
    "field",
    "hour_of_day",
    "in_dst_gap",
    "iso_utc_millis",
    "parse_12h",
    "parse_24h",
    "percentage",
    "quote_count",
    "split_fields",
    "text_is_true",
    "utc_day",
    "utc_wall_time",
]
