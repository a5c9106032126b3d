"""Column expressions shared by the jobs: URLs, dates, numbers, text, durations."""

from snapdelta.functions.columns import (
    THUMBNAIL_PREFIX,
    WATCH_URL_PREFIX,
    decimal_to_long,
    half_even,
    jst_date,
    parse_yyyymmdd,
    thumbnail_url,
    watch_url,
    whole_number,
)

__all__ = ["THUMBNAIL_PREFIX", "WATCH_URL_PREFIX", "decimal_to_long", "half_even", "jst_date", "parse_yyyymmdd",
           "thumbnail_url", "watch_url", "whole_number"]
