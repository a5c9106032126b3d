"""ISO-8601 durations as reported by the video platform."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _part(iso: Column, unit: str) -> Column:
    # The first number followed by the unit letter; 0 when absent.
    return F.coalesce(F.regexp_extract(iso, rf"([0-9]+){unit}", 1).try_cast("bigint"), F.lit(0))


def duration_seconds(iso: str | Column) -> Column:
    """H*3600 + M*60 + S of an ISO-8601 duration; days are ignored.

    ``'PT1H2M3S'`` is 3723, ``'P0D'`` is 0, ``'P1DT2H'`` is 7200; NULL or
    empty text gives NULL.
    """
    c = F.col(iso) if isinstance(iso, str) else iso
    hms = _part(c, "H") * 3600 + _part(c, "M") * 60 + _part(c, "S")
    return F.when(c.isNull() | (c == ""), F.lit(None).cast("bigint")).otherwise(hms)


def video_type(duration_sec: str | Column) -> Column:
    """'Unknown' for NULL, 'Shorts' up to 60 seconds, else 'Long-form'."""
    d = F.col(duration_sec) if isinstance(duration_sec, str) else duration_sec
    return (F.when(d.isNull(), F.lit("Unknown"))
            .when(d <= 60, F.lit("Shorts"))
            .otherwise(F.lit("Long-form")))
