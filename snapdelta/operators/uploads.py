"""Upload calendars: how many videos each channel published per year, month and day."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def yearly_uploads(master: DataFrame) -> DataFrame:
    """Per channel and JST year, the number of videos published."""
    return (master.groupBy("channel", F.year("published_date").alias("year"))
            .agg(F.count("*").alias("uploads")))


def monthly_upload_mix(master: DataFrame) -> DataFrame:
    """Per channel and JST month, Shorts and other uploads."""
    return (master.groupBy("channel", F.date_format("published_date", "yyyy-MM").alias("month"))
            .agg(F.count_if(~F.col("is_short")).alias("other"), F.count_if(F.col("is_short")).alias("shorts")))


def upload_calendar(master: DataFrame, year: int = 2025, start_month: int = 1, end_month: int = 12) -> DataFrame:
    """Uploads on every day of a month range per channel, zero-filled.

    The calendar is generated per channel with ``sequence`` (a bounded number
    of days), then left-joined to the per-day counts on (channel, day).
    """
    first = F.make_date(F.lit(year), F.lit(start_month), F.lit(1))
    last = F.last_day(F.make_date(F.lit(year), F.lit(end_month), F.lit(1)))
    counts = (master.where(F.col("published_date").between(first, last))
              .groupBy("channel", F.col("published_date").alias("day")).agg(F.count("*").alias("n")))
    grid = (master.select("channel").distinct()
            .select("channel", F.explode(F.sequence(first, last)).alias("day")))
    return (grid.join(counts, ["channel", "day"], "left")
            .select("channel", "day", F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("uploads")))


WEEKDAYS = ["mon", "tue", "wed", "thu", "fri", "sat", "sun"]


def upload_heatmap(calendar: DataFrame) -> DataFrame:
    """The calendar as weekday (Monday 0) by week of the year; days outside are NULL.

    Week 1 holds 1 January and weeks start on Monday:
    week = floor((day_of_year - 1 + weekday(1 January)) / 7) + 1.
    """
    weekday = (F.dayofweek("day") + 5) % 7
    jan1 = F.make_date(F.year("day"), F.lit(1), F.lit(1))
    jan1_weekday = (F.dayofweek(jan1) + 5) % 7
    week = F.floor((F.dayofyear("day") - 1 + jan1_weekday) / 7) + 1
    cells = calendar.select("channel", week.cast("int").alias("week"), weekday.alias("wd"), "uploads")
    pivot = cells.groupBy("channel", "week").pivot("wd", list(range(7))).agg(F.sum("uploads"))
    return pivot.select("channel", "week", *[F.col(str(i)).cast("bigint").alias(n) for i, n in enumerate(WEEKDAYS)])
