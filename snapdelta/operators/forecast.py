"""Forecasts of view counts, learned from how growth went on after similar weeks."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from snapdelta.operators.series import SERIES_KEY

HORIZON_DAYS = 28
LEAST_CASES = 5
MOST_OCTAVES = 6
SHAPE = ["slowdown", "last_days", "history", "share"]


def octaves(part: Column, whole: Column, steps: int = 1) -> Column:
    """How many times ``part`` doubles ``whole``, in ``steps`` per doubling; far ratios count as the farthest."""
    most = F.lit(MOST_OCTAVES * steps)
    return F.greatest(-most, F.least(most, F.round(F.log2(F.greatest(part, F.lit(0)) / whole + 1e-6) * steps))).cast("int")


def growth_shapes(snaps: DataFrame, horizon: int = HORIZON_DAYS) -> DataFrame:
    """Every row with a view count, its straight-line gain over the next ``horizon`` days, and the shape of its growth.

    The shape says in coarse steps how the last week compares with the whole time before the row (``horizon`` days at most),
    the last three days with the last week, how long that time was, and what share of the views it brought.  ``actual`` is the
    count exactly ``horizon`` days later.
    """
    ordered = Window.partitionBy(*SERIES_KEY).orderBy("day")
    first = {name: F.first(F.struct("day", "views")).over(ordered.rangeBetween(-days, 0))
             for name, days in [("start", horizon), ("week_ago", 7), ("days_ago", 3)]}

    def growth(since: str, over: int = 1) -> Column:
        """Views gained in ``over`` days at the speed since an earlier row; 0 if that is the row itself."""
        return F.coalesce(F.try_divide((F.col("views") - F.col(since)["views"]) * over, F.col("day") - F.col(since)["day"]), F.lit(0.0))

    rows = (snaps.where("view_count is not null")
            .select(*SERIES_KEY, "view_date", F.unix_date("view_date").alias("day"), F.col("view_count").alias("views"))
            .withColumns({**first, "actual": F.first("views").over(ordered.rangeBetween(horizon, horizon))})
            .withColumns({"gain": growth("start", over=horizon), "whole": growth("start"), "week": growth("week_ago"),
                          "days": growth("days_ago"), "seen": F.col("day") - F.col("start.day")}))
    shape = [octaves(F.col("week"), F.greatest("whole", F.lit(0.01)), 2), octaves(F.col("days"), F.greatest("week", F.lit(0.01)), 4),
             F.floor(F.log2(F.col("seen") + 1)).cast("int"), octaves(F.col("whole") * F.col("seen"), F.greatest("views", F.lit(1)))]
    return rows.select(*SERIES_KEY, "view_date", "views", "gain", "actual",
                       *[column.alias(name) for column, name in zip(shape, SHAPE)])


def forecast_views(snaps: DataFrame, origins: Sequence[dt.date], horizon: int = HORIZON_DAYS) -> DataFrame:
    """Views ``horizon`` days after each origin, for every video with a count on that day.

    ``line`` carries the average growth of the last ``horizon`` days on.  ``forecast`` multiplies that growth by what came of
    it in earlier cases of the same shape, over all videos: the median of actual gain against straight-line gain.  A shape
    with fewer than ``LEAST_CASES`` cases keeps the straight line, and a video that has not grown keeps its views.

    An origin learns only from cases whose outcome was known by then, so later counts never change its forecasts.
    Counting equal multiples first keeps the medians exact and small however many videos share a shape.
    """
    shapes = growth_shapes(snaps, horizon)
    known = F.filter(F.array(*map(F.lit, origins)).cast("array<date>"), lambda origin: F.date_add("view_date", horizon) <= origin)
    multiple = F.round(F.greatest(F.lit(0.0), F.least(F.lit(100.0), (F.col("actual") - F.col("views")) / F.col("gain"))), 3)
    learned = (shapes.where("actual is not null and gain > 0").select(F.explode(known).alias("origin"), *SHAPE, multiple.alias("multiple"))
               .groupBy("origin", *SHAPE, "multiple").agg(F.count("*").alias("cases"))
               .groupBy("origin", *SHAPE).agg(F.percentile("multiple", F.lit(0.5), F.col("cases")).alias("multiple"), F.sum("cases").alias("cases"))
               .where(F.col("cases") >= LEAST_CASES).drop("cases"))
    asked = shapes.where(F.col("view_date").isin(list(origins))).withColumnRenamed("view_date", "origin")
    growth = F.greatest("gain", F.lit(0.0)) * F.coalesce("multiple", F.lit(1.0))
    return asked.join(learned, ["origin", *SHAPE], "left").select(
        *SERIES_KEY, "origin", F.date_add("origin", horizon).alias("target_date"), "views", (F.col("views") + F.col("gain")).alias("line"),
        (F.col("views") + growth).alias("forecast"), "actual")
