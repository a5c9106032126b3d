"""Periods in which a video gained views far faster than it usually does."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from snapdelta.operators.series import SERIES_KEY


def surge_history(snaps: DataFrame, factor: float = 5, min_rows: int = 2) -> DataFrame:
    """One row per surge: unbroken rows, at least ``min_rows``, with ``factor`` times the usual daily increase or more.

    The usual increase is the median of the video's positive row-to-row increases, plus one so that a video that hardly
    moves needs more than a single view.  Gains are taken over the highest earlier count: a counter that drops and recovers
    has gained nothing.  A gain after missing days is spread over them.  Rows without a view count are left out.

    Returns the first and last date, the views gained, the day of the fastest gain and how many times the usual increase
    it was, whether the surge began at the video's first chance (``at_launch``) and whether it is still on (``ongoing``).
    All windows have one video's rows at most.
    """
    video = Window.partitionBy(*SERIES_KEY)
    dates = video.orderBy("view_date")
    increase = F.col("view_count") - F.lag("view_count").over(dates)
    usual = F.coalesce(F.median(F.when(F.col("increase") > 0, F.col("increase"))).over(video), F.lit(0)) + 1
    rows = (snaps.select(*SERIES_KEY, "view_date", "view_count", increase.alias("increase")).withColumn("usual", usual)
            .where("view_count is not null")
            .withColumns({"row": F.row_number().over(dates), "rows": F.count("*").over(video),
                          "gain": F.col("view_count") - F.max("view_count").over(dates.rowsBetween(Window.unboundedPreceding, -1)),
                          "days": F.datediff("view_date", F.lag("view_date").over(dates))}))
    surging = rows.where(F.col("gain") >= factor * F.col("usual") * F.col("days"))
    # Rows of one unbroken run are all as far ahead of their number among the surging rows.
    runs = surging.withColumn("run", F.col("row") - F.row_number().over(dates)).withColumn("speed", F.col("gain") / F.col("days"))
    fastest = F.max(F.struct("speed", -F.col("row"), "view_date", "usual"))
    return runs.groupBy(*SERIES_KEY, "run").agg(
        F.min("view_date").alias("start_date"), F.max("view_date").alias("end_date"), F.sum("gain").alias("views_gained"), fastest.alias("peak"),
        (F.min("row") == 2).alias("at_launch"), (F.max("row") == F.first("rows")).alias("ongoing"), F.count("*").alias("n"),
    ).where(F.col("n") >= min_rows).select(
        *SERIES_KEY, "start_date", "end_date", "views_gained", F.col("peak.view_date").alias("peak_date"),
        (F.col("peak.speed") / F.col("peak.usual")).alias("peak_score"), "at_launch", "ongoing")
