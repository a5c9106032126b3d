"""Growth derived from cumulative counters, per video over its snapshot rows.

Every operator here takes canonical snapshot rows (one per channel, video and
day; see ``snapdelta.sources.snapshots``).  Windows are always partitioned by
``(channel, video_id)``: a video has at most one row per day, so a window
partition is bounded by the length of the history, never by the channel.
Differences are per row, not per day: after missing days the whole gain lands
on the next snapshot.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from snapdelta.functions.columns import half_even, thumbnail_url
from snapdelta.sources.snapshots import COUNTERS, SERIES_KEY


def by_day() -> Window:
    """A video's snapshot rows in date order."""
    return Window.partitionBy(*SERIES_KEY).orderBy("view_date")


def _d(value: str | dt.date) -> F.Column:
    return F.lit(str(value)).cast("date")


def add_counter_diffs(snaps: DataFrame, counters: list[str] = COUNTERS) -> DataFrame:
    """Add ``<counter>_diff`` = counter minus the previous row's counter.

    NULL on a video's first row and whenever either value is NULL; decreases
    stay negative.
    """
    out = snaps
    for c in counters:
        out = out.withColumn(f"{c}_diff", F.col(c) - F.lag(c).over(by_day()))
    return out


def add_gap_aware_diff(snaps: DataFrame) -> DataFrame:
    """Add ``view_diff`` and ``diff_days``, the days since the previous snapshot."""
    return (snaps
            .withColumn("view_diff", F.col("view_count") - F.lag("view_count").over(by_day()))
            .withColumn("diff_days", F.datediff("view_date", F.lag("view_date").over(by_day()))))


def add_calendar_day_diff(snaps: DataFrame) -> DataFrame:
    """Views gained since the previous calendar day, a missing day counting as 0.

    The previous row is the previous calendar day exactly when its date is one
    less, so a lag replaces a self-join on ``view_date - 1``.
    """
    prev_date = F.lag("view_date").over(by_day())
    prev_views = F.lag("view_count").over(by_day())
    prev = F.when(prev_date == F.date_sub("view_date", 1), prev_views)
    return (snaps.withColumn("prev_views", F.coalesce(prev, F.lit(0)).cast("bigint"))
            .withColumn("daily_views", F.col("view_count") - F.col("prev_views")))


def period_gains(snaps: DataFrame, start: str | dt.date, end: str | dt.date) -> DataFrame:
    """Views gained from the first to the last non-NULL snapshot inside [start, end].

    One aggregate per video with a map-side partial step.  ``gain_share_pct``
    is gained / end * 100 rounded half to even to one decimal, NULL when the
    end count is 0.
    """
    rows = snaps.where(F.col("view_date").between(_d(start), _d(end)) & F.col("view_count").isNotNull())
    agg = rows.groupBy(*SERIES_KEY).agg(
        F.min(F.struct("view_date", "view_count")).alias("f"),
        F.max(F.struct("view_date", "view_count")).alias("l"),
    )
    gained = F.col("l.view_count") - F.col("f.view_count")
    share = F.try_divide(gained, F.col("l.view_count")) * F.lit(100.0)
    return agg.select(
        "channel", "video_id",
        F.col("f.view_date").alias("first_date"),
        F.col("l.view_date").alias("last_date"),
        F.col("f.view_count").alias("views_start"),
        F.col("l.view_count").alias("views_end"),
        gained.alias("views_gained"),
        F.datediff("l.view_date", "f.view_date").alias("days_covered"),
        F.when(F.col("l.view_count") != 0, half_even(share, 1)).alias("gain_share_pct"),
        thumbnail_url("video_id").alias("thumbnail_url"),
    )


def monthly_totals(diffs: DataFrame) -> DataFrame:
    """Per channel and month, how many snapshots, days and videos there are, and the sum of each counter's changes.

    Each video's month is summed first, so no distinct values are gathered: the days of a month are the bits of a number.
    """
    month = F.date_format("view_date", "yyyy-MM").alias("month")
    gained = [f"{c}s_gained" for c in ("view", "like", "comment")]
    day = F.call_function("shiftleft", F.lit(1).cast("long"), F.dayofmonth("view_date"))
    per_video = diffs.groupBy(*SERIES_KEY, month).agg(
        F.count("*").alias("snapshots"), F.bit_or(day).alias("days"), *[F.sum(f"{name[:-8]}_count_diff").alias(name) for name in gained])
    return per_video.groupBy("channel", "month").agg(
        F.sum("snapshots").alias("snapshots"), F.coalesce(F.bit_count(F.bit_or("days")), F.lit(0)).cast("long").alias("days"),
        F.count("video_id").alias("videos"), *[F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in gained])


def load_counts(snaps: DataFrame) -> DataFrame:
    """Rows and videos per channel by day, by month and overall, with the latest date of each.

    A video has one row a day at most.  It counts for its month and for the whole on its first day there, so each day's
    counts add up to those of the longer periods, and no distinct videos are gathered.
    """
    month = F.trunc("view_date", "month")
    before = F.lag(month).over(by_day())
    video = F.col("video_id").isNotNull()
    daily = snaps.withColumn("before", before).groupBy("channel", "view_date").agg(
        F.count("*").alias("rows"), F.count_if(video).alias("day"),
        F.count_if(video & (F.col("before").isNull() | (F.col("before") != month))).alias("month"),
        F.count_if(video & F.col("before").isNull()).alias("all"))
    periods = {"day": F.date_format("view_date", "yyyy-MM-dd"), "month": F.date_format("view_date", "yyyy-MM"), "all": F.lit("all")}
    grains = F.array(*[F.struct(F.lit(grain).alias("grain"), period.alias("period"), F.col(grain).alias("videos")) for grain, period in periods.items()])
    return daily.select("channel", "view_date", "rows", F.inline(grains)).groupBy("channel", "grain", "period").agg(
        F.sum("rows").alias("rows"), F.sum("videos").alias("videos"), F.max("view_date").alias("latest_date"))


def baseline_increase(diffs: DataFrame) -> DataFrame:
    """Mean and exact median of a video's strictly positive view differences.

    Both are 0 when no difference is positive.  The median buffers one
    video's differences, bounded by its number of days.
    """
    pos = F.when(F.col("view_count_diff") > 0, F.col("view_count_diff"))
    return diffs.groupBy(*SERIES_KEY).agg(
        F.coalesce(F.avg(pos), F.lit(0.0)).alias("mean_daily_increase"),
        F.coalesce(F.median(pos).cast("double"), F.lit(0.0)).alias("median_daily_increase"),
    )


def channel_latest_dates(snaps: DataFrame) -> DataFrame:
    """Each channel's greatest view_date (a small per-channel table).

    Any frame with ``channel`` and ``view_date`` works; the snapshot-day
    pairs of ``snapshot_days`` give the same answer from a cheap scan.
    """
    return snaps.groupBy("channel").agg(F.max("view_date").alias("latest_date"))


def last_complete_month(snaps: DataFrame) -> DataFrame:
    """Per channel, the calendar month before the month of its latest snapshot.

    Takes snapshot rows or the snapshot-day pairs of ``snapshot_days``.
    """
    latest = channel_latest_dates(snaps)
    month_start = F.add_months(F.trunc("latest_date", "month"), -1)
    return latest.select("channel", "latest_date", month_start.alias("month_start"),
                         F.last_day(month_start).alias("month_end"))


def since(snaps: DataFrame, starts: DataFrame) -> DataFrame:
    """Each channel's snapshots from its ``start`` on, and every video's last one before it.

    These are all rows that differences within the period need.  ``starts`` has
    a row per channel, so it is broadcast and no channel becomes one task; a
    video's last earlier row is the one whose next row is in the period or missing.
    """
    rows = snaps.join(F.broadcast(starts.select("channel", "start")), "channel").withColumn("next", F.lead("view_date").over(by_day()))
    return rows.where(F.coalesce("next", F.greatest("view_date", "start")) >= F.col("start")).select(*snaps.columns)


def monthly_gains(diffs: DataFrame, months: DataFrame) -> DataFrame:
    """Per video, sums of the counter differences dated in its channel's month.

    ``months`` is the per-channel table of ``last_complete_month``; it is
    broadcast, so the hot channel is never a shuffle key.
    """
    m = F.broadcast(months.select("channel", "month_start", "month_end"))
    rows = diffs.join(m, ["channel"]).where(
        F.col("view_date").between(F.col("month_start"), F.col("month_end")))
    return rows.groupBy("channel", "video_id", "month_start").agg(
        *[F.coalesce(F.sum(f"{c}_diff"), F.lit(0)).cast("bigint").alias(g)
          for c, g in zip(COUNTERS, ["view_gain", "like_gain", "comment_gain"])])


def recent_growth(diffs: DataFrame, n_days: int = 3, latest: DataFrame | None = None) -> DataFrame:
    """Daily increases of each channel's last ``n_days`` calendar days, and their change.

    Rows are cut to the window first; the previous increase is then the
    previous kept row's, so each video's first kept row has no change.
    ``latest`` is the per-channel latest date (derived from ``diffs`` when
    not given).
    """
    latest = channel_latest_dates(diffs) if latest is None else latest
    kept = diffs.join(F.broadcast(latest), ["channel"]).where(
        F.col("view_date") >= F.date_sub("latest_date", n_days - 1))
    prev = F.lag("view_count_diff").over(by_day())
    out = (kept.withColumn("prev_diff", prev)
           .withColumn("diff_delta", F.col("view_count_diff") - F.col("prev_diff")))
    pct = F.try_divide(F.col("diff_delta"), F.col("prev_diff")) * F.lit(100.0)
    return out.withColumn("diff_delta_pct", F.when(F.col("prev_diff") != 0, half_even(pct, 1)))


def interpolate_gaps(diffs: DataFrame, value_col: str = "view_count_diff") -> DataFrame:
    """A continuous daily series per video from its first to its last date.

    Days with a non-NULL value are ``actual``.  Others are ``estimated``:
    linear between the surrounding actual days, the last actual value after
    the last one, NULL before the first.  One window pass finds each row's
    surrounding actual values, then each row expands to the days up to the
    next row, so no spine table is joined back.
    """
    v = F.col(value_col).cast("double")
    base = diffs.select(*SERIES_KEY, "view_date", v.alias("v"))
    actual = F.when(F.col("v").isNotNull(), F.struct(F.col("view_date").alias("d"), F.col("v").alias("x")))
    upto = by_day().rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # A lead that skips missing values is linear in the days and needs no second sort, unlike a frame up to the last day.
    following = F.expr(f"lead(a) IGNORE NULLS OVER (PARTITION BY {', '.join(SERIES_KEY)} ORDER BY view_date)")
    rows = (base.withColumn("a", actual)
            .withColumn("prev_a", F.last("a", ignorenulls=True).over(upto))
            .withColumn("next_a", following)
            .withColumn("next_date", F.lead("view_date").over(by_day())))
    last_day = F.coalesce(F.date_sub("next_date", 1), F.col("view_date"))
    days = rows.withColumn("day", F.explode(F.sequence("view_date", last_day)))
    is_actual = (F.col("day") == F.col("view_date")) & F.col("v").isNotNull()
    span = F.datediff("next_a.d", "prev_a.d")
    step = F.datediff("day", "prev_a.d")
    linear = F.col("prev_a.x") + (F.col("next_a.x") - F.col("prev_a.x")) * step / span
    estimate = (F.when(F.col("prev_a").isNull(), F.lit(None).cast("double"))
                .when(F.col("next_a").isNull(), F.col("prev_a.x"))
                .otherwise(linear))
    return days.select(
        *SERIES_KEY,
        F.col("day").alias("view_date"),
        F.when(is_actual, F.col("v")).otherwise(estimate).alias("value"),
        F.when(is_actual, F.lit("actual")).otherwise(F.lit("estimated")).alias("data_type"),
    )
