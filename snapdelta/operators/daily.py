"""Daily rankings: compare channels on the latest dates they all share.

Channels are compared only on dates every channel has a snapshot for, so a
late or missing file of one channel does not skew the boards.  The latest N
shared dates form a tiny table (N rows) that is broadcast into the snapshot
scan; per-video comparisons are then one aggregate per video instead of a
chain of self-joins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapdelta.functions.columns import thumbnail_url
from snapdelta.functions.durations import video_type
from snapdelta.operators.joins import top_n_per_group
from snapdelta.sources.snapshots import SERIES_KEY


def common_dates(snaps: DataFrame) -> DataFrame:
    """Dates on which every channel that has any snapshot has one.

    The channel total is a scalar subquery, so no table is cross-joined.
    """
    per_date = snaps.select("channel", "view_date").distinct()
    n_channels = snaps.select(F.count_distinct("channel")).scalar()
    return (per_date.groupBy("view_date").agg(F.count("*").alias("n"))
            .where(F.col("n") == n_channels).select("view_date"))


def latest_common_dates(snaps: DataFrame, n: int, strict: bool = True) -> list:
    """The ``n`` greatest common dates, latest first.

    The result is bounded by ``n``, so it is taken to the driver and used as
    literals: the snapshot scan then filters on a fixed date list (pruning
    ``view_date`` partitions of the store) instead of joining a date table.
    With ``strict`` the job fails when fewer than ``n`` common dates exist.
    """
    dates = [r.view_date for r in common_dates(snaps).orderBy(F.col("view_date").desc()).limit(n).collect()]
    if strict and len(dates) < n:
        raise ValueError(f"only {len(dates)} common dates exist, {n} are needed")
    return dates


def latest_common_days(snaps: DataFrame, n: int = 2, strict: bool = True, days: DataFrame | None = None,
                       dates: list | None = None) -> DataFrame:
    """Snapshot rows on the latest ``n`` common dates, tagged with ``day_no`` (1 is the latest).

    ``days`` (the snapshot-day pairs) lets the dates come from a cheap scan;
    ``dates`` passes dates already found, so several boards share one lookup.
    """
    if dates is None:
        dates = latest_common_dates(snaps if days is None else days, n, strict)
    dates = list(dates)[:n]
    day_no = F.lit(None).cast("int")
    for i, d in reversed(list(enumerate(dates, start=1))):
        day_no = F.when(F.col("view_date") == F.lit(d), F.lit(i)).otherwise(day_no)
    rows = snaps.where(F.col("view_date").isin(*[F.lit(d) for d in dates])) if dates else snaps.limit(0)
    return rows.withColumn("day_no", day_no)


def _on_day(day_no: int, c: str) -> F.Column:
    return F.max(F.when(F.col("day_no") == day_no, F.col(c)))


def _has_day(day_no: int) -> F.Column:
    return F.count_if(F.col("day_no") == day_no) > 0


def two_day_diff(days: DataFrame) -> DataFrame:
    """Views on the latest common date minus the one before, per video on both.

    ``days`` holds the rows of ``latest_common_days`` with n = 2.
    """
    g = days.groupBy(*SERIES_KEY).agg(
        _on_day(2, "view_date").alias("prev_date"),
        _on_day(1, "view_date").alias("latest_date"),
        _on_day(2, "view_count").alias("views_prev"),
        _on_day(1, "view_count").alias("views_latest"),
        _on_day(1, "video_url").alias("video_url"),
        (_has_day(1) & _has_day(2)).alias("both"),
    )
    return g.where("both").select(
        *SERIES_KEY, "prev_date", "latest_date", "views_prev", "views_latest",
        (F.col("views_latest") - F.col("views_prev")).alias("view_diff"),
        "video_url", thumbnail_url("video_id").alias("thumbnail_url"))


def growth_acceleration(days: DataFrame) -> DataFrame:
    """Latest daily increase minus the one before, over the three latest common dates."""
    g = days.groupBy(*SERIES_KEY).agg(
        _on_day(1, "view_count").alias("v0"),
        _on_day(2, "view_count").alias("v1"),
        _on_day(3, "view_count").alias("v2"),
        (_has_day(1) & _has_day(2) & _has_day(3)).alias("all3"),
    )
    inc_recent = F.col("v0") - F.col("v1")
    inc_prior = F.col("v1") - F.col("v2")
    return g.where("all3").select(
        *SERIES_KEY, inc_recent.alias("inc_recent"), inc_prior.alias("inc_prior"),
        (inc_recent - inc_prior).alias("daily_increase_change"))


def surge_scores(diff: DataFrame, baseline: DataFrame) -> DataFrame:
    """Latest increase over (usual increase + 1), by mean and by median baseline.

    Both inputs are per video; the join is on the video key, which has no
    hot values.
    """
    j = diff.select(*SERIES_KEY, "view_diff").join(baseline, SERIES_KEY, "left")
    methods = F.explode(F.array(
        F.struct(F.lit("mean").alias("method"), F.col("mean_daily_increase").alias("b")),
        F.struct(F.lit("median").alias("method"), F.col("median_daily_increase").alias("b")),
    ))
    m = j.select(*SERIES_KEY, "view_diff", methods.alias("m"))
    baseline_value = F.coalesce(F.col("m.b"), F.lit(0.0))
    return m.select(*SERIES_KEY, F.col("m.method").alias("method"), "view_diff",
                    baseline_value.alias("baseline"),
                    (F.col("view_diff") / (baseline_value + F.lit(1.0))).alias("score"))


def enrich_with_master(df: DataFrame, master: DataFrame) -> DataFrame:
    """Add title (the id when unknown), publish time, duration and video type.

    Both sides are per video; the join is on ``video_id``.
    """
    m = master.select("video_id", F.col("title").alias("_title"), "published_at", "duration_sec")
    return (df.join(m, "video_id", "left")
            .withColumn("title", F.coalesce(F.col("_title"), F.col("video_id")))
            .withColumn("video_type", video_type("duration_sec"))
            .drop("_title"))


def titles_of(df: DataFrame, master: DataFrame, fallback_to_id: bool = True) -> DataFrame:
    """Add ``title`` from the video master (the id, or NULL, when absent)."""
    m = master.select("video_id", F.col("title").alias("_title"))
    title = F.coalesce(F.col("_title"), F.col("video_id")) if fallback_to_id else F.col("_title")
    return df.join(m, "video_id", "left").withColumn("title", title).drop("_title")


def daily_top_by_type(enriched: DataFrame, top_n: int = 10, candidate_factor: int | None = 4) -> DataFrame:
    """Per channel, the top Shorts and top long-form videos by view increase.

    Candidates are first cut to the channel's top ``candidate_factor * top_n``
    (``None`` skips the cut), so a type can get fewer than ``top_n`` rows.
    """
    order = [F.col("view_diff").desc(), F.col("video_id").asc()]
    rows = enriched.where(F.col("view_diff").isNotNull())
    if candidate_factor is not None:
        rows = top_n_per_group(rows, ["channel"], order, candidate_factor * top_n, "_cand").drop("_cand")
    rows = rows.where(F.col("video_type").isin("Shorts", "Long-form"))
    return top_n_per_group(rows, ["channel", "video_type"], order, top_n, "rank")
