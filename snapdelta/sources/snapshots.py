"""The canonical snapshot store: one row per channel, video and day.

Daily statistics land as one CSV file per channel and day.  A file can be
rewritten (corrections replace a whole file), a row can land again in the next
day's file, and old files lack the channel or date columns.  The canonical
rows fill those from the path, drop rows without a usable date, and keep one
row per (channel, video_id, view_date): the one from the greatest file path.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapdelta.functions.columns import parse_yyyymmdd

SNAPSHOT_KEY = ["channel", "video_id", "view_date"]
SERIES_KEY = ["channel", "video_id"]
COUNTERS = ["view_count", "like_count", "comment_count"]
SNAPSHOT_COLUMNS = ["channel", "video_id", "view_count", "like_count", "comment_count", "video_url", "view_date"]


def file_date_of(path: str | F.Column) -> F.Column:
    """Date from the 8 digits before '.csv' at the end of a path; NULL if none."""
    p = F.col(path) if isinstance(path, str) else path
    return parse_yyyymmdd(F.regexp_extract(p, r"([0-9]{8})\.csv$", 1))


def dated_rows(video_stats: DataFrame) -> DataFrame:
    """Raw rows with channel and view_date filled from the path; date may be NULL.

    ``channel`` falls back to the folder (text before the first '/');
    ``view_date`` is the column read as YYYYMMDD, or the file name's date only
    when the column is NULL.
    """
    channel = F.coalesce(F.col("channel"), F.substring_index("source_file", "/", 1))
    view_date = F.when(F.col("view_date").isNull(), file_date_of("source_file")).otherwise(
        parse_yyyymmdd("view_date"))
    return video_stats.select(
        "source_file",
        channel.alias("channel"),
        "video_id", "view_count", "like_count", "comment_count", "video_url",
        F.col("view_date").alias("raw_view_date"),
        view_date.alias("view_date"),
    )


def snapshot_days(video_stats: DataFrame) -> DataFrame:
    """Distinct (channel, view_date) pairs that have at least one usable row.

    Deduplication never changes which pairs exist, so per-channel and per-date
    facts (latest day, shared days, reporting month) come from this cheap,
    column-pruned scan with a map-side distinct instead of the full store.
    """
    return (dated_rows(video_stats).where(F.col("view_date").isNotNull())
            .select("channel", "view_date").distinct())


def raw_date_range(video_stats: DataFrame, start: str, end: str, iso_too: bool = False) -> DataFrame:
    """Rows that can fall in [start, end], as a filter Parquet can push down.

    Well-formed ``YYYYMMDD`` text orders like the dates it names, so a text
    range on the raw column skips row groups and files outside the period;
    rows whose date comes from the file name (NULL column) are kept, and with
    ``iso_too`` so are ``YYYY-MM-DD`` texts of the period.  Only a pre-filter:
    the exact date test runs after parsing.
    """
    lo, hi = start.replace("-", ""), end.replace("-", "")
    raw = F.col("view_date")
    cond = raw.isNull() | raw.between(F.lit(lo), F.lit(hi))
    if iso_too:
        cond = cond | raw.between(F.lit(start), F.lit(end))
    return video_stats.where(cond)


def quarantined_rows(video_stats: DataFrame) -> DataFrame:
    """Rows left out of the store because no usable date could be derived."""
    return (dated_rows(video_stats).where(F.col("view_date").isNull())
            .withColumn("reason", F.lit("unusable_view_date")))


def latest_rows(video_stats: DataFrame) -> DataFrame:
    """Canonical snapshot rows from typed daily CSV rows, with the file that each comes from.

    Per (channel, video_id, view_date) the row of the greatest ``source_file``
    wins; remaining ties go to the greatest counters, then URL (NULL lowest).

    Text in an aggregate makes Spark sort, so aggregating before the shuffle
    would hold all rows of a scanned split, however large it is.  The rows are
    shuffled by video first instead: scanning tasks hold nothing, and one sort
    of a bounded partition serves this aggregate and all later windows of a video.
    """
    rows = dated_rows(video_stats).where(F.col("view_date").isNotNull()).repartition(*SERIES_KEY)
    best = F.max(F.struct("source_file", "view_count", "like_count", "comment_count", "video_url"))
    return (rows.groupBy(*SNAPSHOT_KEY).agg(best.alias("b"))
            .select("b.source_file", "channel", "video_id", "b.view_count", "b.like_count", "b.comment_count",
                    "b.video_url", "view_date"))


def canonical_snapshots(video_stats: DataFrame) -> DataFrame:
    """Canonical snapshot rows: one per channel, video and day."""
    return latest_rows(video_stats).drop("source_file")
