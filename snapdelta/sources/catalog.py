"""Video and playlist catalogs built from fetched platform records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapdelta.functions.columns import jst_date, thumbnail_url
from snapdelta.functions.durations import duration_seconds, video_type

VIDEO_MASTER_COLUMNS = ["video_id", "channel", "title", "published_at", "published_date", "duration_sec",
                        "is_short", "video_type", "tags", "available", "thumbnail_url"]


def build_video_master(uploads: DataFrame) -> DataFrame:
    """One typed row per video: its latest fetched record.

    A video fetched several times keeps the record with the greatest
    ``fetched_at``; among distinct records still tied, the greatest title (then
    the remaining fields, so the choice is deterministic).  Duration becomes
    seconds, ``is_short`` is true up to 60 s (false when unknown) and the
    publish date is the JST calendar date.  One aggregate per video with a
    map-side partial step, so repeated fetches collapse before the shuffle.
    """
    latest = F.max(F.struct("fetched_at", "title", "published_at", "duration_iso", "channel",
                            "available", "tags"))
    picked = uploads.groupBy("video_id").agg(latest.alias("r"))
    dur = duration_seconds(F.col("r.duration_iso"))
    return picked.select(
        "video_id",
        F.col("r.channel").alias("channel"),
        F.col("r.title").alias("title"),
        F.col("r.published_at").alias("published_at"),
        jst_date(F.col("r.published_at")).alias("published_date"),
        dur.alias("duration_sec"),
        F.coalesce(dur <= 60, F.lit(False)).alias("is_short"),
        video_type(dur).alias("video_type"),
        F.col("r.tags").alias("tags"),
        F.col("r.available").alias("available"),
        thumbnail_url("video_id").alias("thumbnail_url"),
    )


def build_playlist_map(playlists: DataFrame, playlist_items: DataFrame) -> DataFrame:
    """One row per membership of a known playlist; repeated memberships kept.

    Items of playlists missing from the catalog are left out.  The catalog is
    a per-playlist table, far smaller than memberships; Catalyst broadcasts it
    when its statistics allow and otherwise shuffles on ``playlist_id``, which
    spreads well because a playlist holds few items.
    """
    pl = playlists.select(
        "playlist_id",
        F.col("title").alias("playlist_title"),
        F.coalesce(F.col("description"), F.lit("")).alias("playlist_description"),
        "channel",
    )
    return (playlist_items.join(pl, "playlist_id", "inner")
            .select("item_id", "video_id", "playlist_id", "playlist_title", "playlist_description",
                    "position", "channel"))
