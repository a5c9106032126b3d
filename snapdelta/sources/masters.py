"""Master JSON documents: validated and exploded into typed video records.

A document is ``{"updated_at": ..., "channels": [...], "videos": [...]}``.
Error pages, ``[]`` and documents without videos are rejected whole before
anything is written; valid ones are kept raw and exploded one record per
video, keys unchanged and unknown keys ignored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapdelta.functions.columns import is_json_object, json_array_size, jst_date
from snapdelta.operators.joins import top_n_per_group

DOC_SCHEMA = "struct<updated_at: string, videos: array<string>>"
VIDEO_SCHEMA = ("struct<videoId: string, channel: string, title: string, publishedAt: string, "
                "durationSec: bigint, isShort: boolean, thumbnail: string, tags: array<string>, "
                "available: boolean>")


def document_validity(docs: DataFrame) -> DataFrame:
    """Each document with ``valid`` and, when invalid, a ``reason``."""
    is_object = is_json_object("body")
    n_videos = json_array_size("body", "videos")
    reason = (F.when(~is_object, F.lit("not_json_object"))
              .when(n_videos.isNull(), F.lit("no_videos_array"))
              .when(n_videos == 0, F.lit("empty_videos")))
    return docs.withColumn("reason", reason).withColumn("valid", F.col("reason").isNull())


def invalid_documents(docs: DataFrame) -> DataFrame:
    """Rejected documents with their reason."""
    return document_validity(docs).where(~F.col("valid")).select("doc_id", "channel", "fetched_at", "reason")


def valid_documents(docs: DataFrame) -> DataFrame:
    """Valid documents, raw body unchanged."""
    return document_validity(docs).where("valid").drop("valid", "reason")


def load_master_documents(docs: DataFrame) -> DataFrame:
    """One typed record per element of ``videos`` of each valid document."""
    d = F.from_json("body", DOC_SCHEMA)
    exploded = valid_documents(docs).select(
        "doc_id", "channel", "fetched_at", d["updated_at"].alias("updated_at_text"),
        F.posexplode(d["videos"]).alias("pos", "v"))
    v = F.from_json("v", VIDEO_SCHEMA)
    return exploded.select(
        "doc_id", F.col("pos").cast("int").alias("pos"), "channel",
        F.col("updated_at_text").try_cast("timestamp").alias("updated_at"),
        v["videoId"].alias("video_id"), v["title"].alias("title"),
        v["publishedAt"].try_cast("timestamp").alias("published_at"),
        v["durationSec"].alias("duration_sec"), v["isShort"].alias("is_short"),
        v["thumbnail"].alias("thumbnail_url"), v["tags"].alias("tags"), v["available"].alias("available"),
        "fetched_at",
    )


def catalog_changes(records: DataFrame) -> DataFrame:
    """Per channel: videos added and removed between its two latest refreshes.

    A refresh is the JST date of ``fetched_at``; its catalog is the distinct
    video ids of all valid documents that day.  Membership of each video in
    the two refreshes is one aggregate per video, so no set join is needed.
    """
    r = records.where(F.col("video_id").isNotNull()).withColumn("refresh", jst_date("fetched_at"))
    refreshes = r.select("channel", "refresh").distinct()
    two = top_n_per_group(refreshes, ["channel"], [F.col("refresh").desc()], 2, "k")
    pairs = (two.groupBy("channel").agg(F.max("refresh").alias("current_date"), F.min("refresh").alias("previous_date"),
                                        F.count("*").alias("n")).where(F.col("n") == 2).drop("n"))
    rows = r.join(pairs, ["channel"]).where(
        (F.col("refresh") == F.col("current_date")) | (F.col("refresh") == F.col("previous_date")))
    per_video = rows.groupBy("channel", "previous_date", "current_date", "video_id").agg(
        F.bool_or(F.col("refresh") == F.col("current_date")).alias("cur"),
        F.bool_or(F.col("refresh") == F.col("previous_date")).alias("prev"),
        F.bool_or((F.col("refresh") == F.col("current_date")) & F.coalesce(F.col("is_short"), F.lit(False))).alias("short"),
    )
    return per_video.groupBy("channel", "previous_date", "current_date").agg(
        F.count_if("cur").alias("total_videos"),
        F.count_if(F.col("cur") & ~F.col("prev")).alias("new_videos"),
        F.count_if(F.col("prev") & ~F.col("cur")).alias("deleted_videos"),
        F.count_if(F.col("cur") & F.col("short")).alias("shorts"),
    )


def current_catalog(records: DataFrame) -> DataFrame:
    """The videos of every channel's latest refresh, from the records of valid documents.

    A day on which all documents are invalid is no refresh, so the catalog before it stays in force.  Of several records
    of a video the one fetched last counts.
    """
    refreshed = records.withColumn("refresh", jst_date("fetched_at"))
    latest = refreshed.groupBy("channel").agg(F.max("refresh").alias("refresh"))
    fields = ["title", "published_at", "duration_sec", "is_short", "thumbnail_url", "tags", "available"]
    last = F.max_by(F.struct(*fields), F.struct("fetched_at", "doc_id", "pos"))
    return (refreshed.where("video_id is not null").join(latest, ["channel", "refresh"]).groupBy("channel", "video_id")
            .agg(last.alias("last")).select("channel", "video_id", "last.*"))
