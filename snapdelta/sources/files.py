"""Readers and writers of the landed file formats: daily CSV files and NDJSON video records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from snapdelta.sinks.named_files import write_named_files
from snapdelta.sources.archive import CURRENT_HEADER

# The current daily CSV layout, in file order.
STATS_CSV_SCHEMA = ("videoId string, viewCount bigint, likeCount bigint, commentCount bigint, videoURL string, "
                    "view_date string, channel string")
# One video record of the master, as newline-delimited JSON.
VIDEO_JSON_SCHEMA = ("videoId string, channel string, title string, publishedAt timestamp, durationSec bigint, "
                     "isShort boolean, thumbnail string, tags array<string>, available boolean")


def read_strict_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Every daily statistics CSV below ``folder`` in the fixed 7-column layout.

    Columns are taken by position after the header line; a malformed row
    fails the whole read (the behaviour of a fixed external table).  Each row
    keeps the file it came from as ``source_file`` (the path below ``folder``).
    """
    df = (spark.read.schema(STATS_CSV_SCHEMA).option("header", True).option("mode", "FAILFAST")
          .option("multiLine", True).option("escape", '"')
          .option("recursiveFileLookup", True).option("pathGlobFilter", "*_video_statistics_*.csv").csv(folder))
    rel = F.regexp_extract(F.col("_metadata.file_path"), r"([^/]+/[^/]+)$", 1)
    return df.select(rel.alias("source_file"), "channel", F.col("videoId").alias("video_id"),
                     F.col("viewCount").alias("view_count"), F.col("likeCount").alias("like_count"),
                     F.col("commentCount").alias("comment_count"), F.col("videoURL").alias("video_url"), "view_date")


def read_videos_ndjson(spark: SparkSession, folder: str) -> DataFrame:
    """Typed video records from newline-delimited JSON; unknown keys are ignored."""
    df = spark.read.schema(VIDEO_JSON_SCHEMA).json(folder)
    return df.select(F.col("videoId").alias("video_id"), "channel", "title",
                     F.col("publishedAt").alias("published_at"), F.col("durationSec").alias("duration_sec"),
                     F.col("isShort").alias("is_short"), F.col("thumbnail").alias("thumbnail_url"), "tags",
                     "available")


def write_videos_ndjson(videos: DataFrame, folder: str) -> None:
    """Write video records as newline-delimited JSON under the keys of the master documents; NULL keys are left out."""
    videos.select(F.col("video_id").alias("videoId"), "channel", "title", F.col("published_at").alias("publishedAt"),
                  F.col("duration_sec").alias("durationSec"), F.col("is_short").alias("isShort"), F.col("thumbnail_url").alias("thumbnail"), "tags",
                  "available").write.mode("overwrite").json(folder)


def csv_field(value: Column) -> Column:
    """A value as it stands in a CSV record: quoted only where it has to be, and empty for NULL."""
    quoted = F.concat(F.lit('"'), F.replace(value, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.coalesce(F.when(value.rlike('[,"\r\n]'), quoted).otherwise(value), F.lit(""))


def daily_records(snapshots: DataFrame) -> DataFrame:
    """Canonical rows as records of the daily CSV files: source_file (the file's path), video_id and record."""
    day = F.date_format("view_date", "yyyyMMdd")
    values = ["video_id", F.col("view_count").cast("string"), F.col("like_count").cast("string"), F.col("comment_count").cast("string"),
              "video_url", day, "channel"]
    return snapshots.select(F.concat("channel", F.lit("/"), "channel", F.lit("_video_statistics_"), day, F.lit(".csv")).alias("source_file"), "video_id",
                            F.concat_ws(",", *[csv_field(F.col(v) if isinstance(v, str) else v) for v in values]).alias("record"))


def write_stats_csv(records: DataFrame, folder: str) -> None:
    """Write ``daily_records`` as one CSV file per channel and day, each under the name that its rows carry.

    A day that is written again is replaced whole, and other days stay.
    """
    rows = records.select(F.col("source_file").alias("path"), F.lit(1).alias("line_no"), F.col("record").alias("line"))
    headers = rows.select("path").distinct().select("path", F.lit(0).alias("line_no"), F.lit(CURRENT_HEADER).alias("line"))
    write_named_files(headers.union(rows), folder)
