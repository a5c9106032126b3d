"""Continuous ingestion of landed statistics responses.

Responses are landed per micro-batch; then every channel-day the batch
touches is derived again from all its landed responses with the batch rule
(the greatest run whose responses are all valid).  A late run with a greater
id therefore replaces the day, a failed run never does, and a smaller run
arriving late changes nothing.  Each touched channel-day is replaced whole;
a day left without any valid run keeps one marker row (NULL video_id) so
that its older rows are removed too, and readers skip the marker.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapdelta.sources import responses
from snapdelta.sources.snapshots import SNAPSHOT_COLUMNS
from snapdelta.sources.tables import read_table
from snapdelta.streaming.common import (file_stream, read_or_none, replace_partitions, resumed_path, run_until_done,
                                        table_stream, write_epoch)

DAY = ["channel", "view_date"]


def process_batch(batch: DataFrame, epoch_id: int, out_dir: str, channels: DataFrame) -> None:
    """Land one micro-batch and re-derive the channel-days it touches."""
    spark = batch.sparkSession
    write_epoch(batch, f"{out_dir}/landing", epoch_id, ["view_date"])
    write_epoch(responses.invalid_responses(batch), f"{out_dir}/quarantine", epoch_id)
    # One batch touches few dates; as literals they prune the landed responses.
    dates = [r.view_date for r in batch.select("view_date").distinct().collect()]
    landed = (spark.read.schema(batch.schema).parquet(f"{out_dir}/landing").select(*batch.columns)
              .where(F.col("view_date").isin(dates)))
    touched = batch.select(*DAY).distinct()
    day_responses = landed.join(touched, DAY, "left_semi")
    rows = responses.ingest_daily_statistics(day_responses).withColumn("raw_day", F.date_format("view_date", "yyyyMMdd"))
    marker = (touched.join(rows.select("channel", F.col("raw_day").alias("view_date")).distinct(), DAY, "left_anti")
              .select("channel", *[F.lit(None).cast("string").alias(c) for c in ["video_id"]],
                      *[F.lit(None).cast("bigint").alias(c) for c in ["view_count", "like_count", "comment_count"]],
                      F.lit(None).cast("string").alias("video_url"),
                      F.lit(None).cast("date").alias("view_date_typed"), F.col("view_date").alias("raw_day")))
    out = rows.select("channel", "video_id", "view_count", "like_count", "comment_count", "video_url",
                      F.col("view_date").alias("view_date_typed"), "raw_day").unionByName(marker)
    replace_partitions(out, f"{out_dir}/snapshots", ["channel", "raw_day"])
    # Status of every listed channel on the dates the batch touches, from all
    # responses landed for those dates.
    typed_dates = [d for d in (responses_date(x) for x in dates) if d is not None]
    status_days = responses.ingest_status(landed, channels, typed_dates)
    replace_partitions(status_days.withColumn("raw_day", F.date_format("view_date", "yyyyMMdd")),
                       f"{out_dir}/status", ["channel", "raw_day"])


def responses_date(text: str | None) -> dt.date | None:
    """A ``YYYYMMDD`` text as a date, or None."""
    try:
        return dt.datetime.strptime(text, "%Y%m%d").date() if text and len(text) == 8 and text.isdigit() else None
    except ValueError:
        return None


def stream_ingest_statistics(spark: SparkSession, root: str, out_dir: str | None = None,
                             source_dir: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Run the continuous ingestion over all landed responses, then return the snapshot rows."""
    out_dir = out_dir or resumed_path(spark, "statistics-stream", source_dir or f"{root.rstrip('/')}/stat_responses.parquet")
    like = read_table(spark, root, "stat_responses") if source_dir is None else spark.read.parquet(source_dir)
    channels = read_table(spark, root, "channel_list").select("channel")
    if source_dir is None:
        stream = table_stream(spark, root, "stat_responses", like, max_files_per_trigger)
    else:
        stream = file_stream(spark, source_dir, like, max_files_per_trigger)
    query = (stream.writeStream.foreachBatch(lambda df, eid: process_batch(df, eid, out_dir, channels))
             .option("checkpointLocation", f"{out_dir}/_checkpoint").trigger(availableNow=True).start())
    run_until_done(query)
    return read_snapshots(spark, out_dir)


def read_snapshots(spark: SparkSession, out_dir: str) -> DataFrame:
    """Snapshot rows kept by the continuous ingestion (markers skipped)."""
    stored = read_or_none(spark, f"{out_dir}/snapshots")
    if stored is None:
        schema = "channel string, video_id string, view_count bigint, like_count bigint, comment_count bigint, " \
                 "video_url string, view_date date"
        return spark.createDataFrame([], schema)
    return (stored.where(F.col("video_id").isNotNull())
            .select("channel", "video_id", "view_count", "like_count", "comment_count", "video_url",
                    F.col("view_date_typed").alias("view_date"))).select(*SNAPSHOT_COLUMNS)
