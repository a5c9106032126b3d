"""Keep the canonical snapshot store current as daily CSV rows land.

Each micro-batch is merged into the store by (channel, video_id, view_date):
a landed row replaces the stored one only when it wins the canonical rule
(greatest source file, then greatest counters).  Only the days a batch
touches are rewritten, and the merge is idempotent, so a batch replayed after
a restart leaves the store as it was.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapdelta.sources.snapshots import SNAPSHOT_COLUMNS, SNAPSHOT_KEY, dated_rows
from snapdelta.sources.tables import read_table
from snapdelta.streaming.common import (file_stream, read_or_none, replace_partitions, resumed_path, run_until_done,
                                        table_stream, write_epoch)

STORE_COLUMNS = ["source_file"] + SNAPSHOT_COLUMNS


def winners(rows: DataFrame) -> DataFrame:
    """The winning row per key among dated rows that carry ``source_file``."""
    best = F.max(F.struct("source_file", "view_count", "like_count", "comment_count", "video_url"))
    return (rows.groupBy(*SNAPSHOT_KEY).agg(best.alias("b"))
            .select(F.col("b.source_file").alias("source_file"), "channel", "video_id", "b.view_count",
                    "b.like_count", "b.comment_count", "b.video_url", "view_date"))


def merge_batch(batch: DataFrame, epoch_id: int, store: str, quarantine: str) -> None:
    """Upsert one micro-batch of landed rows into the store."""
    spark = batch.sparkSession
    rows = dated_rows(batch)
    write_epoch(rows.where(F.col("view_date").isNull()).drop("view_date"), quarantine, epoch_id)
    fresh = rows.where(F.col("view_date").isNotNull()).select(*STORE_COLUMNS)
    current = read_or_none(spark, store)
    if current is not None:
        # One batch touches few days; as literals they prune the store's partitions.
        days = [row.view_date for row in fresh.select("view_date").distinct().collect()]
        touched = current.where(F.col("view_date").isin(days)).select(*STORE_COLUMNS)
        fresh = fresh.unionByName(touched)
    replace_partitions(winners(fresh), store, ["view_date"])


def stream_snapshot_store(spark: SparkSession, root: str, out_dir: str | None = None,
                          source_dir: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Run the store upkeep over all landed rows, then return the store's rows.

    ``source_dir`` is the folder the daily rows land in (by default the
    ``video_stats`` table of ``root``).  Progress is saved in
    ``<out_dir>/_checkpoint``; rerunning with the same ``out_dir`` resumes
    where the last run stopped.
    """
    out_dir = out_dir or resumed_path(spark, "snapshot-store", source_dir or f"{root.rstrip('/')}/video_stats.parquet")
    like = read_table(spark, root, "video_stats") if source_dir is None else spark.read.parquet(source_dir)
    store, quarantine = f"{out_dir}/store", f"{out_dir}/quarantine"
    if source_dir is None:
        stream = table_stream(spark, root, "video_stats", like, max_files_per_trigger)
    else:
        stream = file_stream(spark, source_dir, like, max_files_per_trigger)
    query = (stream.writeStream.foreachBatch(lambda df, eid: merge_batch(df, eid, store, quarantine))
             .option("checkpointLocation", f"{out_dir}/_checkpoint").trigger(availableNow=True).start())
    run_until_done(query)
    current = read_or_none(spark, store)
    if current is None:
        return like.limit(0).select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in like.schema
                                      if f.name in SNAPSHOT_COLUMNS])
    return current.select(*SNAPSHOT_COLUMNS)
