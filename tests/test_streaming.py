"""Streaming upkeep equals the batch result whatever the arrival order, batching and restarts."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from snapdelta.plans import series
from snapdelta.sinks.store import write_snapshot_store
from snapdelta.sources.snapshots import SNAPSHOT_COLUMNS, canonical_snapshots
from snapdelta.sources.tables import read_table
from snapdelta.streaming.snapshot_store import stream_snapshot_store
from tests.compare import _rows, spark_rows
from tests.conftest import data_dir


def land_in_chunks(df, folder, n_chunks, order_desc_col=None):
    """Write ``df`` as ``n_chunks`` files landing in the given order (chunk k as file k)."""
    bucket = F.pmod(F.xxhash64(*df.columns), F.lit(n_chunks))
    paths = []
    for k in range(n_chunks):
        p = os.path.join(folder, f"chunk{k:02d}")
        df.where(bucket == k).coalesce(1).write.parquet(p)
        paths.append(p)
    return paths


def move_in(paths, source, start, stop):
    os.makedirs(source, exist_ok=True)
    for p in paths[start:stop]:
        for name in os.listdir(p):
            if name.endswith(".parquet"):
                os.rename(os.path.join(p, name), os.path.join(source, f"{os.path.basename(p)}-{name}"))


def same(a, b):
    return _rows(spark_rows(a), a.columns) == _rows(spark_rows(b.select(*a.columns)), a.columns)


def test_snapshot_store_stream_with_restart(spark, tmp_path):
    root = data_dir("sf0.01")
    vs = read_table(spark, root, "video_stats")
    staged = land_in_chunks(vs, str(tmp_path / "staged"), 4)
    source, out = str(tmp_path / "landing"), str(tmp_path / "out")
    move_in(staged, source, 0, 2)
    stream_snapshot_store(spark, root, out, source_dir=source, max_files_per_trigger=1)
    move_in(staged, source, 2, 4)
    result = stream_snapshot_store(spark, root, out, source_dir=source, max_files_per_trigger=1)
    assert same(canonical_snapshots(vs).select(*SNAPSHOT_COLUMNS), result)


def test_difference_view_shows_corrected_days(spark, tmp_path):
    """Views of the store are made up here: a day that is replaced changes the differences of the next query."""
    root, store = data_dir("sf0.001"), str(tmp_path / "jobs" / "store")
    assert same(series.gap_aware_diff(spark, root), series.gap_aware_diff(spark, root, str(tmp_path / "jobs"), "store_diff"))
    day = spark.table("store_diff").where("view_diff is not null").agg(F.max("view_date")).first()[0]
    old = spark.table("store_diff").where(F.col("view_date") == day)
    before = old.agg(F.sum("view_diff"), F.count("view_diff")).first()
    corrected = old.select(*SNAPSHOT_COLUMNS).withColumn("view_count", F.col("view_count") + 1).checkpoint()
    write_snapshot_store(corrected, store)
    after = spark.table("store_diff").where(F.col("view_date") == day).agg(F.sum("view_diff"), F.count("view_diff")).first()
    assert after[0] == before[0] + before[1] and after[1] == before[1]
