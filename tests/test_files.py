"""Round trips through the landed file formats."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from snapdelta.plans import ingest
from snapdelta.sources import files
from snapdelta.sources.catalog import build_video_master
from snapdelta.sources.snapshots import SNAPSHOT_COLUMNS, canonical_snapshots
from snapdelta.sources.tables import read_table
from tests.compare import _rows, spark_rows
from tests.conftest import data_dir


def rows_of(df):
    return _rows(spark_rows(df), df.columns)


def test_stats_csv_round_trip(spark, tmp_path):
    root, folders = data_dir("sf0.001"), [str(tmp_path / "csv"), str(tmp_path / "copy")]
    snaps = canonical_snapshots(read_table(spark, root, "video_stats"))
    records = ingest.write_snapshots(spark, root, *folders)
    names = {row["source_file"] for row in records.select("source_file").distinct().collect()}
    for folder in folders:
        found = {os.path.relpath(os.path.join(at, name), folder) for at, _, files_ in os.walk(folder) for name in files_ if not name.endswith(".crc")}
        assert found == names
        back = canonical_snapshots(files.read_strict_csv(spark, folder))
        assert rows_of(back.select(*SNAPSHOT_COLUMNS)) == rows_of(snaps.select(*SNAPSHOT_COLUMNS))


def test_daily_files_keep_odd_values_and_replace_a_day_whole(spark, tmp_path):
    day, schema = dt.date(2025, 1, 2), "channel string, video_id string, view_count long, like_count long, comment_count long, video_url string, view_date date"
    rows = [("lan", ' a,"b"\r\nc ', -1, None, 3, None, day), ("lan", "plain", 1, 2, 3, "u\nv", day), ("han", "x", 1, 1, 1, "u", day)]
    folder = str(tmp_path / "csv")
    files.write_stats_csv(files.daily_records(spark.createDataFrame(rows, schema)), folder)

    def stored():
        read = files.read_strict_csv(spark, folder)
        return sorted((tuple(r) for r in read.select("channel", "video_id", "view_count", "like_count", "comment_count", "video_url", "view_date").collect()), key=str)

    as_read = lambda given: sorted(((*r[:6], "20250102") for r in given), key=str)
    assert stored() == as_read(rows)
    with open(f"{folder}/han/han_video_statistics_20250102.csv", encoding="utf-8") as file:
        assert file.read() == "videoId,viewCount,likeCount,commentCount,videoURL,view_date,channel\nx,1,1,1,u,20250102,han\n"
    corrected = [("lan", "plain", 9, 2, 3, "u", day)]
    files.write_stats_csv(files.daily_records(spark.createDataFrame(corrected, schema)), folder)
    assert stored() == as_read([*corrected, rows[2]])
    with open(f"{folder}/han/han_video_statistics_20250103.csv", "w", encoding="utf-8") as file:
        file.write("header\nx,no number,1,1,u,20250103,han\n")
    with pytest.raises(Exception):
        stored()


def test_videos_ndjson_round_trip(spark, tmp_path):
    master = build_video_master(read_table(spark, data_dir("sf0.01"), "uploads"))
    folder = str(tmp_path / "videos")
    master.select(F.col("video_id").alias("videoId"), "channel", "title",
                  F.date_format("published_at", "yyyy-MM-dd'T'HH:mm:ss'Z'").alias("publishedAt"),
                  F.col("duration_sec").alias("durationSec"), F.col("is_short").alias("isShort"),
                  F.col("thumbnail_url").alias("thumbnail"), "tags", "available",
                  F.lit("ignored").alias("extraKey")).write.json(folder)
    back = files.read_videos_ndjson(spark, folder)
    cols = ["video_id", "channel", "title", "published_at", "duration_sec", "is_short", "tags", "available"]
    assert rows_of(back.select(*cols)) == rows_of(master.select(*cols))


def test_current_catalog_is_stored_and_read_back(spark, tmp_path):
    root = data_dir("sf0.01")
    stored = ingest.canonical_videos(spark, root, str(tmp_path / "videos"), "current_videos")
    expected = ingest.canonical_videos(spark, root)
    assert rows_of(stored) == rows_of(expected) == rows_of(spark.table("current_videos"))
