"""Files written by the jobs: stores, quarantines, exports, and their rerun behaviour."""

from __future__ import annotations

import datetime as dt
import glob
import os

import pytest
from pyspark.sql import functions as F

from snapdelta.operators import archive as archive_ops
from snapdelta.operators.series import add_counter_diffs
from snapdelta.plans import catalog, comments, daily, ingest, ranking, series
from snapdelta.sources.ranking_input import typed_ranking_rows
from snapdelta.sources.tables import read_table
from tests.compare import _rows, spark_rows
from tests.conftest import data_dir

ROOT = "sf0.001"


def rows_of(df):
    return _rows(spark_rows(df), df.columns)


def test_canonical_store_rerun_is_unchanged(spark, tmp_path):
    root, out = data_dir(ROOT), str(tmp_path / "store")
    first = rows_of(series.canonical_snapshots(spark, root, out, "video_statistics"))
    second = rows_of(series.canonical_snapshots(spark, root, out, "video_statistics"))
    assert first == second and len(first) > 0
    assert rows_of(spark.table("video_statistics")) == first
    assert os.path.isdir(os.path.join(out, "quarantine"))
    assert glob.glob(os.path.join(out, "store", "view_date=*"))


def test_statistics_ingest_writes_quarantine_status_and_is_idempotent(spark, tmp_path):
    root, out = data_dir("sf0.01"), str(tmp_path / "ingest")
    ingest.ingest_daily_statistics(spark, root, out)
    first = rows_of(spark.read.parquet(f"{out}/snapshots"))
    ingest.ingest_daily_statistics(spark, root, out)
    assert rows_of(spark.read.parquet(f"{out}/snapshots")) == first
    status = spark.read.parquet(f"{out}/status")
    assert {r.status for r in status.collect()} <= {"ok", "failed"}
    channels = {r.channel for r in read_table(spark, root, "channel_list").collect()}
    assert {r.channel for r in status.collect()} == channels
    assert set(spark.read.parquet(f"{out}/quarantine").columns) >= {"response_id", "reason"}


def test_master_documents_rejections_and_raw_copies(spark, tmp_path):
    root, out = data_dir("sf0.01"), str(tmp_path / "masters")
    recs = ingest.load_master_documents(spark, root, out)
    docs = read_table(spark, root, "master_docs")
    rejected = spark.read.parquet(f"{out}/rejected")
    raw = spark.read.parquet(f"{out}/raw")
    assert rejected.count() + raw.count() == docs.count()
    assert raw.join(docs, ["doc_id", "body"], "left_anti").count() == 0
    assert spark.read.json(f"{out}/videos").count() == recs.count()


def test_alignment_reports_changed_files(spark):
    root = data_dir("sf0.01")
    files, lines = read_table(spark, root, "legacy_files"), read_table(spark, root, "legacy_lines")
    changed = archive_ops.files_changed(files, lines)
    assert changed.where(F.col("header_line") == "videoId,viewCount,likeCount,commentCount,videoURL,view_date") \
        .count() == 0


def test_cohort_report_exports(spark, tmp_path):
    out = str(tmp_path / "cohort")
    catalog.cohort_genre_report(spark, data_dir("sf0.01"), out)
    for part in ["coverage", "ranking", "genre_summary", "genre_top"]:
        files = glob.glob(os.path.join(out, part, "part-*.csv"))
        assert files, part
        with open(sorted(files)[0], encoding="utf-8") as fh:
            assert "," in fh.readline()


def test_daily_report_writes_one_folder_per_board(spark, tmp_path):
    out = str(tmp_path / "daily")
    daily.daily_ranking_report(spark, data_dir("sf0.01"), out_dir=out)
    boards = {os.path.basename(p).split("=", 1)[1] for p in glob.glob(os.path.join(out, "board=*"))}
    assert boards >= {"shorts", "long_form", "surge_mean", "surge_median", "acceleration"}


def test_comment_report_exports(spark, tmp_path):
    out = str(tmp_path / "comments")
    comments.comment_analysis_report(spark, data_dir(ROOT), out)
    assert glob.glob(os.path.join(out, "comments", "video_id=*", "part-*.csv"))
    assert glob.glob(os.path.join(out, "word_frequencies", "video_id=*", "part-*.csv"))
    assert glob.glob(os.path.join(out, "keyword_daily_counts", "part-*.csv"))


def test_playlist_report_writes_answer_key_and_fails_without_eligible(spark, tmp_path):
    root, out = data_dir("sf0.01"), str(tmp_path / "ranking")
    ranking.playlist_ranking_report(spark, root, out)
    for part in ["audit", "answer_key_videos", "answer_key_slots"]:
        assert glob.glob(os.path.join(out, part, "part-*.csv")), part
    with pytest.raises(ValueError):
        ranking.playlist_eligibility(spark, root, min_pool=10 ** 9)


def test_ranking_input_requires_columns(spark):
    df = read_table(spark, data_dir(ROOT), "ranking_rows").drop("view_diff")
    with pytest.raises(ValueError):
        typed_ranking_rows(df)


def test_video_master_store_replaces_only_present_channels(spark, tmp_path):
    root, out = data_dir("sf0.01"), str(tmp_path / "master")
    catalog.build_video_master(spark, root, out)
    channels = sorted(os.path.basename(p) for p in glob.glob(os.path.join(out, "channel=*")))
    uploads = read_table(spark, root, "uploads")
    one = uploads.where(F.col("channel") == uploads.first().channel)
    from snapdelta.sinks.store import write_partitions
    from snapdelta.sources.catalog import build_video_master
    write_partitions(build_video_master(one.limit(1)), out, ["channel"])
    assert sorted(os.path.basename(p) for p in glob.glob(os.path.join(out, "channel=*"))) == channels
    assert spark.read.parquet(out).count() < catalog.build_video_master(spark, root).count()


def test_snapshots_can_come_from_a_written_store(spark, tmp_path):
    root, out = data_dir(ROOT), str(tmp_path / "store")
    series.canonical_snapshots(spark, root, out, "video_statistics")
    assert rows_of(series.snapshots(spark, root, store=f"{out}/store")) == rows_of(series.snapshots(spark, root))
    assert rows_of(series.days(spark, root, f"{out}/store")) == rows_of(series.days(spark, root))


def test_playlist_map_is_stored_by_channel(spark, tmp_path):
    out = str(tmp_path / "map")
    rows = catalog.build_playlist_map(spark, data_dir(ROOT), out)
    assert rows_of(spark.read.parquet(out).select(*rows.columns)) == rows_of(rows)


def test_retired_snapshots_lose_no_growth(spark, tmp_path):
    root, out = data_dir(ROOT), str(tmp_path / "retired")
    growth = lambda diffs: diffs.agg(F.sum("view_count_diff")).first()[0]
    series.retire_old_snapshots(spark, root, out_dir=out)
    kept, carried, totals = (spark.read.parquet(f"{out}/{name}") for name in ("store", "carried", "totals"))
    assert kept.count() + totals.agg(F.sum("snapshots")).first()[0] == series.canonical_snapshots(spark, root).count()
    since = add_counter_diffs(kept.unionByName(carried))
    assert growth(since) + totals.agg(F.sum("views_gained")).first()[0] == growth(series.counter_diffs(spark, root))
