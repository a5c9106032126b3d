"""The archive migration and the jobs on video progress, on small tables made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest

from snapdelta.plans import migration
from snapdelta.sources.files import read_strict_csv

HEADER = "videoId,viewCount,likeCount,commentCount,videoURL,view_date"
STATS = "source_file string, channel string, video_id string, view_count long, like_count long, comment_count long, video_url string, view_date string"
UPLOADS = ("video_id string, channel string, title string, published_at timestamp, duration_iso string, tags array<string>, "
           "available boolean, fetched_at timestamp")


def name(day: str, top: str = "old") -> str:
    return f"{top}/lan/lan_video_statistics_{day}.csv"


def save(spark, root, table, rows, schema):
    spark.createDataFrame(rows, schema).write.parquet(f"{root}/{table}.parquet")


@pytest.fixture()
def archive_root(spark, tmp_path):
    files = {
        name("20250101"): [HEADER + "\r", "v1,10,1,1,u,20250101\r", "", "v2,x,1", "", ""],
        name("20250102"): [HEADER, "v1,99,1,1,u,20250102"],  # the store has this day
        name("20250103"): [HEADER + ",channel", "v1,5,1,1,u,20250103,lan", ""],
        name("20250103", "zzz"): [HEADER, "v1,6,1,1,u,20250103"],  # a copy of the day on a later path
        name("20250104"): ["﻿" + HEADER, "v1,7,1,1,u,20250104"],
        name("20250105"): [],
    }
    at = dt.datetime(2026, 1, 1)
    save(spark, tmp_path, "legacy_files", [(p, 10, at) for p in files], "path string, size_bytes long, modified_at timestamp")
    save(spark, tmp_path, "legacy_lines", [(p, i, x) for p, lines in files.items() for i, x in enumerate(lines, 1)],
         "path string, line_no long, line string")
    stored = [(f"lan/lan_video_statistics_{d}.csv", "lan", "v1", n, 1, 1, "u", d) for d, n in [("20250102", 20), ("20250201", 30)]]
    save(spark, tmp_path, "video_stats", stored, STATS)
    return str(tmp_path)


def test_migration_adds_the_channel_and_keeps_all_else(spark, archive_root):
    got = {(r.source_file[-12:-4], r.line_no): r.line for r in migration.apply_legacy_migration(spark, archive_root).collect()}
    assert got == {
        ("20250101", 1): HEADER + ",channel", ("20250101", 2): "v1,10,1,1,u,20250101,lan", ("20250101", 3): "lan", ("20250101", 4): "v2,x,1,lan",
        ("20250103", 1): HEADER + ",channel", ("20250103", 2): "v1,5,1,1,u,20250103,lan", ("20250103", 3): ""}


def test_second_migration_writes_nothing(spark, archive_root, tmp_path):
    out = str(tmp_path / "moved")
    first = migration.apply_legacy_migration(spark, archive_root, out)
    assert first.count() == 7
    report = {r.action: (r.files, r.data_rows) for r in spark.read.parquet(f"{out}/report").collect()}
    assert report == {"write": (2, 4), "skip_existing": (1, 1), "skip_copy": (1, 1), "skip_broken": (1, 1), "unreadable": (1, 0)}
    assert spark.read.parquet(f"{out}/issues").count() > 0
    texts = spark.read.option("recursiveFileLookup", True)
    stored = sorted(r.value for r in texts.text(f"{out}/store").collect())
    migration.apply_legacy_migration(spark, archive_root, out)
    assert {r.action for r in spark.read.parquet(f"{out}/report").collect()} == {"skip_existing", "skip_broken", "unreadable"}
    assert sorted(r.value for r in texts.text(f"{out}/store").collect()) == stored


def test_limited_migration_counts_skipped_files_and_can_be_read_strictly(spark, archive_root, tmp_path):
    out = str(tmp_path / "trial")
    for written, skipped in ((1, 1), (0, 2)):  # the second trial does not go on to further files
        migration.apply_legacy_migration(spark, archive_root, out, channels=["lan"], limit=2)
        report = {r.action: r.files for r in spark.read.parquet(f"{out}/report").collect()}
        assert (report.get("write", 0), report["skip_existing"]) == (written, skipped)
    assert migration.apply_legacy_migration(spark, archive_root, channels=["han"]).count() == 0
    clean = [("a/han/han_video_statistics_20250101.csv", [HEADER, "v1,10,1,1,u,20250101"])]
    root = str(tmp_path / "clean")
    save(spark, root, "legacy_files", [(clean[0][0], 10, dt.datetime(2026, 1, 1))], "path string, size_bytes long, modified_at timestamp")
    save(spark, root, "legacy_lines", [(p, i, x) for p, lines in clean for i, x in enumerate(lines, 1)], "path string, line_no long, line string")
    save(spark, root, "video_stats", [], STATS)
    migration.apply_legacy_migration(spark, root, f"{root}/out")
    row = read_strict_csv(spark, f"{root}/out/store").first()
    assert (row.source_file, row.channel, row.video_id, row.view_count) == ("han/han_video_statistics_20250101.csv", "han", "v1", 10)
    assert not (tmp_path / "clean/out/issues").exists()  # nothing suspicious, so no log


def test_merged_store_is_reconciled_by_month(spark, archive_root):
    got = {r.month: tuple(r)[2:] for r in migration.verify_migration(spark, archive_root).collect()}
    # v1 falls from 20 to 5 on 3 January, and has no row from then to February; v2's short line has no date of its own.
    assert got == {"2025-01": (2, 3, 4, 3, 1, 0), "2025-02": (0, 0, 1, 0, 0, 1)}
