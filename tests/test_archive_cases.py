"""Archive audit and reading on small hand-made files (legacy header, channel 'lan', date 20260918)."""

from __future__ import annotations

import datetime as dt

from snapdelta.operators import archive
from snapdelta.plans.migration import classify_files

HEADER = "videoId,viewCount,likeCount,commentCount,videoURL,view_date"


def landed(spark, files):
    """(legacy_files, legacy_lines) frames from {path: [lines]}; None marks an unreadable file."""
    listing = [(p, 0 if ls == [] else 10, dt.datetime(2026, 9, 19)) for p, ls in files.items()]
    lines = [(p, i + 1, line) for p, ls in files.items() if ls for i, line in enumerate(ls)]
    lf = spark.createDataFrame(listing, "path string, size_bytes bigint, modified_at timestamp")
    ll = spark.createDataFrame(lines, "path string, line_no bigint, line string")
    return lf, ll


P = "legacy_stats/lan/lan_video_statistics_20260918.csv"


def issues(spark, lines):
    lf, ll = landed(spark, {P: lines})
    return [(r.line_no, r.seq, r.column, r.value, r.reason)
            for r in archive.legacy_row_issues(lf, ll).orderBy("line_no", "seq").collect()]


def test_clean_row_has_no_issue(spark):
    assert issues(spark, [HEADER, "v1,10,2,1,https://x/v1,20260918"]) == []


def test_issue_order_within_a_line(spark):
    assert issues(spark, [HEADER, "v1,123.0,abc,1,https://x/v1,20260101"]) == [
        (2, 1, "view_date", "20260101", "date_mismatch"),
        (2, 2, "viewCount", "123.0", "not_integer"),
        (2, 3, "likeCount", "abc", "not_integer")]


def test_issue_on_second_data_row(spark):
    assert issues(spark, [HEADER, "v1,10,2,1,u,20260918", "v2,bad,2,1,u,20260918"]) == [
        (3, 1, "viewCount", "bad", "not_integer")]


def test_short_row_is_reported_and_kept(spark):
    got = issues(spark, [HEADER, "v1,10,2,1,u"])
    assert got[0] == (2, 1, "(width)", "5", "width")
    assert got[1] == (2, 2, "view_date", "", "date_mismatch")


def test_trailing_empty_lines_and_crlf_are_not_data(spark):
    assert issues(spark, [HEADER + "\r", "v1,10,2,1,u,20260918\r", "", ""]) == []


def test_other_headers_are_not_audited(spark):
    for header in ["a,b,c", HEADER + ",channel", "\ufeff" + HEADER]:
        assert issues(spark, [header, "v1,x,y,z"]) == []


def test_file_kinds(spark):
    lf, ll = landed(spark, {
        P: [HEADER, "v1,1,1,1,u,20260918"],
        "legacy_stats/lan/lan_video_statistics_20260919.csv": ["a,b,c"],
        "legacy_stats/lan/lan_video_statistics_20260920.csv": [HEADER + ",channel"],
        "legacy_stats/lan/lan_video_statistics_20260921.csv": [],
        "legacy_stats/lan/other_video_statistics_20260918.csv": [HEADER],
    })
    kinds = {r.path.rsplit("_", 1)[1]: r.kind for r in archive.file_kinds(lf, ll).collect()}
    assert kinds == {"20260918.csv": "legacy", "20260919.csv": "wrong_header", "20260920.csv": "converted",
                     "20260921.csv": "empty"}


def test_alignment_fills_only_absent_columns(spark):
    lf, ll = landed(spark, {
        "legacy_stats/lan/lan_video_statistics_20240710.csv": ["videoId, viewCount,likeCount,commentCount",
                                                               " v1 ,bad,2,3", "", "v2,1,2"],
    })
    got = [(r.line_no, r.line) for r in archive.align_schema(lf, ll).orderBy("line_no").collect()]
    assert got == [(1, HEADER),
                   (2, " v1 ,bad,2,3,https://www.youtube.com/watch?v=v1,20240710"),
                   (3, "v2,1,2,,https://www.youtube.com/watch?v=v2,20240710")]


def test_verify_flags_unreadable_and_mismatched(spark):
    lf, ll = landed(spark, {
        P: [HEADER],
        "legacy_stats/lan/lan_video_statistics_20260919.csv": [HEADER + "\r"],
        "legacy_stats/lan/lan_video_statistics_20260920.csv": ["videoId,viewCount, likeCount,commentCount,videoURL,"
                                                               "view_date"],
        "legacy_stats/lan/lan_video_statistics_20260921.csv": [],
    })
    got = {r.path[-12:]: r.reason for r in archive.verify_schema(lf, ll).collect()}
    assert got == {"20260920.csv": "header_mismatch", "20260921.csv": "unreadable"}


def test_schema_history_events(spark):
    lf, ll = landed(spark, {
        "legacy_stats/lan/lan_video_statistics_20240701.csv": ["videoId,viewCount"],
        "legacy_stats/lan/lan_video_statistics_20240801.csv": ["videoId,viewCount,videoURL"],
        "legacy_stats/lan/lan_video_statistics_20240901.csv": ["videoId,videoURL"],
    })
    got = sorted((r.column, r.event, r.event_date.isoformat(), r.present_now)
                 for r in archive.schema_history(lf, ll).collect())
    assert got == [("videoId", "always", "2024-07-01", True),
                   ("videoURL", "added", "2024-08-01", True),
                   ("viewCount", "first", "2024-07-01", False),
                   ("viewCount", "removed", "2024-09-01", False)]


def test_migration_plan_actions(spark):
    lf, ll = landed(spark, {
        P: [HEADER, "v1,1,1,1,u,20260918", "v2,1,1,1,u,20260918", ""],
        "legacy_stats/lan/lan_video_statistics_20260919.csv": [HEADER, "v1,1,1,1,u,20260919"],
        "legacy_stats/lan/lan_video_statistics_20260920.csv": ["a,b,c"],
        "legacy_stats/lan/lan_video_statistics_20260921.csv": [],
    })
    target = spark.createDataFrame([("lan/lan_video_statistics_20260919.csv",)], "source_file string")
    got = {r.path[-12:]: (r.kind, r.last_content, r.action) for r in classify_files(lf, ll, target).collect()}
    assert got == {"20260918.csv": ("legacy", 3, "write"), "20260919.csv": ("legacy", 2, "skip_existing"),
                   "20260920.csv": ("wrong_header", 1, "skip_broken"), "20260921.csv": ("empty", None, "skip_broken")}
    again = {r.path[-12:]: r.action for r in classify_files(lf, ll, target, overwrite=True).collect()}
    assert again["20260919.csv"] == "write"


def test_alignment_with_a_blank_header_cell(spark):
    lf, ll = landed(spark, {P: ["videoId,,viewCount", "vid1,junk,77"]})
    lines = {r.line_no: r.line for r in archive.align_schema(lf, ll).collect()}
    assert lines[2].split(",")[:2] == ["vid1", "77"]
    assert {r.column: r.position for r in archive.column_inventory(ll).collect()} == {"videoId": 1, "viewCount": 3}
