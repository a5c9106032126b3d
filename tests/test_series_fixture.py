"""Growth operators on a hand-built history with gaps, a NULL counter and a decrease.

View counts of one channel (a dash is a missing row):

    video  01-30  01-31  02-01  02-02  02-03
    a      100    110    130    160    260
    b      50     -      60     60     55
    c      -      -      -      -      7
    d      -      5      NULL   9      9
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from snapdelta.operators import daily, series
from snapdelta.operators.numbering import rank_rows
from snapdelta.plans import series as plans
from snapdelta.sources.snapshots import canonical_snapshots
from tests.test_migration_and_progress import STATS, save

DAYS = ["20260130", "20260131", "20260201", "20260202", "20260203"]
VIEWS = {
    "a": [100, 110, 130, 160, 260],
    "b": [50, "-", 60, 60, 55],
    "c": ["-", "-", "-", "-", 7],
    "d": ["-", 5, None, 9, 9],
}


@pytest.fixture(scope="module")
def snaps(spark):
    rows = []
    for vid, counts in VIEWS.items():
        for day, v in zip(DAYS, counts):
            if v == "-":
                continue
            rows.append((f"ch/ch_video_statistics_{day}.csv", "ch", vid, v, 0, 0, f"u/{vid}", day))
    schema = ("source_file string, channel string, video_id string, view_count bigint, like_count bigint, "
              "comment_count bigint, video_url string, view_date string")
    return canonical_snapshots(spark.createDataFrame(rows, schema)).cache()


def by_video(df, value, key="video_id"):
    out = {}
    for r in df.collect():
        out.setdefault(r[key], []).append(r[value])
    return out


def d(s):
    return dt.date.fromisoformat(s)


def test_counter_diffs_per_row(snaps):
    diffs = series.add_counter_diffs(snaps).orderBy("video_id", "view_date")
    assert by_video(diffs, "view_count_diff") == {
        "a": [None, 10, 20, 30, 100], "b": [None, 10, 0, -5], "c": [None], "d": [None, None, None, 0]}


def test_gap_days(snaps):
    g = series.add_gap_aware_diff(snaps).where("view_date = DATE'2026-02-01'")
    assert {r.video_id: r.diff_days for r in g.collect()} == {"a": 1, "b": 2, "d": 1}


def test_monthly_gain_of_last_complete_month(snaps):
    gains = series.monthly_gains(series.add_counter_diffs(snaps), series.last_complete_month(snaps))
    got = {r.video_id: (r.view_gain, r.month_start) for r in gains.collect()}
    assert got == {"a": (10, d("2026-01-01")), "b": (0, d("2026-01-01")), "d": (0, d("2026-01-01"))}


def test_period_gains_full_range(snaps):
    g = series.period_gains(snaps, "2026-01-30", "2026-02-03")
    got = {r.video_id: (r.views_gained, r.gain_share_pct, r.days_covered) for r in g.collect()}
    assert got == {"a": (160, 61.5, 4), "b": (5, 9.1, 4), "c": (0, 0.0, 0), "d": (4, 44.4, 3)}


def test_share_rounds_half_to_even(spark):
    rows = [("ch/ch_video_statistics_20260101.csv", "ch", "x", 15, 0, 0, None, "20260101"),
            ("ch/ch_video_statistics_20260102.csv", "ch", "x", 16, 0, 0, None, "20260102")]
    schema = ("source_file string, channel string, video_id string, view_count bigint, like_count bigint, "
              "comment_count bigint, video_url string, view_date string")
    s = canonical_snapshots(spark.createDataFrame(rows, schema))
    assert series.period_gains(s, "2026-01-01", "2026-01-02").first().gain_share_pct == 6.2


def test_baseline_mean_and_median(snaps):
    b = series.baseline_increase(series.add_counter_diffs(snaps))
    got = {r.video_id: (r.mean_daily_increase, r.median_daily_increase) for r in b.collect()}
    assert got == {"a": (40.0, 25.0), "b": (10.0, 10.0), "c": (0.0, 0.0), "d": (0.0, 0.0)}


def test_two_day_diff_acceleration_and_surge(snaps):
    diff = daily.two_day_diff(daily.latest_common_days(snaps, 2))
    assert {r.video_id: r.view_diff for r in diff.collect()} == {"a": 100, "b": -5, "d": 0}
    acc = daily.growth_acceleration(daily.latest_common_days(snaps, 3))
    assert {r.video_id: r.daily_increase_change for r in acc.collect()} == {"a": 70, "b": -5, "d": None}
    base = series.baseline_increase(series.add_counter_diffs(snaps))
    surge = daily.surge_scores(diff, base).where("method = 'median'")
    got = {r.video_id: r.score for r in surge.collect()}
    assert got == pytest.approx({"a": 100 / 26, "b": -5 / 11, "d": 0.0})


def test_latest_common_days_fails_when_too_few(snaps):
    with pytest.raises(ValueError):
        daily.latest_common_days(snaps, 6)


def test_recent_growth_window(snaps):
    rg = series.recent_growth(series.add_counter_diffs(snaps), 3).where("view_date = DATE'2026-02-03'")
    got = {r.video_id: (r.diff_delta, r.diff_delta_pct) for r in rg.collect()}
    assert got == {"a": (70, 233.3), "b": (-5, None), "c": (None, None), "d": (None, None)}


def test_interpolated_view_counts(snaps):
    s = series.interpolate_gaps(snaps, value_col="view_count")
    est = {(r.video_id, r.view_date.isoformat()): r.value for r in s.where("data_type = 'estimated'").collect()}
    assert est == {("b", "2026-01-31"): 55.0, ("d", "2026-02-01"): 7.0}
    actual = {(r.video_id, r.view_date.isoformat()): r.value for r in s.where("data_type = 'actual'").collect()}
    assert actual[("a", "2026-02-03")] == 260.0


def test_interpolated_differences_lead_null_and_trailing_repeat(spark):
    rows = [("ch", "v", dt.date(2026, 1, 1), None), ("ch", "v", dt.date(2026, 1, 3), 10),
            ("ch", "v", dt.date(2026, 1, 5), 20), ("ch", "v", dt.date(2026, 1, 6), None)]
    df = spark.createDataFrame(rows, "channel string, video_id string, view_date date, view_count_diff bigint")
    got = [(r.view_date.day, r.value, r.data_type) for r in series.interpolate_gaps(df).orderBy("view_date").collect()]
    assert got == [(1, None, "estimated"), (2, None, "estimated"), (3, 10.0, "actual"), (4, 15.0, "estimated"),
                   (5, 20.0, "actual"), (6, 20.0, "estimated")]


def test_calendar_day_diff_counts_missing_day_as_zero(snaps):
    c = series.add_calendar_day_diff(snaps).where("video_id = 'b'").orderBy("view_date")
    assert [(r.prev_views, r.daily_views) for r in c.collect()] == [(0, 50), (0, 60), (60, 0), (60, -5)]


def test_distributed_rank_equals_window_rank(spark):

    # Made-up rows: one large group, several small ones, ties on the value.
    rows = [("big", f"v{i:04d}", i % 37) for i in range(3000)] + [(f"g{k}", f"w{k}", k) for k in range(20)]
    df = spark.createDataFrame(rows, "g string, id string, x bigint")
    order = [F.col("x").desc(), F.col("id").asc()]
    got = {(r.g, r.id): r.r for r in rank_rows(df, ["g"], order, "r", ranges=7).collect()}
    want = {(r.g, r.id): r.r for r in df.withColumn("r", F.row_number().over(Window.partitionBy("g").orderBy(*order)))
            .collect()}
    assert got == want


def test_full_ranks_of_many_rows_with_other_columns(spark):
    """Enough rows that two samples of the range bounds would differ."""
    rows = spark.range(1_000_000).select((F.col("id") % 3).alias("g"), "id", F.xxhash64("id").alias("v"), F.repeat(F.lit("x"), 40).alias("note"))
    ranked = rank_rows(rows, ["g"], [F.col("v").desc(), F.col("id").asc()], "r", ranges=8)
    plain = F.row_number().over(Window.partitionBy("g").orderBy(F.col("v").desc(), F.col("id").asc()))
    assert ranked.count() == 1_000_000
    assert ranked.withColumn("want", plain).where("r != want").count() == 0


def test_period_rows_keep_the_last_earlier_snapshot(spark):
    snaps = spark.createDataFrame([("c", "a", dt.date(2026, 1, d), d * 10) for d in (1, 2, 5, 6)] + [("c", "b", dt.date(2026, 1, 6), 7)],
                                  "channel string, video_id string, view_date date, view_count bigint")
    starts = spark.createDataFrame([("c", dt.date(2026, 1, 5))], "channel string, start date")
    kept = {(r.video_id, r.view_date.day) for r in series.since(snaps, starts).collect()}
    assert kept == {("a", 2), ("a", 5), ("a", 6), ("b", 6)}


def test_one_sort_serves_the_snapshots_and_all_windows_over_them(spark, tmp_path):
    save(spark, tmp_path, "video_stats", [("c/c_video_statistics_20260101.csv", "c", "a", 1, 1, 1, "u", "20260101")], STATS)
    for query in (plans.canonical_snapshots, plans.counter_diffs, plans.interpolate_gaps, plans.monthly_gains, plans.period_gains):
        assert query(spark, str(tmp_path))._jdf.queryExecution().executedPlan().toString().count(" Sort [") == 1


def test_load_counts_gather_no_distinct_videos(spark):
    days = [("a", 1, 31), ("a", 2, 1), ("b", 1, 31), ("b", 1, 30), (None, 1, 31)]
    snaps = spark.createDataFrame([("c", v, dt.date(2026, m, n)) for v, m, n in days], "channel string, video_id string, view_date date")
    counts = series.load_counts(snaps)
    assert {(r.grain, r.period): (r.rows, r.videos, r.latest_date) for r in counts.collect()} == {
        ("day", "2026-01-30"): (1, 1, d("2026-01-30")), ("day", "2026-01-31"): (3, 2, d("2026-01-31")), ("day", "2026-02-01"): (1, 1, d("2026-02-01")),
        ("month", "2026-01"): (4, 2, d("2026-01-31")), ("month", "2026-02"): (1, 1, d("2026-02-01")), ("all", "all"): (5, 2, d("2026-02-01"))}
    assert "distinct" not in counts._jdf.queryExecution().optimizedPlan().toString()


def test_monthly_totals_count_each_day_once(spark):
    days = [("a", 30, 1), ("a", 31, None), ("b", 31, 5), ("b", 1, 2)]
    diffs = spark.createDataFrame([("c", v, dt.date(2026, 1, n), x, x, None) for v, n, x in days],
                                  "channel string, video_id string, view_date date, view_count_diff long, like_count_diff long, comment_count_diff long")
    totals = series.monthly_totals(diffs)
    assert [tuple(r) for r in totals.collect()] == [("c", "2026-01", 4, 3, 2, 8, 8, 0)]
    assert "Expand" not in totals._jdf.queryExecution().executedPlan().toString()
