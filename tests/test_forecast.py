"""View forecasts, on small series made up for the tests and on stored ones."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from snapdelta.operators.forecast import forecast_views
from snapdelta.plans import series
from tests.conftest import data_dir

ORIGIN = dt.date(2026, 3, 1)
SCHEMA = "channel string, video_id string, view_date date, view_count long"


def day(n: int) -> dt.date:
    return ORIGIN + dt.timedelta(days=n)


def test_line_and_actual_of_hand_made_rows(spark):
    rows = [("a", "steady", day(-30), 1), ("a", "steady", day(-28), 100), ("a", "steady", day(-1), None), ("a", "steady", day(0), 156),
            ("a", "steady", day(28), 300), ("a", "new", day(0), 7), ("a", "falling", day(-7), 70), ("a", "falling", day(0), 63),
            (None, "gone", day(-1), 5), (None, "now", day(0), 0), (None, "now", day(27), 9)]
    got = {r.video_id: r for r in forecast_views(spark.createDataFrame(rows, SCHEMA), [ORIGIN]).collect()}
    assert {k: (r.views, r.line, r.forecast, r.actual) for k, r in got.items()} == {
        "steady": (156, 212.0, 212.0, 300), "new": (7, 7.0, 7.0, None), "falling": (63, 35.0, 63.0, None), "now": (0, 0.0, 0.0, None)}
    assert {(r.origin, r.target_date) for r in got.values()} == {(ORIGIN, day(28))}


def test_slowing_videos_follow_earlier_ones(spark):
    def slowing(name: str, start: int, until: int) -> list:
        return [("a", name, day(start + n), int(100_000 * (1 - 0.9 ** (n + 1)))) for n in range(until - start + 1)]

    rows = [row for k in range(8) for row in slowing(f"old{k}", -90 - k, 0)] + slowing("young", -10, 28)
    young = forecast_views(spark.createDataFrame(rows, SCHEMA), [ORIGIN]).where("video_id = 'young'").first()
    assert abs(young.forecast - young.actual) < 0.1 * abs(young.line - young.actual)


def test_nothing_to_forecast(spark):
    assert forecast_views(spark.createDataFrame([], SCHEMA), []).count() == 0


@pytest.fixture(scope="module")
def stored(spark):
    return series.snapshots(spark, data_dir("sf0.1")).select("channel", "video_id", "view_date", "view_count").cache()


def test_errors_are_at_most_half_those_of_a_line(spark, stored):
    latest = stored.agg(F.max("view_date")).first()[0]
    error = lambda name: F.avg(F.abs(F.col(name) - F.col("actual")) / (F.col("actual") + 1))
    rows = forecast_views(stored, [latest - dt.timedelta(days=28)]).where("actual is not null")
    n, line, learned = rows.agg(F.count("*"), error("line"), error("forecast")).first()
    assert n >= 1000 and learned <= line / 2


def test_later_counts_change_no_forecast(spark, stored):
    origin = stored.agg(F.max("view_date")).first()[0] - dt.timedelta(days=28)
    changed = stored.withColumn("view_count", F.when(F.col("view_date") > origin, F.col("view_count") * 3).otherwise(F.col("view_count")))
    before, after = [forecast_views(rows, [origin]).drop("actual") for rows in (stored, changed)]
    assert before.exceptAll(after).isEmpty() and after.exceptAll(before).isEmpty()
