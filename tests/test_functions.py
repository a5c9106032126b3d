"""Scalar column expressions and genre rules."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from snapdelta.functions import columns
from snapdelta.functions.columns import decimal_to_long, jst_date, thumbnail_url
from snapdelta.functions.durations import duration_seconds, video_type
from snapdelta.operators import genres
from snapdelta.operators.ranking_input import date_parts, format_views


def one_col(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"x {dtype}")
    return [r[0] for r in df.select(expr(F.col("x"))).collect()]


def test_durations(spark):
    got = one_col(spark, ["PT1H30M15S", "PT1M", "P1DT2H", "P0D", "", None, "PT45S"], duration_seconds)
    assert got == [5415, 60, 7200, 0, None, None, 45]


def test_video_types(spark):
    assert one_col(spark, [60, 61, None], video_type, "bigint") == ["Shorts", "Long-form", "Unknown"]


def test_decimal_counters(spark):
    got = one_col(spark, ["123.0", " 7 ", "-5.9", "abc", "N/A", "1,234", ""], decimal_to_long)
    assert got == [123, 7, -5, None, None, None, None]


def test_jst_date_crosses_midnight(spark):
    vals = [dt.datetime(2025, 1, 1, 14, 59, 59), dt.datetime(2025, 1, 1, 15, 0, 0)]
    assert one_col(spark, vals, jst_date, "timestamp") == [dt.date(2025, 1, 1), dt.date(2025, 1, 2)]


def test_thumbnail_of_empty_id_is_null(spark):
    assert one_col(spark, ["", None, "ab"], thumbnail_url) == [None, None,
                                                               "https://img.youtube.com/vi/ab/hqdefault.jpg"]


def test_publish_date_forms(spark):
    got = one_col(spark, ["2023-05-12", "2023/5/12", "20230512", "5/12/2023", " 2024-13-45 ", "junk", ""],
                  date_parts)
    assert [None if r is None else tuple(r) for r in got] == [
        ("2023", "05", "12")] * 4 + [("2024", "13", "45"), None, None]


def test_view_formatting(spark):
    assert one_col(spark, [68969, 10000, 9999, 1234567], format_views, "bigint") == [
        "約6.9万回", "約1.0万回", "約9,999回", "約123.5万回"]


def test_genre_rule_order_and_fallback(spark):
    df = spark.createDataFrame([("Shorts / cover",), ("misc",), ("dance",), ("新作MV公開",), ("new MV",),
                                ("ＬＩＶＥ",), (None,)], "t string")
    got = [r[0] for r in df.select(genres.classify_genre(F.col("t"))).collect()]
    assert got == ["歌ってみた", "未分類", "踊ってみた", "未分類", "オリジナル曲/MV", "未分類", "未分類"]


def test_decimal_counters_are_cut_not_rounded(spark):
    cases = {"1.9999999": 1, "0.9999999": 0, "-5.9": -5, ".5": 0, "-.5": 0, "7.": 7, "123.0": 123, ".": None, "1.5e3": 1500, "abc": None,
             "99999999999999999999.5": None}
    got = spark.createDataFrame([(t,) for t in cases], "t string").select("t", columns.decimal_to_long("t").alias("n")).collect()
    assert {r.t: r.n for r in got} == cases


def test_json_objects_must_stand_alone_and_hold_an_array(spark):
    cases = {'{"items": [1, 2]}': (True, 2), '{"items": []} more': (False, None), '{"items": "[]"}': (True, None), "[]": (False, None),
             '{"items": [1]}, {"items": []}': (False, None), "<html>": (False, None), '{"items": []}]x': (False, None),
             '{"items": []}, "~end~"]': (False, None), '{"other": 1}': (True, None)}
    got = spark.createDataFrame([(t,) for t in cases], "t string").select(
        "t", columns.is_json_object("t").alias("ok"), columns.json_array_size("t", "items").alias("n")).collect()
    assert {r.t: (r.ok, r.n if r.ok else None) for r in got} == cases
