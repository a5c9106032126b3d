"""Genre classification of videos from the titles of the playlists they are in."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UNCLASSIFIED = "未分類"

# Ordered genre rules: (genre, patterns).  The first genre with any pattern
# found in the text wins.  Patterns are case-insensitive, Unicode-aware regexes.
GENRE_RULES: list[tuple[str, list[str]]] = [
    ("オリジナル曲/MV", [r"オリジナル", r"\bMV\b", r"music\s*video", r"楽曲", r"リリース"]),
    ("歌ってみた", [r"歌って", r"歌みた", r"cover", r"カバー", r"アカペラ"]),
    ("踊ってみた", [r"踊って", r"ダンス", r"dance"]),
    ("ライブ/イベント", [r"ライブ", r"\blive\b", r"ツアー", r"イベント", r"リリイベ", r"ワンマン"]),
    ("ゲーム実況", [r"ゲーム", r"実況", r"マイクラ", r"minecraft", r"apex", r"マリオ", r"人狼"]),
    ("企画/検証", [r"企画", r"検証", r"チャレンジ", r"やってみた", r"ドッキリ", r"大会", r"対決"]),
    ("ラジオ/雑談", [r"ラジオ", r"雑談", r"トーク", r"\btalk\b", r"お便り", r"質問"]),
    ("ボイス/ASMR", [r"asmr", r"ボイス", r"囁", r"耳かき", r"寝落ち"]),
    ("Shorts/切り抜き", [r"shorts?", r"ショート", r"切り抜き", r"まとめ"]),
]

# The last rule groups videos of individual members; its names are a parameter.
MEMBER_GENRE = "メンバー個別"


def genre_rules(member_names: Sequence[str] = ()) -> list[tuple[str, list[str]]]:
    """The rule list, with the member rule added when member names are given."""
    rules = list(GENRE_RULES)
    if member_names:
        rules.append((MEMBER_GENRE, list(member_names)))
    return rules


def classify_genre(text: Column, rules: Sequence[tuple[str, Sequence[str]]] | None = None) -> Column:
    """First matching genre of ``text``, or ``未分類``; one native CASE chain."""
    rules = genre_rules() if rules is None else rules
    expr = None
    for genre, patterns in rules:
        cond = F.coalesce(text.rlike("(?iU)" + "|".join(patterns)), F.lit(False))
        expr = F.when(cond, F.lit(genre)) if expr is None else expr.when(cond, F.lit(genre))
    return F.lit(UNCLASSIFIED) if expr is None else expr.otherwise(F.lit(UNCLASSIFIED))


def attach_genres(master: DataFrame, playlist_map: DataFrame,
                  rules: Sequence[tuple[str, Sequence[str]]] | None = None) -> DataFrame:
    """Every video with its sorted playlist titles, their joined text and a genre.

    The genre is read from the playlist titles, or from the video title only
    when the video is in no playlist.  Titles are grouped per video (bounded by
    the playlists a video is in) before the per-video join.
    """
    titles = (playlist_map.where(F.col("playlist_title").isNotNull())
              .groupBy("video_id")
              .agg(F.sort_array(F.collect_set("playlist_title")).alias("playlists")))
    j = master.select("video_id", "channel", "title").join(titles, "video_id", "left")
    playlists = F.coalesce(F.col("playlists"), F.array().cast("array<string>"))
    j = j.withColumn("playlists", playlists).withColumn("playlists_str", F.array_join("playlists", " / "))
    target = F.when(F.size("playlists") > 0, F.col("playlists_str")).otherwise(F.col("title"))
    return j.withColumn("genre", classify_genre(target, rules)).select(
        "video_id", "channel", "title", "playlists", "playlists_str", "genre")
