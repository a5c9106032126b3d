"""Catalog jobs: the video master, playlists, genres, publish cohorts and uploads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapdelta.operators import cohort, genres, uploads
from snapdelta.operators.joins import top_n_per_group
from snapdelta.operators.series import period_gains as _period_gains
from snapdelta.plans import series
from snapdelta.plans.series import coverage_check, snapshots
from snapdelta.sinks.files import write_csv_report
from snapdelta.sinks.store import write_partitions
from snapdelta.sources import catalog
from snapdelta.sources.tables import read_table

COHORT_START, COHORT_END = "2025-01-01", "2025-06-30"
PERIOD_START, PERIOD_END = "2025-07-01", "2026-03-31"

COHORT_COLUMNS = ["channel", "rank_no", "video_id", "title", "published_date", "video_type", "views_gained",
                  "total_views", "gain_share_pct", "first_date", "last_date", "days_covered", "video_url",
                  "thumbnail_url"]


def _stored_by_channel(rows: DataFrame, out_dir: str | None) -> DataFrame:
    if out_dir is not None:
        write_partitions(rows, out_dir, ["channel"])
    return rows


def build_video_master(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Typed video master: the latest fetched record per video.

    With ``out_dir`` it is written there by channel; channels that have no record this time keep their earlier ones.
    """
    return _stored_by_channel(catalog.build_video_master(read_table(spark, root, "uploads")), out_dir)


def build_playlist_map(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Video-to-playlist map, one row per membership of a known playlist; written by channel to ``out_dir``, if given."""
    return _stored_by_channel(catalog.build_playlist_map(read_table(spark, root, "playlists"), read_table(spark, root, "playlist_items")), out_dir)


def attach_genres(spark: SparkSession, root: str, member_names: tuple[str, ...] = ()) -> DataFrame:
    """Every video with its sorted playlist titles and its genre."""
    return genres.attach_genres(build_video_master(spark, root), build_playlist_map(spark, root),
                                genres.genre_rules(member_names))


def video_playlist_long(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Video-to-playlist map in long form; a video in no playlist keeps one empty row."""
    m = build_video_master(spark, root).select("video_id", "title")
    pm = build_playlist_map(spark, root).select("video_id", "item_id", "playlist_id", "playlist_title", "position")
    out = m.join(pm, "video_id", "left")
    if out_dir is not None:
        ordered = [F.col("video_id").asc_nulls_last(), F.col("playlist_id").asc_nulls_last()]
        out.orderBy(*ordered).write.mode("overwrite").option("header", True).csv(out_dir)
    return out


def cohort_rows(spark: SparkSession, root: str, cohort_start: str = COHORT_START, cohort_end: str = COHORT_END,
                period_start: str = PERIOD_START, period_end: str = PERIOD_END) -> DataFrame:
    """All cohort videos with their period gains (not cut to a top list)."""
    master = build_video_master(spark, root)
    gains = _period_gains(snapshots(spark, root, period_start, period_end), period_start, period_end)
    return cohort.cohort_gains(cohort.cohort_videos(master, cohort_start, cohort_end), gains)


def cohort_ranking(spark: SparkSession, root: str, top_n: int = 20) -> DataFrame:
    """Per channel, the cohort videos that gained most views in the period."""
    return cohort.rank_cohort(cohort_rows(spark, root), top_n).select(*COHORT_COLUMNS)


def cohort_missing(spark: SparkSession, root: str) -> DataFrame:
    """Per channel, cohort videos without statistics in the period."""
    master = build_video_master(spark, root)
    c = cohort.cohort_videos(master, COHORT_START, COHORT_END).select("video_id", "channel")
    gains = _period_gains(snapshots(spark, root, PERIOD_START, PERIOD_END), PERIOD_START, PERIOD_END)
    has = gains.select("video_id").distinct().withColumn("has", F.lit(True))
    j = c.join(has, "video_id", "left")
    return j.groupBy("channel").agg(
        F.count("*").alias("cohort_videos"), F.count_if(F.col("has").isNotNull()).alias("with_stats"),
    ).withColumn("missing", F.col("cohort_videos") - F.col("with_stats"))


def rediscovered(spark: SparkSession, root: str, min_total_views: int = 10000, top_n: int = 10) -> DataFrame:
    """Cohort videos with enough views whose period gain is the largest share of their total."""
    rows = cohort_rows(spark, root).where(
        (F.col("views_end") >= min_total_views) & F.col("gain_share_pct").isNotNull())
    top = top_n_per_group(rows, ["channel"], [F.col("gain_share_pct").desc(), F.col("views_gained").desc(),
                                              F.col("video_id").asc()], top_n, "rank")
    return top.select("channel", "rank", "video_id", "title", "views_gained", "views_end", "gain_share_pct")


def cohort_with_genres(spark: SparkSession, root: str) -> DataFrame:
    """Cohort rows with each video's genre and playlist text."""
    g = attach_genres(spark, root).select("video_id", "playlists_str", "genre")
    return cohort_rows(spark, root).join(g, "video_id", "left").withColumn(
        "genre", F.coalesce(F.col("genre"), F.lit(genres.UNCLASSIFIED)))


def genre_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per channel and genre: cohort size, gained views, mean, max and share."""
    return cohort.genre_summary(cohort_with_genres(spark, root))


def genre_top(spark: SparkSession, root: str, per_genre_top: int = 5) -> DataFrame:
    """Per channel and genre, the cohort videos that gained most views."""
    rows = cohort_with_genres(spark, root)
    return cohort.genre_top(rows, cohort.genre_summary(rows), per_genre_top)


def genre_top_titles(spark: SparkSession, root: str, top_n: int = 20) -> DataFrame:
    """Per channel and genre of the ranked cohort: count, total, mean and best titles."""
    ranked = cohort.rank_cohort(cohort_with_genres(spark, root), top_n)
    return cohort.genre_top_titles(ranked)


def category_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per channel, memberships per playlist title and videos per genre."""
    pm = build_playlist_map(spark, root)
    playlist_rows = (pm.where(F.col("playlist_title").isNotNull())
                     .groupBy("channel", F.col("playlist_title").alias("category")).agg(F.count("*").alias("count"))
                     .select("channel", F.lit("playlist").alias("kind"), "category", "count"))
    genre_rows = (attach_genres(spark, root).where(F.col("genre").isNotNull())
                  .groupBy("channel", F.col("genre").alias("category")).agg(F.count("*").alias("count"))
                  .select("channel", F.lit("genre").alias("kind"), "category", "count"))
    return playlist_rows.unionByName(genre_rows).where(F.col("channel").isNotNull())


def unclassified_report(spark: SparkSession, root: str, top_n: int = 20) -> DataFrame:
    """Per channel, the first unclassified cohort videos in ranking order, with counts."""
    ranked = cohort.rank_cohort(cohort_with_genres(spark, root), None)
    counts = ranked.groupBy("channel").agg(
        F.count_if(F.col("genre") == genres.UNCLASSIFIED).alias("unclassified_count"),
        F.count("*").alias("total_count"))
    uncl = top_n_per_group(ranked.where(F.col("genre") == genres.UNCLASSIFIED), ["channel"],
                           [F.col("rank_no").asc()], top_n, "_u")
    return uncl.join(counts, ["channel"]).select(
        "channel", "rank_no", "video_id", "title", "playlists_str", "views_gained", "unclassified_count",
        "total_count")


def cohort_genre_report(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """The anniversary report: every cohort video ranked, with playlists and genre.

    With ``out_dir`` the period's coverage is checked first and the ranking,
    the genre summary and the genre top lists are exported as CSV.
    """
    rows = cohort_with_genres(spark, root)
    report = cohort.rank_cohort(rows, None).select(
        "channel", "rank_no", "video_id", "title", "published_date", "video_type", "views_gained",
        "total_views", "gain_share_pct", "days_covered", "playlists_str", "genre")
    if out_dir is not None:
        write_csv_report(coverage_check(spark, root, PERIOD_START, PERIOD_END), f"{out_dir}/coverage",
                         order_by=["channel"])
        summary = cohort.genre_summary(rows)
        write_csv_report(report, f"{out_dir}/ranking", order_by=["channel", "rank_no"])
        write_csv_report(summary, f"{out_dir}/genre_summary", order_by=["channel", "position"])
        write_csv_report(cohort.genre_top(rows, summary), f"{out_dir}/genre_top",
                         order_by=["channel", "genre_position", "rank"])
    return report


def yearly_uploads(spark: SparkSession, root: str) -> DataFrame:
    """Per channel, videos uploaded in each JST calendar year."""
    return uploads.yearly_uploads(build_video_master(spark, root)).select(
        "channel", F.col("year").cast("int"), "uploads")


def monthly_upload_mix(spark: SparkSession, root: str) -> DataFrame:
    """Per channel and JST month, Shorts and other uploads."""
    return uploads.monthly_upload_mix(build_video_master(spark, root))


def upload_calendar(spark: SparkSession, root: str, year: int = 2025, start_month: int = 1,
                    end_month: int = 12) -> DataFrame:
    """Per channel, uploads on every day of the month range, zero-filled."""
    return uploads.upload_calendar(build_video_master(spark, root), year, start_month, end_month)


def upload_heatmap(spark: SparkSession, root: str, year: int = 2025) -> DataFrame:
    """Per channel, the upload calendar as weekday by week of the year."""
    return uploads.upload_heatmap(upload_calendar(spark, root, year))


def dataset_totals(spark: SparkSession, root: str) -> DataFrame:
    """Per channel of the channel list, the size of each data set.

    Comments are counted per video first (the map-side partial aggregate
    absorbs hot videos), then joined to the per-video master.
    """
    channels = read_table(spark, root, "channel_list").select("channel")
    master = build_video_master(spark, root)
    vids = master.groupBy("channel").agg(F.count("*").alias("videos"),
                                         F.count_if(F.col("is_short")).alias("shorts"))
    pls = read_table(spark, root, "playlists").groupBy("channel").agg(F.count("*").alias("playlists"))
    pm = build_playlist_map(spark, root).groupBy("channel").agg(
        F.count("*").alias("playlist_rows"), F.count_distinct("video_id").alias("playlist_videos"))
    per_video = read_table(spark, root, "video_comments").groupBy("video_id").agg(
        F.count_if(~F.col("is_reply")).alias("top"), F.count_if(F.col("is_reply")).alias("rep"))
    com = (per_video.join(master.select("video_id", "channel"), "video_id", "inner")
           .groupBy("channel").agg(F.sum("top").alias("top_comments"), F.sum("rep").alias("replies")))
    out = channels
    for part in (vids, pls, pm, com):
        out = out.join(part, "channel", "left")
    cols = ["videos", "shorts", "playlists", "playlist_rows", "playlist_videos", "top_comments", "replies"]
    return out.select("channel", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in cols])


# The same results stated as DuckDB SQL over the landed tables; the tests compare each plan with its statement.
VIDEO_MASTER_SQL = """
WITH r AS (SELECT * FROM uploads QUALIFY row_number() OVER (PARTITION BY video_id
    ORDER BY fetched_at DESC, title DESC, published_at DESC NULLS LAST, duration_iso DESC NULLS LAST,
             channel DESC NULLS LAST, available DESC NULLS LAST) = 1),
d AS (SELECT *, CASE WHEN duration_iso IS NULL OR duration_iso = '' THEN NULL ELSE
        coalesce(try_cast(regexp_extract(duration_iso, '([0-9]+)H', 1) AS BIGINT), 0) * 3600
      + coalesce(try_cast(regexp_extract(duration_iso, '([0-9]+)M', 1) AS BIGINT), 0) * 60
      + coalesce(try_cast(regexp_extract(duration_iso, '([0-9]+)S', 1) AS BIGINT), 0) END AS duration_sec
      FROM r)
SELECT video_id, channel, title, published_at,
  DATE '1970-01-01' + CAST(floor((epoch(published_at) + 32400) / 86400) AS INTEGER) AS published_date,
  duration_sec, coalesce(duration_sec <= 60, false) AS is_short,
  CASE WHEN duration_sec IS NULL THEN 'Unknown' WHEN duration_sec <= 60 THEN 'Shorts' ELSE 'Long-form' END
    AS video_type,
  tags, available, 'https://img.youtube.com/vi/' || video_id || '/hqdefault.jpg' AS thumbnail_url
FROM d
"""

PLAYLIST_MAP_SQL = """
SELECT i.item_id, i.video_id, i.playlist_id, p.title AS playlist_title,
  coalesce(p.description, '') AS playlist_description, i.position, p.channel
FROM playlist_items i JOIN playlists p ON i.playlist_id = p.playlist_id
"""

_MASTER = "master AS (" + VIDEO_MASTER_SQL + ")"

YEARLY_UPLOADS_SQL = "WITH " + _MASTER + """
SELECT channel, CAST(year(published_date) AS INTEGER) AS year, count(*) AS uploads FROM master GROUP BY ALL
"""

MONTHLY_UPLOAD_MIX_SQL = "WITH " + _MASTER + """
SELECT channel, strftime(published_date, '%Y-%m') AS month, count(*) FILTER (WHERE NOT is_short) AS other,
  count(*) FILTER (WHERE is_short) AS shorts FROM master GROUP BY ALL
"""

UPLOAD_CALENDAR_SQL = "WITH " + _MASTER + """
, days AS (SELECT CAST(unnest(generate_series(DATE '2025-01-01', DATE '2025-12-31', INTERVAL 1 DAY)) AS DATE) AS day),
ch AS (SELECT DISTINCT channel FROM master)
SELECT ch.channel, days.day, count(m.video_id) AS uploads
FROM ch CROSS JOIN days LEFT JOIN master m ON m.channel = ch.channel AND m.published_date = days.day
GROUP BY ALL
"""

COHORT_RANKING_SQL = "WITH " + _MASTER + ", gains AS (" + series.PERIOD_GAINS_SQL + """)
SELECT g.channel, CAST(row_number() OVER (PARTITION BY g.channel ORDER BY g.views_gained DESC, g.video_id) AS INTEGER)
    AS rank_no, g.video_id, m.title, m.published_date, m.video_type, g.views_gained, g.views_end AS total_views,
  g.gain_share_pct, g.first_date, g.last_date, g.days_covered,
  'https://www.youtube.com/watch?v=' || g.video_id AS video_url, g.thumbnail_url
FROM gains g JOIN master m ON g.video_id = m.video_id
WHERE m.published_date BETWEEN DATE '2025-01-01' AND DATE '2025-06-30'
QUALIFY rank_no <= 20
"""

COHORT_MISSING_SQL = "WITH " + _MASTER + ", gains AS (" + series.PERIOD_GAINS_SQL + """)
SELECT channel, count(*) AS cohort_videos,
  count(*) FILTER (WHERE video_id IN (SELECT video_id FROM gains)) AS with_stats,
  count(*) - count(*) FILTER (WHERE video_id IN (SELECT video_id FROM gains)) AS missing
FROM master WHERE published_date BETWEEN DATE '2025-01-01' AND DATE '2025-06-30' GROUP BY channel
"""

REDISCOVERED_SQL = "WITH " + _MASTER + ", gains AS (" + series.PERIOD_GAINS_SQL + """)
SELECT g.channel, CAST(row_number() OVER (PARTITION BY g.channel
    ORDER BY g.gain_share_pct DESC, g.views_gained DESC, g.video_id) AS INTEGER) AS rank,
  g.video_id, m.title, g.views_gained, g.views_end, g.gain_share_pct
FROM gains g JOIN master m ON g.video_id = m.video_id
WHERE m.published_date BETWEEN DATE '2025-01-01' AND DATE '2025-06-30' AND g.views_end >= 10000
  AND g.gain_share_pct IS NOT NULL
QUALIFY rank <= 10
"""

DATASET_TOTALS_SQL = "WITH " + _MASTER + ", pm AS (" + PLAYLIST_MAP_SQL + """)
SELECT c.channel,
  (SELECT count(*) FROM master m WHERE m.channel = c.channel) AS videos,
  (SELECT count(*) FROM master m WHERE m.channel = c.channel AND m.is_short) AS shorts,
  (SELECT count(*) FROM playlists p WHERE p.channel = c.channel) AS playlists,
  (SELECT count(*) FROM pm WHERE pm.channel = c.channel) AS playlist_rows,
  (SELECT count(DISTINCT video_id) FROM pm WHERE pm.channel = c.channel) AS playlist_videos,
  (SELECT count(*) FROM video_comments v JOIN master m USING (video_id)
     WHERE m.channel = c.channel AND NOT v.is_reply) AS top_comments,
  (SELECT count(*) FROM video_comments v JOIN master m USING (video_id)
     WHERE m.channel = c.channel AND v.is_reply) AS replies
FROM channel_list c
"""

# RE2 (DuckDB) has no Unicode word boundary and an ASCII-only \s, so the
# statements below spell both out as classes.
_RE2_SPACE = r"[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{1c}-\x{1f}]"


def _re2_pattern(pattern: str) -> str:
    p = pattern.replace(r"\s", _RE2_SPACE)
    if p.startswith(r"\b"):
        p = rf"(?:^|[^\pL\pN\pM_])" + p[2:]
    if p.endswith(r"\b"):
        p = p[:-2] + rf"(?:[^\pL\pN\pM_]|$)"
    return p


def _genre_case_sql(target: str) -> str:
    whens = " ".join(
        f"WHEN regexp_matches({target}, '(?i)(?:{'|'.join(_re2_pattern(p) for p in pats)})') THEN '{genre}'"
        for genre, pats in genres.GENRE_RULES)
    return f"CASE WHEN {target} IS NULL THEN '{genres.UNCLASSIFIED}' {whens} ELSE '{genres.UNCLASSIFIED}' END"


ATTACH_GENRES_SQL = "WITH " + _MASTER + ", pm AS (" + PLAYLIST_MAP_SQL + """),
t AS (SELECT video_id, list_sort(list_distinct(list(playlist_title))) AS playlists FROM pm
      WHERE playlist_title IS NOT NULL GROUP BY video_id),
j AS (SELECT m.video_id, m.channel, m.title, coalesce(t.playlists, []::VARCHAR[]) AS playlists FROM master m
      LEFT JOIN t USING (video_id))
SELECT video_id, channel, title, playlists, array_to_string(playlists, ' / ') AS playlists_str,
  """ + _genre_case_sql("CASE WHEN len(playlists) > 0 THEN array_to_string(playlists, ' / ') ELSE title END") + """
    AS genre
FROM j
"""

_COHORT_GENRES = "WITH " + _MASTER + ", gains AS (" + series.PERIOD_GAINS_SQL + "), ag AS (" + ATTACH_GENRES_SQL + """),
cg AS (SELECT g.channel, g.video_id, m.title, m.published_date, m.video_type, g.views_gained,
         g.views_end AS total_views, g.gain_share_pct, g.first_date, g.last_date, g.days_covered,
         ag.playlists_str, coalesce(ag.genre, '""" + genres.UNCLASSIFIED + """') AS genre
       FROM gains g JOIN master m ON g.video_id = m.video_id LEFT JOIN ag ON ag.video_id = g.video_id
       WHERE m.published_date BETWEEN DATE '2025-01-01' AND DATE '2025-06-30')
"""

GENRE_SUMMARY_SQL = _COHORT_GENRES + """,
s AS (SELECT channel, genre, count(*) AS video_count, CAST(sum(views_gained) AS BIGINT) AS total,
        round_even(avg(views_gained), 0) AS mean, max(views_gained) AS max FROM cg GROUP BY ALL)
SELECT channel, genre,
  CAST(row_number() OVER (PARTITION BY channel ORDER BY total DESC, genre) AS INTEGER) AS position,
  video_count, total, mean, max,
  CASE WHEN sum(total) OVER (PARTITION BY channel) <> 0
       THEN round_even(total / sum(total) OVER (PARTITION BY channel) * 100 * 10, 0) / 10 END AS share_pct
FROM s
"""

GENRE_TOP_SQL = _COHORT_GENRES + """,
s AS (SELECT channel, genre, count(*) AS genre_size,
        CAST(row_number() OVER (PARTITION BY channel ORDER BY sum(views_gained) DESC, genre) AS INTEGER)
          AS genre_position FROM cg GROUP BY channel, genre)
SELECT cg.channel, cg.genre, s.genre_position, s.genre_size,
  CAST(row_number() OVER (PARTITION BY cg.channel, cg.genre ORDER BY cg.views_gained DESC, cg.video_id) AS INTEGER)
    AS rank, cg.video_id, cg.title, cg.views_gained
FROM cg JOIN s USING (channel, genre) QUALIFY rank <= 5
"""

GENRE_TOP_TITLES_SQL = _COHORT_GENRES + """,
r AS (SELECT * FROM cg QUALIFY row_number() OVER (PARTITION BY channel ORDER BY views_gained DESC, video_id) <= 20)
SELECT channel, genre, count(*) AS video_count, CAST(sum(views_gained) AS BIGINT) AS views_gained_total,
  round(avg(views_gained), 0) AS views_gained_avg,
  list(title ORDER BY views_gained DESC, video_id)[1:3] AS top3_titles
FROM r GROUP BY ALL
"""

UNCLASSIFIED_REPORT_SQL = _COHORT_GENRES + """,
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY channel ORDER BY views_gained DESC, video_id) AS INTEGER)
        AS rank_no,
        count(*) FILTER (WHERE genre = '""" + genres.UNCLASSIFIED + """') OVER (PARTITION BY channel)
          AS unclassified_count,
        count(*) OVER (PARTITION BY channel) AS total_count FROM cg)
SELECT channel, rank_no, video_id, title, playlists_str, views_gained, unclassified_count, total_count
FROM r WHERE genre = '""" + genres.UNCLASSIFIED + """'
QUALIFY row_number() OVER (PARTITION BY channel ORDER BY rank_no) <= 20
"""

COHORT_GENRE_REPORT_SQL = _COHORT_GENRES + """
SELECT channel, CAST(row_number() OVER (PARTITION BY channel ORDER BY views_gained DESC, video_id) AS INTEGER)
    AS rank_no, video_id, title, published_date, video_type, views_gained, total_views, gain_share_pct,
  days_covered, playlists_str, genre
FROM cg
"""

CATEGORY_COUNTS_SQL = "WITH pm AS (" + PLAYLIST_MAP_SQL + "), ag AS (" + ATTACH_GENRES_SQL + """)
SELECT channel, 'playlist' AS kind, playlist_title AS category, count(*) AS count FROM pm
WHERE playlist_title IS NOT NULL AND channel IS NOT NULL GROUP BY ALL
UNION ALL
SELECT channel, 'genre', genre, count(*) FROM ag WHERE genre IS NOT NULL AND channel IS NOT NULL GROUP BY ALL
"""

VIDEO_PLAYLIST_LONG_SQL = "WITH " + _MASTER + ", pm AS (" + PLAYLIST_MAP_SQL + """)
SELECT m.video_id, m.title, pm.item_id, pm.playlist_id, pm.playlist_title, pm.position
FROM master m LEFT JOIN pm ON m.video_id = pm.video_id
"""

UPLOAD_HEATMAP_SQL = "WITH cal AS (" + UPLOAD_CALENDAR_SQL + """),
c AS (SELECT channel, day, uploads, CAST(isodow(day) - 1 AS INTEGER) AS wd,
        CAST(floor((dayofyear(day) - 1 + (isodow(DATE '2025-01-01') - 1)) / 7) + 1 AS INTEGER) AS week FROM cal)
SELECT channel, week,
  CAST(sum(uploads) FILTER (WHERE wd = 0) AS BIGINT) AS mon, CAST(sum(uploads) FILTER (WHERE wd = 1) AS BIGINT) AS tue,
  CAST(sum(uploads) FILTER (WHERE wd = 2) AS BIGINT) AS wed, CAST(sum(uploads) FILTER (WHERE wd = 3) AS BIGINT) AS thu,
  CAST(sum(uploads) FILTER (WHERE wd = 4) AS BIGINT) AS fri, CAST(sum(uploads) FILTER (WHERE wd = 5) AS BIGINT) AS sat,
  CAST(sum(uploads) FILTER (WHERE wd = 6) AS BIGINT) AS sun
FROM c GROUP BY channel, week
"""
