"""The daily ranking job: type boards, surge boards and the acceleration board."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapdelta.operators import daily, series
from snapdelta.operators.joins import global_top_n, top_n_per_group
from snapdelta.plans.catalog import VIDEO_MASTER_SQL
from snapdelta.plans.series import (
    BASELINE_INCREASE_SQL, CANONICAL_SNAPSHOTS_SQL, GAP_AWARE_DIFF_SQL, MONTHLY_GAINS_SQL, RECENT_GROWTH_SQL,
    days, snapshots)
from snapdelta.sinks.files import write_csv_report
from snapdelta.sources.catalog import build_video_master
from snapdelta.sources.snapshots import SNAPSHOT_COLUMNS
from snapdelta.sources.tables import read_table


def _master(spark: SparkSession, root: str) -> DataFrame:
    return build_video_master(read_table(spark, root, "uploads"))


def common_dates(spark: SparkSession, root: str) -> DataFrame:
    """Dates on which every channel with any snapshot has one."""
    return daily.common_dates(days(spark, root))


def latest_common_days(spark: SparkSession, root: str, n: int = 2) -> DataFrame:
    """Snapshot rows of the latest ``n`` common dates with ``day_no``."""
    return daily.latest_common_days(snapshots(spark, root), n, days=days(spark, root)).select(
        *SNAPSHOT_COLUMNS, "day_no")


def two_day_diff(spark: SparkSession, root: str) -> DataFrame:
    """Per video, views on the latest common date minus the common date before."""
    return daily.two_day_diff(daily.latest_common_days(snapshots(spark, root), 2, days=days(spark, root)))


def growth_acceleration(spark: SparkSession, root: str) -> DataFrame:
    """Per video, how much the latest daily increase exceeds the one before it."""
    return daily.growth_acceleration(daily.latest_common_days(snapshots(spark, root), 3, days=days(spark, root)))


def surge_scores(spark: SparkSession, root: str) -> DataFrame:
    """Latest increase scored against the usual increase, by mean and median."""
    s = snapshots(spark, root)
    diff = daily.two_day_diff(daily.latest_common_days(s, 2, days=days(spark, root)))
    base = series.baseline_increase(series.add_counter_diffs(s, ["view_count"]))
    return daily.surge_scores(diff, base)


def enrich_videos(spark: SparkSession, root: str) -> DataFrame:
    """Two-day differences with title, publish time, duration and video type."""
    return daily.enrich_with_master(two_day_diff(spark, root), _master(spark, root)).select(
        "channel", "video_id", "view_diff", "views_latest", "title", "published_at", "duration_sec",
        "video_type")


def daily_top_by_type(spark: SparkSession, root: str, top_n: int = 10,
                      candidate_factor: int | None = 4) -> DataFrame:
    """Per channel, the day's top Shorts and top long-form videos by view increase."""
    return daily.daily_top_by_type(enrich_videos(spark, root), top_n, candidate_factor).select(
        "channel", "video_type", "rank", "video_id", "title", "view_diff", "views_latest")


def surge_top(spark: SparkSession, root: str, top_n: int = 10) -> DataFrame:
    """Per channel and method, the videos with the highest surge score, with titles."""
    scored = surge_scores(spark, root).where(F.col("score").isNotNull())
    top = top_n_per_group(scored, ["channel", "method"], [F.col("score").desc(), F.col("video_id").asc()],
                          top_n, "rank")
    return daily.titles_of(top, _master(spark, root)).select(
        "channel", "method", "rank", "video_id", "title", "view_diff", "baseline", "score")


def acceleration_top(spark: SparkSession, root: str, top_n: int = 10) -> DataFrame:
    """Across channels, the 2 * top_n videos whose daily increase accelerated most."""
    acc = growth_acceleration(spark, root).where(F.col("daily_increase_change").isNotNull())
    top = global_top_n(acc, [F.col("daily_increase_change").desc(), F.col("channel").asc(),
                             F.col("video_id").asc()], 2 * top_n, "rank")
    return daily.titles_of(top, _master(spark, root)).select(
        "rank", "channel", "video_id", "title", "daily_increase_change", "inc_recent", "inc_prior")


def top_movers(spark: SparkSession, root: str, day: str = "2026-03-30", top_n: int = 20) -> DataFrame:
    """The videos with the largest view increase on ``day`` across channels."""
    starts = days(spark, root).select("channel").distinct().withColumn("start", F.lit(day).cast("date"))
    rows = series.add_gap_aware_diff(series.since(snapshots(spark, root), starts)).where(
        (F.col("view_date") == F.lit(day).cast("date")) & F.col("view_diff").isNotNull())
    top = global_top_n(rows, [F.col("view_diff").desc(), F.col("channel").asc(), F.col("video_id").asc()],
                       top_n, "rank")
    return daily.titles_of(top, _master(spark, root), fallback_to_id=False).select(
        "rank", "channel", "video_id", "title", "view_count", "view_diff", "diff_days")


def recent_growth_top(spark: SparkSession, root: str, top_n: int = 10, n_days: int = 3) -> DataFrame:
    """Per channel, the videos whose increase accelerated most on the latest day."""
    latest = series.channel_latest_dates(days(spark, root))
    s = series.since(snapshots(spark, root), latest.withColumn("start", F.date_sub("latest_date", n_days - 1)))
    rg = series.recent_growth(series.add_counter_diffs(s, ["view_count"]), n_days, latest)
    latest_rows = rg.where((F.col("view_date") == F.col("latest_date")) & F.col("diff_delta").isNotNull())
    top = top_n_per_group(latest_rows, ["channel"], [F.col("diff_delta").desc(), F.col("video_id").asc()],
                          top_n, "rank")
    direction = (F.when(F.col("diff_delta_pct") > 0, "up").when(F.col("diff_delta_pct") < 0, "down")
                 .when(F.col("diff_delta_pct") == 0, "flat"))
    return daily.titles_of(top, _master(spark, root)).select(
        "channel", "rank", "video_id", "title", "view_count_diff", "diff_delta", "diff_delta_pct",
        direction.alias("direction"))


def monthly_top(spark: SparkSession, root: str, top_n: int = 10) -> DataFrame:
    """Per channel, the videos that gained most views, likes and comments last month."""
    months = series.last_complete_month(days(spark, root))
    s = series.since(snapshots(spark, root), months.withColumnRenamed("month_start", "start"))
    gains = series.monthly_gains(series.add_counter_diffs(s), months)
    long = gains.select("channel", "video_id", F.explode(F.array(
        F.struct(F.lit("views").alias("metric"), F.col("view_gain").alias("gain")),
        F.struct(F.lit("likes").alias("metric"), F.col("like_gain").alias("gain")),
        F.struct(F.lit("comments").alias("metric"), F.col("comment_gain").alias("gain")),
    )).alias("m")).select("channel", "video_id", "m.metric", "m.gain")
    top = top_n_per_group(long, ["channel", "metric"], [F.col("gain").desc(), F.col("video_id").asc()],
                          top_n, "rank")
    return daily.titles_of(top, _master(spark, root)).select(
        "channel", "metric", "rank", "video_id", "title", "gain")


def daily_ranking_report(spark: SparkSession, root: str, top_n: int = 10, out_dir: str | None = None) -> DataFrame:
    """All daily boards as one table; with ``out_dir``, each board is also written as CSV.

    The three latest common dates are looked up once and shared by every
    board; the boards then form one plan, so the snapshot scan and its
    shuffles are reused across them.
    """
    snaps = snapshots(spark, root)
    master = _master(spark, root)
    dates = daily.latest_common_dates(days(spark, root), 3)
    diff = daily.two_day_diff(daily.latest_common_days(snaps, 2, dates=dates))
    enriched = daily.enrich_with_master(diff, master)
    types = daily.daily_top_by_type(enriched, top_n).select(
        F.when(F.col("video_type") == "Shorts", "shorts").otherwise("long_form").alias("board"),
        "channel", "rank", "video_id", "title", F.col("view_diff").cast("double").alias("metric"))
    base = series.baseline_increase(series.add_counter_diffs(snaps, ["view_count"]))
    scored = daily.surge_scores(diff, base).where(F.col("score").isNotNull())
    surge_ranked = top_n_per_group(scored, ["channel", "method"], [F.col("score").desc(), F.col("video_id").asc()],
                                   top_n, "rank")
    surge = daily.titles_of(surge_ranked, master).select(
        F.concat(F.lit("surge_"), F.col("method")).alias("board"),
        "channel", "rank", "video_id", "title", F.col("score").alias("metric"))
    acc = daily.growth_acceleration(daily.latest_common_days(snaps, 3, dates=dates)).where(
        F.col("daily_increase_change").isNotNull())
    acc_ranked = global_top_n(acc, [F.col("daily_increase_change").desc(), F.col("channel").asc(),
                                    F.col("video_id").asc()], 2 * top_n, "rank")
    accel = daily.titles_of(acc_ranked, master).select(
        F.lit("acceleration").alias("board"), "channel", "rank", "video_id", "title",
        F.col("daily_increase_change").cast("double").alias("metric"))
    report = types.unionByName(surge).unionByName(accel)
    if out_dir is not None:
        write_csv_report(report, out_dir, partition_by=["board"], order_by=["board", "channel", "rank"])
    return report


# The same results stated as DuckDB SQL over the landed tables; the tests compare each plan with its statement.
_SNAPS_CTE = "snaps AS (" + CANONICAL_SNAPSHOTS_SQL + ")"

COMMON_DATES_SQL = "WITH " + _SNAPS_CTE + """
SELECT view_date FROM snaps GROUP BY view_date
HAVING count(DISTINCT channel) = (SELECT count(DISTINCT channel) FROM snaps)
"""


def _latest_days_sql(n: int) -> str:
    return "WITH " + _SNAPS_CTE + ", cd AS (" + COMMON_DATES_SQL.replace("WITH " + _SNAPS_CTE, "") + f"""),
days AS (SELECT view_date, CAST(row_number() OVER (ORDER BY view_date DESC) AS INTEGER) AS day_no FROM cd
         QUALIFY day_no <= {n})
SELECT s.*, d.day_no FROM snaps s JOIN days d USING (view_date)
"""


LATEST_COMMON_DAYS_SQL = _latest_days_sql(2)

TWO_DAY_DIFF_SQL = "WITH l AS (" + _latest_days_sql(2) + """)
SELECT a.channel, a.video_id, b.view_date AS prev_date, a.view_date AS latest_date, b.view_count AS views_prev,
  a.view_count AS views_latest, a.view_count - b.view_count AS view_diff, a.video_url,
  CASE WHEN a.video_id = '' THEN NULL ELSE 'https://img.youtube.com/vi/' || a.video_id || '/hqdefault.jpg' END
    AS thumbnail_url
FROM l a JOIN l b ON a.channel = b.channel AND a.video_id = b.video_id AND a.day_no = 1 AND b.day_no = 2
"""

GROWTH_ACCELERATION_SQL = "WITH l AS (" + _latest_days_sql(3) + """)
SELECT a.channel, a.video_id, a.view_count - b.view_count AS inc_recent, b.view_count - c.view_count AS inc_prior,
  (a.view_count - b.view_count) - (b.view_count - c.view_count) AS daily_increase_change
FROM l a JOIN l b ON a.channel = b.channel AND a.video_id = b.video_id AND a.day_no = 1 AND b.day_no = 2
         JOIN l c ON a.channel = c.channel AND a.video_id = c.video_id AND c.day_no = 3
"""

SURGE_SCORES_SQL = "WITH t AS (" + TWO_DAY_DIFF_SQL + "), b AS (" + BASELINE_INCREASE_SQL + """),
m AS (SELECT unnest(['mean', 'median']) AS method)
SELECT t.channel, t.video_id, m.method, t.view_diff,
  coalesce(CASE m.method WHEN 'mean' THEN b.mean_daily_increase ELSE b.median_daily_increase END, 0) AS baseline,
  t.view_diff / (coalesce(CASE m.method WHEN 'mean' THEN b.mean_daily_increase
                                 ELSE b.median_daily_increase END, 0) + 1) AS score
FROM t CROSS JOIN m LEFT JOIN b ON t.channel = b.channel AND t.video_id = b.video_id
"""

ENRICH_VIDEOS_SQL = "WITH t AS (" + TWO_DAY_DIFF_SQL + "), master AS (" + VIDEO_MASTER_SQL + """)
SELECT t.channel, t.video_id, t.view_diff, t.views_latest, coalesce(m.title, t.video_id) AS title, m.published_at,
  m.duration_sec,
  CASE WHEN m.duration_sec IS NULL THEN 'Unknown' WHEN m.duration_sec <= 60 THEN 'Shorts' ELSE 'Long-form' END
    AS video_type
FROM t LEFT JOIN master m ON t.video_id = m.video_id
"""

DAILY_TOP_BY_TYPE_SQL = "WITH e AS (" + ENRICH_VIDEOS_SQL + """),
cand AS (SELECT * FROM e WHERE view_diff IS NOT NULL
         QUALIFY row_number() OVER (PARTITION BY channel ORDER BY view_diff DESC, video_id) <= 40)
SELECT channel, video_type,
  CAST(row_number() OVER (PARTITION BY channel, video_type ORDER BY view_diff DESC, video_id) AS INTEGER) AS rank,
  video_id, title, view_diff, views_latest
FROM cand WHERE video_type IN ('Shorts', 'Long-form') QUALIFY rank <= 10
"""

SURGE_TOP_SQL = "WITH s AS (" + SURGE_SCORES_SQL + "), master AS (" + VIDEO_MASTER_SQL + """)
SELECT s.channel, s.method,
  CAST(row_number() OVER (PARTITION BY s.channel, s.method ORDER BY s.score DESC, s.video_id) AS INTEGER) AS rank,
  s.video_id, coalesce(m.title, s.video_id) AS title, s.view_diff, s.baseline, s.score
FROM s LEFT JOIN master m ON s.video_id = m.video_id WHERE s.score IS NOT NULL QUALIFY rank <= 10
"""

ACCELERATION_TOP_SQL = "WITH a AS (" + GROWTH_ACCELERATION_SQL + "), master AS (" + VIDEO_MASTER_SQL + """)
SELECT CAST(row_number() OVER (ORDER BY a.daily_increase_change DESC, a.channel, a.video_id) AS INTEGER) AS rank,
  a.channel, a.video_id, coalesce(m.title, a.video_id) AS title, a.daily_increase_change, a.inc_recent, a.inc_prior
FROM a LEFT JOIN master m ON a.video_id = m.video_id WHERE a.daily_increase_change IS NOT NULL QUALIFY rank <= 20
"""

TOP_MOVERS_SQL = "WITH g AS (" + GAP_AWARE_DIFF_SQL + "), master AS (" + VIDEO_MASTER_SQL + """)
SELECT CAST(row_number() OVER (ORDER BY g.view_diff DESC, g.channel, g.video_id) AS INTEGER) AS rank,
  g.channel, g.video_id, m.title, g.view_count, g.view_diff, g.diff_days
FROM g LEFT JOIN master m ON g.video_id = m.video_id
WHERE g.view_date = DATE '2026-03-30' AND g.view_diff IS NOT NULL QUALIFY rank <= 20
"""

RECENT_GROWTH_TOP_SQL = "WITH r AS (" + RECENT_GROWTH_SQL + "), master AS (" + VIDEO_MASTER_SQL + """),
l AS (SELECT channel, max(view_date) AS latest FROM r GROUP BY channel)
SELECT r.channel, CAST(row_number() OVER (PARTITION BY r.channel ORDER BY r.diff_delta DESC, r.video_id) AS INTEGER)
    AS rank, r.video_id, coalesce(m.title, r.video_id) AS title, r.view_count_diff, r.diff_delta, r.diff_delta_pct,
  CASE WHEN r.diff_delta_pct > 0 THEN 'up' WHEN r.diff_delta_pct < 0 THEN 'down'
       WHEN r.diff_delta_pct = 0 THEN 'flat' END AS direction
FROM r JOIN l ON r.channel = l.channel AND r.view_date = l.latest LEFT JOIN master m ON r.video_id = m.video_id
WHERE r.diff_delta IS NOT NULL QUALIFY rank <= 10
"""

MONTHLY_TOP_SQL = "WITH g AS (" + MONTHLY_GAINS_SQL + "), master AS (" + VIDEO_MASTER_SQL + """),
u AS (SELECT channel, video_id, 'views' AS metric, view_gain AS gain FROM g
      UNION ALL SELECT channel, video_id, 'likes', like_gain FROM g
      UNION ALL SELECT channel, video_id, 'comments', comment_gain FROM g)
SELECT u.channel, u.metric,
  CAST(row_number() OVER (PARTITION BY u.channel, u.metric ORDER BY u.gain DESC, u.video_id) AS INTEGER) AS rank,
  u.video_id, coalesce(m.title, u.video_id) AS title, u.gain
FROM u LEFT JOIN master m ON u.video_id = m.video_id QUALIFY rank <= 10
"""

DAILY_RANKING_REPORT_SQL = "WITH ty AS (" + DAILY_TOP_BY_TYPE_SQL + "), su AS (" + SURGE_TOP_SQL + \
    "), ac AS (" + ACCELERATION_TOP_SQL + """)
SELECT CASE WHEN video_type = 'Shorts' THEN 'shorts' ELSE 'long_form' END AS board, channel, rank, video_id, title,
  CAST(view_diff AS DOUBLE) AS metric FROM ty
UNION ALL SELECT 'surge_' || method, channel, rank, video_id, title, score FROM su
UNION ALL SELECT 'acceleration', channel, rank, video_id, title, CAST(daily_increase_change AS DOUBLE) FROM ac
"""
