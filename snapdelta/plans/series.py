"""Snapshot store, differences and data-quality views over the daily counters."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapdelta.functions.columns import half_even, parse_yyyymmdd
from snapdelta.operators import forecast, series, surges
from snapdelta.sinks.store import write_snapshot_store, write_table
from snapdelta.sources.snapshots import SNAPSHOT_COLUMNS, quarantined_rows, raw_date_range, snapshot_days
from snapdelta.sources.snapshots import canonical_snapshots as _canonical
from snapdelta.sources.tables import read_table

DIFF_COLUMNS = ["channel", "video_id", "view_date", "view_count", "like_count", "comment_count",
                "view_count_diff", "like_count_diff", "comment_count_diff"]
# Raw counters are kept for so many days.
KEEP_DAYS = 30
GAP_COLUMNS = SNAPSHOT_COLUMNS + ["view_diff", "diff_days"]


# Session setting naming a written canonical store (see ingest.write_canonical_store).
def snapshots(spark: SparkSession, root: str, start: str | None = None, end: str | None = None,
              store: str | None = None) -> DataFrame:
    """Canonical snapshot rows.

    A written ``store`` is read directly, and a period becomes partition
    pruning on ``view_date``.
    Otherwise the rows are derived from the landed daily CSV rows, with the
    period pushed to the Parquet scan as a pre-filter.  Callers still apply
    the exact date range.
    """
    if store:
        rows = spark.read.parquet(store)
        if start is not None and end is not None:
            rows = rows.where(F.col("view_date").between(F.lit(start).cast("date"), F.lit(end).cast("date")))
        return rows.select(*SNAPSHOT_COLUMNS)
    vs = read_table(spark, root, "video_stats")
    if start is not None and end is not None:
        vs = raw_date_range(vs, start, end)
    return _canonical(vs)


def days(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Distinct (channel, view_date) pairs with usable rows, from a pruned scan."""
    if store:
        return spark.read.parquet(store).select("channel", "view_date").distinct()
    return snapshot_days(read_table(spark, root, "video_stats"))


def canonical_snapshots(spark: SparkSession, root: str, out_dir: str | None = None, view_name: str = "video_statistics") -> DataFrame:
    """One row per channel, video and day, with channel and date filled from the path.

    With ``out_dir`` rows without a usable date go to ``<out_dir>/quarantine`` and the others to ``<out_dir>/store``,
    partitioned by view_date, which becomes the SQL view ``view_name``.  A rerun on the same input leaves both unchanged.
    """
    rows = snapshots(spark, root).select(*SNAPSHOT_COLUMNS)
    if out_dir is None:
        return rows
    write_table(quarantined_rows(read_table(spark, root, "video_stats")), f"{out_dir}/quarantine")
    write_snapshot_store(rows, f"{out_dir}/store", view_name)
    return spark.table(view_name)


def counter_diffs(spark: SparkSession, root: str) -> DataFrame:
    """Every snapshot with the change of each counter since the video's previous row."""
    return series.add_counter_diffs(snapshots(spark, root)).select(*DIFF_COLUMNS)


GAP_AWARE_VIEW = """CREATE OR REPLACE TEMPORARY VIEW {view} AS
SELECT *, view_count - lag(view_count) OVER w AS view_diff, datediff(view_date, lag(view_date) OVER w) AS diff_days
FROM parquet.`{store}` WINDOW w AS (PARTITION BY channel, video_id ORDER BY view_date)"""


def gap_aware_diff(spark: SparkSession, root: str, out_dir: str | None = None, view_name: str = "video_statistics_diff") -> DataFrame:
    """Every snapshot with its view change and the days that change spans.

    With ``out_dir`` the snapshots are written to the store ``<out_dir>/store``, and ``view_name`` becomes a SQL view over it
    that takes the differences whenever it is queried, so a day that is corrected in the store shows at once.
    """
    if out_dir is not None:
        write_snapshot_store(snapshots(spark, root).select(*SNAPSHOT_COLUMNS), f"{out_dir}/store")
        spark.sql(GAP_AWARE_VIEW.format(view=view_name, store=f"{out_dir}/store"))
        return spark.table(view_name).select(*GAP_COLUMNS)
    return series.add_gap_aware_diff(snapshots(spark, root)).select(*GAP_COLUMNS)


def surge_history(spark: SparkSession, root: str) -> DataFrame:
    """Every past surge of every video: when it began, peaked and ended, and how many views it brought."""
    return surges.surge_history(snapshots(spark, root))


def view_forecast(spark: SparkSession, root: str, horizon: int = forecast.HORIZON_DAYS) -> DataFrame:
    """Every video's views ``horizon`` days after the latest day, and the same forecast made ``horizon`` days ago.

    The older one stands beside what really came (``actual``), so its errors show how far the new one can be trusted.
    """
    snaps = snapshots(spark, root)
    latest = snaps.where("view_count is not null").agg(F.max("view_date")).first()[0]
    origins = [latest, latest - dt.timedelta(days=horizon)] if latest else []
    return forecast.forecast_views(snaps, origins, horizon)


def retire_old_snapshots(spark: SparkSession, root: str, keep_days: int = KEEP_DAYS, out_dir: str | None = None) -> DataFrame:
    """Monthly totals of the snapshots that are ``keep_days`` or more behind the latest day, so that those can go.

    Changes are taken over the whole history, so the totals and the changes of the kept days add up to all growth.  With
    ``out_dir`` the totals are written first, to ``totals``.  The kept days follow in ``store``, and each video's last
    retired snapshot in ``carried``, from which the change across the cut is taken.  The store that was read stays as it is.
    """
    diffs = series.add_counter_diffs(snapshots(spark, root))
    latest = days(spark, root).agg(F.max("view_date")).first()[0]
    old = F.col("view_date") <= F.date_sub(F.lit(latest).cast("date"), keep_days)
    totals = series.monthly_totals(diffs.where(old))
    if out_dir is not None:
        write_table(totals, f"{out_dir}/totals")
        write_snapshot_store(diffs.where(~old).select(*SNAPSHOT_COLUMNS), f"{out_dir}/store")
        last = F.max_by(F.struct(*SNAPSHOT_COLUMNS), "view_date").alias("last")
        write_table(diffs.where(old).groupBy(*series.SERIES_KEY).agg(last).select("last.*"), f"{out_dir}/carried")
    return totals


def calendar_day_diff(spark: SparkSession, root: str) -> DataFrame:
    """Views gained since the previous calendar day (a missing day counts as 0)."""
    return series.add_calendar_day_diff(snapshots(spark, root)).select(
        "channel", "video_id", "view_date", "view_count", "prev_views", "daily_views")


def diff_anomalies(spark: SparkSession, root: str) -> DataFrame:
    """Rows whose views went down or that follow a gap of more than two days."""
    return gap_aware_diff(spark, root).where((F.col("view_diff") < 0) | (F.col("diff_days") > 2))


def history_slice(spark: SparkSession, root: str, start: str = "2025-10-01", end: str = "2025-12-31",
                  channel: str | None = None) -> DataFrame:
    """Differenced history cut to [start, end] after differencing the full history."""
    out = gap_aware_diff(spark, root).where(
        F.col("view_date").between(F.lit(start).cast("date"), F.lit(end).cast("date")))
    if channel is not None:
        out = out.where(F.col("channel") == channel)
    return out


def video_trend(spark: SparkSession, root: str, year: int = 2026, target: int = 1_000_000) -> DataFrame:
    """Per-video rows of one year with the views still missing to ``target``."""
    return (counter_diffs(spark, root).where(F.year("view_date") == year)
            .select("channel", "video_id", "view_date", "view_count", "view_count_diff",
                    (F.lit(target).cast("bigint") - F.col("view_count")).alias("views_to_target")))


def interpolate_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Continuous daily series of view differences, missing days estimated linearly."""
    return series.interpolate_gaps(series.add_counter_diffs(snapshots(spark, root)))


def load_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Row and video counts per channel by day, by month and overall, with latest dates."""
    return series.load_counts(snapshots(spark, root).select("channel", "video_id", "view_date"))


def lenient_snapshots(spark: SparkSession, root: str, channel: str = "kumoriza_main",
                      start: str = "2025-04-01", end: str = "2026-03-31") -> DataFrame:
    """One channel's raw rows in a window: either date format, NULL views dropped, no dedup."""
    vs = raw_date_range(read_table(spark, root, "video_stats"), start, end, iso_too=True)
    ch = F.coalesce(F.col("channel"), F.substring_index("source_file", "/", 1))
    iso = F.when(F.col("view_date").rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"),
                 F.try_to_date(F.col("view_date"), "yyyy-MM-dd"))
    d = F.coalesce(parse_yyyymmdd("view_date"), iso)
    return (vs.where(ch == channel)
            .select("video_id", "view_count", d.alias("view_date"))
            .where(F.col("view_date").between(F.lit(start).cast("date"), F.lit(end).cast("date"))
                   & F.col("view_count").isNotNull()))


def coverage_check(spark: SparkSession, root: str, start: str = "2025-04-01",
                   end: str = "2026-03-31", warn_below: float = 80.0) -> DataFrame:
    """Per channel, the share of the period's days that have snapshots; warn below 80%."""
    s = days(spark, root)
    start_d, end_d = F.lit(start).cast("date"), F.lit(end).cast("date")
    in_range = F.when(F.col("view_date").between(start_d, end_d), F.col("view_date"))
    per = s.groupBy("channel").agg(F.count_distinct(in_range).alias("days_present"),
                                   F.max("view_date").alias("latest"))
    expected = (F.datediff(F.least(end_d, F.col("latest")), start_d) + 1).cast("bigint")
    pct = half_even(F.col("days_present") / F.col("days_expected") * F.lit(100.0), 1)
    return (per.withColumn("days_expected", expected)
            .withColumn("coverage_pct", F.when(F.col("days_expected") > 0, pct))
            .select("channel", "days_present", "days_expected", "coverage_pct",
                    F.coalesce(F.col("coverage_pct") < warn_below, F.lit(False)).alias("warn")))


def period_gains(spark: SparkSession, root: str, start: str = "2025-07-01", end: str = "2026-03-31") -> DataFrame:
    """Per video, views gained between its first and last snapshot inside the period."""
    return series.period_gains(snapshots(spark, root, start, end), start, end)


def baseline_increase(spark: SparkSession, root: str) -> DataFrame:
    """Per video, mean and median of its strictly positive daily view increases."""
    return series.baseline_increase(series.add_counter_diffs(snapshots(spark, root), ["view_count"]))


def last_complete_month(spark: SparkSession, root: str) -> DataFrame:
    """Per channel, the month before the month of its latest snapshot."""
    return series.last_complete_month(days(spark, root))


def monthly_gains(spark: SparkSession, root: str) -> DataFrame:
    """Per video, counter gains in its channel's last complete month."""
    months = series.last_complete_month(days(spark, root))
    rows = series.since(snapshots(spark, root), months.withColumnRenamed("month_start", "start"))
    return series.monthly_gains(series.add_counter_diffs(rows), months)


def recent_growth(spark: SparkSession, root: str, n_days: int = 3) -> DataFrame:
    """Per channel, increases of the last ``n_days`` days and their change."""
    latest = series.channel_latest_dates(days(spark, root))
    starts = latest.withColumn("start", F.date_sub("latest_date", n_days - 1))
    diffs = series.add_counter_diffs(series.since(snapshots(spark, root), starts), ["view_count"])
    return series.recent_growth(diffs, n_days, latest).select(
        "channel", "video_id", "view_date", "view_count", "view_count_diff", "diff_delta", "diff_delta_pct")


def period_rollup(spark: SparkSession, root: str, start: str = "2026-01-01", end: str = "2026-03-31") -> DataFrame:
    """Per channel and ISO week, sums of view counts, view increases, likes and comments."""
    g = gap_aware_diff(spark, root).where(
        F.col("view_date").between(F.lit(start).cast("date"), F.lit(end).cast("date")))
    # Weeks start on Monday; the ISO year is the calendar year of the week's Thursday.
    monday = F.date_sub("view_date", (F.dayofweek("view_date") + 5) % 7)
    g = (g.withColumn("week_start", monday)
         .withColumn("iso_year", F.year(F.date_add("week_start", 3)))
         .withColumn("iso_week", F.weekofyear("view_date")))
    return g.groupBy("channel", "iso_year", "iso_week", "week_start").agg(
        F.sum("view_count").alias("sum_views"), F.sum("view_diff").alias("sum_view_diff"),
        F.sum("like_count").alias("sum_likes"), F.sum("comment_count").alias("sum_comments"),
    ).select("channel", F.col("iso_year").cast("int"), F.col("iso_week").cast("int"), "week_start",
             "sum_views", "sum_view_diff", "sum_likes", "sum_comments")


# The same results stated as DuckDB SQL over the landed tables; the tests compare each plan with its statement.
CANONICAL_SNAPSHOTS_SQL = """
WITH filled AS (
  SELECT source_file,
         coalesce(channel, split_part(source_file, '/', 1)) AS channel,
         video_id, view_count, like_count, comment_count, video_url,
         CASE WHEN view_date IS NULL
              THEN CASE WHEN regexp_matches(source_file, '[0-9]{8}\\.csv$')
                        THEN try_strptime(regexp_extract(source_file, '([0-9]{8})\\.csv$', 1), '%Y%m%d')::DATE END
              WHEN regexp_full_match(view_date, '[0-9]{8}') THEN try_strptime(view_date, '%Y%m%d')::DATE
         END AS view_date
  FROM video_stats)
SELECT channel, video_id, view_count, like_count, comment_count, video_url, view_date
FROM filled WHERE view_date IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY channel, video_id, view_date
  ORDER BY source_file DESC, view_count DESC NULLS LAST, like_count DESC NULLS LAST,
           comment_count DESC NULLS LAST, video_url DESC NULLS LAST) = 1
"""

_SNAPS = "WITH snaps AS (" + CANONICAL_SNAPSHOTS_SQL + ")\n"

COUNTER_DIFFS_SQL = _SNAPS + """
SELECT channel, video_id, view_date, view_count, like_count, comment_count,
  view_count - lag(view_count) OVER w AS view_count_diff,
  like_count - lag(like_count) OVER w AS like_count_diff,
  comment_count - lag(comment_count) OVER w AS comment_count_diff
FROM snaps WINDOW w AS (PARTITION BY channel, video_id ORDER BY view_date)
"""

GAP_AWARE_DIFF_SQL = _SNAPS + """
SELECT *, view_count - lag(view_count) OVER w AS view_diff,
  CAST(view_date - lag(view_date) OVER w AS INTEGER) AS diff_days
FROM snaps WINDOW w AS (PARTITION BY channel, video_id ORDER BY view_date)
"""

CALENDAR_DAY_DIFF_SQL = _SNAPS + """
SELECT a.channel, a.video_id, a.view_date, a.view_count,
  coalesce(b.view_count, 0) AS prev_views, a.view_count - coalesce(b.view_count, 0) AS daily_views
FROM snaps a LEFT JOIN snaps b
  ON a.channel = b.channel AND a.video_id = b.video_id AND b.view_date = a.view_date - INTERVAL 1 DAY
"""

DIFF_ANOMALIES_SQL = "SELECT * FROM (" + GAP_AWARE_DIFF_SQL + ") WHERE view_diff < 0 OR diff_days > 2"

HISTORY_SLICE_SQL = ("SELECT * FROM (" + GAP_AWARE_DIFF_SQL +
                     ") WHERE view_date BETWEEN DATE '2025-10-01' AND DATE '2025-12-31'")

VIDEO_TREND_SQL = ("SELECT channel, video_id, view_date, view_count, view_count_diff, 1000000 - view_count AS "
                   "views_to_target FROM (" + COUNTER_DIFFS_SQL + ") WHERE year(view_date) = 2026")

LOAD_RECONCILIATION_SQL = _SNAPS + """
SELECT channel, 'day' AS grain, strftime(view_date, '%Y-%m-%d') AS period, count(*) AS rows,
       count(DISTINCT video_id) AS videos, view_date AS latest_date FROM snaps GROUP BY channel, view_date
UNION ALL
SELECT channel, 'month', strftime(view_date, '%Y-%m'), count(*), count(DISTINCT video_id), max(view_date)
FROM snaps GROUP BY channel, strftime(view_date, '%Y-%m')
UNION ALL
SELECT channel, 'all', 'all', count(*), count(DISTINCT video_id), max(view_date) FROM snaps GROUP BY channel
"""

LENIENT_SNAPSHOTS_SQL = """
SELECT video_id, view_count, d AS view_date FROM (
  SELECT video_id, view_count,
    coalesce(CASE WHEN regexp_full_match(view_date, '[0-9]{8}') THEN try_strptime(view_date, '%Y%m%d')::DATE END,
             CASE WHEN regexp_full_match(view_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                  THEN try_strptime(view_date, '%Y-%m-%d')::DATE END) AS d
  FROM video_stats WHERE coalesce(channel, split_part(source_file, '/', 1)) = 'kumoriza_main')
WHERE d BETWEEN DATE '2025-04-01' AND DATE '2026-03-31' AND view_count IS NOT NULL
"""

COVERAGE_CHECK_SQL = _SNAPS + """
SELECT channel, days_present, days_expected,
  CASE WHEN days_expected > 0 THEN round_even(days_present / days_expected * 100 * 10, 0) / 10 END AS coverage_pct,
  coalesce(CASE WHEN days_expected > 0 THEN round_even(days_present / days_expected * 100 * 10, 0) / 10 END < 80,
           false) AS warn
FROM (SELECT channel,
        count(DISTINCT view_date) FILTER (WHERE view_date BETWEEN DATE '2025-04-01' AND DATE '2026-03-31')
          AS days_present,
        CAST(least(DATE '2026-03-31', max(view_date)) - DATE '2025-04-01' + 1 AS BIGINT) AS days_expected
      FROM snaps GROUP BY channel)
"""

PERIOD_GAINS_SQL = _SNAPS + """
, inwin AS (SELECT * FROM snaps
  WHERE view_date BETWEEN DATE '2025-07-01' AND DATE '2026-03-31' AND view_count IS NOT NULL),
b AS (SELECT channel, video_id, min(view_date) AS first_date, max(view_date) AS last_date
      FROM inwin GROUP BY channel, video_id)
SELECT b.channel, b.video_id, first_date, last_date, s.view_count AS views_start, e.view_count AS views_end,
  e.view_count - s.view_count AS views_gained, CAST(last_date - first_date AS INTEGER) AS days_covered,
  CASE WHEN e.view_count <> 0
       THEN round_even((e.view_count - s.view_count) / e.view_count * 100 * 10, 0) / 10 END AS gain_share_pct,
  'https://img.youtube.com/vi/' || b.video_id || '/hqdefault.jpg' AS thumbnail_url
FROM b JOIN inwin s ON s.channel = b.channel AND s.video_id = b.video_id AND s.view_date = b.first_date
       JOIN inwin e ON e.channel = b.channel AND e.video_id = b.video_id AND e.view_date = b.last_date
"""

BASELINE_INCREASE_SQL = """
WITH d AS (""" + COUNTER_DIFFS_SQL + """)
SELECT channel, video_id,
  coalesce(avg(view_count_diff) FILTER (WHERE view_count_diff > 0), 0) AS mean_daily_increase,
  coalesce(median(view_count_diff) FILTER (WHERE view_count_diff > 0), 0) AS median_daily_increase
FROM d GROUP BY channel, video_id
"""

LAST_COMPLETE_MONTH_SQL = _SNAPS + """
SELECT channel, max(view_date) AS latest_date,
  CAST(date_trunc('month', max(view_date)) - INTERVAL 1 MONTH AS DATE) AS month_start,
  CAST(date_trunc('month', max(view_date)) - INTERVAL 1 DAY AS DATE) AS month_end
FROM snaps GROUP BY channel
"""

MONTHLY_GAINS_SQL = """
WITH d AS (""" + COUNTER_DIFFS_SQL + """),
m AS (SELECT channel, CAST(date_trunc('month', max(view_date)) - INTERVAL 1 MONTH AS DATE) AS month_start,
        CAST(date_trunc('month', max(view_date)) - INTERVAL 1 DAY AS DATE) AS month_end
      FROM d GROUP BY channel)
SELECT d.channel, d.video_id, m.month_start, CAST(coalesce(sum(view_count_diff), 0) AS BIGINT) AS view_gain,
  CAST(coalesce(sum(like_count_diff), 0) AS BIGINT) AS like_gain,
  CAST(coalesce(sum(comment_count_diff), 0) AS BIGINT) AS comment_gain
FROM d JOIN m ON d.channel = m.channel AND d.view_date BETWEEN m.month_start AND m.month_end
GROUP BY d.channel, d.video_id, m.month_start
"""

RECENT_GROWTH_SQL = """
WITH d AS (""" + COUNTER_DIFFS_SQL + """),
k AS (SELECT d.* FROM d JOIN (SELECT channel, max(view_date) AS latest FROM d GROUP BY channel) l
      ON d.channel = l.channel AND d.view_date >= l.latest - INTERVAL 2 DAY),
p AS (SELECT *, lag(view_count_diff) OVER (PARTITION BY channel, video_id ORDER BY view_date) AS prev_diff FROM k)
SELECT channel, video_id, view_date, view_count, view_count_diff, view_count_diff - prev_diff AS diff_delta,
  CASE WHEN prev_diff <> 0
       THEN round_even((view_count_diff - prev_diff) / prev_diff * 100 * 10, 0) / 10 END AS diff_delta_pct
FROM p
"""

PERIOD_ROLLUP_SQL = """
WITH g AS (""" + GAP_AWARE_DIFF_SQL + """)
SELECT channel, CAST(isoyear(view_date) AS INTEGER) AS iso_year, CAST(weekofyear(view_date) AS INTEGER) AS iso_week,
  CAST(date_trunc('week', view_date) AS DATE) AS week_start,
  CAST(sum(view_count) AS BIGINT) AS sum_views, CAST(sum(view_diff) AS BIGINT) AS sum_view_diff,
  CAST(sum(like_count) AS BIGINT) AS sum_likes, CAST(sum(comment_count) AS BIGINT) AS sum_comments
FROM g WHERE view_date BETWEEN DATE '2026-01-01' AND DATE '2026-03-31'
GROUP BY ALL
"""

INTERPOLATE_GAPS_SQL = """
WITH d AS (""" + COUNTER_DIFFS_SQL + """),
span AS (SELECT channel, video_id, min(view_date) AS lo, max(view_date) AS hi FROM d GROUP BY channel, video_id),
days AS (SELECT channel, video_id, CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS view_date
         FROM span),
act AS (SELECT channel, video_id, view_date, CAST(view_count_diff AS DOUBLE) AS v FROM d
        WHERE view_count_diff IS NOT NULL),
j AS (SELECT days.channel, days.video_id, days.view_date, act.v,
        (SELECT max(a.view_date) FROM act a WHERE a.channel = days.channel AND a.video_id = days.video_id
           AND a.view_date <= days.view_date) AS pd,
        (SELECT min(a.view_date) FROM act a WHERE a.channel = days.channel AND a.video_id = days.video_id
           AND a.view_date >= days.view_date) AS nd
      FROM days LEFT JOIN act USING (channel, video_id, view_date))
SELECT j.channel, j.video_id, j.view_date,
  CASE WHEN j.v IS NOT NULL THEN j.v
       WHEN pd IS NULL THEN NULL
       WHEN nd IS NULL THEN pa.v
       ELSE pa.v + (na.v - pa.v) * (j.view_date - pd) / (nd - pd) END AS value,
  CASE WHEN j.v IS NOT NULL THEN 'actual' ELSE 'estimated' END AS data_type
FROM j LEFT JOIN act pa ON pa.channel = j.channel AND pa.video_id = j.video_id AND pa.view_date = j.pd
       LEFT JOIN act na ON na.channel = j.channel AND na.video_id = j.video_id AND na.view_date = j.nd
"""

SURGE_HISTORY_SQL = "WITH c AS (" + CANONICAL_SNAPSHOTS_SQL + """),
d AS (SELECT *, view_count - lag(view_count) OVER (PARTITION BY channel, video_id ORDER BY view_date) AS diff FROM c),
u AS (SELECT channel, video_id, coalesce(median(diff) FILTER (diff > 0), 0) + 1 AS usual FROM d GROUP BY ALL),
g AS (SELECT *, row_number() OVER w AS n, count(*) OVER (PARTITION BY channel, video_id) AS total,
        view_count - max(view_count) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS gain,
        view_date - lag(view_date) OVER w AS days
      FROM c WHERE view_count IS NOT NULL WINDOW w AS (PARTITION BY channel, video_id ORDER BY view_date)),
s AS (SELECT *, n - row_number() OVER (PARTITION BY channel, video_id ORDER BY n) AS run
      FROM g JOIN u USING (channel, video_id) WHERE gain >= 5 * usual * days)
SELECT channel, video_id, min(view_date) AS start_date, max(view_date) AS end_date, sum(gain)::BIGINT AS views_gained,
  arg_max(view_date, (gain / days, -n)) AS peak_date, max(gain / days / usual) AS peak_score,
  min(n) = 2 AS at_launch, max(n) = any_value(total) AS ongoing
FROM s GROUP BY channel, video_id, run HAVING count(*) >= 2
"""

RETIRE_OLD_SNAPSHOTS_SQL = "WITH d AS (" + COUNTER_DIFFS_SQL + """)
SELECT channel, strftime(view_date, '%Y-%m') AS month, count(*) AS snapshots, count(DISTINCT view_date) AS days, count(DISTINCT video_id) AS videos,
  coalesce(sum(view_count_diff), 0)::BIGINT AS views_gained, coalesce(sum(like_count_diff), 0)::BIGINT AS likes_gained,
  coalesce(sum(comment_count_diff), 0)::BIGINT AS comments_gained
FROM d WHERE view_date <= (SELECT max(view_date) FROM d) - 30 GROUP BY ALL
"""
