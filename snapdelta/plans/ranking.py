"""The playlist ranking job over the hand-made ranking input."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from snapdelta.operators import ranking_input as ri
from snapdelta.sinks.files import write_csv_report
from snapdelta.sources.ranking_input import typed_ranking_rows
from snapdelta.sources.tables import read_table


def ranking_rows(spark: SparkSession, root: str) -> DataFrame:
    """Typed ranking rows of the landed ranking table."""
    return typed_ranking_rows(read_table(spark, root, "ranking_rows"))


def read_ranking_tsv(spark: SparkSession, root: str) -> DataFrame:
    """Ranking input rows with numeric view difference and input order."""
    return ranking_rows(spark, root)


def normalize_publish_dates(spark: SparkSession, root: str) -> DataFrame:
    """Year, month and day of each row's publish date, and its display title."""
    return ri.normalize_publish_dates(ranking_rows(spark, root))


def ranking_input_audit(spark: SparkSession, root: str) -> DataFrame:
    """Findings about the ranking input: bad dates, duplicates, mixed periods."""
    return ri.ranking_input_audit(ranking_rows(spark, root))


def playlist_eligibility(spark: SparkSession, root: str, allow_list: list[str] | None = None,
                         min_pool: int = 10, include_empty: bool = False, strict: bool = True) -> DataFrame:
    """Which playlists get a ranking; fails when none is eligible."""
    el = ri.playlist_eligibility(ranking_rows(spark, root), allow_list, min_pool, include_empty)
    if strict:
        ri.require_eligible(el)
    return el


def playlist_metadata(spark: SparkSession, root: str) -> DataFrame:
    """Header facts of each eligible playlist ranking."""
    rows = ranking_rows(spark, root)
    return ri.playlist_metadata(rows, ri.playlist_eligibility(rows))


def playlist_top(spark: SparkSession, root: str, top_n: int = 10) -> DataFrame:
    """Per eligible playlist, the ten videos with the largest view difference."""
    rows = ranking_rows(spark, root)
    return ri.playlist_top(rows, ri.playlist_eligibility(rows), top_n).drop("playlist_no")


def rank_slot_lookup(spark: SparkSession, root: str) -> DataFrame:
    """Quiz slots resolved to video facts, or the reason they cannot be."""
    rows = ranking_rows(spark, root)
    el = ri.playlist_eligibility(rows)
    return ri.rank_slot_lookup(el, ri.playlist_top(rows, el), ri.playlist_metadata(rows, el))


def ranked_video_index(spark: SparkSession, root: str) -> DataFrame:
    """Distinct videos shown across all playlist rankings, for the answer key."""
    rows = ranking_rows(spark, root)
    return ri.ranked_video_index(ri.playlist_top(rows, ri.playlist_eligibility(rows)))


def playlist_ranking_report(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """The ranking job end to end: audit, eligibility, rankings with header facts.

    Fails when no playlist is eligible.  With ``out_dir`` the audit findings
    and the answer key (video index and resolved quiz slots) are written.
    """
    rows = ranking_rows(spark, root)
    el = ri.playlist_eligibility(rows)
    ri.require_eligible(el)
    top = ri.playlist_top(rows, el)
    meta = ri.playlist_metadata(rows, el)
    report = top.join(meta, "playlist_name", "inner").select(
        "playlist_name", "playlist_no", "rank", "videoid", "display_title", "view_diff", "pool", "pub_from",
        "pub_to", "from_date", "to_date", "shown")
    if out_dir is not None:
        audit = ri.ranking_input_audit(rows)
        write_csv_report(audit.selectExpr("check", "scope", "count", "array_join(examples, ' | ') AS examples"),
                         f"{out_dir}/audit", order_by=["check", "scope"])
        write_csv_report(ri.ranked_video_index(top), f"{out_dir}/answer_key_videos", order_by=["appear_no"])
        write_csv_report(ri.rank_slot_lookup(el, top, meta), f"{out_dir}/answer_key_slots",
                         order_by=["playlist_name", "rank"])
    return report


# The same results stated as DuckDB SQL over the landed tables; the tests compare each plan with its statement.
READ_RANKING_TSV_SQL = """
SELECT row_id AS source_order, coalesce(thumbnail_url, '') AS thumbnail_url, coalesce(videoid, '') AS videoid,
  coalesce(title, '') AS title, coalesce(publish_date, '') AS publish_date,
  coalesce(from_view_date, '') AS from_view_date, coalesce(to_view_date, '') AS to_view_date,
  coalesce(TRY_CAST(trunc(TRY_CAST(trim(view_diff) AS DECIMAL(38, 6))) AS BIGINT), 0) AS view_diff,
  coalesce(playlist_name, '') AS playlist_name
FROM ranking_rows
"""

_ROWS = "rows AS (" + READ_RANKING_TSV_SQL + ")"

_PARTS = r"""parts AS (SELECT source_order, s,
  CASE WHEN regexp_full_match(s, '(\p{Nd}{4})[-/](\p{Nd}{1,2})[-/](\p{Nd}{1,2})')
         THEN [regexp_extract(s, '^(\p{Nd}{4})[-/](\p{Nd}{1,2})[-/](\p{Nd}{1,2})$', 1),
               lpad(regexp_extract(s, '^(\p{Nd}{4})[-/](\p{Nd}{1,2})[-/](\p{Nd}{1,2})$', 2), 2, '0'),
               lpad(regexp_extract(s, '^(\p{Nd}{4})[-/](\p{Nd}{1,2})[-/](\p{Nd}{1,2})$', 3), 2, '0')]
       WHEN regexp_full_match(s, '\p{Nd}{8}') THEN [substr(s, 1, 4), substr(s, 5, 2), substr(s, 7, 2)]
       WHEN regexp_full_match(s, '(\p{Nd}{1,2})[-/](\p{Nd}{1,2})[-/](\p{Nd}{4})')
         THEN [regexp_extract(s, '^(\p{Nd}{1,2})[-/](\p{Nd}{1,2})[-/](\p{Nd}{4})$', 3),
               lpad(regexp_extract(s, '^(\p{Nd}{1,2})[-/](\p{Nd}{1,2})[-/](\p{Nd}{4})$', 1), 2, '0'),
               lpad(regexp_extract(s, '^(\p{Nd}{1,2})[-/](\p{Nd}{1,2})[-/](\p{Nd}{4})$', 2), 2, '0')]
  END AS p
  FROM (SELECT source_order, trim(publish_date) AS s FROM rows))"""

NORMALIZE_PUBLISH_DATES_SQL = "WITH " + _ROWS + ", " + _PARTS + r"""
SELECT r.source_order, p[1] AS year, p[2] AS month, p[3] AS day,
  regexp_full_match(s, '\p{Nd}{4}-\p{Nd}{2}-\p{Nd}{2}') AS iso_form,
  CASE WHEN p IS NULL THEN r.title ELSE r.title || '（' || p[1] || '.' || p[2] || '.' || p[3] || '）' END
    AS display_title
FROM rows r JOIN parts USING (source_order)
"""

PLAYLIST_ELIGIBILITY_SQL = "WITH " + _ROWS + """
SELECT playlist_name, CAST(row_number() OVER (ORDER BY min(source_order)) AS INTEGER) AS playlist_no,
  min(source_order) AS first_order, count(DISTINCT videoid) AS pool,
  CASE WHEN count(DISTINCT videoid) < 10 THEN 'too_small' ELSE 'eligible' END AS verdict
FROM rows WHERE playlist_name <> '' GROUP BY playlist_name
"""

_POOL = "pool AS (SELECT * FROM rows QUALIFY row_number() OVER (PARTITION BY playlist_name, videoid " \
        "ORDER BY source_order) = 1)"

PLAYLIST_TOP_SQL = "WITH " + _ROWS + ", " + _PARTS + ", " + _POOL + ", el AS (" + \
    PLAYLIST_ELIGIBILITY_SQL.replace("WITH " + _ROWS, "") + """)
SELECT q.playlist_name, CAST(row_number() OVER (PARTITION BY q.playlist_name
    ORDER BY q.view_diff DESC, q.source_order) AS INTEGER) AS rank,
  q.source_order, q.videoid, q.title,
  CASE WHEN parts.p IS NULL THEN q.title
       ELSE q.title || '（' || parts.p[1] || '.' || parts.p[2] || '.' || parts.p[3] || '）' END AS display_title,
  q.publish_date, q.view_diff, q.thumbnail_url
FROM pool q JOIN el ON q.playlist_name = el.playlist_name AND el.verdict = 'eligible'
  JOIN parts USING (source_order)
QUALIFY rank <= 10
"""

PLAYLIST_METADATA_SQL = "WITH " + _ROWS + ", " + _PARTS + ", " + _POOL + ", el AS (" + \
    PLAYLIST_ELIGIBILITY_SQL.replace("WITH " + _ROWS, "") + r""")
SELECT q.playlist_name, count(*) AS pool,
  coalesce(min(CASE WHEN parts.p IS NOT NULL THEN parts.p[1] || '.' || parts.p[2] END), '') AS pub_from,
  coalesce(max(CASE WHEN parts.p IS NOT NULL THEN parts.p[1] || '.' || parts.p[2] END), '') AS pub_to,
  CASE WHEN regexp_full_match(trim(arg_min(q.from_view_date, q.source_order)), '\p{Nd}{8}')
       THEN substr(trim(arg_min(q.from_view_date, q.source_order)), 1, 4) || '/' ||
            substr(trim(arg_min(q.from_view_date, q.source_order)), 5, 2) || '/' ||
            substr(trim(arg_min(q.from_view_date, q.source_order)), 7, 2)
       ELSE trim(arg_min(q.from_view_date, q.source_order)) END AS from_date,
  CASE WHEN regexp_full_match(trim(arg_min(q.to_view_date, q.source_order)), '\p{Nd}{8}')
       THEN substr(trim(arg_min(q.to_view_date, q.source_order)), 1, 4) || '/' ||
            substr(trim(arg_min(q.to_view_date, q.source_order)), 5, 2) || '/' ||
            substr(trim(arg_min(q.to_view_date, q.source_order)), 7, 2)
       ELSE trim(arg_min(q.to_view_date, q.source_order)) END AS to_date,
  least(count(*), 10) AS shown
FROM pool q JOIN el ON q.playlist_name = el.playlist_name AND el.verdict = 'eligible'
  JOIN parts USING (source_order)
GROUP BY q.playlist_name
"""

RANKED_VIDEO_INDEX_SQL = "WITH t AS (" + PLAYLIST_TOP_SQL + "), el AS (" + PLAYLIST_ELIGIBILITY_SQL + """),
f AS (SELECT t.videoid, t.title, t.playlist_name, t.rank, el.playlist_no FROM t JOIN el USING (playlist_name)
      QUALIFY row_number() OVER (PARTITION BY t.videoid ORDER BY el.playlist_no, t.rank) = 1)
SELECT videoid, CAST(row_number() OVER (ORDER BY playlist_no, rank) AS INTEGER) AS appear_no, title, playlist_name,
  rank FROM f
"""

RANK_SLOT_LOOKUP_SQL = "WITH " + _ROWS + ", " + _PARTS + ", el AS (" + \
    PLAYLIST_ELIGIBILITY_SQL.replace("WITH " + _ROWS, "") + "), top AS (" + \
    PLAYLIST_TOP_SQL.replace("WITH " + _ROWS + ", " + _PARTS + ", ", "WITH ") + "), meta AS (" + \
    PLAYLIST_METADATA_SQL.replace("WITH " + _ROWS + ", " + _PARTS + ", ", "WITH ") + r"""),
req AS (SELECT el.playlist_name, el.verdict, r.rank FROM el CROSS JOIN (SELECT unnest([1, 2, 4, 9]) AS rank) r),
j AS (SELECT req.*, t.videoid, t.title, t.view_diff, parts.p, m.pool, m.from_date, m.to_date,
        CASE WHEN req.verdict <> 'eligible' THEN 'ineligible' WHEN t.videoid IS NULL THEN 'absent'
             WHEN req.rank NOT IN (2, 4, 9) THEN 'not_masked' ELSE 'ok' END AS status
      FROM req LEFT JOIN top t ON t.playlist_name = req.playlist_name AND t.rank = req.rank
      LEFT JOIN parts ON parts.source_order = t.source_order
      LEFT JOIN meta m ON m.playlist_name = req.playlist_name),
k AS (SELECT *, status IN ('ok', 'not_masked') AS res,
        CASE WHEN regexp_matches(to_date, '^(\p{Nd}{4})/(\p{Nd}{1,2})/(\p{Nd}{1,2})')
             THEN try_strptime(regexp_extract(to_date, '^(\p{Nd}{4})/', 1) || '-' ||
                  lpad(regexp_extract(to_date, '^\p{Nd}{4}/(\p{Nd}{1,2})/', 1), 2, '0') || '-' ||
                  lpad(regexp_extract(to_date, '^\p{Nd}{4}/\p{Nd}{1,2}/(\p{Nd}{1,2})', 1), 2, '0'), '%Y-%m-%d')::DATE
        END AS end_d,
        try_strptime(p[1] || '-' || p[2] || '-' || p[3], '%Y-%m-%d')::DATE AS pub_d FROM j)
SELECT playlist_name, CAST(rank AS INTEGER) AS rank, status,
  CASE WHEN res THEN videoid END AS videoid, CASE WHEN res THEN title END AS title,
  CASE WHEN res THEN coalesce(p[1] || '.' || p[2] || '.' || p[3], '') END AS pub,
  CASE WHEN res THEN CASE WHEN view_diff >= 10000 THEN '約' || format('{:.1f}', view_diff / 10000) || '万回'
                          ELSE '約' || format('{:,}', view_diff) || '回' END END AS views,
  CASE WHEN res THEN CASE WHEN end_d IS NOT NULL AND pub_d IS NOT NULL
                          THEN CAST(CAST(floor((end_d - pub_d) / 365.25) AS BIGINT) AS VARCHAR) || '年以上前'
                          ELSE '' END END AS age,
  CASE WHEN res THEN pool END AS pool, CASE WHEN res THEN from_date END AS from_date,
  CASE WHEN res THEN to_date END AS to_date
FROM k
"""

RANKING_INPUT_AUDIT_SQL = "WITH " + _ROWS + ", " + _PARTS + r""",
t AS (SELECT r.source_order, trim(r.publish_date) AS publish_date, trim(r.videoid) AS videoid,
        trim(r.playlist_name) AS playlist_name, trim(r.from_view_date) AS from_view_date,
        trim(r.to_view_date) AS to_view_date, parts.p FROM rows r JOIN parts USING (source_order)),
named AS (SELECT *, row_number() OVER (PARTITION BY playlist_name, videoid ORDER BY source_order) AS occ FROM t
          WHERE playlist_name <> ''),
froms AS (SELECT playlist_name, from_view_date, min(source_order) AS o FROM named GROUP BY ALL),
checks AS (
  SELECT 'unparseable_date' AS "check", 'all' AS scope, count(*) FILTER (WHERE p IS NULL) AS count,
         coalesce(list(publish_date ORDER BY source_order) FILTER (WHERE p IS NULL), [])[1:3] AS examples FROM t
  UNION ALL
  SELECT 'non_iso_date', 'all',
         count(*) FILTER (WHERE p IS NOT NULL AND NOT regexp_full_match(publish_date, '\p{Nd}{4}-\p{Nd}{2}-\p{Nd}{2}')),
         coalesce(list(publish_date ORDER BY source_order) FILTER (WHERE p IS NOT NULL AND
                  NOT regexp_full_match(publish_date, '\p{Nd}{4}-\p{Nd}{2}-\p{Nd}{2}')), [])[1:3] FROM t
  UNION ALL
  SELECT 'duplicate_ids', playlist_name, count(*), list(videoid ORDER BY source_order)[1:3] FROM named
  WHERE occ > 1 GROUP BY playlist_name
  UNION ALL
  SELECT 'mixed_period', f.playlist_name, f.n + d.n_to - 2, f.ex FROM
    (SELECT playlist_name, count(*) AS n, list(from_view_date ORDER BY o)[1:3] AS ex FROM froms GROUP BY ALL) f
    JOIN (SELECT playlist_name, count(DISTINCT to_view_date) AS n_to FROM named GROUP BY ALL) d USING (playlist_name))
SELECT "check", scope, CAST(count AS BIGINT) AS count, examples FROM checks WHERE count > 0
"""

PLAYLIST_RANKING_REPORT_SQL = "WITH t AS (" + PLAYLIST_TOP_SQL + "), m AS (" + PLAYLIST_METADATA_SQL + \
    "), el AS (" + PLAYLIST_ELIGIBILITY_SQL + """)
SELECT t.playlist_name, el.playlist_no, t.rank, t.videoid, t.display_title, t.view_diff, m.pool, m.pub_from, m.pub_to,
  m.from_date, m.to_date, m.shown
FROM t JOIN m USING (playlist_name) JOIN el USING (playlist_name)
"""
