"""Ingestion jobs: statistics responses, master documents, comments and the stores they feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from snapdelta.plans.series import CANONICAL_SNAPSHOTS_SQL
from snapdelta.sinks.store import write_partitions, write_table
from snapdelta.sources import comments, masters, responses
from snapdelta.sources.files import daily_records, read_videos_ndjson, write_stats_csv, write_videos_ndjson
from snapdelta.sources.snapshots import SNAPSHOT_COLUMNS, canonical_snapshots
from snapdelta.sources.tables import read_table


def ingest_daily_statistics(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Snapshot rows from landed statistics responses, one chosen run per channel-day.

    With ``out_dir`` the job also writes the quarantine of invalid responses,
    the rows partitioned by channel and view_date (each written channel-day
    replaced whole, so a rerun changes nothing) and the per-channel status.
    """
    resp = read_table(spark, root, "stat_responses")
    rows = responses.ingest_daily_statistics(resp).select(*SNAPSHOT_COLUMNS)
    if out_dir is not None:
        write_table(responses.invalid_responses(resp), f"{out_dir}/quarantine")
        write_partitions(rows, f"{out_dir}/snapshots", ["channel", "view_date"])
        status = responses.ingest_status(resp, read_table(spark, root, "channel_list"))
        write_table(status, f"{out_dir}/status")
    return rows


def write_snapshots(spark: SparkSession, root: str, out_dir: str | None = None, copy_dir: str | None = None) -> DataFrame:
    """The snapshot store as records of daily CSV files: the file, the video and the text of each record.

    With ``out_dir`` every channel and day is written as ``<channel>/<channel>_video_statistics_<YYYYMMDD>.csv`` below it,
    and below ``copy_dir`` again, if given.  ``sources.files.read_strict_csv`` reads the files back.
    """
    records = daily_records(canonical_snapshots(read_table(spark, root, "video_stats")))
    for folder in filter(None, (out_dir, copy_dir)):
        write_stats_csv(records, folder)
    return records


def load_master_documents(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Typed video records from valid master documents; invalid ones rejected whole.

    With ``out_dir`` the rejections are listed first, then the valid raw
    documents are kept unchanged and the records written as JSON lines.
    """
    docs = read_table(spark, root, "master_docs")
    records = masters.load_master_documents(docs).drop("fetched_at")
    if out_dir is not None:
        write_table(masters.invalid_documents(docs), f"{out_dir}/rejected")
        masters.valid_documents(docs).select("doc_id", "channel", "fetched_at", "body").write.mode(
            "overwrite").parquet(f"{out_dir}/raw")
        records.write.mode("overwrite").json(f"{out_dir}/videos")
    return records


def canonical_videos(spark: SparkSession, root: str, out_dir: str | None = None, view_name: str = "videos") -> DataFrame:
    """The current video catalog, from the latest valid master refresh of every channel.

    With ``out_dir`` the catalog is written there as newline-delimited JSON, read back and registered as a SQL view.
    """
    catalog = masters.current_catalog(masters.load_master_documents(read_table(spark, root, "master_docs")))
    if out_dir is None:
        return catalog
    write_videos_ndjson(catalog, out_dir)
    stored = read_videos_ndjson(spark, out_dir).select(*catalog.columns)
    stored.createOrReplaceTempView(view_name)
    return stored


def catalog_changes(spark: SparkSession, root: str) -> DataFrame:
    """Per channel, videos added and removed between its two latest master refreshes."""
    records = masters.load_master_documents(read_table(spark, root, "master_docs"))
    return masters.catalog_changes(records).select(
        "channel", "previous_date", "current_date", "total_videos", "new_videos", "deleted_videos", "shorts")


def ingest_comments(spark: SparkSession, root: str, max_comments: int = 0, out_dir: str | None = None) -> DataFrame:
    """Comments and replies in one table with thread ids and per-video fetch order."""
    out = comments.ingest_comments(read_table(spark, root, "video_comments"), max_comments)
    if out_dir is not None:
        write_partitions(out, out_dir, ["published_date"])
    return out


# The same results stated as DuckDB SQL over the landed tables; the tests compare each plan with its statement.
INGEST_DAILY_STATISTICS_SQL = r"""
WITH r AS (SELECT *, coalesce(CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT'
                                    AND json_type(body, '$.items') = 'ARRAY' END, false) AS valid
           FROM stat_responses),
runs AS (SELECT channel, view_date, max(run_id) AS run_id FROM (
           SELECT channel, view_date, run_id FROM r GROUP BY ALL HAVING bool_and(valid)) GROUP BY ALL),
chosen AS (SELECT r.* FROM r JOIN runs USING (channel, view_date, run_id)),
items AS (SELECT response_id, channel, view_date, fetched_at, pos,
            json_extract(body, '$.items[' || pos || ']') AS item
          FROM (SELECT *, unnest(range(CAST(json_array_length(body, '$.items') AS BIGINT))) AS pos FROM chosen)),
vals AS (SELECT *, item ->> 'id' AS video_id,
           CASE WHEN json_extract(item, '$.statistics.viewCount') IS NULL THEN 0
                WHEN regexp_full_match(json_extract_string(item, '$.statistics.viewCount'), '[0-9]+')
                THEN TRY_CAST(json_extract_string(item, '$.statistics.viewCount') AS BIGINT) END AS view_count,
           CASE WHEN json_extract(item, '$.statistics.likeCount') IS NULL THEN 0
                WHEN regexp_full_match(json_extract_string(item, '$.statistics.likeCount'), '[0-9]+')
                THEN TRY_CAST(json_extract_string(item, '$.statistics.likeCount') AS BIGINT) END AS like_count,
           CASE WHEN json_extract(item, '$.statistics.commentCount') IS NULL THEN 0
                WHEN regexp_full_match(json_extract_string(item, '$.statistics.commentCount'), '[0-9]+')
                THEN TRY_CAST(json_extract_string(item, '$.statistics.commentCount') AS BIGINT) END AS comment_count
         FROM items)
SELECT channel, video_id, view_count, like_count, comment_count,
  'https://www.youtube.com/watch?v=' || video_id AS video_url,
  CASE WHEN regexp_full_match(view_date, '[0-9]{8}') THEN try_strptime(view_date, '%Y%m%d')::DATE END AS view_date
FROM vals WHERE video_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY channel, view_date, video_id
                           ORDER BY fetched_at DESC, response_id DESC, pos DESC) = 1
"""

LOAD_MASTER_DOCUMENTS_SQL = r"""
WITH d AS (SELECT * FROM master_docs
           WHERE coalesce(CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT'
                               AND json_type(body, '$.videos') = 'ARRAY'
                               AND json_array_length(body, '$.videos') > 0 END, false)),
e AS (SELECT doc_id, channel, body, unnest(range(CAST(json_array_length(body, '$.videos') AS BIGINT))) AS pos FROM d),
v AS (SELECT *, json_extract(body, '$.videos[' || pos || ']') AS v FROM e)
SELECT doc_id, CAST(pos AS INTEGER) AS pos, channel,
  TRY_CAST(json_extract_string(body, '$.updated_at') AS TIMESTAMPTZ) AS updated_at,
  v ->> 'videoId' AS video_id, v ->> 'title' AS title,
  TRY_CAST(v ->> 'publishedAt' AS TIMESTAMPTZ) AS published_at,
  TRY_CAST(v ->> 'durationSec' AS BIGINT) AS duration_sec, TRY_CAST(v ->> 'isShort' AS BOOLEAN) AS is_short,
  v ->> 'thumbnail' AS thumbnail_url, CAST(json_extract(v, '$.tags') AS VARCHAR[]) AS tags,
  TRY_CAST(v ->> 'available' AS BOOLEAN) AS available
FROM v
"""

CATALOG_CHANGES_SQL = r"""
WITH d AS (SELECT * FROM master_docs
           WHERE coalesce(CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT'
                               AND json_type(body, '$.videos') = 'ARRAY'
                               AND json_array_length(body, '$.videos') > 0 END, false)),
v AS (SELECT channel,
        DATE '1970-01-01' + CAST(floor((epoch(fetched_at) + 32400) / 86400) AS INTEGER) AS refresh,
        json_extract_string(body, '$.videos[' || pos || '].videoId') AS video_id,
        TRY_CAST(json_extract_string(body, '$.videos[' || pos || '].isShort') AS BOOLEAN) AS is_short
      FROM (SELECT *, unnest(range(CAST(json_array_length(body, '$.videos') AS BIGINT))) AS pos FROM d)),
r AS (SELECT channel, refresh, row_number() OVER (PARTITION BY channel ORDER BY refresh DESC) AS k
      FROM (SELECT DISTINCT channel, refresh FROM v WHERE video_id IS NOT NULL)),
p AS (SELECT channel, max(refresh) FILTER (WHERE k = 1) AS current_date,
        max(refresh) FILTER (WHERE k = 2) AS previous_date FROM r GROUP BY channel HAVING count(*) >= 2),
cur AS (SELECT v.channel, v.video_id, bool_or(coalesce(v.is_short, false)) AS short FROM v JOIN p
        ON v.channel = p.channel AND v.refresh = p.current_date WHERE v.video_id IS NOT NULL GROUP BY ALL),
prev AS (SELECT DISTINCT v.channel, v.video_id FROM v JOIN p
         ON v.channel = p.channel AND v.refresh = p.previous_date WHERE v.video_id IS NOT NULL)
SELECT p.channel, p.previous_date, p.current_date,
  (SELECT count(*) FROM cur WHERE cur.channel = p.channel) AS total_videos,
  (SELECT count(*) FROM cur WHERE cur.channel = p.channel
     AND NOT EXISTS (SELECT 1 FROM prev WHERE prev.channel = cur.channel AND prev.video_id = cur.video_id))
     AS new_videos,
  (SELECT count(*) FROM prev WHERE prev.channel = p.channel
     AND NOT EXISTS (SELECT 1 FROM cur WHERE prev.channel = cur.channel AND prev.video_id = cur.video_id))
     AS deleted_videos,
  (SELECT count(*) FROM cur WHERE cur.channel = p.channel AND cur.short) AS shorts
FROM p
"""

INGEST_COMMENTS_SQL = """
SELECT comment_id, video_id, coalesce(parent_id, comment_id) AS thread_id, parent_id, is_reply, author, text,
  like_count, published_at,
  DATE '1970-01-01' + CAST(floor((epoch(published_at) + 32400) / 86400) AS INTEGER) AS published_date,
  row_number() OVER (PARTITION BY video_id ORDER BY fetch_order, comment_id) AS comment_no
FROM video_comments
"""

CANONICAL_VIDEOS_SQL = "WITH r AS (" + LOAD_MASTER_DOCUMENTS_SQL + """),
f AS (SELECT r.*, m.fetched_at, CAST(m.fetched_at + INTERVAL 9 HOUR AS DATE) AS refresh FROM r JOIN master_docs m USING (doc_id))
SELECT channel, video_id, title, published_at, duration_sec, is_short, thumbnail_url, tags, available
FROM f WHERE video_id IS NOT NULL AND refresh = (SELECT max(refresh) FROM f g WHERE g.channel = f.channel)
QUALIFY row_number() OVER (PARTITION BY channel, video_id ORDER BY fetched_at DESC, doc_id DESC, pos DESC) = 1
"""

WRITE_SNAPSHOTS_SQL = "WITH c AS (" + CANONICAL_SNAPSHOTS_SQL + r"""),
t AS (SELECT *, strftime(view_date, '%Y%m%d') AS day FROM c)
SELECT channel || '/' || channel || '_video_statistics_' || day || '.csv' AS source_file, video_id,
  array_to_string(list_transform([video_id, view_count::VARCHAR, like_count::VARCHAR, comment_count::VARCHAR, video_url, day, channel],
    lambda x: CASE WHEN regexp_matches(x, '[,"\r\n]') THEN '"' || replace(x, '"', '""') || '"' ELSE coalesce(x, '') END), ',') AS record
FROM t
"""
