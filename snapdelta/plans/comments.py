"""The comment analysis job: clean, extract terms, count per video and per day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapdelta.operators import text
from snapdelta.sinks.files import write_csv_report
from snapdelta.sources.tables import read_table


def _comments(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "video_comments")


def clean_comments(spark: SparkSession, root: str) -> DataFrame:
    """Comment text with white-space runs collapsed to one space and ends trimmed."""
    return text.clean_comments(_comments(spark, root))


def extract_terms(spark: SparkSession, root: str) -> DataFrame:
    """Each comment's terms: compounds merged, synonyms applied, stop words removed."""
    return text.comment_terms(_comments(spark, root))


def word_frequencies(spark: SparkSession, root: str, top_n: int = 20, out_dir: str | None = None) -> DataFrame:
    """Per video, the most frequent comment terms; with ``out_dir`` also exported as CSV."""
    out = text.word_frequencies(_comments(spark, root), top_n=top_n)
    if out_dir is not None:
        write_csv_report(out, out_dir, order_by=["video_id", "rank"])
    return out


def keyword_daily_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per video and JST day, comments mentioning each report keyword."""
    return text.keyword_daily_counts(_comments(spark, root))


def comment_analysis_report(spark: SparkSession, root: str, out_dir: str | None = None,
                            keywords: list[str] | None = text.REPORT_KEYWORDS) -> DataFrame:
    """Top terms per video with the video's comment and reply totals.

    With ``out_dir`` the cleaned comments are written as TSV per video, the
    frequency table as CSV per video and, when keywords are given, the daily
    keyword counts.
    """
    c = _comments(spark, root)
    freq = text.word_frequencies(c)
    totals = c.groupBy("video_id").agg(F.count_if(~F.col("is_reply")).alias("top_comments"),
                                       F.count_if(F.col("is_reply")).alias("replies"))
    report = freq.join(totals, "video_id", "inner").select(
        "video_id", "rank", "term", "count", "top_comments", "replies")
    if out_dir is not None:
        cleaned = c.select("video_id", "fetch_order", "comment_id", "author", "is_reply",
                           text.clean_text(F.col("text")).alias("text"))
        write_csv_report(cleaned, f"{out_dir}/comments", sep="\t", partition_by=["video_id"],
                         order_by=["video_id", "fetch_order", "comment_id"])
        write_csv_report(report, f"{out_dir}/word_frequencies", partition_by=["video_id"],
                         order_by=["video_id", "rank"])
        if keywords:
            write_csv_report(text.keyword_daily_counts(c, keywords), f"{out_dir}/keyword_daily_counts",
                             order_by=["video_id", "day", "keyword"])
    return report


# The same results stated as DuckDB SQL over the landed tables; the tests compare each plan with its statement.
_SPACES = r"[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{1c}-\x{1f}]+"

CLEAN_COMMENTS_SQL = f"""
SELECT comment_id, video_id,
  regexp_replace(regexp_replace(coalesce(text, ''), '{_SPACES}', ' ', 'g'), '^ | $', '', 'g') AS text_clean
FROM video_comments
"""

KEYWORD_DAILY_COUNTS_SQL = f"""
WITH c AS (SELECT video_id, text,
             regexp_replace(regexp_replace(coalesce(text, ''), '{_SPACES}', ' ', 'g'), '^ | $', '', 'g') AS t,
             DATE '1970-01-01' + CAST(floor((epoch(published_at) + 32400) / 86400) AS INTEGER) AS day
           FROM video_comments),
k AS (SELECT unnest(['令和', '平成', '神曲', 'love|LOVE']) AS keyword)
SELECT c.video_id, c.day, k.keyword,
  count(*) FILTER (WHERE c.text IS NOT NULL AND regexp_matches(c.t, k.keyword)) AS mentions
FROM c CROSS JOIN k GROUP BY ALL
"""
