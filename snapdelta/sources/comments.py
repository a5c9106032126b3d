"""Fetched comments landed as one table of top-level comments and replies."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapdelta.functions.columns import jst_date
from snapdelta.operators.numbering import number_rows


COMMENT_COLUMNS = ["comment_id", "video_id", "thread_id", "parent_id", "is_reply", "author", "text", "like_count",
                   "published_at", "published_date", "comment_no"]


def ingest_comments(comments: DataFrame, max_comments: int = 0) -> DataFrame:
    """Comments with thread id, JST publish date and per-video fetch order.

    ``comment_no`` numbers a video's comments by ``fetch_order`` (then id);
    with ``max_comments`` > 0 only the first that many are kept, replies
    counting toward it.  Comment volume is skewed toward popular videos, so
    the numbering works block-wise and never puts a whole video in one task.
    """
    base = comments.select(
        "comment_id", "video_id",
        F.coalesce(F.col("parent_id"), F.col("comment_id")).alias("thread_id"),
        "parent_id", "is_reply", "author", "text", "like_count", "published_at",
        jst_date("published_at").alias("published_date"), "fetch_order")
    numbered = number_rows(base, ["video_id"], "fetch_order", "comment_no", tie_cols=["comment_id"])
    if max_comments > 0:
        numbered = numbered.where(F.col("comment_no") <= max_comments)
    return numbered.select(*COMMENT_COLUMNS)
