"""The hand-made ranking input: playlist x video rows kept as text, in input order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapdelta.functions.columns import decimal_to_long

REQUIRED_COLUMNS = ["thumbnail_url", "videoid", "title", "publish_date", "from_view_date", "to_view_date",
                    "view_diff", "playlist_name"]
TEXT_COLUMNS = ["thumbnail_url", "videoid", "title", "publish_date", "from_view_date", "to_view_date",
                "playlist_name"]


def check_required(df: DataFrame) -> None:
    """Fail when a required column is missing (a schema check, no job runs)."""
    missing = [c for c in REQUIRED_COLUMNS if c not in df.columns]
    if missing:
        raise ValueError(f"ranking input lacks required columns {missing}; found {df.columns}")


def typed_ranking_rows(rows: DataFrame, order_col: str = "row_id") -> DataFrame:
    """Typed ranking rows: text kept exactly ('' for NULL), numeric ``view_diff``.

    ``view_diff`` is the text read as a decimal number truncated toward zero,
    0 when empty or not a number; ``source_order`` keeps the input order.
    """
    check_required(rows)
    texts = [F.coalesce(F.col(c), F.lit("")).alias(c) for c in TEXT_COLUMNS]
    vd = F.coalesce(decimal_to_long(F.col("view_diff")), F.lit(0).cast("bigint"))
    return rows.select(F.col(order_col).cast("bigint").alias("source_order"), *texts, vd.alias("view_diff")).select(
        "source_order", "thumbnail_url", "videoid", "title", "publish_date", "from_view_date", "to_view_date",
        "view_diff", "playlist_name")


def read_ranking_tsv(spark: SparkSession, path: str) -> DataFrame:
    """Read a ranking TSV file: tab-separated, header, BOM allowed, quotes literal.

    Every value stays text; the input order becomes ``source_order``.
    """
    raw = (spark.read.option("sep", "\t").option("header", True).option("quote", "\u0000")
           .option("encoding", "UTF-8").csv(path))
    first = raw.columns[0] if raw.columns else ""
    if first.startswith("\ufeff"):
        raw = raw.withColumnRenamed(first, first[1:])
    return typed_ranking_rows(raw.withColumn("row_id", F.monotonically_increasing_id()))
