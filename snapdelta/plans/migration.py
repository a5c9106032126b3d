"""Moving the legacy archive into the current store, and the check of the merged result."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapdelta.functions.columns import whole_number
from snapdelta.operators import archive
from snapdelta.operators.series import by_day
from snapdelta.sinks.named_files import write_named_files
from snapdelta.sinks.store import write_table
from snapdelta.sources.archive import CURRENT_HEADER, MASTER_HEADER, file_headers, stats_file_parts, without_cr
from snapdelta.sources.snapshots import COUNTERS, latest_rows
from snapdelta.sources.tables import read_table

LONGEST_GAP_DAYS = 2


def classify_files(legacy_files: DataFrame, lines: DataFrame, stored: DataFrame, channels: Sequence[str] | None = None,
                   limit: int | None = None, overwrite: bool = False) -> DataFrame:
    """Every archive file that follows the name rule, with what the migration does to it.

    Returns path, source_file (its name in the store), channel, file_date, kind (by its header: ``legacy``, whose lines lack the
    channel, ``converted``, ``wrong_header`` or ``empty``), legacy, last_content (its last line that is not empty), exists_in_store
    and action: ``write``, ``skip_existing`` for a day in ``stored`` (source_file) unless ``overwrite``, ``skip_copy`` where a lower path gives the same file, ``skip_broken`` for another header or an empty file, ``unreadable`` where lines are missing.  Only files of ``channels`` are taken, if given, and of those the first ``limit``
    by path.  Files that are then skipped count too, so a trial run that is repeated does not go on to further files.
    """
    named = (legacy_files.select("path", "size_bytes", *stats_file_parts("path"))
             .where((F.col("folder") == F.col("channel")) & (F.size(F.split("path", "/")) > 2))
             .select("path", "size_bytes", "channel", "file_date", F.concat_ws("/", "channel", "file_name").alias("source_file")))
    if channels is not None:
        named = named.where(F.col("channel").isin(*channels))
    if limit is not None:
        named = named.orderBy("path").limit(limit)
    content = lines.where(without_cr(F.col("line")) != "").groupBy("path").agg(F.max("line_no").alias("last_content"))
    files = (named.join(file_headers(lines).select("path", "header_line"), "path", "left").join(content, "path", "left")
             .join(stored.select("source_file", F.lit(True).alias("exists")).distinct(), "source_file", "left")
             .withColumn("convertible", F.coalesce(F.col("header_line").isin(MASTER_HEADER, CURRENT_HEADER), F.lit(False))))
    lowest = files.where("convertible").groupBy("source_file").agg(F.min("path").alias("lowest"))
    action = (F.when(F.col("header_line").isNull() & (F.col("size_bytes") > 0), "unreadable").when(~F.col("convertible"), "skip_broken")
              .when(F.col("exists") & F.lit(not overwrite), "skip_existing").when(F.col("path") != F.col("lowest"), "skip_copy").otherwise("write"))
    kind = (F.when(F.col("last_content").isNull(), "empty").when(F.col("header_line") == MASTER_HEADER, "legacy")
            .when(F.col("header_line") == CURRENT_HEADER, "converted").otherwise("wrong_header"))
    return files.join(lowest, "source_file", "left").select(
        "path", "source_file", "channel", "file_date", kind.alias("kind"), (F.col("header_line") == MASTER_HEADER).alias("legacy"), "last_content",
        F.coalesce("exists", F.lit(False)).alias("exists_in_store"), action.alias("action"))


def converted_lines(files: DataFrame, lines: DataFrame) -> DataFrame:
    """The lines of all files to write, in the current layout: source_file, line_no and line.

    Lines of the legacy layout gain the channel, and empty ones at the end go.  Nothing else changes, odd values included.
    """
    to_write = files.where("action = 'write'").select("path", "source_file", "channel", "legacy", "last_content")
    line = without_cr(F.col("line"))
    added = F.when(F.col("line_no") == 1, F.lit("channel")).otherwise(F.col("channel"))
    return (lines.join(to_write, "path").where(~F.col("legacy") | (F.col("line_no") <= F.col("last_content")))
            .select("source_file", "line_no", F.when(~F.col("legacy"), line).when(line == "", added)
                    .otherwise(F.concat(line, F.lit(","), added)).alias("line")))


def _written_before(spark: SparkSession, out_dir: str) -> DataFrame:
    try:
        return spark.read.schema("source_file string").parquet(f"{out_dir}/written")
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], "source_file string")


def apply_legacy_migration(spark: SparkSession, root: str, out_dir: str | None = None, channels: Sequence[str] | None = None,
                           limit: int | None = None) -> DataFrame:
    """The lines of every archive file that moves into the current store, with the channel added.

    ``channels`` and ``limit`` narrow the files, as for a trial.  With ``out_dir`` the files are written below
    ``<out_dir>/store`` under their own names, their suspicious values, if there are any, to ``issues``, and the number of
    files and data rows of each action to ``report``.  ``written`` lists what all runs wrote, so a further run writes
    nothing.  Days that the store has are never replaced, and the archive stays as it is.
    """
    legacy_files, lines = read_table(spark, root, "legacy_files"), read_table(spark, root, "legacy_lines")
    stored = read_table(spark, root, "video_stats").select("source_file")
    if out_dir is None:
        return converted_lines(classify_files(legacy_files, lines, stored, channels, limit), lines)
    files = classify_files(legacy_files, lines, stored.union(_written_before(spark, out_dir)), channels, limit)
    write_table(files, f"{out_dir}/files")
    files = spark.read.parquet(f"{out_dir}/files")
    converted = converted_lines(files, lines)
    write_named_files(converted.withColumnRenamed("source_file", "path"), f"{out_dir}/store")
    to_write = files.where("action = 'write'")
    issues = archive.legacy_row_issues(legacy_files.join(to_write, "path", "left_semi"), lines)
    if not issues.isEmpty():
        write_table(issues, f"{out_dir}/issues")
    write_table(files.groupBy("action").agg(F.count("*").alias("files"), F.sum(F.coalesce(F.col("last_content") - 1, F.lit(0))).alias("data_rows")),
                f"{out_dir}/report")
    to_write.select("source_file").write.mode("append").parquet(f"{out_dir}/written")
    return converted


def archive_rows(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Snapshot rows of the files to write, in the columns of the daily statistics."""
    fields = F.split("text", ",")

    def field(i: int) -> F.Column:
        return F.nullif(F.get(fields, F.lit(i)), F.lit(""))

    return (lines.where("line_no > 1").select("path", without_cr(F.col("line")).alias("text")).where("text != ''")
            .join(files.where("action = 'write'").select("path", "source_file", "channel"), "path")
            .select("source_file", "channel", fields[0].alias("video_id"), *[whole_number(field(i + 1)).alias(c) for i, c in enumerate(COUNTERS)],
                    field(4).alias("video_url"), field(5).alias("view_date")))


def verify_migration(spark: SparkSession, root: str) -> DataFrame:
    """Per channel and month, the archive's files and rows against the merged store, with falling counters and long gaps."""
    lines, stats = read_table(spark, root, "legacy_lines"), read_table(spark, root, "video_stats")
    files = classify_files(read_table(spark, root, "legacy_files"), lines, stats)
    written = files.where("action = 'write'").select("source_file", "channel", F.date_format("file_date", "yyyy-MM").alias("month"))
    moved = archive_rows(files, lines)
    store = (latest_rows(stats.select(*moved.columns).unionByName(moved))
             .withColumns({"drop": F.col("view_count") < F.lag("view_count").over(by_day()),
                           "gap": F.datediff("view_date", F.lag("view_date").over(by_day())) > LONGEST_GAP_DAYS})
             .join(written.select("source_file", F.lit(True).alias("migrated")), "source_file", "left"))
    sides = [
        written.groupBy("channel", "month").agg(F.count("*").alias("archive_files")),
        moved.groupBy("source_file").agg(F.count("*").alias("rows")).join(written, "source_file").groupBy("channel", "month")
        .agg(F.sum("rows").alias("archive_rows")),
        store.groupBy("channel", F.date_format("view_date", "yyyy-MM").alias("month")).agg(
            F.count("*").alias("store_rows"), F.count("migrated").alias("migrated_rows"), F.count_if("drop").alias("view_drops"),
            F.count_if("gap").alias("long_gaps")),
    ]
    merged = sides[0].unionByName(sides[1], allowMissingColumns=True).unionByName(sides[2], allowMissingColumns=True)
    counts = ["archive_files", "archive_rows", "store_rows", "migrated_rows", "view_drops", "long_gaps"]
    return merged.where("month is not null").groupBy("channel", "month").agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in counts])
