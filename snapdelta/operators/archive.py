"""Audits and repairs of the legacy archive, computed over all files at once."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from snapdelta.functions.columns import WATCH_URL_PREFIX
from snapdelta.operators.numbering import number_rows
from snapdelta.sources.archive import (
    CURRENT_HEADER, MASTER_COLUMNS, MASTER_HEADER, archive_files, data_lines, file_headers,
    readable_files, split_fields, without_cr)

FILL_RULES = {"videoURL": "url_from_id", "view_date": "date_from_file_name"}


def column_inventory(lines: DataFrame) -> DataFrame:
    """File x column presence from trimmed headers, with columns in first-seen order.

    Files are ordered by the date in their name (undated last), then path.
    """
    h = file_headers(lines)
    digits = F.regexp_extract("path", r"([0-9]{8})\.csv$", 1)
    cols = h.select("path", F.when(digits != "", digits).alias("digits"),
                    F.posexplode("names").alias("pos", "column"))
    present = cols.where(F.col("column") != "").groupBy("path", "digits", "column").agg((F.min("pos") + 1).cast("int").alias("position"))
    first = present.groupBy("column").agg(
        F.min(F.struct(F.col("digits").isNull().alias("undated"), "digits", "path", "position")).alias("f"))
    order = Window.orderBy(F.col("f.undated"), F.col("f.digits"), F.col("f.path"), F.col("f.position"),
                           F.col("column"))
    # One row per distinct column name: a handful, so a global window is fine.
    ranks = first.select("column", F.row_number().over(order).cast("int").alias("first_seen"))
    return present.join(ranks, ["column"]).select("path", "column", "position", "first_seen")


def schema_history(legacy_files: DataFrame, lines: DataFrame) -> DataFrame:
    """Per channel and column: when the column appeared or disappeared, and if present now.

    Each file is compared with the channel's previous file (a window over the
    channel's files, one row per file), so only changes become rows.
    """
    f = readable_files(legacy_files, lines).select("channel", "path", "file_date", F.array_remove(F.array_distinct("names"), "").alias("h"))
    by_file = Window.partitionBy("channel").orderBy("file_date", "path")
    f = f.withColumn("prev", F.lag("h").over(by_file)).withColumn("is_first", F.col("prev").isNull())
    events = F.when(F.col("is_first"), F.transform("h", lambda c: F.struct(c.alias("column"), F.lit("first").alias("event"))))\
        .otherwise(F.concat(
            F.transform(F.array_except("h", "prev"), lambda c: F.struct(c.alias("column"), F.lit("added").alias("event"))),
            F.transform(F.array_except("prev", "h"), lambda c: F.struct(c.alias("column"), F.lit("removed").alias("event")))))
    ev = f.select("channel", F.col("file_date").alias("event_date"), F.explode(events).alias("e")).select(
        "channel", "e.column", "e.event", "event_date")
    latest = (f.groupBy("channel").agg(F.max(F.struct("file_date", "path", "h")).alias("l"))
              .select("channel", F.col("l.h").alias("latest_h")))
    per_col = Window.partitionBy("channel", "column")
    always = (F.count("*").over(per_col) == 1) & (F.col("event") == "first")
    ev = ev.withColumn("event", F.when(always, F.lit("always")).otherwise(F.col("event")))
    return (ev.join(latest, ["channel"])
            .select("channel", "column", "event", "event_date",
                    F.array_contains("latest_h", F.col("column")).alias("present_now")))


def alignment_plan(legacy_files: DataFrame, lines: DataFrame) -> DataFrame:
    """Per channel and master column: files lacking the column and how it would be filled."""
    f = readable_files(legacy_files, lines)
    g = f.groupBy("channel").agg(*[F.count_if(~F.array_contains("names", c)).alias(c) for c in MASTER_COLUMNS])
    stacked = F.explode(F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).alias("files_missing"))
                                  for c in MASTER_COLUMNS]))
    rule = F.coalesce(*[F.when(F.col("column") == k, F.lit(v)) for k, v in FILL_RULES.items()], F.lit("blank"))
    return (g.select("channel", stacked.alias("s"))
            .select("channel", "s.column", F.col("s.files_missing").cast("bigint").alias("files_missing"))
            .withColumn("fill_rule", rule))


def align_schema(legacy_files: DataFrame, lines: DataFrame) -> DataFrame:
    """Every readable archive file rewritten to the master column order.

    Present values are copied unchanged; absent columns are filled (URL from
    the trimmed id, date from the file name, others blank); extra columns are
    dropped.  Output lines are numbered from 1 (the header), skipping empty
    input lines, with block-wise numbering so a huge file is never one task.
    """
    files = readable_files(legacy_files, lines).select(
        "path", "names", "file_digits", (F.col("header_line") != MASTER_HEADER).alias("changed"))
    body = data_lines(lines, files, ["names", "file_digits"]).where(F.col("text") != "")
    fields = F.split(F.col("text"), ",", -1)

    def value(c: str) -> F.Column:
        pos = F.array_position("names", c).cast("int")
        present = F.coalesce(F.get(fields, pos - 1), F.lit(""))
        if c == "videoURL":
            vid = F.trim(F.coalesce(F.get(fields, F.array_position("names", "videoId").cast("int") - 1), F.lit("")))
            absent = F.when(vid == "", F.lit("")).otherwise(F.concat(F.lit(WATCH_URL_PREFIX), vid))
        elif c == "view_date":
            absent = F.col("file_digits")
        else:
            absent = F.lit("")
        return F.when(pos > 0, present).otherwise(absent)

    aligned = body.select("path", "line_no", F.concat_ws(",", *[value(c) for c in MASTER_COLUMNS]).alias("line"))
    numbered = number_rows(aligned, ["path"], "line_no", "out_no")
    data = numbered.select("path", (F.col("out_no") + 1).alias("line_no"), "line")
    header = files.select("path", F.lit(1).cast("bigint").alias("line_no"), F.lit(MASTER_HEADER).alias("line"))
    return header.unionByName(data)


def files_changed(legacy_files: DataFrame, lines: DataFrame) -> DataFrame:
    """Readable files whose raw header differs from the master header (alignment changes them)."""
    return (readable_files(legacy_files, lines).where(F.col("header_line") != MASTER_HEADER)
            .select("path", "channel", "header_line"))


def verify_schema(legacy_files: DataFrame, lines: DataFrame) -> DataFrame:
    """Rule-following files that are unreadable or whose raw header is not the master header."""
    files = archive_files(legacy_files).where("valid").select("path")
    h = file_headers(lines).select("path", "header_line")
    j = files.join(h, "path", "left")
    reason = (F.when(F.col("header_line").isNull(), F.lit("unreadable"))
              .when(F.col("header_line") != MASTER_HEADER, F.lit("header_mismatch")))
    return j.select("path", reason.alias("reason")).where(F.col("reason").isNotNull())


def file_kinds(legacy_files: DataFrame, lines: DataFrame) -> DataFrame:
    """Migration class of every rule-following file.

    ``empty`` (no non-blank content), ``converted`` (current header, passed
    through), ``wrong_header`` or ``legacy`` (exact legacy header, converted).
    """
    files = archive_files(legacy_files).where("valid")
    h = file_headers(lines).select("path", "header_line")
    nonblank = (lines.where(without_cr(F.col("line")) != "").groupBy("path")
                .agg(F.count("*").alias("nonblank_lines")))
    j = files.join(h, "path", "left").join(nonblank, "path", "left")
    kind = (F.when(F.col("nonblank_lines").isNull(), F.lit("empty"))
            .when(F.col("header_line") == CURRENT_HEADER, F.lit("converted"))
            .when(F.col("header_line") == MASTER_HEADER, F.lit("legacy"))
            .otherwise(F.lit("wrong_header")))
    return j.select("path", "channel", "file_date", "file_digits", "size_bytes", kind.alias("kind"))


def legacy_row_issues(legacy_files: DataFrame, lines: DataFrame) -> DataFrame:
    """One row per suspicious value of legacy-format files, in check order per line.

    Checks: field count not 6, date field unlike the file's date, then each
    non-empty counter that is not all decimal digits.  Trailing empty lines
    are not data.
    """
    files = file_kinds(legacy_files, lines).where(F.col("kind") == "legacy").select("path", "file_digits")
    last_content = (lines.where(without_cr(F.col("line")) != "").groupBy("path")
                    .agg(F.max("line_no").alias("last_content")))
    files = files.join(last_content, "path", "inner")
    body = data_lines(lines, files, ["file_digits", "last_content"]).where(
        F.col("line_no") <= F.col("last_content"))
    fields = split_fields(F.col("text"))

    def at(i: int) -> F.Column:
        return F.coalesce(F.get(fields, i), F.lit(""))

    n = F.size(fields)
    checks = [F.when(n != len(MASTER_COLUMNS), F.struct(F.lit("(width)").alias("column"), n.cast("string").alias("value"),
                                                       F.lit("width").alias("reason"))),
              F.when(at(5) != F.col("file_digits"), F.struct(F.lit("view_date").alias("column"), at(5).alias("value"),
                                                              F.lit("date_mismatch").alias("reason")))]
    for i, c in [(1, "viewCount"), (2, "likeCount"), (3, "commentCount")]:
        bad = (at(i) != "") & ~at(i).rlike(r"^\p{Nd}+$")
        checks.append(F.when(bad, F.struct(F.lit(c).alias("column"), at(i).alias("value"),
                                           F.lit("not_integer").alias("reason"))))
    issues = F.filter(F.array(*checks), lambda x: x.isNotNull())
    return body.select("path", "line_no", F.posexplode(issues).alias("pos", "i")).select(
        "path", "line_no", (F.col("pos") + 1).cast("int").alias("seq"), "i.column", "i.value", "i.reason")


def legacy_issue_summary(issues: DataFrame) -> DataFrame:
    """Per file and column with issues: reason, count and the first example value."""
    return issues.groupBy("path", "column").agg(
        F.min("reason").alias("reason"), F.count("*").alias("issue_count"),
        F.min(F.struct("line_no", "seq", "value")).alias("f"),
    ).select("path", "column", "reason", "issue_count", F.col("f.value").alias("first_value"))
