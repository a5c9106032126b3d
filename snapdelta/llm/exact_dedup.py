"""Exact duplicates by merging sorted runs of digests in a tree.

Texts are equal when they agree after all ASCII white space is deleted.  Each part of the table forms a
run: its distinct digests, each with the best row and a count.  In every round, ``FAN_IN`` neighbouring runs
are merged into one, so a text with very many copies shrinks to one entry per run before it meets the
others.  The result then travels back down: the last run's survivors reach the entries of the first runs, and
those reach their rows, so the rows of one text are never gathered in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapdelta.llm.staging import stage

RUNS = 512
FAN_IN = 8
WHITE_SPACE = r"[\x20\x09-\x0D]+"
# A digest is only trusted together with the length of the text it stands for.
DIGEST = ["text_sha256", "text_bytes"]


def merge_runs(runs: DataFrame) -> DataFrame:
    """The entries of ``runs``, one per run and digest with the best row and the number of rows."""
    return runs.groupBy("run", *DIGEST).agg(F.max("best").alias("best"), F.sum("copies").alias("copies"))


def find_copies(docs: DataFrame) -> DataFrame:
    """Which row of each group of equal texts stays, for every row of ``docs``.

    Returns doc_id, keep_id, group_size, kept, text_sha256 and row (a number of the row in this run).  The
    text with the most code points stays, then the smallest doc_id, then one of the repeated rows; a null id
    stays only if no other row is as long.  Null texts count as empty.
    """
    text = F.coalesce("text", F.lit(""))
    bare = F.regexp_replace(text, WHITE_SPACE, "")
    return _assign(stage(docs.select("doc_id", F.char_length(text).alias("n_chars"), F.sha2(bare, 256).alias("text_sha256"),
                                     F.octet_length(bare).alias("text_bytes"), F.monotonically_increasing_id().alias("row")),
                         "text-digests"))


def _assign(rows: DataFrame) -> DataFrame:
    # The high bits of a row's number are the part of the table that it was read in.
    # bitwise_not turns the smallest id into the greatest without overflow.
    rows = rows.withColumn("run", F.pmod(F.shiftright("row", 33), F.lit(RUNS)).cast("int"))
    best = F.struct("n_chars", F.bitwise_not("doc_id").alias("id"), F.bitwise_not("row").alias("row"))
    first = merge_runs(rows.select("run", *DIGEST, best.alias("best"), F.lit(1).cast("long").alias("copies")))
    merged, left = first, RUNS
    while left > 1:
        merged, left = merge_runs(merged.withColumn("run", F.floor(F.col("run") / FAN_IN).cast("int"))), -(-left // FAN_IN)
    final = merged.select(*DIGEST, F.bitwise_not("best.id").alias("keep_id"), F.bitwise_not("best.row").alias("keep_row"),
                          F.col("copies").alias("group_size"))
    answers = first.select("run", *DIGEST).join(final, DIGEST)
    return rows.join(answers, ["run", *DIGEST]).select(
        "doc_id", "keep_id", "group_size", (F.col("row") == F.col("keep_row")).alias("kept"), "text_sha256", "row")


def drop_exact_copies(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that ``find_copies`` keeps, with all their columns."""
    text = F.coalesce("text", F.lit(""))
    bare = F.regexp_replace(text, WHITE_SPACE, "")
    whole = stage(docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"), F.char_length(text).alias("n_chars"),
                              F.sha2(bare, 256).alias("text_sha256"), F.octet_length(bare).alias("text_bytes"),
                              F.monotonically_increasing_id().alias("row")), "documents-with-digests")
    kept = _assign(whole.select(F.col("doc.doc_id").alias("doc_id"), "n_chars", *DIGEST, "row")).where("kept").select("row")
    return whole.join(kept, "row", "left_semi").select("doc.*")
