"""Writers for the snapshot store, dimension tables and per-file text output."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def write_partitions(df: DataFrame, path: str, partition_cols: Sequence[str], fmt: str = "parquet") -> None:
    """Write ``df`` partitioned by ``partition_cols``, replacing only the partitions it holds.

    Dynamic partition overwrite makes a rerun of the same input idempotent: a
    rewritten (channel-)day replaces the old one whole and other days stay.
    Rows are clustered by the partition columns first, so each task writes
    few files.
    """
    (df.repartition(*partition_cols)
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_cols).format(fmt).save(path))


def write_snapshot_store(snapshots: DataFrame, path: str, view_name: str | None = None) -> None:
    """Write canonical snapshot rows into the store partitioned by ``view_date``.

    With ``view_name`` the store is registered as a SQL view so later queries
    read it (and corrected days show at once).
    """
    write_partitions(snapshots, path, ["view_date"])
    if view_name:
        snapshots.sparkSession.read.parquet(path).createOrReplaceTempView(view_name)


def write_text_files(lines: DataFrame, root: str) -> None:
    """Write (path, line_no, line) rows as text files below ``root``, one folder per source file.

    Each source file becomes the folder ``<root>/folder=<folder>/file=<name>``
    whose part files, read in name order, give the lines in order.  Rows are
    range-partitioned on (path, line_no), so one very large file is written
    by several tasks.
    """
    segs = F.split("path", "/")
    out = (lines.select(F.element_at(segs, -2).alias("folder"), F.element_at(segs, -1).alias("file"),
                        "path", "line_no", "line")
           .repartitionByRange("path", "line_no").sortWithinPartitions("path", "line_no"))
    (out.select("folder", "file", "line").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("folder", "file").text(root))


def write_table(df: DataFrame, path: str, partition_cols: Sequence[str] = ()) -> None:
    """Write a table as Parquet, replacing only the partitions present in ``df``."""
    if partition_cols:
        write_partitions(df, path, partition_cols)
    else:
        df.write.mode("overwrite").parquet(path)
