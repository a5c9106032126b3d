"""Shared pieces of the streaming jobs: sources, idempotent partition upserts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.utils import AnalysisException

from snapdelta.session import checkpoint_root, progress_path


def file_stream(spark: SparkSession, source: str, like: DataFrame, max_files_per_trigger: int | None) -> DataFrame:
    """A Parquet file stream over the folder or path pattern ``source`` with the schema of ``like``."""
    reader = spark.readStream.schema(like.schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def table_stream(spark: SparkSession, root: str, name: str, like: DataFrame, max_files_per_trigger: int | None) -> DataFrame:
    """A stream over the table ``name`` below ``root``, be it one file or a folder of part files.

    A stream's source must be a folder or a pattern; the bracket makes the table's own path a pattern.
    """
    return file_stream(spark, f"{root.rstrip('/')}/{name}.parque[t]", like, max_files_per_trigger)


def read_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet table at ``path``, or None before its first write."""
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


def replace_partitions(df: DataFrame, path: str, partition_cols: Sequence[str]) -> None:
    """Overwrite exactly the partitions present in ``df`` (dynamic overwrite).

    ``df`` is first cut from its lineage with a reliable checkpoint (in the
    shared checkpoint folder), so it never reads the partitions it replaces.
    """
    checkpoint_root(df.sparkSession)
    stable = df.checkpoint(eager=True)
    (stable.repartition(*partition_cols).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_cols).parquet(path))


def write_epoch(df: DataFrame, path: str, epoch_id: int, by: Sequence[str] = ()) -> None:
    """Write one micro-batch's rows to ``<path>/epoch=<id>``; a replay overwrites the same folder."""
    df.withColumn("epoch", F.lit(epoch_id)).write.mode("overwrite").option(
        "partitionOverwriteMode", "dynamic").partitionBy("epoch", *by).parquet(path)


def run_until_done(query: StreamingQuery) -> None:
    """Wait for an available-now query and surface its failure, if any."""
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(f"streaming query failed: {query.exception()}")


def resumed_path(spark: SparkSession, purpose: str, source: str) -> str:
    """The folder where a stream over ``source`` goes on from its last run, or a new one if it has to start again.

    A file stream never reads a file twice.  So every run lists the files with size and time; if one that an earlier run
    saw has changed or gone, as when a corrected table replaces the old one, all that was built from it is built anew.
    """
    base = progress_path(spark, purpose, source)
    state = ["path", "length", "modificationTime"]
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(source).select(*state)
    seen = read_or_none(spark, f"{base}/files")
    run = 0
    if seen is not None:
        run = seen.agg(F.max("run")).first()[0]
        seen = seen.where(F.col("run") == run).select(*state)
        if seen.join(files, state, "left_anti").isEmpty():
            files = files.join(seen, state, "left_anti")
        else:
            run += 1
    if not files.isEmpty():
        files.withColumn("run", F.lit(run)).write.mode("append").parquet(f"{base}/files")
    return f"{base}/{run}"
