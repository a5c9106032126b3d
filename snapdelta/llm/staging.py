"""Intermediate tables in the session's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from snapdelta.session import scratch_path


def stage(df: DataFrame, purpose: str, file_rows: int = 0) -> DataFrame:
    """Write ``df`` as Parquet to a new shared folder and return the written rows.

    The copy cuts the lineage and outlives lost executors, and columns such as row numbers that
    depend on how the input was split stay as first written.  Tasks buffer a file's
    rows when they write or read it, so wide rows need a limit of ``file_rows`` to a file.
    """
    path = scratch_path(df.sparkSession, purpose)
    df.write.option("maxRecordsPerFile", file_rows).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
