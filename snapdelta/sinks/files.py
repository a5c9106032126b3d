"""Exported reports: ordered CSV or TSV files with a header."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame


def write_csv_report(df: DataFrame, path: str, *, sep: str = ",", partition_by: Sequence[str] = (),
                     order_by: Sequence[str] = (), skip_empty: bool = False) -> bool:
    """Write ``df`` as headed CSV (or TSV with ``sep='\\t'``) below ``path``.

    Rows are range-partitioned on ``order_by`` and sorted within files, so
    part files read in name order give the ordered report without a single
    writer task.  With ``skip_empty`` nothing is written for an empty frame.
    Returns whether files were written.
    """
    if skip_empty and df.isEmpty():
        return False
    out = df
    if order_by:
        out = out.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    writer = out.write.mode("overwrite").option("header", True).option("sep", sep)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.csv(path)
    return True
