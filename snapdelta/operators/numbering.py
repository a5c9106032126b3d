"""Consecutive numbering of rows within a group, safe for very large groups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from snapdelta.session import checkpoint_root

BLOCK_ROWS = 1 << 16


def number_rows(df: DataFrame, group_cols: Sequence[str], order_col: str, out_col: str,
                block_rows: int = BLOCK_ROWS, tie_cols: Sequence[str] = ()) -> DataFrame:
    """Number rows 1..n within each group in ``order_col`` order (a long), then ``tie_cols``.

    A plain ``row_number`` puts a whole group in one task.  Here the order key
    is cut into blocks: rows are counted per block (a partial aggregate), each
    block's offset is the running count of the group's earlier blocks, and a
    window numbers rows only inside a block.  No task holds more than one
    block of one group.
    """
    blk = F.floor(F.col(order_col) / F.lit(block_rows)).alias("__blk")
    keyed = df.withColumn("__blk", blk)
    counts = keyed.groupBy(*group_cols, "__blk").agg(F.count("*").alias("__n"))
    earlier = Window.partitionBy(*group_cols).orderBy("__blk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("__off", F.coalesce(F.sum("__n").over(earlier), F.lit(0))).drop("__n")
    inner = Window.partitionBy(*group_cols, "__blk").orderBy(order_col, *tie_cols)
    return (keyed.join(offsets, [*group_cols, "__blk"], "inner")
            .withColumn(out_col, (F.col("__off") + F.row_number().over(inner)).cast("bigint"))
            .drop("__blk", "__off"))


def rank_rows(df: DataFrame, group_cols: Sequence[str], order: Sequence, out_col: str,
              ranges: int | None = None) -> DataFrame:
    """Positional rank 1..n within each group by ``order`` (which must end in a unique key).

    The rows are range-partitioned on (group, order), so each range is a
    bounded, contiguous slice of a group's ordering.  Rows are counted per
    (group, range); a range's offset is the running count of the group's
    earlier ranges (a table of groups x ranges); rows are numbered inside
    their (group, range) cell and shifted by that offset.  No task ever holds
    a whole group, however large.

    The ranged rows are checkpointed first, because each new exchange samples
    bounds of its own and counts and numbering must agree on them.  The join on (group, range) needs no broadcast: each key
    holds at most one range of rows.
    """
    n = ranges or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    checkpoint_root(df.sparkSession)
    tagged = (df.repartitionByRange(n, *[F.col(c) for c in group_cols], *order)
              .withColumn("__range", F.spark_partition_id()).checkpoint())
    counts = tagged.groupBy(*group_cols, "__range").agg(F.count("*").alias("__n"))
    earlier = Window.partitionBy(*group_cols).orderBy("__range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("__off", F.coalesce(F.sum("__n").over(earlier), F.lit(0))).drop("__n")
    inner = Window.partitionBy(*group_cols, "__range").orderBy(*order)
    return (tagged.join(offsets, [*group_cols, "__range"], "inner")
            .withColumn(out_col, (F.col("__off") + F.row_number().over(inner)).cast("int"))
            .drop("__range", "__off"))
