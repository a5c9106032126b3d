"""Top-N building blocks that stay safe on very large groups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def top_n_per_group(df: DataFrame, group_cols: Sequence[str], order: Sequence[Column], n: int | None,
                    rank_col: str = "rank") -> DataFrame:
    """Positional 1-based rank per group, keeping the first ``n`` (all when ``None``).

    With a limit, Catalyst plans a partial per-group limit before the shuffle
    (``WindowGroupLimit``), so only ``n`` rows per group and map task move.
    ``order`` must end with a unique tie-break for a deterministic result.
    """
    w = Window.partitionBy(*group_cols).orderBy(*order) if group_cols else Window.orderBy(*order)
    ranked = df.withColumn(rank_col, F.row_number().over(w))
    if n is not None:
        ranked = ranked.where(F.col(rank_col) <= n)
    return ranked


def global_top_n(df: DataFrame, order: Sequence[Column], n: int, rank_col: str = "rank") -> DataFrame:
    """Top ``n`` rows overall with a 1-based rank.

    The limit is applied per partition before the single final sort
    (``TakeOrderedAndProject``-style), so only ``n`` rows per partition reach
    the last task.
    """
    w = Window.orderBy(*order)
    return (df.orderBy(*order).limit(n)
            .withColumn(rank_col, F.row_number().over(w)))
