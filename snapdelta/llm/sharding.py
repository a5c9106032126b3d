"""Shards of nearly equal bytes, with equal texts kept together.

The texts are hashed to 65,536 buckets, the atomic groups that a shard takes whole.  Their sizes, a
bounded list, go to Spark's driver, which binary-searches the smallest capacity at which contiguous
runs of buckets fill the shards, and cuts there.  A bucket larger than an even share (one text with very
many copies) gets a shard of its own first, so that the others still share the rest evenly.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from snapdelta.llm.staging import stage

BUCKETS = 1 << 16
CELLS = 1 << 12


def reach(ends: np.ndarray, start: int, capacity: int) -> int:
    """The furthest group boundary that one shard of ``capacity`` gets to from boundary ``start``."""
    return int(np.searchsorted(ends, ends[start] + capacity, side="right")) - 1


def smallest_capacity(sizes: Sequence[int], shards: int) -> int:
    """The least capacity at which ``shards`` contiguous runs hold all groups."""
    ends = np.concatenate([[0], np.cumsum(np.asarray(sizes, dtype=np.int64))])
    low, high = int(max(sizes, default=0)), int(ends[-1])
    while low < high:
        middle, at = (low + high) // 2, 0
        for _ in range(shards):
            at = reach(ends, at, middle)
        low, high = (low, middle) if at == len(sizes) else (middle + 1, high)
    return low


def cut_points(sizes: Sequence[int], shards: int) -> list[int]:
    """Group boundaries 0 = c0 <= c1 <= ... <= len(sizes) of the shards, none above the smallest capacity.

    Each cut is the boundary nearest to an even share that still lets the later shards hold the rest.
    """
    ends = np.concatenate([[0], np.cumsum(np.asarray(sizes, dtype=np.int64))])
    capacity, last = smallest_capacity(sizes, shards), len(sizes)
    needed = [last]
    for _ in range(shards - 1):
        needed.append(int(np.searchsorted(ends, ends[needed[-1]] - capacity, side="left")))
    cuts = [0]
    for shard in range(1, shards):
        least, most = max(needed[shards - shard], cuts[-1]), reach(ends, cuts[-1], capacity)
        even = ends[-1] * shard / shards
        near = int(np.searchsorted(ends, even))
        if near > 0 and even - ends[near - 1] < ends[min(near, last)] - even:
            near -= 1
        cuts.append(min(max(near, least), most))
    return [*cuts, last]


def plan_shards(sizes: Sequence[int], shards: int) -> list[int]:
    """The shard of each group: oversized groups first, contiguous runs of the others after."""
    sizes = np.asarray(sizes, dtype=np.int64)
    plan, alone = np.zeros(len(sizes), dtype=np.int64), []
    for group in np.argsort(-sizes, kind="stable")[:shards - 1]:
        if sizes[group] * (shards - len(alone)) <= sizes.sum() - sizes[alone].sum():
            break
        plan[group] = len(alone)
        alone.append(int(group))
    rest = np.setdiff1d(np.arange(len(sizes)), alone)
    cuts = cut_points(sizes[rest], shards - len(alone))
    plan[rest] = len(alone) + np.searchsorted(cuts[1:-1], np.arange(len(rest)), side="right")
    return plan.tolist()


def shard_of_bucket(bucket: Column, plan: Sequence[int]) -> Column:
    """The planned shard of ``bucket`` as a short chain of ranges."""
    starts = [i for i, shard in enumerate(plan) if i == 0 or shard != plan[i - 1]]
    shard = F.lit(plan[0])
    for start in starts[1:]:
        shard = F.when(bucket >= start, plan[start]).otherwise(shard)
    return shard.cast("int")


def shard_documents(docs: DataFrame, shards: int = 16) -> DataFrame:
    """Put every document into one of ``shards`` shards of nearly equal bytes.

    Returns doc_id, size (UTF-8 bytes plus 1), text_crc32, shard and slot, the row's number in its shard
    from 0 without gaps.  A null text counts as empty, rows repeat if the input's do, and null ids are
    placed like any other.  An empty table gives no rows.
    """
    text = F.coalesce("text", F.lit(""))
    rows = stage(docs.select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
                             F.pmod(F.xxhash64(text), F.lit(BUCKETS)).cast("int").alias("bucket"),
                             F.monotonically_increasing_id().alias("row")), "shard-sizes")
    sizes = [0] * BUCKETS
    for bucket, size in rows.groupBy("bucket").agg(F.sum("size")).collect():
        sizes[bucket] = size
    placed = rows.withColumns({"shard": shard_of_bucket(F.col("bucket"), plan_shards(sizes, shards)),
                               "cell": F.pmod(F.xxhash64("row"), F.lit(CELLS)).cast("int")})
    # A shard is numbered cell by cell; there are at most shards x CELLS counts.
    before = Window.partitionBy("shard").orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)
    offsets = placed.groupBy("shard", "cell").count().select(
        "shard", "cell", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("offset"))
    number = F.row_number().over(Window.partitionBy("shard", "cell").orderBy("row"))
    return (placed.withColumn("number", number).join(F.broadcast(offsets), ["shard", "cell"])
            .select("doc_id", "size", "text_crc32", "shard", (F.col("offset") + F.col("number") - 1).alias("slot")))
