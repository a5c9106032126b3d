"""Near copies by a chosen-path join on the Jaccard similarity of five-word shingles.

A text is the set of its runs of five words.  In every run of the join, each set picks one shingle by a random
order that all sets share, so two sets pick the same one with the probability of their similarity.  Sets
that picked alike meet in a bucket.  A bucket that is too large is split by a further pick, and so on; a
small one is compared pair by pair.  Every split is made in several ways, so that a pair parted by one still meets in
another, and repeated runs bring the share of pairs found to the target in buckets of any size.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, LongType

from snapdelta.llm.components import connected_components
from snapdelta.llm.staging import stage

WORDS = 5
SIMILARITY = 0.8
RUNS = 6
DEPTH = 3
BRANCHES = 2
PICKS = 1 + BRANCHES * (DEPTH - 1)
SLOTS = RUNS * BRANCHES ** (DEPTH - 1)
BUCKET = 1000
COLUMNS = 1 << 13
NO_ID = (1 << 63) - 1
RADIX = np.uint64(0x9E3779B97F4A7C15)
ORDERS = np.random.default_rng(5).integers(1, 1 << 63, size=(RUNS * PICKS, 1), dtype=np.uint64) | np.uint64(1)


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit numbers evenly."""
    values = (values ^ (values >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return values ^ (values >> np.uint64(29))


def shingles(text: str) -> np.ndarray:
    """Distinct 64-bit hashes of all runs of ``WORDS`` words; of all words where there are fewer; none without words."""
    words = text.encode("utf-8", "replace").split()
    if not words:
        return np.zeros(0, dtype=np.uint64)
    ends = np.cumsum([len(w) + 1 for w in words])
    data = np.frombuffer(b" ".join(words) + b" ", dtype=np.uint8).astype(np.uint64) + np.uint64(1)
    # sums[i] is a polynomial hash of the first i bytes; a later start is a power of the radix to take out again.
    powers = np.cumprod(np.full(len(data), RADIX))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(data * powers)])
    inverse = np.uint64(pow(int(RADIX), -1, 1 << 64))
    back = np.concatenate([np.ones(1, np.uint64), np.cumprod(np.full(len(data), inverse))])
    size = min(WORDS, len(words))
    starts, stops = np.concatenate([[0], ends[:-1]])[:len(words) - size + 1], ends[size - 1:]
    return np.unique(mixed((sums[stops] - sums[starts]) * back[starts]))


def picks(text: str | None) -> list[int]:
    """The shingle that a text picks in each order, ``PICKS`` orders a run; none without words."""
    hashes = shingles(text or "")
    return mixed(hashes * ORDERS).min(axis=1).astype(np.int64).tolist() if len(hashes) else []


def similar_sets(sets: list[np.ndarray]) -> np.ndarray:
    """For every pair of ``sets``, whether its Jaccard similarity reaches ``SIMILARITY``; none is similar to itself."""
    sizes = np.array([len(s) for s in sets], dtype=np.float32)
    _, column, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    row, shared = np.repeat(np.arange(len(sets)), sizes.astype(np.int64)), counts[column] > 1
    row, column = row[shared], (np.cumsum(counts > 1) - 1)[column[shared]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    common = np.zeros((len(sets), len(sets)), dtype=np.float32)
    for at in range(0, int((counts > 1).sum()), COLUMNS):
        a, b = np.searchsorted(column, [at, at + COLUMNS])
        block = np.zeros((len(sets), min(COLUMNS, int(column[b - 1]) - at + 1)), dtype=np.float32)
        block[row[a:b], column[a:b] - at] = 1
        common += block @ block.T
    alike = common >= np.float32(SIMILARITY) * (sizes[:, None] + sizes[None, :] - common) - np.float32(1e-3)
    np.fill_diagonal(alike, False)
    return alike


def first_reached(alike: np.ndarray) -> np.ndarray:
    """The least index that each index reaches over links."""
    root = np.arange(len(alike))
    while True:
        least = np.minimum(root, np.where(alike, root[None, :], len(root)).min(axis=1))
        if (least == root).all():
            return root
        root = least[least]


def sized(rows: DataFrame, key: str) -> DataFrame:
    """Rows whose ``key`` others share, with the number of rows that do."""
    return rows.join(rows.groupBy(key).agg(F.count("*").alias("size")).where("size > 1"), key)


def choose_buckets(nodes: DataFrame) -> DataFrame:
    """The buckets that each text is compared in: node, slot, bucket, own, low and high.

    A slot is a run and the branch taken at each split; a text has one bucket in it at most.  Texts that still agree after ``DEPTH`` picks are dealt to blocks (own), and each pair of blocks (low, high) is compared
    apart, so that no pair is lost and no task gets more than ``BUCKET`` texts.
    """
    runs = F.transform(F.sequence(F.lit(0), F.lit(RUNS - 1)), lambda r: F.slice("picks", r * PICKS + 1, PICKS))
    rows = (nodes.select("node", F.posexplode(runs).alias("run", "path"))
            .select("node", "path", (F.col("run") * (SLOTS // RUNS)).alias("slot"), F.xxhash64("run", F.col("path")[0]).alias("bucket")))
    parts = []
    for level in range(1, DEPTH + 1):
        shared = rows.groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1")
        rows = stage(rows.join(shared, "bucket"), "buckets")
        parts.append(rows.where(F.col("size") <= BUCKET).select("node", "slot", "bucket", *[F.lit(0).alias(n) for n in ("own", "low", "high")]))
        rows = rows.where(F.col("size") > BUCKET)
        if level < DEPTH:
            pick = F.get("path", F.col("branch") + (1 + BRANCHES * (level - 1)))
            rows = (rows.withColumn("branch", F.explode(F.sequence(F.lit(0), F.lit(BRANCHES - 1))))
                    .select("node", "path", (F.col("slot") + F.col("branch") * BRANCHES ** (DEPTH - 1 - level)).alias("slot"),
                            F.xxhash64("bucket", "branch", pick).alias("bucket")))
    blocks = F.ceil(F.col("size") * 2 / BUCKET).cast("int")
    dealt = rows.withColumns({"own": F.pmod(F.xxhash64("node"), blocks).cast("int"), "other": F.explode(F.sequence(F.lit(0), blocks - 1))})
    parts.append(dealt.select("node", "slot", "bucket", "own", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high")))
    return reduce(DataFrame.unionByName, parts)


def compare(group: pa.Table) -> pa.Table:
    """Links within one bucket: node, the least node that it reaches, and how many documents it is newly similar to."""
    nodes, first = np.unique(group["node"].to_numpy(), return_index=True)
    group = group.take(first)
    alike = similar_sets([np.frombuffer(s.as_py(), dtype=np.uint32) for s in group["shingles"]])
    if group["low"][0].as_py() != group["high"][0].as_py():  # pairs within a block meet elsewhere
        own = group["own"].to_numpy()
        alike &= own[:, None] != own[None, :]
    new = alike.copy()
    for met in np.array(group["earlier"].to_pylist(), dtype=np.int64).reshape(len(nodes), -1).T:
        new &= (met[:, None] != met[None, :]) | (met[:, None] == 0)  # else an earlier slot has counted the pair
    linked = alike.any(axis=1)
    return pa.table({"node": nodes[linked], "root": nodes[first_reached(alike)][linked],
                     "links": (new @ group["copies"].to_numpy())[linked].astype(np.int64)})


@F.pandas_udf(ArrayType(LongType()))
def picks_of(texts: pd.Series) -> pd.Series:
    return texts.map(picks)


@F.pandas_udf(BinaryType())
def shingles_of(texts: pd.Series) -> pd.Series:
    return texts.map(lambda text: np.unique((shingles(text) >> np.uint64(32)).astype(np.uint32)).tobytes())


def known_by(docs: DataFrame) -> dict[str, Column]:
    """What tells a document apart in every read of the table: its id and a digest of its text."""
    return {"id": F.coalesce("doc_id", F.lit(NO_ID)), "digest": F.unhex(F.md5(F.coalesce("text", F.lit(""))))}


def find_near_copies(docs: DataFrame) -> DataFrame:
    """Classes of near copies, for every row of ``docs``.

    Returns doc_id, class_id (the doc_id of the class's first row), links (how many other documents are similar to
    this one), kept (true for that first row), id and digest.  Classes join everything that a chain of similar texts connects.
    Equal texts are one text with copies.  Texts without words, null ones too, are similar to none.
    """
    rows = stage(docs.select("doc_id", *[c.alias(n) for n, c in known_by(docs).items()], picks_of("text").alias("picks"),
                             F.monotonically_increasing_id().alias("row")), "picks")
    nodes = stage(rows.where(F.size("picks") > 0).groupBy("digest").agg(
        F.min(F.struct("row", "id")).alias("first"), F.count("*").alias("copies"), F.max("picks").alias("picks"))
        .select("digest", "first.id", F.col("first.row").alias("node"), "copies", "picks"), "texts")

    cells = choose_buckets(nodes).groupBy("node").agg(F.collect_list(F.struct("slot", "bucket", "own", "low", "high")).alias("cells"))
    of_slot = F.transform(F.sequence(F.lit(0), F.lit(SLOTS - 1)), lambda s: F.coalesce(
        F.get(F.filter("cells", lambda c: c["slot"] == s), F.lit(0))["bucket"], F.lit(0).cast("long")))
    wanted = nodes.select("digest", "id", "node", "copies").join(cells, "node").withColumn("met", of_slot)
    sets = (docs.select("text", *[c.alias(n) for n, c in known_by(docs).items()]).join(wanted, ["id", "digest"])
            .select("node", "copies", "met", F.explode("cells").alias("cell"), shingles_of("text").alias("shingles")))
    found = stage(sets.select("node", "copies", "shingles", F.slice("met", F.lit(1), F.col("cell.slot")).alias("earlier"), "cell.bucket", "cell.own",
                         "cell.low", "cell.high")
                  .groupBy("bucket", "low", "high").applyInArrow(compare, "node long, root long, links long"), "links")

    roots = connected_components(found.where("node > root").select("node", "root"))
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    classes = (nodes.select("digest", "node", "copies").join(links, "node", "left").join(roots, "node", "left")
               .select("digest", F.coalesce("root", "node").alias("root"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links")))
    named = classes.join(nodes.select(F.col("node").alias("root"), F.nullif("id", F.lit(NO_ID)).alias("class_id")), "root")
    return rows.drop("picks").join(named, "digest", "left").select(
        "doc_id", F.when(F.col("root").isNull(), F.col("doc_id")).otherwise(F.col("class_id")).alias("class_id"),
        F.coalesce("links", F.lit(0)).alias("links"), F.coalesce(F.col("root") == F.col("row"), F.lit(True)).alias("kept"), "id", "digest")


def drop_near_copies(docs: DataFrame) -> DataFrame:
    """One document of each class of near copies, with all its columns."""
    kept = find_near_copies(docs).where("kept").select("id", "digest")
    whole = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"), *[c.alias(n) for n, c in known_by(docs).items()])
    return whole.join(kept, ["id", "digest"], "left_semi").dropDuplicates(["id", "digest"]).select("doc.*")
