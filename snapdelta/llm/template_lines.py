"""Lines that repeat across documents, found through a tree of line templates.

A line falls through a tree of fixed depth: by its number of tokens, then by its leading tokens.  In its leaf it meets
lines that share one of several subsets of its tokens, and is compared with one line for each template found there.  Two
lines have one template if most of their tokens are equal, wherever the others stand, or if in longer lines they differ
in one third only; digits are always left open.  A template that occurs in several documents is boilerplate, so its
lines stay in the first of them only.  Short lines also recur by chance, so theirs must occur in more documents.

Copies of a line collapse before anything is compared, and lines travel as 16-bit codes of their tokens.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snapdelta.llm.components import connected_components
from snapdelta.llm.staging import stage

LEADING = 2
LEAST_TOKENS = 5
LEAST_DOCUMENTS_WITH_SHORT_LINE = 3
LEAST_TOKENS_WITH_OPEN_THIRD = 12
LEAST_EQUAL = 0.8
WAYS = 2
FURTHER_TOKENS = 3
NO_ID = (1 << 63) - 1
# Of longer lines, a subset has three of six places in two of the thirds, so one leaves out any third: (third, place).
SUBSETS = [[(0, 0), (0, 1), (1, 0)], [(0, 2), (1, 1), (1, 2)], [(1, 3), (1, 4), (2, 0)], [(1, 5), (2, 1), (2, 2)],
           [(2, 3), (2, 4), (0, 3)], [(2, 5), (0, 4), (0, 5)]]


def third_of(codes: Column) -> Column:
    """The number of tokens in a third of what follows the leading ones."""
    return F.ceil((F.size(codes) - LEADING) / 3).cast("int")


def line_templates(codes: Column) -> Column:
    """Hashes of subsets of a line's tokens; lines with one template share some subset."""
    leaf = [F.size(codes), F.get(codes, F.lit(0)), F.get(codes, F.lit(1))]
    # Every fourth token is one part of a shorter line; two changed tokens leave two of the four parts as they are.
    short = [F.xxhash64(*leaf, F.lit(k), *[F.get(codes, F.lit(LEADING + part + 4 * i)) for part in parts for i in range(3)])
             for k, parts in enumerate(combinations(range(4), 2))]
    third = third_of(codes)
    long = [F.xxhash64(*leaf, F.lit(k), *[F.get(codes, (third * t + F.floor(third * place / 6) + LEADING).cast("int")) for t, place in places])
            for k, places in enumerate(SUBSETS)]
    return F.when(F.size(codes) >= LEAST_TOKENS_WITH_OPEN_THIRD, F.array(*long)).otherwise(F.array(*short))


def have_one_template(a: Column, b: Column) -> Column:
    """Whether two lines with equally many tokens differ in few of them, or in one third of a longer line."""
    changed = F.filter(F.transform(F.arrays_zip(a.alias("a"), b.alias("b")), lambda x, i: F.when(x["a"] != x["b"], i)), lambda i: i.isNotNull())
    thirds = [F.floor((end(changed) - LEADING) / third_of(a)) for end in (F.array_min, F.array_max)]
    return (F.size(a) == F.size(b)) & ((F.size(changed) <= F.size(a) * (1 - LEAST_EQUAL) + 1e-9) | (
        (F.size(a) >= LEAST_TOKENS_WITH_OPEN_THIRD) & (F.array_min(changed) >= LEADING) & (thirds[0] == thirds[1])))


def deeper(crowded: DataFrame) -> DataFrame:
    """Split crowded subsets by further tokens, in two ways, so that similar lines parted by one still meet in the other."""
    ways = []
    for way in range(WAYS):
        places = [F.pmod(F.xxhash64("template", F.lit(way), F.lit(n)), F.size("codes")).cast("int") for n in range(FURTHER_TOKENS)]
        ways.append(F.xxhash64("template", F.lit(way), *[F.get("codes", place) for place in places]))
    return crowded.select("value", F.explode(F.array(*ways)).alias("template"))


def similar_lines(lines: DataFrame) -> DataFrame:
    """Pairs of different lines with one template: node and root, with node > root.

    ``lines`` has value (a line's hash) and codes.  In each subset of tokens, all lines are compared with the least and
    the greatest one.  Those that are like neither go deeper into the tree, where more tokens tell them apart, until none
    is left.  No subset is ever compared pair by pair.
    """
    met = lines.select("value", F.explode(line_templates(F.col("codes"))).alias("template"))
    found = []
    while True:
        ends = met.groupBy("template").agg(F.min("value").alias("low"), F.max("value").alias("high")).where("low != high")
        met = stage(met.join(ends, "template"), "met-lines")
        if met.isEmpty():
            return reduce(DataFrame.union, found).distinct() if found else met.select(F.col("value").alias("node"), F.col("low").alias("root"))
        lines = stage(lines.join(met.select("value").distinct(), "value", "left_semi"), "met-codes")
        pairs = (met.select("value", F.explode(F.array("low", "high")).alias("other")).where("value != other")
                 .select(F.greatest("value", "other").alias("node"), F.least("value", "other").alias("root")).distinct())
        a, b = [lines.select(F.col("value").alias(end), F.col("codes").alias(f"{end}_codes")) for end in ("node", "root")]
        alike = stage(pairs.join(a, "node").join(b, "root").where(have_one_template(F.col("node_codes"), F.col("root_codes"))).select("node", "root"),
                      "similar-lines")
        found.append(alike)
        rest = met.where("value != low and value != high")
        known = alike.select("node", "root").union(alike.select("root", "node")).toDF("value", "other")
        for end in ("low", "high"):
            rest = rest.join(known.withColumnRenamed("other", end), ["value", end], "left_anti")
        met = deeper(rest.select("value", "template").join(lines, "value"))


def repeated_lines(docs: DataFrame) -> DataFrame:
    """Lines whose template an earlier document has: id, hash and line."""
    tokens = F.split(F.trim("text"), " ")
    code = lambda token: (F.pmod(F.hash(token), F.lit(1 << 16)) - (1 << 15)).cast("smallint")
    places = stage(docs.select("id", "hash", F.posexplode(F.split(F.regexp_replace("text", "[0-9]+", "0"), "\n")).alias("line", "text"))
                   .where("trim(text) != ''").select("id", "hash", "line", F.xxhash64(F.trim("text")).alias("value"), F.transform(tokens, code).alias("codes")),
                   "lines")
    document = F.struct("id", "hash")
    lines = stage(places.groupBy("value").agg(F.min(document).alias("first"), F.max(document).alias("last"), F.first("codes").alias("codes")), "distinct-lines")
    long = F.size("codes") >= LEAST_TOKENS
    roots = connected_components(similar_lines(lines.where(long).select("value", "codes")))

    # The first document of a template owns it; a line without a similar one is a template of its own.
    grouped = lines.where(long).select("value", "first").join(roots.select(F.col("node").alias("value"), "root"), "value", "left")
    firsts = grouped.join(roots.select("root").distinct().select(F.col("root").alias("value"), F.lit(True).alias("leads")), "value", "left")
    members = firsts.where("root is not null or leads").select("value", "first", F.coalesce("root", "value").alias("root"))
    owners = members.select("value", "root").join(members.groupBy("root").agg(F.min("first").alias("owner")), "root").select("value", "owner")
    copied = lines.where(long & (F.col("first") != F.col("last"))).select("value", F.col("first").alias("owner"))
    short = places.where(~long).select("value", "id", "hash").distinct().groupBy("value").agg(F.count("*").alias("documents"), F.min(document).alias("owner"))
    boilerplate = (owners.union(copied).union(short.where(F.col("documents") >= LEAST_DOCUMENTS_WITH_SHORT_LINE).select("value", "owner"))
                   .groupBy("value").agg(F.min("owner").alias("owner")))
    return (places.select("id", "hash", "line", "value").join(boilerplate, "value")
            .where(document != F.col("owner")).select("id", "hash", "line"))


def drop_template_lines(docs: DataFrame) -> DataFrame:
    """Drop every line whose template an earlier document has, in order of doc_id.

    Returns doc_id, text, n_lines and dropped_lines (numbers from 0).  Lines end at a newline and keep their order.
    Repeats within one document stay, and so do empty lines and lines of fewer than ``LEAST_TOKENS`` tokens that fewer than
    ``LEAST_DOCUMENTS_WITH_SHORT_LINE`` documents have.  A null text stays null, and an empty table gives an empty one.
    Rows that agree in doc_id and text count as one document; null ids come last.
    """
    # A document is known by its id and the hash of its text, which any later read gives again.
    docs = docs.select("doc_id", "text", F.coalesce("doc_id", F.lit(NO_ID)).alias("id"), F.xxhash64("text").alias("hash"))
    repeats = repeated_lines(docs).groupBy("id", "hash").agg(F.sort_array(F.collect_set("line")).alias("dropped"))
    split = F.split("text", "\n")
    dropped = F.coalesce("dropped", F.array().cast("array<int>"))
    kept = F.array_join(F.filter(split, lambda _, i: ~F.array_contains(dropped, i)), "\n")
    return docs.join(repeats, ["id", "hash"], "left").select(
        "doc_id", F.when(F.col("dropped").isNull(), F.col("text")).otherwise(kept).alias("text"),
        F.coalesce(F.size(split), F.lit(0)).alias("n_lines"), dropped.alias("dropped_lines"))
