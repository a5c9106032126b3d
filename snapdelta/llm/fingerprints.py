"""Document fingerprints by one-permutation MinHash.

Every run of five words is hashed once.  The hash's top bits choose one of 256 bins and each bin keeps its
smallest value.  An empty bin borrows from another: it probes bins in an order drawn from its own number until
one is filled, the same order in every document.  Of each bin the lowest four bits are stored, one
hexadecimal digit, and likeness corrects for digits that agree by chance.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BINS = 256
BITS = 4
WORDS = 5
PROBES = 12
VALUE_BITS = 48
SPANS = 64
MAX_CELLS_PER_SPAN = 1024
ROWS_PER_CELL = 1024


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` over ``value``, which is computed once however often ``body`` names it."""
    return F.transform(F.array(value), body)[0]


def shingle_hashes(text: Column) -> Column:
    """A hash of every run of ``WORDS`` words; of all words where there are fewer."""
    words = F.array_remove(F.split(F.translate(text, "\t\n\x0b\x0c\r", " " * 5), " "), "")
    words = F.transform(words, lambda w: F.xxhash64(w))
    return let(words, lambda h: F.transform(
        F.sequence(F.lit(0), F.greatest(F.size(h) - WORDS, F.lit(0))),
        lambda i: F.xxhash64(*[F.get(h, i + k) for k in range(WORDS)])))


def fingerprint_codes(text: Column) -> Column:
    """The ``BINS`` low-order codes of ``text`` as an array; never null for a text that isn't."""
    tops = F.lit([((i + 1) << VALUE_BITS) - 1 for i in range(BINS)])  # above every value of the bin
    packed = F.transform(shingle_hashes(text), lambda x: F.shiftrightunsigned(x, 64 - VALUE_BITS - 8))
    bin_of = lambda v: F.shiftrightunsigned(v, VALUE_BITS)
    filled = lambda v: (v + 1) % (1 << VALUE_BITS) != 0

    def smallest(values: Column) -> Column:
        return F.filter(values, lambda v, i: (i == 0) | (bin_of(v) != bin_of(F.get(values, i - 1))))

    def densify(bins: Column, full: Column) -> Column:
        def probe(own: Column) -> Column:
            found = F.aggregate(
                F.lit(list(range(PROBES))), F.lit(None).cast("long"),
                lambda got, n: F.coalesce(got, let(F.get(bins, F.pmod(F.hash(own, n), F.lit(BINS))), lambda v: F.when(filled(v), v))))
            # With few filled bins the probes may all miss; the order is then drawn over the filled ones.
            return F.coalesce(found, F.array_min(F.transform(full, lambda v: F.struct(F.hash(own, bin_of(v)), v.alias("v"))))["v"])

        return F.transform(bins, lambda v: F.when(filled(v), v).otherwise(probe(v)).bitwiseAND((1 << BITS) - 1).cast("tinyint"))

    bins = let(F.sort_array(F.concat(packed, tops)), smallest)
    return let(bins, lambda b: let(F.filter(b, filled), lambda full: densify(b, full)))


def as_text(codes: Column) -> Column:
    """Codes as a string of one hexadecimal digit for each bin."""
    return F.array_join(F.transform(codes, lambda c: F.get(F.lit(list("0123456789abcdef")), c.cast("int"))), "")


def likeness(a: Column, b: Column) -> Column:
    """Estimated share of common shingles (0 to 1), corrected for codes that agree by chance."""
    same = F.size(F.filter(F.zip_with(a, b, lambda x, y: x == y), lambda hit: hit)) / BINS
    chance = 1 / (1 << BITS)
    return F.greatest(F.lit(0.0), (same - chance) / (1 - chance))


def id_cells(docs: DataFrame) -> Column:
    """Consecutive ranges of doc_id with about ``ROWS_PER_CELL`` rows, at most 65,536 of them.

    Quantiles bound ``SPANS`` spans of equally many rows, and each span is cut evenly.
    """
    knots, rows = docs.agg(F.percentile_approx("doc_id", [i / SPANS for i in range(SPANS + 1)], 10_000), F.count("*")).first()
    knots = sorted(set(knots or []))
    cuts = min(max(rows // (SPANS * ROWS_PER_CELL), 1), MAX_CELLS_PER_SPAN)
    cell = F.lit(0)
    for n, (low, high) in enumerate(zip(knots, knots[1:])):
        inside = F.floor((F.col("doc_id").cast("double") - float(low)) / (float(high) - float(low)) * cuts)
        cell = F.when(F.col("doc_id") >= low, n * cuts + F.least(inside, F.lit(cuts - 1))).otherwise(cell)
    return cell.cast("int")


def with_next(docs: DataFrame) -> DataFrame:
    """Add to each document the text and codes of the next one in descending doc_id; the first follows the last.

    Documents are sorted within ranges of ids.  The first document of a range visits the range before it as a
    guest, so that each text moves once.
    """
    docs = docs.withColumn("cell", id_cells(docs))
    first = docs.groupBy("cell").agg(F.max("doc_id").alias("doc_id"))
    order = Window.orderBy("cell")  # over at most 65,536 rows
    ends = Window.orderBy("cell").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    guests = first.select("doc_id", F.coalesce(F.lead("cell").over(order), F.first("cell").over(ends)).alias("visits"))
    placed = (docs.join(F.broadcast(guests), "doc_id", "left")
              .withColumn("stay", F.explode(F.expr("filter(array(struct(false as guest, cell as at), struct(true as guest, visits as at)), s -> s.at is not null)")))
              .select("doc_id", "text", "codes", "stay.guest", "stay.at"))
    down = Window.partitionBy("at").orderBy("guest", F.desc_nulls_last("doc_id"), F.xxhash64("text"))
    return placed.withColumns({"next_text": F.coalesce(F.lead("text").over(down), F.lit("")),
                               "next_codes": F.coalesce(F.lead("codes").over(down), F.col("codes"))}).where(~F.col("guest"))


def edit_fingerprints(docs: DataFrame) -> DataFrame:
    """Fingerprint every document and an edited text, whose second half comes from the next document.

    Returns doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint, near_edited and near_next (estimated
    likeness to the edited text and to the next document).  A null text counts as empty.  Of rows that share a
    doc_id, the order of their texts' hashes decides; a null id comes last.
    """
    text = F.coalesce("text", F.lit(""))
    docs = docs.select("doc_id", text.alias("text")).withColumn("codes", fingerprint_codes(F.col("text")))
    half = F.floor(F.char_length("text") / 2).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), F.char_length("text") - half), F.substring("next_text", F.lit(1), half))
    return (with_next(docs).withColumn("edited", edited).withColumn("edited_codes", fingerprint_codes(F.col("edited")))
            .select("doc_id", F.char_length("text").cast("long").alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256"),
                    as_text(F.col("codes")).alias("fingerprint"), as_text(F.col("edited_codes")).alias("edited_fingerprint"),
                    likeness(F.col("codes"), F.col("edited_codes")).alias("near_edited"),
                    likeness(F.col("codes"), F.col("next_codes")).alias("near_next")))
