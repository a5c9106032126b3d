"""Personal data in text, by fixed patterns and by contexts that those patterns teach.

Addresses, IPs, card and phone numbers that match a pattern are seeds.  The two words before a seed are a lexical
pattern.  Patterns and the identifiers that follow them form a graph, which is scored in rounds: a pattern
counts as much as the share of its identifiers that are known to be of one kind.  What follows a trusted pattern is
reported there.  An identifier becomes known, and is reported everywhere, when all its patterns together speak for it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from snapdelta.llm.staging import stage

KINDS = ["email", "ip", "card", "phone"]
# A match can only start where a run of its characters does, or where the last match ended (\G).
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?+[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    "token": r"(?<!\S)[^\s0-9@]*+[0-9@]\S*+",  # anything with a digit or @: an identifier that may yet be learned
}
ROUNDS = 2
LEAST_SEEDS = 5
LEAST_TRUST = 0.8
CONTEXT_CHARS = 80


def luhn(digits: Column) -> Column:
    """Whether a string of digits passes the Luhn check."""
    total = F.aggregate(
        F.sequence(F.lit(1), F.length(digits)), F.lit(0),
        lambda total, i: total + F.transform(F.array(F.substring(F.reverse(digits), i, F.lit(1)).cast("int") * (2 - i % 2)),
                                             lambda x: F.when(x > 9, x - 9).otherwise(x))[0])
    return total % 10 == 0


def is_valid(kind: str, value: Column) -> Column:
    """Whether a match of the kind's pattern is a seed."""
    digits = F.regexp_replace(value, "[^0-9]", "")
    if kind == "ip":
        return F.forall(F.split(value, r"\."), lambda part: F.length(F.ltrim(part, F.lit("0"))) <= 3) & F.forall(
            F.split(value, r"\."), lambda part: F.coalesce(part.try_cast("long"), F.lit(0)) <= 255)
    if kind == "card":
        return F.when(F.length(digits).between(14, 19), luhn(digits)).otherwise(False)
    return F.length(digits).between(10, 15) if kind == "phone" else F.lit(kind == "email")


def matches(text: Column, kind: str) -> Column:
    """All matches of a kind's pattern: its number in KINDS, place in the list, characters since the last match, width,
    value, the words before it, and whether it is a seed."""
    pattern = F.lit(PATTERNS[kind])
    number = KINDS.index(kind) if kind in KINDS else len(KINDS)

    def described(values: Column, gaps: Column) -> Column:
        return F.transform(values, lambda value, i: F.struct(
            F.lit(number).alias("kind"), i.alias("at"), F.char_length(gaps[i]).alias("gap"), F.char_length(value).alias("width"),
            value.alias("value"), F.lower(F.substring_index(F.trim(F.right(gaps[i], F.lit(CONTEXT_CHARS))), " ", -2)).alias("context"),
            is_valid(kind, value).alias("seed")))

    return F.transform(F.array(F.regexp_extract_all(text, pattern, F.lit(0))), lambda values: F.when(
        F.size(values) > 0, F.transform(F.array(F.split(text, PATTERNS[kind])), lambda gaps: described(values, gaps))[0]))[0]


def placed_matches(rows: DataFrame) -> DataFrame:
    """One row per seed, and per other identifier that no seed overlaps, with its start and end in code points."""
    so_far = Window.partitionBy("row", "kind").orderBy("at").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    found = (rows.select("row", F.inline("matches")).withColumn("end", F.sum(F.col("gap") + F.col("width")).over(so_far))
             .withColumn("start", F.col("end") - F.col("width")).where(F.col("seed") | (F.col("kind") == len(KINDS))))
    up = Window.partitionBy("row").orderBy("start", "kind").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    down = Window.partitionBy("row").orderBy(F.desc("start"), F.desc("end")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    same = Window.partitionBy("row", "start")
    return (found.withColumns({"left": F.max(F.when(F.col("seed"), F.col("end"))).over(up),
                               "right": F.min(F.when(F.col("seed"), F.col("start"))).over(down),
                               "here": F.max("seed").over(same)})
            .where(F.col("seed") | ~(F.col("here") | F.coalesce(F.col("left") > F.col("start"), F.lit(False))
                                     | F.coalesce(F.col("right") < F.col("end"), F.lit(False))))
            .select("row", "kind", "start", "end", "value", "context", "seed"))


def log_odds(share: Column) -> Column:
    return F.log(share / (1 - share))


def weigh_contexts(known: DataFrame) -> DataFrame:
    """Contexts with enough identifiers to judge by: what a trusted one suggests, its trust, and the share of each kind."""
    counts = [F.count_if(F.col("kind") == k) for k in range(len(KINDS))]
    # An unknown identifier counts half against a context: it may be what is sought.
    weight = F.count("kind") + (F.count("*") - F.count("kind")) / 2
    return (known.where("context != ''").groupBy("context").agg(F.array(*counts).alias("counts"), weight.alias("weight"), F.count("*").alias("all"))
            .where(F.col("all") >= LEAST_SEEDS).withColumn("most", F.array_max("counts")).withColumn("trust", F.col("most") / F.col("weight"))
            .withColumn("suggests", F.when((F.col("most") >= LEAST_SEEDS) & (F.col("trust") >= LEAST_TRUST),
                                           (F.array_position("counts", F.col("most")) - 1).cast("int"))))


def known_values(known: DataFrame, contexts: DataFrame) -> DataFrame:
    """Unknown identifiers that follow a trusted context and that all their contexts together speak for: value and learned.

    A context speaks for a kind by how much more often the kind follows it than it occurs at all, and against it by how
    much less often.  Contexts with few identifiers say nothing, and those with few seeds never speak for a kind.
    """
    unknown = known.where("kind is null").select("context", "value")
    sought = unknown.join(contexts.where("suggests is not null"), "context", "left_semi").select("value").distinct()
    total = known.agg(F.count("*"), *[F.count_if(F.col("kind") == k) for k in range(len(KINDS))]).first()
    scores = []
    for k, count in enumerate(total[1:]):
        usual = F.lit((count + 1) / (total[0] + 2))
        against = F.least(log_odds((F.col("counts")[k] + usual) / (F.col("weight") + 1)) - log_odds(usual), F.lit(0.0))
        suggested = F.col("suggests") == k
        says = F.when(suggested, log_odds(F.least("trust", F.lit(0.999))) - log_odds(usual)).otherwise(against)
        scores.append(F.when(F.max(suggested), log_odds(usual) + F.sum(says)))
    return (unknown.join(sought, "value").join(contexts, "context").groupBy("value").agg(F.array(*scores).alias("scores"))
            .withColumn("best", F.array_max("scores")).where(F.col("best") >= log_odds(F.lit(LEAST_TRUST)) - 1e-9)
            .select("value", (F.array_position("scores", F.col("best")) - 1).cast("int").alias("learned")))


def learn_identifiers(found: DataFrame) -> DataFrame:
    """Places of identifiers that no pattern matches but contexts vouch for: context, value and kind."""
    links = stage(found.groupBy("context", "value").agg(F.min(F.when(F.col("seed"), F.col("kind"))).alias("kind")), "contexts")
    known = links
    for _ in range(ROUNDS):
        contexts = stage(weigh_contexts(known), "context-weights")
        learned = known_values(known, contexts)
        here = contexts.where("suggests is not null").select("context", "suggests")
        known = stage(known.join(learned, "value", "left").join(here, "context", "left")
                      .select("context", "value", F.coalesce("kind", "suggests", "learned").alias("kind")), "contexts")
    seeds = links.where("kind is not null").select("value").distinct()
    return known.where("kind is not null").join(seeds, "value", "left_anti").select("context", "value", "kind")


def _spans(rows: DataFrame) -> DataFrame:
    """Every seed and learned identifier: row, start, kind, end and seed."""
    found = stage(placed_matches(rows), "identifiers")
    learned = found.where("not seed").drop("kind").join(learn_identifiers(found), ["context", "value"])
    return found.where("seed").unionByName(learned).select("row", "start", "kind", "end", "seed")


def _matches(text: Column) -> Column:
    return F.flatten(F.array_compact(F.array(*[matches(text, kind) for kind in PATTERNS]))).alias("matches")


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Personal data in every whole text.

    Returns doc_id, base_spans and spans: arrays of start, kind (number in KINDS), end (exclusive, in code points),
    by start and kind.  ``base_spans`` are the seeds, ``spans`` also hold learned identifiers.  A null text counts as empty.
    """
    rows = stage(docs.select("doc_id", F.monotonically_increasing_id().alias("row"), _matches(F.coalesce("text", F.lit("")))), "matches")
    by_row = _spans(rows).groupBy("row").agg(F.sort_array(F.collect_list(F.struct("start", "kind", "end", "seed"))).alias("spans"))
    spans = F.coalesce("spans", F.array().cast("array<struct<start: bigint, kind: int, end: bigint, seed: boolean>>"))
    return rows.select("doc_id", "row").join(by_row, "row", "left").select(
        "doc_id", F.filter(spans, lambda s: s["seed"]).alias("base_spans"), spans.alias("spans"))


def mask_personal_data(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` with each piece of personal data in ``text`` replaced by its kind, such as ``<email>``.

    Where spans overlap, the earlier one hides its part and the later one the rest.  Null texts stay null.
    """
    whole = stage(docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"), F.monotonically_increasing_id().alias("row"),
                              _matches(F.coalesce("text", F.lit("")))), "documents-with-matches")
    before = Window.partitionBy("row").orderBy("start", "kind").rowsBetween(Window.unboundedPreceding, -1)
    cuts = (_spans(whole.where(F.size("matches") > 0).select("row", "matches")).withColumn("from", F.coalesce(F.max("end").over(before), F.lit(0)))
            .where("end > from").groupBy("row").agg(F.sort_array(F.collect_list(F.struct("start", "from", "end", "kind"))).alias("cuts")))
    text = F.col("doc.text")
    names = F.lit([f"<{kind}>" for kind in KINDS])
    pieces = F.transform("cuts", lambda c: F.concat(F.substring(text, (c["from"] + 1).cast("int"), F.greatest(c["start"] - c["from"], F.lit(0)).cast("int")),
                                                    names[c["kind"]]))
    rest = F.substring(text, (F.array_max(F.transform("cuts", lambda c: c["end"])) + 1).cast("int"), F.char_length(text))
    masked = F.when(F.col("cuts").isNull(), text).otherwise(F.concat(F.array_join(pieces, ""), rest))
    return whole.join(cuts, "row", "left").select(*[masked.alias(c) if c == "text" else F.col(f"doc.`{c}`") for c in docs.columns])
