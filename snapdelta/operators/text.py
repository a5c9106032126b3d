"""Comment text: normalization, term extraction, frequencies and keyword counts.

Terms come from white-space tokens of the cleaned text.  A vocabulary merges
multi-token compounds (greedy, longest first), maps synonyms and drops stop
words and one-character words.  Everything is a native higher-order
expression; a morphological tokenizer can replace the default split by
producing the token array in a ``pandas_udf`` (see ``tokens_column``).
"""

from __future__ import annotations

import re
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snapdelta.functions.columns import UNICODE_SPACE_RUN, jst_date
from snapdelta.operators.joins import top_n_per_group


@dataclass(frozen=True)
class Vocabulary:
    """Compounds, stop words and synonyms for term extraction."""

    compounds: Sequence[str] = ()
    stop_words: Sequence[str] = ()
    synonyms: Mapping[str, str] = field(default_factory=dict)

    def extended(self, compounds: Sequence[str] = (), stop_words: Sequence[str] = (),
                 synonyms: Mapping[str, str] | None = None) -> "Vocabulary":
        """A copy with more entries; new compounds come after the existing ones."""
        return Vocabulary(list(self.compounds) + [c for c in compounds if c not in self.compounds],
                          list(self.stop_words) + [w for w in stop_words if w not in self.stop_words],
                          {**self.synonyms, **(synonyms or {})})


# The comment-analysis vocabulary of the reports: compounds, stop words, synonyms.
COMMENT_VOCABULARY = Vocabulary(
    compounds=["love this song", "this song", "100万 再生", "神曲"],
    stop_words=["の", "が", "こと", "これ", "それ", "人", "方", "ほんと", "めっちゃ"],
    synonyms={"かわいい": "可愛い", "かわい": "可愛い", "面白": "面白い", "嬉し": "嬉しい"},
)

# Keywords counted per day in the comment report (case-sensitive regexes).
REPORT_KEYWORDS = ["令和", "平成", "神曲", "love|LOVE"]


def clean_text(text: Column) -> Column:
    """Every run of Unicode white space becomes one space; ends trimmed; NULL gives ''."""
    collapsed = F.regexp_replace(F.coalesce(text, F.lit("")), UNICODE_SPACE_RUN, " ")
    return F.regexp_replace(collapsed, "^ | $", "")


def split_tokens(text: str) -> list[str]:
    """Tokens of a vocabulary entry, split like comment text."""
    return [t for t in re.split(r"[\s\x1c-\x1f]+", text.strip()) if t]


def tokens_column(clean: Column) -> Column:
    """Space-separated tokens of cleaned text; empty text has no tokens."""
    return F.when(clean == "", F.array().cast("array<string>")).otherwise(F.split(clean, " ", -1))


# Markers that wrap a merged compound while the text is cut into words.
_OPEN, _CLOSE = "\u0001", "\u0002"


def compound_pattern(compounds: Sequence[str]) -> str | None:
    """One regex alternation of the compounds, most tokens first (ties: listed order).

    Each compound must sit on token boundaries.  Java tries alternatives in
    order, so at every token the longest listed compound matching there wins,
    and scanning resumes after it: the greedy left-to-right merge.
    """
    entries = [(" ".join(split_tokens(c)), len(split_tokens(c))) for c in compounds]
    entries = [e for e in entries if e[1] > 0]
    if not entries:
        return None
    entries.sort(key=lambda e: -e[1])
    alternation = "|".join(r"\Q" + text + r"\E" for text, _ in entries)
    return rf"(?<![^ ])(?:{alternation})(?![^ ])"


def merge_compounds(clean: Column, compounds: Sequence[str]) -> Column:
    """Words of cleaned text with listed compounds merged into single words.

    One regex pass marks every merged compound, then one extraction cuts the
    text into marked compounds and plain tokens, in order; linear in the text.
    """
    pattern = compound_pattern(compounds)
    if pattern is None:
        return tokens_column(clean)
    marked = F.regexp_replace(clean, pattern, _OPEN + "$0" + _CLOSE)
    pieces = F.regexp_extract_all(marked, F.lit(f"{_OPEN}[^{_CLOSE}]*{_CLOSE}|[^ ]+"), 0)
    words = F.transform(pieces, lambda w: F.regexp_replace(w, f"[{_OPEN}{_CLOSE}]", ""))
    return F.when(clean == "", F.array().cast("array<string>")).otherwise(words)


def extract_terms(clean: Column, vocab: Vocabulary = COMMENT_VOCABULARY,
                  tokenize: Callable[[Column], Column] | None = None) -> Column:
    """Terms of cleaned text: compounds merged, synonyms applied, stop and 1-char words dropped.

    ``tokenize`` may supply another tokenizer (for example a morphological
    tagger in a ``pandas_udf``) returning an array of space-free tokens.
    """
    text = clean if tokenize is None else F.array_join(tokenize(clean), " ")
    merged = merge_compounds(text, vocab.compounds)
    syn = F.create_map(*[x for k, v in vocab.synonyms.items() for x in (F.lit(k), F.lit(v))]) \
        if vocab.synonyms else None
    mapped = F.transform(merged, lambda w: F.coalesce(F.try_element_at(syn, w), w)) if syn is not None else merged
    stops = F.array(*[F.lit(w) for w in vocab.stop_words]).cast("array<string>")
    kept_short = F.array(*[F.lit(c) for c in vocab.compounds]).cast("array<string>")
    return F.filter(mapped, lambda w: ~F.array_contains(stops, w)
                    & ((F.length(w) != 1) | F.array_contains(kept_short, w)))


def clean_comments(comments: DataFrame) -> DataFrame:
    """Comment ids with normalized text."""
    return comments.select("comment_id", "video_id", clean_text(F.col("text")).alias("text_clean"))


def comment_terms(comments: DataFrame, vocab: Vocabulary = COMMENT_VOCABULARY) -> DataFrame:
    """Per comment, its list of terms in order."""
    return comments.select("comment_id", "video_id", extract_terms(clean_text(F.col("text")), vocab).alias("terms"))


def word_frequencies(comments: DataFrame, vocab: Vocabulary = COMMENT_VOCABULARY, top_n: int = 20) -> DataFrame:
    """Per video, the most frequent terms; ties by first occurrence in fetch order.

    Counting is keyed by (video, term) with a map-side partial aggregate, so a
    video with a huge comment volume is spread over many tasks; the top-N
    window sees only distinct terms.
    """
    t = comments.select("video_id", "fetch_order", "comment_id",
                        F.posexplode(extract_terms(clean_text(F.col("text")), vocab)).alias("p", "term"))
    counts = t.groupBy("video_id", "term").agg(
        F.count("*").alias("count"), F.min(F.struct("fetch_order", "comment_id", "p")).alias("first"))
    top = top_n_per_group(counts, ["video_id"], [F.col("count").desc(), F.col("first").asc()], top_n, "rank")
    return top.select("video_id", "rank", "term", "count")


def keyword_daily_counts(comments: DataFrame, keywords: Sequence[str] = REPORT_KEYWORDS) -> DataFrame:
    """Per video and JST day with comments, mentions of each keyword regex (0 when none)."""
    clean = clean_text(F.col("text"))
    day = jst_date("published_at")
    aggs = [F.count_if(F.col("text").isNotNull() & clean.rlike(k)).alias(f"k{i}") for i, k in enumerate(keywords)]
    g = comments.groupBy("video_id", day.alias("day")).agg(*aggs)
    stacked = F.explode(F.array(*[F.struct(F.lit(k).alias("keyword"), F.col(f"k{i}").alias("mentions"))
                                  for i, k in enumerate(keywords)]))
    return g.select("video_id", "day", stacked.alias("s")).select("video_id", "day", "s.keyword", "s.mentions")
