"""Comment text jobs against a plain-Python brute force over every comment of the test tables."""

from __future__ import annotations

import collections
import re

import pytest
from pyspark.sql import functions as F

from snapdelta.operators import text
from snapdelta.sources.tables import read_table
from tests.conftest import data_dir

VOCAB = text.COMMENT_VOCABULARY


def py_clean(s):
    return " ".join(s.split()) if s else ""


def py_terms(s, vocab=VOCAB):
    tokens = py_clean(s).split(" ") if py_clean(s) else []
    comps = [(c, c.split()) for c in vocab.compounds]
    out, i = [], 0
    while i < len(tokens):
        best = None
        for c, ct in comps:
            if ct and tokens[i:i + len(ct)] == ct and (best is None or len(ct) > len(best[1])):
                best = (c, ct)
        if best:
            out.append(best[0])
            i += len(best[1])
        else:
            out.append(tokens[i])
            i += 1
    out = [vocab.synonyms.get(w, w) for w in out]
    return [w for w in out if w not in vocab.stop_words and (len(w) != 1 or w in vocab.compounds)]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def comments(request, spark):
    return read_table(spark, data_dir(request.param), "video_comments").cache()


def test_clean_and_terms_match_brute_force(comments):
    rows = comments.select("comment_id", "text", text.clean_text(F.col("text")).alias("c"),
                           text.extract_terms(text.clean_text(F.col("text"))).alias("t")).collect()
    for r in rows:
        assert r.c == py_clean(r.text), r.comment_id
        assert list(r.t) == py_terms(r.text), r.comment_id


def test_word_frequencies_match_brute_force(comments):
    got = {(r.video_id, r.rank): (r.term, r["count"]) for r in text.word_frequencies(comments).collect()}
    streams = collections.defaultdict(list)
    for r in sorted(comments.collect(), key=lambda r: (r.video_id, r.fetch_order, r.comment_id)):
        streams[r.video_id].extend(py_terms(r.text))
    want = {}
    for vid, terms in streams.items():
        counts = collections.Counter(terms)
        first = {}
        for i, t in enumerate(terms):
            first.setdefault(t, i)
        ranked = sorted(counts, key=lambda t: (-counts[t], first[t]))[:20]
        for k, t in enumerate(ranked, 1):
            want[(vid, k)] = (t, counts[t])
    assert got == want


def test_keyword_counts_match_brute_force(comments):
    got = {(r.video_id, r.day, r.keyword): r.mentions for r in text.keyword_daily_counts(comments).collect()}
    rows = comments.select("video_id", "text", text.clean_text(F.col("text")).alias("c"),
                           F.to_date(F.from_utc_timestamp("published_at", "Asia/Tokyo")).alias("day")).collect()
    want = collections.Counter()
    for r in rows:
        for k in text.REPORT_KEYWORDS:
            want[(r.video_id, r.day, k)] += int(r.text is not None and re.search(k, r.c) is not None)
    assert got == dict(want)


def test_compounds_prefer_most_tokens_then_listed_order(spark):
    vocab = text.Vocabulary(compounds=["a b c", "a b"], stop_words=[], synonyms={})
    df = spark.createDataFrame([("a b c a b x",), ("",), (None,), ("b c d",)], "t string")
    vocab2 = text.Vocabulary(compounds=["a b", "b c d"])
    got = [list(r[0]) for r in df.select(text.extract_terms(text.clean_text(F.col("t")), vocab)).collect()]
    assert got == [["a b c", "a b"], [], [], []]
    got2 = [list(r[0]) for r in spark.createDataFrame([("a b c d",)], "t string")
            .select(text.extract_terms(F.col("t"), vocab2)).collect()]
    assert got2 == [["a b"]]
