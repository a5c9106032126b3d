"""Ranked search, token alignment and web archives against brute force on small rows made up for the tests."""

from __future__ import annotations

import base64
import hashlib
import math
import os
import re
from collections import Counter, defaultdict

import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from snapdelta.llm import queries, ranked_search, token_alignment, warc
from snapdelta.llm.staging import stage
from tests.conftest import data_dir
from tests.llm.test_corpus import SCHEMA, odd_rows, sentence

TERMS = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERMS.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute_force_search(docs, items, k=10):
    """All documents scored for all items, as {item: [(doc_id, score)]}."""
    counts = [(doc_id, Counter(terms(text))) for doc_id, text in docs]
    counts = [(doc_id, c) for doc_id, c in counts if c]
    n_docs, n_terms = len(counts), sum(sum(c.values()) for _, c in counts)
    df = Counter(t for _, c in counts for t in c)
    out = {}
    for item, text in items:
        asked, found = terms(text), []
        for doc_id, c in counts:
            m = 100 - 75 + 75 * sum(c.values()) * n_docs // n_terms
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * m)) for t in asked if c[t])
            if score > 0:
                found.append((-score, doc_id is None, doc_id or 0))
        out[item] = [(None if no_id else doc_id, -score) for score, no_id, doc_id in sorted(found)[:k]]
    return out


def ranked(df):
    out = defaultdict(list)
    for row in df.orderBy("item_id", "rank").collect():
        out[row["item_id"]].append((row["doc_id"], row["score"]))
        assert row["rank"] == len(out[row["item_id"]])
    return out


def test_search_finds_the_highest_scores(spark, monkeypatch):
    rows = odd_rows() + [(100 + i, sentence(i % 150, 5 + i % 60), None, "", "", "") for i in range(400)]
    items = [(1, sentence(7, 30)), (2, sentence(900, 12) + " " + sentence(900, 12)), (3, None), (4, ""), (5, "漢字 €ß"), (6, "nowhere else"), (1, sentence(7, 30)),
             (7, "WRITE to Ann")]
    docs, asked = spark.createDataFrame(rows, SCHEMA), spark.createDataFrame(items, "item_id int, text string")
    expected = {item: found for item, found in brute_force_search([r[:2] for r in rows], items).items() if found}
    assert ranked(ranked_search.search_documents(docs, asked)) == expected
    for name, value in (("QUERY_BYTES_AT_ONCE", 200), ("COLUMNS", 20), ("SEGMENT_DOCS", 50), ("BLOCK_DOCS", 4)):
        monkeypatch.setattr(ranked_search, name, value)
    assert ranked(ranked_search.search_documents(docs.coalesce(1), asked)) == expected


def test_search_of_empty_tables(spark):
    items = spark.createDataFrame([(1, "a b")], "item_id long, text string")
    assert ranked_search.search_documents(spark.createDataFrame([], SCHEMA), items).count() == 0
    assert ranked_search.search_documents(spark.createDataFrame([(1, None)], "doc_id long, text string"), items).count() == 0
    assert ranked_search.search_documents(items.select(F.col("item_id").alias("doc_id"), "text"), items.limit(0)).count() == 0


def test_skipped_blocks_cannot_change_the_best(spark):
    """Blocks that the bounds rule out hold no better document, so one segment gives what scoring all of it gives."""
    root = data_dir("sf0.001")
    docs, items = spark.read.parquet(f"{root}/documents.parquet"), spark.read.parquet(f"{root}/benchmark.parquet")
    expected = brute_force_search(docs.select("doc_id", "text").collect(), items.select("item_id", "text").collect())
    assert ranked(queries.benchmark_search(spark, root)) == {item: found for item, found in expected.items() if found}


def brute_force_alignment(texts):
    """What ``align_documents`` returns, by the bytes that each token covers."""
    folder = os.environ["TOKENIZER_DIR"]
    byte_level = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    byte_level.encode_special_tokens = True
    pieces = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    a_bytes = token_alignment.byte_side(os.path.join(folder, "byte_bpe_50k.tiktoken")).bytes_of
    b_bytes = token_alignment.piece_side(os.path.join(folder, "piece_bpe_32k.model")).bytes_of
    linked, held = [], Counter()
    for text in texts:
        a, b = byte_level.encode(" " + (text or ""), add_special_tokens=False).ids, pieces.encode(text or "")
        if not text or not b"".join(a_bytes[i] for i in a) == b"".join(b_bytes[i] for i in b) == b" " + text.encode():
            linked.append(None)
            continue
        owner = [[k for k, i in enumerate(ids) for _ in of[i]] for ids, of in ((a, a_bytes), (b, b_bytes))]
        links = sorted(set(zip(*owner)))
        groups, start = [], (0, 0)
        for (i, j), (k, m) in zip(links, [*links[1:], (len(a), len(b))]):
            if k > i and m > j:
                groups.append(",".join(map(str, a[start[0]:k])) + "|" + ",".join(map(str, b[start[1]:m])))
                start = (k, m)
        pairs = [(a[i], b[j]) for i, j in links]
        held.update(set(pairs))
        linked.append((len(a), len(b), groups, pairs))
    most = defaultdict(int)
    for (a, _), n in held.items():
        most[a] = max(most[a], n)
    return [(0, 0, 0, 0, 0, 0, "") if x is None else
            (x[0], x[1], len(x[2]), len(x[3]), sum(held[p] == most[p[0]] for p in x[3]), sum(held[p] for p in x[3]), hashlib.sha256(";".join(x[2]).encode()).hexdigest())
            for x in linked]


def test_alignment_matches_the_bytes_of_tokens(spark):
    extra = ["a▁b", "  two  spaces ", "\x00 nul", "<s> <unk> <0x41>", "don't stop 12345 ﬁ", " x", "naïve 😀😀 café\r\n\tend "]
    rows = [(i, text) for i, text in enumerate([r[1] for r in odd_rows()] + extra)] + [(None, "null id")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    expected = sorted(((i, *x) for (i, _), x in zip(rows, brute_force_alignment([text for _, text in rows]))), key=str)
    files = token_alignment.vocabulary_files(os.environ["TOKENIZER_DIR"])
    assert sorted(map(tuple, token_alignment.align_documents(docs, *files).collect()), key=str) == expected
    assert token_alignment.align_documents(docs.limit(0), *files).count() == 0


def test_alignment_tasks_hold_few_chunks(spark, monkeypatch):
    monkeypatch.setattr(token_alignment, "CHUNK_BYTES", 1)
    docs = spark.createDataFrame([(i, f"made up {i}") for i in range(40)], "doc_id long, text string")
    aligned = token_alignment.align_documents(docs, *token_alignment.vocabulary_files(os.environ["TOKENIZER_DIR"]))
    assert aligned.rdd.getNumPartitions() == 40 / token_alignment.CHUNKS_AT_ONCE
    assert aligned.count() == 40


def test_staged_files_hold_no_more_rows_than_asked(spark):
    staged = stage(spark.range(20).coalesce(1), "rows", 8)
    assert sorted(r["count"] for r in staged.groupBy(F.input_file_name()).count().collect()) == [4, 8, 8]


def test_alignment_of_a_stored_table(spark):
    root = data_dir("sf0.001")
    rows = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text").collect()
    expected = {r["doc_id"]: x for r, x in zip(rows, brute_force_alignment([r["text"] for r in rows]))}
    assert {r[0]: tuple(r[1:]) for r in queries.aligned_tokens(spark, root).collect()} == expected


def archive_rows():
    """Made-up pages: copies, nulls, a key and a row that repeat, line breaks in an address, and bytes that look like headers."""
    tricky = "WARC/1.1\r\n\r\nContent-Length: 5\r\n\r\n"
    texts = ["<p>a</p>", "<p>b</p>", "<p>a</p>", None, "", tricky, "<p>a</p>", "x" * 300_000, tricky, "€" * 10]
    rows = [(10 * i - 20, f"http://example.org/{i}\r\nX: y", t if t is None else t.encode()) for i, t in enumerate(texts)]
    return [*rows, rows[1], (30, None, b"other"), (None, "no key", b"<p>a</p>"), (None, "no key", b"only here")]


def test_archives_give_every_record_back(spark, scratch_dir):
    rows = archive_rows()
    records = spark.createDataFrame(rows, "key long, target string, payload binary")
    warc.write_archives(records, f"file://{scratch_dir}/archives", "2025-01-01T00:00:00Z")
    read = warc.read_archives(spark, f"file://{scratch_dir}/archives").collect()
    first = {}
    for key, _, payload in rows:
        if key is not None:
            first[payload or b""] = min(key, first.get(payload or b"", key))
    expected = []
    for key, target, payload in rows:
        payload = payload or b""
        refers_to = first.get(payload) if first.get(payload) != key else None
        expected.append((key, target and target.replace("\r\n", "%0D%0A"), "response" if refers_to is None else "revisit", len(payload),
                         base64.b32encode(hashlib.sha1(payload).digest()).decode(), refers_to, payload if refers_to is None else None))
    assert sorted(((*r[:6], r[6] if r[6] is None else bytes(r[6])) for r in read), key=str) == sorted(expected, key=str)
    with pytest.raises(Exception, match="already exists"):
        warc.write_archives(records, f"file://{scratch_dir}/archives", "2025-01-01T00:00:00Z")


def test_files_roll_and_do_not_depend_on_partitions(spark, scratch_dir, monkeypatch):
    monkeypatch.setattr(warc, "SHARD_BYTES", 60_000)
    rows = [(i, f"http://example.org/{i}", sentence(i, 300).encode()) for i in range(100)]
    manifests = []
    for run, parts in enumerate((1, 7)):
        records = spark.createDataFrame(rows, "key long, target string, payload binary").repartition(parts)
        manifest = warc.write_archives(records, f"{scratch_dir}/{run}", "2025-01-01T00:00:00Z", file_bytes=20_000)
        manifests.append(sorted(map(tuple, manifest.collect())))
        assert sorted(r["key"] for r in warc.read_archives(spark, f"{scratch_dir}/{run}").collect()) == list(range(100))
    assert manifests[0] == manifests[1]
    names = [m[0] for m in manifests[0]]
    assert len({n[:5] for n in names}) > 2 and any("-00001" in n for n in names)
    assert sorted(n for n in os.listdir(f"{scratch_dir}/0") if n != "manifest") == names


def test_damaged_archives_are_an_error(spark, scratch_dir):
    record = warc.Record(1, "t", b"payload", hashlib.sha1(b"payload").digest(), None).encode("2025-01-01T00:00:00Z")
    assert warc.parse_record(record)[0] == 1
    with pytest.raises(ValueError, match="digest"):
        warc.parse_record(record.replace(b"payload", b"poyload"))


def test_an_empty_table_gives_an_empty_archive(spark, scratch_dir):
    warc.write_archives(spark.createDataFrame([], "key long, target string, payload binary"), f"{scratch_dir}/none", "2025-01-01T00:00:00Z")
    assert warc.read_archives(spark, f"{scratch_dir}/none").count() == 0
