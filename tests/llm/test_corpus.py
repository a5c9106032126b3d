"""Corpus operators against brute force, round trips and held-out accuracy on small rows made up for the tests."""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import defaultdict
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from snapdelta.llm import bpe, exact_dedup, fingerprints, language, licenses, near_duplicates, packing, personal_data, sharding, template_lines
from snapdelta.llm.queries import default_tokenizer
from tests.conftest import data_dir

SCHEMA = "doc_id long, text string, lang string, row string, run string, digest string"
# Made up: invented words, and personal data that belongs to nobody.
WORDS = ["ble", "thon", "ered", "anst", "the", "of", "ouna", "tis", "whor", "eli"]


def sentence(seed: int, length: int = 40) -> str:
    dice = random.Random(seed)
    return " ".join(dice.choice(WORDS) + dice.choice(WORDS) for _ in range(length))


def odd_rows() -> list[tuple]:
    """Nulls, empty and long texts, repeated rows and ids, and columns named like the operators' own."""
    long = sentence(1, 30_000)
    near = sentence(2, 200)
    texts = [None, "", " \t\n", "a", long, long + " ", near, near + " more", near.replace(" ", "  "), "€ß 漢字 <|endoftext|> 😀", "7" * 5000,
             "write to ann.b@mail.example.com or +1 (212) 555-0199, 10.0.0.256 and 10.0.0.25, card 4111 1111 1111 1111", "x" * 3000]
    rows = [(i, text, "en" if i % 2 else None, "r", "s", "t") for i, text in enumerate(texts)]
    return [*rows, rows[6], rows[6], (None, near, None, None, None, None), (None, None, None, None, None, None), (3, "other text", "fr", "", "", "")]


@pytest.fixture(scope="module")
def odd(spark):
    return spark.createDataFrame(odd_rows(), SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_smallest_capacity_and_cuts_match_brute_force():
    dice = random.Random(3)
    for _ in range(200):
        sizes = [dice.randint(0, 20) for _ in range(dice.randint(1, 9))]
        shards = dice.randint(1, 5)
        cuts = [[0, *c, len(sizes)] for c in combinations(sorted([*range(len(sizes) + 1)] * (shards - 1)), shards - 1)] if len(sizes) < 7 else None
        capacity = sharding.smallest_capacity(sizes, shards)
        if cuts:
            assert capacity == min(max(sum(sizes[a:b]) for a, b in zip(c, c[1:])) for c in cuts)
        chosen = sharding.cut_points(sizes, shards)
        assert len(chosen) == shards + 1 and chosen == sorted(chosen) and (chosen[0], chosen[-1]) == (0, len(sizes))
        assert max(sum(sizes[a:b]) for a, b in zip(chosen, chosen[1:])) <= capacity


def test_shards_hold_equal_texts_together_and_number_their_rows(odd, empty):
    rows = sharding.shard_documents(odd, 4).collect()
    slots, places = defaultdict(list), defaultdict(set)
    for r in rows:
        slots[r.shard].append(r.slot)
        places[r.text_crc32, r.size].add(r.shard)
    assert len(rows) == odd.count() and all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert all(len(p) == 1 for p in places.values())
    assert sharding.shard_documents(empty).count() == 0


def test_exact_copies_match_brute_force(odd, empty):
    groups = defaultdict(list)
    for doc_id, text, *_ in odd_rows():
        groups[hashlib.sha256(re.sub(r"[\x20\x09-\x0D]", "", text or "").encode()).hexdigest()].append((-len(text or ""), doc_id is None, doc_id))
    rows = exact_dedup.find_copies(odd).collect()
    for r in rows:
        assert (r.group_size, r.keep_id) == (len(groups[r.text_sha256]), min(groups[r.text_sha256])[2])
    assert sum(r.kept for r in rows) == len(groups) == exact_dedup.drop_exact_copies(odd).count()
    assert exact_dedup.drop_exact_copies(odd).columns == odd.columns and exact_dedup.find_copies(empty).count() == 0


def test_fingerprints_estimate_similarity(spark, odd, empty):
    rows = fingerprints.edit_fingerprints(odd).collect()
    assert len(rows) == odd.count() and all(0 <= r.near_next <= 1 and len(r.fingerprint) == fingerprints.BINS for r in rows)
    assert fingerprints.edit_fingerprints(empty).count() == 0
    docs = spark.createDataFrame([(i, sentence(i, 30 + 20 * i)) for i in range(60)], "doc_id long, text string")
    texts = dict(docs.collect())
    errors = []
    for r in fingerprints.edit_fingerprints(docs).collect():
        half, after = len(texts[r.doc_id]) // 2, texts[(r.doc_id - 1) % 60]
        edited = texts[r.doc_id][:len(texts[r.doc_id]) - half] + after[:half]
        assert r.edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        a, b = near_duplicates.shingles(texts[r.doc_id]), near_duplicates.shingles(edited)
        errors.append(r.near_edited - len(np.intersect1d(a, b)) / len(np.union1d(a, b)))
    assert abs(np.mean(errors)) < 0.02 and np.sqrt(np.mean(np.square(errors))) < 0.06


def test_languages_of_held_out_documents(spark, odd, empty):
    docs = spark.read.parquet(f"{data_dir('sf0.01')}/documents.parquet")
    model = language.fit(docs.where("doc_id % 4 != 2"))
    held_out = docs.where("doc_id % 4 = 2").select("lang", language.language_of(F.col("text"), model).alias("found"))
    assert held_out.where("lang = found.lang_pred").count() >= 0.98 * held_out.count()
    for text, lang in odd.select("text", language.language_of(F.col("text"), model)["lang_pred"]).collect():
        assert (lang == "und") == (not any(map(str.isalpha, text or "")))
    assert odd.select(language.language_of(F.col("text"), language.fit(empty)).alias("found")).where("found.lang_pred != 'und'").count() == 0


def test_tokens_equal_the_tokenizers_library_and_decode_back(odd, empty):
    library = Tokenizer.from_file(default_tokenizer())
    tokens = bpe.encode_documents(odd.withColumn("doc_id", F.monotonically_increasing_id()), default_tokenizer())
    texts = {r.doc_id: r.text or "" for r in odd.withColumn("doc_id", F.monotonically_increasing_id()).collect()}
    for r in bpe.decode_documents(tokens, default_tokenizer()).collect():
        assert list(r.ids) == library.encode(texts[r.doc_id], add_special_tokens=False).ids
        assert r.decoded == texts[r.doc_id]
    assert bpe.encode_documents(empty, default_tokenizer()).count() == 0


def test_long_words_merge_like_short_ones():
    codec = bpe.codec(open(default_tokenizer(), encoding="utf-8").read())
    for seed in range(50):
        word = "".join(random.Random(seed).choices("abelnorst", k=60))
        assert codec.merge_long_word([codec.byte_ids[b] for b in word.encode()]) == codec.encode_word(word)


def test_best_fit_takes_the_tightest_window():
    for seed in range(50):
        lengths = random.Random(seed).choices(range(1, 33), k=60)
        rooms, want = [], []
        for length in sorted(lengths, reverse=True):
            fits = [room for room in rooms if room >= length]
            if fits:
                rooms.remove(min(fits))
            rooms.append((min(fits) if fits else 32) - length)
            want.append(len(rooms))
        places = packing.best_fit_decreasing(lengths, 32)
        assert len({at for at, _ in places}) == len(rooms)


def test_windows_hold_every_token_once(odd, empty):
    library = Tokenizer.from_file(default_tokenizer())
    pieces = packing.pack_documents(odd, default_tokenizer(), 1, window=64).collect()
    windows = defaultdict(list)
    for p in pieces:
        windows[p.sequence_id].append((p.offset, p.length))
    for parts in windows.values():
        ends = np.cumsum([0, *(n for _, n in sorted(parts))]).tolist()
        assert [at for at, _ in sorted(parts)] == ends[:-1] and ends[-1] <= 64
    assert sum(p.length for p in pieces) == sum(len(library.encode(r[1] or "", add_special_tokens=False).ids) + 1 for r in odd_rows())
    assert packing.pack_documents(empty, default_tokenizer(), 1).count() == 0


def test_personal_data_is_found_masked_and_learned(spark, odd, empty):
    found = {r.doc_id: [(personal_data.KINDS[s.kind], s.start, s.end) for s in r.spans] for r in personal_data.find_personal_data(odd).collect()}
    text = odd_rows()[11][1]
    assert [(kind, text[a:b]) for kind, a, b in found[11]] == [
        ("email", "ann.b@mail.example.com"), ("phone", "+1 (212) 555-0199"), ("ip", "10.0.0.25"), ("card", "4111 1111 1111 1111")]
    masked = {r.doc_id: r.text for r in personal_data.mask_personal_data(odd).collect()}
    assert masked[11] == "write to <email> or <phone>, 10.0.0.256 and <ip>, card <card>"
    assert personal_data.mask_personal_data(empty).count() == 0
    # Six addresses after the same two words teach that what follows them is an address.
    rows = [(i, f"ask {i} please mail to u{i}@mail.example.com now") for i in range(6)] + [(9, "please mail to ann4@intranet today"), (10, "in room ann4 today")]
    learned = {r.doc_id: [s.kind for s in r.spans] for r in personal_data.find_personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert learned[9] == [0] and learned[10] == [] and learned[0] == [0]


def test_identifiers_are_learned_from_all_their_contexts(spark):
    # Made up: addresses of nobody, and a number that mostly follows words that no address follows.
    texts = [f"please mail to u{i}@mail.example.com now" for i in range(40)] + [f"see chapter {i} and verse {i} or also page {i}" for i in range(40)]
    odd_ones = ["please mail to ann4@intranet today", "we met ann4@intranet there", "ann4@intranet", "please mail to 7 today"]
    docs = spark.createDataFrame(list(enumerate(odd_ones + texts)), "doc_id long, text string")
    found = {r.doc_id: [(s.kind, s.start) for s in r.spans] for r in personal_data.find_personal_data(docs).collect()}
    assert [found[i] for i in range(4)] == [[(0, 15)], [(0, 7)], [(0, 0)], [(0, 15)]]
    assert all(found[i + 44] == [] for i in range(40))


def test_near_copies_match_brute_force(spark, odd, empty):
    base = [sentence(i, 120).split() for i in range(6)]
    texts = [" ".join(w if random.Random(i * 999 + k).random() > 0.004 * (i % 9) else "new" for k, w in enumerate(base[i % 6])) for i in range(240)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)
    sets = [set(near_duplicates.shingles(t).tolist()) for t in texts]
    links = np.array([[a != b and len(x & y) >= 0.8 * len(x | y) for b, y in enumerate(sets)] for a, x in enumerate(sets)])
    rows = {r.doc_id: r for r in near_duplicates.find_near_copies(docs).collect()}
    assert sum(rows[i].links for i in rows) >= 0.99 * links.sum() and all(rows[i].links <= links[i].sum() for i in rows)
    assert all(rows[a].class_id == rows[b].class_id for a, b in zip(*np.nonzero(links)))
    assert near_duplicates.drop_near_copies(docs).count() == len({r.class_id for r in rows.values()})
    kept = near_duplicates.drop_near_copies(odd)
    assert kept.columns == odd.columns and kept.where("text like '%more' or doc_id = 6 or doc_id = 8").count() <= 1
    assert near_duplicates.find_near_copies(empty).count() == 0


def test_large_buckets_are_split_and_dealt_to_blocks_without_loss(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BUCKET", 10)
    words = sentence(7, 400).split()
    texts = [" ".join([*words, f"tail{i}"]) for i in range(45)]
    rows = near_duplicates.find_near_copies(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r.class_id for r in rows} == {rows[0].class_id} and all(r.links == 44 for r in rows)


def test_pairs_at_the_least_similarity_meet_in_split_buckets(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BUCKET", 1)  # splits every bucket as deep as can be
    words = [[f"w{pair}x{i}" for i in range(104)] for pair in range(2000)]
    rows = [(2 * pair + k, near_duplicates.picks(" ".join(w[:n]))) for pair, w in enumerate(words) for k, n in enumerate((84, 104))]
    cells = near_duplicates.choose_buckets(spark.createDataFrame(rows, "node long, picks array<long>"))
    met = cells.groupBy("bucket", F.floor(F.col("node") / 2).alias("pair")).agg(F.countDistinct("node").alias("n")).where("n = 2")
    assert met.select("pair").distinct().count() >= 0.997 * len(words)


def test_lines_that_repeat_across_documents_stay_once(spark, odd, empty):
    line, other = "Page 12 of the yearly report", sentence(5, 9)
    docs = spark.createDataFrame([(2, f"{line}\n{other}\nshort one"), (1, "Page 7 of the yearly report\nshort one"), (3, f"own words\n{other}\n{other}")],
                                 "doc_id long, text string")
    kept = {r.doc_id: r.text for r in template_lines.drop_template_lines(docs).collect()}
    assert kept == {1: "Page 7 of the yearly report\nshort one", 2: f"{other}\nshort one", 3: "own words"}
    assert template_lines.drop_template_lines(odd).count() == odd.count() and template_lines.drop_template_lines(empty).count() == 0


def test_lines_with_changed_words_anywhere_have_one_template(spark):
    # Made up: lines of 7, 20 and 60 tokens, and the same with words changed in several places, or with too many changed.
    lines = [sentence(50 + n, n).split() for n in (7, 20, 60)]
    changed = [" ".join("new" if i in places else w for i, w in enumerate(line)) for line, places in zip(lines, [{4}, {5, 18}, {9, 30, 31, 55}])]
    other = " ".join("new" if i % 2 else w for i, w in enumerate(lines[1]))
    docs = spark.createDataFrame([(1, "\n".join(map(" ".join, lines))), (2, "\n".join([*changed, other]))], "doc_id long, text string")
    assert {r.doc_id: r.dropped_lines for r in template_lines.drop_template_lines(docs).collect()} == {1: [], 2: [0, 1, 2]}


def test_short_lines_of_several_documents_stay_once(spark):
    texts = ["All rights reserved.\n\nonce more", "\nPage 1\nAll rights reserved.\nonce more", "Page 2\n\nAll rights reserved.", "Page 3"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r.doc_id: r.dropped_lines for r in template_lines.drop_template_lines(docs).collect()} == {0: [], 1: [2], 2: [0, 2], 3: [0]}


def test_dropped_lines_match_brute_force(spark):
    # Made up: lines of 4 to 40 tokens in several documents each, some with one word changed, and lines of one document only.
    dice, texts = random.Random(11), [[] for _ in range(40)]
    for seed in range(60):
        line = sentence(1000 + seed, dice.randint(4, 40)).split()
        for doc in dice.sample(range(40), dice.choice([1, 1, 2, 3, 5])):
            changed = dice.randrange(2, len(line)) if len(line) >= 8 and dice.random() < 0.5 else -1
            texts[doc].append(" ".join(f"new{doc}" if i == changed else w for i, w in enumerate(line)))
    lines = [(doc, n, text.split()) for doc, text in enumerate(texts) for n, text in enumerate(text)]
    wanted = {doc: [] for doc in range(40)}
    for doc, n, line in lines:
        alike = {d for d, _, x in lines if len(x) == len(line) and x[:2] == line[:2] and sum(a != b for a, b in zip(x, line)) <= (2 if len(line) >= 8 else 0)}
        if doc != min(alike) and len(alike) >= (2 if len(line) >= template_lines.LEAST_TOKENS else 3):
            wanted[doc].append(n)
    docs = spark.createDataFrame([(doc, "\n".join(lines)) for doc, lines in enumerate(texts)], "doc_id long, text string").repartition(4)
    found = {r.doc_id: r.dropped_lines for r in template_lines.drop_template_lines(docs).collect()}
    assert sum(map(len, wanted.values())) > 40 and {d: found[d] for d in found if found[d]} == {d: w for d, w in wanted.items() if w}


def test_lines_like_neither_end_of_a_subset_are_still_compared(spark):
    # Made up: all lines share the sampled tokens of one subset, but only those of one kind are alike.
    base = [chr(97 + i) for i in range(20)]
    kinds = [[w if i in (0, 1, 2, 3, 8) else w + chr(97 + kind) for i, w in enumerate(base)] for kind in range(12)]
    docs = spark.createDataFrame([(12 * copy + k, " ".join([*kind[:-1], "xyz"[copy]])) for copy in range(3) for k, kind in enumerate(kinds)],
                                 "doc_id long, text string")
    dropped = {r.doc_id for r in template_lines.drop_template_lines(docs).collect() if r.dropped_lines}
    assert dropped == set(range(12, 36))


def test_automaton_finds_the_longest_runs():
    automaton = licenses.NoticeAutomaton([("a", "w1 w2 w3 w1 w2 w4 w5"), ("b", "w2 w4 w3 w1 w2 w3 w5")])
    notices = [licenses.words_of(t) for t in ("w1 w2 w3 w1 w2 w4 w5", "w2 w4 w3 w1 w2 w3 w5")]
    for seed in range(200):
        words = [b"w%d" % random.Random(seed * 50 + i).randint(1, 5) for i in range(30)]
        runs = {(last, size) for last, size, _ in automaton.runs([automaton.numbers[w] for w in words], 0)}
        longest = [max((n for n in range(1, i + 2) if any(words[i + 1 - n:i + 1] == t[k:k + n] for t in notices for k in range(len(t)))), default=0)
                   for i in range(30)]
        assert runs == {(i, n) for i, n in enumerate(longest) if n >= licenses.LEAST_RUN and (i == 29 or longest[i + 1] != n + 1)}


def test_licences_of_texts(spark, odd, empty):
    notice = licenses.NOTICES[0][1]
    texts = ["", "The MIT License; not the Apache-License", "x " + notice.replace("free of charge", "at no charge") + " y", "permission to use the software"]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").select("doc_id", licenses.scan(F.col("text")).alias("f")).orderBy("doc_id")
    got = [r.f for r in rows.collect()]
    assert [(f.n_base, f.first_word, f.last_word, f.base_labels, f.labels) for f in got] == [
        (0, None, None, "", ""), (2, 1, 5, "apache,mit", "apache,mit"), (0, None, None, "", "mit"), (0, None, None, "", "")]
    assert 0.75 <= got[2].score < 1
    assert odd.select(licenses.scan(F.col("text")).alias("f")).where("f.labels = ''").count() == odd.count()
    assert empty.select(licenses.scan(F.col("text"))).count() == 0


def test_licences_of_given_notices(spark):
    own = "Members of the club may read this text but never sell it"  # made up for the test
    texts = [f"x {own} y", *[f"intro {text}, end" for _, text in licenses.NOTICES]]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    known, given = [[r.labels for r in rows.orderBy("doc_id").select(licenses.scan(F.col("text"), n).labels.alias("labels")).collect()]
                    for n in (licenses.NOTICES, [("club", own)])]
    assert known == ["", *[label for label, _ in licenses.NOTICES]]
    assert given[0] == "club" and "club" not in given[1:]


def test_pipeline_keeps_clean_documents(spark, tmp_path):
    rows = [(i, sentence(i, 60), "en", "s", 1) for i in range(20)] + [(30, None, "en", "s", 0), (31, sentence(3, 60), "en", "s", 1)]
    root = str(tmp_path)
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{root}/documents.parquet")
    assert {r.doc_id for r in corpus_pipeline.run(spark, root).select("doc_id").collect()} == set(range(20))
    assert os.listdir(root) == ["documents.parquet"]


def test_languages_are_learned_from_text_and_label_only(spark, odd):
    """Other columns, maps included, and repeated rows change neither the model nor what it predicts."""
    rows = odd.union(spark.createDataFrame([(90 + i, sentence(i), "en" if i % 2 else "fr", "a", "b", "c") for i in range(20)], SCHEMA))
    other = rows.union(rows).withColumns({"row": F.lit("z"), "doc_id": F.lit(1), "notes": F.create_map(F.lit("k"), F.lit("v"))})
    models = [language.fit(docs, per_language=5) for docs in (rows, other)]
    assert models[0].languages == models[1].languages == ["en", "fr"]
    assert np.array_equal(models[0].weights, models[1].weights)


def test_unlabelled_documents_with_letters_stay(spark, odd):
    unlabelled = odd.withColumn("lang", F.lit(None).cast("string"))
    kept = corpus_pipeline.identify_language(spark, unlabelled, "")
    assert kept.columns == odd.columns
    assert sorted(r.text for r in kept.collect()) == sorted(r[1] for r in odd_rows() if any(map(str.isalpha, r[1] or "")))
