"""Alignment of two tokenizers over a corpus: which tokens cover the same bytes, and which pairs of them are usual.

Both tokenizers encode the whole text first.  Then every place where both have a token that starts with a space, and both
start it at the same byte, is an anchor.  Anchors split a document into windows, mostly of one word, whose alignment
depends on nothing but the token ids in them.  Windows recur, so each is aligned once and then looked up by its ids.

Documents are taken in chunks of bounded size, and the new windows of a chunk are aligned together.  A chunk lists each pair of linked tokens once, with the number of its
documents that hold it, so counts over the corpus, and their way back to the documents, take a row for each pair and
chunk rather than for each pair and document.
"""

from __future__ import annotations

import base64
import hashlib
import os
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from snapdelta.llm.bpe import WORDS
from snapdelta.llm.staging import stage

CHUNK_BYTES = 2 << 20
# A chunk is one row of a few MB, and tasks hold so many of them at once, however large the corpus is.
CHUNKS_AT_ONCE = 8
KEPT_WINDOWS = 100_000
LONGEST_KEPT = 32
CHUNKS = ("doc_ids array<long>, n_a array<long>, n_b array<long>, n_groups array<long>, groups_sha256 array<string>, "
          "pairs array<long>, holders array<int>, link_ends array<int>, link_pairs array<int>, link_times array<int>")


class Side(NamedTuple):
    """One of the two tokenizers: a text to its ids, and the bytes of each id."""

    encode: Callable[[str], list[int]]
    bytes_of: list[bytes]


# An aligned window: its groups as text, their number, and the linked pairs of ids, packed as one 64-bit number each.
Aligned = tuple[bytes, int, bytes]


def byte_side(rank_file: str) -> Side:
    """A byte-level vocabulary in a rank file; texts get a leading space, and names of special tokens are plain text."""
    with open(rank_file, "rb") as file:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
    encoding = tiktoken.Encoding("ranks", pat_str=WORDS, mergeable_ranks=ranks, special_tokens={})
    bytes_of = [b""] * (max(ranks.values()) + 1)
    for token, rank in ranks.items():
        bytes_of[rank] = token
    return Side(lambda text: encoding.encode_ordinary(" " + text), bytes_of)


def piece_side(model_file: str) -> Side:
    """A sentencepiece model, which adds the leading space itself; byte pieces stand for their byte."""
    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    pieces = [model.id_to_piece(i) for i in range(model.vocab_size())]
    bytes_of = [bytes([int(piece[3:5], 16)]) if model.is_byte(i) else piece.replace("▁", " ").encode() for i, piece in enumerate(pieces)]
    return Side(model.encode, bytes_of)


class Aligner:
    """Aligns documents window by window and keeps the windows that it has seen, by their packed ids.

    In a window the ids of the first side come first, and those of the second are inverted, so they are below 0.
    """

    def __init__(self, a: Side, b: Side) -> None:
        self.a, self.b = a, b
        self.sizes = [np.array([len(token) for token in side.bytes_of]) for side in (a, b)]
        self.spaced = [np.array([token.startswith(b" ") for token in side.bytes_of]) for side in (a, b)]
        # How an id is written within a group and at its end, at twice the id and one further; the second side follows the first.
        self.names = [b"%d%c" % (i, mark) for side, last in ((a, b"|"), (b, b";")) for i in range(len(side.bytes_of)) for mark in (b",", last)]
        self.name_sizes = np.array([len(name) for name in self.names])
        self.windows: dict[bytes, Aligned] = {}
        self.earlier: dict[bytes, Aligned] = {}

    def gives_back(self, text: str, b: list[int]) -> bool:
        """Whether the second side's tokens are the bytes of a space and the text; those of a byte-level vocabulary always are."""
        return b"".join(map(self.b.bytes_of.__getitem__, b)) == b" " + text.encode()

    def cut(self, a: np.ndarray, b: np.ndarray) -> tuple[list[bytes], np.ndarray]:
        """The packed windows of texts in a row, and which token of the first side each one starts with."""
        anchors = []
        for ids, sizes, spaced in zip((a, b), self.sizes, self.spaced):
            places = np.flatnonzero(spaced[ids])
            anchors.append((places, (np.cumsum(sizes[ids]) - sizes[ids])[places]))
        (of_a, at_a), (of_b, at_b) = anchors
        _, in_a, in_b = np.intersect1d(at_a, at_b, assume_unique=True, return_indices=True)
        of_a, of_b = of_a[in_a], of_b[in_b]
        mixed = np.empty(len(a) + len(b), np.int32)
        mixed[np.arange(len(a)) + np.repeat(of_b, np.diff(of_a, append=len(a)))] = a
        mixed[np.arange(len(b)) + np.repeat(np.append(of_a[1:], len(a)), np.diff(of_b, append=len(b)))] = ~b
        packed, cuts = mixed.tobytes(), (4 * (of_a + of_b)).tolist() + [4 * len(mixed)]
        return [packed[i:k] for i, k in zip(cuts, cuts[1:])], of_a

    def align_new(self, windows: list[bytes]) -> list[Aligned]:
        """Cut the ids of each window where tokens of both sides end, and link the tokens that share a byte."""
        ids = np.frombuffer(b"".join(windows), np.int32).astype(np.int64)
        a, b = ids[ids >= 0], ~ids[ids < 0]
        end_a, end_b = np.cumsum(self.sizes[0][a]), np.cumsum(self.sizes[1][b])
        # Between two neighbouring ends lies one token of each side, and no other place has the same two.
        ends = np.union1d(end_a, end_b)
        pairs = a[np.searchsorted(end_a, ends)] << 32 | b[np.searchsorted(end_b, ends)]
        shared = np.intersect1d(end_a, end_b, assume_unique=True)
        to_a, to_b = np.searchsorted(end_a, shared) + 1, np.searchsorted(end_b, shared) + 1  # how many tokens until a group ends
        codes, last_a, last_b = np.empty(len(ids), np.int64), np.zeros(len(a), np.int64), np.zeros(len(b), np.int64)
        last_a[to_a - 1], last_b[to_b - 1] = 1, 1
        codes[np.arange(len(a)) + np.repeat(np.append(0, to_b[:-1]), np.diff(to_a, prepend=0))] = 2 * a + last_a
        codes[np.arange(len(b)) + np.repeat(to_a, np.diff(to_b, prepend=0))] = 2 * (b + len(self.a.bytes_of)) + last_b
        text, text_ends = b"".join(map(self.names.__getitem__, codes.tolist())), np.cumsum(self.name_sizes[codes])
        tokens = np.cumsum([len(window) // 4 for window in windows])
        window_ends = end_a[np.cumsum(ids >= 0)[tokens - 1] - 1]
        groups = np.searchsorted(shared, window_ends, "right")
        cuts = [[0, *of.tolist()] for of in (text_ends[tokens - 1], groups, 8 * np.searchsorted(ends, window_ends, "right"))]
        texts, counts, links = (zip(of, of[1:]) for of in cuts)
        linked = pairs.tobytes()
        return [(text[i:k], n - m, linked[p:q]) for (i, k), (m, n), (p, q) in zip(texts, counts, links)]

    def align(self, windows: list[bytes]) -> list[Aligned]:
        """The alignment of every window.

        When the latest windows are full, they become the earlier ones, and those before them go.
        """
        found = list(map(self.windows.get, windows))
        missing = dict.fromkeys(window for window, known in zip(windows, found) if known is None)
        if missing:
            before = {window: known for window in missing if (known := self.earlier.get(window))}
            new = [window for window in missing if window not in before]
            missing = before | dict(zip(new, self.align_new(new))) if new else before
            if len(self.windows) + len(missing) > KEPT_WINDOWS:
                self.earlier, self.windows = self.windows, {}
            self.windows.update((window, known) for window, known in missing.items() if len(window) <= 4 * LONGEST_KEPT)
            found = [known or missing[window] for window, known in zip(windows, found)]
        return found


@lru_cache(maxsize=1)
def aligner(rank_file: str, model_file: str) -> Aligner:
    """The aligner of two vocabulary files, built once in each Python process."""
    return Aligner(byte_side(rank_file), piece_side(model_file))


def chunk_row(own: Aligner, doc_ids: list, texts: list[str]) -> dict:
    """The alignment of some documents as one row of ``CHUNKS``."""
    tokens = [(own.a.encode(text), own.b.encode(text)) for text in texts]
    tokens = [(a, b) if text and own.gives_back(text, b) else ([], []) for text, (a, b) in zip(texts, tokens)]
    n_a, n_b = (np.array([len(ids) for ids in side]) for side in zip(*tokens))
    all_a, all_b = (np.fromiter(chain.from_iterable(side), np.int64) for side in zip(*tokens))
    windows, starts = own.cut(all_a, all_b)
    # Every text starts with a space on both sides, so no window reaches into the next text.
    cuts = [0, *np.searchsorted(starts, np.cumsum(n_a)).tolist()]
    groups, counts, packed = zip(*own.align(windows)) if windows else ((), (), ())
    texts_of = [b"".join(groups[i:k])[:-1] for i, k in zip(cuts, cuts[1:])]
    sums = [np.diff(np.append(0, np.cumsum(of))[cuts]) for of in (np.array(counts, np.int64), np.array([len(p) // 8 for p in packed], np.int64))]
    known, place = np.unique(np.frombuffer(b"".join(packed), np.int64), return_inverse=True)
    links, times = np.unique(np.repeat(np.arange(len(texts)), sums[1]) * len(known) + place, return_counts=True)
    docs, held = np.divmod(links, max(1, len(known)))
    return {"doc_ids": doc_ids, "n_a": n_a, "n_b": n_b, "n_groups": sums[0],
            "groups_sha256": [hashlib.sha256(text).hexdigest() if text else "" for text in texts_of],
            "pairs": known, "holders": np.bincount(held, minlength=len(known)).astype(np.int32),
            "link_ends": np.searchsorted(docs, np.arange(len(texts)), "right").astype(np.int32),
            "link_pairs": held.astype(np.int32), "link_times": times.astype(np.int32)}


def align_chunks(docs: DataFrame, rank_file: str, model_file: str) -> DataFrame:
    """The aligned documents, in chunks of about ``CHUNK_BYTES`` bytes of text or one longer document."""
    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = aligner(rank_file, model_file)
        ids, texts, size = [], [], 0

        def close() -> pa.RecordBatch:
            return pa.RecordBatch.from_pydict({name: [values] for name, values in chunk_row(own, ids, texts).items()}, schema=schema)

        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                ids.append(doc_id)
                texts.append(text.as_py())
                size += len(texts[-1])
                if size >= CHUNK_BYTES:
                    yield close()
                    ids, texts, size = [], [], 0
        if ids:
            yield close()

    kinds = {"long": pa.int64(), "int": pa.int32(), "string": pa.string()}
    fields = [field.split(" array") for field in CHUNKS.split(", ")]
    schema = pa.schema([(name, pa.list_(kinds[kind.strip("<>")])) for name, kind in fields])
    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).mapInArrow(align, CHUNKS)


def count_pairs(chunks: DataFrame) -> DataFrame:
    """For every linked pair of ids, in how many documents it is (``n``), and whether no other pair of its first id is in more."""
    held = chunks.select(F.explode(F.arrays_zip("pairs", "holders")).alias("x")).groupBy(F.col("x.pairs").alias("pair")).agg(F.sum("x.holders").alias("n"))
    # An id has at most as many partners as the other vocabulary has tokens.
    of_first = Window.partitionBy(F.shiftright("pair", 32))
    return held.withColumn("best", F.col("n") == F.max("n").over(of_first))


def sum_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per document of each chunk, its counts and the sums over its links."""
    for batch in batches:
        for i in range(batch.num_rows):
            row = {name: batch[name][i].values for name in batch.schema.names}
            ends, pairs, times = (row[name].to_numpy().astype(np.int64) for name in ("link_ends", "link_pairs", "link_times"))
            counts = np.zeros((2, len(row["places"])), np.int64)
            counts[:, row["places"].to_numpy()] = row["counts"].to_numpy(), row["best"].to_numpy(zero_copy_only=False)
            sums = [np.concatenate([[0], np.cumsum(times * each)]) for each in (np.ones(len(times), np.int64), counts[1][pairs], counts[0][pairs])]
            n_links, n_best, count_sum = (pa.array(np.diff(total[ends], prepend=0)) for total in sums)
            yield pa.RecordBatch.from_arrays([row["doc_ids"], row["n_a"], row["n_b"], row["n_groups"], n_links, n_best, count_sum, row["groups_sha256"]],
                                             ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"])


def align_documents(docs: DataFrame, rank_file: str, model_file: str) -> DataFrame:
    """Align the tokens of a byte-level vocabulary (first side) with those of a sentencepiece model, for every whole text.

    Returns doc_id, the number of tokens of each side (n_a, n_b), of groups between shared ends (n_groups) and of linked
    tokens (n_links); how many links are the most usual of their first id (n_best, ties included); the sum over links of
    the number of documents that hold the same pair (count_sum); and a digest of the groups.  Texts that are null or
    empty, or that the second side cannot give back byte by byte, have zeros and an empty digest.  Each row is a document,
    repeated ones too.  An empty table gives no rows.
    """
    chunks = stage(align_chunks(docs, rank_file, model_file).withColumn("chunk", F.monotonically_increasing_id()), "aligned-chunks", CHUNKS_AT_ONCE)
    parts = max(1, -(-chunks.count() // CHUNKS_AT_ONCE))
    places = chunks.select("chunk", F.posexplode("pairs").alias("place", "pair"))
    known = places.join(count_pairs(chunks), "pair").repartition(parts, "chunk").groupBy("chunk").agg(F.collect_list(F.struct("place", "n", "best")).alias("known"))
    counts = known.select("chunk", F.col("known.place").alias("places"), F.col("known.n").alias("counts"), F.col("known.best").alias("best"))
    none = [F.coalesce(name, F.array().cast(kind)).alias(name) for name, kind in (("places", "array<int>"), ("counts", "array<long>"), ("best", "array<boolean>"))]
    joined = chunks.repartition(parts, "chunk").join(counts, "chunk", "left").select("doc_ids", "n_a", "n_b", "n_groups", "groups_sha256", "link_ends", "link_pairs", "link_times", *none)
    return joined.mapInArrow(sum_links, "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string")


def vocabulary_files(folder: str) -> tuple[str, str]:
    """The two vocabulary files in a folder of tokenizers."""
    return os.path.join(folder, "byte_bpe_50k.tiktoken"), os.path.join(folder, "piece_bpe_32k.model")
