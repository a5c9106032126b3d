"""Byte-pair encoding and decoding with a byte-level vocabulary file.

A word is cut into single bytes.  One array holds its parts from boundary to boundary, as token ids, and another the
rank of each pair of neighbours.  The pair of least rank is merged by deleting the boundary between its parts, and
only the two ranks beside it are looked up again.  Words recur, so each is merged once and then kept.
"""

from __future__ import annotations

import heapq
import json
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
SHORT_WORD = 256
KEPT_WORDS = 300_000
NO_RANK = 1 << 60


def byte_alphabet() -> list[str]:
    """The visible character that stands for each byte in byte-level vocabularies."""
    plain = [*range(ord("!"), ord("~") + 1), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = iter(range(256, 512))
    return [chr(b) if b in plain else chr(next(others)) for b in range(256)]


def plain_splits() -> re.Pattern:
    """``WORDS`` for texts of characters up to U+FFFF, with its classes written out as ranges, which match faster."""
    characters = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x10000)]))
    letters, numbers, spaces = ("".join(f"{re.escape(run[0])}-{re.escape(run[-1])}" for run in regex.findall(f"{kind}+", characters))
                                for kind in (r"\p{L}", r"\p{N}", r"\s"))
    return re.compile(rf"'s|'t|'re|'ve|'m|'ll|'d| ?[{letters}]+| ?[{numbers}]+| ?[^{spaces}{letters}{numbers}]+"
                      rf"|[{spaces}]+(?![^{spaces}])|[{spaces}]+")


class WordCache(dict):
    """Packed token ids of words, computed on first use.

    When it is full, its words become the earlier ones, and those before them go; a word in use moves back.
    """

    def __init__(self, encode) -> None:
        super().__init__()
        self.encode = encode
        self.earlier: dict[str, bytes] = {}

    def __missing__(self, word: str) -> bytes:
        ids = self.earlier.get(word)
        if ids is None:
            ids = np.array(self.encode(word), dtype="<i4").tobytes()
        if len(word) <= SHORT_WORD:
            if len(self) >= KEPT_WORDS:
                self.earlier = dict(self)
                self.clear()
            self[word] = ids
        return ids


class Codec:
    """Text to token ids and back, by the vocabulary and merges of a tokenizer's JSON file."""

    def __init__(self, spec: dict) -> None:
        ids, merges = spec["model"]["vocab"], spec["model"]["merges"]
        pairs = [m.split(" ") if isinstance(m, str) else m for m in merges]
        self.ranks = {(ids[a], ids[b]): rank for rank, (a, b) in enumerate(pairs)}
        self.merged = [ids[a + b] for a, b in pairs]
        alphabet = byte_alphabet()
        self.byte_ids = [ids[c] for c in alphabet]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        byte_of = {c: b for b, c in enumerate(alphabet)}
        self.bytes_of = {i: bytes(byte_of[c] for c in token) for token, i in ids.items() if token not in self.special}
        self.bytes_of |= {i: token.encode() for token, i in self.special.items()}
        self.words = WordCache(self.encode_word)
        self.splits, self.plain_splits = regex.compile(WORDS), plain_splits()
        self.beyond_plain = re.compile("[\U00010000-\U0010ffff]")
        self.special_splits = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None

    def encode_word(self, word: str) -> list[int]:
        """The ids of one word."""
        parts = [self.byte_ids[b] for b in word.encode()]
        if len(parts) > SHORT_WORD:
            return self.merge_long_word(parts)
        rank_of, merged = self.ranks.get, self.merged
        ranks = [rank_of(pair, NO_RANK) for pair in zip(parts, parts[1:])]
        while ranks and (least := min(ranks)) < NO_RANK:
            i = ranks.index(least)
            del parts[i + 1], ranks[i]
            part = parts[i] = merged[least]
            if i < len(ranks):
                ranks[i] = rank_of((part, parts[i + 1]), NO_RANK)
            if i:
                ranks[i - 1] = rank_of((parts[i - 1], part), NO_RANK)
        return parts

    def merge_long_word(self, parts: list[int]) -> list[int]:
        """The same merges with a heap of pairs, as scans of a long word's ranks would add up to its square."""
        size = len(parts)
        ends, before = list(range(1, size + 1)), list(range(-1, size))
        heap: list[tuple[int, int, int, int]] = []

        def offer(a: int) -> None:
            if a >= 0 and (b := ends[a]) < size:
                rank = self.ranks.get((parts[a], parts[b]))
                if rank is not None:
                    heapq.heappush(heap, (rank, a, b, ends[b]))

        for a in range(size):
            offer(a)
        while heap:
            rank, a, b, c = heapq.heappop(heap)
            if ends[a] == b and b < size and ends[b] == c:  # neither part has changed since
                parts[a], ends[a], ends[b] = self.merged[rank], c, 0
                if c < size:
                    before[c] = a
                offer(a)
                offer(before[a])
        out, a = [], 0
        while a < size:
            out.append(parts[a])
            a = ends[a]
        return out

    def encode(self, text: str) -> bytes:
        """The ids of a whole text as little-endian 32-bit numbers; the names of special tokens in it give those tokens."""
        parts = self.special_splits.split(text) if self.special_splits else [text]
        splits = self.splits if self.beyond_plain.search(text) else self.plain_splits
        plain = (b"".join(map(self.words.__getitem__, splits.findall(part))) for part in parts[::2])
        special = [np.array([self.special[token]], dtype="<i4").tobytes() for token in parts[1::2]] + [b""]
        return b"".join(x for pair in zip(plain, special) for x in pair)

    def decode(self, ids: list[int]) -> str:
        """The text of ``ids``, special tokens included; bytes that are no text become U+FFFD."""
        return b"".join(map(self.bytes_of.__getitem__, ids)).decode("utf-8", "replace")


@lru_cache(maxsize=2)
def codec(spec: str) -> Codec:
    """The codec of a tokenizer's JSON text, built once in each Python process."""
    return Codec(json.loads(spec))


def encode_documents(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """The token ids of every whole text: doc_id and ids (array of int).  A null text has none."""
    with open(tokenizer_file, encoding="utf-8") as file:
        spec = docs.sparkSession.sparkContext.broadcast(file.read())

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = codec(spec.value)
        for batch in batches:
            packed = [own.encode(text) for text in batch["text"].to_pylist()]
            ends = np.cumsum([0, *map(len, packed)]) // 4
            ids = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(packed), dtype="<i4")))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], ids], ["doc_id", "ids"])

    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).mapInArrow(encode, "doc_id long, ids array<int>")


def decode_documents(tokens: DataFrame, tokenizer_file: str) -> DataFrame:
    """Add ``decoded``, the text of ``ids``, to the doc_id and ids of ``encode_documents``."""
    with open(tokenizer_file, encoding="utf-8") as file:
        spec = tokens.sparkSession.sparkContext.broadcast(file.read())

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = codec(spec.value)
        for batch in batches:
            texts = pa.array([own.decode(ids.values.to_pylist()) for ids in batch["ids"]], pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns, texts], [*batch.schema.names, "decoded"])

    return tokens.select("doc_id", "ids").mapInArrow(decode, "doc_id long, ids array<int>, decoded string")
