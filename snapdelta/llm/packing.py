"""Training windows packed from whole documents by best-fit decreasing.

Documents are tokenized and cut into full windows; what remains of each, longest first, goes to the open window
that it fills most tightly.  A segment tree over remaining capacities finds that window.  Each task packs its
own documents in blocks of a bounded number of tokens, so nothing is shuffled and memory stays level.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapdelta.llm.bpe import WORDS, Codec

WINDOW = 2048
BLOCK_TOKENS = 1 << 23
PIECES = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"


class OpenWindows:
    """Open windows by remaining capacity; a segment tree counts them."""

    def __init__(self, size: int) -> None:
        self.leaves = 1 << size.bit_length()
        self.counts = [0] * (2 * self.leaves)
        self.windows: list[list[int]] = [[] for _ in range(self.leaves)]

    def add(self, room: int, window: int) -> None:
        self.windows[room].append(window)
        self._count(room, 1)

    def _count(self, room: int, change: int) -> None:
        node = room + self.leaves
        while node:
            self.counts[node] += change
            node >>= 1

    def tightest(self, need: int) -> tuple[int, int] | None:
        """Take out the window with the least room of at least ``need``: (window, room)."""
        node = need + self.leaves
        while not self.counts[node]:
            while node & 1:
                node >>= 1
            if node <= 1:
                return None
            node += 1
            if node & (node - 1) == 0:  # past the last leaf of this level
                return None
        while node < self.leaves:
            node = 2 * node if self.counts[2 * node] else 2 * node + 1
        room = node - self.leaves
        self._count(room, -1)
        return self.windows[room].pop(), room


def best_fit_decreasing(lengths: list[int], window: int) -> list[tuple[int, int]]:
    """The window and offset of each piece; no piece is longer than ``window``."""
    places, opened, free = [(0, 0)] * len(lengths), 0, OpenWindows(window)
    for i in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        at, room = free.tightest(lengths[i]) or (opened, window)
        opened += at == opened
        places[i] = (at, window - room)
        if room > lengths[i]:
            free.add(room - lengths[i], at)
    return places


@lru_cache(maxsize=2)
def encoding(spec: str) -> tiktoken.Encoding:
    """A fast encoder with the vocabulary of a tokenizer's JSON text; ids are in order of merging."""
    codec = Codec(json.loads(spec))
    ranks = {token: i for i, token in codec.bytes_of.items() if i not in codec.special.values()}
    return tiktoken.Encoding("windows", pat_str=WORDS, mergeable_ranks=ranks, special_tokens=codec.special)


def pack_documents(docs: DataFrame, tokenizer_file: str, end_id: int, window: int = WINDOW) -> DataFrame:
    """Put the tokens of all documents, each closed by ``end_id``, into sequences of at most ``window``.

    Returns one row per piece: doc_id, start (the document's tokens before it), length, ids (little-endian 32-bit
    numbers), doc_tokens, sequence_id and offset in the sequence.  A null text counts as empty, so the document
    is its end token alone.  Repeated rows are packed each.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        spec = docs.sparkSession.sparkContext.broadcast(file.read())
    names = [x.split()[0] for x in PIECES.split(", ")]

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, first = encoding(spec.value), TaskContext.get().partitionId() << 32
        block: list[tuple[int | None, int, int, bytes, int]] = []
        held = 0

        def flush() -> Iterator[pa.RecordBatch]:
            nonlocal first, held
            places = best_fit_decreasing([piece[2] for piece in block], window)
            rows = [(*piece, first + at, offset) for piece, (at, offset) in zip(block, places)]
            yield pa.RecordBatch.from_pydict({name: list(column) for name, column in zip(names, zip(*rows))},
                                             schema=pa.schema([(n, pa.binary() if n == "ids" else pa.int64()) for n in names]))
            first += max((at for at, _ in places), default=-1) + 1
            held = 0
            block.clear()

        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                ids = np.array([*own.encode(text.as_py(), allowed_special="all"), end_id], dtype="<u4")
                block.extend((doc_id, at, min(window, len(ids) - at), ids[at:at + window].tobytes(), len(ids))
                             for at in range(0, len(ids), window))
                held += len(ids)
                if held >= BLOCK_TOKENS:
                    yield from flush()
        if block:
            yield from flush()

    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).mapInArrow(pack, PIECES)
