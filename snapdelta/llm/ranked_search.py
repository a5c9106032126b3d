"""Ranked lexical search: the documents that score highest for each of a set of queries, exactly.

Documents are searched in segments of bounded size.  In a segment each term has a posting list, cut into blocks of
similar documents.  A block's summary holds, for every term, the greatest impact that the term has in any of its
documents, so weighing the summary by a query gives a score that no document of the block exceeds.  A block is skipped
only if that bound is below the score that a document needs by now, and a whole list only if its term and all weaker
ones together stay below it.  Skipping thus saves work and never changes a result.

Scores are whole numbers.  With N documents that have a term, L terms in all of them, n in one of them, df documents
that hold a term and tf places of it in a document, its weight is floor(1000 ln((2N + 2) / (2df + 1))) and its impact
10^9 tf div (1000 tf + 8m), where m = 25 + 75nN div L.
"""

from __future__ import annotations

import heapq
import math
from collections import Counter
from collections.abc import Iterator
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from snapdelta.llm.staging import stage

QUERY_BYTES_AT_ONCE = 1 << 20
COLUMNS = 4096
SEGMENT_DOCS = 4096
BLOCK_DOCS = 128
SKETCH = 32
# Only A to Z change case; every other ASCII character except digits and letters separates terms.
FOLDED = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in bytes(range(256)).lower())


def terms_of(text: bytes) -> list[bytes]:
    """The terms of a text in UTF-8, in order."""
    return text.translate(FOLDED).split()


class Query(NamedTuple):
    """The columns of a query's terms in its group, and the weight of each times its repeats."""

    number: int
    columns: np.ndarray
    factors: np.ndarray


class Group(NamedTuple):
    """Queries that are searched together, and the column of each term (-1: in none of them)."""

    column_of: np.ndarray
    width: int
    queries: list[Query]


class Best:
    """The highest scores of a query so far; of equal ones the smaller document id counts, and a null id comes last."""

    def __init__(self, k: int) -> None:
        self.k, self.found = k, []

    @property
    def needed(self) -> int:
        """The least score that can still enter."""
        return -self.found[-1][0] if len(self.found) == self.k else 1

    def offer(self, scores: np.ndarray, ids: list) -> None:
        new = [(-int(score), doc_id is None, doc_id or 0) for score, doc_id in zip(scores, ids)]
        self.found = heapq.nsmallest(self.k, self.found + new)


class Segment:
    """The impacts of a group's terms in some documents, with posting lists that are cut into blocks when first used."""

    def __init__(self, ids: list, rows: np.ndarray, columns: np.ndarray, impacts: np.ndarray, width: int) -> None:
        self.ids = ids
        self.impacts = np.zeros((len(ids), width), np.int32)
        self.impacts[rows, columns] = impacts
        self.greatest = self.impacts.max(axis=0).astype(np.int64)
        order = np.argsort(columns, kind="stable")
        self.postings = np.split(rows[order], np.searchsorted(columns[order], np.arange(1, width)))
        directions = np.random.default_rng(0).standard_normal((width, SKETCH), np.float32)
        self.sketches = self.impacts.astype(np.float32) @ directions
        self.lists: dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]] = {}

    def blocks(self, column: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """A term's posting list by block, where each block starts, and the blocks' summaries."""
        if column not in self.lists:
            docs = self.postings[column]
            pivots = self.sketches[docs[::BLOCK_DOCS]]
            nearest = np.argmax(self.sketches[docs] @ pivots.T, axis=1)
            order = np.argsort(nearest, kind="stable")
            starts = np.flatnonzero(np.diff(nearest[order], prepend=-1))
            self.lists[column] = docs[order], starts, np.maximum.reduceat(self.impacts[docs[order]], starts, axis=0)
        return self.lists[column]

    def search(self, query: Query, best: Best) -> None:
        """Offer every document of the segment that can be among the best of the query."""
        most = self.greatest[query.columns] * query.factors
        order = np.argsort(-most, kind="stable")
        reachable = np.cumsum(most[order][::-1])[::-1]  # by documents whose strongest term of the query comes here or later
        scored = np.zeros(len(self.ids), bool)
        for column, bound in zip(query.columns[order], reachable):
            if bound < best.needed or not len(self.postings[column]):
                break
            docs, starts, summaries = self.blocks(column)
            within = summaries[:, query.columns] @ query.factors >= best.needed
            docs = docs[np.repeat(within, np.diff(starts, append=len(docs)))]
            docs = docs[~scored[docs]]
            scored[docs] = True
            scores = self.impacts[np.ix_(docs, query.columns)] @ query.factors
            enough = scores >= best.needed
            best.offer(scores[enough], [self.ids[d] for d in docs[enough]])


def index_documents(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """For every document doc_id, n (how many terms it has), and the numbers and counts of those in ``vocabulary``."""
    known = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number_of = known.value.get
        for batch in batches:
            sizes, terms, counts = [], [], []
            for text in batch["text"]:
                found = terms_of(text.as_py() or b"")
                held = Counter(map(number_of, found))
                held.pop(None, None)
                sizes.append(len(found))
                terms.append(list(held))
                counts.append(list(held.values()))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(sizes, pa.int64()), pa.array(terms, pa.list_(pa.int32())), pa.array(counts, pa.list_(pa.int32()))],
                ["doc_id", "n", "terms", "counts"])

    return docs.select("doc_id", F.col("text").cast("binary").alias("text")).mapInArrow(
        index, "doc_id long, n long, terms array<int>, counts array<int>")


def group_queries(wanted: list[Counter], weights: np.ndarray) -> list[Group]:
    """Queries in groups of at most ``COLUMNS`` different terms (or one query); terms without a weight are left out."""
    groups, column_of, queries = [], {}, []

    def close() -> None:
        if queries:
            columns = np.full(len(weights), -1, np.int32)
            columns[list(column_of)] = list(column_of.values())
            groups.append(Group(columns, len(column_of), list(queries)))

    for number, terms in enumerate(wanted):
        terms = {t: times for t, times in terms.items() if weights[t] > 0}
        if len(column_of.keys() | terms.keys()) > COLUMNS:
            close()
            column_of, queries = {}, []
        if terms:
            columns = [column_of.setdefault(t, len(column_of)) for t in terms]
            factors = [int(weights[t]) * times for t, times in terms.items()]
            queries.append(Query(number, np.array(columns), np.array(factors, np.int64)))
    close()
    return groups


def search_index(index: DataFrame, groups: list[Group], n_docs: int, n_terms: int, k: int) -> DataFrame:
    """The ``k`` best documents of every query in each part of the index: query, doc_id and score."""
    shared = index.sparkSession.sparkContext.broadcast(groups)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = {query.number: Best(k) for group in shared.value for query in group.queries}
        pieces = (batch.slice(start, SEGMENT_DOCS) for batch in batches for start in range(0, batch.num_rows, SEGMENT_DOCS))
        for piece in pieces:
            terms, counts = (piece[name].flatten().to_numpy().astype(np.int64) for name in ("terms", "counts"))
            rows = np.repeat(np.arange(piece.num_rows), piece["terms"].value_lengths().to_numpy())
            middle = np.array([25 + 75 * n * n_docs // n_terms for n in piece["n"].to_pylist()], np.int64)
            impacts = 1_000_000_000 * counts // (1000 * counts + 8 * middle[rows])
            ids = piece["doc_id"].to_pylist()
            for group in shared.value:
                columns = group.column_of[terms]
                held = columns >= 0
                segment = Segment(ids, rows[held], columns[held], impacts[held], group.width)
                for query in group.queries:
                    segment.search(query, best[query.number])
        found = [(number, None if no_id else doc_id, -score) for number, b in best.items() for score, no_id, doc_id in b.found]
        columns = zip(*found) if found else ([], [], [])
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int32(), pa.int64(), pa.int64()))],
                                         ["query", "doc_id", "score"])

    return index.mapInArrow(search, "query int, doc_id long, score long")


def search_documents(docs: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` documents that score highest for each query: item_id, rank (from 1), doc_id and score.

    ``docs`` has doc_id and text, ``queries`` item_id and text.  Documents that share no weighty term with a query are
    not listed, so a query may have fewer than ``k`` rows, or none if its text is null or empty.  Equal scores are
    ranked by doc_id, null ids last.  Each row of ``docs`` is a document, repeated ones too; a repeated row of
    ``queries`` counts once, and different texts of one item_id are ranked apart.  An empty table gives no rows.

    Queries are taken in parts of about ``QUERY_BYTES_AT_ONCE`` bytes, each of which reads all documents once.
    """
    spark = docs.sparkSession
    queries = queries.select("item_id", "text").where("text is not null").distinct()
    size = queries.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = size // QUERY_BYTES_AT_ONCE + 1
    kind = queries.schema["item_id"].dataType
    results = spark.createDataFrame([], f"item_id {kind.simpleString()}, rank int, doc_id long, score long")
    for part in range(parts):
        asked = queries.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part).orderBy("item_id", "text").collect()
        found = search_part(docs, [(row["item_id"], row["text"]) for row in asked], k)
        if found is not None:
            named = spark.createDataFrame([(i, row["item_id"]) for i, row in enumerate(asked)], f"query int, item_id {kind.simpleString()}")
            results = results.union(found.join(named, "query").select("item_id", "rank", "doc_id", "score"))
    return results


def search_part(docs: DataFrame, asked: list[tuple[Any, str]], k: int) -> DataFrame | None:
    """The best documents of some queries by their number in ``asked``: query, rank, doc_id and score."""
    vocabulary: dict[bytes, int] = {}
    wanted = [Counter(vocabulary.setdefault(t, len(vocabulary)) for t in terms_of(text.encode())) for _, text in asked]
    if not vocabulary:
        return None
    index = stage(index_documents(docs, vocabulary), "search-index")
    n_docs, n_terms = index.agg(F.count_if(F.col("n") > 0), F.sum("n")).first()
    if not n_docs:
        return None
    weights = np.zeros(len(vocabulary), np.int64)
    for term, df in index.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        weights[term] = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1)))
    found = search_index(index, group_queries(wanted, weights), n_docs, n_terms, k)
    ranks = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    return found.withColumn("rank", F.row_number().over(ranks)).where(F.col("rank") <= k)
