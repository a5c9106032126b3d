"""Each operator over the ``documents`` table stored below a root folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapdelta.llm.bpe import decode_documents, encode_documents
from snapdelta.llm.exact_dedup import find_copies
from snapdelta.llm.fingerprints import edit_fingerprints
from snapdelta.llm.language import fit, language_of
from snapdelta.llm.licenses import scan
from snapdelta.llm.near_duplicates import find_near_copies
from snapdelta.llm.packing import pack_documents
from snapdelta.llm.personal_data import KINDS, find_personal_data
from snapdelta.llm.ranked_search import search_documents
from snapdelta.llm.sharding import shard_documents
from snapdelta.llm.template_lines import drop_template_lines
from snapdelta.llm.token_alignment import align_documents, vocabulary_files
from snapdelta.llm.warc import read_archives, write_archives
from snapdelta.session import scratch_path
from snapdelta.sources.tables import read_table

# The pages don't say when they were captured, and archives must state a time.
CAPTURED = "2025-01-01T00:00:00Z"


def default_tokenizer() -> str:
    """The byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def documents(spark: SparkSession, root: str) -> DataFrame:
    """The stored documents."""
    return read_table(spark, root, "documents")


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """All documents in 16 shards of nearly equal bytes, equal texts together."""
    return shard_documents(documents(spark, root)).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def document_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprints of all documents and of their edited texts."""
    return edit_fingerprints(documents(spark, root))


def exact_copies(spark: SparkSession, root: str) -> DataFrame:
    """For every document, which of its exact copies stays."""
    return find_copies(documents(spark, root)).drop("row")


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The predicted language of every document; a quarter of them, chosen by id, never teaches the model."""
    docs = documents(spark, root).withColumn(
        "held_out", F.pmod(F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), F.lit(4)) == 2)
    model = fit(docs.where("not held_out"))
    return docs.select("doc_id", "held_out", language_of(F.col("text"), model).alias("found")).select("doc_id", "held_out", "found.*")


def document_tokens(spark: SparkSession, root: str, tokenizer_file: str | None = None) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    path = tokenizer_file or default_tokenizer()
    tokens = decode_documents(encode_documents(documents(spark, root), path), path)
    return tokens.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(F.array_join("ids", ","), 256).alias("ids_sha256"),
                         F.sha2("decoded", 256).alias("decoded_sha256"))


def training_windows(spark: SparkSession, root: str, tokenizer_file: str | None = None) -> DataFrame:
    """Where each piece of every document lies in windows of 2,048 tokens."""
    pieces = pack_documents(documents(spark, root), tokenizer_file or default_tokenizer(), end_id=1)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def document_licenses(spark: SparkSession, root: str) -> DataFrame:
    """Licences named or stated in every document."""
    return documents(spark, root).select("doc_id", scan(F.col("text")).alias("found")).select("doc_id", "found.*")


def repeated_lines(spark: SparkSession, root: str) -> DataFrame:
    """All documents without the lines whose template an earlier document has."""
    return drop_template_lines(documents(spark, root))


def personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in every document, counted by kind and listed as kind:start:end."""
    found = find_personal_data(documents(spark, root))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.lit(KINDS)[s["kind"]], s["start"], s["end"])), ",")
    kinds = F.transform("base_spans", lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, k))).cast("long").alias(f"n_{kind}") for k, kind in enumerate(KINDS)]
    return found.select("doc_id", *counts, F.sha2(listed("base_spans"), 256).alias("base_sha256"), listed("spans").alias("spans"))


def near_copies(spark: SparkSession, root: str) -> DataFrame:
    """The class of near copies that each document belongs to, and how many documents are similar to it."""
    return find_near_copies(documents(spark, root)).select("doc_id", "class_id", "links", "kept")


def benchmark_search(spark: SparkSession, root: str) -> DataFrame:
    """The ten documents that score highest for each benchmark item."""
    return search_documents(documents(spark, root), read_table(spark, root, "benchmark"))


def aligned_tokens(spark: SparkSession, root: str, tokenizer_folder: str | None = None) -> DataFrame:
    """How the tokens of two vocabularies align in every document."""
    return align_documents(documents(spark, root), *vocabulary_files(tokenizer_folder or os.environ["TOKENIZER_DIR"]))


def archived_pages(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Write all pages as web archives, below ``out_dir`` or the session's shared folder, and return what they hold."""
    pages = read_table(spark, root, "pages").select(F.col("page_id").alias("key"), F.col("url").alias("target"), F.col("html").cast("binary").alias("payload"))
    folder = out_dir or scratch_path(spark, "archives")
    write_archives(pages, folder, CAPTURED)
    return read_archives(spark, folder).select(F.col("key").alias("page_id"), "payload_bytes", "payload_digest", F.col("type").alias("record_type"), "refers_to")
