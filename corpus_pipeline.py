"""A training corpus from raw documents: one stage after the other, each over all that the last one kept.

Every stage is a function of (spark, docs, root) that returns a DataFrame.  All but the last return documents with
the columns that they came with.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapdelta.llm.exact_dedup import drop_exact_copies
from snapdelta.llm.language import UNDETERMINED, fit, language_of
from snapdelta.llm.near_duplicates import drop_near_copies
from snapdelta.llm.packing import pack_documents
from snapdelta.llm.personal_data import mask_personal_data
from snapdelta.llm.queries import default_tokenizer
from snapdelta.llm.staging import stage


def identify_language(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep documents with a recognisable language; texts that are null or have no letters go.

    Where no document is labelled, there is no language to compare with, and every text with letters stays.
    """
    model = fit(docs)
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    return docs.where(language_of(F.col("text"), model)["lang_pred"] != UNDETERMINED)


def drop_exact(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group of equal texts."""
    return drop_exact_copies(docs)


def drop_near(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each class of near copies."""
    return drop_near_copies(docs)


def mask_personal(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Replace personal data in every text by its kind; the length of the text follows."""
    masked = mask_personal_data(docs)
    return masked.withColumn("n_chars", F.char_length("text").cast("long")) if "n_chars" in masked.columns else masked


def pack(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Training windows of 2,048 tokens."""
    return pack_documents(docs, default_tokenizer(), end_id=1)


STAGES = [
    ("language", identify_language),
    ("exact_copies", drop_exact),
    ("near_copies", drop_near),
    ("personal_data", mask_personal),
    ("windows", pack),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents below ``root``; each one's result is stored before the next reads it."""
    docs = spark.read.parquet(f"{root.rstrip('/')}/documents.parquet")
    for name, function in STAGES:
        docs = stage(function(spark, docs, root), name)
    return docs
