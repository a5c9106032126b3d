"""Language identification with error-correcting output codes.

Every language gets a codeword of bits.  One linear classifier for each bit, over hashed runs of three letters,
tells the languages with a one from those with a zero.  A text takes the language whose codeword its bits
are nearest to, where every bit's loss counts by how well that bit separates the languages.  A text is
marked ambiguous when a second codeword is almost as near.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import product

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

FEATURES = 1 << 14
CHUNK = 1 << 20
SAMPLE_PER_LANGUAGE = 2000
DRAWS = 1 << 40
AMBIGUOUS_GAP = 0.1
UNDETERMINED = "und"
LETTERS_ONLY = bytes(c if chr(c).isalpha() or c > 127 else 32 for c in range(256))


def trigrams(text: str) -> Iterator[np.ndarray]:
    """Feature numbers of all runs of three bytes in the lower-cased text, in bounded pieces."""
    data = np.frombuffer(f" {text.lower()} ".encode("utf-8", "replace").translate(LETTERS_ONLY), dtype=np.uint8)
    for at in range(0, len(data) - 2, CHUNK):
        part = data[at:at + CHUNK + 2].astype(np.uint32)
        yield (part[:-2] * 40503 ^ part[1:-1] * 2654435 ^ part[2:] * 97) % FEATURES


def codewords(languages: int) -> np.ndarray:
    """A row of +1 and -1 for each language; every split of up to six languages, else drawn ones."""
    if languages <= 6:
        splits = [(1, *rest) for rest in product((1, -1), repeat=max(languages - 1, 0)) if -1 in rest]
        return np.array(splits, dtype=np.float64).reshape(-1, languages).T
    drawn = np.random.default_rng(0).choice([1.0, -1.0], size=(64, languages, 10 * int(np.ceil(np.log2(languages)))))
    return max(drawn, key=lambda code: -np.max(code @ code.T - 1e9 * np.eye(languages)))


@dataclass
class LanguageModel:
    """Bit classifiers (``weights``: features x bits), the codewords and each bit's say."""

    languages: list[str]
    codes: np.ndarray
    weights: np.ndarray
    scale: np.ndarray
    say: np.ndarray

    def predict(self, text: str | None) -> tuple[str, float, bool]:
        """The language, its share of the belief (0 to 1), and whether another one is almost as near."""
        if not self.languages or text is None or not any(map(str.isalpha, text)):
            return UNDETERMINED, 0.0, False
        total, count = np.zeros(self.weights.shape[1]), 0
        for features in trigrams(text):
            total += self.weights[features].sum(axis=0)
            count += len(features)
        losses = np.exp(-self.codes * (total / count / self.scale)) @ self.say
        order = np.argsort(losses, kind="stable")
        belief = np.exp(losses[order[0]] - losses)
        close = len(order) > 1 and losses[order[1]] - losses[order[0]] < AMBIGUOUS_GAP
        return self.languages[order[0]], float(1 / belief.sum()), bool(close)


def fit(labelled: DataFrame, per_language: int = SAMPLE_PER_LANGUAGE) -> LanguageModel:
    """Learn from at most ``per_language`` different texts of each language, chosen by a hash of ``text`` and ``lang``.

    No other column has a say, so the same texts always give the same model.  Rows without text or language teach nothing; without any others, every text is undetermined.
    """
    known = labelled.where("text is not null and lang is not null").select("lang", "text", F.xxhash64("text", "lang").alias("row"))
    # Each language first shrinks to about twice the sample where its rows lie, so that no task gets all of them.
    cuts = {lang: min(DRAWS, 2 * per_language * DRAWS // rows + 1) for lang, rows in known.groupBy("lang").agg(F.count_distinct("row")).collect()}
    if cuts:
        cut = F.create_map(*[F.lit(x) for pair in cuts.items() for x in pair])[F.col("lang")]
        known = known.where(F.pmod("row", F.lit(DRAWS)) < cut)
    known = known.dropDuplicates(["lang", "row"])
    number = F.row_number().over(Window.partitionBy("lang").orderBy("row"))
    sample = known.withColumn("number", number).where(F.col("number") <= per_language).select("lang", "text")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang, text in zip(batch["lang"].to_pylist(), batch["text"]):
                for features in trigrams(text.as_py()):
                    sums[lang] = sums.get(lang, 0) + np.bincount(features, minlength=FEATURES)
        packed = [v.astype("<i8").tobytes() for v in sums.values()]
        yield pa.RecordBatch.from_arrays([pa.array(list(sums), pa.string()), pa.array(packed, pa.binary())], ["lang", "counts"])

    counts: dict[str, np.ndarray] = {}
    for lang, data in sample.mapInArrow(count, "lang string, counts binary").collect():
        counts[lang] = counts.get(lang, 0) + np.frombuffer(data, dtype="<i8")
    languages = sorted(counts)
    if not languages:
        return LanguageModel([], *[np.zeros((0, 0))] * 2, *[np.zeros(0)] * 2)
    shares = np.array([(counts[x] + 0.5) / (counts[x] + 0.5).sum() for x in languages])
    codes = codewords(len(languages))
    ones, zeros = [np.maximum(codes * sign, 0) for sign in (1, -1)]
    weights = (np.log(ones.T @ shares / ones.sum(axis=0)[:, None]) - np.log(zeros.T @ shares / zeros.sum(axis=0)[:, None])).T
    margins = codes * (shares @ weights)  # of a typical text of each language, positive when right
    scale = np.maximum(np.abs(margins).mean(axis=0), 1e-9)
    say = np.maximum(margins.min(axis=0) / scale, 0.05)
    return LanguageModel(languages, codes, weights, scale, say / max(say.sum(), 1e-9) * len(languages))


def language_of(text: Column, model: LanguageModel) -> Column:
    """A struct of lang_pred, score and ambiguous for every whole text; texts without letters are undetermined."""
    @F.pandas_udf("lang_pred string, score double, ambiguous boolean")
    def predict(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([model.predict(x) for x in texts], columns=["lang_pred", "score", "ambiguous"])

    return predict(text)
