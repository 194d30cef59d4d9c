"""Language identification with error-correcting output codes.

Each language gets a codeword of bits. For every bit, a binary classifier
over byte 3-grams says whether a text belongs to the languages with a 1 or
with a 0 there. The text gets the language whose codeword has the least
loss over all bits, each weighted by its classifier's certainty, so that
the others outvote one wrong bit. A near tie is flagged as ambiguous.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablelens.llm.text import wide_hash
from tablelens.session import ship_package

UNDETERMINED = "und"
#: Training texts taken for each language, chosen by a hash of their content.
TEXTS_PER_LANGUAGE = 2000
AMBIGUOUS_BELOW = 0.6
BUCKETS = 1 << 16
_STEP = 1 << 18
_ASCII_LETTER = re.compile(rb"[A-Za-z]")
_LETTER = regex.compile(r"\p{L}")


def gram_buckets(text: bytes) -> Iterator[np.ndarray]:
    """Hashed byte 3-grams of the lower-cased text, in runs of bounded length."""
    data = np.frombuffer(b" " + text.lower() + b" ", np.uint8)
    for at in range(0, len(data) - 2, _STEP):
        b = data[at: at + _STEP + 2].astype(np.uint32)
        gram = b[:-2] | b[1:-1] << np.uint32(8) | b[2:] << np.uint32(16)
        yield (gram * np.uint32(2654435761)) >> np.uint32(16)


def codewords(n: int) -> np.ndarray:
    """A matrix of +1 and -1 with a codeword per language, any two far apart.

    Up to seven languages take every possible split in two; more take
    10 n splits drawn with a fixed seed.
    """
    splits = np.arange(1, 1 << (n - 1)) if n <= 7 else None
    if splits is None:
        bits = np.random.default_rng(7).integers(0, 2, (n, 10 * n))
        bits = bits[:, (bits.sum(0) > 0) & (bits.sum(0) < n)]
    else:
        bits = splits[None, :] >> np.arange(n)[:, None] & 1
    return (2 * bits - 1).astype(np.float32)


@dataclass
class LanguageModel:
    """Languages, their codewords and one column of 3-gram log-odds per code bit."""

    languages: list[str]
    code: np.ndarray
    weights: np.ndarray

    def predict(self, text: bytes | None) -> tuple[str | None, float, bool]:
        """Language, score from 0 to 1, and whether the two best languages nearly tie."""
        if not text or not (_ASCII_LETTER.search(text) or _LETTER.search(text.decode("utf-8", "replace"))):
            return UNDETERMINED, 0.0, False
        if not self.languages:
            return None, 0.0, True
        total, n = np.zeros(self.weights.shape[1]), 0
        for buckets in gram_buckets(text):
            total += self.weights[buckets].sum(0)
            n += len(buckets)
        # The mean log-odds as if over 100 3-grams at most, since neighbours aren't independent.
        margin = total / n * min(n, 100)
        loss = np.logaddexp(0, -self.code * margin).sum(1)
        share = np.exp(loss.min() - loss)
        score = float(1 / share.sum())
        return self.languages[int(loss.argmin())], score, score < AMBIGUOUS_BELOW


def _count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts: dict[str, np.ndarray] = {}
        for lang, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            own = counts.setdefault(lang, np.zeros(BUCKETS))
            for buckets in gram_buckets(text):
                own += np.bincount(buckets, minlength=BUCKETS)
        for lang, own in counts.items():
            seen = np.flatnonzero(own)
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(seen)), pa.array(seen.astype(np.int32)), pa.array(own[seen])],
                ["lang", "bucket", "n"])


def fit_languages(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", *,
                  texts_per_language: int = TEXTS_PER_LANGUAGE) -> LanguageModel:
    """Learn 3-gram log-odds from about ``texts_per_language`` different whole texts of each language.

    Equal texts of a language teach once. Rows with a null text or language teach nothing. With one language or
    none, the model knows just that.
    """
    ship_package(docs.sparkSession)
    labelled = docs.select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text")).where(
        F.col("lang").isNotNull() & F.col("text").isNotNull())
    different = labelled.select("lang", *wide_hash(F.col("text"))).distinct()
    sizes = {r["lang"]: r["count"] for r in different.groupBy("lang").count().collect()}
    if not sizes:
        return LanguageModel([], np.zeros((0, 0)), np.zeros((BUCKETS, 0), np.float32))
    share = F.lit(0.0)
    for lang, n in sizes.items():
        share = F.when(F.col("lang") == lang, min(1.0, texts_per_language / n)).otherwise(share)
    draw = F.shiftrightunsigned(F.xxhash64("text"), 11) / float(1 << 53)
    sample = labelled.where(draw < share).distinct().select("lang", F.col("text").cast("binary"))
    counts = (sample.mapInArrow(_count, "lang string, bucket int, n double")
              .groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas())
    languages = sorted(sizes)
    rates = np.zeros((len(languages), BUCKETS))
    rates[pd.Categorical(counts["lang"], languages).codes, counts["bucket"]] = counts["n"]
    rates = (rates + 0.1) / (rates + 0.1).sum(1, keepdims=True)
    code = codewords(len(languages))
    ones, zeros = (code > 0).T.astype(float), (code < 0).T.astype(float)
    odds = np.log((ones @ rates) / ones.sum(1, keepdims=True)) - np.log(
        (zeros @ rates) / zeros.sum(1, keepdims=True))
    return LanguageModel(languages, code, np.ascontiguousarray(odds.T, np.float32))


def identify_language(docs: DataFrame, model: LanguageModel, text: Column) -> Column:
    """A struct column (lang, score, ambiguous) for ``text`` in ``docs``.

    * ``und`` with score 0 if the text is null or has no letter.
    * A model without languages gives a null language.
    """
    spark = docs.sparkSession
    ship_package(spark)
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("lang string, score double, ambiguous boolean")
    def predict(texts: pd.Series) -> pd.DataFrame:
        found = [shared.value.predict(t) for t in texts]
        return pd.DataFrame(found, columns=["lang", "score", "ambiguous"])

    return predict(text.cast("binary"))
