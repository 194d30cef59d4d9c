"""Toxicity scores from the nearest labelled examples.

Examples and texts are TF-IDF vectors over all their words, each word weighted by how well it
tells toxic from harmless examples; none is left out, so the insults of a small language count beside
those of a large one. An inverted index gives the exact cosine of a text with every example.
The nearest examples vote, closer ones with more weight, and are returned as evidence.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablelens.llm.text import WORD
from tablelens.session import cut_lineage, ship_package

#: Labelled texts that become examples, chosen by a hash of their id.
MAX_EXAMPLES = 20_000
NEIGHBOURS = 15
#: Words in more than this share of the examples are held as dense columns.
COMMON = 0.08
BLOCK = 64
_TEXTS = 256


def words_of(text: bytes | None) -> list[bytes]:
    return WORD.findall((text or b"").lower())


def count_terms(text: bytes | None, terms: dict[bytes, int]) -> np.ndarray:
    """Rows (term number, count) for the words of a whole text that some example holds."""
    found = [(terms[w], n) for w, n in Counter(words_of(text)).items() if w in terms]
    return np.array(found, np.int64).reshape(-1, 2)


class Postings:
    """For each term, the examples that hold it and its weight in their vectors.

    Terms of many examples are columns of a dense array instead, which a matrix product reads faster.
    """

    def __init__(self, row: np.ndarray, term: np.ndarray, weight: np.ndarray, n_rows: int, n_terms: int):
        order = np.argsort(term, kind="stable")
        self.rows, self.weights = row[order].astype(np.min_scalar_type(n_rows)), weight[order].astype(np.float32)
        self.size, self.n_rows = np.bincount(term, minlength=n_terms).astype(np.int32), n_rows
        self._spread()

    def _spread(self):
        self.begin = np.cumsum(self.size) - self.size
        common = np.flatnonzero(self.size > COMMON * self.n_rows)
        self.column = np.full(len(self.size), -1)
        self.column[common] = np.arange(len(common))
        self.dense = np.zeros((len(common), -(-self.n_rows // BLOCK) * BLOCK), np.float32)
        for own, a, n in zip(self.dense, self.begin[common], self.size[common]):
            own[self.rows[a: a + n]] = self.weights[a: a + n]

    def __getstate__(self):
        """Only the lists travel to the tasks, which spread the common terms again."""
        return self.rows, self.weights, self.size, self.n_rows

    def __setstate__(self, state):
        self.rows, self.weights, self.size, self.n_rows = state
        self._spread()

    def cosines(self, vectors: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
        """The cosine of each (terms, weights) vector with each example; a few columns of 0 follow."""
        dense = np.zeros((len(vectors), len(self.dense)), np.float32)
        for own, (at, weight) in zip(dense, vectors):
            column = self.column[at]
            own[column[column >= 0]] = weight[column >= 0]
        out = dense @ self.dense
        for own, (at, weight) in zip(out, vectors):
            rare = self.column[at] < 0
            at, weight = at[rare], weight[rare]
            size = self.size[at]
            place = np.repeat(self.begin[at] - np.cumsum(size) + size, size) + np.arange(size.sum())
            own += np.bincount(self.rows[place], np.repeat(weight, size) * self.weights[place], len(own))
        return out


@dataclass
class ToxicityIndex:
    """Unit vectors of examples as posting lists; an array with a row per example is turned into these."""

    terms: dict[bytes, int]
    importance: np.ndarray
    vectors: Postings | np.ndarray
    toxic: np.ndarray
    ids: np.ndarray
    prior: float

    def __post_init__(self):
        if isinstance(self.vectors, np.ndarray):
            held = np.nonzero(self.vectors)
            self.vectors = Postings(*held, self.vectors[held], *self.vectors.shape)

    def weigh(self, counts) -> tuple[np.ndarray, np.ndarray]:
        """The terms of a text and their weights in its unit vector."""
        at, n = np.asarray(counts).T
        weight = (1 + np.log(n)) * self.importance[at]
        return at, (weight / np.linalg.norm(weight)).astype(np.float32)

    def nearest(self, counts, k: int = NEIGHBOURS) -> tuple[np.ndarray, np.ndarray]:
        """Rows and cosines of the ``k`` nearest examples that share a term, nearest first."""
        return next(self.nearest_of_each([counts], k))

    def nearest_of_each(self, texts: list, k: int = NEIGHBOURS) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for cosines in self.vectors.cosines([self.weigh(counts) for counts in texts]):
            # The k best blocks hold k examples at least as near as the least of their maxima.
            best = cosines.reshape(-1, BLOCK).max(1)
            least = np.partition(best, -k)[-k] if len(best) > k else 0
            rows = np.flatnonzero((cosines >= least - 1e-5) & (cosines > 0))
            own = cosines[rows].round(6)  # equal vectors may differ by rounding
            order = np.lexsort((rows, -own))[:k]
            yield rows[order], own[order]

    def score(self, texts: list) -> list[tuple[float, list[int]]]:
        """For each text's term counts, the distance-weighted share of toxic neighbours, and their ids."""
        out = [(self.prior, [])] * len(texts)
        known = [i for i, counts in enumerate(texts) if len(counts)]
        for at in range(0, len(known), _TEXTS):
            part = known[at: at + _TEXTS]
            for i, (rows, cosines) in zip(part, self.nearest_of_each([texts[i] for i in part])):
                if len(rows):
                    vote = 1 / (1.1 - cosines.astype(float))
                    out[i] = (float(np.clip(vote @ self.toxic[rows] / vote.sum(), 0, 1)), self.ids[rows].tolist())
        return out


def _term_totals(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many examples of a batch hold each term, and how many of these are toxic."""
    for batch in batches:
        seen, hits = Counter(), Counter()
        for toxic, text in zip(batch.column(1).to_pylist(), batch.column(2)):
            terms = set(words_of(text.as_py()))
            seen.update(terms)
            if toxic:
                hits.update(terms)
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(seen), pa.binary()), pa.array(list(seen.values()), pa.int64()),
             pa.array([hits[t] for t in seen], pa.int64())], ["term", "seen", "hits"])


def _document_totals(batches: Iterable[pa.RecordBatch], terms: dict[bytes, int]) -> Iterator[pa.RecordBatch]:
    """How many documents hold each term."""
    held = Counter()
    for batch in batches:
        for text in batch.column(0):
            held.update(filter(terms.__contains__, set(words_of(text.as_py()))))
    yield pa.RecordBatch.from_arrays([pa.array([terms[t] for t in held], pa.int32()),
                                      pa.array(list(held.values()), pa.int64())], ["term", "held"])


def _vectors(batches: Iterable[pa.RecordBatch], terms: dict[bytes, int]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts = [count_terms(t.as_py(), terms) for t in batch.column(2)]
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), batch.column(1), pa.array([c[:, 0] for c in counts], pa.list_(pa.int32())),
             pa.array([c[:, 1] for c in counts], pa.list_(pa.int32()))], ["id", "toxic", "terms", "counts"])


def fit_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 label_col: str = "toxic", *, max_examples: int = MAX_EXAMPLES) -> ToxicityIndex:
    """Index up to ``max_examples`` whole texts that ``labels`` marks toxic (1) or not (0).

    How rare a word is, all of ``docs`` tell. Null labels, and labels without
    a document, teach nothing; equal texts teach once. Without any example every text scores 0.5.
    """
    ship_package(docs.sparkSession)
    chosen = (labels.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("int").alias("toxic"))
              .where("toxic is not null and id is not null")
              .orderBy(F.xxhash64("id"), "id", "toxic").limit(max_examples))
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("binary").alias("text"))
    examples = cut_lineage(texts.join(F.broadcast(chosen), "id")  # max_examples rows
                           .select("id", "toxic", "text").dropDuplicates(["text"]))
    size = examples.agg(F.count(F.lit(1)), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    n, bad = float(size[0]), float(size[1])
    if not n:
        return ToxicityIndex({}, np.zeros(0), np.zeros((0, 0), np.float32), np.zeros(0), np.zeros(0), 0.5)
    found = (examples.mapInArrow(_term_totals, "term binary, seen long, hits long").groupBy("term")
             .agg(F.sum("seen").alias("seen"), F.sum("hits").alias("hits")).orderBy("term").toArrow())
    terms = {t: i for i, t in enumerate(found["term"].to_pylist())}
    seen, hits = (found[c].to_numpy().astype(float) for c in ("seen", "hits"))
    shared = docs.sparkSession.sparkContext.broadcast(terms)
    totals = (texts.select("text").mapInArrow(lambda b: _document_totals(b, shared.value), "term int, held long")
              .groupBy("term").agg(F.sum("held").alias("held")).toArrow())
    held = np.zeros(len(terms))
    held[totals["term"].to_numpy()] = totals["held"].to_numpy()
    # The squared correlation of a word with the label; no word's is 0, so that each counts.
    spread = np.maximum(seen * (n - seen) * bad * (n - bad), 1)
    importance = np.log((1 + docs.count()) / held) * ((hits * n - seen * bad) ** 2 / spread + 1 / n ** 2)
    rows = examples.mapInArrow(lambda b: _vectors(b, shared.value),
                               "id long, toxic int, terms array<int>, counts array<int>").toArrow().combine_chunks()
    ids, toxic = rows["id"].to_numpy(), rows["toxic"].to_numpy().astype(float)
    size = rows["terms"].combine_chunks().value_lengths().to_numpy()
    empty = size == 0
    prior = (toxic[empty].sum() + bad / n) / (empty.sum() + 1)
    order = np.argsort(ids, kind="stable")
    row = np.repeat(np.argsort(order), size)
    term, counts = (rows[c].combine_chunks().flatten().to_numpy() for c in ("terms", "counts"))
    weight = (1 + np.log(counts)) * importance[term]
    weight /= np.sqrt(np.bincount(row, weight ** 2, len(ids)))[row]
    return ToxicityIndex(terms, importance, Postings(row, term, weight, len(ids), len(terms)), toxic[order], ids[order],
                         float(prior))


def toxicity(docs: DataFrame, index: ToxicityIndex, text: Column) -> Column:
    """A struct column (score, evidence) for ``text``: 0 to 1, and the nearest examples' ids.

    A text without a word of the examples, a null or empty one too, has no
    neighbour and scores the share of toxic examples among those without words.
    """
    spark = docs.sparkSession
    ship_package(spark)
    shared = spark.sparkContext.broadcast(index)

    @F.pandas_udf("score double, evidence array<long>")
    def score(texts: pd.Series) -> pd.DataFrame:
        model = shared.value
        found = []
        for at in range(0, len(texts), _TEXTS):
            found += model.score([count_terms(t, model.terms) for t in texts.iloc[at: at + _TEXTS]])
        return pd.DataFrame(found, columns=["score", "evidence"])

    return score(text.cast("binary"))
