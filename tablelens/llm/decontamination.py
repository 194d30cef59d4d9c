"""Benchmark decontamination by winnowing.

Of every window of 13 words, the 7-gram with the smallest hash is its
fingerprint. Equal windows choose equal fingerprints, so joining the
fingerprints of documents and benchmark items finds every shared window.
Each match is then extended to the windows that chose it, which are
compared as a whole. Words never leave the task that read them; only
matches are shuffled.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablelens.llm.text import WORD, Memo
from tablelens.operators.relational import join_lookup
from tablelens.session import cut_lineage, ship_package

WINDOW = 13
GRAM = 7
#: Share of a document's words that makes it contaminated: one in this many.
CONTAMINATED_ONE_IN = 20
_SLICE_WORDS = 500_000
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_FIELDS = ("id long, version long, n_words long, start long, size int, fingerprint long, "
           "windows array<long>")
_SCHEMA = pa.schema([("id", pa.int64()), ("version", pa.int64()), ("n_words", pa.int64()),
                     ("start", pa.int64()), ("size", pa.int32()), ("fingerprint", pa.int64()),
                     ("windows", pa.list_(pa.int64()))])


def _grams(words: np.ndarray, n: int) -> np.ndarray:
    """A hash of every ``n`` consecutive word hashes."""
    size = len(words) - n + 1
    out = np.full(size, n, np.uint64)
    for j in range(n):
        out = out * _MULTIPLIER + words[j: j + size]
        out ^= out >> np.uint64(29)
    return out


def _fingerprints(words: np.ndarray, doc: np.ndarray, size: int, gram: int):
    """Winnow: window starts, a run number for windows with the same chosen gram, hashes.

    ``doc`` holds each word's document; windows don't cross documents.
    """
    if len(words) < size:
        return None
    last = size - gram + 1
    grams, windows = _grams(words, gram), _grams(words, size)
    n = len(windows)
    best, at = grams[:n].copy(), np.zeros(n, np.int64)
    for d in range(1, last):
        take = grams[d: d + n] <= best
        best[take] = grams[d: d + n][take]
        at[take] = d
    inside = np.flatnonzero(doc[:n] == doc[size - 1:])
    if not len(inside):
        return None
    chosen = (at + np.arange(n))[inside]
    first = np.flatnonzero(np.r_[True, chosen[1:] != chosen[:-1]])
    return inside[first], best[inside[first]], np.r_[first, len(inside)], windows[inside]


def _winnow(batches: Iterable[pa.RecordBatch], sizes: list[int]) -> Iterator[pa.RecordBatch]:
    """A row per document with its word count, and a row per fingerprint with its windows."""
    known = Memo(xxhash.xxh3_64_intdigest)

    def rows(ids, versions, texts):
        counts = np.array([len(t) for t in texts])
        n = int(counts.sum())
        words = np.fromiter((known[w] for t in texts for w in t), np.uint64, n)
        doc = np.repeat(np.arange(len(texts)), counts)
        begins = np.cumsum(counts) - counts
        yield pa.RecordBatch.from_arrays(
            [ids, versions, pa.array(counts), *(pa.nulls(len(texts), f.type) for f in list(_SCHEMA)[3:])],
            schema=_SCHEMA)
        for size in sizes:
            found = _fingerprints(words, doc, size, min(GRAM, size) if size == WINDOW else size)
            if found:
                start, mark, offsets, windows = found
                owner = doc[start]
                yield pa.RecordBatch.from_arrays(
                    [ids.take(pa.array(owner)), versions.take(pa.array(owner)), pa.nulls(len(start), pa.int64()),
                     pa.array(start - begins[owner]), pa.array(np.full(len(start), size, np.int32)),
                     pa.array(mark.view(np.int64)),
                     pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)),
                                              pa.array(windows.view(np.int64)))], schema=_SCHEMA)

    for batch in batches:
        texts, begin, n = [], 0, 0
        for i, text in enumerate(batch.column(2)):
            texts.append(WORD.findall((text.as_py() or b"").lower()))
            n += len(texts[-1])
            if n >= _SLICE_WORDS or i == batch.num_rows - 1:
                yield from rows(batch.column(0)[begin: i + 1], batch.column(1)[begin: i + 1], texts)
                texts, begin, n = [], i + 1, 0


def find_contamination(docs: DataFrame, items: DataFrame, id_col: str = "doc_id",
                       text_col: str = "text", item_id_col: str = "item_id",
                       item_text_col: str = "text") -> DataFrame:
    """Find the words of documents that repeat 13 consecutive words of a benchmark item.

    Words are runs of letters and digits after lower-casing A-Z. An item
    of fewer than 13 words is one window of its own length. Ids of
    documents are whole numbers.

    Returns one row per document: ``id_col``, ``version`` (hash of its text),
    ``n_words``, ``n_hit`` (words inside a shared window), ``item_ids``
    (sorted strings) and ``contaminated`` (at least one word in 20 is hit).

    * A null or empty text has no words and is clean; an item without words is ignored.
    * Rows that repeat both id and text give one row. A null id stays null.
    * An item without an id marks words, but isn't listed.
    * An empty benchmark leaves every document clean; no documents give no rows.
    """
    ship_package(docs.sparkSession)

    def winnowed(df, own_id, text, sizes):
        return df.select(own_id.cast("long"), F.xxhash64(text), text.cast("binary")).mapInArrow(
            lambda batches: _winnow(batches, sizes), _FIELDS)

    # Items of fewer words than a window; at most 12 lengths.
    item_text = F.col(item_text_col)
    named = items.select(F.col(item_id_col).cast("string").alias("item"), F.xxhash64(item_text).alias("version"),
                         item_text.alias("text"))
    lengths = (named.select(F.lit(0).cast("long").alias("i"), "text").transform(
        lambda d: winnowed(d, F.col("i"), F.col("text"), []))
        .where(F.col("n_words").between(1, WINDOW - 1)).select("version", "n_words").distinct())
    short = cut_lineage(lengths)
    sizes = [WINDOW, *sorted(r[0] for r in short.select("n_words").distinct().collect())]
    marks = (winnowed(named, F.lit(0), F.col("text"), sizes).where("fingerprint is not null")
             .select("version", "size", "fingerprint", F.explode("windows").alias("window"))
             .join(short, "version", "left")
             .where((F.col("size") == WINDOW) | (F.col("size") == F.col("n_words"))))
    known = cut_lineage(marks.join(named.select("version", "item"), "version")
                        .groupBy("fingerprint", "window").agg(F.collect_set("item").alias("items")))

    found = winnowed(docs, F.col(id_col), F.col(text_col), sizes)
    matched = join_lookup(found, known.select("fingerprint", F.lit(True).alias("match")).distinct(),
                          "fingerprint", "left").where("match or n_words is not null")
    extended = matched.select("id", "version", "n_words", "size", "fingerprint",
                              F.posexplode_outer("windows").alias("i", "window"),
                              (F.col("start") + F.col("i")).alias("start"))
    hits = join_lookup(extended, known, ["fingerprint", "window"], "left")
    spans = F.sort_array(F.collect_set(F.when(F.col("items").isNotNull(), F.struct("start", "size"))))
    covered = F.aggregate(
        "spans", F.struct(F.lit(0).cast("long").alias("end"), F.lit(0).cast("long").alias("n")),
        lambda a, s: F.struct(
            F.greatest(a["end"], s["start"] + s["size"]).alias("end"),
            (a["n"] + F.greatest(F.lit(0), s["start"] + s["size"] - F.greatest(a["end"], s["start"])))
            .alias("n")))["n"]
    return (hits.groupBy("id", "version")
            .agg(F.max("n_words").alias("n_words"), spans.alias("spans"),
                 F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("item_ids"))
            .withColumn("n_hit", covered)
            .select(F.col("id").alias(id_col), "version", "n_words", "n_hit", "item_ids",
                    ((F.col("n_hit") > 0) & (F.col("n_hit") * CONTAMINATED_ONE_IN >= F.col("n_words")))
                    .alias("contaminated")))
