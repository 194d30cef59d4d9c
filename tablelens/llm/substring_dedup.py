"""Removal of passages that an earlier document already holds.

Windows of 50 bytes are grouped by hashes, from coarse to fine, and a group
is dropped as soon as no other document shares it. The first key of a window
is the smallest 16-byte hash inside it. Neighbouring windows mostly have the
same one, so a single row stands for about 18 windows. The second key is the
whole stretch of such a row. Only stretches that share the first key but not
the second are compared by single windows. What ends in one group is exactly
a repeated window.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablelens.session import ship_package, work_dir

MIN_BYTES = 50
#: Windows in one row at most; six bits hold the number.
STRETCH = 50
_MASK = (1 << 64) - 1
_ODD = 0x9E3779B97F4A7C15
_PIECE = 1 << 20
_BATCH = 1 << 24
_ROWS = 20_000
_NO_ID = (1 << 63) - 1


def _hashes(data: np.ndarray, sizes: tuple[int, ...]) -> list[np.ndarray]:
    """For each size, a hash of every run of so many bytes, joined from runs of powers of two."""
    powers, n, factor = {1: data.astype(np.uint64) + np.uint64(1)}, 1, _ODD
    while 2 * n <= max(sizes):
        h = powers[n]
        m = max(len(h) - n, 0)
        h = h[:m] * np.uint64(factor) + h[n: n + m]
        n, factor = 2 * n, factor * factor & _MASK | 1
        powers[n] = h ^ h >> np.uint64(31)
    out = []
    for size in sizes:
        m, at, h = max(len(data) - size + 1, 0), 0, np.uint64(0)
        for bit in sorted(powers, reverse=True):
            if size & bit:
                h = h * np.uint64(_ODD) + powers[bit][at: at + m]
                h = h ^ h >> np.uint64(29)
                at += bit
        out.append(h)
    return out


def stretches(data: np.ndarray, ends: np.ndarray, size: int):
    """Group the ``size``-byte windows of concatenated texts by their smallest 16-byte hash.

    ``ends`` holds each text's end. Returns, for each stretch of windows, that
    hash, the stretch's own hash with its number of windows in the lowest six
    bits, the text's number and the first window's place.
    """
    gram = size // 3
    low, window = _hashes(data, (gram, size))
    n = len(data) - size + 1
    if n <= 0:
        return [np.zeros(0, np.int64)] * 4
    low = low * np.uint64(0xD6E8FEB86659FD93)
    low ^= low >> np.uint64(32)
    width, have = size - gram + 1, 1
    while have < width:
        step = min(have, width - have)
        low = np.minimum(low[:-step], low[step:])
        have += step
    text = np.repeat(np.arange(len(ends)), np.diff(ends, prepend=0))[:n]
    inside = np.flatnonzero(np.arange(n) + size <= ends[text])
    low, text = low[inside], text[inside]
    if not len(inside):
        return [np.zeros(0, np.int64)] * 4
    first = np.flatnonzero(np.r_[True, (low[1:] != low[:-1]) | (text[1:] != text[:-1])])
    count = np.diff(first, append=len(inside))
    parts = -(-count // STRETCH)
    run = np.repeat(np.arange(len(first)), parts)
    shift = STRETCH * (np.arange(len(run)) - np.repeat(np.cumsum(parts) - parts, parts))
    first, count = first[run] + shift, np.minimum(count[run] - shift, STRETCH)
    # The windows at both ends cover the whole stretch.
    whole = window[inside[first]] * np.uint64(_ODD) ^ window[inside[first + count - 1]]
    whole = (whole * np.uint64(0xD6E8FEB86659FD93)) >> np.uint64(7) << np.uint64(6)
    return [low[first].view(np.int64), whole.view(np.int64) | count, text[first], inside[first]]


def _repeats(*keys: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sort rows by ``keys``, then ``ids``. Returns the order, where a new group begins, and
    whether a smaller id is in the row's group."""
    order = np.lexsort((ids, *reversed(keys)))
    new = np.zeros(len(order), bool)
    new[:1] = True
    for key in keys:
        k = key[order]
        new[1:] |= k[1:] != k[:-1]
    sorted_ids = ids[order]
    return order, new, sorted_ids > sorted_ids[np.flatnonzero(new)][np.cumsum(new) - 1]


def _batch(names: str, *columns) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names.split())


def _small(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Hand a long batch to Spark in short ones, which it holds in memory outside its heap."""
    return (batch.slice(at, _ROWS) for at in range(0, batch.num_rows, _ROWS))


def _first_digits(batches: Iterable[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """Rows (digit, stretch, id, start). A stretch that a smaller id of the same batch holds too
    is a finding already and gets the negative number of its bytes as ``stretch``; so a very common
    passage sends one row per batch to its group, not one per document."""
    found, n = [], 0

    def sort():
        digit, whole, ids, start = (np.concatenate(c) for c in zip(*found))
        found.clear()
        order, _, repeated = _repeats(digit, whole, ids=ids)
        known = np.zeros(len(order), bool)
        known[order] = repeated
        digit = np.where(known, ids * np.int64(0x5851F42D4C957F2D), digit)
        yield from _small(_batch("digit stretch id start", digit,
                                 np.where(known, -((whole & 63) + size - 1), whole), ids, start))

    def pieces(batch):
        for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            text = memoryview(text.as_buffer() or b"")
            for at in range(0, max(len(text) - size + 1, 0), _PIECE):
                yield doc, at, text[at: at + _PIECE + size - 1]

    for batch in batches:
        group, total = [], 0
        for piece in [*pieces(batch), None]:
            if piece:
                group.append(piece)
                total += len(piece[2])
            if group and (piece is None or total >= _PIECE):
                docs, begins, texts = zip(*group)
                ends = np.cumsum([len(t) for t in texts])
                digit, whole, text, at = stretches(np.frombuffer(b"".join(texts), np.uint8), ends, size)
                start = at - np.r_[0, ends[:-1]][text] + np.array(begins)[text]
                found.append((digit, whole, np.array(docs, np.int64)[text], start))
                n, group, total = n + total, [], 0
                if n >= _BATCH:
                    yield from sort()
                    n = 0
    if found:
        yield from sort()


def _whole_groups(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Cut sorted batches so that rows with the same first column stay together."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(0).to_numpy()
        cut = int(np.searchsorted(keys, keys[-1]))
        if cut or held and held[-1].column(0)[-1].as_py() != keys[0]:
            yield pa.Table.from_batches([*held, batch.slice(0, cut)])
            held = []
        held.append(batch.slice(cut))
    if held:
        yield pa.Table.from_batches(held)


def _second_digit(batches: Iterable[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """Rows (digit, id, start, length): bytes to remove, with no digit, or stretches whose first
    digit another stretch shares."""
    for table in _whole_groups(batches):
        digit, whole, ids, start = (c.to_numpy() for c in table.columns)
        done = whole < 0
        yield _batch("digit id start length", pa.nulls(int(done.sum()), pa.int64()), ids[done], start[done], -whole[done])
        digit, whole, ids, start = (c[~done] for c in (digit, whole, ids, start))
        order, new, repeated = _repeats(digit, whole, ids=ids)
        digit, whole, ids, start = (c[order] for c in (digit, whole, ids, start))
        length = (whole & 63) + size - 1
        group = np.cumsum(np.r_[True, digit[1:] != digit[:-1]][: len(digit)]) - 1
        open_ = (np.bincount(group, new)[group] > 1) & ~repeated if len(group) else repeated
        take = repeated | open_
        yield _batch("digit id start length", pa.array(digit[take], mask=repeated[take]), ids[take], start[take],
                     length[take])


def _lists(column: pa.ListArray, *names: str) -> tuple[list[int], list[np.ndarray]]:
    """Where each row's entries begin, and the fields of all entries as arrays."""
    flat = column.flatten()
    lengths = np.array([0, *(column.value_lengths().fill_null(0).to_numpy())])
    return np.cumsum(lengths).tolist(), [flat.field(n).to_numpy() for n in names]


def _cut_out(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The text of each open stretch: rows (digit, id, start, text)."""
    for batch in batches:
        begins, (digit, start, length) = _lists(batch.column(2), "digit", "start", "length")
        first, last, texts = start.tolist(), (start + length).tolist(), []
        for text, a, b in zip(batch.column(1), begins, begins[1:]):
            text = text.as_py() or b""
            texts += [text[i:j] for i, j in zip(first[a:b], last[a:b])]
        ids = np.repeat(batch.column(0).to_numpy(), np.diff(begins))
        yield from _small(_batch("digit id start text", digit, ids, start, pa.array(texts, pa.binary())))


def _single_windows(batches: Iterable[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """Sort the windows of open stretches; rows (id, start, length) of bytes to remove."""
    for table in _whole_groups(batches):
        texts = table.column("text").to_pylist()
        ends = np.cumsum([len(t) for t in texts])
        data = np.frombuffer(b"".join(texts), np.uint8)
        window = _hashes(data, (size,))[0]
        row = np.repeat(np.arange(len(texts)), np.diff(ends, prepend=0))[: len(window)]
        inside = np.flatnonzero(np.arange(len(window)) + size <= ends[row])
        row = row[inside]
        digit, ids, start = (table.column(c).to_numpy() for c in ("digit", "id", "start"))
        order, _, repeated = _repeats(digit[row], window[inside], ids=ids[row])
        hit = np.sort(order[repeated])
        if len(hit):
            first = np.flatnonzero(np.r_[True, (np.diff(hit) != 1) | (np.diff(row[hit]) != 0)])
            count = np.diff(first, append=len(hit))
            own = row[hit[first]]
            place = start[own] + inside[hit[first]] - np.r_[0, ends[:-1]][own]
            yield _batch("id start length", ids[own], place, count + size - 1)


def _remove(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut each text's spans, sorted by start, out of it."""
    for batch in batches:
        begins, (start, length) = _lists(batch.column(2), "start", "length")
        first, last, rows = start.tolist(), (start + length).tolist(), []
        for text, a, b in zip(batch.column(1), begins, begins[1:]):
            text, kept, at, n = text.as_py() or b"", [], 0, 0
            for i, j in zip(first[a:b], last[a:b]):
                if i > at or not n:
                    kept.append(text[at:i])
                    n += 1
                at = max(at, j)
            kept = b"".join([*kept, text[at:]])
            rows.append((len(text), len(text) - len(kept), n, kept))
        columns = list(zip(*rows)) or [[]] * 4
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), *(pa.array(c, pa.int64()) for c in columns[:3]), pa.array(columns[3], pa.binary())],
            ["id", "n_bytes", "n_removed", "n_spans", "kept"])


def remove_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", *,
                             min_bytes: int = MIN_BYTES) -> DataFrame:
    """Remove every byte covered by a ``min_bytes`` string that also starts in a document with a
    smaller id. Strings are judged on the input, not on what is left. Ids are whole numbers below
    2^63 - 1.

    Returns one row per input row: ``id_col``, ``n_bytes``, ``n_removed``,
    ``n_spans`` (removed runs) and ``kept`` (the remaining bytes; a cut may
    fall inside a character).

    * A null text counts as empty; a text under ``min_bytes`` stays whole.
    * A null id is larger than any other.
    * Rows that repeat an id are one document and don't remove each other's text; if their texts
      differ, what one loses is removed at the same places of the others.
    * An empty table gives an empty result.
    """
    spark = docs.sparkSession
    ship_package(spark)
    # Both joins below read the same two columns, so that they share one shuffle of the texts.
    texts = docs.select(F.coalesce(F.col(id_col).cast("long"), F.lit(_NO_ID)).alias("id"),
                        F.col(text_col).cast("binary").alias("text"))
    path = f"{work_dir(spark)}/repeated-passages-{uuid.uuid4().hex}"
    (texts.mapInArrow(lambda b: _first_digits(b, min_bytes),
                                           "digit long, stretch long, id long, start long")
     .repartition("digit").sortWithinPartitions("digit")
     .mapInArrow(lambda b: _second_digit(b, min_bytes), "digit long, id long, start long, length long")
     .write.parquet(path))
    found = spark.read.parquet(path)
    spots = (found.where("digit is not null").groupBy(F.col("id").alias("at_id"))
             .agg(F.collect_list(F.struct("digit", "start", "length")).alias("spots")))
    single = (texts.join(spots, F.col("id") == F.col("at_id")).select("id", "text", "spots")
              .mapInArrow(_cut_out, "digit long, id long, start long, text binary")
              .repartition("digit").sortWithinPartitions("digit")
              .mapInArrow(lambda b: _single_windows(b, min_bytes), "id long, start long, length long"))
    spans = (found.where("digit is null").select("id", "start", "length").union(single)
             .groupBy(F.col("id").alias("at_id"))
             .agg(F.sort_array(F.collect_list(F.struct("start", "length"))).alias("spans")))
    return (texts.join(spans, F.col("id") == F.col("at_id"), "left").select("id", "text", "spans")
            .mapInArrow(_remove, "id long, n_bytes long, n_removed long, n_spans long, kept binary")
            .select(F.nullif("id", F.lit(_NO_ID)).alias(id_col), "n_bytes", "n_removed", "n_spans", "kept"))
