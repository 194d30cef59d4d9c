"""Packing of tokenised documents into fixed-length training sequences.

Harmonic packing: a piece of n tokens belongs to class ``capacity // n``,
whose pieces fit j, but never j + 1 times into a sequence. A sequence of
class j takes j + 1 pieces, the last of which is cut where the sequence
is full; its rest is a shorter piece of another class. So every sequence
is full and has one cut at most. Each task packs its own documents; no
token is shuffled.
"""

from __future__ import annotations

import os
import re
import struct
from collections import defaultdict, deque
from collections.abc import Iterable, Iterator
from itertools import islice

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablelens.session import ship_package

CAPACITY = 4096
END_OF_DOCUMENT = 2
#: Pieces shorter than a 64th of a sequence share one class that is filled by length.
CLASSES = 64
ID_BYTES = 4

# A blank between an ASCII letter or digit and a full stop or comma changes no token of
# a vocabulary that drops white space and never joins letters with punctuation.
_STOP = re.compile(rb"(?<=[a-z0-9])(?=[.,])")


class WordTokens:
    """Token ids of texts, with a bounded memory of the words seen.

    For tokenizers that lower-case, drop white space and never merge across
    it. Ids are little-endian unsigned 32-bit integers.
    """

    def __init__(self, tokenizer_json: str, limit: int = 600_000):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs a task per core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.known: dict[bytes, bytes] = {}
        self.limit = limit

    def encode(self, texts: list[bytes | None]) -> list[bytes]:
        # A text with "<|" may spell a special token, which is matched before lower-casing.
        split = [(t or b"") if b"<|" in (t or b"") else _STOP.sub(b" ", (t or b"").lower())
                 for t in texts]
        split = [t.split(b" ") for t in split]
        if len(self.known) > self.limit:
            # Frequent words turn up early, so the first half is the one worth keeping.
            self.known = dict(islice(self.known.items(), self.limit // 2))
        new = list(set().union(*split).difference(self.known))
        encoded = self.tokenizer.encode_batch_fast([w.decode("utf-8", "replace") for w in new],
                                                   add_special_tokens=False)
        for word, e in zip(new, encoded):
            ids = e.ids
            self.known[word] = struct.pack(f"<{len(ids)}I", *ids)
        return [b"".join(map(self.known.__getitem__, words)) for words in split]


class HarmonicPacker:
    """Packs (document, start, ids) pieces; holds at most two sequences' tokens a class."""

    def __init__(self, capacity: int, classes: int = CLASSES):
        self.capacity, self.classes = capacity, classes
        self.waiting: dict[int, deque] = defaultdict(deque)
        self.tokens: dict[int, int] = defaultdict(int)

    def add(self, doc, ids: bytes) -> Iterator[list]:
        """Take a document; yield the sequences that became full, as lists of pieces."""
        whole = len(ids) // (ID_BYTES * self.capacity) * self.capacity
        for start in range(0, whole, self.capacity):
            yield [(doc, start, ids[ID_BYTES * start: ID_BYTES * (start + self.capacity)])]
        rest = (doc, whole, ids[ID_BYTES * whole:])
        while rest and rest[2]:
            n = len(rest[2]) // ID_BYTES
            j = min(self.capacity // n, self.classes)
            self.waiting[j].append(rest)
            self.tokens[j] += n
            if self.tokens[j] < self.capacity:
                return
            sequence, rest = self._take(self.waiting[j], self.capacity)
            self.tokens[j] = 0 if not self.waiting[j] else sum(
                len(p[2]) // ID_BYTES for p in self.waiting[j])
            yield sequence

    def flush(self) -> Iterator[list]:
        """Yield what waits: full sequences, then ever smaller powers of two, which need no padding."""
        queue = deque(p for j in sorted(self.waiting) for p in self.waiting[j])
        left = sum(len(p[2]) // ID_BYTES for p in queue)
        while left:
            size = min(self.capacity, 1 << (left.bit_length() - 1))
            sequence, rest = self._take(queue, size)
            if rest:
                queue.appendleft(rest)
            left -= size
            yield sequence

    @staticmethod
    def _take(queue: deque, size: int) -> tuple[list, tuple | None]:
        """Remove ``size`` tokens from the front; return them and the rest of a cut piece."""
        taken = []
        while size:
            doc, start, ids = queue.popleft()
            n = min(size, len(ids) // ID_BYTES)
            taken.append((doc, start, ids[: ID_BYTES * n]))
            size -= n
            if len(ids) > ID_BYTES * n:
                return taken, (doc, start + n, ids[ID_BYTES * n:])
        return taken, None


_ENCODERS: dict[int, WordTokens] = {}


def _pack(batches: Iterable[pa.RecordBatch], vocabulary, capacity: int, end_id: int, schema: pa.Schema
          ) -> Iterator[pa.RecordBatch]:
    """Tokenise and pack the documents of one task."""
    json = vocabulary.value
    key = hash(json)
    encoder = _ENCODERS[key] = _ENCODERS.get(key) or WordTokens(json)  # later tasks reuse it
    packer = HarmonicPacker(capacity)
    end = end_id.to_bytes(ID_BYTES, "little")
    number = TaskContext.get().partitionId() << 32
    rows: list[tuple] = []

    def place(sequences):
        nonlocal number
        for sequence in sequences:
            offset = 0
            for (doc, total), start, ids in sequence:
                n = len(ids) // ID_BYTES
                rows.append((doc, start, n, ids, total, number, offset))
                offset += n
            number += 1

    def batch():
        out = pa.RecordBatch.from_arrays(
            [pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)
        rows.clear()
        return out

    for table in batches:
        for at in range(0, table.num_rows, 1000):
            part = table.slice(at, 1000)
            for doc, ids in zip(part.column(0).to_pylist(), encoder.encode(part.column(1).to_pylist())):
                ids += end
                place(packer.add((doc, len(ids) // ID_BYTES), ids))
            if rows:
                yield batch()
    place(packer.flush())
    if rows:
        yield batch()


def pack_documents(docs: DataFrame, tokenizer_json: str, id_col: str = "doc_id",
                   text_col: str = "text", *, capacity: int = CAPACITY,
                   end_id: int = END_OF_DOCUMENT) -> DataFrame:
    """Tokenise documents and pack them into sequences of ``capacity`` tokens.

    ``tokenizer_json`` is the content of a ``tokenizers`` file. ``end_id``
    follows every document. Only the last few sequences of each task are
    shorter, and their lengths are powers of two.

    Returns one row per piece: ``id_col``, ``start`` (the document's tokens
    before it), ``length``, ``ids`` (little-endian unsigned 32-bit),
    ``doc_tokens``, ``sequence_id`` and ``offset`` (its place in the sequence).

    * A null or empty text is a document of the end token alone.
    * Rows that repeat an id are packed as documents of their own; a null id stays null.
    * An empty table gives an empty result.
    """
    spark = docs.sparkSession
    ship_package(spark)
    kept = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"))
    kind = kept.schema["id"].dataType
    arrow_id = pa.int32() if kind.simpleString() == "int" else (
        pa.string() if kind.simpleString() == "string" else pa.int64())
    schema = pa.schema([("id", arrow_id), ("start", pa.int64()), ("length", pa.int64()),
                        ("ids", pa.binary()), ("doc_tokens", pa.int64()),
                        ("sequence_id", pa.int64()), ("offset", pa.int64())])
    vocabulary = spark.sparkContext.broadcast(tokenizer_json)
    packed = kept.mapInArrow(
        lambda batches: _pack(batches, vocabulary, capacity, end_id, schema),
        f"id {kind.simpleString()}, start long, length long, ids binary, doc_tokens long, "
        "sequence_id long, offset long")
    return packed.withColumnRenamed("id", id_col)
