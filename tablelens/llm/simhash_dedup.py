"""Near-duplicate detection with SimHash fingerprints and Golay-code keys.

Fingerprints of 64 bits that differ in two bits or fewer are linked. Cut
in three segments, such a pair agrees wholly in one of them. The next
segment then differs in two bits at most, and the binary Golay code turns
it into one or six nearby codewords, of which such a pair shares one. An
exact segment with a codeword of the next makes a 35-bit key; only
fingerprints that share a key are compared.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablelens.llm.components import connected_components
from tablelens.session import cut_lineage, ship_package

SHINGLE_WORDS = 3
HASH_SEED = 42
#: Width of the three segments of a fingerprint; a Golay codeword has 23 bits.
SEGMENTS = (22, 21, 21)
_GENERATOR = 0b110001110101  # x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1
_BYTE_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(np.int64)


def fingerprint(text: bytes | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash: a bit is 1 if more than half of the shingles' XXH64 hashes have it set."""
    words = (text or b"").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    if len(words) <= shingle_words:
        shingles = [joined]
    else:
        ends = list(accumulate(len(w) + 1 for w in words))
        shingles = [joined[a: b - 1] for a, b in zip([0, *ends], ends[shingle_words - 1:])]
    digest = xxhash.xxh64_digest
    hashes = np.frombuffer(b"".join([digest(s, HASH_SEED) for s in shingles]), np.uint8).reshape(-1, 8)
    ones = np.concatenate([np.bincount(column, minlength=256) @ _BYTE_BITS for column in hashes.T])
    return int.from_bytes(np.packbits(2 * ones > len(shingles)).tobytes(), "big")


def _remainder(x: int) -> int:
    for bit in range(22, 10, -1):
        if x >> bit & 1:
            x ^= _GENERATOR << (bit - 11)
    return x


def _golay_tables() -> tuple[np.ndarray, np.ndarray]:
    """Remainders of the upper 12 bits, and the error pattern for each remainder."""
    upper = np.array([_remainder(h << 11) for h in range(1 << 12)], np.int64)
    errors = np.zeros(1 << 11, np.int64)
    for n in range(1, 4):
        for bits in combinations(range(23), n):
            pattern = sum(1 << b for b in bits)
            errors[_remainder(pattern)] = pattern
    return upper, errors


def nearby_codewords(segments: np.ndarray, tables=_golay_tables()) -> np.ndarray:
    """Indices of the codewords nearest to each 23-bit value and its one-bit neighbours.

    A row has 24 entries with repeats, one or six of them different. Two
    values that differ in two bits or fewer have an index in common.
    """
    upper, errors = tables
    near = segments[:, None] ^ np.r_[0, 1 << np.arange(23)]
    return (near ^ errors[upper[near >> 11] ^ (near & 0x7FF)]) >> 11


def _keys(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows (key, mark): each fingerprint under each of its keys."""
    for batch in batches:
        marks = batch.column(0).to_numpy(zero_copy_only=False)
        shifts = np.cumsum((0, *SEGMENTS[:-1]))
        parts = [marks >> s & (1 << w) - 1 for s, w in zip(shifts, SEGMENTS)]
        for i, exact in enumerate(parts):
            near = np.sort(nearby_codewords(parts[(i + 1) % 3]), axis=1)
            new = np.c_[np.ones(len(near), bool), near[:, 1:] != near[:, :-1]]
            key = (i << 34 | exact << 12)[:, None] | near
            yield pa.RecordBatch.from_arrays(
                [pa.array(key[new]), pa.array(np.repeat(marks, new.sum(1)))], ["key", "mark"])


def _fingerprints(batches: Iterable[pa.RecordBatch], shingle_words: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        marks = np.array([fingerprint(t.as_py(), shingle_words) for t in batch.column(1)], np.uint64)
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(marks.view(np.int64))], ["id", "mark"])


def links(marks: DataFrame) -> DataFrame:
    """Edges (a, b) that connect the fingerprints in column ``mark`` within two bits.

    Fingerprints that share a key are verified through the points around
    them: two are within two bits if and only if some value lies within one
    bit of both. Linking all fingerprints around a point to the smallest one
    connects the same fingerprints as comparing every pair would, with 65
    rows each, however many share a key.
    """
    keys = marks.mapInArrow(_keys, "key long, mark long")
    # Saved, like the hubs below, so that the joins can split a key or point with very many fingerprints.
    shared = cut_lineage(keys.groupBy("key").agg(F.min("mark").alias("low"), F.max("mark").alias("high"))
                         .where("low < high"))
    near = keys.join(shared, "key").select("mark").distinct()
    flips = F.array(F.lit(0).cast("long"), *[F.lit((1 << b) - (1 << 64 if b == 63 else 0)).cast("long") for b in range(64)])
    points = near.select("mark", F.explode(flips).alias("flip")).select(
        "mark", F.col("mark").bitwiseXOR(F.col("flip")).alias("point"))
    hubs = cut_lineage(points.groupBy("point").agg(F.min("mark").alias("a"), F.max("mark").alias("high"))
                       .where("a < high"))
    return points.join(hubs, "point").where("mark > a").select("a", F.col("mark").alias("b")).distinct()


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", *,
                    shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Fingerprint whole texts and group those linked, directly or through others.

    Texts are lower-cased (A-Z), cut at white space and hashed in shingles
    of ``shingle_words`` words, repeats included. Links are at two differing
    bits or fewer. Ids are whole numbers.

    Returns one row per input row: ``id_col``, ``fingerprint`` (16 hex
    digits) and ``component_id``, the smallest id of the group.

    * A null or blank text has fingerprint zero and is linked like any other.
      A text of fewer words than a shingle is one shingle.
    * A null id never names a group; a group of such rows alone has a null ``component_id``.
    * Repeated rows get equal answers. An empty table gives an empty result.
    """
    ship_package(docs.sparkSession)
    rows = cut_lineage(docs.select(F.col(id_col).cast("long"), F.col(text_col).cast("binary"))
                       .mapInArrow(lambda b: _fingerprints(b, shingle_words), "id long, mark long"))
    marks = cut_lineage(rows.groupBy("mark").agg(F.min("id").alias("first")))
    groups = connected_components(links(marks.select("mark")))
    placed = marks.join(groups, marks["mark"] == groups["node"], "left").select(
        "mark", "first", F.coalesce("component", "mark").alias("component"))
    least = cut_lineage(placed.groupBy("component").agg(F.min("first").alias("component_id")))
    named = placed.join(least, "component").select("mark", "component_id")
    return rows.join(named, "mark").select(
        F.col("id").alias(id_col), F.lpad(F.lower(F.hex("mark")), 16, "0").alias("fingerprint"),
        "component_id")
