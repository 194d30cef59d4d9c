"""Deduplication operators against brute force over made-up texts."""

from __future__ import annotations

import hashlib
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash

from tablelens.llm.components import connected_components
from tablelens.llm.exact_dedup import exact_duplicates
from tablelens.llm.line_dedup import drop_repeated_lines
from tablelens.llm.simhash_dedup import fingerprint, near_duplicates, nearby_codewords
from tablelens.llm.substring_dedup import remove_repeated_passages

BLANKS = " \t\n\x0b\x0c\r"


def low(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def largest(ids):
    return max((i for i in ids if i is not None), default=None)


@pytest.mark.parametrize("bits", [64, 3])
def test_exact_duplicates_keep_the_largest_id(docs, texts, bits):
    groups = defaultdict(list)
    for i, t in texts:
        groups[low(t)].append(i)
    expected = Counter((i, largest(g), len(g), i == largest(g), hashlib.sha256(t.encode()).hexdigest())
                       for t, g in groups.items() for i in g)
    # With three-bit identifiers chunks clash until identifiers have grown.
    got = exact_duplicates(docs, min_chars=64, max_chars=300, identifier_bits=bits)
    assert Counter(map(tuple, got.collect())) == expected


def test_repeated_lines_stay_only_in_the_largest_id(docs, texts):
    key = lambda line: low(line).strip(BLANKS)
    holders = defaultdict(set)
    for i, t in texts:
        for line in (t or "").split("\n"):
            if len(key(line)) >= 40 and i is not None:
                holders[key(line)].add(i)
    expected = Counter()
    for i, t in texts:
        lines = (t or "").split("\n")
        kept = [x for x in lines if len(holders.get(key(x), ())) < 5 or largest(holders[key(x)]) == i]
        expected[i, len(lines), len(lines) - len(kept), "\n".join(kept)] += 1
    got = drop_repeated_lines(docs)
    assert Counter(map(tuple, got.select("row.doc_id", "n_lines", "n_dropped", "kept_text").collect())) == expected
    assert sum(n for (_, _, dropped, _), n in expected.items() if dropped) > 5
    assert got.select("row.*").columns == docs.columns


def test_passages_of_smaller_ids_are_removed_byte_by_byte(docs, texts):
    first: dict[bytes, int] = {}
    rank = lambda i: 1 << 62 if i is None else i
    data = [(i, (t or "").encode()) for i, t in sorted(texts, key=lambda r: rank(r[0]))]
    for i, t in data:
        for at in range(len(t) - 49):
            first.setdefault(t[at: at + 50], rank(i))
    expected = Counter()
    for i, t in data:
        covered = bytearray(len(t))
        for at in range(len(t) - 49):
            if first[t[at: at + 50]] < rank(i):
                covered[at: at + 50] = b"\1" * 50
        kept = bytes(c for c, hit in zip(t, covered) if not hit)
        expected[i, len(t), len(t) - len(kept), len(re.findall(b"\1+", bytes(covered))), kept] += 1
    got = Counter((r[0], r[1], r[2], r[3], bytes(r[4])) for r in remove_repeated_passages(docs).collect())
    assert got == expected


def plain_fingerprint(text: str | None) -> int:
    w = re.findall(r"[^\x20\x09-\x0D]+", low(text))
    hashes = [xxhash.xxh64_intdigest(" ".join(w[i: i + 3]).encode(), 42) for i in range(max(1, len(w) - 2))] if w else []
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates_link_all_fingerprints_within_two_bits(docs, texts):
    marks = [plain_fingerprint(t) for _, t in texts]
    assert [fingerprint((t or "").encode()) for _, t in texts] == marks
    group = list(range(len(marks)))
    for i, a in enumerate(marks):
        for j, b in enumerate(marks[:i]):
            if (a ^ b).bit_count() <= 2:
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    least = {g: min((i for (i, _), h in zip(texts, group) if h == g and i is not None), default=None) for g in set(group)}
    expected = Counter((i, f"{m:016x}", least[g]) for (i, _), m, g in zip(texts, marks, group))
    assert Counter(map(tuple, near_duplicates(docs).collect())) == expected


def test_golay_codewords_meet_within_two_bits():
    rng = np.random.default_rng(1)
    values = rng.integers(0, 1 << 23, 500)
    near = nearby_codewords(values)
    assert {len(set(row)) for row in near.tolist()} == {1, 6}
    for _ in range(20):
        flips = (1 << rng.integers(0, 23, 500)) ^ (1 << rng.integers(0, 23, 500))
        other = nearby_codewords(values ^ flips)
        assert all(set(a) & set(b) for a, b in zip(near.tolist(), other.tolist()))


def test_components_of_chains_stars_and_rings(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 130)] + [(200, 201), (201, 202), (202, 200)]
    got = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {**dict.fromkeys(range(41), 0), **dict.fromkeys(range(100, 130), 100), **dict.fromkeys(range(200, 203), 200)}


@pytest.mark.parametrize("operator", [exact_duplicates, drop_repeated_lines, remove_repeated_passages, near_duplicates])
def test_empty_tables_give_empty_results(no_docs, operator):
    assert operator(no_docs).count() == 0
