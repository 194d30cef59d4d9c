"""Licenses, contamination, language and toxicity on made-up texts."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from tablelens.llm.decontamination import find_contamination
from tablelens.llm.language_id import codewords, fit_languages, identify_language
from tablelens.llm.license_scan import NOTICES, scan_licenses
from tablelens.llm.toxicity import ToxicityIndex, fit_toxicity, toxicity
from tests.llm.conftest import ITEM, words

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def split(text: str | None) -> list[str]:
    return WORD.findall((text or "").encode().lower().decode())


def test_license_phrases_are_found_at_every_place(docs, texts, spark):
    phrases = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}
    far = " ".join(["x"] * 95 + ["mit", "license"] + ["y"] * 200 + ["cc", "by"])  # across two blocks
    rows = [*texts, (90, far), (91, NOTICES[0].text.replace("granted", "given")), (92, "license mit gnu public")]
    expected = set()
    for i, t in rows:
        w = split(t)
        found = [(at, label) for p, label in phrases.items() for at in range(len(w))
                 if w[at: at + len(p.split())] == p.split()]
        starts = [at for at, _ in found]
        expected.add((i, len(w), len(found), min(starts, default=None), max(starts, default=None),
                      ",".join(sorted({x for _, x in found}))))
    got = scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r["doc_id"], r["n_words"], r["n_phrases"], r["first_word"], r["last_word"], ",".join(r["phrase_labels"]))
            for r in got} == expected
    by_id = {r["doc_id"]: r for r in got}
    assert by_id[91]["labels"] == ["mit"] and 0.9 <= by_id[91]["score"] < 1
    assert by_id[92]["labels"] == [] and by_id[92]["score"] == 0


def test_contamination_equals_a_search_for_every_window(docs, texts, spark):
    items = [(1, ITEM), (2, ITEM + " sixteen"), (None, "before one two"), (3, "Tiny item!"), (4, None), (5, "..."), (1, ITEM)]
    windows: dict[tuple, set] = {}
    for i, t in items:
        w = split(t)
        n = min(13, len(w))
        for at in range(len(w) - n + 1 if w else 0):
            windows.setdefault(tuple(w[at: at + n]), set()).add(i)
    expected = set()
    for i, t in texts:
        w, hit, found = split(t), set(), set()
        for n in {len(k) for k in windows}:
            for at in range(len(w) - n + 1):
                if tuple(w[at: at + n]) in windows:
                    hit |= set(range(at, at + n))
                    found |= windows[tuple(w[at: at + n])]
        expected.add((i, len(w), len(hit), tuple(sorted(str(x) for x in found if x)), bool(hit) and 20 * len(hit) >= len(w)))
    got = find_contamination(docs, spark.createDataFrame(items, "item_id long, text string"))
    assert {(r["doc_id"], r["n_words"], r["n_hit"], tuple(r["item_ids"]), r["contaminated"]) for r in got.collect()} == expected
    assert sum(e[4] for e in expected) >= 4
    clean = find_contamination(docs, spark.createDataFrame([], "item_id long, text string")).where("contaminated")
    assert clean.count() == 0


def test_language_of_unseen_texts(spark):
    # Made-up languages, each with its own letters.
    rng = random.Random(3)
    letters = {"aa": "abcde", "bb": "fghij", "cc": "klmno", "dd": "éèçàù"}
    make = lambda lang, n: " ".join("".join(rng.choices(letters[lang], k=4)) for _ in range(n))
    train = spark.createDataFrame([(make(g, 30), g) for g in letters for _ in range(20)] + [(None, "aa"), ("x", None)],
                                  "text string, lang string")
    tests = [(make(g, 8), g) for g in letters] + [(None, "und"), ("", "und"), ("12 + 3!", "und")]
    test = spark.createDataFrame(tests, "text string, want string")
    found = test.select("want", identify_language(test, fit_languages(train), F.col("text")).alias("f")).select("want", "f.*")
    assert all(r["lang"] == r["want"] and 0 <= r["score"] <= 1 for r in found.collect())
    mixed = spark.createDataFrame([(make("aa", 10) + " " + make("bb", 10),)], "text string")
    assert fit_languages(train.limit(0)).predict(b"abc") == (None, 0.0, True)
    assert mixed.select(identify_language(mixed, fit_languages(train), F.col("text"))["lang"]).first()[0] in ("aa", "bb")


@pytest.mark.parametrize("n", [2, 4, 7, 12])
def test_codewords_differ_in_many_bits(n):
    code = codewords(n)
    assert all((a != b).sum() >= (1 if n == 2 else code.shape[1] // 4) for i, a in enumerate(code) for b in code[:i])


def test_nearest_examples_equal_a_full_search():
    rng = np.random.default_rng(2)
    vectors = rng.random((500, 12)).astype(np.float32) * (rng.random((500, 12)) < 0.3)
    vectors = vectors[vectors.any(1)]
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    index = ToxicityIndex({bytes([i]): i for i in range(12)}, np.ones(12), vectors, np.zeros(len(vectors)), np.arange(len(vectors)), 0.1)
    for _ in range(50):
        counts = [(int(t), int(n)) for t, n in zip(sorted(rng.choice(12, 3, False)), rng.integers(1, 4, 3))]
        at, weight = index.weigh(counts)
        best = np.sort(vectors[:, at] @ weight)[::-1][:15]
        assert np.allclose(index.nearest(counts)[1], best, atol=1e-5)


def test_toxicity_of_unseen_texts(spark):
    # Made-up texts; "grumble" stands for an insult.
    rng = random.Random(9)
    rows = [(i, words(rng, 30) + (" grumble grumbles" if i % 4 == 0 else ""), int(i % 4 == 0)) for i in range(400)]
    docs = spark.createDataFrame(rows + [(900, None, None), (901, "", None)], "doc_id long, text string, toxic int")
    index = fit_toxicity(docs, docs.where("doc_id < 300").select("doc_id", "toxic"))
    got = docs.where("doc_id >= 300").select("toxic", toxicity(docs, index, F.col("text")).alias("f")).select("toxic", "f.*").collect()
    assert all((r["score"] >= 0.5) == bool(r["toxic"]) and 0 <= r["score"] <= 1 for r in got)
    assert all(len(r["evidence"]) > 0 and all(e % 4 == 0 for e in r["evidence"]) for r in got if r["toxic"])
    nothing = fit_toxicity(docs, docs.limit(0))
    assert docs.select(toxicity(docs, nothing, F.col("text"))["score"]).distinct().collect() == [(0.5,)]


def test_toxic_words_of_a_small_language_count_beside_a_large_one(spark):
    # Made-up texts; "grumble" and "zwurbel" stand for insults in a large and a small language.
    rng = random.Random(4)
    make = lambda letters: " ".join("".join(rng.choices(letters, k=2)) for _ in range(25))
    rows = [(i, make("abcdef") + " grumble" * (i % 4 == 0), int(i % 4 == 0)) for i in range(2000)]
    rows += [(i, make("uvwxyz") + " zwurbel" * (i % 4 == 0), int(i % 4 == 0)) for i in range(2000, 2060)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    index = fit_toxicity(docs, docs.where("doc_id < 2030").select("doc_id", "toxic"))
    got = docs.where("doc_id >= 2030").select("toxic", toxicity(docs, index, F.col("text")).alias("f")).collect()
    assert all((r["f"]["score"] >= 0.5) == bool(r["toxic"]) for r in got)


def test_rarity_of_words_comes_from_all_documents(spark):
    # Made-up texts; "grumble" and "mumble" stand for insults, and unlabelled texts hold only the latter.
    rows = [(i, ("grumble mumble" if i % 2 else "kind words") + f" w{i}", i % 2) for i in range(20)]
    rows += [(i, f"mumble w{i}", None) for i in range(20, 100)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    index = fit_toxicity(docs, docs.select("doc_id", "toxic"))
    rare, common = (index.importance[index.terms[w]] for w in (b"grumble", b"mumble"))
    assert rare / common == pytest.approx(np.log(101 / 10) / np.log(101 / 90))


def test_copies_of_a_text_teach_a_language_once(spark):
    # Made-up texts.
    rng = random.Random(6)
    rows = [(words(rng, 12), g) for g in ("aa", "bb") for _ in range(60)]
    once, often = (spark.createDataFrame(r, "text string, lang string") for r in (rows, rows + rows[:4] * 50))
    want, got = (fit_languages(t, texts_per_language=30) for t in (once, often))
    assert np.array_equal(want.weights, got.weights)


def test_repeated_rows_keep_the_license_counts_of_one_text(spark):
    text = "MIT license, cc by, mit license. GNU General Public License"
    rows = [(1, text), (1, text), (1, "cc by"), (2, text), (3, "none"), (3, "none"), (3, "none"), (None, None), (None, None)]
    got = scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).select("doc_id", "n_phrases").collect()
    assert sorted((r[0] or 0, r[1]) for r in got) == [(0, 0), (0, 0), (1, 1), (1, 4), (1, 4), (2, 4), (3, 0), (3, 0), (3, 0)]
