"""A small made-up corpus with odd rows, and columns whose names the operators use themselves."""

from __future__ import annotations

import random

import pytest

SCHEMA = ("doc_id long, text string, lang string, id long, version long, row string, key string, "
          "`digit.x` int, mark long, n_words long, kept boolean")
SHARED = "this line stands in many of the documents and is long enough to count as boilerplate"
ITEM = "one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen"


def words(rng: random.Random, n: int) -> str:
    return " ".join("".join(rng.choice("abcdeéfgß") for _ in range(rng.randint(1, 7))) for _ in range(n))


@pytest.fixture(scope="session")
def texts() -> list[tuple[int | None, str | None]]:
    """Made-up (id, text) rows: nulls, empty, blank, tiny and very long texts, copies, repeated rows,
    shared lines and passages, and benchmark words."""
    rng = random.Random(5)
    rows: list[tuple[int | None, str | None]] = [
        (1, None), (2, ""), (3, " \t\n"), (4, "A"), (5, "a"), (6, "É é"), (None, "no id here"), (7, "...\n!!"),
        (8, "aaaa" * 40), (9, "b" + "aaaa" * 40), (10, ITEM), (11, f"before {ITEM.upper()} after"),
        (12, " ".join(ITEM.split()[:13])), (13, " ".join(ITEM.split()[:12])),
        (14, "Under the Apache\nLicense; GNU General-Public license, cc-by. MIT license MIT License"),
        (15, "tiny item words")]
    long_text = words(rng, 30_000)
    rows += [(20, long_text), (21, long_text.upper().replace("ß", "SS")), (22, long_text[5:] + " end")]
    for i in range(30, 60):
        body = words(rng, rng.randint(5, 150))
        if i % 3 == 0:
            body += f"\n  {SHARED if i % 2 else SHARED.upper()}\t\n" + words(rng, 5)
        if i % 5 == 0:
            body += " " + long_text[100: 100 + i * 3]
        rows.append((i, body))
    copy = words(rng, 80)
    rows += [(i, copy) for i in range(60, 75)] + [(i, copy + f" {i}") for i in range(75, 80)]
    return rows + [rows[20], rows[20]]


@pytest.fixture(scope="session")
def docs(spark, texts):
    rows = [(i, t, "en", 7, 7, "x", "x", 1, 7, 7, True) for i, t in texts]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
