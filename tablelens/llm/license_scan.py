"""License detection as an exact set-similarity join.

Texts are cut into overlapping blocks of words. A block matches a template
if it contains a given share of the template's words. The words of both
are ordered from globally rare to frequent, so a match must meet in one of
the template's rarest words: only blocks with such a word are joined, and
length and position rule out most of these before the overlap is counted.
"""

from __future__ import annotations

import math
import re
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablelens.llm.text import WORD_SQL, lower_ascii

#: A block has this many words of its own and then shares some with the next block.
BLOCK_WORDS = 96
OVERLAP_WORDS = 32


@dataclass(frozen=True)
class Template:
    """Words that reveal a license. A phrase counts only where its words stand in a row."""

    text: str
    label: str
    containment: float = 0.9
    phrase: bool = False

    @property
    def words(self) -> list[str]:
        return re.findall(WORD_SQL, self.text.lower())


PHRASES = (
    Template("gnu general public license", "gpl", 1.0, True),
    Template("apache license", "apache", 1.0, True),
    Template("cc by", "cc-by", 1.0, True),
    Template("mit license", "mit", 1.0, True),
)
# Opening words of well-known public license notices.
NOTICES = (
    Template("Permission is hereby granted, free of charge, to any person obtaining a copy of this "
             "software and associated documentation files", "mit"),
    Template("Redistribution and use in source and binary forms, with or without modification, are "
             "permitted provided that the following conditions are met", "bsd"),
    Template("This Source Code Form is subject to the terms of the Mozilla Public License", "mpl"),
    Template("Permission to use, copy, modify, and/or distribute this software for any purpose with "
             "or without fee is hereby granted", "isc"),
    Template("This work is licensed under a Creative Commons Attribution", "creative-commons"),
)


def scan_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  templates: tuple[Template, ...] = PHRASES + NOTICES) -> DataFrame:
    """Find every text block that meets a template's containment threshold.

    Templates may have up to 32 different words. Returns one row per document:
    ``id_col``, ``version`` (hash of its text), ``n_words``, ``n_phrases``
    (places where a phrase stands), ``first_word`` and ``last_word`` (their
    smallest and largest start, words from 0), ``phrase_labels`` and
    ``labels`` (sorted, the latter from all templates) and ``score``, the
    highest containment found.

    * A null or empty text has no words, no labels and score 0.
    * Rows that repeat both id and text give a row each, with the counts of one text; a null id stays null.
    * An empty table gives an empty result.
    """
    if any(len(t.words) > OVERLAP_WORDS for t in templates):
        raise ValueError(f"templates may have {OVERLAP_WORDS} words at most")
    text = F.coalesce(F.col(text_col), F.lit(""))
    words = docs.select(F.col(id_col).alias("id"), F.xxhash64(text).alias("version"),
                        F.regexp_extract_all(lower_ascii(text), F.lit(WORD_SQL), F.lit(0)).alias("words"))
    vocabulary = sorted({w for t in templates for w in t.words})
    literal = lambda values: F.array(*[F.lit(v) for v in values])
    # One count for each template word.
    seen = {r["word"]: r["count"] for r in
            words.select(F.explode(F.array_intersect("words", literal(vocabulary))).alias("word"))
            .groupBy("word").count().collect()}
    order = sorted(vocabulary, key=lambda w: (seen.get(w, 0), w))
    rank = {w: i for i, w in enumerate(order)}

    rows = []
    for number, t in enumerate(templates):
        own = sorted(set(t.words), key=rank.get)
        need = math.ceil(t.containment * len(own) - 1e-9)
        rows += [(word, at, own, need, number, t.label, t.words if t.phrase else None)
                 for at, word in enumerate(own[: len(own) - need + 1])]
    leads = {row[0]: at for at, row in reversed([*enumerate(rows)])}
    index = docs.sparkSession.createDataFrame(
        [(*row, leads[row[0]] == at) for at, row in enumerate(rows)],
        "word string, at int, own array<string>, need int, template int, label string, "
        "phrase array<string>, leads boolean")
    rare = sorted({r[0] for r in rows})
    least = min(r[3] for r in rows)

    starts = F.sequence(F.lit(0), F.greatest(F.size("words") - 1, F.lit(0)), F.lit(BLOCK_WORDS))
    blocks = words.select(
        "id", "version", F.size("words").cast("long").alias("n_words"),
        F.explode(F.transform(starts, lambda s: F.struct(
            s.alias("start"), F.slice("words", s + 1, BLOCK_WORDS + OVERLAP_WORDS).alias("block"))))
        .alias("b")).select("id", "version", "n_words", "b.*")
    known = blocks.withColumn("tokens", F.array_intersect(literal(order), F.col("block")))
    prefix = F.when(F.size("tokens") >= least, F.array_intersect("tokens", literal(rare)))
    met = (known.select("*", F.posexplode_outer(prefix).alias("nth", "word"))
           .where("start = 0 or word is not null")  # a row for each document at least
           .join(F.broadcast(index), "word", "left"))  # as many rows as templates have words
    place = F.array_position("tokens", F.col("word")) - 1
    bound = 1 + F.least(F.size("own") - F.col("at") - 1, F.size("tokens") - place - 1)
    overlap = F.when((F.size("tokens") >= F.col("need")) & (bound >= F.col("need")),
                     F.size(F.array_intersect("own", "tokens")))
    matched = met.withColumn("overlap", overlap).withColumn("hit", F.col("overlap") >= F.col("need"))
    spots = F.filter(F.sequence(F.lit(0), F.least(F.size("block"), F.lit(BLOCK_WORDS)) - 1),
                     lambda p: F.slice("block", p + 1, F.size("phrase")) == F.col("phrase"))
    found = (matched.withColumn("places", F.when(F.col("hit") & F.col("phrase").isNotNull(), spots))
             .withColumn("hit", F.col("hit") & (F.col("phrase").isNull() | (F.size("places") > 0)))
             .withColumn("placed", F.col("hit") & F.col("phrase").isNotNull()))
    # Exactly one row of each input row is its first.
    first = (F.col("start") == 0) & (F.coalesce("nth", F.lit(0)) == 0) & F.coalesce("leads", F.lit(True))
    return (found.groupBy("id", "version").agg(
        F.count_if(first).cast("int").alias("copies"),
        F.max("n_words").alias("n_words"),
        F.coalesce(F.sum(F.when(F.col("placed"), F.size("places"))), F.lit(0)).alias("n_phrases"),
        F.min(F.when(F.col("placed"), F.col("start") + F.array_min("places"))).cast("long").alias("first_word"),
        F.max(F.when(F.col("placed"), F.col("start") + F.array_max("places"))).cast("long").alias("last_word"),
        F.array_sort(F.collect_set(F.when(F.col("placed"), F.col("label")))).alias("phrase_labels"),
        F.array_sort(F.collect_set(F.when(F.col("hit"), F.col("label")))).alias("labels"),
        F.coalesce(F.max(F.when(F.col("hit"), F.col("overlap") / F.size("own"))), F.lit(0.0)).alias("score"))
        .withColumn("n_phrases", F.expr("n_phrases div copies"))
        .withColumn("copies", F.explode(F.array_repeat(F.lit(1), F.col("copies")))).drop("copies")
        .withColumnRenamed("id", id_col))
