"""Exact deduplication by content-defined chunk recipes.

A text is cut where its own content says so (at a sentence or line end
after a minimum length), so equal passages give equal chunks wherever
they stand. Each chunk gets a short identifier, and a text becomes the
ordered list of its identifiers, its recipe. Equal recipes mean equal
texts, so only recipes are shuffled and compared, never documents.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablelens.llm.text import lower_ascii
from tablelens.session import cut_lineage

MIN_CHARS = 1024
MAX_CHARS = 16384


def chunks(text: Column, min_chars: int = MIN_CHARS, max_chars: int = MAX_CHARS) -> Column:
    """Cut ``text`` after the first sentence or line end from ``min_chars`` on, else at ``max_chars``."""
    cut = rf"(?s).{{{min_chars - 1},{max_chars - 1}}}?[.!?\n]|.{{1,{max_chars}}}"
    return F.regexp_extract_all(text, F.lit(cut), F.lit(0))


def _identifier(chunk: Column, words: int, bits: int) -> Column:
    return F.array(*[F.shiftrightunsigned(F.xxhash64(F.lit(i), chunk), 64 - bits)
                     for i in range(words)])


def _clash(pieces: DataFrame, words: int, bits: int) -> bool:
    """True if two different chunks share an identifier. SHA-256 tells chunks apart."""
    known = (pieces.select(F.explode("chunks").alias("chunk"))
             .select(_identifier(F.col("chunk"), words, bits).alias("id"),
                     F.unhex(F.sha2("chunk", 256)).alias("digest"))
             .distinct())
    return not known.groupBy("id").count().where("count > 1").isEmpty()


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", *,
                     min_chars: int = MIN_CHARS, max_chars: int = MAX_CHARS,
                     identifier_bits: int = 64) -> DataFrame:
    """Group equal texts; of each group the row with the largest id stays.

    Texts are equal when identical after lower-casing A-Z. Identifiers
    start at two hash words of ``identifier_bits`` and grow by a word until
    no two different chunks share one, so they are verified, not assumed.

    Returns one row per input row: ``id_col``, ``keep_id``, ``group_size``,
    ``kept``, ``text_sha256`` (of the normalised text).

    * A null text counts as empty; all empty texts form one group.
    * A null id is smaller than any other. Rows that repeat both id and text
      all count in ``group_size`` and get the same answer.
    * An empty table gives an empty result.
    """
    texts = docs.select(F.col(id_col).alias("id"),
                        lower_ascii(F.coalesce(F.col(text_col), F.lit(""))).alias("text"))
    pieces = texts.select("id", "text", chunks(F.col("text"), min_chars, max_chars).alias("chunks"))
    words = next(n for n in count(2) if not _clash(pieces, n, identifier_bits))
    recipes = pieces.select(
        "id", F.sha2("text", 256).alias("text_sha256"),
        F.flatten(F.transform("chunks", lambda c: _identifier(c, words, identifier_bits)))
        .alias("recipe"))
    # Saved, so that the join can split a recipe that very many rows share.
    groups = cut_lineage(recipes.groupBy("recipe").agg(F.max("id").alias("keep_id"),
                                                       F.count(F.lit(1)).alias("group_size")))
    return recipes.join(groups, "recipe").select(
        F.col("id").alias(id_col), "keep_id", "group_size",
        F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")
