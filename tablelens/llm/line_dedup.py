"""Removal of lines that many documents repeat.

Lines are exploded, normalised and hashed; only hashes and positions are
shuffled to find the repeated ones. Each text then moves once, to meet
the positions it loses, and is put together from the stretches between.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablelens.llm.text import BLANKS, lower_ascii, wide_hash
from tablelens.session import cut_lineage

MIN_CHARS = 40
MIN_DOCUMENTS = 5


def drop_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", *,
                        min_chars: int = MIN_CHARS, min_documents: int = MIN_DOCUMENTS
                        ) -> DataFrame:
    """Drop lines found in ``min_documents`` or more documents, except from the largest id.

    A line's key is the line without white space at its ends, A-Z
    lower-cased; keys under ``min_chars`` characters never count. The
    document with the largest id that holds a repeated key keeps its lines.

    Returns one row per input row: ``row`` (a struct of all input columns),
    ``n_lines`` (before), ``n_dropped`` and ``kept_text``.

    * A null or empty text is one empty line; a text that loses all lines becomes empty.
    * Rows that repeat an id are one document when documents are counted.
      Rows without an id don't count as holders, but lose repeated lines.
    * An empty table gives an empty result.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"),
                       F.col(id_col).alias("id"), F.xxhash64(text).alias("version"),
                       text.alias("text"))
    keys = (rows.select("id", "version", F.posexplode(F.split(lower_ascii(F.col("text")), "\n", -1))
                        .alias("position", "line"))
            .select("id", "version", "position", F.btrim("line", F.lit(BLANKS)).alias("key"))
            .where(F.char_length("key") >= min_chars))
    first, second = wide_hash(F.col("key"))
    keys = keys.select("id", "version", "position", first.alias("h1"), second.alias("h2"))
    # Saved, so that the join below sees two plain shuffles and can split a hot line's rows.
    repeated = cut_lineage(keys.groupBy("h1", "h2")
                           .agg(F.count_distinct("id").alias("holders"), F.max("id").alias("keeper"))
                           .where(F.col("holders") >= min_documents).select("h1", "h2", "keeper"))
    drops = (keys.join(repeated, ["h1", "h2"]).where(~F.col("id").eqNullSafe(F.col("keeper")))
             .groupBy(F.col("id").alias("drop_id"), F.col("version").alias("drop_version"))
             .agg(F.sort_array(F.collect_set("position")).alias("drops")))
    lines = F.split("text", "\n", -1)
    joined = (rows.join(drops, F.col("id").eqNullSafe(F.col("drop_id"))
                        & (F.col("version") == F.col("drop_version")), "left")
              .select("row", lines.alias("lines"),
                      F.coalesce("drops", F.array().cast("array<int>")).alias("drops")))
    # The lines that stay are the stretches between neighbouring dropped positions.
    bounds = F.concat(F.array(F.lit(-1)), F.col("drops"), F.array(F.size("lines")))
    stretches = F.transform(
        F.sequence(F.lit(0), F.size("drops")),
        lambda i: F.slice("lines", F.get("bounds", i) + 2,
                          F.get("bounds", i + 1) - F.get("bounds", i) - 1))
    return (joined.withColumn("bounds", bounds)
            .select("row", F.size("lines").cast("long").alias("n_lines"),
                    F.size("drops").cast("long").alias("n_dropped"),
                    F.when(F.size("drops") == 0, F.array_join("lines", "\n"))
                    .otherwise(F.array_join(F.flatten(stretches), "\n")).alias("kept_text")))
