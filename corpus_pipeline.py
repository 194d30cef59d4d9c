"""Turn raw documents into packed training sequences, in five stages.

Each stage takes a session, the documents that the stage before kept, and
the folder of the raw tables. Its result is written as Parquet and read
back as the next stage's documents, so a lost executor never costs more
than the stage that runs.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelens.llm.decontamination import find_contamination
from tablelens.llm.language_id import fit_languages, identify_language
from tablelens.llm.line_dedup import drop_repeated_lines
from tablelens.llm.packing import pack_documents
from tablelens.llm.queries import tokenizer_json
from tablelens.llm.simhash_dedup import near_duplicates
from tablelens.session import work_dir
from tablelens.sources.tables import load_table


LANGUAGES = ("de", "en", "es", "fr")


def keep_wanted_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep documents whose text is clearly in one of ``LANGUAGES``, whatever their ``lang`` says.

    Documents with a null text or without a letter go. If no document states
    its language, languages can't be told apart, and all others stay.
    """
    found = identify_language(docs, fit_languages(docs), F.col("text"))
    wanted = found["lang"].isin(*LANGUAGES) & ~found["ambiguous"]
    return docs.where(F.when(found["lang"].isNull(), True).otherwise(wanted))


def drop_boilerplate(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop lines that many documents repeat; every document stays, with ``n_chars`` brought up to date."""
    lines = drop_repeated_lines(docs)
    changed = F.col("n_dropped") > 0
    new = {"text": F.col("kept_text"), "n_chars": F.char_length("kept_text").cast("long")}
    return lines.select(*[
        F.when(changed, new[c]).otherwise(F.col("row")[c]).alias(c) if c in new else F.col("row")[c].alias(c)
        for c in docs.columns])


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate group. Rows without an id stay."""
    copies = near_duplicates(docs).where("doc_id != component_id").select(F.col("doc_id").alias("copy_id"))
    return docs.join(copies.distinct(), docs["doc_id"] == F.col("copy_id"), "left_anti")


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents of which a twentieth or more repeats benchmark items."""
    found = find_contamination(docs, load_table(spark, folder, "benchmark")).where("contaminated")
    bad = found.select(F.col("doc_id").alias("bad_id"), F.col("version").alias("bad_version"))
    same = docs["doc_id"].eqNullSafe(bad["bad_id"]) & (F.xxhash64(docs["text"]) == bad["bad_version"])
    return docs.join(bad, same, "left_anti")


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Tokenise and pack what is left; one row per piece of a document, with its token ids."""
    return pack_documents(docs, tokenizer_json())


STAGES = [
    ("language_id", keep_wanted_languages),
    ("line_dedup", drop_boilerplate),
    ("near_dedup", keep_one_of_near_duplicates),
    ("decontamination", drop_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``; the result is the packed pieces."""
    docs = load_table(spark, sf_dir, "documents")
    folder = f"{work_dir(spark)}/corpus-{uuid.uuid4().hex}"
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
