"""Ready-made jobs over the tables ``documents``, ``embeddings``, ``pages``, ``labels`` and ``benchmark``.

Each takes a session and the folder of the tables, runs one operator over
the whole table and reports its result as ids, counts and digests.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelens.llm.decontamination import find_contamination
from tablelens.llm.embedding_dedup import near_duplicate_vectors
from tablelens.llm.exact_dedup import exact_duplicates
from tablelens.llm.hard_negatives import mine_hard_negatives
from tablelens.llm.language_id import fit_languages, identify_language
from tablelens.llm.license_scan import scan_licenses
from tablelens.llm.line_dedup import drop_repeated_lines
from tablelens.llm.manifest import manifest_proofs
from tablelens.llm.packing import pack_documents
from tablelens.llm.simhash_dedup import near_duplicates
from tablelens.llm.substring_dedup import remove_repeated_passages
from tablelens.llm.toxicity import fit_toxicity, toxicity
from tablelens.llm.warc import read_archives, write_archives
from tablelens.session import work_dir
from tablelens.sources.tables import load_table

TOKENIZER_FILE = "word_bpe_49k.json"


def held_out(doc_id: Column) -> Column:
    """A fifth of all documents, chosen by id, from which no model learns."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def tokenizer_json(folder: str | None = None) -> str:
    """The tokenizer file's content; ``folder`` defaults to TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), encoding="utf-8") as f:
        return f.read()


def exact_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Which document of each group of equal texts stays."""
    return exact_duplicates(load_table(spark, folder, "documents"))


def repeated_line_report(spark: SparkSession, folder: str) -> DataFrame:
    """How many lines each document loses because others repeat them, and what is left."""
    lines = drop_repeated_lines(load_table(spark, folder, "documents"))
    return lines.select("row.doc_id", "n_lines", "n_dropped", F.sha2("kept_text", 256).alias("kept_sha256"))


def license_report(spark: SparkSession, folder: str) -> DataFrame:
    """License phrases and notices in each document."""
    return scan_licenses(load_table(spark, folder, "documents")).select(
        "doc_id", "n_words", F.col("n_phrases").alias("n_base"), "first_word", "last_word",
        F.array_join("phrase_labels", ",").alias("base_labels"),
        F.array_join("labels", ",").alias("labels"), "score")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences."""
    return pack_documents(load_table(spark, folder, "documents"), tokenizer_json()).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document repeats benchmark items, and which."""
    found = find_contamination(load_table(spark, folder, "documents"), load_table(spark, folder, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
                        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"), "contaminated")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of each document, learned from labelled documents outside the held-out fifth."""
    docs = load_table(spark, folder, "documents")
    labels = load_table(spark, folder, "labels")
    index = fit_toxicity(docs, labels.where(~held_out(F.col("doc_id"))))
    scored = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"),
                         toxicity(docs, index, F.col("text")).alias("found"))
    return scored.select("doc_id", "held_out", "found.score",
                         (F.col("found.score") >= 0.5).cast("int").alias("predicted"), "found.evidence")


def repeated_passage_report(spark: SparkSession, folder: str) -> DataFrame:
    """How much text each document loses because earlier documents hold the same passages."""
    return remove_repeated_passages(load_table(spark, folder, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of each document, learned from labelled documents outside the held-out fifth."""
    docs = load_table(spark, folder, "documents")
    model = fit_languages(docs.where(~held_out(F.col("doc_id"))))
    found = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"),
                        identify_language(docs, model, F.col("text")).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score",
                        "found.ambiguous")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of each document."""
    return near_duplicates(load_table(spark, folder, "documents"))


def page_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Write the pages to WARC archives, read them back and list their records."""
    path = f"{work_dir(spark)}/page-archives-{uuid.uuid4().hex}"
    write_archives(load_table(spark, folder, "pages"), path)
    number = lambda urn: F.nullif(F.regexp_extract(urn, r"^<urn:record:(.*)>$", 1), F.lit("")).cast("long")
    return read_archives(spark, path).select(
        number("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        number("refers_to").alias("refers_to"))


def near_duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Links, group and fate of each embedding among near-duplicates."""
    return near_duplicate_vectors(load_table(spark, folder, "embeddings"))


def hard_negative_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Hard negatives for every fiftieth embedding. A seventh of the labels move on by one, so that
    copies with different labels occur."""
    moved = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    rows = load_table(spark, folder, "embeddings").withColumn("label", moved)
    return mine_hard_negatives(rows, F.col("vec_id") % 50 == 0)


def document_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Proof of each document against the dataset's root, with a seventh of the lengths changed to show it."""
    fields = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars", "text")]
    changed = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 0, F.lit(False))
    observed = [*fields[:3], F.col("n_chars") + changed.cast("int"), fields[4]]
    return manifest_proofs(load_table(spark, folder, "documents"), fields, observed)
