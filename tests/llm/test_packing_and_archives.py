"""Round trips of packed sequences and WARC archives, and the whole pipeline."""

from __future__ import annotations

import gzip
import os
import random
import tempfile
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tablelens.llm.packing import HarmonicPacker, pack_documents
from tablelens.llm.queries import tokenizer_json
from tablelens.llm.warc import digest, read_archives, read_records, record_bytes, write_archives


def test_packed_pieces_restore_every_document(docs, texts, no_docs):
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    odd = "It's a.b, c.), <|endoftext|> <|ENDOFTEXT|> 3.5 ΣΑΣ. don't,"
    docs = docs.union(docs.limit(1).replace(7, 7).selectExpr("500L", f'"{odd}"', *[f"`{c}`" for c in docs.columns[2:]]))
    tokenizer = Tokenizer.from_str(tokenizer_json())
    expected = sorted(b"".join(i.to_bytes(4, "little") for i in tokenizer.encode(t or "", add_special_tokens=False).ids + [2])
                      for _, t in [*texts, (500, odd)])
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in pack_documents(docs, tokenizer_json(), capacity=256).collect():
        assert len(r["ids"]) == 4 * r["length"] > 0
        pieces[r["doc_id"], r["doc_tokens"]].append((r["start"], bytes(r["ids"])))
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    restored = []
    for (_, total), own in pieces.items():
        copies = sum(1 for start, _ in own if start == 0)  # repeated rows are documents of their own
        if copies == 1:
            own.sort()
            assert [s for s, _ in own] == [sum(len(x) // 4 for _, x in own[:i]) for i in range(len(own))]
            restored.append(b"".join(x for _, x in own))
        else:
            assert sum(len(x) // 4 for _, x in own) == copies * total
    assert all(r in expected for r in restored) and len(restored) > 50
    for own in sequences.values():
        own.sort()
        total = sum(n for _, n in own)
        assert [o for o, _ in own] == [sum(n for _, n in own[:i]) for i in range(len(own))]
        assert total == 256 or total < 256 and total & (total - 1) == 0
    assert pack_documents(no_docs, tokenizer_json()).count() == 0


def test_a_sequence_has_one_cut_at_most():
    packer = HarmonicPacker(100)
    full = [s for i in range(400) for s in packer.add(i, b"\0" * 4 * (i * 37 % 90 + 3))]
    assert all(sum(len(p[2]) // 4 for p in s) == 100 for s in full)
    # A document's pieces are whole but for those at cuts, one to a sequence.
    starts = [p[1] for s in full for p in s]
    assert sum(1 for s in starts if s) <= len(full)


def test_archives_return_every_payload(spark):
    # Made-up pages with equal, empty and missing payloads.
    pages = [(1, "http://a/1", "<p>é</p>"), (2, "http://a/2", "<p>é</p>"), (3, None, None), (4, "http://a/4", ""),
             (5, "http://a/5\r\nX: y", "x\r\n\r\nWARC/1.1\r\n" * 9000), (6, "http://a/6", "<b>"), (6, "http://a/6", "<b>")]
    path = tempfile.mkdtemp() + "/archives"
    write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), path, records_per_archive=2)
    got = {(r["record_id"], r["record_type"], r["refers_to"], r["payload_digest"], r["payload_bytes"],
            None if r["payload"] is None else bytes(r["payload"]), r["intact"]) for r in read_archives(spark, path).collect()}
    last = {"<p>é</p>": 2, "": 4}
    expected = set()
    for i, _, html in pages:
        data, first = (html or "").encode(), last.get(html or "", i)
        urn = f"<urn:record:{i}>"
        expected.add((urn, "response", None, digest(data), len(data), data, True) if first == i else
                     (urn, "revisit", f"<urn:record:{first}>", digest(data), len(data), None, True))
    assert got == expected
    empty = tempfile.mkdtemp() + "/archives"
    write_archives(spark.createDataFrame([], "page_id long, url string, html string"), empty)
    assert read_archives(spark, empty).count() == 0


def test_damaged_archives_are_noticed():
    # A record made up for the test, then changed or cut.
    record = record_bytes("<urn:record:1>", "http://a", b"payload", "2024-01-01T00:00:00Z")
    assert [r["intact"] for r in read_records(record * 3)] == [True] * 3
    changed = gzip.compress(gzip.decompress(record).replace(b"payload\r\n", b"pAyload\r\n"))
    assert [r["intact"] for r in read_records(changed)] == [False]
    for bad in (record[:-9], gzip.compress(gzip.decompress(record)[:-12]), gzip.compress(b"text")):
        with pytest.raises(ValueError):
            list(read_records(bad))


def test_pipeline_keeps_clean_documents_and_their_columns(spark, docs, no_docs):
    import corpus_pipeline

    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    for table in (docs, no_docs):
        kept, path = table, tempfile.mkdtemp()
        for name, stage in corpus_pipeline.STAGES:
            before = {r[0] for r in kept.select("doc_id").collect()}
            stage(spark, kept, folder).write.parquet(f"{path}/{name}")
            kept = spark.read.parquet(f"{path}/{name}")
            after = {r[0] for r in kept.select("doc_id").collect()}
            assert after <= before
            if name != corpus_pipeline.STAGES[-1][0]:
                assert kept.columns == table.columns
            if table is docs and name == "language_id":
                assert before - after == {1, 2, 3, 7}
            if table is docs and name == "near_dedup":
                assert {20, 60} <= after and not {61, 62} & after


def test_documents_of_unwanted_languages_go(spark):
    import corpus_pipeline

    # Two made-up languages with letters of their own; "xx" isn't wanted.
    rng = random.Random(8)
    text = lambda letters: " ".join("".join(rng.choice(letters) for _ in range(5)) for _ in range(60))
    rows = [(i, text("abcdefg" if i % 2 else "opqrstu"), "en" if i % 2 else "xx") for i in range(100)]
    rows += [(200, text("opqrstu"), "en"), (201, text("abcdefg"), "xx"), (202, None, "en"), (203, "42", "en")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    kept = corpus_pipeline.keep_wanted_languages(spark, docs, "")
    assert {r.doc_id for r in kept.collect()} == {i for i in range(100) if i % 2} | {201}
    unlabelled = docs.withColumn("lang", F.lit(None).cast("string"))
    assert corpus_pipeline.keep_wanted_languages(spark, unlabelled, "").count() == 102
