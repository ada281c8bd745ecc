"""Packing, the web archive and the whole pipeline: round trips."""

from __future__ import annotations

import base64
import bisect
import hashlib
import os
import tempfile
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from lendlake.llm import archive, packing


def test_every_token_has_one_place(docs, no_docs, texts):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    pieces = packing.pack_documents(docs, tokens=64).toPandas()
    for i, t in texts.items():
        ids = np.array(tokenizer.encode(t or "", add_special_tokens=False).ids + [0], "<u4")
        mine = pieces[pieces.doc_id.isna() if i is None else pieces.doc_id == i].sort_values("piece")
        assert mine.length.sum() == len(ids) and (mine.length[1:] == 64).all()
        assert (mine.start == mine.length.cumsum() - mine.length).all()
        assert [zlib.crc32(ids[s : s + n].tobytes()) for s, n in zip(mine.start, mine.length)] == list(mine.ids_crc32)
    order = pieces.sort_values(["sequence_id", "offset"]).groupby("sequence_id")
    assert (order.length.cumsum() - order.obj.length == order.obj.offset).all() and order.length.sum().max() <= 64
    assert packing.pack_documents(no_docs).count() == 0


def test_plans_are_close_to_the_bound():
    counts = np.random.default_rng(3).integers(1, 200, 513)
    counts[0] = 0
    rows, sequences = packing.plan_sequences(counts, 512)
    assert (np.bincount(rows[:, 0], rows[:, 2], 513) == counts).all()
    assert sequences <= 1.01 * (counts @ np.arange(513)) / 512 + 1


def test_archive_round_trip(spark):
    pages = [(3, "u3", "<p>é</p>"), (1, "u1", "<p>é</p>"), (2, None, None), (4, "u4", ""), (5, "u5", "other")]
    df = spark.createDataFrame(pages, "page_id bigint, url string, html string")
    folder = archive.write_archive(df, f"{tempfile.mkdtemp(prefix='run-', dir='/tmp')}/archive")
    assert spark.read.parquet(f"{folder}/payloads").count() == 3
    got = {r.page_id: r for r in archive.read_archive(spark, folder).select(
        "*", archive.record_bytes(F.col("header"), F.col("payload")).alias("record"),
        archive.base32_sha1(F.col("payload")).alias("digest")).collect()}
    for i, _, html in pages:
        body = (html or "").encode()
        assert bytes(got[i].payload) == body and got[i].digest == base64.b32encode(hashlib.sha1(body).digest()).decode()
        revisit = i in (3, 4)
        head, _, block = bytes(got[i].record).partition(b"\r\n\r\n")
        fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
        assert fields["WARC-Type"] == ("revisit" if revisit else "response")
        assert int(fields["Content-Length"]) == len(block) - 4 and block.endswith((b"" if revisit else body) + b"\r\n\r\n")
    assert "<urn:x-page:1>" in got[3].header.decode().split("WARC-Refers-To")[1]


def test_damaged_payload_ends_the_read(spark):
    df = spark.createDataFrame([(1, "u", "text")], "page_id bigint, url string, html string")
    folder = archive.write_archive(df, f"{tempfile.mkdtemp(prefix='run-', dir='/tmp')}/archive")
    broken = spark.read.parquet(f"{folder}/payloads").withColumn("payload", F.encode(F.lit("texT"), "UTF-8")).toPandas()
    spark.createDataFrame(broken).write.mode("append").parquet(f"{folder}/payloads")
    with pytest.raises(Exception, match="damaged payload"):
        archive.read_archive(spark, folder).collect()


def stored(df):
    folder = f"{tempfile.mkdtemp(prefix='run-', dir='/tmp')}/documents"
    df.write.parquet(folder)
    return df.sparkSession.read.parquet(folder)


def test_a_copy_with_a_fifth_appended_is_dropped(spark):
    words = [f"w{k}" for k in range(1210)]
    docs = stored(spark.createDataFrame([(1, " ".join(words[:1000])), (2, " ".join(words)), (3, "another text")], "doc_id bigint, text string"))
    assert sorted(r.doc_id for r in corpus_pipeline.keep_one_of_each_group(spark, docs, "").collect()) == [1, 3]


def test_one_row_of_each_group_stays_whatever_the_ids(spark):
    prose = {name: " ".join(f"{name}{k}" for k in range(50)) for name in "abcde"}
    rows = [(1, "a"), (1, "a"), (1, "a"), (None, "b"), (None, "b"), (2, "c"), (3, "c"), (3, "d"), (None, "e"), (4, "e")]
    docs = stored(spark.createDataFrame([(i, prose[name]) for i, name in rows], "doc_id bigint, text string").repartition(3))
    kept = corpus_pipeline.keep_one_of_each_group(spark, docs, "").collect()
    assert sorted((r.text[0], r.doc_id) for r in kept) == [("a", 1), ("b", None), ("c", 2), ("d", 3), ("e", 4)]


def test_pipeline_keeps_columns_and_packs(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    kept = corpus_pipeline.keep_good_texts(spark, docs, sf001)
    assert kept.columns == docs.columns and 0 < kept.count() < docs.count()
    packed = corpus_pipeline.run(spark, sf001)
    assert 0 < packed.select("doc_id").distinct().count() < kept.count()


def test_leaks_go_by_row_and_clean_texts_stay(spark):
    item = " ".join(f"question{k}" for k in range(25)) + " answer"
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    spark.createDataFrame([(1, item)], "item_id bigint, text string").write.parquet(f"{folder}/benchmark.parquet")
    clean = " ".join(f"word{k}" for k in range(60))
    docs = stored(spark.createDataFrame([(None, item, 1), (None, clean, 2), (7, f"{clean} {item}", 3), (7, clean, 4)], "doc_id bigint, text string, row int"))
    assert sorted(r.row for r in corpus_pipeline.drop_benchmark_leaks(spark, docs, folder).collect()) == [2, 4]


def best_fit(lengths, room):
    """Sequences that the rule "longest piece first, where it leaves the least room" needs."""
    gaps, opened = [], 0
    for length in sorted(lengths, reverse=True):
        k = bisect.bisect_left(gaps, length)
        opened, gap = (opened + 1, room) if k == len(gaps) else (opened, gaps.pop(k))
        bisect.insort(gaps, gap - length)
    return opened


def test_plans_need_no_more_sequences_than_best_fit():
    for seed in range(3):
        lengths = np.random.default_rng(seed).lognormal(6, 1, 6000).astype(int).clip(1, 2048)
        assert packing.plan_sequences(np.bincount(lengths, minlength=2049))[1] <= best_fit(lengths.tolist(), 2048)
