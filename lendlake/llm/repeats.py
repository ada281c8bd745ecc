"""Remove passages that an earlier document already has, word for word.

A passage is a run of `WINDOW` words or more.  The documents' non-overlapping blocks of `BLOCK` words are the
index, and every rolling run of `BLOCK` words is looked up in it: any window of thirteen words holds a whole
block of seven, so two documents that share a window share a block.  Around the hits, windows are compared
whole, and each word inside a window that also starts in a document with a smaller id goes.  Neighbouring
windows join, which extends a hit to the longest repeat.

Windows are judged on the input, so the first document keeps its text whole, and repeats within a document stay.
Ids are integers; a null id counts as the largest, and rows with equal ids are one document.  Null and empty texts
have no words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendlake.llm import exchange
from lendlake.llm.words import Spans, find_words, ngram_hash, prefix_hash, span_hash, text_slices, whole_ngrams

WINDOW, BLOCK = 13, 7
#: Block keys only choose the windows to compare, so fewer bits do: a chance hit costs a comparison.
BLOCK_BITS = 48
_SHORTEN = np.uint64(64 - BLOCK_BITS)
LAST_ID = np.iinfo(np.int64).max


def _slices(table: pa.Table) -> Iterator[tuple[int, np.ndarray, np.ndarray, Spans, np.ndarray]]:
    for first, data, offsets in text_slices(table["text"]):
        words = find_words(data, offsets)
        yield first, data, offsets, words, span_hash(prefix_hash(data), words.start, words.end)


def _ids(table: pa.Table) -> np.ndarray:
    """Ids as unsigned numbers in the same order."""
    return table["id"].cast(pa.int64()).fill_null(LAST_ID).to_numpy().view(np.uint64) ^ np.uint64(1 << 63)


def _blocks(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Distinct runs of block length in the group; 1 if one document has it, 2 for more, plus 4 if it is a block."""
    ids, keys, owners, starts = _ids(table), [], [], []
    for first, _, _, words, hashes in _slices(table):
        place = np.flatnonzero(whole_ngrams(words, BLOCK))
        keys.append(ngram_hash(hashes, BLOCK)[place] >> _SHORTEN)
        owners.append(ids[words.row[place] + first])
        starts.append((place - words.first[words.row[place]]) % BLOCK == 0)
    keys, owners, starts = (np.concatenate(x) for x in (keys, owners, starts))
    order = np.argsort(keys)
    keys, owners, starts = keys[order], owners[order], starts[order]
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.zeros(0, np.int64)
    if not len(first):
        return keys, keys
    several = np.minimum.reduceat(owners, first) != np.maximum.reduceat(owners, first)
    return keys[first], 1 + several.astype(np.uint64) + 4 * np.logical_or.reduceat(starts, first).astype(np.uint64)


def _shared(facts: np.ndarray, first: np.ndarray) -> np.ndarray:
    """1 where two documents or more have the run and it is a block in one of them."""
    return ((np.add.reduceat(facts & np.uint64(3), first) > 1) & (np.maximum.reduceat(facts, first) > 4)).astype(np.uint64)


def _windows(table: pa.Table, answers: pa.Table, parts: int) -> Iterator[tuple]:
    """Each slice with the places, hashes and owners of the windows around hits."""
    known, _ = _blocks(table)
    hit = exchange.read_answers(answers, known, parts, BLOCK_BITS).astype(np.int64)
    ids = _ids(table)
    for first, data, offsets, words, hashes in _slices(table):
        runs = np.zeros(len(hashes) + 1, np.int64)
        place = np.flatnonzero(whole_ngrams(words, BLOCK))
        runs[place + 1] = exchange.look_up(known, hit, ngram_hash(hashes, BLOCK)[place] >> _SHORTEN) if len(place) else 0
        upto = np.cumsum(runs)
        place = np.flatnonzero(whole_ngrams(words, WINDOW))
        place = place[upto[place + WINDOW - BLOCK + 1] > upto[place]]
        yield first, data, words, place, ngram_hash(hashes, WINDOW)[place], ids[words.row[place] + first]


def _firsts(keys: list[np.ndarray], owners: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct windows of the group and the smallest id that has each."""
    keys, owners = np.concatenate(keys), np.concatenate(owners)
    order = np.argsort(keys)
    keys, owners = keys[order], owners[order]
    if not len(keys):
        return keys, owners
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    return keys[first], np.minimum.reduceat(owners, first)


def _without(data: np.ndarray, words: Spans, gone: np.ndarray) -> pa.Array:
    """The texts' remaining words, joined by one blank."""
    kept = np.flatnonzero(~gone)
    row, size = words.row[kept], words.end[kept] - words.start[kept] + 1
    last = np.append(row[1:] != row[:-1], True)[: len(row)]
    size = size - last
    ends = np.cumsum(size)
    total = int(ends[-1]) if len(ends) else 0
    out = np.append(data, np.uint8(0x20))[np.arange(total) + np.repeat(words.start[kept] - (ends - size), size)]
    out[ends[~last] - 1] = 0x20
    borders = np.concatenate([[0], np.cumsum(np.bincount(row, size, len(words.first) - 1).astype(np.int64))])
    return pa.LargeStringArray.from_buffers(len(borders) - 1, pa.py_buffer(borders), pa.py_buffer(out))


def remove_repeats(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per input row: id, n_words, n_removed and the text left, its words joined by one blank."""
    texts, parts = exchange.group_texts(docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")), "id")
    kind = texts.schema["id"].dataType.simpleString()
    groups = texts.groupBy(exchange.GROUP)

    def ask_blocks(table: pa.Table) -> pa.Table:
        return exchange.questions(table[exchange.GROUP][0].as_py(), *_blocks(table), parts, BLOCK_BITS)

    def ask_windows(table: pa.Table, answers: pa.Table) -> pa.Table:
        found = list(_windows(table, answers, parts))
        keys, owners = _firsts([f[4] for f in found], [f[5] for f in found])
        return exchange.questions(table[exchange.GROUP][0].as_py() if len(table) else 0, keys, owners, parts)

    def strip(table: pa.Table, answers: pa.Table) -> pa.Table:
        found = list(_windows(table, answers, parts))
        keys, own = _firsts([f[4] for f in found], [f[5] for f in found])
        smallest = np.minimum(own, exchange.read_answers(answers, keys, parts, topic=1))
        out = []
        for first, data, words, place, window, owner in found:
            late = place[exchange.look_up(keys, smallest, window) < owner] if len(place) else place
            edge = np.zeros(len(words.row) + 1, np.int64)
            edge[late] += 1
            edge[late + WINDOW] -= 1
            gone = np.cumsum(edge[:-1]) > 0
            rows = len(words.first) - 1
            out.append(pa.table({"id": table["id"].slice(first, rows), "n_words": pa.array(np.diff(words.first), pa.int64()),
                                 "n_removed": pa.array(np.bincount(words.row[gone], minlength=rows), pa.int64()),
                                 "text": _without(data, words, gone).cast(pa.string())}))
        return pa.concat_tables(out).rename_columns([id_column, "n_words", "n_removed", text_column])

    blocks = exchange.answer(groups.applyInArrow(ask_blocks, exchange.ASKED), _shared)
    windows = exchange.answer(groups.cogroup(blocks.groupBy(exchange.GROUP)).applyInArrow(ask_windows, exchange.ASKED),
                              np.minimum.reduceat, topic=1)
    both = blocks.unionByName(windows).groupBy(exchange.GROUP)
    return groups.cogroup(both).applyInArrow(strip, f"`{id_column}` {kind}, n_words bigint, n_removed bigint, `{text_column}` string")


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words removed from every row of `documents`, and a digest of the text left."""
    left = remove_repeats(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return left.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
