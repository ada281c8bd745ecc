"""Pack tokenized documents into as few fixed-length training sequences as possible.

Documents are tokenized whole; one longer than a sequence is cut, all others stay in one piece.  How pieces
share sequences is decided on the number of pieces of each length alone, at most one number for each length
up to the sequence length, whatever the size of the corpus:

1. large lengths are split into groups of equal cardinality and rounded up to the largest of their group;
2. the few rounded sizes are packed by a linear program over configurations (sizes that fit one sequence
   together), solved by column generation with a knapsack;
3. actual lengths take the places of the rounded ones, the last place of a sequence taking the longest piece
   that fits;
4. what is left, small pieces above all, goes where it leaves the least room, longest first.  A share of every
   configuration's sequences is left for this step, which ends best with pieces of all lengths.

Every piece then finds its sequence by its length and its rank among the pieces of that length.

A null text is an empty document: one piece that holds the end token.  Repeated rows are packed each on its own.
"""

from __future__ import annotations

import base64
import bisect
import math
import os
import uuid
import zlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lendlake.llm.words import SLICE_BYTES, prefix_hash, span_hash, text_slices
from lendlake.sources import storage

SEQUENCE_TOKENS = 2048
END_TOKEN = 0
VOCABULARY = "byte_bpe_50k.tiktoken"
#: Lengths over this share of a sequence are large; they are rounded to so many sizes.
LARGE_SHARE = 1 / 3
SIZES = 96
#: Share of each configuration's sequences that is packed piece by piece instead.
HELD_BACK = 0.5

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

_ASCII_MARK = np.zeros(256, bool)
_ASCII_MARK[0x21:0x7F] = True
_LATIN_LEAD = np.zeros(256, bool)
_LATIN_LEAD[0xC3:0xE0] = True


_encoders: dict[str, tuple] = {}


def _encoder(path: str) -> tuple:
    """The byte-pair encoder of a rank file and the bytes that each token spells."""
    import tiktoken

    if path in _encoders:
        return _encoders[path]
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    size = np.zeros(max(ranks.values()) + 1, np.int64)
    size[list(ranks.values())] = [len(token) for token in ranks]
    _encoders[path] = tiktoken.Encoding("corpus", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={}), size
    return _encoders[path]


def tokenize(data: np.ndarray, offsets: np.ndarray, path: str) -> tuple[np.ndarray, np.ndarray]:
    """Token ids of all texts of a slice, an end token after each, and the texts' offsets among them.

    No token reaches across a single blank between two visible characters, so texts are cut there and each
    distinct piece is encoded once.  Strings of special tokens are ordinary text.
    """
    encoder, token_bytes = _encoder(path)
    before, after = np.zeros(len(data), bool), np.zeros(len(data), bool)
    before[1:] = _ASCII_MARK[data[:-1]]
    before[2:] |= (data[1:-1] >= 0x80) & _LATIN_LEAD[data[:-2]]
    after[:-1] = _ASCII_MARK[data[1:]] | _LATIN_LEAD[data[1:]]
    cut = (data == 0x20) & before & after
    head = np.zeros(len(data), bool)
    head[offsets[:-1][np.diff(offsets) > 0]] = True
    cut[offsets[1:][np.diff(offsets) > 0] - 1] = False
    start = np.flatnonzero(cut | head)
    end = np.append(start[1:], len(data))[: len(start)]
    first = head[start]

    key = span_hash(prefix_hash(data), start, end) ^ first.astype(np.uint64)
    order = np.argsort(key)
    new = np.diff(key[order], prepend=~key[order[:1]]) != 0
    sample, which = order[new], np.empty(len(key), np.int64)
    which[order] = np.cumsum(new) - 1
    inner, heads = np.flatnonzero(~first[sample]), np.flatnonzero(first[sample])
    size = (end - start)[sample[inner]]
    upto = np.concatenate([[0], np.cumsum(size)])
    text = data[np.arange(upto[-1]) + np.repeat(start[sample[inner]] - upto[:-1], size)]
    ids = [np.array(encoder.encode_ordinary(text.tobytes().decode()), np.uint32)]
    at = np.concatenate([[0], np.cumsum(token_bytes[ids[0]])])
    begin, count = np.zeros(len(sample), np.int64), np.zeros(len(sample), np.int64)
    borders = np.searchsorted(at, upto)
    begin[inner], count[inner] = borders[:-1], np.diff(borders)
    total = len(ids[0])
    for k in heads:
        ids.append(np.array(encoder.encode_ordinary(data[start[sample[k]] : end[sample[k]]].tobytes().decode()), np.uint32))
        begin[k], count[k] = total, len(ids[-1])
        total += len(ids[-1])
    table = np.append(np.concatenate(ids), np.uint32(END_TOKEN))

    rows = len(offsets) - 1
    row = np.searchsorted(offsets, start, side="right") - 1
    after_row = np.searchsorted(row, np.arange(rows), side="right")
    begin = np.insert(begin[which], after_row, len(table) - 1)
    count = np.insert(count[which], after_row, 1)
    row = np.insert(row, after_row, np.arange(rows))
    ends = np.cumsum(count)
    out = table[np.arange(ends[-1]) + np.repeat(begin - (ends - count), count)]
    return out, np.concatenate([[0], np.cumsum(np.bincount(row, count, rows).astype(np.int64))])


def token_pieces(docs: DataFrame, tokens: int, path: str, id_column: str, text_column: str) -> DataFrame:
    """(id, piece, start, length, ids_crc32, task, nth): pieces of each document in order.

    A long document's first piece takes the remainder, the others are full.  `nth` counts the pieces of
    that length in the task that made them.
    """
    source = docs.select(F.col(id_column), F.col(text_column))
    kind = source.schema[0].dataType.simpleString()
    names = [id_column, "piece", "start", "length", "ids_crc32", "task", "nth"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, task = np.zeros(tokens + 1, np.int64), TaskContext.get().partitionId()
        for batch in batches:
            for first, data, offsets in text_slices(batch.column(1), 2 * SLICE_BYTES):
                ids, at = tokenize(data, offsets, path)
                length = np.diff(at)
                pieces = -(-length // tokens)
                row = np.repeat(np.arange(len(length)), pieces)
                piece = np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
                rest = length[row] - (pieces[row] - 1) * tokens
                start = np.where(piece == 0, 0, rest + (piece - 1) * tokens)
                size = np.where(piece == 0, rest, tokens)
                begin = at[row] + start
                crc = [zlib.crc32(ids[a:b]) for a, b in zip(begin.tolist(), (begin + size).tolist())]
                order = np.argsort(size, kind="stable")
                counts = np.bincount(size, minlength=tokens + 1)
                nth = np.empty(len(size), np.int64)
                nth[order] = np.arange(len(size)) - np.repeat(np.cumsum(counts) - counts, counts) + np.repeat(seen, counts)
                seen += counts
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(row + first)), pa.array(piece, pa.int32()), pa.array(start), pa.array(size),
                     pa.array(crc, pa.int64()), pa.array(np.full(len(size), task), pa.int32()), pa.array(nth)], names)

    return source.mapInArrow(run, f"`{id_column}` {kind}, piece int, start bigint, length bigint, ids_crc32 bigint, "
                                  "task int, nth bigint")


def _best_configuration(sizes: np.ndarray, worth: np.ndarray, room: int) -> np.ndarray:
    """How often each size stands in the most valuable set that fits the room."""
    best, choice = np.zeros(room + 1), np.full(room + 1, -1)
    for space in range(int(sizes.min()), room + 1):
        fits = sizes <= space
        value = np.where(fits, best[space - np.minimum(sizes, space)] + worth, -1.0)
        k = int(value.argmax())
        best[space], choice[space] = value[k], k
        if best[space - 1] >= best[space]:
            best[space], choice[space] = best[space - 1], -1
    out, space = np.zeros(len(sizes)), room
    while space > 0:
        if choice[space] < 0:
            space -= 1
        else:
            out[choice[space]] += 1
            space -= int(sizes[choice[space]])
    return out


def configurations(sizes: np.ndarray, counts: np.ndarray, room: int) -> list[tuple[np.ndarray, int]]:
    """(how often each size stands in it, number of sequences) of an optimal fractional packing, rounded down."""
    basis = np.diag(room // sizes).astype(float)
    for _ in range(40 * len(sizes)):
        column = _best_configuration(sizes, np.linalg.solve(basis.T, np.ones(len(sizes))), room)
        if column @ np.linalg.solve(basis.T, np.ones(len(sizes))) <= 1 + 1e-7:
            break
        used, change = np.linalg.solve(basis, counts), np.linalg.solve(basis, column)
        ratio = np.where(change > 1e-9, np.maximum(used, 0) / np.maximum(change, 1e-9), np.inf)
        basis[:, int(ratio.argmin())] = column
    return [(basis[:, k], int(n + 1e-6)) for k, n in enumerate(np.linalg.solve(basis, counts)) if n + 1e-6 >= 1]


def plan_sequences(counts: np.ndarray, room: int = SEQUENCE_TOKENS) -> tuple[np.ndarray, int]:
    """Places for `counts[n]` pieces of each length n, and the number of sequences.

    A place is a row (length, first rank, pieces, first sequence, offset): pieces of one row stand in
    consecutive sequences, all at the same offset.
    """
    left, placed = counts.astype(np.int64).copy(), np.zeros(room + 1, np.int64)
    rows: list[tuple[int, int, int, int, int]] = []
    opened = 0

    def put(length: int, run: tuple[int, int, int]) -> list[tuple[int, int, int]]:
        """One piece of the length into each sequence of the run (first, number, used), as far as pieces go."""
        first, number, used = run
        n = min(number, int(left[length]))
        rows.append((length, int(placed[length]), n, first, used))
        left[length] -= n
        placed[length] += n
        return [(first, n, used + length)] + ([(first + n, number - n, used)] if n < number else [])

    gaps: dict[int, list[tuple[int, int, int]]] = defaultdict(list)
    large = np.arange(room + 1) > room * LARGE_SHARE
    total = int(left[large].sum())
    if total:
        upto = np.cumsum(np.where(large, left, 0))
        ends = np.unique(np.searchsorted(upto, np.ceil(total * np.arange(1, SIZES + 1) / SIZES)))
        each = np.diff(upto[ends], prepend=0)
        for config, number in configurations(ends[each > 0], each[each > 0], room):
            number -= math.ceil(HELD_BACK * number)
            limits = sorted(np.repeat(ends[each > 0], config.astype(int)).tolist(), reverse=True)
            runs, opened = [(opened, number, 0)], opened + number
            for k, limit in enumerate(limits):
                following = []
                while runs:
                    run = runs.pop()
                    fitting = np.flatnonzero(left[: min(room - run[2], room if k == len(limits) - 1 else limit) + 1])
                    if len(fitting):
                        filled, *rest = put(int(fitting[-1]), run)
                        following.append(filled)
                        runs += rest
                    else:
                        following.append(run)
                runs = following
            for run in runs:
                gaps[room - run[2]].append(run)

    open_gaps = sorted(gaps)
    for length in range(room, 0, -1):
        while left[length]:
            k = bisect.bisect_left(open_gaps, length)
            if k == len(open_gaps):
                number = -(-int(left[length]) // (room // length))
                run, opened = (opened, number, 0), opened + number
            else:
                run = gaps[open_gaps[k]].pop()
                if not gaps[open_gaps[k]]:
                    del gaps[open_gaps.pop(k)]
            for run in put(length, run):
                gap = room - run[2]
                if gap:
                    if gap not in gaps:
                        bisect.insort(open_gaps, gap)
                    gaps[gap].append(run)
    return np.array(sorted(rows), np.int64).reshape(-1, 5), opened


def pack_documents(docs: DataFrame, tokens: int = SEQUENCE_TOKENS, vocabulary: str | None = None, id_column: str = "doc_id",
                   text_column: str = "text") -> DataFrame:
    """One row per piece: id, piece, start, length, ids_crc32, sequence_id, offset.

    `vocabulary` is the path of a byte-pair rank file that every executor can read; by default the 50k one
    in the folder named by TOKENIZER_DIR.
    """
    spark = docs.sparkSession
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    stored = storage.warehouse(spark, "token_pieces", uuid.uuid4().hex)
    token_pieces(docs, tokens, path, id_column, text_column).write.parquet(stored)
    pieces = spark.read.parquet(stored)

    by_task = pieces.groupBy("length", "task").agg(F.count(F.lit(1)).alias("n"))
    counts = np.zeros(tokens + 1, np.int64)
    for r in by_task.groupBy("length").agg(F.sum("n").alias("n")).collect():
        counts[r.length] = r.n
    shared = spark.sparkContext.broadcast(plan_sequences(counts, tokens)[0])
    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    before = by_task.select("length", "task", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    kind = pieces.schema[0].dataType.simpleString()
    names = [id_column, "piece", "start", "length", "ids_crc32"]

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        length, first, _, sequence, offset = shared.value.T
        borders = (length << 48) + first
        for batch in batches:
            rank = batch.column(5).to_numpy()
            k = np.searchsorted(borders, (batch.column(3).to_numpy() << 48) + rank, side="right") - 1
            yield pa.RecordBatch.from_arrays([*batch.columns[:5], pa.array(sequence[k] + rank - first[k]), pa.array(offset[k])],
                                             [*names, "sequence_id", "offset"])

    ranked = pieces.join(before, ["length", "task"]).select(*names, (F.col("before") + F.col("nth")).alias("rank"))
    return ranked.mapInArrow(place, f"`{id_column}` {kind}, piece int, start bigint, length bigint, ids_crc32 bigint, "
                                    "sequence_id bigint, offset bigint")


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack every row of `documents` into sequences of 2048 tokens."""
    return pack_documents(spark.read.parquet(f"{data_dir}/documents.parquet"))
