"""Quality rules on repetition: how much of a text stands inside repeated n-grams and repeated lines.

Every text is measured whole, inside the task that reads it: n-gram hashes of several lengths are rolled
over its words, and the characters of all words inside an n-gram seen earlier in the same text are
counted.  Texts with more than one symbol for ten words go too.  Nothing is shuffled, so a hot source or a
large group of copies costs no more than other rows.

Null and empty texts have no words: all counts are 0 and the text is rejected as too short.  Repeated
rows are measured each on its own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendlake.llm.words import find_words, mix, ngram_hash, prefix_hash, span_hash, text_slices, whole_ngrams

#: Largest share of a text's word characters that may stand in n-grams of that length seen earlier in it.
NGRAM_SHARE = {5: 0.15, 6: 0.14, 7: 0.13, 8: 0.12, 9: 0.11, 10: 0.10}
#: Largest share of word characters in lines equal to an earlier line.
LINE_SHARE = 0.20
MIN_WORDS = 10
#: Words in 5-word windows found twice or more, as a percentage of all words.
MAX_REPEAT_PERCENT = 20
#: Symbols of mark-up and noise for each word.
MAX_SYMBOLS_PER_WORD = 0.1

SYMBOL = np.zeros(256, bool)
SYMBOL[list(b"#*$%&|<>")] = True

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def _repeats(key: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(value found twice or more, value found at an earlier place) for every place."""
    twice, later = np.zeros(len(key), bool), np.zeros(len(key), bool)
    if len(key):
        order = np.argsort(key)
        new = np.ones(len(key), bool)
        new[1:] = key[order[1:]] != key[order[:-1]]
        begin = np.flatnonzero(new)
        twice[order] = np.repeat(np.diff(np.append(begin, len(key))) > 1, np.diff(np.append(begin, len(key))))
        later[:] = twice
        later[np.minimum.reduceat(order, begin)] = False
    return twice, later


def _covered(places: np.ndarray, n: int, size: int) -> np.ndarray:
    """True for every word inside an n-gram that starts at one of the places."""
    edge = np.zeros(size + 1, np.int32)
    edge[places] += 1
    edge[places + n] -= 1
    return np.cumsum(edge[:-1]) > 0


def measure(data: np.ndarray, offsets: np.ndarray) -> dict[str, np.ndarray]:
    """Counts and shares of each text of a slice."""
    rows = len(offsets) - 1
    words, prefix = find_words(data, offsets), prefix_hash(data)
    hashes = span_hash(prefix, words.start, words.end)
    chars_before = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
    symbols_before = np.concatenate([[0], np.cumsum(SYMBOL[data])])
    chars = chars_before[words.end] - chars_before[words.start]
    total = np.bincount(words.row, chars, rows)
    out = {"n_words": np.diff(words.first), "word_chars": total, "n_symbols": np.diff(symbols_before[offsets])}

    start = np.unique(np.concatenate([offsets[:-1], np.flatnonzero(data == 0x0A) + 1]))
    start = start[start < len(data)]
    end = np.append(start[1:], len(data))[: len(start)]
    end = end - (data[end - 1] == 0x0A)
    from_word, to_word = np.searchsorted(words.start, start), np.searchsorted(words.start, end)
    full = to_word > from_word
    start, end, from_word, to_word = start[full], end[full], from_word[full], to_word[full]
    row = words.row[from_word]
    _, later = _repeats(mix(span_hash(prefix, start, end) + row.astype(np.uint64)))
    out["n_dup_lines"] = np.bincount(row[later], minlength=rows)
    chars_to = np.concatenate([[0], np.cumsum(chars)])
    shares = [np.bincount(row[later], (chars_to[to_word] - chars_to[from_word])[later], rows) / LINE_SHARE]

    for n, share in NGRAM_SHARE.items():
        place = np.flatnonzero(whole_ngrams(words, n))
        twice, later = _repeats(mix(ngram_hash(hashes, n)[place] + words.row[place].astype(np.uint64)))
        if n == 5:
            inside = _covered(place[twice], n, len(hashes))
            out["n_repeat_words"] = np.bincount(words.row[inside], minlength=rows)
        inside = _covered(place[later], n, len(hashes))
        shares.append(np.bincount(words.row[inside], chars[inside], rows) / share)
    out["worst_share"] = np.max(shares, axis=0) / np.maximum(total, 1)
    return out


def _verdicts(column: pa.Array) -> dict[str, np.ndarray]:
    parts = [measure(data, offsets) for _, data, offsets in text_slices(column)]
    out = {k: np.concatenate([p[k] for p in parts]) for k in parts[0]}
    out["base_failed"] = (out["n_words"] < MIN_WORDS) | (100 * out["n_repeat_words"] > MAX_REPEAT_PERCENT * out["n_words"])
    noisy = out["n_symbols"] > MAX_SYMBOLS_PER_WORD * out["n_words"]
    out["kept"] = ~(out["base_failed"] | noisy | (out["worst_share"] > 1))
    return out


def repetition_report(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per input row: its id, counts, `worst_share` (the largest share divided by its limit) and verdict."""
    source = docs.select(F.col(id_column), F.col(text_column))
    kind = source.schema[0].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                v = _verdicts(batch.column(1))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), *(pa.array(v[k].astype(np.int64)) for k in COUNTS), pa.array(v["worst_share"]),
                     pa.array(v["base_failed"]), pa.array(v["kept"])],
                    [id_column, *COUNTS, "worst_share", "base_failed", "kept"])

    return source.mapInArrow(run, f"`{id_column}` {kind}, {', '.join(f'{k} bigint' for k in COUNTS)}, "
                                  "worst_share double, base_failed boolean, kept boolean")


def keep_unrepetitive(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """The input rows, with all their columns, whose text passes every rule."""
    at = docs.columns.index(text_column)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield batch.filter(pa.array(_verdicts(batch.column(at))["kept"]))

    return docs.mapInArrow(run, docs.schema)


def document_repetition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repetition counts and verdict of every row of `documents`."""
    return repetition_report(spark.read.parquet(f"{data_dir}/documents.parquet"))
