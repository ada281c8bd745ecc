"""Benchmark decontamination: find training texts that contain test items.

Test items are indexed with BM25 weights, as a share of the score that an item reaches against itself.  Every
text is cut into overlapping passages, long enough that any item stands whole in one of them, and every
passage is a query.  As in block-max WAND, bounds come first: a passage whose terms cannot reach the threshold
for any item is passed over, then whole blocks of items are, and only the rest are scored.  Items above the
threshold are checked for shared word sequences in their question (all but the last sentence) and their
answer (the last sentence).  A question of `LEAST_QUESTION` words or more is also indexed on its own, so it is
found with any answer or none, however long the item's answer is.  Words are runs of letters and digits, in
lower case, so an item is also found in capitals, in quotation marks or between other punctuation.

The items are a stated query set; they are read in blocks of `ITEMS_AT_ONCE`, each sent to all tasks, and
every block scans the texts once.  Texts and items without a word match nothing.  Repeated items and repeated
texts are each reported.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from lendlake.llm.words import Spans, find_words, ngram_hash, prefix_hash, span_hash, text_slices

K1, B = 1.2, 0.75
#: Share of an item's own score, or of its question's, that a passage must reach.
THRESHOLD = 0.6
#: Share of three-word sequences of the question and of the answer that the passage must hold.
QUESTION_OVERLAP, ANSWER_OVERLAP = 0.5, 0.5
#: With so much of the question, a changed answer is a leak as well.
WHOLE_QUESTION = 0.8
#: Words of a question that is looked for without its answer; shorter ones are often common phrases.
LEAST_QUESTION = 8
ITEMS_AT_ONCE = 5_000
#: Entries of the index, items and questions, that share a bound.
BLOCK = 32
#: Shortest passage step in words; a longer item makes the step as long as itself.
LEAST_STEP = 32


def plain_texts(column: pa.Array) -> pa.Array:
    """The texts in lower case with one blank for whatever stands between words."""
    return pc.replace_substring_regex(pc.utf8_lower(column), r"[^\pL\pM\pN]+", " ")


def hashed_words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, Spans]:
    """Hashes of the words of a slice."""
    words = find_words(data, offsets)
    return span_hash(prefix_hash(data), words.start, words.end), words


def _grams(text: str) -> tuple[int, np.ndarray]:
    """Distinct three-word sequences, or all words as one sequence where there are fewer."""
    data = np.frombuffer(plain_texts(pa.array([text], pa.string()))[0].as_py().encode(), np.uint8)
    hashes, _ = hashed_words(data, np.array([0, len(data)]))
    n = min(3, max(1, len(hashes)))
    return n, np.unique(ngram_hash(hashes, n))


@dataclass
class ItemIndex:
    terms: np.ndarray  # sorted word hashes
    best: np.ndarray  # largest weight of each rarer term in any entry, 0 for the common ones
    common: float  # largest sum of the common terms' weights in any entry
    block_best: np.ndarray  # largest weight of each term within each block of entries
    first: np.ndarray  # postings of term t: first[t]:first[t + 1]
    entry: np.ndarray
    weight: np.ndarray
    owner: np.ndarray  # item of each entry: first all items, then the questions that stand on their own
    step: int
    parts: list[tuple[tuple[int, np.ndarray], ...]]  # question and answer: length and hashes of their sequences


def build_index(texts: list[str]) -> ItemIndex:
    """BM25 postings of the items and of their questions, weights divided by each entry's score against itself.

    How rare a term is and how long items are is told from whole items alone.
    """
    cut = [re.match(r"(?s)(.*(?:[.!?]\s|\n))\s*(\S*\w.*)$", t.strip()) for t in texts]
    parts = [(_grams(m[1]), _grams(m[2])) if m else (_grams(t),) * 2 for m, t in zip(cut, texts)]
    asked = plain_texts(pa.array([m[1] if m else "" for m in cut], pa.string())).to_pylist()
    alone = [i for i, question in enumerate(asked) if len(question.split()) >= LEAST_QUESTION]
    owner = np.array([*range(len(texts)), *alone])

    column = pa.array([*plain_texts(pa.array(texts, pa.string())).to_pylist(), *(asked[i] for i in alone)], pa.string())
    found = [(h, w.row + first) for first, data, offsets in text_slices(column) for h, w in [hashed_words(data, offsets)]]
    hashes, row = (np.concatenate(x) for x in zip(*found))
    length = np.bincount(row, minlength=len(owner))
    terms, term = np.unique(hashes, return_inverse=True)
    pair, count = np.unique(term * len(owner) + row, return_counts=True)
    term, entry = pair // len(owner), pair % len(owner)
    holders = np.bincount(term[entry < len(texts)], minlength=len(terms))
    rarity = np.log1p((len(texts) - holders + 0.5) / (holders + 0.5))
    usual = max(1.0, length[: len(texts)].mean())
    weight = rarity[term] * count * (K1 + 1) / (count + K1 * (1 - B + B * length[entry] / usual))
    weight /= np.bincount(entry, weight, len(owner))[entry]
    block_best = np.zeros((len(terms), -(-len(owner) // BLOCK)))
    np.maximum.at(block_best, (term, entry // BLOCK), weight)
    share, common = np.zeros(len(owner)), np.zeros(len(terms), bool)
    first = np.searchsorted(term, np.arange(len(terms) + 1))
    for t in np.argsort(-holders, kind="stable"):
        held = slice(first[t], first[t + 1])
        if (share[entry[held]] + weight[held]).max() > THRESHOLD / 2:
            break
        share[entry[held]] += weight[held]
        common[t] = True
    return ItemIndex(terms, np.where(common, 0.0, block_best.max(1)), float(share.max()), block_best, first, entry, weight, owner,
                     max(LEAST_STEP, int(length.max())), parts)


def _ranges(first: np.ndarray, size: np.ndarray) -> np.ndarray:
    """All numbers of the ranges first..first+size-1, one after the other."""
    ends = np.cumsum(size)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(first - (ends - size), size)


def search(data: np.ndarray, offsets: np.ndarray, index: ItemIndex, threshold: float = THRESHOLD) -> Iterator[tuple]:
    """(row, item, score, question overlap, answer overlap) of each item that a text contains.

    Every passage above the threshold is checked; of those that hold the item the one with the best score counts.
    The score is that of the whole item, or of its question where only that reaches the threshold.
    """
    hashes, words = hashed_words(data, offsets)
    if not len(index.terms):
        return
    term = np.minimum(np.searchsorted(index.terms, hashes), len(index.terms) - 1)
    known = index.terms[term] == hashes
    upto = np.concatenate([[0], np.cumsum(np.where(known, index.best[term], 0.0))])
    size = np.diff(words.first)
    passages = np.maximum(1, -(-size // index.step) - 1)
    row = np.repeat(np.arange(len(size)), passages)
    begin = words.first[row] + index.step * _ranges(np.zeros(len(size), np.int64), passages)
    end = np.minimum(begin + 2 * index.step, words.first[row + 1])
    hopeful = upto[end] - upto[begin] + index.common >= threshold
    row, begin, end = row[hopeful], begin[hopeful], end[hopeful]
    best: dict[tuple[int, int], tuple] = {}
    for at in range(0, len(row), 1024):
        part = slice(at, at + 1024)
        place, passage = _ranges(begin[part], (end - begin)[part]), np.repeat(np.arange(len(row[part])), (end - begin)[part])
        pair = np.unique((passage * len(index.terms) + term[place])[known[place]])
        passage, wanted = pair // len(index.terms), pair % len(index.terms)
        bound = np.zeros((len(row[part]), index.block_best.shape[1]))
        edge = np.flatnonzero(np.diff(passage, prepend=-1))
        bound[passage[edge]] = np.add.reduceat(index.block_best[wanted], edge) if len(edge) else 0
        open_blocks = bound >= threshold
        live = open_blocks.any(1)[passage]
        passage, wanted = passage[live], wanted[live]
        count = index.first[wanted + 1] - index.first[wanted]
        posting, passage = _ranges(index.first[wanted], count), np.repeat(passage, count)
        live = open_blocks[passage, index.entry[posting] // BLOCK]
        pair, which = np.unique(passage[live] * len(index.owner) + index.entry[posting[live]], return_inverse=True)
        score = np.bincount(which, index.weight[posting[live]], len(pair))
        for k in np.flatnonzero(score >= threshold):
            p, entry = divmod(int(pair[k]), len(index.owner))
            item = int(index.owner[entry])
            held = hashes[begin[part][p] : end[part][p]]
            shares = [float(np.isin(grams, ngram_hash(held, n)).mean()) if len(grams) else 1.0 for n, grams in index.parts[item]]
            if shares[0] >= WHOLE_QUESTION or shares[0] >= QUESTION_OVERLAP and shares[1] >= ANSWER_OVERLAP:
                key = (int(row[part][p]), item)
                best[key] = max(best.get(key, ()), (entry == item, float(score[k]), *shares))
    for (r, item), found in sorted(best.items()):
        yield r, item, *found[1:]


def find_contamination(docs: DataFrame, items: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                       item_id_column: str = "item_id", item_text_column: str = "text") -> DataFrame:
    """(id, item_id, score, question_overlap, answer_overlap) of each text and each item that it contains."""
    source = docs.select(F.col(id_column), F.col(text_column))
    wanted = items.filter(F.col(item_text_column).rlike(r"[\p{L}\p{N}]")).select(
        F.col(item_id_column).alias("item_id"), F.col(item_text_column).alias("text"))
    kinds = source.schema[0].dataType.simpleString(), wanted.schema[0].dataType.simpleString()
    id_type = to_arrow_type(wanted.schema[0].dataType)
    schema = f"`{id_column}` {kinds[0]}, item_id {kinds[1]}, score double, question_overlap double, answer_overlap double"

    def scan(block: list) -> DataFrame:
        shared = docs.sparkSession.sparkContext.broadcast((vars(build_index([r.text for r in block])), [r.item_id for r in block]))

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            fields, ids = shared.value
            index = ItemIndex(**fields)
            for batch in batches:
                for first, data, offsets in text_slices(plain_texts(batch.column(1))):
                    found = list(search(data, offsets, index))
                    if found:
                        row, item, *shares = zip(*found)
                        out = pa.table({"id": batch.column(0).take(pa.array(np.array(row) + first)),
                                        "item_id": pa.array([ids[i] for i in item], id_type),
                                        **{str(k): pa.array(s, pa.float64()) for k, s in enumerate(shares)}})
                        yield from out.rename_columns([id_column, "item_id", "score", "question_overlap", "answer_overlap"]).to_batches()

        return source.mapInArrow(run, schema)

    blocks, block = [], []
    for r in wanted.toLocalIterator():
        block.append(r)
        if len(block) == ITEMS_AT_ONCE:
            blocks, block = [*blocks, scan(block)], []
    if block:
        blocks.append(scan(block))
    return reduce(DataFrame.unionByName, blocks) if blocks else docs.sparkSession.createDataFrame([], schema)


def document_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every pair of a `documents` row and a `benchmark` item that it contains."""
    return find_contamination(spark.read.parquet(f"{data_dir}/documents.parquet"), spark.read.parquet(f"{data_dir}/benchmark.parquet"))
