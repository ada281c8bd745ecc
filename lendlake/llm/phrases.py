"""Phrases whose words stand together far more often than chance, per language.

A group of texts is cut into shards, and each shard gets an FM-index over its word ids.  Phrases are intervals of
rows in the index.  All intervals of one length are extended to the left at once through the Burrows-Wheeler column;
to the right an interval splits into those inside it.  So the index lists every phrase up to a number of words with
its count and the places of its two parts.  Counts are summed over all shards by an exchange of packed keys, after
which each shard knows the totals of its phrases and their parts.

A phrase is scored by `1000000 * count**2 / (left * right)`, rounded down, at the cut where that is lowest.  A phrase
that stands mostly inside a longer one is left out.

A-Z count as a-z.  Phrases don't reach over punctuation or line ends.  Null and empty texts have no words, a null
language is `und`, repeated rows count each time, and a language without a phrase has no rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import blake2b

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from lendlake.llm import exchange
from lendlake.llm.components import stored
from lendlake.llm.words import LOWER, cut, find_words, mix, prefix_hash, span_hash, text_slices

MAX_WORDS, LEAST_COUNT, TOP = 3, 10, 2000
#: A phrase goes when a longer one around it has so many percent of its count.
INSIDE_PERCENT = 50
SHARD_BYTES = 1 << 22
SLICES = 64

#: Between two pieces of a text, and between two words.
PIECE_END = np.zeros(256, bool)
PIECE_END[[*b".,;:!?", *range(0x0A, 0x0E)]] = True
WORD_END = PIECE_END.copy()
WORD_END[[0x20, 0x09]] = True

_TURN = np.uint64(0x9FB21C651E98DF25)
FOUND = "lang string, phrase string, a bigint, l bigint, r bigint, score bigint, inside boolean"


@dataclass
class Phrases:
    """The phrases of one length: `of_row` is each row's phrase or -1, `row` the first row of each phrase."""

    of_row: np.ndarray
    row: np.ndarray
    count: np.ndarray
    key: np.ndarray


class PhraseIndex:
    """An FM-index over word ids, with rows ordered by their first words.

    `first` and `before` are the first and last column of the sorted rotations; 0 stands between pieces.  The n-th
    row that starts with a word goes on as the n-th row that has the word before it: `rest`.
    """

    def __init__(self, word_keys: np.ndarray, new_piece: np.ndarray, max_words: int):
        keys, ids = np.unique(word_keys, return_inverse=True)
        place = np.arange(len(ids)) + np.cumsum(new_piece)
        symbols = np.zeros(place[-1] + 2 if len(ids) else 1, np.int64)
        symbols[place] = ids + 1
        rank, length = symbols, 1
        order = np.argsort(rank)
        while length < max_words:
            pair = rank * (rank.max() + 1) + np.roll(rank, -length)
            order = np.argsort(pair)
            rank = np.empty_like(pair)
            rank[order] = np.cumsum(np.diff(pair[order], prepend=pair[order[0]]) != 0)
            length *= 2
        self.first, self.before = symbols[order], symbols[order - 1]
        self.rest = np.argsort(self.before, kind="stable")
        word = np.full(len(symbols), -1)
        word[place] = np.arange(len(ids))
        self.word = word[order]
        self.levels = [self._phrases(self.first, self.first > 0, lambda row: keys[self.first[row] - 1])]
        while len(self.levels) < max_words:
            self.levels.append(self._extend(self.levels[-1]))

    def _phrases(self, same: np.ndarray, full: np.ndarray, key) -> Phrases:
        begin = full.copy()
        begin[1:] &= (same[1:] != same[:-1]) | ~full[:-1]
        row = np.flatnonzero(begin)
        of_row = np.where(full, np.cumsum(begin) - 1, -1)
        return Phrases(of_row, row, np.bincount(of_row[full], minlength=len(row)), key(row))

    def _extend(self, shorter: Phrases) -> Phrases:
        """Each phrase with every word that stands before it."""
        after = shorter.of_row[self.rest]
        both = self.first * (len(shorter.row) + 1) + after
        words = self.levels[0]
        return self._phrases(both, (self.first > 0) & (after >= 0),
                             lambda row: mix(words.key[words.of_row[row]] * _TURN + shorter.key[after[row]]))

    def skip(self, row: np.ndarray, words: int) -> np.ndarray:
        """The rows that the given rows go on as after so many words."""
        for _ in range(words):
            row = self.rest[row]
        return row


def _shards(table: pa.Table, max_words: int) -> Iterator[tuple]:
    """Every shard of the table: bytes, words, languages of the rows, index."""
    langs = table["lang"].combine_chunks().dictionary_encode()
    if isinstance(langs, pa.ChunkedArray):
        langs = langs.combine_chunks()
    names = langs.dictionary
    salt = np.array([int.from_bytes(blake2b(x.encode(), digest_size=8).digest(), "little") for x in names.to_pylist()], np.uint64)
    code = langs.indices.to_numpy(zero_copy_only=False)
    for first, data, offsets in text_slices(table["text"], SHARD_BYTES):
        data = LOWER[data]
        words = find_words(data, offsets, WORD_END)
        if not len(words.row):
            continue
        lang = code[first : first + len(offsets) - 1]
        keys = mix(span_hash(prefix_hash(data), words.start, words.end) + salt[lang][words.row])
        ends = np.concatenate([[0], np.cumsum(PIECE_END[data])])
        new_piece = np.ones(len(keys), bool)
        new_piece[1:] = (words.row[1:] != words.row[:-1]) | (ends[words.start[1:]] != ends[words.end[:-1]])
        yield data, words, names.take(pa.array(lang)), PhraseIndex(keys, new_piece, max_words)


def _counts(indexes: list[PhraseIndex]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys of all phrases and their counts."""
    keys = np.concatenate([np.zeros(0, np.uint64), *(p.key for index in indexes for p in index.levels)])
    counts = np.concatenate([np.zeros(0, np.int64), *(p.count for index in indexes for p in index.levels)])
    order = np.argsort(keys)
    keys, counts = keys[order], counts[order]
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])[: len(keys)])
    return keys[first], (np.add.reduceat(counts, first) if len(first) else counts).astype(np.uint64)


def lowest_score(count: np.ndarray, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The lowest score over the cuts (rows of `left` and `right`) and the first cut that has it; Python integers are exact."""
    squares = 1_000_000 * count.astype(object) ** 2
    scores = np.stack([squares // (a.astype(object) * b.astype(object)) for a, b in zip(left, right)]).astype(np.int64)
    return scores.min(axis=0), scores.argmin(axis=0)


def _report(data: np.ndarray, words, langs: pa.Array, index: PhraseIndex, totals: list[np.ndarray], least: int, inside_percent: int) -> Iterator[pa.Table]:
    """Rows for the shard's phrases of two words or more that are frequent over all shards."""
    inside = [np.zeros(len(t), bool) for t in totals]
    for m in range(len(totals), 1, -1):
        level, total = index.levels[m - 1], totals[m - 1]
        chosen = np.flatnonzero(total >= least)
        row, count = level.row[chosen], total[chosen]
        for size in range(2, m):
            for skipped in range(m - size + 1):
                part = index.levels[size - 1].of_row[index.skip(row, skipped)]
                inside[size - 1][part[100 * count >= inside_percent * totals[size - 1][part]]] = True
        if not len(row):
            continue
        left = np.stack([totals[k - 1][index.levels[k - 1].of_row[row]] for k in range(1, m)])
        right = np.stack([totals[m - k - 1][index.levels[m - k - 1].of_row[index.skip(row, k)]] for k in range(1, m)])
        score, where = lowest_score(count, left, right)
        each, word = np.arange(len(row)), index.word[row]
        text = pc.binary_join_element_wise(*(cut(data, words.start[word + k], words.end[word + k]) for k in range(m)), pa.scalar(" ", pa.large_string()))
        yield pa.table({"lang": langs.take(pa.array(words.row[word])).cast(pa.string()), "phrase": text.cast(pa.string()), "a": count,
                        "l": left[where, each], "r": right[where, each], "score": score, "inside": inside[m - 1][chosen]})


def mine_phrases(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", language_column: str = "lang",
                 max_words: int = MAX_WORDS, least: int = LEAST_COUNT, top: int = TOP, inside_percent: int = INSIDE_PERCENT) -> DataFrame:
    """Each language's `top` phrases of two to `max_words` words found `least` times or more, best first.

    Columns: lang, rank, phrase, a (its count), l and r (counts of its two parts), n (words of the language), score.
    """
    wanted = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"), F.coalesce(language_column, F.lit("und")).alias("lang"))
    texts, parts = exchange.group_texts(wanted, "id")
    groups = texts.groupBy(exchange.GROUP)

    def ask(table: pa.Table) -> pa.Table:
        return exchange.questions(table[exchange.GROUP][0].as_py(), *_counts([s[-1] for s in _shards(table, max_words)]), parts)

    def tell(table: pa.Table, answers: pa.Table) -> pa.Table:
        shards = list(_shards(table, max_words))
        known, _ = _counts([s[-1] for s in shards])
        totals = exchange.read_answers(answers, known, parts).astype(np.int64)
        out = [pa.table({"lang": langs.take(pa.array(words.row)).cast(pa.string())}).group_by("lang").aggregate([([], "count_all")])
               .rename_columns(["lang", "a"]) for _, words, langs, _ in shards]
        for shard in shards:
            own = [exchange.look_up(known, totals, level.key) for level in shard[-1].levels]
            out += _report(*shard, own, least, inside_percent)
        kinds = pa.schema([("lang", pa.string()), ("phrase", pa.string()), *((c, pa.int64()) for c in ("a", "l", "r", "score")), ("inside", pa.bool_())])
        return pa.concat_tables([kinds.empty_table(), *out], promote_options="default").cast(kinds)

    answers = exchange.answer(groups.applyInArrow(ask, exchange.ASKED), np.add.reduceat)
    found = stored(groups.cogroup(answers.groupBy(exchange.GROUP)).applyInArrow(tell, FOUND), "phrases")
    sizes = found.filter("phrase is null").groupBy("lang").agg(F.sum("a").alias("n"))
    best = lambda *keys: Window.partitionBy("lang", *keys).orderBy(F.desc("score"), F.desc("a"), "phrase")
    once = found.filter("phrase is not null").groupBy("lang", "phrase", "a", "l", "r", "score").agg(F.max("inside").alias("inside"))
    # Ranked in slices first, so that one task never gets all phrases of a language.
    leading = (once.filter("not inside").withColumn("slice", F.pmod(F.xxhash64("phrase"), F.lit(SLICES)))
               .withColumn("rank", F.row_number().over(best("slice"))).filter(F.col("rank") <= top))
    ranked = leading.withColumn("rank", F.row_number().over(best())).filter(F.col("rank") <= top)
    return ranked.join(sizes, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def document_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The strongest phrases of every language of `documents`."""
    return mine_phrases(spark.read.parquet(f"{data_dir}/documents.parquet"))
