"""Score texts with a log-bilinear language model trained by noise-contrastive estimation.

Tokens are the words of a text, A-Z read as a-z, and one end token.  Every word above a count has vectors and a
bias of its own; the count grows with the square root of the training text, and so does the number of such words.
The vectors of the three tokens before, each weighted by its position, add up to a vector whose products with the
tokens' vectors are the logits.

To add up to one without a sum over all words, a probability has two factors: that of the word's symbol (the end,
one of the most frequent words, or one of `ENDINGS` classes by a word's last letters), and that of the word within its class.
Both are logits of the context.  The rare words of a class have vectors in common and share their probability by
their counts.

A start is fitted on a bounded sample (`START_TEXTS`), then every task goes through all training text that it
reads, and the tasks' weights are averaged.  Word counts cover all training text and are exchanged in packed
form.  Null and empty texts consist of the end token.  Without training text all known counts are 0.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lendlake.llm import exchange
from lendlake.llm.words import find_words, prefix_hash, span_hash, text_slices

FREQUENT, ENDINGS = 31, 96
SYMBOLS = 1 + FREQUENT + ENDINGS
CONTEXT, WIDTH = 3, 16
NOISE, BATCH, RATE = 64, 2048, 0.1
START_TEXTS = 400
#: Tokens scored at once: few enough for their logits to stay in the processor's cache.
SCORED = 512
#: A word needs this count for vectors of its own, or the square root of the text's bytes divided by `RARITY` if that is more.
LEAST_COUNT, RARITY = 10, 25
#: Counts that a task gathers before it sends them, and weights in a row when tasks' weights are averaged.
GATHERED, PACKED = 1 << 22, 1 << 12

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32
END_KEY = np.uint64(1 << 63)


def tokens(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(row, key) of all tokens; a word's key modulo `ENDINGS` is its class by ending."""
    lowered = _LOWER[data]
    words = find_words(data, offsets)
    key = span_hash(prefix_hash(lowered), words.start, words.end)
    ending = sum(31**k * lowered[np.maximum(words.end - k, words.start)].astype(np.uint64) for k in (1, 2, 3)) % np.uint64(ENDINGS)
    key = key - key % np.uint64(ENDINGS) + ending
    rows = np.arange(len(offsets) - 1)
    return np.insert(words.row, words.first[1:], rows), np.insert(key, words.first[1:], END_KEY)


class Vocabulary:
    """Numbers of the tokens: the symbols come first, then for each class its rare words, as one, and its other words.

    `keys` and `counts` are those of the words above the count, `rare` the number of rare tokens in each class, `ends` that of texts.
    """

    def __init__(self, keys: np.ndarray, counts: np.ndarray, rare: np.ndarray, ends: int):
        rank = np.lexsort((keys, -counts))
        top, others = rank[:FREQUENT], rank[FREQUENT:]
        ending = (keys[others] % np.uint64(ENDINGS)).astype(np.int64)
        others, ending = others[np.argsort(ending, kind="stable")], np.sort(ending)
        sizes = 1 + np.bincount(ending, minlength=ENDINGS)
        self.first = SYMBOLS + np.concatenate([[0], np.cumsum(sizes)])
        number = np.empty(len(keys), np.int64)
        number[top] = 1 + np.arange(len(top))
        number[others] = SYMBOLS + np.arange(len(others)) + ending + 1
        order = np.argsort(keys)
        self.keys, self.numbers = keys[order], number[order]
        self.symbols = np.concatenate([np.arange(SYMBOLS), np.repeat(1 + FREQUENT + np.arange(ENDINGS), sizes)]).astype(np.uint8)
        seen = np.ones(self.first[-1])
        seen[number] += counts
        seen[self.first[:-1]] += rare
        seen[0] += ends
        seen[1 + FREQUENT : SYMBOLS] = np.add.reduceat(seen, self.first[:-1])
        #: Share of each symbol in the text, and of each other number in its class.
        self.share = np.concatenate([seen[:SYMBOLS] / seen[:SYMBOLS].sum(), seen[SYMBOLS:] / seen[self.symbols[SYMBOLS:]]])

    def number(self, key: np.ndarray) -> np.ndarray:
        out = self.first[(key % np.uint64(ENDINGS)).astype(np.int64)]
        if len(self.keys):
            place = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
            out = np.where(self.keys[place] == key, self.numbers[place], out)
        return np.where(key == END_KEY, 0, out)

    def classes(self, number: np.ndarray) -> Iterator[tuple[slice, np.ndarray]]:
        """The numbers of each class that has more than rare words, and the places of its tokens."""
        symbol = self.symbols[number]
        order = np.argsort(symbol, kind="stable")
        cuts = np.cumsum(np.bincount(symbol, minlength=SYMBOLS))[FREQUENT:]
        for k in range(ENDINGS):
            if self.first[k + 1] - self.first[k] > 1 and cuts[k + 1] > cuts[k]:
                yield slice(self.first[k], self.first[k + 1]), order[cuts[k] : cuts[k + 1]]


def contexts(row: np.ndarray, number: np.ndarray) -> np.ndarray:
    """The numbers before each token, nearest first; the end stands before a text."""
    out = np.zeros((CONTEXT, len(number)), np.int64)
    for k in range(1, CONTEXT + 1):
        out[k - 1, k:] = np.where(row[k:] == row[:-k], number[:-k], 0)
    return out


def _parts(weights: np.ndarray) -> tuple[np.ndarray, ...]:
    """Context vectors, position weights, vectors and biases of all numbers as views of one array."""
    numbers = (len(weights) - CONTEXT * WIDTH) // (2 * WIDTH + 1)
    sizes = np.cumsum([numbers * WIDTH, CONTEXT * WIDTH, numbers * WIDTH])
    held, place, sought, bias = np.split(weights, sizes)
    return held.reshape(-1, WIDTH), place.reshape(-1, WIDTH), sought.reshape(-1, WIDTH), bias


def _spread(at: np.ndarray, values: np.ndarray, size: int) -> np.ndarray:
    """Sums of the rows of `values` by their place."""
    return np.stack([np.bincount(at, v, size) for v in np.ascontiguousarray(values.T)], 1)


def _descend(weights: np.ndarray, slope: np.ndarray, among: slice, share: np.ndarray, target: np.ndarray, before: np.ndarray,
             random: np.random.Generator) -> None:
    """Steps in place that tell each target from noise out of the numbers `among`; `slope` holds the squared gradients that scale them."""
    held, place, sought, bias = _parts(weights)
    held_slope, place_slope, sought_slope, bias_slope = _parts(slope)
    sought, bias, sought_slope, bias_slope = sought[among], bias[among], sought_slope[among], bias_slope[among]
    log_noise, size, seat = np.log(NOISE * share[among]).astype(np.float32), len(bias), np.empty(len(held), np.int64)
    # how often each number is drawn as noise for a batch: its terms are the same each time
    drawn = random.multinomial(NOISE, share[among] / share[among].sum(), -(-len(target) // BATCH))

    def step(values: np.ndarray, steps: np.ndarray, gradient: np.ndarray, rows: np.ndarray | slice = slice(None)) -> None:
        gradient = (gradient / len(wanted)).astype(np.float32)
        steps[rows] += gradient**2
        values[rows] += RATE * gradient / np.sqrt(steps[rows] + 1e-8)

    for nth, at in enumerate(range(0, len(target), BATCH)):
        wanted, context, noise = target[at : at + BATCH] - among.start, before[:, at : at + BATCH], np.flatnonzero(drawn[nth])
        vectors, aim, other = held.take(context, 0), sought.take(wanted, 0), sought[noise]
        guess = sum(v * p for v, p in zip(vectors, place))
        real = 1 / (1 + np.exp(np.einsum("ij,ij->i", guess, aim) + bias[wanted] - log_noise[wanted]))
        false = guess @ -other.T
        false += log_noise[noise] - bias[noise]
        np.exp(false, out=false)
        false += 1
        np.divide(-drawn[nth, noise].astype(np.float32), false, out=false)
        back = real[:, None] * aim + false @ other
        used = np.flatnonzero(np.bincount(context.ravel(), minlength=len(held)))
        seat[used] = np.arange(len(used))
        pulled = _spread(seat.take(context.ravel()), (back * place[:, None]).reshape(-1, WIDTH), len(used))
        step(place, place_slope, np.stack([np.einsum("ij,ij->j", v, back) for v in vectors]))
        step(held, held_slope, pulled, used)
        step(sought, sought_slope, _spread(wanted, real[:, None] * guess, size) + _spread(noise, false.T @ guess, size))
        step(bias, bias_slope, np.bincount(wanted, real, size) + np.bincount(noise, false.sum(0), size))


def train(weights: np.ndarray, slope: np.ndarray, vocabulary: Vocabulary, number: np.ndarray, before: np.ndarray,
          random: np.random.Generator) -> None:
    """One pass over the tokens in place: first their symbols, then the words within each class."""
    _descend(weights, slope, slice(0, SYMBOLS), vocabulary.share, vocabulary.symbols[number].astype(np.int64), before, random)
    for among, rows in vocabulary.classes(number):
        _descend(weights, slope, among, vocabulary.share, number[rows], before[:, rows], random)


def log_probabilities(weights: np.ndarray, number: np.ndarray, before: np.ndarray, among: slice = slice(0, SYMBOLS)) -> np.ndarray:
    """Natural logarithm of each number's probability after its context, normalised over the numbers `among`: all symbols, or a class."""
    held, place, sought, bias = (p.astype(np.float32, copy=False) for p in _parts(weights))
    sought, bias, out = np.ascontiguousarray(sought[among].T), bias[among], np.empty(len(number))
    for at in range(0, len(number), SCORED):
        part = slice(at, at + SCORED)
        logits = sum(v * p for v, p in zip(held.take(before[:, part], 0), place)) @ sought
        logits += bias
        logits -= logits.max(1, keepdims=True)
        own = logits[np.arange(len(logits)), number[part] - among.start]
        out[part] = own - np.log(np.exp(logits, out=logits).sum(1))
    return out


def count_words(texts: DataFrame, parts: int) -> Vocabulary:
    """The vocabulary of the column `text` of all rows, counted in `parts` ranges of keys."""
    size = texts.agg(F.sum(F.octet_length("text").cast("bigint"))).first()[0] or 0
    least = max(LEAST_COUNT, math.isqrt(size) // RARITY)

    def merge(keys: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        key, which = np.unique(np.concatenate(keys), return_inverse=True)
        return key, np.bincount(which, np.concatenate(counts)).astype(np.uint64)

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, counts = [], []
        for batch in batches:
            for _, data, offsets in text_slices(batch.column(0)):
                key, count = np.unique(tokens(data, offsets)[1], return_counts=True)
                keys.append(key)
                counts.append(count)
                if sum(map(len, keys)) > GATHERED:
                    yield from exchange.questions(0, *merge(keys, counts), parts).to_batches()
                    keys, counts = [], []
        if keys:
            yield from exchange.questions(0, *merge(keys, counts), parts).to_batches()

    def choose(table: pa.Table) -> pa.Table:
        """Words above the count, and the sum of the others of each class under its number."""
        key, count = merge(*zip(*exchange.read_questions(table)))
        often = (count >= least) | (key == END_KEY)
        rare = np.bincount((key[~often] % np.uint64(ENDINGS)).astype(np.int64), count[~often], ENDINGS).astype(np.int64)
        return pa.table({"key": np.concatenate([key[often].view(np.int64), np.arange(ENDINGS)]), "n": np.concatenate([count[often].view(np.int64), rare]),
                         "rare": np.repeat([False, True], [often.sum(), ENDINGS])})

    found = texts.select("text").mapInArrow(gather, exchange.ASKED).groupBy("part").applyInArrow(choose, "key bigint, n bigint, rare boolean").toArrow()
    key, count, rest = (found[c].to_numpy() for c in found.column_names)
    end = ~rest & (key == END_KEY.view(np.int64))
    word = ~rest & ~end
    return Vocabulary(key[word].view(np.uint64), count[word], np.bincount(key[rest], count[rest], ENDINGS), int(count[end].sum()))


def learn_model(texts: DataFrame, parts: int) -> tuple[Vocabulary, np.ndarray]:
    """(vocabulary, weights) from the column `text` of all rows."""
    vocabulary = count_words(texts, parts)

    def read(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for _, data, offsets in text_slices(column):
            row, key = tokens(data, offsets)
            number = vocabulary.number(key)
            yield number, contexts(row, number)

    sample = texts.select("text").filter(F.length("text") <= 20_000).orderBy(F.xxhash64("text")).limit(START_TEXTS).toArrow()["text"]
    start = list(read(sample))
    random = np.random.default_rng(1)
    numbers = len(vocabulary.share)
    weights = random.normal(0, 0.1, (2 * numbers + CONTEXT) * WIDTH + numbers).astype(np.float32)
    _parts(weights)[1][:] = 1 / CONTEXT
    _parts(weights)[3][:] = np.log(vocabulary.share)
    slope = np.zeros_like(weights)
    for _ in range(8):
        for number, before in start:
            train(weights, slope, vocabulary, number, before, random)

    def refine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        mine, steps, total, draws = weights.copy(), slope.copy(), 0, np.random.default_rng(2)
        for batch in batches:
            for number, before in read(batch.column(0)):
                train(mine, steps, vocabulary, number, before, draws)
                total += len(number)
        if total:
            for at in range(0, len(mine), PACKED):
                yield pa.RecordBatch.from_arrays([pa.array([at]), pa.array([total]), pa.array([mine[at : at + PACKED].tobytes()], pa.binary())],
                                                 ["at", "n", "weights"])

    def average(table: pa.Table) -> pa.Table:
        mean = sum(n * np.frombuffer(w.as_py(), np.float32).astype(float) for n, w in zip(table["n"].to_pylist(), table["weights"]))
        mean = (mean / sum(table["n"].to_pylist())).astype(np.float32)
        return pa.table({"at": table["at"].slice(0, 1), "weights": pa.array([mean.tobytes()], pa.binary())})

    refined = texts.select("text").mapInArrow(refine, "at bigint, n bigint, weights binary").groupBy("at").applyInArrow(
        average, "at bigint, weights binary").toArrow()
    for at, mean in zip(refined["at"].to_pylist(), refined["weights"]):
        weights[at : at + PACKED] = np.frombuffer(mean.as_py(), np.float32)
    return vocabulary, weights


def score_texts(docs: DataFrame, learn: Column, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per input row: id, n_tokens, n_known, train_tokens, base_score and score, both log10 of the text.

    Rows for which `learn` holds are the training text.  `base_score` rates each token by its smoothed count alone.
    """
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"), F.coalesce(learn, F.lit(False)).alias("learn"))
    grouped, parts = exchange.group_texts(texts, "id")
    vocabulary, weights = learn_model(texts.filter("learn"), parts)
    kind = texts.schema["id"].dataType.simpleString()
    groups = grouped.groupBy(exchange.GROUP)

    def counts(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Distinct keys, how often each is in training text, and each token's place among them."""
        learned, keys, known = table["learn"].to_numpy(), [], []
        for first, data, offsets in text_slices(table["text"]):
            row, key = tokens(data, offsets)
            keys.append(key)
            known.append(learned[row + first])
        key, which = np.unique(np.concatenate(keys), return_inverse=True)
        return key, np.bincount(which, np.concatenate(known), len(key)).astype(np.uint64), which

    def ask(table: pa.Table) -> pa.Table:
        return exchange.questions(table[exchange.GROUP][0].as_py(), *counts(table)[:2], parts, every=True)

    def sums(key: np.ndarray, count: np.ndarray) -> np.ndarray:
        """Tokens and known words: of the rare words of each class, then of all others."""
        number, found = vocabulary.number(key), count > 0
        place = np.where(number == vocabulary.first[(key % np.uint64(ENDINGS)).astype(np.int64)], key % np.uint64(ENDINGS), ENDINGS).astype(np.int64)
        return np.concatenate([np.bincount(place, count, ENDINGS + 1), np.bincount(place[found], minlength=ENDINGS + 1)]).astype(np.uint64)

    def score(table: pa.Table, answers: pa.Table) -> pa.Table:
        known, _, places = counts(table)
        count = exchange.read_answers(answers, known, parts).astype(np.int64)
        amount, kinds = exchange.read_sums(answers, 2 * (ENDINGS + 1)).astype(float).reshape(2, ENDINGS + 1)
        total, out = amount.sum(), []
        numbers, ending = vocabulary.number(known), (known % np.uint64(ENDINGS)).astype(np.int64)
        # what a word's own count adds to the probability of its number
        within = np.where(numbers == vocabulary.first[ending], np.log((count + 0.5) / (amount + 0.5 * (kinds + 1))[ending]), 0.0)
        for first, data, offsets in text_slices(table["text"]):
            row, _ = tokens(data, offsets)
            rows, place, places = len(offsets) - 1, places[: len(row)], places[len(row) :]
            have, number = count[place], numbers[place]
            base = np.log10((have + 0.5) / (total + 0.5 * (kinds.sum() + 1)))
            before = contexts(row, number)
            model = log_probabilities(weights, vocabulary.symbols[number].astype(np.int64), before) + within[place]
            for among, part in vocabulary.classes(number):
                model[part] += log_probabilities(weights, number[part], before[:, part], among)
            per_row = lambda values: pa.array(np.bincount(row, values, rows))
            out.append(pa.table({
                id_column: table["id"].slice(first, rows), "n_tokens": pa.array(np.bincount(row, minlength=rows), pa.int64()),
                "n_known": pa.array(np.bincount(row[have > 0], minlength=rows), pa.int64()),
                "train_tokens": pa.array(np.full(rows, int(total)), pa.int64()),
                "base_score": per_row(base), "score": per_row(model / np.log(10))}))
        return pa.concat_tables(out)

    answers = exchange.answer(groups.applyInArrow(ask, exchange.ASKED), np.add.reduceat, sums=sums)
    return groups.cogroup(answers.groupBy(exchange.GROUP)).applyInArrow(
        score, f"`{id_column}` {kind}, n_tokens bigint, n_known bigint, train_tokens bigint, base_score double, score double")


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language-model score of every row of `documents`, learned from four of five documents.

    A document is held out when the CRC-32 of its id, as text, leaves 1 when divided by 5.
    """
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 1
    return score_texts(docs, ~held_out).select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens",
                                               "base_score", "score")
