"""Language identification by cross-parsing entropy.

For each language a suffix automaton is built over a bounded sample of labelled text.  A text is then cut
greedily into the longest phrases that occur in that sample; the language whose sample needs the fewest
phrases, weighted by the bits that name a place in the sample, describes the text best.  Whole texts are
parsed inside the task that reads them; the automata are the only thing sent to the tasks, and their size
is fixed by `SAMPLE_BYTES` for each language.

A text that is null or has no letter is `und` with score 0.  Equal costs go to the language that comes
first in the alphabet.  Without labelled text every language is `und`.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lendlake.llm.words import text_slices

#: Labelled text learned for each language: whole texts of up to `SAMPLE_TEXT_CHARS`, in a fixed pseudo-random
#: order, until `SAMPLE_BYTES` are reached.
SAMPLE_BYTES = 40_000
SAMPLE_TEXT_CHARS = 4_000
SAMPLE_TEXTS = 200
#: Parsing starts afresh after so many bytes, so that the pieces of a long text are parsed side by side.
PIECE = 256
#: Bits of advantage that make a choice twice as likely.
BITS_PER_DOUBLING = 8.0
UNKNOWN = "und"

# Letters of a text as small numbers: a-z in lower case, every byte of a non-ASCII letter, one gap between words.
_CODE = np.zeros(256, np.uint8)
_CODE[ord("a") : ord("z") + 1] = _CODE[ord("A") : ord("Z") + 1] = np.arange(1, 27)
_CODE[128:] = np.arange(27, 155)
SYMBOLS = 156
PAD = 155


def letters(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Codes of the letters of each text, with one gap after each word, and the texts' new offsets."""
    code = _CODE[data]
    keep = code > 0
    keep[1:] |= code[:-1] > 0
    kept_before = np.concatenate([[0], np.cumsum(keep)])
    return code[keep], kept_before[offsets]


Automaton = tuple[np.ndarray, np.ndarray]


def suffix_automaton(text: np.ndarray) -> Automaton:
    """The automaton of all substrings: transitions (state, column) -> state, and the column of each symbol.

    State 0, the root, stands for no transition; symbols that the text lacks share an empty column.
    """
    size = 2 * len(text) + 1
    step = np.zeros((size, SYMBOLS), np.int32)
    link, length = [-1] * size, [0] * size
    last, states = 0, 1
    for c in text.tolist():
        new, states = states, states + 1
        length[new] = length[last] + 1
        p = last
        while p >= 0 and not step[p, c]:
            step[p, c] = new
            p = link[p]
        if p < 0:
            link[new] = 0
        else:
            q = int(step[p, c])
            if length[q] == length[p] + 1:
                link[new] = q
            else:
                twin, states = states, states + 1
                length[twin], link[twin] = length[p] + 1, link[q]
                step[twin] = step[q]
                while p >= 0 and step[p, c] == q:
                    step[p, c] = twin
                    p = link[p]
                link[q] = link[new] = twin
        last = new
    used = np.unique(text)
    column = np.full(SYMBOLS, len(used), np.int64)
    column[used] = np.arange(len(used))
    return np.pad(step[:states, used], ((0, 0), (0, 1))), column


def _pieces(codes: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The texts cut into rows of `PIECE` symbols, transposed, and the text of each piece."""
    length = np.diff(offsets)
    count = -(-length // PIECE)
    row = np.repeat(np.arange(len(length)), count)
    nth = np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)
    place = (offsets[:-1][row] + nth * PIECE)[:, None] + np.arange(PIECE)
    inside = place < offsets[1:][row][:, None]
    return np.where(inside, codes[np.minimum(place, max(0, len(codes) - 1))], PAD).T.copy(), row


def count_phrases(pieces: np.ndarray, automaton: Automaton) -> np.ndarray:
    """Longest-match phrases needed for each piece."""
    step, column = automaton
    flat, width, state = step.ravel(), step.shape[1], np.zeros(pieces.shape[1], np.int64)
    phrases = np.ones(pieces.shape[1], np.int64)
    for symbols in pieces:
        columns = column[symbols]
        following = flat[state * width + columns]
        ended = (following == 0) & (symbols != PAD)
        phrases += ended
        state = np.where(ended, flat[columns], following).astype(np.int64)
    return phrases


def _costs(data: np.ndarray, offsets: np.ndarray, models: list[tuple[Automaton, float]]) -> np.ndarray:
    """Bits that each language's sample needs for each text."""
    codes, offsets = letters(data, offsets)
    pieces, row = _pieces(codes, offsets)
    return np.stack([np.bincount(row, count_phrases(pieces, known), len(offsets) - 1) * bits for known, bits in models])


def learn_languages(labelled: DataFrame, id_column: str, text_column: str, lang_column: str) -> dict[str, Automaton]:
    """Automata by language, from a sample whose size the module's constants bound.

    A long text gives a piece from its first letter on.
    """
    known = labelled.filter(F.col(lang_column).isNotNull() & F.col(text_column).rlike(r"\p{L}"))
    piece = F.substring(F.regexp_replace(text_column, r"^\P{L}+", ""), 1, SAMPLE_TEXT_CHARS)
    order = Window.partitionBy("lang").orderBy("draw", "id")
    chosen = (known.select(F.col(lang_column).alias("lang"), F.col(id_column).alias("id"), F.xxhash64(id_column).alias("draw"),
                           piece.alias("text"))
              .withColumn("nth", F.row_number().over(order)).filter(F.col("nth") <= SAMPLE_TEXTS).drop("draw", "id"))
    sample: dict[str, list[np.ndarray]] = {}
    for r in sorted(chosen.collect(), key=lambda r: (r.lang, r.nth)):
        have = sample.setdefault(r.lang, [])
        if sum(map(len, have)) < SAMPLE_BYTES:
            data = np.frombuffer(r.text.encode(), np.uint8)
            have.append(letters(data, np.array([0, len(data)]))[0])
    return {lang: suffix_automaton(np.concatenate(texts)) for lang, texts in sample.items()}


def identify_languages(docs: DataFrame, models: dict[str, Automaton], id_column: str = "doc_id",
                       text_column: str = "text") -> DataFrame:
    """One row per input row: its id, the language that describes its text best, and a score in [0, 1]."""
    names = sorted(models)
    source = docs.select(F.col(id_column), F.col(text_column),
                         F.coalesce(F.col(text_column).rlike(r"\p{L}"), F.lit(False)))
    kind = source.schema[0].dataType.simpleString()
    shared = docs.sparkSession.sparkContext.broadcast([models[n] for n in names])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parsers = [(known, float(np.log2(len(known[0]) + 1))) for known in shared.value]
        for batch in batches:
            best, score = np.zeros(batch.num_rows, np.int64), np.zeros(batch.num_rows)
            for first, data, offsets in text_slices(batch.column(1)) if parsers else ():
                bits = _costs(data, offsets, parsers)
                at = slice(first, first + len(offsets) - 1)
                best[at] = bits.argmin(0)
                score[at] = 1 / np.exp2((bits.min(0) - bits) / BITS_PER_DOUBLING).sum(0)
            known = batch.column(2).to_numpy(zero_copy_only=False) & bool(parsers)
            lang = np.where(known, np.array([*names, UNKNOWN], object)[best], UNKNOWN)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(lang, pa.string()), pa.array(np.where(known, score, 0.0))],
                [id_column, "lang_pred", "score"])

    return source.mapInArrow(run, f"`{id_column}` {kind}, lang_pred string, score double")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every row of `documents`, learned from four of five documents.

    A document is held out when the CRC-32 of its id, as text, divides by 5.
    """
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text", "lang")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    models = learn_languages(docs.filter(~held_out), "doc_id", "text", "lang")
    return identify_languages(docs, models).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
