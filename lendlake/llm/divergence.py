"""How far the sources of a language differ in the words that they use.

Every task counts the terms of its texts in packed form.  A term of up to 8 bytes is one 64-bit word and one of up to
16 bytes is two; such words are put in order digit by digit and equal runs are counted.  Longer terms lie in buckets of
similar length, each ordered as bytes.  Only terms found in enough documents of their language are kept.

A source's share of a term is `1 + floor(10**9 * (count + 5) / (N + 5 * V))`, with N its occurrences of kept terms and V
the number of kept terms of the language.  The report has two parts:

- `pair`: the sum, over all kept terms, of the differences between the shares of two sources of a language.
- `term`: the terms that a source uses more than its language does, the largest difference first.

Terms are runs of letters and of characters beyond ASCII, A-Z read as a-z.  Null texts, languages and sources are empty
strings, repeated rows count as documents of their own, a source without a term still takes part, and an empty table gives
an empty report.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from lendlake.llm.components import stored
from lendlake.llm.words import LOWER, cut, find_words, text_slices

LEAST_DOCUMENTS, TOP_TERMS = 30, 50
SCALE, SMOOTHING = 1_000_000_000, 5
SLICE_BYTES = 1 << 23
#: Shares (sources times terms) that are compared at once.
CELLS = 1 << 16

NO_LETTER = np.zeros(256, bool)
NO_LETTER[[*range(0x00, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)]] = True


def ordered(words: list[np.ndarray]) -> np.ndarray:
    """The stable order by unsigned words, the last one counting most, sixteen bits at a time."""
    order = np.arange(len(words[0]))
    for word in words:
        for shift in range(0, 8 * word.itemsize, 16):
            digit = (word >> word.dtype.type(shift)).astype(np.uint16)
            if len(digit) and digit.min() != digit.max():
                order = order[np.argsort(digit[order], kind="stable")]
    return order


def _packed(data: np.ndarray, start: np.ndarray, size: np.ndarray) -> np.ndarray:
    """Up to eight bytes from each place as one word, filled up with zeros; `data` ends in eight spare bytes."""
    word = np.ndarray(len(data) - 7, ">u8", data, strides=(1,))[start].astype(np.uint64)
    unused = np.uint64(8) * (8 - np.clip(size, 0, 8)).astype(np.uint64)
    return np.where(size > 0, word >> np.minimum(unused, np.uint64(63)) << np.minimum(unused, np.uint64(63)), np.uint64(0))


def _sorted_terms(data: np.ndarray, start: np.ndarray, size: np.ndarray, owner: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each class of lengths the terms in order of owner and term, and where a new (owner, term) begins."""
    for least, most in ((1, 8), (9, 16)):
        rows = np.flatnonzero((size >= least) & (size <= most))
        words = [_packed(data, start[rows] + k, size[rows] - k) for k in range(0, most, 8)][::-1] + [owner[rows]]
        order = ordered(words)
        yield rows[order], np.any([np.diff(w[order], prepend=w[order[:1]] + w.dtype.type(1)) != 0 for w in words], axis=0)
    width = 32
    while width // 2 < size.max(initial=0):
        rows = np.flatnonzero((size > width // 2) & (size <= width))
        place = np.arange(width)
        letters = np.where(place < size[rows, None], data[np.minimum(start[rows, None] + place, len(data) - 1)], np.uint8(0))
        terms = letters.reshape(-1).view(f"S{width}")
        order = np.argsort(terms, kind="stable")
        order = order[ordered([owner[rows][order]])]
        new = np.ones(len(rows), bool)
        new[1:] = (terms[order[1:]] != terms[order[:-1]]) | (owner[rows][order[1:]] != owner[rows][order[:-1]])
        yield rows[order], new
        width *= 2


def count_terms(data: np.ndarray, offsets: np.ndarray, owner: np.ndarray) -> Iterator[tuple[np.ndarray, pa.Array, np.ndarray, np.ndarray]]:
    """(owner, term, occurrences, documents) of the texts of a slice; `owner` is a number for each text."""
    data = np.concatenate([LOWER[data], np.zeros(8, np.uint8)])
    terms = find_words(data[:-8], offsets, NO_LETTER)
    for rows, new in _sorted_terms(data, terms.start, terms.end - terms.start, owner[terms.row]):
        if len(rows):
            first, text = np.flatnonzero(new), terms.row[rows]
            new_text = new | (np.diff(text, prepend=text[0]) != 0)
            one = rows[first]
            yield (owner[terms.row[one]], cut(data, terms.start[one], terms.end[one]), np.diff(np.append(first, len(rows))),
                   np.add.reduceat(new_text.astype(np.int64), first))


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        names = pa.table({"lang": batch["lang"], "source": batch["source"], "row": np.arange(len(batch))})
        kinds = names.group_by(["lang", "source"]).aggregate([("row", "list")])
        owner = np.empty(len(batch), np.uint32)
        members = kinds["row_list"].combine_chunks()
        owner[members.flatten().to_numpy()] = np.repeat(np.arange(len(kinds), dtype=np.uint32), members.value_lengths().to_numpy())
        for first, data, offsets in text_slices(batch["text"], SLICE_BYTES):
            for who, term, n, documents in count_terms(data, offsets, owner[first : first + len(offsets) - 1]):
                found = kinds.select(["lang", "source"]).take(pa.array(who))
                yield from (found.append_column("term", term.cast(pa.string())).append_column("n", pa.array(n, pa.int64()))
                            .append_column("documents", pa.array(documents, pa.int64())).combine_chunks().to_batches())


def _share(count: Column | int, total: str, terms: str) -> Column:
    """The share of a count in parts of a billion; decimals keep it exact."""
    many = (F.lit(count) if isinstance(count, int) else count).cast("decimal(20,0)") + F.lit(SMOOTHING)
    return F.call_function("div", many * F.lit(SCALE), (F.col(total) + SMOOTHING * F.col(terms)).cast("decimal(20,0)")) + 1


def _differences(shares: pa.Table, sources: pa.Table) -> pa.Table:
    """Sums of differences between the shares of every two sources, over the terms of one block."""
    names = sources["source"].combine_chunks()
    _, term = np.unique(shares["term_key"].to_numpy(), return_inverse=True)
    where = pa.compute.index_in(shares["source"].combine_chunks(), names).to_numpy(zero_copy_only=False)
    dense = np.repeat(sources["without"].to_numpy()[:, None], term.max(initial=-1) + 1, axis=1)
    dense[where, term] = shares["p"].to_numpy()
    value = np.stack([np.abs(dense - one).sum(axis=1) for one in dense])
    a, b = np.nonzero(~np.eye(len(names), dtype=bool))
    return pa.table({"lang": pa.repeat(sources["lang"][0], len(a)), "source": names.take(pa.array(a)), "item": names.take(pa.array(b)),
                     "value": value[a, b]})


def audit_sources(docs: DataFrame, text_column: str = "text", language_column: str = "lang", source_column: str = "source",
                  least_documents: int = LEAST_DOCUMENTS, top: int = TOP_TERMS) -> DataFrame:
    """Rows (lang, source, part, item, value, rank): all other sources by difference, and the `top` terms of each source."""
    texts = docs.select(*(F.coalesce(old, F.lit("")).alias(new) for old, new in
                          ((language_column, "lang"), (source_column, "source"), (text_column, "text"))))
    counts = (texts.mapInArrow(_count, "lang string, source string, term string, n bigint, documents bigint")
              .groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("documents").alias("documents")))
    frequent = counts.groupBy("lang", "term").agg(F.sum("documents").alias("documents"), F.sum("n").alias("lang_n"))
    frequent = frequent.filter(F.col("documents") >= least_documents).withColumnRenamed("documents", "lang_documents")
    # Both sides need all columns of `counts`, so its shuffle is done once.
    kept = stored(counts.join(frequent, ["lang", "term"]), "source_terms")

    langs = kept.groupBy("lang").agg(F.count_distinct("term").alias("terms"), F.sum("n").alias("lang_total"))
    totals = kept.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    every = texts.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").join(langs, "lang", "left")
    sources = stored(every.fillna(0, ["total", "terms", "lang_total"]), "sources")
    # A block's result has a row for each pair of sources, so it holds a few terms for each source at least.
    many = F.count("*").over(Window.partitionBy("lang"))
    sources = sources.withColumn("blocks", F.greatest(F.lit(1).cast("bigint"), F.ceil(F.col("terms") / F.greatest(F.lit(CELLS) / many, 4 * many))))
    shares = kept.join(sources, ["lang", "source"]).withColumn("p", _share(F.col("n"), "total", "terms"))

    term_key = F.xxhash64("term")
    cells = shares.select("lang", F.pmod(term_key, "blocks").alias("block"), "source", term_key.alias("term_key"), "p")
    without = F.when(F.col("terms") > 0, _share(0, "total", "terms")).otherwise(F.lit(0).cast("bigint"))
    rows = sources.select("lang", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("blocks") - 1)).alias("block"), "source",
                          without.alias("without"))
    pairs = (cells.groupBy("lang", "block").cogroup(rows.groupBy("lang", "block"))
             .applyInArrow(_differences, "lang string, source string, item string, value bigint")
             .groupBy("lang", "source", "item").agg(F.sum("value").alias("value")))

    more = F.col("p") - _share(F.col("lang_n"), "lang_total", "terms")
    terms = shares.select("lang", "source", F.col("term").alias("item"), more.alias("value")).filter("value > 0")
    best = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    ranked = lambda df, part: df.select("lang", "source", F.lit(part).alias("part"), "item", "value", F.row_number().over(best).alias("rank"))
    return ranked(pairs, "pair").unionByName(ranked(terms, "term").filter(F.col("rank") <= top))


def document_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Differences between the sources of `documents`."""
    return audit_sources(spark.read.parquet(f"{data_dir}/documents.parquet"))
