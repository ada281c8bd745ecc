"""Near-duplicate documents: a Jaccard join on word shingles by blocked sparse matrix products.

A document is the set of its runs of a few words (`SHINGLE` by default), A-Z read as a-z; two link when their
sets' Jaccard similarity is so many percent (`PERCENT`) or more.  The join is exact up to hash collisions:

1. Shingles that no other document has can't be shared.  A set with more of them than the bound for its size
   allows has no partner and is done; that is most of a corpus.
2. The others put their rarest shared shingles, as many as could be missing from a partner and one more, up as
   keys.  Partners have a key in common.  Where sets connected through keys mostly share keys with each other, as copies of
   one text do, all of them are compared; where they form long chains, only the holders of each key are.
3. Within such a group, the sparse matrix of sets by shingles is multiplied with its transpose in blocks of
   `TILE` by `TILE` sets.  Pairs below the overlap that their sizes require are discarded; of the others only
   a spanning forest leaves the block.
4. Connected components of the forests are the groups of near duplicates.

Equal sets count once throughout, so copies cost no comparisons.  Empty documents link with nothing.  Ids are of
any type with an order, structs included; a null id never names a group, unless alone in it.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendlake.llm import exchange
from lendlake.llm.components import connected_components, stored
from lendlake.llm.words import find_words, mix, ngram_hash, prefix_hash, span_hash, text_slices, whole_ngrams

SHINGLE, PERCENT = 4, 85
TILE = 1024
#: Shingle keys only choose the sets to compare, so fewer bits do.
KEY_BITS = 48
_SHORTEN = np.uint64(64 - KEY_BITS)
#: Counts of documents are exact up to this number.
MANY = 255

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32


def shingles(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """(row, hash) of the distinct shingles of `length` words of each text, ordered by both."""
    words = find_words(data, offsets)
    hashes = span_hash(prefix_hash(_LOWER[data]), words.start, words.end)
    place = np.flatnonzero(whole_ngrams(words, length))
    rows, keys = [words.row[place]], [ngram_hash(hashes, length)[place]]
    size = np.diff(words.first)
    for n in range(1, length):
        short = np.flatnonzero(size == n)
        if len(short):
            rows.append(short)
            keys.append(ngram_hash(hashes, n)[words.first[short]])
    row, key = np.concatenate(rows), np.concatenate(keys)
    order = np.lexsort((key, row))
    row, key = row[order], key[order]
    new = np.ones(len(row), bool)
    new[1:] = (row[1:] != row[:-1]) | (key[1:] != key[:-1])
    return row[new], key[new]


def _holders(table: pa.Table, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shortened shingles of the group and how many of its documents have each."""
    keys = [shingles(data, offsets, length)[1] >> _SHORTEN for _, data, offsets in text_slices(table["text"])]
    keys, count = np.unique(np.concatenate(keys), return_counts=True)
    return keys, np.minimum(count, MANY)


def _sets(table: pa.Table, answers: pa.Table, parts: int, length: int, percent: int) -> pa.Table:
    """Each document's set: its size and identity, and, if it may have partners, its keys and shared shingles."""
    known, _ = _holders(table, length)
    holders = exchange.read_answers(answers, known, parts, KEY_BITS)
    out, seen = [], set()
    for first, data, offsets in text_slices(table["text"]):
        rows = len(offsets) - 1
        row, key = shingles(data, offsets, length)
        held_by = exchange.look_up(known, holders, key >> _SHORTEN) if len(key) else key
        size = np.bincount(row, minlength=rows)
        identity = np.zeros(rows, np.uint64)
        np.add.at(identity, row, mix(key))
        identity = mix(identity + size.astype(np.uint64)).view(np.int64)
        may_miss = size * (100 - percent) // 100 - np.bincount(row[held_by < 2], minlength=rows)
        live = (held_by > 1) & (may_miss >= 0)[row]
        row, key, held_by = row[live], key[live], held_by[live]
        borders = np.searchsorted(row, np.arange(rows + 1))
        members: list[bytes | None] = [None] * rows
        for r in np.flatnonzero(np.diff(borders)):
            if identity[r] not in seen:
                seen.add(identity[r])
                members[r] = exchange.pack(np.diff(key[borders[r] : borders[r + 1]], prepend=np.uint64(0)))
        order = np.lexsort((key, held_by, row))
        told = np.array([m is not None for m in members], bool)
        chosen = (np.arange(len(row)) - borders[row] <= may_miss[row]) & told[row]
        keys = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(np.bincount(row[chosen], minlength=rows))]), pa.int32()),
                                        pa.array(key[order][chosen].view(np.int64)))
        out.append(pa.table({"id": table["id"].slice(first, rows), "size": pa.array(size, pa.int64()), "set_id": pa.array(identity),
                             "keys": keys, "shared": pa.array(np.diff(borders), pa.int64()), "members": pa.array(members, pa.binary())}))
    return pa.concat_tables(out)


def _forest(members: list[np.ndarray], size: np.ndarray, left: np.ndarray, right: np.ndarray, percent: int) -> np.ndarray:
    """For each set of a block the first set that it is linked with, directly or through others of the block.

    Products are taken of the rows marked `left` with the columns marked `right`.
    """
    count = np.array([len(m) for m in members])
    _, term = np.unique(np.concatenate(members), return_inverse=True)
    owner = np.repeat(np.arange(len(members)), count)
    order = np.argsort(term, kind="stable")
    order = order[right[owner[order]]]
    first = np.searchsorted(term[order], np.arange(term.max() + 2))
    owner, ends, label = owner[order], np.cumsum(count), np.arange(len(members))
    for k in np.flatnonzero(left):
        mine = term[ends[k] - count[k] : ends[k]]
        held = first[mine + 1] - first[mine]
        upto = np.cumsum(held)
        overlap = np.bincount(owner[np.arange(upto[-1]) + np.repeat(first[mine] - (upto - held), held)], minlength=len(members))
        linked = (100 * overlap >= percent * (size[k] + size - overlap)) & right
        linked[k] = True
        meet = np.unique(label[linked])
        if len(meet) > 1:
            label[np.isin(label, meet)] = meet[0]
    return label


def _links(table: pa.Table, percent: int) -> pa.Table:
    """Spanning forests (a, b) of the links in each of the blocks."""
    block = np.stack([table[c].to_numpy() for c in ("class", "a", "b")])
    order = np.lexsort(block)
    cuts = np.flatnonzero(np.diff(block[:, order], axis=1).any(0)) + 1
    ids, size, tile = (table[c].to_numpy() for c in ("set_id", "size", "tile"))
    packed, shared = table["members"], table["shared"].to_numpy()
    edges = [np.zeros((2, 0), np.int64)]
    for rows in np.split(order, cuts):
        if len(rows) > 1:
            members = [np.cumsum(exchange.unpack(packed[int(r)].as_py(), int(shared[r])), dtype=np.uint64) for r in rows]
            label = _forest(members, size[rows], tile[rows] == block[1, rows], tile[rows] == block[2, rows], percent)
            moved = label != np.arange(len(rows))
            edges.append(np.stack([ids[rows][moved], ids[rows][label[moved]]]))
    a, b = np.concatenate(edges, axis=1)
    return pa.table({"a": pa.array(a), "b": pa.array(b)})


def groups_to_compare(keyed: DataFrame) -> DataFrame:
    """(set_id, class, number): the groups in which each set is compared, and how many sets they have.

    `keyed` has each set's keys once.  Keys with the same holders are one group.
    """
    each = keyed.select("set_id", F.explode("keys").alias("key"))
    held = each.groupBy("key").agg(F.min("set_id").alias("hub"), F.count(F.lit(1)).alias("n"), F.bit_xor(F.xxhash64("set_id")).alias("holders"))
    links = stored(each.join(held.filter("n > 1"), "key").select("set_id", "hub", "n", "holders").distinct(), "key_links")
    classes = connected_components(links.select(F.col("set_id").alias("a"), F.col("hub").alias("b")))
    placed = links.join(classes.withColumnRenamed("node", "set_id"), "set_id")
    cost = placed.groupBy("component").agg(F.sum("n").alias("by_holders"), F.count_distinct("set_id").alias("members"))
    chained = F.col("by_holders") < F.col("members") * F.col("members")
    return placed.join(cost, "component").select("set_id", F.when(chained, F.col("holders")).otherwise(F.col("component")).alias("class"),
                                                 F.when(chained, F.col("n")).otherwise(F.col("members")).alias("number")).distinct()


def link_near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", shingle: int = SHINGLE,
                         percent: int = PERCENT) -> DataFrame:
    """One row per input row: id, n_shingles and component_id, the smallest id of its group of near duplicates."""
    kind = docs.select(id_column).schema[0].dataType.simpleString()
    # The cast lets every field of a struct be null, as in the schemas below.
    texts, parts = exchange.group_texts(docs.select(F.col(id_column).cast(kind).alias("id"), F.col(text_column).alias("text")), "id")
    groups = texts.groupBy(exchange.GROUP)

    def ask(table: pa.Table) -> pa.Table:
        return exchange.questions(table[exchange.GROUP][0].as_py(), *_holders(table, shingle), parts, KEY_BITS)

    def total(counts: np.ndarray, first: np.ndarray) -> np.ndarray:
        return np.minimum(np.add.reduceat(counts, first), MANY)

    answers = exchange.answer(groups.applyInArrow(ask, exchange.ASKED), total)
    sets = stored(groups.cogroup(answers.groupBy(exchange.GROUP)).applyInArrow(
        lambda table, told: _sets(table, told, parts, shingle, percent),
        f"id {kind}, size bigint, set_id bigint, keys array<bigint>, shared bigint, members binary"), "shingle_sets")

    different = sets.filter("members is not null")
    compared = (different.dropDuplicates(["set_id"]).join(groups_to_compare(different.select("set_id", "keys").dropDuplicates(["set_id"])), "set_id")
                .withColumn("tiles", F.ceil(F.col("number") / TILE))
                .withColumn("tile", F.pmod(F.xxhash64("set_id"), "tiles"))
                .withColumn("with", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("tiles") - 1))))
    blocks = compared.select("class", F.least("tile", "with").alias("a"), F.greatest("tile", "with").alias("b"),
                             "tile", "set_id", "size", "shared", "members", "tiles")
    # Small groups share a task's table; a full block has one of its own.
    block = F.xxhash64("class", "a", "b")
    dealt = blocks.withColumn("deal", F.when(F.col("tiles") > 1, block).otherwise(F.pmod(block, F.lit(4 * parts)))).drop("tiles")
    linked = connected_components(dealt.groupBy("deal").applyInArrow(lambda table: _links(table, percent), "a bigint, b bigint"))

    placed = (sets.select("id", "size", "set_id").join(linked, F.col("set_id") == F.col("node"), "left")
              .select("id", "size", F.coalesce("component", "set_id").alias("component")))
    smallest = placed.filter("size > 0").groupBy("component").agg(F.min("id").alias("smallest"))
    return placed.join(smallest, "component", "left").select(
        F.col("id").alias(id_column), F.col("size").alias("n_shingles"),
        F.when(F.col("size") == 0, F.col("id")).otherwise(F.col("smallest")).alias("component_id"))


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate group of every row of `documents`."""
    return link_near_duplicates(spark.read.parquet(f"{data_dir}/documents.parquet"))
