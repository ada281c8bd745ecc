"""Facts about keys of the whole corpus, asked and answered in packed form.

Some operators need to know, for each of the many keys in a text (n-gram or word hashes), something about all
other texts: how many hold the key, or which is the first.  One row for each key would make the shuffle far
larger than the corpus.  Here texts are dealt into groups; a group sends each key range one row with its
distinct keys, sorted and packed, and gets one packed answer back in the same order.  Keys are summed up in
the group first, so a passage that a third of all texts share is sent once by a group.

The number of texts in a group grows with the square root of their number, and there are as many key ranges
as groups: neither a group, nor a range, nor the number of rows between them grows in proportion to the corpus.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LEAST_GROUP = 500
GROUP = "_group"
ASKED = "part int, _group bigint, n bigint, keys binary, facts binary"
ANSWERED = "_group bigint, part int, topic int, answer binary"


def pack(values: np.ndarray) -> bytes:
    """Non-negative integers as planes of equal bytes, so that small ones compress well."""
    values = np.ascontiguousarray(values, dtype="<u8")
    width = (int(values.max()).bit_length() + 7) // 8 if len(values) else 0
    return bytes([width]) + values.view(np.uint8).reshape(-1, 8)[:, :width].T.tobytes()


def unpack(packed: bytes, n: int) -> np.ndarray:
    out = np.zeros((n, 8), np.uint8)
    width = packed[0]
    out[:, :width] = np.frombuffer(packed, np.uint8, n * width, 1).reshape(width, n).T
    return out.reshape(-1).view("<u8")


def group_texts(docs: DataFrame, id_column: str) -> tuple[DataFrame, int]:
    """The rows dealt into groups by id and text, in column `_group`, and the number of groups.

    The text takes part so that rows without an id are spread as well.
    """
    rows = docs.select(F.col(id_column)).count()
    groups = max(1, math.ceil(rows / max(LEAST_GROUP, 3 * math.isqrt(rows))))
    return docs.withColumn(GROUP, F.pmod(F.xxhash64(id_column, "text"), F.lit(groups))), groups


def questions(group: int, keys: np.ndarray, facts: np.ndarray, parts: int, bits: int = 64, every: bool = False) -> pa.Table:
    """Rows that ask about sorted distinct keys below 2**bits, one for each key range that has any, or for every range."""
    borders = np.array([(k << bits) // parts for k in range(1, parts)], np.uint64)
    cuts = np.concatenate([[0], np.searchsorted(keys, borders), [len(keys)]])
    full = np.arange(parts) if every else np.flatnonzero(np.diff(cuts))
    rows = [(slice(cuts[k], cuts[k + 1])) for k in full]
    return pa.table({
        "part": pa.array(full, pa.int32()), GROUP: pa.array(np.full(len(full), group), pa.int64()),
        "n": pa.array(np.diff(cuts)[full], pa.int64()),
        "keys": pa.array([pack(np.diff(keys[r], prepend=np.uint64(0))) for r in rows], pa.binary()),
        "facts": pa.array([pack(facts[r]) for r in rows], pa.binary())})


def read_questions(table: pa.Table) -> list[tuple[np.ndarray, np.ndarray]]:
    """(keys, facts) of each row that asks."""
    sizes = table["n"].to_pylist()
    return [(np.cumsum(unpack(k.as_py(), n), dtype=np.uint64), unpack(f.as_py(), n)) for k, f, n in zip(table["keys"], table["facts"], sizes)]


def answer(asked: DataFrame, combine: Callable[[np.ndarray, np.ndarray], np.ndarray], topic: int = 0,
           sums: Callable[[np.ndarray, np.ndarray], np.ndarray] | None = None) -> DataFrame:
    """Answers for all questions: `combine(facts, first)` gives one value for each run of facts of equal keys.

    `sums(keys, answers)` of a key range's distinct keys is sent to everyone who asked it, as topic -1.
    """

    def run(table: pa.Table) -> pa.Table:
        sizes = table["n"].to_numpy()
        keys, facts = (np.concatenate(column) for column in zip(*read_questions(table)))
        order = np.argsort(keys)
        keys, facts = keys[order], facts[order]
        new = np.ones(len(keys), bool)
        new[1:] = keys[1:] != keys[:-1]
        first = np.flatnonzero(new)
        told, each = np.empty(len(keys), np.uint64), combine(facts, first) if len(first) else facts
        told[order] = np.repeat(each, np.diff(np.append(first, len(keys))))
        out = pa.table({GROUP: table[GROUP], "part": table["part"], "topic": pa.array(np.full(len(sizes), topic), pa.int32()),
                        "answer": pa.array([pack(a) for a in np.split(told, np.cumsum(sizes)[:-1])], pa.binary())})
        if sums is None:
            return out
        summed = pa.array([pack(sums(keys[first], each))] * len(sizes), pa.binary())
        return pa.concat_tables([out, pa.table({GROUP: table[GROUP], "part": table["part"], "answer": summed,
                                                "topic": pa.array(np.full(len(sizes), -1), pa.int32())}).select(out.column_names)])

    return asked.groupBy("part").applyInArrow(run, ANSWERED)


def read_answers(answers: pa.Table, keys: np.ndarray, parts: int, bits: int = 64, topic: int = 0) -> np.ndarray:
    """The answers in the order of the keys that were asked about."""
    borders = np.array([(k << bits) // parts for k in range(1, parts)], np.uint64)
    cuts = np.concatenate([[0], np.searchsorted(keys, borders), [len(keys)]])
    out = np.zeros(len(keys), np.uint64)
    for part, about, packed in zip(answers["part"].to_pylist(), answers["topic"].to_pylist(), answers["answer"]):
        if about == topic:
            out[cuts[part] : cuts[part + 1]] = unpack(packed.as_py(), int(cuts[part + 1] - cuts[part]))
    return out


def read_sums(answers: pa.Table, n: int) -> np.ndarray:
    """The key ranges' sums, n numbers each, added up."""
    told = [unpack(a.as_py(), n) for a, topic in zip(answers["answer"], answers["topic"].to_pylist()) if topic == -1]
    return np.sum(told, axis=0, dtype=np.uint64) if told else np.zeros(n, np.uint64)


def look_up(sorted_keys: np.ndarray, values: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Values of keys that are all known."""
    return values[np.searchsorted(sorted_keys, wanted)]
