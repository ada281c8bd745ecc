"""Words of whole Arrow text columns as numpy arrays, without one Python object per word.

A word is a maximal run of characters other than blank, tab, line feed, vertical tab, form feed and
carriage return.  All separators are ASCII, so words are found on the UTF-8 bytes.  Every word gets a
64-bit hash (a polynomial over its bytes, then mixed) that is the same in every task and every run, and
n-gram hashes are rolled over the word hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Bytes of text worked on at once; a longer text is worked on alone.
SLICE_BYTES = 1 << 21

SEPARATOR = np.zeros(256, bool)
SEPARATOR[[0x20, *range(0x09, 0x0E)]] = True

#: Each byte with A-Z as a-z.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32

_BASE = 0x9E3779B97F4A7C15
_ROLL = np.uint64(0xD6E8FEB86659FD93)
_BYTE = np.random.default_rng(20240229).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def _power(kind: str, n: int) -> np.ndarray:
    """Powers 0..n-1 of the base (`up`) or of its inverse (`down`), modulo 2**64."""
    if len(_powers[kind]) < n:
        size = max(n, 2 * len(_powers[kind]))
        base = _BASE if kind == "up" else pow(_BASE, -1, 1 << 64)
        steps = np.full(size, base, np.uint64)
        steps[0] = 1
        _powers[kind] = np.cumprod(steps, dtype=np.uint64)
    return _powers[kind][:n]


def mix(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit values whose every output bit depends on every input bit."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_slices(column: pa.Array, size: int = SLICE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, UTF-8 bytes, row offsets) of consecutive rows of up to `size` bytes; a null is empty."""
    column = (column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column).cast(pa.large_string())
    if column.null_count:
        column = column.fill_null("")
    if not len(column):
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + size, side="right")) - 1)
        yield row, data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row]
        row = end


@dataclass
class Spans:
    """Pieces of several texts: byte range, row, and `first[r]:first[r + 1]` as the pieces of row r."""

    start: np.ndarray
    end: np.ndarray
    row: np.ndarray
    first: np.ndarray


def _spans(start: np.ndarray, end: np.ndarray, offsets: np.ndarray) -> Spans:
    first = np.searchsorted(start, offsets)
    return Spans(start, end, np.repeat(np.arange(len(offsets) - 1), np.diff(first)), first)


def find_words(data: np.ndarray, offsets: np.ndarray, separator: np.ndarray = SEPARATOR) -> Spans:
    inside = np.zeros(len(data) + 2, bool)
    np.logical_not(separator[data], out=inside[1:-1])
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    after, before = inside[1:], inside[:-1]
    return _spans(np.flatnonzero(after & (edge | ~before)), np.flatnonzero(before & (edge | ~after)), offsets)


def cut(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> pa.Array:
    """The byte ranges as strings."""
    upto = np.concatenate([[0], np.cumsum(end - start)])
    taken = data[np.arange(upto[-1]) + np.repeat(start - upto[:-1], end - start)]
    return pa.LargeStringArray.from_buffers(len(start), pa.py_buffer(upto.astype(np.int64)), pa.py_buffer(taken))


def prefix_hash(data: np.ndarray) -> np.ndarray:
    """Running polynomial sums; `span_hash` turns a pair of them into the hash of the bytes between."""
    out = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE[data] * _power("up", len(data)), out=out[1:])
    return out


def span_hash(prefix: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hashes of byte ranges; equal bytes give equal hashes wherever they stand."""
    return mix((prefix[end] - prefix[start]) * _power("down", len(prefix))[start] + (end - start).astype(np.uint64))


def ngram_hash(words: np.ndarray, n: int) -> np.ndarray:
    """Hash of the n words starting at each place; row borders are for the caller to respect."""
    if len(words) < n:
        return np.zeros(0, np.uint64)
    size = len(words) - n + 1
    out = words[:size].copy()
    for k in range(1, n):
        out *= _ROLL
        out += words[k : k + size]
    return mix(out)


def whole_ngrams(spans: Spans, n: int) -> np.ndarray:
    """True where the n words starting there belong to one row."""
    size = max(0, len(spans.row) - n + 1)
    return spans.row[:size] == spans.row[n - 1 : n - 1 + size]
