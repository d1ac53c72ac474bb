"""Vectorised text handling inside Spark tasks: blocks of documents as byte arrays, words, hashes.

A task receives Arrow batches of documents. ``text_blocks`` cuts them into
blocks of a few megabytes and hands out each block's UTF-8 bytes with the
offsets of its documents, so that splitting, hashing and windowing run as array
operations over whole blocks instead of per word. Memory follows the block
size; only a single text larger than a block makes a larger block.

Words are maximal runs of bytes other than space and the control characters
9 to 13. All hashes depend on content alone: every task gives equal words,
windows and sets equal 64-bit names.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 2 << 20

_U = np.uint64


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values (the splitmix finaliser); equal inputs give equal outputs."""
    x = x ^ (x >> _U(30))
    x = x * _U(0xBF58476D1CE4E5B9)
    x ^= x >> _U(27)
    x *= _U(0x94D049BB133111EB)
    x ^= x >> _U(31)
    return x


def random_words(n: int, seed: int) -> np.ndarray:
    """``n`` fixed pseudo-random 64-bit values."""
    return mix((np.arange(n, dtype=_U) + _U(1)) * _U(0x9E3779B97F4A7C15) + _U(seed))


BYTE_VALUES = random_words(256, 1)
#: The same with A-Z given the values of a-z.
FOLDED_VALUES = BYTE_VALUES.copy()
FOLDED_VALUES[65:91] = BYTE_VALUES[97:123]

BASE = 0x9E3779B97F4A7C15 | 5
INVERSE = pow(BASE, -1, 1 << 64)

SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True

_powers: dict[int, np.ndarray] = {}


def powers(base: int, n: int) -> np.ndarray:
    """``base ** i`` modulo 2**64 for i below ``n``; kept for the next block."""
    have = _powers.get(base)
    if have is None or len(have) < n:
        size = max(n, BLOCK_BYTES + (BLOCK_BYTES >> 1))
        out = np.empty(size, _U)
        out[0] = 1
        done = 1
        while done < size:
            step = min(done, size - done)
            out[done : done + step] = out[:step] * _U(pow(base, done, 1 << 64))
            done += step
        have = out
        if size <= 4 * BLOCK_BYTES:
            _powers[base] = out
    return have[:n]


@dataclass
class Block:
    """Some documents: row ``i`` has the bytes ``data[offsets[i]:offsets[i + 1]]``."""

    rows: pa.RecordBatch
    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def column(self, name: str) -> np.ndarray:
        return self.rows.column(self.rows.schema.get_field_index(name)).to_numpy(zero_copy_only=False)

    def text(self, i: int) -> bytes:
        return self.data[self.offsets[i] : self.offsets[i + 1]].tobytes()

    def doc_of(self, at: np.ndarray) -> np.ndarray:
        """Row of each byte position; positions ascend."""
        counts = np.diff(np.searchsorted(at, self.offsets))
        return np.repeat(np.arange(len(self), dtype=np.int32), counts)


def string_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A string or binary column as one byte array with offsets; null is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
        if isinstance(column, pa.ChunkedArray):
            column = pa.concat_arrays(column.chunks) if column.num_chunks else pa.array([], pa.binary())
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    if column.null_count:
        column = column.fill_null("" if pa.types.is_string(column.type) or pa.types.is_large_string(column.type) else b"")
    if not len(column):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    kind = np.int64 if wide else np.int32
    offsets = np.frombuffer(offsets, kind)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.empty(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def text_blocks(batches: Iterable[pa.RecordBatch], text: str = "text", limit: int = BLOCK_BYTES) -> Iterator[Block]:
    """Cut batches into blocks of at most ``limit`` text bytes (or one longer document)."""
    for batch in batches:
        if not batch.num_rows:
            continue
        data, offsets = string_bytes(batch.column(batch.schema.get_field_index(text)))
        start = 0
        while start < batch.num_rows:
            stop = int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1
            stop = min(max(stop, start + 1), batch.num_rows)
            yield Block(
                batch.slice(start, stop - start),
                data[offsets[start] : offsets[stop]],
                offsets[start : stop + 1] - offsets[start],
            )
            start = stop


def prefix_hash(data: np.ndarray, values: np.ndarray = BYTE_VALUES) -> np.ndarray:
    """Running polynomial hash: entry i covers the first i bytes."""
    out = np.zeros(len(data) + 1, _U)
    np.cumsum(values[data] * powers(BASE, len(data)), out=out[1:])
    return out


def span_hash(prefix: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of the bytes in each [start, end), independent of where they stand."""
    return mix((prefix[ends] - prefix[starts]) * powers(INVERSE, len(prefix))[starts] + (ends - starts).astype(_U))


@dataclass
class Words:
    """Words of a block in order: byte spans, row in the block and 64-bit name; ``first[i]:first[i + 1]`` are row i's."""

    start: np.ndarray
    end: np.ndarray
    doc: np.ndarray
    name: np.ndarray
    first: np.ndarray


def words(block: Block, fold_case: bool = False) -> Words:
    """Split a block's documents into words; with ``fold_case`` A-Z count as a-z."""
    inside = np.zeros(len(block.data) + 2, bool)
    np.logical_not(SPACE[block.data], out=inside[1:-1])
    begins = inside[1:-1] & ~inside[:-2]
    stops = inside[1:-1] & ~inside[2:]
    edges = block.offsets[:-1][np.diff(block.offsets) > 0]
    begins[edges] = inside[edges + 1]
    lasts = block.offsets[1:][np.diff(block.offsets) > 0] - 1
    stops[lasts] = inside[lasts + 1]
    start, end = np.flatnonzero(begins), np.flatnonzero(stops) + 1
    first = np.searchsorted(start, block.offsets)
    doc = np.repeat(np.arange(len(block), dtype=np.int32), np.diff(first))
    name = span_hash(prefix_hash(block.data, FOLDED_VALUES if fold_case else BYTE_VALUES), start, end)
    return Words(start, end, doc, name, first)


WINDOW_FACTORS = random_words(64, 2) | _U(1)


def windows(w: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Every run of ``size`` words inside one document: (index of its first word, 64-bit name)."""
    count = len(w.name) - size + 1
    if count <= 0:
        return np.empty(0, np.int64), np.empty(0, _U)
    total = np.zeros(count, _U)
    for k in range(size):
        total += w.name[k : k + count] * WINDOW_FACTORS[k]
    whole = np.flatnonzero(w.doc[:count] == w.doc[size - 1 :])
    return whole, mix(total[whole])


def sort_within(doc: np.ndarray, name: np.ndarray) -> np.ndarray:
    """Order by (doc, name)."""
    order = np.argsort(name)
    kind = np.uint16 if len(doc) and doc.max() < 65536 else np.uint32
    return order[np.argsort(doc[order].astype(kind), kind="stable")]


def distinct_within(doc: np.ndarray, name: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct (doc, name) pairs, sorted."""
    order = sort_within(doc, name)
    doc, name = doc[order], name[order]
    new = np.ones(len(doc), bool)
    new[1:] = (doc[1:] != doc[:-1]) | (name[1:] != name[:-1])
    return doc[new], name[new]


def shingle_sets(w: Words, size: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Distinct ``size``-word shingles per document; a shorter text is one shingle, an empty one has none."""
    at, name = windows(w, size)
    doc = w.doc[at]
    counts = np.diff(w.first)
    short_docs, short_names = [doc], [name]
    for n in range(1, size):
        rows = np.flatnonzero(counts == n)
        total = np.full(len(rows), n, _U)
        for k in range(n):
            total += w.name[w.first[rows] + k] * WINDOW_FACTORS[k]
        short_docs.append(rows.astype(np.int32))
        short_names.append(mix(total))
    return distinct_within(np.concatenate(short_docs), np.concatenate(short_names))


def list_column(values: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    """Slices of one array as an Arrow list column of signed integers."""
    signed = values.view(f"i{values.dtype.itemsize}")
    return pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(signed))


def row_sums(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Sum of ``values[first[i]:first[i + 1]]`` for each i."""
    total = np.zeros(len(values) + 1, values.dtype if values.dtype == _U else np.int64)
    np.cumsum(values, out=total[1:])
    return total[first[1:]] - total[first[:-1]]
