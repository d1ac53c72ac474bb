"""Finding content that repeats across a corpus, one shuffle at a time.

Documents are dealt into parts by a hash of their id. Tasks name pieces of
content with 64-bit hashes and deal the names into buckets by value, where
names that came from more than one place are found. A name that repeats inside
one part travels once, so content that a third of all documents hold costs one
entry per part.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .blocks import BLOCK_BYTES, Block, list_column, text_blocks

Namer = Callable[[Block], np.ndarray]


def part_of(doc_id, parts: int):
    """Part of a document id: spreads ids that share a divisor with ``parts``."""
    mixed = doc_id.bitwiseXOR(F.shiftrightunsigned(doc_id, 9)).bitwiseXOR(F.shiftrightunsigned(doc_id, 23))
    return F.pmod(mixed, F.lit(parts)).cast("int")


def in_parts(docs: DataFrame, parts: int) -> DataFrame:
    """(part, doc_id, text) of the documents that have an id."""
    return docs.filter("doc_id is not null").select(part_of(F.col("doc_id"), parts).alias("part"), "doc_id", "text")


def flat(table: pa.Table, column: str) -> tuple[np.ndarray, np.ndarray]:
    """Values of a list column end to end, and the offsets of each row's."""
    lists = table[column].combine_chunks()
    if isinstance(lists, pa.ChunkedArray):
        lists = pa.concat_arrays(lists.chunks) if lists.num_chunks else pa.array([], pa.list_(pa.int64()))
    if not len(lists):
        return np.empty(0, np.int64), np.zeros(1, np.int64)
    offsets = lists.offsets.to_numpy().astype(np.int64)
    return lists.values.to_numpy()[offsets[0] : offsets[-1]], offsets - offsets[0]


def bucket_cuts(names: np.ndarray, buckets: int) -> np.ndarray:
    """Where each bucket's names begin in a sorted array: buckets are equal ranges of the 64-bit values."""
    edges = (np.arange(1, buckets, dtype=np.float64) * 2**64 / buckets).astype(np.uint64)
    return np.concatenate([[0], np.searchsorted(names, edges), [len(names)]])


def short_names(names: np.ndarray, buckets: int) -> np.ndarray:
    """Each name's bucket in the upper half and its last 32 bits in the lower.

    A bucket holds a few million names, so about one in a thousand is taken for
    repeated without being so. That only makes a few more places worth a closer
    look.
    """
    edges = (np.arange(1, buckets, dtype=np.float64) * 2**64 / buckets).astype(np.uint64)
    low = names & np.uint64(0xFFFFFFFF)
    return (np.searchsorted(edges, names).astype(np.uint64) << np.uint64(32)) | low


def among(values: np.ndarray, listed: np.ndarray) -> np.ndarray:
    """Which values are in the sorted array ``listed``."""
    return np.searchsorted(listed, values, "right") > np.searchsorted(listed, values)


NAMES = "bucket int, part int, once array<int>, several array<int>"


def _post_names(namer: Namer, buckets: int, limit: int, table: pa.Table) -> pa.Table:
    found = [namer(block) for block in text_blocks(table.to_batches(), limit=limit)]
    names = short_names(np.concatenate([*found, np.empty(0, np.uint64)]), buckets)
    names, counts = np.unique(names, return_counts=True)
    once, several = names[counts == 1], names[counts > 1]
    edges = np.arange(buckets + 1, dtype=np.uint64) << np.uint64(32)
    return pa.table(
        {
            "bucket": np.arange(buckets, dtype=np.int32),
            "part": np.full(buckets, table["part"][0].as_py(), np.int32),
            "once": list_column(once.astype(np.uint32), np.searchsorted(once, edges)),
            "several": list_column(several.astype(np.uint32), np.searchsorted(several, edges)),
        }
    )


def _keep_repeated(table: pa.Table) -> pa.Table:
    (once, first), (several, more) = flat(table, "once"), flat(table, "several")
    order = np.argsort(once)
    ordered = once[order]
    same = ordered[1:] == ordered[:-1]
    repeated = np.isin(once, several)
    repeated[order[1:][same]] = True
    repeated[order[:-1][same]] = True
    kept = np.concatenate([[0], np.cumsum(repeated)])[first]
    part = table["part"].to_numpy()
    upper = table["bucket"][0].as_py() << 32
    full = lambda low: low.view(np.uint32).astype(np.int64) + upper
    found = pa.table(
        {
            "part": np.concatenate([part, part]),
            "names": pa.concat_arrays([list_column(full(once[repeated]), kept), list_column(full(several), more)]),
        }
    )
    return found.filter(np.concatenate([np.diff(kept), np.diff(more)]) > 0)


def repeated_names(texts: DataFrame, namer: Namer, buckets: int, limit: int = BLOCK_BYTES) -> DataFrame:
    """Short names of what ``namer`` names more than once in the corpus, for each part that has them: (part, names).

    ``namer`` gets blocks of at most ``limit`` text bytes, or one longer document.
    """
    return (
        texts.groupBy("part")
        .applyInArrow(lambda table: _post_names(namer, buckets, limit, table), NAMES)
        .groupBy("bucket")
        .applyInArrow(_keep_repeated, "part int, names array<long>")
    )


def match_rows(block: Block, docs: np.ndarray, *values: np.ndarray) -> tuple[np.ndarray, ...]:
    """Rows of the block that the sorted ``docs`` name, each with its values; every row with an id gets them."""
    ids = block.column("doc_id")
    low, high = np.searchsorted(docs, ids), np.searchsorted(docs, ids, "right")
    count = high - low
    ends = np.cumsum(count)
    at = np.repeat(low - (ends - count), count) + np.arange(ends[-1] if len(ends) else 0)
    return np.repeat(np.arange(len(block)), count), *(v[at] for v in values)


def covered(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Which of ``size`` places lie in any [start, end)."""
    change = np.bincount(starts, minlength=size + 1) - np.bincount(ends, minlength=size + 1)
    return np.cumsum(change)[:size] > 0
