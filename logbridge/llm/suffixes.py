"""Removal of byte strings that already occurred, from a column-wise suffix order of many texts.

A suffix order of a whole corpus built one column at a time needs as many
rounds as its longest text has bytes. Only strings of 100 bytes matter here, so
the texts are first cut to the segments that can repeat, and these are aligned:

1. Every 100-byte window picks the 16-byte gram with the smallest hash inside
   it as its anchor. Equal windows pick equal anchors at equal distances.
   Anchors that occur only once in the corpus rule their windows out.
2. The segment around each remaining anchor (all bytes of the windows that pick
   it) goes to the bucket of its anchor. Equal segments inside one part are
   settled there, so copies travel once per part.
3. A bucket settles equal segments of different parts the same way. Of those left
   that share an anchor, it inserts one symbol of every segment per round, from the last
   column to the first. The new order of the suffixes follows from the previous
   one by a stable sort on the inserted symbols (the collection's Burrows-Wheeler
   column), and the common prefixes of neighbours are updated with it. A run of
   neighbours that share 100 bytes is one repeated string; all but its first
   occurrence are removed.

There are 184 rounds whatever the length of the texts, and the buckets travel
between the steps as Spark's sorted shuffle files.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .blocks import BASE, BYTE_VALUES, INVERSE, Block, list_column, mix, powers, prefix_hash, row_sums, text_blocks
from .corpus import documents, parts
from .repeats import among, bucket_cuts, covered, flat, in_parts, match_rows, repeated_names, short_names
from .substrings import to_parts

WINDOW_BYTES = 100
GRAM_BYTES = 16
#: Gram positions in a window.
REACH = WINDOW_BYTES - GRAM_BYTES + 1
#: Text handled at once. A text byte takes eight bytes in most arrays, and these small ones stay in a core's cache.
BLOCK_BYTES = 1 << 18


def anchors(block: Block, prefix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Anchors of the block's windows: gram position, gram name, and first and last window start that picks it.

    ``prefix`` is the running hash of the block's bytes.
    """
    size = len(block.data)
    empty = np.empty(0, np.int64)
    if size < WINDOW_BYTES:
        return empty, empty.view(np.uint64), empty, empty
    grams = size - GRAM_BYTES + 1
    name = (prefix[GRAM_BYTES:] - prefix[:grams]) * powers(INVERSE, grams)
    # The smallest name wins, the leftmost of equal ones: order by the upper bits, then by place.
    bits = np.uint64(int(grams).bit_length())
    low = (name >> bits << bits) | np.arange(grams, dtype=np.uint64)
    span = 1
    while 2 * span <= REACH:
        low = np.minimum(low[:-span], low[span:])
        span *= 2
    rest = REACH - span
    low = np.minimum(low[: len(low) - rest], low[rest:])
    # A run of window starts ends where the pick changes, and where a document's whole windows begin or end.
    long = np.flatnonzero(np.diff(block.offsets) >= WINDOW_BYTES)
    begin, end = block.offsets[long], block.offsets[long + 1] - WINDOW_BYTES + 1
    cuts = np.sort(np.concatenate([np.flatnonzero(low[1:] != low[:-1]) + 1, begin, end]), kind="stable")
    first, last = cuts[:-1], cuts[1:] - 1
    inside = (first <= last) & (np.searchsorted(begin, first, "right") > np.searchsorted(end, first, "right"))
    first, last = first[inside], last[inside]
    at = (low[first] & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
    # Chosen names are small ones; scrambled, they spread evenly over the buckets.
    return at, mix(name[at] + np.uint64(1)), first, last


def _anchor_names(block: Block) -> np.ndarray:
    return anchors(block, prefix_hash(block.data))[1]


POSTS = """bucket int, wholes array<long>, docs array<long>, anchors array<int>, lefts array<short>, widths array<short>, bytes binary,
known_docs array<long>, known_starts array<int>, known_ends array<int>"""


def _first_copies(whole: np.ndarray, doc: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Indices of the earliest of equal segments, and of those that repeat one."""
    order = np.lexsort((at, doc, whole))
    new = np.ones(len(order), bool)
    new[1:] = whole[order][1:] != whole[order][:-1]
    return order[new], order[~new]


def _cut_out(data: np.ndarray, start: np.ndarray, length: np.ndarray) -> np.ndarray:
    """The pieces of ``data`` that begin at ``start``, end to end."""
    ends = np.cumsum(length)
    return data[np.repeat(start - (ends - length), length) + np.arange(ends[-1] if len(ends) else 0)]


def _joined(doc: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Fewer ranges that cover the same bytes: those of a copied text overlap from end to end."""
    order = np.lexsort((start, doc))
    doc, start, end = doc[order], start[order], end[order]
    new = np.flatnonzero(np.append(True, (doc[1:] != doc[:-1]) | (start[1:] > end[:-1]))[: len(doc)])
    return doc[new], start[new], np.maximum.reduceat(end, new) if len(new) else end


def _segments(buckets: int, texts: pa.Table, shared: pa.Table) -> pa.Table:
    """The part's segments around shared anchors, by bucket; repeats of equal segments are settled here."""
    names = np.unique(flat(shared, "names")[0]).view(np.uint64)
    found, data = [], []
    for block in text_blocks(texts.to_batches(), limit=BLOCK_BYTES):
        prefix = prefix_hash(block.data)
        at, name, first, last = anchors(block, prefix)
        likely = among(short_names(name, buckets), names)
        at, name, first, last = at[likely], name[likely], first[likely], last[likely]
        row = np.searchsorted(block.offsets, at, "right") - 1
        left, width = first - at, last - first + WINDOW_BYTES
        whole = mix((prefix[first + width] - prefix[first]) * powers(INVERSE, len(prefix))[first] - left.astype(np.uint64))
        whole = mix(whole + width.astype(np.uint64))
        data.append(_cut_out(block.data, first, width))
        found.append((name.view(np.int64), whole.view(np.int64), block.column("doc_id")[row], at - block.offsets[row], left, width))
    name, whole, doc, at, left, width = (
        np.concatenate(x) for x in zip([np.empty(0, np.int64)] * 6, *found, strict=True)
    )
    data = np.concatenate([*data, np.empty(0, np.uint8)])
    place = np.cumsum(width) - width
    order, again = _first_copies(whole, doc, at)
    order = order[np.argsort(name[order].view(np.uint64))]
    cuts = bucket_cuts(name[order].view(np.uint64), buckets)
    pieces = [order[a:b] for a, b in zip(cuts[:-1], cuts[1:], strict=True)]
    start = at + left
    known, known_start, known_end = _joined(doc[again], start[again], (start + width)[again])
    spread = np.linspace(0, len(known), buckets + 1).astype(np.int64)
    return pa.table(
        {
            "bucket": np.arange(buckets, dtype=np.int32),
            "wholes": list_column(whole[order], cuts),
            "docs": list_column(doc[order], cuts),
            "anchors": list_column(at[order].astype(np.int32), cuts),
            "lefts": list_column(left[order].astype(np.int16), cuts),
            "widths": list_column(width[order].astype(np.int16), cuts),
            "bytes": pa.array([_cut_out(data, place[x], width[x]).tobytes() for x in pieces], pa.binary()),
            "known_docs": list_column(known, spread),
            "known_starts": list_column(known_start.astype(np.int32), spread),
            "known_ends": list_column(known_end.astype(np.int32), spread),
        }
    )


def _lowest_between(values: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Minimum of ``values[low + 1:high + 1]`` for each pair with low < high."""
    level = np.frexp((high - low).astype(np.float64))[1] - 1
    # lowest[k, i]: minimum of the 2 ** k values from i on
    lowest = np.empty((level.max(initial=0) + 1, len(values)), values.dtype)
    lowest[0] = values
    for k in range(1, len(lowest)):
        half = 1 << (k - 1)
        np.minimum(lowest[k - 1, :-half], lowest[k - 1, half:], out=lowest[k, :-half])
    return np.minimum(lowest[level, low + 1], lowest[level, high + 1 - (1 << level)])


def repeated_columns(
    data: np.ndarray, place: np.ndarray, left: np.ndarray, width: np.ndarray, rank: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """First and last column at which each segment has a window that stands in a segment of lower rank.

    A segment has ``width`` bytes from column ``left`` on; its column 0, the
    anchor, stands at ``place`` in ``data``. A segment without repeats gets a
    first column above its last.
    """
    count = len(left)
    right = left + width
    order = np.arange(count)
    # differs[i]: first column at which suffix i differs from the one before it in the order
    differs = np.full(count, WINDOW_BYTES, np.int16)
    low, high = np.full(count, WINDOW_BYTES), np.full(count, -WINDOW_BYTES)
    for column in range(WINDOW_BYTES - 1, -REACH, -1):
        active = (left <= column) & (column < right)
        symbol = np.where(active, data.take(place + column, mode="clip"), np.uint16(256)) if count else np.empty(0, np.uint16)
        inserted = symbol[order]
        move = np.argsort(inserted, kind="stable")
        inserted = inserted[move]
        same = np.flatnonzero((inserted[1:] == inserted[:-1]) & (inserted[1:] < 256)) + 1
        moved = np.full(count, column, np.int16)
        moved[same] = _lowest_between(differs, move[same - 1], move[same])
        order, differs = order[move], moved
        if column <= 0:
            runs = np.flatnonzero(differs < column + WINDOW_BYTES)
            if len(runs) < count:
                # Only a segment that reaches this column over a whole window is in a run of two or more.
                ranked = rank[order]
                first = np.minimum.reduceat(ranked, runs)
                again = order[ranked > np.repeat(first, np.diff(np.append(runs, count)))]
                low[again] = column
                high[again] = np.maximum(high[again], column)
    return low, high


def _repeats(parts: int, table: pa.Table) -> pa.Table:
    whole, doc, at, left, width = (flat(table, c)[0] for c in ("wholes", "docs", "anchors", "lefts", "widths"))
    data = np.frombuffer(b"".join(table["bytes"].to_pylist()), np.uint8)
    place = np.cumsum(width, dtype=np.int64) - width - left
    start, end = at + left, at + left + width
    # Equal segments of other parts are settled first. Of the rest, one that has its anchor to itself has no equal window.
    kept, again = _first_copies(whole, doc, at)
    name = np.zeros(len(kept), np.uint64)
    for k in range(GRAM_BYTES):
        name = name * np.uint64(BASE) + BYTE_VALUES[data[place[kept] + k]]
    _, anchor, sharing = np.unique(name, return_inverse=True, return_counts=True)
    kept = np.sort(kept[sharing[anchor] > 1])
    rank = np.empty(len(kept), np.int64)
    rank[np.lexsort((at[kept], doc[kept]))] = np.arange(len(kept))
    low, high = repeated_columns(data, place[kept], left[kept], width[kept], rank)
    found = low <= high
    kept, low, high = kept[found], low[found], high[found]
    doc = np.concatenate([doc[kept], doc[again], flat(table, "known_docs")[0]])
    start = np.concatenate([at[kept] + low, start[again], flat(table, "known_starts")[0]])
    end = np.concatenate([at[kept] + high + WINDOW_BYTES, end[again], flat(table, "known_ends")[0]])
    return to_parts(parts, doc, doc=doc, start=start.astype(np.int32), end=end.astype(np.int32))


KEPT = "doc_id long, n_bytes long, n_removed long, n_spans long, bytes binary"
_KEPT_TYPES = pa.schema(
    [("doc_id", pa.int64()), ("n_bytes", pa.int64()), ("n_removed", pa.int64()), ("n_spans", pa.int64()), ("bytes", pa.binary())]
)


def _remove(texts: pa.Table, repeats: pa.Table) -> pa.Table:
    doc, start, end = (flat(repeats, c)[0] for c in ("doc", "start", "end"))
    order = np.argsort(doc)
    doc, start, end = doc[order], start[order], end[order]
    out = []
    for block in text_blocks(texts.to_batches()):
        row, begin, stop = match_rows(block, doc, start, end)
        base = block.offsets[row]
        gone = covered(base + begin, base + stop, len(block.data))
        opens = gone.copy()
        opens[1:] &= ~gone[:-1]
        heads = block.offsets[:-1][np.diff(block.offsets) > 0]
        opens[heads] = gone[heads]
        removed = row_sums(gone, block.offsets)
        data = block.data[~gone].tobytes()
        edges = (block.offsets - np.concatenate([[0], np.cumsum(removed)])).tolist()
        columns = [
            block.column("doc_id"),
            np.diff(block.offsets),
            removed,
            np.diff(np.searchsorted(np.flatnonzero(opens), block.offsets)),
            pa.array([data[a:b] for a, b in zip(edges[:-1], edges[1:], strict=True)], pa.binary()),
        ]
        out.append(pa.table(dict(zip(_KEPT_TYPES.names, columns, strict=True))))
    return pa.concat_tables(out) if out else _KEPT_TYPES.empty_table()


def remove_repeated_bytes(docs: DataFrame) -> DataFrame:
    """Each document without bytes of strings that occurred before: (doc_id, n_bytes, n_removed, n_spans, bytes).

    A byte goes if any 100-byte string around it also starts earlier: in a
    document with a smaller doc_id, or further left in the same one. Matches
    may overlap, never cross documents, and are judged on the texts as given.
    ``n_spans`` counts maximal removed runs. Null texts are empty and texts
    under 100 bytes lose nothing; rows without a doc_id are left out; rows that
    repeat a doc_id are each treated as that document. What is left may end
    inside a character, hence bytes. Only ``doc_id`` and ``text`` are read.
    """
    n = parts(docs.sparkSession)
    texts = in_parts(docs, n)
    shared = repeated_names(texts, _anchor_names, n, BLOCK_BYTES)
    posts = texts.groupBy("part").cogroup(shared.groupBy("part")).applyInArrow(
        lambda left, right: _segments(n, left, right), POSTS
    )
    repeats = posts.groupBy("bucket").applyInArrow(
        lambda table: _repeats(n, table), "part int, doc array<long>, start array<int>, end array<int>"
    )
    return texts.groupBy("part").cogroup(repeats.groupBy("part")).applyInArrow(_remove, KEPT)


def repeat_free_byte_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes removed from every document as repeats, and a digest of what is left."""
    return remove_repeated_bytes(documents(spark, data_dir)).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("bytes", 256).alias("kept_sha256")
    )
