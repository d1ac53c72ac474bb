"""Removal of word sequences that an earlier document already has, found by recompression.

Recompression renames a text in rounds: every pair of neighbouring symbols whose
first is a left letter and whose second is a right letter becomes one new
symbol. Sides and names follow from content alone, so equal word sequences get
equal symbols in every document except at their edges. A run of one word has
only letters of one side and stays as it is, whatever its length.

After two rounds a symbol has at most four words, and whether one begins at a
word depends only on the two words before it and the next. A window of 13 words
therefore holds a symbol start among its third to sixth word that both copies
share, followed by eight words of the window. Those eight words from each symbol
start are named and matched across the corpus; only windows around shared names
are then compared as a whole.
"""

from __future__ import annotations


import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .blocks import WINDOW_FACTORS, Block, Words, list_column, mix, row_sums, text_blocks, windows, words
from .corpus import documents, parts
from .repeats import bucket_cuts, covered, flat, in_parts, match_rows, repeated_names, short_names

WINDOW_WORDS = 13
ROUNDS = 2
ANCHOR_WORDS = 8


def symbol_starts(w: Words, rounds: int = ROUNDS) -> np.ndarray:
    """Indices of the words where symbols begin after pairing neighbours ``rounds`` times."""
    start, name, doc = np.arange(len(w.name)), w.name, w.doc
    for _ in range(rounds):
        right = (name >> np.uint64(63)).astype(bool)
        joined = np.zeros(len(name), bool)
        joined[1:] = right[1:] & ~right[:-1] & (doc[1:] == doc[:-1])
        pairs = np.flatnonzero(joined)
        name = name.copy()
        name[pairs - 1] = mix(name[pairs - 1] * WINDOW_FACTORS[0] + name[pairs] * WINDOW_FACTORS[1])
        start, name, doc = start[~joined], name[~joined], doc[~joined]
    return start


def _anchors(w: Words) -> tuple[np.ndarray, np.ndarray]:
    at, name = windows(w, ANCHOR_WORDS)
    begins = np.zeros(len(w.name), bool)
    begins[symbol_starts(w)] = True
    return at[begins[at]], name[begins[at]]


def _anchor_names(block: Block) -> np.ndarray:
    return _anchors(words(block))[1]


POSTS = "bucket int, names array<long>, docs array<long>, starts array<long>, known_docs array<long>, known_starts array<long>"


def _likely_windows(buckets: int, texts: pa.Table, shared: pa.Table) -> pa.Table:
    """Names of the part's windows around shared anchors. Repeats inside the part are settled here."""
    anchors = np.unique(flat(shared, "names")[0]).view(np.uint64)
    found = []
    for block in text_blocks(texts.to_batches()):
        w = words(block)
        at, name = _anchors(w)
        at = at[np.isin(short_names(name, buckets), anchors)]
        likely = np.zeros(len(w.name) + WINDOW_WORDS, bool)
        for back in range(ROUNDS, WINDOW_WORDS - ANCHOR_WORDS + 1):
            likely[at[at >= back] - back] = True
        at, name = windows(w, WINDOW_WORDS)
        at, name = at[likely[at]], name[likely[at]]
        row = w.doc[at]
        found.append((name, block.column("doc_id")[row], at - w.first[row]))
    name, doc, start = (np.concatenate(x) for x in zip((np.empty(0, np.uint64), *[np.empty(0, np.int64)] * 2), *found, strict=True))
    name, doc, start, later = _after_first(name, doc, start)
    known = [x[later] for x in (doc, start)]
    name, doc, start = (x[~later] for x in (name, doc, start))
    cuts = bucket_cuts(name, buckets)
    spread = np.linspace(0, len(known[0]), buckets + 1).astype(np.int64)
    return pa.table(
        {
            "bucket": np.arange(buckets, dtype=np.int32),
            "names": list_column(name, cuts),
            "docs": list_column(doc, cuts),
            "starts": list_column(start, cuts),
            "known_docs": list_column(known[0], spread),
            "known_starts": list_column(known[1], spread),
        }
    )


def _after_first(name: np.ndarray, doc: np.ndarray, start: np.ndarray) -> tuple[np.ndarray, ...]:
    """The arrays by name, and which entries belong to a later document than the name's first."""
    order = np.lexsort((doc, name))
    name, doc, start = name[order], doc[order], start[order]
    new = np.ones(len(name), bool)
    new[1:] = name[1:] != name[:-1]
    first = doc[new][np.cumsum(new) - 1] if len(doc) else doc
    return name, doc, start, doc > first


def _repeats(parts: int, table: pa.Table) -> pa.Table:
    name, doc, start = (flat(table, c)[0] for c in ("names", "docs", "starts"))
    _, doc, start, later = _after_first(name, doc, start)
    doc = np.concatenate([doc[later], flat(table, "known_docs")[0]])
    start = np.concatenate([start[later], flat(table, "known_starts")[0]])
    return to_parts(parts, doc, doc=doc, start=start)


def to_parts(parts: int, doc_id: np.ndarray, **columns: np.ndarray) -> pa.Table:
    """Arrays as one row of lists for each part of their documents."""
    bits = doc_id.view(np.uint64)
    part = np.mod((bits ^ (bits >> np.uint64(9)) ^ (bits >> np.uint64(23))).view(np.int64), parts)
    order = np.argsort(part, kind="stable")
    cuts = np.searchsorted(part[order], np.arange(parts + 1))
    return pa.table({"part": np.arange(parts, dtype=np.int32)} | {k: list_column(v[order], cuts) for k, v in columns.items()})


def join_words(block: Block, w: Words, kept: np.ndarray) -> list[str]:
    """Each document's kept words joined by one space."""
    length = (w.end - w.start)[kept] + 1
    ends = np.cumsum(length)
    at = np.repeat(w.start[kept] - (ends - length), length) + np.arange(ends[-1] if len(ends) else 0)
    data = np.append(block.data, np.uint8(32))[at]
    data[ends - 1] = 32
    data = data.tobytes()
    first = np.concatenate([[0], ends])[np.concatenate([[0], np.cumsum(kept)])[w.first]]
    return [data[a : max(a, b - 1)].decode("utf-8", "replace") for a, b in zip(first[:-1].tolist(), first[1:].tolist(), strict=True)]


KEPT = "doc_id long, n_words long, n_removed long, text string"


def _remove(texts: pa.Table, repeats: pa.Table) -> pa.Table:
    doc, start = flat(repeats, "doc")[0], flat(repeats, "start")[0]
    order = np.argsort(doc)
    doc, start = doc[order], start[order]
    out = []
    for block in text_blocks(texts.to_batches()):
        w = words(block)
        row, at = match_rows(block, doc, start)
        at = at + w.first[row]
        gone = covered(at, at + WINDOW_WORDS, len(w.name))
        out.append(
            pa.table(
                {
                    "doc_id": block.column("doc_id"),
                    "n_words": np.diff(w.first),
                    "n_removed": row_sums(gone, w.first),
                    "text": join_words(block, w, ~gone),
                }
            )
        )
    return pa.concat_tables(out) if out else pa.table({"doc_id": [], "n_words": [], "n_removed": [], "text": []}, _KEPT_TYPES)


_KEPT_TYPES = pa.schema([("doc_id", pa.int64()), ("n_words", pa.int64()), ("n_removed", pa.int64()), ("text", pa.string())])


def remove_repeats(docs: DataFrame) -> DataFrame:
    """Each document without the words an earlier document already has: (doc_id, n_words, n_removed, text).

    A word goes if any window of 13 consecutive words around it also stands in
    a document with a smaller doc_id. All windows are judged on the texts as
    given. Kept words are joined by one space. Null, empty and blank texts and
    texts under 13 words lose nothing; rows without a doc_id are left out; rows
    that repeat a doc_id are each treated as that document. Only ``doc_id`` and
    ``text`` are read.
    """
    n = parts(docs.sparkSession)
    texts = in_parts(docs, n)
    shared = repeated_names(texts, _anchor_names, n)
    posts = texts.groupBy("part").cogroup(shared.groupBy("part")).applyInArrow(
        lambda left, right: _likely_windows(n, left, right), POSTS
    )
    repeats = posts.groupBy("bucket").applyInArrow(
        lambda table: _repeats(n, table), "part int, doc array<long>, start array<long>"
    )
    return texts.groupBy("part").cogroup(repeats.groupBy("part")).applyInArrow(_remove, KEPT)


def repeat_free_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words removed from every document as repeats of earlier ones, and a digest of what is left."""
    return remove_repeats(documents(spark, data_dir)).select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256")
    )
