"""Alignment of two tokenizers' tokens over the same texts.

Both tokenizers cut the same bytes. pandas' ``merge_asof``, keyed by document,
gives each token's start the token of the other side that covers it; both
directions together are all pairs of overlapping tokens. Where tokens of both
sides end at the same byte, the text falls into groups.

Within a block of texts each distinct word is encoded once. Byte-level BPE works
word by word anyway; the piece model does too, unless it has pieces that reach
over a space into the next word, and then whole texts are encoded.

Each pair of ids is counted by the documents that link it. Most links belong to
few pairs, so the most frequent ones, a table of fixed size, travel to the
documents. Links of other pairs travel to their counts instead; a pair outside
the table is in few documents, so none of these keys is hot.
"""

from __future__ import annotations

import base64
import hashlib
import json
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .blocks import Block, prefix_hash, span_hash, text_blocks
from .bpe import encoding, pretokens, rank_file, tokenizer_file
from .corpus import documents, stored

BYTE_FILE, PIECE_FILE = "byte_bpe_50k.json", "piece_bpe_32k.model"
#: Pairs whose counts travel to the documents, at most.
FREQUENT = 1 << 20
#: Distinct pairs that a task adds up before it passes them on.
HELD = 1 << 21
#: Text aligned at once.
TEXT_BYTES = 2 << 20

_state: dict = {}


def byte_level_ranks(tokenizer: bytes) -> bytes:
    """A byte-level BPE tokenizer's JSON as a rank file: each token's bytes in base64, and its id.

    Ids follow the order of the merges, so they serve as ranks. Printable bytes
    stand for themselves in the JSON, the others for the characters from 256 on.
    """
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    value = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}
    vocabulary = json.loads(tokenizer)["model"]["vocab"]
    return b"\n".join(
        base64.b64encode(bytes(value[c] for c in token)) + b" %d" % i for token, i in vocabulary.items()
    )


@dataclass
class Tokenizers:
    """Both encoders with the bytes of every token, and the texts of ids with what may follow them in a group."""

    bytes_side: object
    pieces_side: object
    tokens: tuple[list[bytes], list[bytes]]
    lengths: tuple[np.ndarray, np.ndarray]
    written: list[str]
    #: Whether no piece reaches over a space into the next word.
    by_word: bool


def tokenizers(ranks: bytes, model: bytes) -> Tokenizers:
    """The tokenizers of a rank file and a piece model, made once per process."""
    key = hashlib.md5(ranks).digest() + hashlib.md5(model).digest()
    if key not in _state:
        first = {int(i): base64.b64decode(t) for t, i in map(bytes.split, ranks.splitlines())}
        one = [first.get(i, b"") for i in range(max(first) + 1)]
        pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
        two = [
            bytes([int(p[3:5], 16)]) if pieces.IsByte(i) else p.replace("▁", " ").encode()
            for i, p in enumerate(map(pieces.IdToPiece, range(pieces.GetPieceSize())))
        ]
        ids = range(max(len(one), len(two)))
        written = [f"{i}{mark}" for mark in (",", "|", ";", "") for i in ids]
        lengths = tuple(np.array([len(t) for t in side]) for side in (one, two))
        by_word = not any("▁" in pieces.IdToPiece(i).lstrip("▁") for i in range(len(two)))
        _state[key] = Tokenizers(encoding(ranks), pieces, (one, two), lengths, written, by_word)
    return _state[key]


def overlaps(a: pd.DataFrame, b: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Places of all overlapping tokens of two frames (doc, start, end, place) that cover the same bytes.

    Every overlap begins with the start of one of its tokens: with that of ``a``
    in the first direction, with that of ``b`` alone in the second.
    """
    covered = pd.merge_asof(a, b, on="start", by="doc")
    other = pd.merge_asof(b, a, on="start", by="doc", allow_exact_matches=False)
    other = other[other["end_y"] > other["start"]]
    return (
        np.concatenate([covered["place_x"], other["place_y"].astype(np.int64)]),
        np.concatenate([covered["place_y"], other["place_x"]]),
    )


def packed(pairs: np.ndarray) -> bytes:
    """Rising numbers as steps, the lowest byte of all steps first, so that they compress well."""
    steps = np.diff(pairs, prepend=0).astype("<u8")
    width = (int(steps.max(initial=0)).bit_length() + 7) // 8
    return steps.view(np.uint8).reshape(-1, 8)[:, :width].T.tobytes()


def unpacked(data: bytes, size: int) -> np.ndarray:
    steps = np.zeros((size, 8), np.uint8)
    if size:
        planes = np.frombuffer(data, np.uint8).reshape(-1, size)
        steps[:, : len(planes)] = planes.T
    return np.cumsum(steps.reshape(-1).view("<i8"))


ALIGNED = (
    "row long, doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, "
    "n_pairs int, pairs binary, times binary"
)
COLUMNS = [c.split()[0] for c in ALIGNED.split(", ")]


def after_a_space(block: Block) -> Block:
    """The block with a space before each text that is not empty."""
    size = np.diff(block.offsets)
    data = np.insert(block.data, block.offsets[:-1][size > 0], 32)
    return Block(block.rows, data, block.offsets + np.concatenate([[0], np.cumsum(size > 0)]))


def spaced_words(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """Begin and end of each run of spaces with the text up to the next run; spaces at a text's end stay with the word before."""
    space = block.data == 32
    begin = np.zeros(len(space), bool)
    begin[1:] = space[1:] & ~space[:-1]
    text = np.concatenate([[0], np.cumsum(~space)])
    heads = block.offsets[:-1][np.diff(block.offsets) > 0]
    at = np.flatnonzero(begin)
    begin[at] = text[block.offsets[np.searchsorted(block.offsets, at, "right")]] > text[at]
    begin[heads] = True
    at = np.flatnonzero(begin)
    return at, np.append(at[1:], len(space))


def encoded_words(
    data: np.ndarray, begin: np.ndarray, end: np.ndarray, tokens: list[bytes], encode: Callable[[list[str]], list[list[int]]]
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Token ids of all words in order, how many each word has, and whether they give back its bytes."""
    _, first, back = np.unique(span_hash(prefix_hash(data), begin, end), return_index=True, return_inverse=True)
    text = data.tobytes()
    words = [text[i:j] for i, j in zip(begin[first].tolist(), end[first].tolist())]
    ids = encode([w.decode("utf-8") for w in words])
    same = np.array([b"".join(map(tokens.__getitem__, i)) == w for i, w in zip(ids, words)], bool)
    size = np.array([len(i) for i in ids], np.int64)
    flat = np.fromiter(chain.from_iterable(ids), np.int64, size.sum())
    begins, length = (np.cumsum(size) - size)[back], size[back]
    stops = np.cumsum(length)
    at = np.repeat(begins - stops + length, length) + np.arange(length.sum())
    return flat[at], length, same[back]


def align_block(tools: Tokenizers, block: Block) -> dict[str, list]:
    """Token and group counts of each text, its groups' digest and its distinct pairs with how often each is linked."""
    size = len(block)
    block = after_a_space(block)
    heads = block.offsets[:-1][np.diff(block.offsets) > 0]
    sides = (
        (pretokens(block), lambda words: list(map(tools.bytes_side.encode_ordinary, words))),
        (
            spaced_words(block) if tools.by_word else (heads, np.append(heads[1:], len(block.data))),
            # The model adds the first space itself.
            lambda words: tools.pieces_side.encode([w[1:] for w in words], num_threads=1),
        ),
    )
    ids, doc, same = [], [], np.ones(size, bool)
    for ((begin, end), encode), tokens in zip(sides, tools.tokens):
        found, length, good = encoded_words(block.data, begin, end, tokens, encode) if len(begin) else (np.empty(0, np.int64),) * 3
        row = block.doc_of(begin).astype(np.int64)
        same[row[good == 0]] = False
        ids.append(found)
        doc.append(np.repeat(row, length))
    end, frames = [], []
    for side, lengths in enumerate(tools.lengths):
        kept = same[doc[side]]
        ids[side], doc[side] = ids[side][kept], doc[side][kept]
        # Both sides cover the same bytes of the same documents, so positions agree over the whole block.
        length = lengths[ids[side]]
        end.append(np.cumsum(length))
        frames.append(pd.DataFrame({"doc": doc[side], "start": end[side] - length, "end": end[side], "place": np.arange(len(length))}))
    a, b = overlaps(*frames) if len(ids[0]) else (np.empty(0, np.int64), np.empty(0, np.int64))

    ends = [np.zeros(int(end[0][-1]) + 1 if len(end[0]) else 1, bool) for _ in end]
    for marks, e in zip(ends, end):
        marks[e] = True
    cut = [ends[1][end[0]], ends[0][end[1]]]
    group = [np.cumsum(c) - c for c in cut]
    order = np.argsort(np.concatenate([group[0] * 2, group[1] * 2 + 1]), kind="stable")
    marks = np.concatenate([cut[0] * 1, cut[1] * 2])
    counts = [np.bincount(d, minlength=size) for d in doc]
    last = len(ids[0]) + np.cumsum(counts[1])[counts[1] > 0] - 1
    marks[last] = 3
    codes = (np.concatenate(ids) + marks * (len(tools.written) // 4))[order].tolist()
    written = list(map(tools.written.__getitem__, codes))
    stops = np.cumsum(counts[0] + counts[1]).tolist()

    width = len(tools.tokens[1])
    linked = doc[0][a] * (len(tools.tokens[0]) * width) + ids[0][a] * width + ids[1][b]
    linked, times = np.unique(linked, return_counts=True)
    at = np.searchsorted(linked, np.arange(size + 1) * (len(tools.tokens[0]) * width)).tolist()
    pairs = linked % (len(tools.tokens[0]) * width)
    return {
        "n_a": counts[0],
        "n_b": counts[1],
        "n_groups": np.bincount(doc[0][cut[0]], minlength=size),
        "n_links": np.bincount(doc[0][a], minlength=size),
        "groups_sha256": [
            hashlib.sha256("".join(written[i:j]).encode()).hexdigest() if j > i else "" for i, j in zip([0, *stops], stops)
        ],
        "n_pairs": np.diff(at),
        "pairs": [packed(pairs[i:j]) for i, j in zip(at, at[1:])],
        "times": [packed(np.cumsum(times[i:j])) for i, j in zip(at, at[1:])],
    }


def _align(ranks: bytes, model: bytes, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    tools = tokenizers(ranks, model)
    types = {"groups_sha256": pa.string(), "n_pairs": pa.int32(), "pairs": pa.binary(), "times": pa.binary()}
    for block in text_blocks(batches, limit=TEXT_BYTES):
        found = align_block(tools, block)
        columns = [pa.array(v, types.get(name, pa.int64())) for name, v in found.items()]
        yield pa.RecordBatch.from_arrays([*(block.rows.column(i) for i in range(2)), *columns], COLUMNS)


def _pairs_of(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """All pairs of a batch of (.., n_pairs, pairs, times), and how often each is linked in its document."""
    sizes, pairs, times = (batch.column(batch.schema.get_field_index(c)).to_pylist() for c in ("n_pairs", "pairs", "times"))
    if not sizes:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    often = [np.diff(unpacked(t, n), prepend=0) for t, n in zip(times, sizes)]
    return np.concatenate([unpacked(p, n) for p, n in zip(pairs, sizes)]), np.concatenate(often)


def _slices(batches: Iterable[pa.RecordBatch], rows: int = 1000) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, len(batch), rows):
            yield batch.slice(start, rows)


def _count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Documents for each pair, added up over many documents before they are passed on."""
    names = ["pair", "n"]
    held, counts, waiting = np.empty(0, np.int64), np.empty(0, np.int64), []

    def merged():
        every = np.concatenate([held, *waiting])
        found, back = np.unique(every, return_inverse=True)
        weight = np.concatenate([counts, np.ones(len(every) - len(held), np.int64)])
        return found, np.bincount(back, weight, len(found)).astype(np.int64)

    for batch in _slices(batches):
        waiting.append(_pairs_of(batch)[0])
        if sum(map(len, waiting)) > HELD:
            (held, counts), waiting = merged(), []
            if len(held) > HELD:
                yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(counts)], names)
                held, counts = held[:0], counts[:0]
    held, counts = merged()
    yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(counts)], names)


def pair_counts(aligned: DataFrame, width: int) -> DataFrame:
    """(pair, n, best): documents that link each pair, and whether no other pair of its first id has more."""
    counts = aligned.select("n_pairs", "pairs", "times").mapInArrow(_count, "pair long, n long")
    counts = counts.groupBy("pair").agg(F.sum("n").alias("n")).withColumn("a", F.floor(F.col("pair") / width))
    counts = stored(counts, "pair_counts")
    # One row for each id of the first vocabulary at most.
    most = F.broadcast(counts.groupBy("a").agg(F.max("n").alias("most")))
    return counts.join(most, "a").select("pair", "n", (F.col("n") == F.col("most")).alias("best"))


def frequent_pairs(counts: DataFrame, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pairs, counts and best flags of at most ``size`` pairs: all that are in more documents than some bound."""
    level = F.floor(F.log2("n") * 16).cast("int")
    least, total = None, 0
    # Levels are logarithms, so there are a few hundred for any corpus.
    for row in counts.groupBy(level.alias("level")).count().orderBy(F.desc("level")).collect():
        total += row["count"]
        if total > size:
            break
        least = row["level"]
    table = counts.filter(level >= least if least is not None else F.lit(False)).toArrow().sort_by("pair")
    return tuple(table[c].to_numpy() for c in ("pair", "n", "best"))


SUMMED = "row long, pair long, times long, n_best long, count_sum long, doc struct<doc_id:bigint,n_a:bigint,n_b:bigint,n_groups:bigint,n_links:bigint,groups_sha256:string>"


def _look_up(table, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row a document with the sums over its frequent pairs, and one row for each of its other pairs."""
    pairs, counts, best = table.value
    schema = pa.schema([(n, pa.int64()) for n in ("row", "pair", "times", "n_best", "count_sum")])
    for batch in _slices(batches):
        found, times = _pairs_of(batch)
        doc = np.repeat(np.arange(len(batch)), batch.column(batch.schema.get_field_index("n_pairs")).to_numpy())
        at = np.minimum(np.searchsorted(pairs, found), max(len(pairs) - 1, 0))
        known = pairs[at] == found if len(pairs) else np.zeros(len(found), bool)
        sums = np.zeros((2, len(batch)), np.int64)
        np.add.at(sums[0], doc[known], times[known] * best[at[known]])
        np.add.at(sums[1], doc[known], times[known] * counts[at[known]])
        row = batch.column(0).to_numpy()
        fields = batch.columns[1:7]
        own = pa.StructArray.from_arrays(fields, COLUMNS[1:7])
        # Documents have a negative pair of their own, which spreads them over the join.
        first = [pa.array(v) for v in (row, -1 - row, np.zeros(len(row), np.int64), *sums)]
        yield pa.RecordBatch.from_arrays([*first, own], [*schema.names, "doc"])
        rest = ~known
        zeros = np.zeros(rest.sum(), np.int64)
        other = [pa.array(v) for v in (row[doc[rest]], found[rest], times[rest], zeros, zeros)]
        yield pa.RecordBatch.from_arrays([*other, pa.nulls(len(zeros), own.type)], [*schema.names, "doc"])


def align(docs: DataFrame, tokenizer: bytes, model: bytes, frequent: int = FREQUENT) -> DataFrame:
    """How the tokens of a byte-level BPE tokenizer (A) and a piece model (B) align in each whole text.

    ``tokenizer`` and ``model`` are the contents of their files. Both sides see
    the text after a space, and special tokens are plain text. One row per row
    of (doc_id, text): doc_id, n_a, n_b, n_groups, n_links, n_best (links whose
    pair is in as many documents as any pair of its A id), count_sum (documents
    with the pair, summed over the links) and groups_sha256 (digest of the
    groups' ids, written as ``a1,a2|b1;a3|b2,b3``).

    Null and empty texts, and those that a tokenizer does not give back byte for
    byte, have no tokens: zeros and an empty digest. Repeated rows count as
    documents of their own. Other columns are ignored.
    """
    ranks = byte_level_ranks(tokenizer)
    numbered = docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long"), "text")
    aligned = stored(numbered.mapInArrow(partial(_align, ranks, model), ALIGNED), "aligned")
    width = sentencepiece.SentencePieceProcessor(model_proto=model).GetPieceSize()
    counts = stored(pair_counts(aligned, width), "pair_ranks")
    table = docs.sparkSession.sparkContext.broadcast(frequent_pairs(counts, frequent))
    sums = aligned.mapInArrow(partial(_look_up, table), SUMMED)
    rare = counts.select("pair", "n", "best")
    links = F.coalesce(F.col("times") * F.col("n"), F.lit(0))
    best = F.when(F.col("best"), F.col("times")).otherwise(0)
    whole = sums.join(rare, "pair", "left").groupBy("row").agg(
        F.first("doc", ignorenulls=True).alias("doc"),
        F.sum(F.col("n_best") + best).alias("n_best"),
        F.sum(F.col("count_sum") + links).alias("count_sum"),
    )
    return whole.select(
        *[f"doc.{c}" for c in ("doc_id", "n_a", "n_b", "n_groups", "n_links")], "n_best", "count_sum", "doc.groups_sha256"
    )


def aligned_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token alignment of every document between the two tokenizers in the folder TOKENIZER_DIR."""
    return align(documents(spark, data_dir), *(rank_file(tokenizer_file(f)) for f in (BYTE_FILE, PIECE_FILE)))
