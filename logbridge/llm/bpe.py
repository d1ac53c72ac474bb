"""Byte-level BPE encoding and decoding with every distinct word encoded once.

Texts are cut into pre-tokens by the split pattern of the rank files. The
distinct pre-tokens of the whole corpus meet in one shuffle, which counts them.
The most widespread ones are encoded once and travel to the texts as a sorted
table of fixed size, where their ids are joined to every place at which the word
stands. Other words stand in few places: each is encoded where it is found, once
for every block of texts. So memory stays the same for any corpus, and no text
has to move.

Decoding joins the ids with the token-byte table of the rank file, whose size
is fixed.
"""

from __future__ import annotations

import base64
import hashlib
import os
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .blocks import Block, prefix_hash, span_hash, string_bytes, text_blocks
from .corpus import documents, stored

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANK_FILE = "byte_bpe_multi_50k.tiktoken"
#: Words in the table that travels to the texts, at most.
TABLE_WORDS = 1 << 18
#: Longer words are not in it: without spaces a word can be a whole clause with many ids.
TABLE_BYTES = 64

OTHER, LETTER, NUMBER, SPACE = range(4)
_state: dict = {}


def _classes() -> np.ndarray:
    """Class of every code point, as the split pattern distinguishes them."""
    if "classes" not in _state:
        table = np.zeros(0x110000, np.uint8)
        points = [*range(0xD800), *range(0xE000, 0x110000)]
        every, at = "".join(map(chr, points)), np.array(points)
        for kind, pattern in ((LETTER, r"\p{L}+"), (NUMBER, r"\p{N}+"), (SPACE, r"\p{White_Space}+")):
            for m in regex.finditer(pattern, every):
                table[at[m.start() : m.end()]] = kind
        _state["classes"] = table
    return _state["classes"]


def pretokens(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """Byte positions where the block's pre-tokens start and end; they cover every byte.

    Gives the matches of ``PATTERN`` in each document, by comparing neighbouring
    characters of the whole block at once.
    """
    points = np.frombuffer(block.data.tobytes().decode("utf-8").encode("utf-32-le"), np.uint32)
    if not len(points):
        return np.empty(0, np.int64), np.empty(0, np.int64)
    at = np.flatnonzero((block.data & 0xC0) != 0x80)
    kind = _classes()[points]
    head = np.zeros(len(points) + 1, bool)  # first characters of documents, and the end
    head[np.searchsorted(at, block.offsets)] = True
    start = head.copy()
    start[1:-1] |= kind[1:] != kind[:-1]
    # The last space before other text stands alone, or with it if it is a plain space.
    after = np.flatnonzero(start[1:-1] & ~head[1:-1] & (kind[:-1] == SPACE)) + 1
    start[after - 1] = True
    start[after[points[after - 1] == 32]] = False
    # Contractions end after their letters.
    quote = np.flatnonzero(start[:-1] & (points == ord("'")))
    padded = np.concatenate([points, np.zeros(3, np.uint32)])
    inside = np.concatenate([~head, np.zeros(3, bool)])
    one, two = padded[quote + 1], padded[quote + 2]
    short = np.isin(one, [ord(c) for c in "stmd"]) & inside[quote + 1]
    pair = lambda a, b: (one == ord(a)) & (two == ord(b))
    long = (pair("r", "e") | pair("v", "e") | pair("l", "l")) & inside[quote + 1] & inside[quote + 2]
    for found, length in ((quote[short], 2), (quote[long], 3)):
        start[found + 1] = False
        start[found + length] = True
    begin = at[np.flatnonzero(start[:-1])]
    return begin, np.append(begin[1:], len(block.data))


def rank_file(path: str) -> bytes:
    with open(path, "rb") as f:
        return f.read()


def _ranks(content: bytes) -> dict[bytes, int]:
    return {base64.b64decode(a): int(b) for a, b in map(bytes.split, content.splitlines() if content else [])}


def encoding(content: bytes) -> tiktoken.Encoding:
    """The encoder of a rank file's content, made once per process."""
    key = hashlib.md5(content).digest()
    if key not in _state:
        _state[key] = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=_ranks(content), special_tokens={})
    return _state[key]


def _named_pretokens(block: Block) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    begin, end = pretokens(block)
    return begin, end, span_hash(prefix_hash(block.data), begin, end)


def _distinct_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in text_blocks(batches):
        begin, end, name = _named_pretokens(block)
        name, at = np.unique(name, return_index=True)
        data = block.data.tobytes()
        found = [data[a:b] for a, b in zip(begin[at].tolist(), end[at].tolist(), strict=True)]
        yield pa.RecordBatch.from_arrays([pa.array(name.view(np.int64)), pa.array(found, pa.binary())], ["name", "word"])


def _encode_words(content: bytes, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    encoder = encoding(content)
    for batch in batches:
        ids = [encoder.encode_ordinary(w.decode("utf-8")) for w in batch.column(1).to_pylist()]
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(ids, pa.list_(pa.int32()))], ["name", "word", "ids"])


def widespread_words(docs: DataFrame, content: bytes, size: int) -> DataFrame:
    """At most ``size`` distinct pre-tokens with their ids, (name, word, ids): all short ones in more blocks of texts than some bound."""
    found = docs.select("text").mapInArrow(_distinct_words, "name long, word binary").filter(F.octet_length("word") <= TABLE_BYTES)
    level = F.floor(F.log2(F.count(F.lit(1))) * 16).cast("int")
    words = stored(found.groupBy("name", "word").agg(level.alias("level")), "words")
    least, total = None, 0
    # Levels are logarithms, so there are a few hundred for any corpus.
    for row in words.groupBy("level").count().orderBy(F.desc("level")).collect():
        total += row["count"]
        if total > size:
            break
        least = row["level"]
    chosen = words.filter(F.col("level") >= least if least is not None else F.lit(False)).select("name", "word")
    return chosen.mapInArrow(partial(_encode_words, content), "name long, word binary, ids array<int>")


def _gather(values: np.ndarray, start: np.ndarray, length: np.ndarray) -> np.ndarray:
    """Concatenation of ``values[start[i]:start[i] + length[i]]``."""
    ends = np.cumsum(length)
    return values[np.repeat(start - (ends - length), length) + np.arange(ends[-1] if len(ends) else 0)]


def _look_up(table, content: bytes, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names, offsets, ids = table.value
    encoder = encoding(content)
    for block in text_blocks(batches):
        begin, end, name = _named_pretokens(block)
        distinct, first, back = np.unique(name, return_index=True, return_inverse=True)
        at = np.minimum(np.searchsorted(names, distinct), max(len(names) - 1, 0))
        known = names[at] == distinct if len(names) else np.zeros(len(distinct), bool)
        start, length = np.zeros((2, len(distinct)), np.int64)
        start[known], length[known] = offsets[at[known]], (offsets[at + 1] - offsets[at])[known] if len(names) else 0
        data, rest = block.data.tobytes(), first[~known]
        found = [encoder.encode_ordinary(data[a:b].decode("utf-8")) for a, b in zip(begin[rest].tolist(), end[rest].tolist())]
        length[~known] = [len(f) for f in found]
        start[~known] = len(ids) + np.cumsum(length[~known]) - length[~known]
        every = np.concatenate([ids, np.fromiter(chain.from_iterable(found), np.int32, length[~known].sum())])
        length = length[back]
        ends = np.concatenate([[0], np.cumsum(length)])[np.searchsorted(begin, block.offsets)]
        lists = pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(_gather(every, start[back], length)))
        yield pa.RecordBatch.from_arrays([block.rows.column(0), lists], ["doc_id", "ids"])


def encode(docs: DataFrame, content: bytes, table_words: int = TABLE_WORDS) -> DataFrame:
    """Token ids of each whole text: (doc_id, ids), one row per row of ``docs``.

    Null texts count as empty and give no ids. Rows without a doc_id are left
    out. Special tokens are ordinary text. Only ``doc_id`` and ``text`` are read.
    """
    docs = docs.select("doc_id", "text").filter("doc_id is not null")
    table = widespread_words(docs, content, table_words).select("name", "ids").toArrow()
    lists = table["ids"].combine_chunks()
    names = table["name"].to_numpy().view(np.uint64)
    order = np.argsort(names)
    offsets = lists.offsets.to_numpy().astype(np.int64)
    length = np.diff(offsets)[order]
    ids = _gather(lists.values.to_numpy(), offsets[:-1][order], length)
    # At most ``table_words`` words of ``TABLE_BYTES`` bytes.
    table = docs.sparkSession.sparkContext.broadcast((names[order], np.concatenate([[0], np.cumsum(length)]), ids))
    return docs.mapInArrow(partial(_look_up, table, content), "doc_id long, ids array<int>")


def token_bytes(content: bytes) -> tuple[np.ndarray, np.ndarray]:
    """The token-byte table: all tokens' bytes in id order, with offsets."""
    tokens = {b: a for a, b in _ranks(content).items()}
    ordered = [tokens.get(i, b"") for i in range(max(tokens, default=-1) + 1)]
    return np.frombuffer(b"".join(ordered), np.uint8), np.concatenate([[0], np.cumsum([len(t) for t in ordered])]).astype(np.int64)


def _decoded(table, batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(ids, their offsets by row, bytes, their offsets by row)."""
    data, offsets = table
    lists = batch.column(batch.schema.get_field_index("ids"))
    first = lists.offsets.to_numpy().astype(np.int64)
    ids = lists.values.to_numpy()[first[0] : first[-1]]
    first = first - first[0]
    length = offsets[ids + 1] - offsets[ids]
    return ids, first, _gather(data, offsets[ids], length), np.concatenate([[0], np.cumsum(length)])[first]


def _slices(batches: Iterable[pa.RecordBatch], rows: int = 512) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def _decode(table, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in _slices(batches):
        _, _, data, ends = _decoded(table, batch)
        data = data.tobytes()
        found = [data[a:b] for a, b in zip(ends[:-1].tolist(), ends[1:].tolist(), strict=True)]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.binary())], ["doc_id", "bytes"])


def decode(encoded: DataFrame, content: bytes) -> DataFrame:
    """Bytes of each row's ids: (doc_id, bytes). An unknown id is an error."""
    return encoded.select("doc_id", "ids").mapInArrow(partial(_decode, token_bytes(content)), "doc_id long, bytes binary")


DIGESTS = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"


def _digests(table, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in _slices(batches):
        ids, first, data, ends = _decoded(table, batch)
        hashes = [
            [hashlib.sha256(values[a:b]).hexdigest() for a, b in zip(at[:-1].tolist(), at[1:].tolist(), strict=True)]
            for values, at in ((ids.astype("<u4"), first), (data, ends))
        ]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(np.diff(first)), *map(pa.array, hashes)], DIGESTS_COLUMNS)


DIGESTS_COLUMNS = ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"]


def tokenizer_file(name: str = RANK_FILE) -> str:
    """A file of the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def encoded_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every document and decode it again: token count and digests of the ids and the decoded bytes."""
    content = rank_file(tokenizer_file())
    return encode(documents(spark, data_dir), content).mapInArrow(partial(_digests, token_bytes(content)), DIGESTS)
