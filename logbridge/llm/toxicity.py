"""Toxicity scores from compression distance.

Two zstandard dictionaries are trained on labelled texts, one on ordinary and
one on toxic language. Each text is cut into windows, and every window is
compressed with both: toxic language comes out shorter with the toxic
dictionary. The savings over all windows of a text become a calibrated score.

Plain text compresses too coarsely for this, since a five-letter match saves
hardly more than it costs. The compressor therefore sees each character as the
64-bit code of the six characters that start there, with A-Z as a-z. A shared
phrase then saves eight bytes a character, and chance matches of a few letters
save nothing.

A toxic text is mostly ordinary language. Its dictionary is trained on the
phrases that toxic texts use out of proportion, and both dictionaries end with
the same ordinary part, so that only those phrases make a difference.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table
from .blocks import FOLDED_VALUES, Block, mix, text_blocks
from .corpus import documents

GRAM = 6
WINDOW = 256
LEVEL = 1
ORDINARY_BYTES, TOXIC_BYTES = 8192, 32768
#: How much larger a phrase's share of toxic texts must be than its share of ordinary ones.
LIFT = 3
#: The classifier learns from at most this many labelled texts of each class, chosen by a hash of their id.
SAMPLE = {0: 4000, 1: 2000}
#: Longer texts are not learnt from (all texts are scored whole).
SAMPLE_BYTES = 100_000
THRESHOLD = 0.7
#: Codes are made and counted in pieces of this many, so that temporary arrays stay small.
CODES_AT_ONCE, COUNTED_AT_ONCE = 1 << 16, 1 << 20
#: The ordinary dictionary is trained on at most this many windows.
ORDINARY_WINDOWS = 20_000


def first_codes(block: Block) -> np.ndarray:
    """Where each document's codes begin in those of its block, and where the last one's end."""
    size = len(block)
    return np.minimum(block.offsets + np.arange(size + 1) * GRAM, max(len(block.data) + GRAM * size - GRAM + 1, 0))


def codes(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """64-bit code of the characters from each byte on, and where each document's codes begin.

    Codes near the end of a document also cover the padding after it.
    """
    size = len(block)
    data = np.full(len(block.data) + GRAM * size, 32, np.uint8)
    shift = np.repeat(np.arange(size) * GRAM + 1, np.diff(block.offsets))
    data[np.arange(len(block.data)) + shift] = block.data
    total = np.zeros(max(len(data) - GRAM + 1, 0), np.uint64)
    for start in range(0, len(total), CODES_AT_ONCE):
        part = total[start : start + CODES_AT_ONCE]
        value = FOLDED_VALUES[data[start : start + len(part) + GRAM - 1]]
        for k in range(GRAM):
            part *= np.uint64(0x9E3779B97F4A7C15)
            part += value[k : k + len(part)]
        part[:] = mix(part)
    return total, first_codes(block)


def _compressors(model: dict) -> list[zstandard.ZstdCompressor]:
    found = []
    for content in (bytes(len(model["toxic"])) + model["ordinary"], model["toxic"] + model["ordinary"]):
        dictionary = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        dictionary.precompute_compress(LEVEL)
        found.append(zstandard.ZstdCompressor(level=LEVEL, dict_data=dictionary, write_content_size=False, write_dict_id=False))
    return found


def features(texts: Iterable[np.ndarray], model: dict) -> np.ndarray:
    """Per text: largest and mean saving of a window and the sum over all of them, damped, and the text's length."""
    ordinary, toxic = (c.compress for c in _compressors(model))
    out = []
    for text in texts:
        data = memoryview(text.tobytes())
        saved = [
            len(ordinary(data[a : a + 8 * WINDOW])) - len(toxic(data[a : a + 8 * WINDOW]))
            for a in range(0, len(data), 8 * WINDOW)
        ] or [0]
        total = max(sum(saved), 0)
        out.append((np.log1p(max(*saved, 0)), np.log1p(total), 100 * total / (8 * len(text) + 400), np.log1p(len(text)) / 4))
    return np.array(out).reshape(-1, 4)


def _train_dictionary(samples: list[bytes], size: int) -> bytes:
    """A trained dictionary, or the samples themselves when they are too few to train on."""
    try:
        return zstandard.train_dictionary(size, samples, k=64, d=8, steps=4).as_bytes()
    except zstandard.ZstdError:
        return b"".join(dict.fromkeys(samples))[:size]


def _coded(blocks: list[Block], wanted: np.ndarray) -> Iterator[np.ndarray]:
    """Codes of each wanted text in order; only one block's are in memory at a time."""
    start = 0
    for block in blocks:
        rows = np.flatnonzero(wanted[start : start + len(block)])
        start += len(block)
        if len(rows):
            code, first = codes(block)
            for i in rows:
                yield code[first[i] : first[i + 1]]


def _spread(texts: Iterable[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct codes, sorted, and how many texts hold each."""
    code, count = np.empty(0, np.uint64), np.empty(0, np.int64)
    waiting: list[np.ndarray] = []

    def merged() -> tuple[np.ndarray, np.ndarray]:
        new, often = np.unique(np.concatenate([*waiting, np.empty(0, np.uint64)]), return_counts=True)
        at, known = _find(code, new)
        count[at[known]] += often[known]
        place = at[~known]
        return np.insert(code, place, new[~known]), np.insert(count, place, often[~known])

    for text in texts:
        waiting.append(np.unique(text))
        if sum(map(len, waiting)) >= COUNTED_AT_ONCE:
            code, count = merged()
            waiting.clear()
    return merged()


def _find(ordered: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each value belongs in a sorted array, and whether it is there."""
    at = np.searchsorted(ordered, values)
    known = at < len(ordered)
    known[known] = ordered[at[known]] == values[known]
    return at, known


def _dictionaries(blocks: list[Block], toxic: np.ndarray, used: np.ndarray) -> dict:
    """Train both dictionaries on the used texts."""
    bad, good = used & toxic, used & ~toxic
    n_toxic, n_ordinary = max(bad.sum(), 1), max(good.sum(), 1)
    code, count = _spread(_coded(blocks, bad))
    common = count >= min(8, 2 + n_toxic // 20)
    code, count = code[common], count[common]

    lengths = np.concatenate([*(np.diff(first_codes(b)) for b in blocks), np.empty(0, np.int64)])
    order = np.random.default_rng(2).permutation(int((-(-lengths[good] // WINDOW)).sum()))
    chosen = np.argsort(order) < ORDINARY_WINDOWS
    windows, seen, also = [], 0, np.zeros(len(code))
    for text in _coded(blocks, good):
        at, known = _find(code, text)
        also[np.unique(at[known])] += 1
        starts = range(0, len(text), WINDOW)
        windows += [text[a : a + WINDOW].tobytes() for a, c in zip(starts, chosen[seen : seen + len(starts)], strict=True) if c]
        seen += len(starts)
    place = np.cumsum(chosen) - 1
    windows = [windows[place[j]] for j in order[:ORDINARY_WINDOWS]]

    marked = code[count / n_toxic > LIFT * (also + 1) / n_ordinary]
    phrases = []
    for text in _coded(blocks, bad):
        edges = np.flatnonzero(np.diff(np.concatenate([[False], _find(marked, text)[1], [False]]).astype(np.int8)))
        phrases += [text[a:b].tobytes() for a, b in zip(edges[::2], edges[1::2], strict=True)]
    order = np.random.default_rng(1).permutation(len(phrases))
    joined = [b"".join(phrases[j] for j in order[i : i + 16]) for i in range(0, len(phrases), 16)]
    return {"toxic": _train_dictionary(joined, TOXIC_BYTES), "ordinary": _train_dictionary(windows, ORDINARY_BYTES)}


def _probability(x: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(np.column_stack([x, np.ones(len(x))]) @ weights, -30, 30)))


def _fit(x: np.ndarray, y: np.ndarray, rounds: int = 30) -> np.ndarray:
    """Logistic regression by Newton's method with a small ridge."""
    full = np.column_stack([x, np.ones(len(x))])
    weights = np.zeros(full.shape[1])
    for _ in range(rounds):
        p = _probability(x, weights)
        slope = full.T @ (y - p) - 0.1 * weights
        curve = (full * (p * (1 - p))[:, None]).T @ full + 0.1 * np.eye(len(weights))
        weights += np.linalg.solve(curve, slope)
    return weights


def train(blocks: list[Block], toxic: np.ndarray) -> dict:
    """Train dictionaries and calibration. Texts calibrate only dictionaries trained without them.

    Codes take eight times the room of the texts, so they are made again for each pass.
    """
    fold = np.arange(len(toxic)) % 2
    x = np.zeros((len(toxic), 4))
    for k in range(2):
        x[fold == k] = features(_coded(blocks, fold == k), _dictionaries(blocks, toxic, fold != k))
    return _dictionaries(blocks, toxic, fold >= 0) | {"weights": _fit(x, toxic.astype(float))}


def _train_task(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    blocks = list(text_blocks(batches))
    toxic = np.concatenate([*(block.column("toxic") for block in blocks), np.empty(0)]).astype(bool)
    yield pa.RecordBatch.from_arrays([pa.array([pickle.dumps(train(blocks, toxic))], pa.binary())], ["model"])


def learn(docs: DataFrame, labels: DataFrame) -> dict:
    """Learn from ``labels`` (doc_id, toxic) and their texts in ``docs``.

    Reads at most ``SAMPLE`` labelled texts, in one task. Labels that are null
    or name no document are ignored.
    """
    chosen = None
    for label, most in SAMPLE.items():
        part = labels.filter(F.col("toxic") == label).select("doc_id", "toxic")
        part = part.orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
        chosen = part if chosen is None else chosen.union(part)
    texts = docs.select("doc_id", "text").filter(F.octet_length("text") <= SAMPLE_BYTES)
    texts = texts.join(F.broadcast(chosen), "doc_id").repartition(1).sortWithinPartitions(F.xxhash64("doc_id"), "doc_id")
    found = texts.mapInArrow(_train_task, "model binary").first()
    return pickle.loads(found.model) if found else train([], np.zeros(0, bool))


def _score(model: dict, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in text_blocks(batches):
        code, first = codes(block)
        x = features([code[a:b] for a, b in zip(first[:-1], first[1:], strict=True)], model)
        ids = block.rows.column(block.rows.schema.get_field_index("doc_id"))
        yield pa.RecordBatch.from_arrays([ids, pa.array(_probability(x, model["weights"]))], ["doc_id", "score"])


def score(docs: DataFrame, model: dict) -> DataFrame:
    """Toxicity of each whole text between 0 and 1: (doc_id, score), one row per row of ``docs``.

    Null and empty texts get the score of a text without any savings. Only
    ``doc_id`` and ``text`` are read, and only the text is scored.
    """
    return docs.select("doc_id", "text").mapInArrow(partial(_score, model), "doc_id long, score double")


def _keep(model: dict, below: float, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in text_blocks(batches):
        code, first = codes(block)
        x = features([code[a:b] for a, b in zip(first[:-1], first[1:], strict=True)], model)
        yield block.rows.filter(pa.array(_probability(x, model["weights"]) < below))


def drop_toxic(docs: DataFrame, model: dict, threshold: float = THRESHOLD) -> DataFrame:
    """``docs`` without the rows whose text scores ``threshold`` or more; all columns stay."""
    return docs.mapInArrow(partial(_keep, model, threshold), docs.schema)


def held_out(doc_id):
    """Whether a document is kept out of training: the checksum of its id leaves remainder 1 by 3."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1, F.lit(False))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document, learnt from the labelled ones that are not held out."""
    docs = documents(spark, data_dir)
    labels = read_table(spark, data_dir, "labels").filter(~held_out(F.col("doc_id")))
    return score(docs, learn(docs, labels)).select(
        "doc_id",
        held_out(F.col("doc_id")).alias("held_out"),
        "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"),
    )
