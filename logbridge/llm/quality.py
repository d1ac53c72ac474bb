"""Quality rules for documents: fixed limits, then a classifier learnt from labelled rows.

Counting rules reject texts that are too short or repeat themselves. The rest is
judged by a logistic regression over hashed word and character n-grams: words,
word pairs, and runs of three and five characters. It is trained by gradient
descent on a bounded sample of labelled texts; texts it did not learn from then
map its raw scores to probabilities. Texts are scored in Arrow batches, all
n-grams of a block at once.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table
from .blocks import (
    BYTE_VALUES,
    SPACE,
    Block,
    Words,
    mix,
    prefix_hash,
    row_sums,
    sort_within,
    span_hash,
    text_blocks,
    windows,
    words,
)
from .corpus import documents
from .repeats import covered

MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
REPEAT_WINDOW = 8
#: Probability of good quality from which a text is kept.
KEEP_FROM = 0.3
DIMENSIONS = 1 << 18
CHARACTER_RUNS = (3, 5)
#: At most this many labelled texts of each class are learnt from, chosen by a hash of their id.
SAMPLE = 1000
#: Longer texts are not learnt from (all texts are judged whole).
SAMPLE_BYTES = 20_000

SYMBOL = np.zeros(256, bool)
SYMBOL[list(b"[#*$%&|<>]"[1:-1])] = True


def _repeated(doc: np.ndarray, name: np.ndarray, all_of_them: bool) -> np.ndarray:
    """Which entries have an equal (doc, name) entry: any, or an earlier one."""
    order = sort_within(doc, name) if all_of_them else np.lexsort((np.arange(len(name)), name, doc))
    same = (doc[order][1:] == doc[order][:-1]) & (name[order][1:] == name[order][:-1])
    out = np.zeros(len(name), bool)
    out[order[1:][same]] = True
    if all_of_them:
        out[order[:-1][same]] = True
    return out


def counts(block: Block, w: Words) -> dict[str, np.ndarray]:
    """The numbers the fixed limits look at, one array entry per document."""
    inside = ~SPACE[block.data]
    characters = inside & ((block.data & 0xC0) != 0x80)
    # Lines: a word's line starts after the last newline before it.
    breaks = np.union1d(block.offsets[:-1], np.flatnonzero(block.data == 10) + 1)
    ends = np.append(breaks[1:], len(block.data))
    ends = ends - (np.append(block.data, np.uint8(0))[np.maximum(ends - 1, 0)] == 10)
    ends = np.maximum(ends, breaks)
    full = np.searchsorted(w.start, breaks) < np.searchsorted(w.start, ends)
    breaks, ends = breaks[full], ends[full]
    row = np.searchsorted(block.offsets, breaks, "right") - 1
    again = _repeated(row, span_hash(prefix_hash(block.data), breaks, ends), all_of_them=False)
    at, name = windows(w, REPEAT_WINDOW)
    at = at[_repeated(w.doc[at], name, all_of_them=True)]
    return {
        "n_words": np.diff(w.first),
        "word_chars": row_sums(characters, block.offsets),
        "n_symbols": row_sums(SYMBOL[block.data], block.offsets),
        "n_dup_lines": np.bincount(row[again], minlength=len(block)),
        "n_repeat_words": row_sums(covered(at, at + REPEAT_WINDOW, len(w.name)), w.first),
    }


def n_grams(block: Block, w: Words) -> list[tuple[np.ndarray, np.ndarray]]:
    """Hashed features, one group per kind: (feature of each n-gram in text order, first n-gram of each document)."""
    found = [(w.name, w.first)]
    at, name = windows(w, 2)
    found.append((name, np.searchsorted(at, w.first)))
    for size in CHARACTER_RUNS:
        value = BYTE_VALUES[block.data]
        count = max(len(value) - size + 1, 0)
        total = np.zeros(count, np.uint64)
        for k in range(size):
            total = total * np.uint64(0x9E3779B97F4A7C15) + value[k : k + count]
        found.append((total * np.uint64(0xBF58476D1CE4E5B9), np.minimum(block.offsets, count)))
    shift = np.uint64(64 - DIMENSIONS.bit_length() + 1)
    return [((name >> shift).astype(np.int64), first) for name, first in found]


def raw_scores(block: Block, w: Words, weights: np.ndarray) -> np.ndarray:
    """Sum over the kinds of n-grams of the mean weight of a document's n-grams, plus the intercept."""
    total = np.full(len(block), weights[-1])
    for kind, (feature, first) in enumerate(n_grams(block, w)):
        ends = np.concatenate([[0.0], np.cumsum(weights[kind * DIMENSIONS + feature])])
        total += (ends[first[1:]] - ends[first[:-1]]) / np.maximum(np.diff(first), 1)
    return total


def _train(blocks: list[Block], good: np.ndarray, steps: int = 150, rate: float = 300.0, ridge: float = 1e-6) -> dict:
    """Fit weights on two thirds of the texts and the calibration on the rest."""
    rows, features, values, base = [], [], [], 0
    for block in blocks:
        for kind, (feature, first) in enumerate(n_grams(block, words(block))):
            count = np.diff(first)
            row = np.repeat(np.arange(len(block)), count)
            key, often = np.unique(row * DIMENSIONS + feature[first[0] : first[-1]], return_counts=True)
            row = key // DIMENSIONS
            rows.append(row + base)
            features.append(key % DIMENSIONS + kind * DIMENSIONS)
            values.append(often / count[row])
        base += len(block)
    weights = np.zeros((2 + len(CHARACTER_RUNS)) * DIMENSIONS + 1)
    if base == 0 or good.all() or not good.any():
        weights[-1] = 0.0 if base == 0 else (10.0 if good.all() else -10.0)
        return {"weights": weights, "slope": 1.0, "shift": 0.0}
    row, feature, value = (np.concatenate(x) for x in (rows, features, values))
    known, feature = np.unique(feature, return_inverse=True)
    teach = np.arange(base) % 3 != 0
    used = teach[row]
    balance = np.where(good, 0.5 / max(good[teach].mean(), 1e-9), 0.5 / max(1 - good[teach].mean(), 1e-9))
    balance = np.where(teach, balance, 0) / teach.sum()
    w, intercept = np.zeros(len(known)), 0.0
    push, memory = np.zeros(len(known)), np.full(len(known), 1e-12)
    for _ in range(steps):
        z = np.bincount(row, value * w[feature], base) + intercept
        error = balance * (good - 1 / (1 + np.exp(-np.clip(z, -30, 30))))
        slope = np.bincount(feature[used], (value * error[row])[used], len(known)) - ridge * w
        memory = memory + slope * slope
        push = 0.9 * push + slope / np.sqrt(memory)
        w += 0.1 * push
        intercept += error.sum()
    weights[known] = w
    weights[-1] = intercept
    z = (np.bincount(row, value * w[feature], base) + intercept)[~teach]
    slope, shift = _calibrate(z, good[~teach])
    return {"weights": weights, "slope": slope, "shift": shift}


def _calibrate(z: np.ndarray, good: np.ndarray, rounds: int = 50) -> tuple[float, float]:
    """Slope and shift that turn raw scores into probabilities (Platt scaling with smoothed targets)."""
    if not len(z):
        return 1.0, 0.0
    target = np.where(good, (good.sum() + 1) / (good.sum() + 2), 1 / ((~good).sum() + 2))
    full, fit = np.column_stack([z, np.ones(len(z))]), np.array([1.0, 0.0])
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(full @ fit, -30, 30)))
        curve = (full * (p * (1 - p))[:, None]).T @ full + 1e-3 * np.eye(2)
        fit = fit + np.clip(np.linalg.solve(curve, full.T @ (target - p)), -1, 1)
    return float(max(fit[0], 1e-3)), float(fit[1])


def _train_task(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    blocks = list(text_blocks(batches))
    good = np.concatenate([b.column("quality") for b in blocks]) == 1 if blocks else np.zeros(0, bool)
    yield pa.RecordBatch.from_arrays([pa.array([pickle.dumps(_train(blocks, good))], pa.binary())], ["model"])


def learn(docs: DataFrame, labels: DataFrame) -> dict:
    """Learn from ``labels`` (doc_id, quality) and their texts in ``docs``: at most ``SAMPLE`` of each class, in one task."""
    ranked = [
        labels.filter(F.col("quality") == label).select("doc_id", "quality").orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE)
        for label in (0, 1)
    ]
    texts = docs.select("doc_id", "text").filter(F.octet_length("text") <= SAMPLE_BYTES)
    texts = texts.join(F.broadcast(ranked[0].union(ranked[1])), "doc_id")
    texts = texts.repartition(1).sortWithinPartitions(F.xxhash64("doc_id"), "doc_id")
    found = texts.mapInArrow(_train_task, "model binary").first()
    model = pickle.loads(found.model) if found else _train([], np.zeros(0, bool))
    return model | {"weights": model["weights"].astype(np.float32)}


JUDGED = """doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long,
base_failed boolean, quality double, kept boolean"""


def _judge(model, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    model = model.value
    for block in text_blocks(batches):
        w = words(block)
        found = counts(block, w)
        failed = (found["n_words"] < MIN_WORDS) | (100 * found["n_repeat_words"] > MAX_REPEATED_PERCENT * found["n_words"])
        z = (model["slope"] * raw_scores(block, w, model["weights"]) + model["shift"]).astype(np.float64)
        quality = 1 / (1 + np.exp(-np.clip(z, -30, 30)))
        ids = block.rows.column(block.rows.schema.get_field_index("doc_id"))
        columns = {"doc_id": ids} | found | {"base_failed": failed, "quality": quality, "kept": ~failed & (quality >= KEEP_FROM)}
        yield pa.RecordBatch.from_arrays([pa.array(c) if isinstance(c, np.ndarray) else c for c in columns.values()], list(columns))


def judge(docs: DataFrame, model: dict) -> DataFrame:
    """Counts, verdict of the fixed limits, probability of good quality and decision, one row per row of ``docs``.

    Null and empty texts have no words and fail. Only ``doc_id`` and ``text``
    are read.
    """
    shipped = docs.sparkSession.sparkContext.broadcast(model)  # 4 MB, fixed by DIMENSIONS
    return docs.select("doc_id", "text").mapInArrow(partial(_judge, shipped), JUDGED)


def judged_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality decision for every document, learnt from the labelled ones."""
    docs = documents(spark, data_dir)
    return judge(docs, learn(docs, read_table(spark, data_dir, "labels")))
