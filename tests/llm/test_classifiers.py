"""Held-out accuracy of the text classifiers on made-up texts whose label follows from their words."""

import random
import re
import tracemalloc
import zlib

import pyarrow as pa
from pyspark.sql import functions as F

from logbridge.llm import quality, toxicity

from .rows import frame, odd_texts, sentence

RUDE = ["blockhead", "nincompoop", "scoundrel", "rotten", "vermin"]


def labelled(count, spoil):
    rows = []
    for k in range(count):
        words = sentence(1000 + k, 80).split()
        if k % 3 == 0:
            spoil(random.Random(k), words)
        rows.append((k, " ".join(words), int(k % 3 == 0)))
    return rows


def insult(r, words):
    for _ in range(6):
        words.insert(r.randrange(len(words)), r.choice(RUDE))


def test_toxic_texts_are_found(spark):
    rows = labelled(450, insult)
    docs = frame(spark, [r[:2] for r in rows])
    labels = spark.createDataFrame([(r[0], r[2]) for r in rows if r[0] < 300], "doc_id long, toxic int")
    model = toxicity.learn(docs, labels)
    scores = {r.doc_id: r.score for r in toxicity.score(docs, model).collect()}
    right = [(scores[i] >= toxicity.THRESHOLD) == bool(y) for i, _, y in rows if i >= 300]
    assert sum(right) / len(right) > 0.95
    kept = toxicity.drop_toxic(docs, model)
    assert kept.columns == docs.columns and 290 <= kept.count() <= 320


def test_toxicity_is_learnt_without_the_codes_of_all_texts_in_memory():
    texts = [sentence(k, 250) * 20 for k in range(800)]
    batch = pa.RecordBatch.from_pydict({"doc_id": list(range(800)), "text": texts, "toxic": [int(k > 9) for k in range(800)]})
    size = sum(map(len, texts))
    tracemalloc.start()
    try:
        assert len(list(toxicity._train_task([batch]))) == 1
        assert tracemalloc.get_traced_memory()[1] < 8 * size
    finally:
        tracemalloc.stop()


def test_scores_exist_for_odd_texts_and_without_labels(spark):
    docs = frame(spark, odd_texts())
    model = toxicity.learn(docs, spark.createDataFrame([], "doc_id long, toxic int"))
    assert all(0 <= r.score <= 1 for r in toxicity.score(docs, model).collect())
    assert toxicity.score(docs.limit(0), model).collect() == []
    judge = quality.learn(docs, spark.createDataFrame([], "doc_id long, quality int"))
    assert quality.judge(docs.limit(0), judge).collect() == []


def test_quality_verdicts_and_counts(spark):
    rows = labelled(450, lambda r, words: words.__setitem__(slice(None), [w + r.choice(["###", "$$$"]) for w in words]))
    docs = frame(spark, [r[:2] for r in rows])
    labels = spark.createDataFrame([(r[0], 1 - r[2]) for r in rows if r[0] < 300], "doc_id long, quality int")
    judged = quality.judge(docs.union(frame(spark, [(1000 + i, t) for i, t in odd_texts()])), quality.learn(docs, labels))
    found = {r.doc_id: r for r in judged.collect()}
    right = [found[i].kept != bool(y) for i, _, y in rows if i >= 300]
    assert sum(right) / len(right) > 0.95
    for i, text in odd_texts():
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = [tuple(words[k : k + 8]) for k in range(len(words) - 7)]
        again = {k + j for k, w in enumerate(windows) if windows.count(w) > 1 for j in range(8)} if len(windows) < 500 else set()
        r = found[1000 + i]
        assert (r.n_words, r.word_chars, r.n_repeat_words) == (len(words), sum(map(len, words)), len(again))
        assert r.base_failed == (len(words) < 20 or 100 * len(again) > 30 * len(words))
        assert not (r.kept and r.base_failed)


def test_held_out_follows_the_checksum_of_the_id(spark):
    rows = spark.range(30).select("id", toxicity.held_out(F.col("id")).alias("out")).collect()
    assert all(r.out == (zlib.crc32(str(r.id).encode()) % 3 == 1) for r in rows)
