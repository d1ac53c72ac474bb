"""Near-duplicate detection against brute-force Jaccard, and class proposals on held-out rows.

The description texts below are made up for the tests.
"""

import os
import random

from pyspark.sql import functions as F

from logbridge.operators.classify import fit_class_model, propose_classes
from logbridge.operators.similarity import near_duplicates
from logbridge.plans.catalog_jobs import item_source


def shingle_set(text):
    w = text.lower().split()
    return set(w) | {" ".join(p) for p in zip(w, w[1:])}


def test_near_copies_found_without_all_pairs(spark):
    rnd = random.Random(3)
    vocab = [f"w{i}" for i in range(400)]
    rows, base = [], []
    for g in range(15):
        text = " ".join(rnd.choice(vocab) for _ in range(30))
        base.append(text)
        rows.append((f"G{g:02d}-0", text))
        words = text.split()
        words[rnd.randrange(30)] = "changed"
        rows.append((f"G{g:02d}-1", " ".join(words)))
    for i in range(40):
        rows.append((f"U{i:02d}", " ".join(rnd.choice(vocab) for _ in range(30))))
    for i in range(60):  # one large group of exact copies
        rows.append((f"X{i:02d}", "the same description for many catalogue entries"))
    df = spark.createDataFrame(rows, "item_id string, item_long_desc string")
    links = near_duplicates(df, "item_id", "item_long_desc", threshold=0.7).collect()
    got = {(r["item_id"], r["similar_item_id"]) for r in links}

    texts = dict(rows)
    for a, b in got:
        j = len(shingle_set(texts[a]) & shingle_set(texts[b])) / len(shingle_set(texts[a]) | shingle_set(texts[b]))
        assert j >= 0.5, (a, b, j)
    for g in range(15):
        assert (f"G{g:02d}-1", f"G{g:02d}-0") in got
    copies = {a for a, b in got if a.startswith("X")}
    assert copies == {f"X{i:02d}" for i in range(1, 60)}
    assert len([1 for a, b in got if a.startswith("X")]) == 59  # a star, not all pairs
    unrelated = [(a, b) for a, b in got if a.startswith("U") or b.startswith("U")]
    assert not unrelated


def test_class_proposals_on_held_out_rows_with_signal(spark):
    rnd = random.Random(5)
    rows = []
    for k in range(600):
        dept = rnd.randint(1, 6)
        cls = dept * 10 + rnd.randint(0, 9)
        words = [f"kind{cls}", f"kind{cls}b"] + [f"w{rnd.randint(0, 300)}" for _ in range(6)]
        rows.append((f"I{k:04d}", dept, cls, " ".join(rnd.sample(words, len(words))), None))
    cols = "item_id string, dept_id int, class_id int, item_long_desc string, short_dsc string"
    df = spark.createDataFrame(rows, cols)
    for c in ["company_id", "group_id", "sub_group_id", "subclass_id", "season_id"]:
        df = df.withColumn(c, F.lit(None).cast("int"))
    for c in ["prod_class", "discipline", "item_number_type", "std_size"]:
        df = df.withColumn(c, F.lit(None).cast("string"))
    train, held = df.randomSplit([0.8, 0.2], seed=11)
    out = propose_classes(fit_class_model(train), held.withColumn("class_id", F.lit(None).cast("int")))
    scored = out.join(held.select("item_id", F.col("class_id").alias("truth")), "item_id").collect()
    assert all(r["class_id"] // 10 == r["dept_id"] for r in scored)
    accuracy = sum(r["class_id"] == r["truth"] for r in scored) / len(scored)
    assert accuracy > 0.8, accuracy


def test_class_proposals_stay_in_the_department(spark, data_root):
    items = item_source(spark, os.path.join(data_root, "sf0.01"))
    model = fit_class_model(items.filter(F.col("class_id").isNotNull()))
    out = propose_classes(model, items.filter(F.col("class_id").isNull())).collect()
    assert len(out) == items.filter(F.col("class_id").isNull()).count()
    for r in out:
        if r["dept_id"] is not None and r["class_id"] is not None:
            assert r["class_id"] // 10 == r["dept_id"]
            assert 0 < r["probability"] <= 1
