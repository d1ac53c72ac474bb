"""Near-duplicate groups and repeat removal against brute force."""

import hashlib
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from logbridge.llm import jaccard, repeats, substrings, suffixes
from logbridge.llm.components import connected_components
from logbridge.llm.corpus import probably_among, rows_of_pairs, stored

from .rows import frame, odd_texts, sentence

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def shingles(text):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()


def brute_groups(texts):
    sets = {i: shingles(t) for i, t in texts}
    group = {i: i for i in sets}

    def top(i):
        while group[i] != i:
            i = group[i]
        return i

    for i, a in sets.items():
        for j, b in sets.items():
            if j < i and a and b and 100 * len(a & b) >= 80 * len(a | b):
                low, high = sorted((top(i), top(j)))
                group[high] = low
    return {i: (len(s), top(i)) for i, s in sets.items()}


def crowd():
    """A chain of small edits, a crowd of copies, and texts made of shared passages only."""
    words, texts = sentence(9, 100).split(), []
    for step in range(8):
        texts.append(" ".join(words))
        words[step * 12] = f"edit{step}"
    texts += [sentence(9, 100)] * 20
    passages = [sentence(20 + k, 30) for k in range(6)]
    texts += [" ".join((passages[a], passages[b], passages[c])) for a in range(6) for b in range(6) for c in range(6) if a < b < c]
    return list(enumerate(texts, 100))


def families():
    """Two families of near copies that share most of their text but do not link to each other."""
    texts = []
    for name, base in (("a", sentence(50, 200)), ("b", f"{sentence(51, 20)} {sentence(50, 200).split(' ', 20)[20]}")):
        for k in range(20):
            words = base.split()
            words[25 + 8 * k] = f"{name}{k}"
            texts.append(" ".join(words))
    return list(enumerate(texts, 300))


@pytest.mark.parametrize("texts", [odd_texts(), crowd(), families()], ids=["odd", "crowd", "families"])
def test_groups_match_brute_force(spark, texts):
    rows = jaccard.near_duplicate_groups(frame(spark, texts)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == brute_groups(texts)


def test_components_of_a_long_path_and_a_hub(spark):
    edges = [(k, k + 1) for k in range(40)] + [(100, 101 + k) for k in range(30)] + [(7, 7), (3, 4)]
    found = dict(connected_components(spark.createDataFrame(edges, "u long, v long")).collect())
    assert found == {k: 0 for k in range(41)} | {k: 100 for k in range(100, 131)}


def test_removed_words_match_brute_force(spark):
    texts = odd_texts()
    first, words = {}, {i: WORD.findall(t or "") for i, t in texts}
    for i, w in words.items():
        for k in range(len(w) - 12):
            first.setdefault(tuple(w[k : k + 13]), i)
    expected = {}
    for i, w in words.items():
        gone = {k + j for k in range(len(w) - 12) if first[tuple(w[k : k + 13])] < i for j in range(13)}
        expected[i] = (len(w), len(gone), " ".join(x for k, x in enumerate(w) if k not in gone))
    rows = substrings.remove_repeats(frame(spark, texts)).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, r.text) for r in rows} == expected


def test_removed_bytes_match_brute_force(spark):
    texts, seen, expected = odd_texts(), set(), {}
    for i, t in texts:
        data = (t or "").encode()
        gone = bytearray(len(data))
        for k in range(len(data) - 99):
            if data[k : k + 100] in seen:
                gone[k : k + 100] = b"\1" * 100
            seen.add(data[k : k + 100])
        kept = bytes(x for x, g in zip(data, gone, strict=True) if not g)
        expected[i] = (len(data), sum(gone), len(re.findall(b"\1+", gone)), kept)
    rows = suffixes.remove_repeated_bytes(frame(spark, texts)).collect()
    assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.bytes)) for r in rows} == expected


def ordered_segments(monkeypatch, parts):
    """How many segments the column rounds order for these texts, dealt into parts."""
    counts = []
    columns = suffixes.repeated_columns
    monkeypatch.setattr(suffixes, "repeated_columns", lambda *a: counts.append(len(a[-1])) or columns(*a))
    tables = [pa.table({"part": pa.array([k] * len(x), pa.int32()), "doc_id": [i for i, _ in x], "text": [t for _, t in x]}) for k, x in enumerate(parts)]
    names = np.unique(np.concatenate([suffixes._anchor_names(b) for t in tables for b in repeats.text_blocks(t.to_batches())]))
    shared = pa.table({"names": [repeats.short_names(names, 1).view(np.int64)]})
    suffixes._repeats(1, pa.concat_tables([suffixes._segments(1, t, shared) for t in tables]))
    return sum(counts)


def test_only_segments_that_differ_from_others_with_their_anchor_are_ordered(monkeypatch):
    text = sentence(9, 200)
    assert ordered_segments(monkeypatch, [[(1, text)], [(2, text), (3, sentence(8, 200))]]) == 0
    edited = text[:600] + "#" + text[601:]
    assert 2 <= ordered_segments(monkeypatch, [[(1, text)], [(2, edited)], [(3, text)]]) <= 12


def test_rows_that_repeat_an_id_lose_the_same_bytes(spark):
    text = sentence(9, 60)
    size = len(text)
    found = suffixes.remove_repeated_bytes(frame(spark, [(4, text), (4, text), (5, None), (6, f"{sentence(8, 60)[:150]} {text}")])).collect()
    expected = [(4, size, size, 1), (4, size, size, 1), (5, 0, 0, 0), (6, size + 151, size, 1)]
    assert sorted((r.doc_id, r.n_bytes, r.n_removed, r.n_spans) for r in found) == expected


@pytest.mark.parametrize("operator", [jaccard.near_duplicate_groups, substrings.remove_repeats, suffixes.remove_repeated_bytes])
def test_empty_tables_and_rows_without_an_id(spark, operator):
    assert operator(frame(spark, [])).collect() == []
    assert [r.doc_id for r in operator(frame(spark, [(None, "a b c"), (4, None)])).collect()] == [4]
    assert Counter(r.doc_id for r in operator(frame(spark, [(4, sentence(1, 50))] * 2)).collect()) == {4: 2}


def test_digests_cover_the_kept_text(spark, tmp_path):
    frame(spark, odd_texts()).write.parquet(str(tmp_path / "documents.parquet"))
    kept = {r.doc_id: r.text for r in substrings.remove_repeats(frame(spark, odd_texts())).collect()}
    for r in substrings.repeat_free_digests(spark, str(tmp_path)).collect():
        assert r.kept_sha256 == hashlib.sha256(kept[r.doc_id].encode()).hexdigest()


def test_rows_without_a_partner_are_left_out_before_a_join(spark):
    ids = [*range(0, 3000, 7), -5, 2**62]
    rows = spark.createDataFrame([(i, "text") for i in [*range(3000), -5, -6, 2**62, None]], "doc_id long, text string")
    found = probably_among(rows, spark.createDataFrame([(i,) for i in ids], "doc_id long"), "doc_id")
    kept = {r.doc_id for r in found.collect()}
    assert found.columns == ["doc_id", "text"] and kept >= set(ids) and len(kept) <= len(ids) + 5


def test_only_texts_with_likely_partners_are_shuffled(spark, monkeypatch):
    seen = []
    monkeypatch.setattr(jaccard, "probably_among", lambda df, ids, key: seen.append((df, ids)) or probably_among(df, ids, key))
    texts = [(i, sentence(i, 50)) for i in range(200)] + [(1000, sentence(3, 50))]
    jaccard.near_duplicate_groups(frame(spark, texts))
    ((docs, reps),) = seen
    assert docs.count() == 201 and probably_among(docs, reps, "doc_id").count() < 5


def test_texts_are_chosen_before_they_are_joined(spark, monkeypatch):
    plans = {}

    def planned(df, name):
        plans[name] = df._jdf.queryExecution().optimizedPlan().toString()
        return stored(df, name)

    monkeypatch.setattr(jaccard, "stored", planned)
    jaccard.near_duplicate_groups(frame(spark, [(1, sentence(1, 50)), (2, sentence(1, 50)), (3, sentence(3, 50))]))
    plan = plans["shingle_sets"]
    assert plan.index("LeftSemi") < plan.index("MapInArrow") < plan.index("getbit")


def test_rows_of_pairs_are_shuffled_once_and_only_if_a_pair_names_them(spark):
    rows = stored(spark.range(1000).selectExpr("id AS rep", "array(id, id + 1) AS shingles", "2L AS n"), "rows")
    pairs = stored(spark.createDataFrame([(7, 3), (8, 7), (999, 0), (5, 2000)], "rep long, pivot long"), "pairs")
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found = rows_of_pairs(pairs, rows, "rep").select("pair.rep", "pair.pivot", "a.shingles", "b.shingles")
        got = sorted(tuple(r) for r in found.collect())
        plan = found._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert got == [(7, 3, [7, 8], [3, 4]), (8, 7, [8, 9], [7, 8]), (999, 0, [999, 1000], [0, 1])]
    assert "ReusedExchange [rep" in plan.split("Initial Plan")[0]
