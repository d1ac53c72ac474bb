"""Operators on small frames built by the tests, against brute-force answers."""

import datetime as dt
import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from logbridge.functions.timestamps import parse_iso_text, to_iso_text
from logbridge.operators import log_stats, ordering
from logbridge.operators.cleanse import conform_rows, fill_defaults
from logbridge.operators.merge import STORED_POSITION, replace_where, upsert_by_position, upsert_latest
from logbridge.operators.sequence import LARGE_GROUPS, large_groups, offset_bucket, scan_in_order
from logbridge.spec import ITEM_SPEC


def ids(spark, n):
    return spark.createDataFrame([(f"SKU-{i:012d}",) for i in range(n)], "item_id string")


@pytest.mark.parametrize("n,first", [(0, 0), (1, 0), (2, 1), (5, 2), (100, 50), (1999, 999)])
def test_split_halves_second_half_larger(spark, n, first):
    rows = ordering.split_halves(ids(spark, n)).collect()
    tags = {r["item_id"]: r["tag"] for r in rows}
    assert len(rows) == n
    ordered = sorted(tags)
    assert all(tags[i] == "item_group" for i in ordered[:first])
    assert all(tags[i] == "manual-item-group" for i in ordered[first:])


@settings(max_examples=8, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 3), st.integers(-1000, 1000)), unique=True, max_size=200), st.integers(1, 7))
def test_row_numbers_within_groups(spark, rows, parts):
    df = spark.createDataFrame(rows or [(0, 0)], "g int, o int")
    rows = rows or [(0, 0)]
    got = {(r["g"], r["o"]): r["n"] for r in ordering.global_row_number(df, "o", parts, "n", group=["g"]).collect()}
    want = {}
    for g in {g for g, _ in rows}:
        for k, o in enumerate(sorted(o for gg, o in rows if gg == g)):
            want[(g, o)] = k + 1
    assert got == want


def test_pages_tile_the_table(spark):
    df = ids(spark, 200)
    assert ordering.page_totals(df, 0, 15).first().asDict() == {
        "total_elements": 200,
        "total_pages": 14,
        "number": 0,
        "size": 15,
    }
    seen = []
    for p in range(15):
        seen += [r["item_id"] for r in ordering.page_rows(df, "item_id", p, 15).collect()]
    assert seen == sorted(r["item_id"] for r in df.collect())
    assert ordering.page_rows(df, "item_id", 13, 15).count() == 5
    assert ordering.page_rows(df, "item_id", 14, 15).count() == 0
    empty = ordering.page_totals(ids(spark, 0), 0, 15).first()
    assert (empty["total_elements"], empty["total_pages"]) == (0, 0)
    with pytest.raises(ValueError):
        ordering.page_rows(df, "item_id", -1, 15)
    with pytest.raises(ValueError):
        ordering.page_totals(df, 0, 0)


def test_deep_pages_use_global_numbering(spark, monkeypatch):
    monkeypatch.setattr(ordering, "TOP_K_PAGE_LIMIT", 10)
    df = ids(spark, 100)
    got = [r["item_id"] for r in ordering.page_rows(df, "item_id", 3, 15).collect()]
    assert got == [f"SKU-{i:012d}" for i in range(45, 60)]


def test_scan_in_order_matches_brute_force_across_buckets(spark):
    rnd = random.Random(7)
    rows = []
    for p in range(3):
        offs = sorted(rnd.sample(range(0, 500), 120))
        for o in offs:
            rows.append((p, o, rnd.randint(0, 1000)))
    df = spark.createDataFrame(rows, "p int, o long, v int")
    got = scan_in_order(
        df, ["p"], ["o"], offset_bucket("o", 16), index="i", following={"o": "next_o"}, prior_max={"v": "pm"}
    ).collect()
    want = {}
    for p in range(3):
        part = sorted((o, v) for pp, o, v in rows if pp == p)
        best = None
        for k, (o, v) in enumerate(part):
            nxt = part[k + 1][0] if k + 1 < len(part) else None
            want[(p, o)] = (k + 1, nxt, best)
            best = v if best is None else max(best, v)
    assert {(r["p"], r["o"]): (r["i"], r["next_o"], r["pm"]) for r in got} == want


def test_cutting_only_large_groups_gives_the_same_scan(spark):
    rnd = random.Random(8)
    sizes = [400, 300] + [rnd.randint(1, 4) for _ in range(400)]
    rows = [(g if g else None, o, f"value {g} {o}") for g, n in enumerate(sizes) for o in rnd.sample(range(1000), n)]
    rows += [(g, None, "no place") for g in (1, 2, 3)]
    df = spark.createDataFrame(rows, "g int, o long, v string")
    cut, every = (
        scan_in_order(df, ["g"], ["o"], offset_bucket("o", 16), index="i", following={"v": "next_v"}, prior_max={"v": "most"}, cut_large=large)
        for large in (True, False)
    )
    assert cut.columns == every.columns
    assert sorted(map(tuple, cut.collect())) == sorted(map(tuple, every.collect())) and every.count() > 1000


def test_large_groups_are_few_and_the_only_ones_with_carried_rows(spark):
    df = spark.range(20_000).selectExpr("IF(id < 5000, -1, id div 3) AS g", "id AS o", "CAST(id AS STRING) AS v")
    assert [r.g for r in large_groups(df, ["g"]).collect()] == [-1]
    most = LARGE_GROUPS * int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert large_groups(spark.range(most // 2).selectExpr("id AS g"), ["g"]).count() == most // 2
    scanned = scan_in_order(df, ["g"], ["o"], offset_bucket("o", 16), following={"v": "next_v"}, cut_large=True)
    carried = scanned._jdf.queryExecution().optimizedPlan().toString().split("min_by")[1]
    assert "Join Inner" in carried.split("Range")[0]


def test_iso_text(spark):
    rows = [
        (dt.datetime(2026, 1, 2, 3, 4, 0),),
        (dt.datetime(2026, 1, 2, 3, 4, 10, 120000),),
        (dt.datetime(2026, 1, 2, 3, 4, 10, 1),),
        (None,),
    ]
    df = spark.createDataFrame(rows, "t timestamp_ntz").select(to_iso_text("t").alias("s"))
    texts = [r["s"] for r in df.collect()]
    assert texts == ["2026-01-02T03:04:00", "2026-01-02T03:04:10.12", "2026-01-02T03:04:10.000001", None]
    back = spark.createDataFrame(
        [(t,) for t in ["2024-01-02", "2024-01-02 03:04:05", "2024-01-02T03:04:05Z", "2026-02-30T00:00:00", "2024-01-02T03:04"]],
        "s string",
    ).select(parse_iso_text("s").alias("t"))
    assert [r["t"] for r in back.collect()] == [None, None, None, None, dt.datetime(2024, 1, 2, 3, 4)]


def item_rows(spark, values):
    """Record rows with the given columns set and every other column null."""
    rows = []
    for v in values:
        rows.append(tuple(v.get(n) for n in ITEM_SPEC.names))
    return spark.createDataFrame(rows, ITEM_SPEC.schema)


def test_conform_and_defaults(spark):
    df = item_rows(spark, [{"item_id": "A", "action_ind": "YN", "legacy_vat_ind": "", "short_dsc": "", "phase_id": 0}])
    c = conform_rows(df).first()
    assert (c["item_level"], c["pack_qty"], c["action_ind"], c["legacy_vat_ind"]) == (0, None, "Y", None)
    f = fill_defaults(df).first()
    assert (f["short_dsc"], f["phase_id"], f["colour_group_id"], f["colour_dsc"]) == ("", 0, "None", None)
    g = fill_defaults(item_rows(spark, [{"item_id": "B"}])).first()
    assert (g["phase_id"], g["short_dsc"], g["std_style"], g["create_dte"]) == (1, "N/A", None, None)


def with_position(spark, rows):
    """(item_id, short_dsc, topic, partition, offset, timestamp) rows as a positioned record frame."""
    base = item_rows(spark, [{"item_id": r[0], "short_dsc": r[1]} for r in rows])
    pos = spark.createDataFrame(
        [(r[0], r[2], r[3], r[4], r[5]) for r in rows],
        "item_id string, _src_topic string, _src_partition int, _src_offset long, _src_timestamp timestamp",
    )
    return base.join(pos, "item_id").select(*ITEM_SPEC.names, *STORED_POSITION)


T = dt.datetime(2026, 1, 1)


def test_merge_keeps_later_message_whatever_the_batches(spark):
    msgs = [
        ("A", "a1", "t", 0, 10, T),
        ("A", "a2", "t", 0, 11, T - dt.timedelta(days=1)),  # later offset, older stamp: still wins
        ("B", "b1", "t", 1, 5, T),
        ("B", "b2", "t", 0, 12, T + dt.timedelta(hours=1)),
        ("C", "c1", "t", 2, 1, T),
    ]
    target = with_position(spark, [("D", "d0", None, None, None, None), ("C", "c0", None, None, None, None)])

    def run(batches):
        t = target
        for b in batches:
            t = upsert_by_position(t, with_position(spark, b), "item_id")
        return {r["item_id"]: r["short_dsc"] for r in t.collect()}

    one = run([[msgs[1], msgs[3], msgs[4]]])
    split = run([[msgs[0], msgs[2]], [msgs[1]], [msgs[3], msgs[4]]])
    replayed = run([[msgs[0], msgs[2]], [msgs[1], msgs[3], msgs[4]], [msgs[0], msgs[2]]])
    assert one == split == replayed == {"A": "a2", "B": "b2", "C": "c1", "D": "d0"}


def test_upsert_and_replace_are_rerunnable(spark):
    target = item_rows(spark, [{"item_id": "A", "short_dsc": "old"}, {"item_id": "B", "short_dsc": "keep"}])
    changes = item_rows(spark, [{"item_id": "A", "short_dsc": "new"}, {"item_id": "C", "short_dsc": "add"}])
    once = upsert_latest(target, changes)
    twice = upsert_latest(once, changes)
    expect = {"A": "new", "B": "keep", "C": "add"}
    assert {r["item_id"]: r["short_dsc"] for r in once.collect()} == expect
    assert {r["item_id"]: r["short_dsc"] for r in twice.collect()} == expect
    pred = F.col("item_id").startswith("A")
    r1 = replace_where(target, changes, pred)
    r2 = replace_where(r1, changes, pred)
    assert sorted((r["item_id"], r["short_dsc"]) for r in r2.collect()) == [("A", "new"), ("B", "keep")]


def test_merge_statements_name_every_column():
    from logbridge.sources.jdbc import merge_statement

    mysql = merge_statement("item_sink", "item_stage", ITEM_SPEC, "mysql")
    ansi = merge_statement("item_sink", "item_stage", ITEM_SPEC, "ansi")
    for f in ITEM_SPEC.non_key:
        assert f"{f.name} = VALUES({f.name})" in mysql
        assert f"t.{f.name} = s.{f.name}" in ansi
    assert "ON DUPLICATE KEY UPDATE" in mysql and "item_id = VALUES" not in mysql
    assert ansi.startswith("MERGE INTO item_sink t USING item_stage s ON t.item_id = s.item_id")


def test_change_history_with_a_hot_key_spread_over_buckets(spark):
    from logbridge.operators.merge import change_history

    rnd = random.Random(11)
    rows, t0 = [], dt.datetime(2026, 1, 1)
    for k in range(900):
        item = "HOT" if k % 3 == 0 else f"I{rnd.randint(0, 40):02d}"  # one key holds a third of the rows
        rows.append((item, "t", rnd.randint(0, 2), k, t0 + dt.timedelta(seconds=rnd.randint(0, 3000))))
    df = spark.createDataFrame(rows, "item_id string, topic string, partition int, offset long, timestamp timestamp")
    got = {
        (r["item_id"], r["version"]): (r["offset"], r["valid_to"])
        for r in change_history(df, "item_id", bucket_seconds=60).collect()
    }
    want = {}
    for item in {r[0] for r in rows}:
        mine = sorted((r for r in rows if r[0] == item), key=lambda r: (r[4], r[2], r[3]))
        for v, r in enumerate(mine):
            want[(item, v + 1)] = (r[3], mine[v + 1][4] if v + 1 < len(mine) else None)
    assert got == want


def test_colliding_keys_ignore_case_and_accents_but_not_spaces(spark):
    ids = spark.createDataFrame([("SKU-É1",), (" SKU-É1",), ("sku-e1",), ("A",), (None,)], "item_id string")
    at = "topic string, partition int, offset long, timestamp timestamp, item_id string"
    none = log_stats.colliding_keys(ids, spark.createDataFrame([], at)).collect()
    assert [tuple(r) for r in none] == [("SKU-É1", ["SKU-É1", "sku-e1"], None, None)]


def test_any_page_is_found_by_its_stored_range(spark):
    rows = spark.range(95).selectExpr("format_string('I%03d', 94 - id) AS item_id", "id")
    index = ordering.page_index(rows, size=10)
    for page in (0, 4, 9, 10):
        assert ordering.indexed_page(rows, index, page).collect() == ordering.page_rows(rows, page=page, size=10).collect()
    assert ordering.page_index(rows.limit(0)).collect() == []
    with pytest.raises(ValueError):
        ordering.page_index(rows, size=0)
