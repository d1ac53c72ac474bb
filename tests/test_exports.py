"""What exports write, and what comes back from them."""

import json
import os

import pyarrow.parquet as pq
import pytest

from logbridge.operators.cleanse import conform_rows, fill_defaults
from logbridge.plans import catalog_jobs as cj
from logbridge.plans import replication as rj
from logbridge.sources.log_folder import publish, read_log_folder
from logbridge.spec import CURRENT_TIME, GENERATED_ID, ITEM_SPEC

WIRE = {f.wire: f for f in ITEM_SPEC.fields}
TRIMMED = {f.name for f in ITEM_SPEC.of_kind("char")}
INTEGERS = {f.name for f in ITEM_SPEC.of_kind("int", "bigint")}


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, data_root):
    folder = os.path.join(data_root, request.param)
    if not os.path.isdir(folder):
        pytest.skip("no tables")
    rows = pq.read_table(os.path.join(folder, "item_source.parquet")).to_pylist()
    return folder, {r["item_id"]: r for r in rows}


def test_dense_messages_name_every_field_and_sparse_ones_only_values(spark, tables):
    folder, source = tables
    dense = {r["item_id"]: json.loads(r["value"]) for r in cj.encode_dense(spark, folder).collect()}
    sparse = {r["item_id"]: json.loads(r["value"]) for r in cj.encode_sparse(spark, folder).collect()}
    assert set(dense) == set(sparse) == set(source)
    for item, row in source.items():
        assert list(dense[item]) == list(WIRE)
        has_value = {w for w, f in WIRE.items() if row[f.name] is not None and not (f.name in TRIMMED and row[f.name] == "")}
        assert set(sparse[item]) == has_value
        nulls = {w for w, v in dense[item].items() if v is None}
        assert nulls == {w for w, f in WIRE.items() if w not in has_value and f.name not in INTEGERS}
        assert all(dense[item][w] == 0 for w, f in WIRE.items() if f.name in INTEGERS and row[f.name] is None)
        assert dense[item]["shortDsc"] == row["short_dsc"]
    assert cj.roundtrip_check(spark, folder).count() == 0


def test_unkeyed_messages_are_written_as_they_are_read(spark, tables, scratch):
    folder, source = tables
    messages = rj.snapshot_messages(cj.item_source(spark, folder))
    assert "Exchange" not in messages._jdf.queryExecution().executedPlan().toString()
    # Several tasks of different sizes take turns at the offsets, twice.
    split = messages.repartition(5, "item_id")
    for _ in range(2):
        assert publish(split, f"{scratch}/log", "item_topic") == len(source)
    log = read_log_folder(spark, f"{scratch}/log").collect()
    assert len({(r["partition"], r["offset"]) for r in log}) == len(log) == 2 * len(source)
    assert {r["partition"] for r in log} == {0, 1, 2}
    assert sorted({json.loads(bytes(r["value"]))["itemId"] for r in log}) == sorted(source)


def test_keyed_messages_follow_item_order(spark, tables):
    folder, source = tables
    ordered = sorted(source)
    log = rj.publish_keyed(spark, folder).orderBy("partition", "offset").collect()
    first = set(ordered[: len(ordered) // 2])
    assert {r["key"] for r in log} == {("item_group_" if i in first else "manual-item-group_") + i for i in ordered}
    for p in {r["partition"] for r in log}:
        items = [json.loads(r["value"])["itemId"] for r in log if r["partition"] == p]
        assert items == sorted(items)


def test_paths_differ_where_zeros_hide_defaults(spark, tables):
    folder, source = tables
    want = {
        (item, f.name, "0", str(f.default))
        for item, row in source.items()
        for f in ITEM_SPEC.of_kind("int", "bigint")
        if row[f.name] is None and str(f.default) != "0"
    }
    got = {tuple("None" if v is None else v for v in r) for r in rj.export_path_differences(spark, folder).collect()}
    assert got == want


def test_repair_publishes_what_the_sink_lacks(spark, tables, scratch):
    folder, source = tables
    sink = {r["item_id"]: r for r in pq.read_table(os.path.join(folder, "item_sink.parquet")).to_pylist()}
    expected = fill_defaults(conform_rows(cj.item_source(spark, folder))).collect()
    want = {}
    for row in expected:
        held = sink.get(row["item_id"])
        if held is None:
            want[row["item_id"]] = ("missing", None)
            continue
        n = 0
        for f in ITEM_SPEC.non_key:
            made = f.default in (GENERATED_ID, CURRENT_TIME) and row[f.name] is None
            n += held[f.name] is None if made else row[f.name] != held[f.name]
        if n:
            want[row["item_id"]] = ("different", n)
    log = f"{scratch}/log"
    repairs = {r["item_id"]: (r["reason"], r["differing"]) for r in rj.repair_sink(spark, folder, log).collect()}
    assert repairs == want
    # Once these messages are ingested, nothing is left to repair.
    os.symlink(os.path.join(folder, "item_source.parquet"), f"{scratch}/item_source.parquet")
    table = rj.ingest_log(spark, log, f"{scratch}/target", cj.item_sink(spark, folder))
    table.write.parquet(f"{scratch}/item_sink.parquet")
    assert rj.repair_sink(spark, scratch).count() == 0


def test_keyed_messages_keep_their_order_and_need_distinct_places(spark, scratch):
    rows = [("k", "c", 3), ("k", "a", None), ("k", "b", 2)]
    messages = spark.createDataFrame(rows, "key string, value string, at int")
    assert publish(messages, f"{scratch}/log", "t", "at") == 3
    log = read_log_folder(spark, f"{scratch}/log").orderBy("offset").collect()
    assert [(r["offset"], bytes(r["value"])) for r in log] == [(0, b"a"), (1, b"b"), (2, b"c")]
    with pytest.raises(Exception, match="same place in the order"):
        publish(messages.union(messages), f"{scratch}/twice", "t", "at")
