"""Jobs that repair a log, compared with plain-Python versions over every message."""

import json
import os
from collections import defaultdict
from datetime import datetime
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from logbridge.operators import item_messages as ops
from logbridge.plans import log_repair, replication
from logbridge.sources.log_folder import read_log_folder
from logbridge.spec import CURRENT_TIME, GENERATED_ID, ITEM_SPEC
from tests.envelopes import ENVELOPE, envelope_rows
from tests.reference_decoder import as_text, decode, parse_object

TAGS = ("manual-item-group_", "item_group_")


def read_messages(folder):
    """Every message of the item topic once, decoded, by position."""
    found = {}
    for r in pq.read_table(os.path.join(folder, "item_messages.parquet")).to_pylist():
        if r["topic"] == "item_topic":
            text = None if r["value"] is None else r["value"].decode("utf-8", "replace")
            found[r["partition"], r["offset"]] = {**r, **decode(r["value"]), "object": parse_object(text)}
    return found


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def case(request, data_root):
    folder = os.path.join(data_root, request.param)
    if not os.path.isdir(folder):
        pytest.skip("no tables")
    return folder, read_messages(folder)


def newest(messages):
    """Of the highest offset per partition, the latest timestamp, then the higher partition."""
    top = {}
    for m in messages:
        if m["partition"] not in top or m["offset"] > top[m["partition"]]["offset"]:
            top[m["partition"]] = m
    return max(top.values(), key=lambda m: (m["timestamp"], m["partition"]))


def plain(value):
    """A typed field as it stands in a message."""
    if isinstance(value, Decimal):
        return float(value)
    return value.isoformat() if hasattr(value, "isoformat") else value


def comparable(text):
    fields = json.loads(text)
    return {k: v.rstrip("0").rstrip(".") if k in ("createDte", "lastUpdateDte") and v and "." in v else v for k, v in fields.items()}


def test_merged_updates_keep_columns_that_updates_leave_out(spark, case):
    folder, messages = case
    items = defaultdict(list)
    for m in messages.values():
        if m["accepted"] and m["item_id"] is not None:
            items[m["item_id"]].append(m)
    expected = {}
    for item, all_of_it in items.items():
        row = {}
        for f in ITEM_SPEC.fields:
            stating = [m for m in all_of_it if m["key"] is not None or f.wire in m["object"]]
            row[f.wire] = plain(newest(stating)[f.name]) if stating else None
        expected[item] = comparable(json.dumps(row))
    rows = log_repair.merge_partial_updates(spark, folder).collect()
    got = {r.item_id: comparable(r.value) for r in rows}
    assert len(rows) == len(got) and got.keys() == expected.keys()
    wrong = [(i, k, got[i][k], v) for i, row in expected.items() for k, v in row.items() if got[i][k] != v]
    assert not wrong, wrong[:5]
    assert all(len(v) == len(ITEM_SPEC.fields) for v in got.values())


def test_rekeyed_log_defines_the_order_of_each_item(spark, case, scratch):
    folder, messages = case
    rows = log_repair.rekey_log(spark, folder, f"{scratch}/log").collect()
    accepted = {p: m for p, m in messages.items() if m["accepted"]}
    assert sorted((r.source_partition, r.source_offset) for r in rows) == sorted(accepted)
    assert len({(r.partition, r.offset) for r in rows}) == len(rows)
    items = defaultdict(list)
    for r in rows:
        m = accepted[r.source_partition, r.source_offset]
        assert r.key == m["item_id"] and bytes(r.value) == m["value"]
        if r.key is not None:
            items[r.key].append(r)
    for moved in items.values():
        moved.sort(key=lambda r: r.offset)
        assert len({r.partition for r in moved}) == 1
        for p in {r.source_partition for r in moved}:
            old = [r.source_offset for r in moved if r.source_partition == p]
            assert old == sorted(old)
        current = newest([accepted[r.source_partition, r.source_offset] for r in moved])
        assert (moved[-1].source_partition, moved[-1].source_offset) == (current["partition"], current["offset"])
    rejected = spark.read.parquet(f"{scratch}/log-rejected").collect()
    assert sorted((r.partition, r.offset) for r in rejected) == sorted(messages.keys() - accepted.keys())
    assert read_log_folder(spark, f"{scratch}/log").count() == len(rows)


def owner_of(m):
    held = None if m["object"] is None else as_text(m["object"].get("itemId"))
    if m["accepted"] or held is not None or m["key"] is None:
        return held
    name = m["key"].decode("utf-8", "replace")
    return next((name[len(t) :] for t in TAGS if name.startswith(t)), name)


def test_items_with_a_rejected_newest_message_are_published_again(spark, case, scratch):
    folder, messages = case
    items = defaultdict(list)
    for m in messages.values():
        if (item := owner_of(m)) is not None:
            items[item].append(m)
    stuck = {i: newest(ms) for i, ms in items.items()}
    stuck = {i: (m["partition"], m["offset"]) for i, m in stuck.items() if not m["accepted"]}
    rows = log_repair.republish_rejected_items(spark, folder, f"{scratch}/log").collect()
    assert stuck and {r.item_id: (r.partition, r.offset) for r in rows} == stuck and len(rows) == len(stuck)
    source = {r.item_id: r.value for r in replication.snapshot_messages(log_repair.item_source(spark, folder)).collect()}
    assert all(r.value == source.get(r.item_id) for r in rows)
    published = sorted(bytes(r.value).decode() for r in read_log_folder(spark, f"{scratch}/log").collect())
    assert published == sorted(r.value for r in rows if r.value is not None)


def stores(message, row):
    """Whether ingest of the message alone gives the row; a null id or time in the row stands for any."""
    for f in ITEM_SPEC.non_key:
        want, sent = row[f.name], message[f.name]
        if f.default in (GENERATED_ID, CURRENT_TIME):
            if want is not None and sent != want:
                return False
            continue
        if sent is None and f.has_constant_default:
            sent = f.default
        if (sent is None) != (want is None):
            return False
        if sent is not None and sent != want and (isinstance(want, str) or Decimal(str(sent)) != Decimal(str(want))):
            return False
    return True


def test_sink_differences_are_traced_to_the_newest_message(spark, case):
    folder, messages = case
    items, first = defaultdict(list), {}
    for m in messages.values():
        first[m["partition"]] = min(first.get(m["partition"], m["offset"]), m["offset"])
        if (item := owner_of(m)) is not None:
            items[item].append(m)
    commits = pq.read_table(os.path.join(folder, "offset_commits.parquet")).to_pylist()
    last = {}
    for c in commits:
        if (c["consumer_group"], c["topic"]) == ("item_group", "item_topic"):
            last[c["partition"]] = max(last.get(c["partition"], (c["committed_at"], -1)), (c["committed_at"], c["committed_offset"]))
    wanted = replication.rows_to_store(log_repair.item_source(spark, folder))
    rows = {r.item_id: r for r in wanted.collect()}
    expected = {}
    for r in replication.sink_repairs(wanted, log_repair.item_sink(spark, folder)).collect():
        trace = (None,) * 5
        if r.item_id in items:
            m = newest(items[r.item_id])
            start = last[m["partition"]][1] if m["partition"] in last else first[m["partition"]]
            matches = stores(m, rows[r.item_id]) if m["accepted"] else None
            trace = (m["partition"], m["offset"], m["accepted"], m["offset"] < start, matches)
        expected[r.item_id] = (r.reason, *trace)
    got = log_repair.trace_sink_differences(spark, folder).collect()
    assert expected and len(got) == len(expected)
    assert {r[0]: tuple(r[1:]) for r in got} == expected


def test_a_message_that_holds_the_source_row_matches_it(spark, case, tmp_path):
    folder, _ = case
    for name in ("item_source", "item_sink", "offset_commits"):
        table = pq.read_table(os.path.join(folder, f"{name}.parquet"))
        pq.write_table(table.slice(0, 0) if name == "item_sink" else table, tmp_path / f"{name}.parquet")
    rows = replication.snapshot_messages(log_repair.item_source(spark, folder)).select("item_id", "value").collect()
    log = [(None, r.value.encode(), "item_topic", 0, n, datetime(2026, 1, 1), 0) for n, r in enumerate(rows)]
    spark.createDataFrame(log, ENVELOPE).write.parquet(str(tmp_path / "item_messages.parquet"))
    source = {r.item_id: r for r in log_repair.item_source(spark, folder).collect()}
    generated = [f.name for f in ITEM_SPEC.non_key if f.default in (GENERATED_ID, CURRENT_TIME)]
    got = log_repair.trace_sink_differences(spark, str(tmp_path)).collect()
    assert len(got) == len(source) and all(r.reason == "missing" and r.accepted for r in got)
    assert all(r.matches_source for r in got if all(source[r.item_id][c] is not None for c in generated))


def test_rejected_messages_belong_to_the_id_in_body_or_key(spark):
    # Made-up messages: broken in a field, broken as a whole, without an id, and an accepted one without an id.
    log = [
        (None, '{"itemId": "A", "deptId": "x"}'),
        ("item_group_B", '{"itemId": "B2", "deptId": 7.5}'),
        ("item_group_C", '{"itemId": "C2", '),
        ("other", '{"deptId": "x"}'),
        ("manual-item-group_D", "{}"),
        (None, "broken"),
    ]
    rows = [envelope_rows([v], start=i, key=k)[0] for i, (k, v) in enumerate(log)]
    decoded = ops.decode_messages(spark.createDataFrame(rows, ENVELOPE))
    found = {r.offset: r.item for r in decoded.select("offset", ops.owner().alias("item")).collect()}
    assert found == {0: "A", 1: "B2", 2: "C", 3: "other", 4: None, 5: None}


def test_late_message_does_not_overtake_the_current_one(spark):
    # The current message is the one with the latest time among the last of each partition, not the latest of all.
    rows = envelope_rows(["a", "b", "c"], partition=0, step_seconds=-60) + envelope_rows(["d"], partition=1, step_seconds=0)
    frame = spark.createDataFrame(rows, ENVELOPE).selectExpr("topic", "partition", "offset", "timestamp", "'x' AS item_id")
    moved = ops.positions_by_key(frame, 3).orderBy("new_offset").collect()
    assert [(r.partition, r.offset) for r in moved] == [(0, 0), (0, 1), (0, 2), (1, 0)]
    assert len({r.new_partition for r in moved}) == 1
    assert ops.positions_by_key(frame.limit(0), 3).collect() == []


def current_of(messages):
    items = defaultdict(list)
    for m in messages:
        if m["accepted"] and m["item_id"] is not None:
            items[m["item_id"]].append(m)
    return {i: (newest(ms)["partition"], newest(ms)["offset"]) for i, ms in items.items()}


def test_expired_messages_are_read_by_all_and_current_for_no_item(spark, case, scratch):
    folder, messages = case
    commits = [c for c in pq.read_table(os.path.join(folder, "offset_commits.parquet")).to_pylist() if c["topic"] == "item_topic"]
    groups = {c["consumer_group"] for c in commits}
    read = {}
    for p in {p for p, _ in messages}:
        mine = [[c for c in commits if c["consumer_group"] == g and c["partition"] == p] for g in groups]
        read[p] = min(max((c["committed_at"], c["committed_offset"]) for c in cs)[1] if cs else -1 for cs in mine)
    current = current_of(messages.values())
    kept = set(current.values()) | {p for p, m in messages.items() if m["accepted"] and m["item_id"] is None}
    want = {p for p in messages if p[1] < read[p[0]] and p not in kept}
    got = log_repair.expire_log(spark, folder, f"{scratch}/log").collect()
    assert want and {(r.partition, r.offset) for r in got} == want and len(got) == len(want)
    left = {(r.partition, r.offset) for r in read_log_folder(spark, f"{scratch}/log").collect()}
    archived = {(r.partition, r.offset) for r in read_log_folder(spark, f"{scratch}/log-archive").collect()}
    assert archived == want and left == messages.keys() - want
    assert current_of(messages[p] for p in left) == current


def test_items_that_the_source_lacks_leave_the_sink(spark, case, scratch):
    folder, messages = case
    ids = {t: set(pq.read_table(os.path.join(folder, f"{t}.parquet"), columns=["item_id"])["item_id"].to_pylist()) for t in ("item_source", "item_sink")}
    named = {m["item_id"] for m in messages.values() if m["accepted"]}
    want = {i: i in named for i in ids["item_sink"] - ids["item_source"]}
    got = log_repair.remove_deleted_items(spark, folder, f"{scratch}/sink").collect()
    assert want and {r.item_id: r.returns_on_replay for r in got} == want and len(got) == len(want)
    left = spark.read.schema(ITEM_SPEC.schema).parquet(f"{scratch}/sink/removed=false")
    gone = spark.read.schema(ITEM_SPEC.schema).parquet(f"{scratch}/sink/removed=true")
    sink = log_repair.item_sink(spark, folder)
    assert left.union(gone).exceptAll(sink).count() == sink.exceptAll(left.union(gone)).count() == 0
    assert log_repair.marked_deleted(left, log_repair.item_source(spark, folder)).filter("removed").count() == 0


def as_stored(value):
    if isinstance(value, Decimal):
        return f"{value:.4f}"
    if hasattr(value, "isoformat"):
        text = value.isoformat()
        return text.rstrip("0") if "." in text else text
    return None if value is None else str(value)


def test_field_changes_between_versions(spark, case):
    folder, messages = case
    items = defaultdict(list)
    for m in messages.values():
        if m["accepted"] and m["item_id"] is not None:
            items[m["item_id"]].append(m)
    want = set()
    for item, versions in items.items():
        versions.sort(key=lambda m: (m["timestamp"], m["partition"], m["offset"]))
        for n, (old, new) in enumerate(zip(versions, versions[1:]), 2):
            for f in ITEM_SPEC.non_key:
                constant = str(f.default) if f.has_constant_default else None
                if f.has_constant_default and f.kind == "decimal":
                    constant = f"{Decimal(f.default):.4f}"
                a, b = (constant if m[f.name] is None else as_stored(m[f.name]) for m in (old, new))
                if a != b:
                    want.add((item, n, f.name, a, b, new[f.name] is None))
    got = [tuple(r) for r in log_repair.item_field_changes(spark, folder).collect()]
    assert len(got) == len(want)
    assert set(got) == want, (sorted(set(got) - want, key=str)[:3], sorted(want - set(got), key=str)[:3])


def test_field_changes_shuffle_only_first_rows_of_large_items_again(spark, case):
    plan = log_repair.item_field_changes(spark, case[0])._jdf.queryExecution().optimizedPlan().toString()
    first_rows = plan.split("min_by")[1]
    assert "Join Inner" in first_rows.split("LogicalRDD")[0]
