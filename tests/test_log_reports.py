"""Decode-based log reports against brute-force pandas versions built on the
plain-Python decoder."""

import os
import re
import unicodedata
from collections import Counter

import pandas as pd
import pyarrow.parquet as pq
import pytest

from logbridge.plans import consumer_jobs as kj
from logbridge.plans import log_jobs as lj
from logbridge.plans import replication as rj
from logbridge.plans import stream_jobs as sj
from logbridge.spec import ITEM_SPEC
from tests.reference_decoder import decode, parse_object

TAGS = ("manual-item-group", "item_group")


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def case(request, data_root):
    folder = os.path.join(data_root, request.param)
    if not os.path.isdir(folder):
        pytest.skip("no tables")
    raw = pq.read_table(os.path.join(folder, "item_messages.parquet")).to_pandas()
    raw = raw[raw["topic"] == "item_topic"].drop_duplicates(["topic", "partition", "offset"])
    rows = []
    for r in raw.itertuples(index=False):
        d = decode(r.value)
        text = None if r.value is None else bytes(r.value).decode("utf-8", "replace")
        obj = parse_object(text)
        rows.append(
            {
                "partition": r.partition,
                "offset": r.offset,
                "timestamp": pd.Timestamp(r.timestamp).tz_convert("UTC").tz_localize(None),
                "key": None if r.key is None else bytes(r.key).decode("utf-8", "replace"),
                "value": text,
                "keys": None if obj is None else list(obj.keys()),
                **d,
            }
        )
    return folder, pd.DataFrame(rows)


def spark_rows(df):
    return [r.asDict() for r in df.collect()]


def test_reject_report(spark, case):
    folder, m = case
    g = m.groupby("partition").agg(received=("offset", "size"), accepted=("accepted", "sum"))
    got = {r["partition"]: (r["received"], r["accepted"], r["rejected"]) for r in spark_rows(lj.reject_report(spark, folder))}
    want = {p: (int(x.received), int(x.accepted), int(x.received - x.accepted)) for p, x in g.iterrows()}
    assert got == want


def test_message_counts_and_hot_items(spark, case):
    folder, m = case
    a = m[m["accepted"] & m["item_id"].notna()]
    g = a.groupby("item_id").agg(
        messages=("offset", "size"), partitions=("partition", "nunique"), first=("timestamp", "min"), last=("timestamp", "max")
    )
    got = {r["item_id"]: (r["messages"], r["partitions"]) for r in spark_rows(lj.message_counts_by_item(spark, folder))}
    assert got == {i: (int(x.messages), int(x.partitions)) for i, x in g.iterrows()}

    top = sorted(((-int(x.messages), i.encode("utf-8")) for i, x in g.iterrows()))[:10]
    got_top = [(r["rank"], r["item_id"], r["messages"]) for r in sorted(spark_rows(lj.top_items_by_messages(spark, folder)), key=lambda r: r["rank"])]
    assert got_top == [(k + 1, i.decode("utf-8"), -n) for k, (n, i) in enumerate(top)]

    cross = {r["item_id"] for r in spark_rows(lj.cross_partition_items(spark, folder))}
    assert cross == set(g[g["partitions"] >= 2].index)

    repeats = {r["item_id"]: r["times"] for r in spark_rows(lj.repeat_consumption_report(spark, folder))}
    assert repeats == {i: int(x.messages) for i, x in g.iterrows() if x.messages >= 2}


def test_missing_ids_and_keyed_filters(spark, case):
    folder, m = case
    missing = {(r["partition"], r["offset"]) for r in spark_rows(lj.missing_id_messages(spark, folder))}
    assert missing == set(map(tuple, m[m["accepted"] & m["item_id"].isna()][["partition", "offset"]].values.tolist()))

    keyed = {(r["partition"], r["offset"]): r["item_id"] for r in spark_rows(lj.filter_keyed(spark, folder))}
    d = m[m["decodable"] & m["item_id"].notna()]
    assert keyed == {(p, o): i for p, o, i in d[["partition", "offset", "item_id"]].values.tolist()}


def test_key_body_mismatch(spark, case):
    folder, m = case
    want = set()
    for r in m[m["decodable"] & m["key"].notna()].itertuples():
        k = r.key
        item = next((k[len(t) + 1 :] for t in TAGS if k.startswith(t + "_")), k)
        if item != r.item_id:
            want.add((r.partition, r.offset, item))
    got = {(r["partition"], r["offset"], r["key_item"]) for r in spark_rows(lj.key_body_mismatch(spark, folder))}
    assert got == want


def test_check_constraints(spark, case):
    folder, m = case
    got = {(r["partition"], r["offset"]): list(r["columns"]) for r in spark_rows(lj.check_constraints(spark, folder))}
    want = {
        (r.partition, r.offset): r.violations
        for r in m.itertuples()
        if isinstance(r.violations, list) and r.violations
    }
    # Messages failing only a limit still count as structurally sound; the
    # plain decoder marks those with a violations list.
    assert got == want


def test_field_presence_profile(spark, case):
    folder, m = case
    a = m[m["accepted"]]
    got = {r["column_name"]: (r["with_value"], r["as_null"], r["absent"]) for r in spark_rows(lj.field_presence_profile(spark, folder))}
    for f in ITEM_SPEC.fields:
        present = a["keys"].apply(lambda ks: f.wire in ks)
        with_value = int(a[f.name].notna().sum())
        as_null = int((present & a[f.name].isna()).sum())
        assert got[f.name] == (with_value, as_null, len(a) - with_value - as_null), f.name


def test_unknown_fields(spark, case):
    folder, m = case
    c = Counter()
    for ks in m[m["decodable"]]["keys"]:
        c.update({k for k in ks if k not in set(ITEM_SPEC.wire_names)})
    got = {r["field"]: r["messages"] for r in spark_rows(lj.unknown_field_report(spark, folder))}
    assert got == dict(c)


UUID = re.compile(r"^[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}$")


def test_generated_ids_and_times(spark, case):
    folder, m = case
    first = spark_rows(lj.fill_ids_job(spark, folder))
    again = {(r["partition"], r["offset"]): (r["item_id"], r["std_style"]) for r in spark_rows(lj.fill_ids_job(spark, folder))}
    given = {(r.partition, r.offset): (r.item_id, r.std_style) for r in m[m["accepted"]].itertuples()}
    generated = []
    for r in first:
        pos = (r["partition"], r["offset"])
        assert again[pos] == (r["item_id"], r["std_style"])
        for col, i in (("item_id", 0), ("std_style", 1)):
            if given[pos][i] is None:
                assert UUID.match(r[col])
                generated.append(r[col])
            else:
                assert r[col] == given[pos][i]
    assert len(generated) == len(set(generated))
    times = spark_rows(lj.fill_times_job(spark, folder))
    assert len(times) == len(given)
    assert all(r["create_dte"] is not None and r["last_update_dte"] is not None for r in times)


def _winners(a):
    best = {}
    per = a.sort_values("offset").groupby(["item_id", "partition"]).tail(1)
    for r in per.itertuples():
        cand = (r.timestamp, r.partition)
        if r.item_id not in best or cand > best[r.item_id][0]:
            best[r.item_id] = (cand, r)
    return {k: v[1] for k, v in best.items()}


def test_latest_state_and_stale_winners(spark, case):
    folder, m = case
    a = m[m["accepted"] & m["item_id"].notna()]
    win = _winners(a)
    state = {r["item_id"]: (r["partition"], r["offset"]) for r in spark_rows(rj.latest_item_state(spark, folder)) if r["item_id"] in win}
    assert state == {i: (r.partition, r.offset) for i, r in win.items()}

    newest = a.groupby("item_id")["last_update_dte"].max()
    want = set()
    for i, r in win.items():
        n = newest.get(i)
        if pd.notna(n) and (r.last_update_dte is None or pd.isna(r.last_update_dte) or r.last_update_dte < n):
            want.add(i)
    got = {r["item_id"] for r in spark_rows(rj.stale_winner_report(spark, folder))}
    assert got == want


def test_change_history(spark, case):
    folder, m = case
    a = m[m["accepted"] & m["item_id"].notna()].sort_values(["item_id", "timestamp", "partition", "offset"])
    want = {}
    for item, g in a.groupby("item_id"):
        ts = list(g["timestamp"])
        for v, r in enumerate(g.itertuples()):
            want[(item, v + 1)] = (r.partition, r.offset, ts[v + 1] if v + 1 < len(ts) else None)
    got = {}
    for r in spark_rows(rj.item_change_history(spark, folder)):
        vt = None if r["valid_to"] is None else pd.Timestamp(r["valid_to"])
        got[(r["item_id"], r["version"])] = (r["partition"], r["offset"], vt)
    assert got == want


def _positions(folder, group):
    commits = pq.read_table(os.path.join(folder, "offset_commits.parquet")).to_pandas().drop_duplicates()
    c = commits[commits["consumer_group"] == group].sort_values(["committed_at", "committed_offset"])
    return {p: int(g.iloc[-1]["committed_offset"]) for p, g in c.groupby("partition")}


def test_group_consumption(spark, case):
    folder, m = case
    pos = _positions(folder, "manual-item-group")
    first = m.groupby("partition")["offset"].min().to_dict()
    start = {p: pos.get(p, first[p]) for p in first}
    d = m[m["decodable"] & (m["offset"] >= m["partition"].map(start))]
    n = spark_rows(kj.count_consumed(spark, folder))[0]["n"]
    assert n == len(d)
    drained = {(r["partition"], r["offset"]) for r in spark_rows(sj.drain_log(spark, folder))}
    assert drained == set(map(tuple, d[["partition", "offset"]].values.tolist()))

    pos = _positions(folder, "item_group")
    start = {p: pos.get(p, first[p]) for p in first}
    d = m[m["decodable"] & (m["offset"] >= m["partition"].map(start))]
    heard = {(r["partition"], r["offset"]) for r in spark_rows(sj.listen_log(spark, folder))}
    assert heard == set(map(tuple, d[["partition", "offset"]].values.tolist()))


def test_hourly_volume(spark, case):
    folder, m = case
    h = m.assign(hour=m["timestamp"].dt.floor("h")).groupby(["hour", "partition"]).agg(
        messages=("offset", "size"), accepted=("accepted", "sum")
    )
    want = {(pd.Timestamp(k[0]), k[1]): (int(v.messages), int(v.accepted)) for k, v in h.iterrows()}
    got = {(pd.Timestamp(r["window_start"]), r["partition"]): (r["messages"], r["accepted"]) for r in spark_rows(sj.hourly_message_volume(spark, folder))}
    assert got == want


def test_estimates_within_their_bounds(spark, case):
    folder, m = case
    a = m[m["accepted"] & m["item_id"].notna()]
    exact = a.groupby("partition")["item_id"].nunique().to_dict()
    exact[None] = a["item_id"].nunique()
    for r in spark_rows(lj.approx_distinct_items(spark, folder)):
        assert abs(r["approx_items"] - exact[r["partition"]]) <= 0.05 * exact[r["partition"]]
    raw = pq.read_table(os.path.join(folder, "item_messages.parquet")).to_pandas()
    raw = raw[raw["topic"] == "item_topic"].drop_duplicates(["topic", "partition", "offset"])
    raw = raw[raw["value"].notna()]
    for r in spark_rows(lj.message_size_quantiles(spark, folder)):
        sizes = sorted(len(v) for v in raw[raw["partition"] == r["partition"]]["value"])
        assert r["messages"] == len(sizes)
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            assert r[col] in sizes
            lo = sizes.index(r[col])
            hi = len(sizes) - 1 - sizes[::-1].index(r[col])
            target = q * len(sizes)
            assert lo - 0.01 * len(sizes) - 1 <= target <= hi + 0.01 * len(sizes) + 1


def test_item_id_spellings(spark, case):
    folder, m = case
    counts = Counter()
    for i in m[m["accepted"] & m["item_id"].notna()]["item_id"]:
        counts[(i, "log")] += 1
    for table in ("item_source", "item_sink"):
        for i in pq.read_table(os.path.join(folder, f"{table}.parquet"), columns=["item_id"]).column(0).to_pylist():
            counts[(i, table)] += 1
    spellings = {}
    for (i, _) in counts:
        spellings.setdefault(i.strip().upper(), set()).add(i)
    want = {(i.strip().upper(), i, where, n) for (i, where), n in counts.items() if len(spellings[i.strip().upper()]) > 1}
    got = {(r["canonical_id"], r["spelling"], r["found_in"], r["occurrences"]) for r in spark_rows(lj.item_id_spellings(spark, folder))}
    assert got == want


def test_reject_reasons_add_up(spark, case):
    folder, m = case
    rejected = m[~m["accepted"]]
    got = spark_rows(lj.reject_reasons_by_field(spark, folder))
    structural = sum(r["messages"] for r in got if r["field"] is None)
    assert structural == int((~m["decodable"] & m["keys"].isna()).sum())
    per_partition = rejected.groupby("partition").size().to_dict()
    for p, n in per_partition.items():
        assert sum(r["messages"] for r in got if r["partition"] == p) >= n


def test_state_as_of(spark, case):
    folder, m = case
    at = pd.Timestamp("2026-02-15")
    a = m[m["accepted"] & m["item_id"].notna() & (m["timestamp"] <= at)]
    win = _winners(a)
    got = {
        r["item_id"]: (r["partition"], r["offset"])
        for r in spark_rows(rj.item_state_as_of(spark, folder, "2026-02-15T00:00:00Z"))
        if r["item_id"] in win
    }
    assert got == {i: (r.partition, r.offset) for i, r in win.items()}


def test_catch_up_ingest(spark, case):
    folder, m = case
    pos = _positions(folder, "item_group")
    first = m.groupby("partition")["offset"].min().to_dict()
    start = {p: pos.get(p, first[p]) for p in first}
    a = m[m["accepted"] & m["item_id"].notna() & (m["offset"] >= m["partition"].map(start))]
    win = _winners(a)
    sink = pq.read_table(os.path.join(folder, "item_sink.parquet"), columns=["item_id", "short_dsc"]).to_pylist()
    want = {r["item_id"]: r["short_dsc"] for r in sink}
    for i, r in win.items():
        want[i] = r.short_dsc if r.short_dsc is not None else "N/A"
    got = {r["item_id"]: r["short_dsc"] for r in spark_rows(rj.ingest_incremental(spark, folder)) if r["item_id"] in want}
    assert got == want


def test_replicate_table(spark, case):
    folder, _ = case
    src = pq.read_table(os.path.join(folder, "item_source.parquet"), columns=["item_id", "phase_id", "short_dsc"]).to_pylist()
    sink = pq.read_table(os.path.join(folder, "item_sink.parquet"), columns=["item_id", "phase_id", "short_dsc"]).to_pylist()
    want = {r["item_id"]: (r["phase_id"], r["short_dsc"]) for r in sink}
    for r in src:
        # The snapshot writes null integers as 0; ingest fills a null text with its default.
        want[r["item_id"]] = (r["phase_id"] if r["phase_id"] is not None else 0, r["short_dsc"] if r["short_dsc"] is not None else "N/A")
    got = {r["item_id"]: (r["phase_id"], r["short_dsc"]) for r in spark_rows(rj.replicate_table(spark, folder))}
    assert got == want


def test_partition_load_report(spark, case):
    folder, m = case
    got = {r["partition"]: r for r in spark_rows(lj.partition_load_report(spark, folder))}
    a = m[m["accepted"] & m["item_id"].notna()]
    for p, g in m.groupby("partition"):
        r = got[p]
        assert r["messages"] == len(g)
        assert abs(r["share_of_log"] - len(g) / len(m)) < 1e-12
        counts = a[a["partition"] == p]["item_id"].value_counts()
        top_n = counts.max()
        top_id = min(i for i, n in counts.items() if n == top_n)
        assert (r["top_item"], r["top_item_messages"]) == (top_id, top_n)


def test_replay_cost(spark, case):
    folder, m = case
    raw = pq.read_table(os.path.join(folder, "item_messages.parquet")).to_pandas()
    raw = raw[raw["topic"] == "item_topic"].drop_duplicates(["topic", "partition", "offset"])
    size = raw["key"].map(lambda b: len(b or b"")) + raw["value"].map(lambda b: len(b or b""))
    first = raw.groupby("partition")["offset"].min().to_dict()
    want = {}
    for group in pq.read_table(os.path.join(folder, "offset_commits.parquet"))["consumer_group"].unique().to_pylist():
        start = first | {p: o for p, o in _positions(folder, group).items() if p in first}
        for p, o in start.items():
            again = (raw["partition"] == p) & (raw["offset"] >= o)
            want[(group, p)] = (o, int(again.sum()), int(size[again].sum()))
    got = {(r[0], r[1]): tuple(r)[2:] for r in kj.consumer_replay_cost(spark, folder).collect()}
    assert got == want


def test_rejects_are_set_aside_with_a_reason(spark, case):
    folder, m = case
    got = {(r["partition"], r["offset"]): r for r in lj.split_rejects(spark, folder).collect()}
    want = {(r.partition, r.offset): r.value for r in m[~m["accepted"]].itertuples()}
    assert {k: r["value"] for k, r in got.items()} == want
    assert all(r["error"] for r in got.values())


def test_replay_returns_every_message(spark, case):
    folder, m = case
    got = sorted((r["partition"], r["offset"], r["value"] or "") for r in spark_rows(sj.replay_log(spark, folder)))
    assert got == sorted((r.partition, r.offset, r.value or "") for r in m.itertuples())


def test_landed_messages_are_the_accepted_ones(spark, case):
    folder, m = case
    got = sorted((r["partition"], r["offset"], r["item_id"] or "") for r in spark_rows(sj.land_decoded_messages(spark, folder)))
    assert got == sorted((r.partition, r.offset, r.item_id or "") for r in m[m["accepted"]].itertuples())


def test_sink_drift(spark, case):
    folder, _ = case
    state = {r["item_id"]: r for r in spark_rows(rj.latest_item_state(spark, folder))}
    sink = pq.read_table(os.path.join(folder, "item_sink.parquet")).to_pylist()
    want = {}
    for held in sink:
        if held["item_id"] in state:
            n = sum(held[f.name] != state[held["item_id"]][f.name] for f in ITEM_SPEC.non_key)
            want[held["item_id"]] = (n, n > 0)
    assert {r["item_id"]: (r["differing"], r["stale"]) for r in spark_rows(rj.sink_drift_report(spark, folder))} == want


JSON_TYPES = {str: "string", bool: "boolean", int: "number", float: "number", dict: "object", list: "array", type(None): "null"}


def test_field_types_by_day(spark, case):
    folder, m = case
    want = Counter()
    for r in m.itertuples():
        for name, value in (parse_object(r.value) or {}).items():
            want[name, r.timestamp.date(), JSON_TYPES[type(value)]] += 1
    got = spark_rows(lj.field_type_drift(spark, folder))
    assert {(r["field"], r["day"], r["type"]): r["messages"] for r in got} == want and len(got) == len(want)


def primary(text):
    """The id without case and accents, which is how such keys compare the letters of the test data."""
    return "".join(c for c in unicodedata.normalize("NFD", text) if not unicodedata.combining(c)).casefold()


def test_ids_that_a_database_would_merge(spark, case):
    folder, m = case
    named = m[m["accepted"] & m["item_id"].notna()]
    ids = set(named["item_id"])
    for table in ("item_source", "item_sink"):
        ids |= set(pq.read_table(os.path.join(folder, f"{table}.parquet"), columns=["item_id"])["item_id"].to_pylist())
    sets = {}
    for i in ids:
        sets.setdefault(primary(i), []).append(i)
    want = {}
    for spellings in sets.values():
        if len(spellings) > 1:
            rows = named[named["item_id"].isin(spellings)].sort_values("offset").groupby("partition").tail(1)
            top = max(((r.timestamp, r.partition, r.offset) for r in rows.itertuples()), default=(None, None, None))
            spellings.sort(key=lambda s: s.encode())
            want[spellings[0]] = (spellings, top[1], top[2])
    got = spark_rows(lj.database_key_collisions(spark, folder))
    assert want and {r["item_id"]: (r["spellings"], r["partition"], r["offset"]) for r in got} == want
