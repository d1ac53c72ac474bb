"""Publishing, consuming and ingesting log folders: restarts, appends, groups.

Message bodies here are made up for the tests.
"""

import datetime as dt
import os

from pyspark.sql import functions as F

from logbridge.operators.cleanse import conform_rows
from logbridge.operators.decode import decode_messages
from logbridge.plans import consumer_jobs, replication
from logbridge.sources.log_folder import ENVELOPE_SCHEMA, publish, read_log_folder
from logbridge.spec import ITEM_SPEC
from logbridge.storage import FOLD_EVERY, recent_versions
from logbridge.streaming import consumers, delivered, ingest, words
from logbridge.streaming.ingest import current_table, latest_changes, start_ingest
from tests.envelopes import envelope_rows, envelopes


def write_log_file(spark, folder, values, partition=0, start=0, key=None, name="part"):
    df = spark.createDataFrame(envelope_rows(values, partition=partition, start=start, key=key), ENVELOPE_SCHEMA)
    df.coalesce(1).write.mode("append").parquet(folder)


def test_publish_numbers_offsets_and_keeps_keys_together(spark, scratch):
    log = os.path.join(scratch, "log")
    msgs = spark.createDataFrame(
        [(f"k{i % 7}", f'{{"itemId":"I{i:04d}"}}', f"I{i:04d}") for i in range(60)], "key string, value string, item_id string"
    )
    publish(msgs, log, "item_topic", "item_id", partitions=3)
    publish(msgs, log, "item_topic", "item_id", partitions=3)
    rows = read_log_folder(spark, log).collect()
    assert len(rows) == 120
    by_part = {}
    for r in rows:
        by_part.setdefault(r["partition"], []).append(r["offset"])
    for offs in by_part.values():
        assert sorted(offs) == list(range(len(offs)))
    parts_of_key = {}
    for r in rows:
        parts_of_key.setdefault(r["key"], set()).add(r["partition"])
    assert all(len(p) == 1 for p in parts_of_key.values())


def test_snapshot_messages_decode_back_to_conformed_rows(spark, sf001, scratch):
    out = replication.publish_unkeyed(spark, sf001, os.path.join(scratch, "log"))
    assert out.filter(F.col("key").isNotNull()).count() == 0
    log = read_log_folder(spark, os.path.join(scratch, "log"))
    decoded = decode_messages(log, ITEM_SPEC)
    assert decoded.filter(~F.col("accepted")).count() == 0
    src = conform_rows(replication.item_source(spark, sf001), ITEM_SPEC)
    assert decoded.select(*ITEM_SPEC.names).exceptAll(src).count() == 0
    assert src.exceptAll(decoded.select(*ITEM_SPEC.names)).count() == 0


def test_consumer_groups_resume_and_see_everything(spark, scratch):
    log = os.path.join(scratch, "log")
    write_log_file(spark, log, ['{"itemId":"A"}', "not json", '{"itemId":"B"}'], start=0)

    def run(group):
        state = os.path.join(scratch, group)
        q = consumers.consume(spark, log, group, state + "/out", state, consumers.listened_items(group))
        q.awaitTermination()
        return {(r["partition"], r["offset"]) for r in spark.read.parquet(state + "/out").collect()}

    assert run("g1") == {(0, 0), (0, 2)}
    assert run("g1") == {(0, 0), (0, 2)}  # nothing new: the output is unchanged
    write_log_file(spark, log, ['{"itemId":"C"}', '{"itemId":"D"}'], start=3)
    assert run("g1") == {(0, 0), (0, 2), (0, 3), (0, 4)}
    assert run("g2") == {(0, 0), (0, 2), (0, 3), (0, 4)}
    commits = spark.read.parquet(os.path.join(scratch, "g1", "commits"))
    assert commits.agg(F.max("committed_offset")).first()[0] == 5


def test_streamed_ingest_equals_batch_state(spark, scratch):
    log = os.path.join(scratch, "log")
    bodies = [
        '{"itemId":"A","shortDsc":"a1"}',
        '{"itemId":"B","shortDsc":"b1"}',
        '{"itemId":"A","shortDsc":"a2","phaseId":null}',
        "{}",
        '{"itemId":"B","vatRate":100}',
    ]
    for i, b in enumerate(bodies):
        write_log_file(spark, log, [b], start=i)
    now = "2026-04-01T00:00:00"

    def ingest(folder, files_per_batch):
        q = start_ingest(
            spark, log, folder + "/t", folder + "/c", folder + "/q", ITEM_SPEC, now, None, None,
            max_files_per_trigger=files_per_batch,
        )
        q.awaitTermination()
        return {r["item_id"]: (r["short_dsc"], r["phase_id"]) for r in current_table(spark, folder + "/t").collect()}

    one_by_one = ingest(os.path.join(scratch, "a"), 1)
    all_at_once = ingest(os.path.join(scratch, "b"), 100)
    assert one_by_one == all_at_once
    assert one_by_one["A"] == ("a2", 1)
    assert one_by_one["B"] == ("b1", 1)
    assert len(one_by_one) == 3  # A, B and one generated id for {}
    batch = latest_changes(
        decode_messages(read_log_folder(spark, log), ITEM_SPEC).filter("accepted").select(
            "topic", "partition", "offset", "timestamp", *ITEM_SPEC.names
        ),
        ITEM_SPEC,
        now,
    )
    assert {r["item_id"]: (r["short_dsc"], r["phase_id"]) for r in batch.collect()} == one_by_one
    rejects = spark.read.parquet(os.path.join(scratch, "a", "q"))
    assert rejects.count() == 1


def test_word_counts_restart_without_double_counting(spark, scratch):
    src = os.path.join(scratch, "lines")

    def add(rows):
        spark.createDataFrame(rows, "line_id bigint, ts timestamp, value string").coalesce(1).write.mode("append").parquet(src)

    t = dt.datetime(2026, 1, 1)
    add([(1, t, "a b  a"), (2, t, None), (3, t, ""), (4, t, " \tB a ")])
    out, ck = os.path.join(scratch, "out"), os.path.join(scratch, "ck")
    words.start_word_counts(spark, src, out, ck).awaitTermination()
    assert {r["word"]: r["occurrences"] for r in words.current_counts(spark, out).collect()} == {"a": 3, "b": 1, "B": 1}
    add([(5, t, "b c")])
    words.start_word_counts(spark, src, out, ck).awaitTermination()
    assert {r["word"]: r["occurrences"] for r in words.current_counts(spark, out).collect()} == {"a": 3, "b": 2, "B": 1, "c": 1}


def test_audit_appends_each_position_once(spark, sf001, scratch):
    audit = os.path.join(scratch, "audit")
    first = consumer_jobs.audit_consumption(spark, sf001, "item_group", audit)
    n = first.count()
    again = consumer_jobs.audit_consumption(spark, sf001, "item_group", audit)
    assert again.count() == n
    seq = [r["consumed_seq_no"] for r in again.orderBy("kafka_partition", "kafka_offset").collect()]
    assert seq == list(range(1, n + 1))


def test_changed_since_advances(spark, sf001, scratch):
    state, log = os.path.join(scratch, "state"), os.path.join(scratch, "log")
    first = replication.export_changed_since(spark, sf001, "2024-01-01T00:00:00", log, state)
    assert first.count() > 0
    second = replication.export_changed_since(spark, sf001, "2024-01-01T00:00:00", log, state)
    assert second.count() == 0
    assert read_log_folder(spark, log).count() == first.count()


def test_observed_flow_counts_match_the_reject_report(spark, sf001):
    from logbridge.plans import log_jobs, stream_jobs

    flow = stream_jobs.observe_flow(spark, sf001).first()
    report = log_jobs.reject_report(spark, sf001).collect()
    assert flow["received"] == sum(r["received"] for r in report)
    assert flow["accepted"] == sum(r["accepted"] for r in report)
    assert flow["rejected"] == flow["received"] - flow["accepted"]


def test_keyed_messages_decode_back_to_unfilled_rows(spark, sf001, scratch):
    from logbridge.functions.codec import conformed_columns

    out = replication.export_routed(spark, sf001, os.path.join(scratch, "log"))
    tags = {r["tag"] for r in out.select("tag").distinct().collect()}
    assert tags == {"item_group", "manual-item-group"}
    decoded = decode_messages(read_log_folder(spark, os.path.join(scratch, "log")), ITEM_SPEC)
    assert decoded.filter(~F.col("accepted")).count() == 0
    src = replication.item_source(spark, sf001).select(*conformed_columns(ITEM_SPEC, zero_fill=False))
    got = decoded.select(*ITEM_SPEC.names)
    assert got.exceptAll(src).count() == 0 and src.exceptAll(got).count() == 0


def test_first_deliveries_across_batches_and_restarts(spark, scratch):
    seen = []

    def deliver(batch_id, offsets, partition=0, fails=False):
        rows = [r for o in offsets for r in envelope_rows([f"{o}"], partition=partition, start=o)]
        batch = spark.createDataFrame(rows, ENVELOPE_SCHEMA)
        try:
            with delivered.first_deliveries(batch, scratch + "/state", batch_id) as new:
                found = sorted((r["partition"], r["offset"]) for r in new.collect())
                plan = new._jdf.queryExecution().executedPlan().toString()
                assert "Python" not in plan and "InPandas" not in plan and "InArrow" not in plan
                if fails:
                    raise OSError
                seen.extend(found)
        except OSError:
            pass
        return found

    assert deliver(0, [0, 1, 2, 1, 2]) == [(0, 0), (0, 1), (0, 2)]
    assert deliver(1, [2, 5], fails=True) == [(0, 5)]
    assert deliver(1, [2, 5]) == [(0, 5)]  # the failed batch again
    assert deliver(2, [1, 2, 3, 4, 5, 6, delivered.BLOCK + 5]) == [(0, 3), (0, 4), (0, 6), (0, delivered.BLOCK + 5)]
    assert deliver(3, [0, 7], partition=1) == [(1, 0), (1, 7)]
    assert deliver(3, [0, 7], partition=1) == [(1, 0), (1, 7)]  # replayed after it was stored
    for batch_id in range(4, FOLD_EVERY + 2):
        assert deliver(batch_id, [6, 6 + batch_id]) == [(0, 6 + batch_id)]
    assert len(recent_versions(spark, scratch + "/state")) == 3  # one fold and the two batches since
    ranges = delivered.merged_ranges(delivered.delivered_ranges(spark, scratch + "/state", 10**6)).collect()
    assert sum(r["last"] - r["first"] + 1 for r in ranges) == len(set(seen))
    assert len(ranges) == 5


def test_ingest_gives_one_table_however_the_log_is_cut(spark, scratch):
    from logbridge.streaming.ingest import compact

    log = os.path.join(scratch, "log")
    at = lambda hour: dt.datetime(2026, 1, 5, hour, tzinfo=dt.timezone.utc)
    # Made-up messages: the second one of partition 1 carries an earlier time than those before it.
    sent = [(0, 5, at(9), "p0"), (1, 10, at(10), "p1 first"), (1, 11, at(5), "p1 late")]
    for partition, offset, when, text in sent:
        body = f'{{"itemId":"A","shortDsc":"{text}"}}'.encode()
        row = spark.createDataFrame([(None, body, "item_topic", partition, offset, when, 0)], ENVELOPE_SCHEMA)
        row.coalesce(1).write.mode("append").parquet(log)
    old = spark.createDataFrame([("A",), ("B",)], "item_id string")
    seed = old.select(*[F.col("item_id") if f.name == "item_id" else F.lit(None).cast(f.spark_type).alias(f.name) for f in ITEM_SPEC.fields])

    def table(folder):
        return {r["item_id"]: r["short_dsc"] for r in current_table(spark, folder + "/t").collect()}

    for name, files in (("all", 100), ("single", 1)):
        folder = os.path.join(scratch, name)
        args = (spark, log, folder + "/t", folder + "/c", folder + "/q", ITEM_SPEC, "2026-04-01T00:00:00", seed, None)
        start_ingest(*args, max_files_per_trigger=files).awaitTermination()
        assert table(folder) == {"A": "p0", "B": None}
    for _ in range(2):
        compact(spark, folder + "/t", 2)
    assert len(recent_versions(spark, folder + "/t")) == 1 and table(folder) == {"A": "p0", "B": None}
    write_log_file(spark, log, ['{"itemId":"B","shortDsc":"new"}'], partition=2)
    start_ingest(*args, max_files_per_trigger=1).awaitTermination()
    assert table(folder) == {"A": "p0", "B": "new"}
    last = max(name for name in os.listdir(folder + "/t") if name.startswith("v="))
    assert spark.read.parquet(os.path.join(folder, "t", last)).count() == 1  # a batch writes only its own changes


def test_drain_continues_and_positions_never_move_back(spark, scratch):
    from logbridge.plans import stream_jobs

    data, state = os.path.join(scratch, "data"), os.path.join(scratch, "state")
    log = data + "/item_messages.parquet"
    commits = "consumer_group string, topic string, partition int, committed_offset bigint, committed_at timestamp, metadata string"
    spark.createDataFrame([], commits).write.parquet(data + "/offset_commits.parquet")

    def drain():
        return sorted(r["offset"] for r in stream_jobs.drain_log(spark, data, "g", state).collect())

    write_log_file(spark, log, ['{"itemId":"A"}'], start=100)
    assert drain() == [100]
    write_log_file(spark, log, ['{"itemId":"B"}'], start=50)
    assert drain() == [50]
    assert drain() == []
    stored = spark.read.parquet(state + "/state/commits")
    assert [r["committed_offset"] for r in stored.orderBy("batch").collect()] == [101, 101]


def test_flow_counts_survive_many_batches_and_restarts(spark, scratch):
    log = os.path.join(scratch, "log")
    for k in range(4):
        write_log_file(spark, log, [f'{{"itemId":"{k}"}}', "not json"], start=2 * k)
    kept = spark.conf.get("spark.sql.streaming.numRecentProgressUpdates")
    spark.conf.set("spark.sql.streaming.numRecentProgressUpdates", "2")
    try:
        for _ in range(2):
            assert consumers.observed_flow(spark, log, scratch + "/out", scratch + "/ck", max_files_per_trigger=1) == (8, 4)
    finally:
        spark.conf.set("spark.sql.streaming.numRecentProgressUpdates", kept)


def test_zoneless_times_stay_as_they_are_in_a_zone_with_daylight_saving(spark):
    from logbridge.functions.timestamps import to_iso_text

    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        times = ["2024-03-10 02:30:00", "2024-11-03 01:30:00.12", "2024-03-10 03:04:10.000001"]
        df = spark.createDataFrame([(t,) for t in times], "t string").select(F.col("t").cast("timestamp_ntz").alias("t"))
        assert [r[0] for r in df.select(to_iso_text("t")).collect()] == [t.replace(" ", "T") for t in times]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_larger_batches_are_decoded_in_more_parts(spark, scratch, monkeypatch):
    cores = spark.sparkContext.defaultParallelism
    parts = []
    decode = ingest.decode_messages
    monkeypatch.setattr(ingest, "decode_messages", lambda df, spec: parts.append(df.rdd.getNumPartitions()) or decode(df, spec))
    monkeypatch.setattr(ingest, "TASK_BYTES", 4096)
    for number, messages in enumerate((1, 100)):
        batch = envelopes(spark, [f'{{"itemId":"i{i}"}}' for i in range(messages)])
        ingest.apply_batch(batch, number, f"{scratch}/table", f"{scratch}/rejects")
    assert parts[0] == cores and parts[1] >= 100 * 1024 // 4096
    assert current_table(spark, f"{scratch}/table").count() == 100
