"""Reports on empty tables and on partitions without matching messages, and rare number spellings."""

import json

import pytest

from logbridge.operators.decode import decode_messages
from logbridge.plans import catalog_jobs as cj
from logbridge.plans import consumer_jobs, log_repair
from logbridge.plans import log_jobs as lj
from logbridge.spec import ITEM_SPEC
from tests.envelopes import ENVELOPE, envelope_rows


@pytest.fixture()
def empty_items(spark, scratch):
    spark.createDataFrame([], ITEM_SPEC.schema).write.parquet(f"{scratch}/item_source.parquet")
    return scratch


def test_profile_of_an_empty_table(spark, empty_items):
    rows = cj.column_profile(spark, empty_items).collect()
    assert sorted(r["column_name"] for r in rows) == sorted(ITEM_SPEC.names)
    assert {(r["nulls"], r["empty_strings"], r["distinct_values"], r["max_length"]) for r in rows} == {(0, 0, 0, None)}


def test_hierarchy_of_an_empty_table(spark, empty_items):
    rows = [tuple(r) for r in cj.items_by_hierarchy(spark, empty_items).collect()]
    assert rows == [(None, None, None, 0, 0)]


def test_partitions_without_items_or_values(spark, scratch):
    # Made-up messages: partition 0 names two items, 1 holds only nulls, 2 only an empty object.
    rows = envelope_rows(['{"itemId": "A"}', '{"itemId": "B"}'], partition=0)
    rows += envelope_rows([None, None], partition=1) + envelope_rows(["{}"], partition=2)
    spark.createDataFrame(rows, ENVELOPE).write.parquet(f"{scratch}/item_messages.parquet")
    assert {tuple(r) for r in lj.approx_distinct_items(spark, scratch).collect()} == {(0, 2), (1, 0), (2, 0), (None, 2)}
    sizes = {r["partition"]: (r["p50"], r["messages"]) for r in lj.message_size_quantiles(spark, scratch).collect()}
    assert sizes == {0: (15, 2), 1: (None, 0), 2: (2, 1)}


def test_items_estimate_of_an_empty_log(spark, scratch):
    spark.createDataFrame([], ENVELOPE).write.parquet(f"{scratch}/item_messages.parquet")
    assert [tuple(r) for r in lj.approx_distinct_items(spark, scratch).collect()] == [(None, 0)]


def test_repairs_of_empty_tables_give_no_rows(spark, empty_items):
    spark.createDataFrame([], ENVELOPE).write.parquet(f"{empty_items}/item_messages.parquet")
    spark.createDataFrame([], ITEM_SPEC.schema).write.parquet(f"{empty_items}/item_sink.parquet")
    commits = "consumer_group string, topic string, partition int, committed_offset long, committed_at timestamp, metadata string"
    spark.createDataFrame([], commits).write.parquet(f"{empty_items}/offset_commits.parquet")
    jobs = [log_repair.rekey_log, log_repair.republish_rejected_items, log_repair.expire_log, log_repair.remove_deleted_items]
    jobs += [log_repair.item_field_changes, consumer_jobs.consumption_delay, lj.field_type_drift, lj.database_key_collisions]
    assert [job.__name__ for job in jobs if job(spark, empty_items).count()] == []


def test_numbers_at_their_limits(spark):
    # Made-up messages with numbers that hardly fit, or do not.
    cases = {
        '{"itemId": "A", "packQty": 1234567890123456789012345}': ("decimal out of range: pack_qty", ["pack_qty"]),
        '{"itemId": "A", "packQty": "1234567890123456789012345", "vatRate": 100}': (
            "decimal out of range: pack_qty, vat_rate",
            ["pack_qty", "vat_rate"],
        ),
        '{"itemId": "A", "packQty": 12345678901234.5}': (None, []),
        '{"itemId": "A", "packQty": "many"}': ("not a well-formed JSON object", None),
        '{"itemId": "A", "packQty": 1234567890123456789012345, "vatRate": "x"}': ("not a well-formed JSON object", None),
        '{"itemId": "A", "packQty": 1234567890123456789012345': ("not a well-formed JSON object", None),
        '{"itemId": "A", "itemLevel": 7.00000000004}': ("wrong type: item_level", None),
        '{"itemId": "A", "itemLevel": 7.0}': (None, []),
        '{"itemId": "A", "itemLevel": "1e2"}': (None, []),
        '{"itemId": "A", "extractSeqNo": "9007199254740993.0"}': (None, []),
    }
    log = spark.createDataFrame(envelope_rows(list(cases)), ENVELOPE)
    decoded = decode_messages(log).orderBy("offset").collect()
    got = {r["value_text"]: (r["error"], r["violations"]) for r in decoded}
    assert got == cases
    assert [json.loads(r["value_text"])["itemId"] for r in decoded if r["accepted"]] == ["A"] * 4
    assert decoded[-1]["extract_seq_no"] == 9007199254740993
