"""Physical plans of the jobs: JVM-only expressions, one parse per message,
pruned and filtered scans, and no task that has to see a whole table."""

import re

import pytest

from logbridge.plans import catalog_jobs as cj
from logbridge.plans import consumer_jobs as kj
from logbridge.plans import log_jobs as lj
from logbridge.plans import log_repair as lr
from logbridge.plans import replication as rj

JOBS = {
    "message_counts_by_item": lj.message_counts_by_item,
    "cross_partition_items": lj.cross_partition_items,
    "approx_distinct_items": lj.approx_distinct_items,
    "message_size_quantiles": lj.message_size_quantiles,
    "partition_offsets": lj.partition_offsets,
    "offset_gaps": lj.offset_gaps,
    "late_messages": lj.late_messages,
    "duplicate_deliveries": lj.duplicate_deliveries,
    "messages_by_tag": lj.messages_by_tag,
    "key_body_mismatch": lj.key_body_mismatch,
    "reject_report": lj.reject_report,
    "unknown_field_report": lj.unknown_field_report,
    "field_presence_profile": lj.field_presence_profile,
    "check_constraints": lj.check_constraints,
    "latest_item_state": rj.latest_item_state,
    "item_change_history": rj.item_change_history,
    "stale_winner_report": rj.stale_winner_report,
    "sink_drift_report": rj.sink_drift_report,
    "committed_positions": kj.committed_positions,
    "consumer_lag": kj.consumer_lag,
    "consumer_replay_cost": kj.consumer_replay_cost,
    "commit_activity": kj.commit_activity,
    "count_consumed": kj.count_consumed,
    "column_profile": cj.column_profile,
    "reconcile_source_sink": cj.reconcile_source_sink,
    "items_by_hierarchy": cj.items_by_hierarchy,
    "hierarchy_consistency": cj.hierarchy_consistency,
    "similar_item_descriptions": cj.similar_item_descriptions,
    "partition_load_report": lj.partition_load_report,
    "reject_reasons_by_field": lj.reject_reasons_by_field,
    "item_id_spellings": lj.item_id_spellings,
    "duplicate_deliveries_two_phase": lj.duplicate_deliveries,
}

def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", sorted(JOBS))
def test_plan(spark, sf001, name):
    plan = plan_of(JOBS[name](spark, sf001))
    for python_node in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas"):
        assert python_node not in plan
    assert plan.count("Generate explode(array(from_json(") <= 1
    for cols in re.findall(r"FileScan parquet [^\[]*\[([^\]]*)\]", plan):
        assert len(cols.split(",")) <= 88


def test_log_scans_push_the_topic_filter_and_prune_columns(spark, sf001):
    plan = plan_of(lj.reject_report(spark, sf001))
    assert "EqualTo(topic,item_topic)" in plan
    scan = re.search(r"FileScan parquet [^\[]*\[([^\]]*)\]", plan).group(1)
    assert "key" not in scan and "timestampType" not in scan


def test_only_small_logs_are_spread_and_start_tables_are_broadcast(spark, sf001):
    cores = spark.sparkContext.defaultParallelism
    assert lj.item_log(spark, sf001).rdd.getNumPartitions() == cores
    spark.conf.set("spark.sql.files.maxPartitionBytes", "64k")
    spark.conf.set("spark.sql.files.openCostInBytes", "1k")
    try:
        assert "Exchange" not in plan_of(lj.item_log(spark, sf001))
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
        spark.conf.unset("spark.sql.files.openCostInBytes")
    for job in (kj.consumer_lag, kj.consumer_replay_cost, lj.replay_from_time):
        assert "BroadcastHashJoin [topic" in plan_of(job(spark, sf001)) or "BroadcastHashJoin [partition" in plan_of(job(spark, sf001))


@pytest.mark.parametrize("job", [rj.export_path_differences, cj.roundtrip_check, cj.similar_item_descriptions])
def test_joins_of_whole_item_tables_broadcast_nothing(spark, sf001, job):
    assert "BroadcastExchange" not in plan_of(job(spark, sf001))


def test_republished_messages_are_not_broadcast(spark, sf001, monkeypatch):
    plans = []
    listed = lr._listed
    monkeypatch.setattr(lr, "_listed", lambda df, path: plans.append(plan_of(df)) or listed(df, path))
    lr.republish_rejected_items(spark, sf001)
    assert len(plans) == 1 and "BroadcastExchange" not in plans[0]
