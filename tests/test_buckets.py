"""Tables stored in buckets: merges that do not move the table."""

import re

import pytest
from pyspark.sql import functions as F

from logbridge.operators.merge import upsert_by_position
from logbridge.plans import replication
from logbridge.sources.buckets import merge_buckets, open_buckets, write_buckets
from logbridge.spec import ITEM_SPEC



def rows(spark, values):
    """(id, value, offset) of one log partition; no offset for rows of unknown origin."""
    made = spark.createDataFrame(values, "id string, v int, o bigint")
    known = F.col("o").isNotNull()
    return made.select(
        "id",
        F.col("v").alias("odd name"),
        F.when(known, "t").alias("_src_topic"),
        F.when(known, 0).alias("_src_partition"),
        F.col("o").alias("_src_offset"),
        F.when(known, F.timestamp_seconds("o")).alias("_src_timestamp"),
    )


def held(table):
    return {r["id"]: (r["odd name"], r["_src_offset"]) for r in table.collect()}


@pytest.fixture()
def no_broadcast(spark):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_merge_shuffles_only_the_changes(spark, scratch, no_broadcast):
    table = write_buckets(rows(spark, [(f"i{i}", i, None) for i in range(50)]), f"{scratch}/a", "id", 3)
    changes = rows(spark, [("i1", -1, 5), ("new", -2, 6)])
    plan = upsert_by_position(table, changes.repartition(3, "id"), "id")._jdf.queryExecution().executedPlan().toString()
    assert len(re.findall(r"Exchange hashpartitioning", plan)) == 1
    assert "Bucketed: true" in plan
    merged = merge_buckets(table, changes, f"{scratch}/b", "id", 3)
    want = {f"i{i}": (i, None) for i in range(50)} | {"i1": (-1, 5), "new": (-2, 6)}
    assert held(merged) == want
    # A bucket is one file, written by the task that merged it.
    assert len(merged.inputFiles()) == 3
    # An earlier message that comes late changes nothing, nor does a repeated one.
    again = merge_buckets(merged, rows(spark, [("i1", -9, 4), ("new", -2, 6)]), f"{scratch}/c", "id", 3)
    assert held(again) == want
    assert held(table)["i1"] == (1, None)


def test_stored_buckets_open_again_and_are_never_overwritten(spark, scratch, no_broadcast):
    path = f"{scratch}/it's here"
    written = write_buckets(rows(spark, [("a", 1, 1), ("b", 2, None)]), path, "id", 2)
    opened = open_buckets(spark, path, written.schema, "id", 2)
    assert opened.schema == written.schema
    assert held(opened) == {"a": (1, 1), "b": (2, None)}
    assert "Exchange" not in opened.groupBy("id").count()._jdf.queryExecution().executedPlan().toString()
    with pytest.raises(FileExistsError):
        write_buckets(written, path, "id", 2)
    empty = write_buckets(written.limit(0), f"{scratch}/empty", "id", 2)
    assert held(merge_buckets(empty, written, f"{scratch}/full", "id", 2)) == held(written)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_bucketed_sink_equals_the_ingested_one(spark, data_root, folder):
    data = f"{data_root}/{folder}"
    merged = replication.merge_log_into_buckets(spark, data, buckets=4).select(*ITEM_SPEC.names)
    ingested = replication.ingest_stream(spark, data)
    assert merged.exceptAll(ingested).count() == 0
    assert ingested.exceptAll(merged).count() == 0
