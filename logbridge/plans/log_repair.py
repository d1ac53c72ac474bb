"""Jobs that mend what a log does to its items (lost columns, undefined order, rejected news),
and that clear out what neither log nor sink needs any more.

Each writes to new folders (those named, or some in the session's shared folder)
and leaves its input as it is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.codec import dense_json
from ..operators import item_messages as ops
from ..operators.cleanse import fill_defaults
from ..operators.commits import group_start_positions
from ..operators.decode import decode_messages
from ..operators.merge import POSITION, marked_deleted
from ..sources.log_folder import read_log_folder
from ..sources.tables import distinct_positions
from ..spec import CURRENT_TIME, GENERATED_ID, ITEM_SPEC
from ..storage import new_run_dir
from .catalog_jobs import item_sink, item_source
from .consumer_jobs import log_positions, offset_commits
from .log_jobs import TOPIC, decoded_log, decoded_once_each, item_log
from .replication import LOG_PARTITIONS, rows_to_store, sink_repairs, snapshot_messages, write_messages


def _listed(df: DataFrame, path: str) -> DataFrame:
    """Written and read back, so that what is listed is what is published."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def merge_partial_updates(spark: SparkSession, data_dir: str, log_dir: str | None = None) -> DataFrame:
    """Publish one complete message per item, in which partial updates lie over the item's earlier
    values. Ingesting it no longer resets the columns that an update left out."""
    out = log_dir or new_run_dir(spark, "merged-log")
    rows = ops.merged_updates(item_log(spark, data_dir))
    merged = _listed(rows.select("item_id", dense_json(ITEM_SPEC).alias("value")), f"{out}-items")
    write_messages(merged.withColumn("key", F.lit(None).cast("binary")), out, keyed=False)
    return merged


def rekey_log(
    spark: SparkSession, data_dir: str, log_dir: str | None = None, partitions: int = LOG_PARTITIONS
) -> DataFrame:
    """Rewrite the accepted messages keyed by item id, so that all messages of an item share a
    partition and their order is defined; list each with its old and new position.

    Rejected messages go to ``<log_dir>-rejected``, the positions to
    ``<log_dir>-positions``, where consumer groups can look up theirs.
    """
    out = log_dir or new_run_dir(spark, "rekeyed-log")
    rejected = ~F.col("accepted")
    # Whole messages are kept only of rejects; the others are numbered by narrow rows.
    kept = [F.when(rejected, F.col(c)).alias(name) for c, name in (("key", "key"), ("value_text", "value"), ("error", "error"))]
    read = distinct_positions(decoded_log(spark, data_dir).select(*POSITION, "timestamp", "accepted", "item_id", *kept))
    read = _listed(read, f"{out}-read")
    read.filter(rejected).select(*POSITION, "key", "value", "timestamp", "error").write.parquet(f"{out}-rejected")

    moved = _listed(ops.positions_by_key(read.filter("accepted"), partitions), f"{out}-positions")
    log = distinct_positions(item_log(spark, data_dir)).join(moved, POSITION)
    log.select(
        F.col("item_id").cast("binary").alias("key"),
        "value",
        "topic",
        F.col("new_partition").alias("partition"),
        F.col("new_offset").alias("offset"),
        "timestamp",
        "timestampType",
    ).write.parquet(out)
    old = moved.select(
        F.col("partition").alias("source_partition"),
        F.col("offset").alias("source_offset"),
        F.col("new_partition").alias("partition"),
        F.col("new_offset").alias("offset"),
    )
    return read_log_folder(spark, out).join(old, ["partition", "offset"]).select(
        "source_partition", "source_offset", F.col("key").cast("string").alias("key"), "value", "timestamp", "partition", "offset"
    )


def republish_rejected_items(spark: SparkSession, data_dir: str, log_dir: str | None = None) -> DataFrame:
    """Publish again from the source the items whose newest message was rejected, so that the sink
    does not stay on an older version. Items that the source lacks are listed without a value."""
    out = log_dir or new_run_dir(spark, "republished-log")
    newest = ops.newest_messages(decoded_log(spark, data_dir))
    stuck = newest.filter(~F.col("accepted")).select("item_id", "partition", "offset")
    fresh = snapshot_messages(item_source(spark, data_dir)).select("item_id", "value")
    # Merged, since messages take far more room than their estimate says: a broadcast would
    # gather the message of every source item in one place.
    listed = _listed(stuck.join(fresh.hint("merge"), "item_id", "left"), f"{out}-items")
    again = listed.filter("value is not null").select("item_id", F.lit(None).cast("binary").alias("key"), "value")
    write_messages(again, out, keyed=False)
    return listed


def expire_log(spark: SparkSession, data_dir: str, log_dir: str | None = None) -> DataFrame:
    """Shrink the log: archive messages that every consumer group has read and no item's current
    state needs, write the rest as a new log, and list the expired positions.

    The archive is ``<log_dir>-archive``.
    """
    out = log_dir or new_run_dir(spark, "kept-log")
    read = distinct_positions(decoded_log(spark, data_dir).select(*POSITION, "timestamp", "accepted", "item_id"))
    commits = offset_commits(spark, data_dir).filter(F.col("topic") == TOPIC)
    expired = _listed(ops.expired_positions(_listed(read, f"{out}-read"), commits), f"{out}-expired")
    log = distinct_positions(item_log(spark, data_dir))
    log.join(expired, POSITION, "left_semi").write.parquet(f"{out}-archive")
    log.join(expired, POSITION, "left_anti").write.parquet(out)
    return expired.select("partition", "offset", "timestamp")


def remove_deleted_items(spark: SparkSession, data_dir: str, table_dir: str | None = None) -> DataFrame:
    """Remove from the sink the items that the source no longer has, and list them with whether a
    replay of the log would create them again.

    The sink is written once, split into ``removed=false`` (the new table) and
    ``removed=true`` (the archive) under ``table_dir``.
    """
    out = table_dir or new_run_dir(spark, "cleared-sink")
    marked_deleted(item_sink(spark, data_dir), item_source(spark, data_dir)).write.partitionBy("removed").parquet(out)
    split = spark.read.schema(f"{ITEM_SPEC.ddl}, removed boolean").parquet(out)
    named = decoded_log(spark, data_dir).filter(F.col("accepted") & F.col("item_id").isNotNull())
    named = named.select("item_id").distinct().withColumn("_named", F.lit(True))
    gone = split.filter("removed").select("item_id").join(named, "item_id", "left")
    return gone.select("item_id", F.col("_named").isNotNull().alias("returns_on_replay"))


def item_field_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored value that a later message of the item replaced, telling edits from values lost
    because an update left the field out."""
    return ops.field_changes(decoded_once_each(spark, data_dir))


def trace_sink_differences(spark: SparkSession, data_dir: str, group: str = "item_group") -> DataFrame:
    """Show where replication stopped for every source item that the sink lacks or holds differently.

    Each comes with its newest message: none means that it was never sent; else
    it was rejected, not yet consumed by ``group``, outdated (it does not match
    the source) or, if none of these, not applied.
    """
    wanted = rows_to_store(item_source(spark, data_dir))
    broken = sink_repairs(wanted, item_sink(spark, data_dir)).select("item_id", "reason")
    traced = broken.join(ops.newest_messages(decoded_log(spark, data_dir)), "item_id", "left")
    traced = _listed(traced, new_run_dir(spark, "traced-items"))

    # Only the newest messages are decoded in full.
    newest = distinct_positions(item_log(spark, data_dir)).join(traced.filter("accepted").select(*POSITION), POSITION, "left_semi")
    sent = fill_defaults(decode_messages(newest, ITEM_SPEC).filter("accepted"), ITEM_SPEC)
    sent = sent.select("item_id", *[F.col(f.name).alias(f"_m_{f.name}") for f in ITEM_SPEC.non_key])
    matches = F.lit(True)
    for f in ITEM_SPEC.non_key:
        same = F.col(f.name).eqNullSafe(F.col(f"_m_{f.name}"))
        generated = f.default in (GENERATED_ID, CURRENT_TIME)
        matches = matches & (F.col(f.name).isNull() | same if generated else same)
    compared = wanted.join(sent, "item_id").select("item_id", matches.alias("matches_source"))

    commits = offset_commits(spark, data_dir).filter(F.col("topic") == TOPIC)
    starts = group_start_positions(commits, log_positions(spark, data_dir), group).select("topic", "partition", "position")
    return (
        traced.join(compared, "item_id", "left")
        .join(starts, ["topic", "partition"], "left")
        .select("item_id", "reason", "partition", "offset", "accepted", (F.col("offset") < F.col("position")).alias("consumed"), "matches_source")
    )
