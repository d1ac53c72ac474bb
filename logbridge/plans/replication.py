"""Replication jobs: table to messages, messages to table, and the state a log implies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.codec import conformed_columns, dense_json, sparse_json
from ..functions.timestamps import to_iso_text
from ..operators import log_stats
from ..operators.cleanse import conform_rows, fill_all, fill_defaults
from ..operators.decode import decode_messages
from ..operators.merge import POSITION, change_history, stale_winners
from ..operators.ordering import halves_boundary
from ..sources.buckets import merge_buckets, write_buckets
from ..sources.log_folder import path_exists, publish, read_log_folder
from ..sources.tables import distinct_positions, table_path
from ..spec import CURRENT_TIME, GENERATED_ID, ITEM_SPEC
from ..storage import new_run_dir
from ..operators.merge import upsert_by_position
from ..streaming.ingest import current_table, empty_position, latest_changes, start_ingest
from .catalog_jobs import TAGS, item_sink, item_source
from .consumer_jobs import group_messages
from .log_jobs import DEFAULT_NOW, TOPIC, decoded_log

LOG_PARTITIONS = 3


def snapshot_messages(source: DataFrame) -> DataFrame:
    """Dense, unkeyed messages of record rows: item_id, key (null) and value."""
    conformed = conform_rows(source, ITEM_SPEC)
    return conformed.select("item_id", F.lit(None).cast("binary").alias("key"), dense_json(ITEM_SPEC).alias("value"))


def routed_messages(source: DataFrame, tags=TAGS) -> DataFrame:
    """Keyed sparse messages: first half by item_id (which is unique) tagged ``tags[0]``, the rest ``tags[1]``."""
    keyed = source.filter(F.col("item_id").isNotNull())
    last = halves_boundary(keyed, "item_id")
    rows = keyed.select(*conformed_columns(ITEM_SPEC, zero_fill=False))
    return rows.withColumn("tag", F.when(F.col("item_id") <= F.lit(last), tags[0]).otherwise(tags[1])).select(
        "item_id",
        "tag",
        F.concat(F.col("tag"), F.lit("_"), F.col("item_id")).alias("key"),
        sparse_json(ITEM_SPEC).alias("value"),
    )


def write_messages(messages: DataFrame, log_dir: str, keyed: bool) -> int:
    """Append messages to a log folder, keyed ones in item_id order; returns the number of rows written."""
    return publish(messages, log_dir, TOPIC, order="item_id" if keyed else None, partitions=LOG_PARTITIONS)


def _read_back(spark: SparkSession, log_dir: str) -> DataFrame:
    log = read_log_folder(spark, log_dir)
    return log.withColumn("_text", F.col("value").cast("string"))


def export_snapshot(spark: SparkSession, data_dir: str, log_dir: str | None = None) -> DataFrame:
    """Export every source row as a dense unkeyed message into a log folder; returns the
    written messages as read back (item_id, key, value)."""
    out = log_dir or new_run_dir(spark, "snapshot-log")
    write_messages(snapshot_messages(item_source(spark, data_dir)), out, keyed=False)
    back = _read_back(spark, out)
    return back.select(F.get_json_object("_text", "$.itemId").alias("item_id"), "key", F.col("_text").alias("value"))


def publish_unkeyed(spark: SparkSession, data_dir: str, log_dir: str | None = None) -> DataFrame:
    """Append the dense snapshot messages to a new log folder and return the folder's rows."""
    out = log_dir or new_run_dir(spark, "unkeyed-log")
    write_messages(snapshot_messages(item_source(spark, data_dir)), out, keyed=False)
    return _read_back(spark, out).select("key", F.col("_text").alias("value"), "topic", "partition", "offset", "timestamp")


def export_routed(spark: SparkSession, data_dir: str, log_dir: str | None = None) -> DataFrame:
    """Publish source rows as tagged, keyed sparse messages; returns item_id, tag, key and value
    of the written messages."""
    out = log_dir or new_run_dir(spark, "routed-log")
    write_messages(routed_messages(item_source(spark, data_dir)).select("item_id", "key", "value"), out, keyed=True)
    back = _read_back(spark, out)
    kt = F.col("key").cast("string")
    return back.select(
        log_stats.key_item(kt, TAGS[::-1]).alias("item_id"),
        log_stats.key_tag(kt, TAGS[::-1]).alias("tag"),
        kt.alias("key"),
        F.col("_text").alias("value"),
    )


def publish_keyed(spark: SparkSession, data_dir: str, log_dir: str | None = None) -> DataFrame:
    """Append the tagged, keyed messages to a new log folder and return the folder's rows."""
    out = log_dir or new_run_dir(spark, "keyed-log")
    write_messages(routed_messages(item_source(spark, data_dir)).select("item_id", "key", "value"), out, keyed=True)
    back = _read_back(spark, out)
    return back.select(
        F.col("key").cast("string").alias("key"), F.col("_text").alias("value"), "topic", "partition", "offset", "timestamp"
    )


def export_changed_since(
    spark: SparkSession,
    data_dir: str,
    since: str = "2024-01-01T00:00:00",
    log_dir: str | None = None,
    state_dir: str | None = None,
) -> DataFrame:
    """Export as dense messages only rows updated after the stored high-water mark
    (``since`` on the first run), then store the new mark: the greatest exported update time.

    Returns item_id and value of the rows exported by this run.
    """
    run = new_run_dir(spark, "changed-since")
    out = log_dir or f"{run}/log"
    state = state_dir or f"{run}/state"
    mark = F.lit(since).cast("timestamp_ntz")
    # The mark travels as text: Python's time zone has no part in it.
    if path_exists(spark, state):
        marks = spark.read.schema("high_water_mark timestamp_ntz").parquet(state)
        stored = marks.agg(F.max("high_water_mark").cast("string").alias("m")).first()["m"]
        if stored is not None:
            mark = F.lit(stored).cast("timestamp_ntz")
    src = item_source(spark, data_dir)
    changed = src.filter(F.col("last_update_dte") > mark)
    msgs = snapshot_messages(changed)
    write_messages(msgs, out, keyed=False)
    # Stored only after the write: a failed write leaves the old mark in place.
    new_mark = changed.agg(F.max("last_update_dte").cast("string")).first()[0]
    if new_mark is not None:
        row = spark.createDataFrame([(new_mark,)], "high_water_mark string")
        row.select(F.col("high_water_mark").cast("timestamp_ntz")).write.mode("append").parquet(state)
    return msgs.select("item_id", "value")


def ingest_log(
    spark: SparkSession,
    log_path: str,
    target_dir: str,
    initial_target: DataFrame | None,
    now=DEFAULT_NOW,
    topic: str | None = TOPIC,
) -> DataFrame:
    """Run the ingest over everything in a log folder once (available-now) and return the target."""
    q = start_ingest(
        spark,
        log_path,
        f"{target_dir}/table",
        f"{target_dir}/checkpoint",
        f"{target_dir}/quarantine",
        ITEM_SPEC,
        now,
        initial_target,
        topic,
        available_now=True,
    )
    q.awaitTermination()
    table = current_table(spark, f"{target_dir}/table", ITEM_SPEC)
    if table is None:
        return initial_target if initial_target is not None else spark.createDataFrame([], ITEM_SPEC.schema)
    return table


def ingest_stream(spark: SparkSession, data_dir: str, now: str = DEFAULT_NOW) -> DataFrame:
    """Stream the landed log into the sink table: decode, quarantine rejects, fill defaults
    and upsert the latest version of each item. Returns the resulting table."""
    run = new_run_dir(spark, "ingest")
    return ingest_log(spark, table_path(data_dir, "item_messages"), run, item_sink(spark, data_dir), now)


def replicate_table(spark: SparkSession, data_dir: str, now: str = DEFAULT_NOW) -> DataFrame:
    """Copy the source table into the existing sink through a log: snapshot export,
    then ingest of those messages. Returns the resulting sink table."""
    run = new_run_dir(spark, "replicate")
    write_messages(snapshot_messages(item_source(spark, data_dir)), f"{run}/log", keyed=False)
    return ingest_log(spark, f"{run}/log", f"{run}/target", item_sink(spark, data_dir), now)


def rows_to_store(source: DataFrame) -> DataFrame:
    """What ingest would store for source rows, ids and times that it would generate left null, with each row's message."""
    rows = conform_rows(source, ITEM_SPEC).withColumn("value", dense_json(ITEM_SPEC))
    return fill_defaults(rows, ITEM_SPEC)


def sink_repairs(wanted: DataFrame, sink: DataFrame) -> DataFrame:
    """The rows of ``wanted`` that the sink lacks or holds with other values: item id, reason, differing columns, message.

    Where ingest would generate an id or time, any value in the sink is right.
    """
    held = sink.select(
        F.col("item_id"), F.lit(True).alias("_held"), *[F.col(f.name).alias(f"_s_{f.name}") for f in ITEM_SPEC.non_key]
    )

    def differs(f):
        want, have = F.col(f.name), F.col(f"_s_{f.name}")
        if f.default in (GENERATED_ID, CURRENT_TIME):
            return F.when(want.isNull(), have.isNull()).otherwise(~want.eqNullSafe(have))
        return ~want.eqNullSafe(have)

    n = sum((differs(f).cast("int") for f in ITEM_SPEC.non_key), F.lit(0))
    return (
        wanted.join(held, "item_id", "left")
        .select(
            "item_id",
            F.when(F.col("_held").isNull(), "missing").otherwise("different").alias("reason"),
            F.when(F.col("_held"), n).alias("differing"),
            "value",
        )
        .filter((F.col("reason") == "missing") | (F.col("differing") > 0))
    )


def repair_sink(spark: SparkSession, data_dir: str, log_dir: str | None = None) -> DataFrame:
    """Publish again the source items that the sink lacks or holds with other values, and list them.

    Items found only in the sink are left alone.
    """
    out = log_dir or new_run_dir(spark, "repair-log")
    repairs = sink_repairs(rows_to_store(item_source(spark, data_dir)), item_sink(spark, data_dir))
    # Stored first, so that what is listed is what is published.
    listed = f"{out}-items"
    repairs.write.parquet(listed)
    repairs = spark.read.schema("item_id string, reason string, differing int, value string").parquet(listed)
    write_messages(repairs.withColumn("key", F.lit(None).cast("binary")), out, keyed=False)
    return repairs


def _state_from(decoded: DataFrame, now) -> DataFrame:
    # Rows landed twice are identical and pick the same winner: no de-duplication needed.
    accepted = decoded.filter("accepted").select(*POSITION, "timestamp", *ITEM_SPEC.names)
    changes = latest_changes(accepted, ITEM_SPEC, now)
    return changes.select(
        *ITEM_SPEC.names,
        F.col("_src_partition").alias("partition"),
        F.col("_src_offset").alias("offset"),
        F.col("_src_timestamp").alias("timestamp"),
    )


def latest_item_state(spark: SparkSession, data_dir: str, now: str = DEFAULT_NOW) -> DataFrame:
    """Current state of every item from the log alone: its winning accepted message with
    defaults, generated ids and times filled, plus the winner's partition, offset and timestamp."""
    return _state_from(decoded_log(spark, data_dir), now)


def merge_log_into_buckets(
    spark: SparkSession, data_dir: str, now: str = DEFAULT_NOW, buckets: int = 16, table_dir: str | None = None
) -> DataFrame:
    """Bring the sink, stored in buckets by item id, up to date with the log; returns the new version of the table.

    Only the log's winning messages are shuffled, not the table. Each row keeps the
    position of the message it came from (null for rows that no message replaced), so
    the next merge can continue from it.
    """
    out = table_dir or new_run_dir(spark, "bucketed-sink")
    table = write_buckets(empty_position(item_sink(spark, data_dir)), f"{out}/before", "item_id", buckets)
    accepted = decoded_log(spark, data_dir).filter("accepted").select(*POSITION, "timestamp", *ITEM_SPEC.names)
    return merge_buckets(table, latest_changes(accepted, ITEM_SPEC, now), f"{out}/merged", "item_id", buckets)


def item_state_as_of(
    spark: SparkSession, data_dir: str, as_of: str = "2026-02-15T00:00:00Z", now: str = DEFAULT_NOW
) -> DataFrame:
    """State of every item as it stood at ``as_of``, from the messages produced up to then."""
    d = decoded_log(spark, data_dir).filter(F.col("timestamp") <= F.lit(as_of).cast("timestamp"))
    return _state_from(d, now)


def item_change_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Version history of each item from its accepted messages, with validity intervals."""
    d = decoded_log(spark, data_dir).filter(F.col("accepted") & F.col("item_id").isNotNull())
    rows = distinct_positions(d.select(*POSITION, "timestamp", "item_id", "short_dsc", "status", "last_update_dte"))
    hist = change_history(rows, "item_id")
    return hist.select(
        "item_id",
        F.col("version").cast("int").alias("version"),
        "partition",
        "offset",
        "valid_from",
        "valid_to",
        "short_dsc",
        "status",
        "last_update_dte",
    )


def stale_winner_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Items whose winning message carries an older update time than another accepted one."""
    d = decoded_log(spark, data_dir).filter(F.col("accepted") & F.col("item_id").isNotNull())
    return stale_winners(d.select(*POSITION, "timestamp", "item_id", "last_update_dte"), "item_id", "last_update_dte")


def sink_drift_report(spark: SparkSession, data_dir: str, now: str = DEFAULT_NOW) -> DataFrame:
    """Items in both the sink and the log's latest state, with how many columns differ."""
    state = latest_item_state(spark, data_dir, now).select(*ITEM_SPEC.names)
    sink = item_sink(spark, data_dir)
    cols = [f.name for f in ITEM_SPEC.non_key]
    s = sink.select("item_id", *[F.col(c).alias(f"_s_{c}") for c in cols])
    l_ = state.select("item_id", *[F.col(c).alias(f"_l_{c}") for c in cols])
    n = sum(((~F.col(f"_s_{c}").eqNullSafe(F.col(f"_l_{c}"))).cast("int") for c in cols), F.lit(0))
    return s.join(l_, "item_id").select("item_id", n.alias("differing"), (n > 0).alias("stale"))


def _stored_via(messages: DataFrame, now) -> DataFrame:
    decoded = decode_messages(messages, ITEM_SPEC).filter("accepted")
    return fill_all(decoded, ITEM_SPEC, now)


def export_path_differences(spark: SparkSession, data_dir: str, now: str = DEFAULT_NOW) -> DataFrame:
    """Where the snapshot export and the keyed export would store different values for the
    same source item (both ingested into an empty target with the same ``now``).

    Both paths give each item's message the same position, so ids generated for
    missing values agree and only real differences show.
    """
    src = item_source(spark, data_dir)

    def envelope(df: DataFrame) -> DataFrame:
        return df.select(
            F.col("item_id").alias("_src_id"),
            F.col("key").cast("binary").alias("key"),
            F.col("value").cast("binary").alias("value"),
            F.lit(TOPIC).alias("topic"),
            F.lit(0).alias("partition"),
            F.xxhash64("item_id").alias("offset"),
            F.lit(None).cast("timestamp").alias("timestamp"),
        )

    snap = _stored_via(envelope(snapshot_messages(src)), now)
    keyed = _stored_via(envelope(routed_messages(src).select("item_id", "key", "value")), now)

    def as_text(f, c):
        return to_iso_text(c) if f.kind == "timestamp" else c.cast("string")

    a = snap.select("_src_id", *[as_text(f, F.col(f.name)).alias(f"_a_{f.name}") for f in ITEM_SPEC.fields])
    b = keyed.select("_src_id", *[as_text(f, F.col(f.name)).alias(f"_b_{f.name}") for f in ITEM_SPEC.fields])
    diffs = F.array(
        *[
            F.when(
                ~F.col(f"_a_{f.name}").eqNullSafe(F.col(f"_b_{f.name}")),
                F.struct(
                    F.lit(f.name).alias("column_name"),
                    F.col(f"_a_{f.name}").alias("via_snapshot"),
                    F.col(f"_b_{f.name}").alias("via_keyed"),
                ),
            )
            for f in ITEM_SPEC.fields
        ]
    )
    # Merged, since decoded rows take far more room than their estimate says: a broadcast
    # would gather the whole table in one place.
    return (
        a.join(b.hint("merge"), "_src_id")
        .select(F.col("_src_id").alias("item_id"), F.explode(F.array_compact(diffs)).alias("d"))
        .select("item_id", "d.column_name", "d.via_snapshot", "d.via_keyed")
    )


def ingest_incremental(spark: SparkSession, data_dir: str, group: str = "item_group", now: str = DEFAULT_NOW) -> DataFrame:
    """Catch the sink up with the log: apply only messages at or after ``group``'s committed
    position, up to the current end, in one run; returns the resulting sink table.

    The group's new positions (end offset of each partition read) are written
    next to the table, after it.
    """
    run = new_run_dir(spark, f"catch-up-{group}")
    decoded = group_messages(spark, data_dir, group)
    accepted = distinct_positions(decoded.filter("accepted").select(*POSITION, "timestamp", *ITEM_SPEC.names))
    changes = latest_changes(accepted, ITEM_SPEC, now)
    sink = empty_position(item_sink(spark, data_dir))
    merged = upsert_by_position(sink, changes, "item_id")
    merged.write.parquet(f"{run}/table")
    ends = decoded.groupBy("topic", "partition").agg((F.max("offset") + 1).alias("committed_offset"))
    ends.select(
        F.lit(group).alias("consumer_group"),
        "topic",
        "partition",
        "committed_offset",
        F.current_timestamp().alias("committed_at"),
        F.lit("catch-up").alias("metadata"),
    ).write.mode("append").parquet(f"{run}/commits")
    return spark.read.parquet(f"{run}/table").select(*ITEM_SPEC.names)
