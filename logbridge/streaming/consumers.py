"""Streaming consumers of a message log.

A consumer group is a streaming query with its own checkpoint folder: the
checkpoint is the group's read position, so a restart resumes after the last
completed batch with no loss and no repeats, and two groups with separate
checkpoints each see every message. A group can also start from a committed
position taken from a commit history; after each batch's output the group's
new positions are appended to a commit folder in the same shape.

``listen`` runs continuously; ``drain`` (available-now trigger) reads up to
the end offsets seen when it starts, then stops.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ..functions.codec import utf8_text
from ..operators.decode import decode_messages, observe_flow
from ..sources.log_folder import path_exists, stream_log_folder
from ..sources.tables import POSITION, distinct_positions
from ..spec import ITEM_SPEC, RecordSpec
from ..storage import BASE, committed_versions, recent_versions, version_path
from .delivered import delivered_ranges, first_deliveries


#: Files in one micro-batch at most, so that a long log is read in bounded steps.
MAX_FILES = 1024


def consume(
    spark: SparkSession,
    log_path: str,
    group: str,
    out_dir: str,
    state_dir: str,
    project,
    starts: DataFrame | None = None,
    topic: str | None = None,
    available_now: bool = True,
    processing_time: str = "10 seconds",
    spec: RecordSpec = ITEM_SPEC,
):
    """Run consumer ``group`` over a log folder and append what ``project`` makes of each
    decoded batch to ``out_dir``; returns the StreamingQuery.

    ``starts`` (topic, partition, position) holds the group's committed start
    positions; messages before them are skipped. Batch output is written under
    its batch id, so a retried batch replaces its own output, and the group's
    new positions go to ``<state_dir>/commits`` after the output, once per batch
    and never below an earlier position.
    """
    stream = stream_log_folder(spark, log_path, MAX_FILES)
    if topic is not None:
        stream = stream.filter(F.col("topic") == topic)
    commit_dir, range_dir = f"{state_dir}/commits", f"{state_dir}/delivered"

    def each(batch: DataFrame, batch_id: int) -> None:
        b = batch
        if starts is not None:
            s = F.broadcast(starts.select("topic", "partition", "position"))
            b = b.join(s, ["topic", "partition"], "left").filter(
                F.col("position").isNull() | (F.col("offset") >= F.col("position"))
            ).drop("position")
        # Copies of a position landed in different batches are delivered once.
        with first_deliveries(b.select("key", "value", *POSITION, "timestamp"), range_dir, batch_id) as new:
            project(decode_messages(new, spec)).write.mode("overwrite").parquet(f"{out_dir}/batch={batch_id:012d}")
            now = _dt.datetime.now(_dt.timezone.utc)
            reached = new.groupBy("topic", "partition").agg((F.max("offset") + 1).alias("committed_offset"))
            earlier = delivered_ranges(spark, range_dir, batch_id)
            if earlier is not None:
                # A file that lands late must not move the position back.
                before = earlier.groupBy("topic", "partition").agg((F.max("last") + 1).alias("before"))
                reached = reached.join(before, ["topic", "partition"], "left").withColumn(
                    "committed_offset", F.greatest("committed_offset", "before")
                )
            reached.select(
                F.lit(group).alias("consumer_group"),
                "topic",
                "partition",
                "committed_offset",
                F.lit(now).cast("timestamp").alias("committed_at"),
                F.lit(f"batch {batch_id}").alias("metadata"),
            ).write.mode("overwrite").parquet(version_path(commit_dir, batch_id, "batch"))

    writer = stream.writeStream.foreachBatch(each).option("checkpointLocation", f"{state_dir}/checkpoint")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    return writer.start()


def listened_items(group: str):
    """Projection of the listener: group, item id as sent, partition and offset of each decodable message."""

    def project(decoded: DataFrame) -> DataFrame:
        return decoded.filter("decodable").select(
            F.lit(group).alias("consumer_group"), "item_id", "partition", "offset"
        )

    return project


def drained_items(decoded: DataFrame) -> DataFrame:
    """Projection of the drain: partition, offset, item id as sent and the value text."""
    return decoded.filter("decodable").select("partition", "offset", "item_id", F.col("value_text").alias("value"))


def replay(spark: SparkSession, log_path: str, out_dir: str, checkpoint_dir: str, topic: str | None = None):
    """Stream the whole log from its earliest offset into ``out_dir``: partition, offset and
    the value as text, keys dropped. Give each run a new checkpoint to replay everything."""
    stream = stream_log_folder(spark, log_path, MAX_FILES)
    if topic is not None:
        stream = stream.filter(F.col("topic") == topic)

    def each(batch: DataFrame, batch_id: int) -> None:
        with first_deliveries(batch.select(*POSITION, "value"), f"{checkpoint_dir}/delivered", batch_id) as new:
            rows = new.select("partition", "offset", utf8_text("value").alias("value"))
            rows.write.mode("overwrite").parquet(f"{out_dir}/batch={batch_id:012d}")

    return (
        stream.writeStream.foreachBatch(each)
        .option("checkpointLocation", f"{checkpoint_dir}/stream")
        .trigger(availableNow=True)
        .start()
    )


def land_decoded(
    spark: SparkSession,
    log_path: str,
    out_dir: str,
    checkpoint_dir: str,
    topic: str | None = None,
    spec: RecordSpec = ITEM_SPEC,
    available_now: bool = True,
):
    """Stream accepted messages, decoded to typed columns with their log position, into
    ``out_dir`` partitioned by message date (UTC).

    Positions already landed in the dates a batch touches are skipped, so copies
    and batch retries land once.
    """
    stream = stream_log_folder(spark, log_path, MAX_FILES)
    if topic is not None:
        stream = stream.filter(F.col("topic") == topic)

    def each(batch: DataFrame, batch_id: int) -> None:
        decoded = decode_messages(batch, spec).filter("accepted")
        rows = distinct_positions(
            decoded.select(
                *POSITION,
                "timestamp",
                *spec.names,
                F.to_date(F.col("timestamp")).alias("message_date"),
            )
        ).persist()
        try:
            if path_exists(spark, out_dir):
                # The dates of one batch: a short list, used to prune the landed folder.
                dates = [r[0] for r in rows.select("message_date").distinct().collect()]
                # The schema is given, so that a folder left empty by a failed first write can be read.
                landed = spark.read.schema("topic string, partition int, offset bigint, message_date date").parquet(out_dir)
                landed = landed.filter(F.col("message_date").isin(dates)).select(*POSITION)
                rows_new = rows.join(landed, POSITION, "left_anti")
            else:
                rows_new = rows
            # A few full files for each date, however many tasks and dates there are.
            rows_new.hint("rebalance", "message_date").write.mode("append").partitionBy("message_date").parquet(out_dir)
        finally:
            rows.unpersist()

    writer = stream.writeStream.foreachBatch(each).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def hourly_volume_query(
    spark: SparkSession,
    log_path: str,
    out_dir: str,
    checkpoint_dir: str,
    topic: str | None = None,
    spec: RecordSpec = ITEM_SPEC,
    available_now: bool = True,
):
    """Stream per-partition message and accepted counts in UTC hour windows of message time.

    No watermark: a late message still counts in its own hour. Landed copies
    are dropped by ``delivered.first_deliveries``, whose state is ranges of
    delivered offsets. Each batch's counts are added to the previous counts
    and written as a new version of ``out_dir`` (one row per hour and
    partition), so a retried batch rewrites its own version.
    """
    stream = stream_log_folder(spark, log_path, MAX_FILES)
    if topic is not None:
        stream = stream.filter(F.col("topic") == topic)

    def each(batch: DataFrame, batch_id: int) -> None:
        decoded = decode_messages(batch, spec).select(*POSITION, "timestamp", "accepted")
        with first_deliveries(decoded, f"{checkpoint_dir}/delivered", batch_id) as new:
            counts = new.groupBy(F.window("timestamp", "1 hour").start.alias("window_start"), "partition").agg(
                F.count(F.lit(1)).alias("messages"), F.count_if("accepted").alias("accepted")
            )
            earlier = recent_versions(spark, out_dir, batch_id)
            if earlier:
                counts = (
                    spark.read.parquet(earlier[-1])
                    .unionByName(counts)
                    .groupBy("window_start", "partition")
                    .agg(F.sum("messages").alias("messages"), F.sum("accepted").alias("accepted"))
                )
            # Each version holds all counts so far.
            counts.write.mode("overwrite").parquet(version_path(out_dir, batch_id, BASE))

    writer = stream.writeStream.foreachBatch(each).option("checkpointLocation", f"{checkpoint_dir}/stream")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def observed_flow(
    spark: SparkSession,
    log_path: str,
    out_dir: str,
    checkpoint_dir: str,
    topic: str | None = None,
    spec: RecordSpec = ITEM_SPEC,
    max_files_per_trigger: int = MAX_FILES,
) -> tuple[int, int]:
    """Pass the accepted messages of a log on to ``out_dir`` while counting received and
    accepted ones in the same run; returns both counts over all runs with this checkpoint.

    The counts are observed by the job that writes the messages, with no second
    read, and stored per batch, so none is lost or counted twice however many
    batches and restarts there are.
    """
    stream = stream_log_folder(spark, log_path, max_files_per_trigger)
    if topic is not None:
        stream = stream.filter(F.col("topic") == topic)
    count_dir = f"{checkpoint_dir}/counts"

    def each(batch: DataFrame, batch_id: int) -> None:
        seen = Observation()
        with first_deliveries(batch.select("key", "value", *POSITION, "timestamp"), f"{checkpoint_dir}/delivered", batch_id) as new:
            decoded = observe_flow(decode_messages(new, spec), seen)
            rows = decoded.filter("accepted").select(*POSITION, "timestamp", *spec.names)
            rows.write.mode("overwrite").parquet(version_path(out_dir, batch_id, "batch"))
        counts = spark.createDataFrame([(seen.get["received"], seen.get["accepted"])], "received long, accepted long")
        counts.write.mode("overwrite").parquet(version_path(count_dir, batch_id, "batch"))

    writer = stream.writeStream.foreachBatch(each).option("checkpointLocation", f"{checkpoint_dir}/stream")
    writer.trigger(availableNow=True).start().awaitTermination()
    paths = [version_path(count_dir, v, "batch") for v in committed_versions(spark, count_dir, "batch")]
    if not paths:
        return 0, 0
    total = spark.read.parquet(*paths).agg(F.sum("received"), F.sum("accepted")).first()
    return int(total[0]), int(total[1])
