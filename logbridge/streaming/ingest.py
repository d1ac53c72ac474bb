"""Continuous ingest: message log to a current-state table.

One streaming query reads the log; every micro-batch is decoded, split into
accepted messages and rejects (written to a quarantine folder) and reduced to
its newest message per key and log partition, which is filled with defaults and
written as the batch's own folder ``v=<batch>`` of the target. A batch costs what
it holds, whatever the size of the table; a retried batch rewrites its folder.

The table is worked out when it is read: per key and partition the highest
offset over all batches, then the latest timestamp among the partitions. Both
are the same however the log was cut into batches and however often it was
replayed. Every so many batches the ingest folds those so far into one folder
that readers start from (``compact``), so reading stays flat. Generated ids derive from the log position, so a replay regenerates
the same ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.cleanse import fill_defaults, fill_ids, fill_times
from ..operators.decode import decode_messages
from ..operators.merge import STORED_POSITION, latest_rows, newest_per_partition
from ..sources.log_folder import stream_log_folder
from ..sources.tables import POSITION, distinct_positions
from ..spec import ITEM_SPEC, RecordSpec
from ..storage import BASE, FOLD_EVERY, recent_versions, version_path


def with_stored_position(df: DataFrame) -> DataFrame:
    """Keep the message position under the stored-position names."""
    return df.withColumns(
        {
            "_src_topic": F.col("topic"),
            "_src_partition": F.col("partition"),
            "_src_offset": F.col("offset"),
            "_src_timestamp": F.col("timestamp"),
        }
    )


def empty_position(df: DataFrame) -> DataFrame:
    """Rows of unknown origin: null stored position."""
    return df.withColumns(
        {
            "_src_topic": F.lit(None).cast("string"),
            "_src_partition": F.lit(None).cast("int"),
            "_src_offset": F.lit(None).cast("bigint"),
            "_src_timestamp": F.lit(None).cast("timestamp"),
        }
    )


def _filled(accepted: DataFrame, reduce, spec: RecordSpec, now) -> DataFrame:
    # Ids come first, since they are the key; only rows that stay get the other defaults.
    rows = reduce(fill_ids(accepted, spec), spec.key[0])
    return with_stored_position(fill_times(fill_defaults(rows, spec), spec, now)).select(*spec.names, *STORED_POSITION)


def latest_changes(accepted: DataFrame, spec: RecordSpec = ITEM_SPEC, now=None) -> DataFrame:
    """Accepted messages reduced to the filled latest row per key."""
    return _filled(accepted, latest_rows, spec, now)


#: What a task decodes of a batch, in bytes of messages and the rows they become.
TASK_BYTES = 32 << 20
#: Room that a decoded row takes besides its message's own bytes.
ROW_BYTES = 1 << 10


def _tasks(batch: DataFrame) -> int:
    """Tasks to decode a batch with: one per core, and more once they would hold over ``TASK_BYTES`` each."""
    size = F.sum(F.coalesce(F.octet_length("value"), F.lit(0)) + F.lit(ROW_BYTES).cast("bigint"))
    held = batch.agg(size.alias("size")).first()["size"] or 0
    return max(batch.sparkSession.sparkContext.defaultParallelism, -(-held // TASK_BYTES))


def apply_batch(
    batch: DataFrame,
    batch_id: int,
    target_dir: str,
    quarantine_dir: str,
    spec: RecordSpec = ITEM_SPEC,
    now=None,
    topic: str | None = None,
) -> None:
    """Write one batch of envelope rows to the target folder as its newest rows per key and partition."""
    spark = batch.sparkSession
    if topic is not None:
        batch = batch.filter(F.col("topic") == topic)
    # Copies are collapsed on the raw envelope (narrower than the decoded row).
    # Hashing on the position is the de-duplication's own shuffle, and it spreads
    # the decode over all cores, in parts whose size does not follow the batch's.
    decoded = decode_messages(distinct_positions(batch.repartition(_tasks(batch), *POSITION)), spec).persist()
    try:
        rejects = decoded.filter(~F.col("accepted")).select(
            "key", F.col("value_text").alias("value"), "topic", "partition", "offset", "timestamp", "error"
        )
        rejects.write.mode("overwrite").parquet(f"{quarantine_dir}/batch={batch_id:012d}")

        accepted = decoded.filter("accepted").select(*POSITION, "timestamp", *spec.names)
        changes = _filled(accepted, newest_per_partition, spec, now)
        changes.write.mode("overwrite").parquet(version_path(target_dir, batch_id))
    finally:
        decoded.unpersist()


#: Version that holds the table as it was before the first batch.
SEED = -1


def _candidates(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Newest row per key and partition of each of the given batches and folds."""
    # Rows from before the first batch have no position and count as the oldest.
    return spark.read.parquet(*paths).withColumns(
        {name: F.col(f"_src_{name}") for name in ("topic", "partition", "timestamp")}
        | {"offset": F.coalesce("_src_offset", F.lit(-1))}
    )


def compact(spark: SparkSession, target_dir: str, batch_id: int, spec: RecordSpec = ITEM_SPEC) -> None:
    """Fold the complete batch ``batch_id`` and all before it into one folder, from which later reads start.

    Earlier folders stay. A fold never reads itself, so a repeated batch can repeat it.
    """
    paths = [*recent_versions(spark, target_dir, batch_id), version_path(target_dir, batch_id)]
    folded = newest_per_partition(_candidates(spark, paths), spec.key[0]).select(*spec.names, *STORED_POSITION)
    folded.write.mode("overwrite").parquet(version_path(target_dir, batch_id, BASE))


def current_table(spark: SparkSession, target_dir: str, spec: RecordSpec = ITEM_SPEC, with_position: bool = False):
    """The table after all complete batches of a target folder (None before the first)."""
    paths = recent_versions(spark, target_dir)
    if not paths:
        return None
    return latest_rows(_candidates(spark, paths), spec.key[0]).select(*spec.names, *(STORED_POSITION if with_position else []))


def start_ingest(
    spark: SparkSession,
    log_path: str,
    target_dir: str,
    checkpoint_dir: str,
    quarantine_dir: str,
    spec: RecordSpec = ITEM_SPEC,
    now=None,
    initial_target: DataFrame | None = None,
    topic: str | None = None,
    available_now: bool = True,
    processing_time: str | None = None,
    max_files_per_trigger: int | None = 1024,
):
    """Start the ingest query over a log folder; returns the StreamingQuery.

    ``available_now`` processes what is there and stops (in batches of at most
    ``max_files_per_trigger`` files, so a large backlog never becomes one
    batch); otherwise batches run every ``processing_time``. ``initial_target``
    is what the table holds before the first batch; it is written once.
    """
    if initial_target is not None and not recent_versions(spark, target_dir):
        empty_position(initial_target.select(*spec.names)).write.mode("overwrite").parquet(version_path(target_dir, SEED))
    stream = stream_log_folder(spark, log_path, max_files_per_trigger)

    def each(batch: DataFrame, batch_id: int) -> None:
        apply_batch(batch, batch_id, target_dir, quarantine_dir, spec, now, topic)
        if batch_id % FOLD_EVERY == FOLD_EVERY - 1:
            compact(spark, target_dir, batch_id, spec)

    writer = stream.writeStream.foreachBatch(each).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time or "10 seconds")
    return writer.start()
