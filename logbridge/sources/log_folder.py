"""Message logs kept as Parquet folders in Kafka's envelope shape, and the
Kafka binding for the same frames.

A log folder holds rows of ``key binary, value binary, topic string,
partition int, offset bigint, timestamp timestamp, timestampType int``. The
writer chooses the partition (by key hash for ordered messages, so equal keys
share a partition) and numbers offsets after the ones already in the folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.ordering import global_row_number
from ..storage import stream_glob

ENVELOPE_SCHEMA = (
    "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp, timestampType int"
)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, on whatever file system it names."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(p))


def read_log_folder(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(ENVELOPE_SCHEMA).parquet(path)


def stream_log_folder(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The log as a stream (Spark's file source): every file once, in arrival order."""
    reader = spark.readStream.schema(ENVELOPE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(stream_glob(path))


def next_offsets(spark: SparkSession, log_dir: str) -> DataFrame | None:
    """First free offset of each partition already in the log folder, or None for a new log."""
    if not path_exists(spark, log_dir):
        return None
    return read_log_folder(spark, log_dir).groupBy("partition").agg((F.max("offset") + 1).alias("_base"))


def _numbered_in_order(messages: DataFrame, order: str | list[str], partitions: int) -> DataFrame:
    """Keyed messages with their log partition (by key) and 0-based ``_seq`` in ``order`` there.

    Only the order columns are sorted and numbered. The messages are shuffled once,
    to meet their numbers in a hash join, and are never sorted themselves.
    """
    place = ["partition", *([order] if isinstance(order, str) else order)]
    partition = F.pmod(F.hash("key"), F.lit(partitions)).cast("int")
    staged = messages.select("key", "value", *place[1:], partition.alias("partition"))
    places = staged.groupBy(*place).agg(F.count(F.lit(1)).alias("_same"))
    numbered = global_row_number(places, place[1:], name="_n", group=["partition"])
    shared = F.raise_error(F.lit("several messages of a log partition have the same place in the order"))
    seq = F.when(F.col("_same") == 1, F.col("_n") - 1).otherwise(shared).alias("_seq")
    numbers = numbered.select(seq, *[F.col(c).alias(f"_at_{c}") for c in place]).hint("shuffle_hash")
    meets = [F.col(c).eqNullSafe(F.col(f"_at_{c}")) for c in place]
    return staged.join(numbers, meets).select("key", "value", "partition", "_seq")


def _numbered_as_read(messages: DataFrame, partitions: int) -> DataFrame:
    """Messages dealt out to the log partitions in turn, with a ``_seq`` unique in each.

    The tasks take turns at the numbers, so each can number its rows without
    knowing how many the others have: no shuffle and no second pass. Where a task
    runs out of rows before the others, its numbers stay unused.
    """
    tasks = messages.rdd.getNumPartitions()
    task, row = F.spark_partition_id(), F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1)
    checked = F.when(task < tasks, task).otherwise(F.raise_error(F.lit("the number of tasks changed during the export")))
    return messages.select("key", "value", checked.cast("bigint").alias("_task"), row.alias("_row")).select(
        "key",
        "value",
        F.pmod(F.col("_row") + F.col("_task"), F.lit(partitions)).cast("int").alias("partition"),
        (F.floor(F.col("_row") / partitions) * tasks + F.col("_task")).alias("_seq"),
    )


def publish(
    messages: DataFrame,
    log_dir: str,
    topic: str,
    order: str | list[str] | None = None,
    partitions: int = 3,
) -> int:
    """Append ``key``/``value`` messages to a log folder.

    With ``order`` messages go to partition ``hash(key) mod partitions`` and offsets
    increase in that order within each partition; no two of a partition may have the
    same place in it. Without it they are written as
    they are read, spread over the partitions. Offsets continue after the folder's
    current end. The write is one Spark job; a failure raises and leaves no partial
    output. Returns the number of messages written (from the Parquet footers,
    without reading the data).
    """
    spark = messages.sparkSession
    binary = messages.withColumns({c: F.col(c).cast("binary") for c in ("key", "value")})
    numbered = _numbered_as_read(binary, partitions) if order is None else _numbered_in_order(binary, order, partitions)
    before = read_log_folder(spark, log_dir).count() if path_exists(spark, log_dir) else 0
    base = next_offsets(spark, log_dir)
    if base is not None:
        numbered = numbered.join(F.broadcast(base), "partition", "left")
    else:
        numbered = numbered.withColumn("_base", F.lit(None).cast("bigint"))
    out = numbered.select(
        "key",
        "value",
        F.lit(topic).alias("topic"),
        "partition",
        (F.coalesce(F.col("_base"), F.lit(0)) + F.col("_seq")).alias("offset"),
        F.current_timestamp().alias("timestamp"),
        F.lit(0).alias("timestampType"),
    )
    out.write.mode("append").parquet(log_dir)
    return read_log_folder(spark, log_dir).count() - before


def kafka_writer(messages: DataFrame, bootstrap_servers: str, topic: str, options: dict | None = None):
    """Writer for Spark's Kafka sink (needs the Kafka connector on the classpath).

    Not exercised by the tests: this environment has no connector or broker.
    """
    w = messages.select("key", "value").write.format("kafka")
    w = w.option("kafka.bootstrap.servers", bootstrap_servers).option("topic", topic)
    for k, v in (options or {"kafka.retries": "3"}).items():
        w = w.option(k, v)
    return w


def kafka_stream(spark: SparkSession, bootstrap_servers: str, topic: str, starting_offsets: str = "earliest"):
    """The topic as a stream of envelope rows (needs the Kafka connector on the classpath).

    Not exercised by the tests: this environment has no connector or broker.
    """
    return (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
        .load()
    )
