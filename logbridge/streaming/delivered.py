"""First delivery of each log position across the batches of a stream.

Rows landed twice share (topic, partition, offset), also when they come in
different batches. What has been delivered is kept as a small table of offset
ranges, since offsets are dense within a partition. Ranges and positions meet
in ordered windows over numbers, so messages are neither joined with the table
nor leave the JVM.

Every batch stores the ranges it adds under its own number: a batch that is
retried finds the state as it was before and replaces its own ranges. From time
to time a batch folds all ranges so far into one folder, from which later reads
start.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators.sequence import offset_bucket
from ..sources.tables import POSITION, distinct_positions
from ..storage import BASE, FOLD_EVERY, recent_versions, version_path

#: Offsets of one partition whose ranges are kept together; no window holds more rows than this.
BLOCK = 1 << 16
BLOCK_KEY = ["topic", "partition", "block"]
RANGES = "topic string, partition int, block bigint, first bigint, last bigint"


def as_ranges(positions: DataFrame) -> DataFrame:
    """Each position as a range of its own."""
    return positions.select(
        "topic", "partition", offset_bucket(width=BLOCK).alias("block"), F.col("offset").alias("first"), F.col("offset").alias("last")
    )


def merged_ranges(ranges: DataFrame) -> DataFrame:
    """Ranges that cover the same offsets, none of them touching another within its block."""
    order = Window.partitionBy(*BLOCK_KEY).orderBy("first", "last")
    before = F.max("last").over(order.rowsBetween(Window.unboundedPreceding, -1))
    starts = ranges.withColumn("_new", F.when(F.col("first") <= before + 1, 0).otherwise(1))
    islands = starts.withColumn("_island", F.sum("_new").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    merged = islands.groupBy(*BLOCK_KEY, "_island").agg(F.min("first").alias("first"), F.max("last").alias("last"))
    return merged.drop("_island")


def covered(positions: DataFrame, ranges: DataFrame) -> DataFrame:
    """The positions that lie in one of the ranges."""
    asked = as_ranges(positions).withColumn("asked", F.lit(1))
    touched = ranges.join(asked.select(*BLOCK_KEY).distinct(), BLOCK_KEY, "left_semi").withColumn("asked", F.lit(0))
    order = Window.partitionBy(*BLOCK_KEY).orderBy("first", "asked").rowsBetween(Window.unboundedPreceding, 0)
    reach = F.max(F.when(F.col("asked") == 0, F.col("last"))).over(order)
    both = touched.unionByName(asked).withColumn("_reach", reach)
    return both.filter((F.col("asked") == 1) & (F.col("_reach") >= F.col("first"))).select(
        "topic", "partition", F.col("first").alias("offset")
    )


def delivered_ranges(spark: SparkSession, state_dir: str, before: int) -> DataFrame | None:
    """What the batches below number ``before`` have delivered; None if there was no batch."""
    paths = recent_versions(spark, state_dir, before)
    return spark.read.schema(RANGES).parquet(*paths) if paths else None


@contextmanager
def first_deliveries(batch: DataFrame, state_dir: str, batch_id: int) -> Iterator[DataFrame]:
    """The rows of a batch whose position no earlier batch has delivered, one per position.

    They count as delivered once the block under ``with`` has ended without an error.
    """
    spark = batch.sparkSession
    rows = distinct_positions(batch).persist()
    try:
        earlier = delivered_ranges(spark, state_dir, batch_id)
        positions = rows.select(*POSITION)
        yield rows if earlier is None else rows.join(covered(positions, earlier), POSITION, "left_anti")
        ranges = merged_ranges(as_ranges(positions))
        ranges.write.mode("overwrite").parquet(version_path(state_dir, batch_id))
        if batch_id % FOLD_EVERY == FOLD_EVERY - 1:
            every = ranges if earlier is None else merged_ranges(earlier.unionByName(ranges))
            every.write.mode("overwrite").parquet(version_path(state_dir, batch_id, BASE))
    finally:
        rows.unpersist()
