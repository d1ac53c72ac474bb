"""Batch sources: record tables and landed message logs.

Tables are read with their columns pruned and filters pushed down to the scan;
a record table can also come from a database through Spark's JDBC reader,
split into parallel ranges of a numeric column.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..spec import ITEM_SPEC, RecordSpec

POSITION = ["topic", "partition", "offset"]


def table_path(data_dir: str, name: str) -> str:
    """Location of a named Parquet table inside a data folder."""
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def scan_table(spark: SparkSession, path: str, spec: RecordSpec = ITEM_SPEC) -> DataFrame:
    """Read a Parquet record table into the spec's columns, names and types."""
    df = spark.read.parquet(path)
    return df.select(*[F.col(f"`{f.name}`").cast(f.spark_type).alias(f.name) for f in spec.fields])


def scan_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    spec: RecordSpec = ITEM_SPEC,
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int | None = None,
    properties: dict | None = None,
) -> DataFrame:
    """Read a record table from a database in parallel ranges of a numeric column.

    Timestamps are read without a zone, as the record's DATETIME columns are.
    """
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    reader = reader.option("preferTimestampNTZ", "true")
    if partition_column is not None:
        reader = (
            reader.option("partitionColumn", partition_column)
            .option("lowerBound", str(lower_bound))
            .option("upperBound", str(upper_bound))
            .option("numPartitions", str(num_partitions))
        )
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    df = reader.load()
    return df.select(*[F.col(f"`{f.name}`").cast(f.spark_type).alias(f.name) for f in spec.fields])


def spread_small_input(df: DataFrame) -> DataFrame:
    """Spread a scan with fewer input splits than the cluster has cores over all cores.

    A small log would otherwise be decoded by a few tasks while the other cores
    idle. What is shuffled is at most ``spark.sql.files.maxPartitionBytes`` for
    each core; anything larger has a split per core and stays as the scan cuts
    it, however few its files are. The check plans the scan and reads no data.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        # Hashing on the log position means a later de-duplication of landed
        # copies finds the rows already co-located and adds no shuffle.
        cols = [c for c in POSITION if c in df.columns]
        return df.repartition(cores, *cols) if len(cols) == len(POSITION) else df.repartition(cores)
    return df


def read_log(spark: SparkSession, path: str, topic: str | None = None, spread: bool = True) -> DataFrame:
    """Read a landed message log (Kafka envelope shape) from Parquet.

    With a ``topic`` only that topic's rows are returned; the filter reaches the
    scan. With ``spread`` a small log is spread over all cores (see
    ``spread_small_input``).
    """
    df = spark.read.parquet(path)
    if topic is not None:
        df = df.filter(F.col("topic") == topic)
    return spread_small_input(df) if spread else df


def distinct_positions(df: DataFrame) -> DataFrame:
    """One row per (topic, partition, offset).

    Rows landed twice at one position are identical, so any copy serves. The
    shuffle is hashed on the position and therefore balanced, however skewed
    the keys inside the messages are. Project to the columns you need first:
    only those travel through the shuffle.
    """
    return df.dropDuplicates(POSITION)
