"""Jobs over consumer groups: read positions, lag, commit history and consumption."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import commits as ops
from ..operators.ordering import global_row_number
from ..sources.log_folder import path_exists
from ..sources.tables import POSITION, distinct_positions, read_table
from ..storage import new_run_dir
from .log_jobs import TOPIC, decoded_log, item_log


def offset_commits(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "offset_commits")


def log_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct (topic, partition, offset) of the item topic.

    Positions are never null; saying so up front keeps every use of this frame
    the same plan, so its shuffle is computed once and reused.
    """
    log = item_log(spark, data_dir).filter(F.col("partition").isNotNull() & F.col("offset").isNotNull())
    return distinct_positions(log.select(*POSITION))


def committed_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each group's current read position on every partition it committed on."""
    return ops.committed_positions(ops.distinct_commits(offset_commits(spark, data_dir)))


def consumer_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each consumer group is behind the end of each partition of the log."""
    return ops.consumer_lag(offset_commits(spark, data_dir), log_positions(spark, data_dir))


def consumer_replay_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages and bytes each consumer group would read again on every partition after a restart from its committed position."""
    size = sum((F.coalesce(F.octet_length(c), F.lit(0)).cast("bigint") for c in ("key", "value")), F.lit(0))
    sizes = distinct_positions(item_log(spark, data_dir).select(*POSITION, size.alias("bytes")))
    return ops.replay_cost(offset_commits(spark, data_dir).filter(F.col("topic") == TOPIC), sizes)


def consumption_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long each consumer group took to read every message, from its creation to the first commit that covers it."""
    messages = distinct_positions(item_log(spark, data_dir).select(*POSITION, "timestamp"))
    return ops.consumption_delay(offset_commits(spark, data_dir).filter(F.col("topic") == TOPIC), messages)


def offset_commit_regressions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Commits that moved a group's position backwards."""
    return ops.offset_commit_regressions(offset_commits(spark, data_dir))


def commit_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Commit counts, time range, offset range and regressions per group and partition."""
    return ops.commit_activity(offset_commits(spark, data_dir))


def group_messages(spark: SparkSession, data_dir: str, group: str) -> DataFrame:
    """Decoded messages at or after ``group``'s position, one row per position."""
    starts = ops.group_commit_positions(offset_commits(spark, data_dir), group)
    return ops.from_position(decoded_log(spark, data_dir), starts)


def count_consumed(spark: SparkSession, data_dir: str, group: str = "manual-item-group") -> DataFrame:
    """How many decodable messages one drain of ``group`` would return."""
    d = distinct_positions(group_messages(spark, data_dir, group).select(*POSITION, "decodable"))
    return d.agg(F.count_if("decodable").alias("n")).select(F.lit(group).alias("consumer_group"), "n")


AUDIT_SCHEMA = (
    "consumed_seq_no bigint, item_id string, consumer_group string, kafka_topic string, kafka_partition int, "
    "kafka_offset bigint, short_dsc string, status string, consumed_at timestamp_ntz"
)
AUDIT_COLUMNS = [column.split()[0] for column in AUDIT_SCHEMA.split(", ")]


def append_audit(accepted: DataFrame, audit_dir: str, group: str, batch_time=None) -> DataFrame:
    """Append one audit row per accepted message not yet audited for ``group``.

    ``accepted`` holds one row per log position. Sequence numbers continue after
    the table's highest and increase with (topic, partition, offset). A message
    consumed again after a restart is already in the table and is skipped.
    Returns the rows appended.
    """
    spark = accepted.sparkSession
    t = batch_time or _dt.datetime.now()
    rows = accepted.select(
        F.col("item_id"),
        F.lit(group).alias("consumer_group"),
        F.col("topic").alias("kafka_topic"),
        F.col("partition").alias("kafka_partition"),
        F.col("offset").alias("kafka_offset"),
        "short_dsc",
        "status",
    )
    start = F.lit(0).cast("bigint")
    if path_exists(spark, audit_dir):
        existing = spark.read.schema(AUDIT_SCHEMA).parquet(audit_dir).filter(F.col("consumer_group") == group)
        # Only audit rows at or after the lowest new offset of each partition can
        # collide; the per-partition bounds are one row per log partition.
        lows = rows.groupBy("kafka_topic", "kafka_partition").agg(F.min("kafka_offset").alias("_low"))
        recent = existing.join(F.broadcast(lows), ["kafka_topic", "kafka_partition"]).filter(
            F.col("kafka_offset") >= F.col("_low")
        )
        rows = rows.join(
            recent.select("consumer_group", "kafka_topic", "kafka_partition", "kafka_offset"),
            ["consumer_group", "kafka_topic", "kafka_partition", "kafka_offset"],
            "left_anti",
        )
        top = existing.agg(F.max("consumed_seq_no")).first()[0]
        start = F.lit(top or 0).cast("bigint")
    numbered = global_row_number(rows, ["kafka_topic", "kafka_partition", "kafka_offset"], name="_n")
    new = numbered.select(
        (start + F.col("_n")).alias("consumed_seq_no"),
        *AUDIT_COLUMNS[1:-1],
        F.lit(t).cast("timestamp_ntz").alias("consumed_at"),
    )
    new.write.mode("append").parquet(audit_dir)
    return new


def audit_consumption(
    spark: SparkSession, data_dir: str, group: str = "item_group", audit_dir: str | None = None
) -> DataFrame:
    """Append an audit row per accepted message consumed by ``group`` and return the audit table."""
    out = audit_dir or new_run_dir(spark, "audit")
    d = decoded_log(spark, data_dir).filter("accepted")
    accepted = distinct_positions(d.select(*POSITION, "item_id", "short_dsc", "status"))
    append_audit(accepted, out, group)
    return spark.read.schema(AUDIT_SCHEMA).parquet(out).filter(F.col("consumer_group") == group).select(*AUDIT_COLUMNS)


# Reference SQL (DuckDB, tables registered as views under their names).

_COMMITS = "WITH c AS (SELECT DISTINCT * FROM offset_commits)"

COMMITTED_POSITIONS_SQL = f"""{_COMMITS}
SELECT consumer_group, topic, "partition", committed_offset AS position, committed_at
FROM c
QUALIFY row_number() OVER (PARTITION BY consumer_group, topic, "partition"
                           ORDER BY committed_at DESC, committed_offset DESC) = 1
"""

_PREVIOUS_MAX = f"""{_COMMITS},
p AS (SELECT *, max(committed_offset) OVER (PARTITION BY consumer_group, topic, "partition"
                                            ORDER BY committed_at, committed_offset
                                            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS previous_max
      FROM c)"""

OFFSET_COMMIT_REGRESSIONS_SQL = f"""{_PREVIOUS_MAX}
SELECT consumer_group, topic, "partition", committed_at, committed_offset, previous_max
FROM p WHERE committed_offset < previous_max
"""

COMMIT_ACTIVITY_SQL = f"""{_PREVIOUS_MAX}
SELECT consumer_group, topic, "partition", count(*) AS commits,
       min(committed_at) AS first_commit_at, max(committed_at) AS last_commit_at,
       min(committed_offset) AS lowest, max(committed_offset) AS highest,
       count(*) FILTER (WHERE committed_offset < previous_max) AS regressions
FROM p GROUP BY consumer_group, topic, "partition"
"""

CONSUMER_LAG_SQL = f"""{_COMMITS},
m AS (SELECT DISTINCT topic, "partition", "offset" FROM item_messages WHERE topic = 'item_topic'),
b AS (SELECT topic, "partition", min("offset") AS first_offset, max("offset") + 1 AS end_offset FROM m GROUP BY ALL),
g AS (SELECT DISTINCT consumer_group, topic FROM c),
pos AS (SELECT consumer_group, topic, "partition", committed_offset AS position FROM c
        QUALIFY row_number() OVER (PARTITION BY consumer_group, topic, "partition"
                                   ORDER BY committed_at DESC, committed_offset DESC) = 1),
s AS (SELECT g.consumer_group, b.topic, b."partition", coalesce(pos.position, b.first_offset) AS position, b.end_offset
      FROM g JOIN b ON g.topic = b.topic
      LEFT JOIN pos ON pos.consumer_group = g.consumer_group AND pos.topic = b.topic AND pos."partition" = b."partition")
SELECT s.consumer_group, s."partition", s.position, s.end_offset, greatest(s.end_offset - s.position, 0) AS lag,
       (SELECT count(*) FROM m WHERE m.topic = s.topic AND m."partition" = s."partition" AND m."offset" >= s.position) AS pending
FROM s
"""

CONSUMPTION_DELAY_SQL = f"""{_COMMITS},
m AS (SELECT DISTINCT "partition", "offset", "timestamp" FROM item_messages WHERE topic = 'item_topic'),
g AS (SELECT DISTINCT consumer_group FROM c WHERE topic = 'item_topic'),
f AS (SELECT g.consumer_group, m."partition", m."offset", any_value(m."timestamp") AS sent, min(c.committed_at) AS committed_at
      FROM g CROSS JOIN m
      LEFT JOIN c ON c.topic = 'item_topic' AND c.consumer_group = g.consumer_group
                 AND c."partition" = m."partition" AND c.committed_offset > m."offset"
      GROUP BY ALL)
SELECT consumer_group, "partition", "offset", committed_at, epoch_us(committed_at) - epoch_us(sent) AS delay_us FROM f
"""
