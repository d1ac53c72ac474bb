"""Streaming jobs run to completion over a data folder.

Each job starts its streaming query with the available-now trigger, so it
processes what the table holds and stops, then returns what the query wrote.
Every run uses new state folders under the session's shared folder; for a
long-running deployment pass fixed folders to the ``streaming`` functions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.commits import group_commit_positions
from ..sources.tables import read_table, table_path
from ..spec import ITEM_SPEC
from ..storage import committed_versions, new_run_dir, recent_versions, version_path
from ..streaming import consumers, words
from ..streaming.ingest import current_table, start_ingest
from .log_jobs import DEFAULT_NOW, TOPIC


def _run(query) -> None:
    query.awaitTermination()


def _group_starts(spark: SparkSession, data_dir: str, group: str) -> DataFrame:
    # Partitions without a commit have no row: the group reads them from the start.
    return group_commit_positions(read_table(spark, data_dir, "offset_commits"), group)


def listen_log(spark: SparkSession, data_dir: str, group: str = "item_group") -> DataFrame:
    """Consume the log as ``group`` from its committed position: item id, partition and
    offset of each decodable message."""
    run = new_run_dir(spark, f"listen-{group}")
    starts = _group_starts(spark, data_dir, group)
    log = table_path(data_dir, "item_messages")
    _run(consumers.consume(spark, log, group, f"{run}/out", f"{run}/state", consumers.listened_items(group), starts, TOPIC))
    return spark.read.parquet(f"{run}/out").select("consumer_group", "item_id", "partition", "offset")


def drain_log(
    spark: SparkSession, data_dir: str, group: str = "manual-item-group", state_dir: str | None = None
) -> DataFrame:
    """Read everything new for ``group`` since its committed position up to the current
    end, return the decodable items and advance the group's position.

    With the ``state_dir`` of an earlier drain it continues after that one, and
    returns only what this call has read."""
    run = state_dir or new_run_dir(spark, f"drain-{group}")
    before = committed_versions(spark, f"{run}/out", "batch")
    starts = _group_starts(spark, data_dir, group)
    log = table_path(data_dir, "item_messages")
    _run(consumers.consume(spark, log, group, f"{run}/out", f"{run}/state", consumers.drained_items, starts, TOPIC))
    new = [v for v in committed_versions(spark, f"{run}/out", "batch") if v not in before]
    drained = spark.read.schema("partition int, offset bigint, item_id string, value string")
    return drained.parquet(*[version_path(f"{run}/out", v, "batch") for v in new]) if new else spark.createDataFrame([], "partition int, offset bigint, item_id string, value string")


def replay_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole log replayed from the earliest offset: partition, offset and value text."""
    run = new_run_dir(spark, "replay")
    _run(consumers.replay(spark, table_path(data_dir, "item_messages"), f"{run}/out", f"{run}/checkpoint", TOPIC))
    return spark.read.parquet(f"{run}/out").select("partition", "offset", "value")


def land_decoded_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted messages decoded with their log position, landed by message date."""
    run = new_run_dir(spark, "landed")
    log = table_path(data_dir, "item_messages")
    _run(consumers.land_decoded(spark, log, f"{run}/out", f"{run}/checkpoint", TOPIC, ITEM_SPEC))
    return spark.read.parquet(f"{run}/out")


def hourly_message_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages and accepted messages per partition and UTC hour of message time, as a stream."""
    run = new_run_dir(spark, "hourly")
    log = table_path(data_dir, "item_messages")
    _run(consumers.hourly_volume_query(spark, log, f"{run}/out", f"{run}/checkpoint", TOPIC, ITEM_SPEC))
    versions = recent_versions(spark, f"{run}/out")
    if not versions:
        return spark.createDataFrame([], "window_start timestamp, partition int, messages bigint, accepted bigint")
    return spark.read.parquet(versions[-1]).select(
        "window_start", "partition", F.col("messages").cast("bigint"), F.col("accepted").cast("bigint")
    )


def item_state_stream(spark: SparkSession, data_dir: str, now: str = DEFAULT_NOW) -> DataFrame:
    """A latest-state view per item kept up to date as the log streams in; returns the view
    after the log has been read."""
    run = new_run_dir(spark, "state-view")
    q = start_ingest(
        spark,
        table_path(data_dir, "item_messages"),
        f"{run}/table",
        f"{run}/checkpoint",
        f"{run}/quarantine",
        ITEM_SPEC,
        now,
        None,
        TOPIC,
    )
    _run(q)
    view = current_table(spark, f"{run}/table", ITEM_SPEC)
    return view if view is not None else spark.createDataFrame([], ITEM_SPEC.schema)


def prefix_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each line of the word stream with the label 'Processed: ' in front, as a stream."""
    run = new_run_dir(spark, "prefix-words")
    _run(words.start_prefix_words(spark, table_path(data_dir, "word_stream"), f"{run}/out", f"{run}/checkpoint"))
    return spark.read.parquet(f"{run}/out").select("line_id", "value")


def word_counts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each word occurs in the word stream, counted as a stream."""
    run = new_run_dir(spark, "word-counts")
    _run(words.start_word_counts(spark, table_path(data_dir, "word_stream"), f"{run}/out", f"{run}/checkpoint"))
    counts = words.current_counts(spark, f"{run}/out")
    return counts.select("word", F.col("occurrences").cast("bigint").alias("occurrences"))


# Reference SQL (DuckDB, tables registered as views under their names).

PREFIX_WORDS_SQL = "SELECT line_id, 'Processed: ' || value AS value FROM word_stream"

# Unicode white space spelled out for the regular-expression engine, plus the
# four ASCII separator controls.
WORD_COUNTS_SQL = """
SELECT word, count(*) AS occurrences
FROM (SELECT unnest(regexp_split_to_array(value,
        '[\\s\\x{0b}\\x{1c}-\\x{1f}\\x{85}\\x{a0}\\x{1680}\\x{2000}-\\x{200a}\\x{2028}\\x{2029}\\x{202f}\\x{205f}\\x{3000}]+')) AS word
      FROM word_stream WHERE value IS NOT NULL)
WHERE word <> ''
GROUP BY word
"""


def observe_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Received, accepted and rejected messages, counted while the accepted ones flow on to
    the next step (a landed folder) in the same run."""
    run = new_run_dir(spark, "flow")
    log = table_path(data_dir, "item_messages")
    received, accepted = consumers.observed_flow(spark, log, f"{run}/out", f"{run}/checkpoint", TOPIC)
    return spark.createDataFrame(
        [(received, accepted, received - accepted)], "received bigint, accepted bigint, rejected bigint"
    )
