"""Consumer-group positions from a commit history, and what they imply for the log.

A group's position on a partition is the offset of its latest commit (latest
``committed_at``, then the highest offset), so a later commit of a lower offset
- a rebalance or a stale consumer - moves the position back. Without a commit a
group starts at the partition's first offset.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .sequence import offset_bucket, scan_in_order, time_bucket

GROUP_KEY = ["consumer_group", "topic", "partition"]


def distinct_commits(commits: DataFrame) -> DataFrame:
    """Commit rows with repeated identical rows counted once."""
    return commits.select(*GROUP_KEY, "committed_offset", "committed_at", "metadata").distinct()


def committed_positions(commits: DataFrame) -> DataFrame:
    """One row per (group, topic, partition) with a commit: position and its commit time."""
    latest = F.max_by(
        F.struct(F.col("committed_offset").alias("position"), "committed_at"),
        F.struct("committed_at", "committed_offset"),
    )
    return commits.groupBy(*GROUP_KEY).agg(latest.alias("_p")).select(*GROUP_KEY, "_p.position", "_p.committed_at")


def with_previous_max(commits: DataFrame, bucket_seconds: int = 86_400) -> DataFrame:
    """Each commit with the highest offset committed before it (by time, then offset) in its group and partition."""
    return scan_in_order(
        commits.select(*GROUP_KEY, "committed_at", "committed_offset", "metadata").distinct(),
        group=GROUP_KEY,
        order=["committed_at", "committed_offset"],
        bucket=time_bucket("committed_at", bucket_seconds),
        prior_max={"committed_offset": "previous_max"},
    )


def offset_commit_regressions(commits: DataFrame) -> DataFrame:
    """Commits that moved a group's position below an offset it had committed before."""
    return (
        with_previous_max(commits)
        .filter(F.col("committed_offset") < F.col("previous_max"))
        .select(*GROUP_KEY, "committed_at", "committed_offset", "previous_max")
    )


def commit_activity(commits: DataFrame) -> DataFrame:
    """Per group and partition: commits, time range, lowest and highest offset, regressions."""
    scanned = with_previous_max(commits)
    return scanned.groupBy(*GROUP_KEY).agg(
        F.count(F.lit(1)).alias("commits"),
        F.min("committed_at").alias("first_commit_at"),
        F.max("committed_at").alias("last_commit_at"),
        F.min("committed_offset").alias("lowest"),
        F.max("committed_offset").alias("highest"),
        F.count_if(F.col("committed_offset") < F.col("previous_max")).alias("regressions"),
    )


def partition_bounds(positions: DataFrame) -> DataFrame:
    """First offset and end offset (last + 1) per (topic, partition) of a log's positions."""
    return positions.groupBy("topic", "partition").agg(
        F.min("offset").alias("first_offset"), (F.max("offset") + 1).alias("end_offset")
    )


def group_start_positions(commits: DataFrame, log_positions: DataFrame, group: str | None = None) -> DataFrame:
    """Where each group starts reading each partition of the log: its committed
    position, or the partition's first offset when it has none.

    Groups are those named in the commit history (or only ``group``); partitions
    are those present in the log, matched to groups by topic.
    """
    if group is not None:
        commits = commits.filter(F.col("consumer_group") == group)
    bounds = partition_bounds(log_positions)
    groups = commits.select("consumer_group", "topic").distinct()
    if group is not None:
        groups = groups.unionByName(
            bounds.select(F.lit(group).alias("consumer_group"), "topic").distinct()
        ).distinct()
    positions = committed_positions(distinct_commits(commits))
    return (
        groups.join(bounds, "topic")
        .join(positions, GROUP_KEY, "left")
        .select(
            *GROUP_KEY,
            F.coalesce("position", "first_offset").alias("position"),
            "first_offset",
            "end_offset",
        )
    )


def _still_to_read(log: DataFrame, starts: DataFrame, *totals: Column) -> DataFrame:
    """``totals`` over the messages at or after each group's position, per group and partition.

    ``starts`` has one row per group and partition, so every task of the log can hold it.
    """
    return (
        log.join(F.broadcast(starts.select(*GROUP_KEY, "position")), ["topic", "partition"])
        .filter(F.col("offset") >= F.col("position"))
        .groupBy(*GROUP_KEY)
        .agg(*totals)
    )


def replay_cost(commits: DataFrame, sizes: DataFrame) -> DataFrame:
    """Messages and bytes that a restart from the committed position would read again, per group and partition.

    ``sizes`` has one row per log position with the message's size in ``bytes``.
    Groups with nothing to read have zeros.
    """
    starts = group_start_positions(commits, sizes)
    again = _still_to_read(sizes, starts, F.count(F.lit(1)).alias("messages"), F.sum("bytes").alias("bytes"))
    return starts.join(again, GROUP_KEY, "left").select(
        "consumer_group",
        "partition",
        "position",
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("messages", "bytes")],
    )


def consumer_lag(commits: DataFrame, log_positions: DataFrame) -> DataFrame:
    """How far each group is behind the end of each partition, and how many offsets remain."""
    starts = group_start_positions(commits, log_positions)
    pending = _still_to_read(log_positions, starts, F.count(F.lit(1)).alias("pending"))
    return starts.join(pending, GROUP_KEY, "left").select(
        "consumer_group",
        "partition",
        "position",
        "end_offset",
        F.greatest(F.col("end_offset") - F.col("position"), F.lit(0)).alias("lag"),
        F.coalesce("pending", F.lit(0)).cast("bigint").alias("pending"),
    )


def group_commit_positions(commits: DataFrame, group: str) -> DataFrame:
    """(topic, partition, position) of one group's latest commits."""
    mine = distinct_commits(commits.filter(F.col("consumer_group") == group))
    return committed_positions(mine).select("topic", "partition", "position")


def from_position(messages: DataFrame, starts: DataFrame) -> DataFrame:
    """Messages at or after a group's start position on their partition; all
    messages of partitions without a position (the group starts at their first
    offset).

    ``starts`` has one row per (topic, partition) for the group, so it is as
    small as the topic's partition list.
    """
    s = starts.select("topic", "partition", "position")
    return (
        messages.join(F.broadcast(s), ["topic", "partition"], "left")
        .filter(F.col("position").isNull() | (F.col("offset") >= F.col("position")))
        .drop("position")
    )


#: Offsets that one task matches with commits at a time.
DELAY_BLOCK = 1 << 16


def consumption_delay(commits: DataFrame, messages: DataFrame) -> DataFrame:
    """For every group and message the earliest commit that covers it, and the time from the message to it.

    ``messages`` has one row per log position with its timestamp. A commit covers
    the offsets below its own; one that moves the position back changes nothing.
    Messages that no commit covers have nulls.

    Only commits above all earlier ones of their group and partition count. Each
    is then the first for a range of offsets, so its start is laid among the
    messages, and every message takes the last start before it. The ranges are
    cut at fixed blocks of offsets, so no task holds a whole partition.
    """
    starts = group_start_positions(commits, messages).select(*GROUP_KEY, "first_offset", "end_offset")
    wins = with_previous_max(commits).filter(
        F.col("previous_max").isNull() | (F.col("committed_offset") > F.col("previous_max"))
    )
    # One row per group and partition, so every task of the log can hold it.
    grid = F.broadcast(starts)
    ranges = wins.join(grid, GROUP_KEY).select(
        *GROUP_KEY,
        "committed_at",
        F.greatest(F.coalesce("previous_max", "first_offset"), "first_offset").alias("_from"),
        F.least("committed_offset", "end_offset").alias("_to"),
    )
    ranges = ranges.filter(F.col("_from") < F.col("_to"))
    blocks = F.sequence(F.floor(F.col("_from") / DELAY_BLOCK), F.floor((F.col("_to") - 1) / DELAY_BLOCK))
    marks = ranges.select("*", F.explode(blocks).alias("_block")).select(
        *GROUP_KEY,
        "_block",
        F.greatest("_from", F.col("_block") * DELAY_BLOCK).alias("offset"),
        F.struct("committed_at", "_to").alias("_mark"),
        F.lit(None).cast("timestamp").alias("timestamp"),
    )
    asked = messages.join(grid, ["topic", "partition"]).select(
        *GROUP_KEY, offset_bucket(width=DELAY_BLOCK).alias("_block"), "offset", F.lit(None).cast(marks.schema["_mark"].dataType).alias("_mark"), "timestamp"
    )
    order = Window.partitionBy(*GROUP_KEY, "_block").orderBy("offset", F.col("_mark").isNull())
    last = F.last("_mark", ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, 0))
    matched = marks.unionByName(asked).withColumn("_last", last).filter(F.col("_mark").isNull())
    # After the last range of a partition no commit covers a message.
    at = F.when(F.col("offset") < F.col("_last._to"), F.col("_last.committed_at"))
    return matched.select("consumer_group", "partition", "offset", at.alias("committed_at"), "timestamp").select(
        "consumer_group",
        "partition",
        "offset",
        "committed_at",
        (F.unix_micros("committed_at") - F.unix_micros("timestamp")).alias("delay_us"),
    )
