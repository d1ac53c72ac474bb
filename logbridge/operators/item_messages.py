"""Which item a message belongs to, and what an item's messages say together.

Everything here finds positions on narrow columns first and returns to whole
messages only for the few that matter.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.codec import utf8_text
from ..functions.timestamps import to_iso_text
from ..spec import ITEM_SPEC, RecordSpec
from .commits import group_start_positions
from .decode import decode_messages
from .log_stats import key_item
from .merge import POSITION, latest_rows
from .ordering import global_row_number
from .sequence import offset_bucket, scan_in_order, time_bucket


def owner(key: str = "item_id") -> Column:
    """The item that a decoded message belongs to, also when it is rejected; null for none.

    A JSON object belongs to the id it holds, whatever its other fields look
    like. A rejected message without one belongs to the item that its key names.
    """
    # Only messages that are JSON objects fail for named fields.
    readable = F.col("accepted") | F.col("error").contains(": ")
    named = F.when(readable, F.col(key))
    return F.when(F.col("accepted"), F.col(key)).otherwise(F.coalesce(named, key_item(utf8_text("key"))))


def newest_messages(decoded: DataFrame, key: str = "item_id") -> DataFrame:
    """Each item's newest message, rejected ones included: item id, position, timestamp and whether it is accepted."""
    rows = decoded.select(owner(key).alias(key), *POSITION, "timestamp", "accepted")
    return latest_rows(rows.filter(F.col(key).isNotNull()), key)


def _stated(field) -> str:
    # SQL text, since 88 fields make thousands of single expressions. A value is
    # stated; for a null the names are looked through, but only of messages without a key.
    wire = field.wire.replace("\\", "\\\\").replace("'", "\\'")
    return f"(`{field.name}` IS NOT NULL OR key IS NOT NULL OR array_contains(_names, '{wire}'))"


def _statements(log: DataFrame, spec: RecordSpec, key: str) -> DataFrame:
    """Accepted messages with an id, decoded, and the field names they hold."""
    decoded = decode_messages(log, spec).filter(F.col("accepted") & F.col(key).isNotNull())
    # Out of a generator the names are parsed once, not once a field.
    return decoded.withColumn("_names", F.explode(F.array(F.json_object_keys("value_text"))))


def merged_updates(log: DataFrame, spec: RecordSpec = ITEM_SPEC, key: str = "item_id") -> DataFrame:
    """One row per item that lays its partial updates over its earlier values.

    A message with a key states every field, absent ones as null; a message
    without a key states only the fields it holds. Each field comes from the
    latest of the item's accepted messages that state it: the highest offset per
    partition, then the latest timestamp, then the higher partition.

    The offsets are found first, with aggregates of plain numbers that combine
    before the shuffle. Only the messages they name are decoded with their values.
    """
    said = _statements(log, spec, key)
    fields = [(i, f) for i, f in enumerate(spec.fields) if f.name != key]
    offsets = said.groupBy(key, "topic", "partition").agg(
        *[F.expr(f"max(CASE WHEN {_stated(f)} THEN offset END) AS _o{i}") for i, f in fields], F.max("offset").alias("_last")
    )
    every = ", ".join(f"_o{i}" for i, _ in fields)
    needed = offsets.selectExpr("topic", "partition", f"explode(array_distinct(array_compact(array({every}, _last)))) AS offset")

    few = _statements(log.join(needed, POSITION, "left_semi"), spec, key)
    by_partition = few.groupBy(key, "topic", "partition").agg(
        *[
            F.expr(f"max_by(struct(`{f.name}` AS v, timestamp), CASE WHEN {_stated(f)} THEN offset END) AS _f{i}")
            for i, f in fields
        ]
    )
    # Partitions without a statement of the field do not count.
    order = "CASE WHEN _f{i} IS NOT NULL THEN struct(_f{i}.timestamp, partition, topic) END"
    values = [F.expr(f"max_by(_f{i}.v, {order.format(i=i)}) AS `{f.name}`") for i, f in fields]
    return by_partition.groupBy(key).agg(*values).select(*spec.names)


def positions_by_key(messages: DataFrame, partitions: int, key: str = "item_id") -> DataFrame:
    """New log positions that give all messages of an item one partition and a defined order.

    ``messages`` has one row per position: the position, timestamp and key. The
    result has the same rows with ``new_partition`` and ``new_offset``.

    Messages stand in order of time, where a message counts as no earlier than
    those before it in its old partition: so messages of one partition keep their
    order. An item's current message moves behind all others of the item. Rows
    without a key are spread over the partitions.
    """
    timed = scan_in_order(
        messages.select(*POSITION, "timestamp", key),
        group=["topic", "partition"],
        order=["offset"],
        bucket=offset_bucket(),
        prior_max={"timestamp": "_before"},
    ).withColumn("_time", F.greatest("timestamp", "_before"))
    keyed = timed.filter(F.col(key).isNotNull())
    # Both sides of this join have one row per item.
    last = keyed.groupBy(key).agg(F.max("_time").alias("_last"))
    current = latest_rows(messages.select(*POSITION, "timestamp", key).filter(F.col(key).isNotNull()), key)
    current = current.join(last, key).select(*POSITION, "_last")
    spread = F.when(F.col(key).isNull(), F.xxhash64(*POSITION)).otherwise(F.xxhash64(key))
    placed = timed.join(current, POSITION, "left").select(
        *POSITION,
        key,
        F.pmod(spread, F.lit(partitions)).cast("int").alias("new_partition"),
        F.coalesce("_last", "_time").alias("_time"),
        F.col("_last").isNotNull().alias("_current"),
    )
    order = ["_time", "_current", "topic", "partition", "offset"]
    numbered = global_row_number(placed, order, name="_n", group=["new_partition"])
    return numbered.select(*POSITION, key, "new_partition", (F.col("_n") - 1).alias("new_offset"))


def expired_positions(messages: DataFrame, commits: DataFrame, key: str = "item_id") -> DataFrame:
    """Positions and timestamps of messages that nobody needs any more.

    ``messages`` has one row per position with timestamp, accepted and the item
    id. A message expires once every group of the commit history has read it,
    unless it is its item's current message; an accepted one without an id is an
    item of its own. A group without commits on a partition has read nothing
    there, and without any group nothing expires.
    """
    # One row per partition.
    read = group_start_positions(commits, messages).groupBy("topic", "partition").agg(F.min("position").alias("_read"))
    done = messages.join(F.broadcast(read), ["topic", "partition"]).filter(F.col("offset") < F.col("_read"))
    named = F.col("accepted") & F.col(key).isNotNull()
    current = latest_rows(messages.filter(named).select(*POSITION, "timestamp", key), key).select(*POSITION)
    return done.filter(~F.col("accepted") | F.col(key).isNotNull()).join(current, POSITION, "left_anti").select(*POSITION, "timestamp")


def field_changes(decoded: DataFrame, spec: RecordSpec = ITEM_SPEC, key: str = "item_id") -> DataFrame:
    """Each stored value that an item's next message replaces: version, column, old and new text, and ``reset``.

    ``decoded`` has one row per position. Versions follow the messages' time.
    What a message stores has constant defaults in place of nulls; generated ids
    and times count as null. ``reset`` tells values lost because the new message
    leaves the field out, or states null, from edits.
    """
    fields = [f for f in spec.fields if f.name != key]

    def text(f) -> Column:
        return to_iso_text(F.col(f"`{f.name}`")) if f.kind == "timestamp" else F.expr(f"CAST(`{f.name}` AS STRING)")

    sent = decoded.filter(F.col("accepted") & F.col(key).isNotNull()).select(
        key, *POSITION, "timestamp", F.array(*[text(f) for f in fields]).alias("_sent")
    )
    versions = scan_in_order(
        sent,
        group=[key],
        order=["timestamp", "partition", "offset"],
        bucket=time_bucket("timestamp"),
        index="_version",
        following={"_sent": "_next"},
        pin=True,
        cut_large=True,
    )
    names = F.array(*[F.lit(f.name) for f in fields])
    constants = F.array(*[F.lit(f.default).cast(f.spark_type).cast("string") if f.has_constant_default else F.lit(None).cast("string") for f in fields])
    pairs = versions.filter("_next IS NOT NULL").withColumns({"_names": names, "_constants": constants})
    changed = """filter(
        transform(_names, (n, i) -> struct(
            n AS column_name, coalesce(_sent[i], _constants[i]) AS old_value, coalesce(_next[i], _constants[i]) AS new_value,
            _next[i] IS NULL AS reset)),
        c -> NOT (c.old_value <=> c.new_value))"""
    return pairs.select(key, (F.col("_version") + 1).cast("int").alias("version"), F.explode(F.expr(changed)).alias("c")).select(
        key, "version", "c.*"
    )
