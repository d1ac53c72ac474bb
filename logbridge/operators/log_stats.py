"""Reports over a landed message log: positions, gaps, repeats, lateness, tags.

Inputs are envelope frames with one row per (topic, partition, offset); see
``sources.tables.distinct_positions``. Aggregations combine map-side before
they shuffle, and ordered scans go through ``sequence.scan_in_order`` so that
a large partition or a hot key never lands in a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .sequence import offset_bucket, scan_in_order

POSITION = ["topic", "partition", "offset"]


def partition_offsets(msgs: DataFrame) -> DataFrame:
    """First and last offset, end offset, message count, missing offsets and time range per partition."""
    return (
        msgs.groupBy("partition")
        .agg(
            F.min("offset").alias("first_offset"),
            F.max("offset").alias("last_offset"),
            F.count(F.lit(1)).alias("messages"),
            F.min("timestamp").alias("min_timestamp"),
            F.max("timestamp").alias("max_timestamp"),
        )
        .select(
            "partition",
            "first_offset",
            "last_offset",
            (F.col("last_offset") + 1).alias("end_offset"),
            "messages",
            (F.col("last_offset") + 1 - F.col("first_offset") - F.col("messages")).alias("missing"),
            "min_timestamp",
            "max_timestamp",
        )
    )


def offset_gaps(msgs: DataFrame) -> DataFrame:
    """Maximal runs of absent offsets between the first and last present offset of each partition."""
    scanned = scan_in_order(
        msgs.select("partition", "offset"),
        group=["partition"],
        order=["offset"],
        bucket=offset_bucket("offset"),
        following={"offset": "_next"},
    )
    return scanned.filter(F.col("_next") > F.col("offset") + 1).select(
        "partition",
        (F.col("offset") + 1).alias("gap_start"),
        (F.col("_next") - 1).alias("gap_end"),
        (F.col("_next") - F.col("offset") - 1).alias("gap_size"),
    )


def late_messages(msgs: DataFrame) -> DataFrame:
    """Messages whose timestamp is below the greatest timestamp at lower offsets of their partition."""
    scanned = scan_in_order(
        msgs.select("partition", "offset", "timestamp"),
        group=["partition"],
        order=["offset"],
        bucket=offset_bucket("offset"),
        prior_max={"timestamp": "prior_max"},
    )
    return scanned.filter(F.col("timestamp") < F.col("prior_max")).select(
        "partition",
        "offset",
        "timestamp",
        "prior_max",
        (F.unix_micros("prior_max") - F.unix_micros("timestamp")).alias("lateness_us"),
    )


def _repeated(rows: DataFrame, same: list[str]) -> DataFrame:
    """First offset and size of each set of rows equal in ``same``, one row per set and offset slice ``_b``.

    Joining on the slice as well keeps a body that fills a third of the log from
    meeting in one task.
    """
    slices = rows.groupBy(*same, "_b").agg(F.min("offset").alias("_first"), F.count(F.lit(1)).alias("_n"))
    whole = Window.partitionBy(*same)
    return slices.select(
        *same, "_b", F.min("_first").over(whole).alias("first_offset"), F.sum("_n").over(whole).alias("copies")
    ).filter(F.col("copies") > 1)


def duplicate_deliveries(msgs: DataFrame) -> DataFrame:
    """Messages repeating the key and value (byte for byte, nulls equal) of an earlier offset.

    Two phases keep the shuffles narrow: repeat candidates are found by grouping
    64-bit hashes and lengths of key and value; only candidate rows (fetched by
    a join on the log position, on which ``msgs`` is already partitioned) are
    then grouped by their exact bytes.
    """
    hashed = msgs.select(
        *POSITION,
        offset_bucket("offset").alias("_b"),
        F.col("key").isNull().alias("_kn"),
        F.xxhash64("key").alias("_kh"),
        F.col("value").isNull().alias("_vn"),
        F.xxhash64("value").alias("_vh"),
        F.coalesce(F.octet_length("value"), F.lit(-1)).alias("_vl"),
    )
    # Every signature column is non-null, so the equi-join below matches null keys and values too.
    sig = ["partition", "_kn", "_kh", "_vn", "_vh", "_vl"]
    candidates = hashed.join(_repeated(hashed, sig), [*sig, "_b"], "left_semi").select(*POSITION)
    rows = msgs.join(candidates, POSITION, "left_semi")
    keyed = rows.select(
        "partition",
        "offset",
        offset_bucket("offset").alias("_b"),
        F.col("key").isNull().alias("_kn"),
        F.coalesce(F.col("key"), F.lit(b"").cast("binary")).alias("_k"),
        F.col("value").isNull().alias("_vn"),
        F.coalesce(F.col("value"), F.lit(b"").cast("binary")).alias("_v"),
    )
    group = ["partition", "_kn", "_k", "_vn", "_v"]
    return (
        keyed.join(_repeated(keyed, group), [*group, "_b"])
        .filter(F.col("offset") > F.col("first_offset"))
        .select("partition", "offset", "first_offset", "copies")
    )


TAGS = ("manual-item-group", "item_group")


def key_tag(key_text, tags=TAGS):
    """Routing tag of a message key: the first tag the key starts with (tag + '_'),
    '(none)' for a null key, '(other)' otherwise."""
    expr = F.when(key_text.isNull(), F.lit("(none)"))
    for t in tags:
        expr = expr.when(key_text.startswith(t + "_"), F.lit(t))
    return expr.otherwise(F.lit("(other)"))


def key_item(key_text, tags=TAGS):
    """Item named by a key: the text after a leading tag and underscore, else the whole key."""
    expr = None
    for t in tags:
        cond = key_text.startswith(t + "_")
        rest = F.substring(key_text, len(t) + 2, 1 << 30)
        expr = F.when(cond, rest) if expr is None else expr.when(cond, rest)
    return expr.otherwise(key_text)


def messages_by_tag(msgs: DataFrame, tags=TAGS) -> DataFrame:
    """Messages per routing tag and the distinct items named by their keys."""
    kt = F.make_valid_utf8(F.col("key").cast("string"))
    tagged = msgs.select(key_tag(kt, tags).alias("tag"), key_item(kt, tags).alias("_item"))
    return tagged.groupBy("tag").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_distinct(F.when(F.col("tag") != "(none)", F.col("_item"))).alias("items"),
    )


def replay_from_time(msgs: DataFrame, at) -> DataFrame:
    """Per partition, the first offset at or after time ``at`` and how many messages follow from it."""
    at_col = F.lit(at).cast("timestamp")
    partitions = msgs.select("partition").distinct()
    starts = msgs.filter(F.col("timestamp") >= at_col).groupBy("partition").agg(F.min("offset").alias("start_offset"))
    counted = (
        msgs.join(F.broadcast(starts), "partition")  # one row per log partition
        .filter(F.col("offset") >= F.col("start_offset"))
        .groupBy("partition")
        .agg(F.count(F.lit(1)).alias("messages_from"))
    )
    return (
        partitions.join(starts, "partition", "left")
        .join(counted, "partition", "left")
        .select("partition", "start_offset", F.coalesce("messages_from", F.lit(0)).cast("bigint").alias("messages_from"))
    )


def compact_log(msgs: DataFrame) -> DataFrame:
    """Keep the newest message of each (partition, key); messages without a key are all kept."""
    newest = (
        msgs.filter(F.col("key").isNotNull())
        .groupBy("topic", "partition", "key")
        .agg(F.max("offset").alias("offset"))
        .select("topic", "partition", "offset", F.lit(True).alias("_keep"))
    )
    return (
        msgs.join(newest, ["topic", "partition", "offset"], "left")
        .filter(F.col("key").isNull() | F.col("_keep"))
        .drop("_keep")
    )


def field_types(msgs: DataFrame) -> DataFrame:
    """Messages per top-level field name, UTC day and the JSON type in which the field arrives.

    ``msgs`` has one row per position with its timestamp and the value as
    ``value_text``. Values that are no JSON objects do not count. A name repeated
    within a message counts with its last value.
    """
    # Out of a generator each message is parsed once. A variant keeps the type that the sender used.
    fields = F.explode(F.array(F.expr("map_entries(from_json(value_text, 'map<string,variant>'))"))).alias("_fields")
    days = msgs.select(F.expr("date_add(DATE'1970-01-01', CAST(floor(unix_micros(timestamp) / 86400000000) AS INT))").alias("day"), fields)
    last = """CASE WHEN size(array_distinct(transform(_fields, f -> f.key))) = size(_fields) THEN _fields
        ELSE filter(_fields, (f, i) -> NOT exists(slice(_fields, i + 2, size(_fields)), g -> g.key = f.key)) END"""
    single = days.select("day", F.explode(F.expr(last)).alias("f"))
    sent = F.regexp_extract(F.expr("schema_of_variant(f.value)"), "^[A-Z]+", 0)
    names = {"STRING": "string", "BOOLEAN": "boolean", "VOID": "null", "OBJECT": "object", "ARRAY": "array"}
    kind = F.coalesce(*[F.when(sent == k, v) for k, v in names.items()], F.lit("number"))
    return single.groupBy(F.col("f.key").alias("field"), "day", kind.alias("type")).agg(F.count(F.lit(1)).alias("messages"))


def colliding_keys(ids: DataFrame, messages: DataFrame, key: str = "item_id", collation: str = "UNICODE_CI_AI") -> DataFrame:
    """Ids that a database whose keys ignore case and accents would merge, and the message it would end with.

    ``ids`` names items; ``messages`` has the position, timestamp and id of
    accepted messages. One row per set of two or more equal ids: the smallest
    spelling, all spellings, and partition and offset of the set's current
    message (null if no message names it).
    """
    none = [F.lit(None).cast(t).alias(c) for c, t in (("topic", "string"), ("partition", "int"), ("offset", "long"), ("timestamp", "timestamp"))]
    # An id has one row per partition from here on, however many messages name it.
    newest = messages.groupBy(key, "topic", "partition").agg(F.max_by(F.struct("offset", "timestamp"), "offset").alias("_m"))
    rows = newest.select(key, "topic", "partition", "_m.*").unionByName(ids.select(key).distinct().select(key, *none))
    rows = rows.filter(F.col(key).isNotNull()).withColumn("_key", F.collate(key, collation))
    by_partition = rows.groupBy("_key", "topic", "partition").agg(
        F.collect_set(key).alias("_ids"), F.max_by(F.struct("offset", "timestamp"), "offset").alias("_m")
    )
    order = F.when(F.col("_m").isNotNull(), F.struct("_m.timestamp", "partition", "topic"))
    sets = by_partition.groupBy("_key").agg(
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("_ids")))).alias("spellings"),
        F.max_by(F.struct("partition", "_m.offset"), order).alias("_c"),
    )
    return sets.filter(F.size("spellings") > 1).select(F.col("spellings")[0].alias(key), "spellings", "_c.partition", "_c.offset")
