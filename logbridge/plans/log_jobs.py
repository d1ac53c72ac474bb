"""Jobs over the item topic's landed message log.

Each job reads the ``item_messages`` table of a data folder, keeps the item
topic, decodes where it needs message contents, projects to the few columns
it uses and only then collapses rows landed twice (one row per topic,
partition and offset). Aggregations combine map-side before they shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.codec import utf8_text
from ..operators import log_stats
from ..operators.cleanse import fill_defaults, fill_ids, fill_times
from ..operators.decode import decode_messages
from ..sources.log_folder import read_log_folder
from ..sources.tables import POSITION, distinct_positions, read_log, table_path
from ..spec import ITEM_SPEC
from ..storage import new_run_dir
from .catalog_jobs import item_sink, item_source

TOPIC = "item_topic"
DEFAULT_NOW = "2026-04-01T00:00:00"


def item_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """The item topic's rows of the landed log, copies included."""
    return read_log(spark, table_path(data_dir, "item_messages"), TOPIC)


def decoded_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """The item topic decoded, copies included (collapse after projecting)."""
    return decode_messages(item_log(spark, data_dir), ITEM_SPEC)


def accepted_items(spark: SparkSession, data_dir: str, *cols: str) -> DataFrame:
    """Accepted messages with an item id: position, timestamp and ``cols``, once each."""
    d = decoded_log(spark, data_dir).filter(F.col("accepted") & F.col("item_id").isNotNull())
    return distinct_positions(d.select(*POSITION, "timestamp", "item_id", *cols))


def _per_item(spark: SparkSession, data_dir: str) -> DataFrame:
    # Two levels: (item, partition) then item, both combined map-side, so a hot
    # item costs one row per task before each shuffle.
    per_part = (
        accepted_items(spark, data_dir)
        .groupBy("item_id", "partition")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.min("timestamp").alias("first_ts"),
            F.max("timestamp").alias("last_ts"),
            F.min("offset").alias("first_off"),
            F.max("offset").alias("last_off"),
        )
    )
    return per_part.groupBy("item_id").agg(
        F.sum("n").alias("messages"),
        F.count(F.lit(1)).cast("int").alias("partitions"),
        F.min("first_ts").alias("first_timestamp"),
        F.max("last_ts").alias("last_timestamp"),
        F.min("first_off").alias("first_offset"),
        F.max("last_off").alias("last_offset"),
    )


def message_counts_by_item(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted messages per item with the partitions they came through and their time range."""
    return _per_item(spark, data_dir).select(
        "item_id", "messages", "partitions", "first_timestamp", "last_timestamp"
    )


def top_items_by_messages(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` items with the most accepted messages (ties to the smaller id): the log's hot keys."""
    top = _per_item(spark, data_dir).select("item_id", "messages").orderBy(F.desc("messages"), "item_id").limit(n)
    w = Window.orderBy(F.desc("messages"), "item_id")
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "item_id", "messages")


def cross_partition_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Items whose accepted messages came through two or more partitions (their order is undefined)."""
    return _per_item(spark, data_dir).filter(F.col("partitions") >= 2).select("item_id", "partitions", "messages")


def repeat_consumption_report(spark: SparkSession, data_dir: str, group: str = "item_group") -> DataFrame:
    """Items a consumer group receives more than once, with the offsets and partitions involved."""
    return (
        _per_item(spark, data_dir)
        .filter(F.col("messages") >= 2)
        .select(
            F.lit(group).alias("consumer_group"),
            "item_id",
            F.col("messages").alias("times"),
            "first_offset",
            "last_offset",
            "partitions",
        )
    )


def approx_distinct_items(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct items in accepted messages, per partition and (partition null) overall.

    Copies of a message name the same item, so no de-duplication is needed. A
    partition without identified items has 0, and so has an empty log as a whole.
    """
    items = decoded_log(spark, data_dir).select("partition", F.when(F.col("accepted"), F.col("item_id")).alias("item_id"))
    # A row without partition or item gives an empty log its total.
    extra = spark.range(1).selectExpr("CAST(NULL AS INT) AS partition", "CAST(NULL AS STRING) AS item_id")
    return (
        items.unionByName(extra)
        .rollup("partition")
        .agg(F.approx_count_distinct("item_id", rsd).alias("approx_items"), F.grouping("partition").alias("_total"))
        .filter(F.col("partition").isNotNull() | (F.col("_total") == 1))
        .select("partition", "approx_items")
    )


def message_size_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of value sizes (bytes) per partition; null values do not count."""
    sizes = distinct_positions(item_log(spark, data_dir).select(*POSITION, F.octet_length("value").alias("size")))
    q = F.percentile_approx("size", [0.5, 0.9, 0.99], accuracy)
    return sizes.groupBy("partition").agg(q.alias("q"), F.count("size").alias("messages")).select(
        "partition",
        F.col("q")[0].cast("int").alias("p50"),
        F.col("q")[1].cast("int").alias("p90"),
        F.col("q")[2].cast("int").alias("p99"),
        "messages",
    )


def partition_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """First, last and end offset, message count, missing offsets and time range per partition."""
    msgs = distinct_positions(item_log(spark, data_dir).select(*POSITION, "timestamp"))
    return log_stats.partition_offsets(msgs)


def offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of offsets missing inside each partition of the landed log."""
    return log_stats.offset_gaps(distinct_positions(item_log(spark, data_dir).select(*POSITION)))


def late_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages stamped earlier than a message at a lower offset of their partition."""
    msgs = distinct_positions(item_log(spark, data_dir).select(*POSITION, "timestamp"))
    return log_stats.late_messages(msgs)


def duplicate_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages sent again: the same key and value at a later offset of a partition."""
    msgs = distinct_positions(item_log(spark, data_dir).select(*POSITION, "key", "value"))
    return log_stats.duplicate_deliveries(msgs)


def messages_by_tag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages and distinct keyed items per routing tag; unkeyed and untagged apart."""
    msgs = distinct_positions(item_log(spark, data_dir).select(*POSITION, "key"))
    return log_stats.messages_by_tag(msgs)


def replay_from_time(spark: SparkSession, data_dir: str, at: str = "2026-02-15T00:00:00Z") -> DataFrame:
    """Where to restart each partition to replay from time ``at``, and how much follows."""
    msgs = distinct_positions(item_log(spark, data_dir).select(*POSITION, "timestamp"))
    return log_stats.replay_from_time(msgs, at)


def key_body_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keyed, decodable messages whose key names another item than the body's itemId."""
    d = decoded_log(spark, data_dir).filter(F.col("decodable") & F.col("key").isNotNull())
    kt = F.make_valid_utf8(F.col("key").cast("string"))
    rows = distinct_positions(
        d.select(*POSITION, kt.alias("key"), log_stats.key_item(kt).alias("key_item"), F.col("item_id").alias("body_item"))
    )
    return rows.filter(~F.col("key_item").eqNullSafe(F.col("body_item"))).select(
        "partition", "offset", "key", "key_item", "body_item"
    )


def missing_id_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted messages without an item id; each would create an item under a generated id."""
    d = decoded_log(spark, data_dir).filter(F.col("accepted") & F.col("item_id").isNull())
    rows = d.select(*POSITION, F.make_valid_utf8(F.col("key").cast("string")).alias("key"), F.col("value_text").alias("value"))
    return distinct_positions(rows).select("partition", "offset", "key", "value")


def reject_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Received, accepted and rejected messages and the reject rate per partition."""
    d = distinct_positions(decoded_log(spark, data_dir).select(*POSITION, "accepted"))
    return (
        d.groupBy("partition")
        .agg(F.count(F.lit(1)).alias("received"), F.count_if("accepted").alias("accepted"))
        .select(
            "partition",
            "received",
            "accepted",
            (F.col("received") - F.col("accepted")).alias("rejected"),
            ((F.col("received") - F.col("accepted")) / F.col("received")).cast("double").alias("reject_rate"),
        )
    )


def unknown_field_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top-level field names outside the record (foreign or wrongly cased) and how many messages carry each."""
    known = F.array(*[F.lit(w) for w in ITEM_SPEC.wire_names])
    unknown = F.array_except(F.json_object_keys("value_text"), known)
    # Only messages with such names, and of those only the names, are shuffled.
    d = decoded_log(spark, data_dir).filter("decodable").select(*POSITION, unknown.alias("_unknown"))
    return (
        distinct_positions(d.filter(F.size("_unknown") > 0))
        .select(F.explode("_unknown").alias("field"))
        .groupBy("field")
        .agg(F.count(F.lit(1)).alias("messages"))
    )


def field_presence_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per record field: accepted messages sending it with a value, as null, or not at all."""
    # Parse the field names once per message; every field's check reads the list.
    accepted = decoded_log(spark, data_dir).filter("accepted")
    keyed = accepted.select(*POSITION, *ITEM_SPEC.names, F.explode(F.array(F.json_object_keys("value_text"))).alias("_keys"))
    # One letter per field (value, null, absent) is all that is shuffled of a message.
    letters = F.concat(
        *[
            F.when(F.col(f.name).isNotNull(), "v").when(F.array_contains("_keys", f.wire), "n").otherwise("-")
            for f in ITEM_SPEC.fields
        ]
    )
    sent = distinct_positions(keyed.select(*POSITION, letters.alias("_sent")))
    sums = sent.agg(
        F.count(F.lit(1)).alias("total"),
        *[
            F.count_if(F.substring("_sent", i + 1, 1) == letter).alias(f"{letter}_{i}")
            for i in range(len(ITEM_SPEC.fields))
            for letter in "vn"
        ],
    )
    rows = F.explode(
        F.array(
            *[
                F.struct(F.lit(f.name).alias("column_name"), F.col(f"v_{i}").alias("with_value"), F.col(f"n_{i}").alias("as_null"))
                for i, f in enumerate(ITEM_SPEC.fields)
            ]
        )
    )
    return sums.select("total", rows.alias("r")).select(
        "r.column_name",
        "r.with_value",
        "r.as_null",
        (F.col("total") - F.col("r.with_value") - F.col("r.as_null")).alias("absent"),
    )


def check_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages that decode but break the sink's limits, naming the offending columns."""
    d = decoded_log(spark, data_dir).filter(F.size("violations") > 0)
    return distinct_positions(d.select(*POSITION, F.col("violations").alias("columns"))).select(
        "partition", "offset", "columns"
    )


def decoded_once_each(spark: SparkSession, data_dir: str) -> DataFrame:
    """The item topic decoded, one row per position.

    For jobs that keep whole decoded rows, copies are collapsed on the raw
    envelope first: it is far narrower than the decoded record.
    """
    return decode_messages(distinct_positions(item_log(spark, data_dir)), ITEM_SPEC)


def decode_item_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every message decoded to typed item columns, with acceptance flags and a reason for rejects."""
    return decoded_once_each(spark, data_dir).drop("value").withColumnRenamed("value_text", "value")


def filter_keyed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decodable messages whose itemId is present and not null."""
    d = decoded_log(spark, data_dir).filter(F.col("decodable") & F.col("item_id").isNotNull())
    return distinct_positions(d.select(*POSITION, "item_id")).select("partition", "offset", "item_id")


def split_rejects(spark: SparkSession, data_dir: str, quarantine_dir: str | None = None) -> DataFrame:
    """Write every message that cannot be accepted, with its envelope and a reason, to a
    new quarantine folder (an existing folder is an error), and return its contents."""
    out = quarantine_dir or new_run_dir(spark, "quarantine")
    d = decoded_log(spark, data_dir).filter(~F.col("accepted"))
    rejects = distinct_positions(
        d.select(*POSITION, "key", F.col("value_text").alias("value"), "timestamp", "error")
    )
    rejects.write.parquet(out)
    return spark.read.parquet(out).select("partition", "offset", "key", "value", "timestamp", "error")


def _accepted_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    d = decoded_once_each(spark, data_dir).filter("accepted")
    return d.select(*POSITION, "timestamp", *ITEM_SPEC.names)


def fill_defaults_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted messages with each null replaced by its column's constant default."""
    return fill_defaults(_accepted_rows(spark, data_dir), ITEM_SPEC).select("partition", "offset", *ITEM_SPEC.names)


def fill_ids_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted messages with generated ids for a null item_id or std_style."""
    rows = distinct_positions(
        decoded_log(spark, data_dir).filter("accepted").select(*POSITION, "item_id", "std_style")
    )
    return fill_ids(rows, ITEM_SPEC).select("partition", "offset", "item_id", "std_style")


def fill_times_job(spark: SparkSession, data_dir: str, now: str = DEFAULT_NOW) -> DataFrame:
    """Accepted messages with null creation and update times set to ``now``."""
    rows = distinct_positions(
        decoded_log(spark, data_dir).filter("accepted").select(*POSITION, "create_dte", "last_update_dte")
    )
    return fill_times(rows, ITEM_SPEC, now).select("partition", "offset", "create_dte", "last_update_dte")


def dedupe_envelopes(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the log with rows landed twice collapsed to one per position, and return it."""
    out = out_dir or new_run_dir(spark, "dedupe")
    raw = spark.read.parquet(table_path(data_dir, "item_messages"))
    distinct_positions(raw).write.parquet(out)
    return read_log_folder(spark, out)


def compact_log(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the log compacted like a key-compacted topic (newest message per key and
    partition, unkeyed messages kept), and return it."""
    out = out_dir or new_run_dir(spark, "compacted")
    log_stats.compact_log(distinct_positions(item_log(spark, data_dir))).write.parquet(out)
    return read_log_folder(spark, out)


# Reference SQL (DuckDB, tables registered as views under their names) for
# the jobs above that do not need the message decoder.

_POSITIONS = "WITH m AS (SELECT DISTINCT * FROM item_messages WHERE topic = 'item_topic')"

PARTITION_OFFSETS_SQL = f"""{_POSITIONS}
SELECT "partition", min("offset") AS first_offset, max("offset") AS last_offset,
       max("offset") + 1 AS end_offset, count(*) AS messages,
       max("offset") + 1 - min("offset") - count(*) AS missing,
       min("timestamp") AS min_timestamp, max("timestamp") AS max_timestamp
FROM m GROUP BY "partition"
"""

OFFSET_GAPS_SQL = f"""{_POSITIONS},
n AS (SELECT "partition", "offset", lead("offset") OVER (PARTITION BY "partition" ORDER BY "offset") AS nxt FROM m)
SELECT "partition", "offset" + 1 AS gap_start, nxt - 1 AS gap_end, nxt - "offset" - 1 AS gap_size
FROM n WHERE nxt > "offset" + 1
"""

LATE_MESSAGES_SQL = f"""{_POSITIONS},
p AS (SELECT "partition", "offset", "timestamp",
             max("timestamp") OVER (PARTITION BY "partition" ORDER BY "offset"
                                    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_max
      FROM m)
SELECT "partition", "offset", "timestamp", prior_max, epoch_us(prior_max) - epoch_us("timestamp") AS lateness_us
FROM p WHERE "timestamp" < prior_max
"""

DUPLICATE_DELIVERIES_SQL = f"""{_POSITIONS},
s AS (SELECT "partition", "offset",
             min("offset") OVER (PARTITION BY "partition", key, value) AS first_offset,
             count(*) OVER (PARTITION BY "partition", key, value) AS copies
      FROM m)
SELECT "partition", "offset", first_offset, copies FROM s WHERE "offset" > first_offset
"""

MESSAGES_BY_TAG_SQL = f"""{_POSITIONS},
t AS (SELECT CASE WHEN key IS NULL THEN '(none)'
                  WHEN starts_with(decode(key), 'manual-item-group_') THEN 'manual-item-group'
                  WHEN starts_with(decode(key), 'item_group_') THEN 'item_group'
                  ELSE '(other)' END AS tag,
             CASE WHEN key IS NULL THEN NULL
                  WHEN starts_with(decode(key), 'manual-item-group_') THEN substr(decode(key), 19)
                  WHEN starts_with(decode(key), 'item_group_') THEN substr(decode(key), 12)
                  ELSE decode(key) END AS item
      FROM m)
SELECT tag, count(*) AS messages, count(DISTINCT item) AS items FROM t GROUP BY tag
"""

REPLAY_FROM_TIME_SQL = f"""{_POSITIONS},
s AS (SELECT "partition", min("offset") FILTER (WHERE "timestamp" >= TIMESTAMPTZ '2026-02-15 00:00:00+00') AS start_offset
      FROM m GROUP BY "partition")
SELECT s."partition", s.start_offset,
       (SELECT count(*) FROM m WHERE m."partition" = s."partition" AND m."offset" >= s.start_offset) AS messages_from
FROM s
"""

DEDUPE_ENVELOPES_SQL = "SELECT DISTINCT * FROM item_messages"

COMPACT_LOG_SQL = f"""{_POSITIONS}
SELECT * FROM m
WHERE key IS NULL
   OR "offset" = (SELECT max(o."offset") FROM m o WHERE o."partition" = m."partition" AND o.key = m.key)
"""


def reject_reasons_by_field(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected messages per partition, rule and field (a structural failure has no field),
    so producers can see which fields they send wrongly."""
    d = distinct_positions(decoded_log(spark, data_dir).filter(~F.col("accepted")).select(*POSITION, "error"))
    rule = F.when(F.col("error").contains(": "), F.substring_index("error", ": ", 1)).otherwise(F.col("error"))
    fields = F.when(
        F.col("error").contains(": "), F.split(F.substring_index("error", ": ", -1), ", ")
    ).otherwise(F.array(F.lit(None).cast("string")))
    return (
        d.select("partition", rule.alias("rule"), F.explode(fields).alias("field"))
        .groupBy("partition", "rule", "field")
        .agg(F.count(F.lit(1)).alias("messages"))
    )


def item_id_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Items named under more than one spelling (case, surrounding spaces) across the log's
    accepted messages and the source and sink tables: one row per spelling and place."""
    log_ids = accepted_items(spark, data_dir).select(F.col("item_id"), F.lit("log").alias("found_in"))
    src = item_source(spark, data_dir).select("item_id", F.lit("item_source").alias("found_in"))
    sink = item_sink(spark, data_dir).select("item_id", F.lit("item_sink").alias("found_in"))
    seen = (
        log_ids.unionByName(src)
        .unionByName(sink)
        .groupBy("item_id", "found_in")
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .withColumn("canonical_id", F.upper(F.trim("item_id")))
    )
    # After the aggregation a canonical id has one row per spelling and place,
    # so this window is small for every id; the log is read once.
    w = Window.partitionBy("canonical_id")
    marked = seen.withColumn("_variants", F.min("item_id").over(w) != F.max("item_id").over(w))
    return marked.filter("_variants").select(
        "canonical_id", F.col("item_id").alias("spelling"), "found_in", "occurrences"
    )


def field_type_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages per field name, day and JSON type, to see when a producer began to send a field differently."""
    msgs = distinct_positions(item_log(spark, data_dir).select(*POSITION, "timestamp", "value"))
    return log_stats.field_types(msgs.select("timestamp", utf8_text("value").alias("value_text")))


def database_key_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Item ids of the tables and the log that a relational sink would merge into one row, because
    its keys ignore case and accents; to be mended before delivery."""
    d = decoded_log(spark, data_dir).filter(F.col("accepted") & F.col("item_id").isNotNull())
    ids = item_source(spark, data_dir).select("item_id").unionByName(item_sink(spark, data_dir).select("item_id"))
    return log_stats.colliding_keys(ids, d.select(*POSITION, "timestamp", "item_id"))


def partition_load_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per log partition: its messages and share of the log, and its busiest item (most
    accepted messages, ties to the smaller id) with that item's share of the partition."""
    msgs = distinct_positions(item_log(spark, data_dir).select(*POSITION))
    per_partition = msgs.groupBy("partition").agg(F.count(F.lit(1)).alias("messages"))
    per_item = accepted_items(spark, data_dir).groupBy("partition", "item_id").agg(F.count(F.lit(1)).alias("n"))
    busiest = per_item.groupBy("partition").agg(F.min(F.struct((-F.col("n")).alias("neg"), "item_id")).alias("_b"))
    total = F.sum("messages").over(Window.partitionBy())
    return (
        per_partition.join(busiest, "partition", "left")
        .select(
            "partition",
            "messages",
            (F.col("messages") / total).cast("double").alias("share_of_log"),
            F.col("_b.item_id").alias("top_item"),
            (-F.col("_b.neg")).cast("bigint").alias("top_item_messages"),
            ((-F.col("_b.neg")) / F.col("messages")).cast("double").alias("top_item_share"),
        )
    )
