"""Current state from a message log, and keyed merges into a target table.

**Which message wins.** Offsets order messages only within a log partition.
For each key the highest-offset message of every partition is a candidate, and
the candidate with the latest timestamp (then the higher partition) wins. When
timestamps never decrease within a partition this is the last write.

Winners are found with two aggregations that combine map-side, so a key that
holds a third of the log costs one row per task and partition before the
shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..spec import ITEM_SPEC, RecordSpec
from .sequence import scan_in_order, time_bucket

POSITION = ["topic", "partition", "offset"]


def newest_per_partition(msgs: DataFrame, key: str = "item_id") -> DataFrame:
    """The highest-offset row of each key in each log partition, all columns kept.

    These are the candidates for a key's current state. Unlike the winner itself
    they can be computed batch by batch: a later batch only ever replaces a
    candidate by one with a higher offset. Rows landed twice are identical, so
    they need no de-duplication.
    """
    row = F.struct(*[F.col(f"`{c}`") for c in msgs.columns])
    return msgs.groupBy(key, "topic", "partition").agg(F.max_by(row, "offset").alias("_r")).select("_r.*")


def latest_rows(msgs: DataFrame, key: str = "item_id") -> DataFrame:
    """The winning row of each (non-null) key, all columns kept.

    Among a key's candidates the latest timestamp wins, then the higher partition.
    The log is decoded once and never joined with itself.
    """
    row = F.struct(*[F.col(f"`{c}`") for c in msgs.columns])
    best = F.max_by(row, F.struct("timestamp", "partition", "topic"))
    return newest_per_partition(msgs, key).groupBy(key).agg(best.alias("_r")).select("_r.*")


def upsert_latest(target: DataFrame, changes: DataFrame, key: str | list[str] = "item_id") -> DataFrame:
    """Insert new keys and replace whole rows of existing keys; nothing is deleted.

    ``changes`` must hold one row per key (for example from ``latest_rows``).
    """
    keys = [key] if isinstance(key, str) else list(key)
    cols = target.columns
    kept = target.join(changes.select(*keys), keys, "left_anti")
    return kept.unionByName(changes.select(*cols))


def marked_deleted(target: DataFrame, source: DataFrame, key: str = "item_id") -> DataFrame:
    """The target with ``removed``: whether the source no longer has the row's key (compared exactly)."""
    ids = source.select(key).filter(F.col(key).isNotNull()).distinct().withColumn("_kept", F.lit(True))
    return target.join(ids, key, "left").select(*target.columns, F.col("_kept").isNull().alias("removed"))


def _quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


STORED_POSITION = ["_src_topic", "_src_partition", "_src_offset", "_src_timestamp"]


def upsert_by_position(target: DataFrame, changes: DataFrame, key: str = "item_id") -> DataFrame:
    """Merge that keeps, per key, the row from the later message.

    Both frames carry the winning message's position in ``STORED_POSITION``
    columns (null for rows of unknown origin, which any message replaces). A
    change from the same log partition wins with a higher offset; one from
    another partition wins with a later timestamp, then a higher partition.
    When timestamps never decrease within a partition this equals choosing
    the winner over all messages at once, so replaying a batch, or cutting the
    log into batches differently, leaves the same table.
    """
    cols = target.columns
    q = _quoted
    t = target.selectExpr(*[f"{q(c)} AS {q('_t_' + c)}" for c in cols])
    c = changes.selectExpr(*[f"{q(x)} AS {q('_c_' + x)}" for x in cols])
    j = t.join(c, F.col(f"_t_{key}") == F.col(f"_c_{key}"), "full")
    tk, ck = q("_t_" + key), q("_c_" + key)
    take = (
        f"({tk} IS NULL"
        f" OR ({ck} IS NOT NULL AND _t__src_offset IS NULL)"
        f" OR ({ck} IS NOT NULL AND _t__src_topic = _c__src_topic AND _t__src_partition = _c__src_partition"
        f" AND _c__src_offset > _t__src_offset)"
        f" OR ({ck} IS NOT NULL AND NOT (_t__src_topic = _c__src_topic AND _t__src_partition = _c__src_partition)"
        f" AND struct(_c__src_timestamp, _c__src_partition, _c__src_topic)"
        f" > struct(_t__src_timestamp, _t__src_partition, _t__src_topic)))"
    )
    picked = j.selectExpr("*", f"coalesce({take}, false) AS _take")
    return picked.selectExpr(
        *[f"CASE WHEN _take THEN {q('_c_' + x)} ELSE {q('_t_' + x)} END AS {q(x)}" for x in cols]
    )


def replace_where(target: DataFrame, rows: DataFrame, predicate: Column) -> DataFrame:
    """Remove target rows matching ``predicate`` and insert the matching ``rows``.

    Running it again with the same input gives the same table.
    """
    keep = target.filter(~F.coalesce(predicate, F.lit(False)))
    add = rows.filter(F.coalesce(predicate, F.lit(False)))
    return keep.unionByName(add.select(*target.columns))


def change_history(accepted: DataFrame, key: str = "item_id", bucket_seconds: int = 60) -> DataFrame:
    """Number each key's messages by (timestamp, partition, offset) and give each
    version its validity interval [timestamp, next version's timestamp).

    A key is scanned in ``bucket_seconds`` slices of message time, so even a key
    holding a third of the log is spread over many small window tasks.
    """
    return scan_in_order(
        accepted,
        group=[key],
        order=["timestamp", "partition", "offset"],
        bucket=time_bucket("timestamp", bucket_seconds),
        index="version",
        following={"timestamp": "valid_to"},
        pin=True,
    ).withColumnRenamed("timestamp", "valid_from")


def stale_winners(accepted: DataFrame, key: str = "item_id", updated: str = "last_update_dte") -> DataFrame:
    """Keys whose winning message carries an older update time than the newest one sent.

    A null update time in the winner counts as oldest; in other messages it is
    ignored. One pass of map-side-combined aggregations; no join.
    """
    per_partition = accepted.groupBy(key, "topic", "partition").agg(
        F.max_by(F.struct("offset", "timestamp", F.col(updated).alias("u")), "offset").alias("_w"),
        F.max(updated).alias("_newest"),
    )
    per_key = per_partition.groupBy(key).agg(
        F.max_by(F.struct("partition", "_w"), F.struct(F.col("_w.timestamp"), F.col("partition"), F.col("topic"))).alias(
            "_b"
        ),
        F.max("_newest").alias("newest_update"),
    )
    out = per_key.select(
        key,
        F.col("_b.partition").alias("winner_partition"),
        F.col("_b._w.offset").alias("winner_offset"),
        F.col("_b._w.u").alias("winner_update"),
        "newest_update",
    )
    return out.filter(
        F.col("newest_update").isNotNull()
        & (F.col("winner_update").isNull() | (F.col("winner_update") < F.col("newest_update")))
    )


def record_differences(left: DataFrame, right: DataFrame, spec: RecordSpec = ITEM_SPEC, key: str = "item_id"):
    """Full outer join of two record tables by key with a null-safe comparison of
    every non-key column: ``_in_left``, ``_in_right`` and one ``_d_<column>`` flag each."""
    cols = [f.name for f in spec.non_key]
    l_ = left.select(key, F.lit(True).alias("_in_left"), *[F.col(c).alias(f"_l_{c}") for c in cols])
    r_ = right.select(key, F.lit(True).alias("_in_right"), *[F.col(c).alias(f"_r_{c}") for c in cols])
    joined = l_.join(r_, key, "full")
    flags = [(~F.col(f"_l_{c}").eqNullSafe(F.col(f"_r_{c}"))).alias(f"_d_{c}") for c in cols]
    return joined.select(
        key,
        F.coalesce("_in_left", F.lit(False)).alias("_in_left"),
        F.coalesce("_in_right", F.lit(False)).alias("_in_right"),
        *flags,
    )
