"""Ordered scans inside groups that stay balanced when one group is huge.

A window partitioned only by the group (a log partition, an item) puts the
whole group in one task. Here each group is cut into buckets of a monotone
function of the order (an offset range, a time slice), windows run per
(group, bucket), and what a bucket needs from earlier or later buckets (row
counts, running maxima, the first row of the next bucket) comes from a table
with one row per bucket, joined back on (group, bucket).
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..storage import ensure_checkpoint_dir


def offset_bucket(offset: str = "offset", width: int = 1 << 16) -> Column:
    """Bucket of a unique integer position: at most ``width`` rows per group and bucket."""
    return F.floor(F.col(offset) / F.lit(width)).cast("bigint")


def time_bucket(ts: str, seconds: int = 60) -> Column:
    """Bucket of a time column, ``seconds`` wide."""
    return F.floor(F.unix_micros(F.col(ts).cast("timestamp")) / F.lit(seconds * 1_000_000)).cast("bigint")


#: Large groups of a scan for each shuffle partition, at most.
LARGE_GROUPS = 16


def large_groups(df: DataFrame, group: list[str]) -> DataFrame:
    """Groups that hold more than a sixteenth of an average task's rows, marked ``_large``.

    However many rows there are, these are at most ``LARGE_GROUPS`` for each
    shuffle partition, so the table is safe to broadcast.
    """
    sizes = df.groupBy(*group).agg(F.count(F.lit(1)).alias("_rows"))
    every = sizes.agg(F.sum("_rows").alias("_every"))
    most = LARGE_GROUPS * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return sizes.join(F.broadcast(every), F.col("_rows") * most > F.col("_every")).select(*group, F.lit(True).alias("_large"))


def scan_in_order(
    df: DataFrame,
    group: list[str],
    order: list[str],
    bucket: Column,
    index: str | None = None,
    following: dict[str, str] | None = None,
    prior_max: dict[str, str] | None = None,
    pin: bool = False,
    cut_large: bool = False,
) -> DataFrame:
    """Add per-row results of an ordered scan within each group.

    ``bucket`` must not decrease along ``order`` within a group, and ``order``
    must be unique within a group.

    - ``index``: name of a 1-based position within the group.
    - ``following``: {column: name} - the column's value in the next row of the
      group (null for the last row).
    - ``prior_max``: {column: name} - the greatest value of the column among the
      earlier rows of the group (null for the first row).

    The input is read by two branches (the windows and the per-bucket table).
    With ``pin`` it is checkpointed to the shared folder first, so costly input
    (a decoded log) is computed once.

    With ``cut_large`` only large groups are cut into buckets. The rows of the
    others need nothing from another bucket, so wide ``following`` columns are
    shuffled once and not again as the first row of each bucket.
    """
    following = following or {}
    prior_max = prior_max or {}
    b = df.withColumn("_b", bucket)
    if pin:
        ensure_checkpoint_dir(df.sparkSession)
        b = b.checkpoint(eager=True)
    if cut_large:
        # Rows without a group or bucket count for those after them, but are not in the result.
        placed = reduce(and_, [F.col(c).isNotNull() for c in [*group, "_b"]])
        b = b.withColumn("_placed", placed).join(F.broadcast(large_groups(b, group)), group, "left")
        b = b.withColumn("_b", F.when(F.col("_large"), F.col("_b")).otherwise(0))
    w = Window.partitionBy(*group, "_b").orderBy(*order)
    local = {"_li": F.row_number().over(w)}
    for c in following:
        local[f"_lf_{c}"] = F.lead(c).over(w)
    for c in prior_max:
        local[f"_lm_{c}"] = F.max(c).over(w.rowsBetween(Window.unboundedPreceding, -1))
    scanned = b.withColumns(local)

    aggs = [F.count(F.lit(1)).alias("_bn")]
    if following:
        first = F.struct(*[F.col(c).alias(c) for c in following])
        aggs.append(F.min_by(first, F.struct(*order)).alias("_bfirst"))
    for c in prior_max:
        aggs.append(F.max(c).alias(f"_bm_{c}"))
    stats = (b.filter("_large") if cut_large else b).groupBy(*group, "_b").agg(*aggs)
    wb = Window.partitionBy(*group).orderBy("_b")
    before = wb.rowsBetween(Window.unboundedPreceding, -1)
    carry = [F.coalesce(F.sum("_bn").over(before), F.lit(0)).alias("_cn"), "_bn"]
    if following:
        carry.append(F.lead("_bfirst").over(wb).alias("_nfirst"))
    for c in prior_max:
        carry.append(F.max(f"_bm_{c}").over(before).alias(f"_cm_{c}"))
    carried = stats.select(*group, "_b", *carry)

    if cut_large:
        # Merged: a row per bucket is no small table if the following columns are wide.
        out = scanned.filter("_placed").drop("_placed", "_large").join(carried.hint("merge"), [*group, "_b"], "left")
    else:
        out = scanned.join(carried, [*group, "_b"])
    results = {}
    if index:
        results[index] = F.col("_li") + F.coalesce("_cn", F.lit(0))
    for c, name in following.items():
        results[name] = F.when(F.col("_li") == F.col("_bn"), F.col(f"_nfirst.`{c}`")).otherwise(F.col(f"_lf_{c}"))
    for c, name in prior_max.items():
        results[name] = F.greatest(F.col(f"_lm_{c}"), F.col(f"_cm_{c}"))
    drop = ["_b", "_li", "_cn", "_bn"] + [f"_lf_{c}" for c in following] + [f"_lm_{c}" for c in prior_max]
    drop += [f"_cm_{c}" for c in prior_max] + (["_nfirst"] if following else [])
    return out.withColumns(results).drop(*drop)
