"""Positional operators: global row numbers, halves, first rows and pages.

A global ``row_number()`` without a partition puts every row in one task. Here
rows are range-partitioned by the order instead, numbered inside each range
partition, and shifted by the row counts of the partitions before them. The
table of per-partition counts has one row per partition, so its size is bounded
by the partition count, and broadcasting it is safe at any data size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..storage import ensure_checkpoint_dir

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row index in its low 33 bits


def _order_columns(order) -> list[Column]:
    cols = [order] if isinstance(order, (str, Column)) else list(order)
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def global_row_number(
    df: DataFrame,
    order,
    num_partitions: int | None = None,
    name: str = "row_number",
    total: str | None = None,
    group: list[str] | None = None,
) -> DataFrame:
    """Add a 1-based position in ``order`` (unique within each group) to every row.

    Without ``group`` the position is global; with it, positions restart in each
    group. With ``total`` the row count of the row's group (or of the whole
    frame) is added under that name.
    """
    group = list(group or [])
    spark = df.sparkSession
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    cols = [F.col(g) for g in group] + _order_columns(order)
    ranged = df.repartitionByRange(n, *cols).sortWithinPartitions(*cols)
    numbered = ranged.withColumn("_mid", F.monotonically_increasing_id()).withColumns(
        {
            "_pid": F.shiftright("_mid", _LOCAL_BITS),
            "_local": F.col("_mid").bitwiseAND((1 << _LOCAL_BITS) - 1),
        }
    )
    # Range bounds are sampled, and the count branch below prunes columns, so it
    # would plan its own exchange with its own bounds. Pinning the numbered rows
    # (a reliable checkpoint in the shared folder) makes both read one layout.
    ensure_checkpoint_dir(spark)
    numbered = numbered.checkpoint(eager=True)
    # One row per range partition and group present in it: every partition holds
    # a contiguous run of (group, order), so this is at most partitions + groups rows.
    counts = numbered.groupBy("_pid", *group).agg(F.count(F.lit(1)).alias("_n"), F.min("_local").alias("_first"))
    w = Window.partitionBy(*group).orderBy("_pid") if group else Window.orderBy("_pid")
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    extra = [F.sum("_n").over(Window.partitionBy(*group)).alias(total)] if total else []
    starts = counts.select(
        "_pid", *group, "_first", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"), *extra
    )
    # Without groups the table has one row per partition, so broadcasting it is safe.
    starts = starts if group else F.broadcast(starts)
    return (
        numbered.join(starts, ["_pid", *group])
        .withColumn(name, F.col("_start") + F.col("_local") - F.col("_first") + 1)
        .drop("_mid", "_pid", "_local", "_start", "_first")
    )


def split_halves(
    df: DataFrame,
    order: str = "item_id",
    tags: tuple[str, str] = ("item_group", "manual-item-group"),
    tag_column: str = "tag",
) -> DataFrame:
    """Tag the first floor(n/2) rows in ``order`` with ``tags[0]``, the rest with ``tags[1]``.

    With an odd n the second half is the larger one.
    """
    ranked = global_row_number(df, order, name="_rank", total="_total")
    return (
        ranked.withColumn(
            tag_column,
            F.when(F.col("_rank") <= F.floor(F.col("_total") / 2), F.lit(tags[0])).otherwise(F.lit(tags[1])),
        )
        .drop("_rank", "_total")
    )


def halves_boundary(ids: DataFrame, order: str = "item_id"):
    """The last value of the first half (floor(n/2) rows) of a unique column; None when that half is empty.

    Only this column is sorted, and one value comes back to the driver.
    """
    ranked = global_row_number(ids.select(order), order, name="_rank", total="_total")
    last = ranked.filter(F.col("_rank") == F.floor(F.col("_total") / 2)).first()
    return last[order] if last else None


def take_first(df: DataFrame, n: int | None, order="item_id") -> DataFrame:
    """At most ``n`` rows in ``order``; every row when ``n`` is None."""
    ordered = df.orderBy(*_order_columns(order))
    return ordered if n is None else ordered.limit(n)


# Pages that end within this many rows are cut with a top-k per task; deeper
# pages are numbered globally instead, so no task holds page * size rows.
TOP_K_PAGE_LIMIT = 100_000


def page_rows(df: DataFrame, order="item_id", page: int = 0, size: int = 15) -> DataFrame:
    """One zero-based page in ``order`` (which must be unique); a page past the end is empty."""
    if page < 0:
        raise ValueError("page must not be negative")
    if size < 1:
        raise ValueError("size must be at least 1")
    first = page * size
    if first + size <= TOP_K_PAGE_LIMIT:
        return df.orderBy(*_order_columns(order)).offset(first).limit(size)
    numbered = global_row_number(df, order, name="_row")
    return numbered.filter(F.col("_row").between(first + 1, first + size)).orderBy("_row").drop("_row")


def page_index(df: DataFrame, order: str = "item_id", size: int = 15) -> DataFrame:
    """The range of ``order`` (unique) that each page of ``size`` rows spans: number, first, last and rows.

    Only that column is sorted.
    """
    if size < 1:
        raise ValueError("size must be at least 1")
    numbered = global_row_number(df.select(order), order, name="_row")
    page = F.floor((F.col("_row") - 1) / size).cast("int")
    return numbered.groupBy(page.alias("number")).agg(
        F.min(order).alias(f"first_{order}"), F.max(order).alias(f"last_{order}"), F.count(F.lit(1)).cast("int").alias("items")
    )


def indexed_page(df: DataFrame, index: DataFrame, page: int, order: str = "item_id") -> DataFrame:
    """One page of ``df`` by its stored range; a page outside the index is empty.

    The range reaches the scan as a filter, so of a table sorted by ``order`` only
    the page's own row groups are read, however deep the page lies.
    """
    found = index.filter(F.col("number") == page).first()
    if found is None:
        return df.limit(0)
    return df.filter(F.col(order).between(found[f"first_{order}"], found[f"last_{order}"])).orderBy(order)


def page_totals(df: DataFrame, page: int = 0, size: int = 15) -> DataFrame:
    """Totals shown with a page: total_elements, total_pages, number and size."""
    if page < 0:
        raise ValueError("page must not be negative")
    if size < 1:
        raise ValueError("size must be at least 1")
    n = F.count(F.lit(1))
    return df.agg(
        n.alias("total_elements"),
        F.ceil(n / F.lit(size)).cast("bigint").alias("total_pages"),
        F.lit(page).cast("int").alias("number"),
        F.lit(size).cast("int").alias("size"),
    )


def routing_key(df: DataFrame, tag, key: str = "item_id", name: str = "key") -> DataFrame:
    """Message key as tag, underscore and id; ``tag`` is a text or a column."""
    t = tag if isinstance(tag, Column) else F.lit(tag)
    return df.withColumn(name, F.concat(t, F.lit("_"), F.col(key)))
