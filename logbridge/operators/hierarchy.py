"""Parent links between records: top ancestors, depths and cycles.

Chains are followed by pointer doubling: every round, each unfinished item
jumps to where its current target had got to in the previous round, so a
chain of length L is resolved in about log2(L) rounds, each one distributed
join. Items whose chain never reaches a top item (a cycle, or a path into one)
stop making progress; the loop ends at the first round in which no item
finishes. Each round's state is checkpointed to the shared folder, so the
lineage stays short and a lost executor costs at most one round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..storage import ensure_checkpoint_dir


def ancestry(items: DataFrame, id_col: str = "item_id", parent_col: str = "item_parent") -> DataFrame:
    """Per item: ``root_id`` (last item reached following parent links), ``depth``
    (links followed) and ``in_cycle``; root and depth are null for items in or
    leading into a cycle. A parent that names no item ends the chain.

    Ids must be unique.
    """
    spark = items.sparkSession
    ensure_checkpoint_dir(spark)
    nodes = items.select(F.col(id_col).alias("x"), F.col(parent_col).alias("p"))
    known = nodes.select(F.col("x").alias("p"), F.lit(True).alias("_known"))
    linked = nodes.join(known, "p", "left")
    state = linked.select(
        "x",
        F.when(F.col("_known"), F.col("p")).otherwise(F.col("x")).alias("a"),
        F.when(F.col("_known"), F.lit(1)).otherwise(F.lit(0)).cast("bigint").alias("d"),
        F.col("_known").isNull().alias("fin"),
    ).checkpoint()
    remaining = state.filter(~F.col("fin")).count()
    while remaining > 0:
        ahead = state.select(
            F.col("x").alias("a"), F.col("a").alias("a2"), F.col("d").alias("d2"), F.col("fin").alias("fin2")
        )
        moved = (
            state.filter(~F.col("fin"))
            .join(ahead, "a")
            .select("x", F.col("a2").alias("a"), (F.col("d") + F.col("d2")).alias("d"), F.col("fin2").alias("fin"))
        )
        state = state.filter("fin").unionByName(moved).checkpoint()
        now = state.filter(~F.col("fin")).count()
        if now == remaining:
            break
        remaining = now
    return state.select(
        F.col("x").alias(id_col),
        F.when(F.col("fin"), F.col("a")).alias("root_id"),
        F.when(F.col("fin"), F.col("d")).cast("int").alias("depth"),
        (~F.col("fin")).alias("in_cycle"),
    )
