"""Reading corpus tables and writing intermediate results to the shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table
from ..storage import new_run_dir


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder under the session's shared folder and read it back.

    Cuts the lineage: when an executor is lost later, only work after this
    point runs again.
    """
    path = new_run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


#: Bits of the map that ``probably_among`` sends to every task: 8 MB, however many ids there are.
MAP_BITS = 1 << 26


def probably_among(df: DataFrame, ids: DataFrame, key: str) -> DataFrame:
    """The rows of ``df`` whose ``key`` is in ``ids``, and a few others whose keys hash alike.

    Put before a semi join, it spares the join from shuffling rows that have no
    partner. Only a bit per id travels.
    """
    place = F.pmod(F.xxhash64(key), F.lit(MAP_BITS))
    marks = ids.select(F.bitmap_bucket_number(place).alias("_bucket"), F.bitmap_bit_position(place).alias("_bit"))
    # Dealt out first, so that each piece of the map is made once.
    pieces = marks.repartition("_bucket").groupBy("_bucket").agg(F.bitmap_construct_agg("_bit").alias("_map"))
    asked = df.select("*", F.bitmap_bucket_number(place).alias("_bucket"), F.bitmap_bit_position(place).alias("_bit"))
    marked = "getbit(conv(hex(substring(_map, int(_bit div 8) + 1, 1)), 16, 10)::int, int(_bit % 8)) = 1"
    return asked.join(F.broadcast(pieces), "_bucket").filter(marked).select(*df.columns)


def rows_of_pairs(pairs: DataFrame, rows: DataFrame, key: str) -> DataFrame:
    """Each pair of keys with the row of either, under the aliases ``pair``, ``a`` and ``b``.

    ``pairs`` is a stored table of two columns and is read more than once. Only
    rows that some pair names are shuffled, and once for both sides: the sides
    select the same columns under the same names.
    """
    first, second = pairs.columns
    named = probably_among(rows, pairs.select(first).union(pairs.select(second)).distinct(), key)
    with_first = pairs.alias("pair").join(named.alias("a"), F.col(f"pair.{first}") == F.col(f"a.{key}"))
    return with_first.join(named.alias("b"), F.col(f"pair.{second}") == F.col(f"b.{key}"))


def parts(spark: SparkSession) -> int:
    """Number of groups for work that is dealt out by hash: one for each shuffle partition."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
