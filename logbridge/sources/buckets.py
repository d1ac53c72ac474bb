"""Tables stored in buckets by key, so that a merge leaves the table where it lies.

A bucket holds the rows whose key has the same hash, in files of its own. Joining
such a table on the key shuffles only the other side: a merge moves the changes,
however large the table is, and the merged rows are already dealt out for the next
version. Spark keeps the layout in the session's catalog; ``open_buckets`` states it
again for a folder that an earlier session wrote.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ..operators.merge import upsert_by_position
from .log_folder import path_exists


def _table_name() -> str:
    return f"buckets_{uuid.uuid4().hex}"


def write_buckets(rows: DataFrame, path: str, key: str, buckets: int) -> DataFrame:
    """Store ``rows`` in a new folder in ``buckets`` buckets by ``key`` and return the stored table.

    The number stays with the table, so choose it for the size the table will reach:
    a task of a later merge reads one bucket.
    """
    if path_exists(rows.sparkSession, path):
        raise FileExistsError(path)
    name = _table_name()
    rows.write.format("parquet").bucketBy(buckets, key).sortBy(key).option("path", path).saveAsTable(name)
    return rows.sparkSession.table(name)


def open_buckets(spark: SparkSession, path: str, schema: StructType, key: str, buckets: int) -> DataFrame:
    """A table that ``write_buckets`` stored, with the same ``key`` and ``buckets`` as then."""
    name = _table_name()
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    spark.sql(
        f"CREATE TABLE {name} ({columns}) USING parquet OPTIONS (path {_literal(path)}) "
        f"CLUSTERED BY (`{key}`) SORTED BY (`{key}`) INTO {buckets} BUCKETS"
    )
    return spark.table(name)


def _literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def merge_buckets(table: DataFrame, changes: DataFrame, path: str, key: str, buckets: int) -> DataFrame:
    """Lay ``changes`` over a bucketed table and store the result as its next version in the folder ``path``.

    Both carry the position of each row's message, and the later message wins (see
    ``upsert_by_position``), so repeated changes alter nothing. The version before stays as it is.
    """
    spread = changes.repartition(buckets, key)
    return write_buckets(upsert_by_position(table, spread, key), path, key, buckets)
