"""Keyed upsert of record batches into a relational table through JDBC.

Each batch is reduced to the latest row per key, written in parallel to a
staging table with Spark's JDBC writer (``batchsize`` rows per round trip),
and applied with one set-based statement run on the database, retried a
bounded number of times. The statement replaces whole rows of existing keys
and inserts new ones; nothing is deleted.

Needs a database server and its JDBC driver on the classpath; nothing here
starts one.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame

from ..spec import ITEM_SPEC, RecordSpec


def merge_statement(table: str, staging: str, spec: RecordSpec, dialect: str = "mysql") -> str:
    """The statement that applies a staging table to the target, for ``mysql`` or ``ansi`` MERGE."""
    cols = spec.names
    key = spec.key[0]
    col_list = ", ".join(cols)
    if dialect == "mysql":
        updates = ", ".join(f"{c} = VALUES({c})" for c in cols if c != key)
        return f"INSERT INTO {table} ({col_list}) SELECT {col_list} FROM {staging} ON DUPLICATE KEY UPDATE {updates}"
    sets = ", ".join(f"t.{c} = s.{c}" for c in cols if c != key)
    vals = ", ".join(f"s.{c}" for c in cols)
    return (
        f"MERGE INTO {table} t USING {staging} s ON t.{key} = s.{key} "
        f"WHEN MATCHED THEN UPDATE SET {sets} WHEN NOT MATCHED THEN INSERT ({col_list}) VALUES ({vals})"
    )


def run_statement(spark, url: str, sql: str, properties: dict) -> None:
    """Run one statement on the database through the JVM's JDBC driver manager."""
    jvm = spark.sparkContext._jvm
    props = jvm.java.util.Properties()
    for k, v in properties.items():
        props.setProperty(k, str(v))
    conn = jvm.java.sql.DriverManager.getConnection(url, props)
    try:
        stmt = conn.createStatement()
        stmt.executeUpdate(sql)
        stmt.close()
    finally:
        conn.close()


def upsert_jdbc(
    changes: DataFrame,
    url: str,
    table: str,
    spec: RecordSpec = ITEM_SPEC,
    properties: dict | None = None,
    staging: str | None = None,
    dialect: str = "mysql",
    batch_size: int = 1000,
    retries: int = 3,
    backoff_seconds: float = 0.2,
) -> None:
    """Upsert ``changes`` (one row per key, record columns) into ``table``.

    The staging write is overwritten on every attempt, so a retry after a
    failure applies the same rows again, which leaves the same table.
    """
    properties = dict(properties or {})
    staging = staging or f"{table}_staging"
    rows = changes.select(*spec.names)
    statement = merge_statement(table, staging, spec, dialect)
    for attempt in range(retries + 1):
        try:
            (
                rows.write.format("jdbc")
                .option("url", url)
                .option("dbtable", staging)
                .option("batchsize", str(batch_size))
                .option("truncate", "true")
                .options(**properties)
                .mode("overwrite")
                .save()
            )
            run_statement(changes.sparkSession, url, statement, properties)
            return
        except Exception:
            if attempt == retries:
                raise
            time.sleep(backoff_seconds * (2**attempt))
