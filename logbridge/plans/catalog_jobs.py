"""Jobs over the source and sink item tables: counts, pages, profiles,
reconciliation and hierarchy checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.codec import conformed_columns, dense_json, sparse_json
from ..functions.timestamps import parse_iso_text, to_iso_text
from ..operators import ordering
from ..operators.cleanse import conform_rows
from ..operators.decode import decode_messages
from ..operators.classify import predict_missing
from ..operators.hierarchy import ancestry
from ..operators.merge import record_differences, replace_where, upsert_latest
from ..operators.similarity import near_duplicates
from ..sources.tables import scan_table, table_path
from ..spec import ITEM_SPEC
from ..storage import new_run_dir

TAGS = ("item_group", "manual-item-group")


def item_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """The source item table in the 88-column record schema."""
    return scan_table(spark, table_path(data_dir, "item_source"), ITEM_SPEC)


def item_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sink item table in the 88-column record schema."""
    return scan_table(spark, table_path(data_dir, "item_sink"), ITEM_SPEC)


def scan_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the whole source table into the record schema, split across tasks by file blocks."""
    return item_source(spark, data_dir)


def count_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of the source table (a partial count per task, then one sum)."""
    return spark.read.parquet(table_path(data_dir, "item_source")).agg(F.count(F.lit(1)).alias("n"))


def browse_items_page(spark: SparkSession, data_dir: str, page: int = 0, size: int = 15) -> DataFrame:
    """One zero-based page of the source table in item_id order."""
    return ordering.page_rows(item_source(spark, data_dir), "item_id", page, size)


def item_page_index(spark: SparkSession, data_dir: str, size: int = 15, index_dir: str | None = None) -> DataFrame:
    """Store the item_id range of every page of the source table and return the stored index.

    ``operators.ordering.indexed_page`` fetches any page by its range, however deep it lies.
    """
    out = index_dir or new_run_dir(spark, "page-index")
    ordering.page_index(item_source(spark, data_dir), "item_id", size).write.parquet(out)
    return spark.read.schema("number int, first_item_id string, last_item_id string, items int").parquet(out)


def page_totals(spark: SparkSession, data_dir: str, page: int = 0, size: int = 15) -> DataFrame:
    """Total rows and pages that go with one page of the source table."""
    return ordering.page_totals(spark.read.parquet(table_path(data_dir, "item_source")), page, size)


def take_first(spark: SparkSession, data_dir: str, n: int = 100) -> DataFrame:
    """The first ``n`` source rows in item_id order (a top-k per task, then a merge)."""
    return ordering.take_first(item_source(spark, data_dir), n, "item_id")


def split_halves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag the first half of the source rows by item_id 'item_group', the rest 'manual-item-group'."""
    ids = spark.read.parquet(table_path(data_dir, "item_source")).select("item_id")
    return ordering.split_halves(ids, "item_id", TAGS).select("item_id", "tag")


def routing_key(spark: SparkSession, data_dir: str, tag: str = "item_group") -> DataFrame:
    """Message key of each source item: tag, underscore, item id."""
    ids = spark.read.parquet(table_path(data_dir, "item_source")).select("item_id")
    return ordering.routing_key(ids, tag).select("item_id", "key")


def conform_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Source rows typed to the record: null integers 0, one-character fields cut to one."""
    return conform_rows(item_source(spark, data_dir), ITEM_SPEC)


def encode_dense(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each source row as a JSON message with all 88 fields, nulls written out."""
    conformed = conform_rows(item_source(spark, data_dir), ITEM_SPEC)
    return conformed.select("item_id", dense_json(ITEM_SPEC).alias("value"))


def encode_sparse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each source row as a JSON message without its null fields."""
    conformed = item_source(spark, data_dir).select(*conformed_columns(ITEM_SPEC, zero_fill=False))
    return conformed.select("item_id", sparse_json(ITEM_SPEC).alias("value"))


def iso_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """The two time columns as zoneless ISO text, and that text parsed back."""
    src = item_source(spark, data_dir).select("item_id", "create_dte", "last_update_dte")
    texts = src.select(
        "item_id",
        to_iso_text("create_dte").alias("create_dte_text"),
        to_iso_text("last_update_dte").alias("last_update_dte_text"),
    )
    return texts.select(
        "item_id",
        "create_dte_text",
        "last_update_dte_text",
        parse_iso_text("create_dte_text").alias("create_dte_back"),
        parse_iso_text("last_update_dte_text").alias("last_update_dte_back"),
    )


def _as_text(f, c):
    if f.kind == "timestamp":
        return to_iso_text(c)
    return c.cast("string")


def roundtrip_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode source rows as dense messages, decode them again and list every column
    that does not come back equal to the conformed row. A correct build returns nothing."""
    conformed = conform_rows(item_source(spark, data_dir), ITEM_SPEC)
    messages = conformed.select(
        F.col("item_id").alias("_src_id"),
        F.lit(None).cast("binary").alias("key"),
        dense_json(ITEM_SPEC).cast("binary").alias("value"),
        F.lit("roundtrip").alias("topic"),
        F.lit(0).alias("partition"),
        F.lit(0).cast("bigint").alias("offset"),
    )
    decoded = decode_messages(messages, ITEM_SPEC)
    expected = conformed.select(*[F.col(n).alias(f"_e_{n}") for n in ITEM_SPEC.names], F.col("item_id").alias("_src_id"))
    # Merged, since decoded rows take far more room than their estimate says: a broadcast
    # would gather the whole table in one place.
    joined = decoded.join(expected.hint("merge"), "_src_id")
    diffs = F.array(
        *[
            F.when(
                ~F.col(f.name).eqNullSafe(F.col(f"_e_{f.name}")) | ~F.col("decodable"),
                F.struct(
                    F.lit(f.name).alias("column_name"),
                    _as_text(f, F.col(f"_e_{f.name}")).alias("expected"),
                    _as_text(f, F.col(f.name)).alias("actual"),
                ),
            )
            for f in ITEM_SPEC.fields
        ]
    )
    return joined.select(F.col("_src_id").alias("item_id"), F.explode(F.array_compact(diffs)).alias("d")).select(
        "item_id", "d.column_name", "d.expected", "d.actual"
    )


def items_by_hierarchy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Source items per company, department and class with subtotals and a grand total.

    One pass with a rollup; ``level`` tells a subtotal from a group of null ids.
    An empty table has a grand total of 0.
    """
    ids = ["company_id", "dept_id", "class_id"]
    src = spark.read.parquet(table_path(data_dir, "item_source")).select(*ids, F.lit(1).alias("_n"))
    # A row that counts nothing gives an empty table its total; groups made by it alone go.
    extra = spark.range(1).select(*[F.lit(None).cast("int").alias(c) for c in ids], F.lit(0).alias("_n"))
    return (
        src.unionByName(extra)
        .rollup(*ids)
        .agg(F.sum("_n").alias("items"), F.grouping_id(*ids).alias("_gid"))
        .filter((F.col("items") > 0) | (F.col("_gid") == 7))
        .select(
            "company_id",
            "dept_id",
            "class_id",
            (F.lit(3) - F.bit_count("_gid")).cast("int").alias("level"),
            "items",
        )
    )


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nulls, empty strings, exact distinct values and longest text of every source column.

    The table is unpivoted to (column, value) pairs and grouped twice, so the
    distinct counts of all columns share one shuffle that combines map-side.
    """
    src = item_source(spark, data_dir)
    pairs = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(f.name).alias("c"),
                    F.lit(f.kind in ("text", "char")).alias("t"),
                    F.col(f.name).cast("string").alias("v"),
                )
                for f in ITEM_SPEC.fields
            ]
        )
    )
    values = src.select(pairs.alias("p")).groupBy("p.c", "p.t", "p.v").agg(F.count(F.lit(1)).alias("n"))
    # A null seen 0 times for every column, so an empty table has its rows too.
    columns = F.explode(
        F.array(*[F.struct(F.lit(f.name).alias("c"), F.lit(f.kind in ("text", "char")).alias("t")) for f in ITEM_SPEC.fields])
    )
    unseen = spark.range(1).select(columns.alias("p")).selectExpr("p.c", "p.t", "CAST(NULL AS STRING) AS v", "0L AS n")
    out = values.unionByName(unseen).groupBy("c", "t").agg(
        F.sum(F.when(F.col("v").isNull(), F.col("n")).otherwise(0)).alias("nulls"),
        F.sum(F.when(F.col("t") & (F.col("v") == ""), F.col("n")).otherwise(0)).alias("empty_strings"),
        F.count("v").alias("distinct_values"),
        F.max(F.when(F.col("t"), F.length("v"))).alias("max_length"),
    )
    return out.select(
        F.col("c").alias("column_name"),
        F.col("nulls").cast("bigint").alias("nulls"),
        F.col("empty_strings").cast("bigint").alias("empty_strings"),
        F.col("distinct_values").cast("bigint").alias("distinct_values"),
        F.col("max_length").cast("int").alias("max_length"),
    )


def reconcile_source_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each item_id of either table: only in source, only in sink, different or the same,
    with the number of differing columns."""
    d = record_differences(item_source(spark, data_dir), item_sink(spark, data_dir), ITEM_SPEC)
    n = sum((F.col(f"_d_{f.name}").cast("int") for f in ITEM_SPEC.non_key), F.lit(0))
    both = F.col("_in_left") & F.col("_in_right")
    return d.select(
        "item_id",
        F.when(~F.col("_in_right"), F.lit("only_source"))
        .when(~F.col("_in_left"), F.lit("only_sink"))
        .when(n > 0, F.lit("different"))
        .otherwise(F.lit("same"))
        .alias("state"),
        F.when(both, n).cast("int").alias("differing"),
    )


def column_diff_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """For ids in both tables, how many hold a different value in each column."""
    d = record_differences(item_source(spark, data_dir), item_sink(spark, data_dir), ITEM_SPEC)
    d = d.filter(F.col("_in_left") & F.col("_in_right"))
    sums = d.agg(*[F.count_if(f"_d_{f.name}").alias(f.name) for f in ITEM_SPEC.non_key])
    rows = F.explode(
        F.array(
            *[F.struct(F.lit(f.name).alias("column_name"), F.col(f.name).alias("differing")) for f in ITEM_SPEC.non_key]
        )
    )
    return sums.select(rows.alias("r")).select("r.column_name", "r.differing")


def hierarchy_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Items whose parent does not exist, or whose grandparent is not the parent's parent."""
    src = spark.read.parquet(table_path(data_dir, "item_source")).select("item_id", "item_parent", "item_grandparent")
    parents = src.select(F.col("item_id").alias("_pid"), F.col("item_parent").alias("expected_grandparent"))
    children = src.filter(F.col("item_parent").isNotNull())
    joined = children.join(parents, children["item_parent"] == parents["_pid"], "left")
    problem = F.when(F.col("_pid").isNull(), F.lit("dangling_parent")).when(
        ~F.col("item_grandparent").eqNullSafe(F.col("expected_grandparent")), F.lit("grandparent_mismatch")
    )
    return (
        joined.select(
            "item_id",
            "item_parent",
            "item_grandparent",
            F.when(F.col("_pid").isNotNull(), F.col("expected_grandparent")).alias("expected_grandparent"),
            problem.alias("problem"),
        )
        .filter(F.col("problem").isNotNull())
    )


def upsert_source_into_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sink after upserting every source row by item_id: new ids inserted,
    existing ones replaced whole, nothing deleted."""
    return upsert_latest(item_sink(spark, data_dir), item_source(spark, data_dir), "item_id")


def replace_prefix(spark: SparkSession, data_dir: str, prefix: str = "SKU-0000000001") -> DataFrame:
    """Re-runnable bulk load: drop sink rows whose item_id starts with ``prefix`` and
    insert the source rows with that prefix."""
    pred = F.col("item_id").startswith(prefix)
    return replace_where(item_sink(spark, data_dir), item_source(spark, data_dir), pred)


def item_ancestry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each source item's top ancestor through parent links, its depth, and whether the chain cycles."""
    src = spark.read.parquet(table_path(data_dir, "item_source")).select("item_id", "item_parent")
    return ancestry(src, "item_id", "item_parent")


# Reference SQL (DuckDB, tables registered as views under their names) for
# the jobs above whose result SQL can state directly.

COUNT_ITEMS_SQL = "SELECT count(*) AS n FROM item_source"

PAGE_TOTALS_SQL = """
SELECT count(*) AS total_elements,
       CAST(ceil(count(*) / 15.0) AS BIGINT) AS total_pages,
       CAST(0 AS INTEGER) AS number,
       CAST(15 AS INTEGER) AS size
FROM item_source
"""

FIRST_PAGE_SQL = "SELECT * FROM item_source ORDER BY item_id LIMIT 15 OFFSET 0"

FIRST_100_ITEMS_SQL = "SELECT * FROM item_source ORDER BY item_id LIMIT 100"

ALL_ITEMS_SQL = "SELECT * FROM item_source"

SPLIT_HALVES_SQL = """
SELECT item_id,
       CASE WHEN row_number() OVER (ORDER BY item_id) <= (count(*) OVER ()) // 2
            THEN 'item_group' ELSE 'manual-item-group' END AS tag
FROM item_source
"""

ROUTING_KEY_SQL = "SELECT item_id, 'item_group_' || item_id AS key FROM item_source"

ITEMS_BY_HIERARCHY_SQL = """
SELECT company_id, dept_id, class_id,
       CAST(3 - grouping(company_id) - grouping(dept_id) - grouping(class_id) AS INTEGER) AS level,
       count(*) AS items
FROM item_source
GROUP BY ROLLUP (company_id, dept_id, class_id)
"""

HIERARCHY_CONSISTENCY_SQL = """
SELECT c.item_id, c.item_parent, c.item_grandparent,
       p.item_parent AS expected_grandparent,
       CASE WHEN p.item_id IS NULL THEN 'dangling_parent' ELSE 'grandparent_mismatch' END AS problem
FROM item_source c LEFT JOIN item_source p ON p.item_id = c.item_parent
WHERE c.item_parent IS NOT NULL
  AND (p.item_id IS NULL OR c.item_grandparent IS DISTINCT FROM p.item_parent)
"""

ITEM_ANCESTRY_SQL = """
WITH RECURSIVE walk(start_id, cur, depth, path) AS (
    SELECT item_id, item_id, 0, [item_id] FROM item_source
    UNION ALL
    SELECT w.start_id, p.item_id, w.depth + 1, list_append(w.path, p.item_id)
    FROM walk w
    JOIN item_source c ON c.item_id = w.cur
    JOIN item_source p ON p.item_id = c.item_parent
    WHERE NOT list_contains(w.path, p.item_id)
),
last AS (
    SELECT start_id, arg_max(cur, depth) AS cur, max(depth) AS depth FROM walk GROUP BY start_id
)
SELECT l.start_id AS item_id,
       CASE WHEN p.item_id IS NULL THEN l.cur END AS root_id,
       CASE WHEN p.item_id IS NULL THEN CAST(l.depth AS INTEGER) END AS depth,
       p.item_id IS NOT NULL AS in_cycle
FROM last l
JOIN item_source c ON c.item_id = l.cur
LEFT JOIN item_source p ON p.item_id = c.item_parent
"""

UPSERT_SOURCE_INTO_SINK_SQL = """
SELECT * FROM item_sink WHERE item_id NOT IN (SELECT item_id FROM item_source)
UNION ALL
SELECT * FROM item_source
"""

REPLACE_PREFIX_SQL = """
SELECT * FROM item_sink WHERE NOT starts_with(item_id, 'SKU-0000000001')
UNION ALL
SELECT * FROM item_source WHERE starts_with(item_id, 'SKU-0000000001')
"""

ISO_TIMESTAMPS_SQL = """
SELECT item_id,
       regexp_replace(strftime(create_dte, '%Y-%m-%dT%H:%M:%S.%f'), '\\.?0{1,6}$', '') AS create_dte_text,
       regexp_replace(strftime(last_update_dte, '%Y-%m-%dT%H:%M:%S.%f'), '\\.?0{1,6}$', '') AS last_update_dte_text,
       create_dte AS create_dte_back,
       last_update_dte AS last_update_dte_back
FROM item_source
"""


def _profile_sql(spec) -> str:
    parts = []
    for f in spec.fields:
        c = '"' + f.name + '"'
        text = f.kind in ("text", "char")
        empty = f"count(*) FILTER (WHERE {c} = '')" if text else "0"
        longest = f"max(length({c}))" if text else "NULL"
        parts.append(
            f"SELECT '{f.name}' AS column_name, count(*) - count({c}) AS nulls, CAST({empty} AS BIGINT) AS empty_strings, "
            f"count(DISTINCT {c}) AS distinct_values, CAST({longest} AS INTEGER) AS max_length FROM item_source"
        )
    return "\nUNION ALL\n".join(parts)


def _reconcile_sql(spec) -> str:
    diff = " + ".join(f'CAST(s."{f.name}" IS DISTINCT FROM k."{f.name}" AS INTEGER)' for f in spec.non_key)
    return f"""
SELECT coalesce(s.item_id, k.item_id) AS item_id,
       CASE WHEN k.item_id IS NULL THEN 'only_source'
            WHEN s.item_id IS NULL THEN 'only_sink'
            WHEN ({diff}) > 0 THEN 'different' ELSE 'same' END AS state,
       CASE WHEN s.item_id IS NOT NULL AND k.item_id IS NOT NULL THEN CAST(({diff}) AS INTEGER) END AS differing
FROM item_source s FULL OUTER JOIN item_sink k ON s.item_id = k.item_id
"""


def _column_diff_sql(spec) -> str:
    parts = [
        f"SELECT '{f.name}' AS column_name, count(*) FILTER (WHERE s.\"{f.name}\" IS DISTINCT FROM k.\"{f.name}\") AS differing "
        "FROM item_source s JOIN item_sink k ON s.item_id = k.item_id"
        for f in spec.non_key
    ]
    return "\nUNION ALL\n".join(parts)


COLUMN_PROFILE_SQL = _profile_sql(ITEM_SPEC)
RECONCILE_SOURCE_SINK_SQL = _reconcile_sql(ITEM_SPEC)
COLUMN_DIFF_COUNTS_SQL = _column_diff_sql(ITEM_SPEC)


def similar_item_descriptions(spark: SparkSession, data_dir: str, threshold: float = 0.8) -> DataFrame:
    """Pairs of source items whose long descriptions are near copies (MinHash estimate of
    the Jaccard similarity of their words and word pairs), each linked to the smallest
    item id of its group."""
    src = spark.read.parquet(table_path(data_dir, "item_source")).select("item_id", "item_long_desc")
    return near_duplicates(src, "item_id", "item_long_desc", threshold)


def predict_missing_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """A proposed class_id for each source item without one, learnt from the classified items."""
    return predict_missing(item_source(spark, data_dir))

ITEM_PAGE_INDEX_SQL = """
WITH n AS (SELECT item_id, CAST((row_number() OVER (ORDER BY item_id) - 1) // 15 AS INTEGER) AS number FROM item_source)
SELECT number, min(item_id) AS first_item_id, max(item_id) AS last_item_id, CAST(count(*) AS INTEGER) AS items
FROM n GROUP BY number
"""
