"""Token totals by source, language and tokenizer version, maintained from changes.

A batch of changes holds signed counts: an inserted document adds its tokens, a
deleted one takes them back, a revised one does both. Each batch is summed into
a few rows per group and committed as one folder of the rollup; the totals are
the sum over all committed batches, so no earlier document is read again. A
batch that comes a second time, after a failure or a replay, changes nothing.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..storage import committed_versions, version_path
from .bpe import encoding

GROUP = ["source", "lang", "tokenizer"]
TOTALS = "source string, lang string, tokenizer string, n_docs long, n_tokens long"


def _count(content: bytes, at: int, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    encoder = encoding(content)
    for batch in batches:
        counts = [len(encoder.encode_ordinary(t)) if t else 0 for t in batch.column(at).to_pylist()]
        columns = [c for i, c in enumerate(batch.columns) if i != at]
        names = [n for i, n in enumerate(batch.schema.names) if i != at]
        yield pa.RecordBatch.from_arrays([*columns, pa.array(counts, pa.int64())], [*names, "n_tokens"])


def count_tokens(docs: DataFrame, content: bytes) -> DataFrame:
    """Tokens of each whole text by a rank file's content: (doc_id, source, lang, n_tokens). Null texts have none."""
    return docs.select("doc_id", "source", "lang", "text").mapInArrow(
        partial(_count, content, 3), "doc_id long, source string, lang string, n_tokens long"
    )


def signed_counts(changes: DataFrame) -> DataFrame:
    """Changes as signed rows.

    ``changes`` has kind (insert, delete or revise), the group columns, n_tokens
    and old_tokens. Inserts add n_tokens, deletes subtract old_tokens, revisions
    do both and leave the number of documents. Null counts are 0; other kinds
    are an error.
    """
    kind = F.coalesce("kind", F.lit("null"))
    documents = F.when(kind == "insert", 1).when(kind == "delete", -1).when(kind == "revise", 0).otherwise(
        F.raise_error(F.concat(F.lit("unknown kind of change: "), kind)).cast("int")
    )
    new = F.when(kind != "delete", F.coalesce("n_tokens", F.lit(0))).otherwise(0)
    old = F.when(kind != "insert", F.coalesce("old_tokens", F.lit(0))).otherwise(0)
    return changes.select(*GROUP, documents.cast("long").alias("n_docs"), (new - old).cast("long").alias("n_tokens"))


def commit(table_dir: str, batch_id: int, changes: DataFrame) -> bool:
    """Add a batch to the rollup in ``table_dir``; False if it is already there.

    The batch's folder counts once Spark has marked it complete. What an attempt
    that failed has left there is replaced.
    """
    if batch_id in committed_versions(changes.sparkSession, table_dir):
        return False
    sums = signed_counts(changes).groupBy(*GROUP).agg(F.sum("n_docs").alias("n_docs"), F.sum("n_tokens").alias("n_tokens"))
    sums.write.mode("overwrite").parquet(version_path(table_dir, batch_id))
    return True


def totals(spark: SparkSession, table_dir: str) -> DataFrame:
    """Current totals by group over all committed batches; groups without documents or tokens are left out."""
    paths = [version_path(table_dir, v) for v in committed_versions(spark, table_dir)]
    rows = spark.read.schema(TOTALS).parquet(*paths) if paths else spark.createDataFrame([], TOTALS)
    sums = rows.groupBy(*GROUP).agg(F.sum("n_docs").alias("n_docs"), F.sum("n_tokens").alias("n_tokens"))
    return sums.filter("n_docs != 0 or n_tokens != 0")
