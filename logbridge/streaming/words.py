"""The text stream: a constant label on every line, and running word counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.cleanse import prefix_text
from ..storage import committed_versions, stream_glob, version_path

# Unicode white space, plus the four ASCII separator controls that text tools
# also split on.
WHITESPACE = r"(?U)[\s\x{1c}-\x{1f}]+"


def text_stream(spark: SparkSession, path: str, schema: str = "line_id bigint, ts timestamp, value string") -> DataFrame:
    return spark.readStream.schema(schema).parquet(stream_glob(path))


def prefixed(lines: DataFrame, label: str = "Processed: ") -> DataFrame:
    """Each line with ``label`` in front of its text; a null text stays null."""
    return prefix_text(lines.select("line_id", "value"), "value", label)


def words(lines: DataFrame) -> DataFrame:
    """One row per word: maximal runs of non-white-space characters, compared exactly."""
    return lines.select(F.explode(F.split(F.col("value"), WHITESPACE)).alias("word")).filter(F.col("word") != "")


def word_counts(lines: DataFrame) -> DataFrame:
    """Occurrences of each word (combined map-side before the shuffle)."""
    return words(lines).groupBy("word").agg(F.count(F.lit(1)).alias("occurrences"))


def start_prefix_words(spark: SparkSession, path: str, out_dir: str, checkpoint_dir: str, available_now: bool = True):
    """Stream the labelled lines into a Parquet folder (exactly once through the file sink's log)."""
    q = prefixed(text_stream(spark, path)).writeStream.format("parquet").option("path", out_dir)
    q = q.option("checkpointLocation", checkpoint_dir)
    q = q.trigger(availableNow=True) if available_now else q.trigger(processingTime="10 seconds")
    return q.start()


def start_word_counts(spark: SparkSession, path: str, out_dir: str, checkpoint_dir: str, available_now: bool = True):
    """Stream running word counts; after each batch the full table is written as a
    new version ``v=<batch>`` of ``out_dir`` (see ``current_counts``).

    The counts live in the streaming state, so a restart from the checkpoint
    continues them without counting a line twice; a retried batch rewrites only
    its own version.
    """
    counts = word_counts(text_stream(spark, path))

    def each(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(version_path(out_dir, batch_id))

    q = counts.writeStream.outputMode("complete").foreachBatch(each).option("checkpointLocation", checkpoint_dir)
    q = q.trigger(availableNow=True) if available_now else q.trigger(processingTime="10 seconds")
    return q.start()


def current_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    """The newest complete version of a word-count folder."""
    versions = committed_versions(spark, out_dir)
    if not versions:
        return spark.createDataFrame([], "word string, occurrences bigint")
    return spark.read.parquet(version_path(out_dir, versions[-1]))
