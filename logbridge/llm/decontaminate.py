"""Benchmark decontamination: documents that hold a benchmark item, whole or nearly so.

An item of n words is compared with n-word windows of the documents:

1. Only windows that line up with the item at one of its five-word shingles can
   be similar to it. Every document shingle is looked up among the items'
   shingles, and each run of matches gives one window. Items of fewer words are
   looked up by runs of their own size.
2. Windows and items get 64-bit SimHash fingerprints over their words. An index
   finds all items whose fingerprint is within ``RADIUS`` bits: fingerprints
   are cut into eight blocks, and of two that differ in at most 23 bits, one
   block differs in at most two. The items are indexed under each block's value
   and every value one or two bits away, so no pair within the radius is missed.
   Texts whose similarity reaches 0.8 share eight ninths of their words, which
   puts about 10 bits between them and more than 23 once in 100,000 pairs.
3. The exact similarity decides: common shingles by all shingles, each weighted
   with how often it occurs.

Everything runs as DataFrame expressions inside the JVM.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table
from .corpus import documents, stored

SHINGLE_WORDS = 5
THRESHOLD = 80
BLOCKS = 8
#: Bits that an indexed block value may be away from the one looked up.
BLOCK_RADIUS = 2
RADIUS = (BLOCK_RADIUS + 1) * BLOCKS - 1
#: Item shingles looked up at once: about 50 MB in every executor. Larger benchmarks are searched in several passes.
LOOKUP_SHINGLES = 1_000_000


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once however often ``use`` reads it."""
    return F.transform(F.array(value), use)[0]


def word_hashes(text: Column) -> Column:
    """Hashes of the lower-cased words of a text."""
    words = F.filter(F.split(F.lower(text), r"[\x20\x09-\x0D]+"), lambda w: w != "")
    return F.transform(words, lambda w: F.xxhash64(w))


def run_hashes(words: Column, size: int) -> Column:
    """Hash of every run of ``size`` words."""
    return F.transform(
        F.slice(words, 1, F.greatest(F.size(words) - size + 1, F.lit(0))),
        lambda w, i: F.xxhash64(w, *[F.get(words, i + k) for k in range(1, size)]),
    )


def shingle_hashes(words: Column) -> Column:
    """Hash of every run of five words; fewer words are one shingle, none have none."""
    hashes = run_hashes(words, SHINGLE_WORDS)
    for size in range(1, SHINGLE_WORDS):
        hashes = F.when(F.size(words) == size, run_hashes(words, size)).otherwise(hashes)
    return hashes


def fingerprint(words: Column) -> Column:
    """SimHash: each bit is what most of the words' hashes have there. A repeated word counts anew each time."""

    def bits(hashes: Column) -> Column:
        def bit(total: Column, place: Column) -> Column:
            ones = F.size(F.filter(hashes, lambda w: F.getbit(w, place) == 1))
            return total.bitwiseOR(F.when(2 * ones > F.size(hashes), F.call_function("shiftleft", F.lit(1).cast("long"), place)).otherwise(F.lit(0).cast("long")))

        return F.aggregate(F.sequence(F.lit(0), F.lit(63)), F.lit(0).cast("long"), bit)

    return _once(counted(words), bits)


def counted(hashes: Column) -> Column:
    """Hashes told apart by how often they occurred before, so that set operations respect repeats."""

    def numbered(known: Column) -> Column:
        return F.transform(known, lambda s, i: F.xxhash64(s, F.size(F.filter(F.slice(known, F.lit(1), i), lambda t: t == s))))

    return _once(hashes, numbered)


def similarity(a: Column, b: Column, threshold: int) -> Column:
    """Common shingles by all shingles, repeats counted; null below ``threshold`` percent."""

    def ratio(sets: Column) -> Column:
        common = F.size(F.array_intersect(sets["a"], sets["b"]))
        union = F.size(sets["a"]) + F.size(sets["b"]) - common
        return F.when(common * 100 >= union * threshold, common / union)

    return _once(F.struct(counted(a).alias("a"), counted(b).alias("b")), ratio)


def _block(bits: Column, b: int) -> Column:
    return F.shiftrightunsigned(bits, 8 * b).bitwiseAND(F.lit(255).cast("long")).cast("int")


def _block_values(neighbours: bool) -> Column:
    """(block, value) pairs under which a fingerprint is found or, with ``neighbours``, indexed."""
    flips = F.array(*[F.lit(f) for f in range(256) if f.bit_count() <= (BLOCK_RADIUS if neighbours else 0)])
    blocks = F.array(*[F.struct(F.lit(b).alias("block"), _block(F.col("print"), b).alias("value")) for b in range(BLOCKS)])
    near = F.transform(
        blocks,
        lambda at: F.transform(flips, lambda f: F.struct(at["block"].alias("block"), at["value"].bitwiseXOR(f).alias("value"))),
    )
    return F.explode(F.flatten(near))


def _meeting_block(apart: Column) -> Column:
    """The first block in which two fingerprints, ``apart`` in the bits that are set, find each other."""
    return F.coalesce(*[F.when(F.bit_count(_block(apart, b)) <= BLOCK_RADIUS, b) for b in range(BLOCKS)])


def _windows(docs: DataFrame, items: DataFrame, width: int) -> DataFrame:
    """(doc_id, start, size, words) of the windows that share a run of ``width`` words with an item, in line with it.

    Of equal windows in one document the first stands for all.
    """
    at = items.select("size", F.posexplode("shingles").alias("place", "shingle"), "shingles")
    at = at.select("size", "place", "shingle", F.get("shingles", F.col("place") - 1).alias("before")).distinct()
    texts = docs.select("doc_id", word_hashes(F.col("text")).alias("words"))
    texts = texts.select("doc_id", "words", run_hashes(F.col("words"), width).alias("own"))
    # The outer form keeps the optimizer from hashing every text twice for a filter on empty arrays.
    seen = texts.select("doc_id", "words", "own", F.posexplode_outer("own").alias("spot", "shingle"))
    # A match that continues the one before it lines up the same window.
    met = seen.join(F.broadcast(at), "shingle").filter(~F.get("own", F.col("spot") - 1).eqNullSafe(F.col("before")) | F.col("before").isNull())
    start = F.greatest(F.col("spot") - F.col("place"), F.lit(0))
    lined_up = met.select("doc_id", start.alias("start"), "size", F.slice("words", start + 1, F.col("size")).alias("words"))
    return lined_up.groupBy("doc_id", "size", "words").agg(F.min("start").alias("start"))


def _search(docs: DataFrame, items: DataFrame, width: int, threshold: int) -> DataFrame:
    found = _windows(docs, items, width).withColumn("print", fingerprint(F.col("words")))
    index = items.select("item_id", "size", F.col("print").alias("item_print"), F.col("shingles").alias("item_shingles"), _block_values(True).alias("at"))
    apart = F.col("print").bitwiseXOR(F.col("item_print"))
    near = (F.bit_count(apart) <= RADIUS) & (_meeting_block(apart) == F.col("at.block"))
    pairs = found.select("*", _block_values(False).alias("at")).join(index, ["size", "at"])
    # The condition is part of the value, since the optimizer may move a filter on the value before one on the condition.
    alike = F.when(near, similarity(shingle_hashes(F.col("words")), F.col("item_shingles"), threshold))
    return pairs.select("doc_id", "item_id", "start", alike.alias("similarity")).filter("similarity is not null")


def find_leaks(docs: DataFrame, benchmark: DataFrame, threshold: int = THRESHOLD) -> DataFrame:
    """Benchmark items found in documents: (doc_id, item_id, similarity, start), one row per pair.

    ``start`` is the first word of the best window. Case is ignored. An item of
    fewer than five words is found wherever its words stand in a row. Null
    and empty items and texts match nothing; rows without an id are left out;
    repeated rows change nothing. Only ``doc_id`` and ``text``, and ``item_id``
    and ``text``, are read.
    """
    items = benchmark.filter("item_id is not null").select("item_id", word_hashes(F.col("text")).alias("words")).distinct()
    items = items.filter(F.size("words") > 0).select(
        "item_id", F.size("words").alias("size"), shingle_hashes(F.col("words")).alias("shingles"), fingerprint(F.col("words")).alias("print")
    )
    items = stored(items, "benchmark_items")
    items = items.withColumn("width", F.least("size", F.lit(SHINGLE_WORDS)))
    docs = docs.filter("doc_id is not null")
    widths = items.groupBy("width").agg(F.sum(F.size("shingles"))).collect()
    found = None
    for width, total in widths or [(SHINGLE_WORDS, 0)]:
        passes = total // LOOKUP_SHINGLES + 1
        for k in range(passes):
            part = items.filter((F.col("width") == width) & (F.pmod(F.xxhash64("item_id"), F.lit(passes)) == k))
            leaks = _search(docs, part, width, threshold)
            found = leaks if found is None else found.union(leaks)
    best = F.max(F.struct("similarity", (-F.col("start")).alias("back"))).alias("best")
    return found.groupBy("doc_id", "item_id").agg(best).select(
        "doc_id", "item_id", "best.similarity", (-F.col("best.back")).alias("start")
    )


def leaked_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every benchmark item that a document contains."""
    return find_leaks(documents(spark, data_dir), read_table(spark, data_dir, "benchmark"))
