"""Exact near-duplicate groups: a metric-space join of documents under the Jaccard distance.

Two documents link when their sets of five-word shingles have a Jaccard
similarity of at least ``threshold`` per cent. The join works in four steps:

1. *Prune.* A document can only have a partner if at least ``threshold`` per
   cent of its shingles also occur elsewhere. Shingle names are dealt out by
   value and counted; most documents drop out here, whatever the corpus shares
   in single passages.
2. *Regions.* The pivots of the space are the shared shingles, rarest first.
   Each remaining text belongs to the region of its rarest pivot and is
   replicated to as many further regions as the triangle inequality leaves
   open: with n shingles, a partner within distance 1 - t must meet it in one of
   its first n - ceil(t n) + 1. Linked texts therefore share a region. Whole
   documents make poor pivots at this first level: nearly all texts are at
   distance 1 from any document, so no window would separate them.
3. *Recursion.* Inside a region, documents take over as pivots. Members are
   compared exactly with the pivots; distances to the region's first pivot
   give each member a window, and pairs whose distances differ by more than
   1 - t are never compared. Regions whose members are all connected close;
   the others continue with 64 times as many pivots, until every pair that
   could connect two groups has been decided. Members of a region's largest
   group are no pivots: the pivots of the other groups meet them all.
4. *Components.* Links join into groups named by their smallest id.

Texts with equal sets are collapsed to one representative first, so copies cost
one row each, and no group of copies is ever expanded into pairs.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .blocks import distinct_within, list_column, mix, row_sums, shingle_sets, text_blocks, words
from .components import connected_components
from .corpus import documents, parts, probably_among, rows_of_pairs, stored

SHINGLE_WORDS = 5
THRESHOLD = 80
#: Most pivots that a region gets at once.
MAX_SLOTS = 64**5


def _sets(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for block in text_blocks(batches):
        doc, name = shingle_sets(words(block, fold_case=True), SHINGLE_WORDS)
        yield block, doc, name, np.searchsorted(doc, np.arange(len(block) + 1))


def _signatures(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block, _, name, first in _sets(batches):
        sums = [row_sums(mix(name + np.uint64(salt)), first).view(np.int64) for salt in (1, 2)]
        yield pa.RecordBatch.from_arrays(
            [pa.array(block.column("doc_id")), pa.array(np.diff(first)), *map(pa.array, sums)],
            ["doc_id", "n_shingles", "set_a", "set_b"],
        )


def _shingle_lists(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block, _, name, first in _sets(batches):
        yield pa.RecordBatch.from_arrays(
            [pa.array(block.column("doc_id")), list_column(name, first)], ["doc_id", "shingles"]
        )


#: Within a bucket 32 bits of a name tell it from others; the few that look alike only keep more documents.
POSTING = "bucket int, once array<int>, owners array<long>, common array<int>, docs array<long>, counts array<long>"


def _postings(buckets: int, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Shingle names by bucket. A name in several documents of a block travels once, and its documents are credited here."""
    edges = (np.arange(1, buckets, dtype=np.float64) * 2**64 / buckets).astype(np.uint64)
    for number, (block, doc, name, _) in enumerate(_sets(batches)):
        order = np.argsort(name)
        doc, name = doc[order], name[order]
        new = np.ones(len(name) + 1, bool)
        new[1:-1] = name[1:] != name[:-1]
        single = new[:-1] & new[1:]
        once, owners = name[single], block.column("doc_id")[doc[single]]
        common = name[new[:-1] & ~new[1:]]
        credit = np.bincount(doc[~single], minlength=len(block))
        docs = np.flatnonzero(credit)
        cut = lambda x: np.concatenate([[0], np.searchsorted(x, edges), [len(x)]])
        short = lambda x: x.astype(np.uint32).view(np.int32)
        here = np.where(np.arange(buckets + 1) > number % buckets, len(docs), 0)
        yield pa.RecordBatch.from_arrays(
            [
                pa.array(np.arange(buckets, dtype=np.int32)),
                list_column(short(once), cut(once)),
                list_column(owners, cut(once)),
                list_column(short(common), cut(common)),
                list_column(block.column("doc_id")[docs], here),
                list_column(credit[docs], here),
            ],
            ["bucket", "once", "owners", "common", "docs", "counts"],
        )


CREDITS = "part int, docs array<long>, counts array<long>"


def _credit(parts: int, table: pa.Table) -> pa.Table:
    """How many of each document's shingles in this bucket occur in other documents too, as one row of lists a part."""
    flat = {c: table[c].combine_chunks().flatten().to_numpy() for c in table.column_names[1:]}
    order = np.argsort(flat["once"])
    name = flat["once"][order]
    shared = np.isin(name, flat["common"])
    same = name[1:] == name[:-1]
    shared[1:] |= same
    shared[:-1] |= same
    docs = np.concatenate([flat["owners"][order][shared], flat["docs"]])
    counts = np.concatenate([np.ones(shared.sum(), np.int64), flat["counts"]])
    order = np.argsort(docs)
    docs, counts = docs[order], counts[order]
    docs, counts = _summed(docs, counts)
    part = mix(docs.view(np.uint64)) % np.uint64(parts)
    order = np.argsort(part)
    cuts = np.searchsorted(part[order], np.arange(parts + 1))
    lists = [list_column(x[order], cuts) for x in (docs, counts)]
    return pa.table([pa.array(np.arange(parts, dtype=np.int32)), *lists], ["part", "docs", "counts"])


def _summed(docs: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct documents of a sorted list with the sums of their counts."""
    first = np.flatnonzero(np.concatenate([[True], docs[1:] != docs[:-1]])) if len(docs) else np.empty(0, np.int64)
    return docs[first], row_sums(counts, np.append(first, len(docs)))


def _total(table: pa.Table) -> pa.Table:
    """Credits of the documents of one part over all buckets."""
    docs, counts = (table[c].combine_chunks().flatten().to_numpy() for c in ("docs", "counts"))
    order = np.argsort(docs)
    return pa.table(dict(zip(("doc_id", "shared"), _summed(docs[order], counts[order]))))


def _regions(sets: DataFrame, threshold: int) -> DataFrame:
    """(region, rep, n, rest) for each region that holds two or more representatives.

    ``rest`` counts the representative's pivots from this region's on.
    """
    items = sets.select("rep", "n", F.explode("shingles").alias("shingle"))
    spread = items.groupBy("shingle").agg(F.count("*").alias("spread")).filter("spread > 1")
    pivots = items.join(spread, "shingle").groupBy("rep", "n").agg(
        F.sort_array(F.collect_list(F.struct("spread", "shingle"))).alias("pivots")
    )
    # Shingles found nowhere else come first in the order and open no region.
    window = F.col("n") - F.ceil(F.col("n") * threshold / 100) + 1 - (F.col("n") - F.size("pivots"))
    near = pivots.filter(window > 0).select(
        "rep", "n", F.size("pivots").alias("shared"), F.posexplode(F.slice("pivots", 1, window.cast("int"))).alias("at", "p")
    )
    near = near.select(F.col("p.shingle").alias("region"), "rep", "n", (F.col("shared") - F.col("at")).alias("rest"))
    busy = near.groupBy("region").agg(F.count("*").alias("members")).filter("members > 1").select("region")
    return near.join(busy, "region")


def _overlaps(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Adds the exact number of common shingles of each (rep, pivot) pair."""
    both = F.size(F.array_intersect("a.shingles", "b.shingles")).cast("long")
    return rows_of_pairs(stored(pairs, "pairs"), sets, "rep").select(
        "pair.rep", "pair.pivot", both.alias("both"), (F.col("a.n") + F.col("b.n") - both).alias("either")
    )


def _groups(sets: DataFrame, threshold: int) -> DataFrame:
    """Representatives with the smallest one they can reach, as (node, component)."""
    members = stored(_regions(sets, threshold).withColumn("reach", F.lit(None).cast("double")), "regions")
    groups = sets.select(F.col("rep").alias("node"), F.col("rep").alias("component"))
    slots = 1
    while True:
        named = members.join(groups.withColumnRenamed("node", "rep"), "rep", "left").withColumn(
            "component", F.coalesce("component", "rep")
        )
        sizes = named.groupBy("region", "component").agg(F.count("*").alias("size"))
        is_open = sizes.groupBy("region").agg(F.count("*").alias("components"), F.max(F.struct("size", "component")).alias("largest"))
        is_open = is_open.filter("components > 1").select("region", F.col("largest.component").alias("largest"))
        named = stored(named.join(is_open, "region"), "regions")
        if named.isEmpty():
            return groups
        slot = F.pmod(F.xxhash64(F.lit(slots), "rep"), F.lit(slots))
        pivots = named.filter("component != largest").groupBy("region", slot.alias("slot")).agg(
            F.min(F.struct("rep", "n", "rest", "component", "reach")).alias("p")
        )
        pivots = pivots.select(
            "region",
            F.col("p.rep").alias("pivot"),
            F.col("p.n").alias("pivot_n"),
            F.col("p.rest").alias("pivot_rest"),
            F.col("p.component").alias("pivot_component"),
            F.col("p.reach").alias("pivot_reach"),
        )
        met = named.join(pivots, "region").filter("rep != pivot")
        if slots > 1:
            # Distances to the first pivot, sizes, and the pivots left when two texts
            # first meet all bound their distance from below.
            met = met.filter("component != pivot_component").filter(
                (F.least("n", "pivot_n") * 100 >= F.greatest("n", "pivot_n") * threshold)
                & (F.least("rest", "pivot_rest") * (100 + threshold) >= (F.col("n") + F.col("pivot_n")) * threshold)
                & (F.abs(F.col("reach") - F.col("pivot_reach")) * 100 <= 100 - threshold + 1e-6)
            )
            # Two pivots meet once.
            met = met.select(F.greatest("rep", "pivot").alias("rep"), F.least("rep", "pivot").alias("pivot"))
        measured = stored(_overlaps(met.select("rep", "pivot").distinct(), sets), "distances")
        found = measured.filter(F.col("both") * 100 >= F.col("either") * threshold).select(
            F.col("rep").alias("u"), F.col("pivot").alias("v")
        )
        if slots == 1:
            reach = measured.select("rep", "pivot", (1 - F.col("both") / F.col("either")).alias("reach"))
            members = (
                named.drop("reach", "component", "largest")
                .join(pivots.select("region", "pivot"), "region")
                .join(reach, ["rep", "pivot"])
                .select("region", "rep", "n", "rest", "reach")
            )
        else:
            # A pivot has met everything it could link to and leaves the region.
            members = named.join(
                pivots.select("region", F.col("pivot").alias("rep")), ["region", "rep"], "left_anti"
            ).select("region", "rep", "n", "rest", "reach")
        groups = connected_components(found.union(groups.select("node", "component")))
        slots = min(slots * 64, MAX_SLOTS)


def near_duplicate_groups(docs: DataFrame, threshold: int = THRESHOLD) -> DataFrame:
    """Group near-duplicate texts: (doc_id, n_shingles, component_id) for each document.

    ``component_id`` is the smallest doc_id reachable over links, the document's
    own id without any. Words are lower-cased in A-Z. Texts with fewer than five
    words are one shingle; null, empty and blank texts have none and link to
    nothing. Rows without a doc_id are left out. Repeated rows count as copies.
    Only ``doc_id`` and ``text`` are read, whatever else ``docs`` holds.
    """
    docs = docs.select("doc_id", "text").filter("doc_id is not null")
    buckets = parts(docs.sparkSession)
    signatures = stored(
        docs.mapInArrow(_signatures, "doc_id long, n_shingles long, set_a long, set_b long"), "signatures"
    )
    shared = (
        docs.mapInArrow(partial(_postings, buckets), POSTING)
        .groupBy("bucket")
        .applyInArrow(lambda table: _credit(buckets, table), CREDITS)
        .groupBy("part")
        .applyInArrow(_total, "doc_id long, shared long")
    )
    likely = signatures.filter("n_shingles > 0").join(shared, "doc_id")
    likely = stored(likely.filter(F.col("shared") * 100 >= F.col("n_shingles") * threshold).drop("shared"), "likely")
    same = ["n_shingles", "set_a", "set_b"]
    copies = stored(likely.join(likely.groupBy(*same).agg(F.min("doc_id").alias("rep")), same), "copies")
    reps = copies.filter("doc_id = rep").select("doc_id").distinct()
    # Most texts have no partner and are left out before the join shuffles them. It joins
    # shingle lists: Spark would move a join of the texts themselves to before the choice.
    lists = probably_among(docs, reps, "doc_id").mapInArrow(_shingle_lists, "doc_id long, shingles array<long>")
    sets = stored(
        lists.join(reps, "doc_id", "left_semi")
        .dropDuplicates(["doc_id"])
        .select(F.col("doc_id").alias("rep"), F.size("shingles").cast("long").alias("n"), "shingles"),
        "shingle_sets",
    )
    groups = _groups(sets, threshold)
    named = (
        copies.select("doc_id", "rep")
        .join(groups.withColumnRenamed("node", "rep"), "rep", "left")
        .select("doc_id", F.coalesce("component", "rep").alias("component_id"))
        .distinct()
    )
    return signatures.join(named, "doc_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")
    )


def document_groups(spark, data_dir: str) -> DataFrame:
    """Near-duplicate group of every document."""
    return near_duplicate_groups(documents(spark, data_dir))
