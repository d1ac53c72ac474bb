"""Near-duplicate texts by MinHash signatures and banding, without emitting all pairs.

Each text becomes a set of shingles (its words and word pairs, lower-cased).
A signature holds, for each of ``num_hashes`` seeded hash functions, the
smallest hash over the set; two texts agree on a component with probability
equal to their Jaccard similarity. Signatures are cut into bands; texts sharing
a band's values are candidates. Inside a candidate bucket every member is
linked to the bucket's smallest id only (a star, linear in the bucket size),
and a link is kept when the signatures agree on at least ``threshold`` of
their components. Everything is grouping, exploding and joining on hashed
keys; a bucket holding a third of all texts costs one row per member.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def shingles(text) -> "F.Column":
    """Distinct words and adjacent word pairs of the lower-cased text."""
    words = F.split(F.trim(F.lower(text)), r"(?U)\s+")
    pairs = F.transform(
        F.sequence(F.lit(1), F.greatest(F.size(words) - 1, F.lit(1))),
        lambda i: F.concat_ws(" ", F.element_at(words, i), F.element_at(words, i + 1)),
    )
    both = F.when(F.size(words) > 1, F.concat(words, pairs)).otherwise(words)
    return F.array_distinct(F.filter(both, lambda s: s != ""))


def signatures(df: DataFrame, id_col: str, text_col: str, num_hashes: int = 40) -> DataFrame:
    """One MinHash signature (array of ``num_hashes`` longs) per id with a non-empty text."""
    sh = df.filter(F.col(text_col).isNotNull()).select(
        F.col(id_col).alias("id"), F.explode(shingles(F.col(text_col))).alias("s")
    )
    mins = [F.min(F.xxhash64(F.lit(i), F.col("s"))).alias(f"h{i}") for i in range(num_hashes)]
    return sh.groupBy("id").agg(*mins).select("id", F.array(*[F.col(f"h{i}") for i in range(num_hashes)]).alias("sig"))


def near_duplicates(
    df: DataFrame,
    id_col: str,
    text_col: str,
    threshold: float = 0.8,
    num_hashes: int = 40,
    bands: int = 10,
) -> DataFrame:
    """Links (id, similar_id, similarity) between texts estimated to be near copies.

    ``similar_id`` is the smallest id of a candidate bucket the text shares, so
    each near-copy group comes out as a star around its smallest member;
    ``similarity`` is the share of agreeing signature components.
    """
    if num_hashes % bands:
        raise ValueError("num_hashes must be a multiple of bands")
    rows = num_hashes // bands
    sig = signatures(df, id_col, text_col, num_hashes)
    band_keys = F.array(
        *[
            F.struct(F.lit(b).alias("band"), F.xxhash64(F.lit(b), F.slice("sig", b * rows + 1, rows)).alias("key"))
            for b in range(bands)
        ]
    )
    members = sig.select("id", F.explode(band_keys).alias("bk")).select("id", "bk.band", "bk.key")
    heads = members.groupBy("band", "key").agg(F.min("id").alias("head"), F.count(F.lit(1)).alias("n")).filter("n > 1")
    # Signatures and buckets take far more room than their estimates say: merged joins keep
    # them spread, where a broadcast would gather those of all texts in one place.
    links = members.join(heads.hint("merge"), ["band", "key"]).filter(F.col("id") != F.col("head")).select("id", "head").distinct()
    a = sig.select(F.col("id"), F.col("sig").alias("sa"))
    b = sig.select(F.col("id").alias("head"), F.col("sig").alias("sb"))
    agree = F.aggregate(
        F.zip_with("sa", "sb", lambda x, y: F.when(x == y, 1).otherwise(0)), F.lit(0), lambda acc, v: acc + v
    )
    scored = links.join(a.hint("merge"), "id").join(b.hint("merge"), "head").select(
        F.col("id").alias(id_col),
        F.col("head").alias(f"similar_{id_col}"),
        (agree / F.lit(float(num_hashes))).alias("similarity"),
    )
    return scored.filter(F.col("similarity") >= threshold)
