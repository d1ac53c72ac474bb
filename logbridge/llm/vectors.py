"""Embedding tables: which rows take part, and their vectors as arrays inside tasks."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def finite_vectors(rows: DataFrame) -> DataFrame:
    """(vec_id, embedding) of the rows whose vector holds numbers only.

    Left out are vectors that are null or empty or hold a null, NaN or infinite
    entry. Vectors of one table have one length; should it have several, those
    of the most frequent length stay (the greater one, if two are equally frequent).
    """
    number = F.forall("embedding", lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    good = rows.select("vec_id", "embedding").filter((F.size("embedding") > 0) & number)
    lengths = good.groupBy(F.size("embedding").alias("length")).agg(F.count(F.lit(1)).alias("n"))
    top = lengths.agg(F.max_by("length", F.struct("n", "length"))).first()[0]
    return good.filter(F.size("embedding") == F.lit(top or 0))


def matrix(column: pa.Array) -> np.ndarray:
    """A column of equally long lists as a matrix with one row each."""
    if not len(column):
        return np.empty((0, 0))
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)
