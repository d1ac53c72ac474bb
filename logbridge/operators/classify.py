"""Propose a class for records whose class is missing, learnt from classified records.

Features are hashed tokens: the words of the short and long descriptions plus
one token per categorical attribute (``dept_id=12``, ``prod_class=FROZEN``,
...). A multinomial Naive Bayes model (Spark ML, trained in one distributed
pass of counts) scores every class; the proposal is the most probable class
allowed for the record's department (class ids are the department times ten
plus a digit), with its probability renormalised over those classes.
"""

from __future__ import annotations

from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CATEGORICAL = [
    "dept_id",
    "company_id",
    "group_id",
    "sub_group_id",
    "subclass_id",
    "prod_class",
    "discipline",
    "item_number_type",
    "season_id",
    "std_size",
]


def tokens(df: DataFrame) -> DataFrame:
    words = F.split(
        F.lower(F.concat_ws(" ", F.coalesce("short_dsc", F.lit("")), F.coalesce("item_long_desc", F.lit("")))),
        r"(?U)\s+",
    )
    cats = F.array(*[F.concat(F.lit(f"{c}="), F.col(c).cast("string")) for c in CATEGORICAL])
    return df.withColumn("_tokens", F.filter(F.concat(words, F.array_compact(cats)), lambda t: t != ""))


def fit_class_model(classified: DataFrame, num_features: int = 1 << 12, smoothing: float = 1.0):
    """Train on records with a class; returns (indexer model, hashing transformer, Naive Bayes model).

    The model is a dense classes x features matrix that every task combines, so
    the hashed feature space stays small (4,096 buckets by default).
    """
    indexer = StringIndexer(inputCol="_class", outputCol="label", stringOrderType="alphabetAsc").fit(
        classified.withColumn("_class", F.col("class_id").cast("string"))
    )
    tf = HashingTF(inputCol="_tokens", outputCol="features", numFeatures=num_features)
    train = tf.transform(tokens(indexer.transform(classified.withColumn("_class", F.col("class_id").cast("string")))))
    nb = NaiveBayes(smoothing=smoothing, modelType="multinomial", labelCol="label", featuresCol="features").fit(train)
    return indexer, tf, nb


def propose_classes(model, records: DataFrame) -> DataFrame:
    """item_id, dept_id, proposed class_id and its probability within the department."""
    indexer, tf, nb = model
    # The class list has one entry per class seen in training: a short constant.
    classes = F.array(*[F.lit(int(c)) for c in indexer.labels])
    scored = nb.transform(tf.transform(tokens(records)))
    probs = F.arrays_zip(vector_to_array("probability").alias("p"), classes.alias("c"))
    allowed = F.filter(
        probs, lambda s: F.col("dept_id").isNull() | (F.floor(s["c"] / 10) == F.col("dept_id"))
    )
    total = F.aggregate(allowed, F.lit(0.0), lambda acc, s: acc + s["p"])
    best = F.array_max(F.transform(allowed, lambda s: F.struct(s["p"].alias("p"), s["c"].alias("c"))))
    return scored.select(
        "item_id",
        "dept_id",
        best["c"].alias("class_id"),
        F.when(total > 0, best["p"] / total).alias("probability"),
    )


def predict_missing(items: DataFrame) -> DataFrame:
    """Proposals for the records whose class_id is null, from a model of the classified ones."""
    model = fit_class_model(items.filter(F.col("class_id").isNotNull()))
    return propose_classes(model, items.filter(F.col("class_id").isNull()))
