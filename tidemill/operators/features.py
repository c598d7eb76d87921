"""Feature preparation for tabular models.

* ``stratified_split`` -- exact, repeatable per-class train/test split and
  cross-validation folds from a hash rank, computed without a global sort.
* ``prune_features`` -- constant and sparse features, decided on train.
* ``fit_preparation`` -- medians, means and standard deviations fitted on train.
* ``impute`` and ``standardize`` -- apply them to any split.
* ``class_weights`` -- balanced and fixed per-class weights.

Features are rows and not columns: values come as ``feature, value`` and fitted
state is a table with one row per feature, so their number has no bound and
names that differ only in letter case stay apart.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tidemill.operators.joins import join_lookup
from tidemill.operators.profiling import feature_profile
from tidemill.operators.quantiles import exact_quantiles
from tidemill.workspace import store

HASH_BUCKET_CHARS = 3  # 16**3 = 4096 hash buckets per class


# ---------------------------------------------------------------- split


def stratified_split(
    df: DataFrame,
    label: str,
    key: str,
    test: float = 0.2,
    seed: int = 42,
    folds: int = 5,
) -> DataFrame:
    """Add ``split`` (``train``/``test``) and ``fold`` (train rows only).

    Within each label, rows are ordered by the lower-case hex MD5 of
    ``'<seed>:<key>'``; the first ``round(test x n)`` are test, the rest train,
    and the p-th train row (from 0) gets fold ``p mod folds``.

    The exact rank is computed without a window over a whole class: rows are
    grouped into 4096 hash-prefix buckets per class, the bucket sizes (a
    small table) give each bucket's starting offset, and rows are ranked
    only within their bucket. Rows with a NULL label are dropped.
    """
    keyed = df.where(F.col(label).isNotNull()).withColumn(
        "__h", F.md5(F.concat(F.lit(f"{seed}:"), F.col(key).cast("string")))
    ).withColumn("__b", F.substring("__h", 1, HASH_BUCKET_CHARS))
    sizes = keyed.groupBy(label, "__b").agg(F.count(F.lit(1)).alias("__size"))
    by_class = Window.partitionBy(label)
    offsets = sizes.select(
        label,
        "__b",
        (F.sum("__size").over(by_class.orderBy("__b")) - F.col("__size")).alias("__offset"),
        F.sum("__size").over(by_class).alias("__n"),
    )
    ranked = keyed.join(F.broadcast(offsets), [label, "__b"]).withColumn(  # at most 4096 rows per class
        "__rank",
        F.col("__offset") + F.row_number().over(Window.partitionBy(label, "__b").orderBy("__h", key)) - 1,
    )
    n_test = F.round(F.lit(test) * F.col("__n")).cast("bigint")
    is_test = F.col("__rank") < n_test
    return ranked.withColumn("split", F.when(is_test, F.lit("test")).otherwise(F.lit("train"))).withColumn(
        "fold", F.when(is_test, F.lit(None)).otherwise(F.pmod(F.col("__rank") - n_test, F.lit(folds))).cast("int")
    ).drop("__h", "__b", "__offset", "__n", "__rank")


# ---------------------------------------------------------------- pruning


def prune_features(train: DataFrame, sparse_limit: float = 0.95) -> DataFrame:
    """``feature, kept, reason`` decided on the long-form values ``train`` in one scan.

    Constant: at most one distinct non-null value (all-NULL included).
    Sparse: NULL share strictly above ``sparse_limit``.
    """
    constant = F.col("n_distinct_le1")
    sparse = (F.col("n_missing") / F.col("n_rows")) > F.lit(sparse_limit)
    reason = F.when(constant & sparse, F.lit("constant,sparse")).when(constant, F.lit("constant")).when(
        sparse, F.lit("sparse")
    )
    return feature_profile(train).select("feature", (~(constant | sparse)).alias("kept"), reason.alias("reason"))


# ---------------------------------------------------------------- fitted state


def approx_medians(train: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate medians (``feature, median``): each is an observed value whose
    rank is within ``n / accuracy`` of the middle, from a mergeable sketch."""
    known = train.where(F.col("value").isNotNull())
    return known.groupBy("feature").agg(F.percentile_approx("value", 0.5, accuracy).alias("median"))


def fit_preparation(train: DataFrame) -> DataFrame:
    """``feature, median, mean, sd, sd_used`` of long-form train values.

    The median is exact over the non-null values (middle pair averaged). Mean and
    population sd are those of the values with NULLs replaced by the median.
    ``sd_used`` is 1 where ``sd`` is 0. Features without a value have no row.
    """
    medians = exact_quantiles(train, ["feature"], "value", [0.5]).withColumnRenamed("q0", "median")
    imputed = F.coalesce("value", "median")
    stats = join_lookup(train, medians, "feature").groupBy("feature", "median").agg(
        F.avg(imputed).alias("mean"), F.stddev_pop(imputed).alias("sd")
    )
    return store(stats.withColumn("sd_used", F.when(F.col("sd") == 0, 1.0).otherwise(F.col("sd"))), "preparation")


def impute(values: DataFrame, preparation: DataFrame) -> DataFrame:
    """Long-form ``values`` of the prepared features, NULLs replaced by the train medians."""
    return values.join(preparation.select("feature", "median"), "feature").withColumn(
        "value", F.coalesce("value", "median")
    ).select(values.columns)


def scaled(value: Column, median: Column, mean: Column, sd_used: Column) -> Column:
    """``value``, or the median where it is NULL, scaled by the train mean and sd."""
    return (F.coalesce(value, median) - mean) / sd_used


def standardize(values: DataFrame, preparation: DataFrame) -> DataFrame:
    """Long-form ``values`` of the prepared features, imputed and scaled."""
    value = scaled(*[F.col(name) for name in ("value", "median", "mean", "sd_used")])
    return values.join(preparation, "feature").withColumn("value", value).select(values.columns)


# ---------------------------------------------------------------- weights


def class_weights(train: DataFrame, label: str, positive_weight: float = 9.0) -> DataFrame:
    """``label, n_rows, balanced_weight, fixed_weight`` per label value.

    Balanced: ``total / (number of labels x n_rows)``; fixed: ``positive_weight``
    for label 1 and 1 otherwise.
    """
    counts = train.groupBy(label).agg(F.count(F.lit(1)).alias("n_rows"))
    everything = Window.partitionBy()
    return counts.select(
        label,
        "n_rows",
        (F.sum("n_rows").over(everything) / (F.count(F.lit(1)).over(everything) * F.col("n_rows"))).alias(
            "balanced_weight"
        ),
        F.when(F.col(label) == 1, F.lit(float(positive_weight))).otherwise(F.lit(1.0)).alias("fixed_weight"),
    )


def with_weight(df: DataFrame, weights: DataFrame, label: str, weight_column: str, out: str = "weight") -> DataFrame:
    """Attach a per-label weight column (the weights table has one row per label)."""
    return df.join(F.broadcast(weights.select(label, F.col(weight_column).alias(out))), label, "left")
