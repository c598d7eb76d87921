"""Evaluation of binary scores: thresholds, metrics, ROC AUC, score
distributions and model comparison.

Input is a score table with at least ``label`` (1 is positive) and ``score``
columns, optionally a ``model`` column. Every operator is an aggregate over
that table; none sorts the whole table on one task:

* sweeps count each row once into the grid cell it reaches, then spread the
  few per-cell counts over the grid points at or below each cell;
* exact AUC groups rows by score, places distinct scores into quantile
  buckets, and ranks only within a bucket, using bucket offsets from a small
  table of bucket totals;
* approximate AUC and quartiles use mergeable quantile sketches.

A call is flagged when ``score >= threshold``. Precision is TP / flagged,
recall TP / positives, F1 2TP / (2TP + FP + FN); a zero denominator gives 0.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tidemill.operators.joins import join_lookup
from tidemill.operators.quantiles import exact_quantiles

METRICS = ["accuracy", "precision", "recall", "f1"]
AUC_BUCKETS = 1000


def ratio(num: Column, den: Column) -> Column:
    """``num / den`` as a double; 0 when the denominator is 0."""
    return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(0.0))


def is_positive(label: str = "label") -> Column:
    return F.coalesce(F.col(label) == 1, F.lit(False))


def flagged(threshold: Column | float, score: str = "score") -> Column:
    t = threshold if isinstance(threshold, Column) else F.lit(float(threshold))
    return F.coalesce(F.col(score) >= t, F.lit(False))


def grid(start_k: int, stop_k: int, step_k: int, denominator: int) -> list[float]:
    """Thresholds ``k / denominator`` for ``k = start_k, start_k + step_k, ... <= stop_k``.

    Built from integers so every point is the double nearest its decimal
    (0.2, not 0.20000000000000004).
    """
    return [k / denominator for k in range(start_k, stop_k + 1, step_k)]


# ---------------------------------------------------------------- fixed threshold


def apply_threshold(scores: DataFrame, threshold: float, score: str = "score", out: str = "prediction") -> DataFrame:
    """Add ``prediction``: 1 when ``score >= threshold``, else 0."""
    return scores.withColumn(out, flagged(threshold, score).cast("int"))


def _confusion(threshold: Column | float, label: str = "label", score: str = "score") -> list[Column]:
    pos, hit = is_positive(label), flagged(threshold, score)
    return [
        F.count_if(pos & hit).alias("tp"),
        F.count_if(~pos & hit).alias("fp"),
        F.count_if(pos & ~hit).alias("fn"),
        F.count_if(~pos & ~hit).alias("tn"),
    ]


def _rates(tp: Column, fp: Column, fn: Column, tn: Column) -> dict[str, Column]:
    return {
        "accuracy": ratio(tp + tn, tp + fp + fn + tn),
        "precision": ratio(tp, tp + fp),
        "recall": ratio(tp, tp + fn),
        "f1": ratio(2 * tp, 2 * tp + fp + fn),
    }


def binary_metrics(scores: DataFrame, threshold: float | Column) -> DataFrame:
    """One row: ``tp, fp, fn, tn, accuracy, precision, recall, f1``."""
    counts = scores.agg(*_confusion(threshold))
    rates = _rates(F.col("tp"), F.col("fp"), F.col("fn"), F.col("tn"))
    return counts.select("tp", "fp", "fn", "tn", *[rates[m].alias(m) for m in METRICS])


def classification_report(scores: DataFrame, threshold: float) -> DataFrame:
    """Per class ``'0'`` and ``'1'``: precision, recall, F1 and support, then
    ``accuracy``, ``macro avg`` and ``weighted avg`` rows."""
    c = scores.agg(*_confusion(threshold))
    tp, fp, fn, tn = (F.col(x).cast("double") for x in ("tp", "fp", "fn", "tn"))
    rows = tp + fp + fn + tn
    p1, r1, f1 = ratio(tp, tp + fp), ratio(tp, tp + fn), ratio(2 * tp, 2 * tp + fp + fn)
    p0, r0, f0 = ratio(tn, tn + fn), ratio(tn, tn + fp), ratio(2 * tn, 2 * tn + fp + fn)
    s1, s0 = tp + fn, tn + fp

    def row(name: str, p: Column | None, r: Column | None, f: Column, s: Column) -> Column:
        null = F.lit(None).cast("double")
        return F.struct(
            F.lit(name).alias("class"),
            (p if p is not None else null).alias("precision"),
            (r if r is not None else null).alias("recall"),
            f.alias("f1"),
            s.cast("bigint").alias("support"),
        )

    def weighted(a: Column, b: Column) -> Column:
        return ratio(a * s0 + b * s1, rows)

    return c.select(
        F.inline(
            F.array(
                row("0", p0, r0, f0, s0),
                row("1", p1, r1, f1, s1),
                row("accuracy", None, None, ratio(tp + tn, rows), rows),
                row("macro avg", (p0 + p1) / 2, (r0 + r1) / 2, (f0 + f1) / 2, rows),
                row("weighted avg", weighted(p0, p1), weighted(r0, r1), weighted(f0, f1), rows),
            )
        )
    )


def prediction_distribution(scores: DataFrame, threshold: float) -> DataFrame:
    """For predicted and true class values 0 and 1: counts and shares of all rows."""
    hit, pos = flagged(threshold), is_positive()
    c = scores.agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(hit).alias("p1"),
        F.count_if(~hit).alias("p0"),
        F.count_if(pos).alias("t1"),
        F.count_if(F.col("label") == 0).alias("t0"),
    )

    def row(v: int) -> Column:
        return F.struct(
            F.lit(v).alias("value"),
            F.col(f"p{v}").alias("n_predicted"),
            ratio(F.col(f"p{v}"), F.col("n")).alias("share_predicted"),
            F.col(f"t{v}").alias("n_true"),
            ratio(F.col(f"t{v}"), F.col("n")).alias("share_true"),
        )

    return c.select(F.inline(F.array(row(0), row(1))))


def strict_threshold(scores: DataFrame) -> DataFrame:
    """Cut at the lowest score of any positive, with its metrics.

    The cut is a scalar subquery, computed once before the metrics pass.
    With no positive the threshold is NULL and the metrics are 0.
    """
    lowest = scores.where(is_positive()).agg(F.min("score").cast("double")).scalar()
    m = binary_metrics(scores, lowest)
    return m.select(lowest.alias("threshold"), "precision", "recall", "f1")


# ---------------------------------------------------------------- sweeps


def threshold_sweep(scores: DataFrame, thresholds: Sequence[float], by: Sequence[str] = ()) -> DataFrame:
    """``[by...,] threshold, precision, recall, f1, total_flagged`` per grid point.

    Each row is counted once, into the cell of the highest threshold it
    reaches (cell 0: below every threshold). Every cell then contributes its
    counts to each grid point at or below it, which turns the few per-cell
    counts into flagged and true-positive counts per threshold with a second,
    tiny aggregate: one scan, no join and no window over the rows.
    """
    points = sorted(float(t) for t in thresholds)
    by = list(by)
    arr = F.array(*[F.lit(t) for t in points])
    reached = F.size(F.filter(arr, lambda t: t <= F.col("score")))
    cells = scores.groupBy(*by, reached.alias("idx")).agg(
        F.count_if(is_positive()).alias("pos"), F.count(F.lit(1)).alias("n")
    )
    contributions = F.array(
        *[
            F.struct(
                F.lit(t).alias("threshold"),
                F.when(F.col("idx") >= i, F.col("pos")).otherwise(F.lit(0)).alias("tp"),
                F.when(F.col("idx") >= i, F.col("n")).otherwise(F.lit(0)).alias("hits"),
                F.col("pos").alias("positives"),
            )
            for i, t in enumerate(points, 1)
        ]
    )
    per_point = cells.select(*by, F.inline(contributions)).groupBy(*by, "threshold").agg(
        F.sum("tp").alias("tp"), F.sum("hits").alias("total_flagged"), F.sum("positives").alias("P")
    )
    tp, fl, P = F.col("tp"), F.col("total_flagged"), F.col("P")
    return per_point.select(
        *by,
        "threshold",
        ratio(tp, fl).alias("precision"),
        ratio(tp, P).alias("recall"),
        ratio(2 * tp, fl + P).alias("f1"),
        F.col("total_flagged").cast("bigint").alias("total_flagged"),
    )


def best_f1_threshold(sweep: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """The point with the highest F1, the lowest threshold among ties."""
    if not by:
        return sweep.orderBy(F.desc("f1"), "threshold").limit(1).select("threshold", "precision", "recall", "f1")
    w = Window.partitionBy(*by).orderBy(F.desc("f1"), "threshold")
    return sweep.withColumn("__rn", F.row_number().over(w)).where("__rn = 1").drop("__rn")


def best_precision_at_recall(sweep: DataFrame, floor: float = 0.999) -> DataFrame:
    """Highest precision among points with ``recall >= floor`` (lowest threshold
    among ties), rule ``recall_floor``; else the best-F1 point, rule ``best_f1``."""
    qualifies = F.col("recall") >= F.lit(floor)
    ranked = sweep.orderBy(
        F.desc(qualifies),
        F.desc(F.when(qualifies, F.col("precision")).otherwise(F.col("f1"))),
        "threshold",
    ).limit(1)
    return ranked.select(
        "threshold", "precision", "recall", "f1",
        F.when(qualifies, F.lit("recall_floor")).otherwise(F.lit("best_f1")).alias("rule"),
    )


# ---------------------------------------------------------------- AUC


def roc_auc(scores: DataFrame) -> DataFrame:
    """Exact ROC AUC with ties counted half: ``auc, n_pos, n_neg``.

    Rows are grouped by score; distinct scores are cut into quantile buckets
    (the cut points are a bounded list of ``AUC_BUCKETS`` values); each
    score's count of lower negatives is the negatives in lower buckets (from
    the small bucket-total table) plus those earlier in its own bucket.
    """
    rows = scores.where(F.col("score").isNotNull() & F.col("label").isNotNull())
    by_score = rows.groupBy(F.col("score").cast("double").alias("score")).agg(
        F.count_if(is_positive()).alias("pos"), F.count_if(~is_positive()).alias("neg")
    )
    probs = [i / AUC_BUCKETS for i in range(1, AUC_BUCKETS)]
    cuts = by_score.agg(F.percentile_approx("score", probs, 10 * AUC_BUCKETS).alias("c")).collect()[0]["c"] or []
    splits = _splits(cuts)
    bucketed = Bucketizer(splits=splits, inputCol="score", outputCol="bucket").transform(by_score)
    totals = bucketed.groupBy("bucket").agg(F.sum("neg").alias("bucket_neg"))
    offsets = totals.select(
        "bucket",
        (F.sum("bucket_neg").over(Window.orderBy("bucket")) - F.col("bucket_neg")).alias("neg_below_bucket"),
    )
    # At most AUC_BUCKETS + 1 offset rows by construction: safe to broadcast.
    placed = bucketed.join(F.broadcast(offsets), "bucket")
    within = Window.partitionBy("bucket").orderBy("score").rowsBetween(Window.unboundedPreceding, -1)
    lower = F.col("neg_below_bucket") + F.coalesce(F.sum("neg").over(within), F.lit(0))
    pairs = placed.select("pos", "neg", (F.col("pos") * (lower + F.col("neg") * 0.5)).alias("wins"))
    return _auc_row(pairs)


def _splits(cuts: Sequence[float]) -> list[float]:
    """Bucket boundaries from cut points: strictly increasing, at least three."""
    inner = sorted(set(float(c) for c in cuts)) or [0.0]
    return [float("-inf"), *inner, float("inf")]


def _auc_row(pairs: DataFrame) -> DataFrame:
    agg = pairs.agg(
        F.coalesce(F.sum("wins"), F.lit(0.0)).alias("wins"),
        F.coalesce(F.sum("pos"), F.lit(0)).cast("bigint").alias("n_pos"),
        F.coalesce(F.sum("neg"), F.lit(0)).cast("bigint").alias("n_neg"),
    )
    pairs_n = F.col("n_pos").cast("double") * F.col("n_neg").cast("double")
    return agg.select(F.when(pairs_n > 0, F.col("wins") / pairs_n).alias("auc"), "n_pos", "n_neg")


def roc_auc_binned(scores: DataFrame, buckets: int = AUC_BUCKETS) -> DataFrame:
    """Approximate ROC AUC from per-class quantile buckets: ``auc, n_pos, n_neg``.

    Cut points are quantiles of each class separately, so a bucket holds at
    most about 1/``buckets`` of either class and counting each bucket's pairs
    as ties errs by at most about 1/(2 x ``buckets``). No per-row ordering.
    """
    rows = scores.where(F.col("score").isNotNull() & F.col("label").isNotNull()).select(
        F.col("score").cast("double").alias("score"), is_positive().alias("p")
    )
    probs = [i / buckets for i in range(1, buckets)]
    cut_rows = rows.groupBy("p").agg(F.percentile_approx("score", probs, 10 * buckets).alias("c")).collect()
    splits = _splits([x for r in cut_rows for x in (r["c"] or [])])
    bucketed = Bucketizer(splits=splits, inputCol="score", outputCol="bucket").transform(rows)
    counts = bucketed.groupBy("bucket").agg(
        F.count_if(F.col("p")).alias("pos"), F.count_if(~F.col("p")).alias("neg")
    )
    below = Window.orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    lower = F.coalesce(F.sum("neg").over(below), F.lit(0))
    pairs = counts.select("pos", "neg", (F.col("pos") * (lower + F.col("neg") * 0.5)).alias("wins"))
    return _auc_row(pairs)


# ---------------------------------------------------------------- distributions


def score_histogram(scores: DataFrame, bins_by_label: dict[int, int] | None = None, default_bins: int = 50) -> DataFrame:
    """Density per class over equal-width bins of the class's own score range.

    ``label, bin, bin_low, bin_high, n_rows, density``; bins are numbered from
    1, empty bins included. Edges are ``low + i x width`` and the last edge is
    the class maximum; a score goes to the bin whose range holds it (lower
    edge included) and the maximum to the last bin. A class whose scores are
    all equal is widened by 0.5 each way.
    """
    bins_by_label = bins_by_label or {0: 50, 1: 20}
    n_bins = F.lit(default_bins)
    for lab, n in sorted(bins_by_label.items(), reverse=True):
        n_bins = F.when(F.col("label") == lab, F.lit(n)).otherwise(n_bins)
    valid = scores.where(F.col("score").isNotNull() & F.col("label").isNotNull())
    stats = valid.groupBy("label").agg(
        F.min("score").alias("lo"), F.max("score").alias("hi"), F.count(F.lit(1)).alias("class_rows")
    )
    same = F.col("lo") == F.col("hi")
    stats = stats.select(
        "label",
        "class_rows",
        n_bins.alias("n_bins"),
        F.when(same, F.col("lo") - 0.5).otherwise(F.col("lo")).alias("low"),
        F.when(same, F.col("hi") + 0.5).otherwise(F.col("hi")).alias("high"),
    ).withColumn("width", (F.col("high") - F.col("low")) / F.col("n_bins"))

    def edge(i: Column) -> Column:
        return F.when(i >= F.col("n_bins"), F.col("high")).otherwise(F.col("low") + i * F.col("width"))

    placed = valid.select("label", "score").join(F.broadcast(stats), "label")  # one row per class
    guess = F.least(F.greatest(F.floor((F.col("score") - F.col("low")) / F.col("width")), F.lit(0)), F.col("n_bins") - 1)
    placed = placed.withColumn("b", guess.cast("int"))
    placed = placed.withColumn(
        "b",
        F.when((F.col("b") > 0) & (F.col("score") < edge(F.col("b"))), F.col("b") - 1)
        .when((F.col("b") < F.col("n_bins") - 1) & (F.col("score") >= edge(F.col("b") + 1)), F.col("b") + 1)
        .otherwise(F.col("b")),
    )
    counts = placed.groupBy("label", "b").agg(F.count(F.lit(1)).alias("n_rows"))
    all_bins = stats.select("*", F.explode(F.sequence(F.lit(0), F.col("n_bins") - 1)).alias("b"))
    out = all_bins.join(counts, ["label", "b"], "left").fillna(0, ["n_rows"])
    return out.select(
        "label",
        (F.col("b") + 1).cast("int").alias("bin"),
        edge(F.col("b")).alias("bin_low"),
        edge(F.col("b") + 1).alias("bin_high"),
        F.col("n_rows").cast("bigint").alias("n_rows"),
        (F.col("n_rows") / (F.col("class_rows") * F.col("width"))).alias("density"),
    )


def _box_from_quartiles(scores: DataFrame, quartiles: DataFrame) -> DataFrame:
    iqr = F.col("q3") - F.col("q1")
    fences = quartiles.select(
        "label", "q1", "median", "q3",
        (F.col("q1") - 1.5 * iqr).alias("lo_fence"), (F.col("q3") + 1.5 * iqr).alias("hi_fence"),
    )
    known = scores.select("label", "score").where(F.col("score").isNotNull())
    joined = known.join(F.broadcast(fences), "label")  # one row per class
    s = F.col("score")
    return joined.groupBy("label", "q1", "median", "q3").agg(
        F.min(F.when(s >= F.col("lo_fence"), s)).alias("lower_whisker"),
        F.max(F.when(s <= F.col("hi_fence"), s)).alias("upper_whisker"),
        F.count_if((s < F.col("lo_fence")) | (s > F.col("hi_fence"))).alias("n_outliers"),
    )


def score_box_stats(scores: DataFrame) -> DataFrame:
    """Per label: exact quartiles (linear interpolation), whiskers at the
    furthest scores within 1.5 IQR, and the number of scores beyond them.

    Quartiles come from ``exact_quantiles``, so no class's scores are held
    in one task."""
    q = exact_quantiles(scores, ["label"], "score", [0.25, 0.5, 0.75])
    quartiles = q.select("label", F.col("q0").alias("q1"), F.col("q1").alias("median"), F.col("q2").alias("q3"))
    return _box_from_quartiles(scores, quartiles)


def score_box_stats_approx(scores: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """As ``score_box_stats`` with quartiles from a mergeable quantile sketch
    (rank error within ``n / accuracy``), for very large score tables."""
    q = scores.where(F.col("score").isNotNull()).groupBy("label").agg(
        F.percentile_approx("score", [0.25, 0.5, 0.75], accuracy).alias("q")
    )
    quartiles = q.select(
        "label",
        F.col("q")[0].cast("double").alias("q1"),
        F.col("q")[1].cast("double").alias("median"),
        F.col("q")[2].cast("double").alias("q3"),
    )
    return _box_from_quartiles(scores, quartiles)


# ---------------------------------------------------------------- comparison


def metrics_at(scores: DataFrame, thresholds: DataFrame, by: Sequence[str]) -> DataFrame:
    """``by..., threshold, accuracy, precision, recall, f1`` with each group
    scored at its own threshold (one row per group in ``thresholds``)."""
    by = list(by)
    joined = join_lookup(scores, thresholds.select(*by, "threshold"), by)
    counts = joined.groupBy(*by, "threshold").agg(*_confusion(F.col("threshold")))
    rates = _rates(F.col("tp"), F.col("fp"), F.col("fn"), F.col("tn"))
    return counts.select(*by, "threshold", *[rates[m].alias(m) for m in METRICS])


def compare_models(
    scores: DataFrame, thresholds: DataFrame, baseline: str, model_col: str = "model"
) -> DataFrame:
    """``model, metric, threshold, value, delta_pp`` with each model at its own
    threshold; ``delta_pp`` is 100 x (value - the baseline model's value)."""
    wide = metrics_at(scores, thresholds, [model_col])
    long = wide.unpivot([model_col, "threshold"], METRICS, "metric", "value")
    base = F.max(F.when(F.col(model_col) == baseline, F.col("value"))).over(Window.partitionBy("metric"))
    return long.select(
        F.col(model_col).alias("model"), "metric", "threshold", "value", (100 * (F.col("value") - base)).alias("delta_pp")
    )


def best_model_per_metric(comparison: DataFrame, model_order: Sequence[str]) -> DataFrame:
    """``metric, model, value``: the highest value per metric; the model listed
    first in ``model_order`` wins ties."""
    position = F.array_position(F.array(*[F.lit(m) for m in model_order]), F.col("model"))
    w = Window.partitionBy("metric").orderBy(F.desc("value"), position)
    return (
        comparison.withColumn("__rn", F.row_number().over(w))
        .where("__rn = 1")
        .select("metric", "model", "value")
    )


def top_features(importances: DataFrame, k: int = 15) -> DataFrame:
    """``rank, feature, importance``: the ``k`` most important features, ties by
    name; a top-k that keeps only ``k`` rows per partition before merging."""
    top = importances.orderBy(F.desc("importance"), "feature").limit(k)
    w = Window.orderBy(F.desc("importance"), "feature")
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "feature", "importance")
