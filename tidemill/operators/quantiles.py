"""Exact quantiles with bounded memory per group.

``percentile`` keeps every distinct value of a group in one task. Here a
mergeable sketch (``percentile_approx``) first finds, per group and target
probability, a narrow value band that must hold the target rank; rows below
the band are only counted, and rows inside it are reduced to distinct values
with counts. Cumulative counts over those few values give the exact order
statistics, which are interpolated linearly like ``percentile``. Only the
band (about ``4 / accuracy`` of a group's rows, fewer after grouping equal
values) is ever ordered.

A band's width follows from the size of its group, so one pass is the rule. If a
band still misses its target rank, the pass is repeated with wider ones, up to
bands that hold every value.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tidemill.operators.joins import join_lookup
from tidemill.workspace import store

DEFAULT_ACCURACY = 10_000


def _banded(vals: DataFrame, by: list[str], probs: list[float], accuracy: int, widen: int) -> DataFrame:
    """Per group and probability the quantile, with a ``covered`` flag.

    One sketch gives bands of several widths. A group takes the narrowest that
    spans a rank on either side of the target and the sketch's own error, so a
    small group gets a wide band and needs no second pass.
    """
    margins = [2.0 / accuracy]
    while margins[-1] < 1:
        margins.append(10 * margins[-1])
    edges = [min(1.0, max(0.0, p + side * margin)) for p in probs for margin in margins for side in (-1, 1)]
    sketch = vals.groupBy(*by).agg(
        F.count(F.lit(1)).alias("__n"), F.percentile_approx("__v", edges, accuracy).alias("__e")
    )
    needed = widen * (1.0 / accuracy + 2.0 / F.col("__n"))
    targets = []
    for i, p in enumerate(probs):
        r = F.lit(p) * (F.col("__n") - 1)
        lo, hi = F.lit(float("-inf")), F.lit(float("nan"))  # NaN sorts last
        for j, margin in reversed(list(enumerate(margins))):
            at = 2 * (i * len(margins) + j)
            fits = F.lit(margin) >= needed
            lo = F.when(fits, F.lit(float("-inf")) if p <= margin else F.col("__e")[at]).otherwise(lo)
            hi = F.when(fits, F.lit(float("nan")) if p >= 1 - margin else F.col("__e")[at + 1]).otherwise(hi)
        targets.append(
            F.struct(
                F.lit(i).alias("i"), lo.alias("lo"), hi.alias("hi"),
                r.alias("r"), F.floor(r).alias("k_lo"), F.ceil(r).alias("k_hi"),
            )
        )
    bands = sketch.select(*by, F.inline(F.array(*targets)))
    placed = join_lookup(vals, bands, by)
    below = placed.groupBy(*by, "i", "lo", "hi", "r", "k_lo", "k_hi").agg(
        F.count_if(F.col("__v") < F.col("lo")).alias("below"),
        F.count_if(F.col("__v").between(F.col("lo"), F.col("hi"))).alias("inside"),
    )
    counts = placed.where(F.col("__v").between(F.col("lo"), F.col("hi"))).groupBy(*by, "i", "__v").agg(
        F.count(F.lit(1)).alias("c")
    )
    upto = Window.partitionBy(*by, "i").orderBy("__v").rowsBetween(Window.unboundedPreceding, 0)
    ranked = counts.withColumn("__cum", F.sum("c").over(upto)).join(below, [*by, "i"], "inner")
    first = F.col("below") + F.col("__cum") - F.col("c")
    last = F.col("below") + F.col("__cum") - 1
    picked = ranked.groupBy(*by, "i", "r", "k_lo", "k_hi", "below", "inside").agg(
        F.max(F.when((first <= F.col("k_lo")) & (F.col("k_lo") <= last), F.col("__v"))).alias("v_lo"),
        F.max(F.when((first <= F.col("k_hi")) & (F.col("k_hi") <= last), F.col("__v"))).alias("v_hi"),
    )
    covered = (F.col("below") <= F.col("k_lo")) & (F.col("k_hi") < F.col("below") + F.col("inside"))
    frac = F.col("r") - F.col("k_lo")
    q = F.when(covered, F.col("v_lo") + (F.col("v_hi") - F.col("v_lo")) * frac)
    return picked.select(*by, "i", q.alias("q"), covered.alias("covered"))


def exact_quantiles(
    df: DataFrame,
    by: Sequence[str],
    value: str,
    probs: Sequence[float],
    accuracy: int = DEFAULT_ACCURACY,
) -> DataFrame:
    """``by..., q0, q1, ...``: exact linear-interpolated quantiles of the
    non-null ``value`` per group, one column per probability."""
    by = list(by)
    probs = [float(p) for p in probs]
    vals = df.where(F.col(value).isNotNull()).select(*by, F.col(value).cast("double").alias("__v"))
    widen = 1
    found = store(_banded(vals, by, probs, accuracy, widen), "quantiles")
    while widen < accuracy and not found.where("not covered").isEmpty():
        widen *= 10
        found = store(_banded(vals, by, probs, accuracy, widen), "quantiles")
    return found.groupBy(*by).agg(
        *[F.max(F.when(F.col("i") == i, F.col("q"))).alias(f"q{i}") for i in range(len(probs))]
    )
