"""Mix sources to target weights by repeating documents.

The words of every source are summed, each source gets a target share, and the
target divided by the source's words is its repetition rate. A document is
emitted floor(rate) times, plus once more with a probability equal to the
fraction, decided by a hash of the document and a seed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemill.sources.tables import read_source
from tidemill.workspace import store

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (5, 2, 1)
MAX_REPEATS = 3
#: Seeds tried per source; the one whose extra copies come nearest the target is used.
SEEDS = 32


def document_sizes(docs: DataFrame) -> DataFrame:
    """``doc_id, source, size, text_key``: words per document; a null text has none."""
    text = F.coalesce(F.col("text"), F.lit(""))
    return docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.col("source").cast("string").alias("source"),
        F.regexp_count(text, F.lit(WORD)).cast("long").alias("size"),
        F.xxhash64(text).alias("text_key"),
    )


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """One row per source: ``source, source_size, target``.

    Sources in code point order, null last, take the weights in turn. Targets
    share out all words by weight, but stop at ``max_repeats`` times the
    source's own words; the excess goes to the others by weight. That fixed
    point is ``least(cap, level * weight)`` for one common level: the largest
    level found when the sources with the lowest ``cap / weight`` are taken to
    be at their caps, one after another.
    """
    per_source = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    in_order = Window.orderBy(F.col("source").asc_nulls_last())
    turn = F.row_number().over(in_order) - 1
    weight = F.element_at(F.array(*map(F.lit, weights)), (turn % len(weights) + 1).cast("int")).cast("double")
    capped = per_source.withColumn("weight", weight).withColumn("cap", (F.col("source_size") * max_repeats).cast("double"))
    everything = Window.partitionBy()
    from_lowest = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    before = from_lowest.rowsBetween(Window.unboundedPreceding, -1)
    onwards = from_lowest.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(before), F.lit(0.0))
    levelled = capped.withColumn("level", left / F.sum("weight").over(onwards))
    target = F.least(F.col("cap"), F.max("level").over(everything) * F.col("weight"))
    return levelled.select("source", "source_size", target.alias("target"))


def _extra(seed: Column, fraction: Column) -> Column:
    """Whether the document gets one copy more: a hash as a uniform number below the fraction."""
    uniform = F.pmod(F.xxhash64("doc_id", "text_key", seed), F.lit(1 << 52)) / float(1 << 52)
    return uniform < fraction


def _source_is(column: str) -> Column:
    return F.col("source").eqNullSafe(F.col(column))


def source_rates(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_repeats: int = MAX_REPEATS,
                 seeds: int = SEEDS) -> DataFrame:
    """One row per source: ``of_source, source_size, target, whole, fraction, seed``.

    ``whole + fraction`` is the repetition rate, 0 for a source without words.
    Of ``seeds`` draws of the extra copies, the seed kept is the one whose words
    come nearest the target, the smaller on ties.
    """
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    rated = store(source_targets(sizes, weights, max_repeats).select(
        F.col("source").alias("of_source"), "source_size", "target",
        F.floor(rate).alias("whole"), (rate - F.floor(rate)).alias("fraction"),
    ), "source-targets")
    extra_words = [
        F.sum(F.when(_extra(F.lit(s), F.col("fraction")), F.col("size")).otherwise(0)).alias(f"extra_{s}")
        for s in range(seeds)
    ]
    drawn = sizes.join(rated, _source_is("of_source")).groupBy("of_source").agg(*extra_words)
    wanted = F.col("target") - F.col("whole") * F.col("source_size")
    misses = F.array(*(
        F.struct(F.abs(F.col(f"extra_{s}") - wanted).alias("miss"), F.lit(s).alias("seed")) for s in range(seeds)
    ))
    drawn = drawn.withColumnRenamed("of_source", "drawn_source")
    return store(
        rated.join(drawn, F.col("of_source").eqNullSafe(F.col("drawn_source")))
        .withColumn("seed", F.array_min(misses)["seed"])
        .select("of_source", "source_size", "target", "whole", "fraction", "seed"),
        "source-rates",
    )


def with_copies(documents: DataFrame, rates: DataFrame) -> DataFrame:
    """Add ``copies`` and the source's figures to rows with ``doc_id, text_key, source``."""
    extra = F.when(_extra(F.col("seed"), F.col("fraction")), 1).otherwise(0)
    return documents.join(rates, _source_is("of_source")).withColumn("copies", (F.col("whole") + extra).cast("int"))


def mix_documents(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """The mixed corpus: rows of ``docs`` with all their columns, each as often as its rate says.

    Rows equal in id and text draw alike, documents without a source are a
    source of their own, and reruns emit the same copies.
    """
    rates = source_rates(store(document_sizes(docs), "document-sizes"), weights, max_repeats)
    keyed = docs.select(
        F.struct("*").alias("document"),
        F.col("doc_id").cast("long").alias("doc_id"),
        F.col("source").cast("string").alias("source"),
        F.xxhash64(F.coalesce(F.col("text"), F.lit(""))).alias("text_key"),
    )
    repeated = with_copies(keyed, rates).where("copies > 0")
    copies = F.sequence(F.lit(1), F.col("copies"))
    return repeated.select("document", F.explode(copies).alias("copy")).select("document.*")


def mix_sources_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document the mix takes, beside its source's words and target."""
    sizes = store(document_sizes(read_source(spark, tables_dir, "documents")), "document-sizes")
    return with_copies(sizes, source_rates(sizes)).select(
        "doc_id", "size", "source_size", "target",
        (F.col("size") * F.col("copies")).alias("taken"),
        "source", "copies",
    )
