"""Quality rules: one table of thresholds compiled into one Spark projection.

Every figure is an expression over the document's own text, so the rules run in
the scan without a shuffle.
"""

from __future__ import annotations

from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemill.sources.tables import read_source

SPACE = r"[\x20\x09-\x0D]+"
NOT_SPACE = r"[^\x20\x09-\x0D]"
SYMBOL = r"[#*$%&|<>]"
#: Words in a window that counts as repeated when the text holds it twice.
WINDOW = 8
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30

#: Frequent function words by language.
STOP_WORDS = {
    "Czech": "je na se že který jako",
    "Danish, Norwegian, Swedish": "och og att at det den som en er är på av af til till",
    "Dutch": "de het een van en dat niet zijn voor",
    "English": "a and by in is of that the to with",
    "Finnish": "ja on ei se että oli mutta",
    "French": "de des et la le les que un une",
    "German": "das der die ein und zu",
    "Hungarian": "az és hogy nem egy volt",
    "Indonesian": "yang dan di untuk dengan ini",
    "Italian": "di il che la per non una del",
    "Polish": "się na nie jest że do jak",
    "Portuguese": "de que não um uma os para com",
    "Romanian": "și de la în nu cu care",
    "Russian": "и в не на что он как это по",
    "Spanish": "con del el en los por se y",
    "Turkish": "ve bir bu için ile da",
    "Ukrainian": "і в не на що та як це",
    "Vietnamese": "và của là có không được",
}
#: First letters of words in the scripts of these languages, Latin and Cyrillic.
COVERED_LETTER = r"^[A-Za-z\u00C0-\u024F\u1E00-\u1EFF\u0400-\u04FF]"
ANY_LETTER = r"^\p{L}"


class Rule(NamedTuple):
    """A document passes when the figure lies between the bounds, both included, or is null."""

    figure: str
    least: float
    most: float


RULES = (
    Rule("mean_word_length", 2.0, 15.0),
    Rule("symbols_per_word", 0.0, 0.1),
    Rule("stop_word_ratio", 0.02, 1.0),
    Rule("repeated_line_ratio", 0.0, 0.3),
)


def _repeated_words(grams: Column, in_order: Column) -> Column:
    """Words covered by windows that occur twice or more; ``in_order`` has the windows sorted by hash."""
    last = F.size(in_order)
    same = lambda i, j: F.coalesce(F.get(in_order, i)["gram"] == F.get(in_order, j)["gram"], F.lit(False))
    twice = F.filter(in_order, lambda _, i: same(i, i - 1) | same(i, i + 1))
    starts = F.sort_array(F.transform(twice, lambda x: x["start"]))
    following = F.slice(starts, 2, F.greatest(last, F.lit(1)))
    covered = F.zip_with(starts, following, lambda a, b: F.least(F.coalesce(b - a, F.lit(WINDOW)), F.lit(WINDOW)))
    return F.aggregate(covered, F.lit(0), lambda total, n: total + n)


def text_figures(docs: DataFrame) -> DataFrame:
    """Figures of each document, one row per input row.

    ``doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words``, all
    counts over the whole text, and the ratios that rules use. A null text
    counts as empty; ratios of a text without words are 0. ``stop_word_ratio`` is
    null where fewer than half of the words that begin with a letter are in a
    script that the stop words cover, as in Arabic texts.
    """
    stop_words = sorted({word for words in STOP_WORDS.values() for word in words.split()})
    text = F.coalesce(F.col("text"), F.lit(""))
    split = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.array_remove(F.split(text, SPACE), "").alias("words"),
        F.filter(F.split(text, "\n"), lambda line: line.rlike(NOT_SPACE)).alias("lines"),
        F.regexp_count(text, F.lit(SYMBOL)).cast("long").alias("n_symbols"),
    )
    n_grams = F.greatest(F.size("words") - (WINDOW - 1), F.lit(0))
    grams = F.transform(
        F.slice("words", F.lit(1), n_grams), lambda word, i: F.xxhash64(word, *(F.get("words", i + k) for k in range(1, WINDOW)))
    )
    counted = split.select(
        "doc_id", "n_symbols", grams.alias("grams"),
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.size("lines").alias("n_lines"),
        F.size(F.filter("words", lambda word: F.lower(word).isin(*stop_words))).alias("n_stop_words"),
        F.size(F.filter("words", lambda word: word.rlike(COVERED_LETTER))).alias("n_covered"),
        F.size(F.filter("words", lambda word: word.rlike(ANY_LETTER))).alias("n_lettered"),
    )
    repeats = F.size(F.array_distinct("grams")) < F.size("grams")
    # only texts that repeat a window need their windows sorted
    sorted_grams = F.when(repeats, F.sort_array(F.transform(
        "grams", lambda gram, i: F.struct(gram.alias("gram"), i.alias("start"))
    )))
    ratio = lambda part, whole: F.when(F.col(whole) > 0, F.col(part) / F.col(whole)).otherwise(0.0)
    return counted.withColumn("in_order", sorted_grams).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines",
        F.when(F.col("in_order").isNull(), 0)
        .otherwise(_repeated_words(F.col("grams"), F.col("in_order"))).cast("long").alias("n_repeat_words"),
        ratio("word_chars", "n_words").alias("mean_word_length"),
        ratio("n_symbols", "n_words").alias("symbols_per_word"),
        F.when(2 * F.col("n_covered") >= F.col("n_lettered"), ratio("n_stop_words", "n_words")).alias("stop_word_ratio"),
        ratio("n_dup_lines", "n_lines").alias("repeated_line_ratio"),
    )


def passes(rules: tuple[Rule, ...] = RULES) -> Column:
    """The threshold table as one condition."""
    within = (F.coalesce(F.col(r.figure).between(r.least, r.most), F.lit(True)) for r in rules)
    return reduce(lambda a, b: a & b, within, F.lit(True))


def judge_quality(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``text_figures`` with ``base_failed`` (too short or repetitive) and ``kept``."""
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    figures = text_figures(docs).withColumn("base_failed", failed)
    return figures.withColumn("kept", ~F.col("base_failed") & passes(rules))


def quality_rules_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Figures and verdict of the quality rules for every document."""
    return judge_quality(read_source(spark, tables_dir, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "mean_word_length", "symbols_per_word", "stop_word_ratio", "repeated_line_ratio",
    )
