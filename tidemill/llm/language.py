"""Identify the language of documents by compression.

For each language, the frequent words of a bounded sample of labelled texts
become a raw zstandard dictionary. A text is compressed once with each
dictionary, and the language whose dictionary makes it smallest is its language. When the best two sizes are
close, the text is marked as rejected.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemill.sources.tables import read_source
from tidemill.workspace import store

#: Labelled documents per language that the dictionaries are built from; their whole texts count.
SAMPLE_DOCUMENTS = 200
#: Words instead of whole passages keep copies of a sampled text from matching as a whole.
DICTIONARY_BYTES = 16_384
#: Matches from three bytes on, since word parts tell languages apart.
SETTINGS = zstandard.ZstdCompressionParameters.from_level(3, min_match=3, strategy=zstandard.STRATEGY_LAZY2)
#: Texts are compressed in pieces of this many bytes, so that every part of a long text meets the dictionary.
PIECE = 2048
#: Least relative gap between the two smallest sizes; texts below it are rejected.
MIN_MARGIN = 0.005
UNKNOWN = "und"


def is_held_out() -> Column:
    """Whether a document's label is kept out of training: a quarter of all, by a checksum of the id."""
    remainder = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4
    return F.coalesce(remainder == 2, F.lit(False))


def learn_languages(docs: DataFrame) -> dict[str, bytes]:
    """Dictionary bytes per language, from labelled documents that are not held out.

    The words of ``SAMPLE_DOCUMENTS`` whole texts per language, chosen by a hash
    of the id, are counted by the number of texts that hold them, so one long
    text weighs no more than others. Only the words that fill a dictionary reach
    the driver. No labelled text gives no dictionaries.
    """
    labelled = docs.where(F.col("lang").isNotNull() & (F.col("text") != "") & ~is_held_out())
    by_hash = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    ranked_ids = labelled.select("doc_id", "lang").withColumn("turn", F.row_number().over(by_hash))
    chosen = store(ranked_ids.where(F.col("turn") <= SAMPLE_DOCUMENTS), "language-sample")
    chosen = chosen.select(F.col("doc_id").alias("sample_id"), F.col("lang").alias("sample_lang")).distinct()
    is_chosen = F.col("doc_id").eqNullSafe(F.col("sample_id")) & (F.col("lang") == F.col("sample_lang"))
    sample = (
        labelled.join(F.broadcast(chosen), is_chosen)  # SAMPLE_DOCUMENTS per language
        .groupBy("lang", "doc_id")  # one text however many rows share an id
        .agg(F.min("text").alias("text"))
    )
    words = F.array_distinct(F.split(F.lower("text"), r"\s+"))
    counted = sample.select("lang", F.explode(words).alias("word")).where("word != ''").groupBy("lang", "word").count()
    most_frequent = Window.partitionBy("lang").orderBy(F.desc("count"), F.desc("word"))
    # a word and its blank take two bytes or more
    frequent = counted.withColumn("turn", F.row_number().over(most_frequent)).where(F.col("turn") <= DICTIONARY_BYTES // 2)
    ranked: dict[str, list[tuple[int, str]]] = {}
    for row in frequent.collect():
        ranked.setdefault(row.lang, []).append((row.turn, row.word))
    # the most frequent words stand last, where references to them are shortest
    in_order = {lang: [word for _, word in sorted(words, reverse=True)] for lang, words in ranked.items()}
    return {lang: " ".join(words).encode()[-DICTIONARY_BYTES:] for lang, words in in_order.items()}


class Classifier:
    """Compresses texts with each language's dictionary."""

    def __init__(self, dictionaries: dict[str, bytes]):
        self.compressors = []
        for lang, content in sorted(dictionaries.items()):
            dictionary = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            self.compressors.append((lang, zstandard.ZstdCompressor(dict_data=dictionary, compression_params=SETTINGS)))

    def classify(self, text: str | None) -> tuple[str, float]:
        """The language and the relative gap to the next best; ``und`` without letters or dictionaries."""
        if not text or not self.compressors or not any(map(str.isalpha, text)):
            return UNKNOWN, 0.0
        data = text.lower().encode()
        pieces = [data[i : i + PIECE] for i in range(0, len(data), PIECE)]
        sizes = sorted((sum(len(c.compress(p)) for p in pieces), lang) for lang, c in self.compressors)
        if len(sizes) == 1:
            return sizes[0][1], 1.0
        (best, lang), (second, _) = sizes[:2]
        return lang, (second - best) / second


def identify_languages(docs: DataFrame, dictionaries: dict[str, bytes], keep: list[str]) -> DataFrame:
    """The columns ``keep`` of every row with ``lang_pred``, ``score`` and ``rejected``.

    Null texts and texts without letters are ``und`` with score 0 and rejected.
    """
    schema = docs.select(*keep).schema.add("lang_pred", "string").add("score", "double")
    names = schema.names

    def classified(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        classifier = Classifier(dictionaries)
        for batch in batches:
            # one text at a time: a batch may hold many long ones
            found = [classifier.classify(text.as_py()) for text in batch["text"]]
            predicted = [pa.array([lang for lang, _ in found], pa.string()), pa.array([score for _, score in found], pa.float64())]
            yield pa.RecordBatch.from_arrays([*batch.columns[: len(keep)], *predicted], names)

    rows = docs.select(*keep, *({"text"} - set(keep)))
    rejected = (F.col("lang_pred") == UNKNOWN) | (F.col("score") < MIN_MARGIN)
    return rows.mapInArrow(classified, schema).withColumn("rejected", rejected)


def identify_languages_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from the labelled documents that are not held out."""
    docs = read_source(spark, tables_dir, "documents").select("doc_id", "text", "lang").withColumn("held_out", is_held_out())
    found = identify_languages(docs, learn_languages(docs), ["doc_id", "held_out"])
    return found.select("doc_id", "held_out", "lang_pred", "score", "rejected")
