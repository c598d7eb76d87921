"""Prepare a corpus of documents for training in five stages.

Each stage takes ``(spark, docs, tables_dir)`` and returns what it keeps, which
is written as a table and read again for the next one. The last stage returns
token ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemill.llm.bpe import encode_documents
from tidemill.llm.credentials import redact_documents
from tidemill.llm.language import identify_languages, learn_languages
from tidemill.llm.mixing import mix_documents
from tidemill.llm.near_duplicates import drop_near_duplicates
from tidemill.sources.tables import read_source
from tidemill.workspace import store

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents whose language can't be told."""
    docs = docs.select(COLUMNS)
    found = identify_languages(docs, learn_languages(docs), COLUMNS)
    return found.where("not rejected").select(COLUMNS)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return drop_near_duplicates(docs.select(COLUMNS))


def redact_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace secrets in texts; every document stays."""
    redacted = redact_documents(docs.select(COLUMNS))
    return redacted.withColumn("n_chars", F.when(F.col("n_chars").isNotNull(), F.length("text").cast("long")))


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat documents until every source has its share of words."""
    return mix_documents(docs.select(COLUMNS))


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Encode texts into token ids."""
    return encode_documents(docs)


STAGES = [
    ("language ID", keep_known_languages),
    ("near-duplicates", keep_one_of_each_group),
    ("secret scans", redact_secrets),
    ("source mixing", mix_sources),
    ("BPE encoding", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents table, each written before the next one reads it."""
    docs = read_source(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, tables_dir), name.lower().replace(" ", "-"))
    return docs
