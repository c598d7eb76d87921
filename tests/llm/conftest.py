"""Made-up documents with odd rows; none of the names, keys or texts are real."""

from __future__ import annotations

import random

import pytest

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long, shard string, copies int"


def prose(seed: int, n: int) -> str:
    rng = random.Random(seed)
    words = ["".join(rng.choice("abcdefghilmnoprstu") for _ in range(rng.randint(2, 8))) for _ in range(200)]
    return " ".join(rng.choice(words) for _ in range(n))


def changed(text: str, at: int) -> str:
    words = text.split(" ")
    return " ".join([*words[:at], "changed", *words[at + 1 :]])


@pytest.fixture(scope="session")
def odd_texts() -> list[tuple]:
    """Nulls, empty and long texts, exact and near copies, a hot source and clashing column names."""
    base, passage = prose(1, 120), prose(2, 60)
    texts = [
        None, "", "   \n\t ", "one", "One two three", "ÉÀ ß İ K", base, base, changed(base, 5), changed(base, 118),
        changed(changed(base, 30), 90), base.upper(), passage + " " + prose(3, 40), prose(4, 50) + "\n" + passage,
        passage + passage, "x" * 350, "ab" * 90, prose(5, 8000), "line a b\nline a b\n\n \nline a b",
        "Released under the MIT License.", "under the mit licence", "Under the MIT license. Under, the: mit LICENSE!",
        "Apache License, Version 2.0 and CC BY-NC 4.0", "nothing\x00to\x1csee <|endoftext|> here",
    ]
    texts += [base] * 6
    rows = [
        (i, text, "en" if i % 3 else None, "hot" if i % 2 else (None if i % 4 else f"s{i % 5}"), len(text or ""), "clash", 9)
        for i, text in enumerate(texts)
    ]
    return [*rows, (None, prose(6, 30), None, None, None, None, None), (None, None, None, None, None, None, None)]


@pytest.fixture(scope="session")
def odd_documents(spark, odd_texts):
    return spark.createDataFrame(odd_texts, DOCUMENTS).repartition(3)


@pytest.fixture(scope="session")
def no_documents(spark):
    return spark.createDataFrame([], DOCUMENTS)


@pytest.fixture(scope="session")
def table_texts(spark, sf0001) -> list[tuple]:
    return [tuple(r) for r in spark.read.parquet(f"{sf0001}/documents.parquet").select("doc_id", "text").collect()]
