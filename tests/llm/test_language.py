from __future__ import annotations

import re
import zlib

import zstandard

from tidemill.llm import language
from tidemill.llm.language import identify_languages, identify_languages_query, learn_languages


def test_held_out_accuracy(spark, sf001):
    labels = dict(spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "lang").collect())
    rows = identify_languages_query(spark, sf001).collect()
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 4 == 2) for r in rows)
    judged = [r for r in rows if r.held_out and labels[r.doc_id]]
    assert sum(r.lang_pred == labels[r.doc_id] for r in judged) >= 0.95 * len(judged)
    assert all(0 <= r.score <= 1 for r in rows)


def test_odd_rows(odd_documents, odd_texts):
    rows = identify_languages(odd_documents, {"en": b"the and of", "de": b"der und die"}, ["doc_id", "copies"]).collect()
    assert len(rows) == len(odd_texts)
    by_id = {r.doc_id: r for r in rows if r.doc_id is not None}
    for i in (0, 1, 2):
        assert (by_id[i].lang_pred, by_id[i].score, by_id[i].rejected) == ("und", 0.0, True)


def test_repeated_ids_give_one_piece(spark):
    rows = [(1, f"le chat {i}", "fr") for i in range(50)] + [(2, "the cat", "en"), (None, "der Hund", "de")]
    learned = learn_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    assert learned == {"fr": b"0 chat le", "en": b"cat the", "de": b"der hund"}


def test_whole_training_texts_count(spark):
    rows = [(i, "filler " * 1000 + f"late{i} ending", "en") for i in range(5)]
    learned = learn_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    held_out = {i for i in range(5) if zlib.crc32(str(i).encode()) % 4 == 2}
    late = " ".join(f"late{i}" for i in range(5) if i not in held_out)
    assert learned == {"en": f"{late} ending filler".encode()}


def test_smallest_compressed_size_wins(odd_documents, odd_texts):
    """Each text's language and score against sizes computed with the plain compressor."""
    dictionaries = {"aa": b"one two three line a b " * 3, "bb": b"under the mit license apache version " * 3}
    rows = identify_languages(odd_documents.where("doc_id is not null"), dictionaries, ["doc_id"]).collect()
    texts = {r[0]: r[1] for r in odd_texts}
    for row in rows:
        data = (texts[row.doc_id] or "").lower().encode()
        if not any(c.isalpha() for c in texts[row.doc_id] or ""):
            continue
        sizes = {}
        for lang, content in dictionaries.items():
            raw = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            plain = zstandard.ZstdCompressor(dict_data=raw, compression_params=language.SETTINGS)
            parts = range(0, len(data), language.PIECE)
            sizes[lang] = sum(len(plain.compress(data[i : i + language.PIECE])) for i in parts)
        best, second = sorted(sizes.values())
        assert sizes[row.lang_pred] == best and row.score == (second - best) / second


def test_nothing_to_learn_from(no_documents, odd_documents):
    assert learn_languages(no_documents) == {}
    assert {r.lang_pred for r in identify_languages(odd_documents, {}, ["doc_id"]).collect()} == {"und"}


def test_kept_texts_are_sent_to_tasks_once(odd_documents, capsys):
    """A second copy of every text would double the memory of a batch."""
    found = identify_languages(odd_documents, {"en": b"the and of"}, ["doc_id", "text"])
    found.explain()
    plan = capsys.readouterr().out
    assert "text#" in plan and not re.search(r"text#\d+ AS", plan)
    assert found.columns == ["doc_id", "text", "lang_pred", "score", "rejected"]
    assert sorted(map(repr, found.select("doc_id", "text").collect())) == sorted(map(repr, odd_documents.select("doc_id", "text").collect()))
