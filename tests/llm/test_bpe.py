from __future__ import annotations

import os

import pytest
from tokenizers import Tokenizer

from tidemill.llm.bpe import decode_documents, encode_documents, encoding_digests


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def ids(library, text):
    return library.encode(text or "", add_special_tokens=False).ids


def test_same_ids_as_the_library_and_round_trip(spark, library, odd_documents, odd_texts, sf0001, table_texts):
    for docs, texts in ((odd_documents, odd_texts), (spark.read.parquet(f"{sf0001}/documents.parquet"), table_texts)):
        encoded = encode_documents(docs)
        key = lambda row: (repr(row[0]), row[1])
        got = sorted(((r.doc_id, list(r.ids)) for r in encoded.collect()), key=key)
        assert got == sorted(((r[0], ids(library, r[1])) for r in texts), key=key)
        decoded = sorted(((r.doc_id, r.text) for r in decode_documents(encoded).collect()), key=key)
        assert decoded == sorted(((r[0], r[1] or "") for r in texts), key=key)


def test_digests_agree_with_ids(spark, library):
    import hashlib

    texts = [(1, "  uneven \n spaces "), (2, None), (3, "it's <|endoftext|> we'll")]
    for r in encoding_digests(spark.createDataFrame(texts, "doc_id long, text string")).collect():
        tokens = ids(library, dict(texts)[r.doc_id])
        assert r.n_tokens == len(tokens)
        assert r.ids_sha256 == hashlib.sha256(",".join(map(str, tokens)).encode()).hexdigest()
        assert r.decoded_sha256 == hashlib.sha256(library.decode(tokens, skip_special_tokens=False).encode()).hexdigest()


def test_empty_table(no_documents):
    assert encode_documents(no_documents).collect() == []
