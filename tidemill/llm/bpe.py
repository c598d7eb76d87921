"""Byte-pair encoding and decoding of documents over a trie of their words.

The distinct words of a batch form a trie, walked depth first. Each node keeps
one fact, the last token of the encoding of its prefix; a child's last token is
the one suffix token that can follow the last token where it begins. A shared
prefix is therefore encoded once for all words below it, and a word's tokens are
read back from its end.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession

from tidemill.sources.tables import read_source

TOKENIZER_FILE = "byte_bpe_50k.json"
#: How a byte-level vocabulary splits text into words.
WORDS = regex.compile(r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
#: Where cutting a text at its spaces would change its words.
UNEVEN_SPACES = re.compile(r" \s| $")
#: Words, and parts of texts, that one worker remembers in each of two generations, and pairs of tokens.
MAX_REMEMBERED = 150_000
MAX_PAIRS = 500_000
#: Characters of text whose words share a trie, and documents handled at once.
TEXT_RUN = 2_000_000
DOCUMENT_RUN = 1000


def _byte_characters() -> dict[str, int]:
    """The character that stands for each byte in vocabulary files: itself if printable, else the next from 256 on."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = (b for b in range(256) if b not in printable)
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class Memory:
    """Results by key, in two generations: once the younger one is full, what hasn't been used since it began is forgotten."""

    def __init__(self):
        self.young: dict = {}
        self.old: dict = {}

    def get(self, key):
        found = self.young.get(key)
        if found is None and (found := self.old.get(key)) is not None:
            self.young[key] = found
        return found

    def age(self) -> None:
        if len(self.young) > MAX_REMEMBERED:
            self.young, self.old = {}, self.young


class Tokenizer:
    """A byte-level BPE vocabulary read from the JSON text of a tokenizer file."""

    def __init__(self, description: str):
        parsed = json.loads(description)
        byte_of = _byte_characters()
        vocabulary = parsed["model"]["vocab"]
        self.special = {t["content"]: t["id"] for t in parsed["added_tokens"]}
        self.token_bytes = {
            number: bytes(byte_of[c] for c in token) for token, number in vocabulary.items() if token not in self.special
        } | {number: token.encode() for token, number in self.special.items()}
        self.ids = {self.token_bytes[number]: number for token, number in vocabulary.items() if token not in self.special}
        self.merges = {}
        for rank, merge in enumerate(parsed["model"]["merges"]):
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            self.merges[vocabulary[left], vocabulary[right]] = rank, vocabulary[left + right]
        self.split_special = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None
        self.follows: dict[int, bool] = {}
        self.after_space = Memory()
        self.words = Memory()
        self.bytes_of_decimal = {str(number): token for number, token in self.token_bytes.items()}

    def merge(self, data: bytes) -> list[int]:
        """Tokens of a short string by merging its lowest-ranked pair until none is left."""
        tokens = [self.ids[data[i : i + 1]] for i in range(len(data))]
        while len(tokens) > 1:
            ranked = [(self.merges.get(pair, (len(self.merges),))[0], i) for i, pair in enumerate(zip(tokens, tokens[1:]))]
            rank, i = min(ranked)
            if rank == len(self.merges):
                break
            tokens[i : i + 2] = [self.merges[tokens[i], tokens[i + 1]][1]]
        return tokens

    def may_follow(self, last: int, token: int) -> bool:
        """Whether the two tokens stay as they are when their bytes are encoded together; ``last`` is -1 at the start."""
        key = last * (len(self.token_bytes) + 1) + token
        known = self.follows.get(key)
        if known is None:
            tokens = [last, token] if last >= 0 else [token]
            known = self.follows[key] = self.merge(b"".join(map(self.token_bytes.__getitem__, tokens))) == tokens
        return known

    def encode_words(self, words: Iterable[bytes]) -> Iterator[tuple[bytes, list[int]]]:
        """Each word with its tokens. Words in sorted order visit the trie depth first.

        ``last`` and ``begins`` describe the current path: per prefix, its last token and where that begins.
        """
        last, begins, path = [-1], [0], b""
        ids, may_follow = self.ids.get, self.may_follow
        for word in sorted(words):
            shared, most = 0, min(len(path), len(word))
            while shared < most and path[shared] == word[shared]:
                shared += 1
            del last[shared + 1 :], begins[shared + 1 :]
            for end in range(shared + 1, len(word) + 1):
                # one start is right: mostly that of the token that ended a byte earlier, or a later one
                start, likely = begins[end - 1], begins[end - 1]
                while (token := ids(word[start:end])) is None or not may_follow(last[start], token):
                    start = start + 1 if likely <= start < end - 1 else min(start, likely) - 1
                last.append(token)
                begins.append(start)
            path = word
            tokens, end = [], len(word)
            while end:
                tokens.append(last[end])
                end = begins[end]
            yield word, tokens[::-1]

    def split(self, text: str) -> tuple[list[str], list[str]]:
        """The words of a text, special tokens included, and then its parts that each follow a single space.

        Words never span a space, so an evenly spaced text is cut at spaces, and
        a part's words are looked for only when the part is new.
        """
        if self.split_special and self.split_special.search(text):
            parts = self.split_special.split(text)
            return [word for part in parts for word in ([part] if part in self.special else WORDS.findall(part))], []
        if UNEVEN_SPACES.search(text):
            return WORDS.findall(text), []
        first, *others = text.split(" ")
        return WORDS.findall(first), others

    def encode_batch(self, texts: Iterable[str | None]) -> Iterator[str]:
        """The ids of each text in decimal, joined by commas; the words of many texts share one trie."""
        run: list[tuple[list[str], list[str]]] = []
        length = 0
        for text in texts:
            run.append(self.split(text or ""))
            length += len(text or "")
            if length > TEXT_RUN:
                yield from self._encode_run(run)
                run, length = [], 0
        yield from self._encode_run(run)

    def _encode_run(self, run: list[tuple[list[str], list[str]]]) -> Iterator[str]:
        """Encode texts that are split into words and parts after a space."""
        self.words.age()
        self.after_space.age()
        if len(self.follows) > MAX_PAIRS:
            self.follows.clear()
        parts = {part: self.after_space.get(part) for part in set().union(*(parts for _, parts in run))}
        words_of = {part: WORDS.findall(" " + part) for part, known in parts.items() if known is None}
        new = set().union(*(words for words, _ in run), *words_of.values())
        encoded = {word: self.words.get(word) for word in new.difference(self.special)}
        for word, tokens in self.encode_words(word.encode() for word, known in encoded.items() if known is None):
            word = word.decode()
            encoded[word] = self.words.young[word] = ",".join(map(str, tokens))
        encoded |= {word: str(self.special[word]) for word in new.intersection(self.special)}
        for part, words in words_of.items():
            parts[part] = self.after_space.young[part] = ",".join(map(encoded.__getitem__, words))
        for words, after_space in run:
            yield ",".join([*map(encoded.__getitem__, words), *map(parts.__getitem__, after_space)])

    def decode(self, ids: str) -> str:
        """The text of decimal ids joined by commas; bytes that are no UTF-8 become replacement characters."""
        return b"".join(map(self.bytes_of_decimal.__getitem__, ids.split(",") if ids else ())).decode(errors="replace")


@lru_cache(maxsize=1)
def shipped_tokenizer(file_name: str) -> Tokenizer:
    """The tokenizer whose file Spark has sent to this worker, built once per worker."""
    with open(SparkFiles.get(file_name), encoding="utf-8") as file:
        return Tokenizer(file.read())


def ship_tokenizer(spark: SparkSession, path: str | None = None) -> str:
    """Send the tokenizer file to all executors; by default ``TOKENIZER_FILE`` in the folder ``$TOKENIZER_DIR``."""
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    spark.sparkContext.addFile(path)
    return os.path.basename(path)


def _short(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in runs short enough that their texts and ids take little memory."""
    for batch in batches:
        for first in range(0, batch.num_rows, DOCUMENT_RUN):
            yield batch.slice(first, DOCUMENT_RUN)
        pa.default_memory_pool().release_unused()  # else the worker keeps what earlier batches took


def _texts(batch: pa.RecordBatch) -> Iterator[str | None]:
    """The texts of a batch, one at a time."""
    return (text.as_py() for text in batch["text"])


def encode_documents(docs: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """``doc_id, n_tokens, ids``: the token ids of every whole text, none for a null or empty one."""
    name = ship_tokenizer(docs.sparkSession, tokenizer_path)

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _short(batches):
            encoded_texts = shipped_tokenizer(name).encode_batch(_texts(batch))
            ids = [np.fromstring(ids, dtype=np.int32, sep=",") for ids in encoded_texts]
            n_tokens = np.array([len(found) for found in ids], dtype=np.int64)
            ends = np.concatenate([[0], np.cumsum(n_tokens)]).astype(np.int32)
            lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(ids)))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(n_tokens), lists], ["doc_id", "n_tokens", "ids"])

    return docs.selectExpr("cast(doc_id as long) doc_id", "text").mapInArrow(encoded, "doc_id long, n_tokens long, ids array<int>")


def decode_documents(encoded: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """``doc_id, text`` from ``doc_id, ids``; null ids give an empty text."""
    name = ship_tokenizer(encoded.sparkSession, tokenizer_path)

    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _short(batches):
            texts = [shipped_tokenizer(name).decode(",".join(map(str, ids.as_py() or ()))) for ids in batch["ids"]]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(texts, pa.string())], ["doc_id", "text"])

    return encoded.selectExpr("cast(doc_id as long) doc_id", "ids").mapInArrow(decoded, "doc_id long, text string")


def encoding_digests(docs: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Encode and decode every whole text and keep checksums: ``doc_id, n_tokens, ids_sha256, decoded_sha256``."""
    name = ship_tokenizer(docs.sparkSession, tokenizer_path)
    sha256 = lambda text: hashlib.sha256(text.encode()).hexdigest()

    def digested(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _short(batches):
            tokenizer = shipped_tokenizer(name)
            digests = []
            for ids in tokenizer.encode_batch(_texts(batch)):
                digests.append((ids.count(",") + 1 if ids else 0, sha256(ids), sha256(tokenizer.decode(ids))))
            columns = [batch["doc_id"], *map(pa.array, zip(*digests))]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return docs.selectExpr("cast(doc_id as long) doc_id", "text").mapInArrow(
        digested, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"
    )


def encoding_digests_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts and checksums of the encoding and of its decoding, for every document."""
    return encoding_digests(read_source(spark, tables_dir, "documents"))
