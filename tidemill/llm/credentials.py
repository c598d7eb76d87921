"""Find leaked credentials in documents.

Fixed patterns find assignments, access keys and long hexadecimal strings. A
further kind, ``novel``, covers tokens near sensitive words that no pattern
knows: each one is compressed after the text around it, with a zstandard
dictionary of common identifiers. Names and words that the surroundings
explain take few additional bytes; a random secret takes about as many as it
has characters.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from functools import cache
from typing import NamedTuple

import pandas as pd
import zstandard
from pyspark.sql import DataFrame, SparkSession

from tidemill.sources.tables import read_source

ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE
)
ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
HEX = re.compile(r"[0-9a-f]{32,}")
MIN_VALUE = 8
KINDS = ("assign", "access", "hex", "novel")

#: A text without any of these, in lower case, has no assignment and no sensitive context.
SENSITIVE_WORDS = ("passw", "pwd", "secret", "token", "key", "credential", "bearer", "auth")
SENSITIVE = re.compile("|".join(SENSITIVE_WORDS), re.ASCII | re.IGNORECASE)
CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{16,}")
#: Where the words of a name like ``maxRetryCount`` or ``MAX_RETRY_COUNT`` meet.
WORD_EDGE = re.compile(r"(?<=[a-z])(?=[A-Z])|(?<=[A-Z])(?=[A-Z][a-z])|[_=+/-]+")
#: What stands between adjoining candidates: no letters or digits but those of written-out line breaks and tabs.
BETWEEN = re.compile(r"(?:\\[rnt]|[\W_])*+")
#: The body of a private key in PEM form, which is secret whatever its lines look like.
KEY_BLOCK = re.compile(r"-----BEGIN [A-Z0-9 ]*PRIVATE KEY(?: BLOCK)?-----\s*+((?:[^-]|-(?!----))*+)-----END")
#: Characters between a sensitive word and a candidate on either side, and context characters around candidates.
REACH = 80
CONTEXT = 512
#: Additional compressed bytes from which a candidate is reported: per character, just below
#: what random letters and digits need, and per candidate.
MIN_NOVELTY, MIN_ADDED = 0.7, 2
SETTINGS = zstandard.ZstdCompressionParameters.from_level(19, min_match=3)
#: Common parts of identifiers, so that long names in code compress well.
IDENTIFIERS = (
    "access account address api application argument array attribute auth authorization base64 bearer bool buffer "
    "builder bytes callback certificate class client config configuration connection const container content context "
    "controller create credential data database default delete description document element encoding endpoint "
    "environment error event exception expected factory field file filter format function get global handler hash "
    "header host http https identifier implementation import index info initialize input instance integer interface "
    "internal item iterator key keyboard label length level library list listener local location manager map max "
    "message method min model module name namespace node null number object option order output package parameter "
    "parser password path pattern permission pointer port prefix private process property provider proxy public query "
    "queue reader record reference register request resource response result return route schema script secret "
    "section security select server service session set setting signature size source state static status storage "
    "stream string subscription table target template test text thread time timeout timestamp title token tokenizer "
    "transaction transform type unique update upload url user username util validation value variable vector version "
    "view widget window worker wrapper writer abcdefghijklmnopqrstuvwxyz ABCDEFGHIJKLMNOPQRSTUVWXYZ 0123456789"
)


class Span(NamedTuple):
    """A find, in code points, the end excluded."""

    start: int
    kind: int
    end: int


@cache
def _compressor() -> zstandard.ZstdCompressor:
    """Knows the identifiers; built when a worker meets its first candidate."""
    known = zstandard.ZstdCompressionDict(IDENTIFIERS.encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    return zstandard.ZstdCompressor(dict_data=known, compression_params=SETTINGS)


def added_bytes(candidate: str, context: str) -> int:
    """Compressed bytes that ``candidate`` adds after its context."""
    size = lambda text: len(_compressor().compress(text.encode()))
    return size(context + " " + candidate) - size(context)


def _is_novel(candidate: str, context: str) -> bool:
    """Whether the context leaves a candidate unexplained; one without digits also when read as words in lower case."""
    least = MIN_NOVELTY * len(candidate) + MIN_ADDED
    if added_bytes(candidate, context) < least:
        return False
    return bool(re.search("[0-9]", candidate)) or added_bytes(WORD_EDGE.sub(" ", candidate).lower(), context.lower()) >= least


def find_secrets(text: str | None) -> list[Span]:
    """All finds in a text by start and kind; none in a null or empty one."""
    if not text:
        return []
    spans = [Span(m.start(), 1, m.end()) for m in ACCESS.finditer(text)]
    spans += [Span(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    lowered = text.lower()
    if any(word in lowered for word in SENSITIVE_WORDS):
        spans += [Span(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= MIN_VALUE]
        spans += _novel_strings(text, sorted(spans))
    return sorted(spans)


def _sensitive_runs(text: str) -> Iterator[list[re.Match]]:
    """Runs of adjoining candidates, such as the lines of a key, with a sensitive word near or in one of them."""
    words = SENSITIVE.finditer(text)
    word, last_end = next(words, None), -REACH - 1
    run: list[re.Match] = []
    near = False
    for m in CANDIDATE.finditer(text):
        if run and not BETWEEN.fullmatch(text, run[-1].end(), m.start()):
            if near:
                yield run
            run, near = [], False
        while word and word.start() <= m.end() + REACH:
            word, last_end = next(words, None), word.end()
        near = near or last_end >= m.start() - REACH
        run.append(m)
    if near:
        yield run


def _novel_strings(text: str, known: list[Span]) -> list[Span]:
    """Private keys, and incompressible strings in sensitive context, outside the spans already known."""
    found = [Span(m.start(1), 3, m.end(1)) for m in KEY_BLOCK.finditer(text) if CANDIDATE.search(m[1])]
    known = sorted(known + found)
    at, known_until = 0, 0
    for run in _sensitive_runs(text):
        # lines of one key don't explain each other
        around = text[max(0, run[0].start() - CONTEXT) : run[0].start()] + "\n" + text[run[-1].end() : run[-1].end() + CONTEXT]
        for m in run:
            while at < len(known) and known[at].start < m.end():
                known_until, at = max(known_until, known[at].end), at + 1
            if known_until > m.start() or not re.search("[A-Za-z]", m[0]):
                continue
            # where the string contains a sensitive word, what follows may be the secret
            inside = SENSITIVE.search(m[0])
            for start in (0, inside.end()) if inside else (0,):
                part = m[0][start:]
                if CANDIDATE.fullmatch(part) and _is_novel(part, around):
                    found.append(Span(m.start() + start, 3, m.end()))
                    break
    return found


def span_list(spans: list[Span]) -> str:
    return ",".join(f"{KINDS[s.kind]}:{s.start}:{s.end}" for s in spans)


def redact(text: str | None, mark: str = "[secret]") -> str | None:
    """The text with every find, or run of overlapping finds, replaced by ``mark``."""
    parts, at = [], 0
    for span in find_secrets(text):
        if span.start >= at:
            parts += [text[at : span.start], mark]
        at = max(at, span.end)
    return "".join([*parts, text[at:]]) if parts else text


def secret_spans(docs: DataFrame) -> DataFrame:
    """One row per document: counts per kind and all spans as ``kind:start:end`` joined by commas."""
    def scanned(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [find_secrets(text) for text in batch.pop("text")]
            for number, kind in enumerate(KINDS):
                batch[f"n_{kind}"] = [sum(s.kind == number for s in spans) for spans in found]
            base = [span_list([s for s in spans if KINDS[s.kind] != "novel"]) for spans in found]
            batch["base_sha256"] = [hashlib.sha256(spans.encode()).hexdigest() for spans in base]
            batch["spans"] = [span_list(spans) for spans in found]
            yield batch

    return docs.selectExpr("cast(doc_id as long) doc_id", "text").mapInPandas(
        scanned, "doc_id long, n_assign long, n_access long, n_hex long, n_novel long, base_sha256 string, spans string"
    )


def redact_documents(docs: DataFrame) -> DataFrame:
    """``docs`` with secrets in ``text`` replaced; other columns and all rows stay."""
    def redacted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            batch["text"] = [redact(text) for text in batch["text"]]
            yield batch

    return docs.mapInPandas(redacted, docs.schema)


def secret_spans_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in every document, with their places."""
    return secret_spans(read_source(spark, tables_dir, "documents")).select(
        "doc_id", "n_assign", "n_access", "n_hex", "base_sha256", "spans", "n_novel"
    )
