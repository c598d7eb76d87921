from __future__ import annotations

import hashlib
import math
import random

from tidemill.llm.vector_codes import compress_vectors, with_label_errors

VECTORS = "vec_id long, label int, embedding array<double>, code string, error long"


def expected(rows, parts=16, entries=64):
    """Codes from plain Python integers; rows are ``vec_id, label, vector``."""
    cut = lambda v: [v[i : i + len(v) // parts] for i in range(0, len(v), len(v) // parts)]
    rows = [(i, label, cut([math.floor(256 * x) for x in v])) for i, label, v in rows if v and all(x is not None and math.isfinite(x) for x in v)]
    books = [[vector[p] for _, _, vector in sorted(rows, key=lambda row: row[0])[:entries]] for p in range(parts)]
    distance = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
    nearest = lambda p, part: min(range(len(books[p])), key=lambda e: distance(part, books[p][e]))
    for _ in range(2):
        members = [[[] for _ in book] for book in books]
        for _, _, vector in rows:
            for p, part in enumerate(vector):
                members[p][nearest(p, part)].append(part)
        books = [
            [[sum(c) // len(own) for c in zip(*own)] if own else entry for entry, own in zip(book, of_book)]
            for book, of_book in zip(books, members)
        ]
    digest = hashlib.sha256(",".join(str(x) for book in books for entry in book for x in entry).encode()).hexdigest()
    coded, errors = [], {}
    for i, label, vector in rows:
        codes = [nearest(p, part) for p, part in enumerate(vector)]
        error = sum(distance(part, books[p][code]) for p, (part, code) in enumerate(zip(vector, codes)))
        errors[label] = errors.get(label, 0) + error
        coded.append((i, bytes(codes).hex(), error, label))
    in_long = lambda n: min(n, 2**63 - 1)
    return sorted((i, code, in_long(error), in_long(errors[label]), digest) for i, code, error, label in coded)


def compressed(table):
    found = with_label_errors(compress_vectors(table)).select("vec_id", "code", "error", "label_error", "codebooks_sha256")
    return sorted(map(tuple, found.collect()))


def test_against_plain_integers(spark, sf0001):
    table = spark.read.parquet(f"{sf0001}/embeddings.parquet")
    assert compressed(table) == expected([(r.vec_id, r.label, r.embedding) for r in table.collect()])


def test_ties_large_components_and_unusable_vectors(spark):
    rng = random.Random(3)
    rows = [(i, i % 3 or None, [rng.choice([-0.5, 0.0, 0.25, 1.0]) for _ in range(32)]) for i in range(200)]
    rows += [(200, 1, [3e6] * 32), (201, 1, [-3e6] + [0.0] * 31), (202, None, [1e8] * 32)]  # beyond what float64 products hold
    unusable = [(203, 1, None), (204, 1, [None] * 32), (205, 1, [math.nan] * 32), (206, 1, [math.inf] * 32)]
    table = spark.createDataFrame([(*row, "clash", 0) for row in rows + unusable], VECTORS)
    assert compressed(table) == expected(rows)


def test_repeated_rows_missing_ids_and_short_vectors(spark):
    rows = [(1, 1, [1.0, 2.0])] * 70 + [(2, 1, [5.0]), (None, 2, [4.0, 0.5])]
    found = compress_vectors(spark.createDataFrame(rows, "vec_id long, label int, embedding array<double>"), parts=2).collect()
    assert len(found) == 72 and {(r.vec_id, r.code) for r in found} == {(1, "0000"), (2, "0101"), (None, "0101")}


def test_no_vectors(spark):
    assert compressed(spark.createDataFrame([], VECTORS)) == []
