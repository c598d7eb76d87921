"""Compress vectors into one byte per part by codebooks that integer arithmetic makes reproducible.

Vectors are cut into equal parts, and each part position has a codebook of
entries. A part's code is the index of its nearest entry. Distances come from
exact integer matrix products, so codes, codebooks and errors are the same on
any machine and for any split of the input.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemill.llm.exact_integers import LARGEST, exact_products, integer_matrix, is_finite
from tidemill.sources.tables import read_source
from tidemill.workspace import store

SCALE = 256
PARTS = 16
ENTRIES = 64
ROUNDS = 2


def nearest_entries(parts: np.ndarray, codebooks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For ``parts[position, row]``, the first nearest of ``codebooks[position]`` and the squared distance to it."""
    largest = max(int(np.abs(x.astype(np.float64)).max(initial=0)) for x in (parts, codebooks))
    if 4 * largest * largest * max(1, parts.shape[-1]) > LARGEST:  # distances may exceed a long
        parts, codebooks = parts.astype(object), codebooks.astype(object)
        distances = ((parts[:, :, None, :] - codebooks[:, None, :, :]) ** 2).sum(axis=-1)
        codes = np.array([[min(range(len(row)), key=row.__getitem__) for row in rows] for rows in distances], dtype=np.int64)
        codes = codes.reshape(distances.shape[:2])
        least = np.take_along_axis(distances, codes[:, :, None], axis=-1)[:, :, 0]
        return codes, np.minimum(least, LARGEST).astype(np.int64)
    entry_squares = (codebooks * codebooks).sum(axis=-1)
    ahead = entry_squares[:, None, :] - 2 * exact_products(parts, codebooks)
    codes = ahead.argmin(axis=-1)  # the first of equal ones
    least = np.take_along_axis(ahead, codes[:, :, None], axis=-1)[:, :, 0]
    return codes, least + (parts * parts).sum(axis=-1)


def _in_parts(matrix: np.ndarray, parts: int) -> np.ndarray:
    """``[position, row, component]`` of a matrix whose width is a multiple of ``parts``."""
    return np.ascontiguousarray(matrix.reshape(len(matrix), parts, matrix.shape[1] // parts).transpose(1, 0, 2))


def first_codebooks(vectors: DataFrame, width: int, parts: int = PARTS, entries: int = ENTRIES) -> np.ndarray:
    """``[position, entry, component]`` from the vectors of the smallest ids; one vector per id."""
    first: dict[int, list[float]] = {}
    following = vectors.where("vec_id is not null")
    while len(first) < entries and (rows := following.orderBy("vec_id", "embedding").limit(entries).collect()):
        for row in rows:
            first.setdefault(row.vec_id, row.embedding)
        following = vectors.where(F.col("vec_id") > max(first))  # another look is needed only where ids repeat
    chosen = pa.array(list(first.values())[:entries], pa.list_(pa.float64()))
    return _in_parts(integer_matrix(chosen, SCALE, width), parts)


def moved_codebooks(vectors: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    """Each entry as the floored mean of the parts nearest to it; entries without parts stay.

    Tasks return sums per entry, so what is gathered depends on the codebooks only.
    """
    positions, entries, size = codebooks.shape

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = _in_parts(integer_matrix(batch["embedding"], SCALE, positions * size), positions)
            codes, _ = nearest_entries(parts, codebooks)
            found = (np.arange(positions)[:, None] * entries + codes).ravel()
            order = np.argsort(found, kind="stable")
            cells, starts, counts = np.unique(found[order], return_index=True, return_counts=True)
            # halves of 32 bits keep sums of any batch within a long
            values = parts.reshape(-1, size)[order]
            high, low = (np.add.reduceat(half, starts, axis=0) for half in (values >> 32, values & 0xFFFFFFFF))
            component = np.tile(np.arange(size), len(cells))
            yield pa.RecordBatch.from_pydict({
                "cell": np.repeat(cells, size), "component": component,
                "high": high.ravel(), "low": low.ravel(), "n": np.repeat(counts, size),
            })

    schema = "cell long, component long, high long, low long, n long"
    exact = lambda name: F.sum(F.col(name).cast("decimal(20,0)")).alias(name)
    totals = vectors.select("embedding").mapInArrow(summed, schema).groupBy("cell", "component").agg(
        exact("high"), exact("low"), F.sum("n").alias("n")
    )
    moved = codebooks.copy()
    for row in totals.collect():  # one row per entry component
        position, entry = divmod(row.cell, entries)
        moved[position, entry, row.component] = ((int(row.high) << 32) + int(row.low)) // row.n
    return moved


def digest(codebooks: np.ndarray) -> str:
    """Checksum of all entries, by position, entry and component."""
    return hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()


def compress_vectors(vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> DataFrame:
    """``vec_id, label, code, error, codebooks_sha256`` for every usable row.

    Rows with a null vector or a null or non-finite component are left out.
    Shorter vectors end in zeros, and a width that ``parts`` doesn't divide is
    filled up with zeros. Rows without an id are coded but start no entry; of
    several vectors under one id, the smallest starts one. With fewer ids than
    ``entries`` the codebooks are shorter; if no row has an id, the only entry
    is zero. Components and errors beyond a long count as the nearest long.
    """
    usable = vectors.select("vec_id", "label", "embedding").where(is_finite("embedding"))
    longest = usable.agg(F.max(F.size("embedding"))).first()[0] or 1
    width = -(-longest // parts) * parts
    codebooks = first_codebooks(usable, width, parts, entries)
    if not codebooks.shape[1]:
        codebooks = np.zeros((parts, 1, width // parts), dtype=np.int64)
    for _ in range(rounds):
        codebooks = moved_codebooks(usable, codebooks)

    def coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes, distances = nearest_entries(_in_parts(integer_matrix(batch["embedding"], SCALE, width), parts), codebooks)
            errors = np.minimum(distances.astype(np.float64).sum(axis=0), float(LARGEST))
            errors = np.where(errors < 2.0**62, distances.sum(axis=0), LARGEST)
            texts = [bytes(row).hex() for row in codes.T.astype(np.uint8)]
            yield pa.RecordBatch.from_arrays(
                [batch["vec_id"], batch["label"], pa.array(texts, pa.string()), pa.array(errors, pa.int64())],
                ["vec_id", "label", "code", "error"],
            )

    schema = usable.select("vec_id", "label").schema.add("code", "string").add("error", "long")
    return usable.mapInArrow(coded, schema).withColumn("codebooks_sha256", F.lit(digest(codebooks)))


def with_label_errors(coded: DataFrame) -> DataFrame:
    """Add ``label_error``, the errors summed over rows of the same label; rows without a label are one group."""
    coded = store(coded, "vector-codes")
    total = F.least(F.sum(F.col("error").cast("decimal(20,0)")), F.lit(LARGEST)).cast("long")
    by_label = store(coded.groupBy(F.col("label").alias("of_label")).agg(total.alias("label_error")), "label-errors")
    return coded.join(by_label, F.col("label").eqNullSafe(F.col("of_label"))).drop("of_label")


def compress_vectors_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every vector's code of sixteen parts, with its error and that of its label."""
    return with_label_errors(compress_vectors(read_source(spark, tables_dir, "embeddings"))).select(
        "vec_id", "code", "error", "label_error", "codebooks_sha256"
    )
