"""Integer vectors in numpy whose products are exact, whatever their size.

Integers are split into limbs small enough that a float64 matrix product of two
limbs stays below 2^53 and is therefore exact; the products are put together
again in 64-bit integers. Components and results beyond a long count as the
nearest long.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

LARGEST = 2**63 - 1
#: The last double below 2^63.
LARGEST_DOUBLE = float(2**63 - 1024)


def is_finite(vector: str) -> Column:
    """Whether a column holds a vector without null or non-finite components."""
    finite = lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False))
    return F.coalesce(F.forall(vector, finite), F.lit(False))


def integer_matrix(vectors: pa.ChunkedArray | pa.Array, scale: int, width: int | None = None) -> np.ndarray:
    """Rows of ``floor(scale * x)``, as wide as the longest vector unless given; shorter vectors end in zeros."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = pa.concat_arrays(vectors.chunks) if vectors.num_chunks else pa.array([], vectors.type)
    lengths = vectors.value_lengths().to_numpy(zero_copy_only=False)
    values = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    width = int(lengths.max(initial=0)) if width is None else width
    matrix = np.zeros((len(vectors), width), dtype=np.int64)
    matrix[np.arange(width) < lengths[:, None]] = np.clip(np.floor(values * scale), -(2.0**63), LARGEST_DOUBLE).astype(np.int64)
    return matrix


def _largest(matrix: np.ndarray) -> int:
    return max(int(matrix.max(initial=0)), -int(matrix.min(initial=0)))


def _limbs(matrix: np.ndarray, bits: int) -> list[np.ndarray]:
    """The matrix as a sum of limbs, each of ``bits`` bits and worth 2^bits times the one before."""
    limbs = []
    while _largest(matrix) >> bits:
        limbs.append((matrix & ((1 << bits) - 1)).astype(np.float64))
        matrix = matrix >> bits
    return [*limbs, matrix.astype(np.float64)]


def exact_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Inner products of the rows of ``a`` with the rows of ``b``, also over leading axes that both have."""
    terms = max(1, a.shape[-1])
    reach = _largest(a) * _largest(b) * terms
    other = np.swapaxes(b, -1, -2)
    if reach < 1 << 53:
        return (a.astype(np.float64) @ other.astype(np.float64)).astype(np.int64)
    if reach > LARGEST:  # only then can a product exceed a long
        exact = np.matmul(a.astype(object), other.astype(object))
        return np.clip(exact, -LARGEST, LARGEST).astype(np.int64)
    bits = (52 - terms.bit_length()) // 2
    total = np.zeros((*a.shape[:-1], b.shape[-2]), dtype=np.int64)
    for i, left in enumerate(_limbs(a, bits)):
        for j, right in enumerate(_limbs(other, bits)):
            total += (left @ right).astype(np.int64) << (bits * (i + j))
    return total
