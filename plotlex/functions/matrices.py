"""Linear algebra helpers that run inside Spark tasks, on one batch of rows at a time."""

import struct
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from plotlex.sources.shipping import ship_package

MatrixTransform = Callable[[np.ndarray], np.ndarray]

EPSILON = 1e-9

# Header of a compressed array: element count and uncompressed payload size in bytes.
_SIZE_HEADER = struct.Struct("<qq")


def as_matrix(vectors: pa.Array) -> np.ndarray:
    """Convert an Arrow array of equal-length lists to a matrix with one row per list."""
    return vectors.flatten().to_numpy().reshape(len(vectors), -1)


def as_list_array(values: np.ndarray | pa.Array, n_rows: int) -> pa.Array:
    """Split flat values into an Arrow array of ``n_rows`` equal-length lists."""
    return pa.ListArray.from_arrays(
        np.arange(n_rows + 1) * (len(values) // n_rows), values
    )


def compress_array(values: np.ndarray) -> bytes:
    """Losslessly compress a numeric array with zstd, storing each zero as one bit in a bitmap.

    Nonzero values are byte-shuffled (all first bytes, then all second bytes, and so on), because
    bytes at the same position tend to be similar and compress better together.
    """
    flat = values.ravel()
    nonzero_mask = flat != 0
    byte_planes = (
        flat.compress(nonzero_mask).view(np.uint8).reshape(-1, flat.itemsize).T
    )
    payload = np.packbits(nonzero_mask).tobytes() + byte_planes.tobytes()
    return _SIZE_HEADER.pack(len(flat), len(payload)) + pa.compress(
        payload, "zstd", asbytes=True
    )


def decompress_array(data: bytes, dtype: type = float) -> np.ndarray:
    """Decompress the output of :func:`compress_array` into a flat array."""
    count, size = _SIZE_HEADER.unpack_from(data)
    payload = np.frombuffer(
        pa.decompress(data[_SIZE_HEADER.size :], size, "zstd"), np.uint8
    )
    bitmap, byte_planes = np.split(payload, [(count + 7) // 8])
    values = np.zeros(count, dtype)
    nonzero_indices = np.flatnonzero(np.unpackbits(bitmap, count=count).view(bool))
    values[nonzero_indices] = (
        np.column_stack(np.split(byte_planes, values.itemsize)).ravel().view(dtype)
    )
    return values


def transform_vectors(
    spark: SparkSession, transform: MatrixTransform, element_type: str = "double"
) -> Column:
    """Apply a matrix-to-matrix function to the ``vector`` column, one Arrow batch at a time."""
    ship_package(spark)

    @F.arrow_udf(f"array<{element_type}>")
    def transform_batch(vectors: pa.Array) -> pa.Array:
        return as_list_array(transform(as_matrix(vectors)).ravel(), len(vectors))

    return transform_batch("vector")


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """Scale each row to unit L2 norm. All-zero rows stay zero."""
    norms = np.linalg.norm(matrix, axis=1, keepdims=True)
    return np.divide(matrix, norms, out=np.zeros_like(matrix), where=norms > EPSILON)


def nonnegative_fit(
    products: np.ndarray, gram: np.ndarray, sweeps: int = 5
) -> np.ndarray:
    """For each row b of ``products``, find the x >= 0 that best solves ``gram @ x = b``.

    Uses non-negative least squares by coordinate descent (Cichocki and Phan, 2009).
    """
    solution = np.maximum(products @ np.linalg.pinv(gram, rcond=EPSILON), 0)
    for _ in range(sweeps):
        for k, row in enumerate(gram):
            step = (products[:, k] - solution @ row) / max(row[k], EPSILON)
            solution[:, k] = np.maximum(solution[:, k] + step, 0)
    return solution
