"""Convert embeddings to matrices and normalize them for cosine similarity."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def select_ids_and_vectors(embeddings: DataFrame) -> DataFrame:
    """Select `vec_id` and `embedding`, replacing invalid vectors with null.

    A vector is invalid if it is empty, is all zeros, or has a null or non-finite component.
    """
    is_float32 = dict(embeddings.dtypes)["embedding"] == "array<float>"
    vector = F.col("embedding").cast("array<float>" if is_float32 else "array<double>")
    is_finite = F.forall(vector, lambda component: F.abs(component) < float("inf"))
    is_valid = is_finite & F.exists(vector, lambda component: component != 0)
    return embeddings.select(
        F.col("vec_id").cast("long"), F.when(is_valid, vector).alias("embedding")
    )


def as_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Stack one or more equal-length vectors as matrix rows, preserving their dtype."""
    return np.asarray(pc.list_flatten(vectors)).reshape(len(vectors), -1)


def to_single_row(**arrays: np.ndarray | pa.ChunkedArray) -> dict[str, pa.Array]:
    """Flatten each array into a single-row list column."""
    columns = {}
    for name, array in arrays.items():
        flat = (
            array.ravel() if isinstance(array, np.ndarray) else array.combine_chunks()
        )
        columns[name] = pa.ListArray.from_arrays([0, len(flat)], flat)
    return columns


def to_scaled_float64(matrix: np.ndarray) -> np.ndarray:
    """Convert vectors to float64, scaling each by a power of two so squaring cannot overflow.

    Power-of-two scaling is exact, so cosine similarities are unchanged.
    """
    _, exponents = np.frexp(np.abs(matrix).max(axis=-1, keepdims=True))
    return np.ldexp(matrix.astype(np.float64), -exponents)


def l2_norms(matrix: np.ndarray) -> np.ndarray:
    return np.sqrt((matrix * matrix).sum(axis=-1))


def to_unit_vectors(matrix: np.ndarray) -> np.ndarray:
    """Return float32 unit vectors, precise enough for candidate search but not final scoring."""
    scaled = to_scaled_float64(matrix)
    return (scaled / l2_norms(scaled)[:, None]).astype(np.float32)
