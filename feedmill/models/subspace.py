"""Truncated SVD of distributed sparse vectors using block power iteration.

Each row stores a vector as ``indices`` and ``values``. The vectors stay on the executors; only the
basis, whose size is independent of the row count, passes through the driver.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Iterating on extra basis vectors makes the requested components converge much faster.
OVERSAMPLING = 8

# Components with an eigenvalue below this fraction of the largest are treated as rounding noise.
_NOISE_FLOOR = 1e-9


class Subspace(NamedTuple):
    """Orthonormal ``directions`` as columns, their squared singular values and iteration count."""

    directions: np.ndarray
    strengths: np.ndarray
    passes: int


def compute_truncated_svd(
    vectors: DataFrame, num_features: int, k: int, tolerance: float, seed: int
) -> Subspace:
    """Compute the top ``k`` right singular vectors, or fewer if the matrix has lower rank.

    Each iteration scans all vectors. Iteration stops once no eigenvalue's relative increase exceeds
    ``tolerance``. The estimates are non-decreasing and bounded, so convergence is guaranteed.
    """
    product = np.random.default_rng(seed).normal(size=(num_features, k + OVERSAMPLING))
    prev_eigvals, iterations = 0.0, 0
    while True:
        basis = np.linalg.qr(product).Q
        product, iterations = _multiply_by_gram_matrix(vectors, basis), iterations + 1
        eigvals, eigvecs = (
            part[..., ::-1][..., :k] for part in np.linalg.eigh(basis.T @ product)
        )
        significant = eigvals > _NOISE_FLOOR * eigvals[0]
        if (eigvals - prev_eigvals <= tolerance * eigvals)[significant].all():
            return Subspace(
                basis @ eigvecs[:, significant], eigvals[significant], iterations
            )
        prev_eigvals = eigvals


def project_vectors(
    vectors: DataFrame, matrix: np.ndarray, output_col: str
) -> DataFrame:
    """Replace each sparse vector with its product with ``matrix``, as an array column."""
    matrix_bc = vectors.sparkSession.sparkContext.broadcast(
        np.ascontiguousarray(matrix.T)
    )
    template_df = vectors.drop("indices", "values").withColumn(
        output_col, F.lit(None).cast("array<double>")
    )

    def project_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row_ids = batch["indices"].value_parent_indices().to_numpy()
            indices, values = (
                batch[name].flatten().to_numpy() for name in ("indices", "values")
            )
            sums = [
                np.bincount(row_ids, values * weights[indices], len(batch))
                for weights in matrix_bc.value
            ]
            offsets = np.arange(len(batch) + 1, dtype=np.int32) * len(sums)
            column = pa.ListArray.from_arrays(offsets, np.array(sums, float).T.ravel())
            yield batch.append_column(output_col, column).drop_columns(
                ["indices", "values"]
            )

    return vectors.mapInArrow(project_batches, template_df.schema)


def _multiply_by_gram_matrix(vectors: DataFrame, basis: np.ndarray) -> np.ndarray:
    """Compute ``A.T @ A @ basis`` from per-partition sums, with the vectors as rows of ``A``."""
    basis_bc = vectors.sparkSession.sparkContext.broadcast(
        np.ascontiguousarray(basis.T)
    )
    sum_cols = [f"column_{i}" for i in range(basis.shape[1])]

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros_like(basis_bc.value)
        for batch in batches:
            row_ids = batch["indices"].value_parent_indices().to_numpy()
            indices, values = (
                batch[name].flatten().to_numpy() for name in ("indices", "values")
            )
            for basis_vector, total in zip(basis_bc.value, sums):
                projections = np.bincount(row_ids, values * basis_vector[indices])
                total += np.bincount(indices, values * projections[row_ids], len(total))
        active_indices = np.flatnonzero(sums.any(axis=0))
        yield pa.record_batch(
            [active_indices, *sums[:, active_indices]], ["index", *sum_cols]
        )

    schema = ", ".join(["index bigint", *(f"{name} double" for name in sum_cols)])
    partial_sums = vectors.select("indices", "values").mapInArrow(sum_partition, schema)
    active_indices, *columns = map(
        np.asarray, partial_sums.groupBy("index").sum(*sum_cols).toArrow().columns
    )
    basis_bc.destroy()
    product = np.zeros_like(basis)
    product[active_indices] = np.column_stack(columns)
    return product
