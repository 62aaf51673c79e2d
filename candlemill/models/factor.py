"""The market factor: the first principal component of all tickers' returns."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from candlemill.models.vectors import MAX_MATRIX_ENTRIES, ReturnVectors

_RELATIVE_RESIDUAL = 1e-10
_MAX_ITERATIONS = 500


def compute_factor_loadings(
    bars: DataFrame, max_entries: int = MAX_MATRIX_ENTRIES
) -> DataFrame:
    """Compute each ticker's ``loading``: the dot product of its unit return vector with the factor.

    The factor's sign is chosen so that the sum of the loadings is non-negative. ``explained_share``
    is the mean squared loading.
    """
    vectors = ReturnVectors.of(bars)
    factor, explained_share = (
        _compute_top_eigenvector(vectors, max_entries) if vectors.count else (None, 0.0)
    )
    loadings = vectors.map(
        lambda tickers, matrix: {"ticker": tickers, "loading": matrix @ factor},
        "ticker string, loading double",
    )
    return loadings.withColumn("explained_share", lit(explained_share))


def _compute_top_eigenvector(
    vectors: ReturnVectors, max_entries: int
) -> tuple[np.ndarray, float]:
    """Return the top eigenvector of the date-by-date Gram matrix and its explained variance ratio.

    Uses subspace iteration: each pass multiplies a basis by the Gram matrix, blockwise on the
    executors. The basis is as wide as ``max_entries`` allows; for up to about eight years of data
    it spans all dates, so one pass is exact.
    """
    num_dates = len(vectors.days)
    width = max(1, min(num_dates, max_entries // num_dates))
    random_init = np.random.default_rng(0).normal(size=(num_dates, width))
    basis = np.eye(num_dates) if width == num_dates else np.linalg.qr(random_init).Q
    for _ in range(_MAX_ITERATIONS):
        gram_product, vector_sum = _gram_product_and_sum(vectors, basis)
        eigenvalues, eigenvectors = np.linalg.eigh(basis.T @ gram_product)
        top_eigenvalue = eigenvalues[-1]
        factor = basis @ eigenvectors[:, -1]
        residual = np.linalg.norm(
            gram_product @ eigenvectors[:, -1] - top_eigenvalue * factor
        )
        if residual <= _RELATIVE_RESIDUAL * top_eigenvalue:
            return factor if vector_sum @ factor >= 0 else -factor, float(
                top_eigenvalue / vectors.count
            )
        basis = np.linalg.qr(gram_product).Q
    raise ArithmeticError(
        f"the market factor did not converge in {_MAX_ITERATIONS} passes"
    )


def _gram_product_and_sum(
    vectors: ReturnVectors, basis: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    stacked = vectors.total(
        lambda block: np.vstack([(block @ basis).T @ block, block.sum(axis=0)])
    )
    return stacked[:-1].T, stacked[-1]
