"""Per-ticker return vectors, indexed by date, for linear algebra on executors.

The full ticker-by-date matrix is never collected. Its rows stay distributed and are converted to
NumPy one block at a time. Only its width, the number of dates, is assumed to be small.
"""

from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    col,
    collect_list,
    explode,
    lit,
    pmod,
    sort_array,
    struct,
    unix_date,
    xxhash64,
)

from candlemill.functions.compare import above
from candlemill.operators.indicators import compute_returns
from candlemill.runtime import materialize

MIN_RETURNS = 60
# Size limits for one matrix block (32 MB) and for a sample collected to the driver (256 MB).
MAX_MATRIX_ENTRIES = 1 << 22
MAX_SAMPLE_ENTRIES = 1 << 25

Batch = pa.RecordBatch | pa.Table


def build_return_histories(
    bars: DataFrame, min_returns: int = MIN_RETURNS
) -> DataFrame:
    """Collect date-ordered ``returns`` and epoch ``days`` for each ticker with enough returns."""
    dated_return = struct(
        unix_date("date").alias("days"), col("simple_return").alias("returns")
    )
    return (
        compute_returns(bars)
        .groupBy("ticker")
        .agg(sort_array(collect_list(dated_return)).alias("history"))
        .filter(F.size("history") >= min_returns)
        .select("ticker", "history.days", "history.returns")
    )


def flatten_days(histories: Batch) -> np.ndarray:
    return pc.list_flatten(histories["days"]).to_numpy()


def build_centred_matrix(
    histories: Batch, days: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Build a ticker-by-day matrix of row-centred returns (0 if missing) and its presence mask."""
    counts = pc.list_value_length(histories["returns"]).to_numpy()
    indices = np.repeat(np.arange(len(counts)), counts), np.searchsorted(
        days, flatten_days(histories)
    )
    returns = np.zeros((len(counts), len(days)))
    mask = np.zeros_like(returns)
    returns[indices], mask[indices] = (
        pc.list_flatten(histories["returns"]).to_numpy(),
        1.0,
    )
    return returns - mask * (returns.sum(axis=1) / counts)[:, None], mask


def build_normalized_matrix(histories: Batch, days: np.ndarray) -> np.ndarray:
    """Build the centred return matrix with each ticker's row scaled to unit L2 norm."""
    centred, _ = build_centred_matrix(histories, days)
    return centred / np.linalg.norm(centred, axis=1, keepdims=True)


def _iter_matrix_blocks(
    batches: Iterator[Batch], days: np.ndarray
) -> Iterator[tuple[pa.Array, np.ndarray]]:
    """Yield (tickers, normalized matrix) blocks, limiting the row count to bound their size."""
    block_rows = max(1, MAX_MATRIX_ENTRIES // max(1, len(days)))
    for batch in batches:
        for start in range(0, len(batch), block_rows):
            block = batch.slice(start, block_rows)
            yield block["ticker"], build_normalized_matrix(block, days)


def matrix_to_list_array(matrix: np.ndarray) -> pa.ListArray:
    num_rows, num_cols = matrix.shape
    return pa.ListArray.from_arrays(
        np.arange(num_rows + 1, dtype=np.int32) * num_cols, matrix.ravel()
    )


def list_array_to_matrix(list_array: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return pc.list_flatten(list_array).to_numpy().reshape(len(list_array), -1)


@dataclass(frozen=True)
class ReturnVectors:
    """Normalized return vectors for ``count`` tickers. Their dot products measure co-movement."""

    histories: DataFrame
    days: np.ndarray
    count: int

    @classmethod
    def of(cls, bars: DataFrame, min_returns: int = MIN_RETURNS) -> "ReturnVectors":
        """Build vectors for tickers with enough returns, excluding constant return series."""
        has_variance = above(array_max("returns"), array_min("returns"))
        histories = materialize(
            build_return_histories(bars, min_returns).filter(has_variance)
        )
        days = (
            histories.select(explode("days").alias("day")).distinct().toArrow()["day"]
        )
        return cls(histories, np.sort(days.to_numpy()), histories.count())

    def map(
        self, func: Callable[[pa.Array, np.ndarray], Mapping], schema: str
    ) -> DataFrame:
        """Apply ``func(tickers, matrix)``, which returns named columns, to every block."""
        days = self.days

        def map_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for tickers, matrix in _iter_matrix_blocks(batches, days):
                yield pa.record_batch(func(tickers, matrix))

        return self.histories.mapInArrow(map_partition, schema)

    def total(self, func: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
        """Sum ``func(matrix)`` over all blocks. ``func`` must return a matrix of fixed shape."""
        days = self.days

        def sum_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            partial = sum(
                func(matrix) for _, matrix in _iter_matrix_blocks(batches, days)
            )
            if isinstance(partial, np.ndarray):
                yield pa.record_batch(
                    {
                        "row": np.arange(len(partial)),
                        "sums": matrix_to_list_array(partial),
                    }
                )

        totals = (
            self.histories.mapInArrow(sum_partition, "row long, sums array<double>")
            .groupBy("row")
            .agg(vector_to_array(Summarizer.sum(array_to_vector("sums"))).alias("sums"))
        )
        return list_array_to_matrix(totals.toArrow().sort_by("row")["sums"])

    def draw(self, size: int, seed: int) -> tuple[pa.Array, np.ndarray]:
        """Return a reproducible random sample of up to ``size`` tickers and their vectors."""
        if min(size, self.count) * len(self.days) > MAX_SAMPLE_ENTRIES:
            raise MemoryError(
                f"{size} vectors of {len(self.days)} days are too many to collect"
            )
        # Pre-filter on a threshold, or every task would send ``size`` histories to the final sort.
        sample_key = pmod(xxhash64("ticker", lit(seed)), lit(1 << 52)) / (1 << 52)
        candidates = self.histories.filter(sample_key < (1.2 * size + 50) / self.count)
        sample = candidates.orderBy(sample_key).limit(size).toArrow()
        return sample["ticker"].combine_chunks(), build_normalized_matrix(
            sample, self.days
        )
