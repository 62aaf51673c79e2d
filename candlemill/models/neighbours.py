"""Approximate nearest-neighbour search over all tickers, without an all-pairs comparison.

Uses an inverted-file (IVF) index. Tickers are assigned to the nearest centroid, large cells are
split into parts, and each query probes only the parts with the nearest centroids. Probe limits
depend on the data, so they are calibrated on a sample with known neighbours. A ticker well inside
a cell then probes few parts, and one near a cell boundary probes more.

Small parts share a shard, and each query is shuffled once to every shard it probes, quantised to
one byte per day. Only the few resulting candidates are rescored with the exact vectors.
"""

import math
import zlib
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    col,
    collect_list,
    desc,
    explode,
    percentile_approx,
    row_number,
)

from candlemill.models.vectors import (
    ReturnVectors,
    list_array_to_matrix,
    matrix_to_list_array,
)
from candlemill.operators.skew import find_hot_keys, salt_join_inputs
from candlemill.runtime import materialize

SHARD_TICKERS = 2048
_KMEANS_ITERATIONS = 2
_CALIBRATION_TICKERS = 256
_PAIRS_PER_QUERY_TICKER = 5


class _ProbeLimits(NamedTuple):
    """Limits on the ``parts`` probed and the similarity gap (``margin``) to the best centroid."""

    parts: int
    margin: float


class _IvfIndex:
    """IVF index with one cell per centroid, each split into globally numbered parts.

    A search visits cells from the nearest centroid outwards, probing each cell's parts in order.
    """

    def __init__(
        self, centroids: np.ndarray, cell_sizes: np.ndarray, shard_tickers: int
    ):
        self.centres = centroids
        self.parts = np.ceil(cell_sizes / shard_tickers).astype(np.int64)
        self.first_part = self.parts.cumsum() - self.parts
        self.part_size = cell_sizes // self.parts
        self.shard_of = (
            np.repeat(self.part_size, self.parts).cumsum() - 1
        ) // shard_tickers

    def locate(
        self, tickers: pa.Array, matrix: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the cell and part that each ticker is assigned to."""
        cell = _compute_similarities(matrix, self.centres).argmax(axis=1)
        hashes = np.array(
            [zlib.crc32(ticker.encode()) for ticker in tickers.to_pylist()]
        )
        return cell, self.first_part[cell] + hashes % self.parts[cell]

    def probes(
        self, matrix: np.ndarray, limits: _ProbeLimits, min_tickers: int
    ) -> list[list[int]]:
        """List the shards each vector probes, exceeding ``limits`` only to meet ``min_tickers``."""

        def iter_probed_parts(margins: np.ndarray) -> Iterator[int]:
            num_parts = num_tickers = 0
            for cell in np.argsort(margins, kind="stable"):
                for offset in range(self.parts[cell]):
                    exceeds_limits = (
                        num_parts >= limits.parts or margins[cell] > limits.margin
                    )
                    if exceeds_limits and num_tickers >= min_tickers:
                        return
                    yield self.first_part[cell] + offset
                    num_parts = num_parts + 1
                    num_tickers = num_tickers + self.part_size[cell]

        parts_per_query = map(iter_probed_parts, self.margins(matrix))
        return [
            sorted({self.shard_of[part] for part in parts}) for parts in parts_per_query
        ]

    def parts_until(
        self, matrix: np.ndarray, cell: np.ndarray, part: np.ndarray
    ) -> np.ndarray:
        """Count the parts each vector (row) probes up to and including each part (column)."""
        order = np.argsort(self.margins(matrix), axis=1, kind="stable")
        preceding_parts = self.parts[order].cumsum(axis=1) - self.parts[order]
        cell_offsets = np.take_along_axis(
            preceding_parts, order.argsort(axis=1), axis=1
        )
        return cell_offsets[:, cell] + part - self.first_part[cell] + 1

    def margins(self, matrix: np.ndarray) -> np.ndarray:
        similarities = _compute_similarities(matrix, self.centres)
        return similarities.max(axis=1, keepdims=True) - similarities


def find_similar_tickers(
    bars: DataFrame,
    k: int = 5,
    recall: float = 0.92,
    shard_tickers: int = SHARD_TICKERS,
) -> DataFrame:
    """Find each ticker's ``k`` approximate nearest neighbours, ranked by ``place``.

    ``recall`` is the target fraction of true nearest neighbours returned. ``similarity`` is always
    exact: the dot product of the two unit return vectors.
    """
    vectors = ReturnVectors.of(bars)
    if vectors.count < 2:
        schema = "ticker string, place int, neighbour string, similarity double"
        return bars.sparkSession.createDataFrame([], schema)
    index = _build_index(vectors, shard_tickers)
    limits = _calibrate_probe_limits(vectors, index, k, recall)

    def index_batch(tickers: pa.Array, matrix: np.ndarray) -> dict:
        codes = np.rint(
            127 * matrix / np.abs(matrix).max(axis=1, keepdims=True)
        ).astype(np.int8)
        return {
            "ticker": tickers,
            "vector": matrix_to_list_array(matrix),
            "code": [code.tobytes() for code in codes],
            "home": index.shard_of[index.locate(tickers, matrix)[1]],
            "probes": index.probes(matrix, limits, k + 1),
        }

    schema = "ticker string, vector array<double>, code binary, home long, probes array<long>"
    indexed = materialize(
        vectors.map(index_batch, schema), superseding=[vectors.histories]
    )
    rank_order = desc("similarity"), col("neighbour")
    candidates = _top_k_candidates(
        _find_approximate_matches(indexed, k), k, *rank_order
    )
    top_k = _top_k_candidates(
        _rescore_candidates(indexed, materialize(candidates)), k, *rank_order
    )
    return top_k.select("ticker", "place", "neighbour", "similarity")


def _find_approximate_matches(indexed: DataFrame, k: int) -> DataFrame:
    """Find each ticker's top ``k`` matches in every shard it probes, using quantised vectors."""

    def decode_vectors(table: pa.Table) -> np.ndarray:
        codes = np.frombuffer(b"".join(table["code"].to_pylist()), np.int8).reshape(
            len(table), -1
        )
        codes = codes.astype(np.float32)
        return codes / np.linalg.norm(codes, axis=1, keepdims=True)

    def search(queries: pa.Table, entries: pa.Table) -> tuple[np.ndarray, ...]:
        similarity = decode_vectors(queries) @ decode_vectors(entries).T
        rows, columns = _top_k_indices(
            similarity, queries["ticker"], entries["ticker"], k
        )
        return rows, columns, similarity[rows, columns]

    queries = indexed.select("ticker", "code", explode("probes").alias("shard"))
    return _match_by_shard(queries, indexed, "code", search)


def _rescore_candidates(indexed: DataFrame, candidates: DataFrame) -> DataFrame:
    """Compute exact similarities, sending each vector once to every shard with its candidates."""

    def score(queries: pa.Table, entries: pa.Table) -> tuple[np.ndarray, ...]:
        rows = pc.list_parent_indices(queries["wanted"]).to_numpy()
        columns = pc.index_in(
            pc.list_flatten(queries["wanted"]), entries["ticker"]
        ).to_numpy()
        pairs = (
            list_array_to_matrix(queries["vector"])[rows],
            list_array_to_matrix(entries["vector"])[columns],
        )
        return rows, columns, np.einsum("ij,ij->i", *pairs)

    shard_candidates = candidates.groupBy("ticker", "shard").agg(
        collect_list("neighbour").alias("wanted")
    )
    queries = shard_candidates.join(indexed.select("ticker", "vector"), "ticker")
    return _match_by_shard(queries, indexed, "vector", score)


def _match_by_shard(
    queries: DataFrame, indexed: DataFrame, vector_col: str, match_fn: Callable
) -> DataFrame:
    """Cogroup queries and index entries by shard and return the pairs scored by ``match_fn``."""

    def match_shard(queries: pa.Table, entries: pa.Table) -> pa.Table:
        rows, columns, similarity = (
            match_fn(queries, entries) if len(queries) else np.empty((3, 0), int)
        )
        return pa.table(
            {
                "ticker": queries["ticker"].take(rows),
                "shard": queries["shard"].take(rows),
                "neighbour": entries["ticker"].take(columns),
                "similarity": similarity.astype(float),
            }
        )

    # Alias the columns: Spark needs distinct attributes to cogroup a DataFrame with itself.
    entries = indexed.selectExpr(
        "ticker AS ticker", f"{vector_col} AS {vector_col}", "home AS shard"
    )
    hot_shards = find_hot_keys(queries, ["shard"], fan_out=_PAIRS_PER_QUERY_TICKER)
    queries, entries = salt_join_inputs(
        queries, entries, ["shard"], hot_shards, "ticker"
    )
    return (
        queries.groupBy("shard", "_salt")
        .cogroup(entries.groupBy("shard", "_salt"))
        .applyInArrow(
            match_shard,
            "ticker string, shard long, neighbour string, similarity double",
        )
    )


def _build_index(vectors: ReturnVectors, shard_tickers: int) -> _IvfIndex:
    """Build the index by spherical k-means seeded with random tickers. Rough clusters suffice."""
    _, centroids = vectors.draw(math.ceil(math.sqrt(vectors.count) / 2), seed=1)
    for _ in range(_KMEANS_ITERATIONS):
        sizes, sums = _compute_cell_totals(vectors, centroids)
        norms = np.linalg.norm(sums, axis=1, keepdims=True)
        centroids = np.divide(sums, norms, out=centroids.copy(), where=norms > 0)[
            sizes > 0
        ]
    sizes, _ = _compute_cell_totals(vectors, centroids)
    return _IvfIndex(centroids[sizes > 0], sizes[sizes > 0], shard_tickers)


def _compute_cell_totals(
    vectors: ReturnVectors, centroids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the count and sum of the vectors assigned to each centroid."""

    def count_and_sum(matrix: np.ndarray) -> np.ndarray:
        is_member = (
            _compute_similarities(matrix, centroids).argmax(axis=1)
            == np.arange(len(centroids))[:, None]
        )
        return np.column_stack([is_member.sum(axis=1), is_member @ matrix])

    totals = vectors.total(count_and_sum)
    return np.rint(totals[:, 0]).astype(np.int64), totals[:, 1:]


def _calibrate_probe_limits(
    vectors: ReturnVectors, index: _IvfIndex, k: int, recall: float
) -> _ProbeLimits:
    """Estimate the probe limits needed to reach the target ``recall`` on a sample of tickers."""
    sample, sample_matrix = vectors.draw(_CALIBRATION_TICKERS, seed=2)

    def find_exact_neighbours(tickers: pa.Array, matrix: np.ndarray) -> dict:
        cell, part = index.locate(tickers, matrix)
        parts = index.parts_until(sample_matrix, cell, part)
        # Equally similar tickers are interchangeable, so break ties by probe order.
        scores = (
            _compute_similarities(sample_matrix, matrix)
            - 1e-10 * parts / index.parts.sum()
        )
        rows, columns = _top_k_indices(scores, sample, tickers, k)
        return {
            "ticker": sample.take(rows),
            "merit": scores[rows, columns],
            "parts": parts[rows, columns],
            "margin": index.margins(sample_matrix)[rows, cell[columns]],
        }

    candidates = vectors.map(
        find_exact_neighbours, "ticker string, merit double, parts long, margin double"
    )
    # Split the allowed recall loss evenly between the two limits.
    limits = (
        percentile_approx(name, (1 + recall) / 2) for name in _ProbeLimits._fields
    )
    return _ProbeLimits(
        *_top_k_candidates(candidates, k, desc("merit")).agg(*limits).first()
    )


def _compute_similarities(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute pairwise dot products, rounded so that ties break consistently across passes."""
    return np.round(left @ right.T, 9)


def _top_k_indices(
    scores: np.ndarray, row_tickers: pa.Array, column_tickers: pa.Array, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of each row's ``k`` highest scores, excluding self-matches."""
    self_column = pc.index_in(row_tickers, column_tickers).fill_null(-1).to_numpy()
    is_self_match = self_column[:, None] == np.arange(scores.shape[1])
    is_top_k = np.ones_like(is_self_match)
    if scores.shape[1] > k:
        ranked = np.argpartition(np.where(is_self_match, np.inf, -scores), k, axis=1)
        np.put_along_axis(is_top_k, ranked[:, k:], False, axis=1)
    return np.nonzero(is_top_k & ~is_self_match)


def _top_k_candidates(candidates: DataFrame, k: int, *order_by: Column) -> DataFrame:
    rank = row_number().over(Window.partitionBy("ticker").orderBy(*order_by))
    return candidates.withColumn("place", rank).filter(col("place") <= k)
