"""Pairwise correlations within peer groups, and clusters of strongly correlated tickers.

Each group is hash-partitioned into blocks of about ``BLOCK_TICKERS``, and each task correlates one
pair of blocks (a tile) by matrix multiplication. This bounds task size regardless of group size
and avoids generating a row per pair and date.
"""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
    zeroifnull,
)

from candlemill.functions.compare import TOLERANCE
from candlemill.models.vectors import (
    MIN_RETURNS,
    flatten_days,
    build_centred_matrix,
    build_return_histories,
)
from candlemill.operators.components import find_connected_components
from candlemill.operators.skew import find_hot_keys, salted_join
from candlemill.runtime import materialize

BLOCK_TICKERS = 512
STRONG_CORRELATION = 0.6

_GROUP_KEY = "peer_group_id"


class _PairCorrelations(NamedTuple):
    """Correlations for pairs of row indices in a tile. Undefined correlations are NaN."""

    first: np.ndarray
    second: np.ndarray
    shared_days: np.ndarray
    correlation: np.ndarray


def compute_peer_correlations(
    bars: DataFrame,
    listings: DataFrame,
    min_days: int = MIN_RETURNS,
    block_size: int = BLOCK_TICKERS,
) -> DataFrame:
    """Compute the Pearson correlation of returns for peer pairs that share at least ``min_days``.

    The correlation is null if either ticker's returns are constant over the shared days.
    """

    def build_pair_columns(tile: pa.Table, pairs: _PairCorrelations) -> dict:
        return {
            "ticker_a": tile["ticker"].take(np.minimum(pairs.first, pairs.second)),
            "ticker_b": tile["ticker"].take(np.maximum(pairs.first, pairs.second)),
            _GROUP_KEY: tile[_GROUP_KEY].take(pairs.first),
            "shared_days": pairs.shared_days,
            "correlation": pa.array(pairs.correlation, from_pandas=True),
        }

    schema = "ticker_a string, ticker_b string, peer_group_id long, shared_days long, correlation double"
    return _map_tiles(bars, listings, min_days, block_size, build_pair_columns, schema)


def find_correlated_clusters(
    bars: DataFrame,
    listings: DataFrame,
    threshold: float = STRONG_CORRELATION,
    min_days: int = MIN_RETURNS,
    block_size: int = BLOCK_TICKERS,
) -> DataFrame:
    """Assign each listed ticker to a connected component of peers with correlation at least
    ``threshold``. A cluster is labelled by its minimum ticker; ``link_count`` is a ticker's degree.

    Instead of every edge, a tile emits one row per non-isolated ticker, pointing to the minimum
    ticker reachable within the tile. These rows have the same components as the full edge list.
    """

    def find_local_components(tile: pa.Table, pairs: _PairCorrelations) -> dict:
        is_edge = pairs.correlation >= threshold - TOLERANCE
        edges = np.stack([pairs.first[is_edge], pairs.second[is_edge]])
        nodes, degrees = np.unique(edges, return_counts=True)
        local_roots = _label_connected_components(len(tile), edges)[nodes]
        tickers = tile["ticker"]
        return {
            "ticker": tickers.take(nodes),
            "reaches": tickers.take(local_roots),
            "links": degrees,
        }

    schema = "ticker string, reaches string, links long"
    local_components = materialize(
        _map_tiles(bars, listings, min_days, block_size, find_local_components, schema)
    )
    roots = find_connected_components(
        local_components, "ticker", "reaches"
    ).withColumnRenamed("node", "ticker")
    link_counts = local_components.groupBy("ticker").agg(
        F.sum("links").alias("link_count")
    )
    members = (
        listings.select("ticker")
        .join(roots, "ticker", "left")
        .join(link_counts, "ticker", "left")
        .withColumn("root", coalesce("root", "ticker"))
    )
    sizes = members.groupBy("root").agg(count("*").alias("cluster_size"))
    return salted_join(
        members, sizes, ["root"], find_hot_keys(roots, ["root"]), "ticker"
    ).select(
        "ticker",
        col("root").alias("cluster_ticker"),
        "cluster_size",
        zeroifnull("link_count").alias("link_count"),
    )


def _map_tiles(
    bars: DataFrame,
    listings: DataFrame,
    min_days: int,
    block_size: int,
    tile_fn: Callable[[pa.Table, _PairCorrelations], dict],
    schema: str,
) -> DataFrame:
    """Apply ``tile_fn(tile, pairs)`` to each tile: a pair of blocks, sorted by ticker."""

    def process_tile(key: tuple[pa.Scalar, ...], tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("ticker")
        rows, columns = (
            np.flatnonzero(tile["block"].to_numpy() == b.as_py()) for b in key[1:]
        )
        return pa.table(tile_fn(tile, _correlate(tile, rows, columns, min_days)))

    peers = listings.select("ticker", _GROUP_KEY).dropna()
    block_counts = peers.groupBy(_GROUP_KEY).agg(
        ceil(count("*") / block_size).alias("blocks")
    )
    return (
        salted_join(
            peers,
            block_counts,
            [_GROUP_KEY],
            find_hot_keys(peers, [_GROUP_KEY]),
            "ticker",
        )
        .join(build_return_histories(bars, min_days), "ticker")
        .withColumn("block", pmod(xxhash64("ticker"), "blocks"))
        .withColumn("other", explode(sequence(lit(0), col("blocks") - 1)))
        .withColumns(
            {"low": least("block", "other"), "high": greatest("block", "other")}
        )
        .groupBy(_GROUP_KEY, "low", "high")
        .applyInArrow(process_tile, schema)
    )


def _correlate(
    tile: pa.Table, rows: np.ndarray, columns: np.ndarray, min_days: int
) -> _PairCorrelations:
    """Correlate the tile's ``rows`` with its ``columns``, each pair over its shared days."""
    returns, present = build_centred_matrix(tile, np.unique(flatten_days(tile)))
    x = returns[rows]
    y = returns[columns].T
    has_x = present[rows]
    has_y = present[columns].T
    overlap = has_x @ has_y
    has_min_days = overlap >= min_days
    valid_pairs = np.nonzero(
        np.triu(has_min_days, 1) if np.array_equal(rows, columns) else has_min_days
    )
    first = rows[valid_pairs[0]]
    second = columns[valid_pairs[1]]
    shared_days = overlap[valid_pairs]

    sums = np.stack([(x @ has_y)[valid_pairs], (has_x @ y)[valid_pairs]])
    sum_squares = np.stack([(x**2 @ has_y)[valid_pairs], (has_x @ y**2)[valid_pairs]])
    centred_sum_squares = sum_squares - sums**2 / shared_days
    # Near zero, catastrophic cancellation can make a varying series look constant, or vice versa.
    is_ill_conditioned = (
        centred_sum_squares <= 1e-6 * sum_squares + shared_days * TOLERANCE**2
    ).any(axis=0)
    scale = np.sqrt(np.where(is_ill_conditioned, 1.0, centred_sum_squares.prod(axis=0)))
    correlation = ((x @ y)[valid_pairs] - sums.prod(axis=0) / shared_days) / scale
    for pair in np.flatnonzero(is_ill_conditioned):
        pair_rows = [first[pair], second[pair]]
        values = returns[pair_rows][:, present[pair_rows].all(axis=0)]
        has_variance = np.ptp(values, axis=1).min() > TOLERANCE
        correlation[pair] = np.corrcoef(values)[0, 1] if has_variance else np.nan
    return _PairCorrelations(
        first, second, shared_days.astype(np.int64), correlation.clip(-1.0, 1.0)
    )


def _label_connected_components(node_count: int, edges: np.ndarray) -> np.ndarray:
    """Label each node with the minimum node in its component. ``edges`` has shape ``(2, n)``."""
    labels = np.arange(node_count)
    while (labels[edges[0]] != labels[edges[1]]).any():
        np.minimum.at(labels, edges.ravel(), labels[edges[::-1]].ravel())
        labels = labels[labels]
    return labels
