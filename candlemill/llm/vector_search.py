"""Approximate nearest neighbour search by inner product over learned partitions.

A :class:`~candlemill.llm.router.Router` is trained on a bounded sample and assigns each vector to
its most probable partition. Each query probes its most probable partitions, where candidates are
ranked by exact inner product. The probe count is calibrated against a brute-force search on a
sample of the queries: the smallest count that reaches the target recall is used.

To handle skew, partitions and the queries routed to them are split into blocks of bounded size, so
a partition that holds a third of all vectors produces more tasks rather than larger ones.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    count,
    desc,
    explode,
    forall,
    get,
    isnotnull,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    xxhash64,
)

from candlemill.functions.compare import is_finite
from candlemill.llm.arrays import to_list_array, lengths_to_offsets, run_start_mask
from candlemill.llm.router import GRAPH_DEGREE, Router
from candlemill.llm.tasks import bounded_sample, broadcast_with_code
from candlemill.operators.bars import keep_first_per_key
from candlemill.runtime import materialize

SAMPLE_SIZE = 16_384
BLOCK_VALUES = 1 << 21
CALIBRATION_QUERIES = 256

_MIN_PARTITIONS = 64
_VECTORS_PER_PARTITION = 1 << 15
_PRODUCTS_PER_BATCH = 1 << 21
_MATCHES_SCHEMA = "query_id long, vec_id long, score double, partition int"


def find_nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 20,
    target_recall: float = 0.95,
    sample_size: int = SAMPLE_SIZE,
) -> DataFrame:
    """Return each query's approximate top ``k``: ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs need ``vec_id`` and ``embedding``. Scores are double-precision inner products, ranks
    start at 1, and ties go to the smaller id. Self-matches are excluded, and all candidates are
    returned if there are at most ``k``. ``measured_recall`` is the recall on the calibration sample.
    Partitions are learned from at most ``sample_size`` vectors, and all vectors are indexed.

    Rows are dropped if their id is null, or their vector is null, empty, zero or has a null or
    non-finite component. Shorter vectors are zero-padded. Duplicate rows count once, and queries
    are deduplicated by id, keeping the vector that sorts first. Empty input yields empty output.
    """
    queries = materialize(
        keep_first_per_key(filter_valid_vectors(queries), ["embedding"], ["vec_id"])
    )
    index = LearnedIndex.build(vectors, sample_size)
    if index is None:
        schema = (
            "query_id long, rank int, vec_id long, score double, measured_recall double"
        )
        return vectors.sparkSession.createDataFrame([], schema)
    recalls = index.recall_by_probes(
        bounded_sample(queries, "vec_id", CALIBRATION_QUERIES), k
    )
    probes = min(int(np.searchsorted(recalls, target_recall)) + 1, len(recalls))
    neighbours = index.search(queries, k, probes)
    return neighbours.withColumn("measured_recall", lit(float(recalls[probes - 1])))


def filter_valid_vectors(df: DataFrame) -> DataFrame:
    all_finite = forall("embedding", lambda value: is_finite(value))
    all_zero = forall("embedding", lambda value: value == 0)
    valid_df = df.filter(isnotnull("vec_id") & all_finite & ~all_zero)
    return valid_df.select(col("vec_id").cast("long"), "embedding")


@dataclass(frozen=True)
class LearnedIndex:
    """An index of all valid vectors with their ``partition``, and the router that assigned it."""

    entries: DataFrame
    router: Broadcast
    width: int
    sizes: np.ndarray

    @classmethod
    def build(
        cls, vectors: DataFrame, sample_size: int = SAMPLE_SIZE
    ) -> "LearnedIndex | None":
        """Return an index, or None if no vector is valid. Larger samples allow more partitions."""
        vectors = filter_valid_vectors(vectors)
        n_vectors, dim = vectors.agg(count("*"), F.max(size("embedding"))).first()
        if not n_vectors:
            return None
        sample_table = bounded_sample(vectors, "vec_id", sample_size).toArrow()
        sample = np.unique(_to_matrix(sample_table["embedding"], dim), axis=0)
        target_partitions = max(_MIN_PARTITIONS, n_vectors // _VECTORS_PER_PARTITION)
        levels = (
            max(1, min(target_partitions, len(sample) // GRAPH_DEGREE)).bit_length() - 1
        )
        router = broadcast_with_code(vectors.sparkSession, Router(sample, levels))

        @arrow_udf("int")
        def assign_partition(embeddings: pa.Array) -> pa.Array:
            logits = router.value.logits(_to_matrix(embeddings, dim))
            return pa.array(logits.argmax(axis=1), pa.int32())

        entries = materialize(
            vectors.withColumn("partition", assign_partition("embedding"))
        )
        return cls(
            entries, router, dim, _count_rows_per_partition(entries, 1 << levels)
        )

    def recall_by_probes(self, sample_queries: DataFrame, k: int) -> np.ndarray:
        """Return the recall at ``k`` for each probe count, starting at 1. Scans all entries."""
        table = sample_queries.toArrow().sort_by("vec_id")
        query_ids = table["vec_id"].to_numpy()
        queries = _to_matrix(table["embedding"], self.width)
        broadcast_queries = broadcast_with_code(
            sample_queries.sparkSession, (query_ids, queries)
        )

        def brute_force_search(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield from _find_top_k_matches(
                    *broadcast_queries.value, batch, k
                ).to_batches()

        ground_truth = _rank_top_k(
            self.entries.mapInArrow(brute_force_search, _MATCHES_SCHEMA), k
        ).toArrow()
        if not len(ground_truth):
            return np.ones(len(self.sizes))
        probe_ranks = np.argsort(
            _compute_probe_order(self.router.value, queries), axis=1
        )
        hit_ranks = probe_ranks[
            np.searchsorted(query_ids, ground_truth["query_id"]),
            ground_truth["partition"],
        ]
        return np.cumsum(np.bincount(hit_ranks, minlength=len(self.sizes))) / len(
            ground_truth
        )

    def search(
        self, queries: DataFrame, k: int, probes: int, block_values: int = BLOCK_VALUES
    ) -> DataFrame:
        """Return each query's top ``k`` in ``probes`` partitions, probing more if too few rows."""
        router = self.router
        dim = self.width
        sizes = self.sizes

        @arrow_udf("array<int>")
        def select_partitions(embeddings: pa.Array) -> pa.Array:
            order = _compute_probe_order(router.value, _to_matrix(embeddings, dim))
            preceding_rows = np.cumsum(sizes[order], axis=1) - sizes[order]
            should_probe = (
                (np.arange(len(sizes)) < probes) | (preceding_rows <= k)
            ) & (sizes[order] > 0)
            return to_list_array(
                order[should_probe].astype(np.int32),
                lengths_to_offsets(should_probe.sum(axis=1)),
            )

        def rerank(query_table: pa.Table, entries: pa.Table) -> pa.Table:
            query_ids = query_table["vec_id"].to_numpy()
            return _find_top_k_matches(
                query_ids, _to_matrix(query_table["embedding"], dim), entries, k
            )

        routed = materialize(
            queries.select(
                "vec_id", "embedding", select_partitions("embedding").alias("to")
            )
        )
        query_probes = routed.select(
            "vec_id", "embedding", explode("to").alias("partition")
        )
        block_rows = block_values // dim + 1
        n_entry_blocks = _block_counts(sizes, block_rows)
        n_query_blocks = _block_counts(
            _count_rows_per_partition(query_probes, len(sizes)), block_rows
        )
        query_probes = _salt_and_replicate(
            query_probes, "query_block", n_query_blocks, "entry_block", n_entry_blocks
        )
        entries = _salt_and_replicate(
            self.entries, "entry_block", n_entry_blocks, "query_block", n_query_blocks
        )
        group_keys = ["partition", "query_block", "entry_block"]
        cogrouped = query_probes.groupBy(*group_keys).cogroup(
            entries.groupBy(*group_keys)
        )
        matches = cogrouped.applyInArrow(rerank, _MATCHES_SCHEMA)
        return _rank_top_k(matches, k).select("query_id", "rank", "vec_id", "score")


def _compute_probe_order(router: Router, queries: np.ndarray) -> np.ndarray:
    """Rank partitions per query. If all indexed components are zero, scores tie and any order works."""
    queries = np.where(queries.any(axis=1, keepdims=True), queries, 1)
    return np.argsort(-router.logits(queries), axis=1, kind="stable")


def _count_rows_per_partition(df: DataFrame, n_partitions: int) -> np.ndarray:
    counts = dict(df.groupBy("partition").count().collect())
    return np.array([counts.get(partition, 0) for partition in range(n_partitions)])


def _block_counts(partition_sizes: np.ndarray, block_rows: int) -> Column:
    return get(lit((partition_sizes // block_rows + 1).astype(np.int64)), "partition")


def _salt_and_replicate(
    df: DataFrame, salt_col: str, n_salts: Column, replica_col: str, n_replicas: Column
):
    """Hash each row to a ``salt_col`` block and replicate it across all ``replica_col`` blocks."""
    return df.select(
        "*",
        pmod(xxhash64("vec_id"), n_salts).alias(salt_col),
        explode(sequence(lit(0), n_replicas - 1)).alias(replica_col),
    )


def _rank_top_k(matches: DataFrame, k: int) -> DataFrame:
    rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    return matches.withColumn("rank", row_number().over(rank_window)).filter(
        col("rank") <= k
    )


def _to_matrix(embeddings: pa.Array | pa.ChunkedArray, dim: int) -> np.ndarray:
    """Zero-pad or truncate each vector to a row of ``dim`` doubles. Only queries can be longer."""
    embeddings = pc.list_slice(embeddings, 0, dim)
    matrix = np.zeros((len(embeddings), dim))
    has_value = np.arange(dim) < pc.list_value_length(embeddings).to_numpy()[:, None]
    matrix[has_value] = pc.list_flatten(embeddings).to_numpy()
    return matrix


def _find_top_k_matches(
    query_ids: np.ndarray,
    queries: np.ndarray,
    entries: pa.Table | pa.RecordBatch,
    k: int,
) -> pa.Table:
    """Return the ``k`` highest-scoring ``entries`` for each query.

    Rounding in a matrix product varies between cells, so it is only used to select candidates.
    Scores are then summed in component order, so that identical vectors get identical scores.
    """
    ids = entries["vec_id"].to_numpy()
    vectors = _to_matrix(entries["embedding"], queries.shape[1])
    rows = _limit_duplicate_vectors(ids, vectors, k + 1)
    ids, vectors = ids[rows], vectors[rows]
    tolerance = (
        4 * np.finfo(float).eps * queries.shape[1] * np.abs(vectors).max(initial=0)
    )
    matches = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
    batch_size = _PRODUCTS_PER_BATCH // (len(ids) + 1) + 1
    for start in range(0, len(queries) if len(ids) else 0, batch_size):
        batch = queries[start : start + batch_size]
        is_not_self = query_ids[start : start + batch_size, None] != ids
        approx_scores = np.where(is_not_self, batch @ vectors.T, -np.inf)
        kth = max(0, len(ids) - k)
        cutoffs = np.partition(approx_scores, kth)[:, kth] - tolerance * np.abs(
            batch
        ).sum(axis=1)
        query_idx, entry_idx = np.nonzero(
            is_not_self & (approx_scores >= cutoffs[:, None])
        )
        scores = np.zeros(len(query_idx))
        for query_values, entry_values in zip(batch.T, vectors.T):
            scores += query_values[query_idx] * entry_values[entry_idx]
        order = np.lexsort((ids[entry_idx], -scores, query_idx))
        top_k = order[_positions_within_runs(query_idx[order]) < k]
        matches.append((start + query_idx[top_k], entry_idx[top_k], scores[top_k]))
    query_idx, entry_idx, scores = map(np.concatenate, zip(*matches))
    columns = [
        query_ids[query_idx],
        ids[entry_idx],
        scores,
        entries["partition"].take(rows[entry_idx]),
    ]
    return pa.table(columns, ["query_id", "vec_id", "score", "partition"])


def _limit_duplicate_vectors(
    ids: np.ndarray, vectors: np.ndarray, max_copies: int
) -> np.ndarray:
    """Return the row indices of each vector's ``max_copies`` smallest ids, which win any tie."""
    group_ids = np.unique(
        vectors.view(f"V{vectors.shape[1] * 8}").ravel(), return_inverse=True
    )[1]
    order = np.lexsort((ids, group_ids))
    order = order[run_start_mask(group_ids[order], ids[order])]
    return order[_positions_within_runs(group_ids[order]) < max_copies]


def _positions_within_runs(sorted_values: np.ndarray) -> np.ndarray:
    return np.arange(len(sorted_values)) - np.searchsorted(sorted_values, sorted_values)
