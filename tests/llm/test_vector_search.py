import math

import numpy as np
import pytest
from pyspark.sql.types import ArrayType

from candlemill.llm.router import partition_graph, normalize_vectors, build_knn_graph
from candlemill.llm.vector_search import LearnedIndex, find_nearest_neighbours
from candlemill.schemas import DOUBLE, LONG, schema
from tests.builders import make_df, collect_sorted_tuples
from tests.llm.corpora import with_conflicting_columns


def make_vectors_df(spark, rows):
    return with_conflicting_columns(
        make_df(spark, schema(vec_id=LONG, embedding=ArrayType(DOUBLE)), rows)
    )


def generate_clustered_vectors(count):
    rng = np.random.default_rng(0)
    return rng.normal(size=(16, 12))[np.arange(count) % 16] + rng.normal(
        0, 0.3, (count, 12)
    )


def compute_recall(result, matrix, query_ids, k):
    """Return recall@k against brute-force search, asserting exact ranks, ordering and scores."""
    result = result.toPandas().sort_values("rank")
    hits = 0
    assert set(result["query_id"]) == set(query_ids)
    for query_id, rows in result.groupby("query_id"):
        scores = (matrix * matrix[query_id]).sum(axis=1)
        expected_ids = [n for n in np.argsort(-scores, kind="stable") if n != query_id][
            :k
        ]
        ranking = list(zip(-rows["score"], rows["vec_id"]))
        assert list(rows["rank"]) == list(range(1, k + 1)) and ranking == sorted(
            set(ranking)
        )
        np.testing.assert_allclose(rows["score"], scores[rows["vec_id"]], atol=1e-12)
        hits += len(set(expected_ids) & set(rows["vec_id"]))
    return hits / len(result)


def test_graph_partitions_are_balanced_and_colocate_most_neighbours():
    graph = build_knn_graph(normalize_vectors(generate_clustered_vectors(1003)))
    partition_ids = partition_graph(graph, 3, np.random.default_rng(0))
    assert set(np.bincount(partition_ids)) == {125, 126}
    assert (partition_ids[graph] == partition_ids[:, None]).mean() > 0.8


def test_few_probes_reach_target_recall_on_clustered_vectors_with_duplicates(spark):
    matrix = generate_clustered_vectors(1800)
    matrix[::3] = matrix[0]
    vectors = make_vectors_df(spark, enumerate(matrix.tolist()))
    index = LearnedIndex.build(vectors, sample_size=600)
    assert (index.sizes.sum(), len(index.sizes)) == (1800, 16)
    result = index.search(
        vectors.where("vec_id % 50 = 0"), k=10, probes=3, block_values=12 * 20
    )
    assert compute_recall(result, matrix, range(0, 1800, 50), 10) >= 0.9


def test_increases_probes_to_reach_target_recall_on_unclustered_vectors(spark):
    rng = np.random.default_rng(1)
    matrix = rng.normal(size=(1500, 24)) * rng.uniform(0.2, 3, (1500, 1))
    vectors = make_vectors_df(spark, enumerate(matrix.tolist()))
    result = find_nearest_neighbours(vectors, vectors.where("vec_id % 4 = 0"))
    recall = compute_recall(result, matrix, range(0, 1500, 4), 20)
    assert recall >= 0.9
    assert result.first().measured_recall == pytest.approx(recall, abs=0.02)


def test_ignores_invalid_rows_and_breaks_ties_by_lowest_id(spark):
    rows = [
        (1, [1, 2]),
        (1, [1, 2]),
        (4, [3, 0]),
        (3, [1, 1]),
        (2, [-2]),
        (None, [9, 9]),
    ]
    rows += enumerate([None, [], [0, 0], [1, None], [1, math.nan], [math.inf, 1]], 10)
    vectors = make_vectors_df(spark, rows)
    result = find_nearest_neighbours(
        vectors, vectors.where("vec_id = 1 OR vec_id >= 10")
    )
    assert collect_sorted_tuples(result) == [
        (1, 1, 3, 3, 1),
        (1, 2, 4, 3, 1),
        (1, 3, 2, -2, 1),
    ]


def test_empty_vectors_or_queries_return_empty_result(spark):
    vectors = make_vectors_df(spark, [(1, [1])])
    empty_vectors = make_vectors_df(spark, [])
    assert find_nearest_neighbours(empty_vectors, vectors).isEmpty()
    result = find_nearest_neighbours(vectors, empty_vectors)
    assert (
        result.isEmpty()
        and result.dtypes
        == find_nearest_neighbours(empty_vectors, empty_vectors).dtypes
    )
