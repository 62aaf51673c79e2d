"""Compare operators for groups too large for one task with simple reference implementations."""

import random
import statistics

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F
from pyspark.sql.functions import row_number

from candlemill.functions.windows import SeriesSpec, rolling_agg
from candlemill.operators import skew
from candlemill.operators.components import find_connected_components
from candlemill.operators.long_series import (
    split_into_overlapping_chunks,
    with_row_number,
)
from candlemill.operators.quantiles import compute_exact_medians
from candlemill.schemas import DOUBLE, LONG, STRING, schema
from tests.builders import make_df, collect_sorted_tuples
from tests.compare import assert_same_rows

SERIES = SeriesSpec(keys=("key",), order=("instant", "id"))

pytestmark = pytest.mark.usefixtures("small_shares")


@pytest.fixture
def rows(spark):
    """Skewed data: key 0 has a third of the rows, most tied on `instant`; others have ten each."""
    return spark.range(1500).selectExpr(
        "id", "if(id < 500, 0, id div 10) AS key", "if(id % 50 = 0, -id, 7) AS instant"
    )


def get_max_group_size(df, *keys):
    return df.groupBy(*keys).count().agg(F.max("count")).first()[0]


def test_find_hot_keys_returns_only_skewed_keys(rows):
    assert collect_sorted_tuples(skew.find_hot_keys(rows, ["key"])) == [(0, 20)]
    assert skew.find_hot_keys(rows.filter("key > 0"), ["key"]) is None


def test_salting_splits_and_replicates_only_hot_keys(rows):
    small_df = rows.select("key").distinct()
    salted_df, replicated_df = skew.salt_join_inputs(
        rows, small_df, ["key"], skew.find_hot_keys(rows, ["key"]), "id"
    )
    assert get_max_group_size(salted_df, "key", "_salt") < 50
    assert replicated_df.count() == 100 + 20


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_plain_join_when_hot_keys_exceed_limit(
    spark, rows, monkeypatch, how
):
    monkeypatch.setattr(skew, "MAX_HOT_KEYS", 5)
    small_df = spark.range(160).selectExpr("id div 2 AS key", "id AS detail")
    hot_keys = skew.find_hot_keys(rows, ["key"], fan_out=10)
    assert hot_keys.count() == 5
    joined_df = skew.salted_join(rows, small_df, ["key"], hot_keys, "id", how)
    assert_same_rows(joined_df, rows.join(small_df, "key", how))


def test_row_numbers_match_window_function_after_task_retries(rows):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise ConnectionError("task lost")

    actual = with_row_number(
        rows.mapInArrow(fail_first_attempt, rows.schema), SERIES, "n"
    )
    expected = rows.withColumn("n", row_number().over(SERIES.window()))
    assert collect_sorted_tuples(actual, "id", "n") == collect_sorted_tuples(
        expected, "id", "n"
    )


@pytest.mark.parametrize("overlap", [1, 9, 60])
def test_windows_over_overlapping_chunks_match_full_series(rows, overlap):
    def with_rolling_sum(df, spec):
        return df.withColumn(
            "total", rolling_agg(F.sum("id"), overlap + 1, spec.window())
        )

    chunks, chunk_spec = split_into_overlapping_chunks(
        rows, SERIES, overlap, skew.find_hot_keys(rows, ["key"])
    )
    assert get_max_group_size(chunks, *chunk_spec.keys) <= max(25, overlap) + overlap
    actual = with_rolling_sum(chunks, chunk_spec).filter("NOT is_warm_up")
    assert collect_sorted_tuples(actual, "id", "total") == collect_sorted_tuples(
        with_rolling_sum(rows, SERIES), "id", "total"
    )


def test_medians_are_exact_with_few_bins(spark):
    rng = random.Random(0)
    groups = {
        "odd": [rng.gauss(0, 1) for _ in range(501)],
        "heavy tail": [rng.paretovariate(0.5) for _ in range(400)],
        "mostly tied": [0.0] * 300 + [-0.0, -5.0, 2.0, 1e9],
        "split at the middle": [1.0] * 50 + [4.0] * 50,
        "single": [3.5],
    }
    pairs = [(name, value) for name, values in groups.items() for value in values]
    values = make_df(spark, schema(name=STRING, x=DOUBLE), pairs)
    medians = compute_exact_medians(values, ["name"], "x", bins=16)
    assert dict(medians.collect()) == {
        name: statistics.median(v) for name, v in groups.items()
    }


def test_connected_components_handle_long_chains_and_high_degree_nodes(spark):
    chain = random.Random(0).sample(range(100), 100)
    star_edges = [(199, leaf) for leaf in range(100, 199)]
    edges = make_df(
        spark,
        schema(a=LONG, b=LONG),
        [*zip(chain, chain[1:]), *star_edges, *star_edges, (500, 500)],
    )
    expected = [(node, node // 100 * 100) for node in range(200) if node % 100]
    assert collect_sorted_tuples(find_connected_components(edges, "a", "b")) == expected
