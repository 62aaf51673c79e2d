"""These tests use the in-process Derby database that ships with Spark."""

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, datediff, lit
from candlemill.operators.features import build_features
from candlemill.runtime import materialize
from candlemill.sources.database import DatabaseTable, create_in_memory_database
from tests.awkward_market import EDGE_CASE_TICKERS
from tests.builders import make_bars_df, day, random_walk, collect_sorted_tuples


@pytest.fixture
def target(spark):
    return DatabaseTable(spark, create_in_memory_database(spark))


@pytest.fixture(scope="module")
def features(spark):
    bars = make_bars_df(spark, **dict.fromkeys(EDGE_CASE_TICKERS, random_walk(25)))
    return materialize(build_features(bars.withColumn("volume", lit(2**62 + 1))))


def test_missing_table_reads_as_empty(target):
    assert target.latest_date() is None
    assert target.read().isEmpty()


def test_unreachable_database_raises_instead_of_reading_as_empty(spark, target):
    unreachable_table = DatabaseTable(spark, target.url.removesuffix(";create=true"))
    with pytest.raises(Py4JJavaError, match="not found"):
        unreachable_table.latest_date()


def test_rows_round_trip_unchanged(target, features):
    target.append(features)
    assert target.read().dtypes == features.dtypes
    assert collect_sorted_tuples(target.read()) == collect_sorted_tuples(features)
    assert target.latest_date() == day(25)


def test_load_and_task_retries_add_no_duplicates(target, features):
    first_batch = features.filter(col("date") <= day(10))
    assert target.append_new(first_batch.union(first_batch)) == 10 * len(
        EDGE_CASE_TICKERS
    )
    assert target.append_new(features) == 15 * len(EDGE_CASE_TICKERS)
    assert target.append_new(features) == 0


def test_append_is_atomic_on_failure(target, features):
    failing_df = features.withColumn("rsi", 1 / datediff("date", lit(day(25))))
    with pytest.raises(PySparkException, match="DIVIDE_BY_ZERO"):
        target.append(features.union(failing_df))
    assert target.latest_date() is None


def test_database_computes_per_ticker_watermarks(target, features):
    assert target.ticker_marks().isEmpty()
    target.append(
        features.filter(
            (col("ticker") == EDGE_CASE_TICKERS[0]) | (col("date") < day(9))
        )
    )
    watermarks = dict.fromkeys(EDGE_CASE_TICKERS, day(8)) | {
        EDGE_CASE_TICKERS[0]: day(25)
    }
    assert dict(target.ticker_marks().collect()) == watermarks


def test_append_adds_missing_key_constraint_and_drops_stale_staging_table(
    target, features
):
    for suffix in ("", "_in_0123456789ab", "_in_use"):
        target._create(target.name + suffix)
    target.append(features)
    assert sorted(target._name_suffixes()) == ["", "_IN_USE"]
    with pytest.raises(Py4JJavaError, match="duplicate key"):
        target._write(features.limit(1), target.name, "append")


def test_loads_configured_jdbc_driver(spark, target):
    derby_properties = {"driver": "org.apache.derby.iapi.jdbc.AutoloadedDriver"}
    assert not DatabaseTable(spark, target.url, derby_properties).exists()
    with pytest.raises(Py4JJavaError, match="ClassNotFoundException"):
        DatabaseTable(spark, target.url, {"driver": "no.such.Driver"}).exists()
