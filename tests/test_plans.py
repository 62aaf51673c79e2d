"""Tests for the results and physical plans of the built-in queries."""

import re
from concurrent.futures import ThreadPoolExecutor

import pytest

from candlemill.operators.bars import get_current_bars_for_tickers
from candlemill.operators.features import build_features
from candlemill.plans import sql
from candlemill.plans.catalog import QUERIES
from candlemill.plans.setting import read_bars
from candlemill.sources.feeds import MarketData
from tests.awkward_market import write_market_data


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def steps(plan: str) -> list[str]:
    """Return the physical plan's operator names, from the scan upwards."""
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


def test_all_queries_handle_empty_tables(spark, tmp_path):
    empty_data_dir = write_market_data(tmp_path, {})
    with ThreadPoolExecutor(4) as pool:
        counts = pool.map(
            lambda query: len(query(spark, empty_data_dir).toArrow()), QUERIES.values()
        )
    nonzero_counts = {name: count for name, count in zip(QUERIES, counts) if count}
    assert nonzero_counts == {"daily_run_history": 5, "signal_forward_returns": 15}


def test_small_ticker_list_is_broadcast_joined_before_any_shuffle(
    spark, data_dir, plan_of
):
    data = MarketData(spark, data_dir)
    operators = steps(
        plan_of(get_current_bars_for_tickers(data.daily_bars, data.listings))
    )
    assert operators.index("BroadcastHashJoin") < operators.index("Exchange")


def test_universe_is_selected_before_any_sort_or_shuffle(spark, data_dir, plan_of):
    operators = steps(plan_of(QUERIES["select_universe"](spark, data_dir)))
    assert not {"Sort", "Exchange"} & set(
        operators[: operators.index("BroadcastHashJoin")]
    )


def test_feature_plan_has_two_shuffles_and_no_python_udfs_or_joins(
    spark, data_dir, plan_of
):
    operators = steps(plan_of(build_features(read_bars(spark, data_dir))))
    assert operators.count("Exchange") == 2
    assert operators.index("WindowGroupLimit") < operators.index("Exchange")
    assert not [
        name for name in operators if re.search("Python|Pandas|Arrow|Join", name)
    ]


def test_unselected_indicator_columns_are_pruned(spark, data_dir, plan_of):
    plan = plan_of(
        build_features(read_bars(spark, data_dir)).select("ticker", "date", "rsi")
    )
    assert "stddev" not in plan and "POWER" not in plan


def test_ticker_filter_on_features_is_pushed_down_to_scan(spark, data_dir, plan_of):
    plan = plan_of(build_features(read_bars(spark, data_dir)).where("ticker = 'A'"))
    assert re.search(r"PushedFilters: .*EqualTo\(ticker,A\)", plan)
