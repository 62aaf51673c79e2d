from datetime import datetime, timedelta

import pytest
from candlemill.operators.bars import get_current_bars
from candlemill.runtime import materialize, release_materialized
from candlemill.schemas import DAILY_BARS, TRADE_TICKS, WATCHLISTS
from candlemill.sources.layout import Layout
from candlemill.sources.table import ParquetTable
from candlemill.streaming.ticker_state import TickerState
from tests.builders import (
    column,
    day,
    make_deliveries,
    make_feed_df,
    make_df,
)
from tests.traffic import row_traffic

TICKER_BUCKET_LAYOUT = Layout(period=None, buckets=2)
MARKET_OPEN = datetime(2024, 2, 1, 14, 30)


@pytest.fixture
def table(spark, tmp_path):
    return lambda name, *args, **kwargs: ParquetTable(
        spark, str(tmp_path / name), *args, **kwargs
    )


@pytest.fixture
def state(spark, tmp_path):
    return TickerState.at(spark, str(tmp_path / "state"), buckets=2)


def make_trades_df(spark, *rows):
    ticks = [
        (trade_id, "A", MARKET_OPEN + timedelta(seconds=offset), float(price), 10)
        for trade_id, offset, price in rows
    ]
    return make_df(spark, TRADE_TICKS, ticks)


def test_daily_batch_rows_read_stay_constant_as_history_grows(spark, tmp_path):
    rows_read = []
    for start_day in (1701, 1):
        state = TickerState.at(spark, str(tmp_path / str(start_day)))
        state.advance(
            make_feed_df(
                spark, make_deliveries("A", [1] * (2001 - start_day), start_day)
            ),
            lambda _: None,
        )
        new_and_duplicate_rows = make_deliveries(
            "A", [2], first=2001
        ) + make_deliveries("A", [1], first=1750)
        with row_traffic(spark) as io_metrics:
            state.advance(
                make_feed_df(spark, new_and_duplicate_rows),
                lambda changed_df: changed_df.collect(),
            )
        rows_read.append(io_metrics.read)
    assert rows_read[0] == rows_read[1] < 700


def test_crossover_on_first_correctable_bar_is_computed_from_state_only(spark, state):
    flags = []
    state.advance(make_feed_df(spark, make_deliveries("A", [10] * 300)), lambda _: None)
    correction_df = make_feed_df(spark, make_deliveries("A", [11], first=281))
    state.advance(
        correction_df,
        lambda changed_df: flags.extend(column(changed_df, "golden_cross")),
    )
    assert flags == [True] + [False] * 19
