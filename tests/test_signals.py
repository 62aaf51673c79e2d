from pytest import approx

from candlemill.analytics.backtests import round_trips, backtest_trailing_stops
from candlemill.operators.signals import with_cross_flags, with_trade_flags
from candlemill.schemas import BOOLEAN, DATE, DOUBLE, STRING, schema
from tests.builders import column, day, make_df, collect_sorted_tuples


def make_series_df(spark, rows, **columns):
    dated_rows = [
        ("A", day(day_number), *row) for day_number, row in enumerate(rows, 1)
    ]
    return make_df(spark, schema(ticker=STRING, date=DATE, **columns), dated_rows)


def get_crossover_flags(spark, fast, slow=12.0):
    sma_df = make_series_df(
        spark, [(value, slow) for value in fast], sma_50=DOUBLE, sma_200=DOUBLE
    )
    flags_df = with_cross_flags(sma_df)
    return column(flags_df, "golden_cross"), column(flags_df, "death_cross")


def make_signals_df(spark, closes, signals):
    rows = [
        (float(close), signal == "b", signal == "s")
        for close, signal in zip(closes, signals)
    ]
    return make_series_df(
        spark, rows, close=DOUBLE, buy_flag=BOOLEAN, sell_flag=BOOLEAN
    )


def test_only_crossover_bar_is_flagged(spark):
    golden, death = get_crossover_flags(spark, [10.0, 11.0, 11.0, 11.0, 13.0, 14.0])
    assert golden == [False, False, False, False, True, False]
    assert death == [False] * 6


def test_crossover_is_flagged_only_after_equal_averages_diverge(spark):
    golden, death = get_crossover_flags(
        spark, [11.0, 12 + 1e-12, 13.0, 12 - 1e-12, 11.0]
    )
    assert golden == [False, False, True, False, False]
    assert death == [False, False, False, False, True]


def test_no_crossover_after_null_average(spark):
    assert get_crossover_flags(spark, [None, 13.0, None, 11.0]) == (
        [False] * 4,
        [False] * 4,
    )


def test_trade_flags_use_strict_thresholds_and_are_never_null(spark):
    cases = {
        (2.0, 1.0, 29.0): "buy",
        (3.0, 1.0, 29.0): "buy",
        (2.0, 1.0, 30 - 1e-12): None,
        (1.0, 1.0, 10.0): None,
        (2.0, 1.0, None): None,
        (2.0, None, 10.0): None,
        (1.0, 2.0, 70.0): None,
        (2.0, 1.0, 71.0): None,
        (1.0, 2.0, 71.0): "sell",
    }
    flags_df = with_trade_flags(
        make_series_df(spark, cases, sma_20=DOUBLE, sma_50=DOUBLE, rsi=DOUBLE)
    )
    assert column(flags_df, "buy_flag") == [
        signal == "buy" for signal in cases.values()
    ]
    assert column(flags_df, "sell_flag") == [
        signal == "sell" for signal in cases.values()
    ]


def test_round_trips_ignore_repeated_signals_and_zero_price_bars(spark):
    trades_df = round_trips(
        make_signals_df(spark, [9, 10, 11, 0, 15, 16, 20], "sbbsssb")
    )
    assert collect_sorted_tuples(trades_df.drop("ticker")) == [
        (day(2), 10, day(5), 15, 2, 0.5),
        (day(7), 20, None, None, None, None),
    ]


def test_trailing_stop_tracks_peak_and_does_not_reenter_on_exit_bar(spark):
    trades_df = backtest_trailing_stops(
        make_signals_df(spark, [100, 120, 109, 108, 100, 105], "bb.bb.")
    )
    assert collect_sorted_tuples(trades_df.drop("ticker")) == [
        (day(1), 100, 120, day(4), 108, approx(0.08)),
        (day(5), 100, 105, None, None, None),
    ]
