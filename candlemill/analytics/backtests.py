"""Backtests of trading signals. Trades execute at the close with no transaction costs."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_prepend,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    date_sub,
    desc,
    explode,
    expr,
    first,
    get,
    greatest,
    inline,
    isnotnull,
    isnull,
    lag,
    last,
    lead,
    lit,
    product,
    row_number,
    sequence,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from candlemill.functions.compare import above, null_to_false, approx_equal
from candlemill.functions.windows import DAILY_SERIES, cumulative_agg
from candlemill.operators.indicators import with_moving_averages
from candlemill.operators.quantiles import compute_exact_medians
from candlemill.operators.signals import SIGNAL_FLAGS, active_signal_names
from candlemill.runtime import create_local_dataframe, materialize
from candlemill.schemas import INT, STRING, schema

BASELINE_SIGNAL = "all"


def compute_forward_returns(
    flags: DataFrame, horizons: Sequence[int] = (1, 5, 20)
) -> DataFrame:
    """Compute the count, mean, exact median and positive share of forward returns per signal and
    ``horizon`` (in bars). The ``all`` signal covers every day and serves as a baseline.
    """
    window = DAILY_SERIES.window()
    close = col("close")
    keys = ["signal", "horizon"]
    valid_close = when(close > 0, close)
    returns = {
        str(h): lead(valid_close, h).over(window) / valid_close - 1 for h in horizons
    }
    signal = explode(array_prepend(active_signal_names(), BASELINE_SIGNAL)).alias(
        "signal"
    )
    events = (
        materialize(flags.withColumns(returns).select(signal, *returns))
        .unpivot("signal", list(returns), "horizon", "outcome")
        .withColumn("horizon", col("horizon").cast("int"))
        .filter(isnotnull("outcome"))
    )
    stats = compute_exact_medians(
        events,
        keys,
        "outcome",
        count("*").alias("event_count"),
        avg("outcome").alias("mean_return"),
        avg(above(col("outcome"), 0.0).cast("int")).alias("up_share"),
    )
    grid = [
        {"signal": s, "horizon": h}
        for s in (*SIGNAL_FLAGS, BASELINE_SIGNAL)
        for h in horizons
    ]
    return (
        create_local_dataframe(
            flags.sparkSession, grid, schema(signal=STRING, horizon=INT)
        )
        .join(stats.withColumnRenamed("median", "median_return"), keys, "left")
        .fillna(0, "event_count")
        .select(*keys, "event_count", "mean_return", "median_return", "up_share")
    )


def round_trips(flags: DataFrame) -> DataFrame:
    """Build trades that enter on a buy flag and exit on the next sell flag.

    Open trades have null exit columns. Consecutive duplicate signals are dropped, so the remaining
    signals alternate between entries and exits.
    """
    window = DAILY_SERIES.window()
    position_changes = (
        flags.filter("close > 0")
        .withColumn("row", row_number().over(window).cast("long"))
        .filter("buy_flag OR sell_flag")
        .withColumn("was_long", lag("buy_flag", default=False).over(window))
        .filter("buy_flag != was_long")
    )
    return (
        position_changes.withColumn(
            "exit", lead(struct("date", "close", "row")).over(window)
        )
        .filter("buy_flag")
        .selectExpr(
            "ticker",
            "date AS entry_date",
            "close AS entry_close",
            "exit.date AS exit_date",
            "exit.close AS exit_close",
            "exit.row - row AS bars_held",
            "exit.close / close - 1 AS trade_return",
        )
    )


def compute_portfolio_history(flags: DataFrame) -> DataFrame:
    """Compute the daily equity curve of a portfolio with one account per ticker. Each account
    starts at 1 and invests its full balance in every trade from :func:`round_trips`.

    Returns one row per date with a bar: ``open_positions``, mean ``equity``, ``invested_share``,
    ``daily_return``, ``drawdown`` and ``hold_equity`` (buy-and-hold from the first close).

    Account values are forward-filled between bars. Accounts are aggregated per date interval before
    the intervals are exploded into days, so downstream row counts are bounded by the calendar.
    """
    window = DAILY_SERIES.window()
    close = col("close")
    is_long = col("is_long")
    last_signal = last(when(expr("buy_flag OR sell_flag"), col("buy_flag")), True)
    was_long = col("was_long")
    growth = close / col("entry_close")
    entry_close = last(when(is_long & ~was_long, close), True)
    cash = cumulative_agg(
        product(when(was_long & ~is_long, growth).otherwise(1.0)), window
    )
    intervals = materialize(
        flags.filter(close > 0)
        .withColumn("is_long", null_to_false(cumulative_agg(last_signal, window)))
        .withColumn("was_long", lag(is_long, default=False).over(window))
        .withColumn("entry_close", cumulative_agg(entry_close, window))
        .withColumns(
            {
                "value": cash * when(is_long, growth).otherwise(1.0),
                "held": close / cumulative_agg(first(close), window),
                "next_date": lead("date").over(window),
            }
        )
        .groupBy("date", "next_date")
        .agg(
            count("*").alias("accounts"),
            count_if(is_long).alias("open_positions"),
            F.sum("value").alias("value"),
            F.sum(when(is_long, col("value")).otherwise(0.0)).alias("invested"),
            F.sum("held").alias("held"),
        )
    )
    ending_accounts = when(isnull("next_date"), col("accounts"))
    last_date, n_accounts = map(
        lit, intervals.agg(F.max("date"), F.sum(ending_accounts)).first()
    )
    days = sequence("date", coalesce(date_sub("next_date", 1), last_date))
    totals = (
        intervals.withColumn("day", explode(days))
        .groupBy("day")
        .agg(
            F.max("date").alias("date"),
            *(F.sum(c).alias(c) for c in intervals.columns[2:]),
        )
        .filter("day = date")
    )
    n_unstarted = n_accounts - col("accounts")
    equity = col("equity")
    by_date = Window.orderBy("date")
    return totals.withColumn(
        "equity", (col("value") + n_unstarted) / n_accounts
    ).select(
        "date",
        "open_positions",
        "equity",
        (col("invested") / (equity * n_accounts)).alias("invested_share"),
        zeroifnull(equity / lag(equity).over(by_date) - 1).alias("daily_return"),
        (1 - equity / cumulative_agg(F.max(equity), by_date)).alias("drawdown"),
        ((col("held") + n_unstarted) / n_accounts).alias("hold_equity"),
    )


def backtest_trailing_stops(flags: DataFrame, stop_ratio: float = 0.9) -> DataFrame:
    """Backtest buy flags with a trailing stop at ``stop_ratio`` times each trade's peak close.

    Whether a flag opens a trade depends on when the previous trade exited, which a window function
    cannot express. Each ticker's bars (at most one per date) are reduced in date order instead.
    """
    null_trade = lit(None).cast(
        "struct<entry_date:date, entry_close:double, peak_close:double>"
    )
    null_bar = lit(None).cast("struct<date:date, close:double, buy_flag:boolean>")

    def make_state(open_trade: Column, closed: Column) -> Column:
        return struct(open_trade.alias("open"), closed.alias("closed"))

    def make_record(trade: Column, exit_bar: Column) -> Column:
        return struct(trade.alias("trade"), exit_bar.alias("exit"))

    def update_state(state: Column, bar: Column) -> Column:
        trade = state["open"]
        closed = state["closed"]
        close = bar["close"]
        entry = struct(
            bar["date"].alias("entry_date"),
            close.alias("entry_close"),
            close.alias("peak_close"),
        )
        updated_trade = trade.withField(
            "peak_close", greatest(trade["peak_close"], close)
        )
        return (
            when(trade.isNull(), make_state(when(bar["buy_flag"], entry), closed))
            .when(
                above(close, trade["peak_close"] * stop_ratio),
                make_state(updated_trade, closed),
            )
            .otherwise(
                make_state(null_trade, array_append(closed, make_record(trade, bar)))
            )
        )

    trades = aggregate(
        sort_array(collect_list(struct("date", "close", "buy_flag"))),
        make_state(null_trade, array(make_record(null_trade, null_bar))),
        update_state,
        lambda state: array_append(
            state["closed"], make_record(state["open"], null_bar)
        ),
    )
    return (
        flags.filter("close > 0")
        .groupBy("ticker")
        .agg(trades.alias("trades"))
        .select("ticker", inline("trades"))
        .filter(isnotnull("trade"))
        .selectExpr(
            "ticker",
            "trade.*",
            "exit.date AS exit_date",
            "exit.close AS exit_close",
            "exit.close / trade.entry_close - 1 AS trade_return",
        )
    )


def sweep_crossover_periods(
    bars: DataFrame,
    fast_periods: Sequence[int] = (10, 20, 50),
    slow_periods: Sequence[int] = (50, 100, 200),
) -> DataFrame:
    """Backtest holding a long position while the fast SMA is above the slow SMA. Returns
    ``entries``, ``bars_held`` and ``growth`` per ticker and period pair. Closes must be positive.

    ``is_best`` flags each ticker's highest growth, with ties broken by the shortest periods. The
    pairs stay in columns until aggregation, which avoids duplicating or shuffling bars per pair.
    """
    window = DAILY_SERIES.window()
    pairs = [
        (fast, slow) for fast in fast_periods for slow in slow_periods if fast < slow
    ]
    is_long = (
        null_to_false(above(col(f"sma_{fast}"), col(f"sma_{slow}")))
        for fast, slow in pairs
    )
    positions = (
        with_moving_averages(bars, {*fast_periods, *slow_periods})
        .withColumn("is_long", array(*is_long))
        .withColumns(
            {
                "was_long": lag("is_long").over(window),
                "step": col("close") / lag("close").over(window),
            }
        )
    )

    def summarize_pair(index: int, fast: int, slow: int) -> Column:
        is_held = null_to_false(get("was_long", index))
        return struct(
            lit(fast).alias("fast_period"),
            lit(slow).alias("slow_period"),
            count_if(get("is_long", index) & ~is_held).alias("entries"),
            count_if(is_held).alias("bars_held"),
            product(when(is_held, col("step")).otherwise(1.0)).alias("growth"),
        )

    by_ticker = Window.partitionBy("ticker")
    rank_window = by_ticker.orderBy(desc("is_best"), "fast_period", "slow_period")
    return (
        positions.groupBy("ticker")
        .agg(
            array(*(summarize_pair(i, *pair) for i, pair in enumerate(pairs))).alias(
                "results"
            )
        )
        .select("ticker", inline("results"))
        .withColumn(
            "is_best", approx_equal(col("growth"), F.max("growth").over(by_ticker))
        )
        .withColumn("is_best", row_number().over(rank_window) == 1)
    )
