"""Price adjustment for splits and dividends."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    desc,
    isnotnull,
    isnull,
    lit,
    product,
    sort_array,
    struct,
    to_date,
    when,
)

from candlemill.functions.compare import is_finite
from candlemill.functions.windows import cumulative_agg
from candlemill.operators.as_of import as_of_join_previous_bar
from candlemill.operators.bars import arrived_by, filter_complete_rows, latest_rows
from candlemill.operators.skew import find_hot_keys, salted_join
from candlemill.runtime import materialize
from candlemill.schemas import BARS, DAILY_BARS, PRICES

_EX_DATE_KEY = ("ticker", "ex_date")


def adjust_by_provider(raw_feed: DataFrame) -> DataFrame:
    """Scale current bars so the close equals the provider's ``adj_close``, and add the ``factor``.

    Volume is not adjusted.
    """
    return _apply_provider_adjustment(raw_feed).select(*BARS.names, "factor")


def adjust_feed_as_of(
    raw_feed: DataFrame, actions: DataFrame, as_of: date
) -> DataFrame:
    """Return the latest delivery of each bar fetched by ``as_of``, adjusted as of that date.

    The provider's adjusted close covers corporate actions up to the fetch date, and ``actions``
    supplies later ones. They are joined as one small array per ticker to keep predicate pushdown.
    """
    as_of_feed = raw_feed.filter(arrived_by(as_of))
    factors = _compute_daily_factors(
        actions.filter(col("ex_date") <= as_of), _get_unadjusted_closes(as_of_feed)
    )
    sorted_factors = sort_array(collect_list(struct("ex_date", "factor"))).alias(
        "steps"
    )
    ticker_factors = materialize(factors.dropna().groupBy("ticker").agg(sorted_factors))
    unapplied_factors = F.filter(
        "steps", lambda x: x["ex_date"] > to_date("fetched_at")
    )
    combined_factor = aggregate(
        unapplied_factors, lit(1.0), lambda acc, x: acc * x["factor"]
    )
    return (
        _apply_provider_adjustment(as_of_feed)
        .join(ticker_factors, "ticker", "left")
        .withColumn("factor", coalesce(combined_factor, lit(1.0)))
        .withColumns({name: col(name) * col("factor") for name in PRICES})
        .select(*DAILY_BARS.names)
    )


def adjust_by_actions(raw_feed: DataFrame, actions: DataFrame) -> DataFrame:
    """Back-adjust each close by the cumulative ``factor`` of all later splits and dividends.

    Unlike the provider's adjusted close, the resulting ``adjusted_close`` cannot be stale.
    """
    closes = _get_unadjusted_closes(raw_feed)
    factors = _compute_daily_factors(actions, closes).withColumnRenamed(
        "ex_date", "date"
    )
    # In descending date order, sort each bar before same-day actions, which do not apply to it.
    newest_first = Window.partitionBy("ticker").orderBy(desc("date"), isnull("close"))
    return (
        closes.unionByName(factors, allowMissingColumns=True)
        .withColumn(
            "factor",
            coalesce(cumulative_agg(product("factor"), newest_first), lit(1.0)),
        )
        .filter(isnotnull("close"))
        .withColumn("adjusted_close", col("close") * col("factor"))
    )


def _apply_provider_adjustment(raw_feed: DataFrame) -> DataFrame:
    valid_rows = filter_complete_rows(raw_feed).filter(
        is_finite("adj_close") & (col("close") != 0)
    )
    adjusted_prices = {
        name: col(name) * col("factor") for name in ("open", "high", "low")
    }
    return (
        latest_rows(valid_rows)
        .withColumn("factor", col("adj_close") / col("close"))
        .withColumns({**adjusted_prices, "close": col("adj_close")})
    )


def _get_unadjusted_closes(raw_feed: DataFrame) -> DataFrame:
    valid_rows = raw_feed.filter(
        isnotnull("date") & is_finite("close") & (col("close") > 0)
    )
    return latest_rows(valid_rows).select("ticker", "date", "close")


def _compute_daily_factors(actions: DataFrame, closes: DataFrame) -> DataFrame:
    """Compute the combined adjustment factor for each ticker and ex-date."""
    amount, kind = col("amount"), col("kind")
    valid_actions = actions.filter(
        kind.isin("split", "dividend")
        & isnotnull("ex_date")
        & is_finite(amount)
        & (amount > 0)
    )
    prior_closes = as_of_join_previous_bar(
        valid_actions, "ex_date", closes, {"close_before": "close"}
    )
    joined = salted_join(
        valid_actions.distinct(),
        prior_closes,
        _EX_DATE_KEY,
        find_hot_keys(valid_actions, _EX_DATE_KEY),
        "action_id",
    )
    factor = when(kind == "split", 1 / amount).otherwise(
        1 - amount / col("close_before")
    )
    return joined.groupBy(*_EX_DATE_KEY).agg(
        product(when(factor > 0, factor)).alias("factor")
    )
