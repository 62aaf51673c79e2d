"""Walk-forward evaluation of a linear regression of each return on its two lagged returns."""

from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    isnotnull,
    lit,
    sqrt,
    trunc,
    when,
    zeroifnull,
)

from candlemill.functions.windows import DAILY_SERIES, preceding_agg
from candlemill.operators.indicators import clipped_return, compute_returns

# Each sample is (one, lag1, lag2, outcome). The sums of their pairwise products are sufficient
# statistics for both the least-squares fit and the squared error of any fit.
_TERMS = ("one", "lag1", "lag2", "outcome")
_PRODUCTS = tuple(combinations_with_replacement(_TERMS, 2))
_SINGULARITY_TOLERANCE = 1e-12


def evaluate_walk_forward(bars: DataFrame, year: int) -> DataFrame:
    """For each month of ``year``, fit least squares on all tickers' earlier clipped returns and
    report the coefficients, that month's ``rmse``, and the ``baseline_rmse`` of predicting zero.

    A single pass aggregates the samples into monthly sums, and each model is solved from running
    totals over that small result. Coefficients are null if the solution is not unique.
    """
    window = DAILY_SERIES.window()
    samples = (
        compute_returns(bars)
        .withColumns({"one": lit(1), "outcome": clipped_return()})
        .withColumns(
            {f"lag{lag}": F.lag("outcome", lag).over(window) for lag in (1, 2)}
        )
        .filter(isnotnull("lag2"))
    )
    monthly_sums = samples.groupBy(trunc("date", "month").alias("month_start")).agg(
        *(F.sum(col(a) * col(b)).alias(f"test_{a}_{b}") for a, b in _PRODUCTS)
    )
    by_month = Window.orderBy("month_start")
    train_sums = {
        f"train_{a}_{b}": preceding_agg(F.sum(f"test_{a}_{b}"), by_month)
        for a, b in _PRODUCTS
    }
    test_rows = col("test_one_one")
    return (
        _with_coefficients(monthly_sums.withColumns(train_sums))
        .filter(F.year("month_start") == year)
        .select(
            "month_start",
            zeroifnull("train_one_one").alias("train_rows"),
            test_rows.alias("test_rows"),
            "intercept",
            "weight_1",
            "weight_2",
            sqrt(F.abs(_squared_test_error()) / test_rows).alias("rmse"),
            sqrt(col("test_outcome_outcome") / test_rows).alias("baseline_rmse"),
        )
    )


def _with_coefficients(sums: DataFrame) -> DataFrame:
    """Solve the centred normal equations by Cramer's rule."""

    def mean(a: str, b: str) -> Column:
        return col(f"train_{a}_{b}") / col("train_one_one")

    covariances = {
        f"{a}_{b}": mean(a, b) - mean("one", a) * mean("one", b)
        for a, b in _PRODUCTS
        if a != "one"
    }
    determinant = expr("lag1_lag1 * lag2_lag2 - lag1_lag2 * lag1_lag2")
    is_invertible = determinant > _SINGULARITY_TOLERANCE * mean("lag1", "lag1") * mean(
        "lag2", "lag2"
    )
    lag_contribution = col("weight_1") * mean("one", "lag1") + col("weight_2") * mean(
        "one", "lag2"
    )
    return (
        sums.withColumns(covariances)
        .withColumn("determinant", when(is_invertible, determinant))
        .selectExpr(
            "*",
            "(lag1_outcome * lag2_lag2 - lag2_outcome * lag1_lag2) / determinant AS weight_1",
            "(lag2_outcome * lag1_lag1 - lag1_outcome * lag1_lag2) / determinant AS weight_2",
        )
        .withColumn("intercept", mean("one", "outcome") - lag_contribution)
    )


def _squared_test_error() -> Column:
    """Compute the residual sum of squares from the test month's sums of products."""
    weights = dict(
        zip(_TERMS, (col("intercept"), col("weight_1"), col("weight_2"), -1.0))
    )
    return sum(
        col(f"test_{a}_{b}") * weights[a] * weights[b] * (1 if a == b else 2)
        for a, b in _PRODUCTS
    )
