"""A single random forest, trained on all tickers, that predicts if the next close is higher."""

import json
import logging
import math
from dataclasses import asdict, dataclass
from datetime import date

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import RandomForestRegressionModel, RandomForestRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    isnotnull,
    lead,
    lit,
    struct,
    try_divide,
    when,
)

from candlemill.functions.windows import DAILY_SERIES
from candlemill.operators import indicators
from candlemill.paths import SharedPath
from candlemill.runtime import materialize

log = logging.getLogger(__name__)

FEATURE_COLUMNS = ("simple_return", "rsi", "volatility_20", "average_ratio", "macd_gap")
TRAIN, TEST = "train", "test"

_MIN_PARTITIONS = 16
_ROWS_PER_PARTITION = 1_000_000


@dataclass(frozen=True)
class ForestParams:
    """Random forest hyperparameters.

    Each leaf holds at least ``leaf_share`` of the rows, since daily direction is mostly noise.
    """

    trees: int = 16
    depth: int = 5
    leaf_share: float = 0.005


@dataclass(frozen=True)
class ErrorMetrics:
    """Mean squared errors of the forest and of a baseline that predicts the mean training label."""

    forest: float
    baseline: float


def build_direction_examples(bars: DataFrame, train_until: date) -> DataFrame:
    """Build examples with ``went_up`` and ``subset`` from bars with all features and a next bar.

    A row is in the training set only if the next bar, which determines its label, is dated on or
    before ``train_until``.
    """
    window = DAILY_SERIES.window()
    close = col("close")
    features = (
        bars.withColumn("next", lead(struct("date", "close")).over(window))
        .transform(indicators.with_changes)
        .transform(indicators.with_volatility)
        .transform(indicators.with_moving_averages, [20])
        .transform(indicators.with_rsi)
        .transform(indicators.with_macd)
    )
    return (
        features.filter((close > 0) & isnotnull("next"))
        .withColumns(
            {
                "subset": when(col("next.date") <= train_until, TRAIN).otherwise(TEST),
                "went_up": col("next.close") > close,
                "average_ratio": try_divide("sma_20", close),
                "macd_gap": try_divide(col("macd") - col("signal_line"), close),
            }
        )
        .select("ticker", "date", "subset", "went_up", *FEATURE_COLUMNS)
        .dropna(subset=FEATURE_COLUMNS)
    )


def train_forest(
    examples: DataFrame, model_path: str, params: ForestParams = ForestParams()
) -> None:
    """Fit the forest on all ``examples`` and save it to ``model_path``, which must not exist yet.

    Regression trees on the 0/1 label estimate its probability. Rows are ordered deterministically
    first, so the model depends only on the data and a recomputed partition draws the same samples.
    """
    num_partitions = max(
        _MIN_PARTITIONS, math.ceil(examples.count() / _ROWS_PER_PARTITION)
    )
    ordered = examples.repartition(num_partitions, "ticker").sortWithinPartitions(
        "ticker", "date"
    )
    forest = RandomForestRegressor(
        predictionCol="probability_up",
        numTrees=params.trees,
        maxDepth=params.depth,
        minWeightFractionPerNode=params.leaf_share,
        seed=0,
    )
    labelled = _assemble_features(ordered).withColumn(
        "label", col("went_up").cast("double")
    )
    forest.fit(labelled).save(model_path)


def score(examples: DataFrame, model_path: str) -> DataFrame:
    """Load the saved forest and add its predictions as ``probability_up``."""
    forest = (
        RandomForestRegressionModel.read()
        .session(examples.sparkSession)
        .load(model_path)
    )
    return forest.transform(_assemble_features(examples)).drop("features")


def compute_prediction_errors(scored: DataFrame) -> dict[str, ErrorMetrics]:
    """Compute error metrics for each non-empty subset. Requires at least one training row."""
    label = col("went_up").cast("double")
    subset_stats = scored.groupBy("subset").agg(
        avg(label), avg(F.pow(col("probability_up") - label, 2))
    )
    results = {
        subset: (positive_rate, mse)
        for subset, positive_rate, mse in subset_stats.collect()
    }
    base_rate, _ = results[TRAIN]
    return {
        subset: ErrorMetrics(
            mse,
            baseline=positive_rate * (1 - base_rate) ** 2
            + (1 - positive_rate) * base_rate**2,
        )
        for subset, (positive_rate, mse) in results.items()
    }


def predict_direction(
    bars: DataFrame,
    train_until: date,
    model_path: str,
    params: ForestParams = ForestParams(),
) -> tuple[DataFrame, dict[str, ErrorMetrics]]:
    """Train and save the forest, then return all scored examples and the error metrics.

    The metrics are also saved with the model, in ``errors.json``. Without training rows no model
    is trained, and ``probability_up`` is null.
    """
    examples = materialize(build_direction_examples(bars, train_until))
    training = examples.filter(col("subset") == TRAIN)
    if training.isEmpty():
        return examples.withColumn("probability_up", lit(None).cast("double")), {}
    train_forest(training, model_path, params)
    scored = score(examples, model_path)
    errors = compute_prediction_errors(scored)
    report = json.dumps({subset: asdict(metrics) for subset, metrics in errors.items()})
    (SharedPath(bars.sparkSession, model_path) / "errors.json").write_once(report)
    log.info("mean squared errors of the forest at %s: %s", model_path, report)
    return scored, errors


def _assemble_features(examples: DataFrame) -> DataFrame:
    return VectorAssembler(
        inputCols=list(FEATURE_COLUMNS), outputCol="features"
    ).transform(examples)
