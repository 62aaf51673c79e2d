"""K-means clustering of tickers by return, risk and trading activity."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    greatest,
    lit,
    log1p,
    stddev_pop,
    stddev_samp,
)

from candlemill.functions.compare import TOLERANCE
from candlemill.operators.indicators import clipped_return, with_changes
from candlemill.runtime import create_local_dataframe, materialize
from candlemill.schemas import DOUBLE, INT, STRING, schema
from candlemill.sources.table import write_table

CLUSTER_FEATURES = ("mean_return", "volatility", "log_volume")
SCALING_SCHEMA = schema(trait=STRING, mean=DOUBLE, deviation=DOUBLE)
CENTROIDS_SCHEMA = schema(cluster_id=INT, **dict.fromkeys(CLUSTER_FEATURES, DOUBLE))

_MAX_ITERATIONS = 10_000
_MAX_STARTS = 10


def compute_ticker_features(bars: DataFrame, min_returns: int = 60) -> DataFrame:
    """Compute clipped-return mean and stddev and mean log volume per ticker with enough returns."""
    return (
        with_changes(bars)
        .groupBy("ticker")
        .agg(
            count("simple_return").alias("returns"),
            avg(clipped_return()).alias("mean_return"),
            stddev_samp(clipped_return()).alias("volatility"),
            avg(log1p(greatest("volume", lit(0)))).alias("log_volume"),
        )
        .filter(col("returns") >= min_returns)
        .drop("returns")
    )


def cluster_tickers(
    features: DataFrame, model_dir: str, num_clusters: int = 4
) -> DataFrame:
    """Assign a ``cluster_id`` to each ticker based on its standardised features.

    The model is saved as two small tables in ``model_dir``: ``scaling``, and ``centres`` in
    standardised units. Constant features are standardised to 0.
    """
    spark = features.sparkSession
    features = materialize(features)
    moments = features.agg(
        *(array(avg(name), stddev_pop(name)) for name in CLUSTER_FEATURES)
    ).first()
    if moments[0][0] is None:
        return features.withColumn("cluster_id", lit(None).cast("int"))
    scaling = [
        dict(zip(SCALING_SCHEMA.names, (name, *stats)))
        for name, stats in zip(CLUSTER_FEATURES, moments)
    ]
    standardised = (
        (col(name) - mean) / stddev if stddev > TOLERANCE else lit(0.0)
        for name, (mean, stddev) in zip(CLUSTER_FEATURES, moments)
    )
    points = features.withColumn("features", array_to_vector(array(*standardised)))
    model = _fit_kmeans_with_restarts(points, num_clusters)

    centroids = [
        dict(zip(CENTROIDS_SCHEMA.names, (cluster_id, *centroid)))
        for cluster_id, centroid in enumerate(model.clusterCenters())
    ]
    write_table(
        create_local_dataframe(spark, scaling, SCALING_SCHEMA), f"{model_dir}/scaling"
    )
    write_table(
        create_local_dataframe(spark, centroids, CENTROIDS_SCHEMA),
        f"{model_dir}/centres",
    )
    return model.transform(points).drop("features")


def _fit_kmeans_with_restarts(points: DataFrame, num_clusters: int) -> KMeansModel:
    """Fit k-means, reseeding if a cluster is left empty despite enough distinct points."""
    for seed in range(_MAX_STARTS):
        model = KMeans(
            k=num_clusters,
            predictionCol="cluster_id",
            maxIter=_MAX_ITERATIONS,
            initSteps=2 + seed,
            seed=seed,
        ).fit(points)
        if model.summary.numIter >= _MAX_ITERATIONS:
            raise ArithmeticError(
                f"k-means did not settle in {_MAX_ITERATIONS} iterations"
            )
        num_nonempty = sum(size > 0 for size in model.summary.clusterSizes)
        if (
            num_nonempty == num_clusters
            or num_nonempty == points.select("features").distinct().count()
        ):
            return model
    raise ArithmeticError(
        f"k-means left a cluster empty in each of {_MAX_STARTS} starts"
    )
