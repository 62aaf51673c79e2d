"""Compare sketch estimates and clustering results with exact counts, ranks and distances."""

import numpy as np
import pytest

from candlemill.models.behaviour import CLUSTER_FEATURES, cluster_tickers
from candlemill.plans import audits, sql
from candlemill.schemas import DOUBLE, schema
from tests.builders import make_df
from tests.compare import run_sql


def test_coverage_estimates_are_close_to_exact_counts(spark, market):
    estimated = (
        audits.approx_feed_coverage(spark, market).orderBy("fetch_month").toArrow()
    )
    exact = run_sql(sql.load_statement("exact_feed_coverage"), market).sort_by(
        "fetch_month"
    )
    assert estimated.select([0, 1]).to_pylist() == exact.select([0, 1]).to_pylist()
    for name in ("tickers", "bars", "bars_so_far"):
        expected = exact[name].to_numpy()
        assert (
            abs(estimated[name].to_numpy() - expected) <= np.maximum(2, 0.05 * expected)
        ).all()


@pytest.mark.parametrize("rare_values", [[], [1.0], [1.0, 1.001, 900.0]])
def test_outliers_get_separate_clusters_and_model_is_saved(
    spark, tmp_path, rare_values
):
    rows = [(value, 0.1, 0.1) for value in [0.0] * 200 + rare_values]
    features = make_df(spark, schema(**dict.fromkeys(CLUSTER_FEATURES, DOUBLE)), rows)
    clustered_df = cluster_tickers(features, str(tmp_path))
    scaling = (
        spark.read.parquet(str(tmp_path / "scaling"))
        .filter("trait = 'mean_return'")
        .first()
    )
    centroids = (
        spark.read.parquet(str(tmp_path / "centres")).orderBy("cluster_id").collect()
    )
    assert len(centroids) == len(rare_values) + 1
    for row in clustered_df.distinct().collect():
        centroid = centroids[row.cluster_id]
        assert centroid.volatility == 0
        unscaled_return = centroid.mean_return * scaling.deviation + scaling.mean
        assert unscaled_return == pytest.approx(row.mean_return, abs=1e-9)
