"""Connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of iterations
is logarithmic in path length, and no step collects all of a node's neighbours in one task.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, greatest, least, when

from candlemill.operators.skew import find_hot_keys, salted_join
from candlemill.runtime import materialize


def find_connected_components(
    edges: DataFrame, src_column: str, dst_column: str
) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the minimum node in its component."""
    links = materialize(
        edges.select(
            greatest(src_column, dst_column).alias("node"),
            least(src_column, dst_column).alias("root"),
        )
        .filter("node != root")
        .distinct()
    )
    while not _is_star_forest(links):
        for step in (_large_star, _small_star):
            links = materialize(step(links), superseding=[links])
    return links


def _is_star_forest(links: DataFrame) -> bool:
    """Check that every node that points to a smaller node has no other edge."""
    endpoints = links.selectExpr("stack(2, node, true, root, false) AS (node, points)")
    degrees = endpoints.groupBy("node").agg(
        count("*").alias("links"), F.max("points").alias("points")
    )
    return degrees.filter("points AND links > 1").isEmpty()


def _with_min_root(links: DataFrame, join_key: str, salt_column: str) -> DataFrame:
    min_roots = links.groupBy(col("node").alias(join_key)).agg(
        F.min("root").alias("least")
    )
    return salted_join(
        links,
        min_roots,
        [join_key],
        find_hot_keys(links, [join_key]),
        salt_column,
        "left",
    )


def _large_star(links: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint with the minimum node it points to, if any."""
    joined = _with_min_root(links, "root", "node")
    return joined.select("node", coalesce("least", "root").alias("root")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum of those neighbours."""
    joined = _with_min_root(links, "node", "root")
    source_node = when(col("root") == col("least"), col("node")).otherwise(col("root"))
    return joined.select(
        source_node.alias("node"), col("least").alias("root")
    ).distinct()
