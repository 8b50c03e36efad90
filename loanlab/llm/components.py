"""Connected components by alternating large-star and small-star steps.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The algorithm converges in a roughly
logarithmic number of iterations, even on long chains, and never exceeds the initial edge count.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanlab.operators.joins import lookup_join
from loanlab.sources.scratch import materialize


def connected_components(pairs_df: DataFrame) -> DataFrame:
    """Map each ``node`` to its component's ``root`` (smallest id), given pairs of non-null ids. Roots are omitted.

    Each node's minimum neighbour is pre-aggregated before the shuffle, so nodes can have arbitrarily high degree.
    """
    filtered_df = pairs_df.toDF("one", "other").filter(F.col("one") != F.col("other"))
    edges_df = filtered_df.select(
        F.greatest("one", "other").alias("node"), F.least("one", "other").alias("root")
    )
    while True:
        edges_df = materialize(_small_star(_large_star(edges_df)))
        if _is_star_forest(edges_df):
            return edges_df


def _min_neighbours(edges_df: DataFrame) -> DataFrame:
    return edges_df.groupBy("node").agg(F.min("root").alias("lowest"))


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest id in its neighbourhood, including itself."""
    joined_df = lookup_join(
        edges_df, _min_neighbours(edges_df).toDF("root", "lowest"), ["root"]
    )
    return joined_df.select("node", F.coalesce("lowest", "root").alias("root"))


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest id among them."""
    joined_df = lookup_join(edges_df, _min_neighbours(edges_df), ["node"])
    node = F.when(F.col("root") == F.col("lowest"), F.col("node")).otherwise(
        F.col("root")
    )
    return joined_df.select(node, "lowest").toDF("node", "root").distinct()


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Check whether every non-root node has exactly one edge."""
    nodes_df = edges_df.select(
        F.posexplode(F.array("root", "node")).alias("has_root", "id")
    )
    return (
        nodes_df.groupBy("id")
        .agg((F.max("has_root") * F.count("*")).alias("edges"))
        .filter("edges > 1")
        .count()
        == 0
    )
