"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014).

The number of iterations is logarithmic in component size, even for path graphs. Neighbours are only
aggregated to their minimum, and both sides of each join are materialized, which lets Spark split the
skewed partition of a high-degree node. No task holds a node's full adjacency list.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, least

from payrank.llm.tables import as_table
from payrank.session import materialize


def find_connected_components(edge_list: DataFrame) -> DataFrame:
    """Return (node, root) for each non-root node in a two-column edge list. A component's root is its smallest node."""
    non_loop_edges = edge_list.toDF("a", "b").where("a <> b")
    edges = as_table(
        non_loop_edges.selectExpr(
            "greatest(a, b) AS node", "least(a, b) AS other"
        ).distinct()
    )
    while True:
        reversed_edges = edges.selectExpr("other AS node", "node AS other")
        neighbourhoods = edges.union(reversed_edges).groupBy("node")
        is_star = expr("min(other) > node OR count(*) = 1").alias("is_star")
        min_neighbours = materialize(
            neighbourhoods.agg(least(F.min("other"), "node").alias("lowest"), is_star)
        )
        if min_neighbours.where("NOT is_star").count() == 0:
            return edges.toDF("node", "root")

        # Large-star links each node's larger neighbours to its neighbourhood minimum; small-star links the smaller ones.
        large_star = materialize(
            reversed_edges.join(min_neighbours, "node").selectExpr(
                "other AS node", "lowest AS other"
            )
        )
        min_neighbours = materialize(
            large_star.groupBy("node").agg(F.min("other").alias("lowest"))
        )
        small_star = (
            large_star.join(min_neighbours, "node")
            .where("other <> lowest")
            .select("other", "lowest")
        )
        edges = as_table(
            min_neighbours.union(small_star).toDF("node", "other").distinct()
        )
