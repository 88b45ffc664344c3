"""Connected components by alternating large-star and small-star steps.

The algorithm is from Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The
number of iterations is roughly logarithmic in the longest path, and the edge count never grows.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    least,
    when,
)

from tillwatch.scale.joins import HOT_KEY_ROWS, find_hot_keys, join_lookup
from tillwatch.scale.lineage import materialize_with_metrics, release_materialized


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Return each ``node`` of a two-column edge list with its ``component``.

    A component is identified by its smallest node ID. Self-loops are ignored.
    """
    src, dst = (col(name) for name in edge_list.columns)
    ordered_edges = edge_list.filter(src != dst).select(
        greatest(src, dst).alias("high"), least(src, dst).alias("low")
    )
    edges, metrics = materialize_with_metrics(
        ordered_edges.distinct(), edges=count("*"), moved=count("*")
    )
    while metrics["moved"]:
        previous_edges = edges
        edges, metrics = materialize_with_metrics(
            _pull_together(
                edges.select("high", "low"), may_be_hot=metrics["edges"] >= HOT_KEY_ROWS
            ),
            edges=count("*"),
            moved=count_if("moved"),
        )
        release_materialized(previous_edges)
    members = edges.select(col("high").alias("node"), col("low").alias("component"))
    roots = members.select(col("component").alias("node"), "component").distinct()
    return members.unionByName(roots)


def _pull_together(edges: DataFrame, may_be_hot: bool) -> DataFrame:
    """Run one large-star and small-star iteration, flagging changed edges as ``moved``.

    No edge changes once every component is a star centered on its smallest node ID.
    """
    hot_keys = {
        column: find_hot_keys(edges, [column]) if may_be_hot else {}
        for column in edges.columns
    }

    # Large star: replace each edge's low endpoint with that node's smallest neighbour.
    min_neighbours = _get_min_neighbours(edges).withColumnRenamed("high", "low")
    large_star = join_lookup(
        edges, min_neighbours, ["low"], hot=hot_keys["low"]
    ).select(
        "high",
        coalesce("smallest", "low").alias("low"),
        col("smallest").isNotNull().alias("moved"),
    )

    # Small star: reconnect each node's other smaller neighbours to its smallest neighbour.
    is_reconnected = col("low") != col("smallest")
    return (
        join_lookup(
            large_star, _get_min_neighbours(large_star), ["high"], hot=hot_keys["high"]
        )
        .select(
            when(is_reconnected, col("low")).otherwise(col("high")).alias("high"),
            col("smallest").alias("low"),
            (col("moved") | is_reconnected).alias("moved"),
        )
        .groupBy("high", "low")
        .agg(bool_or("moved").alias("moved"))
    )


def _get_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("smallest"))
