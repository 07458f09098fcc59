"""Distributed connected components for graphs too large for a single machine."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, greatest, least, lit, when

from monthcast.llm.frames import skew_safe_join
from monthcast.storage import Store


def _orient_edges(
    edges: DataFrame, src: Column, dst: Column, moved: Column
) -> DataFrame:
    grouped = edges.filter(src != dst).groupBy(
        greatest(src, dst).alias("high"), least(src, dst).alias("low")
    )
    return grouped.agg(bool_or(moved).alias("moved"))


def connected_components(edges: DataFrame, store: Store) -> DataFrame:
    """Return ``(node, component)`` rows for the two-column edge list ``edges``.

    The component ID is its smallest node, which is itself omitted from the output. In each iteration, a node picks
    its smallest neighbour as its parent. The edge to the parent is redirected to the grandparent, and every other
    edge to the parents of its endpoints (Liu and Tarjan, 2019), so path lengths halve on each iteration. ``store``
    materializes each iteration to truncate the lineage.
    """
    high, low, high_parent, low_parent = map(
        col, ["high", "low", "high_parent", "low_parent"]
    )
    edges = store(_orient_edges(edges, *map(col, edges.columns), lit(True)))
    while not edges.filter("moved").isEmpty():
        parents = store(edges.groupBy("high").agg(F.min(low).alias("high_parent")))
        joined_df = skew_safe_join(edges, parents, ["high"], spread_by=low)
        joined_df = skew_safe_join(
            joined_df,
            parents.toDF("low", "low_parent"),
            ["low"],
            spread_by=high,
            how="left",
        )
        new_high = when(low == high_parent, high).otherwise(high_parent)
        new_low = coalesce(low_parent, low)
        edges = store(
            _orient_edges(
                joined_df, new_high, new_low, (new_high != high) | (new_low != low)
            )
        )
    return edges.select(high.alias("node"), low.alias("component"))
