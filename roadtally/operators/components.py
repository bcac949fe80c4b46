"""Distributed connected components using hooking and contraction.

Each node is hooked to its smallest neighbour, the resulting trees are flattened by pointer jumping,
and each tree is contracted to one node of the next, smaller graph. Two rounds at least halve a
component, and each jump halves a tree's depth, so long chains need only a few more steps than
star graphs. The edges of a high-degree node are only aggregated or joined, both of which Spark
splits across tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce

from roadtally.sources.folders import ScratchSpace


def connected_components(
    input_edges_df: DataFrame, scratch: ScratchSpace, known: DataFrame | None = None
) -> DataFrame:
    """Map each non-root ``node`` to its ``component``, identified by the smallest node in it.

    ``input_edges_df`` has two columns of the same orderable type. To update an earlier result
    incrementally, pass it as ``known`` and supply edges between its components. The result is
    stored in ``scratch``.
    """
    edges_df = scratch.store(_orient_edges(input_edges_df))
    while not edges_df.isEmpty():
        parents_df = edges_df.groupBy("node").agg(F.min("component").alias("component"))
        roots_df = flatten_forest(scratch.store(parents_df), scratch)
        if known is None:
            known = roots_df
        else:
            known = scratch.store(
                relabel(known, "component", roots_df).unionByName(roots_df)
            )
        contracted_df = relabel(
            relabel(edges_df, "node", roots_df), "component", roots_df
        )
        edges_df = scratch.store(_orient_edges(contracted_df))
    return edges_df if known is None else known


def relabel(df: DataFrame, column: str, components_df: DataFrame) -> DataFrame:
    """Replace each node in ``column`` with its component."""
    labels_df = components_df.selectExpr(f"node AS {column}", "component AS new_label")
    joined_df = df.join(labels_df, column, "left")
    return joined_df.withColumn(column, coalesce("new_label", column)).select(
        *df.columns
    )


def _orient_edges(edges_df: DataFrame) -> DataFrame:
    endpoints = ", ".join(edges_df.columns)
    oriented_df = edges_df.selectExpr(
        f"greatest({endpoints}) AS node", f"least({endpoints}) AS component"
    )
    return oriented_df.filter("node != component").distinct()


def flatten_forest(forest_df: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Replace each ``node``'s parent, stored in ``component``, with the root of its tree."""
    while True:
        updated_df = relabel(
            forest_df.selectExpr("*", "component AS parent"), "component", forest_df
        )
        updated_df = scratch.store(updated_df)
        forest_df = updated_df.drop("parent")
        if updated_df.filter("component != parent").isEmpty():
            return forest_df
