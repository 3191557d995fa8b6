"""Distributed connected components for graphs of any size.

Uses the large-star and small-star steps of Kiveris et al., "Connected Components in MapReduce and
Beyond" (2014), which never increase the edge count and halve a chain's length on each iteration.
"""

from __future__ import annotations

from itertools import cycle

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode, greatest, least

from lapsewatch.llm.skew import with_group_minimum
from lapsewatch.operators.frames import explode_mappings
from lapsewatch.sources.scratch import materialize


def find_connected_components(edges_df: DataFrame) -> DataFrame:
    """Map each connected ``node`` to its ``root``, the minimum node in its component.

    ``edges_df`` must have two columns of non-null nodes. Roots have no row of their own.
    """
    stars_df = materialize(_canonicalize_edges(edges_df, *edges_df.columns))
    steps = cycle((_small_star, _large_star))
    while not _is_star_forest(stars_df):
        stars_df = materialize(next(steps)(stars_df))
    return stars_df


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    with_min_df = with_group_minimum(edges_df, "node", "root", "least")
    endpoints_df = with_min_df.select(
        explode(array("node", "root")).alias("end"), "least"
    )
    return _canonicalize_edges(endpoints_df, "end", "least")


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    with_min_df = with_group_minimum(
        _symmetrize_edges(edges_df), "node", "neighbour", "least"
    )
    larger_neighbours_df = with_min_df.filter(col("neighbour") > col("node"))
    return _canonicalize_edges(
        larger_neighbours_df, "neighbour", least("node", "least")
    )


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Check whether every node with a smaller neighbour has degree 1."""
    is_inner = (count("*") > 1) & (F.min("neighbour") < col("node"))
    nodes_df = (
        _symmetrize_edges(edges_df).groupBy("node").agg(is_inner.alias("is_inner"))
    )
    return nodes_df.filter("is_inner").count() == 0


def _symmetrize_edges(edges_df: DataFrame) -> DataFrame:
    node, root = col("node"), col("root")
    directions = [{"node": node, "neighbour": root}, {"node": root, "neighbour": node}]
    return edges_df.select(explode_mappings(directions))


def _canonicalize_edges(
    df: DataFrame, src: Column | str, dst: Column | str
) -> DataFrame:
    edges_df = df.select(
        greatest(src, dst).alias("node"), least(src, dst).alias("root")
    )
    return edges_df.filter(col("node") != col("root")).distinct()
