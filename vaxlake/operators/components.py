"""Connected components by iterative graph contraction."""

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_min, coalesce, col, collect_set, explode, size

from vaxlake.operators.joins import skew_join
from vaxlake.workspace import Materializer, materialize, scratch_tables

MAX_ITERATIONS = 60

# Number of Arrow batches a task contracts at a time (two million edges by default).
_BATCHES_PER_CHUNK = 200


class ConvergenceError(RuntimeError):
    """Raised when an operator hits its iteration limit, since a partial result would be wrong."""


def connected_components(
    edges: DataFrame, max_passes: int = MAX_ITERATIONS
) -> DataFrame:
    """Label each `node` of an undirected edge list (string columns `a`, `b`) with its `component`.

    The label is an arbitrary node of the component. In each pass, every task contracts its local
    edges into stars. A node seen by several tasks links the centres of their stars, and these
    links form the smaller graph for the next pass. No task needs to hold a whole component or all
    of a node's edges.
    """
    levels = []
    with scratch_tables(edges.sparkSession) as materializer:
        for seed in range(max_passes):
            stars_df = _contract_edges(
                edges.select("a", "b").hint("rebalance", "a"), seed
            )
            # The collected set is bounded: a node has at most one centre per chunk of edges.
            level_df = materializer(
                stars_df.groupBy("node").agg(collect_set("centre").alias("centres"))
            )
            levels.append(
                level_df.select("node", array_min("centres").alias("component"))
            )
            boundary_nodes_df = level_df.where(size("centres") > 1)
            if boundary_nodes_df.isEmpty():
                return materialize(_propagate_labels(levels, materializer))
            links_df = boundary_nodes_df.select(
                array_min("centres").alias("b"), "centres"
            )
            edges = (
                links_df.select(explode("centres").alias("a"), "b")
                .where("a != b")
                .distinct()
            )
    raise ConvergenceError(f"components were still merging after {max_passes} passes")


def _contract_edges(edges: DataFrame, seed: int) -> DataFrame:
    def contract_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        while chunk := list(islice(batches, _BATCHES_PER_CHUNK)):
            yield _contract_to_stars(pd.concat(chunk), seed)

    return edges.mapInPandas(contract_partition, "node string, centre string")


def _contract_to_stars(edges: pd.DataFrame, seed: int) -> pd.DataFrame:
    nodes = pd.unique(edges.to_numpy().ravel())
    # Centres are chosen in a new random order in each pass, so long chains shrink geometrically.
    nodes = pd.Index(
        nodes[np.argsort(pd.util.hash_array(nodes, hash_key=f"{seed:016d}"))]
    )
    a = nodes.get_indexer(edges["a"])
    b = nodes.get_indexer(edges["b"])
    parent = np.arange(len(nodes))
    while (parent[a] != parent[b]).any():
        np.minimum.at(
            parent, np.maximum(parent[a], parent[b]), np.minimum(parent[a], parent[b])
        )
        while (parent != parent[parent]).any():
            parent = parent[parent]
    return pd.DataFrame({"node": nodes, "centre": nodes[parent]})


def _propagate_labels(levels: list[DataFrame], materializer: Materializer) -> DataFrame:
    """Propagate component labels from the final contracted graph back to the original nodes."""
    labels_df = levels[-1]
    for step, level_df in enumerate(reversed(levels[:-1])):
        resolved_df = materializer(labels_df) if step else labels_df
        mapping_df = resolved_df.select(
            col("node").alias("component"), col("component").alias("into")
        )
        joined_df = skew_join(
            level_df, mapping_df, ["component"], "left", spread_by=["node"]
        )
        labels_df = joined_df.select(
            "node", coalesce("into", "component").alias("component")
        )
    return labels_df
