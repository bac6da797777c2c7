"""Distributed connected components for graphs too large for a single task."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatlake.scaling.skew import HotKeys
from chatlake.storage.workspace import Scratch, materialize


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Label each ``node`` of an undirected edge list (``node``, ``neighbour``) with its ``component``.

    Uses randomized contraction (Bögeholz, Brand and Todor, 2020): every node merges into the member of its closed
    neighbourhood with the smallest hash. The graph shrinks by a constant factor per step regardless of topology,
    so even a long chain converges in a logarithmic number of steps. Each label is a node in that component.
    """
    scratch = Scratch(input_edges.sparkSession)
    directions = [("node", "neighbour"), ("neighbour", "node")]
    edge_structs = [
        F.struct(F.col(src).alias("node"), F.col(dst).alias("neighbour"))
        for src, dst in directions
    ]
    edges = scratch.keep(input_edges.select(F.inline(F.array(*edge_structs))), "edges")
    steps: list[tuple[DataFrame, HotKeys]] = []
    while not steps or not edges.isEmpty():
        merges = scratch.keep(
            _choose_merges(edges, seed=len(steps)), f"merges-{len(steps)}"
        )
        hot_nodes = HotKeys.from_counts(merges, "node", "degree")
        steps.append((merges.drop("degree"), hot_nodes))
        edges = scratch.keep(_contract(edges, *steps[-1]), "edges")

    labels, _ = steps.pop()
    for merges, hot_nodes in reversed(steps):
        # Only a high-degree node can have many nodes merged into it, so reuse those hot keys for this join.
        hot_components = replace(hot_nodes, column="component")
        resolved = hot_components.join(
            merges, labels.toDF("component", "final"), ["component"], "left"
        )
        labels = resolved.select(
            "node", F.coalesce("final", "component").alias("component")
        )
    labels = materialize(labels, "components")
    scratch.release_all()
    return labels


def _choose_merges(edges: DataFrame, seed: int) -> DataFrame:
    """Return each ``node`` with its ``degree`` and the ``component`` it merges into (itself or a neighbour)."""
    hashes = [
        F.struct(F.xxhash64(F.lit(seed), col).alias("ticket"), F.col(col).alias("node"))
        for col in edges.columns
    ]
    return edges.groupBy("node").agg(
        F.min(F.least(*hashes))["node"].alias("component"), F.count("*").alias("degree")
    )


def _contract(edges: DataFrame, merges: DataFrame, hot_nodes: HotKeys) -> DataFrame:
    """Return the contracted edges. Edges are symmetric, so two relabel-and-swap passes update both endpoints."""
    for _ in range(2):
        relabeled = hot_nodes.join(edges, merges, ["node"])
        edges = relabeled.select(
            F.col("neighbour").alias("node"), F.col("component").alias("neighbour")
        )
    return edges.filter(F.col("node") != F.col("neighbour")).distinct()
