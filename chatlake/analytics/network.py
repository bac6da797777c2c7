"""Graph analytics on customers and couriers: connected components and PageRank.

Both algorithms are iterative. Each iteration is checkpointed to shared scratch storage to truncate the lineage,
so losing an executor only recomputes one step. Joins are salted to distribute the edges of high-degree nodes,
such as the help desk, across all tasks.
"""

import math

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from chatlake.operators.enhance import read_valid_messages
from chatlake.scaling.components import connected_components
from chatlake.scaling.skew import SALT_COLUMN, HotKeys, salted_join
from chatlake.session import shuffle_partitions
from chatlake.storage.workspace import Scratch

_MIN_EDGES_PER_TASK = 100_000


def find_contact_components(messages: DataFrame, min_orders: int = 2) -> DataFrame:
    """Find the connected components of customers and couriers linked by at least ``min_orders`` shared orders."""
    edges = (
        messages.filter(
            F.col("customer_id").isNotNull() & F.col("courier_id").isNotNull()
        )
        .groupBy("customer_id", "courier_id")
        .agg(F.count_distinct("order_id").alias("orders"))
        .filter(F.col("orders") >= min_orders)
        .select(
            F.concat(F.lit("customer:"), "customer_id").alias("node"),
            F.concat(F.lit("courier:"), "courier_id").alias("neighbour"),
        )
    )
    members = connected_components(edges).select(
        "component",
        F.substring_index("node", ":", 1).alias("participant_role"),
        F.substring_index("node", ":", -1).cast("bigint").alias("participant_id"),
    )
    is_courier = F.col("participant_role") == "courier"
    component_stats = members.groupBy("component").agg(
        F.min(F.when(is_courier, F.col("participant_id"))).alias("group_id"),
        F.count_if(~is_courier).alias("group_customers"),
        F.count_if(is_courier).alias("group_couriers"),
    )
    return salted_join(members, component_stats, ["component"]).drop("component")


def compute_page_rank(
    edges: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute each node's PageRank ``score`` from weighted edges (``node``, ``target``, ``weight``).

    A score is the sum of incoming contributions plus a uniform base score. The base score makes all scores
    sum to 1, which accounts for both damping and dangling nodes.
    """
    scratch = Scratch(edges.sparkSession)
    edges = scratch.keep(edges, "edges")
    targets = edges.select(F.col("target").alias("node"))
    endpoints = edges.select("node", "weight").unionByName(
        targets, allowMissingColumns=True
    )
    nodes = endpoints.groupBy("node").agg(
        F.sum("weight").alias("outgoing"), F.count("weight").alias("degree")
    )
    nodes = scratch.keep(nodes, "nodes")
    node_count, edge_count = nodes.agg(F.count("*"), F.sum("degree")).first()
    if not node_count:
        return nodes.select("node", F.lit(0.0).alias("score"))

    hot_nodes = HotKeys.from_counts(nodes, "node", "degree")
    transition_weight = (damping * F.col("weight") / F.col("outgoing")).alias("share")
    transitions = (
        hot_nodes.spread(edges)
        .join(hot_nodes.replicate(nodes), ["node", SALT_COLUMN])
        .select("node", SALT_COLUMN, "target", transition_weight)
    )
    # Partition by the join key and persist, so each iteration shuffles only the scores and not the edges.
    num_partitions = min(
        shuffle_partitions(edges.sparkSession),
        math.ceil(edge_count / _MIN_EDGES_PER_TASK),
    )
    transitions = transitions.repartition(num_partitions, "node", SALT_COLUMN).persist()

    incoming_scores = nodes.select("node", F.lit(0.0).alias("arrived"))
    base_score = 1 / node_count
    try:
        for _ in range(iterations):
            contribution = (F.coalesce("arrived", F.lit(0.0)) + base_score) * F.col(
                "share"
            )
            observation = Observation()
            next_incoming = (
                transitions.join(
                    hot_nodes.replicate(incoming_scores), ["node", SALT_COLUMN], "left"
                )
                .groupBy(F.col("target").alias("node"))
                .agg(F.sum(contribution).alias("arrived"))
            )
            incoming_scores = scratch.keep(
                next_incoming.observe(observation, F.sum("arrived").alias("total")),
                "scores",
            )
            base_score = (1 - (observation.get["total"] or 0)) / node_count
    finally:
        transitions.unpersist()
    scratch.release("edges")
    score = F.coalesce("arrived", F.lit(0.0)) + base_score
    return nodes.join(incoming_scores, "node", "left").select(
        "node", score.alias("score")
    )


def build_message_edges(messages: DataFrame) -> DataFrame:
    """Build sender-to-recipient edges weighted by distinct order count, excluding self-loops."""
    return (
        messages.filter(F.col("to_id") != F.col("from_id"))
        .groupBy(F.col("from_id").alias("node"), F.col("to_id").alias("target"))
        .agg(F.count_distinct("order_id").alias("weight"))
    )


def repeat_contact_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customers and couriers who repeatedly share orders, which may indicate collusion.

    A pair is linked by two or more shared orders. Each group is identified by its smallest courier ID.
    """
    return find_contact_components(read_valid_messages(spark, data_dir))


def participant_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank accounts by PageRank on the sender-recipient graph, which identifies hubs better than message counts.

    Edges are weighted by distinct order count. Scores are computed over 20 iterations and sum to 1.
    """
    scores = compute_page_rank(
        build_message_edges(read_valid_messages(spark, data_dir))
    )
    return scores.withColumnRenamed("node", "participant_id")
