"""Tests that compare the graph jobs with brute-force reference implementations in plain Python."""

from collections import defaultdict

import pyarrow as pa
import pytest

from chatlake.analytics.network import participant_rank, repeat_contact_groups
from chatlake.plain_sql import VALID_CTE
from chatlake.scaling.components import connected_components
from tests.support import sorted_rows, run_sql


def find_connected_components(edges):
    component_by_node = {}
    for src, dst in edges:
        merged = component_by_node.get(src, frozenset([src])) | component_by_node.get(
            dst, frozenset([dst])
        )
        component_by_node |= dict.fromkeys(merged, merged)
    return set(component_by_node.values())


def test_connected_components_handles_chains_hubs_self_loops_and_duplicate_edges(
    spark, cluster_like
):
    edges = [(node, node + 1) for node in range(150)] + [
        (-1, node) for node in range(200, 300)
    ]
    edges += [(400, 400), (500, 501), (501, 500), (500, 501), (2**63 - 1, -(2**63))]
    nodes, neighbours = zip(*edges)
    labels = connected_components(
        spark.createDataFrame(pa.table({"node": nodes, "neighbour": neighbours}))
    ).collect()
    nodes_by_component = defaultdict(set)
    for node, component in labels:
        nodes_by_component[component].add(node)
    assert len(labels) == len({*nodes, *neighbours})
    assert set(
        map(frozenset, nodes_by_component.values())
    ) == find_connected_components(edges)


@pytest.mark.parametrize("folder", ["small_dir", "awkward_dir"])
def test_contact_groups_match_reference_components(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    repeat_pairs_sql = f"""
        WITH {VALID_CTE}
        SELECT customer_id, courier_id FROM valid WHERE customer_id IS NOT NULL AND courier_id IS NOT NULL
        GROUP BY ALL HAVING count(DISTINCT order_id) > 1"""
    edges = [
        (("customer", customer), ("courier", courier))
        for customer, courier in sorted_rows(run_sql(repeat_pairs_sql, data_dir))
    ]
    expected = []
    for component in find_connected_components(edges):
        courier_ids = [account for role, account in component if role == "courier"]
        expected += [
            (
                *member,
                min(courier_ids),
                len(component) - len(courier_ids),
                len(courier_ids),
            )
            for member in component
        ]
    assert expected and sorted_rows(repeat_contact_groups(spark, data_dir)) == sorted(
        expected
    )


@pytest.mark.parametrize("folder", ["small_dir", "awkward_dir"])
def test_participant_rank_matches_reference_pagerank(
    spark, request, cluster_like, folder
):
    data_dir = request.getfixturevalue(folder)
    edge_weights_sql = f"""
        WITH {VALID_CTE} SELECT from_id, to_id, count(DISTINCT order_id) FROM valid WHERE from_id <> to_id GROUP BY ALL"""
    edges = sorted_rows(run_sql(edge_weights_sql, data_dir))
    out_weights = {account: 0 for edge in edges for account in edge[:2]}
    for sender, _, weight in edges:
        out_weights[sender] += weight
    scores = dict.fromkeys(out_weights, 1 / len(out_weights))
    for _ in range(20):
        contributions = dict.fromkeys(
            scores,
            sum(scores[account] for account in scores if not out_weights[account])
            / len(scores),
        )
        for sender, receiver, weight in edges:
            contributions[receiver] += scores[sender] * weight / out_weights[sender]
        scores = {
            account: 0.15 / len(scores) + 0.85 * contribution
            for account, contribution in contributions.items()
        }
    actual = participant_rank(spark, data_dir).collect()
    assert len(actual) == len(scores)
    assert dict(actual) == pytest.approx(scores, rel=1e-9)
