"""Test graph operators against reference solutions on sample data and adversarial topologies."""

from collections import Counter, defaultdict
from itertools import combinations, pairwise

import numpy as np
import pytest

from reelkeep.operators.graph import (
    compute_hop_distances,
    page_rank,
    build_undirected_graph,
)
from reelkeep.operators.grouping import (
    connected_components,
    modularity_communities,
    label_groups,
)
from reelkeep.plans.network.people import (
    collaboration_communities,
    people_influence_rank,
)
from reelkeep.sources.tables import create_literal_df
from tests.brute_force import split_entries
from tests.support import assert_rows_equal, collect_sorted_rows, read_table_records


def make_graph(spark, edges):
    return build_undirected_graph(
        create_literal_df(spark, edges, "a int, b int"), "a", "b"
    )


def compute_collaboration_weights(data_dir):
    weights = Counter()
    for title in read_table_records(data_dir, "titles_published"):
        directors, actors = split_entries(title["director"]), split_entries(
            title["cast_list"]
        )
        weights.update(
            {(min(d, a), max(d, a)) for d in directors for a in actors if d != a}
        )
    return weights


def assert_solves_page_rank(result, weights):
    nodes = sorted({node for edge in weights for node in edge})
    node_index = {node: index for index, node in enumerate(nodes)}
    adjacency = np.zeros((len(nodes), len(nodes)))
    for (src, dst), weight in weights.items():
        adjacency[node_index[src], node_index[dst]] = adjacency[
            node_index[dst], node_index[src]
        ] = weight
    coefficients = np.eye(len(nodes)) - 0.85 * adjacency / adjacency.sum(axis=0)
    scores = np.linalg.solve(coefficients, np.full(len(nodes), 0.15))
    actual = sorted(map(tuple, result.collect()))
    assert [row[:2] for row in actual] == list(zip(nodes, (adjacency > 0).sum(axis=0)))
    assert [row[2] for row in actual] == pytest.approx(list(scores), rel=1e-8)


def modularity(weights, community_by_node):
    total_weight = sum(weights.values())
    strengths = Counter()
    for edge, weight in weights.items():
        for node in edge:
            strengths[community_by_node[node]] += weight
    internal_weight = sum(
        weight
        for (a, b), weight in weights.items()
        if community_by_node[a] == community_by_node[b]
    )
    return internal_weight / total_weight - sum(
        (strength / (2 * total_weight)) ** 2 for strength in strengths.values()
    )


def test_influence_rank_matches_exact_page_rank_solution(spark, data_dir):
    assert_solves_page_rank(
        people_influence_rank(spark, data_dir), compute_collaboration_weights(data_dir)
    )


@pytest.mark.usefixtures("without_broadcasts")
def test_page_rank_converges_on_star_graph_with_attached_path(spark, monkeypatch):
    monkeypatch.setattr("reelkeep.operators.graph.LINKS_PER_BUNDLE", 50)
    edges = (
        [(0, leaf) for leaf in range(1, 300)]
        + list(pairwise(range(299, 330)))
        + [(0, 1)]
    )
    assert_solves_page_rank(page_rank(make_graph(spark, edges)), Counter(edges))


@pytest.mark.parametrize("n_nodes", [3, 200])
def test_page_rank_counts_self_loops_and_parallel_edges_across_chunks(
    spark, monkeypatch, n_nodes
):
    monkeypatch.setattr("reelkeep.operators.graph.LINKS_PER_BUNDLE", 40)
    endpoints = np.sort(np.random.default_rng(0).integers(n_nodes, size=(600, 2)))
    edges = [(0, 0), *map(tuple, endpoints.tolist())]
    self_loops = [(src, dst) for src, dst in edges if src == dst]
    assert_solves_page_rank(
        page_rank(make_graph(spark, edges)), Counter(edges + self_loops)
    )


def test_connected_components_handles_long_path_and_star_graphs(spark):
    path_edges = list(pairwise(range(400)))
    star_edges = [(1_500, leaf) for leaf in range(1_000, 1_500)]
    result = label_groups(
        connected_components(make_graph(spark, [*path_edges, *star_edges, (-1, -2)]))
    )
    components = range(400), range(1_000, 1_501), range(-2, 0)
    assert_rows_equal(
        result,
        [
            (node, component[0], len(component))
            for component in components
            for node in component
        ],
    )


def test_hop_distances_have_no_depth_limit_and_exclude_unreachable_nodes(spark):
    chain = [(member, group) for group in range(12) for member in (group, group + 1)]
    memberships_df = create_literal_df(
        spark, [*chain, (50, 50), (51, 50)], "member int, group int"
    )
    result = compute_hop_distances(
        memberships_df, create_literal_df(spark, [(1,)], "member int")
    )
    assert_rows_equal(result, [(member, abs(member - 1)) for member in range(13)])


def test_ring_of_cliques_yields_one_community_per_clique(spark):
    cliques = [range(start, start + 6) for start in range(0, 30, 6)]
    edges = [edge for clique in cliques for edge in combinations(clique, 2)]
    edges += [(clique[-1], (clique[-1] + 1) % 30) for clique in cliques]
    result = modularity_communities(make_graph(spark, edges))
    assert_rows_equal(
        label_groups(result.groups), [(node, node - node % 6, 6) for node in range(30)]
    )
    expected_modularity = modularity(Counter(edges), dict(result.groups.collect()))
    assert result.modularity == pytest.approx(expected_modularity)


def test_path_graph_communities_have_high_modularity(spark):
    assert (
        modularity_communities(make_graph(spark, pairwise(range(200)))).modularity > 0.7
    )


def test_each_collaborator_is_in_one_community_labelled_by_min_member(spark, data_dir):
    result = collaboration_communities(spark, data_dir)
    members = defaultdict(list)
    for person, community in collect_sorted_rows(result, "person", "community"):
        members[community].append(person)
    assert_rows_equal(
        result,
        [(p, min(group), len(group)) for group in members.values() for p in group],
    )
    collaborators = {
        person for edge in compute_collaboration_weights(data_dir) for person in edge
    }
    assert_rows_equal(result.select("person"), zip(collaborators))


def test_communities_have_high_modularity_and_are_deterministic(
    spark, sample_dir, request
):
    def detect_communities():
        return dict(
            collect_sorted_rows(
                collaboration_communities(spark, sample_dir), "person", "community"
            )
        )

    first_run = detect_communities()
    assert modularity(compute_collaboration_weights(sample_dir), first_run) > 0.85
    request.getfixturevalue("without_broadcasts")
    assert detect_communities() == first_run


def test_disconnected_people_never_share_a_community(spark, odd_dir):
    component_df = collaboration_communities(spark, odd_dir).filter(
        "person IN ('Ivy', 'Jo')"
    )
    assert_rows_equal(component_df, [("Ivy", "Ivy", 2), ("Jo", "Ivy", 2)])
