"""Check graph and set operators against brute-force reference implementations."""

import random
from fractions import Fraction
from itertools import combinations, pairwise

import numpy as np
import pytest

from airtally.operators import paths
from airtally.operators.components import connected_components, with_roots
from airtally.operators.overlap_groups import overlap_groups
from airtally.operators.page_rank import Graph, page_rank
from airtally.operators.paths import hops_from
from airtally.operators.similar_sets import choose_lsh_params, find_similar_sets
from tests.builders import collect_sorted_rows, table


def reference_connected_components(nodes, edges) -> list[tuple]:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components |= dict.fromkeys(merged, merged)
    return sorted(
        (node, min(component), len(component)) for node, component in components.items()
    )


def make_memberships_df(spark, schema: str, sets: dict):
    return table(
        spark, schema, [(name, member) for name in sets for member in sets[name]]
    )


def test_components_with_long_chain_hub_and_isolated_nodes(spark, spread_out):
    rng = random.Random(2)
    nodes = [f"n{number}" for number in rng.sample(range(900), 900)]
    edges = [*pairwise(nodes[:400]), *((nodes[400], node) for node in nodes[400:700])]
    edges += [tuple(rng.choices(nodes[700:], k=2)) for _ in range(90)]
    components_df = connected_components(
        table(spark, "node string", zip(nodes)),
        table(spark, "src string, dst string", edges),
    )
    assert collect_sorted_rows(components_df) == reference_connected_components(
        nodes, edges
    )

    edges_df = table(spark, "src string, dst string", edges).repartition(8)
    roots_df = (
        with_roots(components_df, edges_df, edges_per_task=50)
        .select("component", "root")
        .distinct()
    )
    components, roots = zip(*collect_sorted_rows(roots_df))
    assert len(set(components)) == len(set(roots)) == len(roots)


def test_shortest_paths_break_ties_by_smallest_predecessor(spark):
    groups = {1: "ozb", 2: "zcd", 3: "bd", 4: "cda", 5: "xy"}
    hops_df = hops_from(
        make_memberships_df(spark, "group int, node string", groups), "o"
    )
    assert collect_sorted_rows(hops_df) == [
        ("a", 3, "c"),
        ("b", 1, "o"),
        ("c", 2, "z"),
        ("d", 2, "b"),
        ("o", 0, None),
        ("z", 1, "o"),
    ]


@pytest.mark.parametrize("part_size", [40, 200_000])
def test_shortest_paths_are_partition_independent_and_converge_quickly_on_long_chains(
    spark, monkeypatch, part_size
):
    rng = random.Random(5)
    groups = {n: [f"n{rng.randrange(40):03}" for _ in range(3)] for n in range(25)}
    chain_length = 12 if part_size == 40 else 200
    groups |= {100 + n: [f"c{n:03}", f"c{n + 1:03}"] for n in range(chain_length)}
    groups |= {99: ["c000", groups[0][0]]} | {
        -n: [f"x{n}", f"y{n}"] for n in range(1, 99)
    }
    expected, frontier = {}, {groups[0][1]: None}
    for hops in range(999):
        expected |= {node: (node, hops, parent) for node, parent in frontier.items()}
        frontier_groups = [
            (parent, group)
            for group in groups.values()
            for parent in group
            if parent in frontier
        ]
        frontier = {
            n: parent
            for parent, group in sorted(frontier_groups)[::-1]
            for n in group
            if n not in expected
        }

    merge_calls, original_merge = [], paths._merged
    monkeypatch.setattr(
        paths,
        "_merged",
        lambda *tables: merge_calls.append(1) or original_merge(*tables),
    )
    memberships_df = make_memberships_df(spark, "group int, node string", groups)
    assert collect_sorted_rows(
        hops_from(memberships_df, groups[0][1], part_size)
    ) == sorted(expected.values())
    assert len(merge_calls) <= 7


def test_page_rank_treats_bundle_as_complete_bipartite_subgraph(spark):
    edges = [(0, 1, 3), (1, 1, 5), (1, 2, 1), (2, 0, 2)]
    src_nodes, dst_nodes = [0, 2, 3], [2, 3, 4]
    weights = np.zeros((6, 6))
    weights[np.ix_(src_nodes, dst_nodes)] = 1
    for src, dst, weight in edges:
        weights[src, dst] += weight
    np.fill_diagonal(weights, 0)
    transition_matrix = np.array(
        [row / row.sum() if row.any() else np.full(6, 1 / 6) for row in weights]
    )
    expected_scores = np.full(6, 1 / 6)
    for _ in range(7):
        expected_scores = 0.2 / 6 + 0.8 * expected_scores @ transition_matrix

    members = [(7, node, True) for node in src_nodes] + [
        (7, node, False) for node in dst_nodes
    ]
    graph = Graph(
        table(spark, "src long, dst long, weight long", edges),
        table(spark, "bundle int, node long, sends boolean", members),
    )
    actual = collect_sorted_rows(
        page_rank(spark.range(6).toDF("node"), graph.without_loops(), 7, 0.8)
    )
    assert [score for _, score, _ in actual] == pytest.approx(
        expected_scores, rel=1e-12
    )
    assert [weight for *_, weight in actual] == list(weights.sum(axis=0))


def test_find_similar_sets_has_no_false_positives_and_high_recall(spark):
    rng = random.Random(4)
    pools = [range(start, start + 50) for start in range(0, 360, 40)]
    sets = {f"s{n:03}": set(rng.sample(pools[n % 9], 30)) for n in range(90)}
    sets |= {f"copy{n:02}": sets["s000"] for n in range(30)}
    sets |= {"edge1": {-1, -2, -3}, "edge2": {-1, -2, -4, -5}, "single": {-9}}
    expected = {
        (a, b, len(sets[a] & sets[b]), len(sets[a] & sets[b]) / len(sets[a] | sets[b]))
        for a, b in combinations(sorted(sets), 2)
    }
    expected = {pair for pair in expected if pair[3] >= 0.4}
    actual = collect_sorted_rows(
        find_similar_sets(
            make_memberships_df(spark, "item string, element int", sets), 0.4
        )
    )
    assert len(actual) == len(set(actual)) >= 0.99 * len(expected)
    assert set(actual) <= expected and ("edge1", "edge2", 2, 0.4) in actual


def test_lsh_false_positive_rate_is_low_and_decreases_with_item_count():
    def candidate_probability(item_count: int, similarity: float) -> float:
        bands, rows_per_band = choose_lsh_params(item_count, 0.4, 0.02)
        return 1 - (1 - similarity**rows_per_band) ** bands

    false_positive_rates = [
        candidate_probability(item_count, 0.1) for item_count in (100, 3_000, 100_000)
    ]
    assert (
        0.005
        > false_positive_rates[0]
        > 3 * false_positive_rates[1]
        > 9 * false_positive_rates[2]
    )
    assert candidate_probability(100_000, 0.4) >= 0.98


@pytest.mark.parametrize("seed", [1, 2])
def test_overlap_groups_find_edges_not_involving_largest_set_per_element(spark, seed):
    rng = random.Random(seed)
    sets = {
        f"s{n:02}": {-1, *rng.sample(range(120), rng.randint(4, 24))} for n in range(60)
    }
    edges = [
        (a, b)
        for a, b in combinations(sets, 2)
        if len(sets[a] & sets[b])
        >= max(4, Fraction(1, 2) * min(len(sets[a]), len(sets[b])))
    ]
    expected = reference_connected_components(sets, edges)
    assert 5 < len({label for _, label, _ in expected}) < 55
    groups_df = overlap_groups(
        make_memberships_df(spark, "node string, element int", sets), 4, Fraction(1, 2)
    )
    assert (
        collect_sorted_rows(groups_df, "node", "component", "component_size")
        == expected
    )
