"""Test the graph algorithms against single-machine reference implementations."""

import random
from collections import Counter, defaultdict
from itertools import combinations, pairwise
from pathlib import Path

import numpy as np
import pytest

from tests.support import (
    PAIR_SCHEMA,
    row_multiset,
    get_reference_rows,
    overridden,
    table,
)
from tradepanel.graphs import distances as search
from tradepanel.graphs.components import connected_components
from tradepanel.graphs.modularity import communities as find_communities
from tradepanel.graphs.neighbours import count_common_neighbours
from tradepanel.graphs.pagerank import pagerank
from tradepanel.storage.scratch import materialize, scratch_path
from tradepanel.treaties import communities, network, queries


def make_pair_rows(year: int, edges) -> list[tuple]:
    return [(year, *sorted(edge), 1) for edge in edges]


def names(prefix: str, count: int) -> list[str]:
    return [f"{prefix}{i:04}" for i in range(count)]


def neighbours_by_year(pairs) -> dict[int, dict[str, set]]:
    adjacency = defaultdict(lambda: defaultdict(set))
    for year, src, dst, rta, *_ in pairs:
        if rta == 1:
            adjacency[year][src].add(dst)
            adjacency[year][dst].add(src)
    return adjacency


def bfs_distances(source: str, neighbours: dict[str, set]) -> dict[str, int]:
    hops, queue = {source: 0}, [source]
    for node in queue:
        for neighbour in neighbours.get(node, set()) - hops.keys():
            hops[neighbour] = hops[node] + 1
            queue.append(neighbour)
    return hops


def modularity(neighbours: dict[str, set], labels: dict[str, str]) -> float:
    total_degree = sum(map(len, neighbours.values()))
    volumes = Counter()
    for node, adjacent in neighbours.items():
        volumes[labels[node]] += len(adjacent)
    internal_degree = sum(
        labels[src] == labels[dst] for src in neighbours for dst in neighbours[src]
    )
    return internal_degree / total_degree - sum(
        (volume / total_degree) ** 2 for volume in volumes.values()
    )


def greedy_modularity(neighbours: dict[str, set]) -> float:
    """Return the modularity reached by greedily merging the community pair with the best gain."""
    labels = {node: node for node in neighbours}
    while True:
        adjacent_pairs = {
            (labels[a], labels[b]) for a in neighbours for b in neighbours[a]
        }
        candidates = [
            {n: a if c == b else c for n, c in labels.items()}
            for a, b in sorted(adjacent_pairs)
        ]
        best = max(candidates, key=lambda candidate: modularity(neighbours, candidate))
        if modularity(neighbours, best) <= modularity(neighbours, labels):
            return modularity(neighbours, labels)
        labels = best


SAMPLE_GRAPHS = [
    *make_pair_rows(2002, pairwise(names("chain", 14))),
    *make_pair_rows(2002, combinations(names("clique", 3), 2)),
    *make_pair_rows(2003, (("hub", spoke) for spoke in names("spoke", 300))),
    *make_pair_rows(2003, [("spoke0000", "tail"), ("x", "y")]),
    (2003, "hub", "lonely", 0),
    (2004, "a", "b", 0),
]


@pytest.fixture(scope="module")
def shapes(spark):
    return table(spark, PAIR_SCHEMA, SAMPLE_GRAPHS)


def test_blocs_and_hub_distances_match_bfs(spark, shapes):
    adjacency = neighbours_by_year(SAMPLE_GRAPHS)
    expected_blocs = []
    expected_distances = []
    hubs = {2002: "chain0001", 2003: "hub"}
    for year, country in {
        (pair[0], country) for pair in SAMPLE_GRAPHS for country in pair[1:3]
    }:
        hops = bfs_distances(country, adjacency[year])
        expected_blocs.append((year, country, min(hops), len(hops)))
        if year in hubs:
            expected_distances.append((year, country, hubs[year], hops.get(hubs[year])))
    with overridden(spark, no_broadcast=True):
        assert row_multiset(network.find_blocs(shapes)) == row_multiset(expected_blocs)
        assert row_multiset(network.compute_hub_distance(shapes)) == row_multiset(
            expected_distances
        )


def assert_pagerank_matches_reference(scores_df, pairs):
    expected = {}
    for year, neighbours in neighbours_by_year(pairs).items():
        nodes = list(neighbours)
        adjacency_matrix = np.array(
            [[a in neighbours[b] for b in nodes] for a in nodes]
        )
        transition_matrix = adjacency_matrix / adjacency_matrix.sum(axis=0)
        teleport = np.full(len(nodes), 0.15 / len(nodes))
        exact_scores = np.linalg.solve(
            np.eye(len(nodes)) - 0.85 * transition_matrix, teleport
        )
        expected |= {
            (year, n, len(neighbours[n])): s
            for n, s in zip(nodes, exact_scores, strict=True)
        }
    actual = {tuple(row[:3]): row.score for row in scores_df.collect()}
    assert actual == pytest.approx(expected, rel=5e-4)
    assert sum(actual.values()) == pytest.approx(sum(expected.values()), rel=1e-12)


def test_pagerank_on_stars_and_chains(shapes):
    assert_pagerank_matches_reference(network.centrality(shapes), SAMPLE_GRAPHS)


def test_pagerank_on_treaty_records(spark, any_dir):
    pairs = [tuple(row.values()) for row in get_reference_rows("treaty_pairs", any_dir)]
    assert_pagerank_matches_reference(queries.treaty_centrality(spark, any_dir), pairs)


def test_counts_common_neighbours_across_multiple_bitmaps(spark):
    rng, nodes = random.Random(4), names("n", 1300)
    edges = {tuple(sorted(rng.sample(nodes, 2))) for _ in range(9000)}
    edges |= {(hub, node) for hub in nodes[:2] for node in nodes[2:]}
    pairs = {tuple(rng.sample(nodes, 2)) for _ in range(2000)}
    pairs |= {(nodes[0], node) for node in nodes[1:40]} | {
        (nodes[0], "absent"),
        ("no", "links"),
    }
    neighbours = neighbours_by_year(make_pair_rows(0, edges))[0]
    expected = [
        (
            a,
            b,
            len(neighbours[a]),
            len(neighbours[b]),
            len(neighbours[a] & neighbours[b]),
        )
        for a, b in pairs
    ]
    pairs_df, edges_df = (
        table(spark, "src string, dst string", rows) for rows in (pairs, edges)
    )
    columns = ["src", "dst", "src_degree", "dst_degree", "n_common"]
    assert row_multiset(
        count_common_neighbours(pairs_df, edges_df).select(columns)
    ) == row_multiset(expected)


def test_community_ids_are_stable_across_membership_changes(spark):
    east = names("east", 6)
    west = names("west", 5)
    south = names("south", 4)
    communities_by_year = {
        2002: {"2002:east0000": east, "2002:west0000": west},
        2003: {"2002:east0000": east[1:], "2002:west0000": [east[0], *west]},
        2004: {"2002:west0000": east + west, "2004:south0000": south},
    }
    pairs, expected = [], []
    for year, members_by_id in communities_by_year.items():
        pairs += make_pair_rows(
            year, [[members[-1] for members in members_by_id.values()]]
        )
        for community_id, members in members_by_id.items():
            pairs += make_pair_rows(year, combinations(members, 2))
            expected += [
                (year, member, community_id, len(members)) for member in members
            ]
    tracked_df = communities.track_communities(table(spark, PAIR_SCHEMA, pairs))
    assert row_multiset(tracked_df.select(tracked_df.columns[:4])) == row_multiset(
        expected
    )
    assert (2003, east[0], "2002:west0000", 6, 5, 5, "2002:east0000") in row_multiset(
        tracked_df
    )
    history_df = communities.summarize_community_history(tracked_df).where(
        "year = 2004"
    )
    assert row_multiset(
        history_df.select("community_id", "n_members", "n_joined", "inside_share")
    ) == row_multiset(
        [("2002:west0000", 11, 5, 110 / 111), ("2004:south0000", 4, 4, 12 / 13)]
    )


def test_modularity_is_comparable_to_greedy_baseline(spark, data_dir):
    adjacency = neighbours_by_year(
        row.values() for row in get_reference_rows("treaty_pairs", data_dir)
    )
    tracked_df = queries.treaty_communities(spark, data_dir)
    rows = tracked_df.collect()
    modularity_df = (
        communities.summarize_community_history(tracked_df)
        .groupBy("year")
        .sum("modularity")
    )
    modularity_by_year = dict(modularity_df.collect())
    assert modularity_by_year.keys() == adjacency.keys()
    for year, actual in modularity_by_year.items():
        labels = {row.country_iso: row.community_id for row in rows if row.year == year}
        assert labels.keys() == adjacency[year].keys()
        assert actual == pytest.approx(modularity(adjacency[year], labels))
        assert actual >= 0.97 * greedy_modularity(adjacency[year])


def test_recovers_planted_communities(spark):
    rng, nodes = random.Random(5), names("n", 1000)
    planted_labels = {node: i % 20 for i, node in enumerate(nodes)}
    edges = [
        (a, b)
        for a, b in combinations(nodes, 2)
        if rng.random() < (0.2 if planted_labels[a] == planted_labels[b] else 0.006)
    ]
    edges_df = network.build_treaty_edges(
        table(spark, PAIR_SCHEMA, make_pair_rows(0, edges))
    )
    communities_df = find_communities(edges_df, ["year"])
    labels = {row.node: row.community for row in communities_df.collect()}
    neighbours = neighbours_by_year(make_pair_rows(0, edges))[0]
    assert modularity(neighbours, labels) >= 0.99 * modularity(
        neighbours, planted_labels
    )


def test_long_chain_needs_few_materializations_and_skips_converged_years(
    spark, monkeypatch
):
    materialized_years = []

    def materialize_spy(df, label):
        materialized_df = materialize(df, label)
        materialized_years.append({row.year for row in materialized_df.collect()})
        return materialized_df

    monkeypatch.setattr(search, "materialize", materialize_spy)
    edges = [(2002, n, n + 1) for n in range(200)] + [(2003, 0, 1), (2003, 8, 9)]
    edges_df = table(spark, "year int, src int, dst int", edges)
    sources_df = table(spark, "year int, node int", [(2002, 0), (2003, 0)])
    distances_df = search.hop_distances(edges_df, sources_df, ["year"])
    assert row_multiset(distances_df) == row_multiset(
        [(2002, n, n) for n in range(201)] + [(2003, 0, 0), (2003, 1, 1)]
    )
    assert len(materialized_years) < 10 and set().union(*materialized_years) == {2002}


def test_shortcut_edges_preserve_distances_on_ring_with_chords(spark):
    rng, nodes = random.Random(6), names("n", 300)
    chords = {
        (nodes[n], nodes[n + rng.randint(2, 9)]) for n in rng.sample(range(290), 40)
    }
    edges = [*pairwise(nodes), (nodes[0], nodes[-1]), *chords]
    edges_df = table(spark, "src string, dst string", edges)
    source_rows = [(nodes[7],)]
    distances_df = search.hop_distances(
        edges_df, table(spark, "node string", source_rows)
    )
    assert row_multiset(distances_df) == row_multiset(
        bfs_distances(nodes[7], neighbours_by_year(make_pair_rows(0, edges))[0]).items()
    )


@pytest.mark.parametrize(
    "measure",
    [
        pagerank,
        lambda e, group_cols: connected_components(
            e.toDF("year", "node", "other"), e, group_cols
        ),
    ],
)
def test_iterative_algorithms_clean_up_intermediate_tables(spark, shapes, measure):
    scratch_dir = Path(scratch_path(spark, "any").removeprefix("file:")).parent
    paths_before = set(scratch_dir.glob("*"))
    result_df = measure(network.build_treaty_edges(shapes), ["year"])
    referenced_tables = {Path(file).parent.name for file in result_df.inputFiles()}
    assert {
        path.name for path in set(scratch_dir.glob("*")) - paths_before
    } == referenced_tables
