"""Tests for network algorithms against a brute-force reference on the explicit co-star graph."""

import random
from collections import Counter, defaultdict
from functools import cached_property

import pytest

from plotlex.network.communities import detect_communities
from plotlex.network.components import components
from plotlex.network.distances import shortest_distances
from plotlex.network.pagerank import pagerank
from plotlex.sources.scratch import Stored
from tests.compare import collect_sorted_rows, read_table_rows


class ReferenceGraph:
    def __init__(self, credits: list[tuple]):
        self.casts = defaultdict(set)
        for movie_id, _, actor_id, _ in credits:
            if movie_id is not None and actor_id is not None:
                self.casts[movie_id].add(actor_id)
        self.careers = Counter(actor for cast in self.casts.values() for actor in cast)

    @cached_property
    def links(self) -> dict[int, set[int]]:
        adjacency = {actor: set() for actor in self.careers}
        for cast in self.casts.values():
            for actor in cast:
                adjacency[actor] |= cast - {actor}
        return adjacency

    def search(self, source: int) -> dict[int, tuple]:
        visited, frontier, distance = {source: (0, None)}, {source}, 0
        while frontier:
            distance += 1
            next_frontier = {
                neighbour for actor in frontier for neighbour in self.links[actor]
            } - set(visited)
            visited |= {
                actor: (distance, min(self.links[actor] & frontier))
                for actor in next_frontier
            }
            frontier = next_frontier
        return visited

    def components(self) -> dict[int, tuple]:
        labels = {}
        for actor in sorted(self.links):
            if actor not in labels:
                members = self.search(actor)
                labels |= dict.fromkeys(members, (actor, len(members)))
        return labels

    def pagerank(self) -> dict[int, float]:
        adjacency = {
            actor: neighbours for actor, neighbours in self.links.items() if neighbours
        }
        scores = dict.fromkeys(adjacency, 1 / len(adjacency))
        for _ in range(120):
            contributions = {
                actor: 0.85 * score / len(adjacency[actor])
                for actor, score in scores.items()
            }
            scores = {
                a: 0.15 / len(adjacency) + sum(map(contributions.get, adjacency[a]))
                for a in adjacency
            }
        return scores

    def modularity(self, community_by_actor: dict[int, int]) -> float:
        internal_weight, volume = 0.0, Counter()
        for cast in self.casts.values():
            if len(cast) > 1:
                member_counts = Counter(community_by_actor[actor] for actor in cast)
                internal_weight += sum(n * (n - 1) for n in member_counts.values()) / (
                    len(cast) - 1
                )
                volume += member_counts
        return internal_weight / volume.total() - sum(
            (v / volume.total()) ** 2 for v in volume.values()
        )


def make_credit_rows(casts) -> list[tuple]:
    return [
        (movie_id, None, actor, None)
        for movie_id, cast in enumerate(casts)
        for actor in cast
    ]


def make_edge_case_credits() -> list[tuple]:
    """Build credit rows that cover graph edge cases.

    Includes two large overlapping casts, small casts around them, an attached chain,
    disconnected components, an isolated actor and null ids.
    """
    rng = random.Random(2)
    small_casts = [rng.choices(range(60), k=3) for _ in range(25)]
    chain_casts = [[0, 2**40], [2**40, -7], [-7, 70], [70, 71]]
    casts = [
        range(30),
        range(10, 45),
        *small_casts,
        *chain_casts,
        [80, 81],
        [80, 81],
        [90, 91, 92],
        [99, 99],
    ]
    null_id_rows = [
        (None, None, 500, None),
        (None, None, 1, None),
        (0, None, None, None),
    ]
    return make_credit_rows(casts) + null_id_rows


@pytest.fixture(scope="module", params=["sample", "odd"])
def network(request, frame, large_scale, sample):
    if request.param == "sample":
        return sample["credits"], ReferenceGraph(
            read_table_rows(sample.folder, "credits")
        )
    return frame(make_edge_case_credits(), "credits", large_scale), ReferenceGraph(
        make_edge_case_credits()
    )


def test_components(network):
    credits, graph = network
    expected = [(actor, *label) for actor, label in sorted(graph.components().items())]
    assert collect_sorted_rows(components(credits)) == expected


def test_distances(network):
    credits, graph = network
    distances = graph.search(
        min(graph.careers, key=lambda actor: (-graph.careers[actor], actor))
    )
    expected = [
        (actor, *distances.get(actor, (None, None))) for actor in sorted(graph.careers)
    ]
    assert collect_sorted_rows(shortest_distances(credits)) == expected


def test_pagerank(network):
    credits, graph = network
    expected = sorted(graph.pagerank().items())
    rows = collect_sorted_rows(pagerank(credits))
    assert [row[:2] for row in rows] == [
        (actor, len(graph.links[actor])) for actor, _ in expected
    ]
    assert [row[2] for row in rows] == pytest.approx(
        [score for _, score in expected], rel=1e-3
    )


def validate_and_get_communities(credits, graph: ReferenceGraph) -> dict[int, int]:
    rows = collect_sorted_rows(detect_communities(credits))
    component_by_actor = graph.components()
    assert [row[0] for row in rows] == sorted(
        actor for actor in graph.links if graph.links[actor]
    )
    members = defaultdict(list)
    for actor, *community in rows:
        members[tuple(community)].append(actor)
    for (community_id, size), actors in members.items():
        assert (community_id, size) == (min(actors), len(actors))
        assert len({component_by_actor[actor] for actor in actors}) == 1
    return {actor: community_id for actor, community_id, _ in rows}


def test_communities(network):
    credits, graph = network
    community_by_actor = validate_and_get_communities(credits, graph)
    assert graph.modularity(community_by_actor) >= (
        0.4 if len(community_by_actor) >= 1_000 else 0
    )


def test_hub_actor_and_large_cast_do_not_merge_communities(frame):
    rng = random.Random(4)
    communities = [range(start, start + 25) for start in range(1, 1_001, 25)]
    casts = [
        [0, *rng.sample(community, 3)] for community in communities for _ in range(30)
    ]
    credits = make_credit_rows([*casts, range(1_001)])
    graph = ReferenceGraph(credits)
    assert (
        graph.modularity(validate_and_get_communities(frame(credits, "credits"), graph))
        >= 0.3
    )


def test_long_chain_forms_single_component(frame):
    actors = random.Random(6).sample(range(5, 10_000), 500)
    chain_df = frame(make_credit_rows(zip(actors, actors[1:])), "credits")
    assert collect_sorted_rows(components(chain_df)) == [
        (a, min(actors), 500) for a in sorted(actors)
    ]


def test_distances_from_explicit_source_actor(frame):
    credits = frame(make_credit_rows([[1, 2], [2, 3], [4]]), "credits")
    expected = [(1, 2, 2), (2, 1, 3), (3, 0, None), (4, None, None)]
    assert collect_sorted_rows(shortest_distances(credits, centre=3)) == expected


def test_pagerank_handles_large_casts_without_enumerating_pairs(frame):
    cast_size = 60_000
    ranks_df = pagerank(
        frame(
            make_credit_rows([range(cast_size), range(cast_size), [0, cast_size]]),
            "credits",
        )
    )
    rows = collect_sorted_rows(ranks_df)
    assert [rows[0][1], rows[1][1], rows[-1][1]] == [cast_size, cast_size - 1, 1]
    assert sum(row[2] for row in rows) == pytest.approx(1, rel=1e-3)


@pytest.fixture
def stored_sizes(monkeypatch) -> list[int]:
    """Record the row count of every intermediate table materialized during the test."""
    row_counts, original_init = [], Stored.__init__

    def init_and_record_count(table, *args, **kwargs):
        original_init(table, *args, **kwargs)
        row_counts.append(table.count)

    monkeypatch.setattr(Stored, "__init__", init_and_record_count)
    return row_counts


def test_distances_on_long_chain_materialize_few_tables(frame, stored_sizes):
    chain_df = frame(make_credit_rows([n, n + 1] for n in range(999)), "credits")
    expected = [(0, 0, None), *((n, n, n - 1) for n in range(1, 1_000))]
    assert collect_sorted_rows(shortest_distances(chain_df, centre=0)) == expected
    assert len(stored_sizes) < 15


def test_pagerank_on_half_overlapping_casts_does_not_materialize_pairs(
    frame, stored_sizes
):
    rows = collect_sorted_rows(
        pagerank(
            frame(make_credit_rows([range(5_000), range(2_500, 7_500)]), "credits")
        )
    )
    assert [rows[n][1] for n in (0, 3_000, 7_000)] == [4_999, 7_499, 4_999]
    assert sum(row[2] for row in rows) == pytest.approx(1, rel=1e-3)
    assert max(stored_sizes) <= 10_000
