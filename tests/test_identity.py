"""Compare device clusters and shortest paths with a reference breadth-first search."""

import random
from collections import Counter, defaultdict

import pytest

from firstlight.identity import persons
from firstlight.operators import graph
from firstlight.sources.datasets import read_dau_store
from tests.helpers import make_dau_row, make_dau_df, collect_sorted_rows


@pytest.fixture(scope="module", params=["sample", "tangle"])
def stored(request, spark, sample_dir):
    if request.param == "sample":
        return read_dau_store(spark, sample_dir)
    rng = random.Random(5)
    edges = [(f"chain{n + step}", f"link{n}") for n in range(60) for step in (0, 1)]
    edges += [(f"fan{n}", "hub") for n in range(150)] + [("fan9", "0")]
    edges += [("placeholder", str(n)) for n in range(11)] + [
        ("ten", f"t{n}") for n in range(10)
    ]
    edges += [(str(rng.randrange(25)), str(rng.randrange(25))) for _ in range(30)]
    edges += [
        ("guest", None),
        ("other guest", ""),
        ("third guest", ""),
        ("", "t0"),
        ("😀", "t0"),
    ]
    days = ["2024-03-01", "2024-03-02"]
    return make_dau_df(
        spark, *(make_dau_row(mid, rng.choice(days), uid=uid) for mid, uid in edges)
    )


def collect_accounts(dau_df) -> dict[str, set[str]]:
    accounts = defaultdict(set)
    for mid, uid in collect_sorted_rows(dau_df, "mid", "uid"):
        accounts[mid] |= {uid} if uid else set()
    return dict(accounts)


def search(accounts, origin) -> dict[str, tuple]:
    """Map each device reachable from `origin` to its hop count and smallest BFS predecessor."""
    visited, frontier = {origin: (0, None)}, [origin]
    while frontier:
        next_frontier = {}
        for parent in sorted(frontier):
            for mid in accounts.keys() - visited.keys():
                if accounts[mid] & accounts[parent]:
                    next_frontier.setdefault(mid, (visited[parent][0] + 1, parent))
        visited |= next_frontier
        frontier = list(next_frontier)
    return visited


def test_device_clusters_match_bfs(stored):
    accounts, expected = collect_accounts(stored), []
    for mid in sorted(accounts):
        members = search(accounts, mid)
        cluster_accounts = set().union(*(accounts[member] for member in members))
        expected.append((mid, min(members), len(members), len(cluster_accounts)))
    assert collect_sorted_rows(persons.cluster_devices(stored)) == expected


def test_daily_person_counts_match_bfs(stored):
    accounts = {
        mid: uids if len(uids) <= 10 else set()
        for mid, uids in collect_accounts(stored).items()
    }
    person_by_device = {mid: min(search(accounts, mid)) for mid in accounts}
    counts_by_day = defaultdict(Counter)
    for dt, mid in set(collect_sorted_rows(stored, "dt", "mid")):
        counts_by_day[dt][person_by_device[mid]] += 1
    assert collect_sorted_rows(persons.count_daily_persons(stored)) == [
        (
            dt,
            device_counts.total(),
            len(device_counts),
            sum(count > 1 for count in device_counts.values()),
        )
        for dt, device_counts in sorted(counts_by_day.items())
    ]


def test_reachable_devices_match_bfs(stored):
    accounts = collect_accounts(stored)
    origin = min(accounts, key=lambda mid: (-len(accounts[mid]), mid))
    assert persons.find_device_with_most_accounts(stored) == origin
    expected = sorted(
        (mid, origin, *path_info) for mid, path_info in search(accounts, origin).items()
    )
    assert (
        collect_sorted_rows(persons.find_reachable_devices(stored, origin)) == expected
    )


def test_connected_components_converges_quickly_on_long_chain(spark, monkeypatch):
    iterations = []
    original_representatives = graph._representatives

    def spy_representatives(edges, seed, space):
        iterations.append(seed)
        return original_representatives(edges, seed, space)

    monkeypatch.setattr(graph, "_representatives", spy_representatives)
    components_df = graph.connected_components(
        spark.range(2_000).selectExpr("id a", "id + 1 b")
    )
    assert collect_sorted_rows(components_df.groupBy("component").count(), "count") == [
        (2_001,)
    ]
    assert len(iterations) <= 10
