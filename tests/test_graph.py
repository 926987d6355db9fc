"""Test graph algorithms against pure-Python reference implementations."""

import itertools
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from feedmill.graph import communities as louvain
from feedmill.graph import queries
from feedmill.graph.communities import TOLERANCE, communities
from feedmill.graph.parcels import compress_array, unpacked
from tests import samples as make
from tests.support import assert_same_rows, make_df, collect_sorted
from tests.sweeps import CLIQUES, track_sweep_metrics


@pytest.fixture(params=["small", "huge"])
def any_size(request):
    if request.param == "huge":
        request.getfixturevalue("huge")


def make_edge_rows(links) -> list[dict]:
    """Build edge rows using both list types, plus duplicates, a self-loop and an invalid type."""
    rng = random.Random(7)
    edges = [
        rng.choice(
            [make.stored_edge(b, a, "fans"), make.stored_edge(a, b, "followers")]
        )
        for a, b in sorted(links) * 2
    ]
    return [*edges, make.stored_edge(999, 999), make.stored_edge(1, 998, "other")]


@pytest.fixture
def links() -> set[tuple[int, int]]:
    """Return edges for a random graph with a hub, a shuffled path, a mutual pair, extreme IDs."""
    rng = random.Random(8)
    random_edges = {tuple(rng.sample(range(1, 50), 2)) for _ in range(70)}
    hub_edges = {(0, node) for node in range(1, 15)} | {
        (node, 0) for node in range(10, 30)
    }
    path_edges = set(itertools.pairwise(rng.sample(range(100, 160), 60)))
    return (
        random_edges
        | hub_edges
        | path_edges
        | {(200, 201), (201, 200), (2**63 - 1, -5)}
    )


def test_pagerank(spark, make_dataset, links, any_size):
    accounts = {account for link in links for account in link}
    out_degree = Counter(a for a, _ in links)
    in_degree = Counter(b for _, b in links)
    scores = dict.fromkeys(accounts, 1 / len(accounts))
    for _ in range(20):
        dangling_mass = sum(
            score for account, score in scores.items() if not out_degree[account]
        )
        updated = dict.fromkeys(accounts, (0.15 + 0.85 * dangling_mass) / len(accounts))
        for a, b in links:
            updated[b] += 0.85 * scores[a] / out_degree[a]
        scores = updated

    result = queries.follow_pagerank(
        spark, make_dataset(stored_edges=make_edge_rows(links)).folder
    )
    assert_same_rows(
        result.collect(), [(uid, in_degree[uid], scores[uid]) for uid in accounts]
    )


def test_connected_components(spark, make_dataset, links, any_size):
    components = {account: {account} for link in links for account in link}
    for a, b in links:
        merged = components[a] | components[b]
        components.update(dict.fromkeys(merged, merged))

    result = queries.follow_components(
        spark, make_dataset(stored_edges=make_edge_rows(links)).folder
    )
    assert collect_sorted(result) == sorted(
        (uid, min(nodes), len(nodes)) for uid, nodes in components.items()
    )


def test_crawl_frontier(spark, make_dataset, links, any_size):
    seeds = [12, 40, 200, 777]
    edges = make_edge_rows(links)
    reached = {seed: (0, seed) for seed in seeds}
    for _ in links:
        for a, b in links:
            if a in reached:
                candidate = (reached[a][0] + 1, reached[a][1])
                reached[b] = min(reached.get(b, candidate), candidate)
    crawled = {edge["uid"] for edge in edges if edge["friendship"] == "followers"}

    ranks = [
        make.stored_rank(seed, field_id=field) for seed in seeds for field in (1, 2)
    ]
    ranks += [make.stored_rank(100, 2), make.stored_rank(101, board_date="20220411")]
    result = queries.crawl_frontier(
        spark, make_dataset(stored_edges=edges, stored_ranks=ranks).folder
    )
    assert collect_sorted(result) == sorted(
        (uid, *nearest, uid in crawled) for uid, nearest in reached.items()
    )


def test_communities_recover_planted_partition_despite_hub(
    spark, make_dataset, any_size
):
    rng = random.Random(9)
    groups = [range(start, start + 20) for start in (100, 200, 300, 400)]
    accounts = [account for group in groups for account in group]
    links = {tuple(rng.sample(group, 2)) for group in groups for _ in range(150)}
    links |= {tuple(rng.sample(accounts, 2)) for _ in range(15)}
    links |= {(account, 1000) for account in accounts}
    ranks = [
        make.stored_rank(uid, field_name=f"field {uid // 100}") for uid in accounts[::2]
    ]

    data = make_dataset(stored_edges=make_edge_rows(links), stored_ranks=ranks)
    members = defaultdict(list)
    for row in queries.follow_communities(spark, data.folder).collect():
        members[row.community_id].append(row)

    assert sorted(members) == [100, 200, 300, 400]
    for min_id, rows in members.items():
        assert {row.account_id for row in rows} - {1000} == set(
            range(min_id, min_id + 20)
        )
        assert {
            (row.community_size, row.main_field, row.main_field_share) for row in rows
        } == {(len(rows), f"field {min_id // 100}", 1.0)}


def test_communities_merge_until_modularity_converges(spark):
    """A long ring needs many Louvain levels because each level merges only a few neighbours."""
    size = 3000
    ring = [(node, (node + 1) % size) for node in range(size)]
    labels = dict(
        communities(make_df(spark, "follower bigint, followed bigint", ring)).collect()
    )
    shares = {label: count / size for label, count in Counter(labels.values()).items()}
    cut_edges = [(labels[a], labels[b]) for a, b in ring if labels[a] != labels[b]]

    modularity = 1 - len(cut_edges) / size - sum(share**2 for share in shares.values())
    assert len(labels) == size and modularity > 1 - 2 / size**0.5 - 2 * TOLERANCE
    assert (
        sum(max(1 / size - 2 * shares[a] * shares[b], 0) for a, b in cut_edges)
        < TOLERANCE
    )


def test_sweep_shuffles_nodes_but_not_edges(spark, huge, monkeypatch):
    sweep_metrics = track_sweep_metrics(monkeypatch)
    labels = dict(
        communities(
            make_df(spark, "follower bigint, followed bigint", CLIQUES)
        ).collect()
    )
    assert len(set(labels.values())) == 2 and all(
        labels[a] == labels[b] for a, b in CLIQUES
    )
    assert 0 < max(sweep_metrics) < 10 * len(labels) < len(CLIQUES)


def test_communities_are_unaffected_by_partitioning_and_hub_handling(
    spark, monkeypatch
):
    rng = random.Random(12)
    pairs = {
        tuple(rng.sample(range(n // 60 * 15, n // 60 * 15 + 16), 2)) for n in range(240)
    }
    pairs |= {
        (account, hub) for hub in (100, 101) for account in range(hub % 2, hub, 2)
    }
    edges_df = make_df(spark, "follower bigint, followed bigint", [*pairs, (100, 101)])
    expected = collect_sorted(communities(edges_df))
    monkeypatch.setattr(louvain, "MOST_PART_TIES", 150)
    monkeypatch.setattr(louvain, "HUB_DEGREE", 20)
    assert collect_sorted(communities(edges_df)) == expected


def reference_communities(links, hashes: dict[int, list[int]]) -> dict[int, int]:
    """Run the Louvain sweeps in pure Python. ``hashes`` holds each node's hash for each sweep."""
    edges = Counter(edge for a, b in links for edge in ((a, b), (b, a)))
    degrees, total = Counter(node for link in links for node in link), 2 * len(links)
    result = {node: node for node in degrees}

    def evaluate(labels):
        volumes = Counter()
        weights = {node: Counter({label: 0}) for node, label in labels.items()}
        for node, label in labels.items():
            volumes[label] += degrees[node]
        for (a, b), weight in edges.items():
            weights[a][labels[b]] += weight
        quality, potential_gain, targets = 0, 0, {}
        for node, current in labels.items():
            degree, scores = degrees[node], {}
            for label, weight in weights[node].items():
                other_volume = volumes[label] - degree * (label == current)
                scores[label] = (weight - degree * (other_volume / total)) / total
            best, _, targets[node] = max(
                (score, label == current, label) for label, score in scores.items()
            )
            quality = quality + scores[current]
            potential_gain = potential_gain + 2 * (best - scores[current])
        return round(quality, 10), round(potential_gain, 10), targets, volumes

    while True:
        labels, sweep, percent = (
            {node: node for node in degrees},
            0,
            louvain.MOVE_PERCENT,
        )
        quality, potential_gain, targets, volumes = evaluate(labels)
        while potential_gain >= TOLERANCE:
            proposed = labels | {
                node: targets[node] for node in labels if hashes[node][sweep] < percent
            }
            if (trial := evaluate(proposed))[0] > quality:
                labels, (quality, potential_gain, targets, volumes) = proposed, trial
            else:
                percent = max(percent * 2 // 3, louvain.MIN_MOVE_PERCENT)
            sweep += 1
        if not sweep:
            return result
        result, degrees = {
            node: labels[supernode] for node, supernode in result.items()
        }, volumes
        edges = Counter(
            (labels[a], labels[b])
            for a, b in edges.elements()
            if labels[a] != labels[b]
        )


def test_communities_match_reference_implementation(spark, links, monkeypatch):
    edges_df = make_df(spark, "follower bigint, followed bigint", links)
    hash_expr = (
        "transform(sequence(0, 199), n -> pmod(xxhash64(node, 'sweep ' || n), 100))"
    )
    hashes_df = edges_df.selectExpr(
        "explode(array(follower, followed)) AS node"
    ).selectExpr("node", hash_expr)
    monkeypatch.setattr(louvain, "MOST_PART_TIES", 100)
    monkeypatch.setattr(louvain, "HUB_DEGREE", 20)
    assert dict(communities(edges_df).collect()) == reference_communities(
        links, dict(hashes_df.collect())
    )


@pytest.mark.parametrize(
    "numbers", [[7], [3, 3, 9], [5, -1, 2**40], [-(2**63), 2**63 - 1]]
)
def test_array_compression_round_trip(numbers):
    for values in (numbers, numbers[::-1]):
        assert unpacked(compress_array(np.array(values))).tolist() == values


def test_topic_cascades_are_traced_along_follow_edges(spark, make_dataset, any_size):
    def make_post(uid, hour, topic="#tea#"):
        created_at = make.POSTED_AT.replace(hour=hour)
        return make.stored_post(
            f"{uid}-{hour}", uid, created_at=created_at, content_topics=topic
        )

    hours = {1: 1, 2: 2, 3: 2, 4: 3, 5: 4, 6: 5, 7: 1}
    posts = [
        *itertools.starmap(make_post, hours.items()),
        make_post(1, 9),
        make_post(4, 0, "#rain#"),
    ]
    links = {(2, 1), (3, 1), (3, 2), (4, 1), (4, 2), (4, 3), (5, 4), (6, 5), (1, 6)}
    data = make_dataset(stored_posts=posts, stored_edges=make_edge_rows(links))
    assert collect_sorted(
        queries.topic_cascades(spark, data.folder).drop("adopted_at")
    ) == [
        ("rain", 4, 0, None, 4, 0, 1),
        ("tea", 1, 0, None, 1, 0, 6),
        ("tea", 2, 1, 1, 1, 1, 6),
        ("tea", 3, 1, 1, 1, 1, 6),
        ("tea", 4, 3, 2, 1, 2, 6),
        ("tea", 5, 1, 4, 1, 3, 6),
        ("tea", 6, 1, 5, 1, 4, 6),
        ("tea", 7, 0, None, 7, 0, 1),
    ]
