"""Tests that the prefix trie matches a pure Python reference. All turns are synthetic."""

import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest

from feedmill.llm import count_min
from feedmill.llm.prefix_trie import build_prefix_trie
from tests.llm.corpus import with_conflicting_columns
from tests.support import assert_same_rows, make_df, collect_sorted

TURNS_SCHEMA = "conv_id bigint, turn int, role string, text string"


def group_turns_by_conversation(rows) -> dict[int, tuple]:
    turns_by_id = defaultdict(list)
    for conv_id, turn, role, text in rows:
        if conv_id is not None:
            turns_by_id[conv_id].append(
                (turn is not None, turn or 0, role or "", text or "")
            )
    return {
        conv_id: tuple(turn[2:] for turn in sorted(turns))
        for conv_id, turns in turns_by_id.items()
    }


def reference_trie_nodes(conversations: dict[int, tuple]) -> list[tuple]:
    members = defaultdict(list)
    children = defaultdict(set)
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(conv_id)
            if depth:
                children[turns[: depth - 1]].add(turns[:depth])

    def get_subtree(node):
        return [
            node,
            *(
                descendant
                for child in children[node]
                for descendant in get_subtree(child)
            ),
        ]

    def build_row(node):
        terminal_ids = ",".join(
            str(conv_id) for conv_id in members[node] if conversations[conv_id] == node
        )
        return (
            members[node][0],
            len(node),
            members[node[:-1]][0] if node else None,
            len(members[node]),
            len(children[node]),
            sum(not children[descendant] for descendant in get_subtree(node)),
            sum(
                (len(members[descendant]) - 1) * len(descendant[-1][1])
                for descendant in get_subtree(node)
                if descendant
            ),
            hashlib.sha256(terminal_ids.encode()).hexdigest(),
        )

    return [build_row(node) for node in members]


def generate_branching_turns() -> list[tuple]:
    """Generate low-cardinality turns to force shared prefixes, plus long, similar conversations."""
    rng = random.Random(7)
    texts = ["hello", "hello", "hello", "云🎈", "", None]
    rows = [
        (
            conv_id,
            rng.choice([turn, turn, None]),
            rng.choice(["user", None]),
            rng.choice(texts),
        )
        for conv_id in range(-20, 300)
        for turn in range(rng.randrange(9))
    ]
    for conv_id, length, branch_depth in [
        (400, 60, 60),
        (401, 60, 60),
        (402, 70, 33),
        (403, 21, 60),
    ]:
        rows += [
            (conv_id, 3 * n, "bot", f"{n}{conv_id * (n >= branch_depth)}")
            for n in range(length)
        ]
    long_text_rows = [(n, 0, "", "y" * 99_000) for n in (7, 999)]
    return [*rows, *rows[:30], (None, 0, "user", "x"), *long_text_rows]


def test_small_trie_matches_hand_computed_nodes(spark):
    conversations = {
        10: ["hi", "yes"],
        9: ["hi", "yes"],
        3: ["hi", "no", "why"],
        5: ["bye"],
    }
    rows = [
        (conv_id, n, "user", text)
        for conv_id, texts in conversations.items()
        for n, text in enumerate(texts)
    ]
    trie = build_prefix_trie(
        make_df(spark, TURNS_SCHEMA, rows), make_df(spark, "conv_id int", [(4,), (5,)])
    )
    assert collect_sorted(trie.nodes()) == [
        (3, 0, None, 5, 2, 3, 7, 1),
        (3, 1, 3, 3, 2, 2, 7, 0),
        (3, 2, 3, 1, 1, 1, 0, 0),
        (3, 3, 3, 1, 0, 1, 0, 1),
        (5, 1, 3, 1, 0, 1, 0, 1),
        (9, 2, 3, 2, 0, 1, 3, 2),
    ]
    assert collect_sorted(trie.endings) == [(3, 0, 4), (9, 2, 9), (9, 2, 10)]


@pytest.mark.parametrize("width", [count_min.MAX_WIDTH, 700])
def test_nodes_match_reference_regardless_of_sketch_width(
    spark, huge, monkeypatch, width
):
    monkeypatch.setattr(count_min, "MAX_WIDTH", width)
    rows = generate_branching_turns()
    turns = with_conflicting_columns(
        make_df(spark, TURNS_SCHEMA, rows), "depth", "length", "owner", "_slice"
    )
    nodes = build_prefix_trie(turns).fingerprinted().drop("n_ends")
    assert_same_rows(
        nodes.collect(), reference_trie_nodes(group_turns_by_conversation(rows))
    )


def test_count_min_detects_most_singletons_and_never_misses_duplicates(spark):
    digests = spark.range(60_000).selectExpr(
        "xxhash64(id % 50000)", "xxhash64(id % 50000, 1)"
    )
    sketch = count_min.CountMin.of(digests.toDF("high", "low"), 60_000)
    estimates = sketch.estimates(*map(np.asarray, digests.toArrow().columns))
    assert (estimates[:10_000] == 2).all() and (
        estimates[10_000:50_000] == 1
    ).mean() > 0.99


def test_empty_tables(spark):
    empty_df = make_df(spark, TURNS_SCHEMA, [])
    assert not build_prefix_trie(empty_df).fingerprinted().count()
    root_only_trie = build_prefix_trie(
        empty_df, make_df(spark, "conv_id int", [(2,), (1,), (2,), (None,)])
    )
    assert collect_sorted(
        root_only_trie.fingerprinted().drop("n_ends")
    ) == reference_trie_nodes({1: (), 2: ()})


def test_conversations_round_trip_and_root_reports_saved_tokens(spark):
    rows = generate_branching_turns()
    turns = make_df(spark, TURNS_SCHEMA, rows)
    trie = build_prefix_trie(turns, make_df(spark, "conv_id int", [(5000,)]))
    nodes = {
        (node.conv_id, node.depth): node for node in trie.with_texts(turns).collect()
    }

    def get_path(conv_id: int, depth: int) -> tuple:
        node = nodes[conv_id, depth]
        return (
            (*get_path(node.parent_conv_id, depth - 1), (node.role, node.text))
            if depth
            else ()
        )

    restored = [
        (conv_id, get_path(*node_key))
        for *node_key, conv_id in trie.last_nodes().collect()
    ]
    assert sorted(restored) == sorted(
        {**group_turns_by_conversation(rows), 5000: ()}.items()
    )
    (root,) = (node for node in nodes.values() if node.text is None)
    input_length = sum(
        len(text) for _, conversation in restored for _, text in conversation
    )
    assert (
        input_length - sum(len(node.text or "") for node in nodes.values())
        == root.saved_tokens
    )
