"""Tests for thread reconstruction from quoted text alone. All messages are synthetic."""

import random

from feedmill.llm.quotations import build_conversations, link_messages
from tests.llm.corpus import prose, with_conflicting_columns
from tests.support import make_df, collect_sorted, settings

MESSAGES_SCHEMA = "message_id string, sent_at bigint, role string, text string"
QUESTION = (
    "Does anyone know how to descale an old kettle? Mine has turned white inside."
)


def make_messages_df(spark, texts: dict):
    rows = [
        (message_id, sent_at, "user", text)
        for sent_at, (message_id, text) in enumerate(texts.items())
    ]
    return make_df(spark, MESSAGES_SCHEMA, rows[::-1]).repartition(3)


def get_message_parents(messages) -> dict:
    rows = link_messages(messages).collect()
    id_by_number = {row.number: row.message_id for row in rows}
    return {row.message_id: id_by_number.get(row.parent) for row in rows}


def test_splits_branching_thread_into_conversations_and_strips_quotes(spark):
    messages = make_messages_df(
        spark,
        {
            "ask": QUESTION,
            "other": "Something else entirely.\n\n    With an indented line.",
            "answer": "On Monday, Ann wrote:\r\n> Does anyone know how to\r\n> DESCALE an old kettle?"
            " Mine\r\n> has turned white inside.\r\n\r\nUse vinegar.",
            "aside": "First,\n\n> Mine has turned white inside.\n\nthat is only lime.",
            "thanks": f"It worked!\n\nBob wrote:\n> Ann wrote:\n>> {QUESTION}\n>\n> Use vinegar.",
        },
    )
    actual = [
        [(turn.message_id, turn.content) for turn in row.messages]
        for row in build_conversations(messages).orderBy("conversation_id").collect()
    ]
    assert actual == [
        [("ask", QUESTION), ("answer", "Use vinegar."), ("thanks", "It worked!")],
        [("other", "Something else entirely.\n\n    With an indented line.")],
        [("aside", "First,\n\nthat is only lime.")],
    ]


def test_parent_is_best_matching_earlier_source_message(spark):
    messages = make_messages_df(
        spark,
        {
            "early": f"> {QUESTION}\nA quote from the future.",
            "ask": QUESTION,
            "again": QUESTION,
            "short": "Yes.",
            "latest": f"> {QUESTION}\nOne.",
            "most": f"> Yes.\n\n> {QUESTION}\nTwo.",
            "shallow": f"> > {QUESTION}\n> Yes.\nThree.",
            "orphan": f"> > {QUESTION}\n> A reply that the archive has lost.\nFour.",
            "echo": "> Talking to myself.\nTalking to myself.",
            "tie": "> Two.\n\n> One.\nFive.",
        },
    )
    assert get_message_parents(messages) == {
        "early": None,
        "ask": None,
        "again": None,
        "short": None,
        "latest": "again",
        "most": "again",
        "shallow": "short",
        "orphan": "again",
        "echo": None,
        "tie": "most",
    }


def test_preserves_original_content_that_resembles_quotes(spark):
    original_texts = {
        "code": f"Try this:\n```\n>>> 1 + 2\n> {QUESTION}\n\n\n3\n```\nDone.",
        "book": "Plato wrote:\n> The beginning is the most important part.\n\nI agree.",
    }
    sentence = "I disagree with all of it, and here is what the manual writes:"
    messages = make_messages_df(
        spark,
        {
            "ask": QUESTION,
            **original_texts,
            "sentence": f"{sentence}\n> {QUESTION}\nSo there.",
            "both": f"Am 3. Mai 2020 um 10:00 schrieb Ann <a@example.com>:\n> {QUESTION}\n\n"
            + original_texts["book"],
        },
    )
    actual = {
        row.message_id: (row.content, row.parent)
        for row in link_messages(messages).collect()
    }
    assert actual == {
        "ask": (QUESTION, None),
        **{message_id: (text, None) for message_id, text in original_texts.items()},
        "sentence": (f"{sentence}\nSo there.", 2),
        "both": (original_texts["book"], 2),
    }


def test_random_reply_forest_matches_reference(spark):
    rng = random.Random(5)
    bodies = []
    texts = {}
    expected = []
    seen_parents = set()
    for number in range(1, 120):
        bodies.append([" ".join(prose(10 * number + n, 9)) + "." for n in range(3)])
        parent = rng.choice([None, *range(max(number - 6, 1), number)])
        lines, position = list(bodies[-1]), (number, 0)
        if parent:
            for quoted_line in rng.sample(bodies[parent - 1], rng.randint(1, 2)):
                lines.insert(
                    rng.randint(0, len(lines)),
                    "> " + quoted_line.replace(" ", "\n>", 1),
                )
            if parent not in seen_parents:
                position = expected[parent - 1][3], expected[parent - 1][4] + 1
        seen_parents.add(parent)
        texts[f"m{number}"] = "\n".join(lines)
        expected.append((number, "\n".join(bodies[-1]), parent, *position))
    assert (
        collect_sorted(
            link_messages(make_messages_df(spark, texts)).drop("message_id", "role")
        )
        == expected
    )


def test_resolves_heavily_quoted_passage_across_partitions(spark, huge):
    texts = {"ask": QUESTION} | {
        f"re{n}": f"> {QUESTION}\nAnswer {n}." for n in range(60)
    }
    with settings(spark, {"spark.sql.shuffle.partitions": "16"}):
        actual = get_message_parents(make_messages_df(spark, texts))
    assert actual == dict.fromkeys(texts, "ask") | {"ask": None}


def test_splits_long_thread_at_max_turns(spark):
    bodies = [" ".join(prose(n, 8)) for n in range(70)]
    texts = {f"m{n}": f"> {bodies[n - 1]}\n{bodies[n]}" for n in range(70)}
    parts = (
        build_conversations(make_messages_df(spark, texts), max_turns=32)
        .orderBy("part")
        .collect()
    )
    assert [(part.conversation_id, part.n_messages) for part in parts] == [
        (1, 32),
        (1, 32),
        (1, 6),
    ]
    # The first message's quote has no earlier source, so it is not stripped.
    assert [turn.content for part in parts for turn in part.messages] == [
        texts["m0"],
        *bodies[1:],
    ]


def test_handles_edge_case_rows(spark):
    long_text = "\n".join(prose(1, 50_000))
    rows = [
        (None, None, None, None),
        ("a", 1, "user", long_text),
        ("b", 1, None, ""),
        *[("c", 2, "user", "> " + long_text.replace("\n", "\n> "))] * 2,
    ]
    messages = with_conflicting_columns(
        make_df(spark, MESSAGES_SCHEMA, rows), "number", "row", "parent"
    )
    assert collect_sorted(link_messages(messages)) == [
        (1, None, None, "", None, 1, 0),
        (2, "a", "user", long_text, None, 2, 0),
        (3, "b", None, "", None, 3, 0),
        (4, "c", "user", "", 2, 2, 1),
        (5, "c", "user", "", 2, 5, 0),
    ]
    assert not build_conversations(messages.limit(0)).count()
