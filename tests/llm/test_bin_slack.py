"""Test that packing fills windows with optimal subsets and includes every token exactly once."""

import os
import random
import zlib
from collections import Counter, defaultdict
from itertools import product
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from feedmill.llm import queries, tokens
from feedmill.llm.bin_slack import (
    solve_subset_sum,
    pack_windows,
    build_padded_windows,
    plan,
)
from tests.llm.corpus import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    prose,
    with_conflicting_columns,
)
from tests.support import make_df, collect_sorted


@pytest.fixture(scope="module")
def definition() -> str:
    return Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json").read_text("utf-8")


def get_sequence_token_counts(packed_df) -> list[int]:
    """Return each sequence's token count, asserting that its pieces are contiguous and non-empty."""
    token_counts = Counter()
    for sequence_id, offset, length in collect_sorted(
        packed_df, "sequence_id", "offset", "length"
    ):
        assert offset == token_counts[sequence_id] and length > 0
        token_counts[sequence_id] += length
    return list(token_counts.values())


@given(
    st.dictionaries(st.integers(1, 40), st.integers(0, 7), max_size=4),
    st.integers(0, 90),
)
def test_subset_sum_matches_brute_force(counts_by_size, capacity):
    candidates = product(
        *[range(0, size * count + 1, size) for size, count in counts_by_size.items()]
    )
    solution = solve_subset_sum(counts_by_size, capacity)
    assert solution <= Counter(counts_by_size)
    assert sum(solution.elements()) == max(
        total for total in map(sum, candidates) if total <= capacity
    )


def test_plan_fills_windows_where_first_fit_decreasing_is_suboptimal():
    patterns, unpacked = plan(
        {5: 1000, 4: 2000, 3: 1000, 2: 2000}, capacity=10, max_slack=10
    )
    assert patterns == [
        ({5: 2}, 500),
        ({4: 1, 3: 2}, 500),
        ({4: 2, 2: 1}, 750),
        ({2: 5}, 250),
    ]
    assert not unpacked


def test_plan_for_trillions_of_pieces_is_compact_and_uses_each_once():
    rng = random.Random(1)
    histogram = {
        length: rng.randrange(10**12 // (length + 99)) for length in range(1, 1025)
    }
    patterns, piece_counts = plan(histogram, 1024, 8)
    for lengths, window_count in patterns:
        assert 1016 <= sum(lengths.elements()) <= 1024
        piece_counts.update(
            {length: count * window_count for length, count in lengths.items()}
        )
    assert piece_counts == histogram and len(patterns) < 4000


@pytest.mark.parametrize("max_slack", [0, 3, 64])
def test_documents_round_trip_through_packing(spark, definition, max_slack):
    texts = [
        *EDGE_CASE_TEXTS,
        *(" ".join(prose(seed, seed)) for seed in range(60)),
        *["a b " * 20] * 99,
    ]
    packed_df = pack_windows(
        tokens.byte_pieces(documents(spark, texts), 64), 64, max_slack
    )
    restored_ids = defaultdict(list)
    rows = packed_df.orderBy("doc_id", "start").collect()
    for row in rows:
        assert (row.start, row.length) == (
            len(restored_ids[row.doc_id]),
            len(row.ids) // 4,
        )
        assert row.ids_crc32 == zlib.crc32(row.ids)
        restored_ids[row.doc_id] += np.frombuffer(row.ids, "<u4").tolist()

    tokenizer = Tokenizer.from_str(definition)
    for doc_id, text in enumerate(texts):
        assert restored_ids[doc_id] == [
            *tokenizer.encode(text or "", add_special_tokens=False).ids,
            0,
        ]
    assert all(row.doc_tokens == len(restored_ids[row.doc_id]) for row in rows)
    token_counts = get_sequence_token_counts(packed_df)
    assert max(token_counts) == 64 and min(token_counts[:-1]) >= 64 - max_slack
    assert any(row.start % 64 for row in rows) == (max_slack < 64)


# Synthetic fragments covering the special cases of the tokenizer's pre-tokenization rule.
FRAGMENTS = [*" \t\n\r\v\x1c\x85\xa0  　'sdé漢1.😀", "ll", "<|endoftext|>", "word" * 9]


@settings(max_examples=300, deadline=None)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS)).map("".join), min_size=1, max_size=5)
)
def test_per_word_encoding_matches_full_text_encoding(definition, texts):
    encoder, texts = tokens._get_encoder(definition), [text.encode() for text in texts]
    assert all(map(np.array_equal, encoder.by_word(texts), encoder.whole(texts)))


def test_packing_handles_edge_cases(spark):
    docs_df = make_df(
        spark, DOCS_SCHEMA, [(None, None), (1, ""), (1, ""), (2, "a b c")]
    )
    pieces_df = tokens.byte_pieces(with_conflicting_columns(docs_df, "length"), 4)
    packed_df = pack_windows(
        with_conflicting_columns(pieces_df, "row", "number", "offset", "rank"), 4
    )
    assert collect_sorted(packed_df, "doc_id", "sequence_id", "offset", "rank") == [
        (1, 1, 1, "extra"),
        (1, 1, 2, "extra"),
        (2, 0, 0, "extra"),
        (None, 1, 0, "extra"),
    ]
    assert not pack_windows(
        pieces_df.withColumn("length", pieces_df["length"] + None)
    ).count()
    assert not pack_windows(tokens.byte_pieces(docs_df.limit(0), 4)).count()
    with pytest.raises(ValueError, match="1 pieces are longer than 3"):
        pack_windows(pieces_df, 3)


def test_sample_corpus_packs_into_minimum_windows_with_few_splits(spark, data_root):
    packed_df = queries.window_pieces(spark, data_root / "sf0.01")
    token_counts = get_sequence_token_counts(packed_df)
    assert max(token_counts) == 1024 and len(token_counts) == -(
        -sum(token_counts) // 1024
    )
    assert packed_df.filter("start % 1024 > 0").count() < 0.06 * len(token_counts)


def test_windows_are_padded_unless_length_is_a_power_of_two(spark):
    lengths = {1: 7, 2: 6, 3: 2, 4: 4}
    rows = [
        (doc_id, 0, size, np.full(size, doc_id, "<u4").tobytes())
        for doc_id, size in lengths.items()
    ]
    pieces_df = spark.createDataFrame(
        rows, "doc_id bigint, start bigint, length bigint, ids binary"
    )
    packed_df = with_conflicting_columns(
        pack_windows(pieces_df, 8, max_slack=8), "padding", "parts"
    )

    windows = (
        build_padded_windows(packed_df, 8, pad_id=70_000)
        .orderBy("sequence_id")
        .collect()
    )
    assert [
        (np.frombuffer(row.ids, "<u4").tolist(), row.lengths) for row in windows
    ] == [([1] * 7 + [70_000], [7]), ([2] * 6 + [3] * 2, [6, 2]), ([4] * 4, [4])]
    assert [row.padding for row in windows] == [1, 0, 0]
    assert not build_padded_windows(packed_df.limit(0)).count()
