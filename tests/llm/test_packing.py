"""Tests that sequence packing preserves token IDs, respects capacities and wastes little space."""

import math
import os
import random
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from feedmill.llm import tokens
from feedmill.llm.packing import (
    FIT_HEURISTICS,
    SequenceCapacity,
    pack_best_fit,
    pack,
    build_sequences,
)
from tests.llm.corpus import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    prose,
    with_conflicting_columns,
)
from tests.support import make_df, collect_sorted

PIECES_SCHEMA = "doc_id bigint, piece int, length bigint"
TEXTS = [
    *EDGE_CASE_TEXTS,
    "It's ~ a ~~ Test~, isn't it? é ́e ΟΔΟΣ İ 2024",
    "before<|endoftext|>after <|startoftext|>   \x1c \x85",
    " ".join(prose(1, 30_000, vocabulary=3000)),
]


def get_tokenizer_path(filename: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], filename)


def get_packed_lengths(packed) -> list[list[int]]:
    """Return the piece lengths in each sequence, asserting that the pieces are contiguous."""
    bins = defaultdict(list)
    for sequence_id, offset, length in collect_sorted(
        packed.fillna(0), "sequence_id", "offset", "length"
    ):
        assert offset == sum(bins[sequence_id])
        bins[sequence_id].append(length)
    return list(bins.values())


@pytest.mark.parametrize(
    "name, by_word", [("word_bpe_49k.json", True), ("byte_bpe_50k.json", False)]
)
def test_token_ids_round_trip_through_packing(spark, name, by_word):
    pieces = tokens.pieces(
        documents(spark, TEXTS), get_tokenizer_path(name), 1, 512, by_word
    )
    packed = pack(pieces, SequenceCapacity(512))
    token_ids = {
        row.sequence_id: np.frombuffer(row.ids, "<u4")
        for row in build_sequences(packed).collect()
    }
    restored = defaultdict(list)
    for row in packed.orderBy("doc_id", "piece").collect():
        assert row.start == len(restored[row.doc_id]) == 512 * row.piece
        restored[row.doc_id] += token_ids[row.sequence_id][row.offset :][
            : row.length
        ].tolist()

    tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    assert max(map(len, token_ids.values())) == 512
    for doc_id, text in enumerate(TEXTS):
        assert restored[doc_id] == [
            *tokenizer.encode(text or "", add_special_tokens=False).ids,
            1,
        ]


def test_word_cache_eviction_preserves_token_ids(monkeypatch):
    monkeypatch.setattr(tokens, "REMEMBERED_IDS", 50)
    with open(
        get_tokenizer_path("word_bpe_49k.json"), encoding="utf-8"
    ) as tokenizer_file:
        encoder = tokens._Encoder(tokenizer_file.read())
    for seed in range(6):
        texts = [
            " ".join(prose(seed + n, 4**seed, vocabulary=99)).encode() for n in range(3)
        ]
        assert all(map(np.array_equal, encoder.by_word(texts), encoder.whole(texts)))


@pytest.mark.parametrize("rule", FIT_HEURISTICS)
@pytest.mark.parametrize(
    "capacity",
    [
        SequenceCapacity(1000),
        SequenceCapacity(1000, documents=3),
        SequenceCapacity(1000, attention=360_000),
    ],
)
def test_packing_respects_capacities_and_is_near_optimal(spark, capacity, rule):
    rng = random.Random(3)
    lengths = [min(int(rng.expovariate(1 / 250)) + 1, 600) for _ in range(3000)]
    pieces = make_df(
        spark,
        PIECES_SCHEMA,
        [(doc_id, 0, length) for doc_id, length in enumerate(lengths)],
    )
    bins = get_packed_lengths(pack(pieces, capacity, rule, shard_pieces=1000))

    def compute_demand(piece_lengths):
        return np.array(
            [
                sum(piece_lengths),
                len(piece_lengths),
                sum(length**2 for length in piece_lengths),
            ]
        )

    assert sorted(sum(bins, [])) == sorted(lengths)
    assert all(
        (compute_demand(bin_lengths) <= capacity.vector()).all() for bin_lengths in bins
    )
    slack = 1.01 if capacity == SequenceCapacity(1000) else 1.15
    # A piece that exhausts any capacity needs its own bin, so the lower bound counts it separately.
    shareable = [
        length
        for length in lengths
        if (compute_demand([length]) < capacity.vector()).all()
    ]
    min_bins = (
        len(lengths)
        - len(shareable)
        + math.ceil((compute_demand(shareable) / capacity.vector()).max())
    )
    assert len(bins) <= slack * min_bins


def test_heuristics_select_best_open_bin_and_break_ties_by_index():
    lengths = np.array([7, 7, 6, 3])
    assert pack_best_fit(lengths, SequenceCapacity(10), "residual_norm")[
        0
    ].tolist() == [0, 1, 2, 0]
    assert pack_best_fit(lengths, SequenceCapacity(10), "dot_product")[0].tolist() == [
        0,
        1,
        2,
        2,
    ]


def test_handles_edge_case_pieces(spark):
    rows = [(1, 0, 5), (1, 0, 5), (None, None, 9), (2, 0, None), (3, 0, 25)]
    pieces = with_conflicting_columns(
        make_df(spark, PIECES_SCHEMA, rows), "row", "number", "offset", "rank"
    )
    packed = pack(pieces, SequenceCapacity(10))
    assert sorted(map(sum, get_packed_lengths(packed))) == [9, 10, 25]
    assert collect_sorted(packed, "rank") == [("extra",)] * 5
    assert not pack(pieces.limit(0)).count()


def test_handles_edge_case_documents(spark):
    docs = with_conflicting_columns(
        make_df(spark, DOCS_SCHEMA, [(None, None), (1, ""), (1, "")]), "length"
    )
    assert collect_sorted(tokens.word_pieces(docs, 8), "doc_id", "length") == [
        (1, 1),
        (1, 1),
        (None, 1),
    ]
    assert not tokens.word_pieces(docs.limit(0), 8).count()


@pytest.mark.parametrize("rule", FIT_HEURISTICS)
def test_bin_assignments_match_reference(rule):
    """Use power-of-two limits so that rounding errors cannot affect bin selection."""
    limits = (128, 4, 8192)
    lengths = sorted(random.Random(1).choices(range(140), k=300))[::-1]
    demands = [(length, 1, length**2) for length in lengths]
    weights = [
        sum(dim_demands) / limit**3 for dim_demands, limit in zip(zip(*demands), limits)
    ]

    def score_bin(residual, demand) -> float:
        terms = zip(residual, demand, weights)
        if rule == "dot_product":
            return -sum(
                available * required * weight for available, required, weight in terms
            )
        return sum(
            (available - required) ** 2 * weight
            for available, required, weight in terms
        )

    bins, expected = [], []
    for demand in demands:
        feasible_bins = [
            n
            for n, residual in enumerate(bins)
            if all(map(int.__ge__, residual, demand))
        ]
        best_bin = min(
            feasible_bins, key=lambda n: score_bin(bins[n], demand), default=len(bins)
        )
        bins += [limits] * (best_bin == len(bins))
        expected.append((best_bin, limits[0] - bins[best_bin][0]))
        bins[best_bin] = tuple(map(int.__sub__, bins[best_bin], demand))
    assert (
        list(zip(*pack_best_fit(np.array(lengths), SequenceCapacity(*limits), rule)))
        == expected
    )
