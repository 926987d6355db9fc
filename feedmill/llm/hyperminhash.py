"""Shingle sets and their HyperMinHash sketches (Yu and Weber, 2017).

The leading bits of a shingle's hash select a bucket. Each bucket's 16-bit register stores its
minimum hash in floating-point form: the leading-zero count, then the next bits as a mantissa.
"""

import math
from dataclasses import dataclass
from functools import cache

import numpy as np

from feedmill.llm import words as lexer

BUCKET_BITS = 8
MANTISSA_BITS = 10
BUCKETS = 1 << BUCKET_BITS

_VALUE_BITS = 52
_PROBES = 24


@dataclass(frozen=True)
class HashSets:
    """Sets of hashes, each sorted; set ``i`` is ``values[bounds[i]:bounds[i + 1]]``."""

    values: np.ndarray
    bounds: np.ndarray

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.bounds)

    def __getitem__(self, index: int) -> np.ndarray:
        return self.values[self.bounds[index] : self.bounds[index + 1]]

    def shared(self, index: int, other_indices: np.ndarray) -> np.ndarray:
        """Return the intersection size of set ``index`` with each set in ``other_indices``."""
        other_sets = [self[other] for other in other_indices]
        is_shared = (
            lexer.find_sorted_indices(self[index], np.concatenate(other_sets)) >= 0
        )
        return np.add.reduceat(
            is_shared, np.cumsum([0, *map(len, other_sets[:-1])]), dtype=np.int64
        )


def shingle_sets(texts: list[bytes], size: int) -> HashSets:
    """Hash each text's distinct lower-cased ``size``-word shingles; a shorter text is one shingle."""
    words = lexer.split(texts, lower=True)
    word_hashes = words.hashes()
    shingle_hashes = lexer.run_hashes(word_hashes, size)
    sets = [
        (
            np.sort(shingle_hashes[start : end - size + 1])
            if end - start >= size
            else lexer.run_hashes(word_hashes[start:end], end - start)
        )
        for start, end in zip(words.bounds[:-1].tolist(), words.bounds[1:].tolist())
    ]
    values = np.concatenate(sets)
    bounds = np.cumsum([0, *map(len, sets)])
    is_new = np.ones(len(values) + 1, bool)
    is_new[1:-1] = values[1:] != values[:-1]
    is_new[bounds] = True
    return HashSets(values[is_new[:-1]], np.cumsum(is_new)[bounds] - 1)


def compute_registers(sets: HashSets) -> np.ndarray:
    """Compute one row of registers per set; 0 marks an empty bucket."""
    buckets = (sets.values >> np.uint64(64 - BUCKET_BITS)).view(np.int64)
    register_indices = (
        np.repeat(np.arange(len(sets.sizes)) * BUCKETS, sets.sizes) + buckets
    )
    min_indices = np.flatnonzero(np.diff(register_indices, prepend=-1))
    values = (
        sets.values[min_indices]
        << np.uint64(BUCKET_BITS)
        >> np.uint64(64 - _VALUE_BITS)
    )
    fraction, exponent = np.frexp(np.maximum(values, 1).astype(float))
    mantissa = ((2 * fraction - 1) * (1 << MANTISSA_BITS)).astype(np.int64)
    sketches = np.zeros((len(sets.sizes), BUCKETS), np.uint16)
    sketches.flat[register_indices[min_indices]] = (
        _VALUE_BITS - exponent + 1
    ) << MANTISSA_BITS | mantissa
    return sketches


def estimate_jaccard(
    sketch: np.ndarray, other_sketches: np.ndarray, size: int, other_sizes: np.ndarray
) -> np.ndarray:
    """Estimate Jaccard similarity as the fraction of occupied buckets that match, less collisions.

    The expected collision rate is the paper's closed form for large sets, which peaks at equal sizes.
    """
    num_matching = np.count_nonzero((other_sketches == sketch) & (sketch > 0), axis=1)
    num_occupied = np.maximum(np.count_nonzero(other_sketches | sketch, axis=1), 1)
    collision_rate = (
        0.169919487
        / (1 << MANTISSA_BITS)
        * 4
        * size
        * other_sizes
        / (size + other_sizes) ** 2.0
    )
    return (num_matching / num_occupied - collision_rate) / (1 - collision_rate)


def error_margin(similarity: float) -> float:
    """Return six standard errors of the Jaccard estimate plus one bucket's contribution."""
    return 6 * math.sqrt(similarity * (1 - similarity) / BUCKETS) + 1 / BUCKETS


def band_width(similarity: float, miss_rate: float) -> int:
    """Return the widest LSH band whose false negative rate at ``similarity`` is at most ``miss_rate``."""
    widths = range(1, BUCKETS + 1)
    valid_widths = [
        width
        for width in widths
        if (1 - similarity**width) ** (BUCKETS // width) <= miss_rate
    ]
    return max(valid_widths, default=1)


def compute_band_keys(sketches: np.ndarray, width: int) -> np.ndarray:
    """Compute one hash per LSH band of ``width`` registers. Sketches must be non-empty."""
    source_buckets = _densify(sketches > 0)
    densified = (
        np.take_along_axis(sketches, source_buckets, axis=1) | source_buckets << 16
    )
    num_bands = BUCKETS // width
    keys = np.tile(np.arange(num_bands, dtype=np.uint64), (len(sketches), 1))
    for row in range(width):
        keys = lexer.chain_hashes(
            keys, densified[:, row * num_bands : (row + 1) * num_bands].view(np.uint64)
        )
    return keys.view(np.int64)


def _densify(is_occupied: np.ndarray) -> np.ndarray:
    """Map each bucket to the first occupied one in its fixed random probe order (Shrivastava, 2017).

    Short texts leave most buckets empty and would otherwise all collide on those buckets.
    """
    order, ranks = _build_probe_order()
    source_buckets = np.tile(np.arange(BUCKETS), (len(is_occupied), 1))
    rows, buckets = np.nonzero(~is_occupied)
    for probe in order.T[1:_PROBES]:
        found = is_occupied[rows, probe[buckets]]
        source_buckets[rows[found], buckets[found]] = probe[buckets[found]]
        rows, buckets = rows[~found], buckets[~found]
    for row in np.unique(rows):
        occupied_buckets = np.flatnonzero(is_occupied[row])
        source_buckets[row] = occupied_buckets[
            ranks[:, occupied_buckets].argmin(axis=1)
        ]
    return source_buckets


@cache
def _build_probe_order() -> tuple[np.ndarray, np.ndarray]:
    bucket_ids = np.arange(1, BUCKETS + 1, dtype=np.uint64)
    sort_keys = lexer.chain_hashes(bucket_ids[:, None], bucket_ids[None])
    np.fill_diagonal(sort_keys, 0)
    order = sort_keys.argsort(axis=1)
    return order, order.argsort(axis=1)
