"""Splitting a slice of texts into words, and hashing words and runs of words, all as arrays.

Hashes are 64 bits wide and stand for the words wherever these are counted or compared.
"""

import hashlib
from dataclasses import dataclass

import numpy as np

WHITE_SPACE = b" \t\n\v\f\r"
ASCII_NON_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())

# The type of a column of spans of word numbers, whose ends are excluded.
SPANS_TYPE = "array<struct<start: int, end: int>>"

_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)
_FIRST_MIXER = 0xBF58476D1CE4E5B9
_SECOND_MIXER = 0x94D049BB133111EB
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_LONG_WORD_BYTES = 32


@dataclass(frozen=True)
class Words:
    """The words of several texts. Those of text ``i`` are ``bounds[i]`` to ``bounds[i + 1]``.

    ``starts`` and ``ends`` are places in ``data``, where text ``i`` begins at ``origins[i]``.
    """

    data: bytes
    origins: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def hashes(self) -> np.ndarray:
        """One hash per word, reading eight bytes of all words at a time."""
        cells = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        lengths = self.ends - self.starts
        hashes = cells[self.starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
        hashes = chain_hashes(lengths.view(np.uint64), hashes)
        longer = np.flatnonzero(lengths > 8)
        for offset in range(8, _LONG_WORD_BYTES, 8):
            left = lengths[longer] - offset
            cell = (
                cells[self.starts[longer] + offset]
                & _LOW_BYTE_MASKS[np.minimum(left, 8)]
            )
            hashes[longer] = chain_hashes(hashes[longer], cell)
            longer = longer[left > 8]
        digests = (
            hashlib.blake2b(word, digest_size=8).digest()
            for word in self.spelled(longer)
        )
        hashes[longer] = np.frombuffer(b"".join(digests), "<u8")
        return hashes

    def spelled(self, chosen: np.ndarray) -> list[bytes]:
        """The bytes of the chosen words."""
        places = zip(self.starts[chosen].tolist(), self.ends[chosen].tolist())
        return [self.data[start:end] for start, end in places]

    def without(self, number: int, text: bytes, spans: list[tuple[int, int]]) -> bytes:
        """Text ``number`` with ordered spans of its words cut out; the separators around stay."""
        first = self.bounds[number]
        origin = self.origins[number]
        pieces, position = [], 0
        for start, end in spans:
            pieces.append(text[position : self.starts[first + start] - origin])
            position = self.ends[first + end - 1] - origin
        return b"".join([*pieces, text[position:]])


def split(
    texts: list[bytes], separators: bytes = WHITE_SPACE, lower: bool = False
) -> Words:
    """Split at the given bytes, which include the space; ``lower`` lower-cases A to Z."""
    table = bytes.maketrans(separators, b" " * len(separators))
    data = b" ".join([b"", *texts, b" " * 8]).translate(
        table.lower() if lower else table
    )
    in_word = np.frombuffer(data, np.uint8) != ord(" ")
    edges = np.flatnonzero(in_word[1:] != in_word[:-1])
    starts, ends = edges[0::2] + 1, edges[1::2] + 1
    origins = np.cumsum([1, *(len(text) + 1 for text in texts)])
    return Words(data, origins, starts, ends, np.searchsorted(starts, origins))


def chain_hashes(before: np.ndarray, after: np.ndarray) -> np.ndarray:
    """The hash of one value followed by another, scrambled as in the SplitMix64 generator."""
    mixed = before * _GOLDEN_RATIO + after
    mixed ^= mixed >> np.uint64(30)
    mixed *= np.uint64(_FIRST_MIXER)
    mixed ^= mixed >> np.uint64(27)
    mixed *= np.uint64(_SECOND_MIXER)
    mixed ^= mixed >> np.uint64(31)
    return mixed


def unchain_hashes(hashes: np.ndarray, before: np.ndarray) -> np.ndarray:
    """The values that were ``chained`` after ``before`` to give these hashes."""
    mixed = hashes ^ hashes >> np.uint64(31) ^ hashes >> np.uint64(62)
    mixed *= np.uint64(pow(_SECOND_MIXER, -1, 2**64))
    mixed ^= mixed >> np.uint64(27) ^ mixed >> np.uint64(54)
    mixed *= np.uint64(pow(_FIRST_MIXER, -1, 2**64))
    mixed ^= mixed >> np.uint64(30) ^ mixed >> np.uint64(60)
    return mixed - before * _GOLDEN_RATIO


def run_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """The hash of the ``length`` words from each word on, by joining ever longer runs.

    Runs that cross from one text into the next are included, and mean nothing.
    """
    covered = 1
    while covered < length:
        step = min(covered, length - covered)
        hashes = chain_hashes(hashes[:-step], hashes[step:])
        covered += step
    return hashes


def enumerate_groups(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For groups of the given sizes laid end to end: each element's group, and its place there."""
    groups = np.repeat(np.arange(len(counts)), counts)
    return groups, np.arange(len(groups)) - (np.cumsum(counts) - counts)[groups]


def find_sorted_indices(ordered: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """The place of each wanted value in a sorted array, or -1."""
    if not len(ordered):
        return np.full(len(wanted), -1)
    places = np.minimum(np.searchsorted(ordered, wanted), len(ordered) - 1)
    return np.where(ordered[places] == wanted, places, -1)


class HashIndex:
    """Finds many hashes among a fixed, sorted few, several times faster than a binary search."""

    def __init__(self, ordered: np.ndarray):
        self.ordered = ordered
        bits = len(ordered).bit_length() + 2
        self._shift = np.uint64(64 - bits)
        slots = (ordered >> self._shift).view(np.int64)
        self._first = np.searchsorted(slots, np.arange(1 << bits)).astype(np.int32)
        self._padded = np.append(ordered, ~np.uint64(0))

    def places(self, wanted: np.ndarray) -> np.ndarray:
        """The place of each wanted hash, or -1. Its leading bits tell where to start looking."""
        places = self._first[(wanted >> self._shift).view(np.int64)].astype(np.int64)
        behind = np.flatnonzero(self._padded[places] < wanted)
        while len(behind):
            places[behind] += 1
            behind = behind[self._padded[places[behind]] < wanted[behind]]
        places[(self._padded[places] != wanted) | (places == len(self.ordered))] = -1
        return places


def merge_spans(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The fewest ordered spans that cover the same places. Ends are excluded."""
    joined: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if joined and start <= joined[-1][1]:
            joined[-1] = joined[-1][0], max(end, joined[-1][1])
        else:
            joined.append((start, end))
    return joined
