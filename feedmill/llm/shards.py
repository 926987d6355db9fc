"""Sums and lookups by 64-bit hash, for key sets too large to shuffle as individual rows.

Each *block* of work sends one *cell* to each *shard* (a hash range). A cell packs the block's
distinct keys in that range and their value columns into one binary value. The shard may respond
with a cell of columns in the same key order. Each key is therefore sent once per block regardless
of its frequency, which avoids hot shards.
"""

import struct
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from feedmill.llm.tasks import as_bytes

CELL_SCHEMA = "shard bigint, block bigint, data binary"

_HEADER = struct.Struct("<IB")


def pack_columns(*columns: np.ndarray) -> bytes:
    """Pack columns of 64-bit values, each at the smallest byte width that fits its maximum.

    Widths under 8 are stored as byte planes, least significant first, so that zeros compress well.
    """
    parts = []
    for column in columns:
        values = np.ascontiguousarray(column).view("<u8")
        width = -(-int(values.max(initial=0)).bit_length() // 8)
        planes = (
            values if width == 8 else values.view(np.uint8).reshape(-1, 8)[:, :width].T
        )
        parts += [
            _HEADER.pack(len(values), width),
            np.ascontiguousarray(planes).tobytes(),
        ]
    return b"".join(parts)


def unpacked(data: bytes) -> Iterator[np.ndarray]:
    """Yield the columns encoded by ``pack_columns``, reinterpreted as signed 64-bit integers."""
    offset = 0
    while offset < len(data):
        count, width = _HEADER.unpack_from(data, offset)
        planes = np.frombuffer(data, np.uint8, count * width, offset + _HEADER.size)
        offset += _HEADER.size + len(planes)
        if width == 8:
            yield planes.copy().view("<i8")
            continue
        values = np.zeros((count, 8), np.uint8)
        for byte_idx, plane in enumerate(planes.reshape(width, count)):
            values[:, byte_idx] = plane
        yield values.view("<i8").ravel()


def pack_with_delta_keys(keys: np.ndarray, *columns: np.ndarray) -> bytes:
    """Pack keys and columns with ``pack_columns``, delta-encoding the sorted keys."""
    return pack_columns(keys[:1], np.diff(keys), *columns)


def unpacked_by_key(data: bytes) -> list[np.ndarray]:
    """Decode the keys and columns encoded by ``pack_with_delta_keys``."""
    first_key, deltas, *columns = unpacked(data)
    return [np.concatenate([first_key, deltas]).view(np.uint64).cumsum(), *columns]


def unpack_cells(cells: pa.Table) -> list[np.ndarray]:
    """Decode one or more cells and concatenate their keys and columns."""
    return [*map(np.concatenate, zip(*map(unpacked_by_key, as_bytes(cells["data"]))))]


def build_response_cells(cells: pa.Table, *columns: np.ndarray) -> list:
    """Split columns aligned with the keys from ``unpack_cells`` into a response cell per block."""
    sizes = [sum(_counts(cell.as_buffer(), 2)) for cell in cells["data"]]
    parts = zip(*[np.split(column, np.cumsum(sizes)[:-1]) for column in columns])
    return [
        cells["shard"].to_pylist(),
        cells["block"].to_pylist(),
        [pack_columns(*part) for part in parts],
    ]


def answered(cells: pa.Table) -> list[np.ndarray]:
    """Decode a block's cells from ``build_response_cells`` into columns in sorted key order."""
    return [
        *map(
            np.concatenate,
            zip(*map(unpacked, as_bytes(cells.sort_by("shard")["data"]))),
        )
    ]


def _counts(data: pa.Buffer, num_columns: int) -> Iterator[int]:
    offset = 0
    for _ in range(num_columns):
        count, width = _HEADER.unpack_from(data, offset)
        offset += _HEADER.size + count * width
        yield count


@dataclass(frozen=True)
class Sharding:
    """A partitioning scheme that uses a key's top ``bits`` bits as its shard id."""

    bits: int

    def cells(self, block_id: int, keys: np.ndarray, *columns: np.ndarray) -> list:
        """Split sorted, distinct keys into per-shard cells, returned as ``CELL_SCHEMA`` columns."""
        shard_ids = (keys >> np.uint64(64 - self.bits)).view(np.int64)
        starts = np.flatnonzero(np.diff(shard_ids, prepend=-1))
        parts = [slice(*bounds) for bounds in zip(starts, [*starts[1:], len(keys)])]
        data = [
            pack_with_delta_keys(keys[part], *[column[part] for column in columns])
            for part in parts
        ]
        return [shard_ids[starts], [block_id] * len(data), data]


class HashGrouping:
    """A grouping of equal hashes, with the sorted distinct values as ``keys``."""

    def __init__(self, hashes: np.ndarray):
        # Sorting values is much faster than argsort, so pack each index into the low bits.
        index_mask = np.uint64((1 << len(hashes).bit_length()) - 1)
        indexed_hashes = hashes & ~index_mask | np.arange(len(hashes), dtype=np.uint64)
        indexed_hashes.sort()
        order = (indexed_hashes & index_mask).view(np.int64)
        sorted_hashes = hashes[order]
        if (sorted_hashes[1:] < sorted_hashes[:-1]).any():
            order = order[np.argsort(sorted_hashes, kind="stable")]
            sorted_hashes = hashes[order]
        self._order = order
        self._is_first = np.ones(len(order), bool)
        self._is_first[1:] = sorted_hashes[1:] != sorted_hashes[:-1]
        self._firsts = np.flatnonzero(self._is_first)
        self.keys = sorted_hashes[self._firsts]

    def counts(self) -> np.ndarray:
        """Return the number of occurrences of each key."""
        return np.diff(self._firsts, append=len(self._order))

    def sums(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values``, which are aligned with the input hashes, by key."""
        return np.add.reduceat(values[self._order], self._firsts)

    def examples(self) -> np.ndarray:
        """Return one representative input index for each key."""
        return self._order[self._firsts]

    def numbers(self) -> np.ndarray:
        """Return the index into ``keys`` of each input hash."""
        inverse_idx = np.empty(len(self._order), np.int32)
        inverse_idx[self._order] = np.cumsum(self._is_first, dtype=np.int32) - 1
        return inverse_idx


@dataclass(frozen=True)
class BitFilter:
    """A bitmap membership filter indexed by the top ``width`` bits of a hash."""

    bits: np.ndarray
    width: int

    def passes(self, hashes: np.ndarray) -> np.ndarray:
        """Test each hash for membership. False positives are possible; false negatives are not."""
        slots = (hashes >> np.uint64(64 - self.width)).view(np.int64)
        return (self.bits[slots >> 3] >> (slots & 7).astype(np.uint8) & 1).view(bool)
