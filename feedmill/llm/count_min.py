"""A count-min sketch (Cormode and Muthukrishnan, 2005) for identifying digests that occur once.

Each digest increments one counter per row, and its estimate is the minimum of those counters. The
sketch never underestimates, so an estimate of one guarantees uniqueness. Counters saturate at two,
since higher counts are not needed.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from feedmill.llm.tasks import as_bytes, prepare_session, flat_map_groups

SKETCH_DEPTH = 3
COUNTERS_PER_DIGEST = 8

# Caps the sketch sent to each executor at 48 MB. An overloaded sketch has more collisions, so it
# identifies fewer unique digests.
MAX_WIDTH = 1 << 27

# Each task buffers DIGEST_BATCH_SIZE digests before emitting their counters, partitioned into
# strips of 2 ** STRIP_BITS counters.
DIGEST_BATCH_SIZE = 1 << 20
STRIP_BITS = 16


@dataclass(frozen=True)
class CountMin:
    """``SKETCH_DEPTH`` rows of ``width`` counters, each stored as a bit set if it reached two."""

    width: int
    reached_two: np.ndarray

    @classmethod
    def of(cls, digests: DataFrame, num_digests: int) -> "CountMin":
        """Build a sketch from ``num_digests`` rows whose two columns are the halves of a digest."""
        width = min(COUNTERS_PER_DIGEST * num_digests + 1, MAX_WIDTH)
        prepare_session(digests.sparkSession)
        strips_df = digests.mapInArrow(
            lambda batches: _build_partial_sketch(batches, width),
            "strip bigint, counters binary",
        )
        merged_df = flat_map_groups(
            strips_df.groupBy("strip"), _merge_strip, "strip bigint, bits binary"
        )
        bits = np.zeros(
            ((SKETCH_DEPTH * width >> STRIP_BITS) + 1, 1 << STRIP_BITS - 3), np.uint8
        )
        for batch in merged_df.toArrow().to_batches():
            for strip, bitmap in zip(
                batch["strip"].to_pylist(), as_bytes(batch["bits"])
            ):
                bits[strip] = np.frombuffer(bitmap, np.uint8)
        return cls(width, bits.ravel())

    def estimates(self, high: np.ndarray, low: np.ndarray) -> np.ndarray:
        """For digests already added to the sketch, return 1 if definitely unique, otherwise 2."""
        indices = _compute_counter_indices(high, low, self.width)
        return 1 + (
            self.reached_two[indices >> 3] >> (indices & 7).astype(np.uint8) & 1
        ).min(axis=0)


def _compute_counter_indices(
    high: np.ndarray, low: np.ndarray, width: int
) -> np.ndarray:
    rows = np.arange(SKETCH_DEPTH, dtype=np.uint64)[:, None]
    columns = (high.view(np.uint64) + rows * low.view(np.uint64)) % np.uint64(width)
    return (rows * np.uint64(width) + columns).view(np.int64)


def _build_partial_sketch(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    """Yield a task's sparse partial sketch as strips listing each counter index once or twice."""
    buffer, num_buffered = [], 0
    for batch in batches:
        buffer.append(
            _compute_counter_indices(
                *(col.to_numpy() for col in batch.columns), width
            ).ravel()
        )
        num_buffered += len(batch)
        if num_buffered >= DIGEST_BATCH_SIZE:
            yield _encode_strips(np.concatenate(buffer))
            buffer, num_buffered = [], 0
    if num_buffered:
        yield _encode_strips(np.concatenate(buffer))


def _encode_strips(indices: np.ndarray) -> pa.RecordBatch:
    indices, counts = np.unique(indices, return_counts=True)
    indices = np.repeat(indices, np.minimum(counts, 2))
    strips, starts = np.unique(indices >> STRIP_BITS, return_index=True)
    payloads = [
        chunk.tobytes() for chunk in np.split(indices.astype("<u2"), starts[1:])
    ]
    return pa.record_batch(
        {"strip": strips, "counters": pa.array(payloads, pa.binary())}
    )


def _merge_strip(strip: pa.Table) -> list:
    counters = np.zeros(1 << STRIP_BITS, np.int64)
    for payload in as_bytes(strip["counters"]):
        np.add.at(counters, np.frombuffer(payload, "<u2"), 1)
    return [
        strip["strip"][:1],
        [np.packbits(counters > 1, bitorder="little").tobytes()],
    ]
