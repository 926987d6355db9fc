"""Minimum bin slack packing (Gupta and Ho, 1999), planned from a histogram of piece lengths.

Each window takes the longest remaining piece, then the multiset of remaining lengths that comes
closest to filling it. A pattern repeats while enough pieces of its lengths remain, so the plan's
size depends on window capacity rather than corpus size. Each piece is assigned a position in the
plan by its rank among pieces of the same length.
"""

from collections import Counter
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedmill.llm.packing import build_sequences
from feedmill.llm.tables import staged
from feedmill.operators.ordering import numbered

_PLACEMENT_COLUMNS = ("ids_crc32", "sequence_id", "offset")


class PackingPattern(NamedTuple):
    """The piece count per length in one window, and the number of windows using this pattern."""

    lengths: Counter
    windows: int


class _Run(NamedTuple):
    """Equal-length pieces of consecutive rank, placed ``per_window`` from a token position."""

    length: int
    first_rank: int
    pieces: int
    per_window: int
    first_position: int


def pack_windows(
    pieces: DataFrame, capacity: int = 1024, max_slack: int = 8
) -> DataFrame:
    """Add each piece's ``sequence_id``, ``offset`` in that sequence, and ``ids_crc32`` checksum.

    ``pieces`` is the output of ``tokens.pieces``, with none longer than ``capacity``. Pieces that
    cannot be combined to fill a window to within ``max_slack`` tokens are concatenated instead and
    split at window boundaries. Only the last sequence can therefore have more padding than that.
    Setting ``max_slack`` to ``capacity`` disables splitting.

    Rows with no token IDs are dropped. All others are placed, including duplicates and rows with a
    null ``doc_id``; ties in length are ordered by ``doc_id`` and ``start``. Other columns are
    preserved unless they share a name with an added column. Empty input produces empty output.
    """
    non_empty_df = pieces.drop(*_PLACEMENT_COLUMNS).filter("length > 0")
    df = non_empty_df.select(
        F.struct("*").alias("row"), F.crc32("ids").alias("ids_crc32")
    )
    df = staged(
        df.withColumn("number", F.monotonically_increasing_id()), "window-pieces"
    )
    lengths_df = df.select(
        "row.length", "row.doc_id", "row.start", "ids_crc32", "number"
    )
    histogram = dict(
        lengths_df.groupBy(F.least("length", F.lit(capacity + 1))).count().collect()
    )
    if capacity + 1 in histogram:
        raise ValueError(
            f"{histogram[capacity + 1]} pieces are longer than {capacity} tokens"
        )

    patterns, unpacked = plan(histogram, capacity, max_slack)
    schema = pa.schema([(name, pa.int64()) for name in _Run._fields])
    runs = pa.Table.from_pylist(
        [run._asdict() for run in _runs(patterns, unpacked, capacity)], schema
    )
    placements_df = (
        numbered(lengths_df, ["length"], lengths_df.columns[1:], "rank")
        .join(F.broadcast(pieces.sparkSession.createDataFrame(runs)), "length")
        .withColumn("turn", F.expr("rank - first_rank"))
        .filter("turn >= 0 AND turn < pieces")
        .selectExpr(
            "number",
            f"first_position + turn DIV per_window * {capacity} + turn % per_window * length AS at",
        )
        .selectExpr(
            "number", f"at DIV {capacity} AS sequence_id", f"at % {capacity} AS offset"
        )
    )
    fits = F.col("offset") + F.col("row.length") <= capacity
    unsplit_df = (
        df.join(placements_df, "number")
        .filter(fits)
        .select("row.*", *_PLACEMENT_COLUMNS)
    )
    # Only pieces that cross a window boundary need their token IDs for placement, so very few IDs
    # are shuffled if the caller drops that column.
    overflow_df = (
        df.filter(F.col("row.length").isin(*unpacked))
        .join(placements_df, "number")
        .filter(~fits)
    )
    return unsplit_df.union(_split_at_window_boundary(overflow_df, capacity))


def build_padded_windows(
    packed_df: DataFrame, capacity: int = 1024, pad_id: int = 0
) -> DataFrame:
    """Build training windows from the output of ``pack_windows``.

    Returns the ``packing.build_sequences`` columns plus ``padding``. ``ids`` is padded to
    ``capacity`` with ``pad_id``, unless its token count is a power of two. ``lengths`` defines the
    attention mask blocks, so pieces need not attend to each other or to the padding. Other columns
    are ignored, and empty input produces empty output.
    """
    num_tokens = F.expr("octet_length(ids) DIV 4")
    padding = (
        F.when(F.bit_count(num_tokens) == 1, 0)
        .otherwise(capacity - num_tokens)
        .cast("int")
    )
    pad_bytes = F.unhex(F.repeat(F.lit(pad_id.to_bytes(4, "little").hex()), "padding"))
    windows = build_sequences(packed_df).withColumn("padding", padding)
    return windows.withColumn("ids", F.concat("ids", pad_bytes))


def plan(
    histogram: Mapping[int, int], capacity: int, max_slack: int
) -> tuple[list[PackingPattern], Counter]:
    """Return packing patterns for a length histogram, and counts of the pieces left unpacked."""
    remaining = Counter(dict(sorted(histogram.items(), reverse=True)))
    patterns, unpacked = [], Counter()
    while remaining:
        longest = next(iter(remaining))
        lengths = solve_subset_sum(
            {**remaining, longest: remaining[longest] - 1}, capacity - longest
        )
        lengths[longest] += 1
        if capacity - sum(lengths.elements()) > max_slack:
            unpacked[longest] = remaining.pop(longest)
            continue
        num_windows = min(
            remaining[length] // count for length, count in lengths.items()
        )
        patterns.append(PackingPattern(lengths, num_windows))
        remaining -= Counter(
            {length: count * num_windows for length, count in lengths.items()}
        )
    return patterns, unpacked


def solve_subset_sum(available: Mapping[int, int], capacity: int) -> Counter:
    """Return the multiset of available lengths with the largest sum not exceeding ``capacity``.

    Uses a bitset in which bit ``s`` is set if sum ``s`` is reachable. Lengths are tried in the
    given order until ``capacity`` is reachable. Counts are split into groups of 1, 2, 4, ... pieces
    (binary decomposition), which can combine to form any count.
    """
    mask = (2 << capacity) - 1
    reachable = 1
    steps = []
    for length, count in available.items():
        usable = min(count, capacity // length)
        group_size = 1
        while usable and not reachable >> capacity:
            group_size = min(group_size, usable)
            steps.append((length, group_size, reachable))
            reachable |= reachable << length * group_size & mask
            usable = usable - group_size
            group_size = 2 * group_size

    selected = Counter()
    remaining_sum = reachable.bit_length() - 1
    for length, group_size, prev_reachable in reversed(steps):
        if not prev_reachable >> remaining_sum & 1:
            selected[length] += group_size
            remaining_sum -= length * group_size
    return selected


def _runs(
    patterns: list[PackingPattern], unpacked: Counter, capacity: int
) -> Iterator[_Run]:
    assigned, window_idx = Counter(), 0
    # Treat the unpacked pieces as one final window of unbounded length.
    for lengths, num_windows in [*patterns, PackingPattern(unpacked, 1)]:
        position = window_idx * capacity
        for length, count in sorted(lengths.items(), reverse=True):
            yield _Run(
                length, assigned[length] + 1, count * num_windows, count, position
            )
            assigned[length] += count * num_windows
            position += length * count
        window_idx += num_windows


def _split_at_window_boundary(overflow_df: DataFrame, capacity: int) -> DataFrame:
    head_length = f"({capacity} - offset)"
    parts = overflow_df.selectExpr(
        "row",
        f"""stack(2, 0L, {head_length}, sequence_id, offset,
            {head_length}, row.length - {head_length}, sequence_id + 1, 0L)
        AS (skipped, taken, sequence_id, offset)""",
    )
    ids = F.expr("substring(row.ids, int(4 * skipped + 1), int(4 * taken))")
    row = F.col("row").withField("start", F.expr("row.start + skipped"))
    row = row.withField("length", F.col("taken")).withField("ids", ids)
    return parts.withColumns({"row": row, "ids_crc32": F.crc32(ids)}).select(
        "row.*", *_PLACEMENT_COLUMNS
    )
