"""Pack document pieces into training sequences using vector bin packing.

A sequence has three capacity limits: tokens, documents and attention cost. With attention masked at
piece boundaries, the attention cost is the sum of the squared piece lengths. Pieces are placed in
descending order of length using the heuristics of Panigrahy, Talwar, Uyeda and Wieder (2011).
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedmill.llm.tables import stage_and_count
from feedmill.llm.tasks import flat_map_groups
from feedmill.operators.ordering import numbered

# Score a piece's weighted demand against each bin's remaining capacity. Lower is better.
FIT_HEURISTICS = {
    "residual_norm": lambda remaining, demand, weights: np.square(remaining - demand)
    @ weights,
    "dot_product": lambda remaining, demand, weights: -(remaining @ (demand * weights)),
}


@dataclass(frozen=True)
class SequenceCapacity:
    """Capacity limits per sequence. ``attention`` defaults to the cost of one full-length piece."""

    tokens: int = 4096
    documents: int = 512
    attention: int | None = None

    def vector(self) -> np.ndarray:
        return np.array(
            [self.tokens, self.documents, self.attention or self.tokens**2], float
        )


def pack(
    pieces: DataFrame,
    capacity: SequenceCapacity = SequenceCapacity(),
    rule: str = "residual_norm",
    shard_pieces: int = 8192,
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset`` in that sequence, leaving no gaps.

    ``pieces`` must have ``doc_id``, ``piece`` and ``length`` columns. Rows are ranked by these and
    distributed round-robin into shards of at most ``shard_pieces``. Each shard therefore has the
    corpus's length distribution, and packing it independently wastes only part of its last sequence.

    Every row is placed, including duplicates. A null length counts as 0, and a piece that exceeds a
    capacity limit gets its own sequence. Ties go to the sequence opened first. Other columns are
    preserved, but existing ``sequence_id`` and ``offset`` columns are replaced. Empty input produces
    empty output.
    """
    if rule not in FIT_HEURISTICS:
        raise ValueError(f"rule must be one of {list(FIT_HEURISTICS)}, not {rule!r}")
    rows = pieces.drop("sequence_id", "offset").select(
        F.struct("*").alias("row"), F.monotonically_increasing_id().alias("number")
    )
    rows, num_pieces = stage_and_count(rows, "pieces")
    num_shards = max(-(-num_pieces // shard_pieces), 1)
    lengths = rows.selectExpr(
        "nvl(row.length, 0) AS length", "row.doc_id", "row.piece", "number"
    )
    ranked = numbered(lengths, [], lengths.columns, "rank")
    sharded = ranked.select(
        "length", "number", "rank", (F.col("rank") % num_shards).alias("shard")
    )

    def pack_shard(shard: pa.Table) -> list:
        shard = shard.sort_by([("rank", "descending")])
        bins, offsets = pack_best_fit(shard["length"].to_numpy(), capacity, rule)
        return [shard["number"], bins * num_shards + shard["shard"].to_numpy(), offsets]

    schema = "number bigint, sequence_id bigint, offset bigint"
    assignments = flat_map_groups(sharded.groupBy("shard"), pack_shard, schema)
    return rows.join(assignments, "number").select("row.*", "sequence_id", "offset")


def pack_best_fit(
    lengths: np.ndarray, capacity: SequenceCapacity, rule: str
) -> tuple[np.ndarray, np.ndarray]:
    """Pack pieces in the given order and return the bin index and offset of each.

    Each dimension is normalised by its capacity and weighted by the number of bins it alone would
    need, so the most constrained dimension has the highest weight.
    """
    limits = capacity.vector()
    demands = np.column_stack(
        [lengths, np.ones(len(lengths)), np.square(lengths, dtype=float)]
    )
    weights = demands.sum(axis=0) / limits**3
    remaining = np.asfortranarray(np.tile(limits, (len(lengths), 1)))
    bins, offsets = np.empty((2, len(lengths)), np.int64)
    num_bins = 0
    for i, demand in enumerate(demands):
        feasible_bins = np.flatnonzero((remaining[:num_bins] >= demand).all(axis=1))
        if len(feasible_bins):
            best_bin = feasible_bins[
                FIT_HEURISTICS[rule](remaining[feasible_bins], demand, weights).argmin()
            ]
        else:
            best_bin, num_bins = num_bins, num_bins + 1
        bins[i], offsets[i] = best_bin, limits[0] - remaining[best_bin, 0]
        remaining[best_bin] -= demand
    return bins, offsets


def build_sequences(packed: DataFrame) -> DataFrame:
    """Aggregate pieces into one row per sequence, with ``ids``, ``doc_ids`` and ``lengths``.

    Pieces at the same offset are ordered by length, so empty ones come first. A null ``doc_id`` is
    kept in ``doc_ids``, and a piece with null ``ids`` makes the whole sequence's ``ids`` null. Other
    columns are ignored. Empty input produces empty output.
    """
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "length", "doc_id", "ids"))
    )
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_pieces.alias("parts"))
        .select(
            "sequence_id",
            F.aggregate("parts.ids", F.lit(b""), lambda acc, x: F.concat(acc, x)).alias(
                "ids"
            ),
            F.col("parts.doc_id").alias("doc_ids"),
            F.col("parts.length").alias("lengths"),
        )
    )
