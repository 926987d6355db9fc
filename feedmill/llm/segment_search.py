"""Exact inner product search, pruned with per-segment vector statistics.

On a segment of ``m`` components, the inner product of two vectors is ``m`` times the product of
their means, plus or minus at most ``m`` times the product of their standard deviations. Summing
over the segments gives lower and upper bounds on the score (after Hwang, Han and Ahn, 2012). Bounds
are refined with progressively shorter segments, and a pair is scored exactly only if it can still
be in the top k.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmill.llm.tables import staged, stage_and_count
from feedmill.llm.tasks import (
    as_bytes,
    from_list_array,
    flat_map_cogroups,
    flat_map_groups,
)
from feedmill.llm.words import enumerate_groups
from feedmill.operators.ordering import top_n_per_group
from feedmill.sources import files

# Ordered from coarse to fine; each length divides the previous one.
SEGMENT_LENGTHS = (32, 8, 2)

# Approximate vector components per index shard and per query wave (batch). A task holds one of each.
SHARD_COMPONENTS = 1 << 22
WAVE_COMPONENTS = 1 << 20

_QUERIES_AT_ONCE = 128
_FIRST_ROWS = 64
_ROWS_AT_ONCE = 2048
_COMPONENTS_AT_ONCE = 1 << 18
_ENTRY_SCHEMA = (
    "shard int, vec_id bigint, label bigint, vector array<int>, summary binary"
)
_HIT_SCHEMA = "query_id bigint, band bigint, vec_id bigint, score bigint"


@dataclass(frozen=True)
class SegmentIndex:
    """An index of ``entries``, each a vector and its segment ``summary``, in size-bounded shards."""

    entries: DataFrame
    shards: int
    width: int

    @classmethod
    def of(cls, vectors_df: DataFrame) -> "SegmentIndex":
        """Build an index from non-null ``vec_id``, ``label`` and integer ``vector`` columns.

        Shorter vectors are zero-padded. Rows are deduplicated by id, keeping the first when ordered
        by label and vector.
        """
        count, max_length = vectors_df.agg(
            F.count("*"), F.max(F.size("vector"))
        ).first()
        width = max(-(-(max_length or 0) // SEGMENT_LENGTHS[0]), 1) * SEGMENT_LENGTHS[0]
        parallelism = vectors_df.sparkSession.sparkContext.defaultParallelism
        num_shards = max(-(-count * width // SHARD_COMPONENTS), parallelism)

        def summarise_shard(shard: pa.Table) -> list:
            levels = compute_segment_stats(_to_matrix(shard["vector"], width))
            packed = np.hstack([stat for level in levels for stat in level])
            return [*shard.columns, [row.tobytes() for row in packed]]

        deduped_df = vectors_df.groupBy("vec_id").agg(
            F.min(F.struct("label", "vector")).alias("first")
        )
        shard_expr = f"int(pmod(xxhash64(vec_id), {num_shards})) AS shard"
        sharded_df = deduped_df.selectExpr(shard_expr, "vec_id", "first.*")
        entries_df = flat_map_groups(
            sharded_df.groupBy("shard"), summarise_shard, _ENTRY_SCHEMA
        )
        return cls(staged(entries_df, "segment-index"), num_shards, width)

    def save(self, folder: str) -> None:
        """Write the index to a new folder, metadata last so that a partial index never loads."""
        self.entries.write.parquet(f"{folder}/entries")
        metadata = {
            "shards": self.shards,
            "width": self.width,
            "segments": list(SEGMENT_LENGTHS),
        }
        metadata_df = self.entries.sparkSession.createDataFrame(
            pa.Table.from_pylist([metadata])
        )
        metadata_df.write.parquet(f"{folder}/shape")

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "SegmentIndex":
        """Load an index written by ``save``."""
        num_shards, width, segment_lengths = spark.read.parquet(
            files.literal(f"{folder}/shape")
        ).first()
        if tuple(segment_lengths) != SEGMENT_LENGTHS:
            raise ValueError(
                f"{folder} summarises segments of {segment_lengths}; build the index again"
            )
        entries_df = spark.read.schema(_ENTRY_SCHEMA).parquet(
            files.literal(f"{folder}/entries")
        )
        return cls(entries_df, num_shards, width)

    def best(self, queries_df: DataFrame, k: int, same_label: bool) -> DataFrame:
        """Return the top ``k`` rows per query and score band, excluding the query itself.

        A query has ``vec_id``, ``label``, ``vector`` and ``bands``, structs of a ``band`` id and
        its ``lowest`` and ``highest`` score. ``same_label`` restricts the search to rows with the
        query's label if true, or with a different label if false. Returns ``query_id``, ``band``,
        ``vec_id``, ``score`` and a 1-based ``rank``; ties go to the smaller id.

        Nothing is broadcast. Each wave of queries is cogrouped with every shard and releases its
        shuffle files before the next wave starts.
        """
        width = self.width
        queries_df, query_count = stage_and_count(queries_df, "segment-queries")
        num_waves = max(-(-query_count * width // WAVE_COMPONENTS), 1)
        all_shard_ids = F.explode(F.sequence(F.lit(0), F.lit(self.shards - 1)))

        def group_by_shard(df: DataFrame):
            # These partitions are compute-heavy for their size, so they must not be coalesced.
            return df.repartitionById(self.shards, "shard").groupBy("shard")

        def search_wave(wave: int) -> DataFrame:
            wave_df = queries_df.filter(
                F.pmod(F.xxhash64("vec_id"), F.lit(num_waves)) == wave
            )
            hits_df = flat_map_cogroups(
                group_by_shard(wave_df.withColumn("shard", all_shard_ids)),
                group_by_shard(self.entries),
                lambda query_table, shard: _search_shard(
                    query_table, shard, width, k, same_label
                ),
                _HIT_SCHEMA,
            )
            hits_df = hits_df.withColumn("lack", -F.col("score"))
            ranked_df = top_n_per_group(
                hits_df, ["query_id", "band"], ["lack", "vec_id"], k, "rank"
            )
            return staged(ranked_df.drop("lack"), "segment-hits")

        return reduce(DataFrame.union, map(search_wave, range(num_waves)))


@dataclass(frozen=True)
class Block:
    """A batch of vectors with their ids, labels and statistics from ``compute_segment_stats``."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    levels: list[tuple[np.ndarray, np.ndarray]]

    def __getitem__(self, part: slice) -> "Block":
        levels = [(means[part], stds[part]) for means, stds in self.levels]
        return Block(self.ids[part], self.labels[part], self.vectors[part], levels)


def compute_segment_stats(vectors: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return segment means and standard deviations for each length, scaled by its square root.

    An extra deviation term, proportional to the vector's norm, covers rounding error in the bounds.
    """
    count, width = vectors.shape
    rounding_margin = np.linalg.norm(vectors, axis=1) * np.sqrt((width + 8) * 2.0**-22)
    levels = []
    for length in SEGMENT_LENGTHS:
        segments = vectors.reshape(count, width // length, length)
        means, stds = (
            np.sqrt(length) * stat_fn(segments, axis=2) for stat_fn in (np.mean, np.std)
        )
        levels.append(
            (
                means.astype("<f4"),
                np.column_stack([stds, rounding_margin]).astype("<f4"),
            )
        )
    return levels


def prune_candidate_pairs(
    queries: Block,
    rows: Block,
    candidate_mask: np.ndarray,
    lowest: np.ndarray,
    highest: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the (query, row) indices of candidates whose score may be in the query's range."""
    query_idx, row_idx = np.nonzero(candidate_mask)
    for query_stats, row_stats in zip(queries.levels, rows.levels):
        if 16 * len(query_idx) > candidate_mask.size:
            # While many pairs remain, a full matrix product is cheaper than gathering them.
            centre, radius = (
                (left @ right.T)[query_idx, row_idx]
                for left, right in zip(query_stats, row_stats)
            )
        else:
            centre, radius = (
                _dot_products(*operands, query_idx, row_idx)
                for operands in zip(query_stats, row_stats)
            )
        may_match = (centre + radius >= lowest[query_idx]) & (
            centre - radius <= highest[query_idx]
        )
        query_idx, row_idx = query_idx[may_match], row_idx[may_match]
    return query_idx, row_idx


def _dot_products(
    left: np.ndarray,
    right: np.ndarray,
    left_idx: np.ndarray,
    right_idx: np.ndarray,
    kind: type = float,
) -> np.ndarray:
    products = np.empty(len(left_idx), kind)
    batch_size = _COMPONENTS_AT_ONCE // left.shape[1] + 1
    for start in range(0, len(left_idx), batch_size):
        batch = slice(start, start + batch_size)
        products[batch] = np.einsum(
            "ij,ij->i", left[left_idx[batch]], right[right_idx[batch]], dtype=kind
        )
    return products


def _top_k_per_band(
    queries: Block,
    rows: Block,
    lowest: np.ndarray,
    highest: np.ndarray,
    k: int,
    same_label: bool,
) -> np.ndarray:
    """Return the band index, id and score of the top ``k`` rows in each band.

    Band indices are flat indices into ``lowest`` and ``highest``. Rows are sorted by id, so a band
    with ``k`` hits only accepts scores strictly above its k-th best.
    """
    top_hits = np.empty((3, 0), np.int64)
    lowest = lowest.copy()
    for batch in _growing_slices(len(rows.ids)):
        batch_rows = rows[batch]
        is_active = lowest <= highest
        candidate_mask = (queries.labels[:, None] == batch_rows.labels) == same_label
        candidate_mask &= queries.ids[:, None] != batch_rows.ids
        min_scores = np.where(is_active, lowest, np.inf).min(axis=1)
        max_scores = np.where(is_active, highest, -np.inf).max(axis=1)
        query_idx, row_idx = prune_candidate_pairs(
            queries, batch_rows, candidate_mask, min_scores, max_scores
        )

        scores = _dot_products(
            queries.vectors, batch_rows.vectors, query_idx, row_idx, np.int64
        )[:, None]
        pair_idx, band_idx = np.nonzero(
            (scores >= lowest[query_idx]) & (scores <= highest[query_idx])
        )
        new_hits = [
            query_idx[pair_idx] * lowest.shape[1] + band_idx,
            batch_rows.ids[row_idx[pair_idx]],
            scores[pair_idx, 0],
        ]
        top_hits = np.hstack([top_hits, new_hits])
        top_hits = top_hits[:, np.lexsort((top_hits[1], -top_hits[2], top_hits[0]))]
        ranks = (
            np.arange(top_hits.shape[1]) - np.searchsorted(top_hits[0], top_hits[0]) + 1
        )
        lowest.flat[top_hits[0, ranks == k]] = top_hits[2, ranks == k] + 1
        top_hits = top_hits[:, ranks <= k]
    return top_hits


def _growing_slices(count: int) -> Iterator[slice]:
    """Yield slices of increasing size, since pruning cannot start until some rows are scored."""
    start = 0
    while start < count:
        size = min(max(start, _FIRST_ROWS), _ROWS_AT_ONCE)
        yield slice(start, start + size)
        start += size


def _search_shard(
    query_table: pa.Table, shard: pa.Table, width: int, k: int, same_label: bool
) -> list:
    if not len(query_table) or not len(shard):
        return [[]] * 4
    queries = _to_block(query_table, width)
    rows = _to_block(shard.sort_by("vec_id"), width)
    band_counts = pc.list_value_length(query_table["bands"]).to_numpy()
    # Pad queries that have fewer bands with empty ranges (lowest = 1, highest = 0).
    band_ids, lowest, highest = band_fields = np.zeros(
        (3, len(band_counts), max(band_counts.max(), 1)), np.int64
    )
    lowest += 1
    for field, values in zip(
        band_fields, pc.list_flatten(query_table["bands"]).flatten()
    ):
        field[enumerate_groups(band_counts)] = values.to_numpy()

    hits = []
    for start in range(0, len(band_counts), _QUERIES_AT_ONCE):
        batch = slice(start, start + _QUERIES_AT_ONCE)
        flat_idx, *hit_columns = _top_k_per_band(
            queries[batch], rows, lowest[batch], highest[batch], k, same_label
        )
        hits.append(
            [
                queries.ids[batch][flat_idx // band_ids.shape[1]],
                band_ids[batch].flat[flat_idx],
                *hit_columns,
            ]
        )
    return list(np.hstack(hits))


def _to_block(table: pa.Table, width: int) -> Block:
    vectors = _to_matrix(table["vector"], width)
    if "summary" in table.column_names:
        packed = np.frombuffer(b"".join(as_bytes(table["summary"])), "<f4").reshape(
            len(table), -1
        )
        sizes = [
            width // length + extra for length in SEGMENT_LENGTHS for extra in (0, 1)
        ]
        stats = [stat.copy() for stat in np.hsplit(packed, np.cumsum(sizes)[:-1])]
        levels = list(zip(stats[::2], stats[1::2]))
    else:
        levels = compute_segment_stats(vectors)
    return Block(table["vec_id"].to_numpy(), table["label"].to_numpy(), vectors, levels)


def _to_matrix(vectors: pa.ChunkedArray, width: int) -> np.ndarray:
    values, offsets = from_list_array(vectors)
    matrix = np.zeros((len(vectors), width), np.int32)
    matrix[np.arange(width) < np.diff(offsets)[:, None]] = values
    return matrix
