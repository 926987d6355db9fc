"""Hash-bucketed indexes for looking up a few keys in a large history without a full scan.

A history consists of immutable *parts*: ranges of a table's batches, or a table from earlier runs.
A large part gets an index, a narrow copy partitioned by a hash of the key, and a lookup reads only
the buckets that its keys hash to.

The indexes are only a read optimization. Lookups build them on demand, so writers need not maintain
them, an interrupted job cannot corrupt one, and all may be dropped whenever no job is running.
"""

from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmill.operators.sizing import input_bytes
from feedmill.schemas import Columns, to_ddl
from feedmill.sources import files
from feedmill.store.table import ADDED, Table, kind_of, get_batch_label, name_of

# Approximate source bytes per bucket. Parts smaller than ``MIN_BUCKETS`` buckets are just scanned.
BUCKET_BYTES = 32 << 20
MIN_BUCKETS, MAX_BUCKETS = 4, 1 << 16

# Building an index costs as much as a few scans, so a part is only indexed after this many.
SCANS_BEFORE_COPY = 2

# A reader for each part, keyed by a unique name that is never reused for different data.
PartReaders = Mapping[str, Callable[[], DataFrame]]


@dataclass(frozen=True)
class BucketedIndex:
    """Bucketed copies of ``columns``, stored under ``path``, for lookups on the ``by`` columns."""

    path: str
    columns: Columns
    by: Sequence[str]

    def around(self, parts: PartReaders, lookup_df: DataFrame) -> DataFrame:
        """Return a superset of the rows in ``parts`` whose key appears in ``lookup_df``.

        ``parts`` must not be empty. ``lookup_df`` is evaluated eagerly, so it should be derived
        from staged or persisted data.
        """
        spark = lookup_df.sparkSession
        candidate_dfs, index_paths = [], []
        for name, read_part in parts.items():
            index_table = Table(spark, f"{self.path}/{name}")
            if not index_table.exists():
                part_df = read_part().select(*self.columns)
                if not self._copy_if_due(part_df, index_table.path):
                    candidate_dfs.append(part_df)
                    continue
            index_paths.append(index_table.batches()[-1])
        if index_paths:
            # Bucket counts are powers of two, so IDs for the largest count determine all others.
            bucket_expr = self._bucket(
                max(int(get_batch_label(index_path)) for index_path in index_paths)
            )
            keys_df = lookup_df.select(
                *[F.col(name).cast(self.columns[name]) for name in self.by]
            )
            bucket_ids = [
                row[0] for row in keys_df.selectExpr(bucket_expr).distinct().collect()
            ]
            candidate_dfs += [
                self._opened(spark, index_path, bucket_ids)
                for index_path in index_paths
            ]
        return reduce(DataFrame.union, candidate_dfs)

    def _copy_if_due(self, df: DataFrame, path: str) -> bool:
        if not should_build_index(df, path):
            return False
        spark = df.sparkSession
        size_in_buckets = input_bytes(df) // BUCKET_BYTES
        num_buckets = min(1 << size_in_buckets.bit_length() - 1, MAX_BUCKETS)
        index_table = Table(
            spark,
            path,
            self.columns,
            partition_by={"bucket": self._bucket(num_buckets)},
        )
        index_table.replace(df, label=str(num_buckets))
        return True

    def _opened(
        self, spark: SparkSession, copy: str, touched: Sequence[int]
    ) -> DataFrame:
        """Read the ``touched`` buckets of an index, without listing the files in other buckets."""
        num_buckets = int(get_batch_label(copy))
        partition_names = {f"bucket={bucket % num_buckets}" for bucket in touched}
        existing_paths = files.glob_paths(spark, f"{files.literal(copy)}/bucket=*")
        selected_paths = [
            files.literal(path)
            for path in existing_paths
            if path.rpartition("/")[2] in partition_names
        ]
        return spark.read.schema(to_ddl(self.columns)).parquet(*selected_paths)

    def _bucket(self, num_buckets: int) -> str:
        return f"pmod(xxhash64({', '.join(self.by)}), {num_buckets})"


def should_build_index(df: DataFrame, path: str) -> bool:
    """Return whether a part is large enough and has been scanned often enough to index.

    As a side effect, this counts a scan of a large part by creating a marker file under ``path``.
    """
    scan_markers = (f"{path}/_scan-{i}" for i in range(SCANS_BEFORE_COPY))
    is_large = input_bytes(df) >= MIN_BUCKETS * BUCKET_BYTES
    return is_large and not any(
        files.create_if_absent(df.sparkSession, marker) for marker in scan_markers
    )


def build_part_readers(
    batches: Sequence[str], read_batches: Callable[[Sequence[str]], DataFrame]
) -> PartReaders:
    """Group a table's batches into parts, each with a reader that calls ``read_batches``."""
    return {
        files.derive_unique_name(*map(name_of, group)): partial(read_batches, group)
        for group in _runs(batches)
    }


def _runs(batches: Sequence[str]) -> Iterator[Sequence[str]]:
    """Yield all batches through the last rewrite, then the later appends in groups of 2 ** k.

    Group sizes follow the binary representation of the append count, so there are few groups and
    each batch is merged into a larger group only a few times.
    """
    start = (
        max(
            (i for i, batch in enumerate(batches) if kind_of(batch) != ADDED), default=0
        )
        + 1
    )
    yield batches[:start]
    while start < len(batches):
        group_size = 1 << (len(batches) - start).bit_length() - 1
        yield batches[start : start + group_size]
        start += group_size
