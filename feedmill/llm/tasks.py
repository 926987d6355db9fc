"""Run NumPy code inside Spark tasks on size-bounded slices of text."""

import io
import threading
import uuid
import zipfile
from collections.abc import Callable, Iterator, Sequence
from pathlib import Path
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType

from feedmill.sources import files
from feedmill.sources.scratch import new_scratch_path

# Sized so that the arrays built from one slice fit in a core's CPU cache.
SLICE_BYTES = 1 << 19

_ARROW_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": str(8 << 20)}

# By default malloc returns each large array to the OS, so the next allocation incurs page faults
# that cost more than the computation itself. These thresholds make workers retain freed memory.
_ALLOCATOR_ENV = {
    "MALLOC_MMAP_THRESHOLD_": str(32 << 20),
    "MALLOC_TRIM_THRESHOLD_": str(192 << 20),
}

_prepared_sessions: WeakSet = WeakSet()
_prepare_lock = threading.Lock()


def prepare_session(spark: SparkSession) -> None:
    """Ship the package to the executors and apply any worker settings not already configured.

    The settings are not restored, because DataFrames read them lazily at execution time.
    """
    for name, value in _ARROW_BATCH_CONF.items():
        if not spark.conf.get(name, None):
            spark.conf.set(name, value)
    for name, value in _ALLOCATOR_ENV.items():
        spark.sparkContext.environment.setdefault(name, value)
    package_dir = Path(__file__).parents[1]
    with _prepare_lock:
        # A package imported from an archive was already submitted with the job.
        if spark.sparkContext in _prepared_sessions or not package_dir.is_dir():
            return
        archive = io.BytesIO()
        with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zip_file:
            for source in package_dir.rglob("*.py"):
                zip_file.writestr(
                    str(source.relative_to(package_dir.parent)), source.read_bytes()
                )
        path = f"{new_scratch_path(spark, 'code')}/feedmill-{uuid.uuid4().hex}.zip"
        files.write(spark, path, archive.getvalue())
        spark.sparkContext.addPyFile(path)
        _prepared_sessions.add(spark.sparkContext)


def as_bytes(texts: pa.Array | pa.ChunkedArray) -> list[bytes]:
    """Return each text as UTF-8 bytes, treating nulls as empty."""
    return [text or b"" for text in texts.cast(pa.large_binary()).to_pylist()]


def split_into_slices(texts: list[bytes]) -> list[list[bytes]]:
    """Split a list of texts into slices of roughly ``SLICE_BYTES`` each."""
    sizes = np.array([len(text) for text in texts])
    return [texts[start:end] for start, end in _slice_bounds(sizes, SLICE_BYTES)]


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build a list array whose row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def from_list_array(lists: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values and offsets of a list array, treating nulls as empty lists."""
    lengths = np.asarray(pc.list_value_length(lists).fill_null(0))
    return np.asarray(pc.list_flatten(lists)), np.append(0, np.cumsum(lengths))


def flat_map_texts(
    df: DataFrame,
    func: Callable[..., Sequence],
    schema: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Map each slice of rows to zero or more rows with the given schema.

    ``func`` receives the first column as a list of bytes and the others as Arrow arrays. It returns
    one array or list per output column.
    """
    prepare_session(df.sparkSession)
    arrow_schema = _arrow_schema(schema)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slice_batches(batches, 0, slice_bytes):
            columns = func(as_bytes(batch[0]), *batch.columns[1:])
            yield pa.record_batch(
                _cast_to_schema(columns, arrow_schema), schema=arrow_schema
            )

    return df.mapInArrow(process_batches, schema)


def with_text_columns(
    df: DataFrame,
    func: Callable[..., Sequence],
    added_ddl: str,
    reads: Sequence[str] = ("text",),
    keep: Sequence[str] | None = None,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Add columns by applying ``func`` to the ``reads`` columns, as in ``flat_map_texts``.

    The ``keep`` columns (all by default) pass through unless an added column has the same name.
    """
    prepare_session(df.sparkSession)
    added_schema = _arrow_schema(added_ddl)
    passthrough_schema = (
        (df if keep is None else df.select(*keep)).drop(*added_schema.names).schema
    )
    input_cols = list(dict.fromkeys([*passthrough_schema.names, *reads]))
    read_indices = [input_cols.index(name) for name in reads]
    fields = [*passthrough_schema, *StructType.fromDDL(added_ddl)]
    # Use positional aliases, since Arrow functions do not support every column name.
    aliases = [f"c{i}" for i in range(len(fields) + len(input_cols))]

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slice_batches(batches, read_indices[0], slice_bytes):
            texts, *others = (batch[i] for i in read_indices)
            columns = [
                *batch.columns[: len(passthrough_schema)],
                *_cast_to_schema(func(as_bytes(texts), *others), added_schema),
            ]
            yield pa.record_batch(columns, names=aliases[: len(columns)])

    schema = StructType(
        [StructField(name, field.dataType) for name, field in zip(aliases, fields)]
    )
    input_df = df.select(*map(quoted, input_cols)).toDF(*aliases[: len(input_cols)])
    return input_df.mapInArrow(process_batches, schema).toDF(
        *passthrough_schema.names, *added_schema.names
    )


def flat_map_rows(
    df: DataFrame, func: Callable[..., Sequence], schema: str
) -> DataFrame:
    """Map each row, which represents a whole block of work, to rows with the given schema."""
    prepare_session(df.sparkSession)
    arrow_schema = _arrow_schema(schema)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in zip(*batch.columns):
                columns = func(*[value.as_py() for value in row])
                yield pa.record_batch(
                    _cast_to_schema(columns, arrow_schema), schema=arrow_schema
                )

    return df.mapInArrow(process_batches, schema)


def flat_map_groups(
    groups: GroupedData, func: Callable[[pa.Table], Sequence], schema: str
) -> DataFrame:
    """Map each group to rows with the given schema. Groups must be bounded in size."""
    prepare_session(groups.session)
    arrow_schema = _arrow_schema(schema)
    return groups.applyInArrow(
        lambda table: pa.table(
            _cast_to_schema(func(table), arrow_schema), schema=arrow_schema
        ),
        schema,
    )


def flat_map_cogroups(
    left: GroupedData,
    right: GroupedData,
    func: Callable[[pa.Table, pa.Table], Sequence],
    schema: str,
) -> DataFrame:
    """Like ``flat_map_groups``, but for two tables cogrouped by key."""
    prepare_session(left.session)
    arrow_schema = _arrow_schema(schema)
    return left.cogroup(right).applyInArrow(
        lambda lhs, rhs: pa.table(
            _cast_to_schema(func(lhs, rhs), arrow_schema), schema=arrow_schema
        ),
        schema,
    )


def quoted(name: str) -> str:
    """Backtick-quote a column name so that special characters are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def _arrow_schema(ddl: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(ddl))


def _cast_to_schema(columns: Sequence, schema: pa.Schema) -> list[pa.Array]:
    def cast_column(column, dtype: pa.DataType) -> pa.Array:
        if isinstance(column, pa.Array | pa.ChunkedArray):
            return column.cast(dtype)
        if dtype == pa.string():
            # Spark strings may contain invalid UTF-8, which Arrow would reject on conversion.
            return pa.array(column, pa.binary()).view(dtype)
        return pa.array(column, dtype)

    return [
        cast_column(column, dtype)
        for column, dtype in zip(columns, schema.types, strict=True)
    ]


def _slice_batches(
    batches: Iterator[pa.RecordBatch], text_index: int, slice_bytes: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes = np.asarray(
            pc.binary_length(batch[text_index].cast(pa.large_binary())).fill_null(0)
        )
        for start, end in _slice_bounds(sizes, slice_bytes):
            yield batch.slice(start, end - start)


def _slice_bounds(sizes: np.ndarray, slice_bytes: int) -> Iterator[tuple[int, int]]:
    """Return ``(start, end)`` ranges that each exceed ``slice_bytes`` by less than one text."""
    starts = np.flatnonzero(
        np.diff((np.cumsum(sizes) - sizes) // slice_bytes, prepend=-1)
    )
    return zip(starts, [*starts[1:], len(sizes)])
