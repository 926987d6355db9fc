"""Message passing between graph partitions, batching many integer values into each row.

A *message* holds the columns that one partition sends to another, compressed to about one to three
bytes per value. Messages preserve value order, so a response need not repeat the requested IDs.
"""

import sys
from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

MESSAGE_SCHEMA = "part int, sender int, columns array<binary>"

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def map_graph_partitions(
    func: Callable[..., Iterator[dict]], schema: str, *dfs: DataFrame
) -> DataFrame:
    """Apply ``func`` to each graph partition and return its output as a DataFrame.

    Each of ``dfs`` has one row per ``part`` with an array column. ``func`` takes the partition ID
    and those arrays, and yields dictionaries of columns. Omitted columns are filled with nulls.
    """
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, *arrays in zip(*batch.columns):
                for output_columns in func(
                    part.as_py(), *(array.values for array in arrays)
                ):
                    num_rows = max(map(len, output_columns.values()))
                    null_columns = {
                        field.name: pa.nulls(num_rows, field.type)
                        for field in arrow_schema
                    }
                    yield pa.RecordBatch.from_pydict(
                        null_columns | output_columns, arrow_schema
                    )

    renamed_dfs = [df.toDF("part", f"held_{index}") for index, df in enumerate(dfs)]
    joined = reduce(
        lambda left, right: left.join(right.hint("shuffle_hash"), "part"), renamed_dfs
    )
    return joined.mapInArrow(process_batches, schema)


def exchange_messages(
    func: Callable[..., Iterator[dict]], num_partitions: int, *dfs: DataFrame
) -> DataFrame:
    """Shuffle the messages that ``func`` yields and collect them into one list per target ``part``."""
    messages = map_graph_partitions(func, MESSAGE_SCHEMA, *dfs).repartitionById(
        num_partitions, "part"
    )
    return messages.groupBy("part").agg(
        F.expr("collect_list(struct(sender, columns)) AS parcels")
    )


def encode_messages(
    sender: int, receivers: np.ndarray, *columns: np.ndarray
) -> Iterator[dict]:
    """Group rows by target partition (``receivers``) and yield one compressed message per group."""
    order = np.argsort(receivers, kind="stable")
    for row_indices in np.split(order, find_run_starts(receivers[order]))[1:]:
        payload = [compress_array(column[row_indices]) for column in columns]
        yield {
            "part": [int(receivers[row_indices[0]])],
            "sender": [sender],
            "columns": [payload],
        }


def decode_messages(messages: pa.StructArray) -> list[np.ndarray]:
    """Return each row's sender followed by the decoded columns, with rows ordered by sender."""
    ordered = sorted(messages.to_pylist(), key=lambda message: message["sender"])
    payloads = [
        [unpacked(column) for column in message["columns"]] for message in ordered
    ]
    senders = np.repeat(
        [message["sender"] for message in ordered],
        [len(payload[0]) for payload in payloads],
    )
    return [senders, *map(np.concatenate, zip(*payloads))]


def decode_message_from(sender: int, messages: pa.StructArray) -> list[np.ndarray]:
    """Return the decoded columns of the message from ``sender``."""
    message = messages[messages.field("sender").to_pylist().index(sender)]
    return [unpacked(column) for column in message["columns"].as_py()]


def gather_responses(messages: pa.StructArray, senders: np.ndarray) -> np.ndarray:
    """Align responses with ``senders``, taking the next value from each entry's sender."""
    values = np.empty(len(senders), np.int64)
    values[np.argsort(senders, kind="stable")] = decode_messages(messages)[1]
    return values


def compress_array(values: np.ndarray) -> bytes:
    """Compress 64-bit integers with byte shuffling and zstd, delta-encoding them first if sorted."""
    is_sorted = bool((values[1:] >= values[:-1]).all())
    encoded = np.ascontiguousarray(
        np.diff(values, prepend=0) if is_sorted else values, "<i8"
    )
    body = pa.compress(
        encoded.view(np.uint8).reshape(-1, 8).T.tobytes(), "zstd", asbytes=True
    )
    return bytes([is_sorted]) + len(values).to_bytes(4, "little") + body


def unpacked(content: bytes) -> np.ndarray:
    """Decompress an integer array encoded by ``compress_array``."""
    num_values = int.from_bytes(content[1:5], "little")
    body = np.frombuffer(pa.decompress(content[5:], 8 * num_values, "zstd"), np.uint8)
    encoded = np.stack(body.reshape(8, num_values), axis=1).view("<i8").ravel()
    return np.cumsum(encoded) if content[0] else encoded


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values. Values must be non-negative."""
    return np.flatnonzero(np.diff(values, prepend=-1))
