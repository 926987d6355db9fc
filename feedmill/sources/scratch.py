"""Materialize intermediate results in shared storage so that they survive executor loss.

Results are stored under the session's ``spark.checkpoint.dir``. They are read lazily, so only a
``Workspace`` deletes any; configure a retention policy for the directory.
"""

import tempfile
import uuid

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from feedmill.session import WIDE_ROW_SETTINGS, defaults
from feedmill.sources import files


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint directory. Only a local session may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir is None:
        if not sc.master.startswith("local"):
            raise ValueError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="feedmill-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a new, unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/feedmill/{label}-{uuid.uuid4().hex}"


def staged(df: DataFrame, label: str) -> DataFrame:
    """Write a DataFrame as Parquet and read it back.

    This truncates the lineage, enables column pruning for each consumer, and gives the optimizer
    accurate size statistics.
    """
    return _write_and_read_back(df, new_scratch_path(df.sparkSession, label))


def _write_and_read_back(df: DataFrame, path: str) -> DataFrame:
    spark = df.sparkSession
    with defaults(spark, WIDE_ROW_SETTINGS):
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(files.literal(path))


def stage_with_count(
    df: DataFrame, label: str, where: str = "true"
) -> tuple[DataFrame, int]:
    """Like ``staged``, but also count the rows that match ``where`` during the write."""
    return stage_with_metric(df, label, F.expr(f"count(if({where}, 1, NULL))"))


def stage_with_metric(
    df: DataFrame, label: str, metric: Column
) -> tuple[DataFrame, object]:
    """Like ``staged``, but also compute an aggregate metric during the write."""
    observation = Observation()
    staged_df = staged(df.observe(observation, metric.alias("value")), label)
    return staged_df, observation.get["value"]


def checkpoint_rows(df: DataFrame) -> DataFrame:
    """Create a reliable checkpoint; cheaper than ``staged`` for narrow rows read in full."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def checkpoint_with_metric(df: DataFrame, metric: Column) -> tuple[DataFrame, object]:
    """Like ``checkpoint_rows``, but also compute an aggregate metric during the write."""
    observation = Observation()
    checkpointed_df = checkpoint_rows(df.observe(observation, metric.alias("value")))
    return checkpointed_df, observation.get["value"]


class Workspace:
    """Stages large intermediate results needed only in a ``with`` block; deletes them on exit."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._made: list[str] = []

    def __enter__(self) -> "Workspace":
        return self

    def __exit__(self, *exc_info) -> None:
        while self._made:
            hadoop_path = self._spark._jvm.org.apache.hadoop.fs.Path(self._made.pop())
            hadoop_path.getFileSystem(self._spark._jsc.hadoopConfiguration()).delete(
                hadoop_path, True
            )

    def staged(self, df: DataFrame) -> DataFrame:
        """Like ``staged``. The write fails if its path exists, so only new paths are deleted."""
        path = new_scratch_path(self._spark, "step")
        staged_df = _write_and_read_back(df, path)
        self._made.append(path)
        return staged_df
