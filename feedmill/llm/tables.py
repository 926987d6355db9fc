"""Read corpus tables and stage the intermediate results of long jobs in shared storage."""

from contextlib import AbstractContextManager
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmill.operators.sieve import might_match_keys
from feedmill.operators.sizing import repartition_small_input
from feedmill.session import defaults
from feedmill.sources import files, scratch

VARIANT_TYPE = "decimal(38, 0)"

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<name>.parquet`` from ``data_dir``, on any file system that Spark supports.

    A single small file would run as one task, so it is repartitioned across all cores.
    """
    df = spark.read.parquet(
        f"{files.literal(str(data_dir).rstrip('/'))}/{name}.parquet"
    )
    return (
        repartition_small_input(df, df.columns[0]) if len(df.inputFiles()) == 1 else df
    )


def shuffle_cleanup(spark: SparkSession) -> AbstractContextManager:
    """Return a context manager in which each job deletes its shuffle files on completion."""
    return defaults(spark, _SHUFFLE_CLEANUP_CONF)


def staged(df: DataFrame, label: str) -> DataFrame:
    """Stage a DataFrame in shared storage and delete the shuffle files used to compute it."""
    with shuffle_cleanup(df.sparkSession):
        return scratch.staged(df, label)


def stage_and_count(
    df: DataFrame, label: str, where: str = "true"
) -> tuple[DataFrame, int]:
    """Stage a DataFrame as in ``staged`` and count the rows that match ``where``."""
    with shuffle_cleanup(df.sparkSession):
        return scratch.stage_with_count(df, label, where)


def select_with_doc_key(docs: DataFrame) -> DataFrame:
    """Select ``text``, ``doc_id`` and a ``variant`` hash that distinguishes texts sharing an id."""
    return docs.select("text", F.col("doc_id").cast("bigint"), variant())


def select_with_compact_doc_key(docs: DataFrame) -> DataFrame:
    """Like ``select_with_doc_key``, but ``variant`` is null for nearly all rows with a unique id.

    This avoids carrying a digest in jobs that emit the document key once every few words.
    """
    df = select_with_doc_key(docs)
    duplicate_ids, count = stage_and_count(
        df.groupBy("doc_id").count().filter("count > 1"), "ids"
    )
    maybe_duplicate = (
        might_match_keys(duplicate_ids, ["doc_id"], count) if count else F.lit(False)
    )
    return df.withColumn("variant", F.when(maybe_duplicate, F.col("variant")))


def variant() -> Column:
    """Build the ``variant`` column: two 64-bit text hashes combined in Spark's widest decimal."""
    high, low = (
        F.xxhash64(F.lit(seed), "text").cast(VARIANT_TYPE) for seed in range(2)
    )
    return (high * Decimal(2**63) + low).cast(VARIANT_TYPE).alias("variant")


def join_by_document(
    docs: DataFrame, attributes: DataFrame, how: str = "left"
) -> DataFrame:
    """Join on ``doc_id`` and ``variant`` using null-safe equality."""
    attributes = attributes.withColumnsRenamed(
        {"doc_id": "fact_id", "variant": "fact_variant"}
    )
    join_condition = F.expr("doc_id <=> fact_id AND variant <=> fact_variant")
    return docs.join(attributes, join_condition, how).drop("fact_id", "fact_variant")
