"""Input size checks for choosing between equivalent execution strategies."""

from pyspark.sql import DataFrame, SparkSession

_SIZE_UNITS = "bkmgtp"


def input_bytes(df: DataFrame) -> int:
    """Return the total stored size of a DataFrame's inputs, using only metadata."""
    sources = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(str(sources.apply(i).stats().sizeInBytes())) for i in range(sources.size())
    )


def get_conf_bytes(spark: SparkSession, conf_key: str) -> int:
    """Return a session config value such as ``10MB`` or ``-1`` in bytes."""
    value = spark.conf.get(conf_key).strip().lower()
    number = value.rstrip(_SIZE_UNITS)
    unit = value[len(number) :] or "b"
    return int(number) * 1024 ** _SIZE_UNITS.index(unit[0])


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the session's broadcast join threshold in bytes; negative if disabled."""
    return get_conf_bytes(spark, "spark.sql.autoBroadcastJoinThreshold")


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the total input size is within the session's broadcast threshold."""
    return input_bytes(df) <= get_broadcast_threshold(df.sparkSession)


def has_few_splits(df: DataFrame) -> bool:
    """Return whether the input has too few file splits to use all cores.

    A few highly compressed files produce only a few tasks, regardless of their uncompressed size.
    """
    spark = df.sparkSession
    num_cores = spark.sparkContext.defaultParallelism
    max_partition_bytes = get_conf_bytes(spark, "spark.sql.files.maxPartitionBytes")
    return (
        input_bytes(df) < num_cores * max_partition_bytes
        and len(df.inputFiles()) < 2 * num_cores
    )


def repartition_small_input(df: DataFrame, *partition_cols: str) -> DataFrame:
    """Repartition across all cores before expensive parsing. Large inputs are not shuffled."""
    if df.isStreaming or not has_few_splits(df):
        return df
    return df.repartition(
        df.sparkSession.sparkContext.defaultParallelism, *partition_cols
    )
