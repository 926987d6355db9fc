"""Inspect delimited files: size statistics, listed authors and profile snapshot diffs."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmill.backfill.layouts import PROFILE_FILES, aligned, crawl_date, refuse_files
from feedmill.functions.counts import null_if_negative
from feedmill.functions.markup import without
from feedmill.operators.lookup import lookup
from feedmill.operators.sizing import repartition_small_input
from feedmill.sources.delimited import (
    COMMA,
    list_file_sizes,
    parse_header_names,
    read_records,
    split_fields,
)
from feedmill.sources.scratch import checkpoint_with_metric

AUTHOR_LIST_SUFFIX = "_top_100.csv"


def extract_listed_authors(
    records: DataFrame, suffix: str = AUTHOR_LIST_SUFFIX
) -> DataFrame:
    """Count ``listings`` per ``uid`` across the files whose name ends in ``suffix``.

    The ``uid`` column is located by header name, and a file without it raises an error. Invalid
    ids, such as blanks and repeated headers, are skipped.
    """
    list_records = records.filter(F.col("path").endswith(suffix))
    headers = list_records.filter("record_no = 0").select(
        "path",
        F.array_position(parse_header_names(COMMA), "uid").cast("int").alias("column"),
    )
    refuse_files(headers.filter("column = 0"), "no uid column")
    raw_uid = F.get(split_fields(F.col("record"), COMMA), F.col("column") - 1)
    return (
        lookup(list_records.filter("record_no > 0"), headers, ["path"])
        .groupBy(
            F.regexp_extract(raw_uid, r"\A[0-9]{1,18}\z", 0)
            .try_cast("bigint")
            .alias("uid")
        )
        .agg(F.count("*").alias("listings"))
        .filter(F.isnotnull("uid"))
    )


def profile_files(records: DataFrame) -> DataFrame:
    """Count records, lines and bytes per file, assuming each record ends in a line feed."""
    record = F.col("record")
    record_bytes = F.octet_length(record)
    return (
        records.groupBy("path")
        .agg(
            F.count("*").alias("record_count"),
            F.sum(record_bytes - F.octet_length(without(record, "\n")) + 1).alias(
                "line_count"
            ),
            F.sum(record_bytes + 1).alias("size_bytes"),
        )
        .withColumn("crawl_date", crawl_date())
    )


def profile_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Run ``profile_files`` on a folder, using on-disk sizes that include any BOM and CRLF."""
    profiles = profile_files(read_records(spark, folder))
    with_sizes = profiles.drop("size_bytes").join(
        list_file_sizes(spark, folder), "path", "right"
    )
    return (
        with_sizes.fillna(0)
        .withColumn("crawl_date", crawl_date())
        .select(*profiles.columns)
    )


def diff_profile_snapshots(records: DataFrame) -> DataFrame:
    """Compare the profile files of the first and the last crawl date, one row per author."""
    records = aligned(records, [PROFILE_FILES])
    profiles = PROFILE_FILES.read(
        repartition_small_input(records, "path", "record_no")
    ).filter(F.isnull("defect"))
    snapshot = F.struct(
        "path", "record_no", "screen_name", null_if_negative("fans_num").alias("fans")
    )
    snapshots, (first_date, last_date) = checkpoint_with_metric(
        profiles.select("uid", "crawl_date", snapshot.alias("state")),
        F.array(F.min("crawl_date"), F.max("crawl_date")).cast("array<string>"),
    )

    def get_latest_record(snapshot_date: str | None) -> Column:
        return F.max(
            F.when(
                F.col("crawl_date") == F.lit(snapshot_date).cast("date"), F.col("state")
            )
        )

    old, new = F.col("old"), F.col("new")
    presence = (
        F.when(old.isNull(), "added").when(new.isNull(), "removed").otherwise("both")
    )
    return (
        snapshots.groupBy("uid")
        .agg(
            get_latest_record(first_date).alias("old"),
            get_latest_record(last_date).alias("new"),
        )
        .filter(old.isNotNull() | new.isNotNull())
        .select(
            "uid",
            presence.alias("presence"),
            old["fans"].alias("old_fans"),
            new["fans"].alias("new_fans"),
            (new["fans"] - old["fans"]).alias("fans_change"),
            (old["screen_name"] != new["screen_name"]).alias("renamed"),
        )
    )
