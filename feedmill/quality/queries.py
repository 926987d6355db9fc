"""Predefined data quality queries over a data directory."""

from pyspark.sql import DataFrame, SparkSession

from feedmill.extract.bodies import extract_plain_bodies
from feedmill.quality import captures, stored
from feedmill.schemas import BODY_WIDTHS
from feedmill.sources.dataset import Dataset
from feedmill.sources.scratch import new_scratch_path
from feedmill.store.table import Table
from feedmill.store.warehouse import Store


def payload_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine unloadable JSON responses; report why and whether another attempt succeeded."""
    return captures.quarantine_payloads(Dataset(spark, data_dir), Store.scratch(spark))


def count_text_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each raw count string in the captured comments with its parsed value."""
    return captures.audit_count_formats(Dataset(spark, data_dir)["comment_pages"])


def store_integrity_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored rows that are orphaned or predate their parent."""
    dataset = Dataset(spark, data_dir)
    return stored.find_integrity_violations(
        dataset["stored_comments"], dataset["stored_posts"], dataset["stored_ranks"]
    )


def comment_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraction of each post's reported comments that has been collected."""
    dataset = Dataset(spark, data_dir)
    return stored.compute_comment_coverage(
        dataset["stored_posts"], dataset["stored_comments"]
    )


def comment_floor_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in floor numbers, which indicate deleted or uncollected comments."""
    return stored.find_floor_gaps(Dataset(spark, data_dir)["stored_comments"])
