"""Predefined queries over the delimited files archived in a data folder's ``export_records``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmill.backfill import inventory, reconcile
from feedmill.operators.sizing import repartition_small_input
from feedmill.sources.dataset import Dataset
from feedmill.sources.scratch import new_scratch_path
from feedmill.store.table import Table
from feedmill.store.warehouse import Store


def backfill_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each edge, post and comment in the legacy files is stored with equal values."""
    dataset = Dataset(spark, data_dir)
    stored_tables = [
        dataset[name] for name in ("stored_edges", "stored_posts", "stored_comments")
    ]
    return reconcile.reconcile_records(dataset["export_records"], *stored_tables)


def author_list_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often each author appears in the author list files."""
    return inventory.extract_listed_authors(Dataset(spark, data_dir)["export_records"])


def export_file_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count records, lines and bytes per file."""
    return inventory.profile_files(Dataset(spark, data_dir)["export_records"])


def profile_snapshot_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff the oldest and newest profile files: additions, removals, renames and fan counts."""
    return inventory.diff_profile_snapshots(Dataset(spark, data_dir)["export_records"])
