"""Read captured responses and tables from earlier runs, stored in a folder as ``<name>.parquet``."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from feedmill.schemas import INPUT_TABLES, to_ddl
from feedmill.sources import files


@dataclass(frozen=True)
class Dataset:
    """Reads the input tables with their declared schemas. Each may be a file or a folder."""

    spark: SparkSession
    folder: str

    def __getitem__(self, name: str) -> DataFrame:
        reader = self.spark.read.schema(to_ddl(INPUT_TABLES[name]))
        return reader.parquet(self._pattern(f"{name}.parquet"))

    def __contains__(self, name: str) -> bool:
        return bool(files.glob_paths(self.spark, self._pattern(f"{name}.parquet")))

    def exists(self) -> bool:
        """Return whether the folder exists."""
        return bool(files.glob_paths(self.spark, files.literal(str(self.folder))))

    def version(self, name: str) -> str:
        """Return a fingerprint of the table that changes when files are added or replaced."""
        path = files.qualify_path(self.spark, f"{self.folder}/{name}.parquet")
        stat_getters = (files.size_in_bytes, files.modified_at)
        return files.derive_unique_name(
            path, *[get_stat(self.spark, path) for get_stat in stat_getters]
        )

    def stream(self, name: str, files_per_batch: int | None = None) -> DataFrame:
        """Read a table as a stream, processing each incoming file once."""
        reader = self.spark.readStream.schema(to_ddl(INPUT_TABLES[name]))
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        # By default Spark skips files that are a week older than the newest one seen.
        reader = reader.option("maxFileAge", "36500d")
        # A plain path must be a folder, whereas a glob can also match a single file.
        return reader.parquet(self._pattern(f"{{{name}.parquet}}"))

    def _pattern(self, relative_glob: str) -> str:
        return f"{files.literal(str(self.folder).rstrip('/'))}/{relative_glob}"
