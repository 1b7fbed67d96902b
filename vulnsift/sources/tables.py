"""Batch and streaming readers for feeds landed as Parquet tables."""

from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from vulnsift.schemas import TABLE_SCHEMAS
from vulnsift.sources.storage import Folder


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` (a file or directory) using the table's declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def stream_table(
    spark: SparkSession, data_dir: str, name: str, max_bytes_per_batch: int = 64 << 30
) -> DataFrame:
    """Stream files as they land under ``<data_dir>/<name>.parquet``, including its subdirectories."""
    reader = spark.readStream.schema(TABLE_SCHEMAS[name])
    reader = reader.options(
        recursiveFileLookup=True, maxBytesPerTrigger=max_bytes_per_batch
    )
    return reader.parquet(f"{data_dir}/{name}.parquet")


class Feeds(Protocol):
    """Format-independent interface to the daily job's ten input feeds."""

    spark: SparkSession

    def table(self, name: str) -> DataFrame:
        """Return a feed with the schema of the named landed table."""

    def nvd_runs(self) -> DataFrame:
        """Return rows covering every landed NVD ``run_date``, reading as little data as possible."""

    def unreadable_files(self) -> dict[str, DataFrame]:
        """Return ``(feed, download, problem)`` rows for the files that `table` skips, keyed by feed."""


@dataclass(frozen=True)
class LandedTables:
    """`Feeds` implementation backed by a directory of Parquet tables."""

    spark: SparkSession
    folder: str

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.folder, name)

    def has(self, name: str) -> bool:
        return Folder(self.spark, self.folder).has(f"{name}.parquet")

    def nvd_runs(self) -> DataFrame:
        return self.table("nvd_entries").select("run_date")

    def unreadable_files(self) -> dict[str, DataFrame]:
        return {}
