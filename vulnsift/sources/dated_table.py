"""Date-partitioned Parquet tables in which each partition is published atomically.

    <table>/<date column>=2025-03-07/revision=<id>/part-*.parquet
    <table>/<date column>=2025-03-07/revision=<id>/_PUBLISHED

Each write creates a new revision, and readers use the latest revision with a marker file for each date. A rerun
replaces only its own partition, and a failed rerun leaves the previous revision current. No atomic rename is
required, so this is safe on object stores. Cleanup of old revisions is left to the storage retention policy.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import DateType, StructField, StructType

from vulnsift.errors import NotPublishedError
from vulnsift.sources.storage import Folder, generate_sortable_id

PUBLISHED_MARKER = "_PUBLISHED"


def as_parquet(rows: DataFrame) -> DataFrameWriter:
    return rows.write.format("parquet")


class DatedTable:
    """A date-partitioned table stored under a single root location.

    Args:
        writer: Writer factory that sets the file format, for exports that are never read back.
        columns: DDL schema, for tables that must be readable even when no partition has data files.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        date_column: str,
        writer: Callable[[DataFrame], DataFrameWriter] = as_parquet,
        columns: str | None = None,
    ):
        self.spark = spark
        self.folder = Folder(spark, location)
        self.date_column = date_column
        self._writer = writer
        self._columns = columns

    def published(self) -> dict[date, str]:
        """Return the location of the latest published revision for each date."""
        markers = self.folder.find(
            f"{self.date_column}=*/revision=*/{PUBLISHED_MARKER}"
        )
        revisions = (marker.split("/")[:2] for marker in markers)
        return {
            date.fromisoformat(partition.split("=")[1]): self.folder
            / f"{partition}/{revision}"
            for partition, revision in revisions
        }

    def read(self, *days: date, schema: StructType | None = None) -> DataFrame:
        """Read the published rows for the given dates (default: all). Pass ``schema`` to skip schema inference."""
        published = self.published()
        missing = [str(day) for day in days if day not in published]
        if missing or not published:
            raise NotPublishedError(
                f"{self.folder.location} has nothing for {', '.join(missing) or 'any date'}"
            )
        schema = schema or (
            StructType.fromDDL(self._columns) if self._columns else None
        )
        return self.read_revisions(
            [published[day] for day in days or published], schema
        )

    def read_revisions(
        self, locations: Sequence[str], schema: StructType | None
    ) -> DataFrame:
        """Read the given revision directories, published or not, including the date partition column."""
        if schema and self.date_column not in schema.names:
            schema = StructType([*schema, StructField(self.date_column, DateType())])
        reader = self.spark.read.option("basePath", self.folder.location)
        return reader.load(list(locations), "parquet", schema).drop("revision")

    def stage(
        self, rows: DataFrame, *days: date, partition_by: Sequence[str] = ()
    ) -> "Draft":
        """Write one or more date partitions in a single job, without making them visible to readers.

        When staging multiple dates, ``rows`` must include the date column.
        """
        revision = generate_sortable_id()
        revision_dirs = {
            day: f"{self.date_column}={day}/revision={revision}" for day in days
        }
        if len(days) == 1:
            writer = self._writer(rows.drop(self.date_column))
            writer.save(
                self.folder / revision_dirs[days[0]],
                partitionBy=list(partition_by) or None,
            )
        else:
            staging_dir = f"_staging/{revision}"
            self._writer(rows).save(
                self.folder / staging_dir, partitionBy=[self.date_column, *partition_by]
            )
            for day in days:
                partition_dir = f"{staging_dir}/{self.date_column}={day}"
                self.folder.make_folder(
                    partition_dir
                )  # Spark creates no directory for an empty partition.
                self.folder.move(partition_dir, revision_dirs[day])
        return Draft(self, revision_dirs, rows.schema)

    def write(
        self, rows: DataFrame, *days: date, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Stage and immediately publish ``rows``, then read them back from storage."""
        draft = self.stage(rows, *days, partition_by=partition_by)
        draft.publish()
        return draft.read()


@dataclass(frozen=True)
class Draft:
    """A fully written revision that can be validated before it is published."""

    table: DatedTable
    folders: dict[date, str]
    schema: StructType

    def read(self, *days: date) -> DataFrame:
        """Read the staged rows for the given dates (default: all)."""
        locations = [
            self.table.folder / self.folders[day] for day in days or self.folders
        ]
        return self.table.read_revisions(locations, self.schema)

    def publish(self, *days: date) -> None:
        """Publish the given dates (default: all) by writing their marker files."""
        for day in days or self.folders:
            self.table.folder.write_text(f"{self.folders[day]}/{PUBLISHED_MARKER}")


# Callback for a staged draft: either `Draft.publish` or a function that defers publishing until other checks pass.
PublishFn = Callable[[Draft], None]
