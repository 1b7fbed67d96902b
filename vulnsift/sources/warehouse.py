"""Table layout of the output warehouse."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from vulnsift.errors import NotPublishedError
from vulnsift.frames import union_by_name
from vulnsift.policy import DEFAULT_POLICY, Policy
from vulnsift.sources.dated_table import DatedTable
from vulnsift.sources.run_log import RunLog
from vulnsift.sources.spreadsheet import as_spreadsheet_csv
from vulnsift.sources.storage import Folder


@dataclass(frozen=True)
class Warehouse:
    """Provides access to all tables that the batch jobs publish under one location."""

    spark: SparkSession
    location: str

    def _table(self, name: str, date_column: str) -> DatedTable:
        return DatedTable(self.spark, f"{self.location}/{name}", date_column)

    def nvd_snapshots(self, policy: Policy = DEFAULT_POLICY) -> DatedTable:
        """Return the flattened NVD table. Legacy runs select different metrics, so they use separate snapshots."""
        return self._table(
            "nvd_snapshots_legacy" if policy.legacy else "nvd_snapshots",
            "snapshot_date",
        )

    @cached_property
    def short_fetches(self) -> DatedTable:
        """NVD fetches that returned fewer entries than their reported total, partitioned by the fetch's run date."""
        columns = "fetch_id BIGINT, n_received BIGINT, n_announced BIGINT"
        return DatedTable(
            self.spark, f"{self.location}/short_fetches", "run_date", columns=columns
        )

    @cached_property
    def mitre_snapshots(self) -> DatedTable:
        """Flattened MITRE records in the ``file_status=valid`` partition, with skipped files in sibling partitions."""
        return self._table("mitre_snapshots", "snapshot_date")

    @cached_property
    def mitre_bundles(self) -> DatedTable:
        """Complete MITRE records, with one dataset per year directory."""
        return self._table("mitre_bundles", "snapshot_date")

    @cached_property
    def mitre_from_bundles(self) -> DatedTable:
        """The flattened MITRE table, loaded from JSON arrays of records."""
        return self._table("mitre_from_bundles", "snapshot_date")

    @cached_property
    def mitre_wide(self) -> DatedTable:
        """The flattened MITRE table with a column for every CVSS key."""
        return self._table("mitre_wide", "snapshot_date")

    def downloads(self, feed: str) -> DatedTable:
        """Return a feed's download log, with any ``problem``, the extracted CVE IDs and one row per malformed line."""
        columns = "feed STRING, download STRING, problem STRING, line_no INT, cve_ids ARRAY<STRING>"
        return DatedTable(
            self.spark, f"{self.location}/downloads/{feed}", "run_date", columns=columns
        )

    def damaged_downloads(self) -> DataFrame:
        """Return skipped downloads and lines with their failure reasons, across all feeds and dates."""
        tables = [
            self.downloads(feed)
            for feed in Folder(self.spark, f"{self.location}/downloads").find("*")
        ]
        if not (report_dfs := [table.read() for table in tables if table.published()]):
            raise NotPublishedError(f"{self.location} has no account of any download")
        return union_by_name(report_dfs).filter("problem IS NOT NULL").drop("cve_ids")

    @cached_property
    def quarantine(self) -> DatedTable:
        """Corrupt envelopes and archives, including their raw content."""
        return self._table("quarantine", "run_date")

    @cached_property
    def unscored_rows(self) -> DatedTable:
        """Submitted rows that could not be scored, with the reason in ``verdict``."""
        return self._table("unscored_rows", "run_date")

    @cached_property
    def full_reports(self) -> DatedTable:
        """Every CVE with both catalogues' fields, its signals and its scores."""
        return self._table("full_reports", "report_date")

    @cached_property
    def wide_reports(self) -> DatedTable:
        """The full report with a column for every CVSS key."""
        return self._table("wide_reports", "report_date")

    @cached_property
    def partial_reports(self) -> DatedTable:
        """The 25-column report for daily use."""
        return self._table("partial_reports", "report_date")

    @cached_property
    def partial_reports_csv(self) -> DatedTable:
        """The partial report as spreadsheet-compatible CSV. Use `published` to locate the output directory."""
        return DatedTable(
            self.spark,
            f"{self.location}/partial_reports_csv",
            "report_date",
            as_spreadsheet_csv,
        )

    @cached_property
    def run_log(self) -> RunLog:
        return RunLog(self.spark, f"{self.location}/run_log")
