"""Queries on the directory tree of MITRE CVE record files."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from vulnsift.operators import graphs, mitre
from vulnsift.plans import evidence, mitre_load
from vulnsift.queries import RUN_DATE, create_scratch_warehouse
from vulnsift.sources.tables import LandedTables, read_table

_EXTRAS = ("Mitre_Replaced_By", "Mitre_otherKeys")


def mitre_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the encoding and syntax of each JSON file."""
    return mitre.audit_files(read_table(spark, data_dir, "mitre_files"))


def mitre_year_bundles(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Compact the files into one dataset per year folder, and count the records and skipped files for each."""
    bundles_df = mitre_load.bundle_years(
        LandedTables(spark, data_dir), create_scratch_warehouse(spark), run_date
    )
    return mitre.summarise_bundles(bundles_df)


def mitre_catalogue_load(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Flatten the records and write the run date's snapshot, with one row per file that has a CVE ID."""
    feeds = LandedTables(spark, data_dir)
    snapshot_df = mitre_load.snapshot_mitre(
        feeds, create_scratch_warehouse(spark), run_date, allow_empty=True
    )
    return snapshot_df.drop(*_EXTRAS)


def mitre_bundle_reload(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Compact the files by year and flatten the resulting bundles, the recommended way to reread a large file tree."""
    bundles_df = mitre_load.bundle_years(
        LandedTables(spark, data_dir), create_scratch_warehouse(spark), run_date
    )
    return mitre.records(mitre.flatten_files(mitre.unpack_bundles(bundles_df))).drop(
        *_EXTRAS
    )


def mitre_year_union(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Union all years into one wide table, and report which CVSS columns are populated in each year."""
    return mitre.count_populated_columns(
        mitre_load.union_years(
            LandedTables(spark, data_dir), create_scratch_warehouse(spark), run_date
        )
    )


def replaced_cve_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each rejected CVE to the final ID in its replacement chain."""
    return graphs.resolve_replacements(
        evidence.load_mitre_records(LandedTables(spark, data_dir))
    )
