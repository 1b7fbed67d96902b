"""Read individual feeds from a downloads folder and report any corrupt files."""

import logging

from pyspark.sql import DataFrame, SparkSession

from vulnsift.frames import project, union_by_name
from vulnsift.functions import paths
from vulnsift.functions.sql import literal
from vulnsift.session import observe_counts
from vulnsift.sources import downloads

log = logging.getLogger(__name__)


def _report_corrupt_files(
    documents_df: DataFrame, feed: str, report_location: str
) -> None:
    corrupt_df, observation = observe_counts(
        downloads.find_corrupt_documents(documents_df, feed, "vulnerabilities")
    )
    corrupt_df.write.parquet(report_location)
    if n_corrupt := observation.get["n_rows"]:
        log.warning(
            "%d %s files cannot be decoded, listed in %s",
            n_corrupt,
            feed,
            report_location,
        )


def scan_nvd_pages(spark: SparkSession, folder: str, report_location: str) -> DataFrame:
    """Return one row per entry in the valid NVD pages. List corrupt pages in a new table at ``report_location``."""
    pages_df = downloads.parse_documents(
        downloads.list_documents(spark, folder, partitioned=True),
        downloads.NVD_PAGE_SCHEMA,
    )
    _report_corrupt_files(pages_df, "nvd", report_location)
    return downloads.nvd_page_entries(pages_df)


def scan_kev_catalogues(
    spark: SparkSession, folder: str, report_location: str
) -> DataFrame:
    """Return one row per entry in the valid KEV editions. List corrupt ones in a new table at ``report_location``."""
    editions_df = downloads.parse_kev_catalogues(spark, folder)
    _report_corrupt_files(editions_df, "kev", report_location)
    return downloads.kev_catalogue_entries(editions_df)


def build_tree_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Return the size and SHA-256 of every file that would be loaded from the three directory trees."""
    trees = {
        "mitre": (downloads.read_record_tree, paths.top_folder("file_path")),
        "github": (downloads.read_note_tree, paths.parent_folder("file_path")),
        "vulncheck": (downloads.read_archive_tree, "string(NULL)"),
    }
    return union_by_name(
        project(
            read_tree(spark, f"{folder}/{corpus}"),
            corpus=literal(corpus),
            file_path="file_path",
            folder=folder_expr,
            byte_size="bigint(octet_length(content))",
            content_sha256="sha2(content, 256)",
        )
        for corpus, (read_tree, folder_expr) in trees.items()
    )
