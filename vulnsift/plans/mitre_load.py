"""Load the directory tree of MITRE CVE record files into read-optimised tables."""

import logging
from datetime import date

from pyspark.sql import DataFrame

from vulnsift.errors import EmptyFeedError
from vulnsift.frames import extend, project
from vulnsift.functions import paths
from vulnsift.functions.sql import matches
from vulnsift.operators import mitre
from vulnsift.operators.widening import WideTable, widen
from vulnsift.plans.feed_loads import store_downloads
from vulnsift.session import observe_counts
from vulnsift.sources.dated_table import DatedTable, Draft, PublishFn
from vulnsift.sources.long_documents import propagate_file_status, read_document_parts
from vulnsift.sources.tables import Feeds
from vulnsift.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

SKIPPED_DATASET = "_skipped"

_IS_SKIPPED = "file_status != 'valid'"


def _log_skipped(n_skipped: int, table: DatedTable) -> None:
    if n_skipped:
        log.warning(
            "%d CVE record files cannot be decoded, listed in %s",
            n_skipped,
            table.folder.location,
        )


def snapshot_mitre(
    feeds: Feeds,
    warehouse: Warehouse,
    run_date: date,
    *,
    allow_empty: bool = False,
    publish: PublishFn = Draft.publish,
) -> DataFrame:
    """Write the flattened MITRE table and the list of skipped files in one pass, and return the stored records."""
    flat_df, observation = observe_counts(
        mitre.flatten_files(feeds.table("mitre_files")), n_skipped=_IS_SKIPPED
    )
    draft = warehouse.mitre_snapshots.stage(
        flat_df, run_date, partition_by=["file_status"]
    )
    counts = observation.get
    _log_skipped(counts["n_skipped"], warehouse.mitre_snapshots)
    if counts["n_skipped"] == counts["n_rows"] and not allow_empty:
        raise EmptyFeedError("mitre")
    publish(draft)
    return mitre.records(draft.read()).drop("snapshot_date")


def bundle_years(feeds: Feeds, warehouse: Warehouse, run_date: date) -> DataFrame:
    """Compact the raw JSON records into one ``dataset`` partition per top-level folder, and return the stored rows.

    Files that cannot be decoded are listed in the `SKIPPED_DATASET` partition. Rebalancing evens out file sizes:
    a small year is written as a single file, and a large year is split across many tasks.
    """
    files_df = project(
        mitre.identify_files(feeds.table("mitre_files")),
        "file_path",
        "file_status",
        "cve_id",
        bundle=paths.top_folder("file_path"),
        record=f"IF({_IS_SKIPPED}, NULL, CAST(content AS STRING))",
    )
    is_safe_name = matches("bundle", r"\A[A-Za-z0-9][A-Za-z0-9._-]{0,99}\z")
    dataset = f"CASE WHEN {_IS_SKIPPED} THEN '{SKIPPED_DATASET}' WHEN {is_safe_name} THEN bundle ELSE sha1(bundle) END"
    bundles_df, observation = observe_counts(
        extend(files_df, dataset=dataset).hint("rebalance", "dataset"),
        n_skipped=_IS_SKIPPED,
    )
    stored_df = warehouse.mitre_bundles.write(
        bundles_df, run_date, partition_by=["dataset"]
    )
    _log_skipped(observation.get["n_skipped"], warehouse.mitre_bundles)
    return stored_df


def load_json_bundles(
    input_dir: str, warehouse: Warehouse, run_date: date
) -> DataFrame:
    """Write the flattened MITRE table from a directory of JSON array files, and return the stored rows.

    Files that cannot be decoded or contain no records are listed in the ``mitre_bundles`` downloads table. Files are
    read in chunks, so a large year does not have to fit in one task and does not become a straggler.
    """
    chunks_df = propagate_file_status(
        mitre.parse_json_arrays(read_document_parts(warehouse.spark, input_dir))
    )
    elements_df = mitre.explode_json_arrays(chunks_df)
    records_df = mitre.with_bundle_position(
        mitre.records(mitre.flatten_files(mitre.elements_to_files(elements_df)))
    )
    stored_df = warehouse.mitre_from_bundles.write(records_df, run_date)

    skipped_df = (
        elements_df.select("bundle", "problem")
        .distinct()
        .join(stored_df.select("bundle").distinct(), "bundle", "anti")
    )
    audit_df = project(
        skipped_df,
        feed="'mitre_bundles'",
        download="bundle",
        problem="coalesce(problem, 'no_records')",
    )
    store_downloads("mitre_bundles", audit_df, warehouse, run_date)
    return stored_df


def union_years(feeds: Feeds, warehouse: Warehouse, run_date: date) -> WideTable:
    """Write all years to one wide table with a column for every CVSS key found in any year."""
    wide_table = widen(
        snapshot_mitre(feeds, warehouse, run_date, allow_empty=True), "Mitre_"
    )
    return WideTable(
        warehouse.mitre_wide.write(wide_table.rows, run_date), wide_table.cvss_columns
    )
