"""Streaming jobs for the NVD and MITRE catalogues. Each job stores its tables and checkpoint under ``location``."""

from pyspark.sql import DataFrame

from vulnsift.frames import project
from vulnsift.operators import mitre, nvd, nvd_snapshots
from vulnsift.session import run_concurrently
from vulnsift.streaming.job import (
    StreamJob,
    create_append_job,
    create_foreach_batch_writer,
)
from vulnsift.streaming.live_table import LiveTable


def nvd_table(entries: DataFrame, location: str) -> StreamJob:
    """Upsert the latest valid entry for each CVE. Late or redelivered pages never overwrite newer data."""
    flattened_df = nvd.flatten_entries(entries)
    table = LiveTable(
        entries.sparkSession,
        f"{location}/table",
        flattened_df.schema,
        nvd_snapshots.upsert,
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.upsert(nvd_snapshots.upsert(batch_df), batch_id)

    return StreamJob(
        create_foreach_batch_writer(flattened_df, location, process_batch), table.read
    )


def nvd_change_feed(entries: DataFrame, location: str) -> StreamJob:
    """Emit each CVE modification once, in the first micro-batch that contains it."""
    changes_df = project(
        entries.filter("cve_id != ''"),
        "cve_id",
        last_modified="coalesce(last_modified, '')",
        vuln_status="coalesce(vuln_status, '')",
    )
    return create_append_job(changes_df.dropDuplicates(), location)


def mitre_table(files: DataFrame, location: str) -> StreamJob:
    """Upsert one record per CVE, and record files that cannot be decoded in the ``quarantine`` side table."""
    spark = files.sparkSession
    flattened_df = mitre.flatten_files(files)
    table = LiveTable(
        spark,
        f"{location}/table",
        mitre.records(flattened_df).schema,
        mitre.one_per_cve,
    )
    quarantine = LiveTable(
        spark, f"{location}/quarantine", mitre.select_skipped_files(flattened_df).schema
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_df.persist()
        try:
            run_concurrently(
                spark,
                lambda: table.upsert(
                    mitre.one_per_cve(mitre.records(batch_df)), batch_id
                ),
                lambda: quarantine.upsert(
                    mitre.select_skipped_files(batch_df), batch_id
                ),
            )
        finally:
            batch_df.unpersist()

    return StreamJob(
        create_foreach_batch_writer(flattened_df, location, process_batch),
        table.read,
        {"quarantine": quarantine.read},
    )
