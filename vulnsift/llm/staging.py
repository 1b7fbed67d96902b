"""Run a pipeline of stages over a corpus, checkpointing each one so that an interrupted run can resume.

Each stage writes to ``<checkpoint_dir>/<stage>/<input hash>-<attempt>/`` and is complete once its marker file exists.
The input hash prevents stale output from being reused after the tables change. Nothing is overwritten or deleted.
"""

import hashlib
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from vulnsift.session import observe_counts
from vulnsift.sources.storage import Folder, generate_sortable_id

log = logging.getLogger(__name__)

Stage = tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]

_FINISHED_MARKER = "_FINISHED"


def _fingerprint_tables(spark: SparkSession, paths: Sequence[str]) -> str:
    """Return a fingerprint that changes when a table file is added, removed or rewritten. Reads only file metadata."""
    files_df = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(list(paths))
    )
    return str(
        tuple(
            files_df.selectExpr(
                "count(*)", "bit_xor(xxhash64(path, length, modificationTime))"
            ).first()
        )
    )


def run_stages(
    spark: SparkSession,
    stages: Sequence[Stage],
    data_dir: str,
    tables: Sequence[str],
    checkpoint_dir: str,
) -> DataFrame:
    """Run each stage on the previous stage's stored output, and return the final output.

    Stages already completed in ``checkpoint_dir`` for the same input files are skipped. Changes to stage code are not
    detected, so use a new directory after making any.

    Args:
        tables: All Parquet tables in ``data_dir`` that the stages read. The first is the input to the first stage.
    """
    paths = [f"{data_dir}/{table}.parquet" for table in tables]
    folder = Folder(spark, checkpoint_dir)
    docs = spark.read.parquet(paths[0])
    lineage_key = _fingerprint_tables(spark, paths)
    for name, stage in stages:
        prefix = f"{name}/{hashlib.sha256(lineage_key.encode()).hexdigest()[:16]}"
        if markers := folder.find(f"{prefix}-*/{_FINISHED_MARKER}"):
            lineage_key = min(markers).removesuffix(f"/{_FINISHED_MARKER}")
            log.info("%s was finished earlier, in %s", name, folder / lineage_key)
        else:
            lineage_key = f"{prefix}-{generate_sortable_id()}"
            output_df, counts = observe_counts(stage(spark, docs, data_dir))
            output_df.write.parquet(folder / lineage_key)
            folder.write_text(f"{lineage_key}/{_FINISHED_MARKER}")
            log.info(
                "%s left %d rows in %s",
                name,
                counts.get["n_rows"],
                folder / lineage_key,
            )
        docs = spark.read.parquet(folder / lineage_key)
    return docs
