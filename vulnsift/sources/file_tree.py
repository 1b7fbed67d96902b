"""Distributed reader for directory trees with many small files, such as one file per CVE.

Spark's built-in file sources hold the full listing on the driver and skip empty files. This reader runs both the
listing and the reads on executors, and returns a row for each empty file so that it can be reported.
"""

from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from vulnsift.frames import single_row_df, project
from vulnsift.session import checkpoint
from vulnsift.sources.storage import Folder
from vulnsift.tasks import files

_MIN_LISTING_TASKS = 16
# Opening a file on an object store takes about as long as reading this many bytes.
_FILE_OPEN_COST_BYTES = 128 << 10
_BYTES_PER_TASK = 128 << 20
_TASKS_PER_CORE = 4


def estimate_max_read_tasks(
    spark: SparkSession, n_bytes: int, bytes_per_task: int = _BYTES_PER_TASK
) -> int:
    """Estimate the maximum useful number of read tasks for the given total input size.

    A few tasks per core spread the open cost of any number of files. Beyond that, the count scales only with size.
    """
    return (
        _TASKS_PER_CORE * spark.sparkContext.defaultParallelism
        + n_bytes // bytes_per_task
    )


def list_file_tree(
    spark: SparkSession,
    root: str,
    path_filter: str = "true",
    spread_levels: int = 1,
    bytes_per_task: int = _BYTES_PER_TASK,
) -> tuple[DataFrame, int]:
    """Return each ``file_path`` relative to ``root``, repartitioned for reading, and the number of partitions.

    Args:
        path_filter: SQL predicate on ``file_path``. Files that don't match are never opened.
        spread_levels: Number of directory levels to distribute across tasks before each task lists recursively.
            Files are then repartitioned by path, so a large directory does not skew the read.
        bytes_per_task: Target amount of work per read task. The partition count is derived from this and the
            listing, and is capped by `estimate_max_read_tasks`.
    """
    location = Folder(spark, root).location
    n_listing_tasks = max(spark.sparkContext.defaultParallelism, _MIN_LISTING_TASKS)
    entries = project(
        single_row_df(spark), file_path="''", is_folder="true", byte_size="0L"
    )
    for level in range(spread_levels + 1):
        is_last_level = level == spread_levels
        partitioned_df = (
            entries.repartition(n_listing_tasks, "file_path") if level else entries
        )
        entries = partitioned_df.mapInArrow(
            partial(files.open_folders, location, is_last_level), files.ENTRY_COLUMNS
        )
        entries = entries.filter(f"IF(is_folder, {not is_last_level}, {path_filter})")

    totals = Observation()
    listing = checkpoint(
        entries.observe(
            totals, F.expr("count(*) AS n_files"), F.expr("sum(byte_size) AS n_bytes")
        )
    )
    n_files = totals.get["n_files"]
    n_bytes = totals.get["n_bytes"] or 0
    target_partitions = max(
        spark.sparkContext.defaultParallelism,
        (n_bytes + n_files * _FILE_OPEN_COST_BYTES) // bytes_per_task,
    )
    n_partitions = min(
        target_partitions, estimate_max_read_tasks(spark, n_bytes, bytes_per_task)
    )
    return listing.repartition(n_partitions, "file_path"), n_partitions


def read_file_tree(
    spark: SparkSession, root: str, path_filter: str = "true", **listing_options: int
) -> DataFrame:
    """Read each file found by `list_file_tree` with these arguments into a ``(file_path, content)`` row."""
    listing, _ = list_file_tree(spark, root, path_filter, **listing_options)
    return listing.mapInArrow(
        partial(files.read_files, Folder(spark, root).location), files.FILE_COLUMNS
    )
