"""Reader for JSON files that contain one arbitrarily large array, such as a full catalogue or a year of records.

Each file is streamed once and split into small documents that are parsed in parallel, so it does not have to fit in a
single column value or task.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from vulnsift.frames import aggregate
from vulnsift.functions import paths
from vulnsift.operators.skew import find_hot_keys_from_counts, salted_join
from vulnsift.session import checkpoint, checkpoint_and_count
from vulnsift.sources.file_tree import list_file_tree
from vulnsift.sources.storage import Folder
from vulnsift.tasks import files

PART_BYTES = 2 << 20


def read_document_parts(
    spark: SparkSession, root: str, field: str | None = None
) -> DataFrame:
    """Split the JSON files under ``root`` into parts, returning ``(file_path, first_position, content)`` per part.

    Args:
        field: Top-level key of the array to split, or None if each file is itself an array.
    """
    listing, n_partitions = list_file_tree(
        spark, root, paths.is_json_file("file_path"), spread_levels=0
    )
    read_parts = partial(
        files.read_json_parts, Folder(spark, root).location, field, PART_BYTES
    )
    return listing.mapInArrow(read_parts, files.PART_COLUMNS).repartition(
        n_partitions, "file_path", "first_position"
    )


def propagate_file_status(parsed: DataFrame, *trailing_columns: str) -> DataFrame:
    """Checkpoint the parsed parts and apply the file-level ``file_status`` to each. A corrupt file keeps only one row.

    Args:
        trailing_columns: Columns whose values may appear after the array. The last part's value is copied to all parts.
    """
    parts, counts = checkpoint_and_count(parsed, n_cuts="first_position > 0")
    if not counts["n_cuts"]:
        return parts
    file_aggs = {name: f"max_by({name}, first_position)" for name in trailing_columns}
    file_aggs["file_status"] = "coalesce(max(nullif(file_status, 'valid')), 'valid')"
    file_summaries = checkpoint(
        aggregate(parts, "file_path", n_rows="count(*)", **file_aggs)
    )
    hot_keys = find_hot_keys_from_counts(file_summaries, "file_path", counts["n_rows"])
    joined_df = salted_join(
        parts.drop(*file_aggs),
        file_summaries,
        ["file_path"],
        "inner",
        hot=hot_keys,
        spread_by="first_position",
    )
    return joined_df.filter("file_status = 'valid' OR first_position = 0").select(
        *parts.columns
    )
