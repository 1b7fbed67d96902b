"""Read and write pages as a sharded, deduplicated WARC archive.

Output is deterministic: the same pages and arguments produce byte-identical files regardless of input order or
partitioning. Records are globally sorted by URL. An archive is committed by its manifest and consists only of the
files listed there, so readers never see orphaned files from lost executors or failed runs.
"""

from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vulnsift.frames import aggregate, extend, project, union_by_name
from vulnsift.functions.sql import literal
from vulnsift.llm.columns import map_to_rows
from vulnsift.llm.tasks import warc_files
from vulnsift.operators.skew import (
    find_hot_keys,
    find_hot_keys_from_counts,
    salted_join,
)
from vulnsift.session import checkpoint, checkpoint_and_count, get_shuffle_partitions
from vulnsift.sources.storage import Folder, generate_sortable_id

MANIFEST = "file STRING, n_records BIGINT, n_bytes BIGINT, sha256 STRING, first_url STRING, last_url STRING"
RECORDS = "page_id BIGINT, url STRING, record_type STRING, record_id STRING, refers_to_record STRING, payload BINARY"

# Target uncompressed shard size, which compresses to roughly one file of the default size.
SHARD_BYTES = 4 << 30

_COMMITTED = "manifest/_COMMITTED"
_HEADER_BYTES = 600
_SAMPLES_PER_SHARD = 32


def _with_page_metadata(pages: DataFrame) -> DataFrame:
    """Add the payload size and digest, and a sort key that orders pages by URL, id and content."""
    df = project(
        pages,
        page_id="bigint(page_id)",
        url="make_valid_utf8(url)",
        payload="CAST(coalesce(html, '') AS BINARY)",
    )
    df = extend(df, n_bytes="bigint(length(payload))", digest="sha1(payload)")
    sortable_id = "lpad(hex(page_id ^ shiftleft(1L, 63)), 16, '0')"
    return extend(
        df,
        sort_key=f"concat_ws(chr(0), coalesce(url, ''), coalesce({sortable_id}, ''), digest)",
    )


def _build_page_index(page_metadata: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Return each page's ``sort_key``, estimated stored size and, for revisits, the original response's key and URL."""
    pages, totals = checkpoint_and_count(page_metadata)
    latest = "max(struct(page_id, sort_key, url))"
    duplicates = checkpoint(
        aggregate(pages, "digest", "n_bytes", n_rows="count(*)", latest=latest).filter(
            "n_rows > 1"
        )
    )
    hot_keys = find_hot_keys_from_counts(duplicates, "digest", totals["n_rows"])
    pages = salted_join(
        pages,
        duplicates,
        ["digest", "n_bytes"],
        "left",
        hot=hot_keys,
        spread_by="sort_key",
    )
    original = f"IF(n_bytes >= {min_revisit_bytes} AND latest.sort_key != sort_key, latest, NULL)"
    index = project(
        extend(pages, original=original),
        "sort_key",
        stored_bytes=f"{_HEADER_BYTES} + IF(original IS NULL, n_bytes, 0)",
        original_key="original.sort_key",
        original_url="original.url",
    )
    return checkpoint(index)


def _compute_shard_boundaries(index: DataFrame, n_shards: int | None) -> list[str]:
    """Compute the sort keys that split the pages into ranges of roughly equal byte size.

    Spark's range partitioner samples randomly. Here pages are sampled by key hash, weighted by size, so the sample is
    deterministic and contains about `_SAMPLES_PER_SHARD` keys per shard.
    """
    (total_bytes,) = index.selectExpr("coalesce(sum(stored_bytes), 0)").first()
    n_shards = n_shards or max(
        get_shuffle_partitions(index.sparkSession), total_bytes // SHARD_BYTES
    )
    stride = total_bytes // (n_shards * _SAMPLES_PER_SHARD) + 1
    sample = (
        index.filter(f"pmod(xxhash64(sort_key), {stride}) < stored_bytes")
        .select("sort_key")
        .distinct()
    )
    keys = sorted(key for (key,) in sample.collect())
    return sorted(
        {keys[len(keys) * shard // n_shards] for shard in range(1, n_shards) if keys}
    )


def _shard_id_expr(boundaries: list[str]) -> str:
    """Build SQL that counts the boundaries at or below ``sort_key`` using binary search."""
    if not boundaries:
        return "0"
    steps = literal([1 << bit for bit in reversed(range(len(boundaries).bit_length()))])
    condition = f"get({literal(boundaries)}, below + step - 1) <= sort_key"
    return (
        f"aggregate({steps}, 0, (below, step) -> IF({condition}, below + step, below))"
    )


def write_warc(
    pages: DataFrame,
    location: str,
    captured_at: datetime,
    n_shards: int | None = None,
    max_file_bytes: int = 1 << 30,
    min_revisit_bytes: int = 1000,
) -> DataFrame:
    """Write one record for each ``(page_id, url, html)`` row and return the manifest.

    Pages are deduplicated by payload: the page with the largest id, then the last URL, is written as a response, and
    the rest as revisits of it. Exact duplicates of that row are also written as responses. A null ``html`` becomes an
    empty payload, a missing URL becomes ``about:blank``, and a null id sorts first and is omitted from the record.
    Other columns are ignored. Empty input produces an archive with no WARC files.

    Args:
        location: Output directory. Must not contain an archive, and executors must be able to access it via PyArrow.
        captured_at: Timestamp for all records. A naive datetime is treated as UTC.
        n_shards: Number of URL ranges, each written by one task. Defaults to one per `SHARD_BYTES` of records, and
            at least one per shuffle partition.
        max_file_bytes: Maximum compressed file size. Only a file containing a single page can exceed it.
        min_revisit_bytes: Minimum payload size to deduplicate. For smaller payloads, a revisit would save no space.
    """
    spark = pages.sparkSession
    folder = Folder(spark, location)
    if folder.has(_COMMITTED):
        raise FileExistsError(f"{location} already holds an archive")
    enriched_pages = _with_page_metadata(pages)
    index = _build_page_index(enriched_pages.drop("payload"), min_revisit_bytes)
    boundaries = _compute_shard_boundaries(index, n_shards)
    # Flag each revisit with a marker row sorted just before it, since a join would shuffle the payloads again.
    revisit_markers = index.filter("original_key IS NOT NULL").select(
        "sort_key", "original_key", "original_url"
    )
    records = extend(
        union_by_name([enriched_pages, revisit_markers]),
        shard=_shard_id_expr(boundaries),
    )
    sharded = records.repartitionById(len(boundaries) + 1, "shard")
    sharded = sharded.sortWithinPartitions(
        "shard", "sort_key", F.isnull("original_key")
    )

    date = f"{captured_at.astimezone(UTC) if captured_at.tzinfo else captured_at:%Y-%m-%dT%H:%M:%SZ}"
    folder.make_folder("")
    manifest = map_to_rows(
        sharded,
        partial(warc_files.write_shards, folder.location, date, max_file_bytes),
        MANIFEST,
    )
    _commit_manifest(manifest, folder)
    return read_manifest(spark, location)


def _commit_manifest(manifest: DataFrame, folder: Folder) -> None:
    """Write the manifest to a unique staging directory, then commit it by renaming the directory."""
    staging_dir = f"manifest-{generate_sortable_id()}.open"
    manifest.write.json(folder / staging_dir)
    folder.write_text(f"{staging_dir}/_COMMITTED")
    folder.move(staging_dir, "manifest")


def read_manifest(spark: SparkSession, location: str) -> DataFrame:
    """Read an archive's manifest, which lists its files with their sizes, digests and URL ranges."""
    folder = Folder(spark, location)
    if not folder.has(_COMMITTED):
        raise FileNotFoundError(f"{location} holds no finished archive")
    return spark.read.schema(MANIFEST).json(folder / "manifest")


def read_warc(spark: SparkSession, location: str) -> DataFrame:
    """Read one `RECORDS` row per page. Revisits have a null ``payload``. Corrupt or truncated files raise an error."""
    manifest = read_manifest(spark, location)
    n_files, n_bytes = manifest.selectExpr(
        "count(*)", "coalesce(sum(n_bytes), 0)"
    ).first()
    n_tasks = max(1, min(n_files, max(get_shuffle_partitions(spark), n_bytes >> 27)))
    read_partition = partial(warc_files.read_files, Folder(spark, location).location)
    # Drop the size statistics, or Spark would assume the records are as small as the manifest and broadcast-join them.
    manifest_without_stats = spark.createDataFrame(manifest.rdd, MANIFEST)
    return map_to_rows(
        manifest_without_stats.repartitionByRange(n_tasks, "file"),
        read_partition,
        RECORDS,
    )


def resolve_revisits(records: DataFrame, **payload_exprs: str) -> DataFrame:
    """Return ``(page_id, url, record_type, refers_to)`` per record, plus ``payload_exprs`` over its full ``payload``.

    A revisit takes its values from the original response, whose page id is ``refers_to``. Only the computed values are
    checkpointed and joined, so pass ``payload="payload"`` only if the raw bytes are needed.
    """
    projected = project(records, "* EXCEPT (payload)", **payload_exprs)
    checkpointed, totals = checkpoint_and_count(
        projected, n_revisits="record_type = 'revisit'"
    )
    responses = checkpointed.filter("record_type = 'response'")
    revisits = checkpointed.filter("record_type = 'revisit'").drop(*payload_exprs)
    targets = project(
        responses, *payload_exprs, refers_to_record="record_id", refers_to="page_id"
    )
    hot_keys = find_hot_keys(revisits, "refers_to_record", totals["n_revisits"])
    resolved = salted_join(
        revisits,
        targets,
        ["refers_to_record"],
        "left",
        hot=hot_keys,
        spread_by="record_id",
    )
    combined = responses.unionByName(resolved, allowMissingColumns=True)
    return combined.select("page_id", "url", "record_type", "refers_to", *payload_exprs)
