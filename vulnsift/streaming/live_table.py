"""A merge-on-read Parquet table for streaming upserts.

    <table>/<batch id>-<attempt>/              a part: one micro-batch, or the result of compacting several parts
    <table>/<batch id>-<attempt>/_PUBLISHED    commit marker listing the active parts as of this commit

An upsert writes only its own batch, and parts are merged on read. When there are too many, the writer compacts the
newest parts, including an older one only if their combined size is comparable to it. Each row is therefore rewritten
about log n times, and small batches do not rewrite a large table. A part is committed once its marker is written, so
readers see only complete batches, and a batch replayed after a restart is detected and skipped. Parts not listed in
the latest marker can be deleted.
"""

import json
from collections.abc import Callable
from contextlib import suppress
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from vulnsift.functions.sql import is_in
from vulnsift.sources.dated_table import PUBLISHED_MARKER
from vulnsift.sources.storage import Folder, generate_sortable_id

MergeFn = Callable[[DataFrame], DataFrame]

N_BUCKETS = 1024


class _Part(NamedTuple):
    batch_id: int
    name: str
    n_bytes: int


def keep_all(rows: DataFrame) -> DataFrame:
    """Return the rows unchanged. Used as the merge function for append-only tables."""
    return rows


class LiveTable:
    """A merge-on-read table that supports a single writer and concurrent readers.

    Args:
        merge_fn: Reduces rows to one per key. Merging parts separately and then merging the results must be
            equivalent to merging all rows at once. May use ``batch_id``, the ID of the batch that wrote each row.
        max_parts: Maximum number of parts to merge on read. Must be at least two.
        lookup_key: Join key used by `touched_by_last_batch`. Files are sorted by its hash bucket, so lookups can
            skip most of each file using Parquet statistics.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        schema: StructType,
        merge_fn: MergeFn = keep_all,
        max_parts: int = 16,
        lookup_key: str | None = None,
    ):
        self._spark = spark
        self._folder = Folder(spark, location)
        self._columns = schema.fieldNames()
        metadata_fields = StructField("batch_id", LongType()), StructField(
            "key_bucket", IntegerType()
        )
        self._stored_schema = StructType([*schema, *metadata_fields])
        self._merge = merge_fn
        self._max_parts = max_parts
        self._lookup_key = lookup_key

    def _parts(self) -> list[_Part]:
        """Return the active parts, oldest first. Markers truncated by a failed write are ignored."""
        for name in self._folder.find_last_first("[0-9]*"):
            if self._folder.has(f"{name}/{PUBLISHED_MARKER}"):
                with suppress(json.JSONDecodeError):
                    return [
                        _Part(*part)
                        for part in json.loads(
                            self._folder.read_text(f"{name}/{PUBLISHED_MARKER}")
                        )
                    ]
        return []

    def _scan(self, parts: list[_Part]) -> DataFrame:
        if not parts:
            return self._spark.createDataFrame([], self._stored_schema).filter("false")
        return self._spark.read.schema(self._stored_schema).parquet(
            *(self._folder / part.name for part in parts)
        )

    def _is_replay(self, batch_id: int, parts: list[_Part]) -> bool:
        """Return whether the batch is already committed.

        Only the last batch can be replayed. An older ID raises, since skipping it would silently drop new rows.
        """
        last_batch_id = parts[-1].batch_id if parts else -1
        if batch_id < last_batch_id:
            raise RuntimeError(
                f"{self._folder.location} is at batch {last_batch_id}, not {batch_id}: was the checkpoint lost?"
            )
        return batch_id == last_batch_id

    def _write(
        self, rows: DataFrame, batch_id: int, retained_parts: list[_Part]
    ) -> list[_Part]:
        """Write ``rows`` as a new part, commit it along with ``retained_parts`` and return the active parts."""
        name = f"{batch_id:012}-{generate_sortable_id()}"
        bucket_expr = (
            f"int(pmod(xxhash64({self._lookup_key}), {N_BUCKETS}))"
            if self._lookup_key
            else "0"
        )
        output_df = rows.selectExpr(
            *self._columns, f"{batch_id}L AS batch_id", f"{bucket_expr} AS key_bucket"
        )
        output_df.sortWithinPartitions("key_bucket").write.parquet(self._folder / name)
        parts = [*retained_parts, _Part(batch_id, name, self._folder.size_of(name))]
        self._folder.write_text(f"{name}/{PUBLISHED_MARKER}", json.dumps(parts))
        return parts

    def _compact(self, parts: list[_Part]) -> list[_Part]:
        start_index = len(parts) - 2
        while start_index and parts[start_index - 1].n_bytes <= 2 * sum(
            part.n_bytes for part in parts[start_index:]
        ):
            start_index -= 1
        df = self._scan(parts[start_index:])
        merged_df = df.hint("rebalance") if self._merge is keep_all else self._merge(df)
        return self._write(merged_df, parts[-1].batch_id, parts[:start_index])

    def touched_by_last_batch(self) -> DataFrame:
        """Return all stored rows whose lookup key appears in the last batch, unmerged and with their ``batch_id``."""
        parts = self._parts()
        stored_df = self._scan(parts)
        batch_df = self._scan(parts[-1:])
        buckets = [
            bucket for (bucket,) in batch_df.select("key_bucket").distinct().collect()
        ]
        pruned_df = (
            stored_df
            if len(buckets) == N_BUCKETS
            else stored_df.filter(is_in("key_bucket", buckets))
        )
        return pruned_df.join(
            batch_df.select(self._lookup_key), self._lookup_key, "left_semi"
        )

    def read(self) -> DataFrame:
        """Read the table as of the last committed batch."""
        parts = self._parts()
        df = self._scan(parts)
        return (self._merge(df) if len(parts) > 1 else df).selectExpr(*self._columns)

    def upsert(self, rows: DataFrame, batch_id: int) -> None:
        """Upsert a batch, which must contain at most one row per key."""
        parts = self._parts()
        if not self._is_replay(batch_id, parts):
            self._write(
                rows,
                batch_id,
                self._compact(parts) if len(parts) >= self._max_parts else parts,
            )

    def replace(self, rows: DataFrame, batch_id: int) -> None:
        """Overwrite the table with ``rows`` as of the given batch."""
        if not self._is_replay(batch_id, self._parts()):
            self._write(rows, batch_id, [])
