r"""Cross-document line deduplication, with an index that supports incremental inserts and deletes.

Texts are split at ``\n``. A line's key is the line trimmed of ASCII whitespace and with A-Z lower-cased. A key that
meets the minimum length and occurs in two or more documents is *repeated*. Its owner, the smallest ``doc_id`` that
contains it, keeps those lines, and they are removed from all other documents.

The index has three tables. Keys are stored as 128-bit hashes, in the columns ``key`` and ``check``.

* ``references``: which documents contain which keys. Used to find the next owner after a delete.
* ``counts``: each key's exact document count and its owner.
* ``filters``: a cuckoo filter of the repeated keys for each shard. Most lines are not repeated, so these compact
  filters discard them before the join with ``counts``.
"""

import math
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vulnsift.frames import aggregate, extend, single_row_df, project, union_by_name
from vulnsift.functions.sql import let, struct
from vulnsift.llm.columns import (
    ROW_KEY,
    join_findings,
    unique_column_name,
    materialize_for_join,
    keyed_texts,
    map_to_rows,
    with_struct_fields,
)
from vulnsift.llm.tasks import cuckoo
from vulnsift.llm.tasks.lines import keyed_lines
from vulnsift.operators.skew import find_hot_keys, salted_join
from vulnsift.session import checkpoint, checkpoint_and_count, get_shuffle_partitions

_KEY_COLUMNS = ["key", "check"]
_TABLES = {
    "references": dict(key="BIGINT", check="BIGINT", doc_id="BIGINT"),
    "counts": dict(key="BIGINT", check="BIGINT", n_docs="BIGINT", owner="BIGINT"),
    "filters": dict(shard="BIGINT", content="BINARY"),
}
_FILTER_SCHEMA = "shard BIGINT, content BINARY"


@dataclass(frozen=True)
class LineIndex:
    """An immutable snapshot of the index. Updates return a new snapshot and leave this one usable.

    Apart from the filters, an update stores only the affected rows, as a delta on top of the previous tables.
    `save` compacts these deltas; call it every few dozen updates, and before the session ends.
    """

    references: DataFrame
    counts: DataFrame
    filters: DataFrame
    min_length: int
    keys_per_shard: int
    n_shards: int
    n_repeated: int

    @classmethod
    def empty(
        cls, spark: SparkSession, min_length: int = 10, keys_per_shard: int = 1_000_000
    ) -> "LineIndex":
        """Create an empty index.

        Args:
            min_length: Lines whose keys have fewer code points are never removed.
            keys_per_shard: The number of repeated keys per filter above which the index is resharded.
        """
        empty_df = single_row_df(spark).filter("false")
        tables = {
            name: project(
                empty_df,
                **{
                    column: f"CAST(NULL AS {dtype})"
                    for column, dtype in columns.items()
                },
            )
            for name, columns in _TABLES.items()
        }
        n_shards = get_shuffle_partitions(spark)
        return cls(
            **tables,
            min_length=min_length,
            keys_per_shard=keys_per_shard,
            n_shards=n_shards,
            n_repeated=0,
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "LineIndex":
        """Load an index written by `save`."""
        settings = spark.read.parquet(f"{path}/settings").first().asDict()
        return cls(
            **{name: spark.read.parquet(f"{path}/{name}") for name in _TABLES},
            **settings,
        )

    def save(self, path: str) -> "LineIndex":
        """Write the index to a new path and reload it. Settings are written last, so a partial write cannot be loaded."""
        spark = self.counts.sparkSession
        for name in _TABLES:
            getattr(self, name).write.parquet(f"{path}/{name}")
        settings = {
            name: str(value)
            for name, value in vars(self).items()
            if name not in _TABLES
        }
        project(single_row_df(spark), **settings).write.parquet(f"{path}/settings")
        return self.load(spark, path)

    def lines_of(self, docs: DataFrame) -> DataFrame:
        """Return the documents' line keys, checkpointed so that `insert` and `remove_repeats` can reuse them."""
        texts = keyed_texts(docs.filter("doc_id IS NOT NULL"))
        texts = project(
            texts, "text_hash", doc_id="bigint(doc_id)", text="make_valid_utf8(text)"
        )
        schema = "doc_id BIGINT, text_hash BIGINT, line INT, key BIGINT, check BIGINT"
        return checkpoint(
            texts.mapInArrow(partial(keyed_lines, self.min_length), schema)
        )

    def insert(self, docs: DataFrame, lines: DataFrame | None = None) -> "LineIndex":
        """Add documents to the index. This is idempotent. Rows that share an id count as one document."""
        incoming_refs = (
            (self.lines_of(docs) if lines is None else lines)
            .select(*_KEY_COLUMNS, "doc_id")
            .distinct()
        )
        new_refs = checkpoint(
            incoming_refs.join(self.references, [*_KEY_COLUMNS, "doc_id"], "anti")
        )
        increments = aggregate(
            new_refs, *_KEY_COLUMNS, n_added="count(*)", lowest="min(doc_id)"
        ).join(self.counts, _KEY_COLUMNS, "left")
        changes = project(
            increments,
            *_KEY_COLUMNS,
            n_before="coalesce(n_docs, 0)",
            n_docs="coalesce(n_docs, 0) + n_added",
            owner="least(owner, lowest)",
        )
        return self._changed(self.references.unionByName(new_refs), changes)

    def delete(self, doc_ids: DataFrame) -> "LineIndex":
        """Remove documents by ``doc_id``, as if they had never been inserted. Unknown ids are ignored."""
        deleted_ids = materialize_for_join(
            project(doc_ids, doc_id="bigint(doc_id)").distinct()
        )
        remaining_refs = self.references.join(deleted_ids, "doc_id", "anti")
        decrements = materialize_for_join(
            aggregate(
                self.references.join(deleted_ids, "doc_id", "semi"),
                *_KEY_COLUMNS,
                n_lost="count(*)",
            )
        )
        new_counts = aggregate(
            remaining_refs.join(decrements, _KEY_COLUMNS, "semi"),
            *_KEY_COLUMNS,
            n_docs="count(*)",
            owner="min(doc_id)",
        )
        changes = decrements.join(new_counts, _KEY_COLUMNS, "left").fillna(0, "n_docs")
        return self._changed(
            remaining_refs,
            project(
                changes, *_KEY_COLUMNS, "n_docs", "owner", n_before="n_docs + n_lost"
            ),
        )

    def _by_shard(self, keys: DataFrame, *filters: DataFrame) -> DataFrame:
        """Partition and sort distinct keys by shard, with each shard's filter row first."""
        rows = union_by_name(
            [extend(keys, shard=f"pmod(check, {self.n_shards})"), *filters]
        )
        return rows.repartition("shard").sortWithinPartitions(
            "shard", F.col("key").isNotNull()
        )

    def _built_filters(self, counts: DataFrame) -> DataFrame:
        repeated_keys = self._by_shard(
            counts.filter("n_docs > 1").select(*_KEY_COLUMNS)
        )
        return checkpoint(
            map_to_rows(repeated_keys, cuckoo.build_filters, _FILTER_SCHEMA)
        )

    def _changed(self, references: DataFrame, changes: DataFrame) -> "LineIndex":
        """Upsert the counts and return a new snapshot. Filters are updated incrementally and rebuilt on overflow."""
        is_added = "n_before < 2 AND n_docs > 1"
        is_removed = "n_before > 1 AND n_docs < 2"
        changes, totals = checkpoint_and_count(
            changes, n_entering=is_added, n_leaving=is_removed
        )
        counts = self.counts.join(changes, _KEY_COLUMNS, "anti").unionByName(
            changes.filter("n_docs > 0").drop("n_before")
        )
        n_repeated = self.n_repeated + totals["n_entering"] - totals["n_leaving"]
        index = replace(
            self, references=references, counts=counts, n_repeated=n_repeated
        )

        if n_repeated > self.n_shards * self.keys_per_shard or not self.n_repeated:
            index = replace(
                index,
                n_shards=max(
                    self.n_shards, math.ceil(2 * n_repeated / self.keys_per_shard)
                ),
            )
            return replace(index, filters=index._built_filters(counts))

        filter_changes = project(
            changes.filter(f"{is_added} OR {is_removed}"),
            *_KEY_COLUMNS,
            is_added=is_added,
        )
        updated = map_to_rows(
            self._by_shard(filter_changes, self.filters),
            cuckoo.update_filters,
            _FILTER_SCHEMA,
        )
        updated, totals = checkpoint_and_count(updated, n_overflown="content IS NULL")
        if totals["n_overflown"]:
            shard_matches = F.expr(f"shard = pmod(check, {self.n_shards})")
            rebuilt = self._built_filters(
                counts.join(updated.filter("content IS NULL"), shard_matches, "semi")
            )
            updated = updated.filter("content IS NOT NULL").unionByName(rebuilt)
        return replace(index, filters=updated)

    def remove_repeats(
        self, docs: DataFrame, lines: DataFrame | None = None, with_counts: bool = True
    ) -> DataFrame:
        """Remove lines from ``text`` that are repeated in the index and owned by another document.

        ``with_counts`` appends ``n_lines``, the original line count, and ``n_dropped``. Pass the original texts so
        that, after a delete, lines are restored in the documents that now own them.

        A null or empty text counts as one empty line and is unchanged. If every line is removed, the text becomes
        empty. Rows with a null id are unchanged and do not affect other documents.
        """
        lines = self.lines_of(docs) if lines is None else lines
        probe_rows = self._by_shard(
            lines.select(*_KEY_COLUMNS).distinct(), self.filters
        )
        candidate_keys = probe_rows.mapInArrow(
            cuckoo.probe_filters, "key BIGINT, check BIGINT"
        )
        owners = candidate_keys.join(self.counts.filter("n_docs > 1"), _KEY_COLUMNS)

        hot_keys = find_hot_keys(lines, "key")
        dropped_lines = salted_join(
            lines, owners, _KEY_COLUMNS, "inner", hot=hot_keys, spread_by="doc_id, line"
        ).filter("doc_id != owner")
        dropped_lines = materialize_for_join(
            aggregate(dropped_lines, *ROW_KEY, lines="collect_set(line)"),
            "48 + 4 * size(lines)",
        )

        dropped_col = unique_column_name(docs, "lost")
        retained_lines = f"transform(array_except(sequence(0, size(lines) - 1), {dropped_col}.lines), place -> lines[place])"
        deduped_text = let(
            "lines", r"split(text, '\n', -1)", rf"array_join({retained_lines}, '\n')"
        )
        count_exprs = dict(
            n_lines=r"bigint(coalesce(octet_length(text) - octet_length(replace(text, '\n')), 0) + 1)",
            n_dropped=f"bigint(coalesce(array_size({dropped_col}.lines), 0))",
        )
        result = struct(
            text=f"IF({dropped_col} IS NULL, text, {deduped_text})",
            **(count_exprs if with_counts else {}),
        )
        return with_struct_fields(
            join_findings(docs, dropped_lines, dropped_col), F.expr(result)
        ).drop(dropped_col)


def dedupe_lines(
    docs: DataFrame, min_length: int = 10, with_counts: bool = True
) -> DataFrame:
    """Build an index from ``docs`` and deduplicate their lines with `LineIndex.remove_repeats`."""
    index = LineIndex.empty(docs.sparkSession, min_length)
    lines = index.lines_of(docs)
    return index.insert(docs, lines).remove_repeats(docs, lines, with_counts)
