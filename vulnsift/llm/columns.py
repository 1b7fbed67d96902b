"""Helpers to compute per-document results on executors and attach them to documents with arbitrary extra columns."""

import pickle
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from typing import Any

import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType

from vulnsift.frames import project
from vulnsift.llm.tasks.texts import iter_text_slices, iter_and_release_memory
from vulnsift.session import checkpoint
from vulnsift.tasks.batches import to_record_batches

BROADCAST_BYTES = 32 << 20
ARROW_BATCH_BYTES = 4 << 20

# IDs may be duplicated or null, so results are joined back on a composite key of the ID and a hash of the text.
ROW_KEY = ("doc_id", "text_hash")
_TEXT_HASH = "xxhash64(text)"


class _PickleByValue:
    """Wrapper that serialises its content with cloudpickle and unpickles as that content.

    Broadcasts use plain pickle, which would require executors to import this package.
    """

    def __init__(self, content: Any):
        self._content = content

    def __reduce__(self):
        return pickle.loads, (cloudpickle.dumps(self._content),)


def broadcast_model(spark: SparkSession, model: Any) -> Broadcast:
    """Broadcast an object of bounded size whose classes are defined in `vulnsift.llm.tasks`."""
    return spark.sparkContext.broadcast(_PickleByValue(model))


@contextmanager
def lend(spark: SparkSession, model: Any) -> Iterator[Broadcast]:
    """Call `broadcast_model` and destroy the broadcast on exit. Materialise dependent results inside the block."""
    broadcast = broadcast_model(spark, model)
    try:
        yield broadcast
    finally:
        broadcast.destroy()


def _use_small_batches() -> None:
    """Reduce the Arrow batch size unless already set. Several copies of a default 64 MB batch would be held off-heap."""
    key = "spark.sql.execution.arrow.maxBytesPerBatch"
    conf = SparkSession.active().conf
    if conf.get(key, None) is None:
        conf.set(key, ARROW_BATCH_BYTES)


def map_texts(
    func: Callable[..., Iterable[tuple]], fields: str, *columns: Column
) -> Column:
    """Apply ``func`` to the ``text`` column as an Arrow UDF, returning a struct with the DDL schema ``fields``.

    ``func`` receives small Arrow slices of the texts and any additional columns, and returns one tuple per row.
    """
    return_type = DataType.fromDDL(fields)
    arrow_type = to_arrow_type(return_type)

    def process_batch(*arrays: pa.Array) -> pa.Array:
        rows = (
            row
            for chunk in iter_text_slices(arrays[0])
            for row in func(*(array[chunk] for array in arrays))
        )
        return pa.array(list(iter_and_release_memory(rows)), arrow_type)

    _use_small_batches()
    # Mark the UDF nondeterministic, or Spark would re-evaluate it for every filter on its result.
    udf = F.arrow_udf(process_batch, return_type).asNondeterministic()
    return udf(F.make_valid_utf8("text"), *columns)


def map_to_rows(
    df: DataFrame, func: Callable[[Iterator], Iterable[tuple]], columns: str
) -> DataFrame:
    """Run `DataFrame.mapInArrow` with a function that converts a partition's record batches into row tuples."""
    schema = to_arrow_schema(DataType.fromDDL(columns))
    _use_small_batches()
    return df.mapInArrow(
        lambda batches: iter_and_release_memory(
            to_record_batches(func(batches), schema)
        ),
        columns,
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it no longer collides with a column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Evaluate a struct once and add its fields as top-level columns, overwriting columns with the same names."""
    temp_col = unique_column_name(df, "computed")
    struct_df = df.withColumn(temp_col, struct_col)
    fields = struct_df.schema[temp_col].dataType.names
    return struct_df.withColumns(
        {field: F.col(temp_col)[field] for field in fields}
    ).drop(temp_col)


def keyed_texts(docs: DataFrame) -> DataFrame:
    """Select the `ROW_KEY` columns and ``text`` for every document."""
    return project(docs, "doc_id", text_hash=_TEXT_HASH, text="text")


def materialize_for_join(df: DataFrame, row_bytes: str = "32") -> DataFrame:
    """Checkpoint a DataFrame and add a broadcast hint if its estimated size is at most `BROADCAST_BYTES`.

    A larger one is shuffled directly from the checkpoint, which lets AQE split skewed keys on the join's other side.
    """
    observation = Observation()
    checkpointed_df = checkpoint(
        df.observe(observation, F.expr(f"coalesce(sum({row_bytes}), 0) AS n_bytes"))
    )
    return (
        F.broadcast(checkpointed_df)
        if observation.get["n_bytes"] <= BROADCAST_BYTES
        else checkpointed_df
    )


def join_findings(
    docs: DataFrame, findings: DataFrame, name: str, how: str = "left"
) -> DataFrame:
    """Join ``findings``, which must be unique per `ROW_KEY`, to the documents as the struct column ``name``."""
    join_condition = f"doc_id <=> {name}.doc_id AND {_TEXT_HASH} = {name}.text_hash"
    return docs.join(
        findings.select(F.struct("*").alias(name)), F.expr(join_condition), how
    )
