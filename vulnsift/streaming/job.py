"""Streaming job definitions that bind a stream to its sink and checkpoint."""

from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery


@dataclass(frozen=True)
class StreamJob:
    """A configured streaming job that can be started or resumed from its checkpoint.

    Attributes:
        read: Returns the current contents of the job's output table.
        side_tables: Read functions for any additional output tables, keyed by name.
    """

    writer: DataStreamWriter
    read: Callable[[], DataFrame]
    side_tables: dict[str, Callable[[], DataFrame]] = field(default_factory=dict)

    def start(self, trigger_interval: str = "1 minute") -> StreamingQuery:
        """Start the query in the background with a processing-time trigger."""
        return self.writer.trigger(processingTime=trigger_interval).start()

    def catch_up(self) -> None:
        """Process all available data, then stop."""
        self.writer.trigger(availableNow=True).start().awaitTermination()


def _create_checkpointed_writer(df: DataFrame, location: str) -> DataStreamWriter:
    return df.writeStream.option("checkpointLocation", f"{location}/checkpoint")


def create_foreach_batch_writer(
    df: DataFrame,
    location: str,
    process_batch: Callable[[DataFrame, int], None],
    mode: str = "append",
) -> DataStreamWriter:
    """Create a checkpointed ``foreachBatch`` writer. The last micro-batch may be replayed after a failure."""
    return (
        _create_checkpointed_writer(df, location)
        .outputMode(mode)
        .foreachBatch(process_batch)
    )


def create_append_job(df: DataFrame, location: str) -> StreamJob:
    """Create a job that appends each row exactly once to a Parquet table."""
    table_path = f"{location}/table"
    writer = (
        _create_checkpointed_writer(df, location)
        .format("parquet")
        .option("path", table_path)
    )
    return StreamJob(
        writer, lambda: df.sparkSession.read.schema(df.schema).parquet(table_path)
    )
