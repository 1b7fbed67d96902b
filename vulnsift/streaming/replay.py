"""Replay landed tables through a streaming job to simulate incremental processing."""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from vulnsift.frames import extend
from vulnsift.session import run_concurrently, new_scratch_dir
from vulnsift.sources.storage import Folder
from vulnsift.sources.tables import read_table, stream_table
from vulnsift.streaming.job import StreamJob


def replay(
    spark: SparkSession,
    data_dir: str,
    tables: Sequence[str],
    job_factory: Callable[[dict[str, DataFrame], str], StreamJob],
    n_deliveries: int = 3,
) -> StreamJob:
    """Split the tables' rows, unchanged, into deliveries and run the job after each delivery lands.

    Rows are hash-partitioned, so many arrive out of order and duplicates can land in different deliveries. The job
    stops after each delivery and resumes from its checkpoint, as it would under a scheduler.

    Args:
        job_factory: Builds the job from the input streams, keyed by table name, and an output location.
    """
    scratch_dir = Folder(spark, new_scratch_dir(spark, "replay"))

    def stage_deliveries(table: str) -> None:
        delivery_expr = (
            f"pmod(xxhash64(_metadata.file_name, _metadata.row_index), {n_deliveries})"
        )
        df = extend(read_table(spark, data_dir, table), delivery=delivery_expr)
        df.write.parquet(scratch_dir / f"held/{table}", partitionBy="delivery")

    def build_job() -> StreamJob:
        for table in tables:
            scratch_dir.make_folder(f"landed/{table}.parquet")
        return job_factory(
            {
                table: stream_table(spark, scratch_dir / "landed", table)
                for table in tables
            },
            scratch_dir / "output",
        )

    job, *_ = run_concurrently(
        spark, build_job, *(partial(stage_deliveries, table) for table in tables)
    )
    for delivery_id in range(n_deliveries):
        for staged_path in scratch_dir.find(f"held/*/delivery={delivery_id}"):
            scratch_dir.move(
                staged_path, f"landed/{staged_path.split('/')[1]}.parquet/{delivery_id}"
            )
        job.catch_up()
    return job


def replay_table(
    spark: SparkSession,
    data_dir: str,
    table: str,
    job_factory: Callable[[DataFrame, str], StreamJob],
) -> DataFrame:
    """Run `replay` on a single table and return the job's output."""
    return replay(
        spark,
        data_dir,
        [table],
        lambda streams, location: job_factory(streams[table], location),
    ).read()
