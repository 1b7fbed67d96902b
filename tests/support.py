"""Test helpers for the Spark session, shared tables, and comparing results against reference SQL."""

import io
import math
import os
import uuid
import zipfile
from collections import Counter
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import cache
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from vulnsift.schemas import TABLE_SCHEMAS


def local_session() -> SparkSession:
    spark = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "4g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        # Above this limit, Spark evicts skipped stages first, even the latest, so `collect_stage_metrics` would not find them.
        .config("spark.ui.retainedStages", "100000")
        # A half-hour offset and daylight saving time expose any dependence on the session time zone.
        .config("spark.sql.session.timeZone", "America/St_Johns")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    return spark


@contextmanager
def settings(spark: SparkSession, changes: dict) -> Iterator[None]:
    original_conf = {key: spark.conf.get(key) for key in changes}
    try:
        for key, value in changes.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)


def collect_stage_metrics(spark: SparkSession, action: Callable[[], object]) -> list:
    """Run the action, and return Spark's metrics for each of its stages."""
    sc, tag = spark.sparkContext, uuid.uuid4().hex
    sc.addJobTag(tag)
    try:
        action()
    finally:
        sc.removeJobTag(tag)
    jvm_sc = sc._jsc.sc()
    jvm_sc.listenerBus().waitUntilEmpty()
    jobs = map(
        sc.statusTracker().getJobInfo, jvm_sc.statusTracker().getJobIdsForTag(tag)
    )
    return [
        jvm_sc.statusStore().lastStageAttempt(stage_id)
        for stage_id in {sid for job in jobs for sid in job.stageIds}
    ]


def shared_tables_dir(scale: str) -> str:
    if not (data_root := os.environ.get("TEST_DATA_DIR")):
        raise RuntimeError(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return str(Path(data_root) / scale)


def _unzip_to_row(file_path: str, content: bytes) -> dict:
    member = "vulncheck_known_exploited_vulnerabilities.json"
    try:
        archive = zipfile.ZipFile(io.BytesIO(content))
        if member not in archive.namelist():
            return dict(file_path=file_path, problem="no_member")
        return dict(file_path=file_path, payload=archive.read(member))
    except zipfile.BadZipFile:
        return dict(file_path=file_path, problem="bad_zip")


@cache
def sql_views(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Return an in-process DuckDB connection with the views required by the reference SQL statements."""
    connection = duckdb.connect()
    for name in TABLE_SCHEMAS:
        path = Path(data_dir) / f"{name}.parquet"
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(name)
    members = [
        _unzip_to_row(*row)
        for row in connection.sql("FROM vulncheck_archives").fetchall()
    ]
    schema = pa.schema(
        dict(file_path=pa.string(), problem=pa.string(), payload=pa.binary())
    )
    connection.register("vulncheck_members", pa.Table.from_pylist(members, schema))
    return connection


def _normalize_value(value):
    if isinstance(value, float):
        return "NaN" if math.isnan(value) else round(value, 9)
    return value


def assert_same_rows(actual, expected) -> None:
    actual_counts, expected_counts = (
        Counter(tuple(map(_normalize_value, row)) for row in rows)
        for rows in (actual, expected)
    )
    unexpected = list(actual_counts - expected_counts)
    missing = list(expected_counts - actual_counts)
    assert not unexpected and not missing, (
        f"{len(unexpected)} unexpected, such as {sorted(unexpected, key=repr)[:3]}; "
        f"{len(missing)} missing, such as {sorted(missing, key=repr)[:3]}"
    )


def assert_matches_sql(result_df: DataFrame, data_dir: str, statement: str) -> None:
    expected = sql_views(data_dir).sql(statement)
    assert result_df.columns == expected.columns
    assert_same_rows(result_df.collect(), expected.fetchall())
