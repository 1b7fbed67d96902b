"""Helpers for building small test corpora. All texts are synthetic."""

import random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType

from tests.support import shared_tables_dir

# Column names that collide with names the operators use internally, plus some that need special quoting.
CONFLICTING_COLUMNS = (
    *"computed hits again earlier cleaned scan result lost lines affected wanted text_hash node key check one".split(),
    *"span indexed place document example SCORE passages terms found value n has run size serial rank".split(),
    "a.b",
    "odd `name`",
)


def table(spark: SparkSession, rows: list[tuple], schema_ddl: str) -> DataFrame:
    schema = to_arrow_schema(DataType.fromDDL(schema_ddl))
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    )


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return table(spark, rows, "doc_id BIGINT, text STRING")


def with_clashing_columns(rows: DataFrame) -> DataFrame:
    return rows.withColumns({name: F.lit("untouched") for name in CONFLICTING_COLUMNS})


def assert_columns_preserved(rows: list, replaced: tuple[str, ...] = ()) -> None:
    assert rows and {
        row[name]
        for row in rows
        for name in CONFLICTING_COLUMNS
        if name not in replaced
    } == {"untouched"}


def read_shared_rows(
    table_name: str, *columns: str, scale: str = "sf0.01"
) -> list[tuple]:
    arrow_table = pq.read_table(
        f"{shared_tables_dir(scale)}/{table_name}.parquet", columns=list(columns)
    )
    return list(zip(*arrow_table.to_pydict().values()))


def random_words(rng: random.Random, count: int, vocab_size: int = 5000) -> list[str]:
    return [f"w{rng.randrange(vocab_size)}" for _ in range(count)]


def edge_case_documents() -> list[tuple]:
    """Return documents covering nulls, empty and very long texts, duplicate rows and ids, and special characters."""
    duplicate_text = "This row is in the table twice, word for word."
    return [
        (9001, None),
        (9002, ""),
        (9003, " \t\r\n\x0b\x0c"),
        (9004, "\n\n"),
        (9005, "?!"),
        (None, "A text without an id, long enough to count."),
        (None, None),
        (9006, duplicate_text),
        (9006, duplicate_text),
        (9007, "One id with a first text of its own."),
        (9007, "One id with quite another one."),
        (
            9008,
            "\ufeffİSTANBUL ÉCOLE école ǅ 𝒳𝒴 😀 e\u0301 a\u00a0b\u2003c \x00 <|endoftext|> it's  \n\n  x",
        ),
        (-(2**63), "the smallest id"),
        (2**63 - 1, " ".join(random_words(random.Random(0), 250_000))),
        (9009, "x" * 200_000),
    ]
