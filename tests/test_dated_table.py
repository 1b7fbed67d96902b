import pytest

from tests.builders import column_by_key, march
from vulnsift.errors import NotPublishedError
from vulnsift.session import run_concurrently
from vulnsift.sources.dated_table import DatedTable


@pytest.fixture
def table(spark, tmp_path) -> DatedTable:
    return DatedTable(spark, str(tmp_path / "a table"), "day")


def rows(spark, values_by_day: dict[int, str]):
    return spark.createDataFrame(
        [(march(day), value) for day, value in values_by_day.items()],
        "day DATE, value STRING",
    )


def test_staged_write_is_visible_only_to_its_writer(spark, table):
    staged_write = table.stage(rows(spark, {1: "new"}), march(1))
    assert column_by_key(staged_write.read(), "day", "value") == {march(1): "new"}
    with pytest.raises(NotPublishedError):
        table.read()


def test_overwrite_does_not_affect_other_partitions_or_active_readers(spark, table):
    original_df = table.write(
        rows(spark, {1: "old", 2: "old", 3: "old"}), *map(march, (1, 2, 3))
    )
    table.write(rows(spark, {2: "new"}), march(2), march(3))
    assert column_by_key(table.read(), "day", "value") == {
        march(1): "old",
        march(2): "new",
    }
    assert [row.value for row in original_df.collect()] == ["old"] * 3


def test_failed_write_leaves_table_unchanged(spark, table):
    table.write(rows(spark, {1: "old"}), march(1))
    with pytest.raises(Exception, match="out of order"):
        table.write(
            rows(spark, {1: "new"}).filter(
                "assert_true(value = '', 'out of order') IS NULL"
            ),
            march(1),
        )
    assert column_by_key(table.read(), "day", "value") == {march(1): "old"}


def test_concurrent_writes_to_different_partitions_succeed(spark, table):
    run_concurrently(
        spark,
        lambda: table.write(rows(spark, {1: "a", 2: "a"}), march(1), march(2)),
        lambda: table.write(rows(spark, {3: "b", 4: "b"}), march(3), march(4)),
    )
    assert column_by_key(table.read(), "day", "value") == dict(
        zip(map(march, (1, 2, 3, 4)), "aabb")
    )
