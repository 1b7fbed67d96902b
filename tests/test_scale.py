"""Tests for the query plan properties that determine scalability on a cluster."""

import io
import re
from contextlib import redirect_stdout
from types import SimpleNamespace

import pytest

from tests.support import assert_same_rows, settings, shared_tables_dir
from vulnsift.operators.ranking import with_global_rank
from vulnsift.operators.skew import find_hot_keys, salted_join
from vulnsift.queries.index import QUERIES
from vulnsift.session import get_shared_dir


def get_query_plan(spark, name: str) -> str:
    with redirect_stdout(io.StringIO()) as output:
        QUERIES[name](spark, shared_tables_dir("sf0.001")).explain("formatted")
    return output.getvalue()


def extract_operators(plan: str) -> list[str]:
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


def test_scoring_uses_only_narrow_transformations(spark):
    assert set(extract_operators(get_query_plan(spark, "rescore_by_count"))) <= {
        "Scan",
        "ColumnarToRow",
        "Project",
        "Generate",
    }


def test_enrichment_uses_one_shuffle_and_python_only_for_unzipping(spark):
    operators = extract_operators(get_query_plan(spark, "catalogue_enrich"))
    assert (
        operators.count("Scan"),
        operators.count("Exchange"),
        operators.count("MapInArrow"),
    ) == (10, 1, 1)
    assert not [name for name in operators if "Join" in name or "Python" in name]


def test_summary_prunes_columns_and_pushes_down_date_filters(spark):
    plan = get_query_plan(spark, "severity_shift")
    read_schemas, pushed_filters = (
        " ".join(re.findall(rf"{label}: .*", plan))
        for label in ("ReadSchema", "PushedFilters")
    )
    assert not re.search("descriptions|configurations|weaknesses", read_schemas)
    assert all(
        f"({name}," in pushed_filters
        for name in ("run_date", "file_name", "catalog_version")
    )


def test_top_n_per_team_is_limited_before_shuffle(spark):
    assert re.search(
        r"row_number\(\), 20, Partial", get_query_plan(spark, "watchlist_priorities")
    )


@pytest.fixture
def lopsided(spark):
    """Return a skewed DataFrame: a third of the rows share one key, a third have null keys, and the rest are unique."""
    return spark.range(9000).selectExpr(
        "id", 'CASE id % 3 WHEN 0 THEN "it\'s hot" WHEN 1 THEN string(id) END AS key'
    )


def test_finds_hot_keys_and_their_salt_counts(lopsided):
    assert find_hot_keys(lopsided, "key") == {"it's hot": 22, None: 22}
    assert find_hot_keys(lopsided, "id") == {}


def test_number_of_hot_keys_is_not_capped(spark):
    df = spark.range(15_000).selectExpr("id % 1500 AS key")
    with settings(spark, {"spark.sql.shuffle.partitions": 1500}):
        assert find_hot_keys(df, "key") == dict.fromkeys(range(1500), 8)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_salted_join_balances_partitions_and_matches_plain_join(spark, lopsided, how):
    lookup_df = spark.createDataFrame(
        [("it's hot", 1), ("it's hot", 2), ("4", 3), (None, 4)], "key STRING, value INT"
    )
    hot_keys = find_hot_keys(lopsided, "key")
    with settings(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.enabled": False,
        },
    ):
        joined_df = salted_join(
            lopsided, lookup_df, ["key"], how, hot=hot_keys, spread_by="id"
        ).selectExpr("spark_partition_id()", "*")
        partition_ids, *columns = zip(*joined_df.collect())
    assert_same_rows(zip(*columns), lopsided.join(lookup_df, "key", how).collect())
    assert max(map(partition_ids.count, set(partition_ids))) < len(partition_ids) / 3


def test_ties_share_a_rank_and_leave_a_gap(spark):
    df = spark.createDataFrame(
        [(1, 5, 0), (2, 2, 9), (3, 2, 9), (4, 2, 1), (5, 0, 0)], "id INT, a INT, b INT"
    )
    ranked_rows = with_global_rank(df, "a", "b", spread_by="id").orderBy("id").collect()
    assert [row.place for row in ranked_rows] == [1, 2, 2, 4, 5]


def test_shared_dir_requires_checkpoint_dir_on_a_cluster():
    def mock_cluster_session(**conf: str) -> SimpleNamespace:
        context = SimpleNamespace(
            master="yarn",
            getCheckpointDir=lambda: None,
            setCheckpointDir=lambda path: None,
        )
        return SimpleNamespace(sparkContext=context, conf=conf)

    assert (
        get_shared_dir(
            mock_cluster_session(**{"spark.checkpoint.dir": "hdfs:///shared/"})
        )
        == "hdfs:///shared"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(mock_cluster_session())
