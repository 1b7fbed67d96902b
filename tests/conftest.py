import pytest
from pyspark.sql import SparkSession

from tests.builders import write_tables
from tests.odd_tables import EdgeCaseTableGenerator
from tests.support import local_session
from vulnsift.sources.tables import LandedTables
from vulnsift.sources.warehouse import Warehouse


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    return local_session()


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("odd"), EdgeCaseTableGenerator(seed=1).tables()
    )


@pytest.fixture
def land(spark, tmp_path_factory):
    """Return a factory that writes landed tables to a new temp directory, leaving unspecified tables empty."""
    return lambda **tables: LandedTables(
        spark, write_tables(tmp_path_factory.mktemp("landed"), tables)
    )


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))
