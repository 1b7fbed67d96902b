"""Built-in queries. Each is a function that takes ``(spark, data_dir)`` and reads a directory of landed tables.

Queries that publish output write it to a new directory under ``spark.checkpoint.dir`` and read their result from there.
To publish to a persistent location, call the underlying job in `vulnsift.plans` or `vulnsift.streaming`.

Queries that can be expressed in SQL have a SQL file of the same name in their package; see `vulnsift.queries.specs`.
"""

from datetime import date

from pyspark.sql import SparkSession

from vulnsift.session import new_scratch_dir
from vulnsift.sources.warehouse import Warehouse

# Default run date. Queries never read the system clock.
RUN_DATE = date(2025, 3, 7)


def create_scratch_warehouse(spark: SparkSession) -> Warehouse:
    """Create an empty warehouse in the shared scratch directory."""
    return Warehouse(spark, new_scratch_dir(spark, "warehouse"))
