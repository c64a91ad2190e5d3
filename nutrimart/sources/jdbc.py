"""The fact and Predictions tables in a SQL database, through Spark's JDBC source.

These mirror ``fact_table`` for deployments that keep the tables in a database. The caller passes
the JDBC URL and connection properties (user, password, driver); nothing is hard-coded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from nutrimart.schema import FACT_SCHEMA


def read_table(spark: SparkSession, url: str, table: str, properties: dict,
               partition_column: str | None = None, lower: int | float | None = None,
               upper: int | float | None = None, num_partitions: int | None = None,
               fetch_size: int = 10_000) -> DataFrame:
    """Read a whole table, in ``num_partitions`` parallel ranges of ``partition_column`` if given.

    Spark's range split puts rows below the first bound and rows whose split column is NULL in
    the first range, and rows above the last bound in the last, so no row is lost or repeated.
    """
    props = dict(properties, fetchsize=str(fetch_size))
    if partition_column is None:
        return spark.read.jdbc(url, table, properties=props)
    return spark.read.jdbc(url, table, column=partition_column, lowerBound=lower, upperBound=upper,
                           numPartitions=num_partitions, properties=props)


def ensure_table(spark: SparkSession, url: str, table: str, properties: dict,
                 schema: T.StructType = FACT_SCHEMA) -> None:
    """Create the table with ``schema`` if it is absent; an existing table is left untouched."""
    spark.createDataFrame([], schema).write.jdbc(url, table, mode="ignore", properties=properties)


def append_table(df: DataFrame, url: str, table: str, properties: dict, batch_size: int = 1000,
                 max_connections: int | None = None) -> None:
    """Append rows in batched inserts; each task commits its partition as one transaction."""
    if max_connections:
        df = df.coalesce(max_connections)
    props = dict(properties, batchsize=str(batch_size))
    df.write.jdbc(url, table, mode="append", properties=props)
