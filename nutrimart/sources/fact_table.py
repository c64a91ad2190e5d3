"""The fact table: ten nullable 32-bit float features per row, no key, kept as Parquet.

Each load (a batch append, a bulk load or one micro-batch of a stream) lands in its own
``load_id=<id>`` folder. Readers see the ten feature columns only. This layout makes each load
all-or-nothing (its folder appears when its write job commits), lets a load be read back on its
own, and lets a replayed stream batch replace exactly its own earlier attempt instead of adding
its rows twice.

Rows can be taken out again without a key. The loads that hold them are written anew without them, and a
record under ``_removals`` names the loads that no longer count. Readers go by the complete records, so they
see the table either before or after a removal. Replaced loads stay on storage as the older state.

A table can also be any Parquet folder or file with the ten columns, such as an export of the
table; it is then read as it is.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from nutrimart.functions.columns import col
from nutrimart.runtime import list_names, new_load_id, path_exists, shared_dir
from nutrimart.schema import FACT_SCHEMA

LOAD_COLUMN = "load_id"
REMOVALS = "_removals"
#: Loads that a removal has written anew are called ``rest-<removal>-<load>``.
REST = "rest-"


def _stored_schema(schema: T.StructType) -> T.StructType:
    return T.StructType(list(schema.fields) + [T.StructField(LOAD_COLUMN, T.StringType(), True)])


def ensure_fact_table(spark: SparkSession, path: str, schema: T.StructType = FACT_SCHEMA) -> bool:
    """Create an empty fact table at ``path`` if nothing is there; return whether it was created.

    A first load without rows gives the table its columns, so that any reader can open it. An
    existing table and its rows are left untouched.
    """
    if path_exists(spark, path):
        return False
    spark.createDataFrame([], schema).write.parquet(f"{path}/{LOAD_COLUMN}=created")
    return True


def read_fact_table(spark: SparkSession, path: str, schema: T.StructType = FACT_SCHEMA) -> DataFrame:
    """Every stored row once, in the table's column order, NULLs and repeats kept.

    Parquet splits the scan into byte ranges of its files, so the read is parallel and no row is
    lost or read twice, whatever its values.
    """
    return _current_rows(spark, path, schema).select(*[col(f.name) for f in schema.fields])


def stored_columns(spark: SparkSession, path: str) -> T.StructType | None:
    """The columns that a table was created with, or None if there is no table."""
    if not path_exists(spark, path):
        return None
    return T.StructType([f for f in spark.read.parquet(path).schema.fields if f.name != LOAD_COLUMN])


def _removals(spark: SparkSession, path: str) -> dict[str, DataFrame]:
    """The complete removals of a table: id and record (kind, name)."""
    root = f"{path.rstrip('/')}/{REMOVALS}"
    names = list_names(spark, root) if path_exists(spark, root) else []
    return {name: spark.read.parquet(f"{root}/{name}") for name in names if path_exists(spark, f"{root}/{name}/_SUCCESS")}


def _recorded(removals: Iterable[DataFrame], kind: str) -> set[str]:
    return {row["name"] for record in removals for row in record.where(F.col("kind") == kind).select("name").collect()}


def _current_rows(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The rows that count, with their load id."""
    df = spark.read.schema(_stored_schema(schema)).parquet(path)
    removals = _removals(spark, path)
    load = F.coalesce(F.col(LOAD_COLUMN), F.lit(""))
    complete = F.lit(False)
    for removal in removals:
        complete = complete | load.startswith(f"{REST}{removal}-")
    return df.where(~load.isin(sorted(_recorded(removals.values(), "load"))) & (~load.startswith(REST) | complete))


def removed_deliveries(spark: SparkSession, path: str) -> set[str]:
    """Names given to ``remove_rows`` in earlier removals."""
    return _recorded(_removals(spark, path).values(), "delivery")


def _same(left: str, right: str, cols: Sequence[str]) -> Column:
    same = F.lit(True)
    for c in cols:
        same = same & F.col(f"{left}.`{c}`").eqNullSafe(F.col(f"{right}.`{c}`"))
    return same


def remove_rows(rows: DataFrame, path: str, deliveries: Sequence[str] = (), schema: T.StructType = FACT_SCHEMA) -> int:
    """Take one equal row out of the table for each of ``rows``; return how many were found and taken out.

    Rows are equal if all columns are, NULL counting as equal to NULL. Equal rows go from the newest loads
    first. Only the loads that lose rows are written anew, and rows of them that no removed row equals are
    copied without a shuffle if ``rows`` are few. The table changes in one step at the end, so a removal that
    fails leaves it as it was. ``deliveries`` are names to remember it by (see ``removed_deliveries``).
    """
    spark, cols = rows.sparkSession, [f.name for f in schema.fields]
    shared_dir(spark)
    unwanted = _conform(rows, schema).groupBy(*map(col, cols)).agg(F.count("*").alias("n_unwanted")).checkpoint()
    stored = _current_rows(spark, path, schema).withColumn(LOAD_COLUMN, F.coalesce(F.col(LOAD_COLUMN), F.lit("")))
    held = (
        stored.alias("s").join(unwanted.alias("u"), _same("s", "u", cols)).select("s.*", "n_unwanted")
        .groupBy(LOAD_COLUMN, *map(col, cols), "n_unwanted").agg(F.count("*").alias("n_held"))
    )
    newer = Window.partitionBy(*map(col, cols)).orderBy(F.col(LOAD_COLUMN).desc()).rowsBetween(Window.unboundedPreceding, -1)
    left = F.col("n_unwanted") - F.coalesce(F.sum("n_held").over(newer), F.lit(0))
    taken = held.withColumn("n_taken", F.least("n_held", left)).where("n_taken > 0").drop("n_unwanted").checkpoint()
    loads = [row[0] for row in taken.select(LOAD_COLUMN).distinct().collect()]
    removal = new_load_id()
    if loads:
        others = stored.where(F.col(LOAD_COLUMN).isin(loads)).alias("s").join(
            taken.alias("t"), F.col(f"s.{LOAD_COLUMN}").eqNullSafe(F.col(f"t.{LOAD_COLUMN}")) & _same("s", "t", cols), "left_anti")
        equal = taken.where("n_held > n_taken").withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("n_held") - F.col("n_taken"))))
        rest = others.unionByName(equal.select(others.columns))
        name = F.concat(F.lit(f"{REST}{removal}-"), F.col(LOAD_COLUMN))
        rest.withColumn(LOAD_COLUMN, name).write.partitionBy(LOAD_COLUMN).mode("append").parquet(path)
    record = [("load", load) for load in loads] + [("delivery", name) for name in deliveries]
    if record:
        spark.createDataFrame(record, "kind string, name string").coalesce(1).write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true").parquet(f"{path.rstrip('/')}/{REMOVALS}/{removal}")
    return int(taken.agg(F.coalesce(F.sum("n_taken"), F.lit(0))).first()[0])


def read_load(spark: SparkSession, path: str, load_id: str, schema: T.StructType = FACT_SCHEMA) -> DataFrame:
    """The rows of one load (partition pruning reads only its folder)."""
    df = spark.read.schema(_stored_schema(schema)).parquet(path)
    return df.filter(F.col(LOAD_COLUMN) == F.lit(load_id)).select(*[col(f.name) for f in schema.fields])


def _conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    missing = [f.name for f in schema.fields if f.name not in df.columns]
    if missing:
        raise ValueError(f"rows lack fact table columns: {missing}")
    return df.select(*[col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def append_rows(df: DataFrame, path: str, load_id: str | None = None, rows_per_file: int | None = None,
                schema: T.StructType = FACT_SCHEMA, replace: bool = False) -> str:
    """Append ``df`` to the table as one load and return its load id.

    The table is created if absent; existing rows are kept. Appending the same rows twice stores
    them twice. ``rows_per_file`` caps the rows in each written file (the load's batches).
    ``replace`` rewrites the load's own folder instead (for replays of the same load id).
    """
    spark = df.sparkSession
    ensure_fact_table(spark, path, schema)
    load_id = load_id or new_load_id()
    writer = _conform(df, schema).withColumn(LOAD_COLUMN, F.lit(load_id)).write.partitionBy(LOAD_COLUMN)
    if rows_per_file:
        writer = writer.option("maxRecordsPerFile", int(rows_per_file))
    if replace:
        writer.mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(path)
    else:
        writer.mode("append").parquet(path)
    return load_id


def bulk_load(df: DataFrame, path: str, batch_size: int) -> DataFrame:
    """Load many rows in batches of at most ``batch_size`` rows per file, as one committed load.

    Returns one row: n_input (rows offered) and n_loaded (rows of this load in the table after the
    commit). The input is counted in its own column-pruned pass rather than cached. An empty
    input loads nothing and is not an error.
    """
    if batch_size <= 0:
        raise ValueError("batch_size must be positive")
    spark = df.sparkSession
    rows = _conform(df, FACT_SCHEMA)
    n_input = rows.count()
    load_id = append_rows(rows, path, rows_per_file=batch_size)
    n_loaded = read_load(spark, path, load_id).count()
    return spark.createDataFrame([(n_input, n_loaded)], "n_input bigint, n_loaded bigint")
