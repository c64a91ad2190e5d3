"""The Parquet feature mart: published by replacement, read only once complete.

Every write goes to a version folder of its own inside the mart's folder, and its ``_SUCCESS`` marker
comes last. Readers take the newest version that has one, so they see the old mart until the new one
is whole, also if a write fails. A complete new version then removes the ones before it that the same
process has written. Versions of earlier runs stay until whoever runs the jobs removes them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nutrimart.runtime import list_names, new_load_id, path_exists, remove_made

MARKER = "_SUCCESS"
VERSION = "version-"
#: Version folders that this process has written and not removed, by mart.
_written: dict[str, list[str]] = {}


class IncompleteMartError(RuntimeError):
    """The mart folder has no completion marker."""


def write_mart(df: DataFrame, path: str) -> None:
    """Replace the mart at ``path`` with ``df`` (never an append).

    Data read from a mart that this process wrote before is gone after its replacement, so store what
    is still needed of it.
    """
    root = path.rstrip("/")
    version = f"{root}/{VERSION}{new_load_id()}"
    df.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true").parquet(version)
    for older in _written.pop(root, []):
        remove_made(df.sparkSession, older)
    _written[root] = [version]


def read_mart(spark: SparkSession, path: str) -> DataFrame:
    """Read the newest complete version of a mart, or a plain Parquet folder; without a marker it is an error."""
    root = path.rstrip("/")
    versions = sorted((name for name in list_names(spark, root) if name.startswith(VERSION)), reverse=True)
    for folder in [*(f"{root}/{name}" for name in versions), root]:
        if path_exists(spark, f"{folder}/{MARKER}"):
            return spark.read.parquet(folder)
    raise IncompleteMartError(f"no completed mart at {path}")


def mart_vectors_as_arrays(df: DataFrame) -> DataFrame:
    """Mart rows with vector columns as array<double>, whether stored as arrays or MLlib vectors."""
    from pyspark.ml.functions import vector_to_array
    from pyspark.ml.linalg import VectorUDT

    out = []
    for f in df.schema.fields:
        if isinstance(f.dataType, VectorUDT):
            out.append(vector_to_array(F.col(f.name)).alias(f.name))
        else:
            out.append(F.col(f.name))
    return df.select(*out)
