"""A scaler and its cluster centres stored together as one model.

Stored like the mart: an earlier model stays in place until the new one is complete.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nutrimart.operators.kmeans import ClusterModel
from nutrimart.operators.vectors import Scaler
from nutrimart.sources.mart import read_mart, write_mart


def write_model(spark: SparkSession, scaler: Scaler, model: ClusterModel, path: str) -> None:
    """Replace the model at ``path``: one row per cluster and feature."""
    rows = [
        (cluster, slot, name, float(stddev), float(centre[slot]))
        for cluster, centre in enumerate(model.centres)
        for slot, (name, stddev) in enumerate(zip(scaler.columns, scaler.stddevs))
    ]
    schema = "cluster int, slot int, column_name string, stddev double, scaled_centre double"
    write_mart(spark.createDataFrame(rows, schema).coalesce(1), path)


def read_model(spark: SparkSession, path: str) -> tuple[Scaler, ClusterModel]:
    """The newest complete model at ``path``, ready to scale and label rows without refitting."""
    rows = sorted(read_mart(spark, path).collect(), key=lambda r: (r["cluster"], r["slot"]))
    first = [r for r in rows if r["cluster"] == 0]
    scaler = Scaler(tuple(r["column_name"] for r in first), tuple(r["stddev"] for r in first))
    size = len(first)
    centres = tuple(tuple(r["scaled_centre"] for r in rows[i : i + size]) for i in range(0, len(rows), size or 1))
    return scaler, ClusterModel(centres)


def describe_model(spark: SparkSession, path: str) -> DataFrame:
    """Stored centres per cluster and feature, in scaled space and in the feature's own unit."""
    return read_mart(spark, path).select(
        "cluster", "column_name", "stddev", "scaled_centre", (F.col("scaled_centre") * F.col("stddev")).alias("centre")
    )
