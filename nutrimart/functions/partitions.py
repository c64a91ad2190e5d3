"""Partition helpers for CPU-heavy steps."""

from __future__ import annotations

from pyspark.sql import DataFrame


def spread(df: DataFrame) -> DataFrame:
    """At least one partition per core before a CPU-heavy step.

    A small table read from one file is a single partition, which would leave the whole step to
    one task; a large table already has more partitions than cores and is left as it is, so this
    costs nothing at scale.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df
