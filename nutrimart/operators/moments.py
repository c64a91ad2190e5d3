"""Standard deviations that add up: stored per load, combined without reading any load again.

A load is summed up by its row count and, for each column, the mean and the sum of squared deviations
from it. These combine exactly, so the scaler of any set of loads follows from a few numbers each.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from nutrimart.functions.columns import col
from nutrimart.schema import FEATURES

MOMENTS = T.StructType([
    T.StructField("load", T.StringType()), T.StructField("column_name", T.StringType()), T.StructField("n", T.LongType()),
    T.StructField("mean", T.DoubleType()), T.StructField("deviation", T.DoubleType()),
])
#: A variance below this share of the squared mean is rounding of a constant column.
ROUNDING = 1e-24


def moments(df: DataFrame, load: Column, cols: Sequence[str] = FEATURES) -> DataFrame:
    """Moments of ``cols`` for each value of ``load``, in one aggregation; ``df`` has no missing values."""
    sums = [f(col(c).cast("double")).alias(f"{name}{i}") for i, c in enumerate(cols) for name, f in (("m", F.avg), ("v", F.var_pop))]
    rows = df.groupBy(load.alias("load")).agg(F.count("*").alias("n"), *sums)
    entries = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"m{i}").alias("mean"), (F.col(f"v{i}") * F.col("n")).alias("deviation")) for i, c in enumerate(cols)])
    return rows.select("load", "n", F.inline(entries)).select(*MOMENTS.names)


def follow_loads(stored: DataFrame) -> DataFrame:
    """How each load of ``stored`` moments moves the standard deviations, loads taken in order of their names.

    Returns load, column_name, n_loaded, n_rows (up to this load), stddev_after (the same rows) and
    stddev_without (all loads but this one). They are sample standard deviations: 0 for one row or a constant
    column, NULL without rows. Rows without a load name come first. One small row for each load is compared.
    """
    everything = Window.partitionBy("column_name")
    by_name = everything.orderBy(F.col("load").asc_nulls_first())
    until = by_name.rowsBetween(Window.unboundedPreceding, 0)
    before, later = by_name.rowsBetween(Window.unboundedPreceding, -1), by_name.rowsBetween(1, Window.unboundedFollowing)
    mean = F.sum(F.col("n") * F.coalesce("mean", F.lit(0.0))).over(everything) / F.greatest(F.sum("n").over(everything), F.lit(1))
    # Deviations are taken from the mean of all rows, so that no large sums are subtracted.
    shifted = stored.withColumn("centre", mean).withColumn("d", F.coalesce(F.col("mean") - F.col("centre"), F.lit(0.0)))
    parts = {"s0": F.col("n"), "s1": F.col("n") * F.col("d"), "s2": F.coalesce("deviation", F.lit(0.0)) + F.col("n") * F.col("d") * F.col("d")}

    def around(value: Column) -> Column:
        return F.coalesce(F.sum(value).over(before), F.lit(0)) + F.coalesce(F.sum(value).over(later), F.lit(0))

    def stddev(prefix: str) -> Column:
        n, first, second = (F.col(f"{prefix}{s}") for s in parts)
        rest = second - first * first / n
        constant = (n == 1) | (rest <= n * F.col("centre") * F.col("centre") * ROUNDING)
        return F.when(n > 0, F.when(constant, 0.0).otherwise(F.sqrt(rest / (n - 1))))

    sums = [F.sum(value).over(until).alias(f"after_{name}") for name, value in parts.items()]
    sums += [around(value).alias(f"without_{name}") for name, value in parts.items()]
    return shifted.select("load", "column_name", "n", "centre", *sums).select(
        "load", "column_name", F.col("n").alias("n_loaded"), F.col("after_s0").alias("n_rows"),
        stddev("after_").alias("stddev_after"), stddev("without_").alias("stddev_without"),
    )
