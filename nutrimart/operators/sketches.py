"""Column profiles that add up: a small summary for each load and column, combined without reading any load again.

A summary holds counts, a theta sketch of the distinct values (exact up to DISTINCT_VALUES of them, then within
5 %) and a KLL sketch of the numbers, whose median is off by less than 1 % of the rows. Sketches of any loads merge
into that of all their rows, whatever the order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from nutrimart.functions.columns import col, is_integral, is_numeric, present

#: Base-2 logarithm of how many distinct values a sketch keeps.
DISTINCT_BITS = 13
DISTINCT_VALUES = 1 << DISTINCT_BITS
#: Size parameter of the sketches of numbers.
QUANTILE_SIZE = 800
PROFILES = T.StructType([
    T.StructField("load", T.StringType()), T.StructField("column_name", T.StringType()), T.StructField("n_rows", T.LongType()),
    T.StructField("n_present", T.LongType()), T.StructField("distinct", T.BinaryType()), T.StructField("numbers", T.BinaryType()),
])


def distinct_sketch(value: Column, dtype: T.DataType) -> Column:
    """Aggregate: a sketch of the distinct present values; numbers count by value, all other types by their exact text."""
    # A sketch passes over empty texts, so each gets a first character.
    shown = value.cast("long" if is_integral(dtype) else "double") if is_numeric(dtype) else F.concat(F.lit("="), value.cast("string"))
    return F.theta_sketch_agg(F.when(present(value, dtype), shown), F.lit(DISTINCT_BITS))


def summaries(df: DataFrame, load: str, cols: Sequence[str]) -> DataFrame:
    """One row of PROFILES for each value of the column ``load`` and each of ``cols``, in one aggregation."""
    types = {f.name: f.dataType for f in df.schema.fields}
    parts = []
    for i, name in enumerate(cols):
        value, kind = col(name), types[name]
        there = present(value, kind)
        parts += [F.count_if(there).alias(f"n{i}"), distinct_sketch(value, kind).alias(f"d{i}")]
        if is_numeric(kind):
            parts.append(F.kll_sketch_agg_double(F.when(there, value.cast("double")), F.lit(QUANTILE_SIZE)).alias(f"q{i}"))
    rows = df.groupBy(col(load).alias("load")).agg(F.count("*").alias("n_rows"), *parts)
    entries = [
        F.struct(F.lit(name).alias("column_name"), F.col(f"n{i}").alias("n_present"), F.col(f"d{i}").alias("distinct"),
                 (F.col(f"q{i}") if is_numeric(types[name]) else F.lit(None).cast("binary")).alias("numbers"))
        for i, name in enumerate(cols)
    ]
    return rows.select("load", "n_rows", F.inline(F.array(*entries))).select(*PROFILES.names)


_MERGED = {
    "n_rows": F.sum, "n_present": F.sum,
    "distinct": lambda c: F.theta_union_agg(c, F.lit(DISTINCT_BITS)),
    "numbers": lambda c: F.kll_merge_agg_double(c, F.lit(QUANTILE_SIZE)),
}


def _figures(merged: DataFrame, *keys: str) -> DataFrame:
    has_numbers = (F.col("n_present") > 0) & F.col("numeric")
    return merged.select(
        *keys, "n_rows", "n_present", F.theta_sketch_estimate("distinct").alias("est_distinct"),
        F.when(has_numbers, F.kll_sketch_get_quantile_double("numbers", F.lit(0.5))).alias("est_median"),
    )


def profile_stored(stored: DataFrame) -> DataFrame:
    """Profile of all rows behind any set of stored summaries.

    Returns column_name, n_rows, n_present, est_distinct and est_median (a present value; null for columns that are
    no numbers or have none).
    """
    merged = stored.groupBy("column_name").agg(*[merge(F.col(c)).alias(c) for c, merge in _MERGED.items()], F.max(F.col("numbers").isNotNull()).alias("numeric"))
    return _figures(merged, "column_name")


def profile_to_date(stored: DataFrame) -> DataFrame:
    """The same profile after each load: of its rows and those of all loads with smaller names, as load and column_name.

    One small row for each load is merged into a running sketch of its column.
    """
    until = Window.partitionBy("column_name").orderBy("load").rowsBetween(Window.unboundedPreceding, 0)
    merged = stored.select("load", "column_name", *[merge(F.col(c)).over(until).alias(c) for c, merge in _MERGED.items()], F.max(F.col("numbers").isNotNull()).over(until).alias("numeric"))
    return _figures(merged, "load", "column_name")
