"""Feature vectors: assembly into an array column and scaling by standard deviation.

Vectors are stored as ``array<double>`` so they survive Parquet and plain SQL engines; MLlib gets
them through ``as_ml_vector`` only where it needs its own vector type. The scaler's statistics
are one aggregation whose result, one number per feature, is the only thing the driver keeps.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nutrimart.functions.columns import col, is_numeric
from nutrimart.operators.clean import all_present, fill_missing
from nutrimart.schema import FEATURES


def assemble(
    df: DataFrame,
    cols: Sequence[str] | None = None,
    output: str = "features",
    keep: Sequence[str] | None = None,
    on_invalid: str = "skip",
) -> DataFrame:
    """Pack ``cols`` (default: every column) into one array<double> column, in the given order.

    A non-numeric input column is an error. Rows with a NULL or NaN among ``cols`` are skipped
    (``on_invalid="skip"``) or kept with the gap (``"keep"``); infinities are values. ``keep`` lists
    the columns to carry along (default: the input columns).
    """
    cols = list(df.columns if cols is None else cols)
    types = dict((f.name, f.dataType) for f in df.schema.fields)
    bad = [c for c in cols if not is_numeric(types[c])]
    if bad:
        raise TypeError(f"cannot assemble non-numeric columns: {bad}")
    if on_invalid == "skip":
        df = df.filter(all_present(df, cols))
    elif on_invalid != "keep":
        raise ValueError("on_invalid must be 'skip' or 'keep'")
    keep = df.columns if keep is None else list(keep)
    vector = F.array(*[col(c).cast("double") for c in cols]).alias(output)
    return df.select(*[col(c) for c in keep], vector)


def as_ml_vector(array_col: str | Column) -> Column:
    """An array<double> column as an MLlib dense vector (JVM-side conversion)."""
    return array_to_vector(array_col)


@dataclass(frozen=True)
class Scaler:
    """Standard deviations learned from training rows, one per vector slot, in vector order."""

    columns: tuple[str, ...]
    stddevs: tuple[float, ...]

    def scale(self, vector: Column) -> Column:
        """value_j / s_j, or 0.0 where s_j is 0; no centring, so signs are kept."""
        return F.array(
            *[
                (vector[j] / F.lit(s)) if s != 0.0 else F.lit(0.0)
                for j, s in enumerate(self.stddevs)
            ]
        )

    def to_frame(self, spark) -> "DataFrame":
        rows = [(j, c, float(s)) for j, (c, s) in enumerate(zip(self.columns, self.stddevs))]
        return spark.createDataFrame(rows, "slot int, column_name string, stddev double")


def stddev_frame(df: DataFrame, cols: Sequence[str] = FEATURES) -> DataFrame:
    """One row of sample standard deviations (divisor n - 1), 0.0 for one row or a constant column."""
    return df.agg(
        F.count(F.lit(1)).alias("n_rows"),
        *[F.coalesce(F.stddev_samp(col(c).cast("double")), F.lit(0.0)).alias(f"s{j}") for j, c in enumerate(cols)],
    )


def fit_scaler(df: DataFrame, cols: Sequence[str] = FEATURES) -> Scaler:
    """Learn each column's sample standard deviation in one pass; an empty input is an error."""
    row = stddev_frame(df, cols).first()
    if row is None or row["n_rows"] == 0:
        raise ValueError("cannot fit a scaler on an empty table")
    return Scaler(tuple(cols), tuple(float(row[f"s{j}"]) for j in range(len(cols))))


def scaler_stddevs(df: DataFrame, cols: Sequence[str] = FEATURES) -> DataFrame:
    """The scaler's statistics as a table: slot, column_name, stddev (over rows filled with 0)."""
    return fit_scaler(fill_missing(df, cols, 0), cols).to_frame(df.sparkSession)


def prepare_features(df: DataFrame, cols: Sequence[str] = FEATURES, scaler: Scaler | None = None):
    """Fill gaps with 0, pack ``cols`` into ``features`` and scale it into ``scaled_features``.

    Returns the prepared DataFrame and the scaler (fitted here unless one is given).
    """
    filled = fill_missing(df.select(*[col(c) for c in cols]), cols, 0)
    assembled = assemble(filled, cols)
    if scaler is None:
        scaler = fit_scaler(filled, cols)
    return assembled.withColumn("scaled_features", scaler.scale(F.col("features"))), scaler
