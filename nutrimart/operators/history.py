"""History of products: periods in which a product's features stayed the same."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from nutrimart.functions.columns import col, present
from nutrimart.operators.clean import product_key
from nutrimart.schema import FEATURES


def product_history(df: DataFrame, cols: Sequence[str] = FEATURES) -> DataFrame:
    """One row for each period of a product: code, valid_from, valid_to, n_versions and the features.

    ``df`` holds exports of products (code, last_modified_t, last_updated_t and ``cols``). Exports of one code and
    modification time are one version, described by the row that was updated last, ties by the greatest
    features. Versions in a row with equal features form a period. It ends where the next one begins; the last
    has no end. Missing features (NULL or NaN) are NULL and equal to each other.
    """
    types = {f.name: f.dataType for f in df.schema.fields}
    features = F.struct(*[F.when(present(col(c), types[c]), col(c)).alias(c) for c in cols])
    # The largest struct is found map-side too, so repeated exports of one code don't gather in a task.
    versions = df.groupBy(product_key(F.col("code")).alias("code"), F.col("last_modified_t").alias("valid_from")).agg(
        F.max(F.struct("last_updated_t", features.alias("features"))).alias("last"))
    by_time = Window.partitionBy("code").orderBy("valid_from")
    numbered = versions.select(
        "code", "valid_from", "last.features",
        F.row_number().over(by_time).alias("number"),
        F.lag("last.features").over(by_time).alias("before"),
        F.count("*").over(Window.partitionBy("code")).alias("total"),
    )
    starts = numbered.where((F.col("number") == 1) | ~F.col("features").eqNullSafe(F.col("before")))
    following = F.coalesce(F.lead("number").over(by_time), F.col("total") + 1)
    return starts.select(
        "code", "valid_from", F.lead("valid_from").over(by_time).alias("valid_to"),
        (following - F.col("number")).cast("bigint").alias("n_versions"), "features.*",
    )
