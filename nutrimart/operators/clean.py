"""Row and column cleaning of product tables: projection, renaming, narrowing, dropping, filling.

Every operator is a single narrow projection or filter, except the two that must compare rows
(``drop_exact_duplicates`` and ``latest_per_code``), which aggregate with map-side combining so a hot
key never lands whole in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nutrimart.functions.columns import col, finite, is_floating, is_numeric, present
from nutrimart.schema import FEATURES, PLAUSIBLE_BOUNDS, table_name


def project(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Keep the listed columns by exact name, in the listed order; an absent name is an error."""
    missing = [c for c in cols if c not in df.columns]
    if missing:
        raise ValueError(f"columns not in the table: {missing}")
    return df.select(*[col(c) for c in cols])


def normalize_names(df: DataFrame) -> DataFrame:
    """Rename export columns to table names (hyphens to underscores); fail when two would collide."""
    new = [table_name(c) for c in df.columns]
    seen: dict[str, str] = {}
    for old, name in zip(df.columns, new):
        if name in seen:
            raise ValueError(f"columns {seen[name]!r} and {old!r} both become {name!r}")
        seen[name] = old
    return df.toDF(*new)


def cast_features(df: DataFrame, cols: Sequence[str] = FEATURES, dtype: str = "float") -> DataFrame:
    """Narrow the listed columns to ``dtype`` in place; other columns pass through unchanged.

    Double to float rounds to the nearest float; values beyond its range become infinities and
    NULL, NaN and infinities are kept.
    """
    wanted = set(cols)
    return df.select(*[col(c).cast(dtype).alias(c) if c in wanted else col(c) for c in df.columns])


def all_present(df: DataFrame, cols: Sequence[str]) -> Column:
    """True when none of ``cols`` is missing (NULL, or NaN in a floating column)."""
    types = dict((f.name, f.dataType) for f in df.schema.fields)
    cond = F.lit(True)
    for c in cols:
        cond = cond & present(col(c), types[c])
    return cond


def all_finite(cols: Sequence[str]) -> Column:
    cond = F.lit(True)
    for c in cols:
        cond = cond & finite(col(c))
    return cond


def drop_incomplete(df: DataFrame, cols: Sequence[str] = FEATURES) -> DataFrame:
    """Drop rows missing any of ``cols``; infinities and gaps in other columns never drop a row."""
    return df.filter(all_present(df, cols))


def fill_missing(df: DataFrame, cols: Sequence[str] | None = None, value: float = 0) -> DataFrame:
    """Replace NULL, and NaN in floating columns, by ``value`` in numeric columns.

    Text, booleans and infinities stay as they are; column names and types are kept.
    """
    targets = set(cols) if cols is not None else set(df.columns)
    out = []
    for f in df.schema.fields:
        c = col(f.name)
        if f.name in targets and is_numeric(f.dataType):
            missing = c.isNull() | F.isnan(c) if is_floating(f.dataType) else c.isNull()
            c = F.when(missing, F.lit(value).cast(f.dataType)).otherwise(c)
        out.append(c.alias(f.name))
    return df.select(*out)


def fill_with_group_means(df: DataFrame, group: str, cols: Sequence[str] = FEATURES) -> DataFrame:
    """Replace NULL and NaN in ``cols`` by the column's mean over the rows with the same ``group``.

    Means are taken over finite original values. Where the group is NULL or has none, the mean of the
    whole table is used, and 0 if that has none either. Returns every row and column of ``df``, with
    ``cols`` as double, plus n_filled, the number of values replaced.
    """
    value = {c: col(c).cast("double") for c in cols}
    means = [F.avg(F.when(finite(value[c]), value[c])).alias(f"__mean{j}") for j, c in enumerate(cols)]
    overall = df.agg(*means).first()
    groups = df.where(col(group).isNotNull()).groupBy(col(group).alias("__group")).agg(*means)
    missing = {c: value[c].isNull() | F.isnan(value[c]) for c in cols}
    filled = {
        c: F.when(missing[c], F.coalesce(F.col(f"__mean{j}"), F.lit(float(overall[j] or 0.0)))).otherwise(value[c])
        for j, c in enumerate(cols)
    }
    return df.join(groups, col(group) == F.col("__group"), "left").select(
        *[filled[c].alias(c) if c in filled else col(c) for c in df.columns],
        sum((F.coalesce(m, F.lit(True)).cast("int") for m in missing.values()), F.lit(0)).alias("n_filled"),
    )


def drop_exact_duplicates(df: DataFrame) -> DataFrame:
    """One row per distinct row; NULLs equal NULLs and NaNs equal NaNs, strings compare exactly."""
    return df.distinct()


def product_key(code: Column) -> Column:
    """The product key: the code without surrounding white space."""
    return F.regexp_replace(code, r"^\s+|\s+$", "")


def latest_per_code(
    df: DataFrame, features: Sequence[str] = FEATURES, code_col: str = "code"
) -> DataFrame:
    """One current version per product key.

    The current version has the greatest ``last_modified_t`` and, among those, the greatest
    ``last_updated_t`` (NULL lowest). Two aggregations, both combinable map-side: first per
    (key, version timestamps), then per key, so a key exported many times is never gathered in one
    task before it is reduced.
    """
    lowest = F.lit(-(2**63))
    versions = (
        df.select(
            product_key(col(code_col)).alias("code"),
            "last_modified_t",
            "last_updated_t",
            *[col(c) for c in features],
        )
        .groupBy("code", "last_modified_t", "last_updated_t")
        .agg(
            F.count(F.lit(1)).alias("n_version"),
            F.first(F.struct(*[col(c) for c in features])).alias("f"),
        )
    )
    best = F.max(
        F.struct(
            F.coalesce("last_modified_t", lowest).alias("lm"),
            F.coalesce("last_updated_t", lowest).alias("lu"),
            F.col("last_modified_t").alias("last_modified_t"),
            F.col("last_updated_t").alias("last_updated_t"),
            F.col("n_version").alias("n_current"),
            F.col("f").alias("f"),
        )
    )
    per_key = versions.groupBy("code").agg(
        F.sum("n_version").alias("n_rows"), best.alias("cur")
    )
    return per_key.select(
        "code",
        F.col("cur.last_modified_t").alias("last_modified_t"),
        F.col("cur.last_updated_t").alias("last_updated_t"),
        F.col("n_rows").cast("bigint").alias("n_rows"),
        F.col("cur.n_current").cast("bigint").alias("n_current"),
        *[F.col("cur.f")[c].alias(c) for c in features],
    )


def implausible_values(
    df: DataFrame, bounds=PLAUSIBLE_BOUNDS, id_cols: Sequence[str] = ("code",)
) -> DataFrame:
    """One row per (row, column) whose value breaks its bounds; infinity breaks every bound.

    NULL and NaN are not flagged. Output: the id columns, column_name and value.
    """
    flags = []
    for name, lo, hi in bounds:
        c = col(name)
        bad = c.isNotNull() & ~F.isnan(c) & ((c < F.lit(lo)) | (c > F.lit(hi)))
        flags.append(
            F.when(bad, F.struct(F.lit(name).alias("column_name"), c.cast("double").alias("value")))
        )
    hits = F.filter(F.array(*flags), lambda s: s.isNotNull())
    return df.select(*[col(i) for i in id_cols], F.explode(hits).alias("hit")).select(
        *[col(i) for i in id_cols], "hit.column_name", "hit.value"
    )


def unit_inconsistencies(df: DataFrame, id_cols: Sequence[str] = ("code",),
                         tolerance: float = 0.05) -> DataFrame:
    """Rows whose paired nutrients disagree beyond ``tolerance`` (relative).

    Energy is given twice (kJ and kcal; 1 kcal = 4.184 kJ) and salt is 2.5 times sodium. Only
    rows with both values present, finite and positive are checked. Output: the id columns,
    check ('energy' or 'salt'), expected (from the first value) and actual (the second).
    """
    checks = [
        ("energy", "energy_kcal_100g", "energy_100g", 4.184),
        ("salt", "sodium_100g", "salt_100g", 2.5),
    ]
    hits = []
    for name, base, other, factor in checks:
        b, o = col(base), col(other)
        usable = finite(b) & finite(o) & (b > 0) & (o > 0)
        expected = b * F.lit(factor)
        off = F.abs(o - expected) > F.lit(tolerance) * expected
        hits.append(
            F.when(usable & off, F.struct(F.lit(name).alias("check"), expected.alias("expected"),
                                          o.cast("double").alias("actual")))
        )
    found = F.filter(F.array(*hits), lambda s: s.isNotNull())
    return df.select(*[col(i) for i in id_cols], F.explode(found).alias("hit")).select(
        *[col(i) for i in id_cols], "hit.check", "hit.expected", "hit.actual"
    )


def row_quality_flags(df: DataFrame, features: Sequence[str] = FEATURES, bounds=PLAUSIBLE_BOUNDS,
                      tolerance: float = 0.05) -> tuple[Column, Column, Column]:
    """(complete, plausible, consistent) row flags, each implying the one before.

    complete: the features are all present; plausible: also finite and within their bounds;
    consistent: also kJ = 4.184 x kcal and salt = 2.5 x sodium within ``tolerance`` (checked
    where both values are positive).
    """
    complete = all_present(df, features)
    plausible = complete & all_finite(features)
    for name, lo, hi in bounds:
        plausible = plausible & (col(name) >= F.lit(lo)) & (col(name) <= F.lit(hi))
    consistent = plausible
    for base, other, factor in [("energy_kcal_100g", "energy_100g", 4.184), ("sodium_100g", "salt_100g", 2.5)]:
        b, o = col(base), col(other)
        expected = b * F.lit(factor)
        ok = ~((b > 0) & (o > 0)) | (F.abs(o - expected) <= F.lit(tolerance) * expected)
        consistent = consistent & ok
    return complete, plausible, consistent
