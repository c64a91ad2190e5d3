import math

import pytest
from pyspark.sql import types as T

from nutrimart.operators import clean
from nutrimart.schema import FEATURES


def test_project_keeps_order_and_rejects_absent(spark):
    df = spark.createDataFrame([(1.0, 2.0, "x")], "b double, a double, s string")
    assert clean.project(df, ["a", "b"]).columns == ["a", "b"]
    with pytest.raises(ValueError):
        clean.project(df, ["a", "missing"])


def test_normalize_names_and_collision(spark):
    df = spark.createDataFrame([(1.0, 2.0)], "`energy-kcal_100g` double, `fat_100g` double")
    assert clean.normalize_names(df).columns == ["energy_kcal_100g", "fat_100g"]
    clash = spark.createDataFrame([(1.0, 2.0)], "`a-b` double, `a_b` double")
    with pytest.raises(ValueError):
        clean.normalize_names(clash)


def test_cast_features_float_edges(spark):
    rows = [(1.1,), (None,), (float("nan"),), (float("inf"),), (-1e300,), (3.4e39,)]
    df = spark.createDataFrame(rows, "x double")
    out = [r.x for r in clean.cast_features(df, ["x"]).collect()]
    assert out[0] == pytest.approx(1.1, rel=1e-7)
    assert out[1] is None and math.isnan(out[2]) and out[3] == float("inf")
    assert out[4] == float("-inf") and out[5] == float("inf")


def test_drop_incomplete_ignores_other_columns(spark):
    df = spark.createDataFrame(
        [(1.0, 2.0, None), (float("nan"), 1.0, "x"), (None, 1.0, "x"), (float("inf"), -1.0, None)],
        "a double, b double, other string",
    )
    kept = clean.drop_incomplete(df, ["a", "b"]).collect()
    assert len(kept) == 2 and kept[1].a == float("inf")


def test_fill_missing_types(spark):
    schema = "i int, d double, s string, b boolean, f double"
    df = spark.createDataFrame([(None, float("nan"), None, None, float("inf"))], schema)
    out = clean.fill_missing(df).collect()[0]
    assert (out.i, out.d, out.s, out.b, out.f) == (0, 0.0, None, None, float("inf"))
    assert clean.fill_missing(df).schema == df.schema


def test_drop_exact_duplicates_null_nan_and_spaces(spark):
    rows = [("1", None, float("nan")), ("1", None, float("nan")), (" 1", None, float("nan")), ("1", "a", 0.0)]
    df = spark.createDataFrame(rows, "code string, s string, x double")
    assert clean.drop_exact_duplicates(df).count() == 3


def _products(spark, rows):
    schema = T.StructType(
        [T.StructField("code", T.StringType()), T.StructField("last_modified_t", T.LongType()),
         T.StructField("last_updated_t", T.LongType())]
        + [T.StructField(c, T.DoubleType()) for c in FEATURES]
    )
    return spark.createDataFrame([tuple(r) + tuple([v] * len(FEATURES)) for *r, v in rows], schema)


def test_latest_per_code_trims_and_breaks_ties(spark):
    df = _products(spark, [
        ("123", 10, 5, 1.0),
        (" 123", 20, None, 2.0),
        ("123 ", 20, 7, 3.0),
        ("123", 20, 7, 3.0),
        ("9", 1, None, 4.0),
        ("9", 1, None, 4.0),
    ])
    out = {r.code: r for r in clean.latest_per_code(df).collect()}
    assert set(out) == {"123", "9"}
    r = out["123"]
    assert (r.last_modified_t, r.last_updated_t, r.n_rows, r.n_current, r.completeness) == (20, 7, 4, 2, 3.0)
    r = out["9"]
    assert (r.last_updated_t, r.n_rows, r.n_current) == (None, 2, 2)


def test_implausible_values(spark):
    from pyspark.sql import functions as F

    df = _products(spark, [("a", 1, 1, 50.0)]).withColumn("fat_100g", F.lit(float("inf")))
    df = df.withColumn("completeness", F.lit(float("nan")))
    hits = {(r.column_name, r.value) for r in clean.implausible_values(df).collect()}
    assert ("fat_100g", float("inf")) in hits
    assert not any(c == "completeness" for c, _ in hits)
    assert not any(c == "sugars_100g" for c, _ in hits)


def test_row_quality_flags(spark):
    from pyspark.sql import functions as F

    good = _products(spark, [("a", 1, 1, 1.0)])
    good = good.withColumn("energy_kcal_100g", F.lit(100.0)).withColumn("energy_100g", F.lit(418.4))
    good = good.withColumn("sodium_100g", F.lit(0.4)).withColumn("salt_100g", F.lit(1.0))
    bad_units = good.withColumn("energy_100g", F.lit(100.0))
    implausible = good.withColumn("fat_100g", F.lit(150.0))
    gap = good.withColumn("sugars_100g", F.lit(None).cast("double"))
    rows = good.unionByName(bad_units).unionByName(implausible).unionByName(gap)
    flags = [tuple(r) for r in rows.select(*clean.row_quality_flags(rows)).collect()]
    assert flags == [(True, True, True), (True, True, False), (True, False, False), (False, False, False)]
