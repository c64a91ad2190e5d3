import pytest
from pyspark.sql import functions as F

from nutrimart.plans import jobs
from nutrimart.runtime import list_names, new_run_dir
from nutrimart.schema import EXPORT_FEATURES, FACT_SCHEMA, FEATURES
from nutrimart.sources import fact_table, mart
from tests.compare import multiset
from tests.conftest import data_dir


def _facts(spark, n=3):
    rows = [tuple(float(i + j) if j != 2 else None for j in range(10)) for i in range(n)]
    return spark.createDataFrame(rows, FACT_SCHEMA)


def test_ensure_creates_only_when_absent(spark):
    path = f"{new_run_dir(spark, 'test-ensure')}/facts"
    assert fact_table.ensure_fact_table(spark, path) is True
    assert fact_table.read_fact_table(spark, path).count() == 0
    fact_table.append_rows(_facts(spark), path)
    assert fact_table.ensure_fact_table(spark, path) is False
    assert fact_table.read_fact_table(spark, path).count() == 3
    assert fact_table.read_fact_table(spark, path).schema == FACT_SCHEMA


def test_append_twice_stores_twice_and_keeps_nulls(spark):
    path = f"{new_run_dir(spark, 'test-append')}/facts"
    batch = _facts(spark)
    first = fact_table.append_rows(batch, path)
    fact_table.append_rows(batch, path)
    rows = fact_table.read_fact_table(spark, path).collect()
    assert multiset(rows) == multiset(batch.collect() * 2)
    assert fact_table.read_load(spark, path, first).count() == 3
    assert all(r.energy_100g is None for r in rows)


def test_replayed_load_replaces_itself(spark):
    path = f"{new_run_dir(spark, 'test-replay')}/facts"
    fact_table.append_rows(_facts(spark), path, load_id="stream-000000001", replace=True)
    fact_table.append_rows(_facts(spark), path, load_id="stream-000000001", replace=True)
    fact_table.append_rows(_facts(spark, 2), path)
    assert fact_table.read_fact_table(spark, path).count() == 5


def test_bulk_load_counts_and_empty_input(spark):
    path = f"{new_run_dir(spark, 'test-bulk')}/facts"
    out = fact_table.bulk_load(_facts(spark, 7), path, batch_size=2).collect()[0]
    assert (out.n_input, out.n_loaded) == (7, 7)
    empty = fact_table.bulk_load(_facts(spark, 0), f"{path}-empty", batch_size=2).collect()[0]
    assert (empty.n_input, empty.n_loaded) == (0, 0)


def test_mart_is_replaced_and_incomplete_folder_refused(spark):
    run = new_run_dir(spark, "test-mart")
    built, scaler = jobs.build_feature_mart(_facts(spark), f"{run}/mart")
    assert len(built.collect()[0].scaled_features) == 10
    jobs.build_feature_mart(_facts(spark), f"{run}/mart")
    assert mart.read_mart(spark, f"{run}/mart").count() == 3
    (_facts(spark).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false")
     .parquet(f"{run}/unfinished"))
    with pytest.raises(mart.IncompleteMartError):
        mart.read_mart(spark, f"{run}/unfinished")
    with pytest.raises(ValueError):
        jobs.build_feature_mart(_facts(spark, 0), f"{run}/empty")


def test_ingest_export_appends_complete_finite_rows(spark):
    products = spark.read.parquet(f"{data_dir('odd')}/products.parquet")
    path = f"{new_run_dir(spark, 'test-ingest')}/facts"
    fact_table.append_rows(_facts(spark), path)
    added = jobs.ingest_product_export(products, path)
    cond = F.lit(True)
    for c in FEATURES:
        cond = cond & F.col(c).isNotNull() & ~F.isnan(c) & (F.abs(c) != float("inf"))
    assert added.count() == products.filter(cond).count()
    assert fact_table.read_fact_table(spark, path).count() == added.count() + 3


def test_predictions_flatten_vectors(spark):
    run = new_run_dir(spark, "test-pred")
    built, _ = jobs.build_feature_mart(_facts(spark, 6), f"{run}/mart")
    model = jobs.fit_mart_model(built, 2)
    rows = jobs.write_cluster_predictions(built, model, f"{run}/predictions").collect()
    assert len(rows) == 6 and {r.prediction for r in rows} <= {0, 1}
    mart_rows = {tuple(r[c] for c in FEATURES): r.scaled_features for r in built.collect()}
    for r in rows:
        assert [r[f"scaled_{j}"] for j in range(10)] == mart_rows[tuple(r[c] for c in FEATURES)]


def test_new_fact_table_has_its_columns_and_takes_no_infinity(spark):
    path = f"{new_run_dir(spark, 'test-created')}/facts"
    assert fact_table.ensure_fact_table(spark, path) and not fact_table.ensure_fact_table(spark, path)
    created = spark.read.parquet(path)
    assert created.columns[: len(FEATURES)] == list(FEATURES) and created.count() == 0
    rows = spark.createDataFrame([tuple([1.0] * 10), tuple([1e39] + [1.0] * 9)], ", ".join(f"{c} double" for c in FEATURES))
    assert jobs.ingest_product_export(rows, path).count() == 1


def test_failed_mart_write_leaves_the_old_mart(spark):
    path = f"{new_run_dir(spark, 'test-mart-failure')}/mart"
    mart.write_mart(spark.range(3), path)
    with pytest.raises(Exception):
        mart.write_mart(spark.range(5).selectExpr("if(id = 4, raise_error('stop'), id) as id"), path)
    assert mart.read_mart(spark, path).count() == 3
    mart.write_mart(spark.range(5), path)
    assert mart.read_mart(spark, path).count() == 5


def test_removed_rows_leave_other_equal_rows(spark):
    path = f"{new_run_dir(spark, 'test-remove')}/facts"
    batch, other = _facts(spark, 5), _facts(spark, 2)
    old = fact_table.append_rows(batch.unionByName(other), path)
    fact_table.append_rows(batch, path)
    # Two of the three copies of rows 0 and 1, one more row than there is of row 4, and a row that is not there.
    gone = other.unionByName(other).unionByName(batch.where("completeness = 4")).unionByName(batch.where("completeness = 4")).unionByName(batch.where("completeness = 4"))
    absent = batch.where("completeness = 3").withColumn("salt_100g", F.lit(99.0))
    assert fact_table.remove_rows(gone.unionByName(absent), path, ["x"]) == 6
    want = other.unionByName(batch.where("completeness in (2, 3)")).unionByName(batch.where("completeness in (2, 3)"))
    assert multiset(fact_table.read_fact_table(spark, path).collect()) == multiset(want.collect())
    assert fact_table.removed_deliveries(spark, path) == {"x"} and old
    fact_table.append_rows(batch, path)
    assert fact_table.read_fact_table(spark, path).count() == 11
    assert fact_table.remove_rows(batch, path) == 5 and fact_table.read_fact_table(spark, path).count() == 6


def test_a_removal_that_fails_changes_nothing(spark, monkeypatch):
    path = f"{new_run_dir(spark, 'test-remove-failure')}/facts"
    fact_table.append_rows(_facts(spark, 5), path)
    # The rows that stay are written, but the record that makes them count is not.
    monkeypatch.setattr(type(spark), "createDataFrame", lambda *a, **k: (_ for _ in ()).throw(RuntimeError("stopped")))
    rows = fact_table.read_fact_table(spark, path).where("completeness = 1")
    with pytest.raises(RuntimeError):
        fact_table.remove_rows(rows, path)
    assert fact_table.read_fact_table(spark, path).count() == 5


def test_resent_loads_are_undone_once(spark):
    run = new_run_dir(spark, "test-resent")
    header = "\t".join(["code", *EXPORT_FEATURES])
    row = lambda i: "\t".join([str(i), *[str(float(i))] * 10])
    content = {"a": [header, row(1), row(1), row(2)], "b": [header, row(1)], "c": [header, row(1), row(1), row(2)]}
    lines = spark.createDataFrame([(f, i, line) for f, text in content.items() for i, line in enumerate(text, 1)], "feed_file string, line_no int, line string")
    fact_table.append_rows(_facts(spark), f"{run}/facts")
    jobs.ingest_feed_files(lines, f"{run}/facts", f"{run}/rejects", f"{run}/audit")
    assert jobs.remove_resent_loads(lines, f"{run}/facts") == 3
    once = multiset(fact_table.read_fact_table(spark, f"{run}/facts").collect())
    loaded = jobs.ingest_feed_files(lines.where("feed_file <> 'c'"), f"{run}/once", f"{run}/r", f"{run}/a")
    assert once == multiset([*_facts(spark).collect(), *loaded.collect()])
    assert jobs.remove_resent_loads(lines, f"{run}/facts") == 0
    assert multiset(fact_table.read_fact_table(spark, f"{run}/facts").collect()) == once


def test_a_complete_mart_removes_the_one_before(spark):
    path = f"{new_run_dir(spark, 'test-mart-versions')}/mart"
    mart.write_mart(spark.range(3), path)
    mart.write_mart(spark.range(4), path)
    assert len(list_names(spark, path)) == 1 and mart.read_mart(spark, path).count() == 4
