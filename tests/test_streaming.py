import shutil
from pathlib import Path

from pyspark.sql import functions as F

from nutrimart.operators.kmeans import ClusterModel
from nutrimart.runtime import new_run_dir
from nutrimart.schema import EXPORT_FEATURES
from nutrimart.sources import fact_table
from nutrimart.streaming import files
from tests.compare import multiset
from tests.conftest import data_dir


def _land(df, key, landing):
    for k in sorted(r[0] for r in df.select(key).distinct().collect()):
        df.filter(F.col(key) == k).coalesce(1).write.mode("append").partitionBy(key).parquet(landing)


def test_stream_word_count_equals_batch(spark, tmp_path):
    landing = tmp_path / "landing"
    landing.mkdir()
    (landing / "a.txt").write_text("figs  kale figs figs\r\n")
    (landing / "b.txt").write_text("\nleek kale")
    run = new_run_dir(spark, "test-words")
    got = {r.word: r["count"] for r in files.stream_word_count(spark, str(landing), f"{run}/out", f"{run}/ck").collect()}
    assert got == {"figs": 3, "kale": 2, "leek": 1, "": 2}
    (landing / "c.txt").write_text("leek")
    got = {r.word: r["count"] for r in files.stream_word_count(spark, str(landing), f"{run}/out", f"{run}/ck").collect()}
    assert got["leek"] == 2 and got["figs"] == 3


def test_feed_stream_equals_batch_and_survives_restart(spark):
    feed_rows = spark.read.parquet(f"{data_dir('sf0.001')}/product_feed.parquet")
    run = new_run_dir(spark, "test-feed-stream")
    feed_rows.repartition("feed_file").write.partitionBy("feed_file").parquet(f"{run}/landing")
    path = f"{run}/facts"
    fact_table.append_rows(spark.read.parquet(f"{data_dir('sf0.001')}/food_facts.parquet"), path)
    streamed = files.stream_ingest_feed(spark, f"{run}/landing", path, run, f"{run}/ck").collect()
    again = files.stream_ingest_feed(spark, f"{run}/landing", path, run, f"{run}/ck").collect()
    from nutrimart.plans import jobs

    batch = jobs.ingest_feed_files(feed_rows, f"{run}/batch-facts", f"{run}/r", f"{run}/a").collect()
    assert multiset(streamed) == multiset(again) == multiset(batch)


def _batches(checkpoint):
    return len([f for f in Path(checkpoint, "commits").iterdir() if f.name.isdigit()])


def test_waiting_text_files_are_counted_in_one_micro_batch(spark, tmp_path):
    landing = tmp_path / "landing"
    landing.mkdir()
    for i in range(5):
        (landing / f"{i}.txt").write_text("figs kale")
    got = files.stream_word_count(spark, str(landing), f"{tmp_path}/out", f"{tmp_path}/ck").collect()
    assert {r.word: r["count"] for r in got} == {"figs": 5, "kale": 5} and _batches(tmp_path / "ck") == 1


def test_waiting_export_files_are_loaded_in_one_micro_batch_each_by_its_own_header(spark, tmp_path):
    names = [EXPORT_FEATURES, EXPORT_FEATURES[::-1]]
    for header in names:
        values = [str(EXPORT_FEATURES.index(c)) for c in header]
        rows = [("again.csv", i + 1, "\t".join(line)) for i, line in enumerate([header, values])]
        spark.createDataFrame(rows, files.FEED_SCHEMA).coalesce(1).write.mode("append").parquet(f"{tmp_path}/landing")
    got = files.stream_ingest_feed(spark, f"{tmp_path}/landing", f"{tmp_path}/facts", str(tmp_path), f"{tmp_path}/ck").collect()
    assert [tuple(r) for r in got] == [tuple(map(float, range(10)))] * 2 and _batches(tmp_path / "ck") == 1


DELIVERIES = [(1, "c", 4, 9, "late"), (1, "a", 2, 5, "first"), (1, "b", 3, 7, "late"), (2, "b", 3, 5, "first"), (3, "c", 4, 5, "third")]
AGAIN = [(2, "d", 5, 8, "late"), (4, "d", 5, 8, "new")]
