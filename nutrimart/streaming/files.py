"""Streaming jobs over delivered files: export files into the fact table, and running word counts."""

from __future__ import annotations

from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamReader

from nutrimart.operators.text import split_words
from nutrimart.plans.jobs import ingest_feed_files
from nutrimart.sources import fact_table
from nutrimart.streaming.runner import run_batches, run_complete

FEED_SCHEMA = T.StructType(
    [
        T.StructField("feed_file", T.StringType(), True),
        T.StructField("line_no", T.IntegerType(), True),
        T.StructField("line", T.StringType(), True),
    ]
)


def _waiting(spark: SparkSession, files_per_batch: int | None) -> DataStreamReader:
    return spark.readStream.option("maxFilesPerTrigger", files_per_batch) if files_per_batch else spark.readStream


def stream_ingest_feed(spark: SparkSession, landing: str, fact_path: str, work_dir: str,
                       checkpoint: str, files_per_batch: int | None = None, label: str = "feed") -> DataFrame:
    """Load export files into the fact table as they land, exactly once per file.

    Each landed Parquet file holds the lines of delivered export files (feed_file, line_no, line),
    whole files only, so a micro-batch always sees each file with its header. A micro-batch takes every
    waiting file unless ``files_per_batch`` limits it; files of one name that landed apart stay apart. It
    is loaded by the batch ingest rules under the load id ``<label>-<stream>-<batch id>``, where the
    stream is known by its checkpoint folder: a replay after a failure replaces that load rather than
    adding it twice, and several streams can share a fact table. Rejected lines and per-file counts go
    to ``work_dir/rejects/batch=<id>`` and ``work_dir/audit/batch=<id>``.
    Returns every row this stream has appended.
    """
    prefix = f"{label}-{sha256(checkpoint.rstrip('/').encode()).hexdigest()[:12]}-"
    stream = _waiting(spark, files_per_batch).schema(FEED_SCHEMA).parquet(landing).select("*", F.col("_metadata.file_path").alias("landed"))

    def load(batch: DataFrame, batch_id: int) -> None:
        ingest_feed_files(
            batch,
            fact_path,
            f"{work_dir}/rejects/batch={batch_id}",
            f"{work_dir}/audit/batch={batch_id}",
            load_id=f"{prefix}{batch_id:09d}",
            replace=True,
        )

    run_batches(stream, load, checkpoint)
    stored = spark.read.schema(
        T.StructType(list(fact_table.FACT_SCHEMA.fields) + [T.StructField(fact_table.LOAD_COLUMN, T.StringType())])
    ).parquet(fact_path)
    return stored.filter(F.col(fact_table.LOAD_COLUMN).startswith(prefix)).select(
        *[f.name for f in fact_table.FACT_SCHEMA.fields]
    )


def stream_word_count(spark: SparkSession, landing: str, out_path: str, checkpoint: str,
                      files_per_batch: int | None = None) -> DataFrame:
    """Running plain word counts over text files as they land, all that wait in one micro-batch; totals are checkpointed state."""
    lines = _waiting(spark, files_per_batch).text(landing)
    counts = lines.select(F.explode(split_words(F.col("value"))).alias("word")).groupBy("word").agg(
        F.count(F.lit(1)).alias("count")
    )
    run_complete(counts, out_path, checkpoint)
    return spark.read.parquet(out_path).select("word", F.col("count").cast("bigint").alias("count"))
