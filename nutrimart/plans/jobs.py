"""The product clustering jobs, composed from the operators.

ingest  : export rows -> ten features -> drop incomplete -> float -> append to the fact table
mart    : fact table -> fill 0 -> features vector -> scale by stddev -> Parquet mart (replaced)
cluster : mart -> k-means for k = 2..9 -> silhouette and cost per k
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from nutrimart.functions.columns import col
from nutrimart.operators.clean import all_finite, cast_features, drop_incomplete, fill_missing, project
from nutrimart.operators.components import fit_components
from nutrimart.operators.kmeans import ClusterModel, fit_kmeans, stable_numbers, sweep_k
from nutrimart.operators.moments import MOMENTS, follow_loads, moments
from nutrimart.operators.profile import choose_features
from nutrimart.operators.sketches import PROFILES, profile_to_date, summaries
from nutrimart.operators.vectors import Scaler, assemble, fit_scaler, prepare_features
from nutrimart.runtime import new_run_dir, remove_made
from nutrimart.schema import FEATURES
from nutrimart.sources import fact_table, feed, files, models
from nutrimart.sources.mart import read_mart, write_mart


def clean_export_rows(products: DataFrame) -> DataFrame:
    """Export rows ready for the fact table: ten features, complete, finite as 32-bit floats."""
    rows = cast_features(drop_incomplete(project(products, FEATURES), FEATURES), FEATURES, "float")
    return rows.filter(all_finite(FEATURES))


def ingest_product_export(products: DataFrame, fact_path: str) -> DataFrame:
    """Append the typed export's complete rows to the fact table; return exactly the rows appended."""
    load_id = fact_table.append_rows(clean_export_rows(products), fact_path)
    return fact_table.read_load(products.sparkSession, fact_path, load_id)


def ingest_feed_files(lines: DataFrame, fact_path: str, rejects_path: str, audit_path: str,
                      load_id: str | None = None, replace: bool = False) -> DataFrame:
    """Load raw export files (as lines) into the fact table; return the rows appended.

    Rejected lines go to ``rejects_path`` (file, line number, reason, column) and per-file counts of
    lines read, rejected, dropped and loaded to ``audit_path``. The lines are classified once and
    kept (memory, then disk) for the three writes.
    """
    spark = lines.sparkSession
    classified = feed.classify_lines(feed.feed_lines(lines)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        load_id = fact_table.append_rows(feed.loadable_rows(classified), fact_path, load_id=load_id,
                                         replace=replace)
        mode = "overwrite"
        (classified.filter(F.col("reason").isNotNull())
         .select("feed_file", "line_no", "reason", "column_name")
         .write.mode(mode).parquet(rejects_path))
        feed.load_audit(classified).write.mode(mode).parquet(audit_path)
    finally:
        classified.unpersist()
    return fact_table.read_load(spark, fact_path, load_id)


def ingest_export_files(spark: SparkSession, paths, fact_path: str, work_dir: str) -> DataFrame:
    """Load tab-separated export files from storage into the fact table; return the rows appended.

    Rejected lines and per-file counts are written under ``work_dir``.
    """
    return ingest_feed_files(files.read_numbered_lines(spark, paths), fact_path, f"{work_dir}/rejects",
                             f"{work_dir}/audit")


def remove_resent_loads(lines: DataFrame, fact_path: str) -> int:
    """Take the rows of files that were delivered twice out of the fact table again; return how many.

    ``lines`` are all delivered export files, as they were loaded. A file is a resend if an earlier-named one has
    the same lines; one equal row goes for each row it loaded, which leaves one load of each delivery. The
    table remembers which resends were undone, so running this again removes nothing more.
    """
    spark = lines.sparkSession
    done = fact_table.removed_deliveries(spark, fact_path)
    resent = sorted({r["feed_file"] for r in feed.resent_files(lines).select("feed_file").collect()} - done)
    if not resent:
        return 0
    again = lines.where(F.col("feed_file").isin(resent))
    return fact_table.remove_rows(feed.loadable_rows(feed.classify_lines(feed.feed_lines(again))), fact_path, resent)


def follow_scaler(facts: DataFrame, lines: DataFrame, moments_path: str) -> DataFrame:
    """Keep the mart's scaler current as export files are loaded, and show how far each file moves it.

    ``moments_path`` is a table of moments per load: the first run sums up ``facts``, the table's rows before
    any of the files, and every run adds the files of ``lines`` that it doesn't know yet. Earlier loads are
    never read again. To withdraw a file, take its moments out with ``fact_table.remove_rows``.
    Returns one row for each file and feature, see ``moments.follow_loads``.
    """
    spark = facts.sparkSession
    if fact_table.ensure_fact_table(spark, moments_path, MOMENTS):
        before = moments(fill_missing(facts.select(*FEATURES), FEATURES, 0), F.lit(None).cast("string"))
        fact_table.append_rows(before, moments_path, schema=MOMENTS)
    known = fact_table.read_fact_table(spark, moments_path, MOMENTS).where("load is not null").select(F.col("load").alias("feed_file")).distinct()
    new = lines.join(known, "feed_file", "left_anti")
    rows = feed.classify_lines(feed.feed_lines(new)).filter(F.col("reason").isNull() & ~F.col("incomplete"))
    # A file that adds no row has moments too: none.
    every = new.select("feed_file").distinct().select(F.col("feed_file").alias("load"), F.explode(F.array(*map(F.lit, FEATURES))).alias("column_name"))
    added = every.join(moments(rows, F.col("feed_file")), ["load", "column_name"], "left").na.fill(0, ["n"])
    fact_table.append_rows(added, moments_path, schema=MOMENTS)
    return follow_loads(fact_table.read_fact_table(spark, moments_path, MOMENTS)).where("load is not null").withColumnRenamed("load", "feed_file")


def follow_profile(lines: DataFrame, profiles_path: str) -> DataFrame:
    """Profile all export files delivered so far after each of them, in order of their names.

    ``profiles_path`` is a table of summaries per file and column. Every run adds the files of ``lines`` that it
    doesn't know yet and never reads earlier ones again; ``sketches.profile_stored`` profiles any set of them.
    Returns feed_file, column_name, n_rows, n_present, est_distinct and est_median; a file without readable rows
    repeats the figures before it.
    """
    spark = lines.sparkSession
    fact_table.ensure_fact_table(spark, profiles_path, PROFILES)
    known = fact_table.read_fact_table(spark, profiles_path, PROFILES).select(F.col("load").alias("feed_file")).distinct()
    new = lines.join(known, "feed_file", "left_anti")
    rows = feed.parse_feed(new).drop("line_no")
    names = [c for c in rows.columns if c != "feed_file"]
    every = new.select(F.col("feed_file").alias("load")).distinct().withColumn("column_name", F.explode(F.array(*map(F.lit, names))))
    added = every.join(summaries(rows, "feed_file", names), ["load", "column_name"], "left").na.fill(0, ["n_rows", "n_present"])
    fact_table.append_rows(added, profiles_path, schema=PROFILES)
    return profile_to_date(fact_table.read_fact_table(spark, profiles_path, PROFILES)).withColumnRenamed("load", "feed_file")


def onboard_export(spark: SparkSession, paths, table_path: str, mart_path: str, key: str = "code",
                   threshold: float = 0.5, exclude: Sequence[str] = ("last_updated_t", "last_image_t")) -> DataFrame:
    """From delimited export files with unknown columns to a published mart; returns the mart.

    Column types are inferred from all values, and the features are the floating columns covered above
    ``threshold``, without ``exclude``. Rows with all features present and finite as 32-bit floats are
    appended to the feature table at ``table_path``, which is created if absent and from then on keeps its
    columns: a later export is loaded by the columns chosen first. The mart holds all rows of the table:
    ``key`` as text exactly as in the file, features and scaled_features (by sample standard deviation).
    """
    # The text is split once, for the profile, the choice of columns and the load.
    split = new_run_dir(spark, "export-fields")
    files.read_fields(spark, paths, keep_text=(key,)).write.parquet(split)
    fields = spark.read.parquet(split)
    typed = files.with_types(fields, text=(key,))
    schema = fact_table.stored_columns(spark, table_path)
    if schema is None:
        names = [r["column_name"] for r in choose_features(typed, threshold, [*exclude, key]).orderBy("ordinal").collect()]
        if not names:
            raise ValueError("no column of the export can serve as a feature")
        schema = T.StructType([T.StructField(key, T.StringType())] + [T.StructField(c, T.FloatType()) for c in names])
        fact_table.ensure_fact_table(spark, table_path, schema)
    names = schema.names[1:]
    rows = cast_features(drop_incomplete(typed.select(*[col(c) for c in (key, *names)]), names), names, "float")
    fact_table.append_rows(rows.filter(all_finite(names)), table_path, schema=schema)
    remove_made(spark, split)
    stored = fact_table.read_fact_table(spark, table_path, schema)
    vectors = assemble(stored, names, keep=[key])
    scaler = fit_scaler(stored, names)
    write_mart(vectors.withColumn("scaled_features", scaler.scale(F.col("features"))), mart_path)
    return read_mart(spark, mart_path)


def build_feature_mart(facts: DataFrame, mart_path: str) -> tuple[DataFrame, Scaler]:
    """Fill, assemble and scale the fact table's rows and publish them as the mart.

    Returns the published mart (read back, so only a completed write is seen) and the scaler.
    Empty input is an error.
    """
    prepared, scaler = prepare_features(facts, FEATURES)
    out = prepared.select(*[F.col(c).cast("float").alias(c) for c in FEATURES], "features", "scaled_features")
    write_mart(out, mart_path)
    return read_mart(facts.sparkSession, mart_path), scaler


def build_decorrelated_mart(mart: DataFrame, path: str, share: float = 0.99) -> DataFrame:
    """Publish a mart of uncorrelated components from the scaled vectors of ``mart``; returns it.

    Each row keeps its ten features and gets its coordinates on the components that hold ``share`` of the variance.
    """
    found = fit_components(mart, "scaled_features", len(FEATURES), share)
    write_mart(mart.select(*FEATURES, found.of(F.col("scaled_features")).alias("components")), path)
    return read_mart(mart.sparkSession, path)


def publish_model(mart: DataFrame, scaler: Scaler, path: str, k: int = 3, seed: int = 42) -> None:
    """Fit k-means on a mart and store it with the mart's scaler as one model."""
    models.write_model(mart.sparkSession, scaler, fit_mart_model(mart, k, seed), path)


def retrain_model(lines: DataFrame, fact_path: str, mart_path: str, model_path: str, work_dir: str, k: int = 3, seed: int = 42) -> DataFrame:
    """Load new export files, rebuild the mart and refit the model at ``model_path``, keeping its cluster numbers.

    The new clusters are numbered so that as many rows as possible keep their number. Returns how the rows of the
    new mart moved: old_cluster, new_cluster and n_rows, for the pairs that have rows.
    """
    spark = lines.sparkSession
    old_scaler, old = models.read_model(spark, model_path)
    ingest_feed_files(lines, fact_path, f"{work_dir}/rejects", f"{work_dir}/audit")
    mart, scaler = build_feature_mart(fact_table.read_fact_table(spark, fact_path), mart_path)
    new = fit_mart_model(mart, k, seed)
    vectors = mart.select("scaled_features", old_scaler.scale(F.col("features")).alias("old_features"))
    both = new.assign(old.assign(vectors, "old_features", "old_cluster", "old_distance"), "scaled_features", "new_cluster", "new_distance")
    moves = both.groupBy("old_cluster", "new_cluster").count().collect()
    numbers = stable_numbers({(r["old_cluster"], r["new_cluster"]): r["count"] for r in moves}, max(k, old.k, new.k))
    models.write_model(spark, scaler, new.renumbered(numbers), model_path)
    rows = [(r["old_cluster"], numbers[r["new_cluster"]], r["count"]) for r in moves]
    return spark.createDataFrame(rows, "old_cluster int, new_cluster int, n_rows bigint")


def cluster_mart(spark: SparkSession, mart_path: str, ks: Iterable[int] = range(2, 10), seed: int = 42) -> DataFrame:
    """k-means sweep over a published mart: k, silhouette, cost."""
    return sweep_k(read_mart(spark, mart_path), ks, "scaled_features", seed)


PREDICTION_SCHEMA = T.StructType(
    [T.StructField(c, T.FloatType(), True) for c in FEATURES]
    + [T.StructField(f"scaled_{j}", T.DoubleType(), True) for j in range(len(FEATURES))]
    + [T.StructField("prediction", T.IntegerType(), True)]
)


def predictions_rows(mart: DataFrame, model: ClusterModel) -> DataFrame:
    """Mart rows with their cluster, vectors flattened into plain columns for a SQL table."""
    assigned = model.assign(mart, "scaled_features")
    return assigned.select(
        *FEATURES,
        *[F.col("scaled_features")[j].alias(f"scaled_{j}") for j in range(len(FEATURES))],
        "prediction",
    )


def write_cluster_predictions(mart: DataFrame, model: ClusterModel, predictions_path: str) -> DataFrame:
    """Append the mart with its cluster to the Predictions table; return the rows appended."""
    load_id = fact_table.append_rows(predictions_rows(mart, model), predictions_path, schema=PREDICTION_SCHEMA)
    return fact_table.read_load(mart.sparkSession, predictions_path, load_id, schema=PREDICTION_SCHEMA)


def food_clustering(lines: DataFrame, fact_path: str, work_dir: str, ks: Iterable[int] = range(2, 10),
                    seed: int = 42) -> DataFrame:
    """The whole chain: load delivered files into the fact table, rebuild the mart, sweep k.

    Output: k, silhouette, cost and n_rows (the mart's rows, old and new).
    """
    spark = lines.sparkSession
    ingest_feed_files(lines, fact_path, f"{work_dir}/rejects", f"{work_dir}/audit")
    mart, _ = build_feature_mart(fact_table.read_fact_table(spark, fact_path), f"{work_dir}/mart")
    return sweep_k(mart, ks, "scaled_features", seed, with_rows=True)


def fit_mart_model(mart: DataFrame, k: int, seed: int = 42) -> ClusterModel:
    return fit_kmeans(mart, k, "scaled_features", seed)
