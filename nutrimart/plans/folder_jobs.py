"""Jobs over a folder of the product tables, one Parquet file per table (``<name>.parquet``).

Each function takes the session and the folder, reads the tables it needs, and returns its
result as a DataFrame. Jobs that write (the fact table, the mart, Predictions) write into a fresh
folder under the cluster's shared checkpoint folder.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from nutrimart.functions.columns import col
from nutrimart.functions.partitions import spread
from nutrimart.operators import clean, kmeans, profile, stats, text
from nutrimart.operators.history import product_history
from nutrimart.operators.vectors import Scaler, as_ml_vector, assemble, fit_scaler, prepare_features
from nutrimart.operators.vectors import scaler_stddevs as _scaler_stddevs
from nutrimart.plans import jobs
from nutrimart.runtime import new_run_dir, shared_dir
from nutrimart.schema import FEATURES
from nutrimart.sources import fact_table, feed, models

EXCLUDED_TIME_COLUMNS = ["last_updated_t", "last_image_t"]


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


# ---- cleaning -------------------------------------------------------------------------------


def project_feature_columns(spark, folder):
    return clean.project(table(spark, folder, "products"), FEATURES)


def cast_features_float(spark, folder):
    p = table(spark, folder, "products")
    return clean.cast_features(clean.project(p, ["code"] + FEATURES), FEATURES, "float")


def drop_incomplete_rows(spark, folder):
    p = table(spark, folder, "products")
    return clean.drop_incomplete(clean.project(p, ["code"] + FEATURES), FEATURES)


def fill_missing_zero(spark, folder):
    return clean.fill_missing(table(spark, folder, "products"))


def normalize_column_names(spark, folder):
    return clean.normalize_names(table(spark, folder, "products"))


def drop_exact_duplicates(spark, folder):
    return clean.drop_exact_duplicates(table(spark, folder, "products"))


def latest_product_per_code(spark, folder):
    return clean.latest_per_code(table(spark, folder, "products"))


def build_product_history(spark, folder):
    """Periods of unchanged features of every product."""
    return product_history(table(spark, folder, "products"))


def update_scaler_by_load(spark, folder):
    """How far each export file moves the scaler of the fact table, from moments stored per load."""
    facts = fact_table.read_fact_table(spark, f"{folder}/food_facts.parquet")
    return jobs.follow_scaler(facts, table(spark, folder, "product_feed"), f"{new_run_dir(spark, 'scaler')}/moments")


def profile_feed_to_date(spark, folder):
    """Profile of all export files delivered so far, after each of them, from summaries stored per file."""
    return jobs.follow_profile(table(spark, folder, "product_feed"), f"{new_run_dir(spark, 'profiles')}/profiles")


def impute_nutrients_by_category(spark, folder):
    """Nutrition facts of every product, gaps filled with the mean of the product's category."""
    p = table(spark, folder, "products").select("code", "categories_tags", *FEATURES)
    return clean.fill_with_group_means(p, "categories_tags").drop("categories_tags")


def implausible_nutrient_rows(spark, folder):
    return clean.implausible_values(table(spark, folder, "products"))


def nutrient_unit_consistency(spark, folder):
    """Export rows whose kJ and kcal energies, or salt and sodium, disagree by more than 5 %."""
    return clean.unit_inconsistencies(table(spark, folder, "products"))


# ---- vectors --------------------------------------------------------------------------------


def assemble_skip_invalid(spark, folder):
    return assemble(table(spark, folder, "products"), FEATURES, keep=["code"])


def assemble_all_columns(spark, folder):
    return assemble(table(spark, folder, "food_facts"))


def scaler_stddevs(spark, folder):
    return _scaler_stddevs(table(spark, folder, "food_facts"), FEATURES)


def _arrival_vectors(arrivals: DataFrame, scaler: Scaler) -> DataFrame:
    filled = clean.fill_missing(arrivals, FEATURES, 0)
    vec = F.array(*[col(c).cast("double") for c in FEATURES])
    return filled.select("arrival_id", "file_name", scaler.scale(vec).alias("scaled_features"))


def scale_features(spark, folder):
    a = table(spark, folder, "feature_arrivals")
    complete = a.filter(clean.all_present(a, FEATURES))
    return _arrival_vectors(complete, fit_scaler(complete, FEATURES))


def scale_arrivals_with_mart_scaler(spark, folder):
    facts = clean.fill_missing(fact_table.read_fact_table(spark, f"{folder}/food_facts.parquet"), FEATURES, 0)
    return _arrival_vectors(table(spark, folder, "feature_arrivals"), fit_scaler(facts, FEATURES))


# ---- profiling ------------------------------------------------------------------------------


def column_profile(spark, folder):
    return profile.profile(table(spark, folder, "products"))


def complete_columns(spark, folder):
    return profile.complete_columns(profile.profile(table(spark, folder, "products")))


def covered_columns(spark, folder):
    return profile.covered_columns(profile.profile(table(spark, folder, "products")), 0.5)


def coverage_report(spark, folder):
    return profile.coverage_report(profile.profile(table(spark, folder, "products")), 0.5)


def float_like_columns(spark, folder):
    prof = profile.profile(table(spark, folder, "products"))
    return profile.float_like(prof.filter(F.col("coverage") > 0.5)).select("ordinal", "column_name", "coverage")


def choose_feature_columns(spark, folder):
    return profile.choose_features(table(spark, folder, "products"), 0.5, EXCLUDED_TIME_COLUMNS)


def choose_features_with_params(spark, folder):
    exclude = ["completeness", "last_updated_t", "last_image_t", "no_such_column"]
    return profile.choose_features(table(spark, folder, "products"), 0.25, exclude)


def matching_100g_columns(spark, folder):
    facts = clean.fill_missing(table(spark, folder, "food_facts"), None, 0)
    return profile.matching_columns(profile.profile(facts), "100g", 10)


def preview_complete_columns(spark, folder):
    cols = ["code", "created_t", "last_modified_t", "countries_tags", "completeness"]
    order = ["code", "last_modified_t", "created_t", "countries_tags", "completeness"]
    return profile.preview(table(spark, folder, "products"), cols, order, 5)


def creator_quality(spark, folder):
    """Per contributor account: rows, and rows that are complete, plausible and unit-consistent.

    quality = n_consistent / n_rows. One grouped aggregation, combined map-side, so the account
    that supplies a tenth of all rows costs no more than the others.
    """
    p = table(spark, folder, "products")
    complete, plausible, consistent = clean.row_quality_flags(p)
    counts = p.groupBy("creator").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(complete).alias("n_complete"),
        F.count_if(plausible).alias("n_plausible"),
        F.count_if(consistent).alias("n_consistent"),
    )
    return counts.select(
        "creator",
        *[F.col(c).cast("bigint").alias(c) for c in ["n_rows", "n_complete", "n_plausible", "n_consistent"]],
        (F.col("n_consistent") / F.col("n_rows")).alias("quality"),
    )


def coverage_per_creator(spark, folder):
    return profile.coverage_by(table(spark, folder, "products"), F.col("creator"), "creator")


def coverage_by_month(spark, folder):
    p = table(spark, folder, "products")
    return profile.coverage_by(p, profile.utc_month(F.col("created_t")), "month")


def missing_pattern_counts(spark, folder):
    return profile.missing_patterns(table(spark, folder, "products"))


def exact_distinct_per_column(spark, folder):
    return profile.distinct_per_column(spread(table(spark, folder, "products")))


def approx_distinct_per_column(spark, folder):
    return profile.approx_distinct_per_column(table(spark, folder, "products"))


def approx_distinct_codes(spark, folder):
    p = table(spark, folder, "products")
    return p.agg(
        F.approx_count_distinct(clean.product_key(F.col("code")), 0.01).cast("bigint").alias("est_distinct"),
        F.count(F.lit(1)).cast("bigint").alias("n_rows"),
    )


# ---- statistics -----------------------------------------------------------------------------


def nutrient_summary_stats(spark, folder):
    return stats.summary_stats(table(spark, folder, "products"))


def approx_feature_quantiles(spark, folder):
    return stats.approx_quantiles(table(spark, folder, "products"))


def feature_correlation_matrix(spark, folder):
    return stats.correlation_matrix(table(spark, folder, "food_facts"))


def category_nutrient_means(spark, folder):
    p = table(spark, folder, "products").filter(F.col("categories_tags").isNotNull())
    return stats.group_means(p, "categories_tags")


# ---- export files ---------------------------------------------------------------------------


def parse_feed_files(spark, folder):
    return feed.parse_feed(table(spark, folder, "product_feed"))


def quarantine_feed_rows(spark, folder):
    return feed.quarantine(table(spark, folder, "product_feed"))


def feed_load_audit(spark, folder):
    return feed.load_audit(feed.classify_lines(feed.feed_lines(table(spark, folder, "product_feed"))))


def infer_feed_column_types(spark, folder):
    return feed.infer_column_types(table(spark, folder, "product_feed"))


def resent_feed_files(spark, folder):
    """Export files delivered again under another name, with the file they repeat."""
    return feed.resent_files(table(spark, folder, "product_feed"))


def coverage_per_feed_file(spark, folder):
    return feed.coverage_per_file(table(spark, folder, "product_feed"))


# ---- fact table and mart --------------------------------------------------------------------


def read_fact_table(spark, folder):
    return fact_table.read_fact_table(spark, f"{folder.rstrip('/')}/food_facts.parquet")


def bulk_load_fact_rows(spark, folder, batch_size: int = 1000):
    rows = jobs.clean_export_rows(table(spark, folder, "products"))
    return fact_table.bulk_load(rows, f"{new_run_dir(spark, 'bulk-load')}/facts", batch_size)


def _facts(spark, folder) -> DataFrame:
    return fact_table.read_fact_table(spark, f"{folder.rstrip('/')}/food_facts.parquet")


def build_feature_mart(spark, folder):
    mart, _ = jobs.build_feature_mart(_facts(spark, folder), f"{new_run_dir(spark, 'mart')}/mart")
    return mart


def cluster_mart_k_sweep(spark, folder):
    mart = build_feature_mart(spark, folder)
    return kmeans.sweep_k(mart, range(2, 10), "scaled_features", 42)


def best_k_by_silhouette(spark, folder):
    sweep = cluster_mart_k_sweep(spark, folder)
    return (
        sweep.filter(F.col("silhouette").isNotNull())
        .orderBy(F.col("silhouette").desc(), F.col("k").asc())
        .limit(1)
    )


# ---- k-means on the mart --------------------------------------------------------------------


def _mart_in_memory(spark, folder) -> DataFrame:
    prepared, _ = prepare_features(spread(_facts(spark, folder)), FEATURES)
    return prepared.select(*[F.col(c).cast("float").alias(c) for c in FEATURES], "features", "scaled_features")


def kmeans_fit_centres(spark, folder, k: int = 3):
    mart = _mart_in_memory(spark, folder)
    model = kmeans.fit_kmeans(mart, k, "scaled_features", 42)
    sizes = model.assign(mart, "scaled_features").groupBy("prediction").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_rows")
    )
    centres = spark.createDataFrame([(i, list(c)) for i, c in enumerate(model.centres)], "cluster int, centre array<double>")
    return centres.join(sizes, F.col("cluster") == F.col("prediction"), "left").select(
        "cluster", "centre", F.coalesce("n_rows", F.lit(0)).cast("bigint").alias("n_rows")
    )


def _assigned_mart(spark, folder, k: int = 3):
    mart = _mart_in_memory(spark, folder)
    model = kmeans.fit_kmeans(mart, k, "scaled_features", 42)
    return model.assign(mart, "scaled_features"), model


def kmeans_assign(spark, folder):
    assigned, _ = _assigned_mart(spark, folder)
    return assigned.select(*FEATURES, "prediction", "distance_sq")


def cluster_profiles(spark, folder):
    assigned, _ = _assigned_mart(spark, folder)
    return stats.group_means(assigned, "prediction", FEATURES, "prediction").select(
        F.col("prediction").cast("int").alias("prediction"), "column_name", "n_rows", "mean"
    )


def farthest_from_centre(spark, folder, n: int = 100):
    assigned, _ = _assigned_mart(spark, folder)
    order = [F.col("distance_sq").desc()] + [F.col(c).asc() for c in FEATURES]
    top = assigned.select(*FEATURES, "prediction", "distance_sq").orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("rank"), *FEATURES, "prediction", "distance_sq")


def write_cluster_predictions(spark, folder, k: int = 3):
    run = new_run_dir(spark, "predictions")
    mart, _ = jobs.build_feature_mart(_facts(spark, folder), f"{run}/mart")
    model = kmeans.fit_kmeans(mart, k, "scaled_features", 42)
    return jobs.write_cluster_predictions(mart, model, f"{run}/predictions")


def kmeans_restart_stability(spark, folder, k: int = 3, seeds=(1, 2, 3, 4, 5, 42)):
    """Fit the same k with several seeds and compare each fit with the seed-42 fit.

    Per seed: cost, silhouette, centre_shift (largest distance from a centre to the nearest
    seed-42 centre) and agreement (share of rows whose cluster maps to the same seed-42 cluster
    under the majority matching of clusters). The fits run concurrently; all of them are scored
    in the same two passes, and one more pass counts rows per (cluster, seed-42 cluster).
    """
    from concurrent.futures import ThreadPoolExecutor

    seeds = list(dict.fromkeys(list(seeds) + [42]))
    mart = spread(_mart_in_memory(spark, folder).select("scaled_features"))
    mart = mart.select("scaled_features", as_ml_vector("scaled_features").alias("__ml")).persist(
        StorageLevel.MEMORY_AND_DISK
    )
    try:
        def fit(seed):
            return kmeans.fit_kmeans(mart, k, "scaled_features", seed, ml_vector_col="__ml")

        with ThreadPoolExecutor(max_workers=4) as pool:
            models = dict(zip(range(len(seeds)), pool.map(fit, seeds)))
        vectors = mart.select("scaled_features")
        scores = {r[0]: r for r in kmeans.score_many(vectors, models, "scaled_features", len(FEATURES))}
        base_index = seeds.index(42)
        labelled = vectors
        for i, model in models.items():
            labelled = model.assign(labelled, "scaled_features", f"p{i}", f"d{i}")
        pairs = F.array(*[F.struct(F.lit(i).alias("i"), F.col(f"p{i}").alias("c")) for i in models])
        counts = (
            labelled.select(F.col(f"p{base_index}").alias("base"), F.inline(pairs))
            .groupBy("i", "c", "base").count().collect()
        )
    finally:
        mart.unpersist()
    base = models[base_index]
    rows = []
    for i, seed in enumerate(seeds):
        best: dict[int, int] = {}
        total = 0
        for r in counts:
            if r["i"] == i:
                best[r["c"]] = max(best.get(r["c"], 0), r["count"])
                total += r["count"]
        shift = max(
            min(sum((a - b) ** 2 for a, b in zip(c, bc)) ** 0.5 for bc in base.centres) for c in models[i].centres
        )
        _, sil, cost, _ = scores[i]
        rows.append((seed, k, float(cost), sil, float(shift), sum(best.values()) / total))
    return spark.createDataFrame(
        rows, "seed int, k int, cost double, silhouette double, centre_shift double, agreement double"
    )


# ---- silhouettes and category centres -------------------------------------------------------


def mart_drift_report(spark, folder):
    """How loading the delivered export files would move the mart's filled features.

    Old: the fact table's rows; new: those plus the feed lines that pass the load rules. Per
    feature: rows, mean and sample stddev on both sides and the mean's shift in old stddevs.
    """
    facts = _facts(spark, folder)
    loaded = feed.loadable_rows(feed.classify_lines(feed.feed_lines(table(spark, folder, "product_feed"))))
    old = clean.fill_missing(facts, FEATURES, 0)
    new = clean.fill_missing(facts.unionByName(loaded), FEATURES, 0)
    return stats.drift(old, new)


def silhouette_score(spark, folder):
    e = table(spark, folder, "embeddings").filter(F.col("embedding").isNotNull())
    vec = F.transform("embedding", lambda x: x.cast("double"))
    return kmeans.silhouette(e.select(vec.alias("v"), "label"), "v", "label")


def _categorised(spark, folder) -> tuple[DataFrame, Scaler]:
    p = table(spark, folder, "products").filter(F.col("categories_tags").isNotNull() & clean.all_finite(FEATURES))
    scaler = fit_scaler(p, FEATURES)
    vec = F.array(*[col(c).cast("double") for c in FEATURES])
    return p.select("categories_tags", scaler.scale(vec).alias("v")), scaler


def silhouette_by_category(spark, folder):
    rows, _ = _categorised(spark, folder)
    return kmeans.silhouette(spread(rows), "v", "categories_tags", len(FEATURES))


def cluster_category_crosstab(spark, folder, k: int = 8):
    """How k-means clusters of the categorised products line up with their category tags.

    Products with a category and ten finite features are scaled as for the category silhouette,
    clustered with k-means (seed 42), and counted per (cluster, category): n_rows and the share
    of the cluster's rows that carry the category.
    """
    shared_dir(spark)
    rows, _ = _categorised(spark, folder)
    rows = spread(rows).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        model = kmeans.fit_kmeans(rows, k, "v", 42)
        counts = (
            model.assign(rows, "v")
            .groupBy("prediction", F.col("categories_tags").alias("category"))
            .agg(F.count(F.lit(1)).alias("n_rows"))
        )
        per_cluster = Window.partitionBy("prediction")
        return counts.select(
            F.col("prediction").cast("int").alias("cluster"),
            "category",
            F.col("n_rows").cast("bigint").alias("n_rows"),
            (F.col("n_rows") / F.sum("n_rows").over(per_cluster)).alias("share_of_cluster"),
        ).checkpoint(eager=True)
    finally:
        rows.unpersist()


def assign_to_category_centres(spark, folder):
    rows, scaler = _categorised(spark, folder)
    means = rows.groupBy("categories_tags").agg(
        *[F.avg(F.col("v")[j]).alias(f"m{j}") for j in range(len(FEATURES))]
    ).collect()
    means = sorted(means, key=lambda r: r["categories_tags"])
    centres = {r["categories_tags"]: [float(r[f"m{j}"]) for j in range(len(FEATURES))] for r in means}
    arrivals = _arrival_vectors(table(spark, folder, "feature_arrivals"), scaler)
    return kmeans.nearest_named(arrivals.select("arrival_id", "file_name", "scaled_features"), centres, "category")


def kmeans_sweep_products(spark, folder):
    """The k sweep on the current product versions with finite features, scaled by their stddev.

    The current versions (two aggregations over the export) are kept once for the scaler and
    the sweep instead of being derived again for each.
    """
    current = (
        clean.latest_per_code(table(spark, folder, "products"))
        .filter(clean.all_finite(FEATURES))
        .select(*FEATURES)
        .persist(StorageLevel.MEMORY_AND_DISK)
    )
    try:
        scaler = fit_scaler(current, FEATURES)
        vec = F.array(*[col(c).cast("double") for c in FEATURES])
        vectors = current.select(scaler.scale(vec).alias("scaled_features"))
        rows = kmeans.sweep_k(vectors, range(2, 10), "scaled_features", 42, with_rows=True).collect()
    finally:
        current.unpersist()
    return spark.createDataFrame(
        [(r.k, r.n_rows, r.silhouette, r.cost) for r in rows], "k int, n_rows bigint, silhouette double, cost double"
    )


def label_products_with_clusters(spark, folder):
    """Cluster of every product code's current version, at the number of clusters that scores best.

    Versions without ten finite features keep their row, without a label. The current versions are
    stored once, so that fits and labels see the same rows.
    """
    stored = f"{new_run_dir(spark, 'current-products')}/products"
    clean.latest_per_code(table(spark, folder, "products")).select("code", *FEATURES).write.parquet(stored)
    current = spark.read.parquet(stored)
    vector = F.array(*[col(c).cast("double") for c in FEATURES])
    usable = current.filter(clean.all_finite(FEATURES))
    if usable.isEmpty():
        return current.selectExpr("code", "cast(null as int) k", "cast(null as int) prediction", "cast(null as double) distance_sq")
    scaled = fit_scaler(usable, FEATURES).scale(vector)
    k, model = kmeans.best_fit(usable.select(scaled.alias("scaled_features")))
    labelled = model.assign(current.select("code", clean.all_finite(FEATURES).alias("usable"), scaled.alias("scaled_features")))
    return labelled.select(
        "code", F.lit(k).alias("k"),
        F.when(F.col("usable"), F.col("prediction")).alias("prediction"),
        F.when(F.col("usable"), F.col("distance_sq")).alias("distance_sq"),
    )


def publish_cluster_model(spark, folder, k: int = 3):
    """Fit scaler and k-means on the fact table, store both as one model and return what was stored."""
    path = f"{new_run_dir(spark, 'cluster-model')}/model"
    prepared, scaler = prepare_features(_facts(spark, folder), FEATURES)
    models.write_model(spark, scaler, kmeans.fit_kmeans(prepared, k, "scaled_features", 42), path)
    return models.describe_model(spark, path)


def build_decorrelated_mart(spark, folder):
    """Mart of uncorrelated components, so that energy and salt, each stored in two units, count once."""
    run = new_run_dir(spark, "components")
    mart, _ = jobs.build_feature_mart(fact_table.read_fact_table(spark, f"{folder}/food_facts.parquet"), f"{run}/mart")
    return jobs.build_decorrelated_mart(mart, f"{run}/components")


# ---- arrivals -------------------------------------------------------------------------------


def late_arrivals_report(spark, folder):
    a = table(spark, folder, "feature_arrivals")
    lateness = F.unix_timestamp("arrived_at") - F.unix_timestamp("modified_at")
    return a.groupBy("file_name").agg(
        F.min("arrived_at").alias("arrived_at"),
        F.count(F.lit(1)).cast("bigint").alias("n_rows"),
        F.count_if(lateness > 86400).cast("bigint").alias("n_late"),
        F.max(lateness).cast("bigint").alias("max_lateness_s"),
    )


# ---- text -----------------------------------------------------------------------------------


def read_text_lines(spark, folder):
    lines = table(spark, folder, "ingredient_lines")
    return text.clean_lines(lines.select("source_file", F.col("line_no").cast("int").alias("line_no"), "value"))


def tokenize_lines(spark, folder):
    return text.tokenize(table(spark, folder, "ingredient_lines"))


def count_tokens(spark, folder):
    return text.count_words(text.tokenize(table(spark, folder, "ingredient_lines")))


def word_count_per_language(spark, folder):
    return text.word_count(table(spark, folder, "ingredient_lines"), by=("lang",))


def distinct_token_count(spark, folder):
    return text.token_totals(table(spark, folder, "ingredient_lines"))


def word_count_casefolded(spark, folder):
    return text.casefolded_word_count(table(spark, folder, "ingredient_lines"))


def top_words(spark, folder):
    return text.top_words(word_count_casefolded(spark, folder), 20)


def approx_top_words(spark, folder):
    lines = table(spark, folder, "ingredient_lines")
    tokens = lines.select(F.explode(text.casefolded_words(F.col("value"))).alias("word"))
    return text.approx_frequent_words(tokens, 0.01, 0.001)


def lines_per_file(spark, folder):
    return text.lines_per_file(table(spark, folder, "ingredient_lines"))
