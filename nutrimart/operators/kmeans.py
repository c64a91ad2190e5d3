"""K-means clustering, nearest-centre assignment and the squared-Euclidean silhouette.

Fitting uses MLlib's distributed k-means (k-means|| start, Lloyd iterations). Assignment and
scoring are plain column arithmetic over the array column: the centres (k x d numbers) and the
per-cluster sums (clusters x d numbers) are the only values that reach the driver, and they are
sent to the tasks, so both run without a join and without a pairwise comparison of rows.

The silhouette uses squared distances, for which the mean distance from a point x to the points of a
cluster is |x - m|^2 + V, with m the cluster's mean and V the sum of its variances; for the point's own
cluster the sum over the other n - 1 points is divided by n - 1. No large sums are subtracted, so points
far from the origin and points that coincide are scored right.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from py4j.protocol import Py4JJavaError
from pyspark import StorageLevel
from pyspark.ml.clustering import KMeans
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nutrimart.functions.partitions import spread
from nutrimart.operators.vectors import as_ml_vector

#: Row x cluster x dimension cells that a task compares at once.
CELLS_AT_ONCE = 2_000_000
#: Squared distances below this share of a point's own squared length are rounding, not distance.
ROUNDING = 1e-24


def _num(x: float) -> str:
    """A double literal in Spark SQL text (exact: shortest round-trip form)."""
    x = float(x)
    if math.isfinite(x):
        return f"({x!r}D)"
    return "CAST('NaN' AS DOUBLE)" if math.isnan(x) else f"CAST('{'-' if x < 0 else ''}Infinity' AS DOUBLE)"


def _ref(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _sq_dist_sql(vec: str, c: Sequence[float]) -> str:
    v = _ref(vec)
    return "(" + " + ".join(f"({v}[{j}] - {_num(x)}) * ({v}[{j}] - {_num(x)})" for j, x in enumerate(c)) + ")"


@dataclass(frozen=True)
class ClusterModel:
    """Fitted k-means centres, in MLlib's cluster order."""

    centres: tuple[tuple[float, ...], ...]

    @property
    def k(self) -> int:
        return len(self.centres)

    def distances(self, vector_col: str) -> list[Column]:
        """Squared Euclidean distance from the vector column to each centre."""
        return [F.expr(_sq_dist_sql(vector_col, c)) for c in self.centres]

    def assign(self, df: DataFrame, vector_col: str = "scaled_features",
               prediction: str = "prediction", distance: str = "distance_sq") -> DataFrame:
        """Add the nearest centre's index (ties to the lower index) and the squared distance to it."""
        d = [F.col(f"__d{i}") for i in range(self.k)]
        best = F.least(*d) if self.k > 1 else d[0]
        pred = F.coalesce(*[F.when(d[i] == best, F.lit(i)) for i in range(self.k)])
        staged = df.select("*", *[x.alias(f"__d{i}") for i, x in enumerate(self.distances(vector_col))])
        return staged.select(
            *[F.col(c) for c in df.columns],
            pred.cast("int").alias(prediction),
            best.alias(distance),
        )


    def renumbered(self, numbers: Sequence[int]) -> "ClusterModel":
        """The same clusters, cluster i under the number ``numbers[i]``.

        A number below the highest that no cluster gets has its centre at infinity, so no row comes to it.
        """
        centres = dict(zip(numbers, self.centres))
        nowhere = (math.inf,) * len(self.centres[0])
        return ClusterModel(tuple(centres.get(i, nowhere) for i in range(max(centres) + 1)))


def stable_numbers(overlap: dict[tuple[int, int], int], k: int) -> tuple[int, ...]:
    """A number below ``k`` for each new cluster, so that the most rows keep the number of their old cluster.

    ``overlap`` has the rows for each (old, new) pair of clusters. All sets of taken numbers are followed, so the time
    doubles with each cluster: meant for up to 15 or so.
    """
    best: dict[int, tuple[int, tuple[int, ...]]] = {0: (0, ())}
    for new in range(k):
        longer: dict[int, tuple[int, tuple[int, ...]]] = {}
        for taken, (rows, numbers) in best.items():
            for number in range(k):
                if not taken >> number & 1:
                    option = (rows + overlap.get((number, new), 0), (*numbers, number))
                    longer[taken | 1 << number] = max(longer.get(taken | 1 << number, option), option)
        best = longer
    return best[(1 << k) - 1][1]


def fit_kmeans(df: DataFrame, k: int, vector_col: str = "scaled_features", seed: int = 42,
               max_iter: int = 20, tol: float = 1e-4, ml_vector_col: str | None = None) -> ClusterModel:
    """Fit k-means (Euclidean) on an array<double> column; fewer than k distinct points give fewer centres.

    ``ml_vector_col`` names a column already holding the vectors as MLlib vectors. MLlib keeps the
    rows of a fit in memory, as blocks, for as long as it runs.
    The vectors are dense, so MLlib's block solver (rows stacked into matrices, distances by
    matrix products) is used. That solver fails at its first update when the start finds fewer
    distinct centres than k; the fit is then redone with the row solver, which handles it.
    """
    if ml_vector_col is None:
        df, ml_vector_col = df.select(as_ml_vector(vector_col).alias("__v")), "__v"

    def run(solver: str):
        km = KMeans(k=k, seed=seed, maxIter=max_iter, tol=tol, featuresCol=ml_vector_col,
                    distanceMeasure="euclidean", solver=solver)
        return km.fit(df)

    try:
        model = run("block")
    except Py4JJavaError as err:
        if "ArrayIndexOutOfBounds" not in str(err.java_exception):
            raise
        model = run("row")
    return ClusterModel(tuple(tuple(float(x) for x in c) for c in model.clusterCenters()))


def cluster_stats(df: DataFrame, vector_col: str, cluster_col: str, d: int) -> list:
    """Per cluster: label, row count, sum of variances and mean vector (collected; clusters x d values)."""
    v = F.col(vector_col)
    rows = df.groupBy(F.col(cluster_col).alias("label")).agg(F.count(F.lit(1)).alias("n"), *_moments(v, d)).collect()
    return sorted(((r["label"], *_stats(r, d)) for r in rows), key=lambda t: (t[0] is None, t[0]))


def _moments(v: Column, d: int) -> list[Column]:
    return [f(v[j]).alias(f"{name}{j}") for j in range(d) for name, f in (("m", F.avg), ("v", F.var_pop))]


def _stats(row, d: int) -> tuple[int, float, list[float]]:
    return int(row["n"]), sum(float(row[f"v{j}"]) for j in range(d)), [float(row[f"m{j}"]) for j in range(d)]


def silhouette(df: DataFrame, vector_col: str, cluster_col: str, d: int | None = None) -> DataFrame:
    """Mean squared-Euclidean silhouette of vectors grouped by ``cluster_col``.

    Output one row: n_rows, n_clusters, silhouette. A lone row in its cluster scores 0. Fewer than
    two clusters is an error. Two passes: cluster sums, then the per-row score and its mean.
    """
    if d is None:
        first = df.select(F.size(vector_col).alias("d")).first()
        if first is None:
            raise ValueError("cannot score an empty table")
        d = int(first["d"])
    stats = cluster_stats(df, vector_col, cluster_col, d)
    if len(stats) < 2:
        raise ValueError("the silhouette needs at least two clusters")
    return _score(df, vector_col, cluster_col, d, stats)


def _score(df: DataFrame, vector_col: str, cluster_col: str, d: int, stats: list) -> DataFrame:
    """Mean per-row silhouette s = (b - a) / max(a, b) given ``cluster_stats``.

    The statistics travel to the tasks as data, so the plan is the same for any number of clusters.
    """
    place = {label: i for i, (label, *_) in enumerate(stats)}
    sizes, spread_sum, means = (np.array([t[i] for t in stats], float) for i in (1, 2, 3))
    shared = df.sparkSession.sparkContext.broadcast((place, sizes, spread_sum, means))
    rounding, cells = ROUNDING, CELLS_AT_ONCE

    def run(batches):
        place, sizes, spread_sum, means = shared.value
        step = max(1, cells // means.size)
        for batch in batches:
            scores = np.zeros(len(batch))
            for at in range(0, len(batch), step):
                part = batch.slice(at, step)
                points = np.array(part.column(0).to_pylist(), float).reshape(len(part), -1)
                own = np.array([place[label] for label in part.column(1).to_pylist()], int)
                rows = np.arange(len(part))
                mean = ((points[:, None, :] - means) ** 2).sum(axis=2) + spread_sum
                inside = mean[rows, own] * sizes[own] / np.maximum(sizes[own] - 1, 1)
                mean[rows, own] = np.inf
                outside = mean.min(axis=1)
                top = np.maximum(inside, outside)
                zero = (sizes[own] <= 1) | (top <= rounding * (points**2).sum(axis=1))
                scores[at : at + step] = np.where(zero, 0.0, (outside - inside) / np.where(zero, 1.0, top))
            yield pa.RecordBatch.from_arrays([pa.array(scores)], ["s"])

    scored = df.select(F.col(vector_col).cast("array<double>"), F.col(cluster_col)).mapInArrow(run, "s double")
    return scored.agg(
        F.count(F.lit(1)).cast("bigint").alias("n_rows"),
        F.lit(len(stats)).cast("bigint").alias("n_clusters"),
        F.avg("s").alias("silhouette"),
    )


def nearest_named(df: DataFrame, centres: dict[str, list[float]], name: str, vector_col: str = "scaled_features") -> DataFrame:
    """Replace the vector column by the name of the nearest centre and distance_sq, the squared distance to it.

    Ties go to the first name in ``centres``. The centres travel as data, so any number will do.
    """
    shared = df.sparkSession.sparkContext.broadcast((list(centres), np.array(list(centres.values()), float)))
    others, cells = [c for c in df.columns if c != vector_col], CELLS_AT_ONCE

    def run(batches):
        names, points = shared.value
        step = max(1, cells // max(1, points.size))
        for batch in batches:
            found, distances = [], []
            for at in range(0, len(batch), step):
                rows = np.array(batch.column(len(others)).slice(at, step).to_pylist(), float).reshape(-1, points.shape[1])
                apart = ((rows[:, None, :] - points) ** 2).sum(axis=2)
                best = apart.argmin(axis=1)
                found += [names[i] for i in best]
                distances += apart[np.arange(len(rows)), best].tolist()
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(found, pa.string()), pa.array(distances, pa.float64())], [*others, name, "distance_sq"])

    source = df.select(*others, F.col(vector_col).cast("array<double>"))
    return source.mapInArrow(run, source.select(*others, F.lit("").alias(name), F.lit(0.0).alias("distance_sq")).schema)


def fit_many(df: DataFrame, ks: Sequence[int], vector_col: str = "scaled_features", seed: int = 42,
             max_iter: int = 20, tol: float = 1e-4, parallelism: int = 4,
             ml_vector_col: str | None = None) -> dict[int, ClusterModel]:
    """Fit one k-means model per k, up to ``parallelism`` fits at a time.

    Each fit is a sequence of small Spark jobs; running several from a thread pool keeps the
    cluster busy between them, as MLlib's own model tuning does.
    """
    from concurrent.futures import ThreadPoolExecutor

    def fit(k: int) -> ClusterModel:
        return fit_kmeans(df, k, vector_col, seed, max_iter, tol, ml_vector_col)

    with ThreadPoolExecutor(max_workers=max(1, min(parallelism, len(ks)))) as pool:
        return dict(zip(ks, pool.map(fit, ks)))


def _points(column: pa.Array, d: int) -> np.ndarray:
    """The vectors of an array column, one per row."""
    return column.flatten().to_numpy(zero_copy_only=False).astype(float, copy=False).reshape(-1, d)


def _apart(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Squared distance from every point to every centre, summed in the order of the dimensions."""
    total = np.zeros((len(points), len(centres)))
    for j in range(points.shape[1]):
        total += (points[:, j, None] - centres[:, j]) ** 2
    return total


def _merged(one: tuple, other: tuple) -> tuple:
    """Row count, mean and summed squared deviations of two sets of rows together."""
    (n, mean, squares), (m, other_mean, other_squares) = one, other
    step = other_mean - mean
    return n + m, mean + step * (m / (n + m)), squares + other_squares + step**2 * (n * m / (n + m))


def score_many(df: DataFrame, models: dict[int, ClusterModel], vector_col: str, d: int) -> list[tuple]:
    """Silhouette and cost of several models on the same rows in two passes over them.

    Pass one assigns every row under every model and sums up each (model, cluster); pass two
    computes every model's per-row silhouette and averages them. Returns (k, silhouette, cost,
    n_rows) per model, the silhouette None when the model put every row in one cluster.

    Centres and sums travel to the tasks as data, and each task returns one row for each cluster or model.
    """
    if not models:
        return []
    context, cells = df.sparkSession.sparkContext, CELLS_AT_ONCE
    vectors = df.select(F.col(vector_col).cast("array<double>"))
    centres = {k: np.array(model.centres, float) for k, model in models.items()}
    step = max(1, cells // (d * max(map(len, centres.values()))))
    shared = context.broadcast(centres)

    def parts(batches):
        for batch in batches:
            for at in range(0, len(batch), step):
                yield _points(batch.column(0).slice(at, step), d)

    def sum_up(batches):
        sums = {}
        for points in parts(batches):
            for k, places in shared.value.items():
                nearest = _apart(points, places).argmin(axis=1)
                for c in np.unique(nearest).tolist():
                    own = points[nearest == c]
                    mean = own.mean(axis=0)
                    new = (len(own), mean, ((own - mean) ** 2).sum(axis=0))
                    sums[k, c] = _merged(sums[k, c], new) if (k, c) in sums else new
        for (k, c), (n, mean, squares) in sums.items():
            yield pa.RecordBatch.from_pylist([{"k": k, "c": c, "n": n, "mean": mean.tolist(), "squares": squares.tolist()}], summed)

    summed = pa.schema([("k", pa.int32()), ("c", pa.int32()), ("n", pa.int64()), ("mean", pa.list_(pa.float64())), ("squares", pa.list_(pa.float64()))])
    clusters: dict[int, dict[int, tuple]] = {k: {} for k in models}
    for r in vectors.mapInArrow(sum_up, "k int, c int, n long, mean array<double>, squares array<double>").collect():
        new, known = (r["n"], np.array(r["mean"]), np.array(r["squares"])), clusters[r["k"]]
        known[r["c"]] = _merged(known[r["c"]], new) if r["c"] in known else new
    stats = {}
    for k, known in clusters.items():
        sizes, means, spread_sum = np.zeros(len(centres[k])), np.full(centres[k].shape, np.inf), np.zeros(len(centres[k]))
        for c, (n, mean, squares) in known.items():
            sizes[c], means[c], spread_sum[c] = n, mean, squares.sum() / n
        stats[k] = (sizes, means, spread_sum)
    shared_stats, rounding = context.broadcast(stats), ROUNDING

    def score(batches):
        totals = {k: np.zeros(2) for k in shared.value}
        for points in parts(batches):
            rows, length = np.arange(len(points)), (points**2).sum(axis=1)
            for k, places in shared.value.items():
                sizes, means, spread_sum = shared_stats.value[k]
                apart = _apart(points, places)
                own = apart.argmin(axis=1)
                totals[k][1] += apart[rows, own].sum()
                if np.count_nonzero(sizes) < 2:
                    continue
                mean = _apart(points, means) + spread_sum
                inside = mean[rows, own] * sizes[own] / np.maximum(sizes[own] - 1, 1)
                mean[rows, own] = np.inf
                outside = mean.min(axis=1)
                top = np.maximum(inside, outside)
                zero = (sizes[own] <= 1) | (top <= rounding * length)
                totals[k][0] += np.where(zero, 0.0, (outside - inside) / np.where(zero, 1.0, top)).sum()
        columns = [list(totals), *np.array(list(totals.values())).T.tolist()]
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int32(), pa.float64(), pa.float64()))], ["k", "score", "cost"])

    scored = vectors.mapInArrow(score, "k int, score double, cost double").groupBy("k").agg(F.sum("score").alias("score"), F.sum("cost").alias("cost"))
    totals = {r["k"]: r for r in scored.collect()}
    results = []
    for k in models:
        n_rows = sum(n for n, _, _ in clusters[k].values())
        results.append((k, totals[k]["score"] / n_rows if len(clusters[k]) >= 2 else None, totals[k]["cost"], n_rows))
    return results


def _fit_and_score(df: DataFrame, ks: Sequence[int], vector_col: str, seed: int, max_iter: int = 20, tol: float = 1e-4,
                   parallelism: int = 4) -> tuple[dict[int, ClusterModel], list[tuple]]:
    """The models for ``ks`` and their scores (see ``score_many``); the vectors are persisted once for all fits."""
    vectors = df.select(vector_col, as_ml_vector(vector_col).alias("__ml")).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        first = vectors.select(F.size(vector_col).alias("d")).first()
        if first is None:
            raise ValueError("cannot cluster an empty table")
        models = fit_many(vectors, ks, vector_col, seed, max_iter, tol, parallelism, ml_vector_col="__ml")
        return models, score_many(vectors.select(vector_col), models, vector_col, int(first["d"]))
    finally:
        vectors.unpersist()


def best_fit(df: DataFrame, ks: Iterable[int] = range(2, 10), vector_col: str = "scaled_features",
             seed: int = 42) -> tuple[int, ClusterModel]:
    """The k with the highest silhouette, ties to the smaller k, and its model.

    Without any silhouette (all rows in one place) the smallest k is taken.
    """
    ks = sorted(ks)
    models, results = _fit_and_score(df, ks, vector_col, seed)
    scores = {k: score for k, score, _, _ in results}
    best = max(ks, key=lambda k: (scores[k] is not None, scores[k] or 0.0, -k))
    return best, models[best]


def sweep_k(df: DataFrame, ks: Iterable[int] = range(2, 10), vector_col: str = "scaled_features",
            seed: int = 42, max_iter: int = 20, tol: float = 1e-4, parallelism: int = 4,
            with_rows: bool = False) -> DataFrame:
    """Fit, assign and score k-means for each k: k, silhouette (NULL for one cluster), cost.

    Scores are computed on the training rows. ``with_rows`` adds n_rows, the number of rows clustered.
    """
    _, results = _fit_and_score(spread(df.select(vector_col)), list(ks), vector_col, seed, max_iter, tol, parallelism)
    out = df.sparkSession.createDataFrame(results, "k int, silhouette double, cost double, n_rows bigint")
    return out if with_rows else out.drop("n_rows")
