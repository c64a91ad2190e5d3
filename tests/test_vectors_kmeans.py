
import numpy as np
import pytest
from pyspark.sql import functions as F

from nutrimart.operators import kmeans
from nutrimart.operators.kmeans import ClusterModel, score_many, silhouette
from nutrimart.operators.vectors import assemble, fit_scaler, prepare_features


def test_assemble_skips_gaps_keeps_infinity_and_rejects_text(spark):
    df = spark.createDataFrame([(1.0, 5), (None, 5), (float("nan"), 5), (float("inf"), 5)], "a double, b int")
    out = assemble(df).collect()
    assert [r.features for r in out] == [[1.0, 5.0], [float("inf"), 5.0]]
    with pytest.raises(TypeError):
        assemble(spark.createDataFrame([("x", 1.0)], "s string, a double"))


def test_scale_by_stddev_without_centring(spark):
    df = spark.createDataFrame([(1.0, 5.0), (3.0, 5.0)], "a double, b double")
    prepared, scaler = prepare_features(df, ["a", "b"])
    got = sorted(tuple(round(x, 6) for x in r.scaled_features) for r in prepared.collect())
    assert got == [(0.707107, 0.0), (2.12132, 0.0)]
    one, _ = prepare_features(spark.createDataFrame([(2.0, 3.0)], "a double, b double"), ["a", "b"])
    assert one.collect()[0].scaled_features == [0.0, 0.0]
    with pytest.raises(ValueError):
        fit_scaler(spark.createDataFrame([], "a double, b double"), ["a", "b"])


def _points(spark, groups):
    rows = [([float(x) for x in p], label) for label, pts in enumerate(groups) for p in pts]
    return spark.createDataFrame(rows, "v array<double>, label int")


def brute_silhouette(points, labels):
    pts, labels = np.asarray(points, float), np.asarray(labels)
    d2 = ((pts[:, None, :] - pts[None, :, :]) ** 2).sum(-1)
    scores = []
    for i in range(len(pts)):
        own = labels == labels[i]
        if own.sum() == 1:
            scores.append(0.0)
            continue
        a = d2[i, own & (np.arange(len(pts)) != i)].mean()
        b = min(d2[i, labels == c].mean() for c in set(labels) if c != labels[i])
        m = max(a, b)
        scores.append(0.0 if m == 0 else (b - a) / m)
    return float(np.mean(scores))


@pytest.mark.parametrize(
    "groups, expected",
    [
        ([[[0], [1]], [[10], [11]]], 0.989950),
        ([[[0], [1]], [[10], [11]], [[100]]], 0.791960),
        ([[[1, 1], [1, 1]], [[1, 1]]], 0.0),
    ],
)
def test_silhouette_known_values(spark, groups, expected):
    row = kmeans.silhouette(_points(spark, groups), "v", "label").collect()[0]
    assert row.silhouette == pytest.approx(expected, abs=1e-6)
    assert row.n_clusters == len(groups)


def test_silhouette_single_cluster_is_an_error(spark):
    with pytest.raises(ValueError):
        kmeans.silhouette(_points(spark, [[[0], [1]]]), "v", "label").collect()


def test_silhouette_matches_brute_force(spark):
    rng = np.random.default_rng(7)
    pts = rng.normal(size=(60, 4)) + np.repeat(np.arange(3), 20)[:, None] * 2.0
    labels = list(np.repeat(np.arange(3), 20))
    labels[5] = 2
    df = spark.createDataFrame([(p.tolist(), int(l)) for p, l in zip(pts, labels)], "v array<double>, label int")
    got = kmeans.silhouette(df, "v", "label").collect()[0].silhouette
    assert got == pytest.approx(brute_silhouette(pts, labels), rel=1e-9)


def test_kmeans_assignment_invariants(spark):
    rng = np.random.default_rng(3)
    pts = np.vstack([rng.normal(c, 0.1, size=(30, 2)) for c in (0.0, 5.0, 10.0)])
    df = spark.createDataFrame([(p.tolist(),) for p in pts], "v array<double>")
    model = kmeans.fit_kmeans(df, 3, "v", seed=42)
    out = model.assign(df, "v").collect()
    centres = np.asarray(model.centres)
    for r in out:
        d = ((centres - np.asarray(r.v)) ** 2).sum(1)
        assert r.prediction == int(np.argmin(d))
        assert r.distance_sq == pytest.approx(d.min(), rel=1e-9, abs=1e-12)
    assert len({r.prediction for r in out}) == 3


def test_fewer_distinct_points_than_k(spark):
    df = spark.createDataFrame([([0.0, 0.0],), ([1.0, 1.0],)] * 3, "v array<double>")
    model = kmeans.fit_kmeans(df, 5, "v", seed=42)
    assert model.k == 2


def test_ties_go_to_lower_index(spark):
    model = kmeans.ClusterModel(((0.0,), (2.0,)))
    out = model.assign(spark.createDataFrame([([1.0],)], "v array<double>"), "v").collect()[0]
    assert (out.prediction, out.distance_sq) == (0, 1.0)


def test_sweep_scores_match_brute_force_and_find_planted_groups(spark):
    rng = np.random.default_rng(11)
    pts = np.vstack([rng.normal(c, 0.05, size=(25, 3)) for c in (0.0, 3.0, 6.0)])
    df = spark.createDataFrame([(p.tolist(),) for p in pts], "scaled_features array<double>")
    sweep = {r.k: r for r in kmeans.sweep_k(df, range(2, 6)).collect()}
    assert sorted(sweep) == [2, 3, 4, 5]
    assert max(sweep, key=lambda k: sweep[k].silhouette) == 3
    for k, r in sweep.items():
        assert -1.0 <= r.silhouette <= 1.0 and r.cost > 0
    model = kmeans.fit_kmeans(df, 3, "scaled_features", seed=42)
    labels = [r.prediction for r in model.assign(df, "scaled_features").collect()]
    pts_order = [r.scaled_features for r in df.collect()]
    assert sweep[3].silhouette == pytest.approx(brute_silhouette(pts_order, labels), rel=1e-9)


def test_silhouette_of_coinciding_and_of_distant_points(spark):
    same = [[[0.1, 0.3, 0.7]] * 6, [[0.1, 0.3, 0.7]] * 4]
    assert kmeans.silhouette(_points(spark, same), "v", "label").first().silhouette == 0
    near = [[[0.0, 0.0], [1.0, 0.5]], [[4.0, 3.0], [5.0, 4.0], [4.5, 3.0]]]
    far = [[[x + 1e8 for x in point] for point in group] for group in near]
    expected = kmeans.silhouette(_points(spark, near), "v", "label").first().silhouette
    assert kmeans.silhouette(_points(spark, far), "v", "label").first().silhouette == pytest.approx(expected, rel=1e-6)


def test_silhouette_of_thousands_of_clusters(spark):
    groups = [[[float(i), 0.0], [float(i), 0.25]] for i in range(5000)]
    row = kmeans.silhouette(_points(spark, groups), "v", "label").first()
    # Own partner at 0.0625; the next cluster's points at 1 and 1.0625.
    assert row.n_clusters == 5000 and row.silhouette == pytest.approx(1 - 0.0625 / 1.03125)


def test_stored_model_labels_as_the_fitted_one(spark, tmp_path):
    from nutrimart.operators.vectors import Scaler
    from nutrimart.sources import models

    path, scaler = str(tmp_path / "model"), Scaler(("a", "b"), (2.0, 0.5))
    for centres in (((0.0, 0.0),), ((0.0, 1.0), (4.0, -1.0), (9.0, 9.0))):
        model = kmeans.ClusterModel(centres)
        models.write_model(spark, scaler, model, path)
        assert models.read_model(spark, path) == (scaler, model)
    centre = {(r.cluster, r.column_name): r.centre for r in models.describe_model(spark, path).collect()}
    assert len(centre) == 6 and centre[1, "a"] == 8.0 and centre[1, "b"] == -0.5


def test_best_fit_takes_the_number_of_separate_groups(spark):
    rows = [([x + i / 100, y - i / 100],) for x, y in ((0.0, 0.0), (50.0, 0.0), (0.0, 80.0), (60.0, 70.0)) for i in range(12)]
    k, model = kmeans.best_fit(spark.createDataFrame(rows, "scaled_features array<double>"), range(2, 7))
    assert k == model.k == 4


def test_best_fit_computes_its_vectors_once(spark):
    computed = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            computed.add(len(batch))
            yield batch

    rows = spark.createDataFrame([([float(i % 3 * 100), i / 10],) for i in range(60)], "v array<double>")
    kmeans.best_fit(rows.repartition(2).mapInPandas(counted, "v array<double>"), range(2, 5), "v")
    assert computed.value == 60


def test_many_models_are_scored_as_each_alone(spark):
    vectors = spark.range(600).select(F.array(*[F.pmod(F.xxhash64("id", F.lit(j)), F.lit(997)).cast("double") for j in range(10)]).alias("v"))
    points = [tuple(r["v"]) for r in vectors.limit(40).collect()]
    models = {k: ClusterModel(tuple(points[:k])) for k in (1, 2, 9, 40)}
    for k, score, cost, n_rows in score_many(vectors, models, "v", 10):
        assigned = models[k].assign(vectors, "v")
        alone = silhouette(assigned, "v", "prediction").first()["silhouette"] if k > 1 else None
        assert n_rows == 600 and score == pytest.approx(alone) and cost == pytest.approx(assigned.agg(F.sum("distance_sq")).first()[0])
