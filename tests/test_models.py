"""Uncorrelated components and retrained models, against NumPy and every possible numbering."""

import random
from itertools import permutations

import numpy as np
import pytest

from nutrimart.operators.components import fit_components
from nutrimart.operators.kmeans import ClusterModel, stable_numbers
from nutrimart.plans import jobs
from nutrimart.runtime import new_run_dir
from nutrimart.schema import EXPORT_FEATURES, FACT_SCHEMA
from nutrimart.sources import fact_table, models


def test_components_are_uncorrelated(spark):
    pick = np.random.default_rng(4)
    a, b = pick.normal(5, 1, 400), pick.normal(-3, 1, 400)
    vectors = np.stack([a, a, b, np.zeros(400)], axis=1)
    table = spark.createDataFrame([(v.tolist(),) for v in vectors], "v array<double>")
    found = fit_components(table, "v", 4)
    out = np.array([r[0] for r in table.select(found.of(table.v)).collect()])
    assert out.shape == (400, 2)
    assert np.allclose(out.mean(axis=0), 0) and np.allclose(np.cov(out.T), np.eye(2))
    assert all(max(w, key=abs) > 0 for w in found.weights)
    same = spark.createDataFrame([([1.0, 2.0],)] * 3, "v array<double>")
    assert [r[0] for r in same.select(fit_components(same, "v", 2).of(same.v)).collect()] == [[]] * 3
    with pytest.raises(ValueError):
        fit_components(same.limit(0), "v", 2)


def test_numbers_keep_the_most_rows():
    pick = random.Random(5)
    for _ in range(50):
        k = pick.randint(1, 5)
        overlap = {(i, j): pick.randrange(9) for i in range(k) for j in range(k) if pick.random() < 0.7}
        kept = lambda numbers: sum(overlap.get((number, new), 0) for new, number in enumerate(numbers))
        assert kept(stable_numbers(overlap, k)) == max(map(kept, permutations(range(k))))
    model = ClusterModel(((1.0,), (2.0,))).renumbered((2, 0, 1))
    assert model.centres == ((2.0,), (float("inf"),), (1.0,))


def test_retraining_keeps_numbers_and_counts_every_row(spark):
    # Made-up products in three far groups; the new files add more of the same.
    pick = random.Random(6)
    row = lambda group: [float(100 * (j % 3 == group) + pick.random()) for j in range(10)]
    facts = spark.createDataFrame([tuple(row(i % 3)) for i in range(60)], FACT_SCHEMA)
    text = ["\t".join(["code", *EXPORT_FEATURES]), *("\t".join(["1", *map(str, row(i % 3))]) for i in range(30))]
    lines = spark.createDataFrame([("new", i, line) for i, line in enumerate(text, 1)], "feed_file string, line_no int, line string")
    run = new_run_dir(spark, "test-retrain")
    fact_table.append_rows(facts, f"{run}/facts")
    mart, scaler = jobs.build_feature_mart(fact_table.read_fact_table(spark, f"{run}/facts"), f"{run}/mart")
    jobs.publish_model(mart, scaler, f"{run}/model")
    before = models.read_model(spark, f"{run}/model")[1]
    moves = sorted(map(tuple, jobs.retrain_model(lines, f"{run}/facts", f"{run}/mart", f"{run}/model", run).collect()))
    assert moves == [(0, 0, 30), (1, 1, 30), (2, 2, 30)]
    after = models.read_model(spark, f"{run}/model")[1]
    assert all(np.argmin([np.linalg.norm(np.subtract(c, d)) for d in before.centres]) == i for i, c in enumerate(after.centres))
