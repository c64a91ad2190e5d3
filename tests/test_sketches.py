"""Profiles from stored sketches, against exact figures of the same rows."""

import random

from nutrimart.operators import sketches


def check(found, values, numeric):
    values = [v for v in values if v is not None and v == v]
    exact = len(set(values))
    assert found.n_present == len(values)
    assert found.est_distinct == exact if exact < 100 else abs(found.est_distinct - exact) <= exact / 20
    if not numeric or not values:
        assert found.est_median is None
    else:
        assert sum(v < found.est_median for v in values) <= 0.51 * len(values) and sum(v > found.est_median for v in values) <= 0.51 * len(values)
        assert found.est_median in values


def test_merged_profiles_match_exact_ones(spark):
    pick = random.Random(3)
    odd = [float("nan"), None, float("inf"), 0.0, -0.0]
    rows = [(pick.choice("abc"), pick.choice([*odd, pick.gauss(0, 9), pick.gauss(0, 9)]), pick.choice(["", None, "x", " x", str(pick.random())])) for _ in range(40_000)]
    table = spark.createDataFrame(rows, "file string, fat double, name string")
    stored = sketches.summaries(table, "file", ["fat", "name"])
    for loads in ("abc", "ac", "b"):
        own = [r for r in rows if r[0] in loads]
        found = {r.column_name: r for r in sketches.profile_stored(stored.where(stored.load.isin(list(loads)))).collect()}
        assert found["fat"].n_rows == len(own)
        check(found["fat"], [r[1] for r in own], True)
        check(found["name"], [r[2] for r in own], False)
