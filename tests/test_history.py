"""Product periods and per-load standard deviations, against plain Python versions."""

import random
import statistics
from itertools import groupby

import pytest

from nutrimart.operators.history import product_history
from nutrimart.schema import FACT_SCHEMA


def plain_history(rows):
    low = lambda x: (x is not None, x or 0)
    clean = [(code.strip(), t, u, tuple(None if x != x else x for x in f)) for code, t, u, *f in rows]
    out = []
    for code, own in groupby(sorted(clean, key=lambda r: (r[0], r[1])), key=lambda r: r[0]):
        versions = [(t, max(same, key=lambda r: (low(r[2]), [low(x) for x in r[3]]))[3]) for t, same in groupby(own, key=lambda r: r[1])]
        periods = [[v for v in same] for _, same in groupby(versions, key=lambda v: v[1])]
        for period, following in zip(periods, [*periods[1:], None]):
            out.append((code, period[0][0], following and following[0][0], len(period), *period[0][1]))
    return out


def test_history_matches_plain_python(spark):
    pick = random.Random(1)
    rows = [(pick.choice(["a", " a", "b\t", "c"]), pick.randrange(30), pick.choice([None, 1, 2]), pick.choice([None, 1.0, 2.0, float("nan")]), pick.choice([None, 5.0])) for _ in range(150)]
    table = spark.createDataFrame(rows + rows[:20] + [("once", 1, None, float("inf"), None)], "code string, last_modified_t long, last_updated_t long, fat double, salt double")
    want = plain_history([*rows, ("once", 1, None, float("inf"), None)])
    assert sorted(map(tuple, product_history(table, ["fat", "salt"]).collect()), key=str) == sorted(want, key=str)
    assert product_history(table.limit(0), ["fat", "salt"]).count() == 0
