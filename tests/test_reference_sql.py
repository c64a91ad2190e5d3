"""Each job with reference SQL returns the same rows as DuckDB running that SQL on the same tables."""

import duckdb
import pytest

from nutrimart.plans import folder_jobs
from nutrimart.plans.reference_sql import names, reference_sql
from tests.compare import diff
from tests.conftest import data_dir

TABLES = ["products", "food_facts", "feature_arrivals", "ingredient_lines", "embeddings", "product_feed"]


def duck(folder: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", names())
def test_job_matches_reference_sql(spark, name, sf):
    folder = data_dir(sf)
    got = getattr(folder_jobs, name)(spark, folder)
    rows = got.collect()
    con = duck(folder)
    expected = con.execute(reference_sql(name)).fetchall()
    missing, extra = diff(expected, rows, digits=7)
    assert not missing and not extra, f"{name}: missing {list(missing.items())[:5]} extra {list(extra.items())[:5]}"
    assert len(got.columns) == len(con.execute(reference_sql(name)).description)
