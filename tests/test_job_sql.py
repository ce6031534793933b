"""Each standard job returns exactly the rows its DuckDB statement gives."""

import os

import pytest

from gantry.plans import batch, ingest, live
from gantry.plans.oracle import all_sql
from tests.compare import diff, duck, duck_rows, spark_rows

SQL = all_sql()

# Jobs whose output is large relative to the folder are checked on the smallest one only.
HEAVY = {"window_avg_speed_batch", "trailing_avg_speed", "window_avg_speed"}


def job(name):
    for module in (batch, live, ingest):
        if hasattr(module, name):
            return getattr(module, name)
    raise KeyError(name)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(SQL))
def test_job_matches_its_sql(spark, data_dir, folder, name):
    if folder != "sf0.001" and name in HEAVY:
        pytest.skip("large output; checked on the smallest folder")
    root = os.path.join(data_dir, folder)
    df = job(name)(spark, root)
    cols, expected = duck_rows(duck(root), SQL[name])
    assert df.columns == cols
    got = spark_rows(df)
    assert got == expected, diff(got, expected)
