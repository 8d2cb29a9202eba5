"""Every job with reference SQL returns the same rows as that SQL run by DuckDB."""

import pytest

import frames
from ridepulse.plans import custom, dropoffs, earnings, feeds, live, monitoring, pickups, trips
from ridepulse.plans.reference import available, reference_sql

MODULES = (custom, dropoffs, earnings, feeds, live, monitoring, pickups, trips)


def job(name):
    for module in MODULES:
        if hasattr(module, name):
            return getattr(module, name)
    raise KeyError(name)


@pytest.fixture(scope="module")
def connections(small_dir, odd_dir):
    return {"small": (small_dir, frames.duckdb_for(small_dir)), "odd": (odd_dir, frames.duckdb_for(odd_dir))}


@pytest.mark.parametrize("dataset", ["small", "odd"])
@pytest.mark.parametrize("name", available())
def test_job_matches_reference_sql(spark, connections, name, dataset):
    data_dir, con = connections[dataset]
    got = frames.rows_of_spark(job(name)(spark, data_dir))
    want = frames.rows_of_duckdb(con, reference_sql(name))
    assert not frames.diff(got, want)
