"""Every named job runs over the smallest registry tables and gives a stable schema."""

import inspect

import pytest

from building_analytics.plans import jobs

INPUTS = {"house_records", "house_deliveries", "source_files", "clean_registry", "published_registry", "stored_registry", "read_declared"}
NAMES = sorted(
    name
    for name, fn in inspect.getmembers(jobs, inspect.isfunction)
    if fn.__module__ == jobs.__name__ and not name.startswith("_") and name not in INPUTS
)


@pytest.mark.parametrize("name", NAMES)
def test_job_runs(spark, sf001, name):
    df = getattr(jobs, name)(spark, sf001)
    rows = df.collect()
    assert len(df.columns) == len(set(df.columns)) > 0
    assert all(len(r) == len(df.columns) for r in rows)
