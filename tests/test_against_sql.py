"""Each named job equals the SQL that states its expected result, on two data sets."""

import pytest

from building_analytics.plans import jobs
from building_analytics.plans.expected_sql import QUERY_SQL

from compare import assert_same

NAMES = sorted(QUERY_SQL)


@pytest.mark.parametrize("name", NAMES)
def test_job_matches_sql_sf001(spark, sf01, name):
    assert_same(getattr(jobs, name)(spark, sf01), sf01, QUERY_SQL[name])


@pytest.mark.parametrize("name", NAMES)
def test_job_matches_sql_odd(spark, odd, name):
    assert_same(getattr(jobs, name)(spark, odd), odd, QUERY_SQL[name])
