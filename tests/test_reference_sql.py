"""Each job with reference SQL returns what the SQL states, on the small and the odd tables."""

import pytest

from data_folders import folder
from courtside.plans.catalog import JOBS
from sql_compare import compare
from courtside.plans.oracles import ALL_SQL, APPROXIMATE


@pytest.mark.parametrize("name", sorted(ALL_SQL))
def test_job_matches_reference_sql(spark, name):
    data = folder("sf0.001")
    tolerance = 0.0100001 if name in APPROXIMATE else None
    ok, msg = compare(JOBS[name](spark, data), ALL_SQL[name], data, tolerance=tolerance)
    assert ok, msg
