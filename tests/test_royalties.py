"""Held income, gained plays and the registration file."""

import datetime as dt

import pytest

from songledger.plans import filing
from tests.oracle import assert_matches_sql


@pytest.mark.parametrize("job, sql", [
                                      (filing.registration_file, filing.REGISTRATION_FILE_SQL)])
@pytest.mark.parametrize("folder", ["odd", "sf0001"])
def test_job_matches_result_sql(spark, request, job, sql, folder):
    base = request.getfixturevalue(folder)
    assert_matches_sql(job(spark, base), sql, base)
