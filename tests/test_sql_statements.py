"""Every job with a SQL statement returns the statement's rows on the small
tables and on the odd tables (NULLs, repeated rows and keys)."""

import datetime as dt

import pytest

from carelake import jobs
from carelake.plans import sql
from tests.compare import assert_matches_sql

NAMES = sql.available()
OPTIONS = {"load_timestamp": {"as_of": dt.datetime(2025, 3, 9, tzinfo=dt.timezone.utc)}}


@pytest.mark.parametrize("name", NAMES)
def test_job_matches_statement(spark, sf_small, odd_dir, name):
    job = getattr(jobs, f"{name}_job")
    statement = sql.statement(name)
    for folder in (sf_small, odd_dir):
        assert_matches_sql(job(spark, folder, **OPTIONS.get(name, {})), statement, folder)
