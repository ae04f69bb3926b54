"""Every job that has a DuckDB statement returns the same bag of
rows as the statement, on the small tables and on the odd-row copy."""

import pytest

from fareflow.plans import job_statement
from fareflow.plans.catalog import job, jobs_with_statements

from .helpers import assert_same_bag, duck

JOBS = jobs_with_statements()


@pytest.mark.parametrize("name", JOBS)
def test_small_tables(spark, small, name):
    assert_same_bag(job(name)(spark, small), duck(small), job_statement(name))


@pytest.mark.parametrize("name", JOBS)
def test_odd_rows(spark, odd, name):
    assert_same_bag(job(name)(spark, odd), duck(odd), job_statement(name))
