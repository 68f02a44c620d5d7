"""Tests that every job with a reference SQL statement matches DuckDB's result for it."""

import re

import pytest

from boardwatch.catalog import JOBS
from tests.compare import STATEMENTS, assert_matches_statement, get_physical_plan

parametrize_statements = pytest.mark.parametrize("name", STATEMENTS)

# Physical operators that compare every pair of rows or move data out of the JVM.
UNSCALABLE_PLAN_PATTERN = re.compile(r"CartesianProduct|NestedLoopJoin|Python|Pandas")


def comparison(spark, data_dir):
    def check_job(name):
        result_df = JOBS[name](spark, data_dir)
        assert_matches_statement(result_df, name, data_dir)
        assert not UNSCALABLE_PLAN_PATTERN.findall(get_physical_plan(result_df))

    return check_job


@parametrize_statements
def test_matches_sql_on_provided_tables(spark, given_dir, concurrently, name):
    concurrently(comparison(spark, given_dir))


@parametrize_statements
def test_matches_sql_on_edge_cases_with_skew_handling(
    strained, awkward_dir, concurrently, name
):
    concurrently(comparison(strained, awkward_dir))


@parametrize_statements
def test_matches_sql_on_empty_tables(spark, empty_dir, concurrently, name):
    concurrently(comparison(spark, empty_dir))
