"""Tests that jobs with a SQL specification match its columns, types and rows exactly."""

import pytest

from plantilla.cli import find_jobs
from plantilla.specifications import load_specification, list_specification_names
from tests.helpers import assert_matches_sql, get_physical_plan

JOBS = find_jobs()
JOBS_WITH_SPECS = sorted(JOBS.keys() & list_specification_names())
UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
    "ArrowEvalPython",
)


@pytest.mark.parametrize("name", JOBS_WITH_SPECS)
def test_matches_spec_on_sample_tables(spark, small_dir, name):
    assert_matches_sql(
        JOBS[name](spark, small_dir), small_dir, load_specification(name)
    )


@pytest.mark.parametrize("name", JOBS_WITH_SPECS)
def test_matches_spec_on_edge_cases_with_skew_handling(
    spark, as_on_a_cluster, awkward_dir, name
):
    result = JOBS[name](spark, awkward_dir)
    assert not [
        operator
        for operator in UNSCALABLE_OPERATORS
        if operator in get_physical_plan(result)
    ]
    assert_matches_sql(result, awkward_dir, load_specification(name))


@pytest.mark.parametrize("name", JOBS)
def test_handles_empty_tables(spark, empty_dir, name):
    result = JOBS[name](spark, empty_dir)
    if name in JOBS_WITH_SPECS:
        assert_matches_sql(result, empty_dir, load_specification(name))
    else:
        assert result.count() <= 3
