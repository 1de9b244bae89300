"""Verify that every job with an exact expected result matches its reference SQL."""

import re

import pytest

from emberline import catalog
from tests.comparison import (
    assert_matches_sql,
    get_physical_plan,
    query,
    get_reference_sql,
)
from tests.side_by_side import run_cases_concurrently

EXACT_JOBS = [
    pytest.param(job, id=name)
    for name, job in catalog.jobs().items()
    if get_reference_sql(job)
]

# Physical operators that compare every pair of rows or run Python code outside the JVM.
UNSCALABLE_OPERATOR_PATTERN = (
    "CartesianProduct|BroadcastNestedLoopJoin|EvalPython|InPandas|InArrow"
)


@pytest.fixture(scope="module")
def outcomes(request, sample_data, awkward, empty):
    dataset_dirs = {
        "sample": sample_data / "sf0.001",
        "awkward": awkward,
        "empty": empty,
    }

    def check_job(spark, job, tables):
        if tables == "awkward":
            assert query(
                awkward, get_reference_sql(job)
            ), "the tables should give every job something to find"
        result_df = job(spark, dataset_dirs[tables])
        assert_matches_sql(result_df, dataset_dirs[tables], get_reference_sql(job))
        if tables == "sample":
            assert not re.search(
                UNSCALABLE_OPERATOR_PATTERN, get_physical_plan(result_df)
            )

    return run_cases_concurrently(
        request, test_job_gives_the_rows_of_its_sql, check_job
    )


@pytest.mark.parametrize("job", EXACT_JOBS)
@pytest.mark.parametrize("tables", ["sample", "awkward", "empty"])
def test_job_gives_the_rows_of_its_sql(request, outcomes, tables, job):
    outcomes[request.node.name].result()
