"""Compare each job's output with its reference SQL, where one exists."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from changefold.jobs.catalog import get_all_jobs, get_reference_sql
from tests.comparing import assert_same_table, run_sql
from tests.feeds import make_edge_case_inputs, write_inputs

JOBS = get_all_jobs()


@pytest.fixture(scope="module")
def comparisons(request, spark, new_session, data_root, tmp_path_factory):
    """Run all selected comparisons concurrently, since a single job on a small table leaves most cores idle."""
    input_dirs = {
        "sample": str(data_root / "sf0.001"),
        "awkward": write_inputs(
            spark, tmp_path_factory.mktemp("awkward"), make_edge_case_inputs(seed=1)
        ),
        "empty": write_inputs(spark, tmp_path_factory.mktemp("empty"), {}),
    }

    def compare(name, inputs):
        result = JOBS[name](
            new_session(as_if_large=inputs == "awkward"), input_dirs[inputs]
        )
        if sql := get_reference_sql(JOBS[name]):
            assert_same_table(result, run_sql(input_dirs[inputs], sql))
        else:
            result.collect()

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(6)
    yield {
        (case["name"], case["inputs"]): pool.submit(compare, **case)
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(
    "name", [name for name, job in JOBS.items() if get_reference_sql(job)]
)
@pytest.mark.parametrize("inputs", ["sample", "awkward", "empty"])
def test_job_matches_reference_sql(comparisons, name, inputs):
    comparisons[name, inputs].result()


@pytest.mark.parametrize(
    "name", [name for name, job in JOBS.items() if not get_reference_sql(job)]
)
@pytest.mark.parametrize("inputs", ["awkward", "empty"])
def test_job_without_reference_sql_runs_successfully(comparisons, name, inputs):
    comparisons[name, inputs].result()
