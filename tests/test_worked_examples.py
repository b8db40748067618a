"""Compare job output with hand-computed rows. Jobs run concurrently during fixture setup."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from accrete.jobs import all_jobs
from tests.examples import careers, league, measures, traffic, vectors_and_lines
from tests.support import assert_same_rows, to_sorted_rows, write_inputs

JOBS = all_jobs()
EXAMPLE_MODULES = (careers, league, measures, traffic, vectors_and_lines)
EXAMPLES = {name: module for module in EXAMPLE_MODULES for name in module.EXPECTED}


@pytest.fixture(scope="module")
def input_dirs(spark, tmp_path_factory):
    return {
        module: write_inputs(tmp_path_factory.mktemp("example"), **module.INPUTS)
        for module in EXAMPLE_MODULES
    }


@pytest.fixture(scope="module")
def results(request, spark, input_dirs):
    def run_job(name):
        return to_sorted_rows(JOBS[name](spark, input_dirs[EXAMPLES[name]]))

    items = (item for item in request.session.items if "results" in item.fixturenames)
    job_names = [item.callspec.params["name"] for item in items]
    with ThreadPoolExecutor(8) as pool:
        return {name: pool.submit(run_job, name) for name in job_names}


@pytest.mark.parametrize("name", EXAMPLES)
def test_job_output_matches_expected_rows(results, name):
    assert_same_rows(results[name].result(), EXAMPLES[name].EXPECTED[name])


def test_information_gain_is_computed_per_branch(spark, input_dirs):
    scores_df = JOBS["mutation_branch_information_gain"](
        spark, input_dirs[measures], "m02"
    )
    positive_gain_df = scores_df.where("gain > 0").select("side", "feature", "gain")
    assert_same_rows(positive_gain_df, [("L", "m01", 1.0), ("R", "m01", 1.0)])
