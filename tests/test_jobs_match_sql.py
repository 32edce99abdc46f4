"""Tests that each job with a reference SQL query matches it on sample, edge-case and empty tables.

The edge-case ("awkward") runs also use a non-UTC time zone and split every hot key into slices.
"""

from concurrent.futures import ThreadPoolExecutor
from contextlib import suppress

import pytest

from tests.builders import write_table
from tests.compare import assert_matches_sql
from tests.job_statements import SQL_BY_JOB
from tickertone.operators.ordered import MIN_SLICE_ROWS_SETTING
from tickertone.schemas import TABLE_SCHEMAS

SESSION_SETTINGS = {
    "sample": {},
    "awkward": {
        MIN_SLICE_ROWS_SETTING: "4",
        "spark.sql.session.timeZone": "Asia/Kathmandu",
    },
    "empty": {},
}


@pytest.fixture(scope="module")
def comparisons(request, spark, awkward_dir, tmp_path_factory):
    """Submit the selected comparisons to a thread pool, since a single small job leaves cores idle."""
    input_dirs = {"awkward": awkward_dir, "empty": tmp_path_factory.mktemp("empty")}
    with suppress(pytest.skip.Exception):
        input_dirs["sample"] = request.getfixturevalue("data_root") / "sf0.01"
    for name in TABLE_SCHEMAS:
        write_table(input_dirs["empty"], name, [])

    def run_comparison(job, dataset):
        session = spark.newSession()
        for key, value in SESSION_SETTINGS[dataset].items():
            session.conf.set(key, value)
        assert_matches_sql(
            job(session, str(input_dirs[dataset])), SQL_BY_JOB[job], input_dirs[dataset]
        )

    items = [item for item in request.session.items if item.module is request.module]
    cases = [
        (item.callspec.params["job"], item.callspec.params["tables"]) for item in items
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        case: pool.submit(run_comparison, *case)
        for case in cases
        if case[1] in input_dirs
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", SESSION_SETTINGS)
@pytest.mark.parametrize("job", SQL_BY_JOB, ids=lambda job: job.__name__)
def test_job_matches_reference_sql(request, comparisons, job, tables):
    if tables == "sample":
        request.getfixturevalue("data_root")
    comparisons[job, tables].result()
