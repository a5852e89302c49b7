"""Each job with expected-result SQL returns the same rows as DuckDB running it."""

import os

import pytest

from flowgauge.plans import detection, quality
from flowgauge.plans.sql import expected_result_sql
from tests.compare import run_and_compare

SQL = expected_result_sql()


def _job(name):
    for module in (quality, detection):
        if hasattr(module, name):
            return getattr(module, name)
    raise KeyError(name)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(SQL))
def test_matches_expected_sql(spark, data_dir, name, folder):
    path = os.path.join(data_dir, folder)
    if not os.path.isdir(path):
        pytest.skip(f"no {folder} tables")
    problems = run_and_compare(spark, _job(name), SQL[name], path)
    assert not problems, problems
