"""Every deterministic plan returns the same rows as its reference SQL."""

from __future__ import annotations

import pytest

from mastwatch.plans.registry import PLANS, get_reference_sql
from tests.compare import assert_same_rows, run_selected_plans, run_sql


@pytest.fixture(scope="module")
def outcomes(request, spark, data_dir):
    yield from run_selected_plans(request, spark, data_dir)


@pytest.mark.parametrize("name", [name for name in PLANS if get_reference_sql(name)])
def test_plan_matches_reference_sql(outcomes, data_dir, capsys, name):
    result_df, actual = outcomes[name].result()
    expected = run_sql(get_reference_sql(name), data_dir)
    assert expected.num_rows > 0
    assert_same_rows(actual, expected)

    result_df.explain()
    physical_plan = capsys.readouterr().out
    assert (
        "CartesianProduct" not in physical_plan
        and "BroadcastNestedLoopJoin" not in physical_plan
    )
