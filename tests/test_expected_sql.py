"""Every job with expected-result SQL returns the same rows as that SQL on the sf0.01 tables."""

from __future__ import annotations

import importlib

import pytest

from tests.compare import assert_same_rows, rows_of_duck, rows_of_spark
from tidemark.plans.expected_sql import PLAN_MODULES, all_expected_sql


def _job(name):
    for mod_name in PLAN_MODULES:
        try:
            mod = importlib.import_module(f"tidemark.plans.{mod_name}")
        except ModuleNotFoundError:
            continue
        if hasattr(mod, name):
            return getattr(mod, name)
    raise KeyError(name)


@pytest.mark.parametrize("name", sorted(all_expected_sql()))
def test_job_matches_expected_sql(name, spark, sf_dir, duck):
    sql = all_expected_sql()[name]
    df = _job(name)(spark, sf_dir)
    cols = df.columns
    got = rows_of_spark(df, cols)
    want = rows_of_duck(duck, sql, cols)
    assert_same_rows(got, want, cols, name)
