"""Physical plans: no cross joins, filters reach the Parquet scan, few shuffles where it matters."""

from __future__ import annotations

import pytest

from tests.test_expected_sql import _job
from tidemark.plans import fx, timeseries
from tidemark.plans.expected_sql import all_expected_sql


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _formatted(df) -> str:
    import contextlib
    import io
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


@pytest.mark.parametrize("name", sorted(all_expected_sql()))
def test_no_cross_joins(name, spark, sf_dir):
    plan = _plan(_job(name)(spark, sf_dir))
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_date_range_and_ids_pushed_to_scan(spark, sf_dir):
    df = timeseries.series_range(spark, sf_dir)
    text = _formatted(df)
    assert "PushedFilters: [IsNotNull(observation_date), GreaterThanOrEqual(observation_date,2020-01-01)" in text
    assert "In(source_series_id" in text


def test_fx_anchor_is_broadcast_and_scans_are_pruned(spark, sf_dir):
    df = fx.fx_rates_normalized(spark, sf_dir)
    text = _formatted(df)
    assert "BroadcastHashJoin LeftOuter" in text
    assert "ReadSchema: struct<series_id:bigint,observation_date:date,value:decimal(20,6)>" in text


def test_year_ago_growth_shuffles_the_facts_once(spark, sf_dir):
    plan = _plan(timeseries.yoy_growth(spark, sf_dir))
    assert plan.count("Exchange hashpartitioning") <= 1
