"""Results do not depend on how many partitions the shuffles use."""

from __future__ import annotations

import pytest

from tests.compare import assert_same_rows, rows_of_spark
from tidemark.plans import fx, quality, rollups, timeseries


@pytest.mark.parametrize("job", [fx.fx_rates_normalized, fx.fx_volatility, timeseries.macro_indicators_latest,
                                 timeseries.yoy_growth_asof, quality.data_quality_dashboard,
                                 rollups.macro_monthly_summary])
def test_partition_count_does_not_change_results(job, spark, sf_dir):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "1")
        one = job(spark, sf_dir)
        rows_one = rows_of_spark(one, one.columns)
        spark.conf.set("spark.sql.shuffle.partitions", "13")
        many = job(spark, sf_dir)
        rows_many = rows_of_spark(many, many.columns)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert_same_rows(rows_one, rows_many, one.columns, job.__name__)
