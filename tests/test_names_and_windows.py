"""Names by sound, and the moving average of SQL users."""

from __future__ import annotations

import pytest

from tests.compare import assert_same_rows, rows_of_spark
from tidemark.operators.text import names_by_sound
from tidemark.operators.timeseries import moving_average
from tidemark.plans.sql import register_sql
from tidemark.sources.tables import Warehouse


def test_names_that_sound_alike(spark):
    asked = spark.createDataFrame([("Saint Jon",), ("Québec",), ("Québec",), ("...",), (None,), ("Nowhere",)], "typed_name string")
    places = spark.createDataFrame([(1, "St. John"), (2, "Sainte-Jean City"), (3, "quebec"), (4, None), (5, "Saint"), (6, "Kuebek")],
                                   "id long, place_name string")
    got = {(r.typed_name, r.id, r.same_spelling) for r in names_by_sound(asked.union(asked), places).collect()}
    assert got == {("Saint Jon", 2, False), ("Québec", 3, True), ("Québec", 3, True)}


@pytest.mark.parametrize("days", [1, 45])
def test_sql_moving_average_takes_any_window(spark, small_dir, days):
    register_sql(spark, small_dir)
    want = moving_average(Warehouse(spark, small_dir).observations, days)
    columns = want.columns
    assert_same_rows(rows_of_spark(spark.sql(f"SELECT * FROM moving_avg({days})"), columns), rows_of_spark(want, columns), columns)
