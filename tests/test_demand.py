"""Demand forecasts: what any model must keep to, and that this one beats repeating the last month."""

from __future__ import annotations

import os

import numpy as np
from pyspark.sql import functions as F

from tests.fixture_tables import LOADED, raw_tables
from tillroll import jobs
from tillroll.operators.conform import conform
from tillroll.plans import demand


def shop(spark, monthly: list[tuple[int, int, int]]):
    """A made-up shop: (month since January 2023, product, units), one order line for each."""
    dates = [f"{2023 + m // 12}-{m % 12 + 1:02d}-15" for m, _, _ in monthly]
    return conform(raw_tables(
        spark, order_headers=[(i, 1, date, None, "Completed", LOADED) for i, date in enumerate(dates)] + [(10**6, 1, "2030-02-30", None, None, LOADED)],
        order_items=[(i, i, p, units, 0.0, 1.0, LOADED) for i, (_, p, units) in enumerate(monthly)] + [(10**6, 10**6, 1, 5000, 0.0, 1.0, LOADED)]))


def forecasts(spark, t):
    return {(r.product_id, r.month): (r.actual_units, r.forecast_units) for r in demand.product_demand_forecast(spark, t).collect()}


def test_constant_demand_is_continued(spark):
    for months in (5, 14, 30):
        found = forecasts(spark, shop(spark, [(m, p, 10 * p) for m in range(months) for p in (1, 2, 3)]))
        assert len(found) == 4 * 6
        for (product, _), (actual, forecast) in found.items():
            expected = 0 if product == 4 else 10 * product
            assert actual in (None, expected) and abs(forecast - expected) <= 0.1 * expected


def test_the_last_months_are_forecast_from_earlier_ones_only(spark):
    history = [(m, p, 7 + (m * p) % 5) for m in range(20) for p in (1, 2)]
    changed = [(m, p, units * 9 - 40 if m >= 17 else units) for m, p, units in history]
    one, other = (forecasts(spark, shop(spark, rows)) for rows in (history, changed))
    shown = sorted({month for _, month in one})
    assert shown == ["2024-06", "2024-07", "2024-08", "2024-09", "2024-10", "2024-11"]
    for key in one:
        assert (one[key][1] == other[key][1]) == (key[1] in shown[:3] or key[0] in (3, 4))
        assert (one[key][0] is None) == (key[1] in shown[3:]) and min(one[key][1], other[key][1]) >= 0


def test_without_dated_lines_there_are_no_rows(spark):
    assert forecasts(spark, shop(spark, [])) == {}


def test_forecasts_beat_repeating_the_last_month(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    tried = jobs.product_demand_forecast(spark, folder).where("actual_units is not null").toPandas()
    monthly = demand.monthly_units(jobs.tables(spark, folder)).toPandas().pivot_table(index="product_id", columns="month", values="units", fill_value=0)
    last_known = tried.product_id.map(monthly.iloc[:, -4]).fillna(0)
    error = np.abs(tried.actual_units - tried.forecast_units).mean()
    assert error < 0.9 * np.abs(tried.actual_units - last_known).mean()
