"""Reconciled totals, restated months and days that stand out, on hand-made shops."""

from __future__ import annotations

import datetime as dt
import random
import statistics

import pytest

from tests.fixture_tables import LOADED, ORDER_ITEMS, raw_tables
from tillroll.operators.conform import conform
from tillroll.plans import products, reconciliation, regions, revenue
from tillroll.sources.schemas import RAW_SCHEMAS


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_reports_reconcile_with_their_own_totals(spark):
    strays = [(20, 999, 1, 1, 0.0, 7.0, LOADED), (21, 1, 999, 1, 0.0, 9.0, LOADED), (22, 1, None, 1, 0.0, None, LOADED), (23, 999, 999, 1, 0.0, 1.0, LOADED)]
    t = conform(raw_tables(spark, order_items=ORDER_ITEMS + strays))
    found = rows(reconciliation.revenue_reconciliation(t))
    counted = {report: amount for report, reason, _, amount in found if reason == "counted"}
    total = lambda df, column="total_revenue": df.groupBy().sum(column).first()[0]
    assert counted == {
        "discount_impact": total(products.discount_impact(t)), "monthly_revenue": total(revenue.monthly_revenue(t)), "segment_kpis": total(regions.segment_kpis(t)),
        "regional_sales": total(regions.regional_sales(t)), "category_revenue": total(products.category_revenue(t)), "region_product_rank": total(regions.region_product_rank(t))}
    for report in reconciliation.LEFT_OUT:
        assert sum(n for r, _, n, _ in found if r == report) == 11 and sum(x for r, _, _, x in found if r == report) == pytest.approx(647.0)
    # Customer 4 has no region; the line without a known order counts as that, whatever its product.
    assert [(reason, n) for report, reason, n, _ in found if report == "region_product_rank"] == [("counted", 6), ("missing_order", 2), ("unknown_product", 2), ("unknown_region", 1)]


def test_months_are_restated_by_late_rows_only(spark):
    at = lambda *day: dt.datetime(*day, tzinfo=dt.timezone.utc)
    headers = [
        (1, 1, "2024-01-10", None, "Completed", at(2024, 1, 10)),
        (2, 1, "2024-01-31", None, "Completed", at(2024, 2, 1)),  # lands as the month has closed
        (3, 1, "2024-01-20", None, "Completed", at(2024, 1, 20)),  # moves to February once January has closed
        (3, 1, "2024-02-02", None, "Completed", at(2024, 2, 5)),
        (4, 1, "2024-01-05", None, "Completed", at(2024, 1, 5)),  # loses its date before the close, for good
        (4, 1, "n/a", None, "Completed", at(2024, 1, 6)),
        (5, 1, "2024-03-01", None, "Completed", at(2024, 2, 20)),  # known before its own month
    ]
    items = [(1, 1, 1, 1, 0.0, 10.0, at(2024, 1, 10)), (2, 1, 1, 1, 0.0, 5.5, at(2024, 2, 3)), (3, 2, 1, 1, 0.0, 20.0, at(2024, 1, 31)), (4, 3, 1, 1, 0.0, 40.0, at(2024, 1, 20)),
             (5, 4, 1, 1, 0.0, 80.0, at(2024, 1, 5)), (6, 5, 1, 1, 0.0, None, at(2024, 4, 1)), (1, 1, 1, 1, 0.0, 10.0, at(2024, 1, 10))]
    found = reconciliation.month_close_restatements(spark.createDataFrame(headers, RAW_SCHEMAS["order_headers"]), spark.createDataFrame(items, RAW_SCHEMAS["order_items"]))
    assert rows(found) == [("2024-01", 50.0, 35.5, -14.5, -29.0, 2, 2), ("2024-02", 40.0, 40.0, 0.0, 0.0, 1, 1), ("2024-03", 0.0, 0.0, 0.0, None, 0, 1)]


def daily_shop(spark, amounts: dict[dt.date, float]):
    return conform(raw_tables(
        spark, order_headers=[(i, 1, str(day), None, "Completed", LOADED) for i, day in enumerate(amounts)],
        order_items=[(i, i, 1, 1, 0.0, amount, LOADED) for i, amount in enumerate(amounts.values())]))


def test_days_that_stand_out_match_plain_version(spark):
    draw = random.Random(1)
    first = dt.date(2024, 1, 1)
    amounts = {first + dt.timedelta(i): round(draw.gauss(1000, 50), 2) for i in range(150) if i % 41}
    amounts[first] = 1000.0
    for i, amount in ((70, 3000.0), (88, 0.01), (100, None)):
        amounts[first + dt.timedelta(i)] = amount
    # Mondays are all alike at first, so the smallest change stands out.
    amounts |= {first + dt.timedelta(7 * i): 0.1 for i in range(9)}
    amounts[first + dt.timedelta(63)] = 0.11
    series = [amounts.get(first + dt.timedelta(i)) or 0.0 for i in range(150)]
    found = rows(reconciliation.daily_revenue_anomalies(daily_shop(spark, amounts)))
    assert len(found) == 150
    for i, (day, total, expected, flag) in enumerate(found):
        assert (day, total) == (first + dt.timedelta(i), series[i])
        before = [round(series[i - 7 * k] * 100) for k in range(1, 9)] if i >= 56 else None
        assert expected == (pytest.approx(sum(before) / 800) if before else None)
        assert flag == (abs(round(total * 100) - statistics.mean(before)) > 3 * statistics.stdev(before) if before else None)
    assert [found[i][3] for i in (56, 63, 70, 88, 100)] == [False, True, True, True, True]
    doubled = rows(reconciliation.daily_revenue_anomalies(daily_shop(spark, {day: amount and 2 * amount for day, amount in amounts.items()})))
    assert [r[3] for r in doubled] == [r[3] for r in found]
