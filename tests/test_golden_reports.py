"""Reports on the hand-made shop, against rows derived by hand."""

from __future__ import annotations

import pytest

from tests.fixture_tables import raw_tables
from tillroll.operators.conform import conform
from tillroll.plans import kpis, products, regions, revenue

N = None


@pytest.fixture(scope="module")
def t(spark):
    return conform(raw_tables(spark))


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_monthly_revenue_counts_lines_once_and_uses_latest_versions(t):
    assert rows(revenue.monthly_revenue(t)) == [
        ("2024-01", 380.0, 2, 126.67),
        ("2024-02", 80.0, 1, 80.0),
        ("2024-04", 150.0, 1, 150.0),
        ("2024-12", 0.0, 1, 0.0),
        ("2025-01", 20.0, 1, 20.0),
    ]


def test_top_products_groups_by_id_not_name(t):
    assert rows(products.top_products(t)) == [
        (1, "Widget", "Technology", "Accessories", 3, 290.0, 2.5),
        (2, "Widget", "Furniture", "Chairs", 6, 240.0, 17.5),
        (3, "Pad", "Office Supplies", "Paper", 13, 100.0, 60.0),
    ]




def test_top_products_cuts_at_n(t):
    assert [r[0] for r in rows(products.top_products(t, 1))] == [1]


def test_regional_sales_drops_customers_without_region(t):
    assert rows(regions.regional_sales(t)) == [("North", 4, 2, 290.0, 60.4), ("South", 1, 1, 190.0, 39.6)]


def test_category_revenue_shares(t):
    assert rows(products.category_revenue(t)) == [
        ("Technology", 290.0, 3, 46.0),
        ("Furniture", 240.0, 6, 38.1),
        ("Office Supplies", 100.0, 13, 15.9),
    ]


def test_segment_kpis_null_segment_is_a_group(t):
    assert rows(regions.segment_kpis(t)) == [
        ("Corporate", 3, 2, 290.0, 96.67),
        ("Consumer", 2, 1, 190.0, 95.0),
        (N, 1, 1, 150.0, 150.0),
    ]


def test_mom_growth_steps_over_rows_and_guards_zero(t):
    assert rows(revenue.mom_growth(t)) == [
        ("2024-01", 380.0, N, N),
        ("2024-02", 80.0, 380.0, -78.9),
        ("2024-04", 150.0, 80.0, 87.5),
        ("2024-12", 0.0, 150.0, -100.0),
        ("2025-01", 20.0, 0.0, N),
    ]


def test_running_total_never_resets(t):
    assert rows(revenue.running_total(t)) == [
        ("2024-01", 380.0, 380.0),
        ("2024-02", 80.0, 460.0),
        ("2024-04", 150.0, 610.0),
        ("2024-12", 0.0, 610.0),
        ("2025-01", 20.0, 630.0),
    ]


def test_region_product_rank_ties_share_a_rank(t):
    assert rows(regions.region_product_rank(t)) == [
        ("North", "Widget", "Technology", 100.0, 1),
        ("North", "Pad", "Office Supplies", 100.0, 1),
        ("North", "Widget", "Furniture", 90.0, 3),
        ("South", "Widget", "Technology", 190.0, 1),
    ]


def test_top_customers_keeps_ties(t):
    assert rows(regions.top_customers(t)) == [
        (1, "C1", "Consumer", "North", 190.0, 2, 1),
        (2, "C2", "Corporate", "South", 190.0, 1, 1),
        (3, "C3", "Corporate", "North", 100.0, 2, 3),
    ]
    assert len(rows(regions.top_customers(t, 1))) == 2


def test_discount_impact_band_edges_and_null(t):
    assert rows(products.discount_impact(t)) == [
        ("1–10%", 2, 280.0, 70.0),
        ("20%+", 3, 170.0, 15.83),
        ("No Discount", 1, 100.0, 100.0),
        ("11–20%", 1, 80.0, 8.0),
    ]


def test_quarterly_revenue(t):
    assert rows(revenue.quarterly_revenue(t)) == [
        ("2024", "Q1", 460.0, 3),
        ("2024", "Q2", 150.0, 1),
        ("2024", "Q4", 0.0, 1),
        ("2025", "Q1", 20.0, 1),
    ]


def test_shipping_days_by_region_counts_orders_without_lines(t):
    assert rows(regions.shipping_days_by_region(t)) == [("North", 2.25, 4), ("South", 4.5, 2)]


def test_kpi_summary(t):
    assert rows(kpis.kpi_summary(t)) == [(630.0, 6, 105.0, "North", "Technology")]


def test_revenue_trend_trailing_mean(t):
    assert rows(revenue.revenue_trend(t)) == [
        ("2024-01", 380.0, 380.0),
        ("2024-02", 80.0, 230.0),
        ("2024-04", 150.0, 203.33),
        ("2024-12", 0.0, 76.67),
        ("2025-01", 20.0, 56.67),
    ]


def test_scorecards_and_panels(t):
    assert rows(kpis.kpi_scorecards(t)) == [
        (1, "Total Revenue", "$630"),
        (2, "Total Orders", "6"),
        (3, "Avg Order Value", "$105.00"),
        (4, "Top Region", "North"),
    ]
    assert rows(kpis.region_panel(t)) == [(1, "South", 190.0, "39.6%"), (2, "North", 290.0, "60.4%")]
    assert [r[0:3] for r in rows(kpis.top_products_panel(t))] == [(1, 1, "Widget"), (2, 2, "Widget"), (3, 3, "Pad")]
