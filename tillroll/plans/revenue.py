"""Revenue over time: monthly, daily, quarterly and yearly series with growth and trends.

Every series starts from the per-order facts, so the heavy work (dedupe, per-order
totals, the order join) is shared and the time-series windows run over a handful of
pre-aggregated rows. Windows without a partition key only ever see one row per month
or quarter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.dates import month_from_index, month_index
from tillroll.functions.labels import discount_band
from tillroll.functions.money import as_double, growth_pct, money_ratio, share_pct
from tillroll.operators.ordering import sort_small
from tillroll.operators.conform import Conformed
from tillroll.plans.facts import CONFORMED_CTES_SQL, half_up_sql, line_orders, order_facts, with_period_labels
from tillroll.functions.dates import month_label


def monthly_series(t: Conformed) -> DataFrame:
    """month, revenue (exact cents), orders, revenue_lines; one row per month with lines."""
    return order_facts(t).groupBy("month").agg(
        F.sum("revenue").alias("revenue"),
        F.count(F.lit(1)).alias("orders"),
        F.sum("revenue_lines").alias("revenue_lines"),
    )


def monthly_revenue(t: Conformed) -> DataFrame:
    """Revenue, distinct orders and mean *line* revenue per order month.

    avg_order_value is the mean revenue per line (not per order) over lines with a
    revenue. An invalid order date groups under a NULL month, sorted first.
    """
    m = monthly_series(t)
    return m.select(
        "month",
        as_double("revenue").alias("total_revenue"),
        F.col("orders").cast("long").alias("total_orders"),
        as_double(money_ratio(F.col("revenue"), F.col("revenue_lines"))).alias("avg_order_value"),
    ).transform(sort_small, F.asc_nulls_first("month"))


def _by_month():
    return Window.orderBy(F.asc_nulls_first("month"))


def mom_growth(t: Conformed) -> DataFrame:
    """Month-over-month growth: each month against the preceding row (gaps are skipped)."""
    m = monthly_series(t).select("month", "revenue")
    prev = F.lag("revenue").over(_by_month())
    return m.select(
        "month",
        as_double("revenue").alias("revenue"),
        as_double(prev).alias("prev_revenue"),
        as_double(growth_pct(F.col("revenue"), prev)).alias("mom_growth_pct"),
    ).transform(sort_small, F.asc_nulls_first("month"))


def running_total(t: Conformed) -> DataFrame:
    """Monthly revenue with a cumulative total that never resets."""
    m = monthly_series(t).select("month", "revenue")
    cumulative = F.sum("revenue").over(_by_month().rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return m.select(
        "month",
        as_double("revenue").alias("monthly_revenue"),
        as_double(cumulative).alias("running_total"),
    ).transform(sort_small, F.asc_nulls_first("month"))


def revenue_trend(t: Conformed, window: int = 3) -> DataFrame:
    """Monthly revenue with the trailing mean of this row and up to ``window - 1`` before it."""
    m = monthly_series(t).select("month", "revenue")
    frame = _by_month().rowsBetween(-(window - 1), Window.currentRow)
    mean = money_ratio(F.sum("revenue").over(frame), F.count("revenue").over(frame))
    return m.select(
        "month",
        as_double("revenue").alias("total_revenue"),
        as_double(mean).alias("rolling_avg_revenue"),
    ).transform(sort_small, F.asc_nulls_first("month"))


def quarterly_series(t: Conformed) -> DataFrame:
    return with_period_labels(order_facts(t)).groupBy("year", "quarter").agg(
        F.sum("revenue").alias("revenue"), F.count(F.lit(1)).alias("orders")
    )


def quarterly_revenue(t: Conformed) -> DataFrame:
    """Revenue and distinct orders per calendar year and quarter (invalid dates: NULL, Q4)."""
    q = quarterly_series(t)
    return q.select(
        "year",
        "quarter",
        as_double("revenue").alias("quarterly_revenue"),
        F.col("orders").cast("long").alias("total_orders"),
    ).transform(sort_small, F.asc_nulls_first("year"), "quarter")


def quarterly_growth(t: Conformed) -> DataFrame:
    """Quarter-over-quarter growth over the rows of the quarterly report."""
    q = quarterly_series(t).select("year", "quarter", "revenue")
    prev = F.lag("revenue").over(Window.orderBy(F.asc_nulls_first("year"), "quarter"))
    return q.select(
        "year",
        "quarter",
        as_double("revenue").alias("quarterly_revenue"),
        as_double(prev).alias("prev_revenue"),
        as_double(growth_pct(F.col("revenue"), prev)).alias("growth_pct"),
    ).transform(sort_small, F.asc_nulls_first("year"), "quarter")


def daily_revenue(t: Conformed) -> DataFrame:
    """Revenue, orders and lines per order day; invalid dates form one NULL day."""
    d = order_facts(t).groupBy("order_date").agg(
        F.sum("revenue").alias("revenue"),
        F.count(F.lit(1)).alias("orders"),
        F.sum("line_count").alias("lines"),
    )
    return d.select(
        "order_date",
        as_double("revenue").alias("total_revenue"),
        F.col("orders").cast("long").alias("total_orders"),
        F.col("lines").cast("long").alias("line_items"),
    ).transform(sort_small, F.asc_nulls_first("order_date"))


def yearly_summary(t: Conformed) -> DataFrame:
    """Revenue, orders, distinct customers and revenue per order for each order year."""
    y = with_period_labels(order_facts(t)).groupBy("year").agg(
        F.sum("revenue").alias("revenue"),
        F.count(F.lit(1)).alias("orders"),
        F.count_distinct("customer_id").alias("customers"),
    )
    return y.select(
        "year",
        as_double("revenue").alias("total_revenue"),
        F.col("orders").cast("long").alias("total_orders"),
        F.col("customers").cast("long").alias("unique_customers"),
        as_double(money_ratio(F.col("revenue"), F.col("orders"))).alias("avg_order_value"),
    ).transform(sort_small, F.asc_nulls_first("year"))


def _valid_monthly(t: Conformed) -> DataFrame:
    """Monthly series over valid order dates only, with a month index."""
    f = order_facts(t).where(F.col("order_date").isNotNull())
    return f.groupBy(month_index("order_date").alias("idx")).agg(
        F.sum("revenue").alias("revenue"), F.count(F.lit(1)).alias("orders")
    )


def monthly_revenue_filled(t: Conformed) -> DataFrame:
    """Gap-free monthly series from the first to the last month with lines; empty months are 0."""
    m = _valid_monthly(t)
    bounds = m.agg(F.min("idx").alias("lo"), F.max("idx").alias("hi")).where(F.col("lo").isNotNull())
    grid = bounds.select(F.explode(F.sequence("lo", "hi")).alias("idx"))
    filled = grid.join(m, "idx", "left")
    return filled.select(
        month_from_index(F.col("idx")).alias("month"),
        as_double(F.coalesce("revenue", F.lit(0).cast("decimal(38,2)"))).alias("total_revenue"),
        F.coalesce("orders", F.lit(0)).cast("long").alias("total_orders"),
    ).transform(sort_small, "month")


def year_over_year_growth(t: Conformed) -> DataFrame:
    """Each month's revenue against the same calendar month a year earlier."""
    m = _valid_monthly(t).select("idx", "revenue")
    prior = m.select((F.col("idx") + 12).alias("idx"), F.col("revenue").alias("prev"))
    j = m.join(prior, "idx", "left")
    return j.select(
        month_from_index(F.col("idx")).alias("month"),
        as_double("revenue").alias("revenue"),
        as_double("prev").alias("prev_year_revenue"),
        as_double(growth_pct(F.col("revenue"), F.col("prev"))).alias("yoy_growth_pct"),
    ).transform(sort_small, "month")


def status_breakdown(t: Conformed) -> DataFrame:
    """Orders and revenue per order status (NULL its own group) with each status's share."""
    s = order_facts(t).groupBy("status").agg(F.sum("revenue").alias("revenue"), F.count(F.lit(1)).alias("orders"))
    total = F.sum("revenue").over(Window.partitionBy())
    return s.select(
        "status",
        F.col("orders").cast("long").alias("total_orders"),
        as_double("revenue").alias("total_revenue"),
        as_double(share_pct(F.col("revenue"), total)).alias("revenue_share_pct"),
    ).transform(sort_small, F.desc_nulls_last("total_revenue"), F.asc_nulls_first("status"))


def discount_band_by_month(t: Conformed) -> DataFrame:
    """Lines and revenue per discount band in each order month."""
    g = line_orders(t).groupBy(month_label("order_date").alias("month"), discount_band("discount").alias("discount_band")).agg(
        F.count(F.lit(1)).alias("lines"), F.sum("revenue").alias("revenue")
    )
    return g.select(
        "month",
        "discount_band",
        F.col("lines").cast("long").alias("line_items"),
        as_double("revenue").alias("total_revenue"),
    ).transform(sort_small, F.asc_nulls_first("month"), "discount_band")


def order_totals(t: Conformed) -> DataFrame:
    """Revenue, units and line count per current order with at least one line."""
    f = order_facts(t)
    return f.select(
        "order_id",
        "customer_id",
        F.col("month").alias("order_month"),
        F.col("line_count").cast("long").alias("line_count"),
        F.col("units").cast("long").alias("units"),
        as_double("revenue").alias("order_revenue"),
    )


# DuckDB reference statement for monthly_revenue over the raw tables.
MONTHLY_REVENUE_SQL = CONFORMED_CTES_SQL + f"""
SELECT month, sum(revenue)::DOUBLE AS total_revenue, count(*)::BIGINT AS total_orders,
       {half_up_sql("sum(revenue) * 100", "sum(revenue_lines)", 2, scale_down=100)} AS avg_order_value
FROM facts_c GROUP BY month ORDER BY month NULLS FIRST
"""

_MONTHLY_SQL = CONFORMED_CTES_SQL + """
, m AS (SELECT month, sum(revenue) AS rev FROM facts_c GROUP BY month)
"""

MOM_GROWTH_SQL = _MONTHLY_SQL + f"""
SELECT month, rev::DOUBLE AS revenue, lag(rev) OVER w::DOUBLE AS prev_revenue,
       {half_up_sql("(rev - lag(rev) OVER w) * 100", "lag(rev) OVER w * 100", 1, scale_up=100)} AS mom_growth_pct
FROM m WINDOW w AS (ORDER BY month NULLS FIRST) ORDER BY month NULLS FIRST
"""

RUNNING_TOTAL_SQL = _MONTHLY_SQL + """
SELECT month, rev::DOUBLE AS monthly_revenue,
       sum(rev) OVER (ORDER BY month NULLS FIRST ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)::DOUBLE AS running_total
FROM m ORDER BY month NULLS FIRST
"""

REVENUE_TREND_SQL = _MONTHLY_SQL + f"""
SELECT month, rev::DOUBLE AS total_revenue,
       {half_up_sql("sum(rev) OVER w * 100", "count(rev) OVER w", 2, scale_down=100)} AS rolling_avg_revenue
FROM m WINDOW w AS (ORDER BY month NULLS FIRST ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) ORDER BY month NULLS FIRST
"""

_QUARTERLY_SQL = CONFORMED_CTES_SQL + """
, q AS (SELECT strftime(order_date, '%Y') AS year,
               CASE WHEN month(order_date) <= 3 THEN 'Q1' WHEN month(order_date) <= 6 THEN 'Q2'
                    WHEN month(order_date) <= 9 THEN 'Q3' ELSE 'Q4' END AS quarter,
               sum(revenue) AS rev, count(*) AS orders FROM facts_c GROUP BY 1, 2)
"""

QUARTERLY_REVENUE_SQL = _QUARTERLY_SQL + """
SELECT year, quarter, rev::DOUBLE AS quarterly_revenue, orders::BIGINT AS total_orders FROM q
ORDER BY year NULLS FIRST, quarter
"""

QUARTERLY_GROWTH_SQL = _QUARTERLY_SQL + f"""
SELECT year, quarter, rev::DOUBLE AS quarterly_revenue, lag(rev) OVER w::DOUBLE AS prev_revenue,
       {half_up_sql("(rev - lag(rev) OVER w) * 100", "lag(rev) OVER w * 100", 1, scale_up=100)} AS growth_pct
FROM q WINDOW w AS (ORDER BY year NULLS FIRST, quarter) ORDER BY year NULLS FIRST, quarter
"""

DAILY_REVENUE_SQL = CONFORMED_CTES_SQL + """
SELECT order_date, sum(revenue)::DOUBLE AS total_revenue, count(*)::BIGINT AS total_orders,
       sum(line_count)::BIGINT AS line_items
FROM facts_c GROUP BY 1 ORDER BY 1 NULLS FIRST
"""

YEARLY_SUMMARY_SQL = CONFORMED_CTES_SQL + f"""
SELECT strftime(order_date, '%Y') AS year, sum(revenue)::DOUBLE AS total_revenue, count(*)::BIGINT AS total_orders,
       count(DISTINCT customer_id)::BIGINT AS unique_customers,
       {half_up_sql("sum(revenue) * 100", "count(*)", 2, scale_down=100)} AS avg_order_value
FROM facts_c GROUP BY 1 ORDER BY 1 NULLS FIRST
"""

_VALID_MONTHLY_SQL = CONFORMED_CTES_SQL + """
, v AS (SELECT year(order_date) * 12 + month(order_date) - 1 AS idx, sum(revenue) AS rev, count(*) AS orders
        FROM facts_c WHERE order_date IS NOT NULL GROUP BY 1)
"""

MONTHLY_REVENUE_FILLED_SQL = _VALID_MONTHLY_SQL + """
, g AS (SELECT unnest(range((SELECT min(idx) FROM v), (SELECT max(idx) FROM v) + 1)) AS idx)
SELECT printf('%04d-%02d', g.idx // 12, g.idx % 12 + 1) AS month, coalesce(v.rev, 0)::DOUBLE AS total_revenue,
       coalesce(v.orders, 0)::BIGINT AS total_orders
FROM g LEFT JOIN v ON g.idx = v.idx ORDER BY 1
"""

YEAR_OVER_YEAR_GROWTH_SQL = _VALID_MONTHLY_SQL + f"""
SELECT printf('%04d-%02d', a.idx // 12, a.idx % 12 + 1) AS month, a.rev::DOUBLE AS revenue,
       b.rev::DOUBLE AS prev_year_revenue,
       {half_up_sql("(a.rev - b.rev) * 100", "b.rev * 100", 1, scale_up=100)} AS yoy_growth_pct
FROM v a LEFT JOIN v b ON b.idx = a.idx - 12 ORDER BY 1
"""

STATUS_BREAKDOWN_SQL = CONFORMED_CTES_SQL + f"""
, s AS (SELECT status, count(*) AS orders, sum(revenue) AS rev FROM facts_c GROUP BY 1)
SELECT status, orders::BIGINT AS total_orders, rev::DOUBLE AS total_revenue,
       {half_up_sql("rev * 100", "sum(rev) OVER () * 100", 1, scale_up=100)} AS revenue_share_pct
FROM s ORDER BY total_revenue DESC NULLS LAST, status NULLS FIRST
"""

DISCOUNT_BAND_BY_MONTH_SQL = CONFORMED_CTES_SQL + """
SELECT strftime(o.order_date, '%Y-%m') AS month,
       CASE WHEN l.discount = 0 THEN 'No Discount' WHEN l.discount <= 0.10 THEN '1–10%'
            WHEN l.discount <= 0.20 THEN '11–20%' ELSE '20%+' END AS discount_band,
       count(*)::BIGINT AS line_items, sum(l.revenue)::DOUBLE AS total_revenue
FROM lines_c l JOIN orders_c o ON l.order_id = o.order_id GROUP BY 1, 2 ORDER BY 1 NULLS FIRST, 2
"""

ORDER_TOTALS_SQL = CONFORMED_CTES_SQL + """
SELECT order_id, customer_id, month AS order_month, line_count::BIGINT AS line_count, units::BIGINT AS units,
       revenue::DOUBLE AS order_revenue
FROM facts_c
"""
