"""Trend, forecast and distribution of revenue over time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.dates import month_from_index
from tillroll.operators.ordering import sort_small
from tillroll.operators.conform import Conformed
from tillroll.plans.facts import CONFORMED_CTES_SQL, order_facts
from tillroll.plans.revenue import _valid_monthly

# Month index of the origin of the trend's x axis (2024-01).
TREND_ORIGIN = 2024 * 12


def monthly_revenue_trend_fit(t: Conformed, origin: int = TREND_ORIGIN) -> DataFrame:
    """Ordinary least-squares line through (months since 2024-01, monthly revenue) points."""
    m = _valid_monthly(t).select((F.col("idx") - origin).cast("double").alias("x"), F.col("revenue").cast("double").alias("y"))
    fit = m.agg(
        F.regr_count("y", "x").alias("months"),
        F.regr_slope("y", "x").alias("slope"),
        F.regr_intercept("y", "x").alias("intercept"),
    )
    return fit.select(
        F.col("months").cast("long"),
        F.when(F.col("months") >= 2, F.col("slope")).alias("slope"),
        F.when(F.col("months") >= 2, F.col("intercept")).alias("intercept"),
    )


def _forecast(monthly: DataFrame, horizon: int, fit_until: F.Column | None = None) -> DataFrame:
    """idx, trend, factor, forecast for the ``horizon`` months after the last fitted month."""
    m = monthly.select("idx", F.col("revenue").cast("double").alias("y")).where(F.col("y").isNotNull())
    if fit_until is not None:
        m = m.where(F.col("idx") <= fit_until)
    fit = m.agg(
        F.coalesce(F.regr_slope("y", "idx"), F.lit(0.0)).alias("slope"),
        F.coalesce(F.regr_intercept("y", "idx"), F.avg("y")).alias("intercept"),
        F.max("idx").alias("last_idx"),
    )
    trend_of = fit.select("slope").scalar() * F.col("idx") + fit.select("intercept").scalar()
    seasonal = m.select("idx", "y", trend_of.alias("trend")).where(F.col("trend") > 0).groupBy(
        (F.col("idx") % 12).alias("moy")
    ).agg(F.avg(F.col("y") / F.col("trend")).alias("factor"))
    future = fit.where(F.col("last_idx").isNotNull()).select(
        F.explode(F.sequence(F.col("last_idx") + 1, F.col("last_idx") + horizon)).alias("idx"), "slope", "intercept"
    )
    f = future.withColumn("moy", F.col("idx") % 12).join(seasonal, "moy", "left")
    trend = F.col("slope") * F.col("idx") + F.col("intercept")
    factor = F.coalesce(F.col("factor"), F.lit(1.0))
    return f.select("idx", trend.alias("trend"), factor.alias("factor"), F.greatest(trend * factor, F.lit(0.0)).alias("forecast"))


def monthly_revenue_forecast(t: Conformed, horizon: int = 6, fit_until: str | None = None) -> DataFrame:
    """Revenue forecast for the ``horizon`` months after the last month used for fitting.

    Model: a least-squares linear trend times a multiplicative calendar-month factor,
    the mean ratio of actual to trend revenue in that calendar month over the history
    (1 when the month has no history). Fitting uses every month with lines, or only the
    months up to ``fit_until`` (``YYYY-MM``). Columns: month, trend_revenue,
    seasonal_factor, forecast_revenue.
    """
    cutoff = None if fit_until is None else F.lit(int(fit_until[:4]) * 12 + int(fit_until[5:7]) - 1)
    f = _forecast(_valid_monthly(t), horizon, cutoff)
    return f.select(
        month_from_index(F.col("idx")).alias("month"),
        F.round("trend", 2).alias("trend_revenue"),
        F.round("factor", 4).alias("seasonal_factor"),
        F.round("forecast", 2).alias("forecast_revenue"),
    ).transform(sort_small, "month")


def monthly_revenue_forecast_backtest(t: Conformed, holdout: int = 6) -> DataFrame:
    """Forecast the last ``holdout`` months from the months before them, against the actuals.

    Columns: month, actual_revenue, forecast_revenue, abs_pct_error (percent, 1 place).
    """
    m = _valid_monthly(t)
    cutoff = m.agg(F.max("idx")).scalar() - holdout
    f = _forecast(m, holdout, cutoff)
    j = f.join(m.select("idx", F.col("revenue").cast("double").alias("actual")), "idx", "inner")
    error = F.abs(F.col("forecast") - F.col("actual")) / F.col("actual") * 100
    return j.select(
        month_from_index(F.col("idx")).alias("month"),
        F.col("actual").alias("actual_revenue"),
        F.round("forecast", 2).alias("forecast_revenue"),
        F.round(error, 1).alias("abs_pct_error"),
    ).transform(sort_small, "month")


def approx_order_value_quantiles(t: Conformed, accuracy: int = 10_000) -> DataFrame:
    """Per order month: orders, and approximate median and 90th percentile of order revenue.

    Order revenue counts NULL line revenues as nothing (0 when all are NULL). The
    percentile sketch keeps rank error within 1/accuracy of the order count.
    """
    f = order_facts(t).select("month", F.coalesce("revenue", F.lit(0)).cast("double").alias("value"))
    q = f.groupBy("month").agg(
        F.count(F.lit(1)).alias("orders"),
        F.percentile_approx("value", [0.5, 0.9], accuracy).alias("q"),
    )
    return q.select(
        "month",
        F.col("orders").cast("long"),
        F.col("q")[0].alias("p50_order_value"),
        F.col("q")[1].alias("p90_order_value"),
    ).transform(sort_small, F.asc_nulls_first("month"))


# DuckDB reference statement for monthly_revenue_trend_fit over the raw tables.
MONTHLY_REVENUE_TREND_FIT_SQL = CONFORMED_CTES_SQL + """
, m AS (SELECT (year(order_date) * 12 + month(order_date) - 1 - 24288)::DOUBLE AS x, sum(revenue)::DOUBLE AS y
        FROM facts_c WHERE order_date IS NOT NULL GROUP BY 1)
SELECT regr_count(y, x)::BIGINT AS months,
       CASE WHEN regr_count(y, x) >= 2 THEN regr_slope(y, x) END AS slope,
       CASE WHEN regr_count(y, x) >= 2 THEN regr_intercept(y, x) END AS intercept
FROM m
"""
