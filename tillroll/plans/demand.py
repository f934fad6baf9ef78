"""Units that each product will sell in the coming months, with the same forecast tried on the last ones.

Most products sell too little for a model with its own trend and season. So those come from
the units of all products together, and each product has a share in them. How fast a product
forgets its past is fitted for it: the decay whose forecasts one month ahead were best.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from tillroll.functions.dates import month_from_index, month_index
from tillroll.operators.conform import Conformed
from tillroll.session import checkpoint_dir

#: Months that are forecast, and as many that the forecast is tried on.
AHEAD = 3
YEAR = 12
#: Weight of a month against the one after it; 1 never forgets.
DECAYS = (0.5, 0.7, 0.8, 0.9, 0.95, 1.0)


def all_products_ahead(totals: np.ndarray, months: int) -> np.ndarray:
    """Units of all products in the next months: those of a year before, times the growth since.

    Without a whole year of history they stay at the mean of the last three months.
    """
    recent = totals[YEAR:][-YEAR:]
    before = totals[:len(totals) - YEAR][-len(recent):] if len(recent) else recent
    if not len(recent) or before.sum() <= 0 or len(totals) < YEAR + AHEAD:
        return np.full(months, totals[-3:].mean() if len(totals) else 0.0)
    return totals[len(totals) - YEAR:][:months] * recent.sum() / before.sum()


def ahead(units: np.ndarray, totals: np.ndarray, months: int) -> np.ndarray:
    """Forecasts for every product (rows of ``units``, one column for each month so far)."""
    shares, errors = [], []
    for decay in DECAYS:
        own, every, error = np.zeros(len(units)), 0.0, np.zeros(len(units))
        for month in range(units.shape[1]):
            if every > 0:
                error += (units[:, month] - own / every * totals[month]) ** 2
            own, every = decay * own + units[:, month], decay * every + totals[month]
        shares.append(own / every if every > 0 else own * 0)
        errors.append(error)
    best = np.take_along_axis(np.array(shares), np.argmin(errors, axis=0)[None], axis=0)[0]
    return np.maximum(0.0, best[:, None] * all_products_ahead(totals, months))


def monthly_units(t: Conformed) -> DataFrame:
    """product_id, month (whole months since year 0) and units, for lines of orders with a valid date."""
    orders = t.orders.where("order_date is not null").select("order_id", month_index("order_date").alias("month"))
    lines = t.order_items.select("order_id", "product_id", "quantity")
    return lines.join(orders, "order_id").groupBy("product_id", "month").agg(F.sum("quantity").alias("units"))


def product_demand_forecast(spark: SparkSession, t: Conformed) -> DataFrame:
    """For each product, the last three months with sales and the next three: product_id, month, actual_units, forecast_units.

    Up to the last month with order lines, forecasts use only the months before those shown.
    Without any dated order line there is no row.
    """
    checkpoint_dir(spark)
    monthly = monthly_units(t).checkpoint()
    known = monthly.join(t.products.select("product_id"), "product_id", "left_semi")
    # One number for each calendar month.
    by_month = {row.month: row.units or 0 for row in known.groupBy("month").agg(F.sum("units").alias("units")).collect()}
    span = monthly.agg(F.min("month").alias("first"), F.max("month").alias("last")).first()
    first, last = (span.first, span.last) if span.last is not None else (0, -1)
    totals = np.maximum(0.0, np.array([by_month.get(month, 0) for month in range(first, last + 1)], float))
    past = max(0, len(totals) - AHEAD)

    @pandas_udf("array<double>")
    def forecast(units: pd.Series) -> pd.Series:
        history = np.stack(units.to_numpy()).astype(float)
        tried, coming = ahead(history[:, :past], totals[:past], AHEAD), ahead(history, totals, AHEAD)
        return pd.Series(list(np.concatenate([tried, coming], axis=1)))

    sold = known.groupBy("product_id").agg(F.map_from_entries(F.collect_list(F.struct("month", "units"))).alias("sold"))
    every = F.sequence(F.lit(first), F.lit(last))
    units = F.transform(every, lambda month: F.coalesce(F.try_element_at("sold", month), F.lit(0)))
    series = t.products.select("product_id").join(sold, "product_id", "left").where(F.lit(len(totals) > 0)).select("product_id", "sold", forecast(units).alias("forecast"))
    rows = series.select("product_id", "sold", F.posexplode("forecast").alias("place", "forecast_units"))
    month = F.col("place") + F.lit(last - AHEAD + 1)
    actual = F.when(month <= last, F.coalesce(F.try_element_at("sold", month), F.lit(0)))
    return rows.select("product_id", month_from_index(month).alias("month"), actual.cast("long").alias("actual_units"), "forecast_units")
