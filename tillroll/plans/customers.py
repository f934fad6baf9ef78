"""Customer activity: active and new customers, cohorts, repeat purchases, gaps between orders.

"Counted orders" are current orders with at least one line, a customer and a valid
order date. Work that follows one customer through time is split by day or month
first, so a single account holding a large share of all orders never becomes one
long window partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.dates import month_from_index, month_index
from tillroll.functions.money import as_double, money_ratio, rounded_ratio
from tillroll.operators.ordering import sort_small
from tillroll.operators.conform import Conformed
from tillroll.plans.facts import CONFORMED_CTES_SQL, half_up_sql, order_facts


def counted_orders(t: Conformed) -> DataFrame:
    """Current orders with a line, a non-NULL customer and a valid order date."""
    return order_facts(t).where(F.col("customer_id").isNotNull() & F.col("order_date").isNotNull())


def monthly_active_customers(t: Conformed) -> DataFrame:
    """Exact distinct ordering customers and counted orders per order month."""
    g = counted_orders(t).groupBy("month").agg(
        F.count_distinct("customer_id").alias("customers"), F.count(F.lit(1)).alias("orders")
    )
    return g.select(
        "month", F.col("customers").cast("long").alias("active_customers"), F.col("orders").cast("long").alias("orders")
    ).transform(sort_small, "month")


def approx_monthly_active_customers(t: Conformed, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimate of distinct ordering customers per order month."""
    g = counted_orders(t).groupBy("month").agg(F.approx_count_distinct("customer_id", rsd).alias("customers"))
    return g.select("month", F.col("customers").cast("long").alias("active_customers")).transform(sort_small, "month")


def first_order_months(t: Conformed) -> DataFrame:
    """customer_id and the month index of its earliest counted order."""
    return counted_orders(t).groupBy("customer_id").agg(F.min(month_index("order_date")).alias("first_idx"))


def new_customers_by_month(t: Conformed) -> DataFrame:
    """Customers per month of their first counted order."""
    g = first_order_months(t).groupBy("first_idx").agg(F.count(F.lit(1)).alias("n"))
    return g.select(month_from_index(F.col("first_idx")).alias("month"), F.col("n").cast("long").alias("new_customers")).transform(sort_small, 
        "month"
    )


def cohort_retention(t: Conformed) -> DataFrame:
    """Distinct customers of each first-order-month cohort active N calendar months later."""
    active = counted_orders(t).select("customer_id", month_index("order_date").alias("idx")).distinct()
    first = F.min("idx").over(Window.partitionBy("customer_id"))
    spans = active.select("customer_id", first.alias("cohort_idx"), (F.col("idx") - first).alias("months_since"))
    g = spans.groupBy("cohort_idx", "months_since").agg(F.count(F.lit(1)).alias("customers"))
    size = F.sum(F.when(F.col("months_since") == 0, F.col("customers"))).over(Window.partitionBy("cohort_idx"))
    return g.select(
        month_from_index(F.col("cohort_idx")).alias("cohort_month"),
        F.col("months_since").cast("int").alias("months_since"),
        F.col("customers").cast("long").alias("customers"),
        size.cast("long").alias("cohort_size"),
    ).transform(sort_small, "cohort_month", "months_since")


# Width, as a power of two, of the order_id ranges that split one customer-day.
ORDER_ID_RANGE_BITS = 20


def days_between_orders(t: Conformed, id_range_bits: int = ORDER_ID_RANGE_BITS) -> DataFrame:
    """For each counted order, the customer's preceding order (by date, then order_id) and the gap in days.

    Orders are first ordered within (customer, day, order_id range); the last order of
    each such run is then carried to the customer's next run. Counted orders are unique
    per order_id, so a window partition holds at most 2**id_range_bits orders,
    however many a single customer or day has; the carrying window holds one row per run.
    """
    # order_id is never NULL here; a non-nullable range keeps the join from inferring a
    # filter that would make the two reads of the current orders differ and stop reuse.
    id_range = F.coalesce(F.shiftright("order_id", id_range_bits), F.lit(0).cast("long"))
    orders = counted_orders(t).select("order_id", "customer_id", "order_date", id_range.alias("id_range"))
    run = ["customer_id", "order_date", "id_range"]
    within = orders.withColumn("prev_in_run", F.lag("order_id").over(Window.partitionBy(*run).orderBy("order_id")))
    runs = orders.groupBy(*run).agg(F.max("order_id").alias("last_id"))
    prev_run = F.lag(F.struct("order_date", "last_id")).over(
        Window.partitionBy("customer_id").orderBy("order_date", "id_range")
    )
    carried = runs.select(*run, prev_run.alias("prev"))
    j = within.join(carried, run, "inner")
    prev_id = F.coalesce(F.col("prev_in_run"), F.col("prev.last_id"))
    gap = F.when(F.col("prev_in_run").isNotNull(), F.lit(0)).otherwise(F.datediff("order_date", "prev.order_date"))
    return j.select(
        "order_id",
        "customer_id",
        "order_date",
        prev_id.alias("prev_order_id"),
        gap.cast("int").alias("days_since_prev"),
    )


def repeat_purchase_counts(t: Conformed) -> DataFrame:
    """Number of customers per count of current orders with lines (NULL customer left out)."""
    per_customer = order_facts(t).where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("order_count")
    )
    g = per_customer.groupBy("order_count").agg(F.count(F.lit(1)).alias("customers"))
    return g.select(F.col("order_count").cast("long"), F.col("customers").cast("long")).transform(sort_small, "order_count")


def customer_lifetime_value(t: Conformed) -> DataFrame:
    """Every customer with its orders, revenue and first and last valid order dates (zeros when none)."""
    per_customer = order_facts(t).groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("revenue").alias("revenue"),
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
    )
    c = t.customers.select("customer_id", "customer_name", "segment").join(per_customer, "customer_id", "left")
    return c.select(
        "customer_id",
        "customer_name",
        "segment",
        F.coalesce("orders", F.lit(0)).cast("long").alias("total_orders"),
        as_double(F.coalesce("revenue", F.lit(0))).alias("total_revenue"),
        "first_order_date",
        "last_order_date",
    )


def inactive_customers(customers: DataFrame, raw_headers: DataFrame) -> DataFrame:
    """Customers whose customer_id appears in no order header row (any version)."""
    ordering = raw_headers.select("customer_id").where(F.col("customer_id").isNotNull()).distinct()
    return customers.join(ordering, "customer_id", "left_anti").select(
        "customer_id", "customer_name", "segment", "region_id"
    )



# A customer counts as active in the month of a counted order and this many months after
# it; with no order for that long the customer has lapsed.
ACTIVE_MONTHS = 3


def customer_churn_by_month(t: Conformed, active_months: int = ACTIVE_MONTHS) -> DataFrame:
    """Per month from the first to the last month with counted orders: customers won so far,
    active (a counted order this month or in the previous ``active_months - 1``), lapsed,
    newly lapsed this month, returning after a lapse this month, and new this month.

    Each active month covers itself and the next ``active_months - 1`` months; a
    customer's covered months form intervals that start at an order after a lapse and end
    ``active_months`` after the last order before one. Intervals become +1/-1 events per
    month and a running sum over months gives the active count. The window that finds the
    intervals holds one row per active month of one customer.
    """
    active = counted_orders(t).select("customer_id", month_index("order_date").alias("idx")).distinct()
    w = Window.partitionBy("customer_id").orderBy("idx")
    prev, nxt = F.lag("idx").over(w), F.lead("idx").over(w)
    marks = active.select(
        "idx",
        prev.isNull().alias("first"),
        (prev.isNotNull() & (F.col("idx") - prev > active_months)).alias("returning"),
        (nxt.isNull() | (nxt - F.col("idx") > active_months)).alias("lapses"),
    )
    starts = marks.where(F.col("first") | F.col("returning")).select(
        "idx", F.lit(1).alias("delta"), F.col("first").cast("int").alias("new"), F.col("returning").cast("int").alias("back"),
        F.lit(0).alias("lapsed"),
    )
    ends = marks.where("lapses").select(
        (F.col("idx") + active_months).alias("idx"), F.lit(-1).alias("delta"), F.lit(0).alias("new"), F.lit(0).alias("back"),
        F.lit(1).alias("lapsed"),
    )
    per_month = starts.unionByName(ends).groupBy("idx").agg(
        *[F.sum(c).alias(c) for c in ("delta", "new", "back", "lapsed")]
    )
    bounds = active.agg(F.min("idx").alias("lo"), F.max("idx").alias("hi"))
    months = bounds.where(F.col("lo").isNotNull()).select(F.explode(F.sequence("lo", "hi")).alias("idx"))
    m = months.join(per_month, "idx", "left").na.fill(0, ["delta", "new", "back", "lapsed"])
    upto = Window.orderBy("idx").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    won, now_active = F.sum("new").over(upto), F.sum("delta").over(upto)
    return m.select(
        month_from_index(F.col("idx")).alias("month"),
        won.cast("long").alias("customers_to_date"),
        now_active.cast("long").alias("active_customers"),
        (won - now_active).cast("long").alias("lapsed_customers"),
        F.col("lapsed").cast("long").alias("newly_lapsed"),
        F.col("back").cast("long").alias("returning_customers"),
        F.col("new").cast("long").alias("new_customers"),
    ).transform(sort_small, "month")


def basket_size_by_segment(t: Conformed) -> DataFrame:
    """Per customer segment text (NULL its own group) and order month: counted orders and
    the mean lines, units and revenue per order, each rounded half away from zero to 2 places.

    Current orders with lines whose customer is known (inner join). Orders are first
    summed per (customer, month), so an account with a large share of all orders
    collapses map-side before it meets the customer table.
    """
    per_customer = order_facts(t).groupBy("customer_id", "month").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("line_count").alias("lines"),
        F.sum("units").alias("units"),
        F.sum("revenue").alias("revenue"),
    )
    s = per_customer.join(t.customers.select("customer_id", "segment"), "customer_id", "inner").groupBy(
        "segment", "month"
    ).agg(*[F.sum(c).alias(c) for c in ("orders", "lines", "units", "revenue")])
    return s.select(
        "segment",
        "month",
        F.col("orders").cast("long").alias("orders"),
        as_double(rounded_ratio(F.col("lines"), F.col("orders"), 2)).alias("avg_lines"),
        as_double(rounded_ratio(F.col("units"), F.col("orders"), 2)).alias("avg_units"),
        as_double(money_ratio(F.col("revenue"), F.col("orders"))).alias("avg_order_value"),
    ).transform(sort_small, F.asc_nulls_first("segment"), F.asc_nulls_first("month"))


# DuckDB reference statements over the raw tables.
_COUNTED_SQL = CONFORMED_CTES_SQL + """
, co AS (SELECT * FROM facts_c WHERE customer_id IS NOT NULL AND order_date IS NOT NULL)
"""

MONTHLY_ACTIVE_CUSTOMERS_SQL = _COUNTED_SQL + """
SELECT month, count(DISTINCT customer_id)::BIGINT AS active_customers, count(*)::BIGINT AS orders
FROM co GROUP BY 1 ORDER BY 1
"""

NEW_CUSTOMERS_BY_MONTH_SQL = _COUNTED_SQL + """
SELECT month, count(*)::BIGINT AS new_customers
FROM (SELECT customer_id, min(month) AS month FROM co GROUP BY 1) GROUP BY 1 ORDER BY 1
"""

COHORT_RETENTION_SQL = _COUNTED_SQL + """
, a AS (SELECT DISTINCT customer_id, year(order_date) * 12 + month(order_date) - 1 AS idx FROM co),
f AS (SELECT customer_id, min(idx) AS c FROM a GROUP BY 1),
g AS (SELECT f.c, a.idx - f.c AS months_since, count(*) AS customers FROM a JOIN f USING (customer_id) GROUP BY 1, 2)
SELECT printf('%04d-%02d', c // 12, c % 12 + 1) AS cohort_month, months_since::INTEGER AS months_since,
       customers::BIGINT AS customers,
       (sum(CASE WHEN months_since = 0 THEN customers END) OVER (PARTITION BY c))::BIGINT AS cohort_size
FROM g ORDER BY 1, 2
"""

DAYS_BETWEEN_ORDERS_SQL = _COUNTED_SQL + """
SELECT order_id, customer_id, order_date,
       lag(order_id) OVER w AS prev_order_id,
       (order_date - lag(order_date) OVER w)::INTEGER AS days_since_prev
FROM co WINDOW w AS (PARTITION BY customer_id ORDER BY order_date, order_id)
ORDER BY customer_id, order_date, order_id
"""

REPEAT_PURCHASE_COUNTS_SQL = CONFORMED_CTES_SQL + """
SELECT order_count::BIGINT AS order_count, count(*)::BIGINT AS customers
FROM (SELECT customer_id, count(*) AS order_count FROM facts_c WHERE customer_id IS NOT NULL GROUP BY 1)
GROUP BY 1 ORDER BY 1
"""

CUSTOMER_LIFETIME_VALUE_SQL = CONFORMED_CTES_SQL + """
, g AS (SELECT customer_id, count(*) AS orders, sum(revenue) AS rev, min(order_date) AS f, max(order_date) AS l
        FROM facts_c GROUP BY 1)
SELECT c.customer_id, c.customer_name, c.segment, coalesce(g.orders, 0)::BIGINT AS total_orders,
       coalesce(g.rev, 0)::DOUBLE AS total_revenue, g.f AS first_order_date, g.l AS last_order_date
FROM customers c LEFT JOIN g ON c.customer_id = g.customer_id ORDER BY 1
"""

INACTIVE_CUSTOMERS_SQL = """
SELECT customer_id, customer_name, segment, region_id FROM customers c
WHERE NOT EXISTS (SELECT 1 FROM order_headers h WHERE h.customer_id = c.customer_id) ORDER BY 1
"""

CUSTOMER_CHURN_BY_MONTH_SQL = _COUNTED_SQL + f"""
, a AS (SELECT DISTINCT customer_id, year(order_date) * 12 + month(order_date) - 1 AS idx FROM co),
f AS (SELECT customer_id, min(idx) AS first_idx FROM a GROUP BY 1),
m AS (SELECT unnest(range(min(idx), max(idx) + 1)) AS idx FROM a)
SELECT printf('%04d-%02d', m.idx // 12, m.idx % 12 + 1) AS month,
       (SELECT count(*) FROM f WHERE first_idx <= m.idx)::BIGINT AS customers_to_date,
       (SELECT count(DISTINCT customer_id) FROM a WHERE a.idx BETWEEN m.idx - {ACTIVE_MONTHS - 1} AND m.idx)::BIGINT
           AS active_customers,
       ((SELECT count(*) FROM f WHERE first_idx <= m.idx)
        - (SELECT count(DISTINCT customer_id) FROM a WHERE a.idx BETWEEN m.idx - {ACTIVE_MONTHS - 1} AND m.idx))::BIGINT
           AS lapsed_customers,
       (SELECT count(*) FROM a x WHERE x.idx = m.idx - {ACTIVE_MONTHS}
          AND NOT EXISTS (SELECT 1 FROM a y WHERE y.customer_id = x.customer_id
                          AND y.idx BETWEEN m.idx - {ACTIVE_MONTHS - 1} AND m.idx))::BIGINT AS newly_lapsed,
       (SELECT count(*) FROM a x WHERE x.idx = m.idx
          AND EXISTS (SELECT 1 FROM a y WHERE y.customer_id = x.customer_id AND y.idx < m.idx - {ACTIVE_MONTHS})
          AND NOT EXISTS (SELECT 1 FROM a y WHERE y.customer_id = x.customer_id
                          AND y.idx BETWEEN m.idx - {ACTIVE_MONTHS} AND m.idx - 1))::BIGINT AS returning_customers,
       (SELECT count(*) FROM f WHERE first_idx = m.idx)::BIGINT AS new_customers
FROM m ORDER BY 1
"""

BASKET_SIZE_BY_SEGMENT_SQL = CONFORMED_CTES_SQL + f"""
, s AS (SELECT c.segment, f.month, count(*) AS orders, sum(f.line_count) AS lines, sum(f.units) AS units,
               sum(f.revenue) AS revenue
        FROM facts_c f JOIN customers c ON f.customer_id = c.customer_id GROUP BY 1, 2)
SELECT segment, month, orders::BIGINT AS orders,
       {half_up_sql("lines", "orders", 2)} AS avg_lines,
       {half_up_sql("units", "orders", 2)} AS avg_units,
       {half_up_sql("revenue * 100", "orders", 2, scale_down=100)} AS avg_order_value
FROM s ORDER BY 1 NULLS FIRST, 2 NULLS FIRST
"""
