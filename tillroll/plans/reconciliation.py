"""Why revenue reports differ: what each one counts and leaves out, how far closed months moved, and days that stand out."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.dates import iso_date, month_from_index, month_index, utc_date
from tillroll.functions.money import as_double, cents, share_pct
from tillroll.operators.conform import Conformed, distinct_lines
from tillroll.operators.joins import join_dimension
from tillroll.operators.ordering import sort_small
from tillroll.plans.facts import CONFORMED_CTES_SQL, half_up_sql, order_facts

# Why a line is left out, in the order in which reasons are looked for.
REASONS = ("missing_order", "unknown_customer", "unknown_region", "unknown_product")

# The reasons that make a report leave out lines.
LEFT_OUT = {
    "discount_impact": (),
    "monthly_revenue": ("missing_order",),
    "segment_kpis": ("missing_order", "unknown_customer"),
    "regional_sales": ("missing_order", "unknown_customer", "unknown_region"),
    "category_revenue": ("unknown_product",),
    "region_product_rank": REASONS,
}

SAME_WEEKDAYS = 8
SPREADS = 3


def revenue_reconciliation(t: Conformed) -> DataFrame:
    """Per report and reason: lines and their revenue; 'counted' is what the report shows.

    Lines are summed by order, then by customer, then by region, each time split by the
    reasons found so far. So they are read once for all reports, and a customer with a large
    share of the orders is one row before it meets customers.
    """
    def summed(rows: DataFrame, *keys: str) -> DataFrame:
        return rows.groupBy(*keys).agg(F.sum("line_items").alias("line_items"), F.sum("revenue").alias("revenue"))

    def known(dim: DataFrame, key: str, reason: str, *columns: str) -> DataFrame:
        return dim.where(F.col(key).isNotNull()).select(key, *columns, F.lit(False).alias(reason))

    found = []
    rows = t.order_items.select("order_id", "product_id", F.lit(1).cast("long").alias("line_items"), "revenue")
    for key, dim, reason, brings in (
        ("product_id", t.products, "unknown_product", "order_id"),
        ("order_id", t.orders, "missing_order", "customer_id"),
        ("customer_id", t.customers, "unknown_customer", "region_id"),
        ("region_id", t.regions, "unknown_region", None),
    ):
        columns = () if brings in (None, "order_id") else (brings,)
        joined = join_dimension(rows, known(dim, key, reason, *columns), key, "left").withColumn(reason, F.coalesce(reason, F.lit(True)))
        found.append(reason)
        rows = summed(joined, *([brings] if brings else []), *found)

    def first_reason(reasons: tuple[str, ...]):
        return F.coalesce(*(F.when(F.col(r), F.lit(r)) for r in reasons), F.lit("counted"))

    reports = F.array(*(F.struct(F.lit(name).alias("report_name"), first_reason(reasons).alias("reason")) for name, reasons in LEFT_OUT.items()))
    each = rows.select("line_items", "revenue", F.inline(reports))
    return summed(each, "report_name", "reason").select(
        "report_name", "reason", "line_items", as_double(F.coalesce("revenue", F.lit(0).cast("decimal(38,2)"))).alias("revenue"),
    ).transform(sort_small, "report_name", "reason")


def month_close_restatements(headers: DataFrame, items: DataFrame) -> DataFrame:
    """Each month's revenue and orders when it closed and now.

    A month closes when the next one begins (UTC). Only an order's last version of each month
    in which versions landed can be its state at a close, so versions and lines are first
    reduced to that, map-side; then each version is the state from its own month until the
    next one's.
    """
    landed = month_index(utc_date("loaded_at"))
    versions = headers.groupBy("order_id", landed.alias("since")).agg(F.max_by("order_date", "loaded_at").alias("order_date"))
    following = F.lead("since").over(Window.partitionBy("order_id").orderBy("since"))
    states = versions.select("order_id", "since", following.alias("until"), month_index(iso_date("order_date")).alias("month")).where("month is not null")
    closed = (F.col("since") <= F.col("month")) & (F.col("until").isNull() | (F.col("until") > F.col("month")))
    states = states.select("order_id", "since", "month", closed.alias("at_close"), F.col("until").isNull().alias("is_current")).where("at_close or is_current")

    lines = distinct_lines(items.select("item_id", "order_id", "revenue", "loaded_at"))
    lines = lines.groupBy("order_id", landed.alias("landed")).agg(F.sum(cents("revenue")).alias("revenue"))
    in_time = F.col("at_close") & (F.col("landed") <= F.col("month"))
    by_state = states.join(lines, "order_id").groupBy("order_id", "since", "month").agg(
        F.sum(F.when(in_time, F.col("revenue"))).alias("closed"), F.sum(F.when(F.col("is_current"), F.col("revenue"))).alias("current"),
        F.bool_or(in_time).alias("was_counted"), F.bool_or("is_current").alias("is_counted"))
    nothing = F.lit(0).cast("decimal(38,2)")
    months = by_state.where("was_counted or is_counted").groupBy("month").agg(
        F.coalesce(F.sum("closed"), nothing).alias("closed"), F.coalesce(F.sum("current"), nothing).alias("current"),
        F.count_if("was_counted").alias("closed_orders"), F.count_if("is_counted").alias("current_orders"))
    moved = F.col("current") - F.col("closed")
    return months.select(
        month_from_index(F.col("month")).alias("month"), as_double("closed").alias("closed_revenue"), as_double("current").alias("current_revenue"),
        as_double(moved).alias("restated_revenue"), as_double(share_pct(moved, F.col("closed"))).alias("restated_pct"), "closed_orders", "current_orders",
    ).transform(sort_small, "month")


def daily_revenue_anomalies(t: Conformed) -> DataFrame:
    """Every day's revenue against the same weekday of the eight weeks before.

    A day stands out if it is further from their mean than three times their standard
    deviation. That is decided in whole cents, so no rounding moves a flag.
    """
    daily = order_facts(t).where("order_date is not null").groupBy("order_date").agg(F.sum("revenue").alias("revenue"))
    span = daily.agg(F.min("order_date").alias("first"), F.max("order_date").alias("last")).where("first is not null")
    days = span.select(F.explode(F.sequence("first", "last")).alias("order_date")).join(daily, "order_date", "left")
    days = days.select("order_date", (F.coalesce("revenue", F.lit(0)) * 100).cast("decimal(18,0)").alias("x"))
    # The calendar has no gaps, so the rows before a day within its weekday are 7, 14, ... days back.
    before = Window.partitionBy(F.weekday("order_date")).orderBy("order_date").rowsBetween(-SAME_WEEKDAYS, -1)
    wide = "decimal(38,0)"
    known = days.select(
        "order_date", "x", F.count("x").over(before).alias("n"), F.sum("x").over(before).cast(wide).alias("total"),
        F.sum((F.col("x") * F.col("x")).cast(wide)).over(before).cast(wide).alias("squares"))
    # With n values, (x - mean)^2 > SPREADS^2 * variance, times n^2 * (n - 1).
    n = SAME_WEEKDAYS
    distance = (F.col("x") * n - F.col("total")).cast("decimal(19,0)")
    spread = F.col("squares") * n - (F.col("total").cast("decimal(19,0)") * F.col("total").cast("decimal(19,0)"))
    is_far = (distance * distance).cast(wide) * (n - 1) > spread.cast(wide) * (SPREADS**2 * n)
    whole = F.col("n") == n
    return known.select(
        "order_date", (F.col("x") / 100).cast("double").alias("total_revenue"), F.when(whole, F.col("total").cast("double") / (100 * n)).alias("expected_revenue"),
        F.when(whole, is_far).alias("is_anomaly"),
    ).transform(sort_small, "order_date")


# DuckDB reference statements over the raw tables.
def _reason_sql(reasons: tuple[str, ...]) -> str:
    tests = {"missing_order": "o.order_id IS NULL", "unknown_customer": "c.customer_id IS NULL", "unknown_region": "r.region_id IS NULL", "unknown_product": "p.product_id IS NULL"}
    return "CASE " + " ".join(f"WHEN {tests[r]} THEN '{r}'" for r in reasons) + " ELSE 'counted' END" if reasons else "'counted'"


REVENUE_RECONCILIATION_SQL = " UNION ALL ".join(f"""
SELECT * FROM ({CONFORMED_CTES_SQL}
SELECT '{name}' AS report_name, {_reason_sql(reasons)} AS reason, count(*) AS line_items, coalesce(sum(l.revenue), 0)::DOUBLE AS revenue
FROM lines_c l LEFT JOIN orders_c o ON l.order_id = o.order_id LEFT JOIN customers c ON o.customer_id = c.customer_id
LEFT JOIN regions r ON c.region_id = r.region_id LEFT JOIN products p ON l.product_id = p.product_id GROUP BY ALL)
""" for name, reasons in LEFT_OUT.items())

MONTH_CLOSE_RESTATEMENTS_SQL = f"""
WITH h AS (SELECT DISTINCT order_id, loaded_at, CASE WHEN regexp_full_match(order_date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
                  THEN date_trunc('month', try_strptime(order_date, '%Y-%m-%d')) END AS m FROM order_headers),
l AS (SELECT item_id, any_value(order_id) AS order_id, any_value(revenue)::DECIMAL(18,2) AS revenue, any_value(loaded_at) AS loaded_at FROM order_items GROUP BY item_id),
months AS (SELECT DISTINCT m, (m + INTERVAL 1 MONTH) AS next FROM h WHERE m IS NOT NULL),
at_close AS (
    SELECT months.m, sum(l.revenue) AS revenue, count(DISTINCT s.order_id) AS orders
    FROM months JOIN h s ON s.m = months.m AND s.loaded_at::TIMESTAMP < months.next
    JOIN l ON l.order_id = s.order_id AND l.loaded_at::TIMESTAMP < months.next
    WHERE NOT EXISTS (SELECT 1 FROM h x WHERE x.order_id = s.order_id AND x.loaded_at > s.loaded_at AND x.loaded_at::TIMESTAMP < months.next)
    GROUP BY months.m),
now AS (
    SELECT s.m, sum(l.revenue) AS revenue, count(DISTINCT s.order_id) AS orders
    FROM h s JOIN l ON l.order_id = s.order_id
    WHERE s.m IS NOT NULL AND NOT EXISTS (SELECT 1 FROM h x WHERE x.order_id = s.order_id AND x.loaded_at > s.loaded_at) GROUP BY s.m),
b AS (SELECT coalesce(c.m, n.m) AS m, coalesce(c.revenue, 0) AS closed, coalesce(n.revenue, 0) AS current, coalesce(c.orders, 0) AS closed_orders, coalesce(n.orders, 0) AS current_orders
      FROM at_close c FULL JOIN now n ON c.m = n.m)
SELECT strftime(m, '%Y-%m') AS month, closed::DOUBLE, current::DOUBLE, (current - closed)::DOUBLE,
       {half_up_sql('(current - closed) * 100', 'closed * 100', 1, scale_up=100)}, closed_orders, current_orders
FROM b
"""

DAILY_REVENUE_ANOMALIES_SQL = CONFORMED_CTES_SQL + """
, d AS (SELECT order_date, sum(revenue) AS revenue FROM facts_c WHERE order_date IS NOT NULL GROUP BY order_date),
days AS (SELECT unnest(generate_series(min(order_date), max(order_date), INTERVAL 1 DAY))::DATE AS day FROM d),
f AS (SELECT day, coalesce(revenue, 0)::DOUBLE AS revenue FROM days LEFT JOIN d ON day = order_date)
SELECT a.day, any_value(a.revenue), CASE WHEN count(b.day) = 8 THEN avg(b.revenue) END,
       CASE WHEN count(b.day) = 8 THEN abs(any_value(a.revenue) - avg(b.revenue)) > 3 * stddev_samp(b.revenue) END
FROM f a LEFT JOIN f b ON b.day < a.day AND a.day - b.day <= 56 AND (a.day - b.day) % 7 = 0 GROUP BY a.day
"""
