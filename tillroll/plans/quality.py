"""Data-quality checks on the raw tables: constraints, null profiles, quarantines, orphans.

All checks are aggregations or anti joins against *distinct* key sets, so a key
repeated many times is combined map-side before any shuffle.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.dates import iso_date
from tillroll.operators.conform import latest_versions
from tillroll.operators.joins import join_dimension
from tillroll.operators.ordering import sort_small
from tillroll.sources.schemas import RAW_SCHEMAS
from tillroll.sources.tables import RawTables

PRIMARY_KEYS = [
    ("regions", "region_id"),
    ("customers", "customer_id"),
    ("products", "product_id"),
    ("order_headers", "order_id"),
    ("order_items", "item_id"),
]

REQUIRED_COLUMNS = [
    ("regions", "region_name"),
    ("customers", "customer_name"),
    ("products", "product_name"),
    ("products", "category"),
    ("products", "sub_category"),
    ("products", "unit_price"),
    ("order_headers", "order_date"),
    ("order_headers", "ship_date"),
    ("order_items", "quantity"),
    ("order_items", "revenue"),
]

# (child table, child column, parent table, parent column)
FOREIGN_KEYS = [
    ("customers", "region_id", "regions", "region_id"),
    ("order_headers", "customer_id", "customers", "customer_id"),
    ("order_items", "order_id", "order_headers", "order_id"),
    ("order_items", "product_id", "products", "product_id"),
]

def _key_family(tables: dict, table: str, key: str, positions: dict) -> DataFrame:
    """One row of counts for a table keyed by ``key`` and the foreign keys pointing at it.

    The table's own rows (with NULL flags of its required columns) and the non-NULL
    foreign-key values of its children are stacked and aggregated once per key value,
    combining map-side, so a key repeated on a large share of rows collapses before the
    shuffle. A second, global aggregation turns the per-key counts into the table's rule
    counts: rows, distinct non-NULL keys, NULLs per required column and, per child, the
    rows whose key has no parent row. ``positions`` gives each rule's place in the result.
    """
    required = [c for t, c in REQUIRED_COLUMNS if t == table]
    children = [(ct, cc) for ct, cc, pt, pc in FOREIGN_KEYS if pt == table and pc == key]
    key_type = tables[table].schema[key].dataType
    parts = [
        tables[table].select(
            F.col(key).alias("_key"),
            F.lit(1).alias("_own"),
            *[F.col(c).isNull().cast("int").alias(f"_null_{c}") for c in required],
            *[F.lit(0).alias(f"_child_{i}") for i in range(len(children))],
        )
    ]
    for i, (child, column) in enumerate(children):
        parts.append(
            tables[child].where(F.col(column).isNotNull()).select(
                F.col(column).cast(key_type).alias("_key"),
                F.lit(0).alias("_own"),
                *[F.lit(0).alias(f"_null_{c}") for c in required],
                *[F.lit(1 if j == i else 0).alias(f"_child_{j}") for j in range(len(children))],
            )
        )
    counted = [c for c in parts[0].columns if c != "_key"]
    per_key = reduce(DataFrame.unionByName, parts).groupBy("_key").agg(*[F.sum(c).alias(c) for c in counted])
    has_parent = F.col("_own") > 0
    rules = [(table, key, "primary_key", F.sum("_own") - F.count_if(F.col("_key").isNotNull() & has_parent))]
    rules += [(table, c, "not_null", F.sum(f"_null_{c}")) for c in required]
    rules += [
        (child, column, "foreign_key", F.sum(F.when(~has_parent, F.col(f"_child_{i}"))))
        for i, (child, column) in enumerate(children)
    ]
    totals = per_key.agg(*[rule[3].alias(f"_r{i}") for i, rule in enumerate(rules)])
    checked = F.array(
        *[
            F.struct(
                F.lit(t).alias("table_name"),
                F.lit(c).alias("column_name"),
                F.lit(r).alias("rule"),
                F.coalesce(F.col(f"_r{i}"), F.lit(0)).cast("long").alias("violations"),
                F.lit(positions[(t, c, r)]).alias("_pos"),
            )
            for i, (t, c, r, _) in enumerate(rules)
        ]
    )
    return totals.select(F.explode(checked).alias("r")).select("r.*")


def constraint_violations(raw: RawTables) -> DataFrame:
    """Violations of the 5 primary keys, 10 required columns and 4 foreign keys (19 rows).

    Primary key: rows minus distinct non-NULL keys. Required: NULL rows. Foreign key:
    rows whose non-NULL value has no parent (a NULL foreign key is legal). Each table is
    checked together with the foreign keys that point at it, in one aggregation keyed by
    its primary key; every raw table is read once per key it is grouped by.
    """
    tables = dict(raw.items())
    order = [(t, c, "primary_key") for t, c in PRIMARY_KEYS]
    order += [(t, c, "not_null") for t, c in REQUIRED_COLUMNS]
    order += [(t, c, "foreign_key") for t, c, _, _ in FOREIGN_KEYS]
    positions = {rule: i for i, rule in enumerate(order)}
    rows = reduce(DataFrame.unionByName, [_key_family(tables, t, k, positions) for t, k in PRIMARY_KEYS])
    return rows.transform(sort_small, "_pos").drop("_pos")


def column_null_profile(raw: RawTables) -> DataFrame:
    """Rows, NULLs and exact distinct non-NULL values for every column of every raw table.

    Each column is grouped on its own, so that a task holds the values of one column at a
    time and not those of the whole table.
    """
    def profile(table: str, values: DataFrame) -> DataFrame:
        column = values.columns[0]
        counted = values.groupBy(F.col(column).alias("value")).agg(F.count(F.lit(1)).alias("n"))
        return counted.agg(
            F.coalesce(F.sum("n"), F.lit(0)).alias("row_count"),
            F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("n"))), F.lit(0)).alias("null_count"),
            F.count("value").alias("distinct_count"),
        ).select(F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), "row_count", "null_count", "distinct_count")

    return reduce(DataFrame.unionByName, [profile(table, df.select(c)) for table, df in raw.items() for c in df.columns])


def _reasons(rules: list[tuple[str, F.Column]]) -> F.Column:
    return F.filter(F.array(*[F.when(cond, F.lit(name)) for name, cond in rules]), lambda r: r.isNotNull())


def order_checks(raw_headers: DataFrame, customers: DataFrame) -> DataFrame:
    """Current orders (raw text columns) with an array of failed rule names."""
    current = latest_versions(raw_headers)
    known = customers.select("customer_id", F.lit(True).alias("_known")).distinct()
    j = current.join(known, "customer_id", "left")
    od, sd = iso_date("order_date"), iso_date("ship_date")
    rules = [
        ("missing_customer", F.col("customer_id").isNull()),
        ("unknown_customer", F.col("customer_id").isNotNull() & F.col("_known").isNull()),
        ("bad_order_date", od.isNull()),
        ("bad_ship_date", F.col("ship_date").isNotNull() & sd.isNull()),
        ("ship_before_order", od.isNotNull() & sd.isNotNull() & (sd < od)),
        ("missing_status", F.col("status").isNull()),
    ]
    return j.withColumn("reasons", _reasons(rules)).drop("_known")


def line_checks(raw_items: DataFrame, raw_headers: DataFrame | None, products: DataFrame) -> DataFrame:
    """Order lines (one per item_id) with an array of failed rule names.

    ``raw_headers`` may be None when order arrival is not checked (streaming lines).
    """
    lines = raw_items.dropDuplicates(["item_id"])
    known_products = products.select("product_id", F.lit(True).alias("_product")).distinct()
    j = join_dimension(lines, known_products, "product_id", "left")
    rules = []
    if raw_headers is not None:
        known_orders = raw_headers.select("order_id", F.lit(True).alias("_order")).distinct()
        j = j.join(known_orders, "order_id", "left")
        rules.append(("unknown_order", F.col("_order").isNull()))
    d = F.col("discount")
    rules += [
        ("missing_product", F.col("product_id").isNull()),
        ("unknown_product", F.col("product_id").isNotNull() & F.col("_product").isNull()),
        ("bad_quantity", F.col("quantity") <= 0),
        ("bad_discount", d.isNull() | (d < 0) | (d > 1)),
        ("missing_revenue", F.col("revenue").isNull()),
    ]
    checked = j.withColumn("reasons", _reasons(rules))
    return checked.drop(*[c for c in ("_order", "_product") if c in checked.columns])


def split_checked(checked: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """(clean rows, one quarantine row per (key, reason)) from a checked frame."""
    clean = checked.where(F.size("reasons") == 0).drop("reasons")
    quarantine = checked.select(key, F.explode("reasons").alias("reason"))
    return clean, quarantine


def orphan_order_lines(raw_items: DataFrame, raw_headers: DataFrame) -> DataFrame:
    """Lines (one per item_id) whose order_id matches no order header row of any version."""
    lines = raw_items.dropDuplicates(["item_id"])
    orders = raw_headers.select("order_id").distinct()
    return lines.join(orders, "order_id", "left_anti").select("item_id", "order_id", "product_id", "revenue")


def orders_without_lines(raw_headers: DataFrame, raw_items: DataFrame) -> DataFrame:
    """Current orders (latest version, text as stored) whose order_id appears on no order line."""
    current = latest_versions(raw_headers)
    with_lines = raw_items.select("order_id").distinct()
    return current.join(with_lines, "order_id", "left_anti").select(
        "order_id", "customer_id", "order_date", "status"
    )


# DuckDB reference statements over the raw tables.
CONSTRAINT_VIOLATIONS_SQL = " UNION ALL ".join(
    [
        f"SELECT '{t}' AS table_name, '{c}' AS column_name, 'primary_key' AS rule, "
        f"(count(*) - count(DISTINCT {c}))::BIGINT AS violations FROM {t}"
        for t, c in PRIMARY_KEYS
    ]
    + [
        f"SELECT '{t}', '{c}', 'not_null', count(*) FILTER (WHERE {c} IS NULL)::BIGINT FROM {t}"
        for t, c in REQUIRED_COLUMNS
    ]
    + [
        f"SELECT '{ct}', '{cc}', 'foreign_key', count(*)::BIGINT FROM {ct} x WHERE x.{cc} IS NOT NULL "
        f"AND NOT EXISTS (SELECT 1 FROM {pt} p WHERE p.{pc} = x.{cc})"
        for ct, cc, pt, pc in FOREIGN_KEYS
    ]
)

_CURRENT_HEADERS_SQL = """
WITH cur AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY loaded_at DESC) AS rn
                            FROM order_headers) WHERE rn = 1),
ln AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY item_id) AS rn FROM order_items) WHERE rn = 1)
"""

_ISO = "CASE WHEN regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN try_strptime({c}, '%Y-%m-%d')::DATE END"

QUARANTINE_ORDERS_SQL = _CURRENT_HEADERS_SQL + f"""
, d AS (SELECT order_id, customer_id, status, ship_date,
               {_ISO.format(c="order_date")} AS od, {_ISO.format(c="ship_date")} AS sd,
               EXISTS (SELECT 1 FROM customers c WHERE c.customer_id = cur.customer_id) AS known FROM cur)
SELECT order_id, reason FROM (
  SELECT order_id, 'missing_customer' AS reason FROM d WHERE customer_id IS NULL
  UNION ALL SELECT order_id, 'unknown_customer' FROM d WHERE customer_id IS NOT NULL AND NOT known
  UNION ALL SELECT order_id, 'bad_order_date' FROM d WHERE od IS NULL
  UNION ALL SELECT order_id, 'bad_ship_date' FROM d WHERE ship_date IS NOT NULL AND sd IS NULL
  UNION ALL SELECT order_id, 'ship_before_order' FROM d WHERE sd < od
  UNION ALL SELECT order_id, 'missing_status' FROM d WHERE status IS NULL) ORDER BY 1, 2
"""

QUARANTINE_ORDER_LINES_SQL = _CURRENT_HEADERS_SQL + """
, d AS (SELECT item_id, product_id, quantity, discount, revenue,
               EXISTS (SELECT 1 FROM order_headers h WHERE h.order_id = ln.order_id) AS known_order,
               EXISTS (SELECT 1 FROM products p WHERE p.product_id = ln.product_id) AS known_product FROM ln)
SELECT item_id, reason FROM (
  SELECT item_id, 'unknown_order' AS reason FROM d WHERE NOT known_order
  UNION ALL SELECT item_id, 'missing_product' FROM d WHERE product_id IS NULL
  UNION ALL SELECT item_id, 'unknown_product' FROM d WHERE product_id IS NOT NULL AND NOT known_product
  UNION ALL SELECT item_id, 'bad_quantity' FROM d WHERE quantity <= 0
  UNION ALL SELECT item_id, 'bad_discount' FROM d WHERE discount IS NULL OR discount < 0 OR discount > 1
  UNION ALL SELECT item_id, 'missing_revenue' FROM d WHERE revenue IS NULL) ORDER BY 1, 2
"""

ORPHAN_ORDER_LINES_SQL = _CURRENT_HEADERS_SQL + """
SELECT item_id, order_id, product_id, revenue FROM ln
WHERE NOT EXISTS (SELECT 1 FROM order_headers h WHERE h.order_id = ln.order_id) ORDER BY 1
"""

ORDERS_WITHOUT_LINES_SQL = _CURRENT_HEADERS_SQL + """
SELECT order_id, customer_id, order_date, status FROM cur
WHERE NOT EXISTS (SELECT 1 FROM order_items i WHERE i.order_id = cur.order_id) ORDER BY 1
"""

STREAMED_LINE_QUARANTINE_SQL = _CURRENT_HEADERS_SQL + """
, d AS (SELECT item_id, product_id, quantity, discount, revenue,
               EXISTS (SELECT 1 FROM products p WHERE p.product_id = ln.product_id) AS known_product FROM ln)
SELECT item_id, reason FROM (
  SELECT item_id, 'missing_product' AS reason FROM d WHERE product_id IS NULL
  UNION ALL SELECT item_id, 'unknown_product' FROM d WHERE product_id IS NOT NULL AND NOT known_product
  UNION ALL SELECT item_id, 'bad_quantity' FROM d WHERE quantity <= 0
  UNION ALL SELECT item_id, 'bad_discount' FROM d WHERE discount IS NULL OR discount < 0 OR discount > 1
  UNION ALL SELECT item_id, 'missing_revenue' FROM d WHERE revenue IS NULL) ORDER BY 1, 2
"""

COLUMN_NULL_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{table}' AS table_name, '{column.name}' AS column_name, count(*)::BIGINT AS row_count, "
    f"count(*) FILTER (WHERE {column.name} IS NULL)::BIGINT AS null_count, "
    f"count(DISTINCT {column.name})::BIGINT AS distinct_count FROM {table}"
    for table in ("regions", "customers", "products", "order_headers", "order_items")
    for column in RAW_SCHEMAS[table].fields
)
