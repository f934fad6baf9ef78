"""Order history: status transitions between versions and point-in-time counts.

Month-end snapshots are computed from version intervals, not by copying the table
once per month: an order's last version of each landing month is current from that
month until the month its successor landed, so it contributes a +1 and a -1 event and
a running sum over months gives every snapshot. The work is linear in the number of
versions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.dates import month_from_index, month_index, utc_date
from tillroll.operators.ordering import sort_small


def distinct_versions(raw_headers: DataFrame) -> DataFrame:
    """One row per (order_id, loaded_at); rows sharing both are identical copies."""
    return raw_headers.dropDuplicates(["order_id", "loaded_at"])


# Widths, as powers of two of microseconds, of the loaded_at ranges that split one
# order's versions: runs of about a second inside blocks of about twelve days.
RUN_BITS = 20
BLOCK_BITS = 40


def order_status_changes(raw_headers: DataFrame, run_bits: int = RUN_BITS, block_bits: int = BLOCK_BITS) -> DataFrame:
    """Versions after an order's first whose status differs from the previous version's (NULL-aware).

    Distinct versions are ordered by loaded_at. An order's versions are split into runs
    (loaded_at microseconds >> ``run_bits``) inside blocks (>> ``block_bits``): the
    previous status is found inside the run, and a run's first version takes the last
    status of the block's previous run, or of the order's previous block. A version
    without a loaded_at sorts first in a run of its own. Distinct versions of one order
    have distinct loaded_at values, so a run holds at most 2**run_bits of them and a
    block at most 2**(block_bits - run_bits) runs; the per-order window holds one row
    per block. No order, however many versions it has, becomes one long window.
    """
    micros = F.unix_micros("loaded_at")
    lowest = F.lit(-(2**63)).cast("long")
    v = distinct_versions(raw_headers).select(
        "order_id",
        "loaded_at",
        "status",
        F.coalesce(F.shiftright(micros, run_bits), lowest).alias("run"),
        F.coalesce(F.shiftright(micros, block_bits), lowest).alias("block"),
    )
    # A previous version is carried as struct(status), so a missing one (NULL struct)
    # differs from one whose status is NULL.
    within = v.select(
        "order_id", "run", "block", "loaded_at", "status",
        F.lag(F.struct("status")).over(Window.partitionBy("order_id", "run").orderBy("loaded_at")).alias("prev"),
    )
    runs = within.groupBy("order_id", "run").agg(
        F.max("block").alias("block"), F.max(F.struct("loaded_at", "status")).alias("last")
    )
    runs = runs.select(
        "order_id", "run", "block", "last",
        F.lag(F.struct("last.status")).over(Window.partitionBy("order_id", "block").orderBy("run")).alias("prev_run"),
    )
    blocks = runs.groupBy("order_id", "block").agg(F.max("last").alias("last"))
    blocks = blocks.select(
        "order_id", "block",
        F.lag(F.struct("last.status")).over(Window.partitionBy("order_id").orderBy("block")).alias("prev_block"),
    )
    r, b = runs.alias("r"), blocks.alias("b")
    run_prev = r.join(
        b, F.col("r.order_id").eqNullSafe(F.col("b.order_id")) & (F.col("r.block") == F.col("b.block")), "inner"
    ).select(
        F.col("r.order_id").alias("order_id"), F.col("r.run").alias("run"),
        F.coalesce("r.prev_run", "b.prev_block").alias("prev_first"),
    )
    w, p = within.alias("w"), run_prev.alias("p")
    j = w.join(p, F.col("w.order_id").eqNullSafe(F.col("p.order_id")) & (F.col("w.run") == F.col("p.run")), "inner")
    prev = F.coalesce(F.col("w.prev"), F.col("p.prev_first"))
    return j.where(prev.isNotNull() & ~F.col("w.status").eqNullSafe(prev.getField("status"))).select(
        F.col("w.order_id").alias("order_id"),
        prev.getField("status").alias("from_status"),
        F.col("w.status").alias("to_status"),
        F.col("w.loaded_at").alias("changed_at"),
    )


# Stays are counted in ranges of about a minute before single lengths are compared.
LENGTH_BITS = 26


def order_status_dwell_times(raw_headers: DataFrame) -> DataFrame:
    """Per status, the stays that ended and their median and 90th percentile length in hours.

    A stay lasts from the version that brings a status to the next one with another
    status; an order's last stay is open and doesn't count. Percentiles are exact and
    interpolated between neighbours: counts per range of lengths show which ranges hold
    the wanted ranks, and only the lengths in those are put in order.
    """
    changes = order_status_changes(raw_headers)
    first = raw_headers.groupBy("order_id").agg(F.min("loaded_at").alias("first_at"))
    before = F.lag("changed_at").over(Window.partitionBy("order_id").orderBy("changed_at"))
    stays = changes.withColumn("before", before).join(first, "order_id").select(
        F.col("from_status").alias("status"),
        (F.unix_micros("changed_at") - F.unix_micros(F.coalesce("before", "first_at"))).alias("length"),
    )
    lengths = stays.groupBy("status", "length").agg(F.count(F.lit(1)).alias("n")).withColumn("span", F.shiftright("length", LENGTH_BITS))

    def below(order: str, *group: str):
        """Rows of the group that come before this one's."""
        return F.sum("n").over(Window.partitionBy(*group).orderBy(order)) - F.col("n")

    def holds(rank, start):
        return (rank >= start) & (rank < start + F.col("n"))

    last = F.sum("n").over(Window.partitionBy("status")) - 1
    spans = lengths.groupBy("status", "span").agg(F.sum("n").alias("n")).select("status", "span", "n", below("span", "status").alias("start"), last.alias("last"))
    ranks = [f(F.col("last") * percent / 100).cast("long") for percent in (50, 90) for f in (F.floor, F.ceil)]
    wanted = spans.withColumn("ranks", F.array(*ranks)).where(F.exists("ranks", lambda r: holds(r, F.col("start"))))
    w, v = wanted.select("status", "span", "start", "last", "ranks").alias("w"), lengths.alias("v")
    inside = v.join(w, F.col("v.status").eqNullSafe(F.col("w.status")) & (F.col("v.span") == F.col("w.span"))).select(
        "v.status", "v.span", "length", "n", "start", "last", "ranks")
    placed = inside.withColumn("at", F.col("start") + below("length", "status", "span"))
    found = placed.groupBy("status").agg(
        F.max("last").alias("last"),
        *[F.max(F.when(holds(F.col("ranks")[i], F.col("at")), F.col("length"))).alias(f"length_{i}") for i in range(4)],
    )

    def hours(percent: int, low: str, high: str):
        part = F.pmod(F.col("last") * percent, F.lit(100)) / 100
        return (F.col(low) + part * (F.col(high) - F.col(low))) / 3.6e9

    return found.select(
        "status",
        (F.col("last") + 1).alias("stays"),
        hours(50, "length_0", "length_1").alias("median_hours"),
        hours(90, "length_2", "length_3").alias("p90_hours"),
    )


def orders_as_of_month_end(raw_headers: DataFrame, first_month: str = "2024-01", last_month: str = "2025-12") -> DataFrame:
    """Known orders per status at each month end from ``first_month`` to ``last_month`` (UTC).

    An order is known at a month end once a version has landed by then, and counts
    under the status of its latest such version.
    """
    lo = int(first_month[:4]) * 12 + int(first_month[5:7]) - 1
    hi = int(last_month[:4]) * 12 + int(last_month[5:7]) - 1
    # Only an order's last version landed by a month end counts then, so versions are
    # first reduced to the last one per (order, landing month), with months before the
    # range folded into its first month and months after it into one stop month. This
    # combines map-side, and each order's window then holds at most hi - lo + 2 rows
    # however many versions it has.
    landed = F.least(F.greatest(month_index(utc_date("loaded_at")), F.lit(lo)), F.lit(hi + 1))
    last = raw_headers.where(F.col("loaded_at").isNotNull()).groupBy("order_id", landed.alias("landed")).agg(
        F.max(F.struct("loaded_at", "status")).alias("v")
    )
    nxt = F.lead("landed").over(Window.partitionBy("order_id").orderBy("landed"))
    spans = last.select(F.col("v.status").alias("status"), F.col("landed").alias("start"), nxt.alias("stop"))
    spans = spans.select(
        "status",
        F.greatest(F.col("start"), F.lit(lo)).alias("start"),
        F.least(F.coalesce(F.col("stop"), F.lit(hi + 1)), F.lit(hi + 1)).alias("stop"),
    ).where(F.col("start") < F.col("stop"))
    events = spans.select("status", F.col("start").alias("idx"), F.lit(1).alias("delta")).unionByName(
        spans.where(F.col("stop") <= hi).select("status", F.col("stop").alias("idx"), F.lit(-1).alias("delta"))
    )
    deltas = events.groupBy("status", "idx").agg(F.sum("delta").alias("delta"))
    grid = deltas.select("status").distinct().select("status", F.explode(F.sequence(F.lit(lo), F.lit(hi))).alias("idx"))
    running = F.sum(F.coalesce("delta", F.lit(0))).over(
        Window.partitionBy("status").orderBy("idx").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    g, d = grid.alias("g"), deltas.alias("d")
    joined = g.join(d, F.col("g.status").eqNullSafe(F.col("d.status")) & (F.col("g.idx") == F.col("d.idx")), "left")
    snap = joined.select(F.col("g.status").alias("status"), F.col("g.idx").alias("idx"), "delta").select(
        "status", "idx", running.alias("orders")
    )
    return snap.where(F.col("orders") > 0).select(
        month_from_index(F.col("idx")).alias("month"), "status", F.col("orders").cast("long").alias("orders")
    ).transform(sort_small, "month", F.asc_nulls_first("status"))


# DuckDB reference statements over the raw tables.
ORDER_STATUS_CHANGES_SQL = """
WITH v AS (SELECT DISTINCT order_id, loaded_at, status FROM order_headers),
s AS (SELECT *, lag(status) OVER w AS from_status, row_number() OVER w AS seq FROM v
      WINDOW w AS (PARTITION BY order_id ORDER BY loaded_at))
SELECT order_id, from_status, status AS to_status, loaded_at AS changed_at
FROM s WHERE seq > 1 AND status IS DISTINCT FROM from_status ORDER BY 1, 4
"""

ORDER_STATUS_DWELL_TIMES_SQL = """
WITH v AS (SELECT DISTINCT order_id, loaded_at, status FROM order_headers),
s AS (SELECT *, lag(status) OVER w AS old, row_number() OVER w AS seq FROM v WINDOW w AS (PARTITION BY order_id ORDER BY loaded_at)),
b AS (SELECT order_id, status, loaded_at, lead(loaded_at) OVER (PARTITION BY order_id ORDER BY loaded_at) AS until
      FROM s WHERE seq = 1 OR status IS DISTINCT FROM old),
h AS (SELECT status, (epoch_us(until) - epoch_us(loaded_at)) / 3.6e9 AS hours FROM b WHERE until IS NOT NULL)
SELECT status, count(*)::BIGINT AS stays, quantile_cont(hours, 0.5) AS median_hours, quantile_cont(hours, 0.9) AS p90_hours FROM h GROUP BY 1
"""

ORDERS_AS_OF_MONTH_END_SQL = """
WITH m AS (SELECT strftime(d, '%Y-%m') AS month, (d + INTERVAL 1 MONTH - INTERVAL 1 MICROSECOND) AS as_of
           FROM range(TIMESTAMP '2024-01-01', TIMESTAMP '2026-01-01', INTERVAL 1 MONTH) t(d)),
v AS (SELECT DISTINCT order_id, loaded_at, status FROM order_headers),
k AS (SELECT m.month, v.order_id, arg_max_null(v.status, v.loaded_at) AS status
      FROM m JOIN v ON timezone('UTC', v.loaded_at) <= m.as_of GROUP BY 1, 2)
SELECT month, status, count(*)::BIGINT AS orders FROM k GROUP BY 1, 2 ORDER BY 1, 2 NULLS FIRST
"""
