"""Keeping the wide sales table current.

The table is laid out by ranges of order_id. Order lines and order headers are read as a
stream, only to learn which orders have news; the ranges of those orders are then built anew
from the raw tables. So what was delivered in which order, or twice, makes no difference, and
a range equals what a full rebuild gives. Customers, regions and products carry no load times:
they are compared with the copy that the last run kept, and ranges that hold a changed
customer or product are built anew as well.

A batch that is run again after a failure builds the same ranges again.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators.conform import conform
from tillroll.plans.mart import placed_customers, priced_products, sales_mart
from tillroll.sources.table_log import TableLog, fitting_width, in_ranges, key_range
from tillroll.sources.tables import read_raw_tables
from tillroll.streaming.sources import read_stream

#: Order lines that a range should have when the table is first written.
LINES_IN_RANGE = 8_000_000


class SalesMart:
    """The wide sales table in ``target``, fed from the raw tables in ``folder``.

    ``source`` names the raw tables; a table that was fed from others is built anew.
    """

    def __init__(self, spark: SparkSession, folder: str, target: str, source: str, lines_in_range: int = LINES_IN_RANGE) -> None:
        self.spark, self.folder, self.source, self.lines_in_range = spark, folder, source, lines_in_range
        self.log = TableLog(spark, target)
        self.kept = {"customer_id": TableLog(spark, f"{target}/_customers"), "product_id": TableLog(spark, f"{target}/_products")}

    def _own(self):
        """The newest version, unless other raw tables fed it."""
        newest = self.log.newest()
        return newest if newest and newest.notes.get("source") == self.source else None

    def build(self, ranges: set[str] | None = None) -> None:
        """Build some ranges anew, or the whole table."""
        raw, current = read_raw_tables(self.spark, self.folder), self._own()
        width = current.width if current else fitting_width(raw.order_items, "order_id", self.lines_in_range) or 1
        if current and ranges is not None:
            raw = replace(raw, order_headers=raw.order_headers.where(in_ranges("order_id", width, ranges)),
                          order_items=raw.order_items.where(in_ranges("order_id", width, ranges)))
        rows = sales_mart(conform(raw))
        parts = self.log.write_ranges(rows, "order_id", width)
        kept = {name: part for name, part in current.parts.items() if name not in ranges} if current and ranges is not None else {}
        self.log.add(self.log.newest(), rows.schema, {**kept, **parts}, width, {"source": self.source})

    def add_news(self, news: DataFrame) -> None:
        """Build the ranges of the orders in ``news`` (order_id) anew."""
        current = self._own()
        # No more ranges than the table has, however many orders have news.
        ranges = {row[0] for row in news.select(key_range("order_id", current.width)).distinct().collect()} if current else None
        if ranges != set():
            self.build(ranges)

    def follow_dimensions(self) -> None:
        """Build the ranges anew that hold a customer or product whose row has changed."""
        raw = read_raw_tables(self.spark, self.folder)
        now = {"customer_id": placed_customers(raw), "product_id": priced_products(raw)}
        ranges, current = set(), self._own()
        for key, log in self.kept.items():
            before = log.newest()
            if before and before.notes.get("source") == self.source:
                old = log.read(before)
                changed = old.exceptAll(now[key]).union(now[key].exceptAll(old)).select(key).distinct()
                held = self.log.read(current).select("order_id", key).join(changed, key, "left_semi")
                ranges |= {row[0] for row in held.select(key_range("order_id", current.width)).distinct().collect()}
        if ranges:
            self.build(ranges)
        for key, log in self.kept.items():
            log.write(now[key], {"source": self.source})

    def bring_up_to_date(self, checkpoint: str) -> DataFrame:
        """Take in everything that landed since the last run and return the table."""
        orders = [read_stream(self.spark, self.folder, name).select("order_id") for name in ("order_items", "order_headers")]
        query = orders[0].union(orders[1]).writeStream.foreachBatch(lambda batch, _: self.add_news(batch))
        query.option("checkpointLocation", checkpoint).trigger(availableNow=True).start().awaitTermination()
        if self._own() is None:
            self.build()
        self.follow_dimensions()
        return self.log.read()
