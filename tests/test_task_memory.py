"""Plans whose tasks must not hold several large hash tables at once."""

from __future__ import annotations

from tests.fixture_tables import raw_tables
from tillroll.operators.conform import conform
from tillroll.plans import quality, returns


def optimized(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_columns_are_profiled_one_at_a_time(spark):
    profile = quality.column_null_profile(raw_tables(spark, customers=[(1, "A", None, None, "x"), (1, "a", None, 2, "x")], regions=[]))
    assert "Expand" not in optimized(profile)
    found = {(r.table_name, r.column_name): (r.row_count, r.null_count, r.distinct_count) for r in profile.collect()}
    assert len(found) == 25
    assert found["customers", "customer_id"] == (2, 0, 1) and found["customers", "customer_name"] == (2, 0, 2)
    assert found["customers", "email"] == (2, 2, 0) and found["customers", "region_id"] == (2, 1, 1)
    assert found["regions", "region_id"] == (0, 0, 0)


def test_lines_are_summed_per_order_and_product_before_they_meet_orders(spark):
    plan = optimized(returns.product_return_rates(conform(raw_tables(spark))))
    joins = [line for line in plan.splitlines() if "Join Inner" in line and "order_id" in line]
    groupings = [line for line in plan.splitlines() if "Aggregate [order_id" in line and "product_id" in line.split("]")[0]]
    assert len(joins) == len(groupings) == 1
    assert plan.index(joins[0]) < plan.index(groupings[0])
