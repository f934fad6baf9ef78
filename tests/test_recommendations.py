"""Recommended products: the rules that hold for any model, and taste groups that it must find."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest

from tests.fixture_tables import LOADED, raw_tables
from tillroll.operators.conform import conform
from tillroll.plans.recommendations import product_groups, product_recommendations


def shop(spark, baskets: dict[int, set[int]], n_products: int):
    """A made-up shop in which each customer bought the given products, one order for each."""
    bought = [(c, p) for c, basket in baskets.items() for p in sorted(basket)]
    return conform(raw_tables(
        spark, customers=[(c, f"C{c}", None, 1, "Consumer") for c in baskets],
        products=[(p, f"P{p}", "Furniture", "Chairs", 1.0) for p in range(1, n_products + 1)],
        order_headers=[(i, c, "2024-01-01", None, "Completed", LOADED) for i, (c, _) in enumerate(bought)],
        order_items=[(i, i, p, 1, 0.0, 1.0, LOADED) for i, (_, p) in enumerate(bought)] + [(10**6, 0, 999, 1, 0.0, 1.0, LOADED)]))


def recommended(spark, t) -> dict[int, list[int]]:
    found = defaultdict(list)
    for customer, position, product in sorted(tuple(r) for r in product_recommendations(spark, t).collect()):
        found[customer].append(product)
        assert position == len(found[customer])
    return found


@pytest.fixture(scope="module")
def groups():
    """Customers 0 to 59 buy among products 1 to 15, 100 to 159 among 16 to 40; 200 buys nothing, 201 everything."""
    draw = random.Random(5)
    baskets = {c: set(draw.sample(range(1, 16), 6)) for c in range(60)} | {c: set(draw.sample(range(16, 41), draw.randint(1, 20))) for c in range(100, 160)}
    return baskets | {200: set()}


def test_own_group_comes_first_and_nothing_is_offered_twice(spark, groups):
    found = recommended(spark, shop(spark, groups, 45))
    buyers = defaultdict(int)
    for basket in groups.values():
        for p in basket:
            buyers[p] += 1
    assert found[200] == sorted(range(1, 46), key=lambda p: (-buyers[p], p))[:10]
    for customer, basket in groups.items():
        own = set(range(1, 16)) if customer < 100 else set(range(16, 41)) if customer < 200 else set()
        offered = found[customer]
        assert len(offered) == len(set(offered)) == 10 and not basket & set(offered)
        inside = [p in own for p in offered]
        assert sum(inside) == min(10, len(own - basket)) and inside == sorted(inside, reverse=True)


def test_fewer_rows_only_when_fewer_products_are_left(spark):
    found = recommended(spark, shop(spark, {1: {1, 2, 3, 4}, 2: {1, 2}, 3: set()}, 4))
    assert found == {2: [3, 4], 3: [1, 2, 3, 4]}


def test_tastes_within_one_group_are_told_apart(spark):
    """Two tastes share one product that all customers buy; held-out purchases of the own taste rank before the other taste."""
    draw = random.Random(3)
    tastes = [list(range(2, 32)), list(range(32, 62))]
    baskets = {c: {1, *draw.sample(tastes[c % 2], 12)} for c in range(200)}
    found = recommended(spark, shop(spark, baskets, 61))
    right = [p in tastes[c % 2] for c, offered in found.items() for p in offered]
    assert sum(right) / len(right) > 0.95


def test_long_chains_are_one_group(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(1, 40)] + [(50, 50), (60, 61)], "anchor bigint, product_id bigint")
    assert dict(product_groups(spark, links).collect()) == {**{i: 1 for i in range(1, 41)}, 50: 50, 60: 60, 61: 60}
