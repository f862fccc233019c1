"""Queries over sales lines shuffle them no more often than their result needs. All rows are made up."""

from __future__ import annotations

import datetime as dt
import random
import re

import pytest
from pyspark.sql import functions as F

from layercake.plans import audits, gold, marketing, orders
from tests.plans import plan_text


@pytest.fixture
def plain(spark):
    """A session that neither broadcasts a join side nor changes plans while they run."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "4")
    return session


def test_whole_order_lines_are_shuffled_once(plain):
    day, other = dt.date(2024, 5, 1), dt.date(2024, 5, 2)
    # (order, customer, date) -> (customer, date) after the repair; customers 1 to 3 are known.
    lines = {
        ("A", 1, day): (1, day), ("a ", None, None): (1, day), ("A", 99, day): (1, day),
        ("B", 1, day): (1, day), ("B", 2, other): (2, other), ("B", 98, None): (98, None),
        ("C", 97, None): (97, None), ("C", None, None): (None, None), ("C", 96, day): (96, day),
        (" ", 3, day): (3, day), (" ", None, None): (None, None), (None, None, None): (None, None), (None, 3, day): (3, day),
        ("D", 3, None): (3, None), ("D", 95, None): (3, None),
    }
    lines[("C", 97, None)], lines[("C", None, None)] = (97, day), (None, day)
    rows = [(o, "P", c, d, day, day, i, 1, i) for i, (o, c, d) in enumerate(lines)]
    sales = plain.createDataFrame(rows, "sls_ord_num string, sls_prd_key string, sls_cust_id bigint, sls_order_dt date, sls_ship_dt date, sls_due_dt date, sls_sales int, sls_quantity int, sls_price int")
    found = orders.repair_order_lines(sales, plain.createDataFrame([(1,), (2,), (3,), (3,), (None,)], "cst_id int"))
    got = {r.price: (r.customer_id, r.order_date, r.customer_repaired, r.date_repaired) for r in found.collect()}
    assert got == {i: (*now, c != now[0], d != now[1]) for i, ((_, c, d), now) in enumerate(lines.items())}
    exchanges = re.findall(r"\) Exchange\nInput[^\n]*", plan_text(found))
    assert sum("sls_price" in e for e in exchanges) == 1


def test_candidates_of_a_customer_are_gathered_once(plain):
    rng = random.Random(5)
    lines = [(f"SO{i}", f"P{rng.randint(1, 30):02}", rng.randint(1, 40)) for i in range(400) for _ in range(rng.randint(1, 4))]
    lines += [("SO1", f"P{i:02}", 7) for i in range(1, 31)] + [(None, "P01", 50), ("SO2", "P02", None), ("SO3", "only sold", 51)]
    sales = plain.createDataFrame(lines, "sls_ord_num string, sls_prd_key string, sls_cust_id bigint")
    on_offer = {f"P{i:02}" for i in range(1, 26)}
    together, owned = {}, {}
    baskets = {}
    for order, product, customer in lines:
        product = product.upper()
        if order is not None:
            baskets.setdefault(order, set()).add(product)
        if customer is not None:
            owned.setdefault(customer, set()).add(product)
    for products in baskets.values():
        for a in products:
            for b in products & on_offer - {a}:
                together.setdefault(a, {}).setdefault(b, 0)
                together[a][b] += 1
    expected = set()
    for customer, products in owned.items():
        scores = {}
        for bought in products:
            for other, n in sorted(together.get(bought, {}).items(), key=lambda x: (-x[1], x[0]))[:10]:
                scores[other] = scores.get(other, 0) + n
        best = sorted(((-n, p) for p, n in scores.items() if p not in products))[:10]
        expected |= {(customer, i, p, -n) for i, (n, p) in enumerate(best, 1)}
    found = marketing.recommend_products(sales, plain.createDataFrame([(p,) for p in on_offer], "prd_key string"))
    assert {tuple(r) for r in found.collect()} == expected
    assert len(re.findall(r"Arguments: hashpartitioning\(customer_id", plan_text(found))) == 1


def test_pairs_of_products_travel_without_text(plain):
    lines = [("A", "p1", 1), ("A", "P2 ", 2), ("B", "P1", 3), ("B", "p2", 3), ("B", "gone", 4), ("B", "GONE", 4), (None, "P2", 5), ("C", None, 6), ("D", "P1", None)]
    sales = plain.createDataFrame([*lines, *lines], "sls_ord_num string, sls_prd_key string, sls_cust_id bigint")
    found = marketing.recommend_products(sales, plain.createDataFrame([("p1",), ("P2",), ("p2 ",), ("P3",), (None,)], "prd_key string"))
    assert sorted(map(tuple, found.collect())) == [(1, 1, "P2", 2), (2, 1, "P1", 2), (4, 1, "P1", 1), (4, 2, "P2", 1), (5, 1, "P1", 2)]
    exchanges = re.findall(r"\) Exchange\nInput[^\n]*", plan_text(found))
    assert exchanges and not any("score" in e and "product_number" in e for e in exchanges)


def test_lines_are_gathered_by_order_once(plain, monkeypatch):
    evaluated, evaluate = [], marketing.materialize
    monkeypatch.setattr(marketing, "materialize", lambda df: evaluated.append(plan_text(df)) or evaluate(df))
    lines = [(f"SO{i}", p) for i in range(300) for p in ("p1", "P2", "P1 ")] + [(None, "P1"), ("SO1", None)]
    found = marketing.products_bought_together(plain.createDataFrame(lines, "sls_ord_num string, sls_prd_key string"))
    assert [tuple(r) for r in found.collect()] == [("P1", "P2", 300, 300, 300, 1.0)]
    assert sum(len(re.findall(r"\) Exchange\nInput", plan)) for plan in evaluated) == 1


def test_sales_are_not_sorted_to_meet_large_dimensions(plain, monkeypatch):
    day = dt.date(2024, 5, 1)
    sales = plain.createDataFrame([("A", "p1 ", 1, day, day, day, 5, 1, 5), ("B", "P2", 9, day, day, day, 6, 1, 6), (None, None, None, None, None, None, 7, 1, 7)],
        "sls_ord_num string, sls_prd_key string, sls_cust_id bigint, sls_order_dt date, sls_ship_dt date, sls_due_dt date, sls_sales int, sls_quantity int, sls_price int")
    text = {c: "string" for c in [*gold.CUSTOMER_COLUMNS, *gold.PRODUCT_COLUMNS]}
    customers = plain.createDataFrame([(1, 1), (2, 1), (3, 2)], "customer_key bigint, customer_id bigint").select("*", *[F.lit(None).cast(text[c]).alias(c) for c in gold.CUSTOMER_COLUMNS[1:]])
    products = plain.createDataFrame([(1, "P1"), (2, "P3")], "product_key bigint, product_number string").select("*", *[F.lit(None).cast(text[c]).alias(c) for c in gold.PRODUCT_COLUMNS if c != "product_number"])
    expected = {(5, 1, 1), (5, 1, 2), (6, None, None), (7, None, None)}
    for large, joins in ((2, 1), (1, 2)):
        monkeypatch.setattr(gold, "LARGE_DIMENSION", large)
        fact = gold.fact_sales(sales, customers, products)
        assert {(r.sales_amount, r.product_key, r.customer_key) for r in fact.collect()} == expected and fact.count() == 4
        assert len(re.findall(r"ShuffledHashJoin LeftOuter BuildRight \(", plan_text(fact))) == joins


def test_orphans_are_counted_per_key_before_they_meet_the_dimensions(plain):
    customers = plain.createDataFrame([(1, 10), (2, 20)], "customer_key bigint, customer_id bigint")
    products = plain.createDataFrame([(1, "P1"), (2, "P2")], "product_key bigint, product_number string")
    fact = plain.createDataFrame([(1, 1), (1, None), (7, None), (7, 9), (None, 2), (2, 9)], "customer_key bigint, product_key bigint")
    report = audits.audit_gold(gold.Star(customers, products, fact))
    found = {r.check_name: r.violations for r in report.collect()}
    assert len(found) == 6 and (found["orphan_customer"], found["orphan_product"]) == (3, 4)
    plan = plan_text(report)
    assert "LeftAnti" in plan and "LeftOuter" not in plan
    empty = audits.audit_gold(gold.Star(customers, products, fact.limit(0)))
    assert {r.violations for r in empty.collect()} == {0}
