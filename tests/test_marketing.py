"""Products bought together and customer scores equal plain loops over made-up rows."""

from __future__ import annotations

import datetime as dt
import random
from itertools import combinations

from layercake.plans import marketing
from layercake.plans.gold import Star

AS_OF = dt.datetime(2025, 1, 1)


def test_products_bought_together_with_one_huge_order(spark):
    rng = random.Random(1)
    lines = [(f"SO{i}", rng.choice(["p1", "P1 ", "p2", "P3", " p3", None])) for i in range(60) for _ in range(rng.randint(1, 6))]
    lines += [("SO1", f"Q{i}") for i in range(90)] + [(None, "P1"), ("SO1", None)]
    lines += lines[:40]
    sales = spark.createDataFrame(lines, "sls_ord_num string, sls_prd_key string").repartition(4)
    orders = {}
    for order, product in lines:
        if order is not None and product is not None:
            orders.setdefault(order, set()).add(product.rstrip(" ").upper())
    single, pairs = {}, {}
    for products in orders.values():
        for p in products:
            single[p] = single.get(p, 0) + 1
        for pair in combinations(sorted(products), 2):
            pairs[pair] = pairs.get(pair, 0) + 1
    expected = {(a, b, n, single[a], single[b], round(n * len(orders) / (single[a] * single[b]), 9)) for (a, b), n in pairs.items()}
    found = marketing.products_bought_together(sales).collect()
    assert {(*r[:5], round(r.lift, 9)) for r in found} == expected and len(found) == len(expected)
    # Small parts: the huge order is paired up in many groups, with the same counts.
    split = marketing.product_pairs(marketing.baskets(sales), part=10)
    assert {(r.product_a, r.product_b): r.orders for r in split.collect()} == pairs


def test_scores_count_strictly_worse_buyers(spark):
    rng = random.Random(3)
    days = [None, dt.date(2024, 12, 31), dt.date(2024, 6, 1), dt.date(2023, 1, 1), dt.date(2020, 2, 29)]
    lines = [(f"SO{rng.randint(1, 90)}" if rng.random() < 0.9 else None, rng.choice([None, *range(1, 40)]), rng.choice(days), rng.choice([None, 5, 5, 100, -3])) for _ in range(300)]
    lines += [("SO1", 41, None, None), ("SO1", 42, None, 7)]
    fact = spark.createDataFrame(lines, "order_number string, customer_key long, order_date date, sales_amount int").repartition(3)
    customers = spark.createDataFrame([(k, k * 10) for k in range(1, 50)], "customer_key long, customer_id long")
    buyers = {}
    for key in {k for _, k, _, _ in lines if k is not None}:
        own = [x for x in lines if x[1] == key]
        dates = [d for _, _, d, _ in own if d]
        buyers[key] = ((AS_OF.date() - max(dates)).days if dates else None, len({o for o, *_ in own if o}), sum(a or 0 for *_, a in own))
    worse = lambda values, v: 1 + 5 * sum(x > v for x in values) // len(buyers)
    waits = {k: 10**9 if r is None else r for k, (r, _, _) in buyers.items()}
    expected = {(k, k * 10, r, o, t, worse(waits.values(), waits[k]), worse([-x for _, x, _ in buyers.values()], -o), worse([-x for *_, x in buyers.values()], -t))
                for k, (r, o, t) in buyers.items()}
    found = marketing.customer_rfm_scores(Star(customers, None, fact), AS_OF).collect()
    assert {tuple(r) for r in found} == expected and len(found) == len(expected)
