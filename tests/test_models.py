"""ML jobs on made-up marketplaces with planted structure: held-out accuracy and recovered groups."""

import datetime as dt
import random
from collections import Counter, defaultdict

import numpy as np

from builders import marketplace
from marketlens.models import recommend
from marketlens.models.forecast import demand_forecast
from marketlens.models.recommend import product_recommendations
from marketlens.models.returns import holdout_auc, return_risk_model
from marketlens.models.segments import customer_segments

PRODUCTS = [(1, "Lamp", 100, 50, 1)]


def test_segments_recover_planted_groups(spark):
    customers = [(i, "A", "B", "North") for i in range(1, 41)]
    orders, items = [], []
    for c in range(1, 41):
        loyal = c <= 20
        for k in range(12 if loyal else 1):
            oid = c * 100 + k
            day = dt.date(2025, 12, 1) - dt.timedelta(days=k * 3) if loyal else dt.date(2022, 3, 1)
            orders.append((oid, day, c, None, "Completed"))
            items.append((oid * 10, oid, 1, 5 if loyal else 1, 100))
    m = marketplace(spark, products=PRODUCTS, customers=customers, shop_orders=orders, order_items=items)
    got = {r.customer_id: r.segment for r in customer_segments(m, k=2).collect()}
    assert {got[c] for c in range(1, 21)} == {1}
    assert {got[c] for c in range(21, 41)} == {2}


def test_return_model_learns_a_planted_signal(spark):
    orders, items, ships = [], [], []
    for oid in range(1, 601):
        returned = oid % 3 == 0
        status = "Inprogress" if oid > 540 else ("Returned" if returned else "Completed")
        orders.append((oid, dt.date(2025, 1 + oid % 12, 1), None, None, status))
        price = 60 if returned else 100  # returned orders were sold at a deep discount
        items.append((oid, oid, 1, 1, price))
        ships.append((oid, oid, dt.date(2025, 1 + oid % 12, 3), None, "ParcelPath", "Delivered"))
    m = marketplace(spark, products=PRODUCTS, shop_orders=orders, order_items=items, shipping=ships)
    assert holdout_auc(m) > 0.9
    scored = {r.order_id: r.return_risk for r in return_risk_model(m).collect()}
    assert set(scored) == set(range(541, 601))
    risky = [p for o, p in scored.items() if o % 3 == 0]
    safe = [p for o, p in scored.items() if o % 3 != 0]
    assert min(risky) > max(safe)


def test_forecast_follows_a_trend(spark):
    orders, items = [], []
    for i in range(36):
        day = dt.date(2023 + i // 12, i % 12 + 1, 15)
        orders.append((i + 1, day, None, None, "Completed"))
        items.append((i + 1, i + 1, 1, 10 + 2 * i, 100))
    m = marketplace(spark, products=PRODUCTS, shop_orders=orders, order_items=items, inventory=[(1, 1, 500, 1, None)])
    rows = sorted(demand_forecast(m).collect(), key=lambda r: r.horizon)
    assert [(r.year, r.month) for r in rows] == [(2026, 1), (2026, 2), (2026, 3)]
    for r in rows:
        want = 10 + 2 * (35 + r.horizon)
        assert abs(r.forecast_units - want) <= 0.1 * want
        assert r.stock == 500


def test_models_without_anything_to_learn_from(spark):
    day = dt.date(2025, 12, 1)
    m = marketplace(
        spark, products=PRODUCTS, customers=[(1, "A", "B", "North")], shop_orders=[(1, day, 1, None, "Inprogress")],
        order_items=[(1, 1, 1, 2, None)],
    )
    assert [(r.customer_id, r.segment) for r in customer_segments(m).collect()] == [(1, 1)]
    assert [tuple(r) for r in return_risk_model(m).collect()] == [(1, None)]
    assert [(r.product_id, r.forecast_units) for r in demand_forecast(m).collect()] == [(1, None)] * 3


def test_recommendations_beat_the_best_sellers_on_held_out_purchases(spark):
    """Made-up shoppers of four tastes; each one's last purchase is held out."""
    rng = random.Random(5)
    products = [(p, f"P{p}", 100, 50, 1) for p in range(40)]
    orders, items, bought, held_out = [], [], {}, {}
    for c in range(1, 201):
        liked = [p for p in range(40) if p % 4 == c % 4]
        *bought[c], held_out[c] = rng.sample(liked, 6)
        for p in bought[c]:
            orders.append((len(orders), dt.date(2025, 1, 1), c, None, "Completed"))
            items.append((len(items), len(items), p, 1, 100))
    customers = [(c, "A", "B", "North") for c in range(1, 202)]  # the last one never ordered
    m = marketplace(spark, products=products, customers=customers, shop_orders=orders, order_items=items)
    got = defaultdict(list)
    for r in product_recommendations(m, n=5, factors=8).orderBy("customer_id", "rank").collect():
        got[r.customer_id].append(r.product_id)
    assert set(got) == set(range(1, 202)) and all(len(set(best)) == 5 for best in got.values())
    assert not any(set(got[c]) & set(bought[c]) for c in bought)
    popular = Counter(p for own in bought.values() for p in own)
    ranking = sorted(popular, key=lambda p: (-popular[p], p))
    assert got[201] == ranking[:5]
    best_sellers = sum(held_out[c] in [p for p in ranking if p not in bought[c]][:5] for c in bought)
    assert sum(held_out[c] in got[c] for c in bought) > 2 * best_sellers
    assert product_recommendations(marketplace(spark, customers=customers)).count() == 0


def test_matching_in_blocks_finds_the_best_of_all_products(spark):
    """Made-up factors with many equal scores; some customers bought nearly everything."""
    random_numbers = np.random.default_rng(1)
    users, items = (random_numbers.integers(-3, 4, (rows, 4)).astype(float) for rows in (50, 90))
    owned = [set(random_numbers.choice(90, n, replace=False).tolist()) for n in random_numbers.integers(0, 90, 50)]
    schema = "id int, features array<float>, owned array<int>"
    customers = recommend._packed(spark.createDataFrame([(u, f.tolist(), [*owned[u]]) for u, f in enumerate(users)], schema), 8)
    products = recommend._packed(spark.createDataFrame([(i, f.tolist(), []) for i, f in enumerate(items)], schema), 16)
    pairs = customers.crossJoin(products.select("ids", "features")).collect()
    found = defaultdict(list)
    for user, item, score in recommend._suited(pairs, 7):
        found[user].append((-score, item))
    scores = users @ items.T
    for u in range(50):
        best = sorted((-scores[u, i], i) for i in range(90) if i not in owned[u])[:7]
        # Blocks of products may come in several runs for one block of customers, each with its own best.
        assert sorted(found[u])[:7] == best
