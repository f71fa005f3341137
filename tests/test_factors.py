"""Factor models over ids of any type."""

from __future__ import annotations

import numpy as np

from quarry.operators.factors import fit_factors, number_ids, predict_ratings, recommend_in_blocks, recommend_unseen, top_products


def test_ids_are_numbered_in_order(spark):
    df = spark.createDataFrame([(2**40 + i * 7 % 50,) for i in range(120)] + [(None,)], "id long")
    rows = sorted(map(tuple, number_ids(df, "id", "n").collect()))
    assert [n for _, n in rows] == list(range(50))


def test_large_and_text_ids(spark):
    rows = [(2**40 + u, f"item-{i}", (u % 2 == i % 2) * 8 + 1) for u in range(12) for i in range(10) if (u + i) % 5 or u == 0]
    seen = spark.createDataFrame(rows, "u long, i string, r int")
    model = fit_factors(seen, "u", "i", "r", rank=2, iterations=5)
    found = recommend_unseen(model, seen.select("u", "i"), "u", "i", n=3).collect()
    known = {(u, i) for u, i, _ in rows}
    assert {(r.u, r.i) for r in found} == {(2**40 + u, f"item-{i}") for u in range(1, 12) for i in range(10)} - known
    unknown = spark.createDataFrame([(5, "item-1"), (2**40, "none"), (2**40, "item-0")], "u long, i string")
    scores = {(r.u, r.i): r.p for r in predict_ratings(model, unknown, "u", "i", out="p").collect()}
    assert scores[5, "item-1"] is None and scores[2**40, "none"] is None and scores[2**40, "item-0"] > 5


def test_pruned_search_equals_full_comparison():
    r = np.random.default_rng(1)
    users = r.normal(0, 1, (300, 6)).astype(np.float32)
    items = r.normal(0, 1, (4000, 6)).astype(np.float32) * r.exponential(1, (4000, 1)).astype(np.float32)
    items[50:60] = items[50]
    items = items[np.argsort(-np.linalg.norm(items, axis=1), kind="stable")]
    seen = np.stack([r.integers(0, 300, 40_000), r.integers(0, 4000, 40_000) ** 2 // 4000])
    seen = seen[:, np.argsort(seen[1], kind="stable")]
    products = users @ items.T
    products[seen[0], seen[1]] = -np.inf
    best, place, made = top_products(users, items, tuple(seen), 5)
    assert np.allclose(best, -np.sort(-products, axis=1)[:, :5], atol=1e-4)
    assert np.allclose(np.take_along_axis(products, place, 1), best, atol=1e-4)
    assert made < products.size / 2
    # Fewer items than asked for: the rest stays empty.
    assert top_products(users[:1], items[:3], (np.array([0]), np.array([1])), 4)[1].tolist()[0].count(-1) == 2


def test_both_searches_agree(spark):
    rows = [(u, i, (u * i) % 11) for u in range(40) for i in range(60) if (u * 7 + i) % 4]
    ratings = spark.createDataFrame(rows, "u long, i long, r int")
    model = fit_factors(ratings, "u", "i", "r", rank=4, iterations=5)
    search = lambda f: sorted((x.u, x.rank, round(x.predicted, 3)) for x in f(model, ratings.select("u", "i"), "u", "i", n=4).collect())
    assert search(recommend_unseen) == search(recommend_in_blocks) and len(search(recommend_unseen)) == 160
