"""Greatest inner products against all products of small made-up vectors."""

import random

import numpy as np

from ledgerline.llm import exact_search
from ledgerline.llm.exact_search import best_of_block, chosen_pivots, distances, raised, top_products

SCHEMA = "vec_id long, v array<long>, V2 string"


def expected(rows, asks, count=5):
    good = sorted({(i, tuple(v)) for i, v, *_ in rows if i is not None and v is not None and None not in v})
    out = []
    for i, q in good:
        if asks(i):
            scored = sorted((-sum(a * b for a, b in zip(q, v)), j) for j, v in good if j != i)
            out += [(i, k + 1, j, -s) for k, (s, j) in enumerate(scored[:count])]
    return sorted(out)


def made_up(seed, rows, dims=6, spread=9):
    r = random.Random(seed)
    return [(i, [r.randint(-spread, spread) for _ in range(dims)], "x") for i in range(rows)]


def test_equals_all_products(spark, monkeypatch):
    monkeypatch.setattr(exact_search, "BLOCK", 32)
    monkeypatch.setattr(exact_search, "QUERY_BLOCK", 8)
    monkeypatch.setattr(exact_search, "FIRST_STEP", 8)
    same = [3, 3, 3, 3, 3, 3]
    rows = made_up(1, 400) + [(1000 + i, same, None) for i in range(60)]
    rows += [(2000, None, None), (2010, [1, None, 2, 3, 4, 5], None), (None, same, None), (2020, [0] * 6, None),
             (2030, [7, 7], None), rows[10], rows[10]]
    got = top_products(spark.createDataFrame(rows, SCHEMA).repartition(5), "vec_id % 10 = 0")
    assert sorted(tuple(r) for r in got.collect()) == expected(rows, lambda i: i % 10 == 0)


def test_few_vectors_and_none(spark):
    rows = [(0, [1, 2], None), (1, [3, 4], None)]
    got = top_products(spark.createDataFrame(rows, SCHEMA), "vec_id = 0").collect()
    assert [tuple(r) for r in got] == [(0, 1, 1, 11)]
    assert top_products(spark.createDataFrame(rows[:1], SCHEMA), "vec_id = 0").count() == 0
    assert top_products(spark.createDataFrame(rows, SCHEMA), "vec_id = 7").count() == 0
    assert top_products(spark.createDataFrame([], SCHEMA), "vec_id = 0").count() == 0


def test_bounds_never_lose_a_result_and_save_products(monkeypatch):
    r = np.random.default_rng(2)
    centres = r.integers(-200, 200, (40, 16))
    v = centres[r.integers(0, 40, 4000)] + r.integers(-9, 9, (4000, 16))
    longest = float(np.sqrt((v.astype(float) ** 2).sum(axis=1)).max())
    points = raised(v, longest)
    pivots = chosen_pivots(points)
    table, least = distances(points, pivots), np.arange(4000)
    computed = []
    real = exact_search.products
    monkeypatch.setattr(exact_search, "products", lambda a, b: computed.append(len(a) * len(b)) or real(a, b))
    asked = v[::100]
    query_table = distances(raised(asked, None), pivots)
    for floors in (np.full(40, exact_search.NO_FLOOR), np.sort(asked @ v.T, axis=1)[:, -6]):
        query, place, found = best_of_block(asked, query_table, v, table, least, longest, 6, floors)
        for i in range(40):
            scores = v @ asked[i]
            want = np.lexsort((least, -scores))[:6]
            assert place[query == i].tolist() == want.tolist() and found[query == i].tolist() == scores[want].tolist()
    assert sum(computed) < 2 * 40 * 4000


def test_products_of_large_numbers_are_exact():
    v, q = np.array([[2 ** 30 + 1, 1]]), np.array([2 ** 30 + 3, 1])
    assert exact_search.products(q[None], v).tolist() == [[(2 ** 30 + 1) * (2 ** 30 + 3) + 1]]
