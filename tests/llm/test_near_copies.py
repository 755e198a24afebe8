"""Near-duplicate classes against all pairs of small made-up texts."""

import random
from itertools import combinations

import numpy as np
import pytest

from ledgerline.llm import near_copies
from ledgerline.llm.components import components
from ledgerline.llm.near_copies import document_classes, one_of_each, parity_map

SCHEMA = "doc_id long, text string, Key string"


def shingles(text, n):
    words = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    for c in "\t\n\v\f\r":
        words = words.replace(c, " ")
    words = [w for w in words.split(" ") if w]
    return {tuple(words[i:i + n]) for i in range(max(1, len(words) - n + 1))} if words else set()


def expected(rows, n, percent):
    sets = {i: shingles(t, n) for i, t, *_ in rows}
    root = {i: i for i in sets}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for a, b in combinations(sets, 2):
        both = len(sets[a] & sets[b])
        if both and 100 * both >= percent * len(sets[a] | sets[b]):
            x, y = sorted((find(a), find(b)))
            root[y] = x
    return sorted((i, len(s), find(i), find(i) == i) for i, s in sets.items())


def family(seed=3, size=60, words=120):
    """Made-up texts: one original, copies with some words exchanged, and unrelated ones."""
    r = random.Random(seed)
    word = lambda: "".join(r.choices("abcdefghij", k=6))
    original = [word() for _ in range(words)]
    rows = []
    for i in range(size):
        copy = list(original)
        for _ in range(r.choice([0, 0, 1, 2, 3, 5, 8])):
            copy[r.randrange(words)] = word()
        rows.append((i * 3 + 1, " ".join(copy), "x"))
    rows += [(1000 + i, " ".join(word() for _ in range(50)), None) for i in range(20)]
    rows += [(2000, None, None), (2001, "", None), (2002, " \n ", None), (2003, "One two", None),
             (2004, "one\ttwo", None), (2005, "two one", None), (2006, "a b c", None)]
    return rows


@pytest.mark.parametrize("n,similarity", [(3, 0.85), (5, 0.8)])
def test_classes_equal_all_pairs(spark, n, similarity):
    rows = family()
    got = document_classes(spark.createDataFrame(rows, SCHEMA), n, similarity).collect()
    assert sorted(tuple(r) for r in got) == expected(rows, n, round(100 * similarity))


def test_parts_of_a_bucket_all_meet(spark, monkeypatch):
    monkeypatch.setattr(near_copies, "TILE", 4)
    rows = family(seed=5, size=90)
    got = document_classes(spark.createDataFrame(rows, SCHEMA), 3, 0.85).collect()
    assert sorted(tuple(r) for r in got) == expected(rows, 3, 85)


def test_unlike_copies_of_one_text_are_not_paired(spark):
    """Copies that differ too much share most shingles, yet none of their pairs is left to compare."""
    r = np.random.default_rng(1)
    original = r.integers(0, 1 << 62, 200)
    sets = [np.unique(np.concatenate([r.permutation(original)[:150], r.integers(0, 1 << 62, 20)])).astype(np.uint64)
            for _ in range(40)]
    texts = spark.createDataFrame([(i, len(s), len(s), i, [7], bytearray(parity_map(s))) for i, s in enumerate(sets)],
                                  "node long, n long, m long, component long, keys array<long>, parity binary")
    assert near_copies._close_pairs(texts, 85).count() == 0
    again = texts.union(texts.where("node = 3").selectExpr("node + 100", "n", "m", "component + 100", "keys", "parity"))
    assert [tuple(p) for p in near_copies._close_pairs(again, 85).collect()] == [(103, 3)]


def test_one_document_of_each_class_stays(spark):
    rows = family(size=12) + [(1, family(size=1)[0][1], "x"), (None, "no id here", None)]
    left = one_of_each(spark.createDataFrame(rows, SCHEMA))
    assert left.columns == ["doc_id", "text", "Key"]
    ids = [r.doc_id for r in left.collect()]
    want = [i for i, _, _, kept in expected([x for x in rows if x[0] is not None], 5, 80) if kept]
    assert sorted(i for i in ids if i is not None) == want and None in ids


def test_empty_table(spark):
    assert document_classes(spark.createDataFrame([], SCHEMA)).count() == 0


def test_components_of_a_long_chain(spark):
    edges = spark.range(1, 200).selectExpr("id AS a", "id - 1 AS b")
    assert {r.component for r in components(edges).collect()} == {0}
