"""Packing keeps every word, respects conflicts and fills its bins."""

import random
from collections import Counter, defaultdict

import numpy as np

from ledgerline.llm.packing import best_fit, packed, sequences


def made_up(spark):
    r = random.Random(3)
    rows = [(i, " ".join(["w"] * r.randint(1, 90)) + f" {i}", "hot" if i % 3 == 0 else f"s{i % 7}") for i in range(600)]
    rows += [(1000 + i, "the same text every time", "hot") for i in range(40)]
    rows += [(2000, " ".join(f"x{i}" for i in range(730)), None), (2001, None, None), (2002, "", "s1"), (None, "no id", "s1")]
    rows.append(rows[0])
    return spark.createDataFrame([(*x, 1) for x in rows], "doc_id long, text string, source string, bin_id int"), rows


def test_pieces_cover_all_words_without_conflicts(spark):
    docs, rows = made_up(spark)
    got = packed(docs, capacity=200, shard_pieces=400).collect()
    n = Counter()
    bins = defaultdict(list)
    texts = {i: (t, s) for i, t, s in rows}
    for p in got:
        n[p.doc_id] += p.n_words
        bins[p.bin_id].append(p)
    want = Counter()
    for i, t, _ in rows:
        want[i] += len((t or "").split())
    assert n == want and len(got) == len(rows) + 3
    for pieces in bins.values():
        assert sum(p.n_words for p in pieces) <= 200
        assert max(Counter(texts[p.doc_id][1] for p in pieces).values()) <= 4
        assert max(Counter((texts[p.doc_id][0], p.first_word) for p in pieces).values()) == 1


def test_sequences_hold_the_texts(spark):
    docs, rows = made_up(spark)
    got = sequences(docs, capacity=200).collect()
    parts = [t for b in got for i, t in zip(b.doc_ids, b.texts, strict=True) if i == 2000]
    assert Counter(i for b in got for i in b.doc_ids)[0] == 2
    assert sorted(" ".join(parts).split()) == sorted(rows[640][1].split())
    assert packed(docs.limit(0)).count() == 0


def test_bins_are_full_where_nothing_conflicts():
    r = np.random.default_rng(1)
    sizes = np.sort(r.integers(1, 900, 3000))[::-1]
    bins = best_fit(sizes, np.arange(3000) % 1000, np.full(3000, -1), 2048)
    assert np.bincount(bins, sizes).max() <= 2048
    assert bins.max() + 1 <= 1.01 * sizes.sum() / 2048 + 1


def test_copies_and_sources_keep_apart():
    assert best_fit(np.array([5, 5]), np.array([0, 1]), np.array([0, 0]), 100).tolist() == [0, 1]
    assert best_fit(np.array([3, 2, 1]), np.zeros(3, int), np.full(3, -1), 100, 2).tolist() == [0, 0, 1]
