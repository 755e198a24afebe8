"""Vector groups against all pairs of small made-up vectors."""

import numpy as np

from ledgerline.llm.vectors import vector_groups

SCHEMA = "vec_id long, embedding array<float>, label int, V string"


def expected(rows, threshold):
    usable = [i for i, (_, v, label, _) in enumerate(rows)
              if label is not None and v and None not in v and np.isfinite(v).all() and np.any(v)]
    root, links = list(range(len(rows))), [0] * len(rows)
    for i in usable:
        for j in usable:
            a, b = (np.array(rows[k][1], dtype=np.float32).astype(np.float64) for k in (i, j))
            if i != j and rows[i][2] == rows[j][2] and len(a) == len(b):
                if (a == b).all() or a @ b / np.sqrt(a @ a) / np.sqrt(b @ b) >= threshold:
                    links[i] += 1
                    x, y = root[i], root[j]
                    root = [x if r == y else r for r in root]
    least = {r: min(rows[i][0] for i in range(len(rows)) if root[i] == r) for r in root}
    return sorted((rows[i][0], links[i], least[root[i]], rows[i][0] == least[root[i]]) for i in range(len(rows)))


def test_groups_equal_all_pairs(spark):
    r = np.random.default_rng(1)
    centres = r.normal(size=(12, 8))
    rows = [(5 * i + 2, [float(x) for x in centres[i % 12] + r.normal(size=8) * 0.22], i % 3, "x") for i in range(200)]
    rows += [(3000 + i, rows[i % 2][1], 0, None) for i in range(6)]
    rows += [(4000, None, 1, None), (4001, [0.0] * 8, 1, None), (4002, [1.0, None] + [0.0] * 6, 1, None),
             (4003, [float("nan")] * 8, 1, None), (4004, rows[0][1], None, None), (4005, [1.0, 2.0], 0, None),
             (4006, [2.0, 4.0], 0, None), (4007, [-0.0, 1.0], 0, None), (4008, [0.0, 1.0], 0, None), (4009, [], 0, None)]
    got = vector_groups(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted(tuple(x) for x in got) == expected(rows, 0.93)


def test_empty_table(spark):
    assert vector_groups(spark.createDataFrame([], SCHEMA)).count() == 0


def test_vectors_of_one_label_in_many_tiles(spark, monkeypatch):
    monkeypatch.setattr("ledgerline.llm.vectors.TILE", 4)
    r = np.random.default_rng(2)
    centres = r.normal(size=(20, 5))
    scales = [1.0, 1e15]
    rows = [(i, [float(np.float32(x)) for x in (centres[i % 20] + r.normal(size=5) * 0.15) * scales[i % 2]], 1, None) for i in range(240)]
    assert sorted(tuple(x) for x in vector_groups(spark.createDataFrame(rows, SCHEMA)).collect()) == expected(rows, 0.93)
