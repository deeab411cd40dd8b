"""Hard negatives against a plain scan, on made-up vectors with and without clusters."""

import math

import numpy as np
from pyspark.sql import functions as F

from storeboard.llm import hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int, score string"


def plain(rows, positives=5, negatives=5):
    usable = []
    for i, v, label, _ in rows:
        if i is not None and label is not None and v is not None and all(x is not None and math.isfinite(x) for x in v):
            usable.append((i, label, [math.floor(256 * float(np.float32(x))) for x in v]))
    out = []
    for i, label, v in usable:
        if i % 10:
            continue
        scored = sorted((-sum(a * b for a, b in zip(v, w)), j, other) for j, other, w in usable if j != i and len(w) == len(v))
        for p, j, _ in [s for s in scored if s[2] == label][:positives]:
            hard = [s for s in scored if s[2] != label and 80 * -p <= 100 * -s[0] <= 100 * -p][:negatives]
            out += [(i, j, rank + 1, k, -p, -n) for rank, (n, k, _) in enumerate(hard)]
    return sorted(out)


def vectors():
    pick = np.random.default_rng(3)
    centres = pick.normal(size=(12, 8))
    near = centres[pick.integers(0, 12, 900)] + pick.normal(size=(900, 8)) * 0.05
    far = pick.normal(size=(300, 8)) * pick.uniform(0.1, 3, size=(300, 1))
    rows = [(i, v.tolist(), int(pick.integers(0, 4)), "x") for i, v in enumerate(np.concatenate([near, far]))]
    rows += [(2000 + i, centres[0].tolist(), i % 3, None) for i in range(120)]  # equal vectors: ties
    odd = [None, [None] * 8, [float("nan")] * 8, [float("inf")] * 8, [0.0] * 8, [1.0], [], [-1.0, 2.0]]
    return rows + [(3000 + 10 * i, v, 1, None) for i, v in enumerate(odd)] + [(None, [1.0] * 8, 1, None), (4000, [1.0] * 8, None, None), (4010, [5.0], 2, None), (4020, [4.0], 1, None)]


def mined(spark, rows, monkeypatch, size):
    monkeypatch.setattr(hard_negatives, "BLOCK_ROWS", size)
    monkeypatch.setattr(hard_negatives, "PACK_ROWS", size // 4)
    got = hard_negatives.hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 10 == 0)
    return sorted(map(tuple, got.collect()))


def test_negatives_equal_a_plain_scan(spark, monkeypatch):
    rows = vectors()
    expected = plain(rows)
    assert len(expected) > 500
    assert mined(spark, rows, monkeypatch, 300) == expected
    assert mined(spark, [], monkeypatch, 300) == []


def test_tree_covers_its_rows_and_search_skips_nodes():
    pick = np.random.default_rng(4)
    points = np.round(256 * (np.repeat(pick.normal(size=(20, 16)), 100, axis=0) + pick.normal(size=(2000, 16)) * 0.02))
    order, nodes, length = hard_negatives.cover_tree(points, 32)
    assert sorted(order.tolist()) == list(range(2000)) and len(nodes) > 20
    lifted = np.column_stack([points, np.sqrt(length - (points**2).sum(axis=1))])
    for node in nodes:
        away = np.linalg.norm(lifted[order[node.begin : node.end]] - lifted[node.centre], axis=1)
        assert away.max() <= node.radius + 1e-2
        if node.children:
            assert sum(nodes[c].end - nodes[c].begin for c in node.children) == node.end - node.begin
    seen = []

    def scored(begin, end):
        rows = order[begin:end]
        seen.extend(rows.tolist())
        return rows, (points[rows] @ points[7]).astype(np.int64)

    centres, radius = lifted[[n.centre for n in nodes]], np.array([n.radius for n in nodes])
    both = points[7] @ points[7] + length
    away = np.sqrt(np.maximum(both - 2 * centres[:, :-1] @ points[7], 0))
    upper, lower = (both - np.maximum(away - radius, 0) ** 2) / 2 + 1, (both - (away + radius) ** 2) / 2 - 1
    best = hard_negatives.best_in_windows(nodes, upper, lower, scored, [(-(1 << 62), 1 << 62)], 5)
    assert [i for _, i in best[0]] == sorted(range(2000), key=lambda i: (-int(points[i] @ points[7]), i))[:5]
    assert len(seen) < 1000
