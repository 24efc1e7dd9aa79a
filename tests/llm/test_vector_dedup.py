import math

import numpy as np

from limes.llm import vector_dedup

SCHEMA = "vec_id long, embedding array<float>, label int, digest string, node string"


def test_links_equal_an_all_pairs_comparison(spark):
    # Invented vectors: clusters around a few directions, copies, odd rows.
    rng = np.random.default_rng(3)
    centres = rng.standard_normal((40, 16))
    points = np.concatenate([c + 0.15 * rng.standard_normal((k, 16)) for c, k in zip(centres, [1] * 20 + [6] * 19 + [300])])
    points = np.concatenate([points, points[:30], 2 * points[:10]]).astype(np.float32)
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [float("inf")] + [1.0] * 15, [None] + [1.0] * 15, [1.0, 2.0]]
    rows = [(5 + i, v, 0, "x", "y") for i, v in enumerate([*points.tolist(), *odd])]
    got = {r.vec_id: r for r in vector_dedup.near_duplicate_vectors(spark.createDataFrame(rows, SCHEMA), recall=0.99999999).collect()}
    unit = points.astype(float) / np.linalg.norm(points.astype(float), axis=1, keepdims=True)
    near = unit @ unit.T >= 0.9
    np.fill_diagonal(near, False)
    group = np.arange(len(points))
    for _ in range(len(points)):
        lower = np.minimum(group, np.where(near, group[None, :], len(points)).min(axis=1))
        if (lower == group).all():
            break
        group = lower
    assert len(got) == len(rows)
    for i in range(len(points)):
        r = got[5 + i]
        assert (r.n_links, r.component_id, r.kept) == (near[i].sum(), 5 + group[i], group[i] == i)
    for i in range(len(points), len(rows)):
        assert tuple(got[5 + i])[1:] == (0, 5 + i, True)


def test_large_buckets_are_cut_into_parts(spark):
    rng = np.random.default_rng(4)
    points = (rng.standard_normal(8) + 0.05 * rng.standard_normal((200, 8))).tolist()
    rows = [(i, 1, p) for i, p in enumerate(points)]
    links = vector_dedup.vector_links(spark.createDataFrame(rows, "node long, copies long, embedding array<double>"), 0.9, 2, 12, block=16)
    counts = {}
    for r in links.collect():
        counts[r.a] = counts.get(r.a, 0) + r.links
    assert len(counts) == 200 and set(counts.values()) == {199}


def test_empty_table_and_table_count(spark):
    assert vector_dedup.near_duplicate_vectors(spark.createDataFrame([], SCHEMA)).count() == 0
    same = (1 - math.acos(0.9) / math.pi) ** 10
    assert 1 - (1 - same) ** vector_dedup.table_count(10, 0.9, 0.99) >= 0.99
