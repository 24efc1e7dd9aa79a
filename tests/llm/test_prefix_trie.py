import hashlib
import random

import numpy as np
import pytest

from limes.llm import prefix_trie as pt

SCHEMA = "conv_id long, turn int, role string, text string, depth string, node int"


def slow_trie(turns, ids=()):
    """All nodes by walking every prefix of every conversation."""
    convs = {i: [] for i in ids}
    for conv, turn, role, text, *_ in turns:
        convs.setdefault(conv, []).append((turn is not None, turn or 0, role or "", text or ""))
    paths = {c: tuple((r, t) for *_, r, t in sorted(rows)) for c, rows in convs.items() if c is not None}
    members = {}
    for c, path in paths.items():
        for d in range(len(path) + 1):
            members.setdefault(path[:d], []).append(c)
    out = []
    for node, inside in members.items():
        below = [n for n in members if n[: len(node)] == node]
        children = lambda n: sum(len(m) == len(n) + 1 and m[: len(n)] == n for m in below)
        ends = ",".join(str(c) for c in sorted(inside) if len(paths[c]) == len(node))
        out.append((min(inside), len(node), min(members[node[:-1]]) if node else None, len(inside), children(node),
                    sum(children(n) == 0 for n in below), sum((len(members[n]) - 1) * len(n[-1][1].split()) for n in below if n),
                    hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(out, key=str)


def invented_turns():
    # Invented chats: shared openings, copies, one long chat and its near copy, odd rows.
    rng = random.Random(4)
    turns = []
    for c in range(0, 60):
        turns += [(c, t, rng.choice(["user", "assistant"]), rng.choice(["hi", "hi there", ""]), "x", 1) for t in range(rng.choice([1, 2, 5]))]
    for c in (70, 71, 72):
        turns += [(c, t * 3, "user", f"turn {t % 4}", "x", 1) for t in range(40)]
    turns += [(72, 200, "user", "one more", "x", 1), (80, None, None, None, "x", 1), (80, 1, "user", "hi", "x", 1), (80, 1, "user", "hi", "x", 1),
              (None, 1, "user", "hi", "x", 1), (81, 5, "", "", "x", 1), (82, 0, "user", "word " * 30_000, "x", 1)]
    return turns


@pytest.mark.parametrize("span,block", [(4096, 20_000), (7, 10), (10, 60)])
def test_trie_equals_a_slow_walk(spark, monkeypatch, span, block):
    # Small blocks make all tasks cut components together; small spans cut long conversations.
    monkeypatch.setattr(pt, "SPAN", span)
    turns = invented_turns()
    ids = spark.createDataFrame([(90,), (3,), (91,)], "conv_id long")
    got = pt.prefix_trie(spark.createDataFrame(turns, SCHEMA), ids, block).collect()
    assert sorted(map(tuple, got), key=str) == slow_trie(turns, [90, 91])


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert pt.prefix_trie(none).count() == 0
    only = pt.prefix_trie(none, spark.createDataFrame([(5,), (4,)], "conv_id long")).collect()
    assert list(map(tuple, only)) == slow_trie([], [4, 5])


def test_centroid_sums_equal_a_bottom_up_walk():
    rng = np.random.default_rng(6)
    for shape in ("random", "path", "star"):
        n = 400
        up = np.array([0] + [{"random": rng.integers(0, i), "path": i - 1, "star": 0}[shape] for i in range(1, n)])
        up[[0, 50]] = [0, 50]
        values = rng.integers(0, 9, (n, 2))
        want, weight = values.copy(), np.ones(n, np.int64)
        for i in range(n - 1, 0, -1):
            if up[i] != i:
                want[up[i]] += want[i]
                weight[up[i]] += weight[i]
        assert (pt.centroid_sums(up, weight, values) == want).all()
