import random

import numpy as np
import xxhash

from limes.llm import simhash

SCHEMA = "doc_id long, text string, bits string, component string"


def slow_fingerprint(text):
    words = []
    for word in "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "").replace("\t", " ").replace("\n", " ").split(" "):
        words += [word] if word else []
    shingles = [" ".join(words[i : i + 3]) for i in range(len(words) - 2)] or ([" ".join(words)] if words else [])
    hashes = [xxhash.xxh64(s.encode(), seed=42).intdigest() for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def slow_groups(prints):
    """Smallest id reachable, by an all-pairs walk."""
    group = {i: i for i, _ in prints}
    moved = True
    while moved:
        moved = False
        for i, a in prints:
            for j, b in prints:
                if (a ^ b).bit_count() <= 3 and group[j] < group[i]:
                    group[i], moved = group[j], True
    return group


def test_groups_equal_an_all_pairs_walk(spark):
    # Invented documents: copies, one-word edits, odd rows.
    rng = random.Random(5)
    base = [" ".join(rng.choices(["ab", "Cd", "éf", "gh", "ij", "kl", "mn", "op"], k=rng.choice([2, 30, 400]))) for _ in range(25)]
    texts = base + base[:5] + [t.replace("ab", "xy", 1) for t in base] + [None, "", " \n", "one", "ONE", "a b c", "word " * 50_000]
    rows = [(i + 10, t, "x", "y") for i, t in enumerate(texts)]
    got = {r.doc_id: r for r in simhash.near_duplicate_groups(spark.createDataFrame(rows, SCHEMA)).collect()}
    prints = [(i, slow_fingerprint(t)) for i, t, *_ in rows]
    want = slow_groups(prints)
    assert len(got) == len(rows) and len(set(want.values())) < len(rows) - 8
    for i, bits in prints:
        assert got[i].fingerprint == f"{bits:016x}" and got[i].component_id == want[i]


def test_empty_table(spark):
    assert simhash.near_duplicate_groups(spark.createDataFrame([], SCHEMA)).count() == 0


def test_bit_sliced_links_equal_popcounts():
    rng = np.random.default_rng(1)
    bits = rng.integers(0, 2**63, 40, dtype=np.uint64)
    near = np.concatenate([bits ^ np.uint64(m) for m in (0, 1, 3, 7, 15, 1 << 60 | 5, 31)])
    for radius in (0, 1, 2, 3, 4, 5):
        links = np.unpackbits(simhash.linked_lanes(near, radius), axis=1, count=len(near)).astype(bool)
        far = np.bitwise_count(near[:, None] ^ near[None, :]) > radius
        np.fill_diagonal(far, True)
        assert (links == ~far).all()


def test_large_buckets_are_cut_without_losing_links(spark):
    # A chain of fingerprints, each one bit from the next, in blocks of four.
    chain = [(1 << k) - 1 for k in range(0, 60)]
    prints = spark.createDataFrame([(b,) for b in chain], "bits long")
    from limes.llm.components import connected_components
    out = connected_components(simhash.fingerprint_links(prints, 3, block=4)).collect()
    assert {r.node for r in out} == set(chain) and {r.component for r in out} == {0}


def test_one_document_of_each_group_stays(spark):
    # Invented documents: copies with repeated, missing and shared ids, a lone text, and columns named like inner ones.
    rows = [(3, "a b c d"), (1, "A b c d"), (1, "A b c d"), (None, "a b c d"), (2, None), (5, ""), (4, "lone text here"),
            (3, "other words stand here"), (None, "no id at all"), (None, "no id at all")]
    docs = spark.createDataFrame([(i, t, "x", "y") for i, t in rows], "doc_id long, text string, row string, document string")
    kept = simhash.without_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted((r[:2] for r in kept.collect()), key=str) == sorted(
        [(1, "A b c d"), (2, None), (4, "lone text here"), (3, "other words stand here"), (None, "no id at all")], key=str)
