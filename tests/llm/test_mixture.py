import math
import random

from pyspark.sql import functions as F

from limes.llm import mixture

SCHEMA = "doc_id long, text string, source string, n_chars long, size string, key string"


def slow_targets(sizes):
    """Share by weight, move what is above a limit to the rest, and again."""
    names = sorted((s for s in sizes if s is not None), key=lambda s: s.encode("utf-32-be")) + [None] * (None in sizes)
    weight = {s: i % 3 + 1 for i, s in enumerate(names)}
    total, fixed = sum(sizes.values()), {}
    while True:
        free = [s for s in names if s not in fixed]
        left = total - sum(fixed.values())
        target = {s: left * weight[s] / sum(weight[x] for x in free) for s in free}
        above = {s: 3 * sizes[s] for s in free if target[s] > 3 * sizes[s]}
        if not above:
            return fixed | target
        fixed |= above


def rows():
    rng = random.Random(2)  # invented documents with one large source
    sources = ["big"] * 60 + ["a", "b", "é", "Z", None, "tiny"] * 6 + ["blank"]
    out = [(i, " ".join(["w"] * rng.choice([1, 5, 90])), s, 1, "x", "y") for i, s in enumerate(sources)]
    out[-1] = (len(out) - 1, None, "blank", 0, "x", "y")
    return out + [out[0], (None, "no id\there", "a", 1, "x", "y"), (None, "", None, 1, "x", "y")]


def test_budgets_are_met_exactly(spark):
    data = rows()
    sizes = {}
    for _, text, source, *_ in data:
        sizes[source] = sizes.get(source, 0) + len((text or "").split())
    want = slow_targets(sizes)
    docs = spark.createDataFrame(data, SCHEMA)
    source = {d[0]: d[2] for d in data[:-2]}
    got = mixture.mix(docs).collect()
    assert len(got) == len(data)
    taken = {}
    for r in got:
        if r.doc_id is not None:
            s = source[r.doc_id]
            assert math.isclose(r.target, want[s], rel_tol=1e-9) and r.source_size == sizes[s]
            taken[s] = taken.get(s, 0) + r.taken
        assert 0 <= r.taken <= 3 * r.size
    for s in set(sizes) - {"a", None}:
        assert taken[s] == math.floor(want[s] + 1e-9)
    assert sorted(map(str, got)) == sorted(map(str, mixture.mix(docs.repartition(5)).collect()))


def test_mixed_documents_repeat_whole_rows(spark):
    docs = spark.createDataFrame(rows()[:-3], SCHEMA)
    times = {r.doc_id: math.ceil(r.taken / r.size) for r in mixture.mix(docs).where("taken > 0").collect()}
    out = mixture.mixed_documents(docs)
    assert out.columns == docs.columns
    assert {r.doc_id: r["count"] for r in out.groupBy("doc_id").count().collect()} == times
    assert out.exceptAll(out.join(docs, docs.columns, "left_semi")).where(F.col("source").isNotNull()).count() == 0


def test_columns_may_have_any_names(spark):
    docs = spark.createDataFrame(rows()[:-3], "doc_id long, text string, source string, times long, document string, key string")
    out = mixture.mixed_documents(docs)
    assert out.columns == docs.columns and out.select("doc_id").distinct().count() > 50


def test_empty_table(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert mixture.mix(empty).count() == 0 and mixture.mixed_documents(empty).count() == 0
