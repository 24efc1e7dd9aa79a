import random
import tracemalloc

import numpy as np
from pyspark.sql import functions as F

from limes.llm import likelihood_rules, neighbour_quality, toxicity
from limes.llm.labelled import held_out

DOCS, LABELS = "doc_id long, text string, label string, score string, bucket string", "doc_id long, quality int, toxic int"


def invented(n=600):
    """Invented documents: toxic ones hold a made-up insult, bad ones shout or repeat themselves."""
    rng = random.Random(8)
    parts = ["ba", "do", "ki", "lu", "mer", "son", "ta", "vi"]
    docs, labels = [], []
    for i in range(n):
        words = ["".join(rng.choices(parts, k=rng.choice([1, 2, 3]))) for _ in range(rng.choice([60, 200]))]
        toxic, good = i % 5 == 0, i % 4 != 1
        if toxic:
            words[rng.randrange(len(words))] = "zwurgle"
        text = " ".join(words)
        if not good:
            text = text.upper().replace(" ", "!! ") if i % 8 == 1 else " ".join(w for w in words[:9] for _ in range(12)) + " zwurgle" * toxic
        docs.append((i, text, "x", "y", "z"))
        labels.append((i, int(good), int(toxic)))
    odd = [None, "", " \n ", "語" * 10, "word " * 100_000]
    return docs + [(n + i, t, "x", "y", "z") for i, t in enumerate(odd)] + docs[:2], labels + [(None, 1, 1), (5, None, None), (n, 1, 0)]


def test_held_out_accuracy(spark):
    data, marks = invented()
    docs, labels = spark.createDataFrame(data, DOCS).cache(), spark.createDataFrame(marks, LABELS)
    train = labels.where(~held_out())
    for label, scored in (("toxic", toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs, train))),
                          ("quality", neighbour_quality.score_quality(docs, neighbour_quality.fit_neighbours(docs, train)))):
        rows = scored.collect()
        assert len(rows) == len(data) and all(0 <= r.score <= 1 and r.predicted in (0, 1) for r in rows)
        tested = scored.join(labels.where(held_out()), "doc_id").where(F.col(label).isNotNull())
        right, n = tested.agg(F.avg((F.col("predicted") == F.col(label)).cast("int")), F.count("*")).first()
        assert n > 100 and right > 0.95, (label, right)


def test_filters_follow_the_scores(spark):
    data, marks = invented(200)
    docs, labels = spark.createDataFrame(data, DOCS), spark.createDataFrame(marks, LABELS)
    for model, score, keep, want in (
            (toxicity.fit_toxicity(docs, labels), toxicity.score_toxicity, toxicity.without_toxic, 0),
            (neighbour_quality.fit_neighbours(docs, labels), neighbour_quality.score_quality, neighbour_quality.with_quality, 1)):
        kept = keep(docs, model)
        assert kept.schema == docs.schema
        assert sorted(r.doc_id for r in kept.collect()) == sorted(r.doc_id for r in score(docs, model).where(F.col("predicted") == want).collect())


def test_without_rows_or_labels(spark):
    data, _ = invented(10)
    docs, none = spark.createDataFrame(data, DOCS), spark.createDataFrame([], LABELS)
    for module, fit, score in ((toxicity, "fit_toxicity", "score_toxicity"), (neighbour_quality, "fit_neighbours", "score_quality")):
        model = getattr(module, fit)(docs, none)
        assert {round(r.score, 6) for r in getattr(module, score)(docs, model).collect()} == {0.5}
        assert getattr(module, score)(docs.limit(0), model).count() == 0
        one_kind = spark.createDataFrame([(i, 1, 1) for i in range(5)], LABELS)
        assert all(r.score > 0.9 for r in getattr(module, score)(docs, getattr(module, fit)(docs, one_kind)).collect())


def slow_statistics(text):
    words = "".join(" " if c in " \t\n\v\f\r" else c for c in text).split(" ")
    words = [w for w in words if w]
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    covered = {j for i, w in enumerate(windows) if windows.count(w) > 1 for j in range(i, i + 3)}
    lines = [x for x in text.split("\n") if any(c not in " \t\v\f\r" for c in x)]
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text),
            sum(x in lines[:i] for i, x in enumerate(lines)), len(covered))


def test_rule_statistics_equal_a_plain_count():
    rng = random.Random(3)
    for _ in range(300):
        text = "".join(rng.choices(["a", "b", "é#", " ", " ", "\n", "\t", "\x85", "|", "a b c ", "\r\n"], k=rng.choice([0, 3, 40, 120])))
        assert likelihood_rules.statistics(text) == slow_statistics(text)


def test_likelihood_rules_keep_what_is_like_trusted_text(spark):
    data, marks = invented()
    docs = spark.createDataFrame(data, DOCS)
    good = {i for i, quality, _ in marks if quality and i is not None}
    ratios = likelihood_rules.log_ratios(docs.where(F.col("doc_id").isin(list(good)[:300])), docs)
    rows = likelihood_rules.apply_rules(docs, ratios).collect()
    assert len(rows) == len(data)
    for r in rows:
        if r.doc_id < 600:
            assert r.kept == (r.doc_id in good), r
        else:
            assert r.base_failed and not r.kept
    assert likelihood_rules.apply_rules(docs.limit(0), ratios).count() == 0
    assert np.isfinite(likelihood_rules.log_ratios(docs.limit(0), docs.limit(0))).all()


def test_copies_of_a_trusted_text_are_kept(spark, tmp_path):
    data, marks = invented(200)
    text = " ".join(str(7919 * i) for i in range(1, 121))
    copies = [(1000 + i, text) for i in range(150)]
    spark.createDataFrame([d[:2] for d in data] + copies, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame(marks + [(i, 1, 0) for i, _ in copies], LABELS).write.parquet(f"{tmp_path}/labels.parquet")
    rows = likelihood_rules.document_quality_rules(spark, str(tmp_path)).where("doc_id >= 1000").collect()
    assert len(rows) == 150 and all(r.kept for r in rows)


def test_texts_at_work_at_once_take_little_memory():
    # Invented letters stand for text without repeats, whose n-grams take the most room.
    text = "".join(random.Random(5).choices("abcdefghijklmnopqrstuvwxyz ", k=toxicity.CHARACTERS))
    tracemalloc.start()
    toxicity.present([text])
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 60e6


def test_many_different_insults_are_learnt(spark):
    # Invented words stand for insults; each toxic text holds one of 300.
    rng = random.Random(2)
    word = lambda size: "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=size))
    common, insults = [word(rng.randint(3, 9)) for _ in range(500)], [word(8) for _ in range(300)]
    rows = []
    for i in range(9000):
        toxic = i % 4 == 0
        rows.append((i, " ".join(rng.choices(common, k=12) + [insults[i // 4 % 300]] * toxic), int(toxic)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int").repartition(4)
    model = toxicity.fit_toxicity(docs.where("doc_id < 7200"), docs.select("doc_id", "toxic"))
    found = toxicity.score_toxicity(docs.where("doc_id >= 7200"), model).join(docs, "doc_id")
    caught, marked = found.agg(F.avg(F.expr("if(toxic = 1, predicted, null)")), F.avg(F.expr("if(toxic = 0, predicted, null)"))).first()
    assert caught > 0.9 and marked < 0.02


def test_terms_of_many_long_texts_take_little_memory():
    texts = [f"{i} some words " * 1_500 for i in range(50)]
    tracemalloc.start()
    shares = neighbour_quality.term_shares(texts)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert (shares == np.vstack([neighbour_quality.term_shares([t]) for t in texts])).all()
    assert peak < 25e6
