import hashlib
import math
import random
import re
import zlib

from limes.llm import importance

SCHEMA = "doc_id long, text string, score string, rank int"


def features(text):
    lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
    return len(words), [" ".join(words[i : i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1)]


def slow_draw(docs, target, percent, min_words):
    bucket = lambda f: zlib.crc32(f.encode()) % 10000
    s, t = [0] * 10000, [0] * 10000
    for texts, counts in ((docs.values(), s), (target, t)):
        for text in texts:
            for f in features(text)[1]:
                counts[bucket(f)] += 1
    gain = [math.floor(1000 * math.log((a + 1) * (sum(s) + 10000) / ((b + 1) * (sum(t) + 10000)))) for a, b in zip(t, s)]
    out, able = {}, []
    for i, text in docs.items():
        n, found = features(text)
        weight = sum(gain[bucket(f)] for f in found)
        u = (int(hashlib.sha256(f"42:{i}".encode()).hexdigest()[:8], 16) + 0.5) / 4294967296
        out[i] = [len(found), weight, weight + math.floor(-1000 * math.log(-math.log(u))), None]
        able += [i] if n >= min_words else []
    able.sort(key=lambda i: (-out[i][2], i))
    for rank, i in enumerate(able[: percent * len(able) // 100], 1):
        out[i][3] = rank
    return out


def test_draw_equals_a_slow_one(spark):
    # Invented documents: several scripts, odd separators, long words, copies and empty texts.
    rng = random.Random(3)
    words = ["Ab", "cd", "É", "straße", "字", "x1", "9", "it's", "a-b", " ", "\x00", "\x7f", "İ", "q" * 300]
    texts = [rng.choice(["", "\n", "--"]) + rng.choice([" ", "\n", ", "]).join(rng.choices(words, k=rng.choice([1, 2, 3, 30, 200]))) for _ in range(150)]
    texts += [None, "", " ", "word", "two words", texts[0], "z" * 100_000, "very long " * 200_000]
    docs, target = dict(enumerate(texts, 5)), ["cd ab cd", None, "字 x1"]
    frame = spark.createDataFrame([(i, t, "x", 1) for i, t in docs.items()], SCHEMA).repartition(5)
    got = importance.resample(frame, spark.createDataFrame([(t,) for t in target], "text string"), 30, 4)
    assert {r.doc_id: list(r)[1:] for r in got.collect()} == slow_draw(docs, target, 30, 4)


def test_registered_tables(spark, root001):
    docs = {r.doc_id: r.text for r in spark.read.parquet(f"{root001}/documents.parquet").collect()}
    target = [r.text for r in spark.read.parquet(f"{root001}/benchmark.parquet").collect()]
    got = {r.doc_id: list(r)[1:] for r in importance.benchmark_resampling(spark, root001).collect()}
    assert got == slow_draw(docs, target, 5, 20)


def test_empty_tables_and_missing_ids(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert importance.resample(none, none).count() == 0
    odd = spark.createDataFrame([(None, "a b", "x", 1), (None, "a b", "x", 1), (1, None, "x", 1)], SCHEMA)
    got = importance.resample(odd, none, percent=100, min_words=1).collect()
    assert sorted(r["rank"] or 0 for r in got) == [0, 1, 2] and len(got) == 3
