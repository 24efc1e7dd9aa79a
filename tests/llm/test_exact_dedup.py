import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

from limes.llm import exact_dedup
from limes.llm.stores import new_folder

SCHEMA = "doc_id long, text string, file string, digest int, _metadata string"


def slow_groups(rows):
    """``{row number: (keep_id, group_size)}`` by comparing all texts."""
    groups = {}
    for i, text in rows:
        groups.setdefault(re.sub("[\x20\x09-\x0d]", "", text or ""), []).append((-len(text or ""), i))
    return sorted((i, min(g)[1], len(g), i == min(g)[1], hashlib.sha256(body.encode()).hexdigest())
                  for body, g in groups.items() for _, i in g)


def invented_rows():
    # Invented documents: copies with other white space, odd characters, a group with a third of all rows.
    rng = random.Random(8)
    base = ["", None, " \n", "a b", "ab", "a b", "é\t字", "x" * 200_000, "\x00a", "a\x00", "A b", "\x0b\x0c\r", "ß", "ss"]
    texts = base + [rng.choice(base[3:]) for _ in range(150)] + ["same  text"] * 40 + ["same text"] * 60 + [str(i) for i in range(50)]
    return [(i * 3 + 1, t) for i, t in enumerate(texts)]


def written(spark, rows):
    folder = new_folder(spark, "test-documents")
    spark.createDataFrame([(i, t, "x", 1, "y") for i, t in rows], SCHEMA).repartition(4).write.parquet(folder)
    return folder


@pytest.mark.parametrize("digest", [exact_dedup.sha256, lambda text: F.length(text).cast("string")])
def test_groups_equal_a_comparison_of_all_texts(spark, digest):
    # The second digest is weak on purpose: differing texts share it and must still be told apart.
    rows, index = invented_rows(), new_folder(spark, "test-index")
    source = written(spark, rows)
    exact_dedup.update_index(spark, source, index, digest)
    got = sorted(map(tuple, exact_dedup.labelled(spark, source, index, digest).collect()))
    assert [r[:4] for r in got] == [r[:4] for r in slow_groups(rows)]
    if digest is exact_dedup.sha256:
        assert got == slow_groups(rows)


def test_index_grows_with_arriving_files(spark):
    rows, index = invented_rows(), new_folder(spark, "test-index")
    source = written(spark, rows[:120])
    exact_dedup.update_index(spark, source, index, files_per_batch=2)
    exact_dedup.update_index(spark, source, index)  # nothing new
    spark.createDataFrame([(i, t, "x", 1, "y") for i, t in rows[120:]], SCHEMA).write.mode("append").parquet(source)
    exact_dedup.update_index(spark, source, index)
    assert sorted(map(tuple, exact_dedup.labelled(spark, source, index).collect())) == slow_groups(rows)


def test_repeated_rows_missing_ids_and_empty_table(spark):
    index = new_folder(spark, "test-index")
    source = written(spark, [(1, "a"), (1, "a"), (None, "a"), (None, "b")])
    exact_dedup.update_index(spark, source, index)
    got = [tuple(r)[:4] for r in exact_dedup.labelled(spark, source, index).collect()]
    assert sorted(got, key=str) == sorted([(1, 1, 3, True), (1, 1, 3, False), (None, 1, 3, False), (None, None, 1, True)], key=str)
    empty, index = written(spark, []), new_folder(spark, "test-index")
    exact_dedup.update_index(spark, empty, index)
    assert exact_dedup.labelled(spark, empty, index).count() == 0


def test_documents_table(spark, root001):
    rows = [tuple(r) for r in spark.read.parquet(f"{root001}/documents.parquet").select("doc_id", "text").collect()]
    assert sorted(map(tuple, exact_dedup.document_copies(spark, root001).collect())) == slow_groups(rows)
