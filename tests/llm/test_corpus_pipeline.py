import corpus_pipeline

from limes.llm import labelled


def test_stages_keep_clean_documents_and_drop_marked_ones(spark, root0001):
    docs = spark.read.parquet(f"{root0001}/documents.parquet")
    out = corpus_pipeline.run(spark, root0001)
    assert out.columns[: len(docs.columns)] == docs.columns and len(out.columns) > len(docs.columns)
    kept = {r.doc_id for r in out.select("doc_id").distinct().collect()}
    labels = spark.read.parquet(f"{root0001}/labels.parquet").where(~labelled.held_out()).collect()
    toxic = {r.doc_id for r in labels if r.toxic == 1}
    assert kept and len(kept & toxic) <= 0.1 * len(toxic)
    assert out.select("doc_id", "text").exceptAll(out.select("doc_id", "text").join(docs.select("doc_id", "text"), ["doc_id", "text"], "left_semi")).count() == 0
