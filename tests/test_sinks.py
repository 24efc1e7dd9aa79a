from limes.session import checkpoint_dir
from limes.sources import sinks


def test_every_text_comes_back(spark):
    # Invented values that a CSV file could confuse.
    texts = [None, "NA", "\\NA", "\\\\NA", "na", "", " a ", "a\nb", "a\r\nb", "a\rb", 'q"uote,"', "\\", "NA\n", "x,y", "'"]
    rows = [(i % 3, t, t, float(i)) for i, t in enumerate(texts)] * 2
    df = spark.createDataFrame(rows, "k int, a string, b string, n double")
    path = sinks.run_folder(spark, "test")
    sinks.write_csv(df, path)
    assert sorted(sinks.read_csv(spark, path, df.schema).collect(), key=str) == sorted(df.collect(), key=str)
    named = spark.createDataFrame([(t, k, None) for k in ("NA", "\\NA", "b") for t in texts], "a string, kind string, n double")
    sinks.write_by_category(named, path + "-kinds", "kind")
    back = sinks.read_csv(spark, path + "-kinds", named.schema).select(named.columns)
    assert sorted(back.collect(), key=str) == sorted(named.collect(), key=str)


def test_checkpoint_folder_stays_the_same(spark):
    assert len({checkpoint_dir(spark) for _ in range(4)}) == 1
