import os
import zlib

import numpy as np
from tokenizers import Tokenizer

from limes.llm import token_planes

SCHEMA = "doc_id long, text string, start long, token_ids string, part string"
PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_files_hold_every_document_in_order(spark, tmp_path):
    # Invented documents with odd white space, a very long text, null text and null id.
    texts = ["plain words here", None, "", " lead", "two  spaces \n end ", "<|endoftext|> x", "été 語 😀", "long text " * 40_000, "a"] * 3
    rows = [(100 - i, t, 1, "x", "y") for i, t in enumerate(texts)] + [(None, "no id", 1, "x", "y")]
    spark.createDataFrame(rows, SCHEMA).repartition(4).write.parquet(str(tmp_path / "documents.parquet"))
    got = sorted(token_planes.document_token_files(spark, str(tmp_path)).collect(), key=lambda r: r.start)
    library = Tokenizer.from_file(PATH)
    start = 0
    for r, (doc_id, text, *_) in zip(got, sorted(rows, key=lambda r: (r[0] is not None, r[0])), strict=True):
        ids = np.array(library.encode(text or "", add_special_tokens=False).ids + [0], "<u4")
        assert tuple(r) == (doc_id, start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)


def test_ranges_and_wide_ids(tmp_path):
    ids = np.random.default_rng(0).integers(0, 2**32, 3 * token_planes.BLOCK + 5, dtype=np.uint32)
    import pyarrow.fs as fs
    local, path = fs.LocalFileSystem(), str(tmp_path / "x")
    writer = token_planes.PlaneWriter(local.open_output_stream(path))
    for i, part in enumerate(np.array_split(ids, 7)):
        writer.add(i, part.tobytes())
    writer.close()
    with local.open_input_file(path) as file:
        reader = token_planes.PlaneReader(file)
        assert reader.size == len(ids) and (np.concatenate([p for *_, p in reader]) == ids).all()
        for a, b in ((0, 0), (5, 9), (token_planes.BLOCK - 1, token_planes.BLOCK + 1), (10, len(ids))):
            assert (reader.ids(a, b) == ids[a:b]).all()


def test_empty_table(spark, tmp_path):
    spark.createDataFrame([], SCHEMA).write.parquet(str(tmp_path / "documents.parquet"))
    assert token_planes.document_token_files(spark, str(tmp_path)).count() == 0
