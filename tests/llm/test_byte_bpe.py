import base64
import hashlib
import os
import random
import sys

import numpy as np
import pytest
import tiktoken

from limes.llm import byte_bpe

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
PATH = byte_bpe.default_ranks()


@pytest.fixture(scope="module")
def library():
    ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, open(PATH, "rb"))}
    return tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


def odd_texts():
    rng = random.Random(1)  # invented texts from many scripts and odd white space
    signs = ["a", "b", "the", " ", "  ", "\n", "\t", "\r\n", "'s", "'", "12", "é", "ß", "語", "😀", " ", "\x1c", "\x85", "!!", "·", "½", "x́"]
    texts = ["".join(rng.choices(signs, k=rng.choice([1, 4, 30, 300]))) for _ in range(400)]
    return texts + ["", " ", "  a", "a  ", " a b", "<|endoftext|>", "語" * 3000, "ab" * 5000, "-" * 1500, "the cat " * 20_000, " " * 900 + "x"]


def test_ids_equal_the_library(library):
    bpe = byte_bpe.ByteBpe(PATH)
    texts = odd_texts()
    for _ in range(2):  # the second time from memory
        for text, ids in zip(texts, bpe.memo.encode(texts)):
            assert np.frombuffer(ids, "<u4").tolist() == library.encode_ordinary(text), text[:60]
            assert bpe.decode(ids) == text.encode()


def test_every_code_point_splits_as_in_the_library(library):
    bpe = byte_bpe.ByteBpe(PATH)
    signs = [chr(c) for c in range(sys.maxunicode + 1) if not 0xD800 <= c <= 0xDFFF]
    texts = ["".join(f"a{s}a1{s}1.{s}. {s}" for s in signs[low : low + 2000]) for low in range(0, len(signs), 2000)]
    for text, ids in zip(texts, bpe.memo.encode(texts)):
        assert np.frombuffer(ids, "<u4").tolist() == library.encode_ordinary(text)


def test_documents_round_trip(spark, tmp_path, library):
    texts = [None, *odd_texts()]
    docs = spark.createDataFrame([(i, t, b"x", "y") for i, t in enumerate(texts)], "doc_id long, text string, token_ids binary, decoded string")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    got = {r.doc_id: r for r in byte_bpe.document_tokens(spark, str(tmp_path)).collect()}
    for i, text in enumerate(texts):
        ids = np.array(library.encode_ordinary(text or ""), "<u4")
        assert tuple(got[i]) == (i, len(ids), hashlib.sha256(ids.tobytes()).hexdigest(), hashlib.sha256((text or "").encode()).hexdigest())
    assert byte_bpe.encode_documents(docs.limit(0), PATH).count() == 0
