"""Byte-level BPE: encoding with batched merges in padded matrices, and decoding."""

from __future__ import annotations

import base64
import heapq
import os
import re
import sys
import unicodedata
from functools import lru_cache
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from limes.llm.texts import slices
from limes.llm.word_memo import WordMemo

NONE = np.iinfo(np.int32).max
#: Upper ends of the length buckets in bytes; longer pieces merge through a heap.
WIDTHS = (2, 4, 6, 8, 12, 16, 24, 32, 64, 128, 256, 512)
#: Cells of one padded matrix at most.
CELLS = 1 << 20
#: Letters and digits that Unicode 16.0 added, first and last of each run, for Python versions that lack them.
NEW_LETTERS = (
    (0x1C89, 0x1C8A), (0xA7CB, 0xA7CD), (0xA7DA, 0xA7DC), (0x105C0, 0x105F3), (0x10D4A, 0x10D65), (0x10D6F, 0x10D85),
    (0x10EC2, 0x10EC4), (0x11380, 0x11389), (0x1138B, 0x1138B), (0x1138E, 0x1138E), (0x11390, 0x113B5),
    (0x113B7, 0x113B7), (0x113D1, 0x113D1), (0x113D3, 0x113D3), (0x11BC0, 0x11BE0), (0x13460, 0x143FA),
    (0x16100, 0x1611D), (0x16D40, 0x16D6C), (0x18CFF, 0x18CFF), (0x1E5D0, 0x1E5ED), (0x1E5F0, 0x1E5F0),
)
NEW_DIGITS = (
    (0x10D40, 0x10D49), (0x116D0, 0x116E3), (0x11BF0, 0x11BF9), (0x16130, 0x16139), (0x16D70, 0x16D79),
    (0x1CCF0, 0x1CCF9), (0x1E5F1, 0x1E5FA),
)


@lru_cache(maxsize=1)
def split_pattern() -> re.Pattern:
    """The pattern that cuts text into pieces: contractions, letters, digits
    and other signs with one space before them, then white space."""

    def ranges(major: str, new: tuple) -> str:
        kinds = ((unicodedata.category(chr(c))[0] == major, c) for c in range(sys.maxunicode + 1))
        runs = [[c for _, c in run] for hit, run in groupby(kinds, lambda k: k[0]) if hit]
        return "".join(f"\\U{run[0]:08x}-\\U{run[-1]:08x}" for run in [*runs, *new])

    letters, digits = ranges("L", NEW_LETTERS), ranges("N", NEW_DIGITS)
    white = "\\t-\\r \\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000"
    return re.compile(
        f"'s|'t|'re|'ve|'m|'ll|'d| ?[{letters}]+| ?[{digits}]+| ?[^{white}{letters}{digits}]+"
        f"|[{white}]+(?![^{white}])|[{white}]+")


class ByteBpe:
    """A vocabulary of byte strings whose ids are their merge ranks."""

    def __init__(self, path: str):
        with open(path, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.tokens = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            self.tokens[rank] = token
        self.bytes = np.array([ranks[bytes([b])] for b in range(256)], np.int32)
        pairs = [(ranks[t[:i]], ranks[t[i:]], r) for t, r in ranks.items() for i in range(1, len(t)) if t[:i] in ranks and t[i:] in ranks]
        left, right, rank = np.array(pairs, np.int64).T
        self._store(left << 32 | right, rank)
        self.memo = WordMemo(self.encode_strings)

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        return (keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> self.shift).astype(np.int64)

    def _store(self, keys: np.ndarray, ranks: np.ndarray) -> None:
        """An open hash table from token pair to merged rank."""
        bits = int(len(keys)).bit_length() + 2
        self.shift, self.mask = np.uint64(64 - bits), (1 << bits) - 1
        self.keys, self.ranks = np.full(1 << bits, -1, np.int64), np.full(1 << bits, NONE, np.int32)
        slot = self._slot(keys)
        while len(keys):
            first = np.zeros(len(keys), bool)
            first[np.unique(slot, return_index=True)[1]] = True
            placed = first & (self.keys[slot] < 0)
            self.keys[slot[placed]], self.ranks[slot[placed]] = keys[placed], ranks[placed]
            keys, ranks, slot = keys[~placed], ranks[~placed], (slot[~placed] + 1) & self.mask

    def pair_ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of each pair's merge, or NONE; negative ids are padding."""
        keys = np.where(right < 0, np.int64(-2), left.astype(np.int64) << 32 | right)
        slot = self._slot(keys)
        found, out = self.keys[slot], self.ranks[slot]
        missed = np.flatnonzero(found != keys)
        out[missed] = NONE
        missed = missed[found[missed] >= 0]
        while len(missed):
            slot[missed] = (slot[missed] + 1) & self.mask
            found = self.keys[slot[missed]]
            hit = found == keys[missed]
            out[missed[hit]] = self.ranks[slot[missed[hit]]]
            missed = missed[~hit & (found >= 0)]
        return out

    def merge_block(self, pieces: list[bytes], width: int) -> list[bytes]:
        """Ids of pieces of up to ``width`` bytes, one padded matrix row each.

        Each round every row merges its leftmost pair of lowest rank; rows
        without a pair left leave the matrix, which loses a column.
        """
        sizes = np.fromiter(map(len, pieces), np.int64, len(pieces))
        ids = np.full((len(pieces), width), -1, np.int32)
        ids[np.arange(width) < sizes[:, None]] = self.bytes[np.frombuffer(b"".join(pieces), np.uint8)]
        ranks = self.pair_ranks(ids[:, :-1].ravel(), ids[:, 1:].ravel()).reshape(len(pieces), width - 1)
        rows, out = np.arange(len(pieces)), [b""] * len(pieces)
        while len(rows):
            at = ranks.argmin(axis=1) if ranks.shape[1] else np.zeros(len(rows), np.int64)
            best = ranks[np.arange(len(rows)), at] if ranks.shape[1] else np.full(len(rows), NONE)
            over = best == NONE
            for row, done, size in zip(rows[over].tolist(), ids[over], (ids[over] >= 0).sum(axis=1).tolist()):
                out[row] = done[:size].tobytes()
            rows, ids, ranks, at, best = rows[~over], ids[~over], ranks[~over], at[~over, None], best[~over]
            if not len(rows):
                break
            np.put_along_axis(ids, at, best[:, None], axis=1)
            columns = np.arange(ids.shape[1] - 1)
            ids = np.take_along_axis(ids, columns + (columns > at), axis=1)
            columns = columns[:-1]
            ranks = np.take_along_axis(ranks, columns + (columns >= at), axis=1)
            for side in (at[:, 0] - 1, at[:, 0]):
                near = np.flatnonzero((side >= 0) & (side < ranks.shape[1]))
                ranks[near, side[near]] = self.pair_ranks(ids[near, side[near]], ids[near, side[near] + 1])
        return out

    def merge_long(self, piece: bytes) -> bytes:
        """The same merges for one very long piece, in the order of a heap."""
        ids = self.bytes[np.frombuffer(piece, np.uint8)]
        heap = [(r, i, i + 1) for i, r in enumerate(self.pair_ranks(ids[:-1], ids[1:]).tolist()) if r != NONE]
        heapq.heapify(heap)
        ids = ids.tolist()
        after, before = list(range(1, len(ids) + 1)), list(range(-1, len(ids) - 1))
        join = lambda i, j: self.tokens[ids[i]] + self.tokens[ids[j]]
        ranks = {self.tokens[r]: r for r in range(len(self.tokens))}
        while heap:
            rank, i, j = heapq.heappop(heap)
            if ids[i] < 0 or after[i] != j or ids[j] < 0 or ranks.get(join(i, j)) != rank:
                continue
            ids[i], ids[j] = rank, -1
            after[i] = k = after[j]
            if k < len(ids):
                before[k] = i
            for a, b in ((before[i], i), (i, k)):
                if a >= 0 and b < len(ids) and (r := ranks.get(join(a, b))) is not None:
                    heapq.heappush(heap, (r, a, b))
        return np.array([i for i in ids if i >= 0], "<u4").tobytes()

    def encode_pieces(self, pieces: list[bytes]) -> list[bytes]:
        """Ids of each piece as little-endian 32-bit bytes."""
        out = [b""] * len(pieces)
        sizes = np.fromiter(map(len, pieces), np.int64, len(pieces))
        bucket = np.searchsorted(WIDTHS, sizes)
        for b in np.unique(bucket):
            members = np.flatnonzero(bucket == b)
            if b == len(WIDTHS):
                for i in members:
                    out[i] = self.merge_long(pieces[i])
                continue
            for low in range(0, len(members), rows := CELLS // WIDTHS[b]):
                part = members[low : low + rows].tolist()
                for i, ids in zip(part, self.merge_block([pieces[i] for i in part], WIDTHS[b])):
                    out[i] = ids
        return out

    def encode_strings(self, strings: list[str]) -> list[bytes]:
        split = list(map(split_pattern().findall, strings))
        pieces = dict.fromkeys(p for parts in split for p in parts)
        ids = dict(zip(pieces, self.encode_pieces([p.encode() for p in pieces])))
        return [b"".join(map(ids.__getitem__, parts)) for parts in split]

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))


@lru_cache(maxsize=2)
def vocabulary(path: str) -> ByteBpe:
    """The vocabulary of a rank file, read once by each worker process."""
    return ByteBpe(path)


def encode_documents(docs: DataFrame, ranks: str) -> DataFrame:
    """``docs`` with ``token_ids``: each text's ids as little-endian unsigned 32-bit integers.

    ``ranks`` names a rank file that every worker can open. Null texts are
    encoded as empty ones. Special tokens are ordinary text. A column that is
    already called ``token_ids`` is replaced.
    """
    docs = docs.drop("token_ids")
    schema = docs.select("*", F.lit(b"").alias("token_ids")).schema

    def encode(batches):
        for batch, texts in slices(batches):
            ids = vocabulary(ranks).memo.encode(texts)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(ids, pa.binary())], schema.names)

    return docs.mapInArrow(encode, schema)


def decode_documents(encoded: DataFrame, ranks: str) -> DataFrame:
    """``encoded`` with ``decoded``, the bytes that ``token_ids`` stand for; null ids give no bytes."""
    encoded = encoded.drop("decoded")
    schema = encoded.select("*", F.lit(b"").alias("decoded")).schema

    def decode(batches):
        for batch in batches:
            ids = batch.column("token_ids").to_pylist()
            for low in range(0, len(ids), 256):
                found = [vocabulary(ranks).decode(i or b"") for i in ids[low : low + 256]]
                yield pa.RecordBatch.from_arrays([*batch.slice(low, 256).columns, pa.array(found, pa.binary())], schema.names)

    return encoded.mapInArrow(decode, schema)


def default_ranks() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def document_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Length and digests of every document's ids and of the bytes they decode to."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    encoded = encode_documents(docs, default_ranks()).select("doc_id", "token_ids")
    return decode_documents(encoded, default_ranks()).select(
        "doc_id", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
