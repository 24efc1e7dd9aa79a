"""Token files: ids cut into blocks, each stored as compressed byte planes."""

from __future__ import annotations

import os
import struct
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from limes.llm.stores import create_file, new_folder, one_task_each, open_store
from limes.llm.texts import slices
from limes.llm.word_memo import WordMemo

MAGIC = b"IDPLANE1"
#: Ids in a block.
BLOCK = 1 << 16
#: For each block: place in the file, ids before it, and compressed bytes of its four planes.
INDEX = np.dtype([("at", "<u8"), ("first", "<u8"), ("planes", "<u4", 4)])
#: For each document: id, whether it has one, and number of tokens.
DOCUMENT = np.dtype([("doc_id", "<i8"), ("known", "u1"), ("tokens", "<u8")])
FOOTER = struct.Struct("<QQQQ8s")


class PlaneWriter:
    """Writes documents' ids one after another.

    A block of ids is transposed so that the lowest bytes of all its ids come
    first, then the next ones. Each of the four planes is compressed on its
    own, which suits the nearly constant high bytes. The block index, the
    document table and their places end the file.
    """

    def __init__(self, stream):
        self.stream, self.at, self.held, self.size, self.written = stream, 0, [], 0, 0
        self.blocks, self.documents, self.compress = [], [], zstandard.ZstdCompressor(level=1).compress

    def _put(self, data: bytes) -> int:
        self.stream.write(data)
        self.at += len(data)
        return len(data)

    def add(self, doc_id: int | None, ids: bytes) -> None:
        """``ids`` are little-endian unsigned 32-bit integers."""
        self.documents.append((doc_id or 0, doc_id is not None, len(ids) // 4))
        self.held.append(ids)
        self.size += len(ids) // 4
        if self.size >= BLOCK:
            self._cut(BLOCK)

    def _cut(self, least: int) -> None:
        ids = np.frombuffer(b"".join(self.held), "<u4")
        while len(ids) >= least and len(ids):
            block, ids = ids[:BLOCK], ids[BLOCK:]
            at, planes = self.at, block.view(np.uint8).reshape(-1, 4).T
            self.blocks.append((at, self.written, tuple(self._put(self.compress(p.tobytes())) for p in planes)))
            self.written += len(block)
        self.held, self.size = [ids.tobytes()], len(ids)

    def close(self) -> None:
        self._cut(1)
        index, count = self.at, len(self.blocks)
        self._put(np.array(self.blocks, INDEX).tobytes())
        table = self.at
        self._put(self.compress(np.array(self.documents, DOCUMENT).tobytes()))
        self._put(FOOTER.pack(index, count, table, self.written, MAGIC))
        self.stream.close()


class PlaneReader:
    """Reads a token file by range: any run of ids costs the blocks it touches."""

    def __init__(self, file):
        self.file = file
        size = file.size()
        index, count, table, self.size, magic = FOOTER.unpack(file.read_at(FOOTER.size, size - FOOTER.size))
        if magic != MAGIC:
            raise ValueError("not a token file")
        self.expand = zstandard.ZstdDecompressor().decompress
        self.blocks = np.frombuffer(file.read_at(count * INDEX.itemsize, index), INDEX)
        self.documents = np.frombuffer(self.expand(file.read_at(size - FOOTER.size - table, table)), DOCUMENT)
        self.last = None, None

    def _block(self, number: int) -> np.ndarray:
        if self.last[0] != number:
            at, _, sizes = self.blocks[number]
            data, cuts = self.file.read_at(int(sizes.sum()), int(at)), [0, *np.cumsum(sizes).tolist()]
            planes = [np.frombuffer(self.expand(data[a:b]), np.uint8) for a, b in zip(cuts, cuts[1:])]
            self.last = number, np.stack(planes, axis=1).reshape(-1).view("<u4")
        return self.last[1]

    def ids(self, start: int, stop: int) -> np.ndarray:
        """The ids from ``start`` up to ``stop``."""
        parts = [self._block(b)[max(0, start - b * BLOCK) : stop - b * BLOCK] for b in range(start // BLOCK, -(-stop // BLOCK))]
        return np.concatenate(parts) if parts else np.empty(0, "<u4")

    def __iter__(self) -> Iterator[tuple[int | None, int, np.ndarray]]:
        """``(doc_id, start, ids)`` of every document in order."""
        start = 0
        for doc_id, known, tokens in self.documents.tolist():
            yield doc_id if known else None, start, self.ids(start, start + tokens)
            start += tokens


class PlainEncoder:
    """Encodes texts exactly as the tokenizer file alone would, much sooner.

    Words that the memory does not know are encoded together, as one text, and
    the ids are then cut where the words end: each id stands for a known number
    of bytes. Texts that hold a special token are encoded whole.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        vocabulary = self.tokenizer.get_vocab()
        self.sizes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self.sizes[list(vocabulary.values())] = list(map(len, vocabulary))  # a byte is written as one character
        self.memo = WordMemo(self._strings)

    def _whole(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(e.ids, "<u4") for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _strings(self, strings: list[str]) -> list[bytes]:
        """A string that starts with a space and a visible character has the same ids behind any other."""
        follows = [s[:1] == " " and s[1:2].strip() != "" for s in strings]
        joined = [s for s, f in zip(strings, follows) if f]
        first = iter(self._whole([s for s, f in zip(strings, follows) if not f]))
        ids = self._whole(["".join(joined)])[0]
        ends = np.cumsum([len(s.encode()) for s in joined])
        cuts, data = (4 * np.searchsorted(np.cumsum(self.sizes[ids]), ends) + 4).tolist(), ids.tobytes()
        later = (data[low:high] for low, high in zip([0, *cuts], cuts))
        return [next(later) if f else next(first).tobytes() for f in follows]

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers."""
        whole = [i for i, text in enumerate(texts) if any(s in text for s in self.special)]
        out = self.memo.encode(["" if i in set(whole) else text for i, text in enumerate(texts)] if whole else texts)
        for i, ids in zip(whole, self._whole([texts[i] for i in whole])):
            out[i] = ids.tobytes()
        return out


@lru_cache(maxsize=2)
def word_encoder(path: str) -> PlainEncoder:
    """A tokenizer file's encoder, read once by each worker process."""
    return PlainEncoder(path)


def write_token_files(docs: DataFrame, tokenizer: str, folder: str, end_id: int = 0) -> DataFrame:
    """Encode all texts and write them in ascending ``doc_id`` order; returns the list of files.

    ``(part, file, documents, tokens)`` has one row for each file; ``part`` is
    its place in the order. ``tokenizer`` names a byte-level BPE file that
    workers can open. Null texts hold only the end id; rows without an id come
    first; repeated ids stand side by side. The list is written before it is
    returned, so nothing is encoded twice.
    """

    def write(batches: Iterable[pa.RecordBatch]):
        writer = None
        for batch, texts in slices(batches):
            if writer is None:
                stream, address = create_file(folder, "ids.planes")
                writer = PlaneWriter(stream)
            end = np.array([end_id], "<u4").tobytes()
            for doc_id, ids in zip(batch.column("doc_id").to_pylist(), word_encoder(tokenizer).encode(texts)):
                writer.add(doc_id, ids + end)
        if writer is not None:
            writer.close()
            row = {"part": TaskContext.get().partitionId(), "file": address, "documents": len(writer.documents), "tokens": writer.written}
            yield pa.RecordBatch.from_pylist([row])

    order = ["doc_id", F.xxhash64("text")]
    ordered = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").repartitionByRange(*order).sortWithinPartitions(*order)
    return ordered.mapInArrow(write, "part long, file string, documents long, tokens long").checkpoint()


def read_token_files(files: DataFrame) -> DataFrame:
    """``(doc_id, start, token_ids)`` of every document in the files; ``start`` counts the ids of all documents before it."""
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # over one row for each file
    placed = files.select("part", "file", F.coalesce(F.sum("tokens").over(before), F.lit(0)).alias("ahead"))

    def read(batches):
        for batch in batches:
            for row in batch.to_pylist():
                store, path = open_store(row["file"])
                with store.open_input_file(path) as file:
                    held, size = [], 0
                    for doc_id, start, ids in PlaneReader(file):
                        held.append((doc_id, row["ahead"] + start, ids.tobytes()))
                        size += len(ids)
                        if size > 1 << 20:
                            yield rows(held)
                            held, size = [], 0
                    yield rows(held)

    def rows(held):
        columns = zip(*held) if held else ([], [], [])
        return pa.RecordBatch.from_arrays(
            [pa.array(c, kind) for c, kind in zip(columns, (pa.int64(), pa.int64(), pa.binary()))], ["doc_id", "start", "token_ids"])

    return one_task_each(placed, "part").mapInArrow(read, "doc_id long, start long, token_ids binary")


def document_token_files(spark: SparkSession, root: str) -> DataFrame:
    """Write every document's ids to token files and describe what the files hold."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    files = write_token_files(docs, tokenizer, new_folder(spark, "token-files"))
    return read_token_files(files).select(
        "doc_id", "start", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"), F.crc32("token_ids").alias("ids_crc32"))
