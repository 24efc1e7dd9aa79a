"""Text columns in Arrow batches: bounded slices and character n-gram hashes."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

PAD = "\n"
MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def slices(batches: Iterable[pa.RecordBatch], column: str = "text",
           characters: int = 1_000_000) -> Iterator[tuple[pa.RecordBatch, list[str]]]:
    """Cut batches into runs of rows holding about ``characters`` characters.

    Yields each run with its texts, null as the empty text. Memory follows
    the run, not the batch; a single longer text forms a run of its own.
    """
    for batch in batches:
        texts = batch.column(column)
        for start, end in runs(pc.utf8_length(texts).fill_null(0).to_pylist(), characters):
            yield batch.slice(start, end - start), [t or "" for t in texts.slice(start, end - start).to_pylist()]


def runs(sizes: list[int], characters: int) -> Iterator[tuple[int, int]]:
    """First and last position (exclusive) of runs of texts that hold about ``characters`` characters."""
    start = held = 0
    for i, size in enumerate(sizes):
        if held and held + size > characters:
            yield start, i
            start, held = i, 0
        held += size + 1
    if start < len(sizes):
        yield start, len(sizes)


class Grams:
    """Hashed character n-grams of several texts, laid out in one array.

    The texts stand one after another with enough padding between them that
    no window reaches the next text. Text ``i`` owns the windows that start
    at ``first[i]`` (one pad before it) up to ``last[i]``.
    """

    def __init__(self, texts: list[str], longest: int):
        pad = PAD * longest
        self.codes = np.frombuffer((pad + pad.join(texts) + pad).encode("utf-32-le"), np.uint32)
        sizes = np.fromiter(map(len, texts), np.int64, len(texts))
        starts = longest + np.concatenate(([0], np.cumsum(sizes + longest)[:-1]))
        self.first, self.last = starts - 1, starts + sizes
        self.sizes = sizes + 1
        self.owner = np.repeat(np.arange(len(texts)), self.sizes)
        offsets = np.repeat(self.first - np.concatenate(([0], np.cumsum(self.sizes)[:-1])), self.sizes)
        self.at = np.arange(len(self.owner)) + offsets
        self.bounds = np.concatenate(([0], np.cumsum(self.sizes)[:-1]))

    def buckets(self, n: int, bits: int) -> np.ndarray:
        """The bucket (0 to 2**bits - 1) of every window of ``n`` characters,
        in the order of ``owner``; white space characters count as one."""
        codes = np.maximum(self.codes, 32).astype(np.uint64)
        size = len(codes) - n + 1
        mixed = codes[:size].copy()
        for k in range(1, n):
            mixed *= MULTIPLIER
            mixed += codes[k : k + size]
        mixed ^= mixed >> np.uint64(29)
        mixed *= MULTIPLIER
        return (mixed >> np.uint64(64 - bits)).astype(np.int64)[self.at]
