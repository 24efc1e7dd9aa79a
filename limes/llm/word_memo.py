"""Encoding texts word by word, with the ids of common words kept in memory."""

from __future__ import annotations

import re
from collections.abc import Callable

#: A space before a visible character always starts a new piece of the split pattern.
CUT = re.compile(r"(?= \S)")


class WordMemo:
    """Encodes texts with ``encode_strings``, which sees each common word once.

    ``encode_strings`` maps strings to ids as little-endian 32-bit bytes and
    must treat text on either side of a word start on its own, as byte-level
    BPE does. Up to ``limit`` words of at most 40 characters are kept; all
    others are encoded as they come, so memory stays bounded. White space after
    a space is never kept, as its ids depend on what stands around it.
    """

    def __init__(self, encode_strings: Callable[[list[str]], list[bytes]], limit: int = 250_000):
        self.encode_strings, self.limit, self.known = encode_strings, limit, {}

    def encode(self, texts: list[str]) -> list[bytes]:
        out, holes, strings = [], [], {}
        for text in texts:
            words = text.split(" ")
            found = list(map(self.known.get, words))
            found[0] = None
            new = [i for i, ids in enumerate(found) if ids is None]
            asked = [" " + words[i] for i in new]
            asked[0] = words[0]
            if any(s == " " or s[1].isspace() for s in asked[1:]):
                asked = CUT.split(text)
                found, new = [None] * len(asked), range(len(asked))
            for string in asked:
                strings[string] = None
            out.append(found)
            holes.append((found, new, asked))
        for string, ids in zip(strings, self.encode_strings(list(strings))):
            strings[string] = ids
            word = string[1:]
            if len(self.known) < self.limit and len(word) <= 40 and string[:1] == " " and " " not in word and word[:1].strip():
                self.known[word] = ids
        for found, new, asked in holes:
            for i, string in zip(new, asked):
                found[i] = strings[string]
        return [b"".join(found) for found in out]
