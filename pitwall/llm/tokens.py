"""Token ids of whole texts, by a tokenizer file of the ``tokenizers`` library."""

from __future__ import annotations

import os
import re
from functools import cache

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from pitwall.llm.words import NON_SPACE, range_hashes, text_bytes

#: Distinct pieces of text whose ids a worker keeps; beyond it the memory starts afresh.
REMEMBERED = 1_000_000

#: White space beyond ASCII, in UTF-8.  A text that holds any is encoded in one piece.
_WIDE_SPACE = re.compile(
    rb"\xc2[\x85\xa0]|\xe1\x9a\x80|\xe2\x80[\x80-\x8a\xa8\xa9\xaf]|\xe2\x81\x9f|\xe3\x80\x80"
)
#: ASCII letters and digits, and the marks that never join what stands before them.
_PLAIN = np.array([b < 0x80 and chr(b).isalnum() for b in range(256)])
_MARK = np.isin(np.arange(256), list(b".,;:!?*%$#&()"))


def read_tokenizer(path: str) -> str:
    """The tokenizer's definition, to be sent with the tasks (a file of a few MB)."""
    with open(path, encoding="utf-8") as file:
        return file.read()


@cache
def encoder(definition: str, end_id: int = 0) -> Encoder:
    """One encoder per worker process and definition."""
    return Encoder(definition, end_id)


class Encoder:
    """Encodes texts with byte-level BPE; each text ends with ``end_id``.

    Byte-level BPE never joins a word to the white space or the mark after it, so texts
    are cut there, and each distinct piece is encoded once and then looked up by its hash.
    """

    def __init__(self, definition: str, end_id: int):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(definition)
        self.end_id = end_id
        self._forget()

    def _forget(self) -> None:
        self.hashes = np.zeros(0, np.uint64)
        self.places = np.zeros(0, np.int64)
        # Piece 0 is the end of a text.
        self.first, self.counts = np.zeros(1, np.int64), np.ones(1, np.int64)
        self.ids = np.array([self.end_id], "<u4")

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts in a row, and the offsets of each text in them; null counts as empty."""
        data, rows = text_bytes(texts)
        word = NON_SPACE[data]
        cut = np.zeros(len(data) + 1, bool)
        cut[1:-1] = word[:-1] & ~word[1:] | _PLAIN[data[:-1]] & _MARK[data[1:]]
        for found in _WIDE_SPACE.finditer(data):
            row = np.searchsorted(rows, found.start(), "right")
            cut[rows[row - 1]:rows[row]] = False
        cut[rows] = True
        starts = np.flatnonzero(cut[:-1])
        lengths = np.diff(np.append(starts, len(data)))
        hashes = range_hashes(data, lengths)
        places = self._places(hashes, data, starts, lengths)
        # The end of each text stands after its pieces.
        places = np.insert(places, np.searchsorted(starts, rows[1:]), 0)
        counts = self.counts[places]
        ends = np.cumsum(counts)
        ids = self.ids[np.arange(ends[-1] if len(ends) else 0) + np.repeat(self.first[places] - (ends - counts), counts)]
        pieces = np.searchsorted(starts, rows) + np.arange(len(rows))
        return ids, np.concatenate(([0], ends))[pieces]

    def _places(self, hashes: np.ndarray, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Where the ids of each piece are kept; new pieces are encoded first."""
        distinct, at, back = np.unique(hashes, return_index=True, return_inverse=True)
        if len(self.hashes) + len(distinct) > REMEMBERED:
            self._forget()
        found = np.searchsorted(self.hashes, distinct)
        known = np.zeros(len(distinct), bool)
        inside = found < len(self.hashes)
        known[inside] = self.hashes[found[inside]] == distinct[inside]
        new = np.flatnonzero(~known)
        if len(new):
            raw = data.tobytes()
            pieces = [raw[a:a + n].decode() for a, n in zip(starts[at[new]].tolist(), lengths[at[new]].tolist(), strict=True)]
            self._learn(pieces)
            places = np.arange(len(self.counts) - len(new), len(self.counts))
            self.hashes = np.insert(self.hashes, found[new], distinct[new])
            self.places = np.insert(self.places, found[new], places)
            found = np.searchsorted(self.hashes, distinct)
        return self.places[found][back] if len(distinct) else np.zeros(0, np.int64)

    def _learn(self, pieces: list[str]) -> None:
        ids, counts = [], []
        for at in range(0, len(pieces), 1000):
            part = pieces[at:at + 1000]
            found = self.tokenizer.encode(part, is_pretokenized=True, add_special_tokens=False)
            ids.append(np.array(found.ids, "<u4"))
            counts.append(np.bincount(np.array(found.word_ids, np.int64), minlength=len(part)))
        counts = np.concatenate(counts)
        self.first = np.concatenate((self.first, len(self.ids) + np.cumsum(counts) - counts))
        self.counts = np.concatenate((self.counts, counts))
        self.ids = np.concatenate((self.ids, *ids))
