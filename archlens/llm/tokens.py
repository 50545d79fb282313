"""Token ids of whole texts, looking up words that a task has met before.

Public subword tokenizers never join what stands before a run of blanks with what follows
it.  So a text can be cut before each such run, and each distinct piece encoded once.  New
pieces are encoded many at a time, as one text with a mark between them.  Where a cut is not
known to be safe, the whole text is encoded in one go, and so is a text with the name of an
added token, which the tokenizer gives an id of its own.

Pieces are known by their 64-bit hashes, and their ids lie in one array, so a task can remember
many in little memory, and finds those of all texts of a batch at once.
"""

from __future__ import annotations

import os
import re
from functools import lru_cache

import numpy as np

from archlens.llm.text_arrays import BYTE_VALUES, SLICE_BYTES, TextSlice, byte_table, mix, run_hashes, within, words

BLANKS = byte_table(*b" \t\r\n")
MARK = "\x01"
#: The mark, and white space on whose place tokenizers differ.
UNSAFE = re.compile(rf"[{MARK}\x0b\x0c\x1c-\x1f\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]")
#: Pieces remembered by a task, about 30 MB.
REMEMBERED = 1_000_000
#: New pieces that are encoded as one text.
TOGETHER = 200


class TextEncoder:
    """Encodes texts with a tokenizer file; ids are little-endian, of 2 bytes where the vocabulary allows it, else 4."""

    def __init__(self, tokenizer_path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task per core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(tokenizer_path)
        names = [re.escape(t.content) for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.added = re.compile("|".join(names) or r"(?!)", re.I)  # whatever the case, since texts may be normalized
        self.dtype = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        self.mark = self._ids(f" {MARK}")
        self._forget()

    def _forget(self) -> None:
        self.keys = np.zeros(0, np.uint64)  # of the known pieces, sorted
        self.begins, self.counts = np.zeros(0, np.int64), np.zeros(0, np.int64)  # where each one's ids lie
        self.ids = np.zeros(0, self.dtype)

    def _ids(self, text: str) -> np.ndarray:
        # The fast form leaves out where each token lies in the text.
        return np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, self.dtype)

    def _between_blanks(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of some pieces, one after another, and how many each has."""
        ids = self._ids(f" {MARK}".encode().join([*pieces, b""]).decode())
        ends = np.flatnonzero(ids == self.mark[-1]) + 1
        if len(ends) != len(pieces):
            raise ValueError("the tokenizer joins text across blanks")
        own = np.ones(len(ids), bool)
        for i in range(1, len(self.mark) + 1):
            own[ends - i] = False
        return ids[own], np.diff(ends, prepend=0) - len(self.mark)

    def _learn(self, keys: np.ndarray, pieces: list[bytes], alone: np.ndarray) -> None:
        """Remember the ids of new pieces; those that begin or end a text without a blank to cut at are encoded ``alone``."""
        order = np.argsort(alone, kind="stable")
        inner = len(pieces) - int(alone.sum())
        some = [pieces[i] for i in order.tolist()]
        found = [self._between_blanks(some[i : min(i + TOGETHER, inner)]) for i in range(0, inner, TOGETHER)]
        for piece in some[inner:]:
            ids = self._ids(piece.decode())
            found.append((ids, np.array([len(ids)])))
        counts = np.concatenate([n for _, n in found])
        begins = len(self.ids) + np.cumsum(counts) - counts
        self.ids = np.concatenate([self.ids, *(ids for ids, _ in found)])
        merged = np.concatenate([self.keys, keys[order]])
        by_key = np.argsort(merged, kind="stable")
        self.keys = merged[by_key]
        self.begins, self.counts = np.append(self.begins, begins)[by_key], np.append(self.counts, counts)[by_key]

    def _known(self, data: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Where each piece ``data[start:end]`` stands among the known ones, after learning the new ones."""
        codes = np.frombuffer(data, np.uint8)
        hashes, i = np.empty(len(starts), np.uint64), 0
        while i < len(starts):  # in stretches, since hashing takes many times their size
            j = max(int(np.searchsorted(ends, starts[i] + SLICE_BYTES, "right")), i + 1)
            low = starts[i]
            hashes[i:j] = run_hashes(BYTE_VALUES[codes[low : ends[j - 1]]], starts[i:j] - low, ends[i:j] - low)
            i = j
        alone = ~BLANKS[codes[starts]] | BLANKS[codes[ends - 1]]
        keys, first, of = np.unique(np.where(alone, mix(hashes), hashes), return_index=True, return_inverse=True)
        if len(self.keys) > REMEMBERED:
            self._forget()
        at = np.searchsorted(self.keys, keys)
        new = np.flatnonzero(np.append(self.keys, np.uint64(0))[at] != keys) if len(self.keys) else np.arange(len(keys))
        if len(new):
            where = first[new]
            pieces = [data[a:b] for a, b in zip(starts[where].tolist(), ends[where].tolist(), strict=True)]
            self._learn(keys[new], pieces, alone[where])
            at = np.searchsorted(self.keys, keys)
        return at[of]

    def encode(self, text: str) -> bytes:
        """The ids of one text as bytes."""
        return self.encode_all([text])[0]

    def encode_all(self, texts: list[str]) -> list[bytes]:
        whole = [bool(UNSAFE.search(t) or self.added.search(t)) for t in texts]
        cut = [b"" if w else t.encode() for t, w in zip(texts, whole, strict=True)]
        data, bounds = b"".join(cut), np.cumsum([0, *map(len, cut)])
        # A piece goes from the end of a word to that of the next; blanks at the end of a text are one too.
        cuts = np.sort(np.append(words(TextSlice(0, np.frombuffer(data, np.uint8), bounds), BLANKS).ends, bounds), kind="stable")
        cuts = cuts[np.diff(cuts, prepend=-1) > 0]
        known = self._known(data, cuts[:-1], cuts[1:]) if data else np.zeros(0, np.int64)
        counts = self.counts[known]
        ids = self.ids[np.repeat(self.begins[known], counts) + within(counts)].tobytes()
        at = (np.append(0, np.cumsum(counts))[np.searchsorted(cuts, bounds)] * self.dtype.itemsize).tolist()
        return [self._ids(t).tobytes() if w else ids[a:b] for t, w, a, b in zip(texts, whole, at, at[1:], strict=False)]


@lru_cache(maxsize=2)
def encoder(tokenizer_path: str) -> TextEncoder:
    """The encoder of this Python process for a tokenizer file."""
    return TextEncoder(tokenizer_path)
