"""Tokenising whole text columns with a public byte-level BPE tokenizer, each distinct word once."""

from __future__ import annotations

import re
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from llm.words import span_hashes, text_bytes

#: Words that a worker remembers before it starts anew.
REMEMBERED = 1_000_000
#: Words given to the tokenizer at once; what it returns takes some hundred bytes for each.
_AT_ONCE = 10_000

_BYTES = np.arange(256)
#: Bytes that are no white space and belong to none, as the first or the last byte of a character.
_SOLID = (_BYTES > 32) & (_BYTES < 127)
#: First bytes of two-byte characters that are no white space.
_TWO_BYTES = (_BYTES >= 0xC3) & (_BYTES < 0xE0)


#: A-Z and a-z, and what else is printed in ASCII.
_LETTER = ((_BYTES | 32) >= 97) & ((_BYTES | 32) <= 122)
_SIGN = _SOLID & ~_LETTER

#: One word of Latin letters with the space before it. The tokenizer takes it as a whole.
_WORD = re.compile(rb" ?(?:[A-Za-z]|\xC3[\x80-\x96\x98-\xB6\xB8-\xBF]|[\xC4-\xC8][\x80-\xBF])+").fullmatch
#: The character that stands for each byte in a byte-level vocabulary: itself if it is printed, else one from 256 on.
_PRINTED = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
_CHARACTERS = {b: 256 + i for i, b in enumerate(sorted({*range(256)} - {*_PRINTED}))}


def _cuts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where texts can be cut without changing their tokens: at single spaces between two other characters, and after a word.

    Such a space always goes with the word after it, and a word never goes with the sign or digit behind it. Characters that
    might be white space themselves are left uncut.
    """
    at = np.flatnonzero(data == 32)
    at = at[(at >= 2) & (at < len(data) - 1)]
    before = _SOLID[data[at - 1]] | (data[at - 1] >= 128) & _TWO_BYTES[data[at - 2]]
    after = _SOLID[data[at + 1]] | _TWO_BYTES[data[at + 1]]
    at = at[before & after]
    text = np.searchsorted(offsets, at, "right")
    inside = (at - 2 >= offsets[text - 1]) & (at + 1 < offsets[text])
    cut = np.zeros(len(data), bool)
    cut[1:] = _LETTER[data[:-1]] & _SIGN[data[1:]]
    cut[at[inside]] = True
    cut[offsets[:-1][np.diff(offsets) > 0]] = True
    return np.flatnonzero(cut)


class Encoder:
    """A tokenizer file with the words that it has met."""

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self._forget()

    @classmethod
    @lru_cache(maxsize=1)
    def of(cls, path: str) -> Encoder:
        """One encoder for each worker, kept from task to task."""
        return cls(path)

    def _forget(self) -> None:
        self.hashes, self.number = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        self.ids, self.first = np.zeros(0, np.uint32), np.zeros(1, np.int64)

    def encode(self, texts: pa.Array, end: int) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, each followed by ``end``, and where each text's ids begin."""
        data, offsets = text_bytes(texts)
        start = _cuts(data, offsets)
        stop = np.append(start[1:], len(data))
        hashes, at, back = np.unique(span_hashes(data, start, stop), return_index=True, return_inverse=True)
        word = self._numbers(hashes, data, start[at], stop[at])[back]
        size = np.diff(self.first)[word]
        ids = self.ids[np.repeat(self.first[word] - np.cumsum(size) + size, size) + np.arange(size.sum())]
        ends = np.concatenate([[0], np.cumsum(size)])[np.searchsorted(start, offsets[1:])]
        ends[offsets[1:] == len(data)] = len(ids)
        return np.insert(ids, ends, np.uint32(end)), np.concatenate([[0], ends + np.arange(1, len(ends) + 1)])

    def _numbers(self, hashes: np.ndarray, data: np.ndarray, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
        """The number of each word, given by its hash; unknown words are tokenised and remembered."""
        if len(self.hashes) > REMEMBERED:
            self._forget()
        at = np.searchsorted(self.hashes, hashes)
        known = np.append(self.hashes, np.uint64(0))[at] == hashes if len(self.hashes) else np.zeros(len(hashes), bool)
        if not known.all():
            new = [data[a:b].tobytes() for a, b in zip(start[~known].tolist(), stop[~known].tolist())]
            sizes, ids = [], [self.ids]
            for i in range(0, len(new), _AT_ONCE):
                found = self._encoded(new[i:i + _AT_ONCE])
                sizes += map(len, found)
                ids.append(np.fromiter(chain.from_iterable(found), np.uint32))
            self.first = np.concatenate([self.first, self.first[-1] + np.cumsum(sizes)])
            self.ids = np.concatenate(ids)
            number = np.arange(len(self.hashes), len(self.hashes) + len(new))
            self.number = np.insert(self.number, at[~known], number)
            self.hashes = np.insert(self.hashes, at[~known], hashes[~known])
        return self.number[np.searchsorted(self.hashes, hashes)]

    def _encoded(self, words: list[bytes]) -> list[list[int]]:
        """The ids of each word. Plain words skip the tokenizer's search for the words in a text, which takes longer than their ids."""
        merge, space = self.tokenizer.model.tokenize, chr(_CHARACTERS[32])
        shown = lambda word: word.decode().replace(" ", space) if word.isascii() else word.decode("latin-1").translate(_CHARACTERS)
        out = [[x.id for x in merge(shown(word))] if _WORD(word) else None for word in words]
        rest = [i for i, ids in enumerate(out) if ids is None]
        for i, found in zip(rest, self.tokenizer.encode_batch_fast([words[i].decode() for i in rest], add_special_tokens=False)):
            out[i] = found.ids
        return out
