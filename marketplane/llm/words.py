"""Texts as numbers of words, so that work on a word is done once for all its occurrences."""

from __future__ import annotations

import re
from collections.abc import Callable
from itertools import chain, compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer


class Numbers(dict):
    """Numbers values from 0 in the order in which they are first looked up."""

    def __missing__(self, value: str) -> int:
        self[value] = number = len(self)
        return number


def spread(first: np.ndarray, of: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places ``first[k]`` up to ``first[k + 1]`` for every ``k`` in ``of``, and which entry of ``of`` each stands for."""
    n = np.diff(first)[of]
    entry = np.repeat(np.arange(len(of)), n)
    return np.arange(len(entry)) + np.repeat(first[of] - np.cumsum(n) + n, n), entry


def byte_of_letter() -> dict[str, int]:
    """Byte-level vocabularies write printable Latin-1 bytes as themselves and the others, in order, as U+0100 and up."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(others)}


# What the bytes of a word are; words with any OTHER byte are left as they are.
OTHER, LETTER, DIGIT, MARK = range(4)
_KIND = np.full(256, OTHER, np.uint8)
_KIND[0x21:0x7F] = MARK
_KIND[[ord("'"), ord("<")]] = OTHER
_KIND[ord("0") : ord("9") + 1] = DIGIT
# Latin-1 letters are 0xC3 and one more byte; 0x80 to 0xBF follow other first bytes as well, but those are OTHER.
_KIND[[*range(ord("A"), ord("Z") + 1), *range(ord("a"), ord("z") + 1), 0xC3, *range(0x80, 0xC0)]] = LETTER
_LOWER = np.frombuffer(bytes(range(256)).lower(), np.uint8)
_LETTERS = re.compile("[a-zß-öø-ÿ]+")


def cut_words(data: np.ndarray, start: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Cut words into lower-case runs of letters, single digits and runs of marks.

    ``start`` tells which bytes begin a word.  Words stay whole, in their own case, if they hold an apostrophe, a "<" or
    characters beyond ASCII other than the letters of Latin-1.
    """
    kind, second = _KIND[data], np.flatnonzero(data[:-1] == 0xC3) + 1
    kind[second[(data[second] == 0x97) | (data[second] == 0xB7)]] = OTHER  # the signs for times and divided by
    words = np.flatnonzero(start)
    whole = np.zeros(len(words), bool)
    whole[np.searchsorted(words, np.flatnonzero(kind == OTHER), "right") - 1] = True
    whole = np.repeat(whole, np.diff(np.append(words, len(data))))
    lower = _LOWER[data]
    lower[second[data[second] < 0x9F]] += 0x20
    cut = kind == DIGIT
    cut[1:] |= kind[1:] != kind[:-1]
    return np.where(whole, data, lower), start | cut & ~whole


class WordEncoder:
    """Encodes texts with a tokenizer that drops white space, each word once for as long as it is remembered."""

    def __init__(self, encode: Callable[[list[str]], list[list[int]]], remembered: int = 500_000):
        self.encode, self.remembered = encode, remembered
        self._forget()

    def _forget(self) -> None:
        self.known, self.first, self.ids = pa.array([], pa.large_string()), np.zeros(1, np.int64), np.zeros(0, np.uint32)

    def _cut(self, data: np.ndarray, start: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return data, start

    def _encode(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """How many ids each word has, and the ids of all."""
        ids = self.encode(words)
        return np.fromiter(map(len, ids), np.int64, len(ids)), np.fromiter(chain.from_iterable(ids), np.uint32)

    def _words(self, texts: list[str]) -> tuple[pa.Array, np.ndarray]:
        """The words of all texts, and how many there are up to the end of each text."""
        column = pa.array(texts, pa.large_string())
        offsets = np.frombuffer(column.buffers()[1], np.int64)[: len(texts) + 1]
        data = np.frombuffer(column.buffers()[2] or b"", np.uint8)[: offsets[-1]]
        gap = (data == ord(" ")) | (data == ord("\n"))
        start = np.zeros(len(data) + 1, bool)
        start[1:] = gap
        start[offsets] = True
        data, start = data[~gap], start[:-1][~gap]
        if len(data):
            data, start = self._cut(data, start)
        at = np.append(np.flatnonzero(start), len(data))
        words = pa.LargeStringArray.from_buffers(len(at) - 1, pa.py_buffer(at), pa.py_buffer(data))
        return words, np.searchsorted(at, offsets[1:] - np.searchsorted(np.flatnonzero(gap), offsets[1:]))

    def __call__(self, texts: list[str]) -> list[np.ndarray]:
        if len(self.known) > self.remembered:
            self._forget()
        words, last = self._words(texts)
        words = words.dictionary_encode()
        number = pc.index_in(words.dictionary, value_set=self.known)
        new, number = words.dictionary.filter(number.is_null()), np.array(number.fill_null(-1), np.int64)
        number[number < 0] = len(self.known) + np.arange(len(new))
        self.known = pa.concat_arrays([self.known, new])
        sizes, ids = self._encode(new.to_numpy(zero_copy_only=False).tolist())
        self.first = np.concatenate([self.first, self.first[-1] + np.cumsum(sizes)])
        self.ids = np.concatenate([self.ids, ids])
        place, entry = spread(self.first, number[words.indices.to_numpy()])
        # Where the tokens of each text's words end.
        return np.split(self.ids[place], np.searchsorted(entry, last)[:-1])


class RunEncoder(WordEncoder):
    """For tokenizers that encode lower-case runs of letters, single digits and runs of marks on their own.

    ``model`` is the same byte-level tokenizer without the steps before its merges.  Most new words are runs of letters, which
    need none of them.
    """

    def __init__(self, encode: Callable[[list[str]], list[list[int]]], model: Tokenizer, remembered: int = 500_000):
        super().__init__(encode, remembered)
        self.model, self.letters = model, {byte: letter for letter, byte in byte_of_letter().items()}

    def _cut(self, data: np.ndarray, start: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return cut_words(data, start)

    def _encode(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        letters = np.fromiter(map(bool, map(_LETTERS.fullmatch, words)), bool, len(words))
        written = [w if w.isascii() else w.encode().decode("latin-1").translate(self.letters) for w in compress(words, letters)]
        # One call for all runs gives one list of ids instead of one for each.
        runs = self.model.encode(written, is_pretokenized=True, add_special_tokens=False)
        sizes, ids = super()._encode(list(compress(words, ~letters)))
        sizes = np.concatenate([np.bincount(np.array(runs.word_ids, np.int64), minlength=len(written)), sizes])
        ids = np.concatenate([np.array(runs.ids, np.uint32), ids])
        order = np.empty(len(words), np.int64)
        order[np.concatenate([np.flatnonzero(letters), np.flatnonzero(~letters)])] = np.arange(len(words))
        return sizes[order], ids[spread(np.concatenate([[0], np.cumsum(sizes)]), order)[0]]
