"""Public tokenizer files, loaded once per worker process, and tables over them."""

from __future__ import annotations

import os
import re
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from subledger.llm.arrays import find_words, hash_spans

# A table over more distinct strings than this starts anew, so memory stays bounded.
MOST_ENTRIES = 400_000


def tokenizer_path(name: str) -> str:
    """Path of a vocabulary file; a bare name lies in the folder that TOKENIZER_DIR names."""
    return name if os.path.isabs(name) else os.path.join(os.environ["TOKENIZER_DIR"], name)


@lru_cache(maxsize=4)
def load_tokenizer(name: str):
    """The tokenizer in a .json file."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(tokenizer_path(name))
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


# A word of Latin letters and the marks behind it: a byte-level pre-tokenizer parts the two.
_PLAIN = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]+)([!-&(-/:;=-@\[-`{-~]*)")
_LETTERS = re.compile(r"[A-Za-zÀ-ÖØ-öø-ÿ]+")


@lru_cache(maxsize=1)
def _byte_letters() -> dict[int, str]:
    """The printable letter by which byte-level vocabularies write each byte."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in shown]
    return {b: chr(b) for b in shown} | {b: chr(256 + i) for i, b in enumerate(hidden)}


class PieceTable:
    """Token counts of text pieces, each piece encoded once.

    `numbers` gives each piece a number; `lengths` gives the token counts by
    that number. Pieces that are a plain word and its punctuation are looked up
    by part, so that the merges of a word run once.
    """

    def __init__(self, name: str, prefix: str = "") -> None:
        self.tokenizer, self.prefix = load_tokenizer(name), prefix
        self.lower = bool(self.tokenizer.encode("A", add_special_tokens=False).ids
                          == self.tokenizer.encode("a", add_special_tokens=False).ids)
        self.merge = self.tokenizer.model.tokenize
        self.shown = prefix.translate(_byte_letters())
        self.by_part = True
        self.clear()
        probes = ["the", "Ünder,", "word.)", "Strings|", "é"]
        self.by_part = self.encode(probes) == [self._library([x])[0] for x in probes]
        self.clear()

    def clear(self) -> None:
        self.index: dict[str, int] = {}
        self.parts: dict[str, list[int]] = {}
        self._lengths = np.zeros(1024, np.int64)

    def _library(self, pieces: list[str]) -> list[list[int]]:
        encoded = self.tokenizer.encode_batch([self.prefix + x for x in pieces],
                                              add_special_tokens=False)
        return [x.ids for x in encoded]

    def merged(self, word: str) -> list[int]:
        """The ids of a word that consists of letters of `_PLAIN`, in lower case if need be."""
        written = self.shown + word if word.isascii() else (
            self.prefix + word).encode().decode("latin-1").translate(_byte_letters())
        return [t.id for t in self.merge(written)]

    def _word(self, word: str) -> list[int]:
        if (found := self.parts.get(word)) is None:
            found = self.parts[word] = self.merged(word)
        return found

    def _marks(self, marks: str) -> list[int]:
        if (found := self.parts.get(marks)) is None:
            found = self.parts[marks] = self.tokenizer.encode(marks, add_special_tokens=False).ids
        return found

    def encode(self, pieces: list[str]) -> list[list[int]]:
        """The ids of each piece."""
        out, other = [], []
        lower, match = self.lower, _PLAIN.fullmatch if self.by_part else lambda _: None
        for piece in pieces:
            if plain := match(piece):
                word, marks = plain.groups()
                ids = self._word(word.lower() if lower else word)
                out.append(ids + self._marks(marks) if marks else ids)
            else:
                other.append(len(out))
                out.append([])
        for at, ids in zip(other, self._library([pieces[i] for i in other])):
            out[at] = ids
        return out

    def _add(self, pieces: list[str]) -> None:
        encoded, first = self.encode(pieces), len(self.index)
        self.index.update(zip(pieces, range(first, first + len(pieces))))
        if len(self.index) > len(self._lengths):
            self._lengths = np.resize(self._lengths, 2 * len(self.index))
        self._lengths[first:first + len(pieces)] = list(map(len, encoded))

    def numbers(self, pieces: list[str]) -> np.ndarray:
        """The number of each piece, valid until the next call."""
        if len(self.index) > MOST_ENTRIES:
            self.clear()
        if missing := set(pieces).difference(self.index):
            self._add(list(missing))
        return np.fromiter(map(self.index.__getitem__, pieces), np.int64, len(pieces))

    @property
    def lengths(self) -> np.ndarray:
        return self._lengths[:len(self.index)]


# The UTF-8 bytes of the letters in _PLAIN (0x97 and 0xB7 would be signs), and its marks.
_LETTER, _MARK = np.zeros(256, bool), np.zeros(256, bool)
_LETTER[[*range(0x41, 0x5B), *range(0x61, 0x7B), 0xC3, *range(0x80, 0xC0)]] = True
_LETTER[[0x97, 0xB7]] = False
_MARK[[i for i in range(0x80) if not _LETTER[i] and _PLAIN.fullmatch("a" + chr(i))]] = True
# Words with more closing marks than this are not cut.
CLOSING_MARKS = 3


def part_words(joined: bytes, starts: np.ndarray,
               ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Cut words of letters and a few closing marks between the two; others stay whole.

    Returns where the parts start and end, and each word's number of parts.
    """
    data = np.frombuffer(joined, np.uint8)
    marked = np.flatnonzero(_MARK[data[ends - 1]])
    begin, end = starts[marked], ends[marked]
    stops = np.flatnonzero(~_LETTER[data])
    cut = stops[np.searchsorted(stops, begin)]
    plain = (cut > begin) & (end - cut <= CLOSING_MARKS)
    for k in range(CLOSING_MARKS):
        plain &= (cut + k >= end) | _MARK[data[np.minimum(cut + k, end)]]
    marked, cut, end = marked[plain], cut[plain], end[plain]
    parts = np.ones(len(starts), np.int64)
    parts[marked] = 2
    first = ends.copy()
    first[marked] = cut
    return np.insert(starts, marked + 1, cut), np.insert(first, marked + 1, end), parts


class WordTable:
    """Token ids of words, found by the words' hashes; each distinct part of a word is encoded once.

    The tokenizer must drop white space. Only numbers are kept, so a table of
    many words stays small.
    """

    def __init__(self, name: str) -> None:
        self.pieces = PieceTable(name)
        self.clear()

    def clear(self) -> None:
        self.pieces.clear()
        self.hashes, self.lengths = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.int32)

    def _add(self, hashes: np.ndarray, parts: list[str]) -> None:
        lower, merged = self.pieces.lower, self.pieces.merged
        letters = _LETTERS.fullmatch if self.pieces.by_part else lambda _: None
        encoded = [merged(x.lower() if lower else x) if letters(x) else None for x in parts]
        other = [i for i, ids in enumerate(encoded) if ids is None]
        for i, ids in zip(other, self.pieces.encode([parts[i] for i in other])):
            encoded[i] = ids
        self.hashes = np.append(self.hashes, hashes)
        self.lengths = np.append(self.lengths, np.fromiter(map(len, encoded), np.int64, len(encoded)))
        self.ids = np.append(self.ids, np.fromiter(chain.from_iterable(encoded), np.int32))

    def encode(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all encoded texts in a row, and each text's number of ids.

        A-Z are folded first if the tokenizer does so anyway and no special
        string can be meant.
        """
        if len(self.hashes) > MOST_ENTRIES:
            self.clear()
        fold = self.pieces.lower and not any(b"<|" in x for x in texts)
        joined, starts, ends, words = find_words(texts, fold=fold)
        if self.pieces.by_part and len(starts):
            starts, ends, parts = part_words(joined, starts, ends)
            words = np.diff(np.append(0, np.cumsum(parts))[np.append(0, np.cumsum(words))])
        hashes = hash_spans(joined, starts, ends)
        found = pc.index_in(pa.array(hashes), value_set=pa.array(self.hashes))
        numbers = found.fill_null(-1).to_numpy().astype(np.int64)
        new = np.flatnonzero(numbers < 0)
        if len(new):
            distinct, first, which = np.unique(hashes[new], return_index=True, return_inverse=True)
            numbers[new] = len(self.hashes) + which
            at = new[first]
            self._add(distinct, [joined[a:b].decode("utf-8", "surrogatepass")
                                 for a, b in zip(starts[at].tolist(), ends[at].tolist())])
        lengths = self.lengths[numbers]
        reach = np.append(0, np.cumsum(lengths))
        begins = np.cumsum(self.lengths) - self.lengths
        ids = self.ids[np.repeat(begins[numbers] - reach[:-1], lengths) + np.arange(reach[-1])]
        return ids, np.diff(reach[np.append(0, np.cumsum(words))])
