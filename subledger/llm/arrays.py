"""Words of many texts as numpy arrays, for operators that work on whole batches.

A block of texts is one byte buffer; words are found and hashed with array
operations, so the cost per word is a few machine instructions instead of a
Python object.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import xxhash

_WHITE = np.zeros(256, bool)
_WHITE[[0x20, *range(0x09, 0x0E)]] = True

_WHITE_BYTE = re.compile(rb"[\x20\x09-\x0D]")

# Words longer than this are hashed one by one.
_LANES = 32

_M1 = np.uint64(0xFF51AFD7ED558CCD)
_M2 = np.uint64(0xC4CEB9FE1A85EC53)
_S = np.uint64(32)


class Words(NamedTuple):
    """The words of a block: hash and document of each, and words per document."""

    hashes: np.ndarray
    document: np.ndarray
    counts: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (a bijection)."""
    x = (x ^ (x >> _S)) * _M1
    x = (x ^ (x >> _S)) * _M2
    return x ^ (x >> _S)


def blocks(texts: Iterable[str | None], size: int = 1 << 20) -> Iterator[tuple[int, list[bytes]]]:
    """Group texts into blocks of about ``size`` bytes; null counts as empty.

    Yields the index of the block's first text and the encoded texts. A text
    longer than ``size`` fills a block of its own, so memory follows the
    longest text, not the batch.
    """
    first, held, total = 0, [], 0
    for i, text in enumerate(texts):
        data = text.encode("utf-8", "surrogatepass") if text else b""
        if held and total + len(data) > size:
            yield first, held
            first, held, total = i, [], 0
        held.append(data)
        total += len(data) + 1
    if held:
        yield first, held


def pieces(data: bytes, size: int = 1 << 20) -> Iterator[bytes]:
    """Cut a text into parts of about ``size`` bytes that never cut a word in two."""
    at = 0
    while len(data) - at > size:
        cut = next((m.end() for m in _WHITE_BYTE.finditer(data, at + size)), len(data))
        yield data[at:cut]
        at = cut
    yield data[at:]


def hash_spans(joined: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash each span of a buffer; at least eight bytes must follow the last span."""
    size = ends - starts
    out = size.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    eight = np.ndarray(len(joined) - 7, "<u8", joined, strides=(1,))
    left, at, active = size, starts, slice(None)
    for lane in range(_LANES):
        if len(left) == 0:
            break
        value = eight[at]
        short = left < 8
        keep = np.where(short, left, 0).astype(np.uint64) * np.uint64(8)
        value = np.where(short, value & ((np.uint64(1) << keep) - np.uint64(1)), value)
        out[active] = mix(out[active] ^ value)
        more = np.flatnonzero(left > 8)
        active = more if lane == 0 else active[more]
        left, at = left[more] - 8, at[more] + 8
    if len(left):
        for i in active:
            out[i] = xxhash.xxh64_intdigest(joined[starts[i]:ends[i]])
    return out


def find_words(texts: list[bytes], white: np.ndarray = _WHITE,
               fold: bool = True) -> tuple[bytes, np.ndarray, np.ndarray, np.ndarray]:
    """All texts in one buffer, where its words start and end, and the words of each text.

    ``white`` marks the bytes between words. With ``fold``, the buffer has a-z for A-Z.
    """
    lengths = np.fromiter(map(len, texts), np.int64, len(texts))
    joined = b"\n".join(texts) + b"\n" * 9
    if fold:
        joined = joined.lower()
    data = np.frombuffer(joined, np.uint8)
    inside = np.zeros(len(data) + 1, np.int8)
    inside[1:] = ~white[data]
    edge = np.flatnonzero(np.diff(inside))
    starts, ends = edge[::2], edge[1::2]
    offsets = np.concatenate([[0], np.cumsum(lengths + 1)])
    return joined, starts, ends, np.diff(np.searchsorted(starts, offsets))


def hash_words(texts: list[bytes], white: np.ndarray = _WHITE, fold: bool = True) -> Words:
    """Hash every word of each text; ``white`` marks the bytes between words.

    With ``fold``, the letters A-Z count as a-z. Equal words have equal
    hashes wherever they stand.
    """
    joined, starts, ends, counts = find_words(texts, white, fold)
    return Words(hash_spans(joined, starts, ends), np.repeat(np.arange(len(texts)), counts),
                 counts, starts, ends)


def running(lengths: np.ndarray) -> np.ndarray:
    """0, 1, 2, ... within each group, for groups of the given lengths in a row."""
    total = int(lengths.sum())
    return np.arange(total) - np.repeat(np.cumsum(lengths) - lengths, lengths)


def fold(values: np.ndarray, firsts: np.ndarray) -> np.ndarray:
    """One order-sensitive hash for each run of ``values``; runs begin at ``firsts``."""
    if len(firsts) == 0:
        return np.zeros(0, np.uint64)
    lengths = np.diff(np.append(firsts, len(values)))
    place = running(lengths).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    return mix(np.add.reduceat(mix(values + place), firsts) + lengths.astype(np.uint64))
