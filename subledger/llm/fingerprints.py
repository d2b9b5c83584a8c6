"""Merkle-tree fingerprints of documents.

A text is cut into leaves (short runs of words whose ends depend on the words
alone), leaves form paragraphs (lines), paragraphs form sections, and sections
form the root. Each node's digest is made of its children's. Equal texts have
equal roots; where texts differ, only the branches above the edit differ.

A fingerprint is one string, ``root.sections.paragraphs.leaves``. The root is
32 hex digits over the whole text. Every other level lists its nodes in order,
four base64 characters each: 23 bits of digest and one bit that marks the last
child of a parent.
"""

from __future__ import annotations

import base64
import hashlib

import numpy as np
import pandas as pd
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import ArrayType, DoubleType, IntegerType, StringType

from subledger.llm.arrays import blocks, fold, hash_spans, mix, running

# The first words of a text are leaves of their own, so short texts still compare.
OPENING_WORDS = 16
# After these a leaf holds 4 words on average, a section 8 paragraphs.
LEAF_WORDS = np.uint64(4)
SECTION_PARAGRAPHS = np.uint64(8)
# Words of more bytes, such as unspaced scripts or encoded data, are cut by their content.
LONG_WORD = 64

_WHITE = np.zeros(256, bool)
_WHITE[[0x20, *range(0x09, 0x0E)]] = True


def _pack(digests: np.ndarray, last: np.ndarray) -> np.ndarray:
    """Three bytes a node."""
    node = (digests >> np.uint64(40)).astype("<u4") & ~np.uint32(1) | last.astype("<u4")
    return node.view(np.uint8).reshape(-1, 4)[:, :3]


def _unpack(level: str) -> np.ndarray:
    raw = np.frombuffer(base64.b64decode(level), np.uint8).reshape(-1, 3)
    return raw.astype(np.uint32) @ np.array([1, 1 << 8, 1 << 16], np.uint32)


def _cuts(joined: bytes, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Places inside long words where the eight bytes before decide for a cut.

    Of places in a row only the first is cut, so repeated characters stay together.
    """
    long = ends - starts > LONG_WORD
    sizes = (ends - starts)[long] - 8
    place = running(sizes)
    at = np.repeat(starts[long] + 8, sizes) + place
    eight = np.ndarray(len(joined) - 7, "<u8", joined, strides=(1,))
    hit = mix(eight[at - 8]) % np.uint64(8) == 0
    first = hit.copy()
    first[1:] &= ~hit[:-1] | (place[1:] == 0)
    at = at[first]
    # Neither at white space nor inside a character.
    return at[~_WHITE[data[at]] & ~_WHITE[data[at - 1]] & (data[at] & 0xC0 != 0x80)]


def fingerprints_of(texts: list[bytes]) -> list[str]:
    """Fingerprints of encoded texts."""
    lengths = np.fromiter(map(len, texts), np.int64, len(texts))
    offsets = np.concatenate([[0], np.cumsum(lengths)])
    joined = b"".join(texts) + b"\n" * 9
    data = np.frombuffer(joined, np.uint8)[:offsets[-1]]
    # A span is a word with the white space after it; the first takes what stands before.
    white = _WHITE[data]
    begins = np.zeros(len(data), bool)
    begins[1:] = ~white[1:] & white[:-1]
    begins[offsets[:-1][lengths > 0]] = True
    starts = np.flatnonzero(begins)
    if len(starts) == 0:
        return [f"{hashlib.blake2b(b'', digest_size=16).hexdigest()}..." for _ in texts]
    begins[_cuts(joined, data, starts, np.append(starts[1:], len(data)))] = True
    starts = np.flatnonzero(begins)
    ends = np.append(starts[1:], len(data))
    spans = hash_spans(joined, starts, ends)
    bounds = np.searchsorted(starts, offsets)
    final = np.zeros(len(starts), bool)
    final[bounds[1:][lengths > 0] - 1] = True
    lines = np.add.reduceat((data == 10).astype(np.int32), starts)

    paragraph_end = final | (lines > 0)
    leaf_end = (paragraph_end | (spans % LEAF_WORDS == 0)
                | (running(np.diff(bounds)) < OPENING_WORDS))
    leaf_first = np.flatnonzero(np.append(True, leaf_end[:-1]))
    leaf_last = np.flatnonzero(leaf_end)
    leaves = fold(spans, leaf_first)

    closes = paragraph_end[leaf_last]
    paragraph_first = np.flatnonzero(np.append(True, closes[:-1]))
    paragraph_last = leaf_last[closes]
    paragraphs = fold(leaves, paragraph_first)

    section_end = (final[paragraph_last] | (lines[paragraph_last] > 1)
                   | (paragraphs % SECTION_PARAGRAPHS == 0))
    section_first = np.flatnonzero(np.append(True, section_end[:-1]))
    sections = fold(paragraphs, section_first)

    levels = []
    for digests, last, ends_at in (
            (sections, final[paragraph_last[section_end]], paragraph_last[section_end]),
            (paragraphs, section_end, paragraph_last), (leaves, closes, leaf_last)):
        levels.append((_pack(digests, last), np.searchsorted(ends_at, bounds)))
    out = []
    for i in range(len(texts)):
        (s, at), (p, pat), (w, wat) = levels
        whole = sections[at[i]:at[i + 1]].tobytes()
        root = hashlib.blake2b(whole, digest_size=16).hexdigest()
        out.append(".".join([root, *(base64.b64encode(x[b[i]:b[i + 1]].tobytes()).decode()
                                     for x, b in ((s, at), (p, pat), (w, wat)))]))
    return out


def likeness_of(left: str, right: str) -> float:
    """Share of leaves that two fingerprints have in common, 0 to 1.

    1 stands for equal texts only.
    """
    if left[:32] == right[:32]:
        return 1.0
    a, b = (_unpack(x.rpartition(".")[2]) >> 1 for x in (left, right))
    if not len(a) or not len(b):
        return 0.0
    (x, n), (y, m) = np.unique(a, return_counts=True), np.unique(b, return_counts=True)
    at = np.minimum(np.searchsorted(y, x), len(y) - 1)
    common = np.minimum(n, m[at])[y[at] == x].sum()
    most = max(len(a), len(b))
    return float(min(common, most - 0.5) / most)


def changed_paragraphs_of(left: str, right: str) -> list[int]:
    """Indexes of the right text's paragraphs that the left text lacks.

    Goes down only into sections whose digest the left text lacks.
    """
    if left[:32] == right[:32]:
        return []
    (_, ls, lp, _), (_, rs, rp, _) = left.split("."), right.split(".")
    missing = ~np.isin(_unpack(rs) >> 1, _unpack(ls) >> 1)
    paragraphs = _unpack(rp)
    section = np.cumsum(paragraphs & 1) - (paragraphs & 1)
    new = ~np.isin(paragraphs >> 1, _unpack(lp) >> 1)
    return np.flatnonzero(missing[section] & new).tolist() if len(paragraphs) else []


@pandas_udf(StringType())
def fingerprint(texts: pd.Series) -> pd.Series:
    """Column function: the fingerprint of a text; null counts as empty."""
    return pd.Series([x for _, block in blocks(texts) for x in fingerprints_of(block)],
                     dtype=object)


@pandas_udf(DoubleType())
def likeness(left: pd.Series, right: pd.Series) -> pd.Series:
    """Column function: `likeness_of` two fingerprints; null if either is null."""
    return pd.Series([likeness_of(a, b) if a and b else None for a, b in zip(left, right)],
                     dtype="float64")


@pandas_udf(ArrayType(IntegerType()))
def changed_paragraphs(left: pd.Series, right: pd.Series) -> pd.Series:
    """Column function: `changed_paragraphs_of` two fingerprints; null if either is null."""
    return pd.Series([changed_paragraphs_of(a, b) if a and b else None
                      for a, b in zip(left, right)], dtype=object)
