"""Packing tokenized documents into training sequences with next to no padding.

Each batch of documents is packed by itself. Whole windows of a long document
are sequences of their own. The remainders' lengths form a histogram; the
combinations of up to four lengths that fill a window are enumerated, and
non-negative least squares finds how often to use each so that together they
consume the histogram. The rounded-down counts are laid out first. What is
left of the remainders is cut to fill the gaps, and the last sequence of a
batch is cut at powers of two, which need no padding.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from subledger.llm.arrays import blocks, running
from subledger.llm.tables import map_batches
from subledger.llm.vocabularies import WordTable

# Lengths are planned in so many steps of a window, and in up to so many parts.
STEPS = 32
PARTS = 4


@lru_cache(maxsize=1)
def fillings() -> np.ndarray:
    """How often each length (in steps) occurs in each combination that fills a window."""
    found = []

    def extend(parts: list[int], left: int) -> None:
        if left == 0:
            found.append(np.bincount(parts, minlength=STEPS + 1)[1:])
        elif len(parts) < PARTS:
            for x in range(min(parts[-1:] or [STEPS]), 0, -1):
                if x <= left:
                    extend([*parts, x], left - x)

    extend([], STEPS)
    return np.array(found, float).T


def non_negative_least_squares(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The x >= 0 that minimises |ax - b|, by growing and shrinking its support."""
    x = np.zeros(a.shape[1])
    support = np.zeros(a.shape[1], bool)
    for _ in range(3 * a.shape[1]):
        gradient = a.T @ (b - a @ x)
        gradient[support] = -np.inf
        best = int(np.argmax(gradient))
        if gradient[best] <= 1e-7 * max(1.0, np.abs(b).max()):
            break
        support[best] = True
        while True:
            solved = np.zeros_like(x)
            solved[support] = np.linalg.lstsq(a[:, support], b, rcond=None)[0]
            below = support & (solved <= 1e-12)
            if not below.any():
                break
            step = np.min(x[below] / np.maximum(x[below] - solved[below], 1e-300))
            x += step * (solved - x)
            support &= x > 1e-12
            x[~support] = 0
        x = solved
    return x


def pack(lengths: np.ndarray, window: int = 2048) -> list[list[tuple[int, int, int]]]:
    """Sequences of (document, start, length) that hold every token once.

    All sequences have ``window`` tokens but for the last few, whose lengths
    are powers of two.
    """
    full = lengths // window
    owner = np.repeat(np.arange(len(lengths)), full)
    out = [[(int(d), int(k) * window, window)] for d, k in zip(owner, running(full))]
    rest = lengths - full * window
    steps = -(-rest * STEPS // window)
    shelves: list[deque] = [deque() for _ in range(STEPS + 1)]
    for d in np.flatnonzero(rest):
        shelves[steps[d]].append((int(d), int(full[d] * window), int(rest[d])))
    histogram = np.array([len(s) for s in shelves[1:]], float)
    combinations = fillings()
    planned = []
    for k in np.flatnonzero(x := np.floor(non_negative_least_squares(combinations, histogram) + 1e-6)):
        parts = np.repeat(np.arange(1, STEPS + 1), combinations[:, k].astype(int))
        for _ in range(int(x[k])):
            if any(len(shelves[p]) < n for p, n in zip(*np.unique(parts, return_counts=True))):
                break
            planned.append([shelves[p].popleft() for p in parts])
    loose = deque(piece for shelf in reversed(shelves) for piece in shelf)
    while planned or loose:
        sequence = planned.pop(0) if planned and planned[0] else []
        left = window - sum(n for _, _, n in sequence)
        while left:
            if not loose:
                if not planned:
                    break
                loose.extend(planned.pop())
            d, start, n = loose.popleft()
            taken = min(n, left)
            sequence.append((d, start, taken))
            if n > taken:
                loose.appendleft((d, start + taken, n - taken))
            left -= taken
        if left:
            out.extend(_by_powers(sequence, window - left))
            break
        out.append(sequence)
    return out


def _by_powers(pieces: list[tuple[int, int, int]], total: int) -> list[list[tuple[int, int, int]]]:
    """Deal pieces out to sequences whose lengths are the powers of two in ``total``."""
    held, out = deque(pieces), []
    for power in (1 << k for k in reversed(range(total.bit_length())) if total >> k & 1):
        sequence, left = [], power
        while left:
            d, start, n = held.popleft()
            taken = min(n, left)
            sequence.append((d, start, taken))
            if n > taken:
                held.appendleft((d, start + taken, n - taken))
            left -= taken
        out.append(sequence)
    return out


def token_ids(texts: list[str | None], table: WordTable, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all texts in a row, each closed by ``end_id``, and each text's number of ids.

    The tokenizer must drop white space, so that texts can be cut at it.
    """
    ids, lengths = [], []
    for _, block in blocks(texts, 1 << 22):
        found, sizes = table.encode(block)
        ids.append(np.insert(found, np.cumsum(sizes), end_id))
        lengths.append(sizes + 1)
    return np.concatenate(ids), np.concatenate(lengths)


class _Packer:
    """Packs one task's batches; sequence ids go on from batch to batch."""

    def __init__(self, tokenizer: str, window: int, end_id: int) -> None:
        self.tokenizer, self.window, self.end_id, self.next = tokenizer, window, end_id, 0
        # Made in the task and gone with it, so that idle workers hold no words.
        self.table: WordTable | None = None

    def __call__(self, columns: dict) -> Iterator[dict]:
        if not len(columns["doc_id"]):
            return
        self.table = self.table or WordTable(self.tokenizer)
        ids, lengths = token_ids(columns["text"].to_pylist(), self.table, self.end_id)
        begin = np.cumsum(lengths) - lengths
        sequences = pack(lengths, self.window)
        pieces = np.array([p for s in sequences for p in s], np.int64).reshape(-1, 3)
        document, start, length = pieces.T
        sizes = np.fromiter(map(len, sequences), np.int64, len(sequences))
        ends = np.cumsum(length)
        first = np.repeat((ends - length)[np.cumsum(sizes) - sizes], sizes)
        base = (TaskContext.get().partitionId() << 33) + self.next
        self.next += len(sequences)
        at = begin[document] + start
        held = np.concatenate([ids[a:b] for a, b in zip(at.tolist(), (at + length).tolist())])
        yield {"doc_id": columns["doc_id"].take(document), "start": start, "length": length,
               "ids": pa.ListArray.from_arrays(np.append(0, ends).astype(np.int32), held),
               "doc_tokens": lengths[document], "offset": ends - length - first,
               "sequence_id": base + np.repeat(np.arange(len(sequences)), sizes)}


def pack_documents(docs: DataFrame, tokenizer: str = "word_bpe_49k.json", window: int = 2048,
                   end_id: int = 1) -> DataFrame:
    """Pack all documents into sequences of at most ``window`` tokens.

    ``docs`` needs doc_id and text; a null text counts as empty and gives only
    the end id. Returns one row per piece of a document: doc_id, start (the
    document's ids before it), length, ids (its token ids), doc_tokens,
    sequence_id and offset (its place in the sequence): a sequence is the ids of
    its pieces in the order of their offsets. Repeated rows are packed as often
    as they occur.
    """
    return map_batches(docs.select(docs["doc_id"].cast("long"), "text"),
                       _Packer(tokenizer, window, end_id),
                       "doc_id long, start long, length long, ids array<int>, doc_tokens long, "
                       "sequence_id long, offset long")
