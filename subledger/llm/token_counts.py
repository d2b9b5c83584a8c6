"""Token counts of whole texts by a transducer compiled from a tokenizer.

A byte-level tokenizer never joins a space that follows a visible character
with what stands before it. Texts are therefore read as symbols, cut at such
spaces. The transducer has two states: at the start of a text, and after a
symbol, where the next symbol carries a leading space. Each transition is
annotated with the number of tokens that the symbol gives in that state;
transitions are compiled from the tokenizer the first time a symbol occurs.

A chunk of symbols maps each entry state to an exit state and a count. Such
maps compose associatively, so chunks are reduced side by side and joined by a
prefix scan, however long a text is.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from subledger.llm.tables import map_batches, read_table
from subledger.llm.vocabularies import PieceTable

CHUNK = 32
START, INSIDE = 0, 1

_UNSAFE = re.compile(r"\s ")
_CUT = re.compile(r"(?<=\S) ")


def symbols_of(text: str) -> list[str]:
    """Cut a text at every space that follows a visible character."""
    return _CUT.split(text) if text[:1] == " " or _UNSAFE.search(text) else text.split(" ")


def compose(first: tuple[np.ndarray, np.ndarray],
            second: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """The state maps of ``first`` followed by ``second``.

    A map is a pair of arrays whose last axis is the entry state: exit states
    and emitted counts.
    """
    (exits, counts), (then, more) = first, second
    return (np.take_along_axis(then, exits, -1),
            counts + np.take_along_axis(more, exits, -1))


def prefix_scan(exits: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Maps from the beginning to the end of each chunk, by doubling steps."""
    exits, counts, step = exits.copy(), counts.copy(), 1
    while step < len(exits):
        exits[step:], counts[step:] = compose((exits[:-step], counts[:-step]),
                                              (exits[step:], counts[step:]))
        step *= 2
    return exits, counts


class TokenCounter:
    """The compiled transducer of one tokenizer file."""

    def __init__(self, name: str) -> None:
        self.tables = {START: PieceTable(name), INSIDE: PieceTable(name, " ")}

    def count(self, texts: list[str]) -> np.ndarray:
        """Token counts of whole texts."""
        cut = [symbols_of(x) for x in texts]
        sizes = np.fromiter(map(len, cut), np.int64, len(cut))
        # A text fills whole chunks; what is left over maps each state to itself,
        # and the last place leads back to the start for the next text.
        room = -(-(sizes + 1) // CHUNK) * CHUNK
        begin = np.cumsum(room) - room
        places = np.repeat(begin - (np.cumsum(sizes) - sizes), sizes) + np.arange(sizes.sum())
        exits = np.tile(np.array([START, INSIDE], np.int8), (room.sum(), 1))
        counts = np.zeros((room.sum(), 2), np.int64)
        inside = self.tables[INSIDE].numbers([x for symbols in cut for x in symbols])
        counts[places, INSIDE] = self.tables[INSIDE].lengths[inside]
        start = self.tables[START].numbers([symbols[0] for symbols in cut])
        counts[begin, START] = self.tables[START].lengths[start]
        exits[places] = INSIDE
        exits[begin + room - 1] = START
        exits, counts = exits.reshape(-1, CHUNK, 2), counts.reshape(-1, CHUNK, 2)
        while exits.shape[1] > 1:
            exits, counts = compose((exits[:, ::2], counts[:, ::2]),
                                    (exits[:, 1::2], counts[:, 1::2]))
        _, total = prefix_scan(exits[:, 0], counts[:, 0])
        return np.diff(total[(begin + room) // CHUNK - 1, START], prepend=0)


@lru_cache(maxsize=2)
def _counter(name: str) -> TokenCounter:
    return TokenCounter(name)


def _groups(texts: list[str], size: int = 1 << 20) -> Iterator[list[str]]:
    held, total = [], 0
    for text in texts:
        held.append(text)
        total += len(text)
        if total >= size:
            yield held
            held, total = [], 0
    if held:
        yield held


def count_tokens(docs: DataFrame, tokenizer: str = "byte_bpe_50k.json",
                 limit: int = 512) -> DataFrame:
    """Count the tokens of every whole text as the tokenizer's library does.

    ``docs`` needs doc_id and text; a null text counts as empty and has no
    tokens. Returns doc_id, n_bytes (UTF-8), n_tokens and over_limit (more
    than ``limit`` tokens), one row per input row.
    """
    def count(columns: dict) -> Iterator[dict]:
        texts = [x or "" for x in columns["text"].to_pylist()]
        counter = _counter(tokenizer)
        n = np.concatenate([counter.count(group) for group in _groups(texts)] or [[]]).astype(int)
        yield {"doc_id": columns["doc_id"], "n_tokens": n, "over_limit": n > limit,
               "n_bytes": [len(x.encode()) for x in texts]}

    return map_batches(docs.select(docs["doc_id"].cast("long"), "text"), count,
                       "doc_id long, n_bytes long, n_tokens long, over_limit boolean")


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts of the folder's ``documents``."""
    return count_tokens(read_table(spark, folder, "documents"))
