"""Sampled SentencePiece segmentations that can be reproduced and decoded.

All ways to write a text with the vocabulary's pieces form a lattice. A forward
pass sums the probability of reaching each character; going back from the end,
each piece is drawn with the probability that it closes the way there. The
draws depend on the row's key and the place in the text only, so a rerun gives
the same segmentation. Pieces never run across certain characters, so the
lattice falls apart into units, whose tables are computed once for all their
occurrences. Characters without a piece are written as bytes; decoding gives
the text back exactly.
"""

from __future__ import annotations

import itertools
import math
import re
import zlib
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
from pyspark.sql import DataFrame, SparkSession, functions as F

from subledger.llm.arrays import mix, running
from subledger.llm.tables import map_batches, read_table
from subledger.llm.vocabularies import tokenizer_path

SPACE = "▁"
# Stands for the space sign where a text itself holds it; never part of a valid text.
_LITERAL = "\ud800"
BYTE_SCORE = -12.0
# The tables of units start anew beyond so many entries, so memory stays bounded.
MOST_ENTRIES = 6_000_000

# Letters are one kind of character, all others (superscripts too) the other.
_LETTER, _OTHER = r"[^\W\d_¹²³]", r"[\W\d_¹²³]"
_UNITS = re.compile(f"{SPACE}*{_LETTER}+|(?:(?!{SPACE}+{_LETTER}){_OTHER})+")
_BLANKS = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")


class PieceLattice:
    """Pieces with their log-probabilities, and the tables of the units seen so far."""

    def __init__(self, model: str) -> None:
        from sentencepiece import SentencePieceProcessor

        held = SentencePieceProcessor(model_file=tokenizer_path(model))
        size = held.get_piece_size()
        plain = [i for i in range(size) if not (held.is_control(i) or held.is_unknown(i)
                                                or held.is_byte(i) or held.is_unused(i))]
        scores = {i: held.get_score(i) for i in plain}
        if min(scores.values()) < -1000:
            # Merge ranks, not probabilities: by rank, frequency falls as in Zipf's law.
            whole = math.log(sum(1 / (1 - s) for s in scores.values()))
            scores = {i: -math.log(1 - s) - whole for i, s in scores.items()}
        self.pieces = {held.id_to_piece(i): (i, scores[i]) for i in plain}
        self.longest = max(map(len, self.pieces))
        self.byte_ids = np.array([held.piece_to_id(f"<0x{b:02X}>") for b in range(256)], np.int32)
        self.written = [b""] * size
        for piece, (i, _) in self.pieces.items():
            self.written[i] = piece.replace(SPACE, " ").encode()
        for b, i in enumerate(self.byte_ids):
            self.written[i] = bytes([b])
        self.size = size
        self._grow_trie()
        crossed = any(len(_UNITS.findall(x)) > 1 for x in self.pieces)
        self.cut = (_BLANKS if crossed else _UNITS).findall
        self.clear()

    def clear(self) -> None:
        # A unit not seen before gets the next number when it is looked up.
        self.unit: dict[str, int] = defaultdict(itertools.count().__next__)
        self.nodes, self.used = 0, 0
        # By node: its most likely way in; the others follow.
        self.way = np.zeros(1024, np.int64)
        # By unit: its last node, and its length in characters.
        self.last, self.length = np.zeros(1024, np.int64), np.zeros(1024, np.int64)
        # By way into a node: probability with all before it, piece, characters, log-probability.
        self.chance, self.piece = np.zeros(1024, np.float32), np.zeros(1024, np.int32)
        self.taken, self.score = np.zeros(1024, np.int32), np.zeros(1024, np.float32)

    def _grow_trie(self) -> None:
        """Sorted keys (node and next character) of the trie of all pieces."""
        nodes, edges, ends = {"": 0}, {}, [-1]
        for piece, (i, _) in sorted(self.pieces.items()):
            for k in range(1, len(piece) + 1):
                if piece[:k] not in nodes:
                    nodes[piece[:k]] = len(ends)
                    edges[nodes[piece[:k - 1]] << 21 | ord(piece[k - 1])] = len(ends)
                    ends.append(-1)
            ends[nodes[piece]] = i
        self.edges = np.array(sorted(edges), np.int64)
        self.children = np.array([edges[k] for k in self.edges.tolist()], np.int64)
        self.piece_at = np.array(ends, np.int32)
        self.piece_score = np.zeros(self.size, np.float32)
        for i, score in self.pieces.values():
            self.piece_score[i] = score

    def _matches(self, text: np.ndarray, room: np.ndarray) -> tuple[np.ndarray, ...]:
        """Start, length, piece and score of every piece in ``text``.

        ``room`` is the number of characters from each place to its unit's end.
        """
        start, node, found = np.arange(len(text)), np.zeros(len(text), np.int64), []
        alone = np.zeros(len(text), bool)
        for n in range(1, self.longest + 1):
            key = node << 21 | text[start + n - 1]
            at = np.minimum(np.searchsorted(self.edges, key), len(self.edges) - 1)
            known = self.edges[at] == key
            start, node = start[known], self.children[at[known]]
            piece = self.piece_at[node]
            whole = piece >= 0
            if n == 1:
                alone[start[whole]] = True
            found.append((start[whole], np.full(whole.sum(), n), piece[whole],
                          self.piece_score[piece[whole]]))
            longer = room[start] > n
            start, node = start[longer], node[longer]
        rest = np.flatnonzero(~alone)
        code = np.where(text[rest] == ord(_LITERAL), ord(SPACE), text[rest])
        size = 1 + (code > 0x7F) + (code > 0x7FF) + (code > 0xFFFF)
        found.append((rest, np.ones(len(rest), np.int64), self.size + code, BYTE_SCORE * size))
        return tuple(map(np.concatenate, zip(*found)))

    def _compile(self, units: list[str], first_unit: int) -> None:
        """Add the ways into each character of new units, numbered from ``first_unit``."""
        joined = "".join(units)
        text = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), "<u4").astype(np.int64)
        lengths = np.fromiter(map(len, units), np.int64, len(units))
        place = running(lengths)
        start, taken, piece, score = self._matches(text, np.repeat(lengths, lengths) - place)
        end = start + taken - 1
        # All units go forward at the same time, one character a step.
        order = np.argsort((place[end] * len(text) + end) * (self.longest + 1) - taken)
        start, taken, piece, score, end = (x[order] for x in (start, taken, piece, score, end))
        steps = np.searchsorted(place[end], np.arange(lengths.max() + 1))
        forward = np.zeros(len(text) + 1)
        first = place[start] == 0
        for a, b in zip(steps[:-1], steps[1:]):
            reach = np.where(first[a:b], 0, forward[start[a:b] - 1]) + score[a:b]
            groups = np.flatnonzero(np.diff(end[a:b], prepend=-1))
            forward[end[a:b][groups]] = np.logaddexp.reduceat(reach, groups)
        share = np.exp(np.where(first, 0, forward[start - 1]) + score - forward[end])
        # By end, the likeliest first; complex numbers are sorted by both parts at once.
        order = np.argsort(end - 1j * share, kind="stable")
        share, taken, piece, score, end = (x[order] for x in (share, taken, piece, score, end))
        closes = np.diff(end, append=-1) != 0
        run = np.cumsum(share)
        before = np.concatenate([[0], run[closes]])[end]
        chance = np.where(closes, 2.0, run - before)
        ways = self.used + np.flatnonzero(np.append(True, closes[:-1]))
        self.way = self._put(self.way, self.nodes, ways)
        self.last = self._put(self.last, first_unit, self.nodes + np.cumsum(lengths) - 1)
        self.length = self._put(self.length, first_unit, lengths)
        for name, values in (("chance", chance), ("piece", piece), ("taken", taken), ("score", score)):
            setattr(self, name, self._put(getattr(self, name), self.used, values))
        self.used += len(chance)
        self.nodes += len(text)

    def numbers(self, units: Iterable[str], size: int) -> np.ndarray:
        """The number of each of ``size`` units, valid until the next call."""
        if self.used > MOST_ENTRIES:
            self.clear()
        known = len(self.unit)
        numbers = np.fromiter(map(self.unit.__getitem__, units), np.int64, size)
        if new := list(itertools.islice(reversed(self.unit), len(self.unit) - known)):
            self._compile(new[::-1], known)
        return numbers

    @staticmethod
    def _put(array: np.ndarray, at: int, values: np.ndarray) -> np.ndarray:
        if at + len(values) > len(array):
            array = np.resize(array, 2 * (at + len(values)))
        array[at:at + len(values)] = values
        return array

    def sample(self, texts: list[str], keys: np.ndarray) -> tuple[list[np.ndarray], np.ndarray]:
        """A segmentation (piece ids) of each text and its log-probability."""
        cut = [self.cut(SPACE + t.replace(SPACE, _LITERAL).replace(" ", SPACE)) for t in texts]
        sizes = np.fromiter(map(len, cut), np.int64, len(cut))
        units = self.numbers(itertools.chain.from_iterable(cut), int(sizes.sum()))
        seed = mix(np.repeat(mix(keys.astype(np.uint64)), sizes) + running(sizes).astype(np.uint64))
        node, left, alive = self.last[units], self.length[units], np.arange(len(units))
        drawn, scores, count = [], np.zeros(len(units)), np.zeros(len(units), np.int64)
        while len(alive):
            dice = (mix(seed + left.astype(np.uint64)) >> np.uint64(40)) * np.float32(2.0 ** -24)
            way = self.way[node]
            later = np.flatnonzero(self.chance[way] <= dice)
            while len(later):
                way[later] += 1
                later = later[self.chance[way[later]] <= dice[later]]
            drawn.append((alive, self.piece[way]))
            scores[alive] += self.score[way]
            count[alive] += 1
            node, left = node - self.taken[way], left - self.taken[way]
            if not (going := left > 0).all():
                alive, node, left, seed = alive[going], node[going], left[going], seed[going]
        # The last piece of a unit was drawn first.
        close = np.cumsum(count)
        ids = np.zeros(close[-1] if len(close) else 0, np.int32)
        for step, (at, piece) in enumerate(drawn):
            ids[close[at] - 1 - step] = piece
        text = np.repeat(np.arange(len(texts)), sizes)
        ids, owner = self._bytes(ids, np.repeat(text, count))
        bounds = np.cumsum(np.bincount(owner, minlength=len(texts)))
        return np.split(ids, bounds[:-1]), np.bincount(text, scores, len(texts))

    def _bytes(self, ids: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Write characters without a piece as their bytes."""
        odd = np.flatnonzero(ids >= self.size)
        codes, which = np.unique(ids[odd] - self.size, return_inverse=True)
        written = [self.byte_ids[list(chr(c).encode())] for c in codes.tolist()]
        size = np.ones(len(ids), np.int64)
        size[odd] = np.array(list(map(len, written)), np.int64)[which]
        at = (np.cumsum(size) - size)[odd]
        out = np.repeat(ids, size)
        for k in range(4):
            more = size[odd] > k
            table = np.array([x[k] if len(x) > k else 0 for x in written], np.int32)
            out[at[more] + k] = table[which[more]]
        return out, np.repeat(owner, size)

    def decode(self, ids: np.ndarray) -> str:
        """The text that was segmented."""
        return b"".join(map(self.written.__getitem__, ids.tolist()))[1:].decode()


@lru_cache(maxsize=1)
def _lattice(model: str) -> PieceLattice:
    return PieceLattice(model)


def sample_segmentations(docs: DataFrame, model: str = "piece_bpe_32k.model",
                         seed: int = 0) -> DataFrame:
    """Draw one segmentation of every whole text, seeded by its doc_id.

    ``docs`` needs doc_id and text; a null text counts as empty. Returns
    doc_id, n_pieces, ids (the pieces), ids_crc32 (of the ids as little-endian
    unsigned 32-bit numbers), log_probability (base e, of this segmentation)
    and restored (whether decoding the ids gave the text), one row per input
    row. Repeated rows get the same segmentation, as do rows without an id
    that hold the same text.
    """
    def run(columns: dict) -> Iterator[dict]:
        lattice = _lattice(model)
        texts = [x or "" for x in columns["text"].to_pylist()]
        keys = np.array([(x or 0) + (seed << 40) for x in columns["doc_id"].to_pylist()], np.int64)
        at = 0
        while at < len(texts):
            end, total = at, 0
            while end < len(texts) and total < 1 << 20:
                total += len(texts[end])
                end += 1
            ids, scores = lattice.sample(texts[at:end], keys[at:end])
            yield {"doc_id": columns["doc_id"][at:end], "n_pieces": list(map(len, ids)), "ids": ids,
                   "ids_crc32": [zlib.crc32(x.astype("<u4")) for x in ids],
                   "log_probability": scores,
                   "restored": [lattice.decode(x) == t for x, t in zip(ids, texts[at:end])]}
            at = end

    return map_batches(docs.select(F.col("doc_id").cast("long"), "text"), run,
                       "doc_id long, n_pieces long, ids array<int>, ids_crc32 long, "
                       "log_probability double, restored boolean")


def document_segmentations(spark: SparkSession, folder: str) -> DataFrame:
    """One sampled segmentation of each of the folder's ``documents``."""
    return sample_segmentations(read_table(spark, folder, "documents"))
