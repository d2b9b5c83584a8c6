"""The prefix tree of conversations: which beginnings they share, and what sharing saves.

A node is a distinct sequence of first turns, named by a digest of it. Sums over
subtrees are taken in parts: each node counts in the part of the conversation
that represents it, where all nodes above it are known too. In a part, a minimal
perfect hash gives every node a slot of flat arrays; values are scattered there and
added to the parents' slots, deepest nodes first. The parts' sums are then added
up. So a beginning that very many conversations share is one row a part, not a group.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby

import numpy as np
from pyspark.sql import DataFrame, functions as F
from xxhash import xxh3_128_digest

from subledger.llm.arrays import mix
from subledger.llm.components import saved
from subledger.llm.tables import map_batches, map_stream

_ROOT = bytes(16)


class NodeTable:
    """A minimal perfect hash of 128-bit digests: each distinct one has a slot from 0 to ``size`` - 1.

    Digests that meet no other in a level's table get their slots there; the
    rest go on to the next level. Slots hold the digests, so one that isn't in
    the table is told apart wherever it lands.
    """

    def __init__(self, keys: np.ndarray) -> None:
        left = np.unique(keys.view("V16")).view(np.uint64).reshape(-1, 2)
        self.size, self.keys, self.levels = len(left), np.empty_like(left), []
        begin = 0
        while len(left):
            place = self._place(left, len(self.levels), 2 * len(left))
            alone = np.bincount(place, minlength=2 * len(left)) == 1
            slots = np.where(alone, begin + np.cumsum(alone) - 1, -1)
            self.levels.append(slots)
            here = alone[place]
            self.keys[slots[place[here]]] = left[here]
            begin += int(here.sum())
            left = left[~here]

    @staticmethod
    def _place(keys: np.ndarray, level: int, size: int) -> np.ndarray:
        salt = mix(np.array([level + 1], np.uint64))
        return (mix(mix(keys[:, 0] + salt) ^ keys[:, 1]) % np.uint64(size)).astype(np.int64)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The slot of each digest, -1 for those that aren't in the table."""
        found, open_rows = np.full(len(keys), -1), np.arange(len(keys))
        for level, slots in enumerate(self.levels):
            slot = slots[self._place(keys[open_rows], level, len(slots))]
            hit = slot >= 0
            same = (self.keys[slot[hit]] == keys[open_rows[hit]]).all(1)
            found[open_rows[hit][same]] = slot[hit][same]
            open_rows = open_rows[~hit]
        return found


def _turn_digests(turns: DataFrame) -> DataFrame:
    """Each turn without its text: a digest of role and text, and the text's bytes."""
    def run(columns: dict) -> Iterator[dict]:
        digests, sizes = [], []
        for role, text in zip(columns["role"].to_pylist(), columns["text"].to_pylist()):
            role, text = ((s or "").encode("utf-8", "surrogatepass") for s in (role, text))
            digests.append(xxh3_128_digest(b"%d:%b%b" % (len(role), role, text)))
            sizes.append(len(text))
        yield {**columns, "turn_digest": digests, "bytes": sizes}

    return map_batches(turns.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), "role", "text"),
                       run, "conv_id long, turn long, turn_digest binary, bytes long")


def _pair(digest: bytes) -> tuple[int, int]:
    return int.from_bytes(digest[:8], "little", signed=True), int.from_bytes(digest[8:], "little", signed=True)


def _prefixes(batches: Iterator[dict]) -> Iterator[dict]:
    """All beginnings of each conversation, whose turns arrive in order; ``last`` marks the whole of it."""
    names = ("conv_id", "depth", "high", "low", "up_high", "up_low", "bytes", "last")
    current, depth, digest, row = None, 0, _ROOT, None
    for columns in batches:
        out = []
        for conv, turn, size in zip(*(columns[c].to_pylist() for c in ("conv_id", "turn_digest", "bytes"))):
            if row is None or conv != current:
                if row is not None:
                    out.append((*row, True))
                current, depth, digest = conv, 0, _ROOT
                row = (conv, 0, *_pair(_ROOT), None, None, 0)
            if turn is not None:
                out.append((*row, False))
                above, digest, depth = digest, xxh3_128_digest(digest + turn), depth + 1
                row = (conv, depth, *_pair(digest), *_pair(above), size)
        yield dict(zip(names, zip(*out))) if out else dict.fromkeys(names, ())
    if row is not None:
        yield dict(zip(names, ([v] for v in (*row, True))))


def _subtree_sums(batches: Iterator[dict]) -> Iterator[dict]:
    """Children, leaves and saved bytes of the nodes of each batch, as far as the batch knows.

    A conversation's rows come deepest first and may be split between two
    batches. Then one node's parent is missing in the first; what it is owed is
    carried to the next, whose first row is that parent.
    """
    carried = np.zeros(3, np.int64)
    for columns in batches:
        keys, above = (np.stack([columns[c].fill_null(0).to_numpy(zero_copy_only=False).view(np.uint64)
                                 for c in pair], axis=1)
                       for pair in (("high", "low"), ("up_high", "up_low")))
        depth = columns["depth"].to_numpy()
        if not len(depth):
            continue
        table = NodeTable(keys)
        slot = table.find(keys)
        parent, level = np.full(table.size, -1), np.zeros(table.size, np.int64)
        parent[slot] = np.where(depth > 0, table.find(above), -1)
        level[slot] = depth
        children, sums, own = np.zeros(table.size, np.int64), np.zeros((table.size, 2), np.int64), np.zeros(
            table.size, np.int64)
        np.add.at(own, slot, columns["own"].to_numpy())
        np.add.at(sums, slot, np.stack([columns[c].to_numpy() for c in ("leaf", "saved")], axis=1))
        children[slot[0]] += carried[0]
        sums[slot[0]] += carried[1:]
        known = parent >= 0
        np.add.at(children, parent[known], own[known])
        by_level = np.argsort(-level, kind="stable")
        for nodes in np.split(by_level, np.flatnonzero(np.diff(level[by_level])) + 1):
            nodes = nodes[known[nodes]]
            np.add.at(sums, parent[nodes], sums[nodes])
        orphan = np.flatnonzero(~known & (level > 0))
        carried = np.concatenate([own[orphan, None], sums[orphan]], axis=1).sum(0)
        some = (children > 0) | sums.any(1)
        high, low = table.keys[some].view(np.int64).T
        yield {"high": high, "low": low, "children": children[some], "leaves": sums[some, 0], "saved": sums[some, 1]}


def _end_lists(batches: Iterator[dict]) -> Iterator[dict]:
    """The ordered conversations that end in each node, joined by commas, a text per batch and node."""
    for columns in batches:
        rows = zip(*(columns[c].to_pylist() for c in ("high", "low", "conv_id")))
        out = []
        for key, group in groupby(rows, lambda r: r[:2]):
            ids = [r[2] for r in group]
            out.append((*key, ids[0], ",".join(map(str, ids))))
        yield dict(zip(("high", "low", "first", "ids"), zip(*out))) if out else dict.fromkeys(
            ("high", "low", "first", "ids"), ())


def _hash_lists(batches: Iterator[dict]) -> Iterator[dict]:
    """SHA-256 of each node's texts, which arrive in order, joined by commas."""
    key, sha = None, None
    for columns in batches:
        out = []
        for high, low, ids in zip(*(columns[c].to_pylist() for c in ("high", "low", "ids"))):
            if key != (high, low):
                if key:
                    out.append((*key, sha.hexdigest()))
                key, sha = (high, low), hashlib.sha256()
            else:
                sha.update(b",")
            sha.update(ids.encode())
        yield dict(zip(("high", "low", "ends"), zip(*out))) if out else dict.fromkeys(("high", "low", "ends"), ())
    if key:
        yield {"high": [key[0]], "low": [key[1]], "ends": [sha.hexdigest()]}


def _ends(prefixes: DataFrame) -> DataFrame:
    """A hash of the conversations that end in each node.

    Ranges of nodes and conversations are sorted and written out by many tasks;
    only the finished texts of a node meet, and are hashed as they come.
    """
    node = ("high", "low")
    lists = map_stream(prefixes.where("last").select(*node, "conv_id").repartitionByRange(*node, "conv_id")
                       .sortWithinPartitions(*node, "conv_id"), _end_lists, "high long, low long, first long, ids string")
    return map_stream(lists.repartition(*node).sortWithinPartitions(*node, "first"), _hash_lists,
                      "high long, low long, ends string")


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Every distinct beginning of conversations, from the empty one, and what its subtree shares.

    ``turns`` needs conv_id, turn, role and text. Turns stand in the order of
    ``turn``, null first; equal ones in a fixed order that their contents decide.
    A null role or text is empty. Rows without a conv_id are left out.
    ``conversations`` may list further conv_ids, which count even without turns.

    A conversation is a member of all its beginnings. Returns per beginning, or node:

    - conv_id (its lowest member), depth (its turns) and parent_conv_id (null for the empty one)
    - n_convs (members), n_children, and n_leaves (nodes without children in its subtree, itself included)
    - saved_tokens: over its subtree, each node's bytes of its last text times its members but one
    - ends_sha256: hash of the ascending, comma-joined ids of the members with no further turn
    """
    node = ("high", "low")
    rows = _turn_digests(turns.where("conv_id IS NOT NULL"))
    if conversations is not None:
        rows = rows.unionByName(conversations.where("conv_id IS NOT NULL").select(
            F.col("conv_id").cast("long")).distinct(), allowMissingColumns=True)
    prefixes = saved(map_stream(
        rows.repartition("conv_id").sortWithinPartitions("conv_id", F.asc_nulls_first("turn"), "turn_digest"),
        _prefixes, "conv_id long, depth long, high long, low long, up_high long, up_low long, bytes long, last boolean"))
    nodes = saved(prefixes.groupBy(*node).agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.count(F.when(F.col("last"), 1)).alias("ending"),
        *[F.min(c).alias(c) for c in ("depth", "up_high", "up_low", "bytes")]))

    # A node has a row of its own in the conversation that represents it.
    own = nodes.select("conv_id", "depth", F.lit(1).alias("own"),
                       (F.col("ending") == F.col("n_convs")).cast("long").alias("leaf"),
                       ((F.col("n_convs") - 1) * F.col("bytes")).alias("saved"))
    paths = (prefixes.drop("bytes", "last").join(own, ["conv_id", "depth"], "left").fillna(0, ["own", "leaf", "saved"])
             .repartition("conv_id").sortWithinPartitions("conv_id", F.desc("depth")))
    sums = map_stream(paths, _subtree_sums, "high long, low long, children long, leaves long, saved long").groupBy(
        *node).agg(*[F.sum(c).alias(c) for c in ("children", "leaves", "saved")])

    parents = nodes.select(F.col("high").alias("up_high"), F.col("low").alias("up_low"),
                           F.col("conv_id").alias("parent_conv_id"))
    return (nodes.join(sums, [*node], "left").join(_ends(prefixes), [*node], "left")
            .join(parents, ["up_high", "up_low"], "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs",
        *[F.coalesce(c, F.lit(0)).alias(name) for c, name in (
            ("children", "n_children"), ("leaves", "n_leaves"), ("saved", "saved_tokens"))],
        F.coalesce("ends", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256")))
