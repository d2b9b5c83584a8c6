"""The conversation tree against one built turn by turn."""

from __future__ import annotations

import hashlib
from collections import defaultdict

import numpy as np
import pytest

from subledger.llm import conversation_trie as trie

COLUMNS = ("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256")


def by_hand(convs):
    """``convs`` maps each conversation to its list of (role, text)."""
    members, ends = defaultdict(list), defaultdict(list)
    for c in sorted(convs):
        path = tuple(convs[c])
        for d in range(len(path) + 1):
            members[path[:d]].append(c)
        ends[path].append(c)
    out = []
    for p, m in members.items():
        below = [q for q in members if q[:len(p)] == p]
        inner = {q[:-1] for q in members if q}
        out.append((m[0], len(p), members[p[:-1]][0] if p else None, len(m),
                    sum(len(q) == len(p) + 1 for q in below), sum(q not in inner for q in below),
                    sum((len(members[q]) - 1) * len(q[-1][1].encode()) for q in below if q),
                    hashlib.sha256(",".join(map(str, ends.get(p, []))).encode()).hexdigest()))
    return sorted(out, key=str)


def built(spark, convs, batch=None, ids=None):
    rows = [(c, k, r, t) for c, turns in convs.items() for k, (r, t) in enumerate(turns)]
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(batch or 10000))
    try:
        df = trie.conversation_trie(
            spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").repartition(5),
            spark.createDataFrame([(c,) for c in ids or convs], "conv_id long"))
        return sorted((tuple(r[c] for c in COLUMNS) for r in df.collect()), key=str)
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


@pytest.mark.parametrize("batch", [None, 7])
def test_tree_equals_one_built_by_hand(spark, batch):
    # Made-up chat turns that often repeat, so that beginnings are shared; a long one and one without turns.
    rng = np.random.default_rng(5)
    convs = {int(c): [("user" if k % 2 else "bot", "ä" * int(rng.integers(1, 3))) for k in range(rng.integers(0, 7))]
             for c in rng.choice(500, 120, replace=False) - 20}
    convs[1000] = [("user", f"t{k}") for k in range(60)]
    convs[1001] = convs[1000][:40] + [("user", "other")]
    assert built(spark, convs, batch) == by_hand(convs)


def test_odd_rows(spark):
    # Made-up turns: no number, no role, no text, no conversation, repeated numbers, other columns.
    rows = [(1, 5, "a", "late"), (1, None, None, "x"), (2, None, "", "x"), (2, 5, "a", None), (None, 1, "a", "b"),
            (3, 1, "a", "p"), (3, 1, "a", "q"), (4, 1, "a", "q"), (4, 1, "a", "p")]
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").selectExpr(
        "*", "'z' AS high", "1 AS depth")
    out = {(r.conv_id, r.depth): r for r in trie.conversation_trie(df).collect()}
    assert {k: r.n_convs for k, r in out.items()} == {
        (1, 0): 4, (1, 1): 2, (1, 2): 1, (2, 2): 1, (3, 1): 2, (3, 2): 2}
    assert trie.conversation_trie(df.limit(0)).count() == 0


def test_slots_are_minimal_and_verified():
    rng = np.random.default_rng(1)
    keys = rng.integers(0, 2 ** 63, (50_000, 2)).astype(np.uint64)
    keys[:, 0] %= 100
    table = trie.NodeTable(np.concatenate([keys, keys[:1000]]))
    slots = table.find(keys)
    assert table.size == len(keys) and sorted(slots) == list(range(len(keys)))
    assert (table.find(keys + np.uint64(1)) == -1).all()
