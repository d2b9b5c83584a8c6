"""The toxicity network: its filters against a plain loop, and what it learns from made-up texts."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from subledger.llm import toxicity


@pytest.fixture(scope="module")
def network():
    rng = np.random.default_rng(3)
    filters = [rng.normal(size=(w, toxicity.SIZE, toxicity.FILTERS)).astype(np.float32) for w in toxicity.WIDTHS]
    n = toxicity.FILTERS * len(filters)
    vectors = rng.normal(size=(toxicity.BUCKETS, toxicity.SIZE)).astype(np.float32)
    return toxicity.Network(vectors, filters, rng.normal(size=n), rng.normal(size=n) / 50, 0.1)


def plain_score(net, text):
    """One window after another, over words followed by two empty ones."""
    buckets, _ = toxicity.word_buckets([text])
    words = [net.vectors[b].sum(0) for b in buckets] + [np.zeros(toxicity.SIZE)] * 4
    strongest = [max(sum(words[i + k] @ f[k][:, j] for k in range(len(f))) for i in range(len(buckets) + 2))
                 for f in net.filters for j in range(toxicity.FILTERS)]
    hidden = np.maximum(np.array(strongest) + net.offsets, 0)
    return 1 / (1 + np.exp(-(hidden @ net.weights + net.bias)))


def test_scores_equal_a_plain_convolution(network):
    texts = [t.encode() for t in ("one two, three", "", "Élan vital! one", "w " * 300, "...", "a")]
    scores = toxicity.score_texts(network, texts)
    assert np.allclose(scores, [plain_score(network, t) for t in texts], atol=1e-4)
    assert np.allclose(scores, [toxicity.score_texts(network, [t])[0] for t in texts], atol=1e-5)


def test_long_texts_are_heard_whole(network):
    text = b"first something else " + b"word " * 900_000
    short = b"first something else word word word"
    assert np.isclose(toxicity.score_texts(network, [text])[0], toxicity.score_texts(network, [short])[0], atol=1e-4)


def test_learns_words_and_their_forms(spark):
    # Made-up syllables; toxic texts hold a form of one made-up stem somewhere.
    rng = np.random.default_rng(0)
    syllables = ["ka", "lo", "mi", "ru", "te", "sa", "no", "vi"]

    def word():
        return "".join(rng.choice(syllables, rng.integers(1, 5)))

    rows = []
    for i in range(900):
        words = [word() for _ in range(rng.integers(5, 80))]
        if toxic := i % 6 == 0:
            words[rng.integers(len(words))] = rng.choice(["zgrumf", "hbrixo"]) + word()
        rows.append((i, " ".join(words), "aa" if i % 2 else "bb", int(toxic)))
    docs = spark.createDataFrame([r[:3] for r in rows] + [(-1, None, None), (-2, "", "aa"), (None, "ka lo", "aa")],
                                 "doc_id long, text string, lang string").withColumn("score", F.lit("x"))
    labels = spark.createDataFrame([(i, t) for i, _, _, t in rows if i >= 300] + [(-1, None), (None, 1)],
                                   "doc_id long, toxic int")
    model = toxicity.fit_toxicity_model(docs, labels)
    scored = toxicity.score_toxicity(docs, model).collect()
    assert len(scored) == 903
    unseen = [(r.toxic, rows[r.doc_id][3] == 1) for r in scored if r.doc_id is not None and 0 <= r.doc_id < 300]
    assert sum(a == b for a, b in unseen) >= 0.95 * len(unseen)
    empty = {r.score for r in scored if r.doc_id in (-1, -2)}
    assert len(empty) == 1 and 0 <= empty.pop() < 0.5
    assert toxicity.score_toxicity(docs.limit(0), model).count() == 0


def test_thresholds_split_best():
    scores, toxic = np.array([0.9, 0.8, 0.8, 0.3, 0.1]), np.array([True, True, True, False, False])
    assert toxicity.best_threshold(scores, toxic) == pytest.approx(0.55)
    assert toxicity.best_threshold(scores, np.array([True, True, False, False, False])) in (
        pytest.approx(0.55), pytest.approx(0.85))
