"""The language model's probabilities: each step adds up to one, and unseen words are judged by their spelling."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from subledger.llm import language_model
from subledger.llm.arrays import hash_words


def test_words_of_a_class_add_up_to_one():
    classes = np.array([3, 3, 4, 7, 7, 7])
    pairs = np.random.default_rng(0).integers(0, 40, (5, 6)).astype(float)
    inside = np.exp(language_model.within_classes(language_model.train_log_bilinear(pairs, steps=20), classes))
    assert np.allclose([inside[:, classes == c].sum(1) for c in (3, 4, 7)], 1)


def test_spellings_add_up_to_one():
    # All words of up to two bytes, and the share of longer ones.
    after = 10 ** language_model.spelling_scores(
        np.random.default_rng(0).integers(0, 9, (256, 256)).astype(float)).reshape(256, 256)
    blank = language_model.BLANK
    letters = np.delete(np.arange(256), blank)
    first = after[blank, letters]
    one = first @ after[letters, blank]
    two = first @ after[np.ix_(letters, letters)] @ after[letters, blank]
    longer = first @ after[np.ix_(letters, letters)] @ after[np.ix_(letters, letters)].sum(1)
    assert after[blank, blank] == 0 and np.isclose(one + two + longer, 1)


def test_spelling_follows_each_byte():
    texts = ["Ab c", "", " é\n", "x"]
    data = [t.encode() for t in texts]
    pairs, first = language_model._spelling(data, hash_words(data))
    words = [w.encode() for t in texts for w in t.lower().split()]
    expected = [[a * 256 + b for a, b in zip(b" " + w, w + b" ")] for w in words]
    assert [p.tolist() for p in np.split(pairs, first[1:])] == expected


def test_random_letters_score_below_real_text(spark):
    # Made-up words of a few syllables; the last texts are not learned from.
    rng = np.random.default_rng(0)
    syllables = ["ka", "lo", "mir", "ru", "ten", "sa", "no", "vi"]

    def text(parts, most):
        return " ".join("".join(rng.choice(parts, rng.integers(1, most))) for _ in range(150))

    rows = [(i, text(syllables, 6)) for i in range(220)] + [(1000 + i, text(list("abcdefghijklmnopqrstuvwxyz"), 9))
                                                            for i in range(20)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    scored = language_model.score_texts(docs, F.col("doc_id") < 200).where("not learned").collect()
    real, noise = ([r.score / r.n_tokens for r in scored if (r.doc_id >= 1000) == odd] for odd in (False, True))
    assert len(real) == len(noise) == 20 and min(real) > max(noise)
