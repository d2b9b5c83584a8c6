"""Chains of matches in licence texts that repeat themselves."""

from __future__ import annotations

import numpy as np
import pytest

from subledger.llm import licenses


@pytest.mark.parametrize("repeats", [10, 100])
def test_notices_that_repeat_a_phrase_are_found(spark, repeats):
    # A made-up notice; the text changes one word in eight.
    notice = " ".join(f"you may run the program under clause{i}" for i in range(repeats))
    words = notice.split()
    words[5::8] = ["changed"] * len(words[5::8])
    docs = spark.createDataFrame([(1, "before it " + " ".join(words)), (2, "you may run the program")],
                                 "doc_id long, text string")
    found = {r.doc_id: r for r in licenses.scan_licenses(docs, {notice: "made-up"}, {"cc by": "cc-by"}).collect()}
    assert found[1].labels == "made-up" and found[2].labels == ""


def test_best_chain_so_far_equals_a_search_of_all():
    rng = np.random.default_rng(0)
    best, held = licenses.BestSoFar(), []
    for _ in range(500):
        place, value = int(rng.integers(60)), (int(rng.integers(1, 200)), int(rng.integers(5)))
        best.add(place, value)
        held.append((place, value))
        limit = int(rng.integers(-1, 61))
        assert best.up_to(limit) == max((v for p, v in held if p <= limit), default=(0, 0))
