"""Text operators against brute force, exact round trips and odd rows."""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from subledger.llm import (fingerprints, language_model, licenses, near_duplicates, packing,
                           quality_model, quality_rules, segmentation, token_counts, url_filter)
from subledger.llm.vocabularies import WordTable, load_tokenizer

WORD = re.compile(r"[^\x20\x09-\x0D]+")

# Made up for the tests: null, empty, blank, repeated and very long texts, and odd characters.
BASE = " ".join(f"word{i}" for i in range(120))
TEXTS = [
    (1, None), (2, ""), (3, " \n\t "), (4, BASE), (4, BASE), (5, BASE.replace("word60", "other")),
    (6, BASE.upper()), (7, "one two"), (8, "one  two"), (None, "one two three one two three"),
    (9, "a<|endoftext|> b  c \n\n d's  "), (10, "日本語▁ 😀 é x² " * 40), (11, "z" * 5000),
    (12, "All rights reserved. Licensed under CC BY-NC 4.0.\nGeneral Public License"),
    (13, "line one here\nline one here\nlast line " + "### $$$ | " * 30), (14, "the end " * 4000),
]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(TEXTS, "doc_id long, text string").withColumn("n", F.lit(1)).cache()


@pytest.fixture(scope="module")
def labels(spark):
    return spark.createDataFrame([(i, int(i != 13)) for i in range(1, 15)] + [(None, 1), (4, None)],
                                 "doc_id long, quality int")


def folded(text):
    return WORD.findall((text or "").encode().lower().decode())


def same(rows, expected):
    assert Counter(map(tuple, rows)) == Counter(expected)


def test_fingerprints_show_equality_and_locate_edits():
    text = "\n".join(f"line {i} holds some words of its own" for i in range(60))
    edited = text.replace("line 41 holds", "line 41 has")
    a, b, c = fingerprints.fingerprints_of([text.encode(), edited.encode(), text.encode()])
    assert a == c and a != b
    assert 0.9 < fingerprints.likeness_of(a, b) < 1 == fingerprints.likeness_of(a, c)
    assert fingerprints.changed_paragraphs_of(a, b) == [41]
    for x, y in (("one two", "one  two"), ("", " "), ("x\n", "x")):
        left, right = fingerprints.fingerprints_of([x.encode(), y.encode()])
        assert left[:32] != right[:32]


def test_fingerprints_compare_texts_without_white_space():
    # Made up for the test: random Chinese characters, of which the last third is replaced.
    draw = np.random.default_rng(0).integers(0x4E00, 0x9FA5, 4000)
    text, other = "".join(map(chr, draw[:3000])), "".join(map(chr, draw[3000:]))
    a, b = fingerprints.fingerprints_of([text.encode(), (text[:2000] + other).encode()])
    assert 0.5 < fingerprints.likeness_of(a, b) < 0.8
    assert len(fingerprints.fingerprints_of([b"=" * 5000])[0]) < 100


def test_language_model_base_scores_and_normalisation(docs):
    training = [(i, t) for i, t in TEXTS if i != 5]
    count = Counter(w for _, t in training for w in [*folded(t), "\n"])
    n, v = sum(count.values()), len(count)
    rows = language_model.score_texts(docs, F.coalesce(F.col("doc_id") != 5, F.lit(True))).collect()
    same([(r.doc_id, r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 4)) for r in rows],
         [(i, len(w), sum(count[x] > 0 for x in w), n,
           round(sum(math.log10((count[x] + 0.5) / (n + 0.5 * (v + 1))) for x in w), 4))
          for i, t in TEXTS for w in [[*folded(t), "\n"]]])
    assert all(r.score < 0 for r in rows)
    pairs = np.random.default_rng(0).integers(0, 50, (language_model.CLASSES + 1,
                                                      language_model.CLASSES)).astype(float)
    assert np.allclose(np.exp(language_model.train_log_bilinear(pairs, steps=5)).sum(1), 1)


@pytest.mark.parametrize("words, percent", [(3, 85), (5, 80)])
def test_near_duplicates_equal_brute_force(docs, words, percent):
    sets = []
    for _, text in TEXTS:
        w = folded(text)
        runs = {tuple(w[i:i + words]) for i in range(len(w) - words + 1)}
        sets.append(runs or ({tuple(w)} if w else set()))
    group = list(range(len(TEXTS)))
    for a, x in enumerate(sets):
        for b, y in enumerate(sets):
            if x and y and 100 * len(x & y) >= percent * len(x | y):
                group = [group[a] if g == group[b] else g for g in group]
    lowest = defaultdict(lambda: None)
    for (i, _), g in zip(TEXTS, group):
        lowest[g] = min((x for x in (i, lowest[g]) if x is not None), default=None)
    found = near_duplicates.group_near_duplicates(docs, words, percent).collect()
    same(found, [(i, len(s), lowest[g], i == lowest[g]) for (i, _), s, g in zip(TEXTS, sets, group)])
    kept = near_duplicates.drop_near_duplicates(docs, words, percent)
    assert kept.columns == docs.columns
    same([r.doc_id for r in kept.collect()] and [(r.doc_id,) for r in kept.collect()],
         [(i,) for i in (1, 2, 3, 4, 7, None, 9, 10, 11, 12, 13, 14)])


def test_near_duplicates_find_one_link_in_a_large_band(spark, monkeypatch):
    # Made up for the test: all texts share a passage, 81 % of any two. Two texts add less
    # of their own and share 87 %, but no band that the others don't share too.
    passage = " ".join(f"shared{i}" for i in range(120))
    texts = [f"{passage} " + " ".join(f"own{k}x{i}" for i in range(9 if k in (300, 900) else 14))
             for k in range(1200)]
    # Leaders may be drawn so that none of them meets its near duplicate.
    monkeypatch.setattr(near_duplicates, "_leader_pairs", lambda rows, percent: rows.select(
        F.col("key").alias("u"), F.col("key").alias("v")).limit(0))
    many = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = near_duplicates.group_near_duplicates(many, 3, 85).where("not kept").collect()
    same([(r.doc_id, r.component_id) for r in found], [(900, 300)])


@pytest.mark.parametrize("part", [3, 512])
def test_near_duplicates_link_groups_of_edited_copies(spark, monkeypatch, part):
    # Made up for the test: copies of a few texts with some words changed, so that many pairs are just
    # about similar enough, and groups hang together by single links. Few classes meet at a time.
    monkeypatch.setattr(near_duplicates, "PART", part)
    rng = np.random.default_rng(part)
    texts = []
    for k in range(240):
        words = [f"w{k % 3}x{i}" for i in range(60)]
        for i in rng.integers(0, 60, rng.integers(0, 4)):
            words[i] = f"edit{rng.integers(6)}"
        texts.append(" ".join(words))
    sets = [{tuple(w[i:i + 3]) for i in range(58)} for w in map(str.split, texts)]
    lowest = list(range(len(texts)))
    for a, x in enumerate(sets):
        for b in range(a):
            if lowest[a] != lowest[b] and 100 * len(x & sets[b]) >= 85 * len(x | sets[b]):
                low, high = sorted((lowest[a], lowest[b]))
                lowest = [low if g == high else g for g in lowest]
    found = near_duplicates.group_near_duplicates(
        spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), 3, 85)
    same([(r.doc_id, r.component_id) for r in found.collect()], list(enumerate(lowest)))


def test_dropping_near_duplicates_keeps_other_columns(spark):
    docs = spark.createDataFrame([(1, "a b", 5, "x"), (2, "a b", 6, "y"), (3, "c", 7, "z")],
                                 "doc_id long, text string, _row long, `my.column` string")
    kept = near_duplicates.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    same(kept.collect(), [(1, "a b", 5, "x"), (3, "c", 7, "z")])


def test_segmentations_restore_texts_and_repeat(docs):
    rows = segmentation.sample_segmentations(docs).collect()
    assert len(rows) == len(TEXTS) and all(r.restored for r in rows)
    same([(r.doc_id, r.ids_crc32) for r in rows],
         [(r.doc_id, r.ids_crc32) for r in segmentation.sample_segmentations(docs).collect()])
    lattice = segmentation.PieceLattice("piece_bpe_32k.model")
    drawn, _ = lattice.sample(["there"] * 20_000, np.arange(20_000))
    share = Counter(map(tuple, drawn))

    def ways(unit):
        return [((), 1.0)] if not unit else [
            ((i, *rest), math.exp(s) * p) for k in range(1, len(unit) + 1)
            for i, s in [lattice.pieces.get(unit[:k], (None, 0))] if i is not None
            for rest, p in ways(unit[k:])]

    every = ways("▁there")
    assert all(abs(share[w] / 20_000 - p / sum(q for _, q in every)) < 0.015 for w, p in every)


def test_units_are_looked_up_in_one_pass_and_built_once(monkeypatch):
    """New units get the next numbers; the likeliest way into a character comes first."""
    lattice, built = segmentation.PieceLattice("piece_bpe_32k.model"), []
    build = lattice._compile
    monkeypatch.setattr(lattice, "_compile", lambda units, first: (built.append(units), build(units, first)))
    assert lattice.numbers(iter(["▁there", "▁cat", "▁there"]), 3).tolist() == [0, 1, 0]
    assert lattice.numbers(iter(["▁cat", "▁hat"]), 2).tolist() == [1, 2]
    assert built == [["▁there", "▁cat"], ["▁hat"]]
    ends = np.flatnonzero(lattice.chance[:lattice.used] == 2)
    assert len(ends) == lattice.nodes == len("▁there▁cat▁hat")
    for first, last in zip(lattice.way.tolist(), ends.tolist()):
        shares = np.diff([0, *lattice.chance[first:last], 1])
        assert (np.diff(shares) <= 1e-6).all() and (shares >= 0).all()



def test_quality_model_learns_and_scores_odd_rows(docs, labels):
    draw = np.random.default_rng(0)
    good = draw.random(300) < 0.7
    texts = [" ".join(draw.choice(["sun", "rain", "wind", "snow"], 60)) if g
             else " ".join(draw.choice(["sun###", "$$$", "win!!"], 60)) for g in good]
    model = quality_model.ByteNetwork()
    model.train([t.encode() for t in texts[:200]], good[:200], epochs=6)
    assert ((model.score([t.encode() for t in texts[200:]]) >= 0.7) == good[200:]).mean() > 0.95
    rows = quality_model.score_quality(docs, model).collect()
    assert len(rows) == len(TEXTS) and all(0 <= r.score <= 1 for r in rows)
    assert quality_model.keep_good(docs, model).columns == docs.columns
    assert quality_model.fit_quality_model(docs.limit(0), labels).score([b""])[0] > 0.7


def test_packing_holds_every_token_once(docs):
    ids = {i: [*load_tokenizer("word_bpe_49k.json").encode(t or "", add_special_tokens=False).ids, 1]
           for i, t in TEXTS}
    rows = packing.pack_documents(docs).collect()
    for r in rows:
        assert r.ids == ids[r.doc_id][r.start:r.start + r.length] and len(r.ids) == r.length
        assert r.doc_tokens == len(ids[r.doc_id])
    assert sum(r.length for r in rows) == sum(len(ids[i]) for i, _ in TEXTS)
    ends = defaultdict(int)
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends[r.sequence_id]
        ends[r.sequence_id] += r.length
    assert all(n <= 2048 and n & (n - 1) == 0 for n in ends.values())


def test_words_are_encoded_once_whatever_marks_follow():
    # Texts made up for the test, with signs and letters that a cut must not part.
    texts = ["It's 'round. don't! THE×, x÷. É. Élan, naïve?! word.... w1, (abc). abc,def. ≠ a≠ é, ß? İ. ñ~",
             "日本語, — “quoted”. a_b_ a__ a[0] A's, 'S, l'a. <b> b> b<", "²a. Ünder, [CLS] </s> a</s>", ""]
    library = load_tokenizer("word_bpe_49k.json")
    for some in (texts, [*texts, "a<|endoftext|> The, b|>"]):
        ids, lengths = packing.token_ids(some, WordTable("word_bpe_49k.json"), 1)
        expected = [[*library.encode(t, add_special_tokens=False).ids, 1] for t in some]
        assert lengths.tolist() == list(map(len, expected)) and ids.tolist() == sum(expected, [])
    table = WordTable("word_bpe_49k.json")
    for mark in ",.;!?":
        table.encode([f"Sunny{mark} rain{mark} élan{mark}".encode()])
    assert len(table.hashes) == 3 + 5


def test_license_phrases_equal_brute_force(docs):
    expected = []
    for i, text in TEXTS:
        w = licenses.words_of(text or "")
        found = [(k, label) for phrase, label in licenses.PHRASES.items()
                 for p in [phrase.split()] for k in range(len(w)) if w[k:k + len(p)] == p]
        expected.append((i, len(w), len(found), min((k for k, _ in found), default=None),
                         max((k for k, _ in found), default=None),
                         ",".join(sorted({x for _, x in found}))))
    rows = licenses.scan_licenses(docs).collect()
    same([r[:6] for r in rows], expected)
    assert next(r.labels for r in rows if r.doc_id == 12) == "cc-by,cc-by-nc,gpl,reserved"


def test_license_spans_show_every_place(spark):
    # Texts made up for the test around real notices.
    isc = next(n for n, label in licenses.NOTICES.items() if label == "isc")
    last_of_mit = [n for n, label in licenses.NOTICES.items() if label == "mit"][-1]
    gap = " ".join(f"code{i}" for i in range(40))
    texts = [f"start {isc} {gap} {isc} end", f"{gap} {last_of_mit}", "nothing here"]
    rows = licenses.scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    n, m = len(licenses.words_of(isc)), len(licenses.words_of(last_of_mit))
    same([(r.doc_id, r.labels, *map(tuple, r.spans)) for r in rows.collect()],
         [(0, "isc", ("isc", 1, n, 1.0), ("isc", n + 41, 2 * n + 40, 1.0)),
          (1, "mit", ("mit", 40, 39 + m, 1.0)), (2, "")])


def test_rule_counts_equal_brute_force(docs, labels):
    expected = []
    for i, text in TEXTS:
        w, lines = WORD.findall(text or ""), [x for x in (text or "").split("\n") if WORD.search(x)]
        windows = Counter(zip(w, w[1:], w[2:]))
        again = {k + d for k, x in enumerate(zip(w, w[1:], w[2:])) if windows[x] > 1 for d in range(3)}
        expected.append((i, len(w), sum(map(len, w)), sum(c in "#*$%&|<>" for c in text or ""),
                         len(lines) - len(set(lines)), len(again),
                         len(w) < 50 or 100 * len(again) > 50 * len(w)))
    rules = [quality_rules.Rule((("symbols_per_word", ">", 0.5),))]
    same([r[:7] for r in quality_rules.apply_rules(docs, rules).collect()], expected)
    kept = quality_rules.keep_by_rules(docs, rules)
    # Rows 9 and 13 have more than a symbol for every two words; 10 and 14 repeat one phrase.
    assert kept.columns == docs.columns
    same([(r.doc_id,) for r in kept.collect()], [(i,) for i, _ in TEXTS if i not in (9, 10, 13, 14)])
    same([(r.doc_id,) for r in quality_rules.keep_by_rules(docs, []).collect()],
         [(i,) for i, _ in TEXTS if i not in (10, 13, 14)])
    assert quality_rules.fit_rules(docs.limit(0), labels) == []


def test_learned_rules_separate_bad_rows():
    draw = np.random.default_rng(0)
    x = draw.random((900, len(quality_rules.MEASURES)))
    bad = (x[:, 0] > 0.8) | ((x[:, 3] > 0.5) & (x[:, 2] > 0.7))
    rules = quality_rules.learn_rules(x, bad)
    hit = np.any([quality_rules._covers(x, r.conditions) for r in rules], 0)
    assert (hit == bad).mean() > 0.95


def test_url_rules(spark):
    # Urls made up for the test.
    urls = {"https://a.Example.net/en/x?q#f": ("a.example.net", "/en/x", "example.net/en/", "allow"),
            "http://example.net/de/": ("example.net", "/de/", "net/", "block"),
            "http://net?x": ("net", "", None, "allow"), "no url": ("", "", None, "allow"),
            "http://myexample.com/de/1": ("myexample.com", "/de/1", None, "allow"),
            "http://m.casino-win.example.com/en": ("m.casino-win.example.com", "/en", None, "block"),
            None: ("", "", None, "allow"), "": ("", "", None, "allow")}
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    same([r[1:] for r in url_filter.filter_urls(pages).collect()], urls.values())


def test_token_counts_equal_the_library(docs):
    library = load_tokenizer("byte_bpe_50k.json")
    same([(r.doc_id, r.n_bytes, r.n_tokens, r.over_limit) for r in token_counts.count_tokens(docs).collect()],
         [(i, len((t or "").encode()), n, n > 512) for i, t in TEXTS
          for n in [len(library.encode(t or "", add_special_tokens=False).ids)]])


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    for operator in (near_duplicates.group_near_duplicates, packing.pack_documents,
                     licenses.scan_licenses, token_counts.count_tokens,
                     segmentation.sample_segmentations):
        assert operator(none).count() == 0
    assert language_model.score_texts(none, F.lit(True)).count() == 0
