"""The filter audit against filters that are run one after another."""

from __future__ import annotations

import re
from itertools import permutations

from subledger.llm import filter_audit
from subledger.llm.tables import read_table

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def by_hand(docs, labels):
    """Runs each order's filters over the remaining documents."""
    good = {i for i, q, _ in labels if q == 1}
    toxic = {i for i, _, t in labels if t == 1}
    failed = []
    for i, text, lang in docs:
        text = text or ""
        words = WORD.findall(text)
        fails = {"A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words),
                 "C": 100 * len(re.findall("[A-Z]", text)) > 3 * len(text), "D": bool(re.search(r"[#$%&*|]", text)),
                 "E": any((t or "") == text and j is not None and (i is None or j < i) for j, t, _ in docs)}
        failed.append((i, lang or "", {f for f, bad in fails.items() if bad}))
    out = {}
    for part in {p for _, p, _ in failed}:
        mine, shapley = [(i, f) for i, p, f in failed if p == part], dict.fromkeys("ABCDE", 0)
        for order in map("".join, permutations("ABCDE")):
            left = mine
            for step, f in enumerate(order, 1):
                gone = [d for d in left if f in d[1]]
                redundant = sum(f in d[1] for d in mine) - sum(f in d[1] for d in left)
                left = [d for d in left if f not in d[1]]
                shapley[f] += len(gone)
                out[part, order, step] = [len(left), len(gone), redundant, sum(d[1] == {f} for d in mine),
                                          sum(d[0] in good for d in gone), sum(d[0] in toxic for d in gone)]
        for (p, order, step), row in out.items():
            if p == part:
                row.append(shapley[order[step - 1]])
    return out


def audited(df):
    return {(r.part, r.filter_order, r.step): [r.kept, r.removed, r.redundant, r.unique_fails, r.good_lost,
                                               r.toxic_lost, r.shapley] for r in df.collect()}


def test_audit_equals_running_the_filters(spark):
    # Made-up texts: long, short, repeated, shouting, with symbols, empty, missing and copied ones.
    long = " ".join(f"w{k}" for k in range(240))
    docs = [(1, long, "en"), (2, long, "en"), (3, long, None), (4, long + " #", "en"), (5, "a b", "de"),
            (6, "A B", "de"), (7, None, "de"), (8, "", "de"), (9, "x " * 300, "en"), (10, "É é " * 150 + "Z" * 19, "en"),
            (2, long, "en"), (None, long, "en"), (None, "only", ""), (None, "only", "")]
    labels = [(1, 1, 0), (2, 1, 1), (4, 0, 1), (5, 1, None), (9, 1, 1), (2, 0, 0), (77, 1, 1)]
    out = filter_audit.audit_filters(
        spark.createDataFrame(docs, "doc_id long, text string, lang string"),
        spark.createDataFrame(labels, "doc_id long, quality int, toxic int"))
    assert audited(out) == by_hand(docs, labels)


def test_audit_of_documents(spark, sf0001):
    docs, labels = (read_table(spark, sf0001, t) for t in ("documents", "labels"))
    expected = by_hand([tuple(r) for r in docs.select("doc_id", "text", "lang").collect()],
                       [tuple(r) for r in labels.select("doc_id", "quality", "toxic").collect()])
    assert audited(filter_audit.document_filter_audit(spark, sf0001)) == expected
    assert filter_audit.audit_filters(docs.limit(0), labels).count() == 0


def test_fields_never_run_over():
    total = (2 ** 62) * filter_audit.outcomes(31)
    removed, redundant, unique = filter_audit.unpack(total).T
    assert removed.reshape(-1, 5).sum(1).tolist() == [2 ** 62] * 120
    assert (redundant == 2 ** 62).sum() == 480 and not unique.any()


def test_long_texts_are_measured_in_parts():
    text = (" ".join(f"Wort{k % 700_000}é" for k in range(1_300_000))).encode()
    assert len(text) > 10 << 20
    counts, distinct = filter_audit._measure([text])
    assert counts[0][0] == 1_300_000 and len(distinct[0]) == 700_000
    assert filter_audit.failures([text])[0] == filter_audit.failures([text, b""])[0] == 4
