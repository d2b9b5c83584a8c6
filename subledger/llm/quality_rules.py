"""Quality rules: an ordered list of threshold conditions, learned from labels.

Every document is described by counts that Spark's own functions compute. From
the counts of labelled documents, sequential covering learns conditions such as
``n_symbols / n_words > 0.4``: a rule is grown condition by condition until it
covers few good documents, pruned on rows it has not seen, and kept if it still
holds there; then the next rule is learned on what is left. The list is applied
as one SQL expression.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from subledger.llm.tables import labelled_texts, read_table

WHITE = " \t\n\x0b\f\r"
LEAST_WORDS = 50

# What rules may test. All are shares, so they hold for texts of any length.
MEASURES = {
    "symbols_per_word": "n_symbols / n_words",
    "exclamations_per_word": "n_exclamations / n_words",
    "capital_share": "n_capitals / word_chars",
    "repeated_word_share": "n_repeat_words / n_words",
    "duplicate_line_share": "n_dup_lines / n_lines",
    "mean_word_length": "word_chars / n_words",
}


class Rule(NamedTuple):
    """Reject a document if all conditions hold: (measure, '>' or '<=', threshold)."""

    conditions: tuple[tuple[str, str, float], ...]

    def sql(self) -> str:
        # A text without words has no shares, so no rule rejects it.
        return " AND ".join(f"{MEASURES[m].replace('/ ', '/ nullif(')}, 0) {op} {t!r}D"
                            for m, op, t in self.conditions)


def _without(text: Column, characters: str) -> Column:
    return F.length(F.translate(text, characters, ""))


def text_counts(docs: DataFrame) -> DataFrame:
    """Add the counts that the rules use to ``docs`` and drop ``text``.

    Words are runs of characters other than ASCII white space; a null text has
    none. n_repeat_words counts the words that lie in a window of three words
    which occurs at least twice in the text.
    """
    text = F.coalesce("text", F.lit(""))
    bare = F.btrim(text, F.lit(WHITE))
    lines = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(WHITE)) != "")
    words = F.when(bare == "", F.array().cast("array<string>")).otherwise(
        F.split(bare, "[\\x20\\x09-\\x0D]+"))
    counted = docs.withColumns({
        "_words": F.transform(words, lambda w: F.xxhash64(w)),
        "_lines": lines,
        "word_chars": _without(text, WHITE).cast("long"),
        "n_symbols": (F.length(text) - _without(text, "#*$%&|<>")).cast("long"),
        "n_exclamations": (F.length(text) - _without(text, "!")).cast("long"),
        "n_capitals": (F.length(text) - _without(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ")).cast("long"),
    }).drop("text")
    n = F.size("_words")
    window = F.transform(F.when(n > 2, F.sequence(F.lit(0), n - 3)), lambda i: F.xxhash64(
        F.get("_words", i), F.get("_words", i + 1), F.get("_words", i + 2)))
    counted = counted.withColumns({
        "n_words": n.cast("long"), "n_lines": F.size("_lines").cast("long"),
        "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
        "_windows": window}).drop("_words", "_lines")
    # Sorted, equal windows are neighbours. Texts without any skip the rest.
    repeats = F.size(F.array_distinct("_windows")) < F.size("_windows")
    counted = counted.withColumn("_sorted", F.when(repeats, F.sort_array(F.transform(
        "_windows", lambda w, i: F.struct(w.alias("w"), i.alias("i")))))).drop("_windows")
    twice = F.filter("_sorted", lambda x, i: (x.w == F.get("_sorted", i + 1).w)
                     | (x.w == F.get("_sorted", i - 1).w))
    places = F.sort_array(F.transform(twice, lambda x: x.i))
    # A window adds the words that the one before it does not hold.
    covered = F.aggregate(
        places, F.struct(F.lit(-3).alias("at"), F.lit(0).alias("n")),
        lambda a, x: F.struct(x.alias("at"), (a.n + F.least(F.lit(3), x - a.at)).alias("n")),
        lambda a: a.n)
    return counted.withColumn("n_repeat_words", F.coalesce(covered, F.lit(0)).cast("long")
                              ).drop("_sorted")


def _covers(x: np.ndarray, conditions) -> np.ndarray:
    names = list(MEASURES)
    out = np.ones(len(x), bool)
    for name, op, t in conditions:
        value = x[:, names.index(name)]
        out &= value > t if op == ">" else value <= t
    return out


def _grow(x: np.ndarray, bad: np.ndarray, most: int) -> list:
    """Add the condition with the highest information gain until no good row is covered."""
    conditions: list = []
    covered = np.ones(len(x), bool)
    while len(conditions) < most and (~bad[covered]).any():
        p, n = bad[covered].sum(), covered.sum()
        best, gain = None, 0.0
        for k, name in enumerate(MEASURES):
            values = x[covered, k]
            for t in np.unique(np.quantile(values, np.linspace(0.01, 0.99, 99))):
                for op, held in ((">", values > t), ("<=", values <= t)):
                    hit = (bad[covered] & held).sum()
                    if hit:
                        g = hit * (np.log2(hit / held.sum()) - np.log2(p / n))
                        if g > gain + 1e-9:
                            best, gain = (name, op, round(float(t), 6)), g
        if best is None:
            break
        conditions.append(best)
        covered = _covers(x, conditions)
        if not bad[covered].any():
            return []
    return conditions


def _widen(x: np.ndarray, bad: np.ndarray, conditions: list) -> list:
    """Move each threshold half-way between the good rows it excludes and the bad it covers.

    Good documents a little beyond those seen then stay, too.
    """
    for k, (name, op, t) in enumerate(conditions):
        rest = _covers(x, conditions[:k] + conditions[k + 1:])
        value = x[:, list(MEASURES).index(name)]
        over = value > t
        inside, outside = value[rest & bad & (over == (op == ">"))], value[
            rest & ~bad & (over != (op == ">"))]
        if len(inside) and len(outside):
            near = np.quantile(inside, 0.05 if op == ">" else 0.95)
            far = outside.max() if op == ">" else outside.min()
            middle = round(float((near + far) / 2), 6)
            if (middle > t) == (op == ">"):
                conditions = [*conditions[:k], (name, op, middle), *conditions[k + 1:]]
    return conditions


def learn_rules(x: np.ndarray, bad: np.ndarray, precision: float = 0.9, most_rules: int = 12,
                most_conditions: int = 3) -> list[Rule]:
    """Learn a decision list that finds the ``bad`` rows of ``x`` (one column a measure).

    A third of the rows is kept to prune and to judge each rule. Learning ends
    with the first rule whose precision there is below ``precision``.
    """
    held = np.arange(len(x)) % 3 == 2
    rules: list[Rule] = []
    while len(rules) < most_rules and bad[~held].any() and bad[held].any():
        conditions = _grow(x[~held], bad[~held], most_conditions)

        def worth(c) -> float:
            hit = _covers(x[held], c)
            return (bad[held][hit].sum() + 1 - 2.0 * (~bad[held][hit]).sum()) if c else -np.inf

        while len(conditions) > 1:
            shorter = max(([c for c in conditions if c != out] for out in conditions), key=worth)
            if worth(shorter) < worth(conditions):
                break
            conditions = shorter
        conditions = _widen(x, bad, conditions)
        hit = _covers(x[held], conditions)
        if not conditions or not hit.any() or bad[held][hit].mean() < precision:
            break
        rules.append(Rule(tuple(conditions)))
        left = ~_covers(x, conditions)
        x, bad, held = x[left], bad[left], held[left]
    return rules


def _share(measure: str, counts) -> float:
    """The value of a measure, a share of two counts, in one row of counts."""
    part, whole = (counts[name] for name in measure.split(" / "))
    return part / whole


def fit_rules(docs: DataFrame, labels: DataFrame, most_labelled: int = 20_000) -> list[Rule]:
    """Learn rules from the quality labels (1 good, 0 bad) of at most ``most_labelled`` documents."""
    sample = text_counts(labelled_texts(docs, labels, most_labelled))
    counts = ("n_words", "word_chars", "n_lines", "n_symbols", "n_exclamations", "n_capitals",
              "n_repeat_words", "n_dup_lines")
    # Sorted here, since a distributed sort would compute the counts twice.
    found = sorted(sample.select(F.crc32(F.col("doc_id").cast("string").cast("binary")).alias("at"),
                                 "quality", *counts).collect())
    rows = [r.asDict() | {m: _share(e, r) for m, e in MEASURES.items()}
            for r in found if r["n_words"]]
    x = np.array([[r[m] for m in MEASURES] for r in rows], float).reshape(-1, len(MEASURES))
    return learn_rules(x, np.array([r["quality"] == 0 for r in rows], bool))


def rejected(rules: list[Rule]) -> Column:
    """The ordered rules as one expression: true for a document that a rule rejects."""
    if not rules:
        return F.lit(False)
    return F.expr("CASE " + " ".join(f"WHEN {r.sql()} THEN true" for r in rules) + " ELSE false END")


def _mostly_repeats() -> Column:
    """Whether more than half of a text's words are in repeated windows."""
    return 100 * F.col("n_repeat_words") > 50 * F.col("n_words")


def apply_rules(docs: DataFrame, rules: list[Rule]) -> DataFrame:
    """Judge every document.

    Returns doc_id, n_words, word_chars, n_symbols, n_dup_lines,
    n_repeat_words, base_failed (fewer than 50 words, or more than half of
    them in repeated windows) and kept (neither base_failed nor rejected by a
    rule), one row per input row. A null or blank text has no words and fails.
    """
    failed = (F.col("n_words") < LEAST_WORDS) | _mostly_repeats()
    return (text_counts(docs.select(F.col("doc_id").cast("long"), "text"))
            .withColumn("base_failed", failed)
            .select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines",
                    "n_repeat_words", "base_failed",
                    (~F.col("base_failed") & ~rejected(rules)).alias("kept")))


def keep_by_rules(docs: DataFrame, rules: list[Rule]) -> DataFrame:
    """The rows of ``docs``, unchanged, whose text no rule rejects.

    Texts with more than half of their words in repeated windows go too, also
    if there are no rules. Those of fewer than 50 words are left to the rules:
    a short text repeats itself easily and can still be good.
    """
    bad = rejected(rules) | ((F.col("n_words") >= LEAST_WORDS) & _mostly_repeats())
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row")
    judged = text_counts(docs.select("text", row)).select("row", bad.alias("bad"))
    # A filter would be moved below the counts and compute them once for each use;
    # exploding an array that is null for rejected rows isn't.
    return judged.select(F.explode(F.when(~F.col("bad"), F.array("row"))).alias("row")).select("row.*")


def document_quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Learn rules from the folder's ``labels`` and judge all its ``documents``."""
    docs = read_table(spark, folder, "documents")
    return apply_rules(docs, fit_rules(docs, read_table(spark, folder, "labels")))
