"""A log-bilinear language model with exactly normalised token probabilities.

The most frequent words are classes of their own, the others share a class by
their frequency. A word's probability has two steps, the class and the word within
it, and both depend on the class before: a score is the product of two learned
vectors plus a bias. The vectors are fitted in numpy by noise-contrastive estimation
to the pairs of the whole training corpus, and matrix products over all contexts at
once give normalised log-probabilities. Words too rare for a vector are as likely
within their class as they are frequent. Words never seen share the probability of
words seen once, by how they are spelled: each byte depends on the one before.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from subledger.llm.arrays import Words, blocks, hash_words, running
from subledger.llm.components import saved
from subledger.llm.tables import crc_remainder, map_batches, read_table

# Words that every task holds in memory; the counts of all others are joined.
HEAD = 1 << 17
# The most frequent words are classes of their own. The next ones have vectors and fall in
# bands of about equal weight, and so does the rest of the head, without vectors.
SINGLE, VECTORS = 224, 1 << 13
VECTOR_BANDS, OTHER_BANDS = 20, 10
CLASSES = SINGLE + VECTOR_BANDS + OTHER_BANDS + 1
RARE = CLASSES - 1
FEATURES = 32

# Stands for the end of a text among the hashed words.
END = np.uint64(0x656E64206F662074)

# What a word's spelling is made of: its bytes, with a blank before and after.
BLANK = 0x20


class Vocabulary(NamedTuple):
    """Counts of the training corpus; ``keys`` are the head's words, sorted.

    ``vectors`` holds the column of each word in the table of word pairs, or -1.
    """

    keys: np.ndarray
    counts: np.ndarray
    classes: np.ndarray
    vectors: np.ndarray
    class_counts: np.ndarray
    tokens: int
    words: int
    once: int
    twice: int


def with_ends(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """The words of a block with an end behind each text, and where each text begins."""
    close = np.cumsum(words.counts)
    return np.insert(words.hashes, close, END), close - words.counts + np.arange(len(close))


def count_words(docs: DataFrame) -> DataFrame:
    """word (its hash) and n (how often the texts hold it), ends included."""
    def run(columns: dict) -> Iterator[dict]:
        found = [with_ends(hash_words(t))[0] for _, t in blocks(columns["text"].to_pylist())]
        word, n = np.unique(np.concatenate(found or [[]]).astype(np.uint64), return_counts=True)
        yield {"word": word.view(np.int64), "n": n}

    return (map_batches(docs.select("text"), run, "word long, n long")
            .groupBy("word").agg(F.sum("n").alias("n")))


def build_vocabulary(counts: DataFrame) -> Vocabulary:
    """Totals of the counts and their `HEAD` most frequent words, each seen three times or more."""
    total = counts.agg(F.sum("n"), F.count("*"), F.count_if(F.col("n") == 1),
                       F.count_if(F.col("n") == 2)).first()
    top = counts.where("n > 2").orderBy(F.desc("n"), "word").limit(HEAD).toArrow()
    n = top["n"].to_numpy()
    rank = np.arange(len(n))
    classes, begin = np.minimum(rank, SINGLE), SINGLE
    for some, bands in ((slice(SINGLE, SINGLE + VECTORS), VECTOR_BANDS), (slice(SINGLE + VECTORS, None), OTHER_BANDS)):
        # Each band holds about the same number of tokens.
        share = (np.cumsum(n[some]) - n[some]) / max(n[some].sum(), 1)
        classes[some] = begin + (share * bands).astype(int)
        begin += bands
    vectors = np.where((rank >= SINGLE) & (rank < SINGLE + VECTORS), rank - SINGLE, -1)
    keys = top["word"].to_numpy().view(np.uint64)
    order = np.argsort(keys)
    return Vocabulary(keys[order], n[order], classes[order], vectors[order],
                      np.bincount(classes, n, CLASSES), *[int(x or 0) for x in total])


def _lookup(vocabulary: Vocabulary, tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The place of each token in the head, and whether it is there."""
    if not len(vocabulary.keys):
        return np.zeros(len(tokens), int), np.zeros(len(tokens), bool)
    at = np.minimum(np.searchsorted(vocabulary.keys, tokens), len(vocabulary.keys) - 1)
    return at, vocabulary.keys[at] == tokens


def _contexts(classes: np.ndarray, begin: np.ndarray) -> np.ndarray:
    """The class before each token; the first of a text follows the start."""
    before = np.concatenate([[CLASSES], classes[:-1]])
    before[begin] = CLASSES
    return before


def _spelling(texts: list[bytes], words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Each byte of all words, and the blank behind them, with the byte before it; where each word begins."""
    joined = np.frombuffer((b"\n" + b"\n".join(texts) + b"\n").lower(), np.uint8)
    length = words.ends - words.starts + 1
    # One byte stands before the first text.
    at = np.repeat(words.starts + 1, length) + running(length)
    begin = np.cumsum(length) - length
    before, after = joined[at - 1].astype(np.int64), joined[at].astype(np.int64)
    before[begin] = BLANK
    after[begin + length - 1] = BLANK
    return before * 256 + after, begin


class Pairs(NamedTuple):
    """How often each class, word with a vector and byte follows each class, class and byte."""

    classes: np.ndarray
    words: np.ndarray
    bytes: np.ndarray


def count_pairs(docs: DataFrame, vocabulary: Vocabulary) -> Pairs:
    """Count what follows what, in one pass. Spellings are those of words outside the head."""
    shapes = ((CLASSES + 1, CLASSES), (CLASSES + 1, VECTORS), (256, 256))
    sizes = [a * b for a, b in shapes]

    def run(columns: dict) -> Iterator[dict]:
        pairs = np.zeros(sum(sizes), np.int64)
        class_pairs, word_pairs, byte_pairs = np.split(pairs, np.cumsum(sizes)[:-1])
        for _, texts in blocks(columns["text"].to_pylist()):
            words = hash_words(texts)
            tokens, begin = with_ends(words)
            at, known = _lookup(vocabulary, tokens)
            classes = np.full(len(tokens), RARE)
            classes[known] = vocabulary.classes[at[known]]
            before = _contexts(classes, begin)
            class_pairs += np.bincount(before * CLASSES + classes, minlength=sizes[0])
            own = known & (vocabulary.vectors[at] >= 0) if len(vocabulary.keys) else known
            np.add.at(word_pairs, before[own] * VECTORS + vocabulary.vectors[at[own]], 1)
            spelled, first = _spelling(texts, words)
            rare = np.repeat(~_lookup(vocabulary, words.hashes)[1], np.diff(np.append(first, len(spelled))))
            byte_pairs += np.bincount(spelled[rare], minlength=sizes[2])
        some = np.flatnonzero(pairs)
        yield {"pair": some, "n": pairs[some]}

    rows = (map_batches(docs.select("text"), run, "pair int, n long")
            .groupBy("pair").agg(F.sum("n").alias("n")).toArrow())
    out = np.zeros(sum(sizes))
    out[rows["pair"].to_numpy()] = rows["n"].to_numpy()
    return Pairs(*[part.reshape(shape) for part, shape in zip(np.split(out, np.cumsum(sizes)[:-1]), shapes)])


def within_classes(scores: np.ndarray, classes: np.ndarray) -> np.ndarray:
    """Normalise the scores of words, whose classes are in ascending order, within each class."""
    if not len(classes):
        return scores
    first = np.flatnonzero(np.diff(classes, prepend=-1))
    top = scores.max(1, keepdims=True)
    total = np.log(np.add.reduceat(np.exp(scores - top) + 1e-300, first, axis=1)) + top
    return scores - np.repeat(total, np.diff(np.append(first, len(classes))), axis=1)


def spelling_scores(pairs: np.ndarray) -> np.ndarray:
    """log10 probability of each byte after each byte; a word is never empty."""
    often = pairs + 0.02
    often[BLANK, BLANK] = 0
    with np.errstate(divide="ignore"):
        return np.log10(often / often.sum(1, keepdims=True)).ravel()


def train_log_bilinear(pairs: np.ndarray, noise: int = 16, steps: int = 600, rate: float = 0.03,
                       seed: int = 0) -> np.ndarray:
    """Log-probabilities (base e) of each class after each context.

    Noise-contrastive estimation tells observed pairs from ``noise`` times as
    many whose second class is drawn from the classes' overall frequencies.
    The pair counts stand for all samples at once, so nothing is drawn and the
    result is the same every time.
    """
    draw = np.random.default_rng(seed)
    total = max(pairs.sum(), 1.0)
    often = (pairs.sum(0) + 0.5) / (pairs.sum() + 0.5 * pairs.shape[1])
    data = pairs / total
    drawn = noise * data.sum(1, keepdims=True) * often
    p = [draw.normal(0, 0.1, (pairs.shape[0], FEATURES)),
         draw.normal(0, 0.1, (pairs.shape[1], FEATURES)), np.log(often)]
    moments = [[np.zeros_like(x), np.zeros_like(x)] for x in p]
    for step in range(1, steps + 1):
        context, target, bias = p
        surplus = context @ target.T + bias - np.log(noise * often)
        real = 1 / (1 + np.exp(-surplus))
        g = data * (1 - real) - drawn * real
        for k, gradient in enumerate((g @ target, g.T @ context, g.sum(0))):
            m, v = moments[k]
            m += 0.1 * (gradient - m)
            v += 0.01 * (gradient ** 2 - v)
            p[k] = p[k] + rate * (1 - step / (steps + 1)) * (m / (1 - 0.9 ** step)) / (
                np.sqrt(v / (1 - 0.99 ** step)) + 1e-9)
    scores = p[0] @ p[1].T + p[2]
    scores -= scores.max(1, keepdims=True)
    return scores - np.log(np.exp(scores).sum(1, keepdims=True))


def _rare_score(n: Column, spelling: Column, v: Vocabulary) -> Column:
    """log10 probability of a word within the rare class, by its count (0: never seen) and ``spelling``."""
    unseen, single = v.once + 1.0, (2.0 * v.twice + 1.0) / max(v.once, 1) if v.once else 0.0
    head = float(v.counts.sum())
    mass = unseen + single * v.once + max(v.tokens - head - v.once, 0.0)
    share = F.log10(F.when(n == 0, unseen).when(n == 1, single).otherwise(n) / F.lit(mass))
    return share + F.when(n == 0, spelling).otherwise(0)


def score_texts(docs: DataFrame, learn: Column) -> DataFrame:
    """Learn from the documents for which ``learn`` holds and score them all.

    ``docs`` needs doc_id and text. Tokens are words (runs of characters other
    than ASCII white space, A-Z lower-cased) and one end for each text, so a
    null or empty text has one token. Returns doc_id, learned, n_tokens,
    n_known (tokens that the training texts hold), train_tokens, base_score
    (log10 probability by smoothed word frequency alone) and score (the
    model's), one row per input row.
    """
    rows = docs.select(F.col("doc_id").cast("long"), "text", learn.alias("learned"))
    training = rows.where("learned")
    counts = saved(count_words(training))
    vocabulary = build_vocabulary(counts)
    pairs = count_pairs(training, vocabulary)
    following = train_log_bilinear(pairs.classes) / np.log(10)
    inside = np.log10(vocabulary.counts / np.maximum(vocabulary.class_counts[vocabulary.classes], 1))
    own = vocabulary.vectors >= 0
    by_column = vocabulary.classes[own][np.argsort(vocabulary.vectors[own])]
    chosen = (within_classes(train_log_bilinear(pairs.words[:, :len(by_column)], steps=150), by_column)
              / np.log(10)).astype(np.float32) if own.any() else np.zeros((CLASSES + 1, 1), np.float32)
    spelled = spelling_scores(pairs.bytes)
    shared = docs.sparkSession.sparkContext.broadcast((vocabulary, following, inside, chosen))
    smooth = np.log10(vocabulary.counts + 0.5)

    def run(columns: dict) -> Iterator[dict]:
        vocabulary, following, inside, chosen = shared.value
        out = {k: [] for k in ("n_tokens", "n_known", "base", "model", "rare", "times", "spelling")}
        for _, texts in blocks(columns["text"].to_pylist()):
            words = hash_words(texts)
            tokens, begin = with_ends(words)
            at, known = _lookup(vocabulary, tokens)
            classes = np.full(len(tokens), RARE)
            classes[known] = vocabulary.classes[at[known]]
            before = _contexts(classes, begin)
            base, model = np.zeros(len(tokens)), following[before, classes]
            base[known] = smooth[at[known]]
            column = np.full(len(tokens), -1)
            column[known] = vocabulary.vectors[at[known]]
            model[known] += np.where(column[known] >= 0, chosen[before[known], column[known]], inside[at[known]])
            spelling = np.zeros(len(tokens))
            pairs, first = _spelling(texts, words)
            if len(first):
                # Ends aren't spelled.
                spelling[np.delete(np.arange(len(tokens)), np.append(begin[1:], len(tokens)) - 1)] = np.add.reduceat(
                    spelled[pairs], first)
            out["n_tokens"].append(np.diff(np.append(begin, len(tokens))))
            for name, values in (("n_known", known.astype(int)), ("base", base), ("model", model)):
                out[name].append(np.add.reduceat(values, begin))
            for a, b in zip(begin, np.append(begin[1:], len(tokens))):
                rare = ~known[a:b]
                word, place, times = np.unique(tokens[a:b][rare], return_index=True, return_counts=True)
                out["rare"].append(word.view(np.int64))
                out["times"].append(times)
                out["spelling"].append(spelling[a:b][rare][place])
        yield {k: v if k in ("rare", "times", "spelling") else np.concatenate(v or [[]])
               for k, v in out.items()} | {k: columns[k] for k in ("doc_id", "learned", "row")}

    scored = saved(map_batches(
        rows.withColumn("row", F.monotonically_increasing_id()), run,
        "row long, doc_id long, learned boolean, n_tokens long, n_known long, base double, "
        "model double, rare array<long>, times array<int>, spelling array<float>"))
    n = F.coalesce("n", F.lit(0))
    rare = (scored.select("row", F.explode(F.arrays_zip("rare", "times", "spelling")).alias("x"))
            .select("row", F.col("x.rare").alias("word"), "x.times", "x.spelling")
            .join(counts, "word", "left").groupBy("row").agg(
                F.sum(F.when(n > 0, F.col("times")).otherwise(0)).alias("more_known"),
                F.sum(F.col("times") * F.log10(n + 0.5)).alias("more_base"),
                F.sum(F.col("times") * _rare_score(n, F.col("spelling"), vocabulary)).alias("more_model")))
    whole = float(np.log10(vocabulary.tokens + 0.5 * (vocabulary.words + 1)))
    more = {k: F.coalesce(f"more_{k}", F.lit(0)) for k in ("known", "base", "model")}
    return scored.drop("rare", "times", "spelling").join(rare, "row", "left").select(
        "doc_id", "learned", "n_tokens", (F.col("n_known") + more["known"]).alias("n_known"),
        F.lit(vocabulary.tokens).cast("long").alias("train_tokens"),
        (F.col("base") + more["base"] - F.col("n_tokens") * whole).alias("base_score"),
        (F.col("model") + more["model"]).alias("score"))


def document_language_scores(spark: SparkSession, folder: str, folds: int = 5,
                             held_fold: int = 1) -> DataFrame:
    """Score all ``documents`` with a model of those outside the held-out fold.

    A document is held out if crc32 of its id's text has remainder
    ``held_fold`` modulo ``folds``; documents without an id are learned from.
    """
    held = F.coalesce(crc_remainder(F.col("doc_id"), folds) == held_fold, F.lit(False))
    scored = score_texts(read_table(spark, folder, "documents"), ~held)
    return scored.select("doc_id", (~F.col("learned")).alias("held_out"), *scored.columns[2:])
