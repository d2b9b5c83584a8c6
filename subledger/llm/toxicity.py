"""A convolutional network over hashed word embeddings that finds toxic texts.

A word is the sum of learned vectors: one for the word and one each for how it
begins and ends, so that forms of a word resemble each other. Filters that see one,
two or three words run over the whole text, each keeps its strongest response, and
these give one probability. The network is trained in numpy. Above which score a
text counts as toxic is then set per language, from labelled texts kept out of training.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, SparkSession, functions as F

from subledger.llm.arrays import blocks, hash_spans, hash_words, mix, pieces
from subledger.llm.tables import crc_remainder, map_batches, read_table

BUCKETS, SIZE = 1 << 18, 8
WIDTHS, FILTERS = (1, 2, 3), 8
# Bytes of a word's beginning or end that have a vector of their own.
BEGINNINGS, ENDINGS = (4, 6), (4,)
# Between words: ASCII other than letters and digits.
_BETWEEN = np.zeros(256, bool)
_BETWEEN[:128] = [not chr(c).isalnum() for c in range(128)]

EPOCHS, BATCH, RATE = 12, 64, 0.05
# Of the labelled sample, one in so many texts sets the thresholds instead of training.
CALIBRATION = 5


class Network(NamedTuple):
    """Word vectors (the last is of no word), filters by width, their offsets, and the output's weights."""

    vectors: np.ndarray
    filters: list[np.ndarray]
    offsets: np.ndarray
    weights: np.ndarray
    bias: float


def word_buckets(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The vectors that make up each word, and the number of words of each text."""
    words = hash_words(texts, white=_BETWEEN)
    joined = b"\n".join(texts).lower() + b"\n" * 9
    starts, ends = words.starts, words.ends
    parts = [words.hashes]
    parts += [hash_spans(joined, starts, np.minimum(ends, starts + n)) for n in BEGINNINGS]
    parts += [hash_spans(joined, np.maximum(starts, ends - n), ends) for n in ENDINGS]
    salted = [mix(p + np.uint64(k)) >> np.uint64(46) for k, p in enumerate(parts)]
    return np.stack(salted, axis=1).astype(np.int32), words.counts


class Layout(NamedTuple):
    """Where words stand once two empty words follow each text."""

    begin: np.ndarray
    room: np.ndarray
    place: np.ndarray
    total: int


def _lay_out(counts: np.ndarray) -> Layout:
    room = counts + max(WIDTHS) - 1
    begin = np.cumsum(room) - room
    gaps = np.repeat(np.arange(len(counts)) * (max(WIDTHS) - 1), counts)
    return Layout(begin, room, np.arange(int(counts.sum())) + gaps, int(room.sum()) + max(WIDTHS))


def _hear(net: Network, words: np.ndarray, lay: Layout) -> tuple[np.ndarray, list[np.ndarray]]:
    """The vector of each place, and each width's filter responses there."""
    x = np.zeros((lay.total, SIZE), np.float32)
    x[lay.place] = net.vectors[words].sum(1)
    last = len(x) - max(WIDTHS)
    heard = [sum(x[k:last + k] @ f[k] for k in range(len(f))) for f in net.filters]
    for h in heard:
        # From a text's empty words on, a filter would reach the next text.
        for k in range(1, max(WIDTHS)):
            h[lay.begin + lay.room - k] = 0
    return x, heard


def _strongest(heard: list[np.ndarray], begin: np.ndarray) -> np.ndarray:
    return np.concatenate([np.maximum.reduceat(h, begin) for h in heard], axis=1)


def _listen(net: Network, words: np.ndarray, counts: np.ndarray) -> np.ndarray:
    lay = _lay_out(counts)
    return _strongest(_hear(net, words, lay)[1], lay.begin)


def _probability(net: Network, strongest: np.ndarray) -> np.ndarray:
    hidden = np.maximum(strongest + net.offsets, 0)
    return 1 / (1 + np.exp(-np.clip(hidden @ net.weights + net.bias, -30, 30)))


def score_texts(net: Network, texts: list[bytes]) -> np.ndarray:
    """The probability that each text is toxic.

    A text that stands alone is heard in parts, so that memory doesn't follow its
    length. Filters don't see across the parts' borders, a megabyte apart.
    """
    if len(texts) == 1:
        return _probability(net, np.max([_listen(net, *word_buckets([p])) for p in pieces(texts[0])], axis=0))
    return _probability(net, _listen(net, *word_buckets(texts)))


def _first_network(words: list[np.ndarray], toxic: np.ndarray, rng: np.random.Generator) -> Network:
    """A network whose vectors start with how much more often toxic texts hold their words.

    The difference is measured in its own standard deviations, so rare words start near zero.
    """
    held = np.full((2, BUCKETS), 0.1)
    for text, kind in zip(words, toxic.astype(int)):
        held[kind, np.unique(text)] += 1
    odds = [np.log(h / (n + 1)) for h, n in zip(held, np.bincount(toxic.astype(int), minlength=2))]
    lead = np.where(held[0] + held[1] > 2, (odds[1] - odds[0]) / np.sqrt(1 / held[0] + 1 / held[1]), 0)
    vectors = rng.normal(0, 0.02, (BUCKETS, SIZE)).astype(np.float32)
    vectors[held[0] + held[1] < 2] = 0
    vectors[:, 0] += np.clip(lead / 4, -0.25, 1)
    filters = [rng.normal(0, 0.3, (w, SIZE, FILTERS)).astype(np.float32) for w in WIDTHS]
    for f in filters:
        f[:, 0] = np.abs(f[:, 0]) + 0.5
    n = FILTERS * len(WIDTHS)
    return Network(vectors, filters, np.full(n, -0.5, np.float32), np.full(n, 0.2, np.float32), -2.0)


def train(words: list[np.ndarray], toxic: np.ndarray, seed: int = 0) -> Network:
    """Fit a network to texts, each given as its `word_buckets`, by gradient descent with a step size per number."""
    rng = np.random.default_rng(seed)
    counts = np.fromiter(map(len, words), np.int64, len(words))
    net = _first_network(words, toxic, rng)
    bias, moved = np.array([net.bias], np.float32), {}

    def step(name: str, values: np.ndarray, slope: np.ndarray, rows=slice(None)) -> None:
        past = moved.setdefault(name, np.full(values.shape, 1e-3, np.float32))
        past[rows] += slope ** 2
        values[rows] -= RATE * slope / np.sqrt(past[rows])

    for _ in range(EPOCHS):
        order = rng.permutation(len(words))
        for chosen in np.split(order, range(BATCH, len(order), BATCH)):
            batch, lay = np.concatenate([words[i] for i in chosen]), _lay_out(counts[chosen])
            x, heard = _hear(net, batch, lay)
            hidden = np.maximum(_strongest(heard, lay.begin) + net.offsets, 0)
            error = 1 / (1 + np.exp(-np.clip(hidden @ net.weights + bias[0], -30, 30))) - toxic[chosen]
            back = (error[:, None] * net.weights * (hidden > 0) / len(chosen)).astype(np.float32)
            step("weights", net.weights, error @ hidden / len(chosen) + 1e-4 * net.weights)
            step("bias", bias, error.mean(keepdims=True))
            step("offsets", net.offsets, back.sum(0))
            # Only the words that a filter heard best learn from it.
            change, touched = np.zeros_like(x), []
            for w, (filters, h) in enumerate(zip(net.filters, heard)):
                at = np.stack([b + h[b:b + r].argmax(0) for b, r in zip(lay.begin, lay.room)])
                slope = back[:, w * FILTERS:(w + 1) * FILTERS]
                turns = [np.einsum("tfs,tf->sf", x[at + k], slope) for k in range(len(filters))]
                for k, f in enumerate(filters):
                    np.add.at(change, at.ravel() + k, (slope[:, :, None] * f.T).reshape(-1, SIZE))
                    touched.append(at.ravel() + k)
                step(f"filters {w}", filters, np.stack(turns) + 1e-5 * filters)
            parts = np.full((len(x), batch.shape[1]), BUCKETS)
            parts[lay.place] = batch
            rows = np.unique(np.concatenate(touched))
            buckets, which = np.unique(parts[rows], return_inverse=True)
            slopes = np.zeros((len(buckets), SIZE), np.float32)
            np.add.at(slopes, which.reshape(len(rows), -1), change[rows][:, None])
            known = buckets < BUCKETS
            step("vectors", net.vectors, slopes[known], buckets[known])
    return net._replace(bias=float(bias[0]))


class ToxicityModel(NamedTuple):
    """A network and the score from which a text counts as toxic, by language and for others."""

    net: Network
    thresholds: dict[str, float]
    threshold: float


def best_threshold(scores: np.ndarray, toxic: np.ndarray) -> float:
    """The score that splits the texts with the best balance of precision and recall (F1)."""
    order = np.argsort(-scores, kind="stable")
    hits = np.cumsum(toxic[order])
    f1 = 2 * hits / (np.arange(1, len(order) + 1) + toxic.sum())
    # Equal scores can't be split.
    f1[:-1][np.diff(scores[order]) == 0] = -1
    best = int(f1.argmax())
    following = scores[order[best + 1]] if best + 1 < len(order) else 0.0
    return float((scores[order[best]] + following) / 2)


def fit_toxicity_model(docs: DataFrame, labels: DataFrame, most: int = 10_000, most_words: int = 20_000,
                       least: int = 20) -> ToxicityModel:
    """Train a network on at most ``most`` labelled texts of at most ``most_words`` words, and set thresholds.

    Which texts are taken depends on their ids alone. Rows without an id or label
    are left out; a text with several labels is toxic if one says so. A language
    gets a threshold of its own if at least ``least`` toxic texts can set it.
    """
    def run(columns: dict) -> Iterator[dict]:
        found = []
        for _, texts in blocks(columns["text"].to_pylist()):
            words, counts = word_buckets(texts)
            found += [part.tobytes() if len(part) <= most_words else None
                      for part in np.split(words, np.cumsum(counts)[:-1])]
        yield {**columns, "words": found}

    chosen = (labels.where("doc_id IS NOT NULL AND toxic IS NOT NULL").groupBy("doc_id")
              .agg(F.max("toxic").alias("toxic")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most))
    rows = map_batches(docs.join(F.broadcast(chosen), "doc_id").select(
        F.col("doc_id").cast("long"), "text", F.col("lang").cast("string"), "toxic"), run,
        "doc_id long, lang string, toxic int, words binary").where("words IS NOT NULL").toPandas()
    # The order of rows must not matter.
    rows = rows.sort_values(["doc_id", "words"], ignore_index=True)
    words = [np.frombuffer(w, np.int32).reshape(-1, 1 + len(BEGINNINGS) + len(ENDINGS)) for w in rows["words"]]
    toxic = (rows["toxic"] == 1).to_numpy()
    aside = np.arange(len(words)) % CALIBRATION == 0
    if not 0 < toxic[~aside].sum() < (~aside).sum():
        raise ValueError("training needs labelled texts of both kinds")
    net = train([w for w, a in zip(words, aside) if not a], toxic[~aside])

    scores = np.array([_probability(net, _listen(net, w, np.array([len(w)])))[0] for w, a in zip(words, aside) if a])
    lang, known = rows["lang"][aside].to_numpy(), toxic[aside]
    thresholds = {name: best_threshold(scores[lang == name], known[lang == name])
                  for name in set(lang[known]) - {None} if known[lang == name].sum() >= least}
    return ToxicityModel(net, thresholds, best_threshold(scores, known) if known.any() else 0.5)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Score each text from 0 to 1 (likelier toxic) and judge it by its language's threshold.

    ``docs`` needs doc_id, text and lang. Only the text makes the score; a null one
    is empty and gets that score. Returns doc_id, score and toxic, one row per input row.
    """
    broadcast = docs.sparkSession.sparkContext.broadcast(model.net)

    def run(columns: dict) -> Iterator[dict]:
        scores = [score_texts(broadcast.value, texts) for _, texts in blocks(columns["text"].to_pylist())]
        yield {**columns, "score": np.concatenate(scores or [[]])}

    limits = [F.when(F.col("lang") == name, F.lit(limit)) for name, limit in model.thresholds.items()]
    return map_batches(docs.select(F.col("doc_id").cast("long"), "text", F.col("lang").cast("string")), run,
                       "doc_id long, lang string, score double").select(
        "doc_id", "score", (F.col("score") >= F.coalesce(*limits, F.lit(model.threshold))).alias("toxic"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of ``documents``, by a model that never saw the labels of the rows held out."""
    docs = read_table(spark, folder, "documents")
    held_out = crc_remainder(F.col("doc_id"), 4) == 2
    model = fit_toxicity_model(docs, read_table(spark, folder, "labels").where(~held_out))
    return score_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"), "toxic")
