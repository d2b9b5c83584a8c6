"""A byte-level convolutional network that rates the quality of texts.

Each byte becomes seven learned numbers; an eighth says whether the last bytes
repeat what stood up to 32 bytes before. Learned filters run over the whole
text. Within overlapping chunks of it each filter keeps its strongest response;
the mean and the maximum over all chunks give one probability. The network is
trained in numpy and sent to the tasks as a few thousand numbers.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F
from xxhash import xxh64_intdigest

from subledger.llm.arrays import blocks, running
from subledger.llm.tables import (crc_remainder, in_small_batches, labelled_texts, map_batches,
                                  read_table)

WIDTH, STRIDE = 8, 4
CHANNELS, FILTERS = 8, 24
# In windows: a chunk has 1,024 bytes and shares 256 with the next.
CHUNK, STEP = 256, 192
REPEAT_LAGS = range(2, 33)


class Batch:
    """Texts laid out for the filters, none of which sees two texts at once."""

    def __init__(self, texts: list[bytes]) -> None:
        n = np.fromiter(map(len, texts), np.int64, len(texts))
        self.windows = np.maximum(1, -(-n // STRIDE))
        room = self.windows * STRIDE + WIDTH
        self.bytes = np.frombuffer(b"".join(
            t.ljust(r, b"\0") for t, r in zip(texts, room.tolist())), np.uint8)
        begin = (np.cumsum(room) - room) // STRIDE
        self.chunks = np.maximum(1, -(-(self.windows - (CHUNK - STEP)) // STEP))
        inner = running(self.chunks) * STEP
        first = np.repeat(begin, self.chunks)
        self.start = first + inner
        self.end = first + np.minimum(inner + CHUNK, np.repeat(self.windows, self.chunks))
        self.first_chunk = np.cumsum(self.chunks) - self.chunks
        self.repeats = self._repeats()

    def _repeats(self) -> np.ndarray:
        data, out = self.bytes, np.zeros(len(self.bytes), bool)
        for lag in REPEAT_LAGS:
            same = data[lag:] == data[:-lag]
            same &= data[lag:] != 0
            for step in (1, 2, 4):
                same[step:] &= same[:-step].copy()
            same[:7] = False
            out[lag:] |= same
        return out


class ByteNetwork:
    """The network's numbers, its scores and its training."""

    def __init__(self, seed: int = 0) -> None:
        draw = np.random.default_rng(seed)
        self.p = {
            "table": draw.normal(0, 0.5, (256, CHANNELS - 1)).astype(np.float32),
            "filters": draw.normal(0, 0.2, (WIDTH * CHANNELS, FILTERS)).astype(np.float32),
            "bias": np.zeros(FILTERS, np.float32),
            "out": np.zeros(2 * FILTERS, np.float32), "base": np.zeros(1, np.float32)}

    def _windows(self, batch: Batch) -> np.ndarray:
        table = np.zeros((512, CHANNELS), np.float32)
        table[:256, :-1] = table[256:, :-1] = self.p["table"]
        table[0] = 0
        table[256:, -1] = 1
        x = table[batch.bytes + batch.repeats * np.int64(256)].ravel()
        count = (len(batch.bytes) - WIDTH) // STRIDE + 1
        return np.lib.stride_tricks.as_strided(
            x, (count, WIDTH * CHANNELS), (STRIDE * CHANNELS * 4, 4))

    def _forward(self, batch: Batch):
        x = self._windows(batch)
        h = x @ self.p["filters"]
        # The end of the last chunk must be a row: results at odd places are not used.
        pairs = np.stack([batch.start, np.minimum(batch.end, len(h) - 1)], 1).ravel()
        strongest = np.maximum.reduceat(h, pairs)[::2]
        active = np.maximum(strongest + self.p["bias"], 0)
        mean = np.add.reduceat(active, batch.first_chunk) / batch.chunks[:, None]
        top = np.maximum.reduceat(active, batch.first_chunk)
        features = np.concatenate([mean, top], 1)
        return x, h, strongest, active, top, features, features @ self.p["out"] + self.p["base"]

    def score(self, texts: list[bytes]) -> np.ndarray:
        """Probability that each text is of good quality."""
        return 1 / (1 + np.exp(-self._forward(Batch(texts))[-1].astype(float)))

    def _gradients(self, batch: Batch, good: np.ndarray, weight: np.ndarray) -> dict:
        x, h, strongest, active, top, features, logit = self._forward(batch)
        d = ((1 / (1 + np.exp(-logit)) - good) * weight / weight.sum()).astype(np.float32)
        document = np.repeat(np.arange(len(good)), batch.chunks)
        to_mean, to_top = self.p["out"][:FILTERS], self.p["out"][FILTERS:]
        back = d[document, None] * (to_mean / batch.chunks[document, None]
                                    + to_top * (active == top[document])) * (active > 0)
        at = np.stack([a + np.argmax(h[a:max(b, a + 1)], 0) for a, b in zip(batch.start, batch.end)])
        seen = x[at]
        filters = np.einsum("cfw,cf->wf", seen, back)
        inputs = (back[:, :, None] * self.p["filters"].T[None]).reshape(-1, WIDTH, CHANNELS)
        where = batch.bytes[(at[:, :, None] * STRIDE + np.arange(WIDTH)).reshape(-1)]
        flat = inputs[:, :, :-1].reshape(-1, CHANNELS - 1)
        table = np.stack([np.bincount(where, flat[:, k], 256) for k in range(CHANNELS - 1)], 1)
        return {"table": table, "filters": filters, "bias": back.sum(0),
                "out": features.T @ d, "base": d.sum(keepdims=True)}

    def train(self, texts: list[bytes], good: np.ndarray, epochs: int = 12, size: int = 64,
              rate: float = 0.01, seed: int = 0) -> None:
        """Fit to labelled texts; both labels weigh the same in total."""
        if not good.any() or good.all():
            self.p["base"][:] = 5 if len(good) == 0 or good.all() else -5
            return
        draw = np.random.default_rng(seed)
        weight = np.where(good, 1.0, min(4.0, good.mean() / (1 - good.mean())))
        moments = {k: [np.zeros_like(v), np.zeros_like(v)] for k, v in self.p.items()}
        steps, total = 0, epochs * -(-len(texts) // size)
        for _ in range(epochs):
            order = draw.permutation(len(texts))
            for part in np.split(order, range(size, len(order), size)):
                g = self._gradients(Batch([texts[i] for i in part]), good[part], weight[part])
                steps += 1
                now = rate * (1 - steps / (total + 1))
                for k, (m, v) in moments.items():
                    m += 0.1 * (g[k] - m)
                    v += 0.01 * (g[k] ** 2 - v)
                    self.p[k] -= (now * (m / (1 - 0.9 ** steps))
                                  / (np.sqrt(v / (1 - 0.99 ** steps)) + 1e-8)).astype(np.float32)


def fit_quality_model(docs: DataFrame, labels: DataFrame, most_labelled: int = 3_000,
                      longest: int = 20_000) -> ByteNetwork:
    """Train on at most ``most_labelled`` labelled documents of up to ``longest`` characters.

    The bounds keep the sample small enough for one machine; scoring has none.
    """
    # Very long texts are left out of the sample, so a few more ids are drawn.
    rows = (labelled_texts(docs.where(F.length("text") <= longest), labels, most_labelled)
            .select("text", "quality").collect())
    rows.sort(key=lambda r: (xxh64_intdigest(r["text"]), r["quality"]))
    model = ByteNetwork()
    model.train([r["text"].encode() for r in rows], np.array([r["quality"] == 1 for r in rows], bool))
    return model


def score_quality(docs: DataFrame, model: ByteNetwork, threshold: float = 0.7) -> DataFrame:
    """Score every whole text; a null text counts as empty.

    Returns doc_id, score (0 to 1, higher for better texts) and predicted (1 if
    the score reaches ``threshold``, else 0), one row per input row.
    """
    def score(columns: dict) -> Iterator[dict]:
        scores = np.concatenate([model.score(t) for _, t in blocks(
            columns["text"].to_pylist(), 1 << 17)] or [np.zeros(0)])
        yield {"doc_id": columns["doc_id"], "score": scores,
               "predicted": (scores >= threshold).astype(np.int32)}

    return map_batches(docs.select(F.col("doc_id").cast("long"), "text"), score,
                       "doc_id long, score double, predicted int")


def keep_good(docs: DataFrame, model: ByteNetwork, threshold: float = 0.7) -> DataFrame:
    """The rows of ``docs``, unchanged, whose text scores at least ``threshold``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(batch.schema.names.index("text")).to_pylist()
            scores = [model.score(t) for _, t in blocks(texts, 1 << 17)]
            yield batch.filter(pa.array(np.concatenate([*scores, np.zeros(0)]) >= threshold))
        pa.default_memory_pool().release_unused()

    return in_small_batches(docs).mapInArrow(run, docs.schema)


def document_quality_scores(spark: SparkSession, folder: str, folds: int = 4,
                            held_fold: int = 2) -> DataFrame:
    """Score all ``documents`` with a model that saw no label of the held-out fold.

    Returns doc_id, held_out, score and predicted. A document is held out if
    crc32 of its id's text has remainder ``held_fold`` modulo ``folds``.
    """
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    held = crc_remainder(F.col("doc_id"), folds) == held_fold
    model = fit_quality_model(docs, labels.where(~held))
    return score_quality(docs, model).select(
        "doc_id", F.coalesce(held, F.lit(False)).alias("held_out"), "score", "predicted")
