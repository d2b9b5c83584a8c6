"""How five text filters interact, for every order in which they can run.

A document's failures are a mask of five bits. What happens to it at every step
of all 120 orders follows from the mask alone, so each mask is one big integer
with a field for every outcome. A part's documents add up to one such integer,
whose fields are then the part's counts. Fields are 64 bits wide, more than
documents can ever fill, so no sum runs over into the next.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window, functions as F
from xxhash import xxh3_128_digest

from subledger.llm.arrays import blocks, hash_words, mix, pieces
from subledger.llm.tables import map_batches, read_table

# A: few words. B: few distinct words. C: many capitals. D: a symbol. E: an earlier copy exists.
FILTERS = "ABCDE"
LEAST_WORDS, LEAST_DISTINCT, MOST_CAPITALS = 200, 50, 3
SYMBOLS = b"#$%&*|"

ORDERS = ["".join(p) for p in permutations(FILTERS)]
STEPS = [(order, step) for order in ORDERS for step in range(len(FILTERS))]
OUTCOMES = ("removed", "redundant", "unique")
FIELD_BYTES = 8

_CAPITAL, _SYMBOL, _BEGINS = np.zeros((3, 256), bool)
_CAPITAL[65:91] = True
_SYMBOL[list(SYMBOLS)] = True
_BEGINS[:] = (np.arange(256) & 0xC0) != 0x80


def outcomes(mask: int) -> int:
    """The integer of a mask: per order and step a field for each of `OUTCOMES`.

    A document is removed by the first filter that it fails; later ones that it
    fails are redundant. If it fails only one, that failure is unique.
    """
    fields = np.zeros((len(STEPS), len(OUTCOMES)), f"<u{FIELD_BYTES}")
    for row, (order, step) in enumerate(STEPS):
        if mask >> FILTERS.index(order[step]) & 1:
            earlier = any(mask >> FILTERS.index(f) & 1 for f in order[:step])
            fields[row] = (not earlier, earlier, mask.bit_count() == 1)
    return int.from_bytes(fields.tobytes(), "little")


def unpack(total: int) -> np.ndarray:
    """The fields of summed integers: a row per step, a column per outcome."""
    data = total.to_bytes(len(STEPS) * len(OUTCOMES) * FIELD_BYTES, "little")
    return np.frombuffer(data, f"<u{FIELD_BYTES}").reshape(len(STEPS), -1).astype(np.int64)


def _measure(texts: list[bytes]) -> tuple[np.ndarray, list[np.ndarray]]:
    """Words, capitals, symbols and code points of each text, and its distinct words' hashes."""
    words = hash_words(texts, fold=False)
    data = np.frombuffer(b"".join(texts), np.uint8)
    ends = np.cumsum([0, *map(len, texts)])
    counts = [np.diff(np.concatenate([[0], np.cumsum(kind[data])])[ends]) for kind in (_CAPITAL, _SYMBOL, _BEGINS)]
    # Words of different texts get different keys, so one sort finds the distinct ones of all.
    keys = mix(words.hashes + mix(words.document.astype(np.uint64)))
    first = np.sort(np.unique(keys, return_index=True)[1])
    distinct = np.split(words.hashes[first], np.searchsorted(words.document[first], np.arange(1, len(texts))))
    return np.stack([words.counts, *counts]), distinct


def failures(texts: list[bytes]) -> np.ndarray:
    """The mask of each text's failures of the filters A to D."""
    if len(texts) == 1:
        # A long text is measured in parts.
        parts = [_measure([piece]) for piece in pieces(texts[0])]
        counts = sum(p[0] for p in parts)
        distinct = np.array([len(np.unique(np.concatenate([p[1][0] for p in parts])))])
    else:
        counts, found = _measure(texts)
        distinct = np.array(list(map(len, found)))
    words, capitals, symbols, points = counts
    failed = (words < LEAST_WORDS, 100 * distinct < LEAST_DISTINCT * words,
              100 * capitals > MOST_CAPITALS * points, symbols > 0)
    return sum(f.astype(np.int64) << k for k, f in enumerate(failed))


def _sketch(docs: DataFrame) -> DataFrame:
    """Each document's part, mask without copies, and a 128-bit digest of its text."""
    def run(columns: dict) -> Iterator[dict]:
        masks, digests = [], []
        for _, texts in blocks(columns["text"].to_pylist()):
            masks.append(failures(texts))
            digests += map(xxh3_128_digest, texts)
        yield {**columns, "mask": np.concatenate(masks or [[]]), "digest": digests}

    return map_batches(docs.select(F.col("doc_id").cast("long"), "text",
                                   F.coalesce(F.col("lang").cast("string"), F.lit("")).alias("part")),
                       run, "doc_id long, part string, mask int, digest binary")


def mask_counts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents per part, mask and labels: at most 128 rows a part.

    Of documents with the same text all fail E but that of the lowest doc_id.
    Copies are counted before they meet, so one text that a third of all
    documents share is a few rows by then.
    """
    marks = labels.groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(
        *[F.coalesce(F.max(F.col(label) == 1), F.lit(False)).alias(name)
          for label, name in (("quality", "good"), ("toxic", "toxic"))])
    kind = ("part", "mask", "good", "toxic")
    rows = _sketch(docs).join(marks, "doc_id", "left").fillna(False, ["good", "toxic"])
    # Rows may share a doc_id; rows without one come last.
    per_id = rows.groupBy("doc_id", "digest", *kind).agg(F.count("*").alias("n"))
    place = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id")
    copies = per_id.groupBy("digest", *kind).agg(
        F.sum("n").alias("n"), F.min(F.struct(place.alias("place"), "n")).alias("first"))
    lowest = F.min("first.place").over(Window.partitionBy("digest"))
    kept = F.when(F.col("first.place").eqNullSafe(F.col("lowest")), F.col("first.n")).otherwise(0)
    both = F.array(F.struct("mask", kept.alias("n")),
                   F.struct((F.col("mask") + 16).alias("mask"), (F.col("n") - kept).alias("n")))
    return (copies.withColumn("lowest", lowest).select("part", "good", "toxic", F.explode(both).alias("c"))
            .where("c.n > 0").groupBy("part", "c.mask", "good", "toxic").agg(F.sum("c.n").alias("n")))


def _audit_part(rows: pd.DataFrame) -> pd.DataFrame:
    totals = {"all": 0, "good": 0, "toxic": 0}
    for mask, good, toxic, n in zip(rows["mask"], rows["good"], rows["toxic"], rows["n"]):
        packed = int(n) * outcomes(int(mask))
        totals["all"] += packed
        totals["good"] += packed * bool(good)
        totals["toxic"] += packed * bool(toxic)
    fields = {name: unpack(total) for name, total in totals.items()}
    removed, redundant, unique = fields["all"].T
    letters = np.array([order[step] for order, step in STEPS])
    return pd.DataFrame({
        "part": rows["part"].iloc[0], "filter_order": [order for order, _ in STEPS],
        "step": [step + 1 for _, step in STEPS], "filter": letters,
        "kept": rows["n"].sum() - removed.reshape(-1, len(FILTERS)).cumsum(1).ravel(),
        "removed": removed, "redundant": redundant, "unique_fails": unique,
        "good_lost": fields["good"][:, 0], "toxic_lost": fields["toxic"][:, 0],
        "shapley": sum(np.where(letters == f, removed[letters == f].sum(), 0) for f in FILTERS)})


def audit_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """What each of the five filters removes in every order, per value of ``lang``.

    ``docs`` needs doc_id, text and lang; ``labels`` doc_id, quality and toxic.
    Words are runs of characters other than ASCII white space. The filters
    remove texts with fewer than 200 words (A), with fewer distinct words than
    half (B), with more than 3 % capitals A-Z (C), with one of ``#$%&*|`` (D),
    or equal to the text of a lower doc_id (E), whether that was removed or not.

    Returns per part, order and step (1 to 5): filter, and the numbers of documents
    kept after it, removed by it, redundant (failing it, but removed before),
    unique_fails (failing no other), good_lost and toxic_lost (removed by it with
    that label), and shapley (removed by the filter in all orders together).

    A null text is empty, a null lang the part ''. Rows of one doc_id are no
    copies of each other. Rows without one come after all others and are no
    copies of each other either. A document with several labels has the highest.
    """
    counts = "kept long, removed long, redundant long, unique_fails long, good_lost long, toxic_lost long, shapley long"
    return mask_counts(docs, labels).groupBy("part").applyInPandas(
        _audit_part, f"part string, filter_order string, step int, filter string, {counts}")


def document_filter_audit(spark: SparkSession, folder: str) -> DataFrame:
    """The audit of ``documents`` with ``labels``."""
    return audit_filters(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))
