"""Near duplicates by SuperMinHash signatures, exact verification and union-find.

Documents are sets of word shingles. Each shingle takes every rank once across
the slots of a signature, so the slots are correlated and the similarity
estimate varies less than with independent hashes; once every slot holds a rank
no later one can undercut, the rest is skipped. Equal sets become one class
before anything is compared. Classes that share a band of their signatures are
first compared with a leader of that band, which joins most groups. The classes
of bands that then still hold several groups meet on their rarest shingles, one
of which any two similar sets must share. Every link is confirmed on the full sets.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from subledger.llm.arrays import blocks, hash_words, mix, running
from subledger.llm.components import join_components, saved
from subledger.llm.tables import map_batches, read_table

SLOTS, BANDS, ROWS = 64, 21, 3
PARITY_BITS = 1024
# Classes that share a frequent shingle are compared in parts of about so many, two parts at a time.
PART = 512

_K = [np.uint64(k) for k in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9)]
_RANKS = np.arange(1, SLOTS + 1, dtype=np.uint64) * _K[1]
_EMPTY = np.uint64(0xFFFFFFFFFFFFFFFF)


def shingle_sets(texts: list[bytes], words: int) -> list[np.ndarray]:
    """The sorted distinct hashes of each text's runs of ``words`` words.

    A text with fewer words has one run, all of it; one without any has none.
    """
    found = hash_words(texts)
    end = np.cumsum(found.counts)
    runs = mix(found.hashes + _K[0])
    for k in range(1, words):
        runs[:-k] = mix(runs[:-k] * _K[1] + found.hashes[k:])
    out = []
    for a, b in zip((end - found.counts).tolist(), end.tolist()):
        if 0 < b - a < words:
            whole = np.array([_K[2]])
            for h in found.hashes[a:b]:
                whole = mix(whole * _K[1] + h)
            out.append(whole)
        else:
            out.append(np.unique(runs[a:max(a, b - words + 1)]))
    return out


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """One SuperMinHash signature a set; sets without members keep empty slots."""
    out = np.full(len(sets) * SLOTS, _EMPTY)
    sizes = np.fromiter(map(len, sets), np.int64, len(sets))
    members = np.concatenate([*sets, np.zeros(0, np.uint64)])
    owner = np.repeat(np.arange(len(sets)), sizes)
    order = mix(members ^ _K[2])
    first = (order & np.uint64(SLOTS - 1)).astype(np.int64)
    step = (order >> np.uint64(20) & np.uint64(SLOTS - 1)).astype(np.int64) | 1
    for rank in range(SLOTS):
        if not len(members):
            break
        # An odd step visits every slot once.
        slot = owner * SLOTS + (first + rank * step) % SLOTS
        draw = mix(members + _RANKS[rank]) >> np.uint64(16)
        np.minimum.at(out, slot, draw | np.uint64(rank << 48))
        open_sets = (out.reshape(-1, SLOTS) >= np.uint64((rank + 1) << 48)).any(1)
        going = open_sets[owner]
        if not going.all():
            members, owner, first, step = (x[going] for x in (members, owner, first, step))
    return out.reshape(-1, SLOTS)


def _digest(shingles: np.ndarray) -> int:
    """A 64-bit name of a whole set."""
    return int(mix(mix(shingles ^ _K[1]).sum(keepdims=True) + np.uint64(len(shingles)))[0])


def _row_name(docs: DataFrame) -> Column:
    return F.xxhash64(docs["doc_id"].cast("long"), docs["text"])


def sketch(docs: DataFrame, words: int) -> DataFrame:
    """The size and digest of each document's set, its bands and one bit a slot.

    ``row`` names a row by its doc_id and text.
    """
    def run(columns: dict) -> Iterator[dict]:
        sizes, digests, bits, bands = [], [], [], []
        for _, texts in blocks(columns["text"].to_pylist()):
            sets = shingle_sets(texts, words)
            slots = mix(signatures(sets))
            sizes += map(len, sets)
            digests += map(_digest, sets)
            bits.append(np.packbits((slots & np.uint64(1)).astype(bool), axis=1).view("<i8")[:, 0])
            rows = slots[:, :BANDS * ROWS].reshape(-1, BANDS, ROWS)
            key = np.arange(BANDS, dtype=np.uint64)[None] * _K[0]
            for k in range(ROWS):
                key = mix(key * _K[1] + rows[:, :, k])
            bands += list(key.view(np.int64))
        yield {"doc_id": columns["doc_id"], "row": columns["row"], "n": sizes, "bits": np.concatenate(bits or [[]]),
               "key": np.array(digests, np.uint64).view(np.int64), "bands": bands}

    return map_batches(docs.select(F.col("doc_id").cast("long"), "text",
                                   _row_name(docs).alias("row")), run,
                       "doc_id long, row long, n long, key long, bits long, bands array<long>")


def _parity(shingles: np.ndarray) -> np.ndarray:
    """For each of `PARITY_BITS` buckets whether it holds an odd number of members."""
    bucket = (shingles & np.uint64(PARITY_BITS - 1)).astype(np.int64)
    return np.packbits(np.bincount(bucket, minlength=PARITY_BITS) & 1).view("<i8")


def full_sets(docs: DataFrame, words: int) -> DataFrame:
    """key, size, parity bits and shingles of each document's set."""
    def run(columns: dict) -> Iterator[dict]:
        sets = [s for _, texts in blocks(columns["text"].to_pylist())
                for s in shingle_sets(texts, words)]
        yield {"key": np.array([_digest(s) for s in sets], np.uint64).view(np.int64),
               "size": list(map(len, sets)), "parity": [_parity(s) for s in sets],
               "shingles": [s.view(np.int64) for s in sets]}

    return map_batches(docs.select("text"), run,
                       "key long, size long, parity array<long>, shingles array<long>")


def _plausible(percent: int) -> Column:
    """Whether sizes allow the similarity and the bits don't rule it out by six deviations."""
    p = (1 + percent / 100) / 2
    least = math.floor(SLOTS * p - 6 * math.sqrt(SLOTS * p * (1 - p)))
    alike = SLOTS - F.bit_count(F.col("a.bits").bitwiseXOR(F.col("b.bits")))
    return ((100 * F.least("a.n", "b.n") >= percent * F.greatest("a.n", "b.n")) & (alike >= least))


def _leader_pairs(rows: DataFrame, percent: int) -> DataFrame:
    """Each band's class of the highest ``weight`` against its others, if a link is plausible."""
    leaders = rows.groupBy("band").agg(F.max(F.struct("weight", "key", "n", "bits")).alias("a"))
    return (rows.select("band", F.struct("key", "n", "bits").alias("b")).join(leaders, "band")
            .where("a.key <> b.key").where(_plausible(percent))
            .select(F.col("a.key").alias("u"), F.col("b.key").alias("v")).distinct())


@contextmanager
def _bucketed(sets: DataFrame) -> Iterator[DataFrame]:
    """``sets`` as a table bucketed by key, so that joins on it never shuffle it; dropped at the end."""
    spark = sets.sparkSession
    name = f"shingle_sets_{uuid.uuid4().hex}"
    buckets = min(int(spark.conf.get(f"spark.sql.{limit}"))
                  for limit in ("shuffle.partitions", "sources.bucketing.maxBuckets"))
    try:
        (sets.repartition(buckets, "key").write.bucketBy(buckets, "key").sortBy("key")
         .format("parquet").saveAsTable(name))
        yield spark.table(name)
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int, sifted: bool = False) -> DataFrame:
    """The pairs of leader ``u`` and member ``v`` whose full sets are similar enough.

    Two sets differ in at least as many members as parity bits. That rules out
    most other pairs for sure before any full set is moved, unless the pairs
    are already ``sifted`` that way. Members' sets are
    read in place; only the few leaders' sets go to where the pairs are, so a
    leader with very many members can be split over tasks.
    """
    pairs = saved(pairs)
    leaders = saved(sets.join(pairs.select(F.col("u").alias("key")).distinct(), "key", "leftsemi"))

    def ends(*columns: str) -> tuple[DataFrame, DataFrame]:
        return tuple(side.select(F.col("key").alias(k), F.struct(*columns).alias(f"{k}_set"))
                     for k, side in (("u", leaders), ("v", sets)))

    left, right = ends("size", "parity")
    bits = F.aggregate(
        F.zip_with("u_set.parity", "v_set.parity", lambda a, b: F.bit_count(a.bitwiseXOR(b))),
        F.lit(0), lambda total, n: total + n)
    near = pairs if sifted else saved(
        pairs.join(right, "v").join(left, "u")
        .where((100 + percent) * bits <= (100 - percent) * (F.col("u_set.size") + F.col("v_set.size")))
        .select("u", "v"))
    left, right = ends("shingles")
    both = near.join(right, "v").join(left, "u").select(
        "u", "v", F.col("u_set.shingles").alias("x"), F.col("v_set.shingles").alias("y"))
    common = F.size(F.array_intersect("x", "y"))
    return both.where(100 * common >= percent * (F.size("x") + F.size("y") - common)).select("u", "v")


def _compare(columns: dict, percent: int, closest: bool, most: int = 1 << 17) -> Iterator[dict]:
    """Pairs of each cell's members that differ in root and that sizes and parity bits allow.

    Members are sorted by part. Those of a ``whole`` cell, of one part, all meet
    each other; else those of one part meet those of the other. About ``most``
    pairs are held at a time. With ``closest``, of each two roots only the pair
    with the fewest different bits for its size is returned.
    """
    members, sizes = columns["members"], pc.list_value_length(columns["members"]).to_numpy()
    part, key, root, size, parity = members.flatten().flatten()
    part, key, root, size = (x.to_numpy() for x in (part, key, root, size))
    parity = parity.flatten().to_numpy().view(np.uint64).reshape(-1, PARITY_BITS // 64)
    cell, row = np.repeat(np.arange(len(sizes)), sizes), np.arange(len(key))
    # Each member's partners stand in a row, up to the end of its cell.
    new_part = np.flatnonzero((np.diff(cell) != 0) | (np.diff(part) != 0)) + 1
    next_part = np.append(new_part, len(key))[np.searchsorted(new_part, row, "right")]
    first = np.where(columns["whole"].to_numpy(zero_copy_only=False)[cell], row + 1, next_part)
    partners = np.cumsum(sizes)[cell] - first
    reach, at = np.cumsum(partners), 0
    while at < len(key):
        to = max(at + 1, int(np.searchsorted(reach, reach[at] + most, "right")))
        a = np.repeat(row[at:to], partners[at:to])
        b = first[a] + running(partners[at:to])
        at = to
        fits = (root[a] != root[b]) & (
            100 * np.minimum(size[a], size[b]) >= percent * np.maximum(size[a], size[b]))
        a, b = a[fits], b[fits]
        bits = np.bitwise_count(parity[a] ^ parity[b]).sum(1, dtype=np.int64)
        fits = (100 + percent) * bits <= (100 - percent) * (size[a] + size[b])
        a, b, bits = a[fits], b[fits], bits[fits]
        low, high = np.minimum(root[a], root[b]), np.maximum(root[a], root[b])
        u, v, far = np.minimum(key[a], key[b]), np.maximum(key[a], key[b]), bits / (size[a] + size[b])
        if closest:
            order = np.lexsort((far, high, low))
            new = np.diff(low[order], prepend=0) != 0
            new |= np.diff(high[order], prepend=0) != 0
            new[:1] = True
            low, high, u, v, far = (x[order[new]] for x in (low, high, u, v, far))
        yield {"low": low, "high": high, "u": u, "v": v, "far": far}


def _rare_shingles(classes: DataFrame, percent: int) -> DataFrame:
    """The shingles on which each class must meet any similar class of another group.

    Of two sets, one of ``s`` members can only be similar to the other if they
    share ``percent`` of the ``s``. However all shingles are ordered, they then
    share one of the first of each set, up to the last so many. Shingles found in
    one group alone come first here, as they make no pairs, then the rarest ones.
    So classes without enough in common with other groups are left out at once.
    """
    each = classes.select("key", "root", "size", F.explode("shingles").alias("shingle"))
    shared = each.groupBy("shingle").agg(
        F.count("*").alias("classes"), F.min("root").alias("a"), F.max("root").alias("b")).where("a <> b")
    found = (each.join(shared.select("shingle", "classes"), "shingle").groupBy("key", "root", "size")
             .agg(F.sort_array(F.collect_list(F.struct("classes", "shingle"))).alias("found")))
    first = (F.size("found") - F.ceil(F.col("size") * percent / 100) + 1).cast("int")
    return (found.withColumn("first", first).where("first > 0")
            .select("key", "root", F.explode(F.slice("found", F.lit(1), F.col("first"))).alias("f"))
            .select("key", "root", "f.shingle"))


def _cells(rows: DataFrame) -> DataFrame:
    """Deal the classes of each shingle to cells in which two parts of them meet.

    Classes of one group needn't meet. So those of a shingle's largest group meet
    the others only, and however large it is, few others cost few rows.
    """
    groups = rows.groupBy("shingle", "root").agg(F.count("*").alias("n")).groupBy("shingle").agg(
        F.sum("n").alias("n"), F.max(F.struct("n", "root")).alias("main")).where("n > main.n")
    main, others = (F.ceil(n / PART) for n in (F.col("main.n"), F.col("n") - F.col("main.n")))

    def parts(count: Column, cell) -> Column:
        return F.transform(F.sequence(F.lit(0).cast("long"), count - 1), cell)

    def cell(across: bool, low: Column, high: Column, part: Column) -> Column:
        return F.struct(F.struct(F.lit(across).alias("across"), low.alias("low"), high.alias("high")).alias("cell"),
                        part.cast("long").alias("part"))

    own, zero, one = F.col("own"), F.lit(0), F.lit(1)
    of_main = parts(others, lambda other: cell(True, own, other, zero))
    of_others = F.concat(parts(main, lambda other: cell(True, other, own, one)), parts(
        others, lambda other: cell(False, F.least(other, own), F.greatest(other, own), own)))
    in_main = F.col("root") == F.col("main.root")
    return (rows.join(groups, "shingle").withColumn(
        "own", F.pmod(F.xxhash64("key"), F.when(in_main, main).otherwise(others)))
        .select("shingle", "key", "root", F.explode(F.when(in_main, of_main).otherwise(of_others)).alias("c"))
        .select("shingle", "key", "root", "c.*"))


def _close_pairs(classes: DataFrame, percent: int, closest: bool) -> DataFrame:
    """Pairs of classes of different groups that can be similar enough.

    Only exact bounds rule pairs out. With ``closest``, one pair stands for each two groups.
    """
    met = (_cells(saved(_rare_shingles(classes, percent))).join(classes.select("key", "size", "parity"), "key")
           .groupBy("shingle", "cell")
           .agg(F.sort_array(F.collect_list(F.struct("part", "key", "root", "size", "parity"))).alias("members"))
           .select("members", (~F.col("cell.across") & (F.col("cell.low") == F.col("cell.high"))).alias("whole")))
    pairs = map_batches(met, lambda columns: _compare(columns, percent, closest),
                        "low long, high long, u long, v long, far double")
    if closest:
        pairs = pairs.groupBy("low", "high").agg(F.min(F.struct("far", "u", "v")).alias("p")).select("p.u", "p.v")
    return pairs.select("u", "v").distinct()


def _open_classes(rows: DataFrame, groups: DataFrame) -> DataFrame:
    """The classes of bands that hold several groups, with each class's group as ``root``."""
    rooted = rows.select("band", "key").join(groups.withColumnRenamed("node", "key"), "key", "left").withColumn(
        "root", F.coalesce("root", "key"))
    mixed = rooted.groupBy("band").agg(F.min("root").alias("a"), F.max("root").alias("b"))
    return rooted.join(mixed.where("a <> b").select("band"), "band", "leftsemi").select("key", "root").distinct()


def _linked(rows: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The groups (node, root) of classes that confirmed links join.

    First each band is led by the class that meets the most others in all its
    bands: of a text and its edited copies, the text itself. Then groups are
    joined by their closest pairs, which saves work: what is left for the last
    step, all pairs between groups, is little.
    """
    met = rows.groupBy("key").agg(F.sum("count").alias("weight"))
    groups = join_components(saved(_confirmed(_leader_pairs(rows.join(met, "key"), percent), sets, percent)))
    for closest in (True, False):
        classes = saved(_open_classes(rows, groups)).join(sets, "key")
        links = saved(_confirmed(_close_pairs(classes, percent, closest), sets, percent, sifted=True))
        if not links.isEmpty():
            groups = join_components(links.union(groups.select("node", "root")))
    return groups


def _grouped(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """The sketches with ``root``, a key that all documents of a group share."""
    sketches = saved(sketch(docs, words))
    classes = saved(sketches.where("n > 0").groupBy("key").agg(
        F.min("doc_id").alias("doc_id"), F.min("n").alias("n"), F.min("bits").alias("bits"),
        F.any_value("bands").alias("bands")))
    rows = classes.select("key", "n", "bits", F.explode("bands").alias("band"))
    # Most bands hold one class and can never give a pair.
    shared = rows.groupBy("band").count().where("count > 1")
    rows = saved(rows.join(shared, "band"))

    chosen = rows.select("key").distinct().join(classes, "key").select("doc_id").distinct()
    wanted = docs.select(F.col("doc_id").cast("long"), "text").join(
        chosen.select(F.col("doc_id").alias("_wanted")), F.col("doc_id").eqNullSafe(F.col("_wanted")),
        "leftsemi")
    with _bucketed(full_sets(wanted, words).dropDuplicates(["key"])) as sets:
        groups = _linked(rows, sets, percent)

    roots = groups.withColumnRenamed("node", "key")
    return sketches.drop("bands", "bits").join(roots, "key", "left").withColumn(
        "root", F.when(F.col("n") > 0, F.coalesce("root", "key")))


def group_near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of ``percent`` or more.

    ``docs`` needs doc_id and text. Words are runs of characters other than
    ASCII white space, A-Z lower-cased. Returns doc_id, n_shingles,
    component_id (the lowest doc_id that links lead to, its own included) and
    kept (whether that is its own), one row per input row. Documents without
    words have no links. Rows without a doc_id lend none to their group; kept
    is true for them only if no row of their group has one.

    Every class meets one leader of each of its bands. Then all classes of bands
    that still hold several groups meet those of other groups with which they share
    a rare shingle, so no link between classes that share a band is missed.
    """
    rows = _grouped(docs, words, percent)
    lowest = rows.where("n > 0").groupBy("root").agg(F.min("doc_id").alias("lowest"))
    own = F.when(F.col("n") == 0, F.col("doc_id")).otherwise(F.col("lowest"))
    return rows.join(lowest, "root", "left").select(
        "doc_id", F.col("n").alias("n_shingles"), own.alias("component_id"),
        F.col("doc_id").eqNullSafe(own).alias("kept"))


def drop_near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Keep one document of each group of `group_near_duplicates`, that of the lowest doc_id.

    Returns the columns of ``docs``. Documents without words stay. Rows with
    the same doc_id and text are one document.
    """
    rows, name = _grouped(docs, words, percent), f"row_{uuid.uuid4().hex}"
    who = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row")
    kept = (rows.where("n > 0").groupBy("root").agg(F.min(who).alias("who")).select("who.row")
            .union(rows.where("n = 0").select("row"))).withColumnRenamed("row", name)
    # One key for the join and for repeated rows, so the texts are shuffled once.
    return (docs.withColumn(name, _row_name(docs)).join(kept, name, "leftsemi")
            .dropDuplicates([name]).drop(name))


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of ``documents`` that share 85 % of their three-word shingles."""
    return group_near_duplicates(read_table(spark, folder, "documents"), words=3, percent=85)
