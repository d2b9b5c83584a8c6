"""URL filters over sorted arrays of digests.

A filter is a list of strings, such as ``example.net/en/`` or a host label. Its
64-bit xxhash keys lie sorted in one file, with the strings behind them. Every
worker process maps the file into memory, so the workers of a machine share one
copy. Candidate strings of a batch of urls are probed by one vectorised binary
search; a hit counts only if the stored string is the same.
"""

from __future__ import annotations

import atexit
import hashlib
import os
import shutil
import tempfile
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import xxhash
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession, functions as F

from subledger.llm.arrays import running
from subledger.llm.tables import map_batches, read_table

# Host and path prefix, and what becomes of the urls that they fit.
RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}

# A url that no rule fits is blocked if a part of its host is one of these words.
BLOCKED_WORDS = ("adult", "bet", "bingo", "casino", "gambling", "jackpot", "lottery", "payday",
                 "pharma", "pills", "poker", "porn", "sex", "slots", "viagra", "warez", "xxx")


class DigestArray:
    """A read-only set of strings in one file: count, keys, ends, strings."""

    def __init__(self, path: str) -> None:
        self.raw = np.memmap(path, np.uint8, "r")
        n = int(self.raw[:8].view("<u8")[0])
        self.keys = self.raw[8:8 + 8 * n].view("<u8")
        self.ends = self.raw[8 + 8 * n:8 + 16 * n].view("<u8")
        self.strings = self.raw[8 + 16 * n:]

    @staticmethod
    def write(path: str, strings: Iterable[str]) -> None:
        """Write the distinct ``strings`` in the order of their keys."""
        held = sorted((xxhash.xxh64_intdigest(x), x) for x in {s.encode() for s in strings})
        with open(path, "wb") as out:
            out.write(np.array([len(held)], "<u8").tobytes())
            out.write(np.array([k for k, _ in held], "<u8").tobytes())
            out.write(np.cumsum([len(x) for _, x in held]).astype("<u8").tobytes())
            out.write(b"".join(x for _, x in held))

    def _same(self, places: np.ndarray, data: list[bytes]) -> np.ndarray:
        """Whether the string stored at each place is the one given for it."""
        ends = self.ends[places].astype(np.int64)
        begins = np.where(places > 0, self.ends[places - 1], 0).astype(np.int64)
        sizes = np.fromiter(map(len, data), np.int64, len(data))
        same = ends - begins == sizes
        # Strings of equal length are compared byte by byte, all at once.
        chosen = np.flatnonzero(same)
        sizes = sizes[chosen]
        given = np.frombuffer(b"".join([data[i] for i in chosen]), np.uint8)
        stored = self.strings[np.repeat(begins[chosen], sizes) + running(sizes)]
        same[np.repeat(chosen, sizes)[given != stored]] = False
        return same

    def holds(self, candidates: list[str]) -> np.ndarray:
        """Which candidates are in the set."""
        data = [x.encode("utf-8", "surrogatepass") for x in candidates]
        keys = np.fromiter(map(xxhash.xxh64_intdigest, data), np.uint64, len(data))
        found = np.zeros(len(data), bool)
        at = np.searchsorted(self.keys, keys)
        left = np.arange(len(data))
        # Different strings may share a key; they lie next to each other.
        while len(left := left[at[left] < len(self.keys)]) and len(
                left := left[self.keys[at[left]] == keys[left]]):
            found[left] = self._same(at[left], [data[i] for i in left])
            left = left[~found[left]]
            at[left] += 1
        return found


@lru_cache(maxsize=8)
def _open(name: str) -> DigestArray:
    return DigestArray(SparkFiles.get(name))


def _share(spark: SparkSession, strings: Iterable[str]) -> str:
    """Send a digest array to all executors with the job's files; returns its name there."""
    strings = sorted(set(strings))
    name = f"urls-{hashlib.sha256(chr(10).join(strings).encode()).hexdigest()[:16]}.bin"
    if not any(os.path.basename(x) == name for x in spark.sparkContext.listFiles):
        folder = tempfile.mkdtemp(prefix="url-filter-")
        atexit.register(shutil.rmtree, folder, ignore_errors=True)
        DigestArray.write(os.path.join(folder, name), strings)
        spark.sparkContext.addFile(os.path.join(folder, name))
    return name


def split_url(url: str | None) -> tuple[str, str]:
    """Host (A-Z lower-cased) and path of a url; both empty without ``://``."""
    _, found, rest = (url or "").partition("://")
    if not found:
        return "", ""
    end = min((i for i in map(rest.find, "?#") if i >= 0), default=len(rest))
    host, slash, path = rest[:end].partition("/")
    return host.encode("utf-8", "surrogatepass").lower().decode("utf-8", "surrogatepass"), slash + path


def filter_urls(pages: DataFrame, rules: dict[str, str] | None = None,
                blocked_words: Iterable[str] = BLOCKED_WORDS) -> DataFrame:
    """Judge every url by the longest rule that fits it.

    A rule ``host/path`` fits its host and all subdomains if the url's path
    starts with ``/path``. ``pages`` needs page_id and url. Returns page_id,
    host, path, rule (null if none fits) and verdict (allow or block): the
    rule's, else block if a label of the host, or a part of one between
    hyphens, is a blocked word, else allow. A null url has an empty host.
    """
    rules = RULES if rules is None else rules
    spark = pages.sparkSession
    rule_file, word_file = _share(spark, rules), _share(spark, blocked_words)
    sizes = sorted({len(rule) - rule.index("/") for rule in rules})

    def judge(columns: dict) -> Iterator[dict]:
        parts = [split_url(x) for x in columns["url"].to_pylist()]
        owner, candidates, words, word_of = [], [], [], []
        for i, (host, path) in enumerate(parts):
            labels = host.split(".")
            starts = [path[:n] for n in sizes if len(path) >= n]
            for k in range(len(labels) if starts else 0):
                tail = ".".join(labels[k:])
                candidates += [tail + start for start in starts]
                owner += [i] * len(starts)
            found = {w for label in labels for w in label.split("-") if w}
            words += found
            word_of += [i] * len(found)
        best: list[str | None] = [None] * len(parts)
        for k in np.flatnonzero(_open(rule_file).holds(candidates)):
            held = best[owner[k]]
            if held is None or (len(candidates[k]), candidates[k]) > (len(held), held):
                best[owner[k]] = candidates[k]
        verdict = ["allow"] * len(parts)
        for k in np.flatnonzero(_open(word_file).holds(words)):
            verdict[word_of[k]] = "block"
        yield {"page_id": columns["page_id"], "host": [h for h, _ in parts],
               "path": [p for _, p in parts], "rule": best,
               "verdict": [rules[r] if r else v for r, v in zip(best, verdict)]}

    return map_batches(pages.select(F.col("page_id").cast("long"), "url"), judge,
                       "page_id long, host string, path string, rule string, verdict string")


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Verdicts on every url of the folder's ``pages``."""
    return filter_urls(read_table(spark, folder, "pages"))
