"""Licence scans with a generalised suffix automaton over known notices.

The automaton accepts every run of words that occurs in a notice. Reading a
text through it gives matching statistics: for each word, the longest run
ending there that some notice holds. Long matches of one notice that follow
each other are chained into a covered span; a notice of which enough is covered
labels the text. Short phrases are part of the automaton too and label a text
wherever they stand.
"""

from __future__ import annotations

import re
from bisect import bisect, bisect_right
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from subledger.llm.arrays import blocks, hash_words
from subledger.llm.tables import map_batches, read_table

PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

# Notices by which authors state a licence, with the label that each gives.
NOTICES = {
    "Released under the MIT License": "mit",
    "Licensed under the MIT License": "mit",
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
    "software and associated documentation files (the \"Software\"), to deal in the Software "
    "without restriction": "mit",
    "Licensed under the Apache License, Version 2.0": "apache-2.0",
    "Unless required by applicable law or agreed to in writing, software distributed under the "
    "License is distributed on an \"AS IS\" BASIS": "apache-2.0",
    "This work is licensed under the GNU General Public License, version 3": "gpl-3.0",
    "This work is licensed under the GNU General Public License, version 2": "gpl-2.0",
    "This program is free software: you can redistribute it and/or modify it under the terms of "
    "the GNU General Public License": "gpl",
    "Redistribution and use in source and binary forms, with or without modification, are "
    "permitted provided that the following conditions are met": "bsd",
    "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0": "mpl-2.0",
    "Licensed under CC BY 4.0": "cc-by",
    "Licensed under CC BY-SA 4.0": "cc-by-sa",
    "Licensed under CC BY-NC 4.0": "cc-by-nc",
    "Licensed under CC BY-ND 4.0": "cc-by-nd",
    "This work is licensed under a Creative Commons Attribution 4.0 International License": "cc-by",
    "This work is dedicated to the public domain under CC0 1.0": "cc0",
}

# The short licences in full, by paragraph, so that a text with only some of them is found too.
_PARAGRAPHS = {
    "mit": """
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:
The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.
""",
    "bsd": """
Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.
Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution.
Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission.
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.
""",
    "isc": """
Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.
THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE.
""",
    "zlib": """
This software is provided 'as-is', without any express or implied warranty. In no event will the authors be held liable for any damages arising from the use of this software.
Permission is granted to anyone to use this software for any purpose, including commercial applications, and to alter it and redistribute it freely, subject to the following restrictions:
The origin of this software must not be misrepresented; you must not claim that you wrote the original software. If you use this software in a product, an acknowledgment in the product documentation would be appreciated but is not required.
Altered source versions must be plainly marked as such, and must not be misrepresented as being the original software.
This notice may not be removed or altered from any source distribution.
""",
    "unlicense": """
This is free and unencumbered software released into the public domain.
Anyone is free to copy, modify, publish, use, compile, sell, or distribute this software, either in source code form or as a compiled binary, for any purpose, commercial or non-commercial, and by any means.
In jurisdictions that recognize copyright laws, the author or authors of this software dedicate any and all copyright interest in the software to the public domain. We make this dedication for the benefit of the public at large and to the detriment of our heirs and successors. We intend this dedication to be an overt act of relinquishment in perpetuity of all present and future rights to this software under copyright law.
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.
""",
}
NOTICES |= {p: label for label, text in _PARAGRAPHS.items() for p in text.strip().split("\n")}

# A match of fewer words is chance; a notice counts from this share of its words on.
LEAST_MATCH = 2
LEAST_COVER = 0.75

_OTHER = np.zeros(256, bool)
_OTHER[[*range(0x00, 0x30), *range(0x3A, 0x61), *range(0x7B, 0x80)]] = True


def words_of(text: str) -> list[str]:
    """Lower-cased words: letters, digits and all characters beyond ASCII."""
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text.encode().lower().decode())


class Match(NamedTuple):
    """A maximal run of words, from ``start`` on, that notice ``notice`` has at ``place``."""

    start: int
    length: int
    notice: int
    place: int


class SuffixAutomaton:
    """The smallest automaton that accepts every run of tokens of several sequences."""

    def __init__(self, sequences: list[list[int]]) -> None:
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        # Where a state's runs end: (sequence, index of the last token).
        self.ends: list[set[tuple[int, int]]] = [set()]
        for k, sequence in enumerate(sequences):
            last = 0
            for i, token in enumerate(sequence):
                last = self._extend(last, token)
                self.ends[last].add((k, i))
        for state in sorted(range(1, len(self.next)), key=lambda s: -self.length[s]):
            if self.link[state] > 0:
                self.ends[self.link[state]] |= self.ends[state]

    def _state(self, length: int, link: int, moves: dict[int, int]) -> int:
        self.next.append(moves)
        self.link.append(link)
        self.length.append(length)
        self.ends.append(set())
        return len(self.next) - 1

    def _split(self, state: int, token: int, target: int) -> int:
        """Part off the runs of ``target`` that ``state`` reaches with ``token``."""
        clone = self._state(self.length[state] + 1, self.link[target], dict(self.next[target]))
        self.link[target] = clone
        while state >= 0 and self.next[state].get(token) == target:
            self.next[state][token] = clone
            state = self.link[state]
        return clone

    def _extend(self, last: int, token: int) -> int:
        if (known := self.next[last].get(token)) is not None:
            return known if self.length[known] == self.length[last] + 1 else self._split(
                last, token, known)
        new = self._state(self.length[last] + 1, 0, {})
        state = last
        while state >= 0 and token not in self.next[state]:
            self.next[state][token] = new
            state = self.link[state]
        if state >= 0:
            target = self.next[state][token]
            exact = self.length[target] == self.length[state] + 1
            self.link[new] = target if exact else self._split(state, token, target)
        return new

    def statistics(self, tokens: list[int]) -> Iterator[tuple[int, int]]:
        """For each token the state and length of the longest accepted run that ends there."""
        state, length = 0, 0
        for token in tokens:
            while state and token not in self.next[state]:
                state = self.link[state]
                length = self.length[state]
            if token in self.next[state]:
                state, length = self.next[state][token], length + 1
            yield state, length


class Scanner:
    """Compiled notices and phrases."""

    def __init__(self, notices: dict[str, str], phrases: dict[str, str]) -> None:
        self.labels = [*notices.values(), *phrases.values()]
        texts = [words_of(x) for x in (*notices, *phrases)]
        self.sizes, self.first_phrase = [len(x) for x in texts], len(notices)
        vocabulary = sorted({w for words in texts for w in words})
        hashes = hash_words([w.encode() for w in vocabulary], _OTHER).hashes
        order = np.argsort(hashes)
        self.keys = hashes[order]
        number = {vocabulary[k]: i for i, k in enumerate(order)}
        sequences = [[number[w] for w in words] for words in texts]
        self.automaton = SuffixAutomaton(sequences)
        # Most words lead nowhere; these pairs do.
        self.follows = np.zeros((len(vocabulary) + 1,) * 2, bool)
        for s in sequences:
            self.follows[s[:-1], s[1:]] = True
        self.few = np.zeros(1 << 16, bool)
        self.few[(self.keys >> np.uint64(48)).astype(int)] = True

    def numbers(self, hashes: np.ndarray) -> np.ndarray:
        """Each word's number in the notices, or one past the last."""
        out = np.full(len(hashes), len(self.keys))
        some = np.flatnonzero(self.few[(hashes >> np.uint64(48)).astype(np.int64)])
        at = np.minimum(np.searchsorted(self.keys, hashes[some]), len(self.keys) - 1)
        same = self.keys[at] == hashes[some]
        out[some[same]] = at[same]
        return out

    def matches(self, tokens: list[int], start: int) -> Iterator[Match]:
        """Maximal matches of at least `LEAST_MATCH` words, and every place of a phrase."""
        a = self.automaton
        held = [*a.statistics(tokens), (0, 0)]
        for i, (state, length) in enumerate(held[:-1]):
            if length < LEAST_MATCH:
                continue
            whole = held[i + 1][1] <= length
            for notice, end in a.ends[state]:
                if notice < self.first_phrase and whole:
                    yield Match(start + i - length + 1, length, notice, end - length + 1)
            while state > 0:
                for notice, end in a.ends[state]:
                    size = self.sizes[notice]
                    if notice >= self.first_phrase and end == size - 1 and size <= length:
                        yield Match(start + i - size + 1, size, notice, 0)
                length, state = a.length[a.link[state]], a.link[state]


class BestSoFar:
    """The best of the chains that end at one word of the text, by how far they have come in the notice."""

    def __init__(self) -> None:
        self.places: list[int] = []
        self.values: list[tuple[int, int]] = []

    def up_to(self, place: int) -> tuple[int, int]:
        """The best chain that has come no further than ``place``; (0, 0) if there is none."""
        at = bisect_right(self.places, place)
        return self.values[at - 1] if at else (0, 0)

    def add(self, place: int, value: tuple[int, int]) -> None:
        at = bisect_right(self.places, place)
        if at and self.values[at - 1] >= value:
            return
        # Chains that came further for less are never the best again.
        begin = at - 1 if at and self.places[at - 1] == place else at
        end = at
        while end < len(self.places) and self.values[end] <= value:
            end += 1
        self.places[begin:end], self.values[begin:end] = [place], [value]


def covered(matches: list[Match]) -> dict[int, list[tuple[int, int, int]]]:
    """The chains of each notice, best first: words covered, first and last word in the text.

    Links of a chain follow each other in the text and in the notice. Chains of
    one notice don't overlap, so each place where it stands has its own.
    """
    best: dict[int, list[tuple[int, int, int]]] = {}
    by_notice = defaultdict(set)
    for m in matches:
        by_notice[m.notice].add(m)
    for notice, found in by_notice.items():
        chains: list[tuple[int, Match, int]] = []
        ended = defaultdict(BestSoFar)
        for m in sorted(found):
            # A gap in the text is shorter than 16 words.
            before = max((ended[end].up_to(m.place) for end in range(m.start - 15, m.start + 1) if end in ended),
                         default=(0, m.start))
            n, first = before if before[0] else (0, m.start)
            chains.append((n + m.length, m, first))
            ended[m.start + m.length].add(m.place + m.length, (n + m.length, first))
        taken: list[tuple[int, int]] = []
        best[notice] = []
        for n, last, first in sorted(chains, key=lambda c: (-c[0], c[2])):
            end = last.start + last.length - 1
            at = bisect(taken, (first, end))
            if (at == 0 or taken[at - 1][1] < first) and (at == len(taken) or end < taken[at][0]):
                taken.insert(at, (first, end))
                best[notice].append((n, first, end))
    return best


def spans_of(chains: dict[int, list[tuple[int, int, int]]], sizes: list[int]) -> list[tuple[int, int, int, float]]:
    """First and last word, notice and share of each chain that covers enough of its notice.

    Where notices overlap, those with a smaller share than another are left out.
    """
    enough = sorted((first, end, k, n / sizes[k]) for k, found in chains.items()
                    for n, first, end in found if n >= LEAST_COVER * sizes[k])
    beaten, near = set(), []
    for span in enough:
        near = [x for x in near if x[1] >= span[0]]
        for other in near:
            if other[3] != span[3]:
                beaten.add(min(span, other, key=lambda x: x[3]))
        near.append(span)
    return [x for x in enough if x not in beaten]


@lru_cache(maxsize=2)
def _scanner(notices: tuple, phrases: tuple) -> Scanner:
    return Scanner(dict(notices), dict(phrases))


def scan_licenses(docs: DataFrame, notices: dict[str, str] | None = None,
                  phrases: dict[str, str] | None = None) -> DataFrame:
    """Find licence notices in every whole text.

    ``docs`` needs doc_id and text; a null text has no words. Returns doc_id,
    n_words, n_base (places where a phrase's words stand in a row), first_word
    and last_word (the first and last such place, counted in words from 0, else
    null), base_labels (of the phrases), labels (of phrases and notices), both
    distinct, sorted and joined by commas, empty if none, score: the largest
    share of a notice or phrase that the text covers, and spans: label, first
    and last word and share covered of each place of a notice or phrase, in the
    order of the text. Notices and phrases need two words or more; others are never found.
    """
    notices = tuple((NOTICES if notices is None else notices).items())
    phrases = tuple((PHRASES if phrases is None else phrases).items())

    def scan(columns: dict) -> Iterator[dict]:
        scanner = _scanner(notices, phrases)
        out = {k: [] for k in ("n_words", "n_base", "first_word", "last_word", "base_labels",
                               "labels", "score", "spans")}
        for _, texts in blocks(columns["text"].to_pylist()):
            words = hash_words(texts, _OTHER)
            numbers = scanner.numbers(words.hashes)
            linked = scanner.follows[numbers[:-1], numbers[1:]] & (
                words.document[:-1] == words.document[1:])
            edge = np.flatnonzero(np.diff(np.concatenate([[0], linked, [0]]).astype(np.int8)))
            begin = np.cumsum(words.counts) - words.counts
            found = defaultdict(list)
            for a, b in zip(edge[::2], edge[1::2]):
                d = int(words.document[a])
                found[d] += scanner.matches(numbers[a:b + 1].tolist(), int(a - begin[d]))
            for d, n in enumerate(words.counts):
                base = [m for m in found.get(d, ()) if m.notice >= scanner.first_phrase]
                chains = covered([m for m in found.get(d, ()) if m.notice < scanner.first_phrase])
                spans = spans_of(chains, scanner.sizes)
                best = max((c[0][0] / scanner.sizes[k] for k, c in chains.items()), default=0.0)
                labels = {scanner.labels[m.notice] for m in base}
                more = {scanner.labels[k] for _, _, k, _ in spans}
                spans += [(m.start, m.start + m.length - 1, m.notice, 1.0) for m in base]
                places = [m.start for m in base]
                out["n_words"].append(int(n))
                out["n_base"].append(len(base))
                out["first_word"].append(min(places, default=None))
                out["last_word"].append(max(places, default=None))
                out["base_labels"].append(",".join(sorted(labels)))
                out["labels"].append(",".join(sorted(labels | more)))
                out["score"].append(1.0 if base else min(1.0, best))
                out["spans"].append([{"label": scanner.labels[k], "first_word": a, "last_word": b, "share": s}
                                     for a, b, k, s in sorted(spans)])
        yield {"doc_id": columns["doc_id"], **out}

    return map_batches(docs.select(docs["doc_id"].cast("long"), "text"), scan,
                       "doc_id long, n_words long, n_base long, first_word long, last_word long, "
                       "base_labels string, labels string, score double, "
                       "spans array<struct<label: string, first_word: long, last_word: long, share: double>>")


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licence notices in the folder's ``documents``."""
    return scan_licenses(read_table(spark, folder, "documents"))
