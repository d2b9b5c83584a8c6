"""The digest array of url rules against a plain set of strings."""

from __future__ import annotations

import random
from types import SimpleNamespace

import pytest
import xxhash

from subledger.llm import url_filter


@pytest.mark.parametrize("keys", [2 ** 64, 50, 1])
def test_lookups_equal_a_set_also_when_strings_share_a_key(tmp_path, monkeypatch, keys):
    monkeypatch.setattr(url_filter, "xxhash", SimpleNamespace(
        xxh64_intdigest=lambda data: xxhash.xxh64_intdigest(data) % keys))
    draw = random.Random(1)
    # Made-up hosts, many of equal length, an empty one and some that aren't ASCII.
    names = ["", "é.org/", *("".join(draw.choices("abé.", k=draw.randint(1, 6))) for _ in range(900))]
    held, path = set(names[::2]), str(tmp_path / "digests.bin")
    url_filter.DigestArray.write(path, held)
    assert url_filter.DigestArray(path).holds(names).tolist() == [x in held for x in names]
    assert url_filter.DigestArray(path).holds([]).tolist() == []


def test_an_empty_list_and_a_long_one(tmp_path):
    url_filter.DigestArray.write(str(tmp_path / "none"), [])
    assert not url_filter.DigestArray(str(tmp_path / "none")).holds(["a", ""]).any()
    url_filter.DigestArray.write(str(tmp_path / "many"), (f"host{i}.net/" for i in range(0, 2_000_000, 2)))
    asked = [f"host{i}.net/" for i in range(1_999_000, 2_001_000)]
    assert url_filter.DigestArray(str(tmp_path / "many")).holds(asked).tolist() == [
        i % 2 == 0 and i < 2_000_000 for i in range(1_999_000, 2_001_000)]
