"""Fingerprints and their groups against comparing all pairs."""

from __future__ import annotations

import random
import re

import pytest
import xxhash
from rows import SCHEMA, documents, words

from tallyhop.llm import simhash


def brute_fingerprint(text) -> int:
    text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    found = re.findall(r"[^\x20\x09-\x0D]+", text)
    runs = [" ".join(found[i : i + 3]) for i in range(len(found) - 2)] or ([" ".join(found)] if found else [])
    hashes = [xxhash.xxh64_intdigest(run.encode(), 42) for run in runs]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def brute_groups(marks: list[int]) -> list[int]:
    group = list(range(len(marks)))
    for i, a in enumerate(marks):
        for j in range(i):
            if (a ^ marks[j]).bit_count() <= 2 and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    return group


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(3)
    out = [None, "", " \t\n", "one", "ONE two", "one  two", "Ä b c d", "ä b c d", "a b a b a b a b"]
    for copies in (2, 80):
        base = words(rng, 300)
        for _ in range(copies):
            copy = list(base)
            for _ in range(rng.randint(0, 2)):
                copy[rng.randrange(300)] = f"new{rng.randrange(99)}"
            out.append(" ".join(copy))
    out += [" ".join(words(rng, 40)) for _ in range(30)]
    rng.shuffle(out)
    return out


@pytest.mark.parametrize("crowded", [64, 3])
def test_groups_equal_brute_force(spark, texts, monkeypatch, crowded):
    monkeypatch.setattr(simhash, "CROWDED", crowded)
    marks = [brute_fingerprint(t) for t in texts]
    groups = brute_groups(marks)
    assert 5 < len(set(groups)) < len(set(marks))
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in simhash.fingerprint_groups(documents(spark, texts)).collect()}
    assert got == {i: (f"{mark:016x}", group) for i, (mark, group) in enumerate(zip(marks, groups, strict=True))}


@pytest.mark.parametrize("crowded", [64, 2])
def test_links_of_fingerprints_in_every_distance(spark, monkeypatch, crowded):
    monkeypatch.setattr(simhash, "CROWDED", crowded)
    rng = random.Random(5)
    marks = {0, (1 << 64) - 1}
    for distance in (1, 2, 3, 4):
        for _ in range(12):
            mark = rng.getrandbits(64)
            marks |= {mark, mark ^ sum(1 << bit for bit in rng.sample(range(64), distance))}
    marks = sorted(marks)
    signed = [(m - (1 << 64) if m >> 63 else m,) for m in marks]
    links = simhash.close_fingerprints(spark.createDataFrame(signed, "fingerprint long")).collect()
    got = {frozenset((r.a % (1 << 64), r.b % (1 << 64))) for r in links}
    assert got == {frozenset((a, b)) for a in marks for b in marks if a < b and (a ^ b).bit_count() <= 2}


def test_long_text_is_read_in_parts(monkeypatch):
    text = " ".join(words(random.Random(8), 100))
    whole = simhash.fingerprint(text)
    monkeypatch.setattr(simhash, "_AT_ONCE", 7)
    assert simhash.fingerprint(text) == whole


def test_empty_table_and_null_ids(spark):
    assert simhash.fingerprint_groups(spark.createDataFrame([], SCHEMA)).count() == 0
    rows = [(None, "a b", "x", None, 3), (7, "a b", None, None, 3), (None, "c d e", None, None, 1), (7, "a b", None, None, 3)]
    docs = spark.createDataFrame(rows, SCHEMA).withColumnsRenamed({"lang": "fingerprint", "source": "component_id"})
    got = simhash.fingerprint_groups(docs).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0) for r in got) == [(0, 0), (0, 7), (7, 7), (7, 7)]
