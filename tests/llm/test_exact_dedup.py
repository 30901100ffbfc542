"""Exact de-duplication against grouping by the whole normalised text."""

from __future__ import annotations

import hashlib
import random
import string

from rows import SCHEMA, documents, words

from tallyhop.llm import exact_dedup, hashing

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def test_groups_equal_brute_force(spark):
    rng = random.Random(1)
    long_text = " ".join(words(rng, 30_000))
    texts = [None, "", "Straße ÄB", "strasse äb", "STRAßE Äb", "straße äb", "x", long_text, long_text.upper(),
             long_text[:-1] + "!", " x", "x "] + ["Same text."] * 40
    expected = {}
    for i, t in enumerate(texts):
        expected.setdefault((t or "").translate(LOWER), []).append(i)
    got = {r.doc_id: r for r in exact_dedup.deduplicate(documents(spark, texts)).collect()}
    assert len(got) == len(texts)
    for text, ids in expected.items():
        for i in ids:
            assert (got[i].keep_id, got[i].group_size, got[i].kept) == (max(ids), len(ids), i == max(ids))
            assert got[i].text_sha256 == hashlib.sha256(text.encode()).hexdigest()


def test_empty_table_and_null_ids(spark):
    assert exact_dedup.deduplicate(spark.createDataFrame([], SCHEMA)).count() == 0
    rows = [(None, "a", None, None, 1), (3, "a", None, None, 1), (3, "a", None, None, 1)]
    got = exact_dedup.deduplicate(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((r.keep_id, r.group_size, r.kept) for r in got) == [(3, 3, False), (3, 3, True), (3, 3, True)]


def test_chunks_follow_content():
    rng = random.Random(2)
    shared = " ".join(words(rng, 5000)).encode()
    cut = []
    for head in (b"", b"another head that shifts every position "):
        data, start, chunks = head + shared, 0, []
        ends = hashing.chunk_ends(data, 9, 64, 4096)
        for end in ends:
            chunks.append(data[start:end])
            start = end
        assert b"".join(chunks) == data and max(map(len, chunks)) <= 4096
        cut.append(set(chunks))
    assert len(cut[0] & cut[1]) >= len(cut[0]) - 3
    assert hashing.chunk_ends(b"", 9, 64, 4096) == [0]
    assert hashing.chunk_ends(b"a" * 10_000, 9, 64, 4096) == [4096, 8192, 10_000]
