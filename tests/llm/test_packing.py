"""Packing: every token in exactly one place, and little padding."""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
import pytest
from rows import SCHEMA, documents, words
from tokenizers import Tokenizer

from tallyhop.llm import cutting_stock, packing, tokens

FOLDER = os.environ.get("TOKENIZER_DIR", "")
pytestmark = pytest.mark.skipif(not FOLDER, reason="TOKENIZER_DIR is not set")


def test_every_piece_has_its_place(spark):
    rng = random.Random(7)
    texts = [None, "", "a", "<|endoftext|> x", "  \n é 漢字 🙂 it's ", " ".join(words(rng, 20_000)), "same", "same"]
    texts += [" ".join(words(rng, rng.randint(1, 900))) for _ in range(300)]
    library = Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json"))
    ids = [[*library.encode(t or "", add_special_tokens=False).ids, 1] for t in texts]
    rows = packing.pack(documents(spark, texts), os.path.join(FOLDER, packing.RANK_FILE)).collect()
    sequences, covered = {}, {i: [] for i in range(len(texts))}
    for r in rows:
        piece = np.array(ids[r.doc_id][r.start : r.start + r.length], "<u4")
        assert len(piece) == r.length and zlib.crc32(piece.tobytes()) == r.ids_crc32
        assert r.doc_tokens == len(ids[r.doc_id])
        covered[r.doc_id].append((r.start, r.length))
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for i, spans in covered.items():
        assert sum(length for _, length in spans) == len(ids[i])
        assert all(a + n == b for (a, n), (b, _) in zip(sorted(spans), sorted(spans)[1:], strict=False))
    for spans in sequences.values():
        ends = np.cumsum([length for _, length in sorted(spans)])
        assert [offset for offset, _ in sorted(spans)] == [0, *ends[:-1]] and ends[-1] <= 2048
    assert sum(map(len, ids)) >= 0.97 * 2048 * len(sequences)


def test_empty_table(spark):
    assert packing.pack(spark.createDataFrame([], SCHEMA), os.path.join(FOLDER, packing.RANK_FILE)).count() == 0


def test_ranks_in_several_shards(spark, monkeypatch):
    monkeypatch.setattr(packing, "RANKED_TOGETHER", 7)
    rows = packing.pack(documents(spark, ["same"] * 100), os.path.join(FOLDER, packing.RANK_FILE)).collect()
    assert len({(r.sequence_id, r.offset) for r in rows}) == 100


@pytest.mark.parametrize("seed", range(5))
def test_plan_finds_the_full_bins(seed):
    """Items cut from full bins fit into hardly more bins again."""
    rng, bins, sizes = np.random.default_rng(seed), 0, np.arange(1, 65)
    demand = np.zeros(64, dtype=int)
    for _ in range(40):
        cuts = np.unique(np.concatenate([[0, 64], rng.integers(1, 64, rng.integers(0, 6))]))
        times = int(rng.integers(1, 300))
        np.add.at(demand, np.diff(cuts) - 1, times)
        bins += times
    plans = cutting_stock.plan(demand)
    assert (sum(p * n for p, n in plans) == demand).all() and all(p @ sizes <= 64 for p, _ in plans)
    assert bins <= sum(n for _, n in plans) <= 1.002 * bins + 32


def test_slices_keep_ids(monkeypatch):
    monkeypatch.setattr(tokens, "_SLICE", 50)
    rng = random.Random(8)
    text = "".join(rng.choice(["ab", " ", " ", "\n", "'s", "9", "é", "!?"]) for _ in range(5000))
    encoding = tokens.ranked_encoding(os.path.join(FOLDER, packing.RANK_FILE))
    parts = list(tokens.slices(text))
    assert len(parts) > 20 and "".join(parts) == text
    assert [i for p in parts for i in encoding.encode(p)] == encoding.encode(text)
