"""BPE encoding with reused chunks against encoding each whole text."""

from __future__ import annotations

import hashlib
import os
import random

import numpy as np
import pytest
from rows import SCHEMA, documents, words
from tokenizers import Tokenizer

from tallyhop.llm import bpe_reuse, tokens

PATH = os.path.join(os.environ.get("TOKENIZER_DIR", ""), bpe_reuse.TOKENIZER_FILE)
pytestmark = pytest.mark.skipif(not os.path.isfile(PATH), reason="TOKENIZER_DIR is not set")


def test_ids_equal_the_library(spark):
    rng = random.Random(9)
    passage, blob = " ".join(words(rng, 3000)), "".join(words(rng, 3000))
    texts = [None, "", " ", "ÀB ΑΣ İ ﬁ é 漢字🙂", "<|endoftext|> it's x", passage, passage, passage.upper(), blob, blob]
    texts += [f"{' '.join(words(rng, rng.randint(0, 200)))}{passage}{' '.join(words(rng, 50))}" for _ in range(20)]
    texts += ["é" * 3000 + blob + "漢字" * 500, "x" + "é" * 3000 + blob]
    library = Tokenizer.from_file(PATH)
    got = {r.doc_id: r for r in bpe_reuse.encode_documents(documents(spark, texts), PATH).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        ids = library.encode(text or "", add_special_tokens=False).ids
        decoded = library.decode(ids, skip_special_tokens=False)
        assert got[i].n_tokens == len(ids)
        assert got[i].ids_sha256 == hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest()
        assert got[i].decoded_sha256 == hashlib.sha256(decoded.encode()).hexdigest()


def test_most_frequent_chunks_have_room_first(spark, monkeypatch):
    rng = random.Random(15)
    often, twice = (" ".join(words(rng, 4000)) for _ in range(2))
    texts = documents(spark, [often] * 9 + [twice] * 2 + [" ".join(words(rng, 300))])
    n_often, n_twice = (len({key for key, _ in bpe_reuse.chunks(text)}) for text in (often, twice))

    def taken(room):
        monkeypatch.setattr(bpe_reuse, "MOST_SHARED", room)
        bitmap = bpe_reuse._shared_bitmap(texts)
        return int(np.unpackbits(bitmap).sum()), all(bpe_reuse._is_set(bitmap, key) for key, _ in bpe_reuse.chunks(often))

    assert taken(n_often + n_twice) == (n_often + n_twice, True)
    assert taken(n_often + n_twice - 1) == (n_often, True)
    assert taken(n_often - 1) == (0, False)


def test_latin_texts_take_the_same_ids():
    rng, library = random.Random(14), Tokenizer.from_file(PATH)
    for _ in range(5000):
        text = "".join(chr(rng.randrange(0x250)) if rng.random() < 0.5 else rng.choice(" \n\ta1'sTe")
                       for _ in range(rng.randint(0, 14)))
        assert tokens.encode_words(PATH, text) == library.encode(text, add_special_tokens=False).ids


def test_empty_table(spark):
    assert bpe_reuse.encode_documents(spark.createDataFrame([], SCHEMA), PATH).count() == 0
