"""Quality measures against a word-by-word count, and the classifier on held-out rows."""

from __future__ import annotations

import random
import re
from collections import Counter

from rows import documents, words

from tallyhop.llm import quality


def counted(text: str | None) -> tuple:
    text = text or ""
    found = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = Counter(zip(found, found[1:], found[2:], strict=False))
    repeated = {i + k for i in range(len(found) - 2) if windows[tuple(found[i : i + 3])] > 1 for k in range(3)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return (len(found), sum(map(len, found)), len(re.findall(r"[#*$%&|<>]", text)),
            len(lines) - len(set(lines)), len(repeated))


def test_measures_equal_word_by_word_count(spark):
    rng = random.Random(3)
    texts = [None, "", " \n\t ", "one", "a b c a b c", "x " * 100, "é ü \x1c b\x0bc", "l\nl\n\n \nl\r\n",
             " ".join(words(rng, 40_000)), "#*$ %&|<> " * 9]
    texts += [" ".join(rng.choice(["a", "b", "c", "d\n"]) for _ in range(rng.randint(1, 120))) for _ in range(60)]
    model = quality.train(documents(spark, texts), spark.createDataFrame([], "doc_id long, quality int"))
    for r in quality.rate(documents(spark, texts), model).collect():
        expected = counted(texts[r.doc_id])
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == expected
        assert r.base_failed == (expected[0] < 50 or 100 * expected[4] > 50 * expected[0])
        assert r.kept == (not r.base_failed)


def test_learns_labelled_quality(spark):
    rng = random.Random(4)
    texts = [" ".join(w + "#$%"[i % 3] * 2 * (i % 5 == 0) for w in words(rng, 80)) for i in range(400)]
    docs = documents(spark, texts)
    labels = spark.createDataFrame([(i, int(i % 5 != 0)) for i in range(0, 300)], "doc_id long, quality int")
    rated = quality.rate(docs, quality.train(docs, labels)).where("doc_id >= 300").collect()
    assert sum(r.kept == (r.doc_id % 5 != 0) for r in rated) >= 0.97 * len(rated)
