"""The toxicity classifier's accuracy on documents it did not learn from."""

from __future__ import annotations

import random
import zlib

from rows import documents, words

from tallyhop.llm import toxicity


def test_held_out_accuracy_and_odd_texts(spark):
    rng = random.Random(5)
    texts = []
    for i in range(600):
        found = words(rng, 60)
        if i % 4 == 0:  # made-up insults mark the toxic rows
            found[rng.randrange(60)] = rng.choice(["zdrongel", "krumpfwit"])
        texts.append(" ".join(found))
    docs = documents(spark, [*texts, None, "", "x" * 300_000])
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(600)], "doc_id long, toxic int")
    got = {r.doc_id: r for r in toxicity.score(docs, toxicity.train(docs, labels)).collect()}
    assert len(got) == 603 and all(0 <= r.score <= 1 for r in got.values())
    assert all(r.held_out == (zlib.crc32(str(i).encode()) % 5 == 0) for i, r in got.items())
    held = [i for i in range(600) if got[i].held_out]
    assert sum(got[i].predicted == (i % 4 == 0) for i in held) >= 0.95 * len(held)


def test_without_labels_nothing_is_toxic(spark):
    docs = documents(spark, ["a b", None])
    model = toxicity.train(docs, spark.createDataFrame([], "doc_id long, toxic int"))
    assert [r.predicted for r in toxicity.score(docs, model).collect()] == [0, 0]
