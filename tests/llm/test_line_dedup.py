"""Repeated lines against comparing every line with all earlier ones."""

from __future__ import annotations

import random
import re

from rows import SCHEMA, documents, words

from tallyhop.llm import line_dedup


def one_apart(a: list[str], b: list[str]) -> bool:
    if abs(len(a) - len(b)) > 1:
        return False
    same = next((i for i, (x, y) in enumerate(zip(a, b, strict=False)) if x != y), min(len(a), len(b)))
    return a[same + (len(a) >= len(b)) :] == b[same + (len(b) >= len(a)) :]


def brute_force(texts) -> dict:
    lines, repeated = [], {}
    for doc_id, text in enumerate(texts):
        for at, line in enumerate((text or "").split("\n")):
            found = re.findall(r"[^\x20\x09-\x0D]+", line)
            if found:
                earlier = next(((d, n) for d, n, other in lines if found == other or (
                    min(len(found), len(other)) >= 8 and one_apart(found, other))), None)
                if earlier:
                    repeated[doc_id, at] = earlier
                lines.append((doc_id, at, found))
    return repeated


def test_repeated_lines_equal_brute_force(spark):
    rng = random.Random(12)
    bases = [words(rng, n) for n in (7, 8, 9, 15, 16, 17, 31, 32, 33, 64, 90)]
    texts = [None, "", "\n\n", "a b\na b", " ".join(words(rng, 20_000))]
    for _ in range(150):
        lines = []
        for _ in range(rng.randint(1, 5)):
            line = list(rng.choice(bases)) if rng.random() < 0.8 else words(rng, 12)
            for _ in range(rng.choice([0, 0, 1, 1, 2])):
                at, new = rng.randrange(len(line)), rng.choice(["new", "x", line[0]])
                line[at : at + rng.choice([0, 1])] = rng.choice([[], [new]])
            lines.append(rng.choice([" ", "  ", "\t"]).join(line))
        texts.append("\n".join(lines))
    expected = brute_force(texts)
    rows = line_dedup.repeated_lines(documents(spark, texts)).collect()
    assert len(rows) == len(expected) > 100
    assert {(r.doc_id, r.line): tuple(r.copy_of) for r in rows} == expected


def test_documents_lose_repeated_passages_only(spark):
    line = "this made up line has more than eight words"
    texts = [f"{line}\nshort one", f"first\n{line} too\n\nlast", line, None, "", "short one", "short two\n\nshort  one",
             f"{line}\n\nshort one\n{line}\n}}\nshort one"]
    left = line_dedup.without_repeated_lines(documents(spark, texts))
    assert left.columns == documents(spark, texts).columns
    assert {r.doc_id: r.text for r in left.collect()} == {
        0: texts[0], 1: "first\n\nlast", 3: None, 4: "", 5: "short one", 6: texts[6], 7: "\n}\nshort one"}
    assert line_dedup.without_repeated_lines(spark.createDataFrame([], SCHEMA)).count() == 0


def test_code_keeps_its_brackets(spark):
    texts = [f"int f{k}(int x) {{\n  if (x > {k}) {{\n    return x;\n  }}\n  return {k};\n}}" for k in range(9)]
    left = line_dedup.without_repeated_lines(documents(spark, texts))
    assert [r.text for r in left.orderBy("doc_id").collect()] == texts


def test_rows_without_id_are_compared(spark):
    line = "this made up line has more than eight words"
    rows = [(None, line, None, None, 1), (5, line, None, None, 1), (5, line, None, None, 1), (6, line, None, None, 1)]
    assert [r.doc_id for r in line_dedup.without_repeated_lines(spark.createDataFrame(rows, SCHEMA)).collect()] == [5, 5]
