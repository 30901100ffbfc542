"""BPE encoding that encodes passages shared by documents only once.

Texts are cut into content-defined chunks, so a passage that stands in many
documents gives the same chunks in each. Chunks found more than once are
encoded once, in a table of their own; documents take their ids from there and
encode only what is theirs alone. A join can cut a word in two, so each part
keeps its first and last word fragments as text, and the words at the joins
are encoded again from both sides. No token crosses white space, so the ids are
exactly those of the whole text.

Which chunks are shared is told to every task by a bitmap of fixed size. A chunk
whose bit is set by another one only takes the longer way through the table. So
that few are, the bitmap has room for a bounded number of chunks, and the most
frequent ones come first; the others are encoded wherever they stand.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhop.llm.hashing import chunk_ends
from tallyhop.llm.tokens import encode_words, tokenizer
from tallyhop.settings import materialized

TOKENIZER_FILE = "word_bpe_49k.json"
CHUNK_BITS = 10
CHUNK_LEAST, CHUNK_MOST = 256, 8192
FILTER_BITS = 26
# At most one slot in eight is taken.
MOST_SHARED = 1 << (FILTER_BITS - 3)

_SPACE = re.compile(r"[ \n\t]")
_PART = "head: string, ids: binary, tail: string"
_DIGEST = "n_tokens long, ids_sha256 string, decoded_sha256 string"


def chunks(text: str) -> list[tuple[bytes, str]]:
    """The text's content-defined chunks, each with its 128-bit digest."""
    data, start, found = text.encode("utf-8", "surrogatepass"), 0, []
    for end in chunk_ends(data, CHUNK_BITS, CHUNK_LEAST, CHUNK_MOST):
        while end < len(data) and data[end] & 0xC0 == 0x80:  # not inside a character
            end += 1
        if end > start or not data:
            part = data[start:end]
            found.append((hashlib.blake2b(part, digest_size=16).digest(), part.decode("utf-8", "surrogatepass")))
            start = end
    return found


def encode_part(path: str, text: str) -> tuple[str, bytes | None, str | None]:
    """A part's first word fragment, the ids of what lies between, and its last fragment.

    A part without white space is all one fragment.
    """
    first = _SPACE.search(text)
    if not first:
        return text, None, None
    last = max(text.rfind(c) for c in " \n\t")
    return text[: first.start()], np.array(encode_words(path, text[first.start() : last]), np.uint32).tobytes(), text[last:]


def join_parts(path: str, parts: list[tuple[str, bytes | None, str | None]]) -> list[int]:
    """The ids of the whole text, with the words at the joins encoded anew."""
    ids, fragment = [], ""
    for head, inner, tail in parts:
        fragment += head
        if inner is not None:
            ids += encode_words(path, fragment)
            ids += np.frombuffer(inner, np.uint32).tolist()
            fragment = tail
    return ids + encode_words(path, fragment)


def digest(path: str, ids: list[int]) -> tuple[int, str, str]:
    """Number of ids, SHA-256 of their decimal text, SHA-256 of the decoded text."""
    decoded = tokenizer(path).decode(ids, skip_special_tokens=False)
    return (len(ids), hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest(),
            hashlib.sha256(decoded.encode("utf-8", "surrogatepass")).hexdigest())


def _slot(key: bytes) -> int:
    return int.from_bytes(key[:8], "little") >> (64 - FILTER_BITS)


def _is_set(bitmap: np.ndarray, key: bytes) -> bool:
    slot = _slot(key)
    return bool(bitmap[slot >> 3] >> (slot & 7) & 1)


def _shared_bitmap(texts: DataFrame) -> np.ndarray:
    """One bit for each slot that holds a frequent chunk: 8 MB, whatever the input.

    Chunks are taken by the power of two that their number of places reaches,
    the highest first, as long as all of one power have room.
    """

    def keys(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield batch.map(lambda text: [key for key, _ in chunks(text)])

    def slots(keys: pd.Series) -> pd.Series:
        return keys.map(_slot)

    found = texts.select(F.explode(F.pandas_udf(keys, "array<binary>")("text")).alias("key"))
    shared = materialized(found.groupBy("key").count().where("count > 1").select(
        F.pandas_udf(slots, "long")("key").alias("slot"), F.floor(F.log2("count")).alias("power")))
    room, least = MOST_SHARED, 64
    for power, n_chunks in shared.groupBy("power").count().orderBy(F.desc("power")).collect():
        room -= n_chunks
        if room < 0:
            break
        least = power
    filled = shared.where(F.col("power") >= least).groupBy(F.shiftright("slot", 15).alias("page")).agg(
        F.bitmap_construct_agg(F.col("slot").bitwiseAND(32767)).alias("bits"))
    bitmap = np.zeros((1 << FILTER_BITS) // 8, dtype=np.uint8)
    for row in filled.toLocalIterator():
        bitmap[row["page"] * 4096 : (row["page"] + 1) * 4096] = np.frombuffer(row["bits"], np.uint8)
    return bitmap


def encode_documents(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Encode and decode every text; returns doc_id, n_tokens, ids_sha256, decoded_sha256.

    The ids are those of the tokenizers library for the whole text, without
    special tokens added; ``ids_sha256`` is taken of their decimal text joined
    by spaces, ``decoded_sha256`` of the decoded text. A null text counts as
    empty. Every row gives one row, repeated or not; other columns are ignored.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    shared = docs.sparkSession.sparkContext.broadcast(_shared_bitmap(texts))

    def shared_chunks(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            seen: set[bytes] = set()
            rows = []
            for text in batch:
                new = {key: part for key, part in chunks(text) if key not in seen and _is_set(shared.value, key)}
                seen |= new.keys()
                rows.append([{"key": key, "text": part} for key, part in new.items()])
            yield pd.Series(rows)

    def encode_chunk(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame([encode_part(tokenizer_path, text) for text in batch], columns=["head", "ids", "tail"])

    encoded_once = (
        texts.select(F.explode(F.pandas_udf(shared_chunks, "array<struct<key: binary, text: string>>")("text")).alias("c"))
        .select("c.*").dropDuplicates(["key"])
        .select("key", F.pandas_udf(encode_chunk, _PART)("text").alias("part"))
    )

    def encode_own(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        """A digest if nothing of the text is shared, else its parts: ids, or the key of a shared chunk."""
        for batch in batches:
            rows = []
            for text in batch:
                runs: list[tuple[bytes | None, str]] = []
                for key, part in chunks(text):
                    if _is_set(shared.value, key):
                        runs.append((key, ""))
                    elif runs and runs[-1][0] is None:
                        runs[-1] = (None, runs[-1][1] + part)
                    else:
                        runs.append((None, part))
                if all(key is None for key, _ in runs):
                    rows.append((*digest(tokenizer_path, encode_words(tokenizer_path, text)), None))
                    continue
                parts = []
                for key, part in runs:
                    head, ids, tail = encode_part(tokenizer_path, part) if key is None else (None, None, None)
                    parts.append({"key": key, "head": head, "ids": ids, "tail": tail})
                rows.append((None, None, None, parts))
            out = pd.DataFrame(rows, columns=["n_tokens", "ids_sha256", "decoded_sha256", "parts"])
            yield out.astype({"n_tokens": "Int64"})

    def join_all(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [
                digest(tokenizer_path, join_parts(tokenizer_path, [(p["head"], p["ids"], p["tail"]) for p in parts]))
                for parts in batch
            ]
            yield pd.DataFrame(rows, columns=["n_tokens", "ids_sha256", "decoded_sha256"])

    own = materialized(texts.select(
        F.monotonically_increasing_id().alias("row_id"), "doc_id",
        F.pandas_udf(encode_own, f"{_DIGEST}, parts array<struct<key: binary, {_PART}>>")("text").alias("own"),
    ).select("row_id", "doc_id", "own.*"))
    parts = own.where("parts is not null").select(
        "row_id", "doc_id", F.posexplode("parts").alias("position", "part")
    ).select("row_id", "doc_id", "position", "part.*")
    row = ["row_id", "doc_id", "position"]
    taken = parts.where("key is not null").select(*row, "key").join(encoded_once, "key").select(*row, "part.*")
    joined = (
        taken.union(parts.where("key is null").select(*row, "head", "ids", "tail"))
        .groupBy("row_id", "doc_id")
        .agg(F.sort_array(F.collect_list(F.struct("position", "head", "ids", "tail"))).alias("parts"))
        .select("doc_id", F.pandas_udf(join_all, _DIGEST)("parts").alias("all")).select("doc_id", "all.*")
    )
    return own.where("parts is null").select("doc_id", "n_tokens", "ids_sha256", "decoded_sha256").union(joined)


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents encoded with the word-level BPE file in the folder that TOKENIZER_DIR names."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return encode_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))
