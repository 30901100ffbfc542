"""Near-duplicate documents by circulant MinHash.

A document is its set of word shingles. Two permutations give the whole
signature: the first scatters the shingles over the cells of a ring, the
second ranks the cells, and coordinate k is the lowest rank found when the
ring is shifted by k cells. Documents that agree in a band of coordinates meet
in a bucket.

Buckets can hold thousands of near copies, so their pairs are never listed.
Each bucket's most connected document is its centre, and every member is
compared with the centre only. Members that are not similar to a centre are
then compared with all documents that share the centre and are of similar
length, so that no link inside a bucket is missed. They meet in blocks of a
bounded number of documents and of shingles. Every link is confirmed on the
full shingle sets.
"""

from __future__ import annotations

import functools
import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhop.llm.components import connected_components
from tallyhop.llm.hashing import mix, window_hashes, word_hashes
from tallyhop.llm.keys import carried
from tallyhop.settings import materialized

SHINGLE_WORDS = 5
SIMILAR_PERCENT = 80
# A pair at the limit of similarity shares one of 48 bands of 6 coordinates with probability 0.9999995.
BANDS, BAND_ROWS = 48, 6
RING_BITS = 20
BLOCK_DOCUMENTS = 256
# Blocks of long texts hold fewer documents.
BLOCK_SHINGLES = 1 << 20

_SIGNED = "n_shingles long, set_high long, set_low long, bands array<long>"


def shingles(text: str, size: int) -> np.ndarray:
    """Sorted distinct hashes of the runs of ``size`` words; a shorter text is one run."""
    words = word_hashes(text.encode("utf-8", "surrogatepass").lower())
    return np.unique(window_hashes(words, min(size, len(words)))) if len(words) else words


@functools.lru_cache(maxsize=1)
def _shifted_ranks() -> np.ndarray:
    """Row c: the ranks of cell c in all shifts of the ring."""
    ranks = np.random.default_rng(13).permutation(1 << RING_BITS).astype(np.int32)
    width = BANDS * BAND_ROWS
    return np.lib.stride_tricks.sliding_window_view(np.concatenate([ranks, ranks[: width - 1]]), width)


def signature(shingle_set: np.ndarray) -> np.ndarray:
    """The circulant MinHash coordinates of a non-empty set."""
    cells = (mix(shingle_set) >> np.uint64(64 - RING_BITS)).astype(np.int64)
    ranks = _shifted_ranks()
    return np.minimum.reduce([ranks[cells[i : i + 2048]].min(axis=0) for i in range(0, len(cells), 2048)])


def band_keys(coordinates: np.ndarray) -> np.ndarray:
    keys = np.arange(BANDS, dtype=np.uint64)
    for column in coordinates.reshape(BANDS, BAND_ROWS).T:
        keys = mix(keys) + column.astype(np.uint64)
    return mix(keys).view(np.int64)


def _sign(size: int, texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
    for batch in texts:
        rows = []
        for text in batch:
            found = shingles(text, size)
            digest = hashlib.blake2b(found.tobytes(), digest_size=16).digest()
            rows.append((
                len(found), int.from_bytes(digest[:8], "big", signed=True), int.from_bytes(digest[8:], "big", signed=True),
                band_keys(signature(found)) if len(found) else np.empty(0, np.int64),
            ))
        yield pd.DataFrame(rows, columns=["n_shingles", "set_high", "set_low", "bands"])


def _similar(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    shared = len(np.intersect1d(a, b, assume_unique=True))
    return 100 * shared >= percent * (len(a) + len(b) - shared)


def _link_blocks(percent: int, apart: pd.DataFrame, members: pd.DataFrame) -> pd.DataFrame:
    """Links between the documents of two blocks, reduced to a spanning forest.

    Members similar to the centre count as the centre itself.
    """
    nodes = [*apart["node"], *members["node"].where(~members["central"], members["centre"])]
    sets = [np.frombuffer(s, np.uint64) for s in [*apart["shingles"], *members["shingles"]]]
    lengths, split = np.array(list(map(len, sets))), len(apart)
    _, columns = np.unique(np.concatenate(sets), return_inverse=True)
    rows = np.repeat(np.arange(len(sets)), lengths)
    order = np.argsort(columns, kind="stable")
    rows, columns = rows[order], columns[order]
    shared = np.zeros((split, len(members)), dtype=np.float32)
    for start in range(0, int(columns[-1]) + 1, 4096):
        low, high = np.searchsorted(columns, [start, start + 4096])
        part = np.zeros((len(sets), 4096), dtype=np.float32)
        part[rows[low:high], columns[low:high] - start] = 1
        shared += part[:split] @ part[split:].T
    union = lengths[:split, None] + lengths[None, split:] - shared
    parent = {node: node for node in nodes}

    def root(node):
        while parent[node] != node:
            parent[node] = node = parent[parent[node]]
        return node

    links = []
    for i, j in np.argwhere(100 * shared >= percent * union):
        a, b = root(nodes[i]), root(nodes[split + j])
        if a != b:
            parent[max(a, b)] = min(a, b)
            links.append((nodes[i], nodes[split + j]))
    return pd.DataFrame(links, columns=["a", "b"], dtype="int64")


def _links(docs: DataFrame, banded: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """Confirmed links (a, b) that connect all similar documents of ``banded`` (node, bands)."""
    placed = banded.select("node", F.explode("bands").alias("bucket"))
    sizes = placed.groupBy("bucket").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
    shared = materialized(placed.join(sizes, "bucket"))
    degree = shared.groupBy("node").agg(F.sum("size").alias("degree"))
    ranked = shared.join(degree, "node")
    centres = ranked.groupBy("bucket").agg(F.max(F.struct("degree", -F.col("node"))).alias("top"))
    members = materialized(
        shared.join(centres, "bucket").select((-F.col("top.col2")).alias("centre"), "node").distinct()
    )

    def to_set(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield batch.map(lambda text: shingles(text, shingle_words).tobytes())

    def confirm(a: pd.Series, b: pd.Series) -> pd.Series:
        return pd.Series([
            _similar(np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64), percent)
            for x, y in zip(a, b, strict=True)
        ], dtype=bool)

    sets = materialized(
        docs.join(degree.select(F.col("node").alias("doc_id")), "doc_id", "left_semi")
        .select(F.col("doc_id").alias("node"), F.pandas_udf(to_set, "binary")(F.coalesce("text", F.lit(""))).alias("shingles"))
        .dropDuplicates(["node"])
    )
    central = sets.select(F.col("node").alias("centre"), F.col("shingles").alias("centre_shingles"))
    compared = materialized(
        members.join(sets, "node").join(central, "centre")
        .select("centre", "node", (F.octet_length("shingles") / 8).alias("size"),
                F.pandas_udf(confirm, "boolean")("shingles", "centre_shingles").alias("central"))
    )
    star = compared.where("central and node <> centre").select(F.col("centre").alias("a"), F.col("node").alias("b"))

    # The smaller of two similar sets has at least ``percent`` per cent of the larger one's size, so similar sets lie
    # in the same class of sizes or in neighbouring ones. Classes are a little wider, for rounding.
    others = compared.where("node <> centre").withColumn("class", F.floor(F.ln("size") / math.log(101 / percent)))
    room = F.least(F.lit(BLOCK_DOCUMENTS), F.greatest(F.lit(1), F.floor(BLOCK_SHINGLES / F.max("size"))))
    classes = others.groupBy("centre", "class").agg(
        F.count(F.lit(1)).alias("members"),
        F.ceil(F.count(F.lit(1)) / room).alias("member_blocks"),
        F.ceil(F.count_if(~F.col("central")) / room).alias("apart_blocks"),
    )
    pairs = materialized(
        classes.where("apart_blocks > 0").select(
            "centre", F.col("class").alias("apart_class"), "apart_blocks",
            F.explode(F.sequence(F.col("class") - 1, F.col("class") + 1)).alias("member_class"))
        .join(classes.select("centre", F.col("class").alias("member_class"), "members", "member_blocks"), ["centre", "member_class"])
        .where("apart_class <> member_class or members > 1").drop("members")
    )
    key = ["centre", "apart_class", "member_class", "apart_block", "member_block"]

    def dealt(rows: DataFrame, own: str, other: str) -> DataFrame:
        """Each document in one block of its own class, copied to every block that it is compared with."""
        return (
            rows.withColumnRenamed("class", f"{own}_class").join(pairs, ["centre", f"{own}_class"]).join(sets, "node")
            .withColumn(f"{own}_block", F.pmod(F.xxhash64("node"), F.col(f"{own}_blocks")))
            .withColumn(f"{other}_block", F.explode(F.sequence(F.lit(0), F.col(f"{other}_blocks") - 1)))
            .select(*(F.col(name).alias(name) for name in [*key, "node", "central", "shingles"]))
        )

    rest = dealt(others.where("not central"), "apart", "member").groupBy(*key).cogroup(
        dealt(others, "member", "apart").groupBy(*key)
    ).applyInPandas(lambda x, y: _link_blocks(percent, x, y), "a long, b long")
    return star.union(rest)


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS,
                    similar_percent: int = SIMILAR_PERCENT) -> DataFrame:
    """The near-duplicate group of every document.

    Documents are linked if the Jaccard similarity of their sets of
    ``shingle_words``-word shingles (A-Z lower-cased, words parted by ASCII
    white space) is at least ``similar_percent`` per cent; groups are the
    connected components. A text with fewer words is one shingle; a null or
    empty text, or one without words, is linked with nothing. Returns doc_id,
    n_shingles, component_id (the group's smallest doc_id) and kept (true for
    that document). ``doc_id`` must identify the text: rows that repeat it
    should be copies. Rows without doc_id are never kept if a document equals
    them. Other columns are ignored.
    """
    def sign(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        return _sign(shingle_words, texts)

    signed = materialized(
        docs.select("doc_id", F.pandas_udf(sign, _SIGNED)(F.coalesce("text", F.lit(""))).alias("signed")).select("doc_id", "signed.*")
    )
    same_set = ["n_shingles", "set_high", "set_low"]
    first = signed.where("n_shingles > 0").groupBy(*same_set).agg(F.min("doc_id").alias("node"))
    banded = signed.join(first.select("node"), F.col("doc_id") == F.col("node"), "left_semi").select(
        F.col("doc_id").alias("node"), "bands"
    )
    groups = connected_components(_links(docs, banded, shingle_words, similar_percent))
    named = first.join(groups, "node", "left").select(*same_set, F.coalesce("component", "node").alias("component"))
    component = F.coalesce("component", "doc_id")
    return signed.drop("bands").join(named, same_set, "left").select(
        "doc_id", "n_shingles", component.alias("component_id"),
        F.coalesce(F.col("doc_id") == component, component.isNull()).alias("kept"),
    )


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents on two-word shingles."""
    return near_duplicates(spark.read.parquet(f"{data_dir}/documents.parquet"), shingle_words=2)


def keep_distinct(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each near-duplicate group (five-word shingles), with its own columns.

    Rows without doc_id are judged like all others; those equal in every column count as one document.
    """
    keyed = carried(docs)
    kept = near_duplicates(keyed.select(F.col("doc_key").alias("doc_id"), "text")).where("kept").select(
        F.col("doc_id").alias("doc_key")).distinct()
    return keyed.join(kept, "doc_key", "left_semi").select("row.*")
