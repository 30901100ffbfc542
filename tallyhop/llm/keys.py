"""Keys for documents, with or without an id of their own, and rows that carry columns of any name."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def document_key(docs: DataFrame) -> Column:
    """The doc_id, or for rows without one a hash of all their columns.

    Joins on it find rows without doc_id again. The hashes lie above 2**62, so
    that of equal documents the one with an id comes first.
    """
    columns = [F.col(f"`{name.replace('`', '``')}`") for name in docs.columns]
    unnamed = F.shiftrightunsigned(F.xxhash64(*columns), 2).bitwiseOR(F.lit(1 << 62))
    return F.coalesce("doc_id", unnamed)


def carried(docs: DataFrame) -> DataFrame:
    """Each document's text and ``doc_key``, with all its own columns inside ``row``.

    An operator can add columns next to these without regard to the names that
    the documents have; ``row.*`` gives the documents back.
    """
    return docs.select(F.struct("*").alias("row"), document_key(docs).alias("doc_key"), "text")


def with_text(text: Column) -> Column:
    """The column ``row`` of ``carried`` with another text."""
    return F.col("row").withField("text", text).alias("row")
