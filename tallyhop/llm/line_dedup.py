"""Near-duplicate lines across documents by a deletion-neighbourhood join.

Two lines are copies if they are equal or, from eight words on, differ by one
word put in, left out or changed. Equal lines share a hash of their words. Of
two lines one word apart, each has a variant, itself or with one word left out,
that equals a variant of the other; equal variants are joined on their hashes
and confirmed on their words, and of all copies the earliest line stays.

A long line has as many variants as words, so only lines that can have a copy
emit them: one changed word leaves the first or the last words of a line as
they are, and a line both of whose ends are its own has no copy. Only built-in
expressions are used. Groups are reduced to their earliest line and never
gathered or paired.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhop.llm.keys import carried, with_text
from tallyhop.settings import materialized

# Shorter lines have exact copies only: with so few words, a changed one makes another sentence.
MIN_NEAR_WORDS = 8

_SPACES = r"[\x20\x09-\x0D]+"


def _words(line: Column) -> Column:
    return F.array_remove(F.split(line, _SPACES), "")


def _ends(words: str) -> Column:
    """Hashes of a line's first and last words, at lengths that lines one word longer or shorter have too.

    The length is the largest power of two up to half the line; a line whose
    length is itself a power of two has the next smaller one as well.
    """
    size, largest = F.size(words), F.expr(f"shiftleft(1, length(bin(size({words}))) - 1)")

    def ends(length: Column) -> list[Column]:
        return [F.xxhash64(F.lit(side), length, F.slice(words, start, length))
                for side, start in enumerate((F.lit(1), size - length + 1))]

    shorter = [F.when(size == largest, end) for end in ends(F.shiftright(largest, 2))]
    return F.array_compact(F.array(*ends(F.shiftright(largest, 1)), *shorter))


def _shared(rows: DataFrame, key: str) -> DataFrame:
    """Keys that two different lines have."""
    return rows.groupBy(key).agg(F.min("line_hash").alias("low"), F.max("line_hash").alias("high")).where(
        "low <> high").select(key)


def _near_copies(docs: DataFrame, lines: DataFrame, first: DataFrame) -> DataFrame:
    """line_hash of the lines with an earlier line one word apart, and the earliest such line."""
    ends = lines.select("line_hash", F.explode("ends").alias("end"))
    likely = ends.join(_shared(ends, "end"), "end", "left_semi").select("line_hash").distinct()
    wanted = first.join(likely, "line_hash").groupBy("earliest.doc_id").agg(
        F.collect_list(F.struct("line_hash", "earliest")).alias("wanted"))
    candidates = materialized(
        docs.join(wanted, "doc_id").select(F.split("text", "\n").alias("lines"), F.explode("wanted").alias("w"))
        .select("w.*", _words(F.get("lines", F.col("w.earliest.line"))).alias("words"))
        .dropDuplicates(["line_hash"])
    )

    hashes = candidates.select("line_hash", F.transform("words", lambda w: F.xxhash64(w)).alias("hashes"))
    whole = F.aggregate("hashes", F.lit(0).cast("long"), lambda total, h: total.bitwiseXOR(h))
    variants = (
        hashes.withColumn("whole", whole)
        .select("line_hash", F.size("hashes").alias("size"), F.posexplode(F.concat(
            F.array("whole"), F.transform("hashes", lambda h: F.col("whole").bitwiseXOR(h)))).alias("left_out", "rest"))
        .select("line_hash", "left_out", F.xxhash64("rest", F.col("size") - (F.col("left_out") > 0).cast("int")).alias("variant"))
    )
    equal = variants.join(_shared(variants, "variant"), "variant", "left_semi").join(candidates, "line_hash")
    # The words themselves decide: with the same word left out, or with none left out of one line.
    spelled = materialized(equal.select("line_hash", "earliest", "left_out", F.when(
        F.col("left_out") == 0, F.array_join("words", " ")
    ).otherwise(F.array_join(F.concat(
        F.slice("words", F.lit(1), F.greatest(F.col("left_out") - 1, F.lit(0))),
        F.slice("words", F.col("left_out") + 1, F.size("words"))), " ")).alias("variant")))
    changed = spelled.where("left_out > 0").groupBy("variant", "left_out").agg(F.min("earliest").alias("changed"))
    longer = spelled.groupBy("variant").agg(
        F.min(F.when(F.col("left_out") == 0, F.col("earliest"))).alias("shorter"),
        F.min(F.when(F.col("left_out") > 0, F.col("earliest"))).alias("longer"),
    )
    other = F.when(F.col("left_out") == 0, F.col("longer")).otherwise(F.least("changed", "shorter"))
    return (
        spelled.join(changed, ["variant", "left_out"], "left").join(longer, "variant")
        .withColumn("other", other).where("other < earliest")
        .groupBy("line_hash").agg(F.min("other").alias("copy_of"))
    )


def repeated_lines(docs: DataFrame) -> DataFrame:
    """Every line that repeats an earlier one: doc_id, line (from 0), copy_of (doc_id, line).

    Lines are parted by line feeds, words by ASCII white space; lines without
    words are never repeated, and those of fewer than 8 only by equal ones. Earlier means a smaller doc_id, then a
    smaller line number. ``copy_of`` is the earliest line that is equal or one
    word apart; it can itself be a copy of a line still earlier. Rows that
    repeat a doc_id should be copies and count as one document; lines of rows
    without doc_id are not returned. Null and empty texts have no lines.
    """
    lines = materialized(
        docs.where("doc_id is not null").select("doc_id", F.posexplode(F.split("text", "\n")).alias("line", "text"))
        .select("doc_id", "line", _words(F.col("text")).alias("words")).where(F.size("words") > 0)
        .select("doc_id", "line", F.xxhash64("words").alias("line_hash"),
                F.when(F.size("words") >= MIN_NEAR_WORDS, _ends("words")).alias("ends"))
    )
    first = lines.groupBy("line_hash").agg(
        F.min(F.struct("doc_id", "line")).alias("earliest"), F.count(F.lit(1)).alias("copies"))
    near = _near_copies(docs, lines, first)
    repeated = first.join(near, "line_hash", "left").where("copies > 1 or copy_of is not null")
    place = F.struct("doc_id", "line")
    return (
        lines.join(repeated, "line_hash").where((place != F.col("earliest")) | F.col("copy_of").isNotNull())
        .select("doc_id", "line", F.coalesce("copy_of", "earliest").alias("copy_of"))
    )


def _repeated_by_document(docs: DataFrame) -> DataFrame:
    return repeated_lines(docs).groupBy("doc_id").agg(F.sort_array(F.collect_set("line")).alias("repeated_lines"))


def _passages(lines: str, repeated: str) -> Column:
    """Per line whether it belongs to a repeated passage.

    Each line becomes a letter: L for a repeated one of at least 8 words, s for a
    shorter one, b without words, k for those that stay anyway. A run of s and b
    between two L then belongs to their passage.
    """
    def letter(line: Column, at: Column) -> Column:
        n_words = F.size(_words(line))
        return (F.when(F.array_contains(repeated, at), F.when(n_words >= MIN_NEAR_WORDS, "L").when(n_words > 1, "s").otherwise("k"))
                .when(n_words == 0, "b").otherwise("k"))

    letters = F.array_join(F.transform(lines, letter), "")
    joined = F.regexp_replace(letters, r"(?:(?<=L)|\G(?!^))(b*+)s(?=[sb]*+L)", "$1L")
    return F.transform(F.split(joined, ""), lambda found: found == "L")


def without_repeated_lines(docs: DataFrame) -> DataFrame:
    """``docs`` without the passages that repeat earlier lines.

    A repeated line of at least 8 words goes. Shorter ones are often no copies:
    every function ends with a bracket, and verses share their refrain. They go
    only between two such lines, and single words and signs never do. A
    document that loses its last word this way stands elsewhere in full and
    is left out; documents that had no words before stay as they are. Rows
    without doc_id are compared like all others, and come after them.
    """
    keyed = carried(docs)
    marked = keyed.join(
        _repeated_by_document(keyed.select(F.col("doc_key").alias("doc_id"), "text")).withColumnRenamed("doc_id", "doc_key"),
        "doc_key", "left")
    split = marked.withColumn("lines", F.when(F.col("repeated_lines").isNotNull(), F.split("text", "\n")))
    # Zipped, so that the passages are worked out once for a document and not once for each of its lines.
    judged = F.arrays_zip(F.col("lines").alias("line"), _passages("lines", "repeated_lines").alias("gone"))
    kept = F.array_join(F.transform(F.filter(judged, lambda one: one["line"].isNotNull() & ~one["gone"]), lambda one: one["line"]), "\n")
    return (
        split.withColumn("text", F.when(F.col("lines").isNull(), F.col("text")).otherwise(kept))
        .where(F.col("lines").isNull() | F.col("text").rlike(r"[^\x20\x09-\x0D]"))
        .select(with_text(F.col("text"))).select("row.*")
    )


def document_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its number of lines and the numbers of those that repeat earlier ones."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    counted = docs.select("doc_id", F.coalesce(F.size(F.split("text", "\n")), F.lit(0)).alias("n_lines"))
    return counted.join(_repeated_by_document(docs), "doc_id", "left").withColumn(
        "repeated_lines", F.coalesce("repeated_lines", F.array().cast("array<int>")))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """``docs`` without their repeated lines; see ``without_repeated_lines``."""
    return without_repeated_lines(docs)
