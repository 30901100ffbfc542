"""Secrets in documents: long mixed strings and named values, judged by a random forest.

Every string of at least 16 letters, digits and signs that holds a digit is a
candidate, wherever it stands in a word, and so is every string in the format of
a provider's key and every value, however short, that is assigned to a secret's
name. Most candidates are harmless (card numbers, checksums, file names), so a
random forest removes the false positives by the candidate's length, its changes
between kinds of characters, the share of it that dictionary words cover, the
document's path and the neighbouring words.

The forest learns from labelled findings. By default these are made up
(``tallyhop.llm.made_up_findings``), so their labels are known and do not follow
from what the forest sees; findings labelled by hand can be used instead. The
dictionary is the documents' own: words that stand in many places. Only built-in
expressions and Spark's own forest touch the rows.
"""

from __future__ import annotations

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhop.llm.keys import carried, with_text
from tallyhop.llm.made_up_findings import made_up_findings
from tallyhop.settings import materialized

MIN_LENGTH = 16
DICTIONARY_PLACES = 20
CLASS_SAMPLE_ROWS = 10_000
REDACTED = "[secret]"

# Formats that providers give their keys.
_KEYS = (r"(?:(?:AKIA|ASIA)[A-Z0-9]{16}|gh[pousr]_[A-Za-z0-9]{36}|xox[abprs]-[A-Za-z0-9-]{10,}"
         r"|[sr]k_live_[A-Za-z0-9]{16,})")
KEY_FORMATS = f"^{_KEYS}$"
SECRET_NAMES = r"(?i:passw(?:or)?d|passphrase|secret|token|credential|api_?-?key|access_?-?key|private_?-?key|bearer)"
# Words that stand before checksums, numbers of things and other long strings that are no secrets.
HARMLESS_NAMES = (r"(?i)\b(commit|revision|sha-?\d*|md5|checksum|digest|hash|etag|uuid|guid|id|order|invoice|card|account|iban|isbn|"
                  r"phone|fax|serial|version|file|path|see|trace|request|build|image)\b")
TEST_PATHS = r"(?i)(test|example|sample|fixture|mock|docs?/)"

_RUN = r"A-Za-z0-9+/_\-"
_KEY = rf"(?<![A-Za-z0-9]){_KEYS}(?![A-Za-z0-9])"
# A secret's name with its sign and opening quote, as in password=, "token": " and PASSWORD: '.
_NAME = (rf"{SECRET_NAMES}\\?[\"'`]?[ \t]{{0,8}}[=:]{{1,2}}>?[ \t]{{0,8}}(?:\\?[\"'`])?")
# Its value: a key, all up to the closing quote, or all up to a space, a bracket, the next parameter or the sentence's end.
_VALUE = (rf"(?:{_KEY}|(?<=\")[^\"\r\n]+?(?=\\?\")|(?<=')[^'\r\n]+?(?=\\?')|(?<=`)[^`\r\n]+?(?=`)"
          r"|(?:[^\s\"'`,;&.<>(){}\[\]\\]|&(?![\w.\-]+=)|\.(?!\.*(?:\s|$)))++)")
# A whole run, unless it ends in a secret's name, whose value follows; = is padding only at the end.
_LONG = rf"(?<![{_RUN}])[{_RUN}]{{{MIN_LENGTH},}}+(?<!{SECRET_NAMES})(?:={{1,2}}(?![{_RUN}=\"'`]))?"
_CANDIDATE = f"{_NAME}{_VALUE}|{_KEY}|{_LONG}"
# What a long run consists of: keys and the parts between them.
_PARTS = rf"{_KEY}|(?:(?!{_KEY})[{_RUN}=])+"
# A character of private use, which texts do not have, parts matches from the text between them.
_MARK = "\ue0f2"
CONTEXT_LENGTH = 120

FEATURES = ["length", "transitions", "digits", "capitals", "hexadecimal", "dictionary_share", "test_path", "named", "assigned",
            "harmless_name"]


def _pieces() -> Column:
    """The text cut at its matches: they have the odd places, the text between them the even ones."""
    return F.split(F.regexp_replace(F.translate("text", _MARK, ""), _CANDIDATE, f"{_MARK}$0{_MARK}"), _MARK)


def _name(match: Column) -> Column:
    """The part of a match before its value: empty if no secret's name stands there."""
    return F.regexp_extract(match, f"^{_NAME}", 0)


def candidates(docs: DataFrame) -> DataFrame:
    """Possible secrets: doc_id, place (the number among the document's matches, from 0), value and all features but the dictionary's."""
    path = F.col("source").cast("string") if "source" in docs.columns else F.lit("")
    cut = docs.select("doc_id", path.alias("path"), _pieces().alias("pieces")).where(F.size("pieces") > 1)
    matches = F.transform(F.sequence(F.lit(0), F.shiftright(F.size("pieces"), 1) - 1), lambda n: F.struct(
        n.alias("place"), F.get("pieces", 2 * n + 1).alias("match"),
        F.right(F.concat(F.coalesce(F.get("pieces", 2 * n - 1), F.lit("")), F.get("pieces", 2 * n)), F.lit(CONTEXT_LENGTH)).alias("before")))
    named = cut.select("doc_id", "path", F.inline(matches)).withColumn("name", _name(F.col("match")))
    value = F.expr("substring(match, length(name) + 1)")
    parts = F.when((F.col("name") == "") & value.rlike(_KEY), F.regexp_extract_all(value, F.lit(_PARTS), F.lit(0))).otherwise(F.array(value))
    is_key = F.col("value").rlike(KEY_FORMATS)
    found = named.withColumn("value", F.explode(parts)).where(
        (F.col("value") != "") & ((F.col("name") != "") | is_key | (F.col("value").rlike("[0-9]") & (F.length("value") >= MIN_LENGTH))))
    context = F.concat(F.regexp_extract("before", r"(?:\S+\s+){0,2}\S*$", 0), "name")
    kinds = F.regexp_replace(F.regexp_replace(F.regexp_replace("value", "[a-z]+", "a"), "[A-Z]+", "A"), "[0-9]+", "0")
    length = F.length("value")
    return found.select(
        "doc_id", "place", "value", length.cast("double").alias("length"),
        ((F.length(kinds) - 1) / length).alias("transitions"),
        (F.length(F.regexp_replace("value", "[^0-9]", "")) / length).alias("digits"),
        (F.length(F.regexp_replace("value", "[^A-Z]", "")) / length).alias("capitals"),
        F.col("value").rlike("^([0-9a-f]+|[0-9A-F]+)$").cast("double").alias("hexadecimal"),
        F.coalesce(F.col("path").rlike(TEST_PATHS), F.lit(False)).cast("double").alias("test_path"),
        context.rlike(SECRET_NAMES).cast("double").alias("named"),
        context.rlike(r"[=:]\s*[\"'`]?$").cast("double").alias("assigned"),
        context.rlike(HARMLESS_NAMES).cast("double").alias("harmless_name"),
    )


def _parts(text: str) -> Column:
    return F.explode(F.split(F.lower(text), r"[^a-z]+")).alias("part")


def dictionary(docs: DataFrame) -> DataFrame:
    """Words of at least four letters that stand in at least 20 places: part, count."""
    return docs.select(_parts("text")).where(F.length("part") >= 4).groupBy("part").count().where(
        F.col("count") >= DICTIONARY_PLACES)


def _with_dictionary(found: DataFrame, known: DataFrame) -> DataFrame:
    """Add the share of each value that dictionary words cover."""
    parts = found.select("value").distinct().select("value", _parts("value")).where(F.length("part") >= 4)
    covered = parts.join(known, "part", "left_semi").groupBy("value").agg(F.sum(F.length("part")).alias("covered"))
    return found.join(covered, "value", "left").withColumn(
        "dictionary_share", F.coalesce(F.col("covered") / F.col("length"), F.lit(0.0))).drop("covered")


def training_findings(spark: SparkSession, known: DataFrame) -> DataFrame:
    """Made-up findings with their features and ``label`` (1 for a secret, else 0).

    The commonest dictionary words, a fixed number, go into their harmless names.
    """
    common = [row["part"] for row in known.orderBy(F.col("count").desc(), "part").limit(200).collect()]
    planted = spark.createDataFrame(made_up_findings(common), "doc_id long, text string, source string, value string, label double")
    found = candidates(planted).join(planted.select("doc_id", "value", "label"), ["doc_id", "value"])
    return _with_dictionary(materialized(found), known)


def findings(docs: DataFrame, labelled: DataFrame | None = None) -> DataFrame:
    """Every candidate with its features and the forest's verdict ``is_secret``.

    ``labelled`` has the feature columns and ``label``; by default the forest
    learns from made-up findings. It is fitted on about 10,000 rows
    of each class at most, and both classes weigh the same however rare one is. With labels of
    one class only, that class is the verdict; without any, nothing is a secret.
    Null and empty texts have no candidates, repeated rows have theirs each.
    The column ``source``, if there is one, is taken as the document's path.
    """
    known = materialized(dictionary(docs))
    found = materialized(_with_dictionary(materialized(candidates(docs)), known))
    clear = materialized(training_findings(docs.sparkSession, known) if labelled is None else labelled)
    classes = {row["label"]: row["count"] for row in clear.groupBy("label").count().collect()}
    if len(classes) < 2:
        return found.withColumn("is_secret", F.lit(1.0 in classes))
    drawn = {label: min(count, CLASS_SAMPLE_ROWS) for label, count in classes.items()}
    is_secret = F.col("label") == 1
    sample = clear.where(F.rand(17) < F.when(is_secret, drawn[1.0] / classes[1.0]).otherwise(drawn[0.0] / classes[0.0])).withColumn(
        "weight", F.when(is_secret, 1 / drawn[1.0]).otherwise(1 / drawn[0.0]) * (sum(drawn.values()) / 2))
    vectors = VectorAssembler(inputCols=FEATURES, outputCol="features")
    forest = RandomForestClassifier(numTrees=40, maxDepth=8, seed=17, weightCol="weight").fit(vectors.transform(sample))
    judged = forest.transform(vectors.transform(found))
    return judged.withColumn("is_secret", F.col("prediction") == 1).drop("features", "rawPrediction", "probability", "prediction")


def redact(docs: DataFrame) -> DataFrame:
    """``docs`` with every secret in their texts replaced by ``[secret]``."""
    keyed = carried(docs)
    path = [F.col("row.source").alias("source")] if "source" in docs.columns else []
    secrets = findings(keyed.select(F.col("doc_key").alias("doc_id"), "text", *path)).where("is_secret").groupBy(
        F.col("doc_id").alias("doc_key")).agg(F.sort_array(F.collect_set("value"), asc=False).alias("secrets"))

    def hidden(piece: Column, at: Column) -> Column:
        value = F.substring(piece, F.length(_name(piece)) + 1, F.length(piece))
        is_secret = (at % 2 == 1) & F.array_contains("secrets", value)
        return F.when(is_secret, F.concat(_name(piece), F.lit(REDACTED))).otherwise(piece)

    # Short secrets can be usual words elsewhere, so they are replaced only where a name assigns them.
    named = F.array_join(F.transform(_pieces(), hidden), "")
    redacted = F.aggregate(F.filter("secrets", lambda secret: F.length(secret) >= MIN_LENGTH), named,
                           lambda text, secret: F.replace(text, secret, F.lit(REDACTED)))
    return keyed.join(secrets, "doc_key", "left").select(
        with_text(F.when(F.col("secrets").isNull(), F.col("text")).otherwise(redacted))).select("row.*")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """All candidates in all documents with the verdict; values are given as SHA-256 only."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return findings(docs).withColumn("value", F.sha2("value", 256)).withColumnRenamed("value", "value_sha256")


def redact_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """``docs`` without their secrets; see ``redact``."""
    return redact(docs)
