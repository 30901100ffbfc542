"""Decode landed records into typed requests, and the rejected side.

``decode_records`` does all of the per-record work in one pass of built-in
expressions: unwrap the JSON envelope(s), read the four payload members as
text, parse event time, action and user id, and name the first reason a
record fails. The result passes a ``Generate`` barrier so that filters on the
parsed columns are not copied below it (which would parse every body twice).

Landing copies are removed after decoding, on the narrow typed rows: a copy
decodes to the same row, and shuffling typed rows is far cheaper than
shuffling raw bodies. Because copies are identical in every column, a hash
``distinct`` over the projected row removes them; ``dropDuplicates`` would
plan a sort-based aggregate for its string ``first()`` buffers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tallyhop.functions import parsing as P

# Rejection reasons, in the order they are tested.
NULL_VALUE = "null_value"
BAD_ENVELOPE = "bad_envelope"
BAD_INNER_ENVELOPE = "bad_inner_envelope"
BAD_PAYLOAD = "bad_payload"
BAD_TIME = "bad_time"
BAD_ACTION = "bad_action"
BAD_USER_ID = "bad_user_id"

UNWRAP_REASONS = (NULL_VALUE, BAD_ENVELOPE, BAD_INNER_ENVELOPE, BAD_PAYLOAD)

REQUEST_COLUMNS = [
    "kafka_partition",
    "kafka_offset",
    "user_id",
    "action",
    "exchange_pattern",
    "event_time",
    "event_time_ms",
]

PAYLOAD_TEXT_COLUMNS = ["time", "request_url", "user_id_text", "exchange_pattern"]

# Reference SQL (DuckDB dialect, tables as views under their names) for the
# text-level decoding jobs; tests compare the DataFrame jobs with them.
_LEVEL_SQL = """
level{n} AS (
  SELECT kafka_partition, kafka_offset,
         CASE json_type(envelope, '$.jsonContent')
              WHEN 'VARCHAR' THEN json_extract_string(envelope, '$.jsonContent')
              WHEN 'OBJECT' THEN json_extract(envelope, '$.jsonContent')::VARCHAR
         END AS content
  FROM {source}
  WHERE envelope IS NOT NULL
),
object{n} AS (
  SELECT kafka_partition, kafka_offset, content AS envelope FROM level{n}
  WHERE content IS NOT NULL AND json_valid(content) AND json_type(content) = 'OBJECT'
),"""


def _payload_texts_sql(table: str, depth: int) -> str:
    """CTEs ending in ``texts``: the payload members of each distinct record."""
    levels = "".join(
        _LEVEL_SQL.format(n=n, source="envelopes" if n == 1 else f"object{n - 1}") for n in range(1, depth + 1)
    )
    return f"""
WITH records AS (
  SELECT DISTINCT topic, kafka_partition, kafka_offset, value FROM {table}
),
envelopes AS (
  SELECT kafka_partition, kafka_offset,
         CASE WHEN json_valid(value) AND json_type(value) = 'OBJECT' THEN value END AS envelope
  FROM records
),{levels}
texts AS (
  SELECT kafka_partition, kafka_offset,
         json_extract_string(envelope, '$.time') AS time,
         json_extract_string(envelope, '$.requestUrl') AS request_url,
         json_extract_string(envelope, '$.userId') AS user_id_text,
         json_extract_string(envelope, '$.exchangePattern') AS exchange_pattern
  FROM object{depth}
)
"""


_PAYLOAD_TEXTS_SQL = _payload_texts_sql("request_log", 1)

UNWRAP_ENVELOPE_SQL = _PAYLOAD_TEXTS_SQL + "SELECT * FROM texts"

UNWRAP_DOUBLE_ENVELOPE_SQL = _payload_texts_sql("request_log_wrapped", 2) + "SELECT * FROM texts"

PARSE_EVENT_TIME_SQL = _PAYLOAD_TEXTS_SQL + r"""
, parsed AS (
  SELECT DISTINCT time AS time_text,
         CASE WHEN regexp_full_match(time, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2} [0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}')
              THEN try_strptime(time, '%Y-%m-%d %H:%M:%S') END AS wall
  FROM texts WHERE time IS NOT NULL
)
SELECT time_text, timezone('UTC', wall) AS event_time, epoch_ms(wall) AS event_time_ms FROM parsed
"""

PARSE_USER_ID_SQL = _PAYLOAD_TEXTS_SQL + r"""
SELECT DISTINCT user_id_text,
       CASE WHEN regexp_full_match(user_id_text, '\s*[+-]?[0-9]+\s*')
            THEN TRY_CAST(regexp_replace(user_id_text, '^\s+|\s+$', '', 'g') AS BIGINT) END AS user_id
FROM texts WHERE user_id_text IS NOT NULL
"""


def _first_reason(checks: list[tuple[Column, str]]) -> Column:
    expr = None
    for failed, reason in checks:
        expr = F.when(failed, F.lit(reason)) if expr is None else expr.when(failed, F.lit(reason))
    return expr


def _unwrapped(records: DataFrame, envelope_depth: int, schema: StructType) -> tuple[DataFrame, Column]:
    """Every record with its payload's text (``_content``) and members (``_pl``), and why it has none."""
    if envelope_depth not in (1, 2):
        raise ValueError("envelope_depth must be 1 or 2")
    keep = [F.col(c) for c in records.columns]

    staged = records.select(*keep, P.parse_json(F.col("value"), P.ENVELOPE_SCHEMA).alias("_env"))
    checks = [(F.col("value").isNull(), NULL_VALUE), (F.col("_env_bad"), BAD_ENVELOPE)]
    staged = staged.select(
        *keep,
        (~P.is_json_object(F.col("_env"), F.col("value"))).alias("_env_bad"),
        F.col("_env.jsonContent").alias("_content"),
    )
    flags = ["_env_bad"]
    if envelope_depth == 2:
        staged = staged.select(
            *keep, *flags, "_content", P.parse_json(F.col("_content"), P.ENVELOPE_SCHEMA).alias("_inner")
        ).select(
            *keep,
            *flags,
            (~P.is_json_object(F.col("_inner"), F.col("_content"))).alias("_inner_bad"),
            F.col("_inner.jsonContent").alias("_content"),
        )
        flags.append("_inner_bad")
        checks.append((F.col("_inner_bad"), BAD_INNER_ENVELOPE))
    staged = staged.select(*keep, *flags, "_content", P.parse_json(F.col("_content"), schema).alias("_pl"))
    checks.append((~P.is_json_object(F.col("_pl"), F.col("_content")), BAD_PAYLOAD))
    return staged, _first_reason(checks)


def payload_texts(records: DataFrame, envelope_depth: int = 1) -> DataFrame:
    """Adds ``payload``, the JSON text inside the envelope(s), and its ``time`` as text.

    Records without a payload are left out; landing copies stay.
    """
    staged, reason = _unwrapped(records, envelope_depth, P.PAYLOAD_SCHEMA)
    found = F.struct(F.col("_content").alias("payload"), F.col("_pl.time").alias("time"))
    return staged.select(*[F.col(c) for c in records.columns], F.inline(F.when(reason.isNull(), F.array(found))))


def decode_records(
    records: DataFrame, envelope_depth: int = 1, source_zone: str = "UTC", members: dict[str, str] | None = None
) -> DataFrame:
    """Decode every record; keeps all input columns and adds the parsed ones.

    ``envelope_depth`` is 1 for ``{"jsonContent": payload}`` and 2 for an
    envelope whose jsonContent is itself an envelope. At each level the
    content may be JSON text or an inline object.

    Added columns: ``reason`` (null when well-formed), ``time``,
    ``request_url``, ``user_id_text``, ``exchange_pattern``, ``cost_ms_text`` (payload text),
    ``user_id``, ``action``, ``event_time`` and ``event_time_ms``.

    Payload times are read in ``source_zone`` (UTC by default). ``members``
    names further payload members to add as text, by the name of their column.

    Each stage is its own projection, so every JSON text and URL is parsed
    once per row (the optimizer does not merge projections that would repeat
    an expensive expression).
    """
    members = members or {}
    keep = [F.col(c) for c in records.columns]
    schema = StructType([*P.PAYLOAD_SCHEMA, *(StructField(name, StringType()) for name in members.values())])
    staged, unwrap_reason = _unwrapped(records, envelope_depth, schema)
    texts = staged.select(
        *keep,
        unwrap_reason.alias("_unwrap_reason"),
        F.col("_pl.time").alias("time"),
        F.col("_pl.requestUrl").alias("request_url"),
        F.col("_pl.userId").alias("user_id_text"),
        F.col("_pl.exchangePattern").alias("exchange_pattern"),
        F.col("_pl.costMs").alias("cost_ms_text"),
        *[F.col("_pl")[name].alias(column) for column, name in members.items()],
    )
    texts = texts.select("*", P.decoded_url_path(F.col("request_url")).alias("_path"))
    typed = texts.select(
        *keep,
        "_unwrap_reason",
        *PAYLOAD_TEXT_COLUMNS,
        "cost_ms_text",
        *members,
        P.event_time(F.col("time"), source_zone).alias("event_time"),
        P.action_of_path(F.col("_path")).alias("action"),
        P.user_id(F.col("user_id_text")).alias("user_id"),
    )
    reason = (
        F.when(F.col("_unwrap_reason").isNotNull(), F.col("_unwrap_reason"))
        .when(F.col("event_time").isNull(), F.lit(BAD_TIME))
        .when(F.col("action").isNull(), F.lit(BAD_ACTION))
        .when(F.col("user_id").isNull(), F.lit(BAD_USER_ID))
    )
    parsed = F.struct(
        reason.alias("reason"),
        *[F.col(c) for c in PAYLOAD_TEXT_COLUMNS],
        "cost_ms_text",
        *members,
        "user_id",
        "action",
        "event_time",
        F.unix_millis(F.col("event_time")).alias("event_time_ms"),
    )
    # inline(array(struct)) is a Generate: later filters stay above it
    # instead of being rewritten in terms of the parse expressions.
    return typed.select(*keep, F.inline(F.array(parsed)))


ON_ERROR = ("drop", "fail")


def well_formed(decoded: DataFrame, on_error: str = "drop") -> DataFrame:
    """Well-formed rows; ``on_error="fail"`` stops the job at the first malformed record.

    The failure check is the filter predicate itself, so it cannot be pruned
    away with unused columns.
    """
    if on_error not in ON_ERROR:
        raise ValueError(f"on_error must be one of {ON_ERROR}")
    ok = F.col("reason").isNull()
    if on_error == "fail":
        message = F.concat(
            F.lit("malformed record at partition "), F.col("kafka_partition").cast("string"),
            F.lit(" offset "), F.col("kafka_offset").cast("string"), F.lit(": "), F.col("reason"),
        )
        return decoded.where(F.when(ok, F.lit(True)).otherwise(F.raise_error(message).cast("boolean")))
    return decoded.where(ok)


def parse_requests(
    records: DataFrame, envelope_depth: int = 1, columns: list[str] | None = None, on_error: str = "drop"
) -> DataFrame:
    """Typed request rows of all well-formed records, one per distinct record.

    ``columns`` narrows the decoded columns kept (and shuffled) besides the
    record position. Malformed records are left out (see ``quarantine``),
    or stop the job with ``on_error="fail"``.
    """
    wanted = [c for c in (columns or REQUEST_COLUMNS) if c not in ("kafka_partition", "kafka_offset")]
    good = well_formed(decode_records(records, envelope_depth), on_error)
    return good.select("topic", "kafka_partition", "kafka_offset", *wanted).distinct().drop("topic")


def quarantine(records: DataFrame, envelope_depth: int = 1) -> DataFrame:
    """Every distinct record that does not decode, with the first failing reason."""
    bad = decode_records(records, envelope_depth).where(F.col("reason").isNotNull())
    return (
        bad.select("topic", "kafka_partition", "kafka_offset", "value", "reason")
        .distinct()
        .drop("topic")
    )


def filter_requests(requests: DataFrame) -> DataFrame:
    """Rows whose exchange pattern is 'request' ignoring case, without trimming."""
    return requests.where(P.is_request(F.col("exchange_pattern")))


def request_rows(records: DataFrame, columns: list[str] | None = None, envelope_depth: int = 1) -> DataFrame:
    """Distinct well-formed request rows: the input of every count.

    Returns ``kafka_partition``, ``kafka_offset`` and the decoded ``columns``
    (all typed request columns by default). Only those columns cross the
    de-duplication shuffle, and the request filter runs before it (copies
    carry the same pattern), so responses never cross the network.
    """
    wanted = [c for c in (columns or REQUEST_COLUMNS) if c not in ("kafka_partition", "kafka_offset")]
    good = well_formed(decode_records(records, envelope_depth))
    return (
        filter_requests(good)
        .select("topic", "kafka_partition", "kafka_offset", *wanted)
        .distinct()
        .drop("topic")
    )


def routed_requests(records: DataFrame) -> DataFrame:
    """Distinct request rows with the ``route`` of their URL (see ``route_of_path``).

    The route is worked out before the de-duplication shuffle: URLs carry long
    query strings.
    """
    return (
        filter_requests(well_formed(decode_records(records)))
        .select("*", P.decoded_url_path(F.col("request_url")).alias("path"))
        .select("topic", "kafka_partition", "kafka_offset", "user_id", "action", "event_time_ms",
                P.route_of_path(F.col("path")).alias("route"))
        .distinct()
    )


def decode_either_depth(records: DataFrame) -> DataFrame:
    """Every distinct record, decoded through one envelope or, if that fails, through two.

    Adds to the record's position ``user_id``, ``action``, ``exchange_pattern``,
    ``event_time_ms`` and ``envelopes`` (1 or 2, the way that succeeded). If
    neither did, ``reason`` says why and ``value`` holds the body; a body with
    two envelopes gives the reason found inside the second.
    """
    key = ["topic", "kafka_partition", "kafka_offset"]
    fields = ["reason", "user_id", "action", "exchange_pattern", "event_time_ms"]
    once = decode_records(records.select(*key, "value")).select(
        *key, F.when(F.col("reason").isNotNull(), F.col("value")).alias("value"), F.struct(*fields).alias("once"))
    twice = decode_records(once, envelope_depth=2).select(*key, "value", "once", F.struct(*fields).alias("twice"))
    first, second = F.col("once.reason").isNull(), F.col("twice.reason").isNull()
    reason = F.when(F.col("twice.reason").isin(*UNWRAP_REASONS), F.col("once.reason")).otherwise(F.col("twice.reason"))
    return twice.select(
        *key,
        *[F.when(first, F.col(f"once.{c}")).when(second, F.col(f"twice.{c}")).alias(c) for c in fields[1:]],
        F.when(first, 1).when(second, 2).alias("envelopes"),
        F.when(~first & ~second, reason).alias("reason"),
        F.when(~first & ~second, F.col("value")).alias("value"),
    ).distinct()


def unwrap_envelope(records: DataFrame, envelope_depth: int = 1) -> DataFrame:
    """Payload members as raw text for every distinct record whose envelope(s) resolve."""
    decoded = decode_records(records, envelope_depth)
    ok = F.col("reason").isNull() | ~F.col("reason").isin(*UNWRAP_REASONS)
    return (
        decoded.where(ok)
        .select("topic", "kafka_partition", "kafka_offset", *PAYLOAD_TEXT_COLUMNS)
        .distinct()
        .drop("topic")
    )
