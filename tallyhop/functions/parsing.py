"""Column expressions that turn raw log text into typed request fields.

Everything here is a built-in Spark expression, so it runs inside whole-stage
codegen on the executors; no Python touches a row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StringType, StructField, StructType

CORRUPT = "_corrupt_record"
# Strict JSON: single-quoted strings and NaN/Infinity literals make a text
# malformed, as they are not JSON.
_JSON_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": CORRUPT,
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
}

# Envelope: only jsonContent is read; a string member gives its text, an
# inline object or any other JSON value gives its JSON text.
ENVELOPE_SCHEMA = StructType(
    [StructField("jsonContent", StringType()), StructField(CORRUPT, StringType())]
)

# Payload members the jobs read, all as text; unknown members are ignored.
PAYLOAD_SCHEMA = StructType(
    [
        StructField("time", StringType()),
        StructField("requestUrl", StringType()),
        StructField("userId", StringType()),
        StructField("exchangePattern", StringType()),
        StructField("costMs", StringType()),
        StructField(CORRUPT, StringType()),
    ]
)

# Producer time format: yyyy-M-d H:m:s with one or two digits per field.
EVENT_TIME_SHAPE = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2} [0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}$"
EVENT_TIME_PATTERN = "yyyy-M-d H:m:s VV"

# Signed decimal integer, white space around it allowed.
INTEGER_SHAPE = r"^\s*[+-]?[0-9]+\s*$"


# Numbers that the JSON reader would spell anew, as 12.50, 1e3 and -0.
RESPELLED_NUMBER = r"[:\[,\s](?:-0|-?[0-9]+[.eE])"
# From one number to the next, over strings and signs; a character of private use marks numbers kept as strings.
_MARK = "\ue0f1"
_NUMBER = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+\-]?[0-9]++)?"
_UP_TO_NUMBER = (r'(\G(?:[^"0-9\-]++|"[^"\\]*+(?:\\.[^"\\]*+)*+")*+)' f"({_NUMBER})" r"(?![0-9A-Za-z.+\-])")


def _values(text: Column, schema: StructType) -> Column:
    return F.from_json(F.concat(F.lit("["), text, F.lit("]")), ArrayType(schema), _JSON_OPTIONS)


def _keep_numbers(text: Column) -> Column:
    """JSON text with its numbers as marked strings, which the JSON reader leaves as they are."""
    return F.regexp_replace(text, _UP_TO_NUMBER, f'$1"{_MARK}$2{_MARK}"')


def _kept_numbers(value: Column) -> Column:
    """A member that was read from such text, with its numbers as they were written."""
    return F.when(value.contains(_MARK), F.regexp_replace(value, f'"?{_MARK}({_NUMBER}){_MARK}"?', "$1")).otherwise(value)


def parse_json(text: Column, schema: StructType) -> Column:
    """The one JSON object that ``text`` is, as ``schema``; null if it is anything else.

    All members are texts; a number is the text that it was written as. The
    JSON reader stops after a first value, so the text is read as the
    content of an array, which must then have exactly one element. Keep the
    result in a column of its own and test it with ``is_json_object``: that way
    each text is parsed once per row.
    """
    respelled = text.rlike(RESPELLED_NUMBER)
    kept = F.transform(_values(_keep_numbers(text), schema), lambda value: F.when(value.isNotNull(), F.struct(
        *(_kept_numbers(value[name]).alias(name) for name in schema.names))))
    values = F.when(respelled, kept).otherwise(_values(text, schema))
    single = F.filter(F.array(values), lambda found: F.size(found) == 1)
    return F.get(F.get(single, F.lit(0)), F.lit(0))


# A JSON string, and the character of private use that marks where one starts.
_STRING = r'"([^"\\]*+(?:\\.[^"\\]*+)*+)"'
_TEXT_MARK = "\ue0f2"


def json_string(text: Column) -> Column:
    """A text as a JSON string, in quotes."""
    listed = F.to_json(F.array(text))
    return F.substring(listed, F.lit(2), F.length(listed) - 2)


def json_members(text: Column) -> Column:
    """The top-level members of a JSON object in order, as structs of ``name`` and ``json``.

    ``json`` is the value as JSON text, with numbers as they were written. A
    name that the object repeats is listed each time. Give only texts that are
    JSON objects (see ``is_json_object``).
    """
    marked = _keep_numbers(F.regexp_replace(text, _STRING, f'"{_TEXT_MARK}$1"'))
    members = F.map_entries(F.from_json(marked, MapType(StringType(), StringType()), _JSON_OPTIONS))

    def spelled(value: Column) -> Column:
        return (
            F.when(value.isNull(), F.lit("null"))
            .when(value.startswith(_TEXT_MARK), json_string(F.substring(value, F.lit(2), F.length(value))))
            .otherwise(F.replace(_kept_numbers(value), F.lit(f'"{_TEXT_MARK}'), F.lit('"')))
        )

    return F.transform(members, lambda member: F.struct(
        F.substring(member["key"], F.lit(2), F.length(member["key"])).alias("name"), spelled(member["value"]).alias("json")))


def json_type(json: Column) -> Column:
    """'string', 'number', 'boolean', 'object', 'array' or 'null', from a value's JSON text."""
    first = F.left(json, F.lit(1))
    return (
        F.when(first == '"', "string").when(first == "{", "object").when(first == "[", "array")
        .when(first.isin("t", "f"), "boolean").when(first == "n", "null").otherwise("number")
    )


# A JSON object text starts with '{', apart from JSON white space.
OBJECT_SHAPE_START = r"^[ \t\n\r]*\{"


def is_json_object(parsed: Column, text: Column | None = None) -> Column:
    """True when a ``parse_json`` result came from a JSON object.

    Pass the parsed ``text`` too to refuse values that are no objects.
    """
    ok = parsed.isNotNull() & parsed[CORRUPT].isNull()
    if text is not None:
        ok = ok & text.rlike(OBJECT_SHAPE_START)
    return ok


def url_path(url: Column) -> Column:
    """Raw (undecoded) path of a URI reference; null on a syntax error or no path."""
    return F.try_parse_url(url, F.lit("PATH"))


def decoded_url_path(url: Column) -> Column:
    """URL path, percent-decoded as UTF-8 with '+' kept as '+'.

    Null on a URI syntax error (raw space, '{', bad escape, broken host) and
    for an opaque URI such as ``mailto:x``, which has no path.
    """
    return F.try_url_decode(F.replace(url_path(url), F.lit("+"), F.lit("%2B")))


def action_of_path(path: Column) -> Column:
    """Last non-empty '/'-segment of a decoded path.

    An empty path gives the empty string; a path of slashes only gives null.
    Pass a column (not an inline expression) so the path is computed once.
    """
    segments = F.array_remove(F.split(path, "/"), "")
    return F.when(path == "", F.lit("")).otherwise(F.try_element_at(segments, F.lit(-1)))


def route_of_path(path: Column) -> Column:
    """A decoded path with every segment of digits alone as ``{id}``; ``/`` for an empty path.

    Empty segments are dropped, so ``//orders/17/`` and ``/orders/23`` are one route.
    """
    segments = F.array_remove(F.split(path, "/"), "")
    folded = F.transform(segments, lambda s: F.when(F.translate(s, "0123456789", "") == "", "{id}").otherwise(s))
    return F.concat(F.lit("/"), F.array_join(folded, "/"))


def url_action(url: Column) -> Column:
    """Action of a request URL: the last path segment after decoding.

    Scheme, host, port, query and fragment are ignored, so the same action on
    different hosts or modules counts together. No case folding, trimming or
    Unicode normalization.
    """
    return action_of_path(decoded_url_path(url))


def event_time(text: Column, source_zone: str = "UTC") -> Column:
    """Timestamp of a ``yyyy-M-d H:m:s`` text; null for any other form.

    The text is read as wall-clock time in ``source_zone`` (UTC by default,
    or a region id such as ``Asia/Shanghai``). Impossible dates and times
    (31 June, hour 24) give null rather than a rolled-over value. The result
    does not depend on the session time zone.
    """
    parsed = F.try_to_timestamp(F.concat(text, F.lit(f" {source_zone}")), F.lit(EVENT_TIME_PATTERN))
    return F.when(text.rlike(EVENT_TIME_SHAPE), parsed)


# Other spellings of a time: 'T' before the hour, slashes in the date, a fraction of the second.
_LOOSE_TIME = r"^([0-9]{4})([-/])([0-9]{1,2})\2([0-9]{1,2})[ T]([0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2})(?:\.[0-9]+)?$"


def loose_event_time_ms(text: Column) -> Column:
    """Epoch milliseconds, in whole seconds, of a time in the producers' format or a near one.

    Besides ``yyyy-M-d H:m:s`` (UTC) this takes a ``T`` instead of the space,
    slashes instead of the hyphens, digits after the seconds, and epoch
    milliseconds of 13 digits. Null for any other text.
    """
    usual = event_time(F.regexp_replace(text, _LOOSE_TIME, "$1-$3-$4 $5"))
    epoch = F.when(text.rlike("^[0-9]{13}$"), text.try_cast("bigint"))
    return F.coalesce(F.unix_millis(usual), epoch - F.pmod(epoch, F.lit(1000)))


def integer(text: Column) -> Column:
    """64-bit integer from text like ``12``, ``+12`` or `` 12 ``; else null."""
    digits = F.regexp_replace(text, r"^\s+|\s+$", "")
    return F.when(text.rlike(INTEGER_SHAPE), digits.try_cast("bigint"))


def user_id(text: Column) -> Column:
    """The user id that a payload gives as text; null if it is no 64-bit integer."""
    return integer(text)


def is_request(pattern: Column) -> Column:
    """True when the exchange pattern is 'request' ignoring case, untrimmed."""
    return F.coalesce(F.lower(pattern) == F.lit("request"), F.lit(False))


def is_response(pattern: Column) -> Column:
    """True when the exchange pattern is 'response' ignoring case, untrimmed."""
    return F.coalesce(F.lower(pattern) == F.lit("response"), F.lit(False))
