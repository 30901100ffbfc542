"""Encode typed request rows as enveloped JSON messages and publish them."""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Characters a relative URL path cannot carry as themselves: '%' (escape),
# '?' and '#' (end the path), ':' (would read as a scheme), the characters
# URI syntax forbids, and every control or separator character.
_PATH_BREAKERS = "%?#:[]\"<>\\^`{|}"


def _needs_escape(ch: str) -> bool:
    return ch in _PATH_BREAKERS or unicodedata.category(ch) in ("Cc", "Zs", "Zl", "Zp")


def _escaped(ch: str) -> str:
    return "".join(f"%{b:02X}" for b in ch.encode("utf-8"))


# Built from the rule above over the Basic Multilingual Plane, where every
# control and separator character lies ('%' first, so later escapes are not
# escaped again).
_ESCAPES = [(chr(c), _escaped(chr(c))) for c in range(0x10000)
            if not 0xD800 <= c <= 0xDFFF and _needs_escape(chr(c))]
_ESCAPES.sort(key=lambda pair: pair[0] != "%")


def utc_text(ms: Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` of epoch milliseconds in UTC, whatever the session zone."""
    day = F.floor(ms / F.lit(86_400_000)).cast("int")
    sec = F.pmod(F.floor(ms / F.lit(1000)), F.lit(86_400)).cast("int")

    def two(x: Column) -> Column:
        return F.lpad(x.cast("string"), 2, "0")

    return F.concat(
        F.date_format(F.date_from_unix_date(day), "yyyy-MM-dd"),
        F.lit(" "),
        two(F.floor(sec / 3600)),
        F.lit(":"),
        two(F.floor(F.pmod(sec, F.lit(3600)) / 60)),
        F.lit(":"),
        two(F.pmod(sec, F.lit(60))),
    )


def encoded_action(action: Column) -> Column:
    """The action as a relative URL whose action is the same text.

    Only characters that would change the parsed action are percent-encoded
    (as UTF-8); letters, digits, '+', ';' and raw non-ASCII letters stay as
    they are.
    """
    out = action
    for ch, esc in _ESCAPES:
        out = F.replace(out, F.lit(ch), F.lit(esc))
    return out


def encode_messages(requests: DataFrame) -> DataFrame:
    """One message per row: null key and ``{"jsonContent": "<payload JSON>"}``."""
    payload = F.to_json(
        F.struct(
            utc_text(F.col("event_time_ms")).alias("time"),
            encoded_action(F.col("action")).alias("requestUrl"),
            F.col("user_id").cast("string").alias("userId"),
            F.col("exchange_pattern").alias("exchangePattern"),
        )
    )
    return requests.select(
        F.lit(None).cast("string").alias("msg_key"),
        F.to_json(F.struct(payload.alias("jsonContent"))).alias("value"),
    )


def publish(messages: DataFrame, topic: str, bootstrap_servers: str | None = None, path: str | None = None) -> None:
    """Write each message to a topic: Kafka when servers are given, else text files.

    Kafka needs the ``spark-sql-kafka`` package on the classpath; without a
    broker the same rows are written as one message per line under ``path``.
    """
    if bootstrap_servers:
        (
            messages.select(F.col("msg_key").alias("key"), "value")
            .write.format("kafka")
            .option("kafka.bootstrap.servers", bootstrap_servers)
            .option("topic", topic)
            .save()
        )
    elif path:
        messages.select("value").write.mode("errorifexists").text(path)
    else:
        raise ValueError("give bootstrap_servers or path")
