"""JSON codecs of the transaction and alert topics, evaluated inside the JVM.

Decoding uses ``try_parse_json`` (a VARIANT) so that the JSON type of every
field is known exactly: a quoted "17" is a string, ``17.0`` is not an integer,
``true`` is not a number. Numbers are read from the variant's exact decimal
text and cast to DOUBLE, which gives the nearest double. The parser stops at the
end of the first value; a payload is therefore parsed as the first element of
an array with a mark behind it, which only one whole object leaves in place.
Bare ``NaN`` and ``Infinity`` tokens are not JSON; a message that fails to parse
is parsed again with those tokens replaced by a marker, so that it can be
rejected as non-finite rather than as broken JSON.

Decoding runs as a few stacked projections (parse, type the fields, judge them) so
that each parsed value is computed once per message. The fields leave the parsed
message together, in one pass over it; the message itself is never copied.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardsentry.functions.timefmt import parse_wire_time, settle
from cardsentry.schema import ALERT_WIRE_FIELDS, TXN_WIRE_FIELDS

NON_FINITE_MARKER = "~~non-finite-number~~"

END_MARK = "~~end-of-payload~~"

# The next bare non-finite token. Whole strings before it are passed over, so that their content stays;
# outside strings, JSON has no capital N or I.
_STRING = r'"[^"\\]*+(?:\\.[^"\\]*+)*+"'
_BARE_TOKEN = rf'\G((?:[^"NI+\-]++|{_STRING}|[+\-](?!Infinity))*+)[+\-]?(?:NaN|Infinity)(?=[ \t\r\n]*[,}}\]])'

INTEGER_FIELDS = ("card_id", "user_id")
NUMBER_FIELDS = ("latitude", "longitude", "value", "limit")
TEXT_FIELDS = ("anomaly", "timestamp")


def _parsed_objects(df: DataFrame, names: tuple[str, ...], payload: str) -> DataFrame:
    """Add ``_obj``: a struct of the fields ``names`` as VARIANTs, NULL when the payload is not one JSON object.

    Of a key that an object repeats, the last value counts; the session is set to allow it.
    """
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    text = F.concat(F.lit("["), F.col(payload).cast("string"), F.lit(f',"{END_MARK}"]'))
    first = df.withColumn("_p1", F.try_parse_json(text))
    retry = F.when(
        F.col("_p1").isNull(),
        F.try_parse_json(F.regexp_replace(text, _BARE_TOKEN, f'$1"{NON_FINITE_MARKER}"')),
    )
    parsed = first.withColumn("_p2", F.coalesce(F.col("_p1"), retry)).drop("_p1")
    fields = f"struct<{', '.join(f'`{n}`: variant' for n in names)}>"
    is_whole = F.try_variant_get("_p2", "$[1]", "string") == END_MARK
    return parsed.withColumn("_obj", F.when(is_whole, F.try_variant_get("_p2", "$[0]", fields))).drop("_p2")


def _typed_fields(df: DataFrame, names: tuple[str, ...]) -> DataFrame:
    """For each field add ``_t_<f>`` (its JSON type, NULL when absent) and ``_s_<f>`` (its text)."""
    typed = df.select(
        "*",
        *[F.schema_of_variant(f"_obj.{n}").alias(f"_t_{n}") for n in names],
        *[F.variant_get(f"_obj.{n}", "$", "string").alias(f"_s_{n}") for n in names],
    )
    return typed.withColumn("_is_obj_null", F.col("_obj").isNull()).drop("_obj")


def _is_number(name: str) -> Column:
    t = F.col(f"_t_{name}")
    return t.isin("BIGINT", "DOUBLE", "FLOAT") | t.startswith("DECIMAL")


def _is_marker(name: str) -> Column:
    return (F.col(f"_t_{name}") == "STRING") & (F.col(f"_s_{name}") == NON_FINITE_MARKER)


def _is_missing(name: str) -> Column:
    """Absent or JSON null; any other value has a text."""
    return F.col(f"_s_{name}").isNull()


def _values(df: DataFrame, names: tuple[str, ...]) -> DataFrame:
    """Replace the typed text of each field by its value, NULL when of another JSON type."""
    cols = []
    for n in names:
        s = F.col(f"_s_{n}")
        if n in INTEGER_FIELDS:
            v = F.when(F.col(f"_t_{n}") == "BIGINT", s.cast("bigint"))
        elif n in NUMBER_FIELDS:
            v = F.when(_is_number(n), s.cast("double"))
        else:
            v = F.when(F.col(f"_t_{n}") == "STRING", s)
        cols.append(v.alias(n))
    return df.select("*", *cols)


def _finite(c: Column) -> Column:
    return ~F.isnan(c) & (F.abs(c) != F.lit(float("inf")))


def decode_transactions(feed: DataFrame, payload: str = "payload") -> DataFrame:
    """Add the decoded transaction fields, ``event_time`` and ``reason`` to each message.

    ``reason`` is NULL for an accepted message, else the first that applies of
    not_json, missing_field, wrong_type, non_finite and bad_time. Field values
    are NULL where their JSON type is wrong.
    """
    typed = _typed_fields(_parsed_objects(feed, TXN_WIRE_FIELDS, payload), TXN_WIRE_FIELDS)
    valued = _values(typed, TXN_WIRE_FIELDS)
    timed = valued.withColumn("event_time", parse_wire_time(F.col("timestamp")))
    # A value is NULL exactly where its field is absent or of a wrong type.
    missing, wrong, non_finite = F.lit(False), F.lit(False), F.lit(False)
    for n in ("card_id", "user_id", "value", "limit", "timestamp"):
        missing = missing | _is_missing(n)
    for n in (*INTEGER_FIELDS, "timestamp"):
        wrong = wrong | F.col(n).isNull()
    for n in NUMBER_FIELDS:
        wrong = wrong | (F.col(n).isNull() & ~(_is_missing(n) | _is_marker(n)))
        non_finite = non_finite | _is_marker(n) | (F.col(n).isNotNull() & ~_finite(F.col(n)))
    reason = (
        F.when(F.col("_is_obj_null"), F.lit("not_json"))
        .when(missing, F.lit("missing_field"))
        .when(wrong, F.lit("wrong_type"))
        .when(non_finite, F.lit("non_finite"))
        .when(F.col("event_time").isNull(), F.lit("bad_time"))
    )
    helper = [c for c in timed.columns if c.startswith("_t_") or c.startswith("_s_")] + ["_is_obj_null"]
    return settle(timed.withColumn("reason", reason).drop(*helper))


def decode_alerts(feed: DataFrame, payload: str = "payload") -> DataFrame:
    """Add the alert fields decoded leniently by name and ``event_time``; drop non-objects.

    A field that is absent, JSON null or of another JSON type decodes to NULL.
    """
    typed = _typed_fields(_parsed_objects(feed, ALERT_WIRE_FIELDS, payload).where(F.col("_obj").isNotNull()), ALERT_WIRE_FIELDS)
    valued = _values(typed, ALERT_WIRE_FIELDS)
    helper = [c for c in valued.columns if c.startswith("_t_") or c.startswith("_s_")] + ["_is_obj_null"]
    return settle(valued.withColumn("event_time", parse_wire_time(F.col("timestamp"))).drop(*helper))


def encode_object(fields: tuple[str, ...]) -> Column:
    """One JSON object of ``fields`` in that order, NULL values written as JSON null."""
    return F.to_json(F.struct(*[F.col(f) for f in fields]), {"ignoreNullFields": "false"})
