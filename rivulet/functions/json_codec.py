"""JSON message codec.

Decoding is exact about JSON types: a text field must be a JSON string, an
integer field a JSON integer in range, and a time field a string that reads
as an ISO-8601 date-time.  A value that is not exactly one JSON object gives
null in every field.  Payloads are parsed once into a VARIANT, so the checks
stay JVM-side and vectorised.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from rivulet.functions.times import parse_iso_time

# Kinds a declared field may take, and the VARIANT scalar types each accepts.
_INTEGER_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT")
_SQL_TYPE = {"string": "string", "int": "int", "long": "bigint", "timestamp": "string"}

_STARTS_OBJECT = "^[ \\t\\n\\r]*\\{"

# A string no real payload ends with; it marks the end of the wrapped text.
_SENTINEL = "\u0001end-of-payload\u0001"
_SENTINEL_JSON = '"\\u0001end-of-payload\\u0001"'

# Reasons a payload is not usable, checked in this order.
BAD_PAYLOAD_REASONS = ("null", "empty", "encoding", "not_object", "malformed")


def payload_text(value: Column) -> Column:
    """Bytes as UTF-8 text, each invalid byte sequence replaced by U+FFFD."""
    return F.make_valid_utf8(value.cast("string"))


def parse_single_value(text: Column) -> Column:
    """A VARIANT of the JSON value in ``text``, or null unless the text is exactly one JSON value.

    The text is parsed inside an array, followed by a sentinel element: a
    JSON parser stops at the end of the first value, so trailing content or
    a second value shows up as a missing or misplaced sentinel.
    """
    wrapped = F.try_parse_json(F.concat(F.lit("["), text, F.lit("," + _SENTINEL_JSON + "]")))
    whole = (F.try_variant_get(wrapped, "$[1]", "string") == F.lit(_SENTINEL)) & F.try_variant_get(
        wrapped, "$[2]", "variant"
    ).isNull()
    return F.when(whole, F.variant_get(wrapped, "$[0]", "variant"))


def parse_object(text: Column) -> Column:
    """A VARIANT holding the JSON object in ``text``, or null if it is not exactly one object."""
    return F.when(text.rlike(_STARTS_OBJECT), parse_single_value(text))


def with_parsed_object(df, text: Column, name: str):
    """Add column ``name``: the JSON object in ``text`` as a VARIANT, null unless exactly one object.

    Each row's text is parsed once.  The column leaves through a generator
    (``explode`` of a one-element array, one row out per row in), so a
    later filter on it, or on fields read from it, is evaluated above the
    parse instead of being pushed below it with a copy of the parse.
    """
    wrapped = F.try_parse_json(F.concat(F.lit("["), text, F.lit("," + _SENTINEL_JSON + "]")))
    step = df.withColumn(_WRAPPED, wrapped)
    step = step.withColumn(name, F.when(text.rlike(_STARTS_OBJECT), _whole_value(F.col(_WRAPPED))))
    step = step.drop(_WRAPPED)
    return step.withColumn(name, F.explode(F.array(F.col(name))))


def _path(name: str) -> str:
    return "$['" + name.replace("'", "\\'") + "']"


def object_field(obj: Column, name: str) -> Column:
    """The VARIANT value of one field; SQL null when the field is missing."""
    return F.variant_get(obj, _path(name), "variant")


def string_field(obj: Column, name: str) -> Column:
    """A field's value when it is a JSON string, else null."""
    vtype = F.schema_of_variant(object_field(obj, name))
    return F.when(vtype == "STRING", F.try_variant_get(obj, _path(name), "string"))


def typed_field(obj: Column, name: str, kind: str) -> Column:
    """Read a field as ``kind`` ('string', 'int', 'long' or 'timestamp'), null when it does not fit."""
    if kind == "string":
        return string_field(obj, name)
    if kind in ("int", "long"):
        vtype = F.schema_of_variant(object_field(obj, name))
        return F.when(
            vtype.isin(*_INTEGER_TYPES), F.try_variant_get(obj, _path(name), _SQL_TYPE[kind])
        )
    if kind == "timestamp":
        return parse_iso_time(string_field(obj, name))
    raise ValueError(f"unsupported field kind: {kind}")


PARSED = "_payload"
_WRAPPED = "_wrapped"
_FIELDS = "_fields"


def _whole_value(wrapped: Column) -> Column:
    """The first element of a sentinel-wrapped parse, or null unless the text was exactly one value."""
    whole = (F.try_variant_get(wrapped, "$[1]", "string") == F.lit(_SENTINEL)) & F.try_variant_get(
        wrapped, "$[2]", "variant"
    ).isNull()
    return F.when(whole, F.variant_get(wrapped, "$[0]", "variant"))


def _reason(value: Column, text: Column, parsed: Column) -> Column:
    """Why a payload is unusable, given its bytes, its text and its parsed single value."""
    return (
        F.when(value.isNull(), F.lit("null"))
        .when(F.length(value) == 0, F.lit("empty"))
        .when(~F.is_valid_utf8(value.cast("string")), F.lit("encoding"))
        .when(parsed.isNull(), F.lit("malformed"))
        .when(~text.rlike(_STARTS_OBJECT), F.lit("not_object"))
    )


def with_parsed_payload(df, value_col: str = "value", reason: str | None = None):
    """Add the payload parsed once into a VARIANT column named :data:`PARSED`.

    The parse and the checks that read it sit in separate projections: the
    optimizer does not merge a projection into one that would repeat an
    expensive expression, so each payload is parsed once.  With ``reason``,
    a column of that name tells why the payload is unusable (see
    :data:`BAD_PAYLOAD_REASONS`), null when it is a JSON object.
    """
    value = F.col(value_col)
    text = payload_text(value)
    wrapped = F.try_parse_json(F.concat(F.lit("["), text, F.lit("," + _SENTINEL_JSON + "]")))
    single = _whole_value(F.col(_WRAPPED))
    cols = [F.when(text.rlike(_STARTS_OBJECT), single).alias(PARSED)]
    if reason:
        cols.append(_reason(value, text, single).alias(reason))
    return df.withColumn(_WRAPPED, wrapped).select("*", *cols).drop(_WRAPPED)


def decode_payload(
    df,
    fields: Sequence[tuple[str, str]],
    keep: Sequence[str] = (),
    value_col: str = "value",
    reason: str | None = None,
):
    """The declared ``fields`` of each row's JSON payload, then ``reason`` if named, then ``keep``.

    One output row per input row.  The typed fields leave through a
    generator (``explode`` of a one-element array): a later filter on a
    decoded field is evaluated on the generator's output and is not pushed
    below it, so the optimizer never copies the parse and the type checks
    into a pushed-down filter.  Each payload is parsed and typed once, in
    projections where common subexpressions are shared.
    """
    parsed = with_parsed_payload(df.select(value_col, *keep), value_col, reason)
    obj = F.col(PARSED)
    extra = [reason] if reason else []
    # Times are read as text first and parsed in the next projection, so the
    # text is extracted once rather than once per use in the time checks.
    raw = parsed.select(
        *[
            (string_field(obj, name) if kind == "timestamp" else typed_field(obj, name, kind)).alias(name)
            for name, kind in fields
        ],
        *extra,
        *keep,
    )
    typed = raw.select(
        F.struct(
            *[
                (parse_iso_time(F.col(name)) if kind == "timestamp" else F.col(name)).alias(name)
                for name, kind in fields
            ],
            *extra,
        ).alias(_FIELDS),
        *keep,
    )
    rows = typed.select(F.explode(F.array(F.col(_FIELDS))).alias(_FIELDS), *keep)
    names = [name for name, _ in fields] + extra
    return rows.select(*[F.col(_FIELDS)[name].alias(name) for name in names], *keep)


def bad_payload_reason(value: Column) -> Column:
    """Why a binary payload is not a JSON object, or null when it is one.

    A column expression for ad-hoc use; :func:`decode_payload` with
    ``reason`` gives the same value while parsing each payload only once.
    """
    text = payload_text(value)
    return _reason(value, text, parse_single_value(text))


# Time layout of encoded messages: microseconds, always UTC with a literal Z.
JSON_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'"
JSON_WRITE_OPTIONS = {"timestampFormat": JSON_TIME_FORMAT, "timeZone": "UTC"}


def encode_json(columns: Iterable[Column | str]) -> Column:
    """Compact JSON of the given columns in order; null fields are left out."""
    return F.to_json(F.struct(*columns), JSON_WRITE_OPTIONS)


def decode_json(text: Column, schema: str) -> Column:
    """Decode JSON text under a declared (possibly nested) schema, as written by :func:`encode_json`."""
    return F.from_json(text, schema, JSON_WRITE_OPTIONS)


def encode_struct_text(columns: Iterable[Column | str]) -> Column:
    """One-way text of a row: values in braces, joined by ', ', nulls as ``null``.

    This is Spark's struct-to-string cast; strings are neither quoted nor
    escaped, so the text cannot be decoded reliably.  Times are rendered in
    the session time zone, which the jobs set to UTC.
    """
    return F.struct(*columns).cast("string")
