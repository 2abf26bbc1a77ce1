"""Column expressions over raw payload bytes: decoding, validation and parsing.

All are built-in Spark expressions, so they run inside whole-stage code generation
(``from_json`` itself is interpreted, but no Python is involved).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from pyspark.sql import types as T

from pitwall.schemas import PAYLOAD_SCHEMA, TIRE_CORNERS, TIRE_SCHEMA, TIRE_SUFFIX

# Passing any option stops the optimizer from narrowing the JSON schema to the
# selected fields, which would otherwise change results on malformed payloads.
# Single-quoted text and NaN are not JSON, so the reader's leniency for them is turned off.
STRICT = {"mode": "PERMISSIVE", "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def raw_text(value="value") -> Column:
    """Payload bytes reinterpreted as a string, without any repair (may hold bad UTF-8)."""
    return _col(value).cast("string")


def decode_text(value="value") -> Column:
    """Payload bytes read as UTF-8 text; each invalid byte sequence becomes U+FFFD.

    Null stays null and empty bytes give ''.  Unlike ``decode``, this never fails.
    """
    return F.make_valid_utf8(raw_text(value))


def is_utf8(value="value") -> Column:
    """True when the payload bytes are valid UTF-8 (null for a null payload)."""
    return F.is_valid_utf8(raw_text(value))


def utf8_text(value="value") -> Column:
    """Payload text when the bytes are valid UTF-8, else null."""
    return F.when(is_utf8(value), raw_text(value))


def one_json_value(text: Column) -> Column:
    """True when ``text`` is exactly one JSON value, white space around it allowed.

    ``try_parse_json`` alone stops after the first value, so the text is parsed as
    ``[text]``, which must hold exactly one element.  That wrap can only be fooled
    by an unbalanced ``]`` in the text, so text containing ``]`` is also parsed as
    ``{"v": text}``, which such text breaks.  NaN and objects with a repeated key
    are rejected.  Null for null text.
    """
    as_array = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))
    one_value = (
        F.try_variant_get(as_array, "$[0]", "variant").isNotNull()
        & F.try_variant_get(as_array, "$[1]", "variant").isNull()
    )
    closed = F.when(F.instr(text, "]") == 0, F.lit(True)).otherwise(
        F.try_parse_json(F.concat(F.lit('{"v":'), text, F.lit("}"))).isNotNull()
    )
    return F.when(text.isNotNull(), F.coalesce(one_value & closed, F.lit(False)))


def is_valid_json(value="value") -> Column:
    """True when the payload is non-null, valid UTF-8 and exactly one JSON value of any shape.

    Empty, cut-off or non-JSON text, NaN, objects with a repeated key and text
    after a complete value are rejected.  Never null.
    """
    return F.coalesce(one_json_value(utf8_text(value)), F.lit(False))


def one_object(text: Column, schema: T.StructType) -> Column:
    """The fields of ``schema`` when ``text`` is exactly one JSON object, else null.

    The reader stops after the first complete value, so the text is parsed as
    ``[text]``, where anything after the object is an error.  Only an object followed
    by a comma or an unbalanced ``]`` could pass, so text with either after a brace must
    also be readable as the value of a key.

    The last of a repeated key counts even when its value is unusable: integer fields
    are read as variants, which hold any value, and become null unless it is an integer
    in INT range.
    """
    read = T.StructType(
        [T.StructField(f.name, T.VariantType() if f.dataType == T.IntegerType() else f.dataType) for f in schema]
    )

    def typed(row: Column) -> Column:
        fields = []
        for f in schema:
            value = row.getField(f.name)
            if f.dataType == T.IntegerType():
                value = F.when(F.schema_of_variant(value) == "BIGINT", F.try_variant_get(value, "$", "int"))
            fields.append(value.alias(f.name))
        return F.when(row.isNotNull(), F.struct(*fields))

    def parsed(text: Column) -> Column:
        found = F.from_json(F.concat(F.lit("["), text, F.lit("]")), T.ArrayType(read), STRICT)
        as_member = F.json_object_keys(F.concat(F.lit('{"v":'), text, F.lit("}")))
        alone = ~text.rlike(r"\}\s*[,\]]") | as_member.isNotNull()
        return F.when(alone, F.get(F.transform(found, typed), F.lit(0)))

    # The text is used three times; as the element of an array it is computed once.
    return F.get(F.transform(F.array(text), parsed), F.lit(0))


def is_json_object(value="value") -> Column:
    """True when the payload is UTF-8 text holding exactly one JSON object (repeated keys allowed).

    Cut-off text, arrays, scalars, text after the object and non-JSON text are not objects.
    """
    return one_object(utf8_text(value), T.StructType([T.StructField("id", T.StringType())])).isNotNull()


def reject_reason(value="value") -> Column:
    """Why a payload fails validation, the first that applies; null for a valid payload.

    'null' (no payload), 'empty' (zero bytes), 'not_utf8', 'not_json'.
    """
    v = _col(value)
    return (
        F.when(v.isNull(), F.lit("null"))
        .when(F.octet_length(v) == 0, F.lit("empty"))
        .when(~is_utf8(v), F.lit("not_utf8"))
        .when(~is_valid_json(v), F.lit("not_json"))
    )


# A payload cut off inside its tire_temps value: an object or string left open at the end.
CUT_IN_TIRES = r'(?s)^\s*\{.*"tire_temps"\s*:\s*(\{[^}]*|"([^"\\]|\\.)*)$'
# Everything from the tire_temps key (and the comma before it) to the end.
TIRES_TAIL = r'(?s)\s*,?\s*"tire_temps"\s*:.*$'


def object_text(text: Column) -> Column:
    """The text to parse as the reading object.

    Text cut off inside ``tire_temps`` is closed just before that key, so the fields
    sent before the tire temperatures are kept.  Other text is parsed as it is.
    """
    cut = ~text.rlike(r"\}\s*$") & text.rlike(CUT_IN_TIRES)
    return F.when(cut, F.concat(F.regexp_replace(text, TIRES_TAIL, ""), F.lit("}"))).otherwise(text)


def parse_payload(value="value", channels: T.StructType = T.StructType()) -> Column:
    """Permissive parse of the payload against the eight-field reading schema.

    Keys are case-sensitive and unknown keys are ignored; a repeated key takes its
    last value; a value that is not a JSON integer in INT range nulls that field
    only.  ``tire_temps`` stays raw JSON text.  A payload that is null, not UTF-8 or
    not exactly one JSON object gives a null struct; one cut off inside ``tire_temps``
    keeps the fields before it.

    ``channels`` are further top-level keys to read; their values come out as
    :func:`channel_value` takes them.
    """
    raw = [T.StructField(f.name, f.dataType if f.dataType == T.IntegerType() else T.VariantType()) for f in channels]
    return one_object(object_text(utf8_text(value)), T.StructType(PAYLOAD_SCHEMA.fields + raw))


def _plain_object(member: str) -> str:
    """A pattern for a JSON object whose members all match ``member``; possessive, so that it never backtracks far."""
    return rf'\{{{_SPACE}(?:(?:{member}){_SPACE}(?:,{_SPACE}(?=")|(?=\}})))*+\}}'


_SPACE = r"[ \t\r\n]*+"
_PLAIN_INT = rf"{_SPACE}:{_SPACE}(?:0|-?[1-9][0-9]{{0,8}})"
_PLAIN_TIRES = _plain_object(rf'"(?:{"|".join(TIRE_CORNERS)})"{_PLAIN_INT}')
_INT_KEYS = "|".join(f.name for f in PAYLOAD_SCHEMA if f.dataType == T.IntegerType())
# One object of known keys in any order, each with a value of its own kind: short integers, a time without escapes.
PLAIN_READING = rf"^{_SPACE}" + _plain_object(
    rf'"(?:{_INT_KEYS})"{_PLAIN_INT}|"timestamp"{_SPACE}:{_SPACE}"[^"\\\x00-\x1F]*+"|"tire_temps"{_SPACE}:{_SPACE}{_PLAIN_TIRES}'
) + rf"{_SPACE}\z"
READING_SCHEMA = T.StructType([T.StructField(f.name, TIRE_SCHEMA if f.name == "tire_temps" else f.dataType) for f in PAYLOAD_SCHEMA])


def plain_reading(value="value") -> Column:
    """All fields of a payload with nothing unusual in it, ``tire_temps`` parsed too; null for any other payload.

    There the JSON reader needs no further checks, so one pass gives what
    :func:`parse_payload` and :func:`parse_tires` give, in half the time.
    """
    text = utf8_text(value)
    return F.when(text.rlike(PLAIN_READING), F.from_json(text, READING_SCHEMA, STRICT))


def channel_value(parsed: Column, field: T.StructField) -> Column:
    """The value of a further channel in a parsed payload: an integer, any number for a
    double, or text for a string; null if the payload holds another kind of value."""
    value = parsed.getField(field.name)
    if field.dataType == T.IntegerType():
        return value
    kinds = "^STRING$" if field.dataType == T.StringType() else "^(BIGINT|DOUBLE|FLOAT|DECIMAL.*)$"
    return F.when(F.schema_of_variant(value).rlike(kinds), F.try_variant_get(value, "$", field.dataType.simpleString()))


def parse_tires(tire_text: Column) -> Column:
    """Parse the tire-temperature document, sent either as an object or as a string holding one."""
    return one_object(tire_text, TIRE_SCHEMA)


def flatten_tires(tires: Column, suffix: str = TIRE_SUFFIX) -> list[Column]:
    """One column per tire corner, named ``<corner><suffix>``."""
    return [tires.getField(c).alias(c + suffix) for c in TIRE_CORNERS]
