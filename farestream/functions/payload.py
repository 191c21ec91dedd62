"""The JSON codec of topic messages, as column expressions.

Encoding turns a row into one JSON object holding every column, nulls kept as
JSON ``null``.  Decoding turns the ``value`` bytes of a message back into trip
columns plus a ``decoded`` flag that is false when the bytes are not valid
UTF-8 holding one JSON object.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farestream.schema import PAYLOAD

_CORRUPT = "_unparsed"
_STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_PARSE_OPTIONS = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": _CORRUPT, **_STRICT}

JSON_OPTIONS = {"ignoreNullFields": "false", "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSS"}


def encode_row(df: DataFrame, columns: list[str] | None = None) -> Column:
    """One JSON object per row with ``columns`` (all by default) under their
    own names; nulls are written as JSON ``null``."""
    names = columns or df.columns
    return F.to_json(F.struct(*[F.col(c) for c in names]), JSON_OPTIONS)


def decode_messages(messages: DataFrame, keep: list[str] | None = None, schema: T.StructType = PAYLOAD) -> DataFrame:
    """``messages`` (topic records) with the payload decoded into ``decoded``
    plus one column per field of ``schema``.

    Text fields take the JSON text (a number keeps its digits); numeric fields
    take JSON numbers, and are null for missing or non-number values.  When
    ``decoded`` is false every field is null.  ``keep`` lists record columns
    to carry along (default: partition, offset and timestamp).

    The payload is parsed once: each step is its own projection, and Catalyst
    does not merge projections when that would repeat the JSON parse.
    """
    carry = keep if keep is not None else ["partition", "offset", "timestamp"]
    parse_schema = T.StructType([*schema.fields, T.StructField(_CORRUPT, T.StringType())])
    text = F.col("value").cast("string")
    parsed = messages.select(*carry, text.alias("_text")).select(
        *carry, "_text", F.from_json("_text", parse_schema, _PARSE_OPTIONS).alias("_m")
    )
    # A record is corrupt both when it is not a JSON object and when a numeric
    # field holds a non-number; only the first makes the payload undecodable.
    # The second parse runs only for the rare corrupt records.
    m = F.col("_m")
    is_object = F.when(m.isNotNull() & m[_CORRUPT].isNull(), F.lit(True)).otherwise(
        F.json_object_keys("_text").isNotNull() & F.try_parse_json("_text").isNotNull()
    )
    # The parser stops at the end of the first object.  Where the text's only closing brace is not
    # its end, the text must, as a list, hold that object alone.
    ends_with_it = F.col("_text").rlike(r"^[^}]*\}\s*$")
    is_object &= F.when(ends_with_it, True).otherwise(F.json_array_length(F.concat(F.lit("["), "_text", F.lit("]"))) == 1)
    decoded = F.coalesce(F.is_valid_utf8("_text") & is_object, F.lit(False))
    flagged = parsed.select(*carry, decoded.alias("decoded"), "_text", "_m")
    fields = [F.when(F.col("decoded"), _value(m[f.name], f)).alias(f.name) for f in schema.fields]
    return flagged.select(*carry, "decoded", *fields)


def _value(parsed: Column, field: T.StructField) -> Column:
    """A parsed field: the text "NaN" is no number, and a number in a text field
    keeps the digits it was written with."""
    if isinstance(field.dataType, (T.DoubleType, T.FloatType)):
        return F.when(~F.isnan(parsed), parsed)
    if isinstance(field.dataType, T.StringType):
        # The parser writes decimal numbers anew, so those are looked up once more among numbers in quotes.
        # Of a name that occurs twice the parser takes the last value and the lookup the first.
        written = F.get_json_object(_numbers_quoted(F.col("_text")), f"$['{field.name}']")
        same = written.try_cast("double") == parsed.try_cast("double")
        return F.when(parsed.rlike(r"^-?[0-9]+\.[0-9]|[0-9]E") & same, written).otherwise(parsed)
    return parsed


_STRING_OR_NUMBER = r'("[^"\\]*+(?:\\.[^"\\]*+)*+")|(-?[0-9][0-9.eE+-]*+)'


def _numbers_quoted(json: Column) -> Column:
    """``json`` with every number as a string.  Marks, which no valid JSON text holds, go after
    each string and around each number; those around something become quotes."""
    mark = "\u0001"
    marked = F.regexp_replace(json, _STRING_OR_NUMBER, f"$1{mark}$2{mark}")
    return F.translate(F.replace(marked, F.lit(mark * 2), F.lit("")), mark, '"')
