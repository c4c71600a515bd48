"""Column functions for message payloads: classify, decode, encode and route.

Everything here is a built-in Spark expression evaluated in the JVM on the
executors (JSON parsing itself is interpreted rather than code-generated, and
the field extractions around it are).  A payload is parsed once per row: the
parse result is kept in its own projection, which Catalyst does not inline into
the many field extractions that read it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType, TimestampType

from shopflow.schemas import TOPIC_PREFIX, WIRE_TIMESTAMP_FORMAT

# Hidden field that receives the raw text when a payload is not valid JSON.
_CORRUPT = "__payload_not_json__"

# Strict JSON: no single quotes, no NaN/Infinity, no comments.
_JSON_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": _CORRUPT,
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "allowComments": "false",
    "allowUnquotedFieldNames": "false",
}

# Enough to parse an object without reading any of its fields.
_ANY_OBJECT = StructType([StructField(_CORRUPT, StringType(), True)])

MISSING = "missing"
MALFORMED = "malformed"


def payload_text(payload: Column) -> Column:
    """Message bytes read as UTF-8 text."""
    return payload.cast("string")


def _parse_single(text: Column, schema: StructType) -> Column:
    """``text`` parsed as the only element of a list with a marker after it.

    The parser stops at the end of a first value and ignores what follows; inside
    the list, anything after the object either breaks the syntax or is a second element.
    """
    wrapped = StructType([StructField("only", ArrayType(schema), True), StructField("end", IntegerType(), True)])
    return F.from_json(F.concat(F.lit('{"only":['), text, F.lit('],"end":1}')), wrapped, _JSON_OPTIONS)


def _stays_inside(text: Column) -> Column:
    """False when ``text`` ends the list that it is parsed in and starts another, which makes it look like one object.

    Such text is no value outside a list.  Only text with a closing bracket is parsed again.
    """
    again = F.from_json(F.concat(F.lit('{"only":'), text, F.lit(',"end":1}')), "end int", _JSON_OPTIONS)
    return F.when(text.contains("]"), F.coalesce(again["end"] == 1, F.lit(False))).otherwise(F.lit(True))


def _is_one_object(parsed: Column, inside: Column) -> Column:
    """True when the parsed text was exactly one JSON object (white space around it allowed)."""
    one = (parsed["end"] == 1) & (F.size(parsed["only"]) == 1) & F.get(parsed["only"], F.lit(0)).isNotNull()
    return F.coalesce(one & inside, F.lit(False))


def _parse_schema(schema: StructType) -> StructType:
    # Timestamps are read as text and parsed with the exact wire layout, so a
    # number or a differently formatted text becomes null instead of a guess.
    fields = [
        StructField(f.name, StringType() if isinstance(f.dataType, TimestampType) else f.dataType, True)
        for f in schema.fields
    ]
    return StructType(fields)


def payload_problem(payload: Column) -> Column:
    """'missing' for a null or empty payload, 'malformed' when it is not one JSON object, else null."""
    text = payload_text(payload)
    ok = _is_one_object(_parse_single(text, _ANY_OBJECT), _stays_inside(text))
    return (
        F.when(payload.isNull() | (F.length(payload) == 0), F.lit(MISSING))
        .when(~ok, F.lit(MALFORMED))
        .otherwise(F.lit(None).cast("string"))
    )


def with_decoded(df: DataFrame, payload_col: str, schema: StructType, keep: list[str] | None = None) -> DataFrame:
    """Append the decoded fields of ``payload_col`` to ``df`` as top-level columns.

    Fields are matched by exact key name; other keys are ignored.  A value that
    does not fit its type is null for that field only.  A payload that is null,
    empty or not one JSON object gives nulls in every field, and no row is dropped.
    ``keep`` lists the input columns to carry along (all of them by default).
    """
    keep = list(df.columns) if keep is None else list(keep)
    text = payload_text(F.col(payload_col))
    parsed = df.select(*keep, _parse_single(text, _parse_schema(schema)).alias("__parsed"), _stays_inside(text).alias("__inside"))
    # Exactly one row out per row in.  Filters on decoded fields stay above this
    # generator, so Catalyst cannot copy the parse into a pushed-down filter (which
    # would parse every payload twice).
    fenced = parsed.select(*keep, F.inline(F.array(F.struct("__parsed", "__inside"))))
    checked = fenced.select(*keep, F.get(F.col("__parsed")["only"], F.lit(0)).alias("__parsed"), _is_one_object(F.col("__parsed"), F.col("__inside")).alias("__ok"))
    fields = []
    for f in schema.fields:
        value = F.col("__parsed")[f.name]
        if isinstance(f.dataType, TimestampType):
            value = F.try_to_timestamp(value, F.lit(WIRE_TIMESTAMP_FORMAT))
        fields.append(F.when(F.col("__ok"), value).cast(f.dataType).alias(f.name))
    return checked.select(*keep, *fields)


def encode_json(schema: StructType) -> Column:
    """One JSON object holding every field of ``schema``; nulls written as null.

    Timestamps are written as ``yyyy-MM-dd HH:mm:ss`` text so that decoding reads
    them back; doubles are written in their shortest round-tripping form.
    """
    parts = []
    for f in schema.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, TimestampType):
            c = F.date_format(c, WIRE_TIMESTAMP_FORMAT)
        parts.append(c.alias(f.name))
    return F.to_json(F.struct(*parts), {"ignoreNullFields": "false"})


def route_topic(event: Column, prefix: str = TOPIC_PREFIX) -> Column:
    """Destination topic of an event: the prefix followed by the event text as sent."""
    return F.concat(F.lit(prefix), event)
