"""JSON helpers for schemaless store documents.

A store document is parsed once with ``from_json`` into one VARIANT per
candle field. The variant keeps what a typed parse loses: whether the field was
present, whether it was JSON null, and its JSON kind. Bare ``NaN`` tokens,
which the stream's writer emits for a NaN volume, parse as doubles.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from candleworks.functions.times import parse_doc_time
from candleworks.schemas import CANDLE_FIELDS, PRICE_FIELDS, TIME_FIELDS

# JSON kinds of a field value, plus "absent" for a missing key.
ABSENT, NULL, STRING, INTEGER, NUMBER, BOOLEAN, OBJECT, ARRAY = (
    "absent", "null", "string", "integer", "number", "boolean", "object", "array")


def doc_variants(doc: Column | str, fields: list[str] = CANDLE_FIELDS) -> Column:
    """Parse document text into a struct of one VARIANT per named field."""
    doc = F.col(doc) if isinstance(doc, str) else doc
    schema = ", ".join(f"`{name}` variant" for name in fields)
    return F.from_json(doc, schema)


def variant_kind(v: Column) -> Column:
    """JSON kind of a variant field: absent, null, string, integer, number, ...

    A JSON integer within the long range is an ``integer``; ``2.0``, larger
    integers, fractions and NaN are ``number``.
    """
    t = F.schema_of_variant(v)
    return (
        F.when(v.isNull(), F.lit(ABSENT))
        .when(t == "VOID", F.lit(NULL))
        .when(t == "STRING", F.lit(STRING))
        .when(t.isin("BIGINT", "INT", "SMALLINT", "TINYINT"), F.lit(INTEGER))
        .when(t.startswith("DECIMAL") | t.isin("DOUBLE", "FLOAT"), F.lit(NUMBER))
        .when(t == "BOOLEAN", F.lit(BOOLEAN))
        .when(t.startswith("OBJECT"), F.lit(OBJECT))
        .when(t.startswith("ARRAY"), F.lit(ARRAY))
        .otherwise(t)
    )


def field_state(v: Column) -> Column:
    """One written field as ``struct(kind, text, num, int)``.

    ``text`` holds a string value, ``num`` any JSON number as a double,
    ``int`` a JSON integer. Together they let later steps read the field
    leniently or check it strictly without parsing the document again.
    """
    kind = variant_kind(v)
    return F.struct(
        kind.alias("kind"),
        F.when(kind == STRING, F.try_variant_get(v, "$", "string")).alias("text"),
        F.when(kind.isin(INTEGER, NUMBER), F.try_variant_get(v, "$", "double")).alias("num"),
        F.when(kind == INTEGER, F.try_variant_get(v, "$", "bigint")).alias("int"),
    )


def lenient_value(name: str, state: Column) -> Column:
    """Read a field leniently: the typed value when its kind fits, else null."""
    if name in TIME_FIELDS:
        return parse_doc_time(state["text"]).alias(name)
    if name == "trade_count":
        return state["int"].alias(name)
    if name in PRICE_FIELDS:
        return state["num"].alias(name)
    return state["text"].alias(name)


def field_problem(name: str, state: Column) -> Column:
    """Why a current field breaks the candle schema: missing, null, wrong_type; else null."""
    kind = state["kind"]
    if name in TIME_FIELDS:
        fits = (kind == STRING) & parse_doc_time(state["text"]).isNotNull()
    elif name == "trade_count":
        fits = (kind == INTEGER) & state["int"].isNotNull()
    elif name in PRICE_FIELDS:
        fits = kind.isin(INTEGER, NUMBER) & state["num"].isNotNull()
    else:
        fits = kind == STRING
    return (
        F.when(kind.isNull() | (kind == ABSENT), F.lit("missing"))
        .when(kind == NULL, F.lit("null"))
        .when(~fits, F.lit("wrong_type"))
    )


def comparable_value(state: Column) -> Column:
    """A field's parsed value as text that compares by JSON meaning.

    Numbers compare by numeric value (2 equals 2.0), strings by text, and null
    and absent are two further distinct values.
    """
    kind = state["kind"]
    return (
        F.when(kind.isin(INTEGER, NUMBER), F.concat(F.lit("n:"), state["num"].cast("string")))
        .when(kind == STRING, F.concat(F.lit("s:"), state["text"]))
        .otherwise(F.concat(F.lit("k:"), kind))
    )


def json_double(c: Column) -> Column:
    """A double as a JSON number token: round-trip text, bare NaN and infinities, null."""
    return (
        F.when(c.isNull(), F.lit("null"))
        .when(F.isnan(c), F.lit("NaN"))
        .when(c == F.lit(float("inf")), F.lit("Infinity"))
        .when(c == F.lit(float("-inf")), F.lit("-Infinity"))
        .otherwise(c.cast("string"))
    )


def json_string(c: Column) -> Column:
    """A string as a quoted, escaped JSON string token, or null."""
    wrapped = F.to_json(F.array(c))
    return F.when(c.isNull(), F.lit("null")).otherwise(F.regexp_extract(wrapped, r"^\[(.*)\]$", 1))


def json_object(fields: list[tuple[str, Column, str]]) -> Column:
    """Build one JSON object from ``(name, column, kind)``; kind is string, long, double or boolean.

    Unlike ``to_json``, doubles keep NaN as the bare token and every null is
    written explicitly, so the text decodes back to the same values.
    """
    parts = []
    for i, (name, c, kind) in enumerate(fields):
        if kind == "string":
            token = json_string(c)
        elif kind == "double":
            token = json_double(c)
        else:
            token = F.coalesce(c.cast("string"), F.lit("null"))
        parts += [F.lit(("{" if i == 0 else ",") + f'"{name}":'), token]
    return F.concat(*parts, F.lit("}"))
