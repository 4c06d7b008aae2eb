"""Typed parsing of flat JSON objects with per-field type checks.

One ``from_json`` pass reads every numeric field as a double, with
Spark's corrupt-record column flagging a field of the wrong type (for
example a string where a number belongs; the other fields are kept).
String fields are read as ``VARIANT`` so their JSON type can be checked:
Spark would otherwise turn a number into its text.

Non-standard ``NaN`` and ``Infinity`` tokens are accepted by the parser and
yield NaN and infinities; an overflowing literal such as ``1e999`` yields
an infinity.  Callers decide whether those are acceptable.  The strings
``"NaN"`` and ``"Infinity"`` yield the same values, so ``number_strings``
looks at the types again where a value is not finite.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

CORRUPT_FIELD = "_corrupt_record"
_STRICT = {"allowSingleQuotes": "false"}
_OPTIONS = {"columnNameOfCorruptRecord": CORRUPT_FIELD, "mode": "PERMISSIVE", **_STRICT}


def is_finite(c: Column) -> Column:
    """True for a non-null number that is neither NaN nor infinite."""
    return (
        c.isNotNull()
        & ~F.isnan(c)
        & (c != F.lit(float("inf")))
        & (c != F.lit(float("-inf")))
    )


def parse_object(
    text: Column,
    double_fields: list[str],
    variant_fields: list[str] = (),
) -> Column:
    """Parse ``text`` into a struct of the named fields plus the corrupt text."""
    schema = T.StructType(
        [T.StructField(f, T.DoubleType(), True) for f in double_fields]
        + [T.StructField(f, T.VariantType(), True) for f in variant_fields]
        + [T.StructField(CORRUPT_FIELD, T.StringType(), True)]
    )
    return F.from_json(text, schema, _OPTIONS)


def with_parsed(df: DataFrame, name: str, parsed: Column) -> DataFrame:
    """Add ``parsed`` (a parse of the row's text) as column ``name``, parsed once.

    Jobs filter on validity, which is derived from many fields of the
    parsed struct.  Catalyst pushes such a filter below the projection that
    parses the text and substitutes the parse into every field reference,
    so each row would be parsed once per field.  Producing the struct from
    a generator (``inline`` of a one-element array) keeps it an ordinary
    column that predicates are not pushed through.
    """
    return df.select("*", F.inline(F.array(F.struct(parsed.alias(name)))))


def is_json_object(text: Column) -> Column:
    """True when ``text`` is valid UTF-8 and holds exactly one JSON object, with any field types.

    The parser ignores what follows a complete value.  So the text is parsed
    twice with something after it that must still be there: as the only
    element of an array, and as a field with another one behind it.  No text
    can end both early.

    Fields that a schema does not name are only checked, not converted, which
    takes a fraction of the time.  A broken value of a field that it names may
    be forgiven, so the two schemas name different ones.
    """
    alone = F.from_json(F.concat(F.lit("["), text, F.lit("]")), "array<struct<_a:string>>", _STRICT)
    followed = F.from_json(F.concat(F.lit('{"m":'), text, F.lit(',"e":0}')), "m struct<_b:string>, e int", _STRICT)
    one = (F.size(alone) == 1) & F.get(alone, F.lit(0)).isNotNull() & followed["m"].isNotNull() & (followed["e"] == 0)
    return F.coalesce(F.is_valid_utf8(text) & one, F.lit(False))


def number_strings(text: str, parsed: str, fields: list[str]) -> Column:
    """Names of the ``fields`` of column ``parsed`` that were read as NaN or infinite but are strings in ``text``.

    Null if no field is like that, in which case nothing is parsed again.
    """
    odd = ", ".join(f"CASE WHEN abs({parsed}.`{f}`) >= double('Infinity') THEN '{f}' END" for f in fields)
    kinds = F.from_json(F.col(text), T.MapType(T.StringType(), T.VariantType()), _STRICT)
    odd = F.expr(f"array_compact(array({odd}))")
    return F.when(F.size(odd) > 0, F.filter(odd, lambda f: json_type(kinds[f]) == F.lit("STRING")))


def json_type(v: Column) -> Column:
    """JSON type name of a variant: STRING, BIGINT, DOUBLE, VOID (null) ...

    Null when the field is missing.
    """
    return F.schema_of_variant(v)


def variant_string(v: Column) -> Column:
    """The string held by a variant, null unless it is a JSON string."""
    return F.when(json_type(v) == F.lit("STRING"), F.variant_get(v, "$", "string"))


def field_present_non_null(text: Column, field: str) -> Column:
    """True when the object has ``field`` with a value other than JSON null."""
    probe = F.from_json(
        text,
        T.StructType([T.StructField(field, T.VariantType(), True)]),
    )
    kind = json_type(probe[field])
    return kind.isNotNull() & (kind != F.lit("VOID"))
