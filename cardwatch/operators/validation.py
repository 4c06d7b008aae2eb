"""Row validation with reasons, for labelled rows, messages and requests.

Each check adds ``errors`` (an array of the failing column or field names,
in schema order) and ``valid`` (true exactly when ``errors`` is empty).
The checks are column expressions, so they run inside whole-stage codegen
on batch and streaming DataFrames alike and never shuffle.  Callers keep
rejected rows with their reasons (``split_valid``) instead of dropping them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardwatch.functions.jsonfields import (
    CORRUPT_FIELD,
    field_present_non_null,
    is_json_object,
    json_type,
    number_strings,
    parse_object,
    variant_string,
    with_parsed,
)
from cardwatch.schema import FEATURES, LABEL, RAW_INPUTS, REQUEST_FIELDS


def _errors(checks: list[tuple[str, str]]) -> Column:
    """Array of the names whose failure condition (SQL text) holds, in order.

    The checks are written as one SQL expression so a 30-column check is
    built in a single call rather than hundreds of small column objects.
    """
    cases = ", ".join(f"CASE WHEN {failed} THEN '{name}' END" for name, failed in checks)
    return F.expr(f"array_compact(array({cases}))")


def _not_finite(c: str) -> str:
    q = f"`{c}`"
    return f"NOT coalesce({q} IS NOT NULL AND NOT isnan({q}) AND abs({q}) != double('Infinity'), false)"


def card_txn_errors() -> Column:
    """Failing columns of a labelled row: non-finite inputs, unusable label."""
    checks = [(c, _not_finite(c)) for c in RAW_INPUTS]
    checks.append((LABEL, f"coalesce(NOT `{LABEL}` IN (0, 1), true)"))
    return _errors(checks)


def validate_card_txns(df: DataFrame) -> DataFrame:
    """Add ``errors`` and ``valid`` to labelled transactions.

    Time, V1..V28 and Amount fail when null, NaN or infinite; Class fails
    when null or not 0/1.  Negative amounts and repeated rows are valid.
    """
    return df.withColumn("errors", card_txn_errors()).withColumn(
        "valid", F.size("errors") == 0
    )


def valid_card_txns(df: DataFrame) -> DataFrame:
    """Only the valid labelled rows, with their original columns."""
    return df.filter(F.size(card_txn_errors()) == 0)


def split_valid(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split a validated frame into (valid rows, rejected rows with errors)."""
    return (
        df.filter(F.col("valid")).drop("valid", "errors"),
        df.filter(~F.col("valid")).drop("valid"),
    )


def decode_message_values(df: DataFrame, value: str = "value") -> DataFrame:
    """Decode each message value into the 33 typed message fields.

    Adds ``V1``..``V28``, ``Amount_scaled``, ``Time_scaled``, ``Class``,
    ``transaction_id``, ``timestamp`` (send time), ``corrupt`` and the
    helper columns ``_object`` (the value is one JSON object) and
    ``_class_bad`` (Class present, not null and not a number).  A null value
    gives null fields and ``corrupt`` false; a value that is not one JSON
    object, empty included, gives null fields and ``corrupt`` true; a field
    of the wrong type is null and sets ``corrupt``.
    """
    text = F.col(value).cast("string")
    numeric = [*FEATURES, LABEL, "timestamp"]
    out = df.withColumn("_text", text)
    out = with_parsed(out, "_msg", parse_object(F.col("_text"), numeric, ["transaction_id"]))
    checks = F.struct(
        is_json_object(F.col("_text")).alias("object"), number_strings("_text", "_msg", numeric).alias("strings")
    )
    out = with_parsed(out, "_is", checks).withColumn("_object", F.col("_is.object"))
    m = F.col("_msg")
    tid_kind = json_type(m["transaction_id"])
    tid_wrong = tid_kind.isNotNull() & (tid_kind != F.lit("VOID")) & (tid_kind != F.lit("STRING"))
    real = "_object AND NOT coalesce(array_contains(_is.strings, '{0}'), false)"
    cols = {c: F.expr(f"CASE WHEN {real.format(c)} THEN _msg.`{c}` END") for c in (*FEATURES, LABEL)}
    cols["transaction_id"] = F.when(F.col("_object"), variant_string(m["transaction_id"]))
    cols["timestamp"] = F.expr(f"CASE WHEN {real.format('timestamp')} THEN _msg.`timestamp` END")
    cols["corrupt"] = (
        F.when(F.col(value).isNull(), F.lit(False))
        .when(~F.col("_object"), F.lit(True))
        .otherwise(m[CORRUPT_FIELD].isNotNull() | tid_wrong | (F.coalesce(F.size("_is.strings"), F.lit(0)) > 0))
    )
    cols["_class_bad"] = F.col("_object") & cols[LABEL].isNull() & field_present_non_null(F.col("_text"), LABEL)
    # Preserve the caller's columns that do not clash with decoded fields.
    keep = [c for c in df.columns if c not in cols]
    return out.select(*keep, "_object", *[e.alias(n) for n, e in cols.items()])


def message_errors() -> Column:
    """Failing fields of a decoded message, or ``['value']`` for a non-object."""
    checks = [(c, _not_finite(c)) for c in FEATURES]
    checks.append((LABEL, "_class_bad"))
    checks.append(("transaction_id", "transaction_id IS NULL"))
    return F.when(~F.col("_object"), F.array(F.lit("value"))).otherwise(_errors(checks))


def validate_messages(df: DataFrame, value: str = "value") -> DataFrame:
    """Decode messages and add ``errors`` and ``valid``.

    A message is valid when its value is one JSON object whose 30 features
    are finite numbers (integer literals included), whose Class is missing,
    null or a number, and whose transaction_id is a string.  Unknown fields
    are ignored.  The key is not checked.
    """
    decoded = decode_message_values(df, value)
    return decoded.withColumn("errors", message_errors()).withColumn(
        "valid", F.size("errors") == 0
    )


def decode_requests(df: DataFrame, body: str = "body") -> DataFrame:
    """Parse raw request bodies into ``V1``..``V28``, ``Amount``, ``Time``.

    Surrounding white space is removed first.  Adds ``_object``.
    """
    text = F.trim(F.col(body))
    out = df.withColumn("_text", text)
    out = with_parsed(out, "_req", parse_object(F.col("_text"), REQUEST_FIELDS))
    out = with_parsed(out, "_object", is_json_object(F.col("_text")))
    fields = [F.expr(f"CASE WHEN _object THEN _req.`{c}` END").alias(c) for c in REQUEST_FIELDS]
    keep = [c for c in df.columns if c not in REQUEST_FIELDS]
    return out.select(*keep, "_object", *fields)


def request_errors() -> Column:
    """Failing request fields, or ``['body']`` when the body is not an object."""
    checks = [(c, _not_finite(c)) for c in REQUEST_FIELDS]
    return F.when(~F.col("_object"), F.array(F.lit("body"))).otherwise(_errors(checks))


def validate_requests(df: DataFrame, body: str = "body") -> DataFrame:
    """Parse request bodies and add ``errors`` and ``valid``.

    Every one of V1..V28, Amount and Time must be present (exact case) and
    a finite JSON number; numeric strings, NaN and overflowing literals
    fail.  Unknown fields, key order and formatting do not matter.
    """
    decoded = decode_requests(df, body)
    return decoded.withColumn("errors", request_errors()).withColumn(
        "valid", F.size("errors") == 0
    )
