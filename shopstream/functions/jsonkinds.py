"""Typed access to JSON text parsed into Spark VARIANT values.

Parsing once into VARIANT keeps the JSON kind of every field (integer token,
decimal number, double, string, boolean, null, object, array), so the rules
below can tell ``7`` from ``"7"`` and ``7.5`` without re-reading the text.
All helpers build Column expressions; nothing leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Kind names reported by schema_of_variant for scalar JSON values.
NUMBER_KIND_PATTERN = r"^(BIGINT|DOUBLE|DECIMAL\(\d+,\d+\))$"

# Epoch seconds of 0001-01-01T00:00:00Z and 9999-12-31T23:59:59Z.
MIN_EPOCH_SECONDS = -62135596800
MAX_EPOCH_SECONDS = 253402300799

# Spark timestamps hold microseconds in a signed 64-bit integer.
MAX_TIMESTAMP_SECONDS = 9_223_372_036_854


def _whole(text: Column, parse) -> Column:
    """Parse text that holds one JSON value and nothing else; else null.

    Spark's parsers stop at the end of the first value. The text is therefore
    parsed as the first element of an array whose second element is a number
    that the text cannot foresee.
    """
    mark = F.xxhash64(text)
    parts = F.try_variant_get(parse(F.concat(F.lit("["), text, F.lit(","), mark, F.lit("]"))), "$", "array<variant>")
    return F.when((F.size(parts) == 2) & (F.try_variant_get(F.get(parts, F.lit(1)), "$", "bigint") == mark),
                  F.get(parts, F.lit(0)))


def parse_json_text(text: Column) -> Column:
    """Parse standard JSON text; null when the text is not one valid JSON value."""
    return _whole(text, F.try_parse_json)


def parse_json_lenient_numbers(text: Column) -> Column:
    """Parse JSON text that may use the tokens NaN, Infinity and -Infinity, but no others."""
    parsed = _whole(text, lambda t: F.from_json(t, "variant", {"allowNonNumericNumbers": "true", "mode": "PERMISSIVE"}))
    # the parser also knows INF and signs it with a plus; such text may stand in strings only
    outside_strings = F.regexp_replace(text, r'"(?:[^"\\]|\\.)*+"', "")
    return F.when(~F.regexp_like(text, F.lit(r"\+I|INF")) | ~F.regexp_like(outside_strings, F.lit(r"\+I|INF")), parsed)


def starts_as_object(text: Column) -> Column:
    """True when the first non-blank character of the text is '{'."""
    return F.regexp_like(text, F.lit(r"^\s*\{"))


def field(v: Column, name: str) -> Column:
    """The VARIANT value of one top-level key (null when absent)."""
    return F.variant_get(v, f"$.{name}", "variant")


def fields_struct(v: Column, names: list[str]) -> Column:
    """The VARIANT values of several top-level keys in one pass over the
    object, as a struct of VARIANT fields (null fields when absent)."""
    schema = ",".join(f"`{n}`:variant" for n in names)
    return F.try_variant_get(v, "$", f"struct<{schema}>")


def with_field_kinds(df, source: str, names: list[str], prefix: str = "_f"):
    """Add, for each key, its VARIANT value ``<prefix>_<key>`` and its kind
    ``<prefix>_<key>_k``, reading the object once and naming each kind once
    so later expressions reuse both."""
    df = df.withColumn(f"{prefix}_all", fields_struct(F.col(source), names))
    df = df.select("*", *[F.col(f"{prefix}_all")[n].alias(f"{prefix}_{n}") for n in names])
    return df.select("*", *[kind(F.col(f"{prefix}_{n}")).alias(f"{prefix}_{n}_k") for n in names]) \
        .drop(f"{prefix}_all")


def kind(v: Column) -> Column:
    """Kind name of a VARIANT scalar: BIGINT, DECIMAL(p,s), DOUBLE, STRING,
    BOOLEAN, VOID (JSON null); OBJECT<..> or ARRAY<..> for containers."""
    return F.schema_of_variant(v)


def is_number(v: Column) -> Column:
    return F.coalesce(F.regexp_like(kind(v), F.lit(NUMBER_KIND_PATTERN)), F.lit(False))


def is_string(v: Column) -> Column:
    return F.coalesce(kind(v) == "STRING", F.lit(False))


def is_integer_token(v: Column) -> Column:
    """An integer token that fits in 64 bits (larger ones parse as DECIMAL)."""
    return F.coalesce(kind(v) == "BIGINT", F.lit(False))


def as_string(v: Column) -> Column:
    return F.when(is_string(v), F.try_variant_get(v, "$", "string"))


def as_double(v: Column) -> Column:
    return F.when(is_number(v), F.try_variant_get(v, "$", "double"))


def as_integer_token(v: Column) -> Column:
    return F.when(is_integer_token(v), F.try_variant_get(v, "$", "bigint"))


def is_numeric_text(text: Column) -> Column:
    """A decimal number written as text, optionally signed or in exponent form."""
    return F.regexp_like(F.trim(text), F.lit(r"\A[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"))


def typed(v: Column, k: Column, target: str) -> Column:
    """Typed value of a VARIANT whose kind ``k`` is known:
    ``integer`` (an integer token), ``lenient_integer``, ``string``,
    ``number`` (double) or ``epoch`` (timestamp from epoch seconds)."""
    is_num = F.coalesce(F.regexp_like(k, F.lit(NUMBER_KIND_PATTERN)), F.lit(False))
    if target == "integer":
        return F.when(k == "BIGINT", F.try_variant_get(v, "$", "bigint"))
    if target == "string":
        return F.when(k == "STRING", F.try_variant_get(v, "$", "string"))
    if target == "number":
        return F.when(is_num, F.try_variant_get(v, "$", "double"))
    if target == "epoch":
        secs = F.when(is_num, F.try_variant_get(v, "$", "decimal(38,9)"))
        return F.when(F.abs(secs) < F.lit(MAX_TIMESTAMP_SECONDS),
                      F.timestamp_micros(F.floor(secs * F.lit(1_000_000)).cast("bigint")))
    if target == "lenient_integer":
        dbl = F.try_variant_get(v, "$", "double")
        text = F.try_variant_get(v, "$", "string")
        whole_decimal = F.regexp_like(k, F.lit(r"^DECIMAL\(\d+,0\)$"))
        return (F.when(k == "BIGINT", F.try_variant_get(v, "$", "bigint"))
                .when(whole_decimal, F.try_variant_get(v, "$", "decimal(38,0)").try_cast("bigint"))
                .when(k == "DOUBLE", F.when(dbl == F.floor(dbl), dbl.try_cast("bigint")))
                .when(k == "STRING", F.when(F.regexp_like(text, F.lit(r"\A-?[0-9]+\z")),
                                            text.try_cast("bigint"))))
    raise ValueError(target)
