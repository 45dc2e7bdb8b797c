"""URL query-string parsing as higher-order Column functions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def query_pairs(query: Column) -> Column:
    """array<struct<name,value>> of the '&'-separated pairs of a query string.

    A null query counts as empty; a pair without '=' has an empty value; the
    value is percent-decoded with '+' read as a space (null when the encoding
    is invalid). Names are kept as written.
    """
    parts = F.split(F.coalesce(query, F.lit("")), "&")

    def pair(p: Column) -> Column:
        eq = F.instr(p, "=")
        raw_value = F.when(eq > 0, F.substring(p, eq + 1, F.length(p))).otherwise(F.lit(""))
        return F.struct(F.substring_index(p, "=", 1).alias("name"),
                        F.try_url_decode(raw_value).alias("value"))

    return F.transform(parts, pair)


def last_param(pairs: Column, name: str) -> Column:
    """Decoded value of the last occurrence of a parameter (null when absent)."""
    matches = F.filter(pairs, lambda p: p["name"] == F.lit(name))
    return F.when(F.size(matches) > 0, F.element_at(matches, -1)["value"])


def parse_signed_long(text: Column) -> Column:
    """An optional '-' then ASCII digits only, within 64 bits; else null."""
    return F.when(F.regexp_like(text, F.lit(r"\A-?[0-9]+\z")), text.try_cast("bigint"))
