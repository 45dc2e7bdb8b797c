"""Reproducible sample keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def md5_key(*parts: Column) -> Column:
    """Lower-case hex MD5 of the UTF-8 text of the parts joined by '|';
    a null part contributes an empty string."""
    texts = [F.coalesce(p.cast("string"), F.lit("")) for p in parts]
    return F.md5(F.concat_ws("|", *texts))
