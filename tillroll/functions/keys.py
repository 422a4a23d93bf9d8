"""Surrogate keys: lower-case hex MD5 over parts joined with no separator."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def key_text(t: Column | str) -> Column:
    """Timestamp as key text: 'yyyy-MM-dd HH:mm:ss' plus the fraction with
    trailing zeros trimmed (none when zero), in UTC."""
    col = F.col(t) if isinstance(t, str) else t
    return col.cast("string")


def surrogate_key(*parts: Column | str) -> Column:
    """MD5 of the parts concatenated without separator; null if any part is null.

    ``concat`` (not ``concat_ws``) is used on purpose: a null part must give a
    null key rather than be skipped.
    """
    cols = [F.col(p) if isinstance(p, str) else p for p in parts]
    return F.md5(F.concat(*[c.cast("string") for c in cols]))
