"""Money as decimal(18,2), rounded half up, and its display label."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)


def money(amount: Column | str) -> Column:
    """A double amount as decimal(18,2), rounded half up on its decimal text."""
    col = F.col(amount) if isinstance(amount, str) else amount
    return col.cast(MONEY)


def money_sum(amount: Column | str) -> Column:
    """Sum of amounts each rounded to cents; 0.00 when there are none."""
    return F.coalesce(F.sum(money(amount)), F.lit(0).cast(MONEY)).cast(MONEY)


def money_label(amount: Column | str) -> Column:
    """'$' and the amount with thousands separators and two decimals: '$1,234.50'."""
    return F.concat(F.lit("$"), F.format_number(money(amount), 2))
