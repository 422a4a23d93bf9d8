"""Order items: the array of (product_id, quantity) structs in ``details``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def item_quantities(items: Column | str = "details.items") -> Column:
    """Quantities of the items, in order; null when items is null."""
    col = F.col(items) if isinstance(items, str) else items
    return col.getField("quantity")


def first_quantity(items: Column | str = "details.items") -> Column:
    """Quantity of the first item (1-based), as int; null when there is none."""
    return F.try_element_at(item_quantities(items), F.lit(1)).cast("int")
