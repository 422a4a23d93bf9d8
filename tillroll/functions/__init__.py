"""Column expressions shared by the table operators."""

from tillroll.functions.items import first_quantity, item_quantities
from tillroll.functions.keys import key_text, surrogate_key
from tillroll.functions.money import money, money_label
from tillroll.functions.time import calendar_parts, clock_label, event_time, instant

__all__ = [
    "calendar_parts", "clock_label", "event_time", "first_quantity", "instant",
    "item_quantities", "key_text", "money", "money_label", "surrogate_key",
]
