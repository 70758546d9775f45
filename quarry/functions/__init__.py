"""Column expressions shared by the jobs."""

from quarry.functions.parsing import datetime_ntz, int_text, is_serial, price_value, score_0_100
from quarry.functions.text import book_terms, chain_stem, name_terms, strip_ws

__all__ = [
    "book_terms",
    "chain_stem",
    "datetime_ntz",
    "int_text",
    "is_serial",
    "name_terms",
    "price_value",
    "score_0_100",
    "strip_ws",
]
