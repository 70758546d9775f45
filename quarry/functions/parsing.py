"""Validation and parsing expressions for raw text columns.

Every check is anchored with ``\\A``/``\\z`` (a Java ``$`` would also match before
a trailing newline) and uses ``try_cast`` so that ANSI mode never throws on
dirty input.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from quarry.functions.text import strip_ws

INTEGER_TEXT = r"\A[+-]?[0-9]+\z"
SERIAL_TEXT = r"\A[A-Za-z0-9]{9}\z"
DATETIME_TEXT = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
DECIMAL_TEXT = r"\A-?[0-9]+(\.[0-9]+)?\z"

# The single keys under which a document export wraps a number.
NUMBER_WRAPPER_KEYS = ["$numberInt", "$numberDouble", "$numberDecimal"]


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def int_text(c: Column | str) -> Column:
    """int of the stripped text when it is an integer that fits 32 bits, else NULL."""
    s = strip_ws(c)
    return F.when(s.rlike(INTEGER_TEXT), s.try_cast("int"))


def is_serial(c: Column | str) -> Column:
    """Exactly nine ASCII letters or digits."""
    return F.coalesce(_col(c).rlike(SERIAL_TEXT), F.lit(False))


def datetime_ntz(c: Column | str) -> Column:
    """timestamp_ntz of 'YYYY-MM-DD HH:MM:SS' text naming a real instant, else NULL."""
    col = _col(c)
    ok = col.rlike(DATETIME_TEXT) & (F.substring(col, 1, 4) != F.lit("0000"))
    return F.when(ok, col.try_cast("timestamp_ntz"))


def score_0_100(c: Column | str) -> Column:
    """Score text as int when it is an integer from 0 to 100 after stripping, else NULL."""
    v = int_text(c)
    return F.when(v.between(0, 100), v)


def price_value(c: Column | str) -> Column:
    """Number behind a raw exported price.

    Plain decimal text (``26.99``, ``0``) or a JSON object with one number-wrapper
    key whose value is decimal text (``{"$numberDouble":"9.99"}``) give a double;
    anything else, and NULL, give NULL.
    """
    col = _col(c)
    wrapped = F.from_json(col, "map<string,string>")
    key = F.element_at(F.map_keys(wrapped), 1)
    inner = F.element_at(F.map_values(wrapped), 1)
    wrapped_ok = (F.size(wrapped) == 1) & key.isin(*NUMBER_WRAPPER_KEYS) & inner.rlike(DECIMAL_TEXT)
    return (
        F.when(col.rlike(DECIMAL_TEXT), col.try_cast("double"))
        .when(F.startswith(col, F.lit("{")) & F.coalesce(wrapped_ok, F.lit(False)), inner.try_cast("double"))
    )
