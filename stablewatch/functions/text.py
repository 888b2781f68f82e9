"""Text helpers built from Spark built-ins (they stay inside generated code)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_LOWER = "abcdefghijklmnopqrstuvwxyz"

# A decimal number: optional sign, digits with an optional fraction, optional exponent.
DECIMAL_NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# A chain address: 0x followed by exactly 40 hex digits.
ADDRESS_PATTERN = r"^0x[0-9a-fA-F]{40}$"


def ascii_lower(col: Column | str) -> Column:
    """Lower-case A-Z only, leaving every other character as it is."""
    c = F.col(col) if isinstance(col, str) else col
    return F.translate(c, _UPPER, _LOWER)


def parse_decimal_double(col: Column | str) -> Column:
    """Read decimal text as a double; hex, empty or other unreadable text gives NULL."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c.rlike(DECIMAL_NUMBER), c.try_cast("double"))


def address_from_topic(topic: Column) -> Column:
    """'0x' + the last 40 hex digits of a 32-byte topic, lower-cased."""
    return ascii_lower(F.concat(F.lit("0x"), F.substring(topic, -40, 40)))
