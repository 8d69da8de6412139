"""Reading typed values out of text.

Change records carry numbers as JSON numbers or as strings, and logs carry
them as text.  These helpers turn such text into numbers strictly: an
optional sign and digits, with surrounding blanks allowed; anything else,
and numbers that do not fit, become null instead of failing the task.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_INTEGER_TEXT = r"^\s*([+-]?[0-9]+)\s*$"


def parse_long(text: Column) -> Column:
    """Text holding an integer -> BIGINT, else null (also on overflow)."""
    return F.regexp_extract(text, _INTEGER_TEXT, 1).try_cast("bigint")


def parse_int(text: Column) -> Column:
    """Text holding an integer -> INT, else null (also on overflow)."""
    return parse_long(text).try_cast("int")
