"""Documents stored as ordered ``{Name, Value}`` pair arrays.

Oplog documents arrive as arrays of pairs whose values keep their JSON type.
Parsing them with ``Value STRING`` turns every value into text: strings
without quotes, numbers and booleans as written, nested arrays and objects
as their JSON text, and JSON null as SQL null.  Nested documents can then be
parsed again with the same pair schema.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

PAIRS = "ARRAY<STRUCT<Name: STRING, Value: STRING>>"
PAIR_LISTS = "ARRAY<ARRAY<STRUCT<Name: STRING, Value: STRING>>>"


def pair_value(pairs: Column, name: str) -> Column:
    """Value of the last pair called ``name`` (null when there is none)."""
    return F.try_element_at(F.filter(pairs, lambda p: p["Name"] == F.lit(name)), F.lit(-1))["Value"]


def has_pair(pairs: Column, name: str) -> Column:
    return F.exists(pairs, lambda p: p["Name"] == F.lit(name))


def last_pair_per_name(pairs: Column) -> Column:
    """Keep, for every name, only its last pair (pairs with a null name go)."""
    return F.filter(
        pairs,
        lambda p, i: p["Name"].isNotNull()
        & ~F.coalesce(
            F.array_contains(
                F.transform(F.slice(pairs, i + 2, F.greatest(F.size(pairs) - i - 1, F.lit(1))), lambda q: q["Name"]),
                p["Name"],
            ),
            F.lit(False),
        ),
    )
