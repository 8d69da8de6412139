"""Lookup labels that are part of the platform's configuration."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Subject names by subject id, as the platform numbers its school subjects.
SUBJECT_NAMES = {
    1: "Chinese",
    2: "mathematics",
    3: "English",
    4: "science",
    5: "history and society",
    6: "ethics and law",
    7: "physics",
    8: "chemistry",
    9: "biology",
    10: "geography",
    11: "combined humanities",
    12: "combined sciences",
    13: "general technology",
    14: "politics",
    15: "information technology",
    16: "history",
    17: "art",
    18: "music",
    19: "general",
}


def subject_name(subject: Column, names: dict[int, str] | None = None) -> Column:
    """Subject name for an id; unknown ids and null give the empty string."""
    names = names or SUBJECT_NAMES
    mapping = F.create_map(*[x for k, v in names.items() for x in (F.lit(k), F.lit(v))])
    return F.coalesce(F.try_element_at(mapping, subject), F.lit(""))


OTHER_PRODUCT = "other"
