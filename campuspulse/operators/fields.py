"""Which fields the documents of each collection have, with their types and period of use."""

from __future__ import annotations

import json
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campuspulse.functions.times import oplog_change_ts
from campuspulse.functions.values import parse_long
from campuspulse.operators.decode import valid_object
from campuspulse.sources.topics import distinct_records

# Different fields that a task counts before it passes them on.
MOST_FIELDS = 100_000
COUNTED = {name: pa.string() for name in ("ns", "path", "type")} | {name: pa.int64() for name in ("records", "first", "last")}


class _Object(list):
    """A JSON object as its pairs, so that repeated names are kept."""


def field_types(value: object) -> set[tuple[str, str]]:
    """Path and type of every field below a change's document.

    A document is a list of ``{Name, Value}`` objects, and its fields are those
    pairs.  Names are joined with dots; elements of other lists add ``[]``.
    """
    found, waiting = set(), [("", value)]
    while waiting:
        path, value = waiting.pop()
        below = f"{path}." if path else ""
        if isinstance(value, _Object):
            kind = "object"
            waiting += [(below + name, item) for name, item in value]
        elif isinstance(value, list):
            pairs = [dict(item) if isinstance(item, _Object) and len(item) == 2 else {} for item in value]
            if value and all(pair.keys() == {"Name", "Value"} for pair in pairs):
                kind = "document"
                waiting += [(below + _text(pair["Name"]), pair["Value"]) for pair in pairs]
            else:
                kind = "array"
                waiting += [(f"{path}[]", item) for item in value]
        else:
            kind = "null" if value is None else "boolean" if isinstance(value, bool) else "string" if isinstance(value, str) else "number"
        if path:
            found.add((path, kind))
    return found


def _text(name: object) -> str:
    return name if isinstance(name, str) else json.dumps(name)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: dict[tuple, tuple] = {}

    def counted() -> pa.RecordBatch:
        rows = [(*field, *count) for field, count in counts.items()]
        columns = list(zip(*rows)) or [()] * len(COUNTED)
        arrays = [pa.array(column, kind) for column, kind in zip(columns, COUNTED.values())]
        return pa.RecordBatch.from_arrays(arrays, names=list(COUNTED))

    for batch in batches:
        for ns, text, at in zip(*[column.to_pylist() for column in batch.columns]):
            document = dict(json.loads(text, object_pairs_hook=_Object, parse_int=float)).get("o")
            if isinstance(document, list) and not isinstance(document, _Object):
                for field in field_types(document):
                    n, first, last = counts.get((ns, *field), (0, None, None))
                    times = [t for t in (first, last, at) if t is not None]
                    counts[(ns, *field)] = n + 1, min(times, default=None), max(times, default=None)
        if len(counts) > MOST_FIELDS:
            yield counted()
            counts.clear()
    yield counted()


def collection_fields(raw: DataFrame) -> DataFrame:
    """One row per collection, path and type: ``records`` that have it, and when it was first and last used.

    Copies of a record are removed first.  Each task then counts its own
    records, so only counted fields are shuffled.
    """
    head = F.from_json("value", "ts STRING, ns STRING")
    records = distinct_records(raw.filter(valid_object(F.col("value"))).select("kpart", "koffset", "value"))
    at = F.unix_micros(oplog_change_ts(parse_long(head["ts"])))
    counted = records.select(head["ns"].alias("ns"), "value", at.alias("at")).mapInArrow(
        _count, ", ".join(f"{name} {'string' if kind == pa.string() else 'long'}" for name, kind in COUNTED.items())
    )
    return counted.groupBy("ns", "path", "type").agg(
        F.sum("records").alias("records"),
        F.timestamp_micros(F.min("first")).alias("first_at"),
        F.timestamp_micros(F.max("last")).alias("last_at"),
    )
