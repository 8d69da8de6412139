"""Secrets in texts: keyword automaton, anchored patterns at the hits, checksums.

One pass of an Aho-Corasick automaton finds the words that secrets start with.
Patterns are tried only at those places.  Tokens that embed a checksum count
only when it is right, which tells real ones from look-alikes.  Long runs of
hexadecimal digits have no keyword and are found by their own pattern.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from functools import cache

import ahocorasick
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from campuspulse.llm.tables import documents

# Kinds of secrets; spans that start at one place are listed in this order.
KINDS = ["assign", "access", "hex", "checked_token"]

# A name that introduces a secret, then a value of at least 8 characters.
ASSIGNMENT = re.compile(r"""(?ia:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
MIN_VALUE = 8
ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]+")
MIN_ACCESS_KEY = 16
HEX_RUN = re.compile(r"[0-9a-f]{32,}")
# Service tokens: a prefix, 30 random characters and their CRC-32 as six base-62 digits.
CHECKED_TOKEN = re.compile(r"(?:gh[pousr]|npm)_([A-Za-z0-9]{30})([A-Za-z0-9]{6})(?![A-Za-z0-9])")
BASE62 = "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"

KEYWORDS = {
    "assign": ["password", "passwd", "secret", "token", "apikey", "api_key"],
    "access": ["akia"],
    "checked_token": ["ghp_", "gho_", "ghu_", "ghs_", "ghr_", "npm_"],
}
PATTERNS = {"assign": ASSIGNMENT, "access": ACCESS_KEY, "checked_token": CHECKED_TOKEN}

SPANS = "array<struct<kind:string,start:long,end:long>>"


@cache
def _automaton() -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for kind, words in KEYWORDS.items():
        for word in words:
            automaton.add_word(word, (kind, len(word)))
    automaton.make_automaton()
    return automaton


def _lower(text: str) -> str:
    """Lower case with every character in its place."""
    lowered = text.lower()
    return lowered if len(lowered) == len(text) else "".join(c.lower() if c.isascii() else c for c in text)


def checksum(payload: str) -> str:
    """CRC-32 of a token's random part as six base-62 digits."""
    value, digits = zlib.crc32(payload.encode()), ""
    for _ in range(6):
        value, digit = divmod(value, 62)
        digits = BASE62[digit] + digits
    return digits


def _valid(kind: str, match: re.Match) -> bool:
    if kind == "assign":
        return len(match[1]) >= MIN_VALUE
    if kind == "access":
        return match.end() - match.start() >= MIN_ACCESS_KEY
    return checksum(match[1]) == match[2]


def secret_spans(text: str | None) -> list[tuple[str, int, int]]:
    """``(kind, start, end)`` in characters, by start and kind; spans of one kind never overlap.

    A match that fails its length or checksum still covers its characters, so
    nothing is found inside it.
    """
    if not text:
        return []
    spans = [("hex", m.start(), m.end()) for m in HEX_RUN.finditer(text)]
    covered = dict.fromkeys(PATTERNS, 0)
    hits = sorted((end + 1 - size, kind) for end, (kind, size) in _automaton().iter(_lower(text)))
    for start, kind in hits:
        if start >= covered[kind] and (match := PATTERNS[kind].match(text, start)):
            covered[kind] = match.end()
            if _valid(kind, match):
                spans.append((kind, start, match.end()))
    return sorted(spans, key=lambda span: (span[1], KINDS.index(span[0])))


def _find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kinds = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
    for batch in batches:
        spans = [[dict(zip(("kind", "start", "end"), s)) for s in secret_spans(t.as_py())] for t in batch.column(1)]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(spans, kinds)], names=["doc_id", "spans"])


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` and ``spans`` of every row of ``docs``; null and empty texts have no spans."""
    return docs.select(F.col(id_col).cast("long"), F.col(text_col)).mapInArrow(_find, f"doc_id long, spans {SPANS}")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts, digest and list of the secrets in every document of a data folder."""
    found = find_secrets(documents(spark, data_dir))
    text = "s -> concat_ws(':', s.kind, s.start, s.end)"
    return found.select(
        "doc_id",
        *[F.expr(f"cast(size(filter(spans, s -> s.kind = '{kind}')) AS long)").alias(f"n_{kind}") for kind in KINDS[:3]],
        F.expr(f"sha2(array_join(transform(filter(spans, s -> s.kind <> 'checked_token'), {text}), ','), 256)").alias("base_sha256"),
        F.expr(f"array_join(transform(spans, {text}), ',')").alias("spans"),
    )


@F.pandas_udf(StringType())
def redacted(texts: pd.Series) -> pd.Series:
    """Texts with every secret replaced by ``[secret]``; overlapping spans become one."""
    return texts.map(_redact, na_action="ignore")


def _redact(text: str) -> str:
    parts, done = [], 0
    for _, start, end in secret_spans(text):
        if start >= done:
            parts += [text[done:start], "[secret]"]
        done = max(done, end)
    return "".join(parts) + text[done:]


def without_secrets(docs: DataFrame) -> DataFrame:
    """``docs`` with secrets in ``text`` replaced; all rows and other columns stay."""
    return docs.withColumn("text", redacted("text"))
