"""Personal data by patterns, and identifiers that appear in the same contexts.

Emails, network addresses, card numbers and phone numbers are found by their
form.  They are the seeds of a bootstrap: a lexical pattern is the word before
an identifier, alone or with the identifier's rough shape or exact layout.
Patterns are trusted as far as what they extract is trusted, and identifiers as
far as the patterns that extract them, over a few rounds on the
pattern-instance graph.  Trusted patterns then mark identifiers that no form
covers, whatever their layout if the word alone is trusted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from campuspulse.llm.tables import documents, written

# Kinds of spans; those that start at one place are listed in this order.
KINDS = ["email", "ip", "card", "phone", "context"]

# Java patterns.  Possessive parts and the look-behinds keep them linear on long
# runs; \G lets a match start right where the last one ended.
EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"(?:\G|(?<![0-9]))[0-9](?:[ -]?[0-9]){11,}+"
PHONE = r"\+[0-9][ ().0-9-]+[0-9]"
# Groups of two to six digits with single blanks between them, or else a word with a digit in it.
_GROUP_END = r"(?![0-9])(?=[^ \x09-\x0DA-Za-z0-9]*+(?:[ \x09-\x0D]|$))"
CANDIDATE = (
    r"(?<![^ \x09-\x0D])(?:[^ \x09-\x0D0-9]*+[0-9-]{2,6}+\)?+(?: \(?+[0-9][0-9-]{1,5}+\)?+" + _GROUP_END + r"){1,7}+"
    r"|[^ \x09-\x0D0-9]*+[0-9][^ \x09-\x0D]*+)"
)

# Matches of one text that are gathered in one list before the lists are joined.
PART = 128

ROUNDS = 3
MIN_CONFIDENCE = 0.9
# Different seeds that a pattern must have extracted.
MIN_SEEDS = 5
# Digits of an identifier that is found by its context alone.
MIN_DIGITS = 6


def _literal(pattern: str) -> str:
    return "'" + pattern.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _matches(text: str, pattern: str) -> str:
    """SQL for all matches in order: ``array<struct<start, end, value, before>>``, in characters.

    Splitting at the matches gives the text between them, so that running
    lengths give the places.  Matches are gathered part by part, because adding
    one to a list copies the list.
    """
    pieces = f"arrays_zip(regexp_extract_all({text}, {_literal(pattern)}, 0), split({text}, {_literal(pattern)}, -1))"
    part = f"slice(pieces, k * {PART} + 1, {PART})"
    return f"""
        get(transform(transform(array({pieces}), pieces -> named_struct('pieces', pieces, 'begins', aggregate(
            transform(sequence(0, size(pieces) div {PART}),
                      k -> aggregate({part}, 0L, (total, m) -> total + length(m.`1`) + coalesce(length(m.`0`), 0))),
            array(0L), (begins, total) -> array_append(begins, element_at(begins, -1) + total)))),
          all -> flatten(transform(sequence(0, size(all.pieces) div {PART}), k -> aggregate(
            {part.replace('pieces', 'all.pieces')},
            named_struct('at', get(all.begins, k), 'found', cast(array() AS array<struct<start:bigint,end:bigint,value:string,before:string>>)),
            (acc, m) -> named_struct(
              'at', acc.at + length(m.`1`) + coalesce(length(m.`0`), 0),
              'found', CASE WHEN m.`0` IS NULL THEN acc.found ELSE array_append(acc.found, named_struct(
                'start', acc.at + length(m.`1`), 'end', acc.at + length(m.`1`) + length(m.`0`),
                'value', m.`0`, 'before', substring_index(rtrim(right(m.`1`, 60)), ' ', -1))) END),
            acc -> acc.found)))), 0)"""


def _digits(value: str) -> str:
    return f"regexp_replace({value}, '[^0-9]', '')"


# Sum of a card number's digits, every second one from the right doubled and its digits added.
_LUHN = f"""
    aggregate(transform(split(reverse({_digits('m.value')}), ''), (d, i) ->
        CASE WHEN d = '' THEN 0 WHEN i % 2 = 0 THEN int(d) ELSE int(d) * 2 - CASE WHEN int(d) > 4 THEN 9 ELSE 0 END END),
      0, (total, d) -> total + d) % 10 = 0"""

FORMS = {
    "email": (EMAIL, "contains(body, '@')", "true"),
    "ip": (IP, f"body rlike {_literal(IP)}", "forall(split(m.value, '[.]'), p -> length(trim(LEADING '0' FROM p)) < 4 AND int(right(p, 3)) < 256)"),
    "card": (CARD, f"body rlike {_literal(CARD)}", f"length({_digits('m.value')}) BETWEEN 12 AND 19 AND {_LUHN}"),
    "phone": (PHONE, "contains(body, '+')", f"length({_digits('m.value')}) BETWEEN 9 AND 15"),
}


def _spans_by_form(kind: str) -> str:
    pattern, possible, valid = FORMS[kind]
    return f"""
        CASE WHEN {possible} THEN
          transform(filter({_matches('body', pattern)}, m -> {valid}),
                    m -> named_struct('start', m.start, 'rank', {KINDS.index(kind)}, 'end', m.end, 'kind', '{kind}',
                                      'value', m.value, 'before', m.before))
        ELSE cast(array() AS array<struct<start:bigint,rank:int,end:bigint,kind:string,value:string,before:string>>) END"""


def _word_before() -> Column:
    return F.regexp_extract(F.lower("before"), r"([\p{L}\p{N}]++)[^\p{L}\p{N}]*+$", 1)


def _patterns() -> Column:
    """Patterns that extract a ``value`` after the text ``before``: its last word alone, with a rough shape, with the layout.

    The rough shape has one sign for each run of digits, blanks and hyphens and
    one for each run of letters.  Without a word before it, only the shape and
    the layout are left.
    """
    word = _word_before()
    layout = F.regexp_replace(F.regexp_replace("value", "[0-9]", "9"), "[A-Za-z]+", "a")
    rough = F.regexp_replace(layout, "[9 ()+-]+", "9")
    alone = F.when(word != "", F.concat(F.lit("word "), word))
    return F.array_compact(
        F.array(alone, F.concat(F.lit("rough "), word, F.lit(" "), rough), F.concat(F.lit("layout "), F.lower("before"), F.lit(" "), layout))
    )


def _trusted_patterns(candidates: DataFrame) -> DataFrame:
    """Patterns that extract almost nothing but identifiers, scored over the pattern-instance graph.

    What matches a form counts fully.  Any other instance counts as far as
    patterns with a different word vouch for it, so that no pattern confirms
    itself.  One instance, the one in question, is left out of a pattern's total.
    """
    edges = candidates.groupBy("word", "pattern", "value").agg(F.max("seed").alias("seed"), F.count("*").alias("n"))
    edges = written(edges, "pattern-instances")
    scored = edges.withColumn("score", F.col("seed").cast("double"))
    by_trust = Window.partitionBy("value").orderBy(F.desc("trust"), "word")
    for last in [False] * (ROUNDS - 1) + [True]:
        confidence = F.sum(F.col("n") * F.col("score")) / F.greatest(F.sum("n") - 1, F.lit(1))
        patterns = scored.groupBy("word", "pattern").agg(confidence.alias("confidence"), F.count_if("seed").alias("seeds"))
        patterns = patterns.filter((F.col("confidence") >= MIN_CONFIDENCE) & (F.col("seeds") >= MIN_SEEDS))
        if last:
            return patterns.select("pattern")
        words = edges.filter("NOT seed").join(patterns.drop("seeds"), ["word", "pattern"])
        words = words.groupBy("value", "word").agg(F.least(F.max("confidence"), F.lit(1.0)).alias("trust"))
        two = words.withColumn("place", F.row_number().over(by_trust)).filter("place <= 2").groupBy("value").agg(
            F.min_by("word", "place").alias("best_word"), F.max("trust").alias("best"), F.max(F.when(F.col("place") == 2, F.col("trust"))).alias("second")
        )
        vouched = F.when(F.col("word") != F.col("best_word"), F.col("best")).otherwise(F.col("second"))
        score = F.when(F.col("seed"), 1.0).otherwise(F.coalesce(vouched, F.lit(0.0)))
        scored = edges.join(two, "value", "left").withColumn("score", score)


def _apart_from_seeds(spans: DataFrame) -> DataFrame:
    """Seeds, and those other spans that overlap none of them."""
    forwards = Window.partitionBy("row_id").orderBy("start").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    backwards = Window.partitionBy("row_id").orderBy(F.desc("start")).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    reached = F.coalesce(F.max(F.when(F.col("seed"), F.col("end"))).over(forwards), F.col("start"))
    following = F.coalesce(F.min(F.when(F.col("seed"), F.col("start"))).over(backwards), F.col("end"))
    placed = spans.withColumn("reached", reached).withColumn("following", following)
    return placed.filter("seed OR (reached <= start AND following >= end)").drop("reached", "following")


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` and ``spans`` of every row of ``docs``: ``array<struct<start, rank, end, kind>>`` in order.

    Null and empty texts have no spans.  Spans of kind ``context`` come from
    trusted patterns and never overlap those found by form.
    """
    body = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.col(id_col).alias("doc_id"), body.alias("body")).select(
        "doc_id",
        F.monotonically_increasing_id().alias("row_id"),
        F.expr(f"concat({', '.join(_spans_by_form(kind) for kind in FORMS)})").alias("by_form"),
        F.expr(_matches("body", CANDIDATE)).alias("candidates"),
    )
    rows = written(rows, "personal-data")

    value = F.regexp_extract("value", r"[A-Za-z0-9+](?:.*[A-Za-z0-9])?", 0)
    others = (
        rows.select("row_id", F.inline("candidates"))
        .withColumn("start", F.col("start") + F.instr("value", value) - 1)
        .withColumn("end", F.col("start") + F.length(value))
        .select("row_id", "start", "end", F.lit(False).alias("seed"), value.alias("value"), "before")
        .filter(F.length(F.regexp_replace("value", "[^0-9]", "")) >= MIN_DIGITS)
    )
    seeds = rows.select("row_id", F.inline("by_form")).select("row_id", "start", "end", F.lit(True).alias("seed"), "value", "before")
    candidates = _apart_from_seeds(seeds.union(others)).select(
        "*", _word_before().alias("word"), F.explode(_patterns()).alias("pattern")
    )
    span = F.struct("start", F.lit(KINDS.index("context")).alias("rank"), "end", F.lit("context").alias("kind"))
    found = (
        candidates.filter("NOT seed").join(_trusted_patterns(candidates), "pattern")
        .groupBy("row_id").agg(F.collect_set(span).alias("by_context"))
    )
    by_form = F.expr("transform(by_form, s -> named_struct('start', s.start, 'rank', s.rank, 'end', s.end, 'kind', s.kind))")
    spans = F.when(F.col("by_context").isNull(), by_form).otherwise(F.concat(by_form, "by_context"))
    return rows.join(found, "row_id", "left").select("doc_id", F.array_sort(spans).alias("spans"))


def _listed(spans: str) -> Column:
    return F.expr(f"array_join(transform({spans}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')")


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts, digest and list of the personal data in every document of a data folder."""
    counts = [F.expr(f"cast(size(filter(spans, s -> s.kind = '{kind}')) AS long)").alias(f"n_{kind}") for kind in FORMS]
    base = F.sha2(F.encode(_listed("filter(spans, s -> s.kind <> 'context')"), "UTF-8"), 256).alias("base_sha256")
    return find_personal_data(documents(spark, data_dir)).select("doc_id", *counts, base, _listed("spans").alias("spans"))
