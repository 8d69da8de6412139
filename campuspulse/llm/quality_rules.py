"""Quality rules: text statistics and lines that many documents of one host share.

Per document the rules count words, symbols, repeated lines and repeated
three-word windows.  Across documents, every normalised line is hashed and the
distinct documents of a host that hold it are counted, also those that the other
rules reject.  Lines above the limit are removed from all texts but the first
one that holds them, so shared content stays in the corpus once; a document of
which too little is left is rejected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campuspulse.llm.tables import documents, key_filter, packed, with_possible_keys, written

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
# A line is boilerplate of a host when more distinct documents than this hold it.
MAX_DOCUMENTS_PER_LINE = 20
# A document is depleted when less than this share of its line characters is left.
MIN_SHARE_LEFT = 0.3

STATISTICS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def with_statistics(df: DataFrame, text: str) -> DataFrame:
    """Add the columns of ``STATISTICS`` and ``lines``, the hash and length of each distinct normalised line.

    ``text`` must not be null.  Words are runs without ASCII white space.
    Windows are sorted by hash, with their place in the low bits of the same
    number, so that equal windows are neighbours and one pass finds them.  Lines
    are told apart as texts of hash and length, because lists of structs are
    compared pair by pair.
    """
    return (
        df.withColumn("words", F.expr(rf"filter(split({text}, '[ \\x09-\\x0D]+'), w -> w != '')"))
        .withColumn("full_lines", F.expr(rf"filter(split({text}, '\\n'), l -> l rlike '[^ \\x09-\\x0D]')"))
        .withColumn("n_words", F.size("words").cast("long"))
        .withColumn("word_chars", F.length(F.array_join("words", "")).cast("long"))
        .withColumn("n_symbols", F.regexp_count(text, F.lit("[#*$%&|<>]")).cast("long"))
        .withColumn("n_dup_lines", (F.size("full_lines") - F.size(F.array_distinct("full_lines"))).cast("long"))
        .withColumn(
            "windows",
            F.expr(
                """CASE WHEN size(words) > 2 THEN
                     transform(slice(words, 1, size(words) - 2), (w, i) -> xxhash64(w, get(words, i + 1), get(words, i + 2)))
                   ELSE array() END"""
            ),
        )
        .withColumn("place_bits", F.expr("cast(ceil(log2(size(windows) + 1)) AS int)"))
        .withColumn(
            "by_hash",
            F.expr("sort_array(transform(windows, (h, i) -> shiftleft(shiftright(h, place_bits), place_bits) + i))"),
        )
        .withColumn("ordered", F.expr("transform(by_hash, v -> get(windows, cast(v & (shiftleft(1L, place_bits) - 1) AS int)))"))
        .withColumn(
            "repeated",
            F.expr(
                """sort_array(transform(
                     filter(by_hash, (v, k) -> coalesce(get(ordered, k) = get(ordered, k + 1), false)
                                            OR (k > 0 AND get(ordered, k) = get(ordered, k - 1))),
                     v -> v & (shiftleft(1L, place_bits) - 1)))"""
            ),
        )
        .withColumn(
            "n_repeat_words",
            F.expr(
                """aggregate(transform(repeated, (p, k) -> least(3L, coalesce(get(repeated, k + 1), p + 3) - p)),
                             0L, (total, n) -> total + n)"""
            ),
        )
        .withColumn(
            "lines",
            F.expr(
                """transform(array_distinct(transform(full_lines, l -> concat(xxhash64(lower(trim(l))), ' ', length(l)))),
                     key -> named_struct('line', bigint(substring_index(key, ' ', 1)), 'chars', int(substring_index(key, ' ', -1))))"""
            ),
        )
        .drop("words", "full_lines", "windows", "place_bits", "by_hash", "ordered", "repeated")
    )


def judge(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", host_col: str = "source") -> DataFrame:
    """One row per row of ``docs`` with its statistics and verdict.

    Columns: ``doc_id``, ``host``, ``text_key``, those of ``STATISTICS``,
    ``base_failed``, ``share_left`` (line characters outside boilerplate),
    ``kept`` and ``removed_lines``, the hashes of the lines that the document
    loses (null if none).  Null and empty texts count 0 words and are rejected.  A null
    host is a host of its own.  Rows that repeat both id and text are one
    document, and count once towards a line's limit.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(host_col).alias("host"), text.alias("body"))
    rows = with_statistics(rows.withColumn("text_key", F.xxhash64("body")), "body").drop("body")
    rows = rows.withColumn("row_id", F.monotonically_increasing_id()).withColumn(
        "base_failed",
        (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")),
    )
    rows = written(rows, "quality-rules")

    lines = rows.select("row_id", "doc_id", "host", "text_key", "base_failed", F.inline("lines"))
    per_line = lines.groupBy("host", "line").count().filter(F.col("count") > MAX_DOCUMENTS_PER_LINE)
    frequent_bits = key_filter(per_line, F.col("host"), F.col("line"))
    candidates = with_possible_keys(lines, frequent_bits, F.col("host"), F.col("line")).filter("possible")
    # The text that keeps a line is one that passes the other rules, if there is any.
    boilerplate = (
        candidates.select("host", "line", "doc_id", "text_key", "base_failed")
        .distinct()
        .groupBy("host", "line")
        .agg(F.count("*").alias("documents"), F.min(F.struct("base_failed", "text_key")).alias("first"))
        .filter(F.col("documents") > MAX_DOCUMENTS_PER_LINE)
        .select(F.col("host").alias("line_host"), F.col("line").alias("common_line"), F.col("first.text_key").alias("first_text"))
    )
    removed = (
        candidates.join(
            boilerplate,
            (F.col("line") == F.col("common_line"))
            & F.col("host").eqNullSafe(F.col("line_host"))
            & (F.col("text_key") != F.col("first_text")),
        )
        .groupBy("row_id")
        .agg(F.sum("chars").alias("removed_chars"), F.collect_set("line").alias("removed_lines"))
    )
    all_chars = F.aggregate("lines", F.lit(0).cast("long"), lambda total, line: total + line["chars"])
    share = 1 - F.coalesce(F.col("removed_chars"), F.lit(0)) / F.greatest(all_chars, F.lit(1))
    return (
        rows.join(removed, "row_id", "left")
        .withColumn("share_left", share)
        .withColumn("kept", ~F.col("base_failed") & (F.col("share_left") >= MIN_SHARE_LEFT))
        .select("doc_id", "host", "text_key", *STATISTICS, "base_failed", "share_left", "kept", "removed_lines")
    )


def document_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statistics and verdict of every document of a data folder."""
    return judge(documents(spark, data_dir)).drop("host", "text_key", "removed_lines")


def keep_good(docs: DataFrame) -> DataFrame:
    """``docs`` without rejected rows, and their texts without boilerplate lines; null and empty texts go too.

    Only rows that the key filter cannot clear are shuffled to their verdicts;
    all other texts stay where they were read.
    """
    keys = {"doc_id": F.col("doc_id"), "host": F.col("source"), "text_key": F.xxhash64(F.coalesce("text", F.lit("")))}
    verdicts = judge(docs).filter("NOT kept OR removed_lines IS NOT NULL")
    verdicts = written(verdicts.select(*keys, "kept", "removed_lines").dropDuplicates(list(keys)), "quality-verdicts")
    marked = with_possible_keys(packed(docs, **keys), key_filter(verdicts, *map(F.col, keys)), *map(F.col, keys))

    match = F.lit(True)
    for key in keys:
        match = match & F.col(f"d.{key}").eqNullSafe(F.col(f"v.{key}"))
    doubtful = marked.filter("possible").alias("d").join(verdicts.alias("v"), match, "left").filter("coalesce(kept, true)")
    left = F.expr(r"array_join(filter(split(row.text, '\\n'), l -> NOT array_contains(removed_lines, xxhash64(lower(trim(l))))), '\n')")
    text = F.when(F.col("removed_lines").isNull(), F.col("row.text")).otherwise(left)
    doubtful = doubtful.select(F.col("row").withField("text", text).alias("row"))
    return marked.filter("NOT possible").select("row.*").unionByName(doubtful.select("row.*"))
