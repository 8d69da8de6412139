"""Duplicates, near duplicates and repeated passages against brute force on small made-up texts."""

import random
from collections import Counter

import pytest

import corpus_pipeline
from campuspulse.llm import exact_duplicates, near_duplicates, repeated_passages
from campuspulse.llm.merge_runs import common_prefix, decoded, front_coded, merged

SCHEMA = "doc_id long, text string, source string, row string, possible boolean"


def words(seed, count):
    rng = random.Random(seed)
    return [f"w{rng.randrange(3000)}" for _ in range(count)]


@pytest.fixture(scope="module")
def docs(spark):
    """Copies, near copies, shared passages and odd rows; two extra columns clash with working names."""
    base, passage = words(1, 120), " ".join(words(2, 60))
    texts = [" ".join(base), "  ".join(base) + "\n", " ".join(base[:60] + ["changed"] + base[61:])]
    texts += [" ".join(base[:60] + ["other"] + base[61:110]), "", None, " \n", "one two", "One Two", "é" * 250]
    texts += [" ".join(words(n, 40)) + " " + passage + " " + " ".join(words(n + 50, 30)) for n in range(10, 22)]
    rows = [(n, text, "host", "x", False) for n, text in enumerate(texts)] + [(None, texts[0], None, None, None)]
    rows += [rows[2], (1000, "tiny " * 3000, "host", "x", True)]
    return spark.createDataFrame(rows, SCHEMA)


def test_exact_groups(docs):
    got = exact_duplicates.duplicate_groups(docs, digest_all=True).collect()
    texts = {(r.doc_id, r.text) for r in docs.collect()}
    assert len(got) == docs.count() and all(len(r.text_sha256) == 64 for r in got)
    by_id = {r.doc_id: r for r in got}
    assert by_id[0].keep_id == 1 and by_id[0].group_size == 3 and by_id[1].kept and not by_id[0].kept
    assert by_id[4].group_size == 3 and len(texts) == docs.count() - 1
    assert Counter(r.kept for r in got if r.doc_id == 2) == {True: 1, False: 1}


def test_keep_first_returns_whole_rows(docs):
    kept = exact_duplicates.keep_first(docs)
    assert kept.schema == docs.schema
    squeezed = ["".join((r.text or "").split()) for r in kept.collect()]
    assert len(squeezed) == len(set(squeezed)) == len({"".join((r.text or "").split()) for r in docs.collect()})


def shingles(text):
    found = (text or "").lower().split()
    return {tuple(found[i : i + 5]) for i in range(len(found) - 4)} if len(found) > 4 else {tuple(found)} - {()}


@pytest.mark.parametrize("percent", [80, 85])
def test_near_duplicates_match_brute_force(docs, percent):
    rows = docs.collect()
    root = list(range(len(rows)))
    for i, x in enumerate(rows):
        for j, y in enumerate(rows[:i]):
            a, b = shingles(x.text), shingles(y.text)
            if a and 100 * len(a & b) >= percent * len(a | b):
                root = [root[j] if r == root[i] else r for r in root]
    first = {r: min((rows[i].doc_id for i in range(len(rows)) if root[i] == r and rows[i].doc_id is not None), default=None) for r in root}
    expected = Counter((row.doc_id, len(shingles(row.text)), first[r]) for row, r in zip(rows, root))
    got = near_duplicates.near_duplicate_groups(docs, min_percent=percent).collect()
    assert Counter((r.doc_id, r.n_shingles, r.component_id) for r in got) == expected


def test_long_texts_are_sampled_for_their_sketches(spark):
    long = words(5, 9000)
    changed = [*long[:4000], "new", *long[4001:]]
    docs = spark.createDataFrame([(1, " ".join(long)), (2, " ".join(changed)), (3, " ".join(words(6, 9000)))], "doc_id long, text string")
    got = {r.doc_id: r.component_id for r in near_duplicates.near_duplicate_groups(docs).collect()}
    assert got == {1: 1, 2: 1, 3: 3}


def test_pipeline_drops_copies_from_80_percent(spark):
    base = words(8, 104)
    near, far = [*base[:94], *words(9, 10)], [*base[:89], *words(10, 15)]
    a, b = shingles(" ".join(base)), shingles(" ".join(near))
    assert 0.8 < len(a & b) / len(a | b) < 0.85
    docs = spark.createDataFrame([(n, " ".join(x)) for n, x in enumerate([base, near, far])], "doc_id long, text string")
    assert {r.doc_id for r in corpus_pipeline.near(spark, docs, "").collect()} == {0, 2}


def test_keep_one_of_each(docs):
    kept = near_duplicates.keep_one_of_each(exact_duplicates.keep_first(docs))
    assert kept.schema == docs.schema
    ids = {r.doc_id for r in kept.collect()}
    assert {1, 6, 7, 10, 1000} <= ids and not ids & {2, 4, 5, 8}


def test_repeated_passages_match_brute_force(docs):
    size, texts = repeated_passages.PASSAGE_BYTES, [((r.text or "").encode(), r.doc_id) for r in docs.collect()]
    starts = Counter(data[i : i + size] for data, _ in texts for i in range(len(data) - size + 1))
    expected = Counter()
    for data, doc_id in texts:
        gone = {i + k for i in range(len(data) - size + 1) if starts[data[i : i + size]] > 1 for k in range(size)}
        spans = sum(i - 1 not in gone for i in gone)
        expected[doc_id, len(data), len(gone), spans, bytes(b for i, b in enumerate(data) if i not in gone)] += 1
    got = repeated_passages.without_repeats(docs).collect()
    assert Counter((r.doc_id, r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in got) == expected


def test_merge_of_front_coded_runs():
    rng = random.Random(3)
    runs = [sorted("".join(rng.choices("ab", k=rng.randrange(12))).encode() for _ in range(rng.randrange(40))) for _ in range(7)]
    out = list(merged([decoded(*front_coded(run)) for run in runs]))
    strings = [string for _, _, string in out]
    assert strings == sorted(sum(runs, []))
    assert [shared for shared, _, _ in out[1:]] == [common_prefix(a, b) for a, b in zip(strings, strings[1:])]


def test_empty_tables(docs):
    none = docs.limit(0)
    assert exact_duplicates.duplicate_groups(none).count() == 0
    assert exact_duplicates.keep_first(none).count() == 0
    assert near_duplicates.near_duplicate_groups(none).count() == 0
    assert near_duplicates.keep_one_of_each(none).count() == 0
    assert repeated_passages.without_repeats(none).count() == 0
