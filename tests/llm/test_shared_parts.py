"""Repeated lines, spelling variants and the conversation trie against brute force on small made-up rows."""

import hashlib
import random
import re
from collections import Counter, defaultdict

import pytest

from campuspulse.llm import conversation_trie, repeated_lines, spelling_variants

WHITE_SPACE = " \t\n\v\f\r"


def key(line):
    return line.strip(WHITE_SPACE).encode().lower().decode()


@pytest.fixture(scope="module")
def docs(spark):
    """Shared, short, odd and very many lines; extra columns clash with working names."""
    notice, rng = "All rights reserved, é 2020.", random.Random(1)
    lines = [notice, f"\t{notice.upper()} \r", "short line", "x" * 20, "É" * 20, "é" * 20, "", " \v", "a line that two documents have"]
    texts = ["\n".join(rng.choices(lines[:-1], k=rng.randrange(6))) for _ in range(30)]
    texts += [None, "", "\n", "\n".join([notice] * 3), lines[-1], lines[-1], " ".join(["word"] * 30_000), "\n".join(map(str, range(50_000)))]
    rows = [(n, text, "x", n, [b""]) for n, text in enumerate(texts)]
    rows += [rows[3], (5, notice, None, None, None), (None, notice, None, None, None), (None, "x" * 20, None, None, None)]
    return spark.createDataFrame(rows, "doc_id long, text string, line string, n_lines int, lost array<binary>")


def test_repeated_lines_match_brute_force(docs):
    holders, rows = defaultdict(set), docs.select("doc_id", "text").collect()
    order = lambda doc_id: (doc_id is not None, doc_id or 0)
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            holders[key(line)].add(order(doc_id))
    expected = Counter()
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        goes = lambda k: len(k) >= 20 and len(holders[k]) >= 3 and max(holders[k]) != order(doc_id)
        kept = [line for line in lines if not goes(key(line))]
        expected[doc_id, "\n".join(kept), len(lines), len(lines) - len(kept)] += 1
    assert any(dropped for *_, dropped in expected)
    assert Counter(tuple(r) for r in repeated_lines.without_repeated_lines(docs).collect()) == expected


def test_digest_of_what_is_left(spark, docs, tmp_path):
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    got = repeated_lines.document_lines(spark, str(tmp_path)).collect()
    texts = Counter((r.doc_id, hashlib.sha256(r.text.encode()).hexdigest()) for r in repeated_lines.without_repeated_lines(docs).collect())
    assert Counter((r.doc_id, r.kept_sha256) for r in got) == texts


def distance_one(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def changed(word, rng):
    place = rng.randrange(len(word) + 1)
    return word[:place] + rng.choice(["", "a", "é"]) + word[place + rng.randrange(2) :]


@pytest.mark.parametrize("block_words", [4096, 3])
def test_variants_match_brute_force(spark, monkeypatch, block_words):
    """With small blocks, words of a common half are looked up in several of them."""
    monkeypatch.setattr(spelling_variants, "BLOCK_WORDS", block_words)
    rng, texts = random.Random(2), [None, "", "été 12 Éclairs-éclairs", "abc" * 3000]
    for base in ["language", "learning", "abcabcab", "aaaaaaa", "éclairs"]:
        variants = [base] + [changed(base, rng) for _ in range(12)]
        variants += [changed(word, rng) for word in variants]
        texts += [" ".join([word.upper()] * rng.choice([1, 2, 3, 7, 20, 120])) for word in variants]
    docs = spark.createDataFrame([(text, 1, "x") for text in texts * 2], "text string, n int, word string")
    counts = Counter(word for text in texts * 2 for word in re.findall("[A-Za-zÀ-ÿ]+", (text or "").encode().lower().decode()))
    counts = {word: n for word, n in counts.items() if n >= 5 and len(word) >= 6}
    near = {word: [other for other in counts if distance_one(word, other)] for word in counts}
    form = {}
    for word, others in near.items():
        best = min(others, key=lambda other: (-counts[other], other), default=None)
        form[word] = best if best and counts[best] >= 5 * counts[word] else None

    def root(word):
        return root(form[word]) if form[word] else word

    expected = {(word, form[word], root(word), counts[word], len(near[word]), counts.get(form[word])) for word in counts}
    assert len({root(word) for word in counts}) < len(counts)
    assert {tuple(r) for r in spelling_variants.spelling_variants(docs).collect()} == expected


def brute_trie(turns, forks):
    own, members, ends, children = defaultdict(list), defaultdict(list), defaultdict(list), defaultdict(set)
    for conv_id, turn, role, text in turns:
        if conv_id is not None:
            own[conv_id].append(((turn is not None, turn or 0), role or "", text or ""))
    own = {c: [tuple(turn[1:]) for turn in sorted(rows)] for c, rows in own.items()}
    for c in {*own, *forks}:
        base, head = forks.get(c, (None, 0))
        path = tuple(own.get(base, [])[:head] + own.get(c, [])[head:])
        ends[path].append(c)
        for depth in range(len(path) + 1):
            members[path[:depth]].append(c)
            if depth:
                children[path[: depth - 1]].add(path[:depth])
    rows, below = set(), {}
    for path in sorted(members, key=len, reverse=True):
        found = members[path]
        leaves = sum(below[child][0] for child in children[path]) or 1
        saved = sum(below[child][1] for child in children[path]) + (len(found) - 1) * (len(path[-1][1]) if path else 0)
        below[path] = leaves, saved
        digest = hashlib.sha256(",".join(map(str, sorted(ends[path]))).encode()).hexdigest()
        parent = min(members[path[:-1]]) if path else None
        rows.add((min(found), len(path), parent, len(found), len(children[path]), leaves, saved, digest))
    return rows


def test_trie_matches_brute_force(spark):
    """Made-up chat turns; conversation 7 is long, and without merging small parts it lies in several of them."""
    rng = random.Random(3)
    turns = [(c, t, rng.choice(["user", None]), rng.choice(["hi", "hello", "", None, "🙂"])) for c in range(40) for t in range(rng.randrange(6))]
    turns += [(7, 100 + t, "user", f"turn {t % 5}") for t in range(600)]
    turns += [(50, None, "user", "first"), (50, 0, "user", "second"), (None, 1, "user", "nobody's"), (51, 1, "user", "long " * 20_000)]
    forks = {c: (c - c % 10, rng.randrange(5)) for c in range(45)} | {60: (7, 450), 61: (7, 300), 62: (999, 2), 8: (None, 2), 52: (7, 0)}
    turn_rows = spark.createDataFrame([(*row, "x") for row in turns], "conv_id long, turn int, role string, text string, node string")
    fork_rows = spark.createDataFrame([(c, *fork) for c, fork in forks.items()], "conv_id long, base_id long, head int")
    expected = brute_trie(turns, forks)
    setting = "spark.sql.adaptive.coalescePartitions.enabled"
    for merged in ("false", "true"):
        spark.conf.set(setting, merged)
        got = conversation_trie.prefix_trie(turn_rows, fork_rows).drop("turn").collect()
        assert len(got) == len(expected) and {tuple(r) for r in got} == expected


def test_empty_tables_have_defined_results(spark, docs):
    none = docs.limit(0)
    assert repeated_lines.without_repeated_lines(none).count() == 0
    assert spelling_variants.spelling_variants(none).count() == 0
    turns = spark.createDataFrame([], "conv_id long, turn int, role string, text string")
    assert conversation_trie.prefix_trie(turns, turns.selectExpr("conv_id", "conv_id AS base_id", "turn AS head")).count() == 0
