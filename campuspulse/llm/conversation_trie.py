"""A prefix trie of conversations that share their first turns.

A conversation may be a fork: it takes the first turns of another one, its
base, and goes on with turns of its own.  The trie has one node per distinct
sequence of first turns.  No fork is ever written out:

1. A run of turns has a fingerprint, a pair of its length and the sum of its
   turns' digests, each times a power of its position, modulo four primes.  Two
   runs in a row have the fingerprint ``sum_1 + power(length_1) * sum_2``, so
   prefixes are combined from those of parts, and a fork's from its base's first
   turns and its own last ones.
2. Prefixes meet by fingerprint.  A node's members must also agree in the digest
   of their last turn and in the prefix before it, and the node refers to the
   stored turn it ends with.
3. What lies below a node is summed without walking the trie.  Every node
   belongs to its smallest member, whose nodes are the end of its own path, so a
   node's subtree is the sum over its members of all that belongs to them, less
   what its smallest member has above it.

Turns are split into parts of equal size by conversation and turn, so one long
conversation is spread over many tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from campuspulse.llm.tables import written
from campuspulse.operators.scan import running_total

# The largest primes below 2 ** 31, and a base for each.
PRIMES = (2147483647, 2147483629, 2147483587, 2147483579)
BASES = (1103515245, 1812433253, 1566083941, 1664525)
FIELDS = range(len(PRIMES))
NODES_PER_PART = 4096


def _power(field: int, exponent: Column) -> Column:
    """``BASES[field] ** exponent`` modulo its prime, by repeated squaring."""
    base, prime = BASES[field], PRIMES[field]
    squares = F.array(*[F.lit(pow(base, 1 << bit, prime)).cast("long") for bit in range(40)])

    def step(product: Column, bit: Column) -> Column:
        used = F.getbit(exponent.cast("long"), bit) == 1
        return F.when(used, product * F.get(squares, bit) % prime).otherwise(product)

    return F.when(exponent == 0, F.lit(1).cast("long")).otherwise(F.aggregate(F.sequence(F.lit(0), F.lit(39)), F.lit(1).cast("long"), step))


def _inverse_power(field: int, exponent: Column) -> Column:
    """``BASES[field] ** -exponent``: the order of the group of units is the prime less one."""
    return _power(field, F.when(exponent == 0, 0).otherwise(F.lit(PRIMES[field] - 1) - exponent % (PRIMES[field] - 1)))


def _each(combine) -> Column:
    return F.array(*[combine(field) for field in FIELDS])


def _table(base: int, prime: int, size: int) -> np.ndarray:
    """``base ** i`` modulo ``prime`` for all ``i`` below ``size``."""
    powers = np.ones(1, np.uint64)
    while powers.size < size:
        powers = np.concatenate([powers, powers * np.uint64(pow(base, powers.size, prime)) % np.uint64(prime)])
    return powers[:size]


def _prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Fingerprints of all prefixes of conversations within one sorted part."""
    part, open_id, open_length, open_sums = TaskContext.get().partitionId(), None, 0, [0] * len(PRIMES)
    for batch in batches:
        size = batch.num_rows
        if not size:
            continue
        ids = batch.column(0).to_numpy(zero_copy_only=False)
        words = np.frombuffer(bytes.fromhex("".join(batch.column(1).to_pylist())), ">u4").reshape(size, -1)
        new = np.concatenate([[ids[0] != open_id], ids[1:] != ids[:-1]])
        starts = np.maximum.accumulate(np.where(new, np.arange(size), 0))
        continued = np.cumsum(new) == 0
        places = np.arange(size) - starts + 1 + np.where(continued, open_length, 0)
        columns = []
        for field, (base, prime) in enumerate(zip(BASES, PRIMES)):
            p = np.uint64(prime)
            sums = np.zeros(size + 1, np.uint64)
            np.cumsum(words[:, field].astype(np.uint64) % p * _table(base, prime, size) % p, out=sums[1:])
            sums %= p
            back = _table(pow(base, -1, prime), prime, size)[starts]
            after = (sums[1:] + p - sums[starts]) % p * back % p
            scale, before = np.uint64(pow(base, open_length, prime)), np.uint64(open_sums[field])
            after = np.where(continued, (before + scale * after) % p, after)
            previous = np.where(new, np.uint64(0), np.concatenate([[before], after[:-1]]))
            open_sums[field] = int(after[-1])
            columns += [after.astype(np.int64), previous.astype(np.int64)]
        open_id, open_length = ids[-1], int(places[-1])
        lists = [np.stack(columns[k::2], 1).ravel() for k in (0, 1)]
        offsets = pa.array(np.arange(size + 1, dtype=np.int32) * len(PRIMES))
        lists = [pa.ListArray.from_arrays(offsets, pa.array(values)) for values in lists]
        arrays = [batch.column(0), pa.array(np.full(size, part)), pa.array(places), *lists, batch.column(1), batch.column(2)]
        yield pa.RecordBatch.from_arrays(arrays, names=["conv_id", "part", "place", "sums", "before", "digest", "chars"])


def turn_prefixes(turns: DataFrame) -> DataFrame:
    """One row per turn: ``conv_id, place, sums, before, digest, chars``.

    ``place`` counts a conversation's turns from 1; ``sums`` is the fingerprint
    of its turns up to this one and ``before`` without this one.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    content = F.concat(F.length(role).cast("string"), F.lit(":"), role, text)
    digests = turns.filter("conv_id IS NOT NULL").select(
        "conv_id", "turn", F.substring(F.sha2(F.encode(content, "UTF-8"), 256), 1, 32).alias("digest"), F.length(text).alias("chars"),
        F.monotonically_increasing_id().alias("row"),
    )
    digests = written(digests, "turn-digests")
    order = ["conv_id", F.col("turn").asc_nulls_first(), "digest", "row"]
    id_type = turns.schema["conv_id"].dataType.simpleString()
    rows = written(
        digests.repartitionByRange(*order).sortWithinPartitions(*order).select("conv_id", "digest", "chars").mapInArrow(
            _prefixes,
            f"conv_id {id_type}, part bigint, place bigint, sums array<bigint>, before array<bigint>, digest string, chars int",
        ),
        "turn-prefixes",
    )
    # A part's edge cuts one conversation at most, so there are no more rows to carry over than parts.
    conversation = Window.partitionBy("conv_id")
    earlier = conversation.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    carried = (
        rows.groupBy("conv_id", "part").agg(F.max("place").alias("turns"), F.max_by("sums", "place").alias("sums"))
        .withColumn("parts", F.count("*").over(conversation)).filter("parts > 1")
        .withColumn("skipped", F.coalesce(F.sum("turns").over(earlier), F.lit(0)))
        .withColumn("scale", _each(lambda k: _power(k, F.col("skipped"))))
    )
    carry = _each(lambda k: F.coalesce(F.sum(F.col("scale")[k] * F.col("sums")[k] % PRIMES[k]).over(earlier), F.lit(0)) % PRIMES[k])
    carried = carried.select("conv_id", "part", "skipped", "scale", carry.alias("carry"))
    shifted = lambda name: F.when(F.col("skipped").isNull(), F.col(name)).otherwise(
        _each(lambda k: (F.col("carry")[k] + F.col("scale")[k] * F.col(name)[k]) % PRIMES[k])
    )
    return rows.join(carried, ["conv_id", "part"], "left").select(
        "conv_id", (F.col("place") + F.coalesce("skipped", F.lit(0))).alias("place"),
        shifted("sums").alias("sums"), shifted("before").alias("before"), "digest", "chars",
    )


def fork_prefixes(turns: DataFrame, forks: DataFrame) -> DataFrame:
    """Prefixes of all conversations, forks included: ``conv_id, depth, node, parent, digest, chars, turn``.

    ``node`` and ``parent`` are fingerprints, null for the parent of an empty
    prefix; ``turn`` says where the last turn is stored.
    """
    own = turn_prefixes(turns)
    own = written(own, "conversation-prefixes")
    ids = own.filter("place = 1").select("conv_id", F.lit(None).cast(own.schema["conv_id"].dataType).alias("base_id"), F.lit(0).alias("head"))
    forks = forks.select("conv_id", "base_id", F.coalesce("head", F.lit(0)).cast("int").alias("head")).filter("conv_id IS NOT NULL")
    forks = ids.union(forks).groupBy("conv_id").agg(F.max_by("base_id", "head").alias("base_id"), F.max("head").alias("head"))

    stored = own.select(F.col("conv_id").alias("base_id"), *[c for c in own.columns if c != "conv_id"])
    steps = forks.filter("head > 0").select("conv_id", "base_id", F.explode(F.sequence(F.lit(1).cast("long"), F.col("head").cast("long"))).alias("place"))
    heads = steps.join(stored, ["base_id", "place"])
    shared = heads.groupBy("conv_id").agg(F.max("place").alias("shared"), F.max_by("sums", "place").alias("base_sums"))
    replaced = own.select("conv_id", F.col("place").alias("head"), F.col("sums").alias("own_sums"))
    none = F.array(*[F.lit(0).cast("long")] * len(PRIMES))
    joints = (
        forks.join(shared, "conv_id", "left").join(replaced, ["conv_id", "head"], "left")
        .withColumn("shared", F.coalesce("shared", F.lit(0)))
        .withColumn("scale", _each(lambda k: _inverse_power(k, F.col("head") - F.col("shared"))))
        .withColumn("base_sums", F.coalesce("base_sums", none)).withColumn("own_sums", F.coalesce("own_sums", none))
    )
    joints = written(joints, "conversation-joints")

    # base + (own - own head) * scale, where scale moves the turns up if the base is shorter than the head.
    joined = lambda name: _each(
        lambda k: (F.col("base_sums")[k] + (F.col(name)[k] + PRIMES[k] - F.col("own_sums")[k]) % PRIMES[k] * F.col("scale")[k]) % PRIMES[k]
    )
    last = own.join(joints, "conv_id").filter("place > head").select(
        "conv_id", (F.col("place") - F.col("head") + F.col("shared")).alias("depth"), joined("sums").alias("node"),
        joined("before").alias("parent"), "digest", "chars", F.struct("conv_id", "place").alias("turn"),
    )
    first = heads.select(
        "conv_id", F.col("place").alias("depth"), F.col("sums").alias("node"), F.col("before").alias("parent"), "digest", "chars",
        F.struct(F.col("base_id").alias("conv_id"), "place").alias("turn"),
    )
    root = joints.select(
        "conv_id", F.lit(0).cast("long").alias("depth"), none.alias("node"), F.lit(None).cast("array<bigint>").alias("parent"),
        F.lit("").alias("digest"), F.lit(0).alias("chars"), F.lit(None).cast(first.schema["turn"].dataType).alias("turn"),
    )
    return root.unionByName(first).unionByName(last)


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Ids of one node in a row as comma-joined text, from rows sorted by node and id."""
    for batch in batches:
        nodes, ids = batch.column(0).to_pylist(), batch.column(1).to_pylist()
        starts = [i for i, node in enumerate(nodes) if not i or node != nodes[i - 1]]
        rows = [(nodes[a], ids[a], ",".join(map(str, ids[a:b]))) for a, b in zip(starts, [*starts[1:], len(ids)])]
        columns = zip(*rows) if rows else ((), (), ())
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.string(), batch.column(1).type, pa.string()))], names=["node", "first", "ids"])


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each node's pieces in a row."""
    open_node, digest = None, None
    for batch in batches:
        done = []
        for node, piece in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            if node == open_node:
                digest.update(b"," + piece.encode())
            else:
                if digest:
                    done.append((open_node, digest.hexdigest()))
                open_node, digest = node, hashlib.sha256(piece.encode())
        yield _digest_batch(done)
    if digest:
        yield _digest_batch([(open_node, digest.hexdigest())])


def _digest_batch(rows: list[tuple[str, str]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, pa.string()) for c in (zip(*rows) if rows else ((), ()))], names=["node", "ends_sha256"])


def _end_digests(prefixes: DataFrame) -> DataFrame:
    """``node, ends_sha256``: digest of the sorted ids of the conversations that end at a node."""
    ends = prefixes.groupBy("conv_id").agg(F.max(F.struct("depth", "node")).alias("end"))
    ends = ends.select(_name(F.col("end.depth"), F.col("end.node")).alias("node"), "conv_id")
    pieces = ends.repartitionByRange("node", "conv_id").sortWithinPartitions("node", "conv_id")
    pieces = pieces.mapInArrow(_pieces, f"node string, first {ends.schema['conv_id'].dataType.simpleString()}, ids string")
    pieces = pieces.repartition("node").sortWithinPartitions("node", "first").select("node", "ids")
    return pieces.mapInArrow(_digests, "node string, ends_sha256 string")


def _name(depth: Column, sums: Column) -> Column:
    """A node's depth and fingerprint as text."""
    return F.concat_ws(".", depth.cast("string"), *[F.conv(sums[k].cast("string"), 10, 36) for k in FIELDS])


def prefix_trie(turns: DataFrame, forks: DataFrame) -> DataFrame:
    """One row per distinct sequence of first turns.

    ``turns`` has ``conv_id, turn, role, text``; a conversation's turns are
    ordered by ``turn``, null first, and equal numbers by a digest of the
    content.  Null roles and texts are empty; rows without a ``conv_id`` belong
    to no conversation.  ``forks`` has ``conv_id, base_id, head``: the
    conversation's first ``head`` turns are those of its base instead of its own
    (all of them if the base has fewer, none if there is no base).  Of several
    rows for one conversation that with the largest head counts.  Conversations
    without turns are members of the root, which has no turns.

    Columns: ``conv_id`` (smallest member), ``depth``, ``parent_conv_id``,
    ``n_convs``, ``n_children``, ``n_leaves`` and ``saved_tokens`` (characters of
    turns that a shared prefix holds once instead of per member) of the subtree,
    ``ends_sha256`` (digest of the ids that end here) and ``turn``, the stored
    turn that the sequence ends with.
    """
    prefixes = written(fork_prefixes(turns, forks), "trie-prefixes")
    nodes = prefixes.groupBy("depth", "node", "parent", "digest").agg(
        F.count("*").alias("n_convs"), F.min("conv_id").alias("conv_id"), F.max("chars").alias("chars"), F.min("turn").alias("turn")
    )
    nodes = written(nodes.withColumn("saved", (F.col("n_convs") - 1) * F.col("chars")), "trie-nodes")
    children = nodes.filter("depth > 0").groupBy((F.col("depth") - 1).alias("depth"), F.col("parent").alias("node")).agg(
        F.count("*").alias("n_children")
    )
    nodes = nodes.join(children, ["depth", "node"], "left").withColumn("n_children", F.coalesce("n_children", F.lit(0)).cast("long"))
    nodes = running_total(nodes, ["conv_id"], ["depth"], "saved", F.floor(F.col("depth") / NODES_PER_PART), "saved_so_far")
    nodes = written(nodes, "trie-children")

    owned = nodes.groupBy("conv_id").agg(F.sum("saved").alias("saved"), F.count_if(F.col("n_children") == 0).alias("leaves"))
    below = prefixes.join(owned, "conv_id").groupBy("depth", "node").agg(F.sum("saved").alias("below"), F.sum("leaves").alias("n_leaves"))
    parents = nodes.select((F.col("depth") + 1).alias("depth"), F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    ends = _end_digests(prefixes)
    return (
        nodes.join(below, ["depth", "node"]).join(parents, ["depth", "parent"], "left")
        .withColumn("name", _name(F.col("depth"), F.col("node"))).join(ends.withColumnRenamed("node", "name"), "name", "left")
        .select(
            "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves",
            (F.col("below") - F.col("saved_so_far") + F.col("saved")).alias("saved_tokens"),
            F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256"), "turn",
        )
    )
