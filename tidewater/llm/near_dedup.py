"""Near-duplicate documents by a chosen-path similarity join.

A document is the set of its word shingles. Documents with equal sets are
joined first, and one of each class goes on. Every set gets a sketch of 64
minwise tokens, on which a few independent trees are grown: a node selects
one of the 64 places, sometimes two, and its documents branch by the token
they have there, so similar documents tend to stay together. Nodes with many
documents branch again; the documents of the other nodes are all compared by
their sketches. Those that come near the threshold make candidate groups,
within which the full sets decide about every link.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.components import connected_components, in_block_pairs, smallest_linked
from tidewater.llm.text import read_table
from tidewater.operators.ranking import stable

PLACES = 64
TREES, DEPTH, NODE_ROWS = 10, 3, 200
BLOCK_ROWS, TEXT_BLOCK_ROWS = 300, 60
CHUNK_BYTES = 1 << 20

_rng = np.random.default_rng(17)
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_PLACE_FLIP = _rng.integers(0, 1 << 32, PLACES, np.uint32)
_PLACE_FACTOR = _rng.integers(0, 1 << 32, PLACES, np.uint32) | np.uint32(1)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingle_sets(texts: list[str | None], size: int) -> list[np.ndarray]:
    """The distinct shingles of ``size`` words of each text as sorted 64-bit
    hashes. Words end at ASCII white space; A to Z are lower-cased. A text of
    fewer words is one shingle, a text without words has none."""
    out, chunk, length = [], [], 0
    for text in texts:
        data = (text or "").encode().lower()
        chunk.append(data)
        length += len(data)
        if length > CHUNK_BYTES:
            out += _chunk_sets(chunk, size)
            chunk, length = [], 0
    return out + _chunk_sets(chunk, size)


def _chunk_sets(chunk: list[bytes], size: int) -> list[np.ndarray]:
    data = np.frombuffer(b" " + b" ".join(chunk) + b" ", np.uint8)
    space = _SPACE[data]
    starts = np.flatnonzero(space[:-1] & ~space[1:]) + 1
    ends = np.flatnonzero(~space[:-1] & space[1:]) + 1
    # Sums of bytes times powers of a base: a word's hash is a difference of
    # two sums, moved to the same power.
    powers = np.cumprod(np.full(len(data), _BASE, np.uint64))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers)])
    back = np.cumprod(np.full(len(data), _BASE_INVERSE, np.uint64))
    words = _mixed((sums[ends] - sums[starts]) * back[starts])
    bounds = np.searchsorted(starts, np.cumsum([1, *(len(d) + 1 for d in chunk)]))
    factors = [np.uint64((2 * k + 3) * _BASE % (1 << 64)) for k in range(size)]
    grams = np.zeros(len(words), np.uint64)
    for k, factor in enumerate(factors):
        grams[:len(words) - k] += words[k:] * factor
    grams = _mixed(grams)
    out = []
    for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        if b - a >= size:
            out.append(np.unique(grams[a:b - size + 1]))
        else:
            whole = sum((words[a + k:a + k + 1] * factors[k] for k in range(b - a)), np.zeros(min(1, b - a), np.uint64))
            out.append(_mixed(whole))
    return out


def minwise(shingles: np.ndarray) -> bytes:
    """The 64 minwise tokens of a set."""
    low = shingles.astype(np.uint32)
    best = np.full(PLACES, 0xFFFFFFFF, np.uint32)
    for start in range(0, len(low), 4096):
        part = (low[start:start + 4096, None] ^ _PLACE_FLIP) * _PLACE_FACTOR
        best = np.minimum(best, part.min(axis=0))
    return best.tobytes()


def profile(text: Column, size: int) -> Column:
    """A set's number of shingles, two hashes that tell sets apart, and its sketch."""
    @F.arrow_udf("struct<n: bigint, a: bigint, b: bigint, sketch: binary>")
    def found(texts: pa.Array) -> pa.Array:
        n, a, b, sketches = [], [], [], []
        for start in range(0, len(texts), 200):
            for s in shingle_sets(texts[start:start + 200].to_pylist(), size):
                n.append(len(s))
                a.append(int(s.sum(dtype=np.uint64).view(np.int64)))
                b.append(int(np.bitwise_xor.reduce(_mixed(s + np.uint64(1)), initial=np.uint64(0)).view(np.int64)))
                sketches.append(minwise(s) if len(s) else None)
        return pa.StructArray.from_arrays([pa.array(n, pa.int64()), pa.array(a, pa.int64()), pa.array(b, pa.int64()),
                                           pa.array(sketches, pa.binary())], ["n", "a", "b", "sketch"])

    return found(text)


def branches(sketch: Column, nodes: Column, threshold: float) -> Column:
    """The child nodes of a document at the nodes it has reached.

    A node selects 1 / threshold places on average, so that two documents at
    the threshold meet again in one child on average.
    """
    second = int((1 / threshold - 1) * (1 << 32))

    @F.arrow_udf("array<bigint>")
    def found(sketches: pa.Array, nodes: pa.Array) -> pa.Array:
        sizes = np.diff(nodes.offsets.to_numpy())
        at = nodes.flatten().to_numpy(zero_copy_only=False).astype(np.int64).view(np.uint64)
        tokens = np.frombuffer(b"".join(sketches.to_pylist()), np.uint32).reshape(-1, PLACES)
        row = np.repeat(np.arange(len(sizes)), sizes)
        choice = _mixed(at + np.uint64(_BASE))
        places = (choice % np.uint64(PLACES)).astype(np.int64)
        others = ((choice >> np.uint64(8)) % np.uint64(PLACES)).astype(np.int64)
        more = (choice >> np.uint64(32)) < second
        child = lambda place: _mixed(choice ^ _mixed((tokens[row, place].astype(np.uint64) << np.uint64(8)) + place.astype(np.uint64)))
        every = np.concatenate([child(places), child(others)[more]]).view(np.int64)
        rows = np.concatenate([row, row[more]])
        order = np.argsort(rows, kind="stable")
        offsets = np.concatenate([[0], np.cumsum(np.bincount(rows, minlength=len(sizes)))])
        return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(every[order]))

    return found(sketch, nodes)


_EDGES = "array<struct<a: bigint, b: bigint>>"


def _star(ids: np.ndarray, blocks: np.ndarray, linked: np.ndarray) -> list[dict]:
    """Links that join the members as ``linked`` does, to the smallest id reached.

    A block tells its own links where it meets itself. Where two blocks meet,
    only the smallest ids of the parts that each consists of are joined, so
    the links of a large group stay about as many as its members.
    """
    some, two = np.flatnonzero(linked.any(axis=1)), np.ptp(blocks) > 0
    ids, blocks, linked = ids[some], blocks[some], linked[np.ix_(some, some)]
    roots = smallest_linked(linked, ids)
    if two:
        ids = smallest_linked(linked & (blocks[:, None] == blocks), ids)
    return [{"a": i, "b": r} for i, r in sorted(set(zip(ids.tolist(), roots.tolist()))) if i != r]


def alike(members: Column, min_share: float) -> Column:
    """Links each member (``id``, ``block``, ``sketch``) of a node that agrees with others
    in ``min_share`` of the places to the smallest id it reaches."""
    @F.arrow_udf(_EDGES)
    def found(groups: pa.Array) -> pa.Array:
        out = []
        for group in groups:
            ids, blocks = (group.values.field(i).to_numpy(zero_copy_only=False) for i in (0, 1))
            tokens = np.frombuffer(b"".join(group.values.field(2).to_pylist()), np.uint32).reshape(-1, PLACES)
            agree = np.zeros((len(ids), len(ids)), np.uint8)
            for k in range(PLACES):
                agree += tokens[:, k, None] == tokens[None, :, k]
            linked = agree >= min_share * PLACES
            np.fill_diagonal(linked, False)
            out.append(_star(ids, blocks, linked))
        return pa.array(out, pa.list_(pa.struct([("a", pa.int64()), ("b", pa.int64())])))

    return found(members)


def shared_counts(sets: list[np.ndarray]) -> np.ndarray:
    """Sizes of all intersections, as products of a members-by-shingles matrix."""
    tokens, column, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    row = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    common = times > 1  # a shingle of one text is in no intersection
    number = np.cumsum(common) - 1
    keep = common[column]
    row, column = row[keep], number[column[keep]]
    out, width = np.zeros((len(sets), len(sets)), np.int64), 1 << 15
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    for start in range(0, int(common.sum()), width):
        a, b = np.searchsorted(column, [start, start + width])
        part = np.zeros((len(sets), width), np.float32)
        part[row[a:b], column[a:b] - start] = 1
        out += (part @ part.T).astype(np.int64)
    return out


def truly_alike(members: Column, size: int, percent: int) -> Column:
    """Like ``alike``, for texts (``id``, ``block``, ``text``) by their full sets."""
    @F.arrow_udf(_EDGES)
    def found(groups: pa.Array) -> pa.Array:
        out = []
        for group in groups:
            ids, blocks = (group.values.field(i).to_numpy(zero_copy_only=False) for i in (0, 1))
            sets = shingle_sets(group.values.field(2).to_pylist(), size)
            n = np.array([len(s) for s in sets])
            shared = shared_counts(sets)
            linked = 100 * shared >= percent * (n[:, None] + n[None, :] - shared)
            np.fill_diagonal(linked, False)
            out.append(_star(ids, blocks, linked))
        return pa.array(out, pa.list_(pa.struct([("a", pa.int64()), ("b", pa.int64())])))

    return found(members)


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 5,
                    percent: int = 80) -> DataFrame:
    """One row per document: its id, ``n_shingles``, ``component_id``, the
    smallest id it reaches over links, and ``kept``, whether that is itself.

    Two documents link if their sets of ``shingle``-word shingles share at
    least ``percent`` per cent of their union. Texts without words link with
    nothing. Ids are integers and tell documents apart; rows without one are
    left out, and copies of a row count once.
    """
    threshold = percent / 100
    docs = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).where("id is not null")
    sets = stable(docs.withColumn("p", profile(F.col("text"), shingle)).select("id", "p.*").dropDuplicates(["id"]))
    classes = sets.where("n > 0").groupBy("n", "a", "b").agg(F.min_by("sketch", "id").alias("sketch"), F.min("id").alias("id"))
    first = stable(classes.select("id", "sketch"))

    trees = F.array(*[F.lit(t) for t in range(TREES)]).cast("array<bigint>")
    reached, met = first.withColumn("nodes", trees), None
    for depth in range(DEPTH):
        children = reached.select("id", "sketch", F.explode(branches(F.col("sketch"), F.col("nodes"), threshold)).alias("node"))
        sizes = stable(children.groupBy("node").agg(F.count(F.lit(1)).alias("n")).where("n > 1"))
        large = sizes.where(F.col("n") > NODE_ROWS)
        last = depth == DEPTH - 1 or large.isEmpty()
        nodes = sizes if last else sizes.where(F.col("n") <= NODE_ROWS)
        found = children.join(nodes.select("node"), "node")
        met = found if met is None else met.unionByName(found)
        if last:
            break
        # Sketches are joined anew, as a document has several nodes.
        further = children.select("id", "node").join(large.select("node"), "node").groupBy("id").agg(F.collect_set("node").alias("nodes"))
        reached = first.join(stable(further), "id")
    blocks = in_block_pairs(met, "node", "id", BLOCK_ROWS).groupBy("node", "low", "high").agg(
        F.collect_list(F.struct("id", "block", "sketch")).alias("members"))
    # Sketches of sets at the threshold fall so far below it once in 100,000 times.
    min_share = threshold - 4.3 * math.sqrt(threshold * (1 - threshold) / PLACES)
    groups = connected_components(blocks.select(F.inline(alike(F.col("members"), min_share))))

    texts = docs.join(groups.withColumnRenamed("node", "id"), "id").dropDuplicates(["id"])
    blocks = in_block_pairs(texts, "component", "id", TEXT_BLOCK_ROWS).groupBy("component", "low", "high").agg(
        F.collect_list(F.struct("id", "block", "text")).alias("members"))
    links = blocks.select(F.inline(truly_alike(F.col("members"), shingle, percent)))
    components = connected_components(links).withColumnRenamed("node", "first")

    copies = sets.where("n > 0").groupBy("n", "a", "b").agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("copies"))
    out = sets.select("id", "n", "a", "b").join(copies.where("copies > 1").drop("copies"), ["n", "a", "b"], "left")
    out = out.select("id", "n", F.coalesce("first", "id").alias("first")).join(components, "first", "left")
    component = F.coalesce("component", "first")
    return out.select(F.col("id").alias(id_col), F.col("n").alias("n_shingles"), component.alias("component_id"),
                      (component == F.col("id")).alias("kept"))


def document_near_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups by three-word shingles, linked from 85 per cent."""
    return near_duplicates(read_table(spark, tables_dir, "documents"), shingle=3, percent=85)
