"""Ranked search of documents for many items at once, by pipelined term partitioning.

The terms of all items are dealt to owners by how many documents hold them:
rare terms first, very common ones last. Documents are dealt to shards. For
every shard a bundle of items passes through the owners one after another and
takes with it a sparse accumulator: the documents found so far and their
scores. Each owner adds the contributions of its own terms. Before the bundle
moves on, documents that even the terms still to come could not bring among an
item's best are let go, so accumulators stay small and the result exact.

All arithmetic is on integers, so that the order of additions changes nothing.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.llm.text import broadcast_if_small, read_table, term_counts
from tidewater.operators.ranking import stable

SHARD_ROWS, BUNDLE_ITEMS = 8192, 256
#: The largest share of documents that hold a term of the first and of the second owner; the third has the rest.
OWNER_SHARES = (0.01, 0.1)
#: No document gets more than this times a term's weight from the term.
MOST_PER_WEIGHT = 1_000_000

_TERMS = "array<struct<item bigint, term bigint, times bigint, weight bigint, owner int>>"
_FOUND = "array<struct<item bigint, row bigint, id bigint, score bigint>>"
_BUNDLE = f"bundle bigint, shard bigint, terms {_TERMS}, found {_FOUND}"


def _visit(bundle: pa.Table, postings: pa.Table, owner: int, best: int) -> pa.Table:
    """One owner adds its terms' contributions to a bundle's accumulators."""
    whole = lambda column: column.to_numpy(zero_copy_only=False)
    terms, found = (bundle[name].combine_chunks().flatten() for name in ("terms", "found"))
    postings = postings.sort_by("term")
    term, row, doc_id, value = (postings[name].to_numpy() for name in ("term", "row", "id", "value"))
    item_of, row_of, id_of, score_of = (whole(found.field(name)) for name in ("item", "row", "id", "score"))
    rows, first, place = np.unique(np.concatenate([row, row_of]), return_index=True, return_inverse=True)
    ids, place, known = np.concatenate([doc_id, id_of])[first], place[:len(row)], place[len(row):]

    wanted = np.stack([whole(terms.field(name)) for name in ("item", "term", "times", "weight", "owner")])
    wanted = wanted[:, np.argsort(wanted[0], kind="stable")]
    items, starts = np.unique(wanted[0], return_index=True)
    order = np.argsort(item_of, kind="stable")
    kept = []
    for item, (_, numbers, times, weights, owners) in zip(items.tolist(), np.split(wanted, starts[1:], axis=1)):
        scores = np.zeros(len(rows), np.int64)
        mine = order[slice(*np.searchsorted(item_of, [item, item + 1], sorter=order))]
        scores[known[mine]] = score_of[mine]
        own = owners == owner
        for number, n in zip(numbers[own].tolist(), times[own].tolist()):
            a, b = np.searchsorted(term, [number, number + 1])
            scores[place[a:b]] += n * value[a:b]  # a document has one posting of a term
        to_come = int((times * weights)[owners > owner].sum()) * MOST_PER_WEIGHT
        some = np.flatnonzero(scores)
        if len(some) > best:
            least = np.partition(scores[some], len(some) - best)[len(some) - best]
            some = some[scores[some] + to_come >= least]
        if to_come == 0:
            some = some[np.lexsort((ids[some], -scores[some]))[:best]]
        kept.append((np.full(len(some), item), rows[some], ids[some], scores[some]))
    parts = [pa.array(np.concatenate(part) if kept else np.zeros(0, np.int64), pa.int64()) for part in (zip(*kept) if kept else [()] * 4)]
    every = pa.StructArray.from_arrays(parts, ["item", "row", "id", "score"])
    return bundle.set_column(3, "found", pa.ListArray.from_arrays(pa.array([0, len(every)], pa.int32()), every))


def _visits(owner: int, best: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    return lambda bundle, postings: _visit(bundle, postings, owner, best)


def ranked_search(docs: DataFrame, items: DataFrame, best: int = 20, id_col: str = "doc_id", text_col: str = "text",
                  item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """The ``best`` highest-scoring documents of each item: item, ``rank`` from
    1, document id and ``score``; equal scores by ascending id.

    Terms are runs of ASCII letters, digits and characters beyond ASCII; only
    A to Z are lower-cased. A term counts more the fewer documents hold it, and
    in long documents less. Documents without a common term are no results, so
    an item can have fewer rows or none. Missing texts have no terms. Every row
    of ``docs`` with an id is a document, also a repeated one; rows of
    ``items`` with the same id are one item with the terms of all its different
    texts.
    """
    queries = items.select(F.col(item_col).alias("key"), F.col(item_text_col).alias("text")).distinct()
    queries = queries.select("key", F.inline(term_counts(F.col("text"))["terms"])).withColumnRenamed("term", "word")
    queries = stable(queries.groupBy("key", "word").agg(F.sum("tf").alias("times")))
    keys = stable(queries.select("key").distinct().withColumn("item", F.monotonically_increasing_id()))
    terms = stable(queries.select("word").distinct().withColumn("term", F.monotonically_increasing_id()))

    texts = docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    counted = texts.where("id is not null").withColumn("found", term_counts(F.col("text")))
    postings = counted.select("row", "id", "found.n", F.inline("found.terms")).withColumnRenamed("term", "word")
    postings = stable(postings.join(broadcast_if_small(terms), "word").drop("word"))

    held = postings.groupBy("term").agg(F.count(F.lit(1)).alias("df"), F.sum("tf").alias("total")).join(terms, "term")
    held = stable(held)
    whole = held.where(F.octet_length("word") == 0).first()
    n_docs, n_terms = (whole["df"], whole["total"]) if whole else (0, 1)
    weight = F.floor(1000 * F.log((2 * F.lit(n_docs) + 2) / (2 * F.col("df") + 1))).cast("long")
    owner = sum(((F.col("df") > share * n_docs).cast("int") for share in OWNER_SHARES), F.lit(0))
    weights = held.where(F.octet_length("word") > 0).select("term", "word", weight.alias("weight"), owner.alias("owner"))

    n_shards, n_bundles = -(-max(n_docs, 1) // SHARD_ROWS), -(-max(keys.count(), 1) // BUNDLE_ITEMS)
    wanted = queries.join(weights, "word").join(keys.withColumnRenamed("key", "own"), F.col("key").eqNullSafe(F.col("own")))
    wanted = stable(wanted.select(F.pmod(F.xxhash64("item"), F.lit(n_bundles)).alias("bundle"), "item", "term", "times", "weight", "owner"))
    carried = F.collect_list(F.struct("item", "term", "times", "weight", "owner")).cast(_TERMS).alias("terms")
    shards = F.explode(F.expr(f"sequence(0L, {n_shards - 1}L)")).alias("shard")
    bundles = wanted.groupBy("bundle").agg(carried).select("bundle", shards, "terms", F.array().cast(_FOUND).alias("found"))

    long_text = 75 + F.expr(f"(25 * n * {n_docs}L) div {max(n_terms, 1)}L")
    value = F.col("weight") * F.expr("(1000000000L * tf) div (1000L * tf + 12L * length)")
    sent = wanted.select("bundle", "term", "weight", "owner").distinct()
    sent = postings.join(broadcast_if_small(stable(sent)), "term").withColumn("length", long_text).select(
        "bundle", F.pmod(F.xxhash64("row"), F.lit(n_shards)).alias("shard"), "owner", "term", "row", "id", value.alias("value"))
    for stage in range(len(OWNER_SHARES) + 1):
        own = sent.where(F.col("owner") == stage).select(F.col("bundle").alias("to"), F.col("shard").alias("part"), "term", "row", "id", "value")
        bundles = bundles.groupBy("bundle", "shard").cogroup(own.groupBy("to", "part")).applyInArrow(_visits(stage, best), _BUNDLE)

    ranked = bundles.select(F.inline("found")).withColumn(
        "rank", F.row_number().over(Window.partitionBy("item").orderBy(F.desc("score"), "id")))
    return ranked.where(F.col("rank") <= best).join(broadcast_if_small(keys), "item").select(
        F.col("key").alias(item_col), "rank", F.col("id").alias(id_col), "score")


def benchmark_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twenty documents nearest to each benchmark item, to judge by eye or
    by further checks whether the corpus holds the benchmark."""
    return ranked_search(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
