"""Near-duplicate embeddings by an exact metric range join.

On unit vectors, a cosine of at least c is a distance of at most r. Pivots
cut the space into cells: a vector's home is the cell of its nearest pivot. By
the triangle inequality, a vector within r of a cell is no more than 2r
farther from that cell's pivot than from its own, so only such vectors are
also sent to the cell. A pair is compared in the lower of its two home cells,
and cells are joined independently of each other.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.components import connected_components, in_block_pairs, smallest_linked
from tidewater.llm.text import read_table
from tidewater.operators.ranking import stable

CELL_ROWS, BLOCK_ROWS, MAX_PIVOTS = 4000, 1500, 1024


def units(vectors: pa.Array) -> np.ndarray:
    """Vectors of one length as rows of unit length in double precision."""
    values = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(vectors), -1)
    return values / np.sqrt((values * values).sum(axis=1, keepdims=True))


def choose_pivots(sample: np.ndarray, n: int) -> np.ndarray:
    """Up to ``n`` vectors of a sample, each the one farthest from those before it."""
    chosen, nearest = [0], sample @ sample[0]
    while len(chosen) < min(n, len(sample)):
        far = int(nearest.argmin())
        if nearest[far] > 0.999:
            break
        chosen.append(far)
        nearest = np.maximum(nearest, sample @ sample[far])
    return sample[chosen]


def cells(vector: Column, pivots: np.ndarray, radius: float) -> Column:
    """A vector's home cell, then the lower cells that it may have links in."""
    apart = np.sqrt(np.maximum(2 - 2 * pivots @ pivots.T, 1e-12))

    @F.arrow_udf("array<int>")
    def found(vectors: pa.Array) -> pa.Array:
        distance = np.sqrt(np.maximum(2 - 2 * units(vectors) @ pivots.T, 0))
        home = distance.argmin(axis=1)
        own = distance[np.arange(len(home)), home][:, None]
        # Half the difference of squares over the pivots' distance is how far
        # the border between two cells is, at least half the plain difference.
        border = (distance ** 2 - own ** 2) / (2 * apart[home])
        near = (distance - own <= 2 * radius + 1e-9) & (border <= radius + 1e-9)
        near &= np.arange(len(pivots))[None, :] < home[:, None]
        return pa.array([[h, *np.flatnonzero(row).tolist()] for h, row in zip(home.tolist(), near)], pa.list_(pa.int32()))

    return found(vector)


def count_links(members: Column, min_cosine: float) -> Column:
    """Links between two blocks of a cell, or within one: how many each member
    (``id``, ``block``, ``vector``) has, and the smallest id it reaches."""
    @F.arrow_udf("array<struct<id: bigint, links: bigint, root: bigint>>")
    def found(groups: pa.Array) -> pa.Array:
        out = []
        for group in groups:
            ids, block = (group.values.field(k).to_numpy(zero_copy_only=False) for k in range(2))
            vectors = units(group.values.field(2))
            low, high = (np.flatnonzero(block == b) for b in (block.min(), block.max()))
            linked = vectors[low] @ vectors[high].T >= min_cosine
            if low[0] == high[0]:
                np.fill_diagonal(linked, False)
            left, right = linked.any(axis=1), linked.any(axis=0)
            # Only members with links go on, as one square matrix.
            some = np.union1d(low[left], high[right])
            square = np.zeros((len(some), len(some)), bool)
            square[np.ix_(np.searchsorted(some, low[left]), np.searchsorted(some, high[right]))] = linked[np.ix_(left, right)]
            square |= square.T
            roots = smallest_linked(square, ids[some])
            out.append([{"id": i, "links": n, "root": r}
                        for i, n, r in zip(ids[some].tolist(), square.sum(axis=1).tolist(), roots.tolist())])
        return pa.array(out, pa.list_(pa.struct([("id", pa.int64()), ("links", pa.int64()), ("root", pa.int64())])))

    return found(members)


def near_vectors(df: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", min_cosine: float = 0.95) -> DataFrame:
    """One row per vector: its id, ``n_links`` to other vectors with a cosine
    of at least ``min_cosine``, ``component_id``, the smallest id it reaches
    over links, and ``kept``, whether that is itself.

    Vectors that are missing, zero, or hold missing or infinite numbers link
    with nothing; so do vectors of different lengths. Ids are integers and
    tell vectors apart; rows without one are left out, copies of a row count once.
    """
    rows = df.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector")).where("id is not null")
    rows = rows.dropDuplicates(["id"])
    sound = F.forall("vector", lambda x: x.isNotNull() & (F.abs(x.cast("double")) < float("inf")))
    usable = F.col("vector").isNotNull() & sound & F.exists("vector", lambda x: x != 0)
    good = rows.where(F.coalesce(usable, F.lit(False))).withColumn("size", F.size("vector"))
    links = None
    for size, n in sorted(good.groupBy("size").count().collect()):
        same = good.where(F.col("size") == size).drop("size")
        # Pivots come from a bounded sample; they change the speed, not the links.
        n_pivots = max(1, min(MAX_PIVOTS, -(-n // CELL_ROWS)))
        sample = same.orderBy(F.xxhash64("id"), "id").limit(8 * n_pivots).toArrow()["vector"].combine_chunks()
        pivots = choose_pivots(units(sample), n_pivots)
        placed = same.withColumn("cells", cells(F.col("vector"), pivots, float(np.sqrt(2 - 2 * min_cosine))))
        members = placed.select("id", "vector", F.posexplode("cells").alias("at", "cell"))
        blocks = in_block_pairs(members, "cell", "id", BLOCK_ROWS, guest=F.col("at") > 0).groupBy("cell", "low", "high").agg(
            F.collect_list(F.struct("id", "block", "vector")).alias("members"))
        found = blocks.select(F.inline(count_links(F.col("members"), min_cosine)))
        links = found if links is None else links.unionByName(found)
    if links is None:
        return rows.select(F.col("id").alias(id_col), F.lit(0).cast("long").alias("n_links"),
                           F.col("id").alias("component_id"), F.lit(True).alias("kept"))
    links = stable(links)
    component = connected_components(links.select(F.col("id").alias("a"), F.col("root").alias("b")))
    counts = links.groupBy("id").agg(F.sum("links").alias("n_links"))
    return (rows.select("id").join(counts, "id", "left").join(component.withColumnRenamed("node", "id"), "id", "left")
            .select(F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    F.coalesce("component", "id").alias("component_id"),
                    (F.coalesce("component", "id") == F.col("id")).alias("kept")))


def embedding_near_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links, group and representative of every embedding."""
    return near_vectors(read_table(spark, tables_dir, "embeddings"))
