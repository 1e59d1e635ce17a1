"""A uniform shuffle of a table into shards of exact sizes.

Rows start in many small partitions. A random matrix says how many rows each
partition sends to each shard: its row sums are the partition sizes, its
column sums the shard sizes, and it follows the multivariate hypergeometric
law, as it would if the whole table had been shuffled at once. Each partition
permutes its rows and deals them out by its row of the matrix; the rows of a
shard are permuted again to give them slots.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.llm.text import read_table

ROWS_PER_PARTITION = 250_000
# numpy draws hypergeometric numbers from populations below 10^9.
TRANCHE_ROWS = 500_000_000


def even_sizes(n_rows: int, n_shards: int, first: int = 0) -> np.ndarray:
    """Shard sizes at most one apart; the larger ones start at shard ``first``."""
    sizes = np.full(n_shards, n_rows // n_shards, dtype=np.int64)
    sizes[(first + np.arange(n_rows % n_shards)) % n_shards] += 1
    return sizes


def communication_matrix(counts: list[int], n_shards: int, seed: int) -> np.ndarray:
    """Rows that each partition sends to each shard.

    Partitions are taken in tranches whose sizes numpy can draw from; each
    tranche fills the shards evenly, and the next goes on where its larger
    shards end, so the totals stay at most one apart.
    """
    rng, out, first, start = np.random.default_rng(seed), np.zeros((len(counts), n_shards), np.int64), 0, 0
    while start < len(counts):
        end, rows = start, 0
        while end < len(counts) and (end == start or rows + counts[end] <= TRANCHE_ROWS):
            rows, end = rows + counts[end], end + 1
        room = even_sizes(rows, n_shards, first)
        for i in range(start, end):
            out[i] = rng.multivariate_hypergeometric(room, counts[i], method="marginals")
            room -= out[i]
        first, start = (first + rows) % n_shards, end
    return out


def into_shards(df: DataFrame, n_shards: int, key: str, seed: int = 5) -> DataFrame:
    """Adds ``shard`` (0 to ``n_shards`` - 1) and ``slot``, a gapless position
    in the shard from 0. Shard sizes are at most one apart.

    Where a row goes depends on the keys and the seed alone. Rows of one key
    are told apart by their other columns; equal rows may swap places. Rows
    without a key form one key; an empty table stays empty. Input columns
    named like the added ones are replaced.
    """
    spark = df.sparkSession
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    df = df.drop("shard", "slot")
    columns = df.columns
    n_parts = max(4 * tasks, df.count() // ROWS_PER_PARTITION)
    part = F.pmod(F.xxhash64(F.lit(seed), F.col(key)), F.lit(n_parts)).cast("int")
    # A number per partition: some 4,000 for every 10^9 rows.
    counts = dict(df.groupBy(part.alias("p")).count().collect())
    filled = sorted(counts)
    matrix = communication_matrix([counts[p] for p in filled], n_shards, seed)
    ends = spark.createDataFrame([(p, row.tolist()) for p, row in zip(filled, matrix.cumsum(axis=1))],
                                 "_part int, _ends array<bigint>")
    same = F.xxhash64(*columns)
    order = [F.xxhash64(F.lit(seed + 1), F.col(key)), F.col(key), same]
    dealt = (df.withColumn("_part", part)
             .withColumn("_at", F.row_number().over(Window.partitionBy("_part").orderBy(*order)))
             .join(ends, "_part")
             .withColumn("shard", F.size(F.filter("_ends", lambda end: end < F.col("_at"))))
             .drop("_part", "_at", "_ends"))
    # The second permutation: by another hash, whose leading part cuts a shard into pieces.
    n_pieces = max(1, -(-n_parts // n_shards))
    dealt = dealt.withColumn("_piece", F.pmod(F.xxhash64(F.lit(seed + 2), F.col(key)), F.lit(n_pieces)).cast("int"))
    before = Window.partitionBy("shard").orderBy("_piece").rowsBetween(Window.unboundedPreceding, -1)
    starts = (dealt.groupBy("shard", "_piece").agg(F.count(F.lit(1)).alias("_n"))
              .select("shard", "_piece", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start")))
    again = [F.xxhash64(F.lit(seed + 3), F.col(key)), F.col(key), same]
    within = F.row_number().over(Window.partitionBy("shard", "_piece").orderBy(*again)) - 1
    return (dealt.withColumn("_within", within).join(starts, ["shard", "_piece"])
            .select(*columns, "shard", (F.col("_start") + F.col("_within")).alias("slot")))


def document_shards(spark: SparkSession, tables_dir: str, n_shards: int = 40) -> DataFrame:
    """All documents in shards whose row counts are at most one apart."""
    docs = read_table(spark, tables_dir, "documents").select(
        "doc_id", (F.coalesce(F.octet_length("text"), F.lit(0)) + 16).cast("long").alias("size"),
        F.coalesce(F.crc32("text"), F.lit(0)).cast("long").alias("text_crc32"))
    return into_shards(docs, n_shards, "doc_id").select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
