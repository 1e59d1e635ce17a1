"""Removal of lines that many documents share: menus, footers, licence lines.

Lines are exploded, normalised and hashed. A hash found in many distinct
documents is boilerplate, which stays only in the document with the largest
id. Only hashes and positions are shuffled to find such lines; each text moves
once, to meet the list of its dropped positions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.text import ASCII_SPACE, ascii_lower, read_table, whole_text, wide_hash


def drop_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                        min_chars: int = 40, min_docs: int = 5) -> DataFrame:
    """The documents with repeated lines taken out of ``text_col``, plus
    ``n_lines`` (before dropping) and ``n_dropped``.

    Two lines are the same if they agree after stripping ASCII white space at
    both ends and lower-casing A to Z. A line of at least ``min_chars`` code
    points that at least ``min_docs`` documents hold keeps all its occurrences
    in the document with the largest id and loses them elsewhere.

    A missing text counts as one empty line and becomes the empty text. Rows
    without an id keep all lines and count for none. Copies of a row count as
    one document. Input columns named like the added ones are replaced.
    """
    docs = docs.withColumn(text_col, whole_text(text_col))
    key = ascii_lower(F.btrim(F.col("_line"), F.lit(ASCII_SPACE)))
    hash_a, hash_b = wide_hash(key)
    lines = (docs.select(F.col(id_col).alias("_id"), F.posexplode(F.split(text_col, "\n")).alias("_at", "_line"))
             .where(F.char_length("_line") >= min_chars)
             .where(F.char_length(F.btrim(F.col("_line"), F.lit(ASCII_SPACE))) >= min_chars)
             .select("_id", "_at", hash_a.alias("_a"), hash_b.alias("_b")))
    shared = (lines.groupBy("_a", "_b")
              .agg(F.count_distinct("_id").alias("_docs"), F.max("_id").alias("_keeper"))
              .where(F.col("_docs") >= min_docs).drop("_docs"))
    # One key may be in most documents: adaptive execution splits such a join.
    dropped = (lines.join(shared, ["_a", "_b"]).where(F.col("_id") != F.col("_keeper"))
               .groupBy("_id").agg(F.collect_set("_at").alias("_dropped")))
    parts = F.split(text_col, "\n")
    kept = F.filter(parts, lambda _, at: ~F.array_contains("_dropped", at))
    return (docs.join(dropped, docs[id_col] == dropped["_id"], "left")
            .withColumns({
                "n_lines": F.size(parts).cast("long"),
                "n_dropped": F.coalesce(F.size("_dropped"), F.lit(0)).cast("long"),
                text_col: F.when(F.col("_dropped").isNull(), F.col(text_col)).otherwise(F.array_join(kept, "\n")),
            }).drop("_id", "_dropped"))


def document_line_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines and dropped lines of each document, and a digest of what is left."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return drop_repeated_lines(docs).select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
