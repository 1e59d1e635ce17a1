"""Licence notices in documents, found by diagonal voting.

All rolling word pairs of a text are hashed and joined to their positions in
a fixed set of notices. A pair at word i of the text and word j of a notice
votes for the diagonal i - j, the place where the notice would start. A
notice that stands there word for word gets a vote from each of its pairs. An
inserted or missing word splits the votes between neighbouring diagonals,
which are merged before the span they cover is verified.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.llm.text import ascii_lower, read_table, whole_text

# Phrases that count only where their words stand consecutively.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}
# Notices that may stand with small changes, of 64 words at most.
NOTICES = {
    "licensed under the apache license version 2 0": "apache-2.0",
    "released under the mit license": "mit",
    "permission is hereby granted free of charge to any person obtaining a copy of this software": "mit",
    "redistribution and use in source and binary forms with or without modification are permitted": "bsd",
    "subject to the terms of the mozilla public license": "mpl",
    "this work is licensed under the gnu general public license version 3": "gpl-3.0",
    "licensed under cc by nc 4 0": "cc-by-nc-4.0",
}
NOT_WORD = "[\\x00-\\x2F\\x3A-\\x60\\x7B-\\x7F]+"
MAX_SHIFT = 2


def pair_hashes(words: Column) -> Column:
    """A hash of each word and the next; the last word has none."""
    return F.zip_with(F.slice(words, 1, F.greatest(F.size(words) - 1, F.lit(0))), F.slice(words, 2, F.size(words)),
                      lambda a, b: F.xxhash64(a, b))


def notice_pairs(spark: SparkSession) -> DataFrame:
    """Every word pair of the phrases and notices with its position: some hundred rows."""
    rows = [(i, label, i < len(PHRASES), text.split()) for i, (text, label) in enumerate([*PHRASES.items(), *NOTICES.items()])]
    table = spark.createDataFrame(rows, "notice int, label string, exact boolean, words array<string>")
    return table.select("notice", "label", "exact", (F.size("words") - 1).alias("pairs"),
                        F.posexplode(pair_hashes(F.col("words"))).alias("at", "hash"))


def license_notices(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_cover: float = 0.7) -> DataFrame:
    """One row per document: ``n_words``, the places of exact phrases
    (``n_base``, ``first_word``, ``last_word``), their labels
    (``base_labels``), all labels, and ``score``, the largest share of a
    notice found.

    A notice counts if at least ``min_cover`` of its word pairs stand within
    its own length, give or take a quarter, or in line with each other. A document without text has no
    words and no labels. Documents are told apart by id: copies of a row give
    one row, and rows without an id are read as one document each text.
    """
    words = F.array_remove(F.split(ascii_lower(whole_text(text_col)), NOT_WORD), "")
    docs = docs.select(F.col(id_col).alias("id"), words.alias("words"))
    pairs = docs.select("id", F.size("words").alias("n_words"),
                        F.posexplode_outer(pair_hashes(F.col("words"))).alias("place", "hash"))
    # A row of each document stays, so that those without a match are returned.
    votes = (pairs.join(F.broadcast(notice_pairs(docs.sparkSession)), "hash", "left")
             .where("notice is not null or coalesce(place, 0) = 0"))
    diagonals = (votes.withColumn("start", F.col("place") - F.col("at"))
                 .groupBy("id", "n_words", "notice", "label", "exact", "pairs", "start")
                 .agg(F.expr("bit_or(shiftleft(1L, at))").alias("met"), F.min("at").alias("low"), F.max("at").alias("high")))
    along = Window.partitionBy("id", "n_words", "notice").orderBy("start")
    apart = F.col("exact") | (F.col("start") - F.lag("start").over(along) > MAX_SHIFT)
    spans = (diagonals.withColumn("span", F.sum(F.coalesce(apart, F.lit(True)).cast("int")).over(along))
             .groupBy("id", "n_words", "notice", "label", "exact", "pairs", "span")
             .agg(F.bit_count(F.bit_or("met")).alias("votes"), F.max(F.bit_count("met")).alias("in_line"), F.min("start").alias("start"),
                  (F.max(F.col("start") + F.col("high")) - F.min(F.col("start") + F.col("low")) + 1).alias("length")))
    # A pair of the notice counts once, however often the text repeats it.
    cover, near = F.col("votes") / F.col("pairs"), F.col("length") <= F.col("pairs") * 1.25 + 1
    cover = F.when(near, cover).otherwise(F.col("in_line") / F.col("pairs"))
    found = F.when(F.col("exact"), F.col("votes") == F.col("pairs")).otherwise(cover >= min_cover)
    spans = spans.withColumns({"found": F.coalesce(found, F.lit(False)), "cover": cover})
    base = F.col("found") & F.col("exact")
    labels = lambda which: F.array_join(F.sort_array(F.collect_set(F.when(which, F.col("label")))), ",")
    return spans.groupBy("id", "n_words").agg(
        F.count_if(base).alias("n_base"), F.min(F.when(base, F.col("start"))).cast("long").alias("first_word"),
        F.max(F.when(base, F.col("start"))).cast("long").alias("last_word"), labels(base).alias("base_labels"),
        labels(F.col("found")).alias("labels"),
        F.coalesce(F.max(F.when(F.col("found"), F.col("cover"))), F.lit(0.0)).alias("score")).select(
        F.col("id").alias(id_col), F.col("n_words").cast("long").alias("n_words"), "n_base", "first_word", "last_word",
        "base_labels", "labels", "score")


def document_license_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence phrases and notices of every document."""
    return license_notices(read_table(spark, tables_dir, "documents"))
