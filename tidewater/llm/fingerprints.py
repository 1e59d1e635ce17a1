"""Document fingerprints by one-permutation MinHash.

Each word shingle is hashed once. The leading bits of a hash choose one of
256 bins, and every bin keeps its smallest hash. A bin that got none borrows
from a bin chosen by a hash of its own number, again and again until it meets
a filled one, so that two texts borrow alike (optimal densification). The last
four bits of each bin make a fingerprint of 256 hexadecimal digits. Digits of
unrelated texts agree by chance once in 16; the likeness of two fingerprints
is corrected for that.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.llm.text import read_table, whole_text

SHINGLE = 5
BINS, VALUE_BITS = 256, 55
EMPTY = (1 << VALUE_BITS) - 1
PROBES = 6


def with_fingerprint(df: DataFrame, text: Column, name: str) -> DataFrame:
    """Adds the fingerprint of ``text``, lower-cased, as column ``name``.

    A text of fewer than five words is one shingle; a text without words has a
    fingerprint of zeros. The steps are columns of their own, so that each is
    computed once per row.
    """
    kept = [c for c in df.columns if c != name]
    words = F.array_remove(F.split(F.lower(text), "[ \\t-\\r]+"), "")
    df = df.withColumn("_words", F.transform(words, lambda w: F.xxhash64(w)))
    gram = lambda i: F.xxhash64(*[F.get("_words", i + k) for k in range(SHINGLE)])
    shingles = F.transform(F.sequence(F.lit(0), F.greatest(F.size("_words") - SHINGLE, F.lit(0))), gram)
    shingles = F.when(F.size("_words") > 0, shingles).otherwise(F.array().cast("array<bigint>"))
    # One empty entry per bin sorts behind the hashes of its bin.
    ends = F.transform(F.sequence(F.lit(0), F.lit(BINS - 1)), lambda i: F.shiftleft(i.cast("long"), VALUE_BITS) + EMPTY)
    df = df.withColumn("_sorted", F.sort_array(F.concat(F.transform(shingles, lambda h: F.shiftrightunsigned(h, 1)), ends)))
    first = lambda h, i: (i == 0) | (F.shiftright(h, VALUE_BITS) != F.shiftright(F.get("_sorted", i - 1), VALUE_BITS))
    df = df.withColumn("_least", F.filter("_sorted", first))
    filled = lambda h: h.bitwiseAND(EMPTY) != EMPTY
    digit = lambda h: h.bitwiseAND(15)
    df = df.withColumn("_digits", F.transform("_least", lambda h: F.when(filled(h), digit(h))))
    df = df.withColumn("_filled", F.filter("_least", filled))

    def borrowed(bin_: Column) -> Column:
        tries = [F.get("_digits", F.pmod(F.xxhash64(F.lit(k), bin_), F.lit(BINS)).cast("int")) for k in range(PROBES)]
        # After some tries the filled bin that hashes lowest, which exists in any text with words.
        last = F.array_min(F.transform("_filled", lambda h: F.xxhash64(bin_, F.shiftright(h, VALUE_BITS))
                                       .bitwiseAND(-16).bitwiseOR(digit(h))))
        return F.coalesce(*tries, digit(last), F.lit(0))

    digits = F.transform("_digits", lambda d, i: F.substring(F.lit("0123456789abcdef"), F.coalesce(d, borrowed(i)).cast("int") + 1, F.lit(1)))
    return df.withColumn(name, F.array_join(digits, "")).select(*kept, name)


def likeness(a: Column, b: Column) -> Column:
    """Estimated Jaccard similarity of two fingerprints' texts, 0 to 1."""
    differing = []
    for start in range(1, BINS, 16):
        x, y = (F.conv(F.substring(c, start, 16), 16, -10).cast("long") for c in (a, b))
        bits = x.bitwiseXOR(y)
        any_bit = reduce(Column.bitwiseOR, [F.shiftrightunsigned(bits, k) for k in (1, 2, 3)], bits)
        differing.append(F.bit_count(any_bit.bitwiseAND(0x1111111111111111)))
    same = 1 - reduce(Column.__add__, differing) / BINS
    return F.greatest((same - 1 / 16) / (1 - 1 / 16), F.lit(0.0))


def with_next(df: DataFrame, id_col: str, columns: list[str]) -> DataFrame:
    """Adds ``next_<column>`` of the row with the next larger id; the row after
    the last is the first.

    Rows are dealt into ranges of ids that hold about equally many. The first
    row of each range is also sent to the range before it, so every row finds
    its successor in its own range. Rows of one id follow each other in any
    order; rows without an id come last.
    """
    spark = df.sparkSession
    ranges = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    side = max(1, round(ranges ** 0.5))
    steps = [i / side ** 2 for i in range(1, side ** 2)]
    ids = df.select(F.col(id_col).alias("id"))
    cuts = ids.agg(F.percentile_approx("id", F.array(*map(F.lit, steps)), F.lit(20_000))).first()[0] or []
    blocks = [cuts[i:i + side] for i in range(0, len(cuts), side)]
    below = lambda cut: F.coalesce(cut <= F.col(id_col), F.lit(True))
    if cuts:
        # Two short searches: for the block of cuts, then for the cut in it.
        block = F.greatest(F.size(F.filter(F.array(*[F.lit(b[0]) for b in blocks]), below)) - 1, F.lit(0))
        own = F.get(F.array(*[F.array(*map(F.lit, b)) for b in blocks]), block)
        place = block * side + F.size(F.filter(own, below))
    else:
        place = F.lit(0)
    df = df.withColumn("_range", place.cast("int"))
    # A number or two per range.
    firsts = sorted(df.groupBy("_range").agg(F.min(id_col).alias("id")).collect())
    guests = spark.createDataFrame([(row.id, before._range) for row, before in zip(firsts, [firsts[-1], *firsts])],
                                   f"_guest {df.schema[id_col].dataType.simpleString()}, _before int") if firsts else None
    if guests is None:
        return df.select("*", *[F.col(c).alias(f"next_{c}") for c in columns]).drop("_range")
    last = firsts[-1]._range
    df = df.join(F.broadcast(guests), df[id_col] == guests["_guest"], "left").drop("_guest")
    places = F.array_compact(F.array(F.struct(F.col("_range").alias("to"), F.lit(False).alias("guest")),
                                     F.when(F.col("_before").isNotNull(), F.struct(F.col("_before").alias("to"), F.lit(True).alias("guest")))))
    order = Window.partitionBy("_place.to").orderBy("_place.guest", F.col(id_col).asc_nulls_last())
    df = df.withColumn("_place", F.explode(places))
    return (df.select("*", *[F.lead(c).over(order).alias(f"next_{c}") for c in columns])
            .where(~F.col("_place.guest")).drop("_place", "_range", "_before"))


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of each document and of an edited version, whose last
    quarter is replaced by the beginning of the next document, and how alike
    the document is to both."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", whole_text().alias("text"))
    docs = with_next(with_fingerprint(docs, F.col("text"), "fingerprint"), "doc_id", ["text", "fingerprint"])
    n_chars = F.char_length("text")
    edited = F.concat(F.substring("text", F.lit(1), n_chars - F.floor(n_chars / 4).cast("int")),
                      F.substring("next_text", F.lit(1), F.floor(n_chars / 4).cast("int")))
    docs = docs.select("doc_id", n_chars.cast("long").alias("n_chars"), edited.alias("edited"), "fingerprint", "next_fingerprint")
    docs = with_fingerprint(docs, F.col("edited"), "edited_fingerprint")
    return docs.select("doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"), "fingerprint", "edited_fingerprint",
                       likeness(F.col("fingerprint"), F.col("edited_fingerprint")).alias("near_edited"),
                       likeness(F.col("fingerprint"), F.col("next_fingerprint")).alias("near_next"))
