"""Text helpers shared by the operators of this package."""

from __future__ import annotations

from collections import Counter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# The ASCII white space characters: space and U+0009 to U+000D.
ASCII_SPACE = " \t\n\x0b\x0c\r"
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
# Digits, letters and all bytes of other scripts stay; A to Z are lower-cased.
TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256))


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def whole_text(column: str = "text") -> Column:
    """The text, with a missing one as the empty text."""
    return F.coalesce(F.col(column), F.lit(""))


def ascii_lower(text: Column) -> Column:
    """Lower-cases A to Z only. Pure ASCII text takes the faster built-in
    ``lower``, which changes other letters too."""
    return F.when(F.octet_length(text) == F.char_length(text), F.lower(text)).otherwise(
        F.translate(text, UPPER, UPPER.lower()))


def wide_hash(value: Column) -> list[Column]:
    """Two 64-bit hashes with different seeds: 128 bits, so that equal pairs
    mean equal values at any realistic row count."""
    return [F.xxhash64(F.lit(1), value), F.xxhash64(F.lit(2), value)]


def broadcast_if_small(df: DataFrame, max_rows: int = 100_000) -> DataFrame:
    """Marks a materialised table of short rows for a broadcast join if it has
    few rows; a larger one is left to a shuffled join."""
    return F.broadcast(df) if df.count() <= max_rows else df


def term_counts(text: Column) -> Column:
    """The number of terms (``n``) and the distinct ones with their counts. A
    text with terms also holds the empty term, counted ``n`` times."""
    @F.arrow_udf("struct<n: bigint, terms: array<struct<term: binary, tf: bigint>>>")
    def found(texts: pa.Array) -> pa.Array:
        sizes, terms, times, ends = [], [], [], [0]
        for one in texts:
            words = (one.as_py() or b"").translate(TERM_BYTES).split()
            sizes.append(len(words))
            if words:
                counts = Counter(words)
                terms += [b"", *counts]
                times += [len(words), *counts.values()]
            ends.append(len(terms))
        each = pa.StructArray.from_arrays([pa.array(terms, pa.binary()), pa.array(times, pa.int64())], ["term", "tf"])
        return pa.StructArray.from_arrays([pa.array(sizes, pa.int64()), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), each)],
                                          ["n", "terms"])

    return found(text.cast("binary"))
