"""File sinks and sources: CSV, JSON Lines, JSON arrays and Parquet, read
back with declared schemas, plus CSV landing with several missing-value
tokens and a keyed table merged batch by batch.

Everything is a distributed reader or writer: each task writes its own part
files and reads its own splits; nothing is gathered on the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.functions.semantics import finite_or_null
from tidewater.operators.relational import first_per_key
from tidewater.session import run_path
from tidewater.sources.published import publish, read_published
from tidewater.sources.tables import SCHEMAS, read_table

# CSV options that keep strings byte for byte: no trimming of surrounding
# whitespace, quoting where needed, and values spanning lines.
CSV_OPTIONS = {"header": "true", "ignoreLeadingWhiteSpace": "false",
               "ignoreTrailingWhiteSpace": "false", "multiLine": "true", "nullValue": "",
               "escape": '"'}


def write_csv(df: DataFrame, path: str) -> None:
    df.write.options(**CSV_OPTIONS).csv(path)


def read_csv_declared(spark: SparkSession, path: str, schema: str,
                      null_tokens: list[str] | None = None) -> DataFrame:
    """Read CSV with declared column types; fields equal to any token are NULL.

    The CSV reader accepts one null token, so fields are read as text,
    tokens are mapped to NULL, and the text is cast to the declared type.
    """
    target = T._parse_datatype_string(schema)
    as_text = T.StructType([T.StructField(f.name, T.StringType()) for f in target.fields])
    raw = spark.read.options(**CSV_OPTIONS).schema(as_text).csv(path)
    tokens = null_tokens or [""]
    return raw.select(*[
        F.when(F.col(f.name).isin(tokens) | F.col(f.name).isNull(), F.lit(None))
        .otherwise(F.col(f.name)).cast(f.dataType).alias(f.name) for f in target.fields])


def without_non_finite(df: DataFrame) -> DataFrame:
    """NaN and infinities, which JSON cannot hold, become NULL."""
    return df.select(*[finite_or_null(f.name).alias(f.name) if f.dataType in (T.DoubleType(), T.FloatType())
                       else F.col(f.name) for f in df.schema])


def write_jsonl(df: DataFrame, path: str) -> None:
    df.write.option("ignoreNullFields", "false").json(path)


def read_json(spark: SparkSession, path: str, schema: str, multiline: bool = False) -> DataFrame:
    return (spark.read.schema(schema).option("multiLine", str(multiline).lower())
            .option("recursiveFileLookup", "true").json(path))


ARRAY_ROWS = 1 << 14


def write_json_array(df: DataFrame, path: str) -> None:
    """JSON arrays of at most ARRAY_ROWS objects, each in its own file; nulls
    are written as null."""
    # The id counts the rows of each partition and holds the partition above them.
    rows = df.select(F.floor(F.monotonically_increasing_id() / ARRAY_ROWS).alias("shard"),
                     F.to_json(F.struct(*df.columns), {"ignoreNullFields": "false"}).alias("j"))
    shards = rows.groupBy("shard").agg(
        F.concat(F.lit("["), F.array_join(F.collect_list("j"), ","), F.lit("]")).alias("value"))
    shards.write.partitionBy("shard").text(path)


def matching_report(source: DataFrame, read_back: DataFrame) -> tuple[int, int, int]:
    """(rows written, rows read, source rows with no equal row read back),
    comparing all columns with NULL equal to NULL."""
    cond = [source[c].eqNullSafe(read_back[c]) for c in source.columns]
    unmatched = source.join(read_back.distinct(), cond, "left_anti")
    row = (source.agg(F.count(F.lit(1))).first()[0], read_back.agg(F.count(F.lit(1))).first()[0],
           unmatched.agg(F.count(F.lit(1))).first()[0])
    return row


def format_round_trip(spark: SparkSession, tables_dir: str, table: str = "user_profiles") -> DataFrame:
    """Write a table in each format, read it back with the declared schema and
    count rows that did not survive unchanged."""
    src = read_table(spark, tables_dir, table)
    schema = SCHEMAS[table]
    base = run_path(spark, "round_trip")
    results = []
    write_csv(src, f"{base}/csv")
    results.append(("csv", read_csv_declared(spark, f"{base}/csv", schema, [""])))
    write_jsonl(src, f"{base}/jsonl")
    results.append(("jsonl", read_json(spark, f"{base}/jsonl", schema)))
    write_json_array(src, f"{base}/json")
    results.append(("json", read_json(spark, f"{base}/json", schema, multiline=True)))
    src.write.parquet(f"{base}/parquet")
    results.append(("parquet", spark.read.schema(schema).parquet(f"{base}/parquet")))
    rows = [(fmt, *matching_report(src, back)) for fmt, back in results]
    return spark.createDataFrame(rows, "format string, n_written bigint, n_read bigint, n_mismatched bigint")


LANDING_TOKENS = ["", "NA", "null", "n/a"]


def land_csv(spark: SparkSession, csv_path: str, schema: str, out_path: str,
             null_tokens: list[str] = LANDING_TOKENS) -> DataFrame:
    """Typed Parquet table from CSV exports, with several missing-value tokens."""
    typed = read_csv_declared(spark, csv_path, schema, null_tokens)
    typed.write.parquet(out_path)
    return spark.read.schema(schema).parquet(out_path)


EXPORTS = ["json", "jsonl"]


def compare_exports(source: DataFrame, landed: DataFrame, key: str) -> DataFrame:
    """Rows missing, added and changed per export of ``landed`` against ``source``.

    Rows are compared as a multiset over all source columns, NULL equal to
    NULL. A missing and an added row with the same ``key`` are one changed row.
    """
    cols = source.columns
    expected = source.select(F.explode(F.array(*map(F.lit, EXPORTS))).alias("export"), *cols, F.lit(1).alias("_n"))
    surplus = (expected.unionByName(landed.select("export", *cols, F.lit(-1).alias("_n")))
               .groupBy("export", *cols).agg(F.sum("_n").alias("_n")))
    zero = F.lit(0)
    by_key = surplus.groupBy("export", key).agg(F.sum(F.greatest("_n", zero)).alias("_missing"),
                                                F.sum(F.greatest(-F.col("_n"), zero)).alias("_added"))
    changed = F.least("_missing", "_added")
    return by_key.groupBy("export").agg(F.sum(F.col("_missing") - changed).alias("n_missing"),
                                        F.sum(F.col("_added") - changed).alias("n_added"),
                                        F.sum(changed).alias("n_changed"))


def land_json(spark: SparkSession, arrays_path: str, lines_path: str, schema: str, source: DataFrame,
              key: str, out_path: str) -> DataFrame:
    """One typed table from an export as JSON arrays and one as JSON Lines.

    Each row carries the ``export`` it came from. The comparison with
    ``source`` is written beside the table, under ``comparison``.
    """
    parts = [read_json(spark, arrays_path, schema, multiline=True).select(F.lit("json").alias("export"), "*"),
             read_json(spark, lines_path, schema).select(F.lit("jsonl").alias("export"), "*")]
    parts[0].unionByName(parts[1]).write.parquet(f"{out_path}/rows")
    landed = spark.read.parquet(f"{out_path}/rows")
    compare_exports(without_non_finite(source), landed, key).write.parquet(f"{out_path}/comparison")
    return landed


MERGE_BUCKETS = 16


def merge_first_arrival(spark: SparkSession, batch: DataFrame, path: str, key: list[str], order: list[str],
                        schema: str, buckets: int = MERGE_BUCKETS) -> DataFrame:
    """Merge a batch into a keyed table where the smallest ``order`` per key wins.

    Keys are dealt to ``buckets`` parts of a published table; a merge reads and
    rewrites the parts that the batch has keys for and leaves the others. A stop
    part-way leaves the last version readable, and a replayed batch changes no row.
    ``buckets`` must stay the same for the life of the table.
    """
    bucket = F.pmod(F.xxhash64(*key), F.lit(buckets)).cast("string").alias("_bucket")
    touched = {row["_bucket"] for row in batch.select(bucket).distinct().collect()}
    current = read_published(spark, path, schema, touched.__contains__)
    merged = first_per_key(current.unionByName(batch.select(current.columns)), key, order)
    publish(merged.select("*", bucket), path, by="_bucket")
    return read_published(spark, path, schema)
