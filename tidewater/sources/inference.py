"""CSV exports whose column types nobody declared.

Every field is tested once for the types that it fits. The sets of types of a
column are intersected over all its rows in one aggregate, so a single odd value
anywhere widens the type, and the order of the rows plays no part. The column
then takes the narrowest type left, or stays text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.sources.files import CSV_OPTIONS

MISSING_TOKENS = ["", "NA", "N/A", "n/a", "null"]
# From narrow to wide; a column takes the first type that all its fields fit.
TYPES = ["bigint", "double", "boolean", "timestamp"]
WHOLE_NUMBER = r"^-?[0-9]+\z"
DECIMAL_NUMBER = r"^-?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
TIME_FORMATS = ["yyyy-MM-dd HH:mm:ss[.SSSSSSSSS]", "yyyy-MM-dd'T'HH:mm:ss[.SSSSSSSSS]", "yyyy-MM-dd", "yyyy/MM/dd HH:mm"]


def _time(field: Column) -> Column:
    # Only text that begins like a date is worth four attempts at parsing.
    parsed = F.coalesce(*[F.try_to_timestamp(field, F.lit(form)) for form in TIME_FORMATS])
    return F.when(field.rlike("^[0-9]{4}[-/]"), parsed).cast("timestamp_ntz")


def fitting_types(field: Column) -> Column:
    """One bit per type of ``TYPES`` that a field fits; 0 for plain text."""
    bit = {name: 1 << place for place, name in enumerate(TYPES)}
    return (F.when(field.rlike(WHOLE_NUMBER), F.when(field.try_cast("bigint").isNotNull(), bit["bigint"]).otherwise(0) + bit["double"])
            .when(field.rlike(DECIMAL_NUMBER), bit["double"])
            .when(F.lower(field).isin("true", "false"), bit["boolean"])
            .when(_time(field).isNotNull(), bit["timestamp"]).otherwise(0))


def read_untyped(spark: SparkSession, path: str, missing: list[str] = MISSING_TOKENS) -> DataFrame:
    """A CSV export with a header as text columns; missing fields are null."""
    raw = spark.read.options(**CSV_OPTIONS).csv(path)
    named = [F.col("`" + name.replace("`", "``") + "`") for name in raw.columns]
    return raw.select(*[F.when(~field.isin(missing), field).alias(name) for field, name in zip(named, raw.columns)])


def infer_types(text: DataFrame) -> list[tuple[str, str, int]]:
    """Name, type and number of missing fields of each column, in order. Columns
    without any other field are ``string``."""
    fields = [F.col("`" + name.replace("`", "``") + "`") for name in text.columns]
    found = text.agg(*[F.bit_and(F.when(field.isNotNull(), fitting_types(field))).alias(f"t{i}") for i, field in enumerate(fields)],
                     *[F.count_if(field.isNull()).alias(f"m{i}") for i, field in enumerate(fields)]).first()
    narrowest = lambda bits: next((name for place, name in enumerate(TYPES) if (bits or 0) >> place & 1), "string")
    return [(name, narrowest(found[f"t{i}"]), found[f"m{i}"]) for i, name in enumerate(text.columns)]


def with_types(text: DataFrame, types: list[tuple[str, str, int]]) -> DataFrame:
    """The text columns cast to the types found; timestamps have no zone."""
    cast = lambda field, kind: _time(field) if kind == "timestamp" else field.cast(kind)
    return text.select(*[cast(F.col("`" + name.replace("`", "``") + "`"), kind).alias(name) for name, kind, _ in types])


def land_exports(spark: SparkSession, exports: dict[str, str], out_path: str) -> DataFrame:
    """Writes each CSV export (name to path) as a typed Parquet table named so
    under ``out_path``, and reports the type and missing fields of its columns."""
    report = []
    for name, path in exports.items():
        text = read_untyped(spark, path)
        types = infer_types(text)
        with_types(text, types).write.parquet(f"{out_path}/{name}.parquet")
        report += [(name, column, place, kind, missing) for place, (column, kind, missing) in enumerate(types)]
    return spark.createDataFrame(report, "table_name string, column string, position int, type string, n_missing bigint")
