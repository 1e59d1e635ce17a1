"""Schema and value validation with findings as DataFrames.

Schema checks read metadata only. Value checks compile every rule into one
aggregate of conditional counts, so a table is scanned once however many
rules apply; offending domain values are collected as a sorted distinct set
inside the same aggregate.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.operators.cleaning import is_numeric, missing

FINDING_SCHEMA = "column string, finding string, expected_type string, actual_type string"
VALUE_SCHEMA = ("column string, check string, n_violations bigint, observed double, "
                "threshold double, bad_values array<string>")


def schema_findings(spark: SparkSession, df: DataFrame, expected: dict[str, str]) -> DataFrame:
    """Expected columns that are absent or typed differently; extras pass."""
    actual = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    rows = []
    for name, typ in expected.items():
        want = T._parse_datatype_string(typ).simpleString()
        if name not in actual:
            rows.append((name, "missing", want, None))
        elif actual[name] != want:
            rows.append((name, "type_mismatch", want, actual[name]))
    return spark.createDataFrame(rows, FINDING_SCHEMA)


@dataclass
class ColumnConstraint:
    """Rules for one column. Bounds are inclusive; ``allowed`` is compared
    exactly; a nullable column allows a missing share up to ``max_null_pct``."""
    min_val: float | None = None
    max_val: float | None = None
    allowed: list[str] | None = None
    nullable: bool = True
    max_null_pct: float = 0.1
    extra: dict = field(default_factory=dict)


def value_findings(df: DataFrame, constraints: dict[str, ColumnConstraint]) -> DataFrame:
    """One row per violated check: not_nullable, null_rate, below_min,
    above_max, not_allowed. Absent columns are skipped, as are range rules
    on columns that cannot be compared with a number."""
    spark = df.sparkSession
    present = {f.name: f.dataType for f in df.schema.fields}
    aggs = [F.count(F.lit(1)).alias("_rows")]
    plan = []
    for name, rule in constraints.items():
        if name not in present:
            continue
        miss = missing(df, name)
        aggs.append(F.count_if(miss).alias(f"{name}__null"))
        plan.append((name, "null", rule))
        ranged = is_numeric(present[name])
        value = F.when(~miss, F.col(name))
        if rule.min_val is not None and ranged:
            aggs.append(F.count_if(value < F.lit(rule.min_val)).alias(f"{name}__lo"))
            plan.append((name, "lo", rule))
        if rule.max_val is not None and ranged:
            aggs.append(F.count_if(value > F.lit(rule.max_val)).alias(f"{name}__hi"))
            plan.append((name, "hi", rule))
        if rule.allowed is not None:
            bad = value.isNotNull() & ~value.cast("string").isin(list(rule.allowed))
            aggs.append(F.count_if(bad).alias(f"{name}__bad"))
            aggs.append(F.array_sort(F.collect_set(F.when(bad, value.cast("string"))))
                        .alias(f"{name}__badset"))
            plan.append((name, "bad", rule))
    row = df.agg(*aggs).first().asDict()
    rows_n = row["_rows"]
    out = []
    for name, kind, rule in plan:
        if kind == "null":
            n = row[f"{name}__null"]
            share = n / rows_n if rows_n else 0.0
            if not rule.nullable and n > 0:
                out.append((name, "not_nullable", n, share, 0.0, None))
            elif rule.nullable and share > rule.max_null_pct:
                out.append((name, "null_rate", n, share, float(rule.max_null_pct), None))
        elif kind == "lo" and row[f"{name}__lo"] > 0:
            out.append((name, "below_min", row[f"{name}__lo"], None, float(rule.min_val), None))
        elif kind == "hi" and row[f"{name}__hi"] > 0:
            out.append((name, "above_max", row[f"{name}__hi"], None, float(rule.max_val), None))
        elif kind == "bad" and row[f"{name}__bad"] > 0:
            out.append((name, "not_allowed", row[f"{name}__bad"], None, None,
                        list(row[f"{name}__badset"])))
    return spark.createDataFrame(out, VALUE_SCHEMA)
