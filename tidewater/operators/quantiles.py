"""Exact quantiles of groups of any size.

The built-in exact aggregate keeps every distinct value of a group in one
buffer. Here a first pass over the values brackets each wanted rank by a sketch
of fixed size. A second pass counts the values below a bracket and each value
inside it, which is a few in ten thousand; these counts find the value at the
wanted rank. Both passes combine rows before the shuffle, so neither a large
group nor one dominant value fills a task.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.functions.semantics import nan_to_null
from tidewater.operators.ranking import stable

#: The sketch errs by at most one rank in so many.
ACCURACY = 10_000
#: Width of a bracket to either side, in such errors.
SLACK = 5
#: Groups with fewer values are counted as a whole.
WHOLE_BELOW = 10 * ACCURACY
#: So many groups can be sent to every executor; more of them are joined by a shuffle.
SENT_GROUPS = 100_000


def exact_quantiles(df: DataFrame, keys: Sequence[str], wanted: Mapping[str, Sequence[float]], stored: bool = False) -> DataFrame:
    """One row per group of ``keys``, with an array per column of ``wanted``:
    its quantiles at the given probabilities, interpolated linearly between
    order statistics. Missing values and NaN are left out; a column without
    other values gives NULL. NULL keys are a group of their own. The values are
    written once and read twice, unless ``df`` is ``stored`` already.
    """
    names, columns = [f"_g{i}" for i in range(len(keys))], list(wanted)
    group = [F.col(key).alias(name) for key, name in zip(keys, names)] or [F.lit(0).alias("_g0")]
    names = names or ["_g0"]
    values = df.select(*group, *[nan_to_null(F.col(c).cast("double")).alias(f"_x{i}") for i, c in enumerate(columns)])
    values = values if stored else stable(values)

    def bracket(i: int, probs: Sequence[float]) -> Column:
        x, n, width = F.col(f"_x{i}"), F.count(f"_x{i}"), SLACK / ACCURACY
        ranks = lambda shift: F.percentile_approx(x, [min(1.0, max(0.0, p + shift)) for p in probs], ACCURACY)
        ends = lambda whole, some: F.when(n < WHOLE_BELOW, F.array_repeat(whole(x), len(probs))).otherwise(some)
        return F.struct(n.alias("n"), ends(F.min, ranks(-width)).alias("low"), ends(F.max, ranks(width)).alias("high")).alias(f"_b{i}")

    brackets = stable(values.groupBy(*names).agg(*[bracket(i, wanted[c]) for i, c in enumerate(columns)]))
    few = brackets.count() <= SENT_GROUPS
    own = brackets.select(*[F.col(name).alias(f"{name}_") for name in names], *[f"_b{i}" for i in range(len(columns))])
    same = [F.col(name).eqNullSafe(F.col(f"{name}_")) for name in names]
    joined = values.join(F.broadcast(own) if few else own, same)

    # One entry per value and rank, without those above the bracket; values below it count as one, NULL.
    entries = [F.struct(F.lit(i).alias("column"), F.lit(k).alias("rank"), (F.lit(p) * (F.col(f"_b{i}.n") - 1)).alias("at"),
                        F.when(F.col(f"_x{i}") >= F.col(f"_b{i}.low")[k], F.col(f"_x{i}")).alias("value"),
                        (F.col(f"_x{i}") <= F.col(f"_b{i}.high")[k]).alias("near"))
               for i, c in enumerate(columns) for k, p in enumerate(wanted[c])]
    counted = joined.select(*names, F.inline(F.filter(F.array(*entries), lambda entry: entry["near"]))).groupBy(
        *names, "column", "rank", "at", "value").agg(F.count(F.lit(1)).alias("n"))
    upto = F.sum("n").over(Window.partitionBy(*names, "column", "rank").orderBy(F.asc_nulls_first("value")))
    ranked = counted.withColumn("upto", upto)
    holds = lambda place: (place >= F.col("upto") - F.col("n")) & (place < F.col("upto"))
    low, high = (F.max(F.when(holds(end("at")), F.col("value"))) for end in (F.floor, F.ceil))
    found = ranked.groupBy(*names, "column", "rank", "at").agg(low.alias("low"), high.alias("high"))
    between = F.when(F.col("low") == F.col("high"), F.col("low")).otherwise(
        (F.ceil("at") - F.col("at")) * F.col("low") + (F.col("at") - F.floor("at")) * F.col("high"))
    pick = lambda i, k: F.max(F.when((F.col("column") == i) & (F.col("rank") == k), between))
    found = found.groupBy(*names).agg(*[F.array(*[pick(i, k) for k in range(len(wanted[c]))]).alias(f"_q{i}") for i, c in enumerate(columns)])

    result = own.join(found, same, "left")
    return result.select(*[F.col(f"{name}_").alias(key) for key, name in zip(keys, names)],
                         *[F.when(F.col(f"_b{i}.n") > 0, F.col(f"_q{i}")).alias(c) for i, c in enumerate(columns)])


def fit_quantiles(df: DataFrame, wanted: Mapping[str, Sequence[float]]) -> dict[str, list[float] | None]:
    """The quantiles of whole columns; None for a column without values."""
    row = exact_quantiles(df, [], wanted).first() if wanted else None
    return {c: row and row[c] for c in wanted}


def with_quantiles(aggregated: DataFrame, df: DataFrame, keys: Sequence[str], wanted: Mapping[str, tuple[str, Sequence[float]]],
                   stored: bool = False) -> DataFrame:
    """Adds to an aggregate of ``df`` by ``keys`` the quantiles of its groups:
    ``wanted`` maps the name of each array to its column and probabilities."""
    found = exact_quantiles(df.select(*keys, *[F.col(c).alias(name) for name, (c, _) in wanted.items()]), keys,
                            {name: probs for name, (_, probs) in wanted.items()}, stored)
    found = found.select(*[F.col(key).alias(f"_k{i}") for i, key in enumerate(keys)], *wanted)
    same = [F.col(key).eqNullSafe(F.col(f"_k{i}")) for i, key in enumerate(keys)]
    return aggregated.join(found, same, "left").drop(*[f"_k{i}" for i in range(len(keys))])
