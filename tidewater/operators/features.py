"""Feature-engineering operators with separate fit and apply steps.

``fit_*`` functions run one aggregate and return a small dict of learned
values; ``apply``-style functions turn those values into column
expressions, so a fit on training data can be reused on new data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.functions.semantics import MICROS_PER_DAY, col, nan_to_null, safe_div
from tidewater.operators.quantiles import fit_quantiles


def fit_scaling(df: DataFrame, cols: list[str]) -> dict[str, dict]:
    """min, max, mean, sample std, median, q1 and q3 of every column."""
    aggs = []
    for c in cols:
        x = nan_to_null(F.col(c).cast("double"))
        aggs.append(F.struct(
            F.min(x).alias("min"), F.max(x).alias("max"), F.avg(x).alias("mean"),
            F.stddev_samp(x).alias("std")).alias(c))
    row, quartiles = df.agg(*aggs).first(), fit_quantiles(df, {c: [0.25, 0.5, 0.75] for c in cols})
    out = {}
    for c in cols:
        s = row[c].asDict()
        q = quartiles[c] or [None, None, None]
        s.update(q1=q[0], median=q[1], q3=q[2])
        out[c] = s
    return out


def _ratio(num: Column, den) -> Column:
    if den is None or den == 0:
        return F.lit(None).cast("double")
    return num / F.lit(float(den))


def minmax(c: str, s: dict) -> Column:
    if s["min"] is None:
        return F.lit(None).cast("double")
    return _ratio(F.col(c).cast("double") - F.lit(s["min"]), s["max"] - s["min"])


def standard(c: str, s: dict) -> Column:
    if s["mean"] is None:
        return F.lit(None).cast("double")
    return _ratio(F.col(c).cast("double") - F.lit(s["mean"]), s["std"])


def robust(c: str, s: dict) -> Column:
    if s["median"] is None:
        return F.lit(None).cast("double")
    return _ratio(F.col(c).cast("double") - F.lit(s["median"]), s["q3"] - s["q1"])


def fit_quantile(df: DataFrame, c: str, q: float):
    found = fit_quantiles(df, {c: [q]})[c]
    return found and found[0]


def cut(x, edges: list[float], labels: list[str]) -> Column:
    """Right-closed bins (a, b]; the lowest edge is excluded; outside is NULL."""
    x = col(x)
    out = None
    for lo, hi, label in zip(edges[:-1], edges[1:], labels):
        cond = (x > F.lit(lo)) & (x <= F.lit(hi))
        out = F.when(cond, F.lit(label)) if out is None else out.when(cond, F.lit(label))
    return out


def fit_quantile_edges(df: DataFrame, c: str, q: int) -> list[float]:
    """Exact quantile edges 0, 1/q, ..., 1; repeated edges raise an error."""
    probs = [i / q for i in range(q + 1)]
    edges = fit_quantiles(df, {c: probs})[c]
    if edges is None:
        raise ValueError(f"no values to fit quantile edges of {c}")
    if len(set(edges)) != len(edges):
        raise ValueError(f"quantile edges of {c} are not unique: {edges}")
    return list(edges)


def qcut_index(x, edges: list[float]) -> Column:
    """0-based equal-frequency bin: the first bin includes its lower edge,
    the others are (lower, upper]. Values outside the edges give NULL."""
    x = col(x)
    inner = sum((F.when(x > F.lit(e), 1).otherwise(0) for e in edges[1:-1]), F.lit(0))
    return F.when((x >= F.lit(edges[0])) & (x <= F.lit(edges[-1])), inner)


def target_rate(df: DataFrame, key: str, target: str, drop_null_key: bool = True) -> DataFrame:
    """Rows and mean target per key value (the statistic behind target encoding)."""
    src = df.where(F.col(key).isNotNull()) if drop_null_key else df
    return src.groupBy(key).agg(F.count(F.lit(1)).alias("n_customers"),
                                F.avg(F.col(target).cast("double")).alias("churn_rate"))


def highest_flag(rates: DataFrame, rate_col: str, order_col: str) -> Column:
    """True on the row with the largest rate, ties to the first ``order_col``.

    Used on per-bin tables, whose size is the number of bins.
    """
    w = Window.orderBy(F.col(rate_col).desc(), F.col(order_col))
    return F.row_number().over(w) == 1


def days_between_floor(later: Column, earlier: Column) -> Column:
    return F.floor(F.timestamp_diff("MICROSECOND", earlier, later) / F.lit(MICROS_PER_DAY)).cast("long")


def recency_score(days: Column) -> Column:
    """3 within a week, 2 within a month, 1 within 90 days, else 0."""
    return (F.when(days <= 7, 3).when(days <= 30, 2).when(days <= 90, 1).otherwise(0)).cast("int")


def ratio_floor_one(num, den) -> Column:
    """num / max(den, 1); missing where the denominator is."""
    return safe_div(col(num), F.when(col(den).isNotNull(), F.greatest(col(den), F.lit(1))))
