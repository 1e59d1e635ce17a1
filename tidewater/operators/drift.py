"""Distribution drift between a reference and a current sample.

Samples are long tables ``(feature, value)`` (plus an optional group such as
a week), so every feature is handled by the same grouped aggregates.

* PSI: bin edges are the reference's exact percentiles per feature (one
  small aggregate); values are binned with a higher-order function over
  the edge array; counts are one grouped aggregate; empty bins come from
  exploding each feature's bin range, never from a cross product.
* KS: the statistic compares the reference's empirical CDF with the current
  sample's interpolated CDF. It needs ordered prefix counts over the merged
  distinct values, which are computed with range buckets and per-bucket
  offsets so a feature with many distinct values never sits in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewater.functions.semantics import safe_div
from tidewater.operators.quantiles import with_quantiles
from tidewater.operators.ranking import bucketed

PSI_EPS = 1e-6


def to_long(df: DataFrame, features: list[str], keep: list[str] | None = None) -> DataFrame:
    """(keep..., feature, value) with NaN and NULL values dropped."""
    keep = keep or []
    long = df.select(*keep, F.explode(F.array(*[
        F.struct(F.lit(f).alias("feature"), F.col(f).cast("double").alias("value"))
        for f in features])).alias("_kv")).select(*keep, "_kv.feature", "_kv.value")
    return long.where(F.col("value").isNotNull() & ~F.isnan("value"))


def fit_edges(ref_long: DataFrame, bins: int = 10) -> DataFrame:
    """Per feature: reference percentiles 0, 1/bins, ..., 1 with repeats removed."""
    probs = [i / bins for i in range(bins + 1)]
    found = with_quantiles(ref_long.groupBy("feature").agg(F.count(F.lit(1)).alias("n_ref")), ref_long, ["feature"],
                           {"edges": ("value", probs)})
    return found.select("feature", F.array_distinct("edges").alias("edges"), "n_ref")


def bin_of(value, edges) -> "F.Column":
    """[a, b) bins with the last closed; NULL outside the edges."""
    n_bins = F.size(edges) - 1
    idx = F.size(F.filter(edges, lambda e: e <= value)) - 1
    inside = (value >= F.element_at(edges, 1)) & (value <= F.element_at(edges, -1))
    return F.when(inside & (n_bins >= 1), F.least(idx, n_bins - 1))


def psi(ref_long: DataFrame, cur_long: DataFrame, wanted: DataFrame | None = None,
        bins: int = 10, eps: float = PSI_EPS) -> DataFrame:
    """PSI per (group..., feature): sum over all bins of
    (cur - ref) * ln(cur / ref), each share count / N + eps.

    ``wanted`` holds one row per feature to score, with any group columns
    beside ``feature``; without it the features of the current sample are
    scored. A feature without values in either sample has no PSI (NULL).
    """
    wanted = cur_long.select("feature").distinct() if wanted is None else wanted
    group_cols = [c for c in wanted.columns if c != "feature"]
    edges = fit_edges(ref_long, bins)
    # The edge table has one short row per feature; broadcasting it is safe.
    e = F.broadcast(edges)
    ref_b = ref_long.join(e, "feature").select("feature", bin_of(F.col("value"), F.col("edges")).alias("bin"))
    ref_counts = ref_b.where(F.col("bin").isNotNull()).groupBy("feature", "bin").agg(
        F.count(F.lit(1)).alias("ref_n"))
    cur_b = cur_long.join(e, "feature", "left").select(*group_cols, "feature",
                                               bin_of(F.col("value"), F.col("edges")).alias("bin"))
    cur_totals = cur_b.groupBy(*group_cols, "feature").agg(F.count(F.lit(1)).alias("n_cur"))
    cur_counts = cur_b.where(F.col("bin").isNotNull()).groupBy(*group_cols, "feature", "bin").agg(
        F.count(F.lit(1)).alias("cur_n"))
    grid = (wanted.join(cur_totals, [*group_cols, "feature"], "left").join(e, "feature", "left")
            .select(*group_cols, "feature", F.coalesce("n_cur", F.lit(0)).alias("n_cur"),
                    F.coalesce("n_ref", F.lit(0)).alias("n_ref"),
                    F.when(F.col("edges").isNull(), 0).otherwise(F.size("edges") - 1).alias("n_bins"),
                    F.explode_outer(F.when(F.size("edges") >= 2,
                                           F.sequence(F.lit(0), F.size("edges") - 2))).alias("bin")))
    cells = (grid.join(ref_counts, ["feature", "bin"], "left")
             .join(cur_counts, [*group_cols, "feature", "bin"], "left"))
    ref_s = safe_div(F.coalesce("ref_n", F.lit(0)), F.col("n_ref")) + F.lit(eps)
    cur_s = safe_div(F.coalesce("cur_n", F.lit(0)), F.col("n_cur")) + F.lit(eps)
    term = F.when(F.col("bin").isNotNull(), (cur_s - ref_s) * F.ln(cur_s / ref_s))
    return (cells.groupBy(*group_cols, "feature", "n_ref", "n_cur", "n_bins")
            .agg(F.when(F.max("n_bins") >= 1, F.sum(term)).alias("psi"))
            .withColumn("n_bins", F.col("n_bins").cast("int")))


def drift_status(psi_col) -> "F.Column":
    """OK below 0.1, WARNING below 0.2, otherwise DRIFT (0.2 itself is DRIFT)."""
    return (F.when(psi_col.isNull(), F.lit(None).cast("string"))
            .when(psi_col < 0.1, "OK").when(psi_col < 0.2, "WARNING").otherwise("DRIFT"))


def ks_interpolated(ref_long: DataFrame, cur_long: DataFrame, n_buckets: int | None = None) -> DataFrame:
    """max over reference ranks i (ties included) of |i/n - G(r_i)|, where G
    interpolates between neighbouring distinct current values."""
    merged = (ref_long.select("feature", "value", F.lit(1).alias("r"), F.lit(0).alias("c"))
              .unionByName(cur_long.select("feature", "value", F.lit(0).alias("r"), F.lit(1).alias("c")))
              .groupBy("feature", "value").agg(F.sum("r").alias("ref_cnt"), F.sum("c").alias("cur_cnt")))
    b = bucketed(merged, ["feature"], ["value"], n_buckets)
    cur_val = F.when(F.col("cur_cnt") > 0, F.col("value"))
    w = Window.partitionBy("_bucket", "feature").orderBy("value")
    upto = w.rowsBetween(Window.unboundedPreceding, 0)
    # "Everything after this row" as a growing frame over the reversed order:
    # Spark evaluates (1 following, unbounded following) frames row by row.
    after = (Window.partitionBy("_bucket", "feature").orderBy(F.col("value").desc())
             .rowsBetween(Window.unboundedPreceding, -1))
    local = b.select("_bucket", "feature", "value", "ref_cnt", "cur_cnt",
                     F.sum("ref_cnt").over(upto).alias("l_ref"),
                     F.sum("cur_cnt").over(upto).alias("l_cur"),
                     F.max(cur_val).over(upto).alias("l_a"),
                     F.min(cur_val).over(after).alias("l_b"))
    totals = b.groupBy("_bucket", "feature").agg(
        F.sum("ref_cnt").alias("t_ref"), F.sum("cur_cnt").alias("t_cur"),
        F.max(cur_val).alias("t_max"), F.min(cur_val).alias("t_min"))
    wf = Window.partitionBy("feature").orderBy("_bucket")
    before = wf.rowsBetween(Window.unboundedPreceding, -1)
    later = (Window.partitionBy("feature").orderBy(F.col("_bucket").desc())
             .rowsBetween(Window.unboundedPreceding, -1))
    offsets = totals.select("_bucket", "feature",
                            F.coalesce(F.sum("t_ref").over(before), F.lit(0)).alias("o_ref"),
                            F.coalesce(F.sum("t_cur").over(before), F.lit(0)).alias("o_cur"),
                            F.max("t_max").over(before).alias("o_a"),
                            F.min("t_min").over(later).alias("o_b"))
    sizes = totals.groupBy("feature").agg(F.sum("t_ref").alias("n_ref"), F.sum("t_cur").alias("n_cur"),
                                          F.min("t_min").alias("cur_min"), F.max("t_max").alias("cur_max"))
    # One short row per feature, and features are columns of a table.
    rows = (local.join(offsets, ["_bucket", "feature"]).join(F.broadcast(sizes), "feature")
            .where(F.col("ref_cnt") > 0))
    v = F.col("value")
    cum_ref = F.col("o_ref") + F.col("l_ref")
    cum_cur = (F.col("o_cur") + F.col("l_cur")).cast("double")
    a = F.coalesce("l_a", "o_a")
    bb = F.coalesce("l_b", "o_b")
    m = F.col("n_cur").cast("double")
    g = (F.when(v < F.col("cur_min"), F.lit(0.0))
         .when(v >= F.col("cur_max"), F.lit(1.0))
         .otherwise((cum_cur + (v - a) / (bb - a)) / m))
    n = F.col("n_ref").cast("double")
    first_rank = (cum_ref - F.col("ref_cnt") + 1) / n
    last_rank = cum_ref / n
    gap = F.greatest(F.abs(first_rank - g), F.abs(last_rank - g))
    return (rows.groupBy("feature", "n_ref", "n_cur")
            .agg(F.when(F.first("n_cur") > 0, F.max(gap)).alias("ks")))


def mean_shift(ref_long: DataFrame, cur_long: DataFrame, wanted: DataFrame, limit: float = 0.5) -> DataFrame:
    """Means of both samples and their distance in reference deviations, for
    each ``feature`` of ``wanted``; figures without values are NULL."""
    ref = ref_long.groupBy("feature").agg(F.avg("value").alias("mean_ref"),
                                          F.stddev_pop("value").alias("std_ref"))
    cur = cur_long.groupBy("feature").agg(F.avg("value").alias("mean_cur"))
    j = wanted.join(ref, "feature", "left").join(cur, "feature", "left")
    shift = F.when(F.col("std_ref") != 0,
                   F.abs(F.col("mean_cur") - F.col("mean_ref")) / F.col("std_ref"))
    return j.select("feature", "mean_ref", "mean_cur", "std_ref", shift.alias("shift"),
                    F.coalesce(shift > limit, F.lit(False)).alias("alert"))
