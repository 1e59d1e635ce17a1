"""Mixing sources to target weights by Pareto order sampling.

Every source gets a target number of words. A source above its target is
sampled, one below it is repeated. Longer documents carry more connected text,
so the copies a document is due grow with its length class, the number of
binary digits of its word count, at a rate that meets the source's target. The
whole copies it is due are certain. What is left of them is its chance of one
copy more: documents are ranked by their random odds divided by their inclusion
odds and taken in that order until the words of the source reach its target.

The cut in that order is found without sorting: sums of words by leading
digits of the rank locate it in a few passes over one narrow table, however
many documents a source holds. It is then a handful of numbers per source, so
choosing documents needs no shuffle of their texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.llm.text import broadcast_if_small, read_table
from tidewater.operators.ranking import stable

WORD = "[^\\x20\\x09-\\x0D]+"
DIGIT_BITS, DIGITS = 12, 3


def word_count(text_col: str) -> Column:
    return F.coalesce(F.regexp_count(F.col(text_col), F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: list[float], max_repeats: int) -> DataFrame:
    """Adds ``target`` to one row per source (``source``, ``source_size``).

    Sources in code point order, the missing one last, take ``weights`` in
    turn and share the total size in proportion. What a target exceeds
    ``max_repeats`` times its source's size by goes to the others by weight.
    Sources reach that limit in order of limit over weight, so running sums
    along that order give the final shares at once.
    """
    everything = Window.partitionBy()
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    by_room = Window.orderBy("_room", F.col("source").asc_nulls_last())
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    limit = F.col("source_size") * F.lit(float(max_repeats))
    out = sizes.withColumn("_weight", F.get(cycle, (F.row_number().over(by_name) - 1) % len(weights)))
    out = out.withColumns({"_limit": limit, "_room": limit / F.col("_weight"),
                           "_total": F.sum("source_size").over(everything).cast("double")})
    before = by_room.rowsBetween(Window.unboundedPreceding, -1)
    rest = by_room.rowsBetween(0, Window.unboundedFollowing)
    level = (F.col("_total") - F.coalesce(F.sum("_limit").over(before), F.lit(0.0))) / F.sum("_weight").over(rest)
    out = out.withColumn("_full", F.col("_room") <= level)
    spread = F.try_divide(F.col("_total") - F.sum(F.when(F.col("_full"), F.col("_limit")).otherwise(0.0)).over(everything),
                          F.sum(F.when(F.col("_full"), 0.0).otherwise(F.col("_weight"))).over(everything))
    return out.select("source", "source_size", F.when(F.col("_full"), F.col("_limit"))
                      .otherwise(F.col("_weight") * spread).alias("target"))


def length_class(size: Column) -> Column:
    """The number of binary digits of a word count: 1 for 0 and 1, 2 for 2 and 3, then 3 up to 7."""
    return F.length(F.bin(size)).cast("int")


def copies_due(classes: DataFrame, max_repeats: int) -> DataFrame:
    """Adds ``due`` to one row per source and length class (``source``,
    ``class``, ``class_size``, ``target``): copies in proportion to the class,
    at most ``max_repeats``, whose words add up to the source's target.

    Long classes reach that limit first, so running sums from the longest on
    give the final rate at once.
    """
    limit, each = F.lit(float(max_repeats)), Window.partitionBy("source")
    by_class = each.orderBy(F.col("class").desc())
    before = by_class.rowsBetween(Window.unboundedPreceding, -1)
    rest = by_class.rowsBetween(0, Window.unboundedFollowing)
    pull = F.col("class") * F.col("class_size")
    rate = F.try_divide(F.col("target") - limit * F.coalesce(F.sum("class_size").over(before), F.lit(0)), F.sum(pull).over(rest))
    out = classes.withColumn("_full", F.coalesce(rate * F.col("class") >= limit, F.lit(False)))
    full = F.col("_full")
    rate = F.try_divide(F.col("target") - limit * F.sum(F.when(full, F.col("class_size")).otherwise(0)).over(each),
                        F.sum(F.when(full, 0).otherwise(pull)).over(each))
    due = F.when(full, limit).otherwise(F.greatest(F.coalesce(rate, F.lit(0.0)) * F.col("class"), F.lit(0.0)))
    return out.withColumn("due", F.least(due, limit)).drop("_full")


def random_number(id_col: Column, seed: int) -> Column:
    """A document's random number, above 0 and below 1."""
    return (F.shiftrightunsigned(F.xxhash64(F.lit(seed), id_col), 12) + 0.5) / float(1 << 52)


def pareto_rank(number: Column, chance: Column) -> Column:
    """Random odds u / (1 - u) over inclusion odds p / (1 - p), as an integer
    of DIGIT_BITS * DIGITS bits. The ratio r is mapped to r / (1 + r), which
    keeps the order and stays below 1. Null without a chance."""
    ours, others = number * (1 - chance), (1 - number) * chance
    top = 1 << DIGIT_BITS * DIGITS
    return F.when(chance > 0, F.least(F.floor(ours / (ours + others) * top), F.lit(top - 1)))


def mixing_plan(docs: DataFrame, weights: list[float], max_repeats: int) -> DataFrame:
    """One row per source and length class of ``docs`` (``source``, ``size``,
    ``number``): ``source_size``, ``target``, the certain copies ``whole``, the
    ``chance`` of one more, and the source's ``cut``: documents ranked below it
    get that copy."""
    classes = stable(docs.groupBy("source", length_class(F.col("size")).alias("class")).agg(F.sum("size").alias("class_size")))
    targets = source_targets(classes.groupBy("source").agg(F.sum("class_size").alias("source_size")), weights, max_repeats)
    targets = targets.withColumnRenamed("source", "_source")
    classes = classes.join(targets, F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
    # Shares a rounding error away from a whole number of copies are whole.
    whole = F.floor(F.col("due") + 1e-9)
    chance = F.col("due") - F.col("whole")
    classes = copies_due(classes, max_repeats).withColumn("whole", whole.cast("int")).withColumn(
        "chance", F.when(chance > 1e-9, chance).otherwise(0.0))
    classes = stable(classes)
    odds = broadcast_if_small(classes).select(F.col("source").alias("_source"), F.col("class").alias("_class"), "chance")
    ranked = stable(docs.join(odds, F.col("source").eqNullSafe(F.col("_source")) & (length_class(F.col("size")) == F.col("_class")))
                    .where("chance > 0").select("source", "size", pareto_rank(F.col("number"), F.col("chance")).alias("rank")))
    cuts = stable(classes.groupBy("source").agg(F.sum(F.col("chance") * F.col("class_size")).alias("left"))
                  .withColumn("cut", F.lit(0).cast("long")))
    base = 1 << DIGIT_BITS
    for level in range(DIGITS):
        head = F.shiftright("rank", DIGIT_BITS * (DIGITS - 1 - level))
        known = broadcast_if_small(cuts).select(F.col("source").alias("_source"), F.col("cut").alias("_cut"),
                                                F.col("left").alias("_left"))
        cells = (ranked.select("source", "size", head.alias("_head"))
                 .join(known, F.col("source").eqNullSafe(F.col("_source")) & (F.shiftright("_head", DIGIT_BITS) == F.col("_cut")))
                 .groupBy("_source", "_head", "_left").agg(F.sum("size").alias("_size")))
        along = Window.partitionBy("_source").orderBy("_head").rowsBetween(Window.unboundedPreceding, -1)
        cells = cells.withColumn("_before", F.coalesce(F.sum("_size").over(along), F.lit(0)))
        # The cell in which the running sum passes what is left to take.
        found = (cells.where(F.col("_before") <= F.col("_left")).groupBy("_source")
                 .agg(F.max_by(F.struct("_head", "_before", "_size"), "_head").alias("_cell")))
        cuts = (cuts.join(found, F.col("source").eqNullSafe(F.col("_source")), "left")
                .withColumns({"cut": F.coalesce("_cell._head", F.col("cut") * base),
                              "left": F.col("left") - F.coalesce("_cell._before", F.lit(0)),
                              "_last": F.coalesce("_cell._size", F.lit(0))}).drop("_source", "_cell"))
        cuts = stable(cuts)
    # The document at the cut goes in if that brings the source nearer to its target.
    nearer = (F.col("left") * 2 >= F.col("_last")) & (F.col("left") > 0)
    cuts = cuts.select(F.col("source").alias("_source"), (F.col("cut") + nearer.cast("long")).alias("cut"))
    return (classes.join(cuts, F.col("source").eqNullSafe(F.col("_source")))
            .select("source", "class", "source_size", "target", "whole", "chance", "cut"))


def with_copies(docs: DataFrame, id_col: str = "doc_id", source_col: str = "source", text_col: str = "text",
                weights: list[float] = (5, 2, 1), max_repeats: int = 3, seed: int = 11) -> DataFrame:
    """Adds ``size`` (words), ``source_size``, ``target`` and ``copies``, the
    times the mix takes each document (0 to ``max_repeats``).

    The choice depends on ids, sources, texts and seed only, so reruns agree.
    Documents without a source form one source; those without text have size
    0. Copies of a row are taken or left together. Input columns named like
    the added ones are replaced; all others stay, whatever their names.
    """
    docs = docs.select(F.struct(*docs.columns).alias("doc"), F.col(source_col).alias("source"), word_count(text_col).alias("size"),
                       random_number(F.col(id_col), seed).alias("number"))
    plan = stable(mixing_plan(stable(docs.select("source", "size", "number")), list(weights), max_repeats))
    plan = broadcast_if_small(plan).withColumnsRenamed({"source": "of_source", "class": "of_class"})
    more = F.coalesce(pareto_rank(F.col("number"), F.col("chance")) < F.col("cut"), F.lit(False))
    added = {"size": F.col("size"), "source_size": F.col("source_size"), "target": F.col("target"),
             "copies": F.col("whole") + more.cast("int")}
    kept = [F.col("doc").getField(name).alias(name) for name in docs.schema["doc"].dataType.names if name not in added]
    return (docs.join(plan, F.col("source").eqNullSafe(F.col("of_source")) & (length_class(F.col("size")) == F.col("of_class")))
            .select(*kept, *[column.alias(name) for name, column in added.items()]))


def document_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that the mix takes from each document, beside its source's target."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "source", "text")
    return with_copies(docs).select("doc_id", "size", "source_size", "target",
                                    (F.col("size") * F.col("copies")).alias("taken"), "source", "copies")
