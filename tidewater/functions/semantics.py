"""Column helpers that fix semantics where Spark's defaults differ from the
table-library conventions the jobs follow.

Every helper returns a ``Column`` built from built-in functions, so it stays
inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000


def col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c) -> Column:
    """NaN means missing: turn it into NULL so aggregates skip it."""
    c = col(c)
    return F.when(F.isnan(c), F.lit(None)).otherwise(c)


def is_true(pred: Column) -> Column:
    """A comparison with a missing operand is false, never NULL."""
    return F.coalesce(pred, F.lit(False))


def not_equal(a, b) -> Column:
    """Inequality where a missing operand counts as different."""
    return F.coalesce(col(a) != col(b), F.lit(True))


def round_half_even(c, digits: int) -> Column:
    """Round half to even on the scaled float: rint(x * 10^d) / 10^d."""
    scale = float(10 ** digits)
    return F.rint(col(c) * F.lit(scale)) / F.lit(scale)


def safe_div(a, b) -> Column:
    """Division that yields NULL for a zero or missing denominator."""
    return F.try_divide(col(a).cast("double"), col(b).cast("double"))


def finite_or_null(c) -> Column:
    """Non-finite results (inf, NaN) become NULL."""
    c = col(c)
    return F.when(F.isnan(c) | (F.abs(c) == F.lit(float("inf"))), F.lit(None)).otherwise(c)


def guarded_clip(c, lower=None, upper=None) -> Column:
    """Clamp to [lower, upper]; a missing value stays missing."""
    c = col(c)
    out = c
    if lower is not None:
        out = F.greatest(out, F.lit(lower))
    if upper is not None:
        out = F.least(out, F.lit(upper))
    return F.when(c.isNotNull(), out)


def strip_unicode(c) -> Column:
    """Remove leading and trailing whitespace of any kind (tabs, no-break spaces)."""
    return F.regexp_replace(col(c), r"(?U)^\s+|\s+$", "")


def weekday_monday0(c) -> Column:
    """Day of week with Monday 0 and Sunday 6."""
    return F.weekday(col(c))


def week_end_sunday(c) -> Column:
    """Label of the Monday-to-Sunday week holding the date: its Sunday."""
    return F.next_day(F.date_sub(F.to_date(col(c)), 1), "Sun")


def elapsed_micros(later, earlier) -> Column:
    return F.timestamp_diff("MICROSECOND", col(earlier), col(later))


def elapsed_days_floor(later, earlier) -> Column:
    """Whole days elapsed, floored (a negative duration rounds down)."""
    return F.floor(elapsed_micros(later, earlier) / F.lit(MICROS_PER_DAY)).cast("long")


def floor_mod(a, b) -> Column:
    """Modulo taking the divisor's sign."""
    a, b = col(a), col(b)
    return ((a % b) + b) % b


def truncate_to_int(c) -> Column:
    """Float to integer by truncation toward zero."""
    return col(c).cast("int")


def bias_corrected_skew(n: Column, m2: Column, m3: Column) -> Column:
    """sqrt(n(n-1))/(n-2) * m3 / m2^1.5 with moments divided by n.

    NULL for n < 3 and 0 for a constant column.
    """
    g1 = F.try_divide(m3, F.pow(m2, 1.5))
    corrected = F.sqrt(n * (n - 1)) / (n - 2) * g1
    return (F.when(n < 3, F.lit(None).cast("double"))
            .when(m2 == 0, F.lit(0.0))
            .otherwise(corrected))


def skewness_agg(x) -> Column:
    """Bias-corrected sample skewness as one aggregate expression."""
    x = col(x)
    n = F.count(x).cast("double")
    # Spark's skewness is sqrt(n) * m3 / m2^1.5 * ... over population moments
    g1 = F.skewness(x)
    corrected = F.sqrt(n * (n - 1)) / (n - 2) * g1
    return (F.when(n < 3, F.lit(None).cast("double"))
            .when(F.var_pop(x) == 0, F.lit(0.0))
            .otherwise(corrected))


def date_parse_any(c, formats: list[str]) -> Column:
    """First format that parses; NULL when none does."""
    c = col(c)
    return F.coalesce(*[F.try_to_timestamp(c, F.lit(fmt)) for fmt in formats])
