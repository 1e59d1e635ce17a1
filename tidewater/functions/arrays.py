"""Vector functions on ``array<double>`` columns.

Each row holds one vector; everything is a higher-order array function
(``transform``, ``filter``, ``aggregate``, ``zip_with``) evaluated in the JVM,
so vectors never leave Spark's execution engine. Positions are 0-based.
"""

from __future__ import annotations

import itertools
import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(x) -> Column:
    return F.col(x) if isinstance(x, str) else x


def at(x, i) -> Column:
    """Element at 0-based position ``i`` (NULL when out of range)."""
    i = i if isinstance(i, Column) else F.lit(i)
    return F.get(_c(x), i)


def non_null(x) -> Column:
    return F.filter(_c(x), lambda e: e.isNotNull())


def total(x) -> Column:
    """Sum of non-null elements; NULL when there are none."""
    nn = non_null(x)
    return F.when(F.size(nn) > 0, F.aggregate(nn, F.lit(0.0), lambda acc, e: acc + e))


def argmax(x) -> Column:
    """First position holding the largest non-null element."""
    return (F.array_position(_c(x), F.array_max(_c(x))) - 1).cast("int")


def prefix_sums(x) -> Column:
    """Running sums of non-null elements; NULL where the element is NULL."""
    x = _c(x)
    return F.transform(x, lambda e, i: F.when(e.isNotNull(), F.aggregate(
        F.slice(x, 1, i + 1), F.lit(0.0), lambda acc, y: acc + F.coalesce(y, F.lit(0.0)))))


def softmax(x) -> Column:
    """exp(x_i - max) / sum_j exp(x_j - max) over non-null elements; the shift
    by the maximum keeps large values from overflowing."""
    x = _c(x)
    mx = F.array_max(x)
    denom = F.aggregate(non_null(x), F.lit(0.0), lambda acc, e: acc + F.exp(e - mx))
    return F.when(x.isNotNull(), F.transform(x, lambda e: F.exp(e - mx) / denom))


def mean_where(x, pred) -> Column:
    sel = F.filter(_c(x), lambda e: e.isNotNull() & pred(e))
    return F.when(F.size(sel) > 0, F.aggregate(sel, F.lit(0.0), lambda acc, e: acc + e) / F.size(sel))


def replace_negatives_with_positive_mean(x) -> Column:
    fill = mean_where(x, lambda e: e > 0)
    return F.transform(_c(x), lambda e: F.when(e < 0, fill).otherwise(e))


def clip_elements(x, lo: float, hi: float) -> Column:
    return F.transform(_c(x), lambda e: F.when(e.isNotNull(), F.least(F.greatest(e, F.lit(lo)), F.lit(hi))))


def sliding_mean(x, w: int) -> Column:
    """Means of full windows of ``w`` elements; NULL if any element is NULL."""
    x = _c(x)
    starts = F.sequence(F.lit(0), F.size(x) - w)
    win = lambda k: F.aggregate(F.slice(x, k + 1, w), F.lit(0.0), lambda acc, e: acc + e) / F.lit(float(w))
    return F.when(x.isNull(), F.lit(None)).when(F.size(x) < w, F.array().cast("array<double>")) \
        .otherwise(F.transform(starts, win))


def transpose_square(x, n: int) -> Column:
    """Row-major n x n matrix transposed and flattened: t[k] = x[(k mod n)*n + k div n]."""
    x = _c(x)
    return F.transform(F.sequence(F.lit(0), F.lit(n * n - 1)),
                       lambda k: F.get(x, (k % n) * n + F.floor(k / n).cast("int")))


def reshape_rows(x, n: int) -> Column:
    """Flat row-major vector as an array of rows of ``n`` elements."""
    x = _c(x)
    return F.transform(F.sequence(F.lit(0), F.floor((F.size(x) - 1) / n).cast("int")),
                       lambda r: F.slice(x, r * n + 1, n))


def stride(x, start: int, step: int) -> Column:
    """Elements at positions start, start+step, ... (0-based)."""
    x = _c(x)
    idx = F.filter(F.sequence(F.lit(0), F.size(x) - 1), lambda i: (i >= start) & ((i - start) % step == 0))
    return F.when(F.size(x) > start, F.transform(idx, lambda i: F.get(x, i))) \
        .otherwise(F.array().cast("array<double>"))


def axis_positions(shape: list[int], order: list[int], cut: tuple = ()) -> list[int]:
    """Where the elements of a rearranged block stand in a flat row-major array
    of ``shape``: ``cut`` takes a slice per axis, ``order`` then permutes the axes."""
    strides = [math.prod(shape[i + 1:]) for i in range(len(shape))]
    kept = [range(size)[part] for size, part in zip(shape, [*cut, *[slice(None)] * (len(shape) - len(cut))])]
    steps = [[i * strides[axis] for i in kept[axis]] for axis in order]
    return [sum(at) for at in itertools.product(*steps)]


def permute_axes(x, shape: list[int], order: list[int], cut: tuple = ()) -> Column:
    """A flat row-major array of ``shape``, cut to a sub-block and with its axes
    in another order, flat again. An array of another length gives NULL."""
    x = _c(x)
    moved = F.array(*[F.get(x, i) for i in axis_positions(shape, order, cut)])
    return F.when(F.size(x) == math.prod(shape), moved)


def elementwise(x, y, op) -> Column:
    """``op`` of the elements of two vectors; NULL if their lengths differ."""
    x, y = _c(x), _c(y)
    return F.when(F.size(x) == F.size(y), F.zip_with(x, y, op))


def gather(x, positions: list[int]) -> Column:
    """Elements at the listed positions that exist, in list order."""
    x = _c(x)
    idx = F.filter(F.array(*[F.lit(p) for p in positions]), lambda i: i < F.size(x))
    return F.transform(idx, lambda i: F.get(x, i))


def positions_where(x, pred) -> Column:
    x = _c(x)
    return F.filter(F.sequence(F.lit(0), F.size(x) - 1), lambda i: F.coalesce(pred(F.get(x, i)), F.lit(False)))


def dot(x, w: list[float]) -> Column:
    """Inner product with a constant vector; NULL if any element is NULL."""
    x = _c(x)
    prods = F.zip_with(x, F.array(*[F.lit(float(v)) for v in w]), lambda a, b: a * b)
    return F.aggregate(prods, F.lit(0.0), lambda acc, e: acc + e)


def standardise(x, means: list[float], stds: list[float]) -> Column:
    """(x_i - mean_i) / std_i, NULL for a NULL element or a zero std."""
    x = _c(x)
    m = F.array(*[F.lit(v) for v in means])
    s = F.array(*[F.lit(v) for v in stds])
    return F.transform(x, lambda e, i: F.when(F.get(s, i) != 0, (e - F.get(m, i)) / F.get(s, i)))


def minmax_scale(x, mins: list[float], maxs: list[float]) -> Column:
    x = _c(x)
    lo = F.array(*[F.lit(v) for v in mins])
    span = F.array(*[F.lit(None if a is None or b is None else b - a).cast("double")
                     for a, b in zip(mins, maxs)])
    return F.transform(x, lambda e, i: F.when(F.get(span, i) != 0, (e - F.get(lo, i)) / F.get(span, i)))


def constant_vector(n: int, value: float = 0.0) -> Column:
    """A vector of ``n`` equal elements (zeros, ones, full)."""
    return F.array_repeat(F.lit(float(value)), n)


def unit_vector(n: int, i) -> Column:
    """Row ``i`` of the n x n identity: 1 at position i, 0 elsewhere."""
    i = i if isinstance(i, Column) else F.lit(i)
    return F.transform(F.sequence(F.lit(0), F.lit(n - 1)),
                       lambda k: F.when(k == i, F.lit(1.0)).otherwise(F.lit(0.0)))


def concat_vectors(*cols) -> Column:
    """Vectors joined end to end (horizontal stacking of rows' vectors)."""
    return F.concat(*[_c(c) for c in cols])


def add_axis(x) -> Column:
    """The vector as a one-row matrix (array of one array)."""
    return F.array(_c(x))


def squeeze(x) -> Column:
    """A matrix with unit axes flattened back to a vector."""
    return F.flatten(_c(x))
