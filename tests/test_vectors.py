import datetime as dt
import math

import numpy as np
import pytest

from tests.conftest import tables
from tests.oracle import assert_same
from tidewater.plans import vectors as v


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def scale(request):
    return request.param


@pytest.fixture(scope="module")
def raw(spark, scale):
    return {r["vec_id"]: r["features"] for r in v.vectors(spark, tables(scale)).collect()}


def full(raw):
    return {k: x for k, x in raw.items() if x is not None and len(x) == 16}


def close(a, b, tol=1e-9):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (list, tuple)):
        return len(a) == len(b) and all(close(x, y, tol) for x, y in zip(a, b))
    return math.isclose(a, b, rel_tol=tol, abs_tol=tol)


def test_dimension_stats(spark, scale):
    assert_same(v.vector_dimension_stats(spark, tables(scale)), v.VECTOR_DIMENSION_STATS_SQL,
                tables(scale), 1e-9)


def test_row_reductions(spark, scale, raw):
    for r in v.vector_row_reductions(spark, tables(scale)).collect():
        x = raw[r["vec_id"]]
        if x is None:
            assert r["length"] is None and r["cumsum"] is None
            continue
        vals = [e for e in x if e is not None]
        assert r["length"] == len(x)
        assert close(r["total"], sum(vals) if vals else None)
        assert close(r["max"], max(vals) if vals else None)
        if vals:
            assert r["argmax"] == x.index(max(vals))
        run, want = 0.0, []
        for e in x:
            run += e or 0.0
            want.append(None if e is None else run)
        assert close(r["cumsum"], want)


def test_softmax_sums_to_one(spark, scale, raw):
    for r in v.vector_softmax(spark, tables(scale)).collect():
        x = raw[r["vec_id"]]
        if x is None:
            assert r["p"] is None
            continue
        vals = np.array([e for e in x if e is not None], float)
        if len(vals):
            ex = np.exp(vals - vals.max())
            want = iter(ex / ex.sum())
            assert close(r["p"], [None if e is None else next(want) for e in x], 1e-12)
            assert abs(sum(p for p in r["p"] if p is not None) - 1) < 1e-9


def test_softmax_large_values(spark):
    # Made-up vectors with values whose exponent overflows a double.
    df = spark.createDataFrame([(1, [1000.0, 999.0, None])], "vec_id long, features array<double>")
    from tidewater.functions.arrays import softmax
    p = df.select(softmax("features")).first()[0]
    assert close(p[:2], [1 / (1 + math.exp(-1)), math.exp(-1) / (1 + math.exp(-1))]) and p[2] is None


def test_linear_scoring(spark, scale, raw):
    w = np.array(v.linear_weights())
    got = {r["vec_id"]: r for r in v.vector_linear_scoring(spark, tables(scale)).collect()}
    assert set(got) == set(full(raw))
    for k, x in full(raw).items():
        if any(e is None for e in x):
            assert got[k]["scores"] == [None, None, None] and got[k]["dot_first"] is None
        else:
            xs = np.array(x)
            assert close(got[k]["scores"], list(xs @ w + np.array(v.LINEAR_BIAS)))
            assert close(got[k]["dot_first"], float(xs @ w[:, 0]))


def test_negative_repair(spark, scale, raw):
    for r in v.vector_negative_repair(spark, tables(scale)).collect():
        x = raw[r["vec_id"]]
        if x is None:
            assert r["repaired"] is None and r["clipped"] is None
            continue
        pos = [e for e in x if e is not None and e > 0]
        fill = sum(pos) / len(pos) if pos else None
        assert close(r["repaired"], [fill if (e is not None and e < 0) else e for e in x])
        assert close(r["clipped"], [None if e is None else min(max(e, -1.0), 10.0) for e in x])


def test_sliding_mean(spark, scale, raw):
    for r in v.vector_sliding_mean(spark, tables(scale)).collect():
        x = raw[r["vec_id"]]
        if x is None:
            assert r["out"] is None
            continue
        want = [None if any(e is None for e in x[k:k + 3]) else sum(x[k:k + 3]) / 3
                for k in range(len(x) - 2)]
        assert close(r["out"], want)


def test_sliding_mean_of_uneven_values(spark):
    from tidewater.functions.arrays import sliding_mean
    df = spark.createDataFrame([([9.0, -1.0, 0.5, 4.5, 20.0],)], "features array<double>")
    # Windows of two: 8 / 2, -0.5 / 2, 5 / 2 and 24.5 / 2.
    assert df.select(sliding_mean("features", 2)).first()[0] == [4.0, -0.25, 2.5, 12.25]


def test_reshape_transpose(spark, scale, raw):
    got = v.vector_reshape_transpose(spark, tables(scale)).collect()
    assert {r["vec_id"] for r in got} == set(full(raw))
    for r in got:
        x = raw[r["vec_id"]]
        assert r["t"] == [x[(k % 4) * 4 + k // 4] for k in range(16)]
        assert r["rows"] == [x[i * 4:(i + 1) * 4] for i in range(4)]


def test_slice_gather(spark, scale, raw):
    for r in v.vector_slice_gather(spark, tables(scale)).collect():
        x = raw[r["vec_id"]]
        if x is None:
            assert r["head"] is None and r["reversed"] is None and r["n_positive"] is None
            continue
        assert r["head"] == x[:4] and r["last"] == (x[-1] if x else None)
        assert r["reversed"] == x[::-1] and r["evens"] == x[::2]
        assert r["gathered"] == [x[i] for i in (1, 3, 5) if i < len(x)]
        pos = [i for i, e in enumerate(x) if e is not None and e > 0]
        assert r["pos_positions"] == pos and r["n_positive"] == len(pos)


def test_scaling_laws(spark, scale, raw):
    rows = v.vector_scaling(spark, tables(scale)).collect()
    z = np.array([[np.nan if e is None else e for e in r["z"]] for r in rows], float)
    mm = np.array([[np.nan if e is None else e for e in r["mm"]] for r in rows], float)
    assert np.allclose(np.nanmean(z, axis=0), 0, atol=1e-9)
    assert np.allclose(np.nanstd(z, axis=0), 1, atol=1e-9)
    assert np.nanmin(mm) >= -1e-12 and np.nanmax(mm) <= 1 + 1e-12


def test_gram_matrix(spark, scale, raw):
    xs = np.array([x for x in full(raw).values() if all(e is not None for e in x)], float)
    g = xs.T @ xs
    rows = v.feature_gram_matrix(spark, tables(scale)).collect()
    assert len(rows) == 256
    for r in rows:
        assert r["n"] == len(xs) and close(r["g"], float(g[r["i"], r["j"]]), 1e-9)


def test_axes_move_as_in_numpy(spark):
    from tidewater.functions import arrays as ar
    block = np.arange(24.0).reshape(2, 3, 4)
    df = spark.createDataFrame([(block.ravel().tolist(),), ([1.0],), (None,)], "x array<double>")
    moved = df.select(ar.permute_axes("x", [2, 3, 4], [2, 0, 1]).alias("all"),
                      ar.permute_axes("x", [2, 3, 4], [1, 2, 0], (slice(1), slice(0, 3, 2), slice(1, 3))).alias("part")).collect()
    assert moved[0]["all"] == block.transpose(2, 0, 1).ravel().tolist()
    assert moved[0].part == block[:1, 0:3:2, 1:3].transpose(1, 2, 0).ravel().tolist()
    assert moved[1]["all"] is None and moved[2].part is None


def test_channels_first_and_change_between_vectors(spark, tmp_path):
    from tidewater.plans import vectors as vp
    day = lambda n: dt.datetime(2024, 1, n)
    image = [float(i) for i in range(16)]
    rows = [(1, 7, day(1), image), (2, 7, day(2), [2 * x for x in image]), (3, 7, day(3), [1.0]), (4, 7, day(3), None),
            (5, 8, day(1), [3.0, 4.0]), (6, 8, day(2), [3.0, None]), (7, 8, day(3), [0.0, 0.0]), (8, 8, day(4), [3.0, 4.0])]
    spark.createDataFrame(rows, "vec_id bigint, user_id bigint, captured_at timestamp_ntz, features array<double>").write.parquet(
        str(tmp_path / "feature_vectors.parquet"))
    first = {r.vec_id: r for r in vp.channels_first_vectors(spark, str(tmp_path)).collect()}
    assert first[1].channels_first == image[::2] + image[1::2] and first[1].shape == [2, 4, 2] and set(first) == {1, 2}
    assert first[1].patch == [4.0, 6.0, 8.0, 10.0, 5.0, 7.0, 9.0, 11.0]
    found = {r.vec_id: tuple(r)[2:] for r in vp.user_vector_change(spark, str(tmp_path)).collect()}
    assert found[2][:3] == (1, "compared", image) and found[2][3] == pytest.approx(1240 ** 0.5) and found[2][4] == pytest.approx(1.0)
    assert found[3] == (2, "length_differs", None, None, None) and found[4] == (3, "missing", None, None, None)
    assert found[6] == (5, "compared", [0.0, None], None, None) and found[7][3:] == (None, None)
    assert found[8] == (7, "compared", [3.0, 4.0], 5.0, None) and set(found) == {2, 3, 4, 6, 7, 8}
