"""Hand-worked results on values at edges, missing values and empty tables."""

from tidewater.operators.aggregate import histogram
from tidewater.operators.cleaning import duplicate_summary
from tidewater.operators.drift import psi
from tidewater.operators.features import ratio_floor_one
from tidewater.plans.loans import batch_totals
from tidewater.plans.profiles import clean_profiles
from tidewater.sources.files import compare_exports, land_json, without_non_finite, write_json_array, write_jsonl
from tidewater.sources.ranges import linspace


def test_values_on_an_edge_belong_to_the_bin_above(spark):
    df = spark.createDataFrame([(x,) for x in (0.0, 0.3, 0.6, 0.7, 1.0)], "x double")
    bins = histogram(df, "x").collect()
    assert sum(b.n for b in bins) == 5
    for x in (0.0, 0.3, 0.6, 0.7):
        assert [b.n for b in bins if b.lower <= x < b.upper] == [1]
    assert max(bins, key=lambda b: b.bin).n == 1


def test_ratio_with_a_missing_denominator(spark):
    df = spark.createDataFrame([(5.0, None), (5.0, 0.5), (5.0, 2.0)], "a double, b double")
    assert [r[0] for r in df.select(ratio_floor_one("a", "b")).collect()] == [None, 5.0, 2.5]


def test_last_point_is_the_end(spark):
    assert max(r.x for r in linspace(spark, 0, 1, 50).collect()) == 1.0


def test_empty_tables(spark):
    assert tuple(duplicate_summary(spark.createDataFrame([], "a int, b string")).first()) == (0, 0, 0, 0)
    row = batch_totals(spark.createDataFrame([], "approved bigint, applicant_age double")).first()
    assert (row.n_rows, row.approval_rate) == (0, None)


def test_features_without_values_have_no_psi(spark):
    def sample(**counts):
        return spark.createDataFrame([(f, float(v)) for f, n in counts.items() for v in range(n)],
                                     "feature string, value double")

    wanted = spark.createDataFrame([(f,) for f in ("both", "old", "new", "none")], "feature string")
    got = {r.feature: r for r in psi(sample(both=20, old=20), sample(both=20, new=5), wanted).collect()}
    assert {f: (r.n_ref, r.n_cur) for f, r in got.items()} == {
        "both": (20, 20), "old": (20, 0), "new": (0, 5), "none": (0, 0)}
    assert abs(got["both"].psi) < 1e-12
    assert [got[f].psi for f in ("old", "new", "none")] == [None] * 3


def test_mostly_missing_profile_column_stays_without_values(spark):
    rows = [(i, 30.0 + i, 100.0, None, "a", "NYC", "2024-01-02", "$1,000") for i in range(4)]
    df = spark.createDataFrame(rows, "user_id long, age double, income double, score double, category string, "
                                     "city string, joined_date string, salary_str string")
    got = clean_profiles(df).collect()
    assert sorted((r.user_id, r.age, r.score, r.city, r.salary) for r in got) == [
        (i, 30 + i, None, "new_york", 1000.0) for i in range(4)]


def test_json_exports_land_unchanged_and_differences_are_counted(spark, tmp_path):
    # Made-up rows with repeated rows, control characters and values JSON cannot hold.
    schema = "id long, x double, s string"
    rows = [(2**62 + 1, 0.1, " a\r\n\u2028\x01"), (2, float("nan"), ""), (2, float("inf"), ""), (3, None, None)]
    source = spark.createDataFrame(rows, schema)
    clean = without_non_finite(source)
    write_json_array(clean, f"{tmp_path}/json")
    write_jsonl(clean, f"{tmp_path}/jsonl")
    landed = land_json(spark, f"{tmp_path}/json", f"{tmp_path}/jsonl", schema, source, "id", f"{tmp_path}/out")
    want = sorted(map(repr, [rows[0], (2, None, ""), (2, None, ""), rows[3]]))
    for export in ("json", "jsonl"):
        assert sorted(repr(tuple(r)[1:]) for r in landed.where(landed.export == export).collect()) == want
    report = spark.read.parquet(f"{tmp_path}/out/comparison").collect()
    assert sorted(map(tuple, report)) == [("json", 0, 0, 0), ("jsonl", 0, 0, 0)]
    other = spark.createDataFrame([(3, 1.0, None), (2, None, ""), (2, None, ""), (9, 1.0, "new")], schema)
    changed = compare_exports(other, landed, "id").collect()
    assert sorted(map(tuple, changed)) == [("json", 1, 1, 1), ("jsonl", 1, 1, 1)]
