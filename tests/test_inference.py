import csv
import datetime as dt

import pytest

from tidewater.sources import inference

# Made up for the test: the fields of a column and the type they must give.
COLUMNS = {
    "whole": (["1", "-20", "NA", "9223372036854775807"], "bigint"),
    "too_long": (["1", "2", "3", "9223372036854775808"], "double"),
    "decimal": (["1", "2.5", ".5", "-1e-3"], "double"),
    "padded": (["1", " 2", "3", "4"], "string"),
    "flag": (["true", "FALSE", "", "null"], "boolean"),
    "flag_or_number": (["true", "1", "", "0"], "string"),
    "time": (["2024-02-29", "2024-01-01T10:00:00", "2024/01/01 10:30", "2024-01-01 10:00:00.123456"], "timestamp"),
    "no_such_day": (["2024-02-29", "2023-02-29", "", ""], "string"),
    "nothing": (["", "n/a", "N/A", "null"], "string"),
    "odd.name`": (["a\nb", "NA", 'say "x"', "\\"], "string"),
    "mixed": (["1", "2024-01-01", "", ""], "string"),
}


@pytest.mark.parametrize("reverse", [False, True])
def test_types_and_values_of_an_export(spark, tmp_path, reverse):
    rows = list(zip(*[fields for fields, _ in COLUMNS.values()]))
    with open(tmp_path / "export.csv", "w", newline="") as file:
        csv.writer(file, lineterminator="\n").writerows([list(COLUMNS), *(rows[::-1] if reverse else rows)])
    report = inference.land_exports(spark, {"t": str(tmp_path / "export.csv")}, str(tmp_path / "out")).orderBy("position").collect()
    assert [(r.column, r.type) for r in report] == [(name, kind) for name, (_, kind) in COLUMNS.items()]
    assert [r.n_missing for r in report] == [sum(f in inference.MISSING_TOKENS for f in fields) for fields, _ in COLUMNS.values()]
    back = spark.read.parquet(str(tmp_path / "out/t.parquet"))
    assert {r.whole for r in back.collect()} == {1, -20, None, 2**63 - 1}
    assert {r.time for r in back.collect()} >= {dt.datetime(2024, 1, 1, 10, 0, 0, 123456), dt.datetime(2024, 2, 29)}
    assert {r["odd.name`"] for r in back.collect()} == {"a\nb", None, 'say "x"', "\\"}
