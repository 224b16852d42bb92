"""Landing a CSV export: line numbers over any cut into files, odd texts, and headers."""

from __future__ import annotations

import csv
import datetime as dt
import glob
import math

import pytest

from fermata.schema import ALL_CHANNELS, RAW_READINGS_SCHEMA, channel_column
from fermata.sources.csv_export import land_csv_export

# Made-up texts with what CSV files quote, and one that is empty.
RECIPES = [' two  spaces ', 'a,b', 'say "yes"', 'line\nbreak', 'Ünïcode ✓', '#5', '', '\\', "x\r\ny", 'NaN']


def export_rows():
    rows = []
    for i, recipe in enumerate(RECIPES * 3):
        row = {f.name: "" for f in RAW_READINGS_SCHEMA.fields if f.name != "id"}
        row |= {"vessel": f"V{i}", "recipe": recipe, "sample_ts": f"2026-03-01T00:00:00.{i:06d}Z", "time_h": "NaN" if i % 2 else ""}
        row |= {channel_column(2200): "0.1", channel_column(600): "NaN"}
        rows.append(row)
    return rows


@pytest.mark.parametrize("cuts", [[30], [0, 7, 8, 30], [15, 30]])
def test_lines_are_numbered_however_the_export_is_cut(spark, tmp_path, cuts):
    rows, names = export_rows(), [f.name for f in reversed(RAW_READINGS_SCHEMA.fields) if f.name != "id"]
    (tmp_path / "csv").mkdir()
    for n, (start, end) in enumerate(zip([0, *cuts], cuts)):
        with open(tmp_path / "csv" / f"part-{n}.csv", "w", newline="") as file:
            writer = csv.DictWriter(file, ["extra", *names], restval="x", lineterminator="\n")
            writer.writeheader()
            writer.writerows(rows[start:end])
    land_csv_export(spark, f"{tmp_path}/csv", f"{tmp_path}/zone", rows_per_file=8)
    got = sorted(spark.read.parquet(f"{tmp_path}/zone").collect())
    assert [r.id for r in got] == list(range(1, 31))
    assert [(r.vessel, r.recipe) for r in got] == [(row["vessel"], row["recipe"] or None) for row in rows]
    assert [r.sample_ts.microsecond for r in got] == list(range(30))
    assert [r.time_h is None or math.isnan(r.time_h) for r in got] == [True] * 30 and got[0].time_h is None
    spectrum = got[3].spectrum
    assert len(spectrum) == len(ALL_CHANNELS) and spectrum[0] == pytest.approx(0.1, rel=1e-7) and spectrum[0] != 0.1
    assert spectrum[1] is None and math.isnan(spectrum[-1])
    assert all(spark.read.parquet(f).count() <= 8 for f in glob.glob(f"{tmp_path}/zone/*.parquet"))


def test_a_header_without_a_column_is_refused(spark, tmp_path):
    (tmp_path / "export.csv").write_text("vessel,recipe\nV1,R\n")
    with pytest.raises(ValueError, match="time_h"):
        land_csv_export(spark, f"{tmp_path}/export.csv", f"{tmp_path}/zone")
