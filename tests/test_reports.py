"""Batch, quality and scheduler reports against DuckDB reference SQL."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from fermata.plans import quality as Q
from fermata.plans import scheduler as S


def test_approx_daily_landings_within_bounds(spark, duck, data_dir):
    got = {(r.vessel, r.landed_date): r for r in Q.run_approx_daily_landings(spark, data_dir).collect()}
    want = duck.execute(Q.APPROX_DAILY_LANDINGS_SQL).fetchall()
    assert len(got) == len(want)
    for vessel, day, rows, exact in want:
        r = got[(vessel, day)]
        assert r.rows == rows
        assert abs(r.distinct_ids - exact) <= 0.05 * exact and r.distinct_ids <= rows


def _rank_ok(values, q, p, n):
    srt = sorted(values)
    lo, hi = p * n - 0.01 * n, p * n + 0.01 * n
    ranks = [i + 1 for i, v in enumerate(srt) if v == q]
    return any(lo - 1 <= r <= hi + 1 for r in ranks)


def test_approx_concentration_quantiles_rank_error(spark, duck, data_dir):
    got = Q.run_approx_concentration_quantiles(spark, data_dir).collect()
    from fermata.plans.context import BATCHED_READINGS_SQL

    rows = duck.execute(
        f"SELECT recipe, penicillin_g_l FROM ({BATCHED_READINGS_SQL}) "
        "WHERE penicillin_g_l IS NOT NULL AND NOT isnan(penicillin_g_l)"
    ).fetchall()
    by = {}
    for recipe, v in rows:
        by.setdefault(recipe, []).append(v)
    assert {r.recipe for r in got} == set(by)
    for r in got:
        vals = by[r.recipe]
        assert r.values == len(vals)
        for p, q in ((0.1, r.p10), (0.5, r.p50), (0.9, r.p90)):
            assert _rank_ok(vals, q, p, len(vals))


def test_quarantine_reasons_sorted_and_exclusive(spark, data_dir):
    got = Q.run_quarantine_invalid_readings(spark, data_dir).collect()
    assert got
    for r in got:
        assert r.reasons == sorted(set(r.reasons)) and r.reasons
        assert set(r.reasons) <= set(Q.REASONS)


def test_quarantine_and_clean_zone_hold_every_reading_whole(spark, data_dir, tmp_path):
    raw, folder = Q.raw_readings(spark, data_dir), str(tmp_path / "checked")
    Q.quarantine_invalid_readings(raw, folder)
    stored = spark.read.parquet(folder)
    assert stored.count() == stored.select("id").distinct().count() == raw.select("id").distinct().count()
    assert stored.where("quarantined <> (size(reasons) > 0) or size(spectrum) <> 1601").count() == 0
    reasons = {r.id: r.reasons for r in Q.quarantine_reasons(raw).collect()}
    assert {r.id: r.reasons for r in stored.select("id", "reasons").collect()} == reasons


def test_load_of_a_reading_at_the_edges_of_intervals(spark):
    """Made-up hours: loads at 10, 11 (twice) and, after an outage, 20; a failed one at 12."""
    at = "timestamp_seconds(3600 * {})".format
    runs = spark.createDataFrame(
        [(5, 10.0, "success"), (8, 11.0, "success"), (7, 11.0, "success"), (9, 12.0, "failed"), (10, 20.0, "success")],
        "run_id long, h double, state string",
    ).selectExpr("run_id", "'load' as job", "state", f"{at('h')} as logical_ts")
    times = {1: (2, 3), 2: (10, 10), 3: (9, 10.5), 4: (11, 1), 5: (11.5, 11.5), 6: (12, 19.9), 7: (20, 20), 8: (20, 21)}
    readings = spark.createDataFrame(
        [(i, float(s), float(l)) for i, (s, l) in times.items()], "id long, s double, l double"
    ).selectExpr("id", f"{at('s')} as sample_ts", f"{at('l')} as landed_at")
    got = {r.id: (r.run_id, r.delay_s) for r in S.reading_to_load_run(readings, runs).collect()}
    hours = {1: (5, 8), 2: (5, 0), 3: (7, 2), 4: (7, 0), 5: (10, 8.5), 6: (10, 8), 7: (10, 0)}
    assert got == {**{i: (run, h * 3600.0) for i, (run, h) in hours.items()}, 8: (None, None)}
    none = S.reading_to_load_run(readings, runs.where("false"))
    assert none.count() == 8 and none.where("run_id is not null").count() == 0


def test_spectrum_quality_counts_agree_with_quarantine(spark, data_dir):
    report = Q.run_spectrum_quality_report(spark, data_dir)
    totals = report.agg(F.sum("readings"), F.sum("saturated_spectra"), F.sum("nan_spectra")).first()
    reasons = Q.quarantine_reasons(Q.raw_readings(spark, data_dir))
    batched = reasons.where(~F.array_contains("reasons", "unbatched"))
    assert batched.count() == totals[0]
    assert batched.where(F.array_contains("reasons", "saturated")).count() == totals[1]
    assert batched.where(F.array_contains("reasons", "nan_channel")).count() == totals[2]


def test_approx_channel_quantiles_rank_error(spark, duck, data_dir):
    got = {r.wavenumber: r for r in Q.run_approx_channel_quantiles(spark, data_dir).collect()}
    assert len(got) == 1601
    for w in (2200, 2088, 1500, 689, 600):
        vals = [
            v for (v,) in duck.execute(
                f"SELECT CAST(raman_{w} AS DOUBLE) FROM (SELECT DISTINCT id, raman_{w} FROM raw_readings) "
                f"WHERE raman_{w} IS NOT NULL AND NOT isnan(raman_{w})"
            ).fetchall()
        ]
        r = got[w]
        assert r.n_values == len(vals)
        for p, q in ((0.01, r.q01), (0.5, r.q50), (0.99, r.q99)):
            assert _rank_ok(vals, q, p, len(vals))
