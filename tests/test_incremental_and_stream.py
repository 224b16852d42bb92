"""Incremental loads against the due-set definition, reruns, and streaming equal to batch."""

from __future__ import annotations

from conftest import assert_frames_match
from fermata.plans import incremental as I
from fermata.plans import scoring as S
from fermata.plans.context import SAMPLE_CONTEXT_SQL
from fermata.sources.tables import read_version, write_version


def due_sql(first_days: float, now_days: float, lookback: str) -> str:
    """Sample context rows due at day0 + now_days for a window opened at day0 + first_days."""
    return f"""
        WITH c AS ({SAMPLE_CONTEXT_SQL}),
        l AS (SELECT DISTINCT id, landed_at FROM raw_readings),
        d AS (SELECT time_bucket(INTERVAL 1 DAY, min(sample_ts), TIMESTAMPTZ '1970-01-01 00:00:00+00') AS d0 FROM c),
        w AS (SELECT d0 + to_microseconds(CAST({first_days} * 86400e6 AS BIGINT)) - INTERVAL {lookback} AS lo,
                     d0 + to_microseconds(CAST({now_days} * 86400e6 AS BIGINT)) AS hi FROM d)
        SELECT c.* FROM c JOIN l USING (id), w
        WHERE c.sample_ts > w.lo AND c.sample_ts <= w.hi AND l.landed_at <= w.hi
    """


def test_backfill_is_the_due_set_and_repeatable(spark, duck, data_dir):
    got = I.run_backfill_context_tables(spark, data_dir)
    assert_frames_match(got, due_sql(3, 3, "2 DAY"), duck, ["id"])


def test_incremental_load_appends_exactly_the_new_due_rows(spark, duck, data_dir):
    got = I.run_incremental_context_load(spark, data_dir).select(
        "time_hrs", "penicillin_concentration_g_l", "fault_reference",
        "recipe_0_or_operator_1_controlled", "id", "batch_number", "sample_ts",
    )
    want = f"""
        SELECT * FROM ({due_sql(1, 2.5, '7 MINUTE')})
        WHERE id NOT IN (SELECT id FROM ({due_sql(1, 2, '7 MINUTE')}))
    """
    assert_frames_match(got, want, duck, ["id"])


def test_rerun_with_same_now_adds_nothing(spark, data_dir, tmp_path):
    batched = I.load_batched(spark, data_dir)
    d0 = I.day_zero_us(batched)
    root = str(tmp_path / "warehouse")
    now = I.from_micros(d0 + 2 * I.MICROS_PER_DAY)
    first, _ = I.load_context_tables(spark, batched, root, now, I.BACKFILL_LOOKBACK)
    again, again_raman = I.load_context_tables(spark, batched, root, now, I.BACKFILL_LOOKBACK)
    assert first.count() > 0
    assert again.count() == 0 and again_raman.count() == 0


def test_outage_leaves_no_gap(spark, data_dir, tmp_path):
    batched = I.load_batched(spark, data_dir)
    d0 = I.day_zero_us(batched)
    root = str(tmp_path / "warehouse")
    day = I.MICROS_PER_DAY
    for t in (d0 + day, d0 + day + 5 * I.MINUTE, d0 + 2 * day):
        I.load_context_tables(spark, batched, root, I.from_micros(t))
    stored = I.read_sink(spark, I.context_sinks(root)[0])
    want = I.due_readings(batched, d0 + day - I.LOAD_LOOKBACK, d0 + 2 * day)
    assert stored.count() == stored.select("id").distinct().count() == want.count()


def test_incremental_score_uses_stored_moments(spark, data_dir):
    inc = {r.id: r.predicted_penicillin_concentration for r in I.run_incremental_score(spark, data_dir).collect()}
    full = {r.id: r.predicted_penicillin_concentration for r in S.scored(spark, data_dir).collect()}
    assert inc and set(inc) <= set(full)
    assert all(abs(v - full[i]) < 1e-9 for i, v in inc.items())


def test_first_run_that_stops_half_way_keeps_its_window(spark, data_dir, tmp_path):
    batched, day = I.load_batched(spark, data_dir), I.MICROS_PER_DAY
    first = I.day_zero_us(batched) + day
    want = I.due_readings(batched, first - day, first + day).count()
    for name, written in (("between", True), ("during", False)):
        root = str(tmp_path / name)
        sample, raman = I.context_sinks(root)
        for sink in (sample, raman):
            I.open_window(spark, sink.path, first - day, False)
        if written:
            I.load_sink(spark, batched, sample, I.from_micros(first), day)
        else:
            half = I.with_sample_date(sample.build(I.due_readings(batched, first - day, first))).where("id % 2 = 0")
            half.write.mode("append").partitionBy("sample_date").parquet(sample.path)
        I.load_context_tables(spark, batched, root, I.from_micros(first + day))
        for sink in (sample, raman):
            ids = I.read_sink(spark, sink).select("id")
            assert ids.count() == ids.distinct().count() == want > 0


def test_backfill_covers_an_outage_longer_than_its_lookback(spark, data_dir, tmp_path):
    batched, day, root = I.load_batched(spark, data_dir), I.MICROS_PER_DAY, str(tmp_path / "warehouse")
    first = I.day_zero_us(batched) + day
    I.load_context_tables(spark, batched, root, I.from_micros(first))
    I.load_context_tables(spark, batched, root, I.from_micros(first + 5 * day), I.BACKFILL_LOOKBACK, full=True)
    ids = I.read_sink(spark, I.context_sinks(root)[0]).select("id")
    want = I.due_readings(batched, first - I.LOAD_LOOKBACK, first + 5 * day)
    assert ids.count() == ids.distinct().count() == want.count()


def test_readers_see_a_whole_version_while_the_next_is_written(spark, tmp_path):
    table = str(tmp_path / "versions")
    assert read_version(spark, table, "id long").count() == 0
    write_version(spark, spark.range(5), table)
    reader = read_version(spark, table, "id long")
    spark.range(9).write.parquet(f"{table}/v000000000002")
    (tmp_path / "versions" / "v000000000002" / "_SUCCESS").unlink()  # as if the write had stopped
    assert read_version(spark, table, "id long").count() == 5
    write_version(spark, spark.range(7), table)
    assert read_version(spark, table, "id long").count() == 7 and reader.count() == 5


def test_scoring_takes_exactly_what_the_sample_table_has_more(spark, data_dir, tmp_path):
    batched, day, root = I.load_batched(spark, data_dir), I.MICROS_PER_DAY, str(tmp_path)
    d0 = I.day_zero_us(batched)
    appended = I.run_incremental_score_from_sample_table(spark, data_dir)
    window = d0 + day - I.LOAD_LOOKBACK
    due = lambda days: {r.id for r in I.due_readings(batched, window, d0 + int(days * day)).select("id").collect()}
    got = {r.id: r for r in appended.collect()}
    assert set(got) == due(2.5) - due(1.5) and len(got) == appended.count() > 0
    want = {r.id: r for r in S.scored(spark, data_dir).collect()}
    for i, row in got.items():
        assert tuple(row)[:4] == (i, want[i].batch_number, want[i].sample_ts, want[i].penicillin_concentration_g_l)
        assert abs(row[4] - want[i].predicted_penicillin_concentration) < 1e-9 * max(1, abs(row[4]))
    model = S.compile_model(S.choose_model(S.models_table(spark, data_dir), None))
    sample, predictions = I.context_sinks(root)[0], I.prediction_sink(root, S.raw_readings(spark, data_dir), model)
    assert I.score_loaded_readings(spark, sample, predictions).count() == 0
    I.load_sink(spark, batched, sample, I.from_micros(d0 + 2 * day), day)
    assert I.score_loaded_readings(spark, sample, predictions).count() > 0
    assert I.score_loaded_readings(spark, sample, predictions).count() == 0
