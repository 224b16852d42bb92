import datetime as dt

from fermata.plans.context import raman_context, sample_context
from fermata.plans.incremental import load_batched
from fermata.plans.repair import CONTEXT_TABLES, repair_context_tables
from fermata.sources.tables import read_version, shared_scratch, version_numbers, write_version

COLUMNS = (
    "id long, batch_number long, sample_ts timestamp, time_h double, penicillin_g_l double, fault_ref long, "
    "control_ref long, raman_recorded long, pat_ref long, fault_flag long"
)


def test_gaps_and_repeats_are_mended_in_both_tables(spark):
    day = dt.datetime(2026, 1, 1)
    readings = [(i, 1, day + dt.timedelta(minutes=i), i / 5, None, 0, 1, None, 0, 0) for i in range(1, 7)]
    batched = spark.createDataFrame(readings, COLUMNS)
    stored = batched.where("id <> 3").union(batched.where("id = 2")).union(batched.where("id in (2, 5)"))
    root = shared_scratch(spark, "faulty")
    for name, (_, build) in CONTEXT_TABLES.items():
        write_version(spark, build(stored), f"{root}/{name}")
    for found in repair_context_tables(spark, root, batched).values():
        assert sorted((r.id, r.copies) for r in found.collect()) == [(2, 3), (3, 0), (5, 2)]
    for name, (schema, build) in CONTEXT_TABLES.items():
        assert sorted(read_version(spark, f"{root}/{name}", schema).collect()) == sorted(build(batched).collect())
    assert all(found.isEmpty() for found in repair_context_tables(spark, root, batched).values())
    assert all(version_numbers(spark, f"{root}/{name}") == [1, 2] for name in CONTEXT_TABLES)


def test_missing_tables_are_filled(spark, data_dir):
    batched = load_batched(spark, data_dir)
    root = shared_scratch(spark, "missing")
    found = repair_context_tables(spark, root, batched)
    assert found["t_sample_context"].where("copies = 0").count() == batched.count()
    for name, build in (("t_sample_context", sample_context), ("t_raman_context", raman_context)):
        stored = read_version(spark, f"{root}/{name}", CONTEXT_TABLES[name][0])
        assert stored.exceptAll(build(batched)).isEmpty() and stored.count() == batched.count()
