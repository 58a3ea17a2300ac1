"""Table upkeep: ids, defaults, updates, appends, cascading deletes, status repair, validated loads."""

from __future__ import annotations

import os
import tempfile
from unittest.mock import Mock

import pytest
from builders import application, candidate, interview, job, offer, placement, table, tables, ts
from pyspark.sql import functions as F

from staffwise.model import DEFAULTS, PRIMARY_KEYS, SCHEMAS, TABLE_NAMES
from staffwise.operators import constraints, upkeep
from staffwise.operators.sync import row_history, sync_store, write_synced
from staffwise.operators.transfers import rebuild_store
from staffwise.sources import storage
from staffwise.sources.tables import Tables, read_table


def fresh() -> str:
    return tempfile.mkdtemp(prefix="upkeep-test-")


def test_assign_ids_are_dense_and_follow_the_order(spark):
    df = spark.range(0, 5000, numPartitions=7).select((F.lit(10_000) - F.col("id")).alias("k"))
    out = upkeep.assign_ids(df.repartition(5), "new_id", ["k"], 101, fresh()).collect()
    by_key = sorted((r.k, r.new_id) for r in out)
    assert [i for _, i in by_key] == list(range(101, 5101))


def test_defaults_fill_only_omitted_columns(spark):
    batch = spark.createDataFrame([(1, 2, None)], "candidate_id long, job_id long, stage string")
    r = upkeep.apply_defaults(batch, "applications", ts("2024-05-01 00:00")).collect()[0]
    assert r.stage is None  # present with an explicit NULL: stays NULL
    assert r.applied_at is not None  # omitted: takes the clock default
    j = upkeep.apply_defaults(spark.createDataFrame([(7,)], "job_id long"), "jobs").collect()[0]
    assert j.status == "open"
    assert upkeep.apply_defaults(batch, "applications").columns == SCHEMAS["applications"].fieldNames()


def test_update_where_null_condition_changes_nothing(spark):
    df = spark.createDataFrame([(1, None, "a"), (2, 5, "b")], "id long, v long, s string")
    out = {r.id: r.s for r in upkeep.update_where(df, "v > 1", {"s": "upper(s)"}).collect()}
    assert out == {1: "a", 2: "B"}


def test_append_numbers_after_the_largest_id_and_keeps_stored_rows(spark):
    folder = fresh() + "/applications"
    stored = tables(spark, applications=[application(5), application(5), application(9, stage="withdrawn", candidate_id=3, job_id=4)])
    stored.applications.write.parquet(folder)
    batch = spark.read.parquet(folder).where(F.col("stage") == "withdrawn").select("candidate_id", "job_id")
    batch = batch.unionByName(spark.createDataFrame([(1, 1)], "candidate_id long, job_id long"))
    after = upkeep.append_applications(spark, folder, batch, ["candidate_id", "job_id"], ts("2024-06-01 00:00"))
    rows = after.collect()
    assert len(rows) == 5
    new = sorted((r.application_id, r.candidate_id, r.stage) for r in rows if r.application_id > 9)
    assert new == [(10, 1, "applied"), (11, 3, "applied")]


def test_reconcile_is_idempotent_and_keeps_rows(spark, root):
    p = read_table(spark, f"{root}/odd", "placements")
    once = upkeep.reconciled_status(p)
    twice = upkeep.reconciled_status(once)
    assert once.count() == p.count()
    assert once.exceptAll(twice).count() == 0 and twice.exceptAll(once).count() == 0
    assert once.where(F.col("end_date").isNull() & (F.col("status") != "active")).count() == 0


def test_cascade_delete_leaves_no_orphans_of_deleted_parents(spark, root):
    out = fresh()
    counts = {r.table_name: r for r in upkeep.cascade_delete(spark, f"{root}/odd", target=out).collect()}
    after = Tables.read(spark, out)
    before = Tables.read(spark, f"{root}/odd")
    gone_jobs = before.jobs.where("status = 'canceled'").select("job_id")
    assert after.jobs.join(gone_jobs, "job_id", "left_semi").count() == 0
    assert after.applications.join(gone_jobs, "job_id", "left_semi").count() == 0
    gone_apps = before.applications.join(gone_jobs, "job_id", "left_semi").select("application_id")
    for child in ("interviews", "offers", "placements"):
        assert after.get(child).join(gone_apps, "application_id", "left_semi").count() == 0
    for name in TABLE_NAMES:
        c = counts[name]
        assert c.rows_before - c.rows_deleted == c.rows_after == after.get(name).count()
    assert counts["candidates"].rows_deleted == 0


def test_validated_load_writes_nothing_on_violation(spark, root):
    target = fresh() + "/target"
    found = upkeep.validated_load(spark, f"{root}/odd", target).collect()
    assert found
    assert not os.path.exists(target)
    expected = constraints.violation_counts(Tables.read(spark, f"{root}/odd")).collect()
    assert sorted(map(tuple, found)) == sorted(map(tuple, expected))


def test_validated_load_replaces_tables_when_clean(spark):
    source = fresh()
    clean = tables(
        spark,
        candidates=[candidate(1)],
        jobs=[job(1)],
        applications=[application(1, job_id=1, candidate_id=1)],
        placements=[placement(1, 1)],
    )
    for name, df in clean.items():
        df.write.parquet(f"{source}/{name}.parquet")
    target = fresh()
    assert upkeep.validated_load(spark, source, target).count() == 0
    loaded = Tables.read(spark, target)
    assert loaded.placements.count() == 1 and loaded.jobs.count() == 1
    # A second load with a violation leaves the first load in place.
    bad = fresh()
    for name, df in clean.items():
        (df.unionByName(df) if name == "jobs" else df).write.parquet(f"{bad}/{name}.parquet")
    assert upkeep.validated_load(spark, bad, target).count() == 1
    assert Tables.read(spark, target).jobs.count() == 1


def test_table_row_counts_count_repeats(spark):
    t = tables(spark, applications=[application(1), application(1)])
    r = upkeep.table_row_counts(t).collect()[0]
    assert (r.applications, r.jobs) == (2, 0)


def test_shared_root_comes_from_the_session(spark):
    assert storage.shared_root(spark) == spark.conf.get("spark.checkpoint.dir").rstrip("/")


def test_session_without_a_shared_folder_is_refused():
    bare = Mock()
    bare.conf.get.return_value = None
    bare.sparkContext.getCheckpointDir.return_value = None
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        storage.shared_root(bare)
    bare.conf.set.assert_not_called()


def sizes(spark, folder: str) -> dict[str, int]:
    return {name: df.count() for name, df in Tables.read(spark, folder).items()}


def test_a_failure_at_any_step_leaves_all_old_tables(spark, monkeypatch):
    target = fresh()
    old, new = tables(spark, jobs=[job(1)]), tables(spark, jobs=[job(1), job(2)], candidates=[candidate(1)])
    upkeep.write_tables(old, target)
    before = sizes(spark, target)
    write = storage.write_counted
    for step in range(len(TABLE_NAMES)):
        done = []

        def failing(df, path, step=step, done=done):
            if len(done) == step:
                raise OSError("disk full")
            done.append(path)
            return write(df, path)

        monkeypatch.setattr(storage, "write_counted", failing)
        with pytest.raises(OSError):
            upkeep.write_tables(new, target)
        assert sizes(spark, target) == before
    monkeypatch.setattr(storage, "write_counted", write)
    # The last step before readers switch over.
    monkeypatch.setattr(storage.json, "dumps", Mock(side_effect=OSError("disk full")))
    with pytest.raises(OSError):
        upkeep.write_tables(new, target)
    monkeypatch.undo()
    assert sizes(spark, target) == before
    assert len(os.listdir(f"{target}/versions")) == 1
    upkeep.write_tables(new, target)
    assert sizes(spark, target) == before | {"jobs": 2, "candidates": 1}


def test_rerun_leaves_one_copy_of_each_report(spark, root):
    from staffwise.plans.refresh import KPI_REPORTS, refresh_kpi_reports

    out = fresh() + "/kpi"
    first = {r.report_name: r.row_count for r in refresh_kpi_reports(spark, f"{root}/sf0.001", output=out).collect()}
    before = storage.published(spark, out)
    second = {r.report_name: r.row_count for r in refresh_kpi_reports(spark, f"{root}/sf0.001", output=out).collect()}
    after = storage.published(spark, out)
    assert first == second and set(first) == set(KPI_REPORTS) == set(after)
    for name, n in second.items():
        assert after[name] != before[name] and spark.read.parquet(after[name]).count() == n, name


def test_republishing_one_table_keeps_the_others(spark, root):
    target = fresh()
    upkeep.write_tables(tables(spark, jobs=[job(1)], placements=[placement(1, 1, end="2024-03-01")]), target)
    fixed = upkeep.reconcile_placement_status(spark, target, target)
    assert [r.status for r in fixed.collect()] == ["ended"]
    assert sizes(spark, target)["jobs"] == 1


ROWS = {
    "candidates": candidate(7), "jobs": job(7), "applications": application(7),
    "interviews": interview(7, 1), "offers": offer(7, 1), "placements": placement(7, 1),
}


@pytest.mark.parametrize("name", TABLE_NAMES)
def test_append_to_each_table(spark, name):
    folder = fresh() + f"/{name}"
    table(spark, name, [ROWS[name]]).write.parquet(folder)
    omitted = list(DEFAULTS[name])
    batch = table(spark, name, [ROWS[name]] * 2).drop(*omitted)
    order = [c for c in batch.columns if c != PRIMARY_KEYS[name]]
    rows = upkeep.append_rows(spark, folder, name, batch, order, ts("2024-06-01 00:00")).collect()
    assert sorted(r[PRIMARY_KEYS[name]] for r in rows) == [7, 8, 9]
    for r in rows:
        if r[PRIMARY_KEYS[name]] > 7:
            assert all(r[c] == v for c, v in DEFAULTS[name].items() if v != "as_of")
            assert all(r[c] is not None for c in omitted)
    work = f"{storage.shared_root(spark).removeprefix('file:')}/staffwise/append_{name}"
    assert not os.path.exists(work) or not os.listdir(work)


def test_create_tables_keeps_or_replaces(spark):
    folder = fresh()
    upkeep.create_tables(spark, folder)
    assert set(sizes(spark, folder).values()) == {0}
    upkeep.write_tables(tables(spark, jobs=[job(1)]), folder)
    upkeep.create_tables(spark, folder)
    assert sizes(spark, folder)["jobs"] == 1
    upkeep.create_tables(spark, folder, replace=True)
    assert sizes(spark, folder)["jobs"] == 0


def test_sync_follows_the_export_and_keeps_old_versions(spark):
    folder = fresh()
    upkeep.write_tables(tables(spark, jobs=[job(1), job(2), job(3), job(3)]), folder)
    newer = tables(spark, jobs=[job(1), job(2, status="filled", bill=None), job(4), job(4)])
    changes = sync_store(spark, folder, newer).collect()
    assert sorted(map(tuple, changes)) == [
        ("jobs", 2, "updated", "status,bill_rate"), ("jobs", 3, "deleted", None), ("jobs", 4, "inserted", None)
    ]
    assert sync_store(spark, folder, newer).count() == 0
    assert sorted(r.job_id for r in Tables.read(spark, folder).jobs.collect()) == [1, 2, 4]
    sync_store(spark, folder, newer.with_table("jobs", newer.jobs.where("job_id > 1")))
    old = row_history(spark, folder, "jobs").collect()
    assert sorted((r.job_id, r.status, r.change) for r in old) == [(1, "open", "deleted"), (2, "open", "updated"), (3, "open", "deleted")]
    assert row_history(spark, fresh(), "jobs").count() == 0


def test_sync_writes_unchanged_rows_once(spark):
    stored = tables(spark, jobs=[job(1), job(2)])
    work, folder = fresh(), fresh()
    write_synced(stored, tables(spark, jobs=[job(1), job(2, status="filled")]), work, folder)
    compared = spark.read.parquet(f"{work}/jobs").orderBy("row_key").select("row_key", F.col("old").isNull().alias("left_out")).collect()
    assert [tuple(r) for r in compared] == [(1, True), (2, False)]


def test_rebuilt_store_breaks_no_constraint(spark, root):
    target = fresh()
    aside = rebuild_store(spark, f"{root}/odd", target).count()
    assert aside and upkeep.validated_load(spark, target, fresh()).count() == 0
