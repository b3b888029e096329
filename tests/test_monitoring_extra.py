"""Snapshot scenario, run-state folding and approximate quantiles."""

import datetime as dt
import os

from pyspark.sql import functions as F

from refinery.operators import monitoring as m
from refinery.operators.runstates import fold_run_states, new_alerts, upsert_backup_log
from refinery.plans.backup import (MonitorStore, diff_snapshot, full_snapshot, read_alerts,
                                   read_backup_log, read_catalog, restore_table)
from refinery.sources.schemas import BACKUP_ALERT, RUN_EVENTS
from refinery.sources.tables import read_table

T0 = dt.datetime(2024, 2, 1)


def test_backup_scenario(spark, scratch):
    """Full copy, differential, then a full copy to a target beneath a regular file."""
    store = MonitorStore(f"{scratch}/monitor")
    table = spark.createDataFrame([(1, "a"), (2, "b"), (2, "b")], "id long, v string")
    assert full_snapshot(spark, store, "crm", {"t": table}, now=T0).ok
    changed = spark.createDataFrame([(1, "a"), (3, "c")], "id long, v string")
    keyed = spark.createDataFrame([(1, "a"), (2, "b")], "id long, v string")
    assert full_snapshot(spark, store, "crm", {"k": keyed}, now=T0).ok
    d = diff_snapshot(spark, store, "crm", {"k": changed}, {"k": ["id"]}, now=T0)
    assert d.ok
    assert sorted(restore_table(spark, store, "crm", "k", ["id"]).collect()) == sorted(
        changed.collect())
    blocker = f"{scratch}/a_file"
    with open(blocker, "w") as f:
        f.write("not a folder")
    bad = MonitorStore(store.root, copies=f"{blocker}/below")
    failed = full_snapshot(spark, bad, "crm", {"t": table}, now=T0)
    assert not failed.ok
    log = read_backup_log(spark, store).orderBy("log_id").collect()
    assert [(r.kind, r.status) for r in log] == [("FULL", "SUCCEEDED"), ("FULL", "SUCCEEDED"),
                                                ("DIFFERENTIAL", "SUCCEEDED"),
                                                ("FULL", "FAILED")]
    alerts = read_alerts(spark, store).collect()
    assert len(alerts) == 1 and alerts[0].log_id == failed.log_id
    assert alerts[0].status == "ACTIVE" and alerts[0].alert_type == "BACKUP_FAILED"
    assert alerts[0].description.startswith("Full snapshot failed: ")
    counts = m.status_counts(read_backup_log(spark, store)).first()
    assert (counts.total, counts.succeeded, counts.failed) == (4, 3, 1)
    assert read_catalog(spark, store).filter(F.col("log_id") == failed.log_id).count() == 0


def test_differential_without_full_fails_with_one_alert(spark, scratch):
    store = MonitorStore(f"{scratch}/monitor")
    t = spark.createDataFrame([(1, "a")], "id long, v string")
    result = diff_snapshot(spark, store, "crm", {"t": t}, {"t": ["id"]}, now=T0)
    assert not result.ok and "no full copy" in result.error
    assert read_alerts(spark, store).count() == 1


def test_differential_refuses_repeated_keys(spark, scratch):
    store = MonitorStore(f"{scratch}/monitor")
    t = spark.createDataFrame([(1, "a")], "id long, v string")
    assert full_snapshot(spark, store, "crm", {"t": t}, now=T0).ok
    dup = spark.createDataFrame([(1, "a"), (1, "b")], "id long, v string")
    result = diff_snapshot(spark, store, "crm", {"t": dup}, {"t": ["id"]}, now=T0)
    assert not result.ok and "not unique" in result.error


def test_empty_log_counts(spark):
    empty = spark.createDataFrame([], "log_id long, status string")
    row = m.status_counts(empty).first()
    assert (row.total, row.succeeded, row.failed) == (0, None, None)


def test_fold_ignores_order_and_repeats(spark):
    ev = [(1, 0, "d", "FULL", "p", "STARTED", None, T0),
          (1, 1, "d", "FULL", "p", "FAILED", "disk", T0 + dt.timedelta(hours=1)),
          (2, 1, "d", "FULL", "p", "SUCCEEDED", None, T0 + dt.timedelta(hours=2)),
          (3, 0, "d", "DIFFERENTIAL", "p", "STARTED", "x", T0)]
    forward = spark.createDataFrame(ev, RUN_EVENTS)
    backward = spark.createDataFrame(list(reversed(ev)) + ev[:2], RUN_EVENTS)
    a = sorted(fold_run_states(forward).collect())
    assert a == sorted(fold_run_states(backward.repartition(3)).collect())
    by = {r.log_id: r for r in a}
    assert by[1].status == "FAILED" and by[1].started_at == T0
    assert by[2].started_at is None and by[2].status == "SUCCEEDED"
    assert by[3].status == "STARTED" and by[3].finished_at is None and by[3].message == "x"


def test_upsert_and_alerts_are_idempotent(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    log = read_table(spark, root, "backup_log")
    states = fold_run_states(read_table(spark, root, "run_events"))
    once = upsert_backup_log(log, states)
    twice = upsert_backup_log(once, states)
    assert sorted(once.collect()) == sorted(twice.collect())
    alerts = read_table(spark, root, "backup_alert")
    fresh = new_alerts(log, alerts)
    assert new_alerts(log, alerts.unionByName(fresh)).count() == 0
    assert spark.createDataFrame(fresh.collect(), BACKUP_ALERT).count() == fresh.count()


def test_approx_quantiles_within_five_percent(spark, data_dir):
    log = read_table(spark, os.path.join(data_dir, "sf0.01"), "backup_log")
    exact = {(r.dataset, r.kind): r for r in m.backup_duration_stats(log).collect()}
    approx = {(r.dataset, r.kind): r for r in m.approx_duration_quantiles(log).collect()}
    assert exact.keys() == approx.keys()
    for k, r in approx.items():
        assert r.attempts == exact[k].attempts
        for col in ("p50_s", "p95_s"):
            e = getattr(exact[k], col)
            assert abs(getattr(r, col) - e) <= 0.05 * abs(e) + 1e-9


def test_quantiles_of_small_large_and_zero_groups(spark):
    start = dt.datetime(2026, 1, 1)
    sizes = {"two": [10, 1000], "zeros": [0, 0, 0], "many": [1 + i % 5000 for i in range(100_000)]}
    rows = [(i, name, "FULL", "SUCCEEDED", start, start + dt.timedelta(seconds=s))
            for name, all_ in sizes.items() for i, s in enumerate(all_)]
    log = spark.createDataFrame(rows, "log_id long, dataset string, kind string, status string, "
                                      "started_at timestamp_ntz, finished_at timestamp_ntz")
    exact = {r.dataset: r for r in m.backup_duration_stats(log).collect()}
    for r in m.approx_duration_quantiles(log).collect():
        for col in ("p50_s", "p95_s"):
            assert abs(getattr(r, col) - getattr(exact[r.dataset], col)) <= 0.02 * getattr(exact[r.dataset], col)


def test_overlaps_match_looking_at_every_pair(spark, monkeypatch):
    """Made-up attempts with equal starts, touching ends, open ends, empty and reversed intervals, repeated rows and
    ids against the order of starts, over several blocks."""
    monkeypatch.setattr(m, "BLOCK", 4)
    monkeypatch.setattr(m, "PAIRS_PER_TASK", 50)
    rows = []
    for i in range(60):
        start = T0 + dt.timedelta(hours=(i * 7) % 40)
        end = None if i % 9 == 0 else start + dt.timedelta(hours=(i * 5) % 13 - 1)
        rows.append(("ab"[i % 5 == 0], 100 - i if i % 2 else i, start, end))
    rows += rows[:3]
    log = spark.createDataFrame(rows, "dataset string, log_id long, started_at timestamp_ntz, finished_at timestamp_ntz")
    open_end = T0 + dt.timedelta(days=3)
    spans = [(d, i, s, e or open_end) for d, i, s, e in rows]
    expected = sorted((d, i, j) for d, i, s, e in spans for other, j, t, u in spans
                      if d == other and i < j and s < e and t < u and s < u and t < e)
    assert len(expected) > 200
    assert sorted(map(tuple, m.overlapping_attempts(log, open_end).collect())) == expected


def test_overlaps_of_unfinished_attempts_take_little_room(spark, scratch):
    """One attempt in 100 never ends, so it overlaps all later ones of its dataset: about 4.5 million pairs."""
    start = F.lit(T0).cast("timestamp_ntz") + F.make_dt_interval(mins=(F.col("log_id") * 10).cast("int"))
    log = (spark.range(30_000).select(F.lit("crm").alias("dataset"), F.col("id").alias("log_id"))
           .withColumn("started_at", start)
           .withColumn("finished_at", F.when(F.col("log_id") % 100 != 0, start + F.make_dt_interval(mins=F.lit(5)))))
    m.overlapping_attempts(log, T0 + dt.timedelta(days=400)).write.parquet(f"{scratch}/pairs")
    pairs = spark.read.parquet(f"{scratch}/pairs").count()
    assert pairs == sum(29_999 - i for i in range(0, 30_000, 100))
    written = sum(os.path.getsize(f"{scratch}/pairs/{name}") for name in os.listdir(f"{scratch}/pairs"))
    assert written < pairs
