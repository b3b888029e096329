"""The cleansing run end to end on a small fixture, run twice, plus failure and restart."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from refinery.functions.rules import REASONS
from refinery.operators import reports
from refinery.plans.etl import (EtlStore, RunStopped, STEPS, read_clean, read_log, read_reject,
                                read_staging, run_etl, run_outcomes, superseded_versions)
from refinery.sources.schemas import RAW

NOW = dt.datetime(2024, 2, 1)

# Made-up customer records: two plain ones, one for each reason in rule order, a second copy.
FIXTURE = [
    (21, "Nur", "Akın", "nur@posta.example", "05551110021", "12.05.1990", "izmir"),
    (22, "Pek", "", " PEK@posta.example ", "(555) 111-00-22", "1991/07/01", " Trabzon "),
    (23, "  ", "Su", "su@posta.example", "05551110023", "1992-01-01", "Bursa"),
    (24, "Ata", "Alp", " ", "05551110024", "1992-01-02", "Bursa"),
    (25, "Lale", "Ok", "lale.posta.example", "05551110025", "1992-01-03", "Bursa"),
    (26, "Ufuk", "Ay", "ufuk@posta.example", "--", "1992-01-04", "Bursa"),
    (27, "Eda", "Us", "eda@posta.example", "0555 ev 27", "1992-01-05", "Bursa"),
    (28, "Mia", "Koç", "mia@posta.example", "0555", "1992-01-06", "Bursa"),
    (29, "Tan", "Er", "tan@posta.example", "05551110029", "1993-02-30", "Bursa"),
    (30, "Oya", "Ak", "oya@posta.example", "05551110030", "1994-01-01", "Adana"),
    (31, "O.", "Ak", " Oya@Posta.example", "05551110031", "1994-01-01", "Adana"),
]


@pytest.fixture()
def store(spark, scratch):
    raw = spark.createDataFrame([r + (NOW,) for r in FIXTURE], RAW)
    raw.write.parquet(f"{scratch}/raw")
    return EtlStore(raw=f"{scratch}/raw", work=f"{scratch}/work")


def step_counts(spark, store, since):
    rows = read_log(spark, store).filter(F.col("log_id") >= since).orderBy("log_id").collect()
    return [(r.step, r.row_count) for r in rows]


def test_two_runs(spark, store):
    first = run_etl(spark, store, now=NOW)
    assert first.ok
    assert step_counts(spark, store, first.run_id) == list(zip(
        STEPS, [0, 0, 0, 11, 1, 11, 9, 2, 2, 0]))
    clean = read_clean(spark, store).orderBy("customer_id").collect()
    assert [r.source_raw_id for r in clean] == [21, 22]
    assert [r.customer_id for r in clean] == [1, 2]
    reject = read_reject(spark, store).orderBy("reject_id").collect()
    assert [r.raw_id for r in reject] == list(range(23, 32))
    assert reject[8].email == " Oya@Posta.example"
    dist = {r.reason: r.rejects for r in reports.rejects_per_reason(
        read_reject(spark, store)).collect()}
    assert dist == dict.fromkeys(REASONS, 1) | {"email_duplicate": 2}
    assert [r.reason for r in reject] == [*REASONS, "email_duplicate"]
    cities = {r.city: r.customers for r in reports.customers_per_city(
        read_clean(spark, store)).collect()}
    assert cities == {"Trabzon": 1, "İzmir": 1}
    staging = read_staging(spark, store)
    assert reports.email_issue_count(staging).first()[0] == 2
    assert reports.phone_issue_count(staging).first()[0] == 3
    assert reports.date_issue_count(staging).first()[0] == 1
    padded = sorted(r.raw_id for r in staging.filter("phone_padded").collect())
    assert padded == [22]
    outcomes = {r.raw_id: r.outcome for r in run_outcomes(spark, store, first.run_id).collect()}
    assert sum(v == "loaded" for v in outcomes.values()) == 2

    second = run_etl(spark, store, now=NOW)
    assert second.ok
    assert step_counts(spark, store, second.run_id) == list(zip(
        STEPS, [0, 11, 9, 11, 1, 11, 9, 0, 0, 0]))
    assert read_clean(spark, store).count() == 2


def test_failure_keeps_layers(spark, store, scratch):
    assert run_etl(spark, store, now=NOW).ok
    before = sorted(read_clean(spark, store).collect())
    broken = EtlStore(raw=f"{scratch}/no_such_table", work=store.work)
    result = run_etl(spark, broken, now=NOW)
    assert not result.ok and result.error
    rows = step_counts(spark, broken, result.run_id)
    assert [s for s, _ in rows] == ["start", "error"] and all(c == 0 for _, c in rows)
    assert sorted(read_clean(spark, store).collect()) == before
    assert read_staging(spark, store).count() == 11
    with pytest.raises(Exception):
        run_etl(spark, broken, now=NOW, raise_on_error=True)


def test_failure_midway_keeps_the_steps_before_it(spark, store):
    def fail(name):
        if name == "load_reject":
            raise ValueError("x" * 9000)

    result = run_etl(spark, store, now=NOW, on_step=fail)
    assert [s for s, _ in step_counts(spark, store, result.run_id)] == [*STEPS[:7], "error"]
    last = read_log(spark, store).orderBy(F.desc("log_id")).first()
    assert last.description.endswith("x" * 9000)
    assert read_clean(spark, store).count() == 0


def test_empty_raw_logs_ten_zero_rows(spark, scratch):
    spark.createDataFrame([], RAW).write.parquet(f"{scratch}/empty")
    store = EtlStore(raw=f"{scratch}/empty", work=f"{scratch}/w")
    result = run_etl(spark, store, now=NOW)
    assert result.ok
    assert step_counts(spark, store, result.run_id) == [(s, 0) for s in STEPS]


@pytest.mark.parametrize("stop_after", ["clear_reject", "validate", "load_reject",
                                        "insert_audit", "finish"])
def test_restart_after_stop_loads_once(spark, store, stop_after):
    def stop(name):
        if name == stop_after:
            raise RunStopped(name)

    with pytest.raises(RunStopped):
        run_etl(spark, store, now=NOW, on_step=stop)
    assert read_clean(spark, store).count() == 0
    again = run_etl(spark, store, now=NOW)
    assert again.ok
    assert "restart" in [s for s, _ in step_counts(spark, store, again.run_id)]
    third = run_etl(spark, store, now=NOW)
    assert third.ok and [s for s, _ in step_counts(spark, store, third.run_id)] == STEPS
    clean = read_clean(spark, store).orderBy("customer_id").collect()
    assert [r.source_raw_id for r in clean] == [21, 22]
    assert [r.customer_id for r in clean] == [1, 2]


def test_loaded_row_that_gains_a_copy_stays_and_is_rejected(spark, store, scratch):
    assert run_etl(spark, store, now=NOW).ok
    extra = spark.createDataFrame(
        [(40, "Nur", "Akın", "nur@posta.example", "05551110021", "1990-05-12", "İzmir", NOW)],
        RAW)
    extra.write.mode("append").parquet(store.raw)
    assert run_etl(spark, store, now=NOW).ok
    assert read_clean(spark, store).count() == 2
    rejected = {r.raw_id: r.reason for r in read_reject(spark, store).collect()}
    assert rejected[21] == rejected[40] == "email_duplicate"


def test_only_versions_before_the_newest_finished_run_are_superseded(spark, store):
    assert superseded_versions(spark, store) == []
    first = run_etl(spark, store, now=NOW)
    assert superseded_versions(spark, store) == []

    def stop(name):
        if name == "load_staging":
            raise RunStopped
    with pytest.raises(RunStopped):
        run_etl(spark, store, now=NOW, on_step=stop)
    assert superseded_versions(spark, store) == []
    run_etl(spark, store, now=NOW)
    old = superseded_versions(spark, store)
    assert len(old) == 3 and f"{store.reject}/v={first.run_id:012d}" in old
