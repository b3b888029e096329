"""Streaming jobs over several input files give the batch answers, also after a restart."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from refinery.operators.runstates import fold_run_states
from refinery.operators.staging import build_staging
from refinery.operators.validate import judge
from refinery.plans.etl import EtlStore, read_clean, run_etl
from refinery.sources.schemas import RUN_EVENTS
from refinery.sources.tables import read_table, table_path
from refinery.streaming.customers import (current_staging, incremental_load_stream,
                                          read_clean_layer, staging_streams)
from refinery.streaming.common import append_rows, read_appended
from refinery.streaming.run_states import (alert_stream, current_states,
                                           failure_window_stream, failure_windows, overdue_attempts,
                                           read_alerts, run_state_stream)


def split_into_files(df, folder, order, parts):
    """Write ``df`` as ``parts`` files in ``order``, one file per write, so a file stream
    reads them as separate batches."""
    ranked = df.withColumn("__part", F.ntile(parts).over(
        __import__("pyspark.sql", fromlist=["Window"]).Window.orderBy(order)))
    for i in range(1, parts + 1):
        (ranked.filter(F.col("__part") == i).drop("__part").coalesce(1)
         .write.mode("append").parquet(folder))


@pytest.fixture(scope="module")
def root(data_dir):
    return os.path.join(data_dir, "sf0.001")


def test_run_states_alerts_and_windows_over_many_batches(spark, root, scratch):
    events = read_table(spark, root, "run_events")
    # Replay the feed twice: every event is delivered again in later files.
    feed = f"{scratch}/feed"
    split_into_files(events, feed, "ts", 4)
    split_into_files(events, feed, "log_id", 3)
    run_state_stream(spark, feed, f"{scratch}/states", f"{scratch}/ck1",
                     max_files_per_trigger=1, compact_every=2).awaitTermination()
    got = sorted(map(repr, current_states(spark, f"{scratch}/states").collect()))
    exp = sorted(map(repr, fold_run_states(events).select(
        *current_states(spark, f"{scratch}/states").columns).collect()))
    assert got == exp

    alert_stream(spark, feed, f"{scratch}/alerts", f"{scratch}/ck2",
                 max_files_per_trigger=1).awaitTermination()
    alerts = read_alerts(spark, f"{scratch}/alerts")
    failed = events.filter(F.col("status") == "FAILED").select("log_id").distinct()
    assert alerts.count() == failed.count()
    assert alerts.select("log_id").distinct().count() == alerts.count()
    assert alerts.select("alert_id").distinct().count() == alerts.count()

    failure_window_stream(spark, feed, f"{scratch}/windows", f"{scratch}/ck3",
                          max_files_per_trigger=1).awaitTermination()
    got = {(r.dataset, r.window_start): r.failures
           for r in failure_windows(spark, f"{scratch}/windows").collect()}
    exp = {(r.dataset, r.w): r.n for r in events.filter(F.col("status") == "FAILED")
           .groupBy("dataset", F.date_trunc("hour", "ts").alias("w"))
           .agg(F.count_distinct("log_id").alias("n")).collect()}
    assert got == exp


def test_restarted_alert_stream_raises_nothing_twice(spark, root, scratch):
    events = read_table(spark, root, "run_events")
    feed = f"{scratch}/feed"
    split_into_files(events, feed, "ts", 2)
    alert_stream(spark, feed, f"{scratch}/alerts", f"{scratch}/ck").awaitTermination()
    first = read_alerts(spark, f"{scratch}/alerts").count()
    split_into_files(events, feed, "ts", 2)
    alert_stream(spark, feed, f"{scratch}/alerts", f"{scratch}/ck").awaitTermination()
    assert read_alerts(spark, f"{scratch}/alerts").count() == first


def test_streamed_staging_equals_batch_judgement(spark, root, scratch):
    raw = read_table(spark, root, "customer_raw")
    landing = f"{scratch}/raw"
    split_into_files(raw, landing, "raw_id", 5)
    for q in staging_streams(spark, landing, f"{scratch}/staging", f"{scratch}/counts",
                             f"{scratch}/ck", max_files_per_trigger=2):
        q.awaitTermination()
    got = current_staging(spark, f"{scratch}/staging", f"{scratch}/counts", hot_min_rows=5)
    exp = judge(build_staging(raw)).select(*got.columns)
    assert sorted(map(repr, got.collect())) == sorted(map(repr, exp.collect()))


def test_incremental_load_single_batch_equals_batch_run(spark, root, scratch):
    base = table_path(root, "customer_clean")
    incremental_load_stream(spark, table_path(root, "customer_raw"), f"{scratch}/clean",
                            f"{scratch}/counts", f"{scratch}/ck", clean_base=base,
                            now=None).awaitTermination()
    streamed = read_clean_layer(spark, f"{scratch}/clean", base)
    store = EtlStore(raw=table_path(root, "customer_raw"), work=f"{scratch}/etl",
                     clean_base=base, log_base=table_path(root, "etl_log"))
    assert run_etl(spark, store).ok
    batch = read_clean(spark, store)
    cols = ["customer_id", "email", "source_raw_id"]
    assert sorted(streamed.select(*cols).collect()) == sorted(batch.select(*cols).collect())


def test_incremental_load_many_batches_loads_each_email_once(spark, root, scratch):
    raw = read_table(spark, root, "customer_raw")
    landing = f"{scratch}/raw"
    split_into_files(raw, landing, "raw_id", 4)
    base = table_path(root, "customer_clean")
    incremental_load_stream(spark, landing, f"{scratch}/clean", f"{scratch}/counts",
                            f"{scratch}/ck", clean_base=base,
                            max_files_per_trigger=1, compact_every=2).awaitTermination()
    clean = read_clean_layer(spark, f"{scratch}/clean", base)
    assert clean.select("email").distinct().count() == clean.count()
    assert clean.select("customer_id").distinct().count() == clean.count()
    loaded = clean.join(read_table(spark, root, "customer_clean").select("customer_id"),
                        "customer_id", "left_anti")
    assert loaded.select("source_raw_id").distinct().count() == loaded.count()


def test_incremental_load_restart_continues_without_repeats(spark, root, scratch):
    raw = read_table(spark, root, "customer_raw")
    landing = f"{scratch}/raw"
    ranked = raw.withColumn("__half", F.when(F.col("raw_id") <= 700, 1).otherwise(2))
    split_into_files(ranked.filter("__half = 1").drop("__half"), landing, "raw_id", 2)
    base = table_path(root, "customer_clean")
    args = (spark, landing, f"{scratch}/clean", f"{scratch}/counts", f"{scratch}/ck")
    incremental_load_stream(*args, clean_base=base, max_files_per_trigger=1).awaitTermination()
    first = read_clean_layer(spark, f"{scratch}/clean", base).count()
    split_into_files(ranked.filter("__half = 2").drop("__half"), landing, "raw_id", 2)
    incremental_load_stream(*args, clean_base=base, max_files_per_trigger=1).awaitTermination()
    clean = read_clean_layer(spark, f"{scratch}/clean", base)
    assert clean.count() >= first
    assert clean.select("email").distinct().count() == clean.count()
    assert clean.select("customer_id").distinct().count() == clean.count()
    loaded = clean.join(read_table(spark, root, "customer_clean").select("customer_id"),
                        "customer_id", "left_anti")
    assert loaded.select("source_raw_id").distinct().count() == loaded.count()


def test_appended_batches_are_read_from_few_folders(spark, scratch):
    table = f"{scratch}/rows"
    one = lambda i: spark.createDataFrame([(i,)], "n long")
    for i in range(29):
        append_rows(spark, table, one(i), i, merge_every=3)
    append_rows(spark, table, one(26), 26, merge_every=3)  # the batch is replayed
    for before in (None, 27, 26, 10, 0):
        rows = read_appended(spark, table, one(0).schema, before=before)
        assert sorted(r.n for r in rows.collect()) == list(range(29 if before is None else before))
    assert len({f.rsplit("/", 2)[1] for f in read_appended(spark, table, one(0).schema).inputFiles()}) == 3


def test_compacted_changes_read_the_same(spark, scratch):
    from pyspark.sql import types as T

    from refinery.streaming.common import append_changes, compact_changes, read_current

    schema = T.StructType([T.StructField("k", T.StringType()), T.StructField("v", T.LongType())])
    table = f"{scratch}/changes"
    batches = [[("a", 1), ("b", 1)], [("a", 2)], [("c", 5), ("b", None)], [("a", 3)]]
    for i, rows in enumerate(batches[:3]):
        append_changes(spark, table, spark.createDataFrame(rows, schema), i)
    before = sorted(map(repr, read_current(spark, table, ["k"], schema).collect()))
    assert compact_changes(spark, table, ["k"], schema) == 2
    assert sorted(map(repr, read_current(spark, table, ["k"], schema).collect())) == before
    append_changes(spark, table, spark.createDataFrame(batches[3], schema), 3)
    got = {r.k: r.v for r in read_current(spark, table, ["k"], schema).collect()}
    assert got == {"a": 3, "b": None, "c": 5}
    early = {r.k: r.v for r in read_current(spark, table, ["k"], schema, before=2).collect()}
    assert early == {"a": 2, "b": 1}


def test_overdue_attempts_are_listed_until_their_end_arrives(spark, scratch):
    """Made-up attempts: one that ends late, one that never ends, one whose end comes first, and one just started."""
    feed, started = f"{scratch}/feed", dt.datetime(2026, 6, 1)
    at = lambda hours: started + dt.timedelta(hours=hours)

    def arrive(*events):
        rows = [(log_id, seq, "crm", "FULL", "/p", "SUCCEEDED" if seq else "STARTED", None, ts) for log_id, seq, ts in events]
        spark.createDataFrame(rows, RUN_EVENTS).coalesce(1).write.mode("append").parquet(feed)
        run_state_stream(spark, feed, f"{scratch}/states", f"{scratch}/ck").awaitTermination()
        return sorted(row.log_id for row in overdue_attempts(spark, f"{scratch}/states").collect())

    assert arrive((1, 0, at(0)), (2, 0, at(1)), (3, 1, at(5))) == []
    assert arrive((4, 0, at(24)), (1, 0, at(0))) == []
    assert arrive((5, 0, at(25.5)), (3, 0, at(0.5))) == [1, 2]
    assert arrive((1, 1, at(3)), (1, 1, at(3))) == [2]
    assert arrive((5, 1, at(60))) == [2, 4]
