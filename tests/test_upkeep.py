"""Customers merged, updated and erased after a run; constraints of all tables. All records are made up."""

import datetime as dt
import os

from pyspark.sql import functions as F

from refinery.operators.constraints import TABLE_CONTRACTS, check_constraints
from refinery.operators.snapshots import content_of
from refinery.operators.staging import build_staging
from refinery.operators.upkeep import updated_customers
from refinery.plans import cleansing
from refinery.plans.etl import EtlStore, read_clean, run_etl
from refinery.plans.upkeep import erase_customers, merge_duplicates
from refinery.sources.schemas import CLEAN, CLEAN_COLUMNS, ETL_LOG, RAW
from tests.oracle import duckdb_over

NOW = dt.datetime(2025, 3, 1)


def submission(raw_id, email, phone="05551110001", last="Er", city="Bursa"):
    return (raw_id, "Ada", last, email, phone, "1990-01-01", city, NOW)


def customer(cid, email, source):
    return (cid, "Ada", "Er", email, "05551110009", dt.date(1990, 1, 1), "Konya", source, NOW)


def test_merged_customers_load_once_and_later_runs_keep_them(spark, scratch):
    rows = [submission(1, "a@x.example"), submission(2, "A@x.example", last="", city=""),
            submission(3, "b@x.example"), submission(4, "b@x.example", "05551110002"),
            submission(5, "c@x.example")]
    spark.createDataFrame(rows, RAW).write.parquet(f"{scratch}/raw")
    store = EtlStore(raw=f"{scratch}/raw", work=f"{scratch}/work")
    assert run_etl(spark, store, now=NOW).ok
    got = {r.email: r for r in merge_duplicates(spark, store, NOW).collect()}
    assert (got["a@x.example"].state, got["a@x.example"].customer_id) == ("merged", 2)
    assert (got["a@x.example"].last_name, got["a@x.example"].city) == ("Er", "Bursa")
    assert got["b@x.example"].state == "conflict" and got["b@x.example"].phone is None
    assert [r.email for r in merge_duplicates(spark, store, NOW).collect()] == ["b@x.example"]
    assert run_etl(spark, store, now=NOW).ok
    assert sorted(r.email for r in read_clean(spark, store).collect()) == ["a@x.example", "c@x.example"]


def test_updates_settle_after_one_run(spark):
    staging = build_staging(spark.createDataFrame(
        [submission(5, "a@x.example", city=" "), submission(1, "b@x.example")], RAW))
    clean = spark.createDataFrame([customer(1, "a@x.example", 2), customer(2, "b@x.example", 2)], CLEAN)
    once = updated_customers(staging, clean)
    rows = {r.customer_id: r for r in once.collect()}
    assert rows[1].updated and rows[1].phone == "05551110001" and rows[1].city == "Konya"
    assert not rows[2].updated and rows[2].phone == "05551110009"
    assert updated_customers(staging, once.select(*CLEAN_COLUMNS)).filter("updated").count() == 0


def test_a_second_erasure_finds_nothing(spark, scratch):
    raw = spark.createDataFrame([submission(1, "gone@x.example"), submission(2, " GONE@x.example"),
                                 submission(3, "other@x.example"), submission(4, None),
                                 submission(5, "here@x.example")], RAW)
    clean = spark.createDataFrame([customer(2, "here@x.example", 5)], CLEAN)
    full = spark.createDataFrame([customer(1, "gone@x.example", 3), customer(2, "here@x.example", 5),
                                  customer(3, "also@x.example", 5)], CLEAN)
    got = sorted(tuple(r) for r in erase_customers(raw, clean, full, scratch).collect())
    assert got == [("clean_at_full", 1), ("clean_at_full", 3), ("customer_raw", 1), ("customer_raw", 2),
                   ("customer_raw", 3)]
    left = [spark.read.parquet(f"{scratch}/{t}/v={1:012d}") for t in ("customer_raw", "full_copy")]
    assert [sorted(r[0] for r in t.collect()) for t in left] == [[4, 5], [2]]
    assert erase_customers(left[0], clean, left[1], f"{scratch}/again").count() == 0


def test_declared_constraints_count_nulls_copies_and_widths(spark, data_dir):
    log = spark.createDataFrame([(1, "s" * 101, None, 0, NOW), (1, None, "d", 0, NOW), (None,) * 5], ETL_LOG)
    got = {r.constraint_name: r.violations for r in check_constraints(log, TABLE_CONTRACTS["etl_log"]).collect()}
    assert got == {"log_id_not_null": 1, "log_id_unique": 2, "step_width_100": 1, "description_width_300": 0}
    root = os.path.join(data_dir, "odd")
    report = {(r.table_name, r.constraint_name): r.violations
              for r in cleansing.declared_constraints(spark, root).collect()}
    assert len(report) == 8 + 8 + 10 + 4 + 12 + 11
    wide = "SELECT count(*) FROM customer_raw WHERE length(first_name) > 50"
    assert report["raw", "first_name_width_50"] == duckdb_over(root).execute(wide).fetchone()[0]


def test_content_ignores_order_but_not_copies_or_null_places(spark):
    def content(rows):
        return content_of(spark.createDataFrame(rows, "a string, b string"))

    assert content([("x", None), ("y", "z")]) == content([("y", "z"), ("x", None)])
    assert len({content(r) for r in ([("x", None)], [(None, "x")], [("x", "")], [("x", None)] * 2, [])}) == 5
    assert content_of(spark.range(5).withColumn("c", F.lit(None).cast("date")))[0] == 5
