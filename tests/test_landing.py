"""Landing batches of submitted records into the raw table."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from refinery.sources.landing import LandingRejected, land_batch, read_raw
from refinery.sources.schemas import LANDING

NOW = dt.datetime(2024, 2, 1)

# Made-up submissions; text must land byte for byte, including spaces, case, '' and NULL.
BATCH_1 = [(" Ada ", "", "ADA@X.example ", "(0500) 000", "01.02.1990", None),
           (None, "Er", None, "", "", "  ")]
BATCH_2 = [("Cem", "Ok", "cem@x.example", "05000000003", "1983-01-02", "İzmir")] * 2


def write_batch(spark, folder, rows, files=1):
    df = spark.createDataFrame(rows, LANDING)
    for i in range(files):
        df.coalesce(1).write.mode("append").parquet(folder)


def test_batches_land_in_order_with_new_ids(spark, scratch):
    table = f"{scratch}/raw"
    write_batch(spark, f"{scratch}/in/b1", BATCH_1)
    write_batch(spark, f"{scratch}/in/b2", BATCH_2)
    first = land_batch(spark, f"{scratch}/in/b1", table, now=NOW)
    second = land_batch(spark, f"{scratch}/in/b2", table, now=NOW)
    assert (first.landed, second.landed) == (2, 2)
    rows = read_raw(spark, table).orderBy("raw_id").collect()
    assert [r.raw_id for r in rows] == [1, 2, 3, 4]
    assert tuple(rows[0])[1:7] == BATCH_1[0] and tuple(rows[1])[1:7] == BATCH_1[1]
    assert all(r.ingested_at == NOW for r in rows)


def test_resent_batch_is_not_landed_twice(spark, scratch):
    table = f"{scratch}/raw"
    write_batch(spark, f"{scratch}/in/b1", BATCH_1)
    assert not land_batch(spark, f"{scratch}/in/b1", table, now=NOW).skipped
    again = land_batch(spark, f"{scratch}/in/b1", table, now=NOW)
    assert again.skipped and again.landed == 0
    assert read_raw(spark, table).count() == 2


def test_files_with_other_columns_are_rejected(spark, scratch):
    bad = spark.createDataFrame([("a", "b")], "first_name string, nickname string")
    bad.write.parquet(f"{scratch}/in/bad")
    with pytest.raises(LandingRejected):
        land_batch(spark, f"{scratch}/in/bad", f"{scratch}/raw", now=NOW)
    typed = spark.createDataFrame([(1, "b", "c", "d", "e", "f")],
                                  "first_name long, last_name string, email string, "
                                  "phone string, birth_date string, city string")
    typed.write.parquet(f"{scratch}/in/typed")
    with pytest.raises(LandingRejected):
        land_batch(spark, f"{scratch}/in/typed", f"{scratch}/raw", now=NOW)


def test_one_wrong_file_among_many_rejects_the_batch(spark, scratch):
    whole = spark.createDataFrame(BATCH_1, LANDING)
    for name, odd in {"lacking": whole.drop("city"), "other type": whole.withColumn("city", F.lit(5)),
                      "more": whole.withColumn("note", F.lit("x"))}.items():
        write_batch(spark, f"{scratch}/{name}", BATCH_2, files=3)
        odd.coalesce(1).write.mode("append").parquet(f"{scratch}/{name}")
        with pytest.raises(LandingRejected):
            land_batch(spark, f"{scratch}/{name}", f"{scratch}/raw", now=NOW)
    assert read_raw(spark, f"{scratch}/raw").count() == 0


def test_rows_keep_file_order_across_files(spark, scratch):
    folder = f"{scratch}/in/many"
    for i in range(3):
        spark.createDataFrame([(f"n{i}-{j}", None, None, None, None, None) for j in range(4)],
                              LANDING).coalesce(1).write.mode("append").parquet(folder)
    land_batch(spark, folder, f"{scratch}/raw", start_after=100, now=NOW)
    rows = read_raw(spark, f"{scratch}/raw").orderBy("raw_id").collect()
    assert [r.raw_id for r in rows] == list(range(101, 113))
    names = [r.first_name for r in rows]
    assert sorted(names) == sorted(f"n{i}-{j}" for i in range(3) for j in range(4))
    assert all(names[k].split("-")[0] == names[k + 1].split("-")[0] for k in (0, 1, 2))


def test_empty_batch_lands_nothing_once(spark, scratch):
    import os

    os.makedirs(f"{scratch}/in/empty")
    first = land_batch(spark, f"{scratch}/in/empty", f"{scratch}/raw", now=NOW)
    assert (first.landed, first.skipped) == (0, False)
    assert land_batch(spark, f"{scratch}/in/empty", f"{scratch}/raw", now=NOW).skipped
    assert read_raw(spark, f"{scratch}/raw").count() == 0
