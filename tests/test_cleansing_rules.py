"""Column rules and reasons on small rows built here, including the awkward cases."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from refinery.operators.staging import build_staging
from refinery.operators.validate import judge, with_copies
from refinery.sources.schemas import RAW

BASE = dict(first_name="Ada", last_name="Er", email="ada@example.com", phone="05000000001",
            birth_date="1980-01-02", city="Bursa")


def run(spark, *changes, ids=None):
    """Judge one made-up valid row per change, each with one field altered."""
    rows = []
    for i, change in enumerate(changes):
        row = dict(BASE, email=f"row{i}@example.com")
        row.update(change)
        rows.append((i + 1, row["first_name"], row["last_name"], row["email"], row["phone"],
                     row["birth_date"], row["city"], None))
    df = spark.createDataFrame(rows, RAW)
    return {r.raw_id: r for r in judge(build_staging(df)).collect()}


@pytest.mark.parametrize("raw,expected", [
    ("Izmir", "İzmir"), ("ızmır", "İzmir"), ("İZMİR", "İzmir"), (" İstanbul ", "İstanbul"),
    ("istanbul", "İstanbul"), ("MERSİN", "Mersin"), (" Paris ", "Paris"), ("  ", ""),
    (None, None), ("\tKonya", "\tKonya"), ("trabzon", "trabzon"),
])
def test_city_spellings(spark, raw, expected):
    assert run(spark, {"city": raw})[1].city == expected


@pytest.mark.parametrize("raw,expected", [
    ("03/04/2001", dt.date(2001, 4, 3)), ("3.4.2001", dt.date(2001, 4, 3)),
    ("20010403", dt.date(2001, 4, 3)), ("2001-04-03 10:11:12", dt.date(2001, 4, 3)),
    ("12/25/2001", dt.date(2001, 12, 25)), ("2001/4/3", dt.date(2001, 4, 3)),
    (" 2001-04-03 ", dt.date(2001, 4, 3)), ("", dt.date(1900, 1, 1)),
    (None, None), ("2001-02-30", None), ("03/04/01", None), ("31.02.2001", None),
    ("2001-04-03 junk", None), ("3 April 2001", None), ("2001-04-03\n", None),
    ("\t2001-04-03", None),
])
def test_birth_dates(spark, raw, expected):
    row = run(spark, {"birth_date": raw})[1]
    assert row.birth_date == expected
    if expected is None:
        assert row.reason == "birth_date_invalid"
    else:
        assert row.reason is None


@pytest.mark.parametrize("raw,phone,padded,reason", [
    ("0123456789", "00123456789", True, None),
    ("(0500) 000 00 11", "05000000011", False, None),
    ("0500-000.00.12", "05000000012", False, None),
    ("+905000000001", "+905000000001", False, "phone_not_numeric"),
    ("( ) -", "", False, "phone_missing"),
    (None, "", False, "phone_missing"),
    ("12345", "12345", False, "phone_bad_length"),
    ("1" * 25, "1" * 25, False, "phone_bad_length"),
    ("0500000000\t", "0500000000\t", False, "phone_not_numeric"),
    ("٠٥٠٠٠٠٠٠٠١١", "٠٥٠٠٠٠٠٠٠١١", False, "phone_not_numeric"),
    ("5000000001\n", "5000000001\n", False, "phone_not_numeric"),
])
def test_phones(spark, raw, phone, padded, reason):
    row = run(spark, {"phone": raw})[1]
    assert (row.phone, row.phone_padded, row.reason) == (phone, padded, reason)


@pytest.mark.parametrize("raw,email,reason", [
    ("İ@example.com", "i@example.com", None),
    (" MIXED@Example.COM ", "mixed@example.com", None),
    ("a b@@c..d", "a b@@c..d", None),
    ("@b.c", "@b.c", "email_invalid"),
    ("a@.c", "a@.c", "email_invalid"),
    ("a@b", "a@b", "email_invalid"),
    ("   ", None, "email_missing"),
])
def test_emails(spark, raw, email, reason):
    row = run(spark, {"email": raw})[1]
    assert (row.email, row.reason) == (email, reason)


def test_names(spark):
    rows = run(spark, {"first_name": "  ", "last_name": None}, {"last_name": " "},
               {"first_name": " Ayşe  Nur "})
    assert rows[1].first_name is None and rows[1].reason == "name_missing"
    assert rows[1].last_name == "Bilinmiyor" and rows[2].last_name == "Bilinmiyor"
    assert rows[3].first_name == "Ayşe  Nur"


def test_every_copy_of_a_duplicate_fails_whatever_else_it_fails(spark):
    rows = run(spark, {"email": "same@example.com"},
               {"email": "SAME@example.com", "first_name": None},
               {"email": None}, {"email": None})
    assert rows[1].reason == "email_duplicate"
    assert rows[2].reason == "name_missing"
    assert rows[3].reason == rows[4].reason == "email_missing"


def test_no_first_name_and_short_phone_keeps_first_reason(spark):
    row = run(spark, {"first_name": None, "phone": "123"})[1]
    assert row.reason == "name_missing"
    assert row.phone == "123"


def test_staging_keeps_one_row_per_raw_row(spark):
    rows = run(spark, *[{} for _ in range(5)])
    assert sorted(rows) == [1, 2, 3, 4, 5]
    assert all(r.reason is None for r in rows.values())


def test_only_repeated_emails_are_moved(spark):
    """Rows with an e-mail of their own stay in their partition, even where joins can't broadcast."""
    rows = spark.range(0, 4_000, numPartitions=5).select(
        F.col("id").alias("raw_id"), F.spark_partition_id().alias("before"),
        F.when(F.col("id") % 100 != 7, F.concat((F.col("id") - F.when(F.col("id") % 10 == 1, 1).otherwise(0)).cast("string"),
                                                F.lit("@example.com"))).alias("email"))
    expected = {k: None if k % 100 == 7 else 2 if k % 10 < 2 else 1 for k in range(4_000)}
    kept = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        found = with_copies(rows, small_bytes=0).withColumn("after", F.spark_partition_id()).collect()
        crowded = with_copies(rows, bits=64, small_bytes=0).collect()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", kept)
    assert {r.raw_id: r.copies for r in found} == {r.raw_id: r.copies for r in crowded} == expected
    assert len(found) == len(crowded) == 4_000
    assert all(r.before == r.after for r in found if r.copies != 2)
