"""Properties of the building blocks, checked against brute force on rows built here."""

import os
import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from refinery.operators.identity import connected_components, link_keys
from refinery.operators.ids import assign_ids
from refinery.operators.reports import approx_distinct_emails
from refinery.operators.skew import hot_keys, salted_join
from refinery.operators.snapshots import diff_multiset, diff_rows, restore, restore_multiset
from refinery.operators.staging import build_staging
from refinery.sources.tables import read_table


def test_ids_are_dense_ranks_whatever_the_partitioning(spark):
    random.seed(7)
    keys = random.sample(range(1, 10_000_000), 5000)
    df = spark.createDataFrame([(k,) for k in keys], "k long")
    expected = {k: i + 1000 for i, k in enumerate(sorted(keys), start=1)}
    for parts in (1, 7, 16):
        got = assign_ids(df.repartition(parts), "k", "id", start_after=1000)
        assert {r.k: r.id for r in got.collect()} == expected


def test_salted_join_equals_plain_join(spark):
    rows = [(i, "hot" if i % 3 == 0 else (None if i % 7 == 0 else f"k{i % 50}"))
            for i in range(3000)]
    big = spark.createDataFrame(rows, "id long, key string")
    lookup = spark.createDataFrame([(f"k{i}", i) for i in range(40)] + [("hot", -1)],
                                   "key string, v long")
    counts = big.groupBy("key").count()
    hot = hot_keys(counts, "key", min_rows=100)
    assert [(r.key, r["__fan"]) for r in hot.collect()] == [("hot", 3)]
    for how in ("left", "inner", "left_anti", "left_semi"):
        cols = big.join(lookup, "key", how).columns
        plain = sorted(map(repr, big.join(lookup, "key", how).collect()))
        salted = sorted(map(repr, salted_join(big, lookup, "key", ["id"], how, hot)
                            .select(*cols).collect()))
        assert plain == salted, how


def test_every_hot_key_is_spread_however_many_there_are(spark):
    counts = spark.range(3000).select("id", F.when(F.col("id") < 1500, 50_000).otherwise(9).alias("count"))
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "4000")
        fans = [r["__fan"] for r in hot_keys(counts, "id").collect()]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert fans == [3] * 1500


def test_ids_of_one_outlier_spread_over_tasks(spark):
    """One far value doesn't push the others into one task."""
    df = spark.range(20_000).unionByName(spark.range(10**15, 10**15 + 1))
    got = assign_ids(df, "id", "n")
    assert got.filter((F.col("n") != F.col("id") + 1) & (F.col("id") < 10**15)).count() == 0
    assert got.agg(F.max("n")).first()[0] == 20_001


def test_keyed_diff_and_restore_round_trip(spark):
    base = spark.createDataFrame([(1, "a", None), (2, "b", "x"), (3, "c", ""), (4, "d", "y")],
                                 "id long, name string, city string")
    cur = spark.createDataFrame([(1, "a", ""), (2, "b", "x"), (4, "d2", "y"), (5, "e", None)],
                                "id long, name string, city string")
    diff = diff_rows(base, cur, ["id"])
    got = {(r.op, r.id) for r in diff.collect()}
    assert got == {("U", 1), ("D", 3), ("U", 4), ("I", 5)}
    assert sorted(map(repr, restore(base, diff, ["id"]).collect())) == sorted(
        map(repr, cur.collect()))


def test_keyless_diff_counts_copies_and_restores(spark):
    base = spark.createDataFrame([(1, "a"), (1, "a"), (2, None), (3, "c")], "k long, v string")
    cur = spark.createDataFrame([(1, "a"), (2, None), (2, None), (3, "c2"), (4, "d")],
                                "k long, v string")
    diff = diff_multiset(base, cur)
    got = {(r.op, r.copies, r.k, r.v) for r in diff.collect()}
    assert got == {("D", 1, 1, "a"), ("I", 1, 2, None), ("D", 1, 3, "c"), ("I", 1, 3, "c2"),
                   ("I", 1, 4, "d")}
    assert sorted(map(repr, restore_multiset(base, diff).collect())) == sorted(
        map(repr, cur.collect()))


def union_find(pairs):
    parent = {}

    def find(x):
        while parent.get(x, x) != x:
            x = parent[x]
        return x

    by_key = {}
    for rid, key in pairs:
        by_key.setdefault(key, []).append(rid)
    for ids in by_key.values():
        for other in ids[1:]:
            a, b = find(ids[0]), find(other)
            if a != b:
                parent[max(a, b)] = min(a, b)
    return find


def test_components_match_union_find_with_long_chains(spark):
    # Made-up links: a chain of 40 records alternating shared e-mails and phones, a star
    # around one busy address, and isolated records.
    rows = []
    for i in range(1, 41):
        email = f"c{(i + 1) // 2}@x.example" if i % 2 else f"c{i // 2}@x.example"
        phone = f"0500{(i // 2):07d}" if i % 2 == 0 else f"0500{((i - 1) // 2):07d}"
        rows.append((i, email, phone))
    rows += [(100 + i, "busy@x.example", None) for i in range(30)]
    rows += [(200 + i, None, None) for i in range(5)]
    df = spark.createDataFrame(rows, "raw_id long, email string, phone string")
    got = {r.raw_id: r.cluster_id for r in connected_components(
        df.select("raw_id"), link_keys(df)).collect()}
    find = union_find([(r.raw_id, r.key) for r in link_keys(df).collect()])
    groups = {}
    for rid, *_ in rows:
        groups.setdefault(find(rid), []).append(rid)
    expected = {rid: min(ids) for ids in groups.values() for rid in ids}
    assert got == expected


def test_approx_distinct_emails_within_five_percent(spark, data_dir):
    staged = build_staging(read_table(spark, os.path.join(data_dir, "sf0.01"), "customer_raw"))
    approx = {r.city: (r.rows, r.approx_emails) for r in
              approx_distinct_emails(staged).collect()}
    exact = {r.city: (r.rows, r.n) for r in staged.filter(F.col("email").isNotNull())
             .groupBy("city").agg(F.count(F.lit(1)).alias("rows"),
                                  F.count_distinct("email").alias("n")).collect()}
    assert approx.keys() == exact.keys()
    for city, (rows, est) in approx.items():
        assert rows == exact[city][0]
        assert abs(est - exact[city][1]) <= 0.05 * exact[city][1]


def test_group_ranks_match_a_window_with_a_hot_group(spark):
    from refinery.operators.ranks import group_ranks

    random.seed(5)
    rows = [("hot" if random.random() < 0.6 else f"g{random.randint(0, 9)}", i,
             random.random()) for i in range(4000)]
    df = spark.createDataFrame(rows, "g string, id long, v double")
    got = group_ranks(df, ["g"], ["v", "id"], partitions=11)
    w = Window.partitionBy("g").orderBy("v", "id")
    exp = df.select("g", "id", "v", (F.row_number().over(w) - 1).alias("rank"),
                    F.count(F.lit(1)).over(Window.partitionBy("g")).alias("group_rows"))
    assert sorted(map(repr, got.select(*exp.columns).collect())) == sorted(
        map(repr, exp.collect()))


def test_defaults_fill_only_omitted_columns(spark):
    import datetime as dt

    from refinery.sources.schemas import RAW
    from refinery.sources.tables import apply_defaults, register_view

    now = dt.datetime(2024, 2, 1)
    df = spark.createDataFrame([(1, None, "x")], "raw_id long, email string, city string")
    out = apply_defaults(df, RAW, {"ingested_at": now, "phone": "?"}).first()
    assert out.email is None and out.phone == "?" and out.ingested_at == now
    assert out.first_name is None and out.city == "x"
    assert register_view(df, "raw_under_test").count() == 1
    assert spark.sql("SELECT count(*) FROM raw_under_test").first()[0] == 1


def test_keyless_restore_spreads_large_counts_exactly(spark):
    base = spark.createDataFrame([(1, "a")] * 25 + [(2, None)] * 3, "k long, v string")
    cur = spark.createDataFrame([(1, "a")] * 23 + [(2, None)] * 7 + [(3, "c")],
                                "k long, v string")
    restored = restore_multiset(base, diff_multiset(base, cur), copies_per_chunk=4)
    assert sorted(map(repr, restored.collect())) == sorted(map(repr, cur.collect()))


def test_parallelism_guard_spreads_only_small_inputs(spark, scratch):
    from refinery.sources.tables import ensure_parallelism

    cores = spark.sparkContext.defaultParallelism
    spark.range(100).coalesce(1).write.parquet(f"{scratch}/one")
    one = spark.read.parquet(f"{scratch}/one")
    assert ensure_parallelism(one).rdd.getNumPartitions() == cores
    many = spark.range(100).repartition(cores * 2)
    assert ensure_parallelism(many) is many
    assert ensure_parallelism(one, most=1) is one


def test_append_check_counts_clashes_with_existing_rows(spark):
    from refinery.operators.constraints import CLEAN_CONTRACT, check_append
    from refinery.sources.schemas import CLEAN

    def row(cid, email, name="Ada"):
        return (cid, name, "Er", email, "05000000001", None, None, cid, None)

    existing = spark.createDataFrame([row(1, "a@x.example"), row(2, "b@x.example")], CLEAN)
    appended = spark.createDataFrame([row(2, "c@x.example"), row(3, "a@x.example"),
                                      row(4, "d@x.example", "x" * 51)], CLEAN)
    got = {r.constraint_name: r.violations for r in
           check_append(existing, appended, CLEAN_CONTRACT).collect()}
    assert got["customer_id_unique"] == 1 and got["email_unique"] == 1
    assert got["first_name_width_50"] == 1 and got["email_not_null"] == 0


def test_run_history_across_scan_buckets(spark, monkeypatch):
    import datetime as dt

    from refinery.operators import reports
    from refinery.sources.schemas import ETL_LOG

    monkeypatch.setattr(reports, "LOG_BUCKET_ROWS", 3)
    t = dt.datetime(2024, 2, 1)
    steps = ["finish", "start", "load_staging", "load_reject", "load_clean", "finish",
             "start", "load_staging", "error", "start", "load_staging"]
    # Made-up step log: a tail of an older run, a finished run, a failed run, an open run.
    rows = [(i + 1, s, None, (i + 1) * 10 if s.startswith("load") else 0,
             t + dt.timedelta(minutes=i)) for i, s in enumerate(steps)]
    got = {r.run_log_id: (r.outcome, r.raw_rows, r.rejected, r.loaded, r.ended_at)
           for r in reports.etl_run_history(spark.createDataFrame(rows, ETL_LOG)).collect()}
    assert got == {
        2: ("finished", 30, 40, 50, t + dt.timedelta(minutes=5)),
        7: ("error", 80, None, None, t + dt.timedelta(minutes=8)),
        10: ("incomplete", 110, None, None, t + dt.timedelta(minutes=10)),
    }
