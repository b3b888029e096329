"""Learned models checked on held-out data."""

import datetime as dt
import random

from pyspark.sql import functions as F

from refinery.operators.learning import (brier_score, city_model, failure_risk_model,
                                         resolve_city_spellings, score_attempts, spelling_key, split_by_time)
from refinery.sources.schemas import BACKUP_LOG
from refinery.sources.tables import read_table


def test_cities_are_learned_from_corrections(spark, data_dir):
    """Trained on four of five corrections, the model names the city of most of the others, also of those
    whose text it never saw."""
    corrections = read_table(spark, f"{data_dir}/sf0.1", "city_corrections")
    model = city_model(corrections.filter("correction_id % 5 > 0")).cache()
    held_out = corrections.filter("correction_id % 5 = 0").withColumn("city", F.col("entered"))
    got = resolve_city_spellings(held_out, model, aliases={})
    known = corrections.filter("correction_id % 5 > 0").select(spelling_key(F.col("entered")).alias("key"), F.lit(True).alias("known")).distinct()
    right = F.avg(F.col("canonical").eqNullSafe(F.col("corrected")).cast("int")).alias("right")
    shares = {r.known: r.right for r in held_out.withColumn("key", spelling_key(F.col("city"))).join(got, "key")
              .join(known, "key", "left").groupBy("known").agg(right).collect()}
    assert shares[True] > 0.97
    assert shares[None] > 0.9


def test_city_model_needs_evidence(spark):
    # Made-up corrections: a village known by one correction only, and one text that names no city.
    made = [("Ankra", "Ankara"), ("Tepeköy", "Konya"), ("yok", None), (None, "Bursa"), ("Ankra", "Ankara"), ("Ankra", "Bursa")]
    model = city_model(spark.createDataFrame(made, "entered string, corrected string"))
    cities = ["ankra ", "TEPEKÖY", "Yok", "Zzz", "", None, "Ankara"]
    got = {r.key: (r.canonical, r.rows) for r in resolve_city_spellings(spark.createDataFrame([(c,) for c in cities], "city string"), model).collect()}
    assert got == {"ANKRA": ("Ankara", 1), "TEPEKÖY": ("Konya", 1), "YOK": (None, 1), "ZZZ": (None, 1)}
    nothing = city_model(spark.createDataFrame([], "entered string, corrected string"))
    assert resolve_city_spellings(spark.createDataFrame([("Van",)], "city string"), nothing).first().canonical is None


def test_failure_risk_beats_the_overall_rate_on_later_attempts(spark):
    # Made-up history: three datasets with failure rates of 5%, 20% and 50%.
    random.seed(11)
    rates = {"a": 0.05, "b": 0.2, "c": 0.5}
    t0 = dt.datetime(2025, 1, 1)
    rows = []
    for i in range(3000):
        ds = random.choice(list(rates))
        status = "FAILED" if random.random() < rates[ds] else "SUCCEEDED"
        start = t0 + dt.timedelta(hours=i)
        rows.append((i + 1, ds, "FULL", "p", status, None, start,
                     start + dt.timedelta(minutes=5)))
    log = spark.createDataFrame(rows, BACKUP_LOG)
    train, test = split_by_time(log, t0 + dt.timedelta(hours=2000))
    model = failure_risk_model(train)
    scored = score_attempts(model, test)
    outcome = F.col("status") == "FAILED"
    ours = brier_score(scored, outcome, F.col("risk")).first()[0]
    overall = model.first()["overall_rate"]
    baseline = brier_score(test, outcome, F.lit(overall)).first()[0]
    assert ours < baseline
    risks = {r.dataset: r.risk for r in model.collect()}
    assert risks["a"] < risks["b"] < risks["c"]
