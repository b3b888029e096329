"""Models learned from the data: snapshot failure risk and city spelling resolution."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from refinery.functions.times import wall_clock
from refinery.functions.cities import CITY_ALIASES, city_key

# Strength of the prior, in pseudo-attempts, pulling a group's failure rate to the overall rate.
PRIOR_ATTEMPTS = 20.0

#: Letters in the longest pieces by which city spellings are compared, the count that stands for a
#: piece never seen with a city, and the share of known pieces that a proposal must exceed.
GRAM = 4
SMOOTHING = 0.1
LEAST_SUPPORT = 0.4


def failure_risk_model(log: DataFrame, prior_attempts: float = PRIOR_ATTEMPTS) -> DataFrame:
    """Per (dataset, kind): attempts, failures and a smoothed failure probability.

    The estimate is the posterior mean of a beta-binomial model whose prior is centred on the
    overall failure rate: (failures + k * overall) / (attempts + k). Small groups lean on the
    overall rate; large groups on their own history. Everything is one partial aggregate.
    """
    done = log.filter(F.col("status").isin("SUCCEEDED", "FAILED"))
    groups = (done.groupBy("dataset", "kind")
              .agg(F.count(F.lit(1)).alias("attempts"),
                   F.count_if(F.col("status") == "FAILED").alias("failures")))
    # The overall rate is one number, read from a one-row aggregate.
    overall = done.agg(F.count_if(F.col("status") == "FAILED") / F.count(F.lit(1))).first()[0]
    rate = F.lit(float(overall) if overall is not None else 0.0)
    k = F.lit(prior_attempts)
    return (groups.withColumn("overall_rate", rate)
            .withColumn("risk", (F.col("failures") + k * rate) / (F.col("attempts") + k)))


def score_attempts(model: DataFrame, attempts: DataFrame) -> DataFrame:
    """Failure probability for each attempt (dataset, kind); unseen groups get the overall
    rate. ``model`` has one row per (dataset, kind), so this is a plain key join."""
    fallback = model.agg(F.max("overall_rate")).first()[0]
    return (attempts.join(model.select("dataset", "kind", "risk"), ["dataset", "kind"], "left")
            .withColumn("risk", F.coalesce(F.col("risk"), F.lit(fallback).cast("double"))))


def brier_score(scored: DataFrame, outcome: Column, prob: Column) -> DataFrame:
    """Mean squared error of the predicted probability against the 0/1 outcome."""
    return scored.agg(F.avg((prob - outcome.cast("double")) ** 2).alias("brier"))


def split_by_time(log: DataFrame, cut: dt.datetime) -> tuple[DataFrame, DataFrame]:
    t = wall_clock(cut)
    return log.filter(F.col("started_at") < t), log.filter(F.col("started_at") >= t)


def _grams(c: Column) -> Column:
    """The folded text and all its pieces of up to ``GRAM`` letters, its edges marked."""
    edged = F.concat(F.lit("<"), spelling_key(c), F.lit(">"))
    sizes = [F.transform(F.sequence(F.lit(1), F.greatest(F.length(edged) - n + 1, F.lit(1))),
                         lambda i, n=n: F.substring(edged, i, F.lit(n)))
             for n in range(2, GRAM + 1)]
    return F.array_distinct(F.concat(F.array(edged), *sizes))


def spelling_key(c: Column) -> Column:
    """Like ``city_key``, with every run of white space as one space and combining dots left out."""
    return F.trim(F.regexp_replace(F.translate(city_key(c), "\u0307", ""), r"\s+", " "))


def city_model(corrections: DataFrame) -> DataFrame:
    """What corrected entries (``entered``, ``corrected``) teach: for each piece of text, the cities that
    it stood for and the weight of that evidence.

    This is naive Bayes with add-``SMOOTHING`` counts. An entry corrected to NULL names no city, which is
    learned as a class of its own, ``''``. Each city's own name is an example of it too. A wrong
    correction among many right ones carries little weight.
    """
    label = F.coalesce("corrected", F.lit(""))
    examples = corrections.filter(F.col("entered").isNotNull()).select(
        label.alias("label"), F.explode(F.array_distinct(F.array("entered", F.coalesce("corrected", "entered")))).alias("text"))
    pieces = (examples.select("label", F.explode(_grams(F.col("text"))).alias("gram"))
              .groupBy("gram", "label").agg(F.count("*").alias("times")))
    totals = pieces.groupBy("label").agg(F.sum("times").alias("total"))
    different = pieces.agg(F.count_distinct("gram")).first()[0]
    return pieces.join(totals, "label").select(
        "gram", "label", F.log("total").alias("prior"), F.log(F.col("total") + SMOOTHING * different).alias("scale"),
        F.log((F.col("times") + SMOOTHING) / SMOOTHING).alias("weight"))


def resolve_city_spellings(raw: DataFrame, model: DataFrame,
                           aliases: dict[str, str] = CITY_ALIASES) -> DataFrame:
    """The likeliest city of every spelling in ``raw`` outside the alias list, by ``city_model``.

    ``support`` is the share of a spelling's pieces that stood for this city before. Up to
    ``LEAST_SUPPORT``, or if the text most likely names no city, ``canonical`` is NULL. Spellings are
    counted first, so the work grows with their number and not with that of the rows.
    """
    key = spelling_key(F.col("city"))
    unknown = (raw.filter(F.col("city").isNotNull())
               .groupBy(key.alias("key")).agg(F.count("*").alias("rows"), F.min(F.trim("city")).alias("example"))
               .filter(~F.col("key").isin(list(aliases)) & (F.col("key") != "")))
    pieces = unknown.select("key", F.explode(_grams(F.col("key"))).alias("gram"), F.size(_grams(F.col("key"))).alias("n"))
    scored = (pieces.join(model, "gram").groupBy("key", "label")
              .agg((F.sum("weight") + F.max("prior") - F.max("n") * F.max("scale")).alias("score"),
                   (F.count("*") / F.max("n")).alias("support")))
    best = scored.groupBy("key").agg(F.max(F.struct("score", "label", "support")).alias("best"))
    named = (F.col("best.label") != "") & (F.col("best.support") > LEAST_SUPPORT)
    return unknown.join(best, "key", "left").select(
        "key", "example", "rows", F.when(named, F.col("best.label")).alias("canonical"),
        F.coalesce("best.support", F.lit(0.0)).alias("support"))
