"""Quality rules: a table of thresholds compiled into one Spark projection.

Every rule bounds a count, or one count as a percentage of another: how long words are, how many symbols
and capitals there are, how many common words, and how many lines and passages repeat. All counts and
all comparisons are column functions over whole numbers, so no Python runs and no rounding decides.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SPACE = r"[\x20\x09-\x0D]"
SYMBOLS = "#*$%&|<>"
#: Consecutive words that count as a repeated passage if they come twice in a text.
WINDOW = 8

#: Frequent short words of English, German, French and Spanish.
COMMON_WORDS = """
    a and are as at be by for from had has have he in is it not of on or that the this to was were which with you
    das dem den der des die ein eine er für im ist mit nicht sich sie sind und von war zu
    au aux avec ce dans du elle en est et il la le les ne par pas pour que qui sur un une
    al como con de del el es esta las lo los más no o para por se su una y
""".split()


class Rule(NamedTuple):
    """``count`` must lie between ``least`` and ``most``; with ``share_of``, so must 100 times ``count`` divided by
    that count. A bound that is None is open. A share of nothing keeps every bound."""
    count: str
    share_of: str | None = None
    least: int | None = None
    most: int | None = None


#: A text that breaks one of these is too short or mostly repeats itself.
BASE_RULES = (
    Rule("n_words", least=20),
    Rule("n_repeat_words", "n_words", most=30),
)
RULES = (
    Rule("word_chars", "n_words", least=200, most=1500),
    Rule("n_symbols", "n_words", most=30),
    Rule("n_common_words", "n_words", least=5),
    Rule("n_dup_lines", "n_lines", most=50),
    Rule("n_capitals", "word_chars", most=40),
)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` over ``value``, which is worked out once however often ``body`` names it."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def _total(numbers: Column) -> Column:
    return F.aggregate(numbers, F.lit(0).cast("long"), lambda total, x: total + x)


def _covered(windows: Column, window: int) -> Column:
    """How many words lie in windows whose hash comes more than once; ``windows`` has the hash at each word."""
    def places(ordered: Column) -> Column:
        same = lambda x, other: F.coalesce(F.get(ordered, other)["hash"] == x["hash"], F.lit(False))
        return F.array_sort(F.transform(F.filter(ordered, lambda x, i: same(x, i - 1) | same(x, i + 1)), lambda x: x["at"]))

    def covered(at: Column) -> Column:
        return _total(F.transform(at, lambda x, i: F.least(F.lit(window), F.coalesce(F.get(at, i + 1) - x, F.lit(window)))))

    ordered = F.sort_array(F.transform(windows, lambda x, i: F.struct(x.alias("hash"), i.alias("at"))))
    return _let(_let(ordered, places), covered)


def _window_hashes(words: Column, window: int) -> Column:
    """The hash of the ``window`` words from each word on, as far as there are so many. Hashes of short runs are
    joined into those of runs twice as long, and two of these cover the window."""
    joined = lambda hashes, step: _let(hashes, lambda x: F.zip_with(
        x, F.slice(x, step + 1, F.greatest(F.size(x) - step, F.lit(0))), lambda a, b: F.xxhash64(a, b)))
    hashes, length = F.transform(words, lambda x: F.xxhash64(x)), 1
    while length < window:
        step = min(length, window - length)
        hashes, length = joined(hashes, step), length + step
    return F.slice(hashes, 1, F.greatest(F.size(words) - window + 1, F.lit(0)))


def repeated_words(words: Column, window: int = WINDOW) -> Column:
    """How many of ``words`` lie in a run of ``window`` words that comes twice or more, its first time included."""
    return _let(_window_hashes(words, window), lambda x: F.when(
        F.size(F.array_distinct(x)) == F.size(x), F.lit(0).cast("long")).otherwise(_covered(x, window)))


def measures(text: Column, common_words: Iterable[str] = COMMON_WORDS) -> Column:
    """A struct of all counts of a whole text; NULL counts like an empty one."""
    text = F.coalesce(text, F.lit(""))

    common = {form for word in common_words for form in (word, word.capitalize(), word.upper())}

    def counts(words: Column) -> Column:
        return F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
            F.size(F.filter(words, lambda x: x.isin(*sorted(common)))).cast("long").alias("n_common_words"),
            repeated_words(words).alias("n_repeat_words"))

    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    of_lines = _let(lines, lambda x: F.struct(F.size(x).cast("long").alias("n_lines"),
                                              (F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines")))
    of_words = _let(F.array_remove(F.split(text, f"{SPACE}+"), ""), counts)
    of_text = F.struct(F.length(F.regexp_replace(text, f"[^{SYMBOLS}]+", "")).cast("long").alias("n_symbols"),
                       F.length(F.regexp_replace(text, r"\P{Lu}+", "")).cast("long").alias("n_capitals"))
    return F.struct(of_words.alias("words"), of_lines.alias("lines"), of_text.alias("text"))


def breaks(rules: Iterable[Rule]) -> Column:
    """Whether a row of counts breaks any of ``rules``."""
    broken = F.lit(False)
    for rule in rules:
        value, whole = (F.col(rule.count), 1) if rule.share_of is None else (100 * F.col(rule.count), F.col(rule.share_of))
        if rule.least is not None:
            broken |= value < rule.least * whole
        if rule.most is not None:
            broken |= value > rule.most * whole
    return broken


def judge_quality(docs: DataFrame, base_rules: Iterable[Rule] = BASE_RULES, rules: Iterable[Rule] = RULES) -> DataFrame:
    """``doc_id``, all counts, ``base_failed`` and ``kept`` for every row of ``docs``.

    Words are runs of other than ASCII white space; lines without a word don't count. A NULL or empty text has
    no words. ``kept`` is whether no rule of either table is broken. Only ``doc_id`` and ``text`` are read.
    """
    counted = docs.select("doc_id", measures(F.col("text")).alias("counts")).select("doc_id", "counts.words.*", "counts.lines.*", "counts.text.*")
    return (counted.withColumn("base_failed", breaks(base_rules))
            .withColumn("kept", ~F.col("base_failed") & ~breaks(rules)))


def rule_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Which documents pass the quality rules, with the counts that decide."""
    return judge_quality(spark.read.parquet(f"{root}/documents.parquet")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "n_lines", "n_common_words", "n_capitals")
