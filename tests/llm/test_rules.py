"""Quality rules: counts against plain Python, and texts that each rule is for."""

import re
from collections import Counter

from pyspark.sql import functions as F

from refinery.llm import rules


def plain(text, window=8):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    runs = [tuple(words[k:k + window]) for k in range(len(words) - window + 1)]
    times = Counter(runs)
    repeated = {k + i for k, run in enumerate(runs) if times[run] > 1 for i in range(window)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)),
            len(repeated), len(words) < 20 or 100 * len(repeated) > 30 * len(words))


COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"]


def test_counts(spark, data_dir):
    eight = "a b c d e f g h"
    odd = [None, "", " \n\t", eight, f"{eight} {eight}", f"{eight} x {eight}", "a " * 9, "ab c d e f g h i a bc d e f g h i",
           "x\n\nx\n \nx \r\nx", "  # \U0001f600| b", f"{eight} " * 3000, "w" * 100_000, f"q {eight} r {eight[2:]} a {eight}"]
    docs = spark.createDataFrame([(k, text, 7) for k, text in enumerate(odd)], "doc_id long, text string, n_words int")
    more = spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet").select("doc_id", "text", F.lit(7).alias("n_words"))
    rows = docs.unionAll(more).collect()
    got = rules.judge_quality(docs.unionAll(more)).select("doc_id", *COUNTS).collect()
    assert sorted(map(tuple, got)) == sorted((row.doc_id, *plain(row.text)) for row in rows)
    assert rules.judge_quality(docs.limit(0)).collect() == []


def test_other_window_lengths(spark):
    texts = ["a b a b a b c", "x x x", "a b c a b c a", "one"]
    docs = spark.createDataFrame([(t,) for t in texts], "text string")
    words = F.split("text", " ")
    for window in (1, 2, 3, 5, 7):
        got = [row[0] for row in docs.select(rules.repeated_words(words, window)).collect()]
        assert got == [plain(t, window)[4] for t in texts]


def test_verdicts(spark):
    prose = "The mill by the river was built of stone and is still in use for grinding corn that farmers bring in from all of the villages. "
    texts = {"prose": prose, "short": "The mill is old.", "symbols": " ".join(f"{w} ##" for w in prose.split()), "capitals": prose.upper(),
             "no common words": " ".join(f"wort{k}" for k in range(40)), "letters": " ".join(prose.replace(" ", "")),
             "lines": "\n".join([prose] + ["next page"] * 9), "repeats": prose * 3}
    made = rules.judge_quality(spark.createDataFrame(list(texts.items()), "doc_id string, text string"))
    assert [row.doc_id for row in made.filter("kept").collect()] == ["prose"]
    loose = rules.judge_quality(spark.createDataFrame(list(texts.items()), "doc_id string, text string"), [], [])
    assert loose.filter("kept").count() == len(texts)


def test_runs_without_python(spark, data_dir):
    plan = rules.rule_verdicts(spark, f"{data_dir}/sf0.001")._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Arrow" not in plan and "Exchange" not in plan
