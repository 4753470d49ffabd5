"""Quality rules whose cutoffs are proven on labelled documents.

Each rule rejects documents on which a measure, such as the share of symbols,
exceeds a cutoff. For every stratum (language) and every cutoff of a fixed
grid, the labelled good documents that the rule would reject are counted. An
exact binomial test decides whether the true share of good documents rejected
can be held to be below the allowed one; a Bonferroni correction covers all
tests together. The strictest cutoff that passes is used; a rule without one
is off in that stratum. Everything runs as Spark expressions.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarmac.llm.common import read_documents, store
from tarmac.sources.tables import read_table

# Largest share of a stratum's good documents that one rule may reject, and the
# chance that any of the chosen cutoffs breaks this.
MAX_FALSE_REJECTION = 0.005
MAX_ERROR = 0.05

SPACE = r"[\x20\x09-\x0D]+"
WINDOW_WORDS = 5

# Measures that grow as a text gets worse, with the cutoffs tried for each.
RULES = {
    "symbol_share": (0.01, 0.02, 0.03, 0.05, 0.1, 0.2, 0.4),
    "repeat_share": (0.02, 0.05, 0.1, 0.15),
    "duplicate_line_share": (0.05, 0.1, 0.2, 0.3, 0.5),
    "capital_share": (0.1, 0.15, 0.2, 0.3, 0.5, 0.8),
    "mean_word_chars": (7.0, 8.0, 10.0, 12.0, 15.0, 20.0),
}


def text_measures(docs: DataFrame) -> DataFrame:
    """(doc_id, lang) and the counts the rules rest on, from whole texts; a null text has no words.

    ``n_repeat_words`` counts words inside five-word windows that occur at
    least twice in the text, the first occurrence included.
    """
    text = F.coalesce("text", F.lit(""))
    words = F.array_remove(F.split(text, SPACE), "")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))

    def chars(pattern: str) -> Column:
        return (F.length(text) - F.length(F.regexp_replace(text, pattern, ""))).cast("bigint")

    # Exploding a single element makes its parts real columns, computed once for all their uses.
    split = docs.select("doc_id", "lang", F.explode(F.array(F.struct(
        words.alias("words"), lines.alias("lines"), chars(r"[#*$%&|<>]+").alias("n_symbols"),
        chars(r"[A-Z]+").alias("n_capitals")))).alias("t")).select("doc_id", "lang", "t.*")
    last = F.size("words") - WINDOW_WORDS
    hashes = F.when(last < 0, F.expr("cast(array() as array<bigint>)")).otherwise(F.transform(
        F.sequence(F.lit(0), F.greatest(last, F.lit(0))),
        lambda i: F.xxhash64(*[F.get(F.col("words"), i + k) for k in range(WINDOW_WORDS)])))
    counted = split.select(
        "doc_id", "lang", "n_symbols", "n_capitals", F.explode(F.array(F.struct(
            F.size("words").cast("bigint").alias("n_words"),
            F.length(F.array_join("words", "")).cast("bigint").alias("word_chars"),
            F.size("lines").cast("bigint").alias("n_lines"),
            (F.size("lines") - F.size(F.array_distinct("lines"))).cast("bigint").alias("n_dup_lines"),
            hashes.alias("windows")))).alias("t")).select("doc_id", "lang", "n_symbols", "n_capitals", "t.*")
    # Most texts repeat no window; only the others are sorted to find which.
    placed = F.when(F.size(F.array_distinct("windows")) < F.size("windows"), F.sort_array(
        F.transform("windows", lambda h, i: F.struct(h.alias("hash"), i.alias("at")))))
    ordered = counted.withColumn("t", F.explode(F.array(F.struct(placed.alias("placed"))))).select(
        *[c for c in counted.columns if c != "windows"], "t.placed")
    again = F.sort_array(F.transform(F.filter("placed", lambda w, i: F.coalesce(
        (w["hash"] == F.get(F.col("placed"), i - 1)["hash"]), F.lit(False)) | F.coalesce(
        (w["hash"] == F.get(F.col("placed"), i + 1)["hash"]), F.lit(False))), lambda w: w["at"]))
    covered = F.aggregate(
        again, F.struct(F.lit(0).alias("reach"), F.lit(0).cast("bigint").alias("n")),
        lambda s, at: F.struct((at + WINDOW_WORDS).alias("reach"),
                               (s["n"] + at + WINDOW_WORDS - F.greatest(s["reach"], at)).alias("n")),
        lambda s: s["n"])
    return ordered.withColumn("n_repeat_words", F.coalesce(covered, F.lit(0).cast("bigint"))).drop("placed")


def rule_values() -> dict[str, Column]:
    """Each rule's measure; null for texts without words."""
    def share(part: Column, whole: str) -> Column:
        return F.when(F.col(whole) > 0, part / F.col(whole))

    return {
        "symbol_share": share(F.col("n_symbols"), "word_chars"),
        "repeat_share": share(F.col("n_repeat_words"), "n_words"),
        "duplicate_line_share": share(F.col("n_dup_lines"), "n_lines"),
        "capital_share": share(F.col("n_capitals"), "word_chars"),
        "mean_word_chars": share(F.col("word_chars"), "n_words"),
    }


def _log_factorial(n: Column) -> Column:
    """ln n! by Stirling's series, shifted by eight so that it is exact to ten digits from zero on."""
    x = n + 9.0
    series = ((x - 0.5) * F.log(x) - x + 0.5 * math.log(2 * math.pi)
              + 1 / (12 * x) - 1 / (360 * F.pow(x, F.lit(3))) + 1 / (1260 * F.pow(x, F.lit(5))))
    return series - reduce(lambda a, b: a + b, [F.log(n + float(i)) for i in range(1, 9)])


def binomial_tail(k: Column, n: Column, p: float) -> Column:
    """P(X <= k) for X ~ Binomial(n, p), for k below the mean n p; 1 from there on.

    Sums the terms from k down. Below the mean they shrink so fast that those
    left out after 40 standard deviations can't be told from zero.
    """
    k, n = k.cast("double"), n.cast("double")
    first = F.exp(_log_factorial(n) - _log_factorial(k) - _log_factorial(n - k)
                  + k * math.log(p) + (n - k) * math.log1p(-p))
    steps = F.least(k, 100 + 40 * F.sqrt(k)).cast("int")
    odds = (1 - p) / p

    def add(s: Column, i: Column) -> Column:
        at = k - i
        term = s["term"] * (at + 1) / (n - at) * odds
        return F.struct(term.alias("term"), (s["sum"] + term).alias("sum"))

    tail = F.aggregate(F.when(steps > 0, F.sequence(F.lit(1), steps)).otherwise(F.expr("cast(array() as array<int>)")),
                       F.struct(first.alias("term"), first.alias("sum")), add, lambda s: s["sum"])
    return F.when(k >= n * p, 1.0).otherwise(F.least(tail, F.lit(1.0)))


def certified_cutoffs(measures: DataFrame, labels: DataFrame, max_rejection: float = MAX_FALSE_REJECTION,
                      max_error: float = MAX_ERROR) -> DataFrame:
    """One row per stratum with the strictest certified cutoff of each rule, null where none is.

    ``labels`` has doc_id and quality, 1 for good; rows with nulls are not
    used, and a repeated id counts once.
    """
    good = labels.filter("quality = 1").select("doc_id").distinct()
    values = rule_values()
    rejected = [F.count_if(values[r] > c).alias(f"{r}_{i}") for r, cuts in RULES.items() for i, c in enumerate(cuts)]
    counts = measures.join(good, "doc_id").groupBy("lang").agg(F.count("*").alias("n"), *rejected)
    tests = counts.select("lang", "n", F.explode(F.array(*[
        F.struct(F.lit(r).alias("rule"), F.lit(c).alias("cutoff"), F.col(f"{r}_{i}").alias("k"))
        for r, cuts in RULES.items() for i, c in enumerate(cuts)])).alias("t")).select("lang", "n", "t.*")
    # One row per stratum and cutoff, so the whole set of tests fits one window.
    passed = tests.withColumn("tests", F.count("*").over(Window.partitionBy())).filter(
        binomial_tail(F.col("k"), F.col("n"), max_rejection) * F.col("tests") <= max_error)
    return passed.groupBy("lang").agg(*[
        F.min(F.when(F.col("rule") == r, F.col("cutoff"))).alias(f"max_{r}") for r in RULES])


def judge_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Per document its counts, ``base_failed`` (too short or too repetitive) and ``kept``.

    A document is kept when it passes the basic rules and exceeds no certified
    cutoff of its language. Documents of languages without labels face the
    basic rules only. Repeated rows are judged alike.
    """
    measures = store(text_measures(docs))
    cutoffs = certified_cutoffs(measures, labels).withColumnRenamed("lang", "stratum")
    judged = measures.join(cutoffs, F.col("lang").eqNullSafe(F.col("stratum")), "left")
    broken = [F.coalesce(v > F.col(f"max_{r}"), F.lit(False)) for r, v in rule_values().items()]
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         failed.alias("base_failed"), (~failed & ~reduce(lambda a, b: a | b, broken)).alias("kept"))


def quality_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document judged by rules certified on the folder's labels."""
    return judge_quality(read_documents(spark, folder), read_table(spark, folder, "labels"))
