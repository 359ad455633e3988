"""Quality rules whose cutoffs are chosen on labelled documents, with a guaranteed limit on false rejections.

Each rule rejects documents above a cutoff of one measure, such as the share of
symbols.  The cutoffs of all rules are put into one order for each stratum (by
default a language): first those that reject many documents labelled bad and few
without a label.  Going through it makes all rules together ever stricter.  A step may
be used only if the documents labelled good prove, by the exact binomial bound, that
it rejects at most ``FALSE_REJECTION`` of the good ones.  As these have no part in the
order, the steps need no shares of the permitted error ``SIGNIFICANCE``; only the strata
share it evenly, without those that have too few labels for any proof.  Among the
permitted steps, the one that separates the labelled good and bad documents best is
used, and the loosest one among equals.  A stratum without a proof rejects nothing.

Defined results: a NULL text has no words and fails the base rule.  A NULL
stratum is a stratum of its own.  Labels without a doc_id or quality are ignored.
Repeated windows are told apart by more than 40 bits of their hash within one text.
"""

from __future__ import annotations

from functools import reduce
from math import log, pi

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from featurekiln.llm.columns import let
from featurekiln.sources.tables import materialize, new_run_dir, read_table

WORD = r"[^\x20\x09-\x0D]+"
WINDOW = 3
MIN_WORDS, MAX_REPEATED_PERCENT = 50, 50

#: Share of the good documents of a stratum that all rules together may reject, and the chance of exceeding it.
FALSE_REJECTION, SIGNIFICANCE = 0.02, 0.05

#: Measures in percent; a document is rejected above a rule's cutoff.
RULES = {
    "symbols": "100 * n_symbols / word_chars",
    "capitals": "100 * n_capitals / word_chars",
    "duplicate_lines": "100 * n_dup_lines / n_filled_lines",
    "repeated_words": "100 * n_repeat_words / n_words",
}


def repeated_words(words: Column) -> Column:
    """How many words stand in a window of three words that occurs more than once in the text."""

    def marked(words: Column) -> Column:
        # A window's hash with its position in the low bits: after sorting, equal windows are neighbours.
        bits = F.length(F.bin(F.size(words)))
        left, right = (lambda x, n, f=f: F.call_function(f, x, n) for f in ("shiftleft", "shiftrightunsigned"))
        windows = F.transform(
            F.sequence(F.lit(0), F.size(words) - WINDOW),
            lambda i: left(F.xxhash64(*(F.get(words, i + k) for k in range(WINDOW))), bits).bitwiseOR(i.cast("long")),
        )
        repeated = let(F.sort_array(windows), lambda ordered: F.filter(ordered, lambda x, i: (
            (right(x, bits) == right(F.get(ordered, i - 1), bits)) | (right(x, bits) == right(F.get(ordered, i + 1), bits))
        )))
        mask = left(F.lit(1).cast("long"), bits) - 1
        return let(F.sort_array(F.transform(repeated, lambda x: x.bitwiseAND(mask))), lambda starts: F.aggregate(
            F.transform(starts, lambda at, i: F.least(F.lit(WINDOW), F.coalesce(F.get(starts, i + 1) - at, F.lit(WINDOW)))),
            F.lit(0).cast("long"), lambda total, x: total + x,
        ))

    return F.when(F.size(words) > WINDOW, let(words, marked)).otherwise(F.lit(0).cast("long"))


def text_measures(documents: DataFrame, stratum: str) -> DataFrame:
    """doc_id, stratum and the counts that the rules are made of."""
    text = F.coalesce("text", F.lit(""))
    filled = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))
    rows = documents.select(
        "doc_id", F.col(stratum).cast("string").alias("stratum"), text.alias("text"),
        F.regexp_extract_all(text, F.lit(WORD), F.lit(0)).alias("words"), filled.alias("lines"),
    )
    return rows.select(
        "doc_id", "stratum",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.length(F.regexp_replace("text", r"[^#*$%&|<>]+", "")).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        repeated_words(F.col("words")).alias("n_repeat_words"),
        F.length(F.regexp_replace("text", r"[^\p{Lu}]+", "")).cast("long").alias("n_capitals"),
        F.size("lines").cast("long").alias("n_filled_lines"),
    )


def log_factorial(n: Column) -> Column:
    """ln(n!), by Stirling's series for larger n."""
    x = F.greatest(n, F.lit(20)).cast("double")
    series = x * F.log(x) - x + 0.5 * F.log(2 * pi * x) + 1 / (12 * x) - 1 / (360 * x * x * x)
    return F.when(n > 20, series).otherwise(F.log(F.factorial(F.least(n, F.lit(20)).cast("int"))))


def binomial_at_most(found: Column, trials: Column, chance: float) -> Column:
    """The probability of at most ``found`` hits, or 1 where that many are to be expected anyway.

    Terms are added downwards from the largest one; those too small to count in
    a double are left out.
    """
    ways = log_factorial(trials) - log_factorial(found) - log_factorial(trials - found)
    largest = F.exp(ways + found * log(chance) + (trials - found) * log(1 - chance))
    reach = F.least(found, 40 * F.ceil(F.sqrt(trials * chance)) + 100)
    start = F.struct(largest.alias("term"), largest.alias("total"))

    def add(state: Column, i: Column) -> Column:
        hits = found - i
        term = state["term"] * (hits + 1) * (1 - chance) / ((trials - hits) * chance)
        return F.struct(term.alias("term"), (state["total"] + term).alias("total"))

    steps = F.when(reach > 0, F.sequence(F.lit(1).cast("long"), reach)).otherwise(F.array().cast("array<long>"))
    below = F.aggregate(steps, start, add, lambda state: state["total"])
    return F.when(found < trials * chance, below).otherwise(1.0)


def cutoff_order(rated: DataFrame) -> DataFrame:
    """For each stratum with bad documents and each rule, the rank of the cutoffs 0 to 100; the highest are used first."""
    rules = F.explode(F.array(*(F.struct(F.lit(rule).alias("rule"), F.col(rule).alias("percent")) for rule in RULES))).alias("r")
    counts = rated.where("quality is null or quality <= 0").select("stratum", "quality", rules).groupBy("stratum", "r.rule", "r.percent").agg(
        F.count("quality").alias("bad"), F.count("*").alias("all")
    )
    counts = counts.groupBy("stratum", "rule").agg(F.collect_list(F.struct("percent", "bad", "all")).alias("counts"))

    def above(name: str, cutoff: Column) -> Column:
        return F.aggregate("counts", F.lit(0).cast("long"), lambda total, c: total + F.when(c["percent"] > cutoff, c[name]).otherwise(0))

    # The last terms prefer high cutoffs where there are few documents to compare.
    shares = F.transform(F.sequence(F.lit(0), F.lit(100)), lambda c: above("bad", c) / (above("all", c) + 1 + (100 - c) / 10))
    # A cutoff is used no later than a lower one of its rule.
    ranks = let(shares, lambda found: F.transform(found, lambda _, i: F.array_max(F.slice(found, 1, i + 1))))
    return counts.select("stratum", "rule", ranks.alias("ranks")).groupBy("stratum").agg(
        *(F.max(F.when(F.col("rule") == rule, F.col("ranks"))).alias(f"ranks_{rule}") for rule in RULES)
    )


def permitted_cutoffs(measures: DataFrame, labels: DataFrame) -> DataFrame:
    """The cutoff of each rule that may be used, one row per stratum where any may."""
    quality = labels.where("doc_id is not null and quality is not null").groupBy("doc_id").agg(F.min("quality").alias("quality"))
    percents = (F.ceil(F.coalesce(F.expr(f"try_divide({value.replace(' / ', ', ')})"), F.lit(0))).cast("int").alias(rule) for rule, value in RULES.items())
    rated = measures.join(quality, "doc_id", "left").select("stratum", "quality", *percents)
    order = cutoff_order(rated).withColumnRenamed("stratum", "of_stratum")
    # The first step that rejects a document is the highest rank of the cutoffs just below its measures.
    step = F.greatest(*(F.coalesce(F.get(f"ranks_{rule}", F.least(rule, F.lit(101)) - 1), F.lit(0.0)) for rule in RULES))
    same = F.col("stratum").eqNullSafe(F.col("of_stratum"))
    steps = rated.where("quality is not null").join(order, same).groupBy("stratum", step.alias("step")).agg(
        F.count_if(F.col("quality") > 0).alias("good"), F.count_if(F.col("quality") <= 0).alias("bad")
    )
    stratum = Window.partitionBy("stratum")
    so_far = stratum.orderBy(F.desc("step"))
    steps = steps.select(
        "stratum", "step", F.sum("good").over(stratum).alias("good"), F.sum("bad").over(stratum).alias("bad"),
        F.sum("good").over(so_far).alias("good_above"), F.sum("bad").over(so_far).alias("bad_above"),
    ).where(F.col("good") >= log(SIGNIFICANCE) / log(1 - FALSE_REJECTION))
    strata = steps.select("stratum").distinct().count() or 1
    chance = binomial_at_most(F.col("good_above"), F.col("good"), FALSE_REJECTION)
    gain = F.coalesce(F.expr("try_divide(bad_above, bad) - try_divide(good_above, good)"), F.lit(0.0))
    best = steps.where((F.col("step") > 0) & (chance <= SIGNIFICANCE / strata) & (gain > 0)).groupBy("stratum").agg(
        F.max_by("step", F.struct(gain, "step")).alias("step")
    )
    return best.join(order, same).select("stratum", *(
        F.size(F.filter(f"ranks_{rule}", lambda rank: rank < F.col("step"))).alias(f"max_{rule}") for rule in RULES
    ))


def apply_quality_rules(documents: DataFrame, labels: DataFrame, stratum: str = "lang") -> DataFrame:
    """Measures of each document, whether it failed the base rule, and whether it is kept."""
    run_dir = new_run_dir(documents.sparkSession, "quality_rules")
    measures = materialize(text_measures(documents, stratum), f"{run_dir}/measures")
    cutoffs = permitted_cutoffs(measures, labels).withColumnRenamed("stratum", "of_stratum")
    rows = measures.join(cutoffs, F.col("stratum").eqNullSafe(F.col("of_stratum")), "left")
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    rejected = reduce(Column.__or__, (
        F.coalesce(F.expr(f"try_divide({value.replace(' / ', ', ')})") > F.col(f"max_{rule}"), F.lit(False))
        for rule, value in RULES.items()
    ))
    return rows.drop("of_stratum").withColumn("base_failed", failed).withColumn("kept", ~failed & ~rejected)


def quality_checked_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality measures and verdict of every document, with cutoffs chosen on the labelled ones."""
    checked = apply_quality_rules(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))
    return checked.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"
    )
