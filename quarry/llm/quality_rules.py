"""Quality rules with cutoffs that rarely reject good documents.

Each rule rejects documents whose measure exceeds a cutoff.  Labelled documents
decide the cutoffs, per language: they may be used only if an exact binomial
test shows that all rules together reject less than the allowed share of good
documents.  Poor documents and a part of the good ones put the cutoffs in order;
the other good documents test the combined rule as it takes in one cutoff after
another.  Testing stops at the first failure, so the allowed error is divided
among the languages only.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.stats import ln_choose_sql
from quarry.llm.common import GAP, let, saved, words
from quarry.sources.tables import table

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
STEPS = 200
#: One in so many good documents helps to order the cutoffs and does not test them.
ORDERING = 5
#: Rules: a share between 0 and 1 that is high in poor texts, as numerator and denominator.
RULES = {
    "symbols": ("n_symbols", "n_symbols + n_words"),
    "marks": ("n_marks", "n_marks + n_words"),
    "capitals": ("n_capitals", "word_chars"),
    "repeated_words": ("n_repeat_words", "n_words"),
    "repeated_lines": ("n_dup_lines", "n_lines"),
}


def repeated_words(found: Column) -> Column:
    """Words inside three-word windows that occur at least twice in the array ``found``."""
    windows = F.transform(F.slice(found, 1, F.greatest(F.size(found) - 2, F.lit(0))), lambda word, at: F.struct(
        F.xxhash64(word, F.get(found, at + 1), F.get(found, at + 2)).alias("h"), at.alias("at")))
    twice = let(F.sort_array(windows), lambda s: F.filter(
        s, lambda x, i: (x["h"] == F.get(s, i - 1)["h"]) | (x["h"] == F.get(s, i + 1)["h"])))
    covered = let(F.sort_array(F.transform(twice, lambda x: x["at"])), lambda at: F.transform(
        at, lambda p, i: F.least(F.lit(3), F.coalesce(F.get(at, i + 1) - p, F.lit(3)))))
    return F.aggregate(covered, F.lit(0).cast("long"), lambda total, n: total + n)


def text_measures(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``lang`` and counts over each whole text (null: as empty)."""
    text = F.coalesce("text", F.lit(""))
    only = lambda pattern: F.length(F.regexp_replace(text, pattern, "")).cast("long")
    lines = F.filter(F.split(text, "\n", -1), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    return docs.select(
        "doc_id", "lang",
        let(words(text), lambda w: F.struct(F.size(w).cast("long").alias("n_words"), repeated_words(w).alias("n_repeat_words"))).alias("w"),
        let(lines, lambda x: F.struct(F.size(x).cast("long").alias("n_lines"), (F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"))).alias("l"),
        only(GAP).alias("word_chars"), only(r"[^#*$%&|<>]+").alias("n_symbols"),
        only(r"[\p{L}\p{M}\p{N}\s]+").alias("n_marks"), only(r"[^\p{Lu}]+").alias("n_capitals"),
    ).select("doc_id", "lang", "w.*", "l.*", "word_chars", "n_symbols", "n_marks", "n_capitals")


def binomial_cdf(successes: str, trials: str, rate: float) -> Column:
    """P(at most ``successes`` of ``trials``), exact up to terms below 1e-12 of the largest."""
    term = f"exp({ln_choose_sql(trials, 'i')} + i * ln({rate!r}D) + ({trials} - i) * ln(1 - {rate!r}D))"
    first = f"greatest(0, {successes} - cast(10 * sqrt({trials} * {rate!r}D) + 50 as bigint))"
    return F.expr(f"aggregate(sequence({first}, {successes}), 0D, (total, i) -> total + {term})")


def ranked_cutoffs(labelled: DataFrame) -> DataFrame:
    """``lang``, ``rule``, ``cutoff`` and ``turn``: the order in which a language's cutoffs join its combined rule.

    Cutoffs that poor documents exceed many times as often as good ones come
    first, and the looser of equal ones.  Useless cutoffs have no turn.
    """
    each = F.explode(F.array(*[F.struct(F.lit(rule).alias("rule"), F.col(rule).alias("step")) for rule in RULES]))
    counts = (labelled.select("lang", "good", each.alias("r")).groupBy("lang", "r.rule", "r.step")
              .agg(F.sum(F.col("good").cast("long")).alias("good"), F.sum((~F.col("good")).cast("long")).alias("poor")))
    groups = counts.groupBy("lang", "rule").agg(F.sum("good").alias("all_good"), F.sum("poor").alias("all_poor"),
                                                F.collect_list(F.struct("step", "good", "poor")).alias("steps"))
    over = lambda what: F.aggregate("steps", F.lit(0).cast("long"), lambda total, s: total + F.when(s["step"] > F.col("cutoff"), s[what]).otherwise(0))
    tried = (groups.select("*", F.explode(F.sequence(F.lit(0), F.lit(STEPS - 1))).alias("cutoff"))
             .withColumn("gain", over("poor") / F.greatest("all_poor", F.lit(1)) * (F.col("all_good") + 1) / (over("good") + 1)))
    order = Window.partitionBy("lang").orderBy(F.desc("gain"), F.desc("cutoff"), "rule")
    return tried.select("lang", "rule", "cutoff", F.when(F.col("gain") > 1, F.row_number().over(order)).alias("turn"))


def certified_cutoffs(scored: DataFrame, labels: DataFrame, max_rejected: float = 0.02, error: float = 0.05) -> DataFrame:
    """``lang``, ``rule`` and ``cutoff`` in steps, for the languages whose combined rule is certified and useful.

    ``scored`` has ``doc_id``, ``lang`` and a step from 0 to ``STEPS`` per rule;
    ``labels`` has ``doc_id`` and ``quality`` (1 good, 0 poor; null ignored).
    With probability 1 - ``error``, all rules together reject less than
    ``max_rejected`` of the good documents of every language.  Of the certified
    combinations, the one with the widest gap between the shares of poor and
    good documents rejected is taken.
    """
    known = labels.where("quality IS NOT NULL").groupBy("doc_id").agg(F.max("quality").alias("quality"))
    labelled = saved(scored.join(known, "doc_id").select(
        "lang", (F.col("quality") > 0).alias("good"), (F.pmod(F.xxhash64("doc_id"), F.lit(ORDERING)) == 0).alias("ordering"), *RULES), "labelled-steps")
    ranked = saved(ranked_cutoffs(labelled.where("ordering OR NOT good")), "ranked-cutoffs")
    before = Window.partitionBy("lang", "rule").orderBy("cutoff")
    turns = (ranked.withColumn("turn", F.min("turn").over(before)).groupBy(F.col("lang").alias("_lang")).agg(*[
        F.sort_array(F.collect_list(F.when(F.col("rule") == rule, F.struct("cutoff", "turn")))).alias(f"{rule}_turns") for rule in RULES]))
    rejected_at = F.least(*[F.get(f"{rule}_turns", F.col(rule) - 1)["turn"] for rule in RULES])
    language, upto = Window.partitionBy("lang"), Window.partitionBy("lang").orderBy("turn")
    tested = (labelled.where("NOT (ordering AND good)").join(F.broadcast(turns), F.col("lang").eqNullSafe(F.col("_lang")))
              .groupBy("lang", rejected_at.alias("turn"))
              .agg(F.sum(F.col("good").cast("long")).alias("good"), F.sum((~F.col("good")).cast("long")).alias("poor")))
    tested = saved(tested.withColumns({"all_good": F.sum("good").over(language), "all_poor": F.sum("poor").over(language)})
                   .where("turn IS NOT NULL").withColumns({"good": F.sum("good").over(upto), "poor": F.sum("poor").over(upto)}), "tested-turns")
    able = tested.where(F.col("all_good") * math.log(1 - max_rejected) <= math.log(error)).select("lang").distinct().count()
    useful = F.col("poor") / F.greatest("all_poor", F.lit(1)) - F.col("good") / F.greatest("all_good", F.lit(1))
    last = (tested.where("poor > 0").where(F.col("good") < F.col("all_good") * max_rejected)
            .where(binomial_cdf("good", "all_good", max_rejected) <= F.lit(error / max(able, 1)))
            .groupBy(F.col("lang").alias("_lang")).agg(F.max_by("turn", F.struct(useful, -F.col("turn"))).alias("last")))
    return (ranked.join(F.broadcast(last), F.col("lang").eqNullSafe(F.col("_lang"))).where("turn <= last")
            .groupBy("lang", "rule").agg(F.min("cutoff").alias("cutoff")))


def judge_quality(docs: DataFrame, labels: DataFrame, max_rejected: float = 0.02, error: float = 0.05) -> DataFrame:
    """Measures of every document with ``base_failed`` and ``kept``.

    Documents under ``MIN_WORDS`` words or with over half their words in
    repeated windows fail outright.  The others are kept unless a certified
    rule of their language rejects them; a null language is one of its own,
    and without enough labels nothing more is rejected.
    """
    measured = saved(text_measures(docs), "text-measures")
    failed = (F.col("n_words") < MIN_WORDS) | (F.col("n_repeat_words") * 100 > F.col("n_words") * MAX_REPEATED_PERCENT)
    steps = {rule: F.coalesce(F.ceil(F.try_divide(F.expr(part), F.expr(whole)) * STEPS), F.lit(0)).cast("int")
             for rule, (part, whole) in RULES.items()}
    scored = measured.withColumn("base_failed", failed).withColumns(steps)
    cutoffs = certified_cutoffs(scored.where("NOT base_failed"), labels, max_rejected, error)
    limits = saved(cutoffs.groupBy(F.col("lang").alias("_lang")).agg(
        *[F.max(F.when(F.col("rule") == rule, F.col("cutoff"))).alias(f"{rule}_limit") for rule in RULES]), "quality-cutoffs")
    rejected = F.lit(False)
    for rule in RULES:
        rejected = rejected | F.coalesce(F.col(rule) > F.col(f"{rule}_limit"), F.lit(False))
    return (scored.join(limits, F.col("lang").eqNullSafe(F.col("_lang")), "left")
            .withColumn("kept", ~F.col("base_failed") & ~rejected))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Text measures of every document, and whether the quality rules keep it."""
    return judge_quality(table(spark, root, "documents"), table(spark, root, "labels")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")
